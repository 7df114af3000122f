"""Parsing the station time text of raw reports and reading it in a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Station times look like "01 maj 2023 12:00:00.999 CEST": day, month word,
# year, time, an optional fraction and an optional zone word.
STATION_TIME_FORMAT = "d MMM yyyy HH:mm:ss"
# Swedish month words that differ from the English abbreviations Spark parses.
SWEDISH_MONTHS = {"maj": "May", "Maj": "May", "okt": "Oct", "Okt": "Oct"}
DEFAULT_ZONE = "Europe/Berlin"


def clean_station_time(text: Column) -> Column:
    """Drop the first fraction of 1-6 digits and a trailing zone word, and
    translate the Swedish month words."""
    out = F.regexp_replace(text, r"^(.*?)\.\d{1,6}", "$1")
    out = F.regexp_replace(out, r"\s+[A-Za-z]+$", "")
    for word, english in SWEDISH_MONTHS.items():
        out = F.regexp_replace(out, rf"\b{word}\b", english)
    return out


def parse_wall_time(text: Column) -> Column:
    """Wall-clock time (whole seconds, no zone) of a station time text as
    ``timestamp_ntz``; null when it does not parse."""
    return F.try_to_timestamp(clean_station_time(text), F.lit(STATION_TIME_FORMAT)).cast("timestamp_ntz")


def localize(wall: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The UTC instant of a wall-clock time read in ``zone``.

    A time in a spring-forward gap maps to the instant the gap ends; a time in
    an autumn overlap maps to the later, standard-time instant. The rule
    assumes one-hour shifts on whole UTC hours, as European zones have.
    Needs the session time zone to be UTC.
    """
    local = wall.cast("timestamp")
    utc = F.to_utc_timestamp(local, zone)
    one_hour = F.expr("INTERVAL 1 HOUR")
    return (F.when(F.from_utc_timestamp(utc, zone) != local, F.date_trunc("hour", utc))
            .when(F.from_utc_timestamp(utc + one_hour, zone) == local, utc + one_hour)
            .otherwise(utc))


def year_month(ts: Column) -> Column:
    """``yyyy_MM`` label of a timestamp (in the session zone, UTC)."""
    return F.date_format(ts, "yyyy_MM")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("long") / F.lit(1_000_000)


def whole_seconds_between(start: Column, end: Column) -> Column:
    return F.floor(seconds_between(start, end)).cast("long")

"""Cleaning raw position reports: completeness, types, station times, points.

Raw reports arrive as delivered CSV lines (see ``seatrack.sources.feeds``) with
text identities, float-looking type codes and station times in a local
format. The operators here turn them into typed, UTC-timed reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.functions import times
from seatrack.functions.geometry import point

REQUIRED_STATIC = ["type_of_ship_and_cargo", "type_of_ship", "type_of_cargo", "draught"]
TYPE_CODES = ["type_of_ship_and_cargo", "type_of_ship", "type_of_cargo"]
LINE_KEY = ["source_file", "row_index"]

# Columns of a cleaned report, in order; optional feed columns are null when a
# feed lacks them.
CLEAN_COLUMNS = [
    "source_file", "row_index", "mmsi", "timestamp", "latitude", "longitude",
    "navigational_status_text", "speed_over_ground", "course_over_ground", "heading",
    "imo", "type_of_ship_and_cargo", "type_of_ship", "type_of_cargo", "draught",
    "ship_name", "destination", "year_month",
]
EXTRA_COLUMNS = {
    "navigational_status": "int", "rot": "double", "size_a": "double", "size_b": "double",
    "size_c": "double", "size_d": "double", "country_ais": "string",
}


def _col_or_null(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_STATIC) -> DataFrame:
    """Drop reports lacking any of the vessel type codes or draught (NaN is a value)."""
    cond = None
    for c in required:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def strip_float_suffix(c: Column) -> Column:
    """Text of a float-looking identity without one trailing '.0'."""
    return F.regexp_replace(c.cast("string"), r"\.0$", "")


def as_code(c: Column) -> Column:
    """An integer code from a number or float-looking text; null when not a number."""
    return c.try_cast("double").try_cast("int")


def cast_columns(df: DataFrame) -> DataFrame:
    """mmsi and imo as text without a trailing '.0'; the three type codes as int."""
    out = df.withColumns({"mmsi": strip_float_suffix(F.col("mmsi")),
                          "imo": strip_float_suffix(F.col("imo"))} if "imo" in df.columns
                         else {"mmsi": strip_float_suffix(F.col("mmsi"))})
    return out.withColumns({c: as_code(F.col(c)) for c in TYPE_CODES if c in df.columns})


def parse_timestamps(df: DataFrame, text_col: str = "base_station_time_stamp",
                     out: str = "wall_time") -> DataFrame:
    """Add the station time as wall-clock ``timestamp_ntz`` (null when unparsable)."""
    return df.withColumn(out, times.parse_wall_time(F.col(text_col)))


def localize_timestamps(df: DataFrame, wall_col: str = "wall_time", out: str = "timestamp",
                        zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Add the UTC instant of a wall-clock column read in ``zone``."""
    return df.withColumn(out, times.localize(F.col(wall_col), zone))


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def time_reports(raw: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Complete delivered lines, one per (file, line number), with typed
    identities and the UTC ``timestamp`` (null when the station time does not
    parse). Repeated deliveries of a line count once; the dedupe is an
    aggregate, so copies are dropped map-side before the shuffle."""
    complete = drop_incomplete(raw).dropDuplicates(LINE_KEY)
    return localize_timestamps(parse_timestamps(cast_columns(complete)), zone=zone)


def clean_reports(raw: DataFrame, zone: str = times.DEFAULT_ZONE) -> tuple[DataFrame, DataFrame]:
    """Typed, UTC-timed reports from delivered lines, and the rejected lines.

    Repeated deliveries of a line (same file and line number) count once;
    incomplete lines are dropped; lines whose station time does not parse go
    to the rejects frame with their file and line number.
    """
    return split_timed(time_reports(raw, zone))


def split_timed(timed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned reports and the rejected lines of :func:`time_reports` output.

    A job that needs both should materialise ``timed`` once (for example
    with ``seatrack.session.cut_lineage``) so the raw lines are read and
    deduplicated a single time.
    """
    # A time is null only where its text did not parse. Testing the shorter expression
    # matters, as Spark moves the test below the projection and computes it again there.
    parsed = F.col("wall_time").isNotNull()
    rejects = (timed.where(~parsed)
               .select("source_file", "row_index", "base_station_time_stamp",
                       F.lit("unparsable station time").alias("reason")))
    good = timed.where(parsed)
    cols = {
        "source_file": F.col("source_file"), "row_index": F.col("row_index").cast("long"),
        "mmsi": F.col("mmsi"), "timestamp": F.col("timestamp"),
        "latitude": F.col("latitude").cast("double"), "longitude": F.col("longitude").cast("double"),
        "navigational_status_text": _col_or_null(good, "navigational_status_text", "string"),
        "speed_over_ground": nan_to_null(_col_or_null(good, "speed_over_ground", "double")),
        "course_over_ground": _col_or_null(good, "course_over_ground", "double"),
        "heading": _col_or_null(good, "heading", "double"),
        "imo": _col_or_null(good, "imo", "string"),
        "type_of_ship_and_cargo": F.col("type_of_ship_and_cargo"),
        "type_of_ship": F.col("type_of_ship"), "type_of_cargo": F.col("type_of_cargo"),
        "draught": F.col("draught").cast("double"),
        "ship_name": _col_or_null(good, "ship_name", "string"),
        "destination": _col_or_null(good, "destination", "string"),
        "year_month": times.year_month(F.col("timestamp")),
    }
    cols.update({name: _col_or_null(good, name, dtype) for name, dtype in EXTRA_COLUMNS.items()})
    return good.select(*[v.alias(k) for k, v in cols.items()]), rejects


def project_positions(clean: DataFrame) -> DataFrame:
    """The movement columns of cleaned reports plus the position point."""
    return clean.select(
        "source_file", "row_index", "mmsi", "timestamp",
        point(F.col("longitude"), F.col("latitude")).alias("geom"),
        _col_or_null(clean, "navigational_status_text", "string").alias("navigational_status_text"),
        _col_or_null(clean, "speed_over_ground", "double").alias("speed_over_ground"),
        _col_or_null(clean, "course_over_ground", "double").alias("course_over_ground"),
        _col_or_null(clean, "heading", "double").alias("heading"),
        _col_or_null(clean, "country_ais", "string").alias("country_ais"),
        _col_or_null(clean, "destination", "string").alias("destination"),
    )

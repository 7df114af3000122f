"""Text rules for feed headers and delivered file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def column_name(header: str) -> str:
    """Column name of a feed header: its words in small letters, joined by '_'.

    White space, hyphens and underscores part words, and so does a capital
    after a small letter or digit. Other signs are left out.
    """
    words, before = [""], ""
    for char in header:
        if char.isspace() or char in "-_" or char.isupper() and (before.islower() or before.isdigit()):
            words.append("")
        if char.isascii() and char.isalnum():
            words[-1] += char.lower()
        before = char
    return "_".join(filter(None, words))


def is_index_header(header: str) -> bool:
    """The feed's unnamed index column (blank in the file, so Spark names it _c0)."""
    return "unnamed" in header.lower() or header in ("", "_c0")


def file_month(path: Column) -> Column:
    """``yyyy_MM`` from the date in a delivered file's name, else ``Unknown``.

    The date is the first 19xx or 20xx at a word boundary followed by two
    two-digit groups (month, day), each optionally preceded by '-', '_' or '.'.
    An invalid date gives ``Unknown``.
    """
    pattern = r"\b((?:19|20)\d{2})[-_.]?(\d{2})[-_.]?(\d{2})"
    y, m, d = (F.regexp_extract(path, pattern, i) for i in (1, 2, 3))
    date = F.try_to_timestamp(F.concat_ws("-", y, m, d), F.lit("yyyy-MM-dd"))
    return F.when((y != "") & date.isNotNull(), F.date_format(date, "yyyy_MM")).otherwise(F.lit("Unknown"))

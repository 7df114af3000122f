"""Reading folders of delivered CSV report files.

Feeds differ in header layout: the same field can be called ``MMSI`` or
``mmsi``, columns come in different orders and some feeds add or lack
columns. A CSV scan binds columns by position, so files are grouped by their
header line first (one small read per file, done by Spark tasks), each layout
is scanned with its own column names, and the layouts are merged by name.
Values are parsed to the raw report types; a column a feed lacks is null.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatrack.functions.text import column_name, is_index_header

# Types of the raw report columns, as a CSV reader infers them.
REPORT_TYPES = {
    "row_index": "long", "timestamp_datetime": "string", "base_station_time_stamp": "string",
    "mmsi": "string", "latitude": "double", "longitude": "double",
    "navigational_status_text": "string", "navigational_status": "int",
    "speed_over_ground": "double", "course_over_ground": "double", "heading": "double", "rot": "double",
    "imo": "string", "type_of_ship_and_cargo": "double", "size_a": "double", "size_b": "double",
    "size_c": "double", "size_d": "double", "type_of_ship": "double", "type_of_cargo": "double",
    "draught": "double", "ship_name": "string", "country_ais": "string", "destination": "string",
}


def _strip_scheme(path: F.Column) -> F.Column:
    """Plain path of a file URI: scheme removed and %-escapes decoded (a
    literal '+' is kept)."""
    plain = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    return F.regexp_replace(plain, r"^file:(//)?", "")


def list_files(spark: SparkSession, folder: str, glob: str = "*.csv", recursive: bool = True) -> DataFrame:
    """Paths of the files under ``folder`` whose names match ``glob``; the
    binary-file source lists them without reading their content."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(folder).select("path")


# Written for a quoted empty field while reading, so that it can be told
# apart from an unquoted empty field, which means null.
EMPTY_MARK = "\u0001empty\u0001"


def _open(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return fs.FileSystem.from_uri(path)


def _header_lines(batches):
    for pdf in batches:
        headers = []
        for path in pdf["path"]:
            filesystem, inner = _open(path)
            with filesystem.open_input_stream(inner) as stream:
                first = stream.read(1 << 16)
                while b"\n" not in first and (more := stream.read(1 << 16)):
                    first += more
            headers.append(first.split(b"\n", 1)[0].decode("utf-8-sig").rstrip("\r"))
        yield pd.DataFrame({"path": pdf["path"], "header": headers})


def split_header(line: str) -> list[str]:
    """Field names of a CSV header line (double quotes allowed)."""
    return [f.strip().strip('"') for f in re.findall(r'(?:^|,)("(?:[^"]|"")*"|[^,]*)', line)]


def layouts(spark: SparkSession, folder: str, glob: str = "*.csv", recursive: bool = True) -> dict[str, list[str]]:
    """Header line to file paths, from a distributed read of each file's first line."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = list_files(spark, folder, glob, recursive)
    heads = files.mapInPandas(_header_lines, "path string, header string")
    grouped = heads.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    return {r["header"]: sorted(r["paths"]) for r in grouped}


def names_for(header: str) -> list[str]:
    """Column names for a header layout: known headers mapped, new ones
    snake-cased, the feed's unnamed index column named ``row_index``."""
    names = []
    for i, h in enumerate(split_header(header)):
        name = "row_index" if is_index_header(h) or (h == "" and i == 0) else column_name(h)
        names.append(name)
    return names


def read_feed_folder(spark: SparkSession, folder: str, glob: str = "*.csv", recursive: bool = True,
                     types: dict[str, str] = REPORT_TYPES) -> DataFrame:
    """All delivered files under ``folder`` as one table of raw reports.

    ``source_file`` is each file's path relative to ``folder``. Known columns
    get their raw types (``try_cast``, so bad values become null); others stay
    text. An unquoted empty field is null; a quoted one (``""``) is an empty
    string.
    """
    root = re.sub(r"^file:(//)?", "", folder).rstrip("/") + "/"
    frames = []
    for header, paths in layouts(spark, folder, glob, recursive).items():
        names = names_for(header)
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        df = (spark.read.option("header", True).option("enforceSchema", True).option("mode", "PERMISSIVE")
              .option("escape", '"').option("emptyValue", EMPTY_MARK).schema(schema).csv(paths))
        rel = F.regexp_replace(_strip_scheme(F.col("_metadata.file_path")), "^" + re.escape(root), "")
        cols = [rel.alias("source_file")]
        for n in names:
            text = F.when(F.col(n) == EMPTY_MARK, F.lit("")).otherwise(F.col(n))
            cols.append(text.try_cast(types[n]).alias(n) if n in types else text.alias(n))
        frames.append(df.select(*cols))
    if not frames:
        raise FileNotFoundError(f"no files matching {glob} under {folder}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    ordered = ["source_file"] + [c for c in types if c in out.columns]
    return out.select(*ordered, *[c for c in out.columns if c not in ordered])

"""Web pages as WARC files, and captures assembled from such files.

A capture is a transaction of three records: the response (or a revisit, where
an equal payload is already stored), the request and some metadata. The last
two name the first in ``WARC-Concurrent-To``. Assembly joins them by that
identifier into one nested row per capture.

Files are written and read by Spark's own sources, so any file system it knows
will do. Records are text in UTF-8 and files are compressed.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.session import cut_lineage, run_folder

#: Smaller payloads are always stored, as a revisit record would be no shorter.
LEAST_REVISIT_BYTES = 100
#: A file is read as a whole, so it holds this many records at most.
FILE_RECORDS = 6000
_LINE = "\r\n"


def _record_id(kind: str, *parts: Column) -> Column:
    digits = F.sha2(F.concat_ws("|", F.lit(kind), *(F.coalesce(p.cast("string"), F.lit("")) for p in parts)), 256)
    return F.concat(F.lit("<urn:uuid:"), *(x for start, length in ((1, 8), (9, 4), (13, 4), (17, 4)) for x in (F.substring(digits, start, length), F.lit("-"))),
                    F.substring(digits, 21, 12), F.lit(">"))


def _record(kind: str | Column, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """One WARC record as text. Headers with a null value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id} | headers | {"Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws(_LINE, F.lit("WARC/1.1"), *lines), F.lit(_LINE * 2), block)


def _number_equal_rows(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """``pages`` with a number that tells rows apart that are equal in all columns."""
    equal = counts.where("n > 1")
    if equal.isEmpty():
        return pages.withColumn("number", F.lit(0))
    keys = equal.select("n", *(F.col(c).alias(f"_{c}") for c in ("digest", "page_id", "url")))
    same = (F.col("digest") == F.col("_digest")) & F.col("page_id").eqNullSafe(F.col("_page_id")) & F.col("url").eqNullSafe(F.col("_url"))
    numbered = pages.join(keys, same).groupBy("page_id", "url", "digest", "size", "n").agg(F.first("html").alias("html")).withColumn("number", F.explode(F.expr("sequence(0, int(n) - 1)")))
    # Further copies are revisits and need no payload, so a large group is cheap to spread over the tasks.
    numbered = numbered.withColumn("html", F.when((F.col("number") == 0) | (F.col("size") < LEAST_REVISIT_BYTES), F.col("html"))).repartition("digest", "number")
    return pages.join(keys, same, "left_anti").withColumn("number", F.lit(0)).unionByName(numbered.drop("n"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a response or revisit, a request and a metadata record per row.

    ``pages`` needs page_id, url and html. Of pages with equal html of at least
    100 bytes, that with the least page_id is the response and the others
    revisit it. A null html is an empty payload. Rows without a page_id and rows
    that repeat one are captures of their own.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.col("url").cast("string"), r"\s", "%20").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256)).withColumn("size", F.octet_length("html"))
    counts = cut_lineage(pages.groupBy("digest", "size", "page_id", "url").agg(F.count("*").alias("n")), "counts")
    firsts = counts.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")).alias("first"), F.sum("n").alias("copies"))
    pages = _number_equal_rows(pages, counts).join(cut_lineage(firsts.where("copies > 1").drop("copies"), "copies"), "digest", "left")

    def row_id(kind: str, page_id: str = "page_id", number: str = "number", url: str = "url") -> Column:
        # A url has no white space here, so a space can stand for a missing one.
        return _record_id(kind, F.col("digest"), F.col(page_id), F.expr(number), F.coalesce(F.col(url), F.lit(" ")))

    capture, first = row_id("capture"), row_id("capture", "first.page_id", "0", "first.url")
    revisit = F.col("first").isNotNull() & ~(F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url")) & (F.col("number") == 0))
    size = F.col("size").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), size, F.lit(_LINE * 2))
    stored = _record(F.when(revisit, "revisit").otherwise("response"), capture, {
        "WARC-Target-URI": F.col("url"), "WARC-Date": F.lit(date), "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), "WARC-Refers-To": F.when(revisit, first),
        "Content-Type": F.lit("application/http;msgtype=response")}, F.when(revisit, http).otherwise(F.concat(http, F.col("html"))))
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://[^/?#]*([^#]*)", 1)
    request = _record("request", row_id("request"), {
        "WARC-Target-URI": F.col("url"), "WARC-Date": F.lit(date), "WARC-Concurrent-To": capture, "Content-Type": F.lit("application/http;msgtype=request")},
        F.concat(F.lit("GET "), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)), F.lit(f" HTTP/1.1{_LINE}Host: "), host, F.lit(_LINE * 2)))
    metadata = _record("metadata", row_id("metadata"), {
        "WARC-Date": F.lit(date), "WARC-Concurrent-To": capture, "Content-Type": F.lit("application/warc-fields")},
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(_LINE)))
    (pages.select(F.explode(F.array(request, stored, metadata)).alias("value")).write
     .option("lineSep", _LINE * 2).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder))


_RECORD = pa.schema([*((c, pa.string()) for c in ("record_type", "record_id", "concurrent_to", "refers_to", "url", "page_id", "payload_digest")),
                     ("payload_bytes", pa.int64()), ("payload", pa.binary())])
RECORD = ", ".join(f"{f.name} {({pa.int64(): 'long', pa.binary(): 'binary'}).get(f.type, 'string')}" for f in _RECORD)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (names in small letters) and block of each record of a file."""
    view, at = memoryview(data), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split(_LINE)[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, view[end + 4:at]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            data = content.as_py()
            rows: list = []
            for headers, block in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                kind, block, page_id, digest = headers.get("warc-type"), bytes(block), None, None
                if kind == "metadata":
                    page_id = block.decode("utf-8", "replace").partition("page-id:")[2].partition(_LINE)[0].strip() or None
                elif "http" in headers.get("content-type", ""):
                    block = block.partition(b"\r\n\r\n")[2]
                    digest = sha256(block).hexdigest() if kind == "response" else headers.get("warc-payload-digest", "").removeprefix("sha256:")
                rows.append((kind, headers.get("warc-record-id"), headers.get("warc-concurrent-to"), headers.get("warc-refers-to"), headers.get("warc-target-uri"),
                             page_id, digest, len(block), block))
            for start in range(0, len(rows), 500):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[start:start + 500]), _RECORD)], schema=_RECORD)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in a folder, compressed or not.
    Digests of stored payloads are taken anew; a revisit has that of its header."""
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture_id, response, request and metadata,
    each a struct of the columns of ``records``, joined by ``concurrent_to``.

    Parts that are missing are null; request and metadata records that name no
    stored capture are left out, and records delivered twice count once.
    """
    def part(name: str, kinds: list[str], key: str) -> DataFrame:
        return records.where(F.col("record_type").isin(kinds)).select(F.col(key).alias("capture_id"), F.struct(*records.columns).alias(name)).dropDuplicates(["capture_id"])

    return (part("response", ["response", "revisit"], "record_id").join(part("request", ["request"], "concurrent_to"), "capture_id", "left")
            .join(part("metadata", ["metadata"], "concurrent_to"), "capture_id", "left"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder, read them back and assemble
    them: page_id, url, payload_bytes and payload_digest of the full payload,
    record_type, and refers_to, the page whose response a revisit stands for.
    Every row of ``pages`` comes back as one row."""
    folder = run_folder(pages.sparkSession, "warc")
    write_archives(pages, folder)
    records = cut_lineage(read_archives(pages.sparkSession, folder).drop("payload"), "records")
    captures = assemble_captures(records).select(
        "capture_id", F.col("metadata.page_id").cast("long").alias("page_id"),
        *(F.col(f"response.{c}").alias(c) for c in ("url", "payload_bytes", "payload_digest", "record_type", "refers_to")))
    stored = captures.where("record_type = 'response'").select(F.col("capture_id").alias("stored"), F.col("page_id").alias("first"), F.col("payload_bytes").alias("bytes"))
    # A response stands for itself, so that its missing reference is no common join key.
    return captures.join(stored, F.coalesce("refers_to", "capture_id") == F.col("stored"), "left").select(
        "page_id", "url", F.coalesce("bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", F.col("first")).alias("refers_to"))

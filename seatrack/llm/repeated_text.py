"""Removal of long repeated strings, by distributed prefix doubling.

Every byte covered by a string of ``least_bytes`` that also starts somewhere
else, in the same or another document, is removed. Positions carry ranks (here
hashes) of the string that starts there. Spark sorts the ranks, drops the
positions whose rank is unique, and doubles the length of the others by pairing
the rank of a position with the rank half a string further on.

Two things keep the sort small. First, the opening round looks only at chosen
positions: of every run of starts that one long string spans, the one with the
least rank. The choice depends on the string alone, so equal strings choose
equal positions and none is missed. Second, a position whose whole surroundings
repeat (100 bytes before and 200 after it, for strings of 200) needs no further
round: all strings through it repeat. Only positions at the edges of repeated
passages go on to the doubled length, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.llm.words import mix, utf8
from seatrack.session import cut_lineage

LEAST_BYTES = 200

_RANDOM = np.random.default_rng(10)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_UNIT = 1 << 20


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


class Ranks:
    """Hashes of the substrings of one text, each from two running sums."""

    def __init__(self, text: bytes, least_bytes: int):
        self.size, self.half, self.least = len(text), least_bytes // 2, least_bytes
        size = 1 << max(12, (self.size + 1).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_BYTE[np.frombuffer(text, np.uint8)] * powers[:self.size], out=self.sums[1:])
        self.starts = self.of(np.arange(self.size - self.half + 1), self.half)
        self.least_rank = _sliding(np.minimum, self.starts, least_bytes - self.half + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.inverse[start])

    def chosen(self) -> np.ndarray:
        """Positions with the least rank of some long string that spans them."""
        edge = np.zeros(self.least - self.half, np.uint64)
        most = _sliding(np.maximum, np.concatenate([edge, self.least_rank, edge]), self.least - self.half + 1)
        return np.flatnonzero(most == self.starts)

    def surroundings(self, at: np.ndarray) -> np.ndarray:
        """Hash of the text around each position, cut at the ends of the text."""
        start, end = np.maximum(at - (self.least - self.half), 0), np.minimum(at + self.least, self.size)
        return mix(self.of(start, end - start) + (at - start).astype(np.uint64) * np.uint64(_BASE) + (end - at).astype(np.uint64))

    def strings_through(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the long strings that chose the positions ``at``, and their
        doubled ranks: the rank of the start paired with the one half way on."""
        back = np.arange(self.least - self.half + 1)
        start, chose = (at[:, None] - back).ravel(), np.repeat(self.starts[at], len(back))
        there = (start >= 0) & (start < len(self.least_rank))
        start, chose = start[there], chose[there]
        start = np.unique(start[self.least_rank[start] == chose])
        return start, mix(self.starts[start] * np.uint64(3) + mix(self.starts[start + self.least - self.half]))


def _sliding(least_or_most: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    out, size = values, 1
    while size * 2 <= width:
        out, size = least_or_most(out[:-size], out[size:]), size * 2
    count = len(values) - width + 1
    return least_or_most(out[:count], out[width - size:width - size + count])


_PLACES = pa.schema([("rank", pa.int64()), ("around", pa.int64()), ("doc_id", pa.int64()), ("tag", pa.int32()), ("place", pa.int32())])
_STRINGS = pa.schema([("rank", pa.int64()), ("doc_id", pa.int64()), ("tag", pa.int32()), ("place", pa.int32())])


def _table(schema: pa.Schema, parts: list[dict]) -> pa.RecordBatch:
    """One batch from the parts of several documents; ids are repeated for each place."""
    counts = [len(p["place"]) for p in parts]
    at = np.repeat(np.arange(len(parts)), counts)
    columns = []
    for field in schema:
        if field.name in ("doc_id", "tag"):
            columns.append(pa.array([p[field.name] for p in parts], field.type).take(pa.array(at)))
        else:
            values = np.concatenate([p[field.name] for p in parts])
            columns.append(pa.array(values.view(np.int64) if field.name != "place" else values.astype(np.int32), field.type))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _choose(least_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, tag, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tag", "text"))):
                if len(text := utf8(text)) >= least_bytes:
                    ranks = Ranks(text, least_bytes)
                    at = ranks.chosen()
                    parts.append({"doc_id": doc_id, "tag": tag, "place": at, "rank": ranks.starts[at], "around": ranks.surroundings(at)})
            if parts:
                yield _table(_PLACES, parts)
    return run


def _double(least_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, tag, packed, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tag", "packed", "places"))):
                start, rank = Ranks(zstandard.decompress(packed), least_bytes).strings_through(np.unique(places))
                parts.append({"doc_id": doc_id, "tag": tag, "place": start, "rank": rank})
            if parts:
                yield _table(_STRINGS, parts)
    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = pa.array([zstandard.compress(utf8(t), 3) for t in batch.column("text").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tag"), packed], ["doc_id", "tag", "packed"])


_CLEANED = "doc_id long, tag int, n_removed long, n_spans long, kept binary, text string"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the marked spans, given as start * unit + length, out of each text."""
    for batch in batches:
        out: dict = {"n_removed": [], "n_spans": [], "kept": []}
        for packed, spans in zip(batch.column("packed").to_pylist(), batch.column("spans").to_pylist()):
            text, kept, end, count = zstandard.decompress(packed), [], 0, 0
            for span in sorted(spans):
                start, stop = span // _UNIT, min(span // _UNIT + span % _UNIT, len(text))
                if start > end or not count:
                    kept.append(text[end:start])
                    count += 1
                end = max(end, stop)
            kept = b"".join([*kept, text[end:]])
            for column, value in (("n_removed", len(text) - len(kept)), ("n_spans", count), ("kept", kept)):
                out[column].append(value)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tag"), pa.array(out["n_removed"], pa.int64()),
                                          pa.array(out["n_spans"], pa.int64()), pa.array(out["kept"], pa.binary()),
                                          pa.array([k.decode("utf-8", "ignore") for k in out["kept"]])],
                                         ["doc_id", "tag", "n_removed", "n_spans", "kept", "text"])


def _repeated(rows: DataFrame, *rank: str) -> DataFrame:
    """The rows whose rank is not unique. The repeated ranks are written first,
    as Spark can split a common key only where it joins two plain exchanges."""
    twice = rows.groupBy(*rank).agg(F.count("*").alias("times")).where("times > 1").drop("times")
    return rows.join(cut_lineage(twice, "repeated-ranks"), list(rank))


def text_tag(text: Column) -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.pmod(F.xxhash64(text), F.lit(1 << 15)).cast("int")


def cut_repeated_text(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """The documents that lose text: doc_id, tag (``text_tag`` of the text),
    n_removed, n_spans (maximal removed runs), kept, the remaining bytes, and
    text, the same without characters that lost some of their bytes.

    ``docs`` needs doc_id (long) and text (string). Strings are judged on the
    input, so every copy of a repeated string goes, the first one too. Rows
    that repeat a doc_id are documents of their own. Rows without a doc_id or
    text take no part. Texts shorter than ``least_bytes`` lose nothing.
    """
    docs = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .where("doc_id IS NOT NULL AND text IS NOT NULL").withColumn("tag", text_tag(F.col("text"))))
    doc = ["doc_id", "tag"]
    places = docs.mapInArrow(_choose(least_bytes), "rank long, around long, doc_id long, tag int, place int")
    places = cut_lineage(_repeated(places, "rank"), "places")

    kinds = places.groupBy("rank", "around").agg(F.count("*").alias("times"), F.min(F.struct(*doc, "place")).alias("first"))
    kinds = cut_lineage(kinds, "surroundings")
    edged = cut_lineage(kinds.groupBy("rank").agg(F.count("*").alias("kinds")).where("kinds > 1").select("rank", F.lit(True).alias("edged")), "edges")
    placed = cut_lineage(places.join(kinds.join(edged, "rank", "left"), ["rank", "around"])
                         .select(*doc, "place", (F.col("times") > 1).alias("whole"),
                                 (F.coalesce("edged", F.lit(False)) & (F.struct(*doc, "place") == F.col("first"))).alias("edge")).where("whole OR edge"), "kinds")

    packed = cut_lineage(docs.join(placed.select(*doc).distinct(), doc).select(*doc, "text").mapInArrow(_pack, "doc_id long, tag int, packed binary")
                         .dropDuplicates(doc), "texts")
    edges = placed.where("edge").groupBy(*doc).agg(F.collect_list("place").alias("places"))
    strings = packed.join(edges, doc).mapInArrow(_double(least_bytes), "rank long, doc_id long, tag int, place int")
    strings = _repeated(strings, "rank")

    before = least_bytes - least_bytes // 2
    start = F.greatest(F.col("place") - before, F.lit(0)).cast("long")
    spans = (placed.where("whole").select(*doc, (start * _UNIT + F.col("place") + least_bytes - start).alias("span"))
             .unionByName(strings.select(*doc, (F.col("place").cast("long") * _UNIT + least_bytes).alias("span"))))
    spans = spans.groupBy(*doc).agg(F.collect_set("span").alias("spans"))
    return packed.join(spans, doc).mapInArrow(_cut, _CLEANED)


def repeated_text_report(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256
    of what remains. A null text has no bytes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_tag(text).alias("tag"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("whole_sha256"))
    cut = cut_repeated_text(docs, least_bytes).select("doc_id", "tag", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    none = F.lit(0).cast("long")
    return whole.join(cut, ["doc_id", "tag"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"))


def remove_repeated_text(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text``; n_chars, where
    there is such a column, follows. A character that loses some of its bytes
    goes as a whole. Other rows and columns stay as they are."""
    cut = cut_repeated_text(docs, least_bytes).select(F.col("doc_id").alias("__id"), F.col("tag").alias("__tag"), F.col("text").alias("__kept"))
    joined = docs.join(cut, (docs["doc_id"] == cut["__id"]) & (text_tag(docs["text"]) == cut["__tag"]), "left").withColumn("text", F.coalesce("__kept", "text"))
    if "n_chars" in docs.columns:
        length = F.char_length("__kept").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return joined.select(*docs.columns)

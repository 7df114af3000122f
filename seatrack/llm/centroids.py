"""Exact centroid clustering of vectors over subvector dictionaries.

Vectors are turned into integers and stored dictionary-encoded, losslessly: a
chunk of vectors holds, for each block of dimensions, its distinct subvectors
and one code per vector. A round computes the squared distance of every distinct
subvector to every centroid once per chunk, and a vector's distance is the sum of
the partial distances under its codes. Sums are whole numbers, so the result
depends neither on the order of rows nor on how they are dealt to tasks.

A task holds one chunk at a time. Per round, only the sums of each centroid
leave the tasks; they are added up in Spark, so the driver receives
``k * dimensions`` numbers however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.session import cut_lineage

#: Larger components can't be squared and summed in 64 bits; such vectors are left out.
LARGEST = 2.0**17
#: Vectors of one dictionary at most.
CHUNK = 8192

_ENCODED = pa.schema([("ids", pa.binary()), ("widths", pa.binary()), ("sizes", pa.binary()), ("entries", pa.binary()), ("codes", pa.binary())])
_ENCODED_DDL = "ids binary, widths binary, sizes binary, entries binary, codes binary"


def encode_blocks(values: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct subvectors and codes of each block of dimensions.

    Blocks start as single dimensions. Two neighbours become one block where
    that leaves at most half as many distinct subvectors as there are vectors,
    so repeated vectors end in wide blocks and unlike ones in narrow blocks.
    """
    entries, codes = [], []
    for column in values.T:
        found, code = np.unique(column, return_inverse=True)
        entries.append(found[:, None])
        codes.append(code)
    merged = True
    while merged and len(entries) > 1:
        merged, wider, wider_codes = False, [], []
        at = 0
        while at < len(entries):
            if at + 1 < len(entries):
                second = len(entries[at + 1])
                pairs, code = np.unique(codes[at] * second + codes[at + 1], return_inverse=True)
                if 2 * len(pairs) <= len(values):
                    wider.append(np.hstack([entries[at][pairs // second], entries[at + 1][pairs % second]]))
                    wider_codes.append(code)
                    merged, at = True, at + 2
                    continue
            wider.append(entries[at])
            wider_codes.append(codes[at])
            at += 1
        entries, codes = wider, wider_codes
    return entries, codes


def _encode(dimensions: int, scale: int) -> Callable[[Iterator], Iterator]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                x = np.asarray(part.column(1).flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, dimensions)
                usable = (np.abs(x) <= LARGEST).all(axis=1)  # false for NaN, so for nulls too
                if not usable.any():
                    continue
                ids = part.column(0).to_numpy(zero_copy_only=False)[usable].astype(np.int64)
                entries, codes = encode_blocks(np.floor(scale * x[usable]).astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.binary()) for b in (
                    ids.tobytes(), np.array([e.shape[1] for e in entries], np.int32).tobytes(), np.array([len(e) for e in entries], np.int32).tobytes(),
                    np.concatenate([e.ravel() for e in entries]).astype(np.int32).tobytes(),
                    np.concatenate(codes).astype(np.uint16).tobytes())], schema=_ENCODED)
    return run


def _decode(row: dict) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Ids, the distinct subvectors of each block, and codes (block, vector)."""
    widths, sizes = np.frombuffer(row["widths"], np.int32), np.frombuffer(row["sizes"], np.int32)
    ids = np.frombuffer(row["ids"], np.int64)
    parts = np.split(np.frombuffer(row["entries"], np.int32).astype(np.int64), np.cumsum(widths * sizes)[:-1])
    return ids, [p.reshape(-1, w) for p, w in zip(parts, widths)], np.frombuffer(row["codes"], np.uint16).reshape(len(widths), len(ids))


def nearest(entries: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and squared distance."""
    total, at = np.zeros((codes.shape[1], len(centroids)), np.int64), 0
    for block, code in zip(entries, codes):
        part = centroids[:, at:at + block.shape[1]]
        total += ((block[:, None, :] - part[None]) ** 2).sum(axis=2)[code]
        at += block.shape[1]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


_SUMS = pa.schema([("cluster", pa.int32()), ("dimension", pa.int32()), ("total", pa.int64())])


def _sums(centroids: np.ndarray) -> Callable[[Iterator], Iterator]:
    """Per task: sums of each centroid's vectors by dimension; dimension -1 holds
    their number and -2 the sum of their squared distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = centroids.shape
        sums = np.zeros((k, dimensions + 2), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                _, entries, codes = _decode(row)
                cluster, distance = nearest(entries, codes, centroids)
                np.add.at(sums, (cluster, -2), distance)
                sums[:, -1] += np.bincount(cluster, minlength=k)
                at = 0
                for block, code in zip(entries, codes):
                    uses = np.bincount(cluster * len(block) + code, minlength=k * len(block)).reshape(k, -1)
                    sums[:, at:at + block.shape[1]] += uses @ block
                    at += block.shape[1]
        clusters, columns = np.nonzero(sums)
        if len(clusters):
            named = np.where(columns < dimensions, columns, columns - dimensions - 2)
            yield pa.RecordBatch.from_arrays([pa.array(clusters, pa.int32()), pa.array(named, pa.int32()), pa.array(sums[clusters, columns])], schema=_SUMS)
    return run


def _totals(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The sums of all tasks, added up; the last two columns as in ``_sums``."""
    rows = (encoded.mapInArrow(_sums(centroids), "cluster int, dimension int, total long")
            .groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).collect())
    totals = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
    for row in rows:
        totals[row["cluster"], row["dimension"]] = row["total"]
    return totals


_PLACED = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64()), ("cluster_inertia", pa.int64()),
                     ("inertia", pa.int64()), ("centroid_sha256", pa.string())])


def _place(centroids: np.ndarray, inertia: list[int]) -> Callable[[Iterator], Iterator]:
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, entries, codes = _decode(row)
                cluster, distance = nearest(entries, codes, centroids)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(np.array(inertia)[cluster]),
                    pa.array(np.full(len(ids), sum(inertia))), pa.array([marks[c] for c in cluster], pa.string())], schema=_PLACED)
    return run


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """One row per vector with its cluster, squared distance, the distances summed
    over its cluster and over all, and the SHA-256 of its final centroid.

    ``vectors`` needs vec_id (long) and embedding (array of numbers); other
    columns are ignored. Components become ``floor(scale * x)``. The first
    centroids are the ``k`` vectors whose hash of seed and vec_id is smallest;
    each round moves every centroid to the floored mean of its vectors, and one
    without vectors stays. Rounds end early once no centroid moves, which
    changes nothing in the result.

    Vectors of another length, or with a null, NaN, infinite or too large
    component (over ``LARGEST``), are left out, as are rows without vec_id.
    Rows that repeat a vec_id each count and come back. With fewer than ``k``
    vectors there are fewer centroids; an empty table gives an empty result.
    """
    kept = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
            .where((F.size("x") == dimensions) & F.col("vec_id").isNotNull()))
    encoded = cut_lineage(kept.mapInArrow(_encode(dimensions, scale), _ENCODED_DDL), "subvectors")

    usable = kept.where(F.forall("x", lambda v: v.isNotNull() & (F.abs(v) <= LARGEST)))
    first = usable.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "x").limit(k).collect()
    if not first:
        return encoded.mapInArrow(_place(np.zeros((1, dimensions), np.int64), [0]), _ddl())
    centroids = np.floor(scale * np.array([r["x"] for r in first])).astype(np.int64)

    totals = _totals(encoded, centroids)
    for _ in range(rounds):
        count = totals[:, -1:]
        moved = np.where(count > 0, totals[:, :dimensions] // np.maximum(count, 1), centroids)
        if (moved == centroids).all():
            break
        centroids = moved
        totals = _totals(encoded, centroids)
    return encoded.mapInArrow(_place(centroids, totals[:, -2].tolist()), _ddl())


def _ddl() -> str:
    return "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"

"""Centroid clustering against a plain version in Python, on vectors made up for the test."""

import hashlib
import random

import numpy as np

from seatrack.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def plain(rows, k, rounds, dimensions):
    kept = [(i, [int(np.floor(1024 * float(np.float32(v)))) for v in x]) for i, x in rows if i is not None and x is not None and len(x) == dimensions
            and all(v is not None and np.isfinite(v) for v in x)]
    middle = [x for _, x in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def place():
        out = []
        for i, x in kept:
            d = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in middle]
            out.append((i, d.index(min(d)), min(d), x))
        return out

    for _ in range(rounds):
        placed = place()
        for c in range(len(middle)):
            own = [x for _, cluster, _, x in placed if cluster == c]
            if own:
                middle[c] = [sum(v) // len(own) for v in zip(*own)]
    placed = place()
    inertia = [sum(d for _, c, d, _ in placed if c == n) for n in range(len(middle))]
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return sorted((i, c, d, inertia[c], sum(inertia), marks[c]) for i, c, d, _ in placed)


def table(spark, rows):
    return spark.createDataFrame([(i, x, 1, "clash") for i, x in rows], SCHEMA).repartition(3)


def test_clusters_match_a_plain_version(spark):
    rng = random.Random(5)
    rows = [(n, [rng.gauss(n % 3, 0.5) for _ in range(6)]) for n in range(150)]
    rows += [(200 + n, rows[0][1]) for n in range(90)]                      # many equal vectors
    rows += [(0, [9.0] * 6), (0, [9.0] * 6), (None, [1.0] * 6)]             # repeated and missing ids
    rows += [(301, None), (302, []), (303, [1.0] * 5), (304, [None] + [1.0] * 5), (305, [float("nan")] * 6), (306, [float("inf")] * 6)]
    for rounds in (0, 1, 10):
        got = centroids.cluster_vectors(table(spark, rows), k=8, rounds=rounds, dimensions=6)
        assert sorted(map(tuple, got.collect())) == plain(rows, 8, rounds, 6)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5, 0.25]), (2, [0.5, 0.5])]
    assert sorted(map(tuple, centroids.cluster_vectors(table(spark, rows), dimensions=2).collect())) == plain(rows, 8, 10, 2)
    assert centroids.cluster_vectors(table(spark, []), dimensions=2).collect() == []


def test_encoding_is_lossless():
    rng = np.random.default_rng(1)
    values = np.vstack([np.repeat(rng.integers(-9, 9, (20, 8)), 10, axis=0), rng.integers(-9, 9, (50, 8))])
    entries, codes = centroids.encode_blocks(values)
    assert len(entries) < 8
    assert (np.hstack([e[c] for e, c in zip(entries, codes)]) == values).all()

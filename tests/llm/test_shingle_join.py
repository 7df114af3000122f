"""The shingle join against all pairs of documents, on texts made up for the test."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatrack.llm import shingle_join
from tests.llm.test_corpus import SCHEMA, closure, corpus, shingles, words


def changed(rng, base, n, start=0):
    copy = list(base)
    for _ in range(n):
        copy[rng.randrange(start, len(copy))] = f"x{rng.randrange(10**6)}"
    return " ".join(copy)


def texts():
    rng = random.Random(8)
    found = []
    for size in (8, 9, 12, 30, 68, 131, 260, 700):             # copies on both sides of the threshold, around band edges
        base = words(rng, size).split()
        found += [" ".join(base), " ".join(base + ["end"]), " ".join(base[:-1]), " ".join(base[size // 5:])]
        found += [changed(rng, base, k) for k in range(1, 2 + size // 25) for _ in range(2)]
    template = words(rng, 200).split()                          # one template, contents of its own: alike, but few enough to link
    found += [changed(rng, template, 5, start=60) for _ in range(60)]
    return found


def rows():
    found = corpus()
    return found + [(1000 + i, t, None, None, 0, "clash", "clash") for i, t in enumerate(texts())] + [(1, found[40][1], None, None, 0, None, None)]


def expected(table):
    sets: dict = {}
    for r in table:
        sets.setdefault(r[0], []).append(shingles(r[1]))
    links = [(a, b) for a, b in combinations(sorted(sets), 2) if any(s and t and 100 * len(s & t) >= 80 * len(s | t) for s in sets[a] for t in sets[b])]
    groups = closure(links, sets)
    return sorted((d, max(map(len, s)), groups[d]) for d, s in sets.items())


@pytest.mark.parametrize("star_rounds, long_lists, block", [(1, 4, 512), (0, 0, 8)])
def test_groups_match_all_pairs(spark, monkeypatch, star_rounds, long_lists, block):
    monkeypatch.setattr(shingle_join, "STAR_ROUNDS", star_rounds)  # without stars, and with all lists too long,
    monkeypatch.setattr(shingle_join, "LONG_LISTS", long_lists)    # every link comes from the neighbourhoods
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    table = rows()
    got = shingle_join.shingle_join_groups(spark.createDataFrame(table, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == expected(table)


def test_no_documents(spark):
    assert shingle_join.shingle_join_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_alike_sets_share_a_subset():
    rng = np.random.default_rng(2)
    for size in [*range(4, 40), 63, 64, 65, 127, 300, 511, 513]:
        for _ in range(30):
            one = rng.integers(0, 2**63, size, dtype=np.uint64)
            same = int(rng.integers(0, size + 1))
            two = np.unique(np.concatenate([one[:same], rng.integers(0, 2**63, int(rng.integers(0, size // 4 + 1)), dtype=np.uint64)]))
            shared = len(np.intersect1d(one, two))
            if 100 * shared >= 80 * (size + len(two) - shared):
                keys = [{k for split in shingle_join.segment_groups(np.unique(s)) for k in split.keys.tolist()} for s in (one, two)]
                assert keys[0] & keys[1]


def test_packed_subsets_leave_the_sets_with_partners():
    rng = random.Random(6)
    pairs = [(base, changed(rng, base.split(), 1)) for base in (words(rng, size) for size in (60, 90, 200, 700) for _ in range(5))]
    alone = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(size)) for size in (40, 100, 300, 800) for _ in range(5)]
    packed = shingle_join._entries({"text": [*(t for pair in pairs for t in pair), *alone, None, "short"]})
    subsets = sum(len(s.keys) for t in [*(t for pair in pairs for t in pair), *alone] for s in shingle_join.segment_groups(shingle_join.shingle_set(t.encode())))
    assert sum(map(len, packed["entries"])) <= 8 * subsets
    shared = {}
    for entries in packed["entries"]:
        for owner, n in zip(*shingle_join._repeated(pa.table({"entries": [entries]})).to_pydict().values()):
            shared[owner] = shared.get(owner, 0) + n
    able = {owner >> shingle_join.NEED_BITS for owner, n in shared.items() if n >= owner & 2**shingle_join.NEED_BITS - 1}

    def half(text):
        return shingle_join.set_hash(shingle_join.shingle_set(text.encode())) >> 32 & 2**32 - 1
    alike = [pair for pair in pairs if 100 * len(shingles(pair[0]) & shingles(pair[1])) >= 80 * len(shingles(pair[0]) | shingles(pair[1]))]
    assert len(alike) > 10 and all(half(t) in able for pair in alike for t in pair)
    assert not any(half(t) in able for t in alone)


def test_few_unwanted_texts_are_joined(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "concat('text ', id) AS text").withColumn("text_hash", F.xxhash64("text"))
    for step in (10, 400, 30000):
        found = {r.doc_id for r in shingle_join._marked(docs, docs.where(F.col("doc_id") % step == 0)).select("doc_id").collect()}
        wanted = set(range(0, 20000, step))
        assert wanted <= found and len(found - wanted) <= 20000 / 10
    assert shingle_join._marked(docs, docs.where("false")).count() == 0


def test_sketches_never_differ_more_than_the_sets():
    rng = np.random.default_rng(4)
    for _ in range(200):
        one = rng.integers(0, 2**63, int(rng.integers(4, 300)), dtype=np.uint64)
        two = np.concatenate([one[int(rng.integers(0, len(one))):], rng.integers(0, 2**63, int(rng.integers(4, 30)), dtype=np.uint64)])
        sketches = [shingle_join.sketch(np.unique(s)) for s in (one, two)]
        least = min(map(len, sketches))
        differ = np.bitwise_count(shingle_join.folded(sketches[0], least) ^ shingle_join.folded(sketches[1], least)).sum(dtype=int)
        assert differ <= len(np.setxor1d(one, two))

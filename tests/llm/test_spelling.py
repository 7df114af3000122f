"""Spelling variants against all pairs of words, on texts made up for the test."""

import random
import re
import zlib
from collections import Counter

import pytest

from seatrack.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return sorted((w, n[w], len(near[w]), form[w] or "", n.get(form[w], 0), root(w)) for w in n)


def corpus():
    rng = random.Random(4)
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randrange(6, 10))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaab", "ababababab", "É" * 7]
    rows = []
    for doc in range(700):
        found = []
        for _ in range(30):
            w = list(stems[min(int(rng.expovariate(0.08)), len(stems) - 1)])
            if rng.random() < 0.1:
                w[rng.choice([0, 1, -1])] = rng.choice("aé")
            found.append("".join(w).title() if rng.random() < 0.2 else "".join(w))
        rows.append((doc, " ".join(found) + rng.choice([".", "7", ",x"])))
    long = "xyz" * 700
    return rows + [(None, "nobody " * 6), (5, None), (6, ""), (7, f"{long} {long}q " * 6), rows[3], rows[3]]


@pytest.mark.parametrize("partition_words", [20_000, 8])
def test_variants_match_all_pairs(spark, monkeypatch, partition_words):
    monkeypatch.setattr(spelling, "PARTITION_WORDS", partition_words)  # a small one splits windows again and again
    rows = corpus()
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in rows], "doc_id long, text string, word string, n string").repartition(3)
    got = spelling.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    want = plain(rows)
    assert sum(1 for r in want if r[3]) > 5
    assert sorted((r[0], r[1], r[2], r[3] or "", r[4] or 0, r[5]) for r in got) == want


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "Ärger over words, " * 50
    whole = spelling.letter_runs(text)
    monkeypatch.setattr(spelling, "_PIECE", 7)
    assert spelling.letter_runs(text) == whole == Counter({"Ärger": 50, "over": 50, "words": 50})

"""Quality rules on how far a text's make-up is from its language's.

Two histograms describe a text: its bytes by character class, and its words by
the commonest words of some languages. A language's reference is the median
share of each class and word over all its documents that pass the base rules,
which a minority of odd documents can't bend. A text far from every reference,
by Jensen-Shannon distance, is not running text and is not kept. Short texts
have chance histograms, so each distance counts only from a least length on.
References of other languages say nothing about a text whose own language has
too few documents for one, so there the base rules decide alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.llm.words import map_batches, utf8
from seatrack.session import cut_lineage

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
#: Base rules: fewest words, and the most words in repeated three-word runs, in per cent.
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: Greatest distances to the nearest reference, each with the least length from which it counts.
CHARACTER_LIMITS = ((0.27, 200), (0.165, 1000))
WORD_LIMITS = ((0.4, 100),)
#: Sound documents from which on a language has a reference, whatever its share of all documents.
LEAST_DOCUMENTS = 10

# The commonest words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it was on are as with by be this from at an "
    "der die und den von zu das mit ist des auf für im dem nicht ein eine als auch sich "
    "de la le et les en un une du que est pour qui dans par plus pas au sur des "
    "el los se del las por para con no su al lo y es a o una como más pero").split()
WORDS = tuple(dict.fromkeys(COMMON_WORDS))

# Small letters, capitals, digits, white space, punctuation of sentences, other signs, bytes of longer characters.
_CLASS = np.full(256, 5, np.uint8)
for _chars, _class in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2), (SPACES.encode(), 3), (b".,;:!?'\"()-", 4)):
    _CLASS[list(_chars)] = _class
_CLASS[128:] = 6
CLASSES = 7

_HASHES = np.array([hash(w.encode()) for w in WORDS])
_ORDER = np.argsort(_HASHES)
_SORTED = _HASHES[_ORDER]

_COUNTS = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), *((c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                     ("histogram", pa.list_(pa.int32()))])


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a three-word run found twice or more."""
    if len(hashes) < 4:
        return 0
    h = hashes.view(np.uint64)
    runs = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ h[1:-1]) * np.uint64(0xBF58476D1CE4E5B9) ^ h[2:]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    inside = np.zeros(len(h), bool)
    for part in (order[1:][same], order[:-1][same]):
        for k in range(3):
            inside[part + k] = True
    return int(inside.sum())


def _counts(batch: dict) -> dict:
    out: dict = {f.name: [] for f in _COUNTS} | {"doc_id": batch["doc_id"], "lang": batch["lang"]}
    for text in batch["text"]:
        text = text or ""
        data = utf8(text)
        words = data.split()
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        common = np.minimum(np.searchsorted(_SORTED, hashes), len(WORDS) - 1)
        common = np.bincount(_ORDER[common[_SORTED[common] == hashes]], minlength=len(WORDS))
        classes = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=CLASSES)
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text) - sum(map(text.count, SPACES)))
        out["n_symbols"].append(sum(map(text.count, SYMBOLS)))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(repeated_words(hashes))
        out["histogram"].append(np.concatenate([classes, common, [len(words) - common.sum()]]).astype(np.int32))
    return out


def distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each histogram to its nearest reference."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    least = np.ones(len(p))
    for q in references / np.maximum(references.sum(axis=1, keepdims=True), 1e-9):
        m = (p + q) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            both = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1) + np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
        least = np.minimum(least, np.sqrt(np.clip(both / 2, 0, 1)))
    return least


def _distances(languages: frozenset[str], references: np.ndarray):
    schema = pa.schema([*_COUNTS][:-1] + [("character_distance", pa.float64()), ("word_distance", pa.float64())])

    def rows_of(batch: dict) -> dict:
        histograms = np.array(batch.pop("histogram"), float)
        judged = np.array([bool(languages) and (lang is None or lang in languages) for lang in batch["lang"]])
        for column, part in (("character_distance", slice(CLASSES)), ("word_distance", slice(CLASSES, None))):
            batch[column] = np.zeros(len(histograms))
            batch[column][judged] = distance(histograms[judged, part], references[:, part]) if judged.any() else 0
        return batch
    return map_batches(schema, rows_of)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept and both distances.

    ``docs`` needs doc_id, text and lang. A null text has no words and fails.
    Rows without a language take no part in the references but are judged by
    all of them. For a language with under 10 documents that pass the base rules,
    and with no reference at all, these rules decide alone and distances are 0.
    """
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counts = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    rows = cut_lineage(docs.mapInArrow(map_batches(_COUNTS, _counts), counts + ", histogram array<int>"), "histograms")

    sound = rows.where(~base_failed & F.col("lang").isNotNull())
    n_bytes = F.aggregate(F.slice("histogram", 1, CLASSES), F.lit(0), lambda total, n: total + n)
    medians = [F.percentile_approx(F.col("histogram")[k] / (F.col("n_bytes") if k < CLASSES else F.col("n_words")), 0.5, 1000).alias(f"h{k}")
               for k in range(CLASSES + len(WORDS) + 1)]
    languages = sound.withColumn("n_bytes", n_bytes).groupBy("lang").agg(F.count("*").alias("docs"), *medians)
    # One short row per language, so this stays small.
    known = languages.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs").collect()
    references = np.array([list(r)[1:] for r in known], float)

    judged = rows.mapInArrow(_distances(frozenset(r.lang for r in known), references), counts + ", character_distance double, word_distance double")
    far = F.lit(False)
    for column, length, limits in (("character_distance", "word_chars", CHARACTER_LIMITS), ("word_distance", "n_words", WORD_LIMITS)):
        for most, least in limits:
            far = far | ((F.col(column) > most) & (F.col(length) >= least))
    return judged.drop("lang").withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & ~far)

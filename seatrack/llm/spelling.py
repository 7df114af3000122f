"""Spelling variants: words one edit apart, grouped under their usual form.

The search composes three machines: an acceptor of the vocabulary, a transducer
that makes exactly one edit, and the acceptor again. Every path that the
composition accepts is a pair of words one edit apart. Each partition starts the
composition in another initial state: the one after reading what both words of a
pair share on either side of the window in which their edit lies. The windows
are the two halves of a word. A partition with too many words is split by halving
its window again, down to a single character, which leaves few possible words.
So no partition grows with the vocabulary, and no pair is lost.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.session import cut_lineage

LEAST_LENGTH, LEAST_COUNT = 6, 5
#: How many times commoner a word must be to count as the form of a near word.
COMMONER = 5
#: One occurrence group in so many loses a letter, as typists do.
SLIP = 199
#: Words of a partition above which its window is halved.
PARTITION_WORDS = 20_000

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_GAP = re.compile("[^A-Za-zÀ-ÿ]")
_SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_PIECE = 1 << 20


def letter_runs(text: str) -> Counter:
    """Counts of the letter runs of a text, A-Z made small. Long texts are read
    in pieces that end between two runs."""
    found: Counter = Counter()
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _PIECE)
        end = gap.start() if gap else len(text)
        found.update(_RUN.findall(text, start, end))
        start = end
    small: Counter = Counter()
    for run, n in found.items():
        small[run.lower() if run.isascii() else run.translate(_SMALL)] += n
    return small


def with_slip(doc_id: int | None, run: str) -> str:
    """The run as the document spells it: some lose one letter."""
    mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
    at = mark % len(run)
    return run[:at] + run[at + 1:] if mark % SLIP == 0 else run


_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for run, n in letter_runs(text.as_py() or "").items():
                counts[with_slip(doc_id, run)] += n
        kept = [(w, n) for w, n in counts.items() if len(w) >= LEAST_LENGTH]
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), _COUNTS)], schema=_COUNTS)


class Acceptor:
    """The minimal acceptor of a sorted list of distinct words.

    ``arcs[state]`` maps characters to states and ``final`` holds the accepting
    states. States with equal continuations are one state.
    """

    def __init__(self, words: list[str]) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: set[int] = set()
        known: dict[tuple, int] = {}
        open_arcs: list[dict[str, int]] = [{}]
        accepts, previous = [False], ""

        def close(depth: int) -> None:
            for at in range(len(open_arcs) - 1, depth - 1, -1):
                arcs, accepting = open_arcs.pop(), accepts.pop()
                state = known.setdefault((accepting, *arcs.items()), len(self.arcs))
                if state == len(self.arcs):
                    self.arcs.append(arcs)
                    if accepting:
                        self.final.add(state)
                if at:
                    open_arcs[at - 1][previous[at - 1]] = state
                self.start = state

        for word in words:
            shared = len(commonprefix([previous, word]))
            close(shared + 1)
            open_arcs += [{} for _ in word[shared:]]
            accepts += [False] * (len(word) - shared)
            accepts[-1], previous = True, word
        close(0)


def _spell(link: tuple | None) -> str:
    """The characters of a path, kept as links to the path before them."""
    found = []
    while link:
        link, char = link
        found.append(char)
    return "".join(reversed(found))


def _same_endings(acceptor: Acceptor, one: int, two: int, barred: str | None = None) -> Iterator[str]:
    """Strings accepted from both states; ``barred`` may not be their first character."""
    paths = [(one, two, None)]
    while paths:
        one, two, link = paths.pop()
        if one in acceptor.final and two in acceptor.final:
            yield _spell(link)
        others = acceptor.arcs[two]
        paths += [(to, others[c], (link, c)) for c, to in acceptor.arcs[one].items() if c in others and (link or c != barred)]


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs of ``words`` (sorted, distinct) one replaced or inserted character
    apart, each once; the second word holds the greater character or the inserted one.

    Up to the edit both acceptors are in the same state. An inserted character is
    taken at its last possible place, so a pair has one path only.
    """
    acceptor = Acceptor(words)
    paths = [(acceptor.start, None)]
    while paths:
        state, link = paths.pop()
        arcs = acceptor.arcs[state]
        paths += [(to, (link, c)) for c, to in arcs.items()]
        for c, to in arcs.items():
            for ending in _same_endings(acceptor, state, to, barred=c):
                start = _spell(link)
                yield start + ending, start + c + ending
            for d, other in arcs.items():
                if c < d:
                    for ending in _same_endings(acceptor, to, other):
                        start = _spell(link)
                        yield start + c + ending, start + d + ending


_NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
_PLACE = ("shorter", "since", "until", "head", "tail")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each partition, both ways round; rows come sorted by place and middle."""
    found: list[tuple] = []
    for place, members in groupby(_rows(batches), itemgetter(slice(0, len(_PLACE)))):
        counts = {middle: n for *_, middle, n in members}
        if len(counts) > 1:
            head, tail = place[-2:]
            longer = place[2] - place[1] + 1
            for a, b in one_edit_pairs(list(counts)):
                if len(a) < longer:  # two longer words are judged where they are the shorter ones
                    found += [(head + a + tail, head + b + tail, counts[b]), (head + b + tail, head + a + tail, counts[a])]
        if len(found) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), _NEAR)], schema=_NEAR)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), _NEAR)], schema=_NEAR)


def _halves(rows: DataFrame, since: Column, until: Column) -> DataFrame:
    """Rows (word, n, shorter) placed in both halves of a window of positions."""
    half = (since + until).bitwiseAND(-2) / 2
    windows = F.array(F.struct(since.alias("since"), half.cast("int").alias("until")), F.struct(half.cast("int").alias("since"), until.alias("until")))
    placed = rows.withColumn("window", F.explode(windows)).select("word", "n", "shorter", "window.since", "window.until")
    after = F.char_length("word") - (F.col("shorter") - F.col("until"))
    return placed.select("word", "n", "shorter", "since", "until", F.substring("word", F.lit(1), F.col("since")).alias("head"),
                         F.substring("word", after + 1, F.char_length("word")).alias("tail"),
                         F.substring("word", F.col("since") + 1, after - F.col("since")).alias("middle"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Rows (word, near, near_n) for all words of ``vocabulary`` (word, n; words
    distinct, of two characters at least) that one edit turns into each other."""
    shorter = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1))
    placed = _halves(vocabulary.select("word", "n", shorter.alias("shorter")), F.lit(0), F.col("shorter"))
    while True:
        crowded = cut_lineage(placed.groupBy(*_PLACE).count().where(f"count > {PARTITION_WORDS} AND until - since > 1").drop("count"), "crowded-partitions")
        if crowded.isEmpty():
            break
        split = _halves(placed.join(crowded, list(_PLACE)).select("word", "n", "shorter", "since", "until"), F.col("since"), F.col("until"))
        placed = cut_lineage(placed.join(crowded, list(_PLACE), "left_anti").select(*split.columns).unionByName(split), "word-partitions")
    ordered = placed.repartition(*_PLACE).sortWithinPartitions(*_PLACE, "middle").select(*_PLACE, "middle", "n")
    return ordered.mapInArrow(_near_words, "word string, near string, near_n long").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root): the end of each chain of (word, form). Each step doubles
    the length followed, and forms grow fivefold along a chain, so steps are few."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return roots
        roots = moved.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word: word, n, n_near, form, form_n, root.

    Words are runs of Latin letters, A-Z made small, with ``LEAST_LENGTH``
    characters and ``LEAST_COUNT`` occurrences at least. To have variants of
    known origin, some runs of a document lose a letter first (``with_slip``).
    A word's form is its commonest near word, if that is ``COMMONER`` times as
    common; its root is the form at the end of the chain.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty
    texts hold no words, a null doc_id counts as an empty one, and repeated rows
    count each. An empty table gives an empty result.
    """
    counts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_count_words, "word string, n long")
    vocabulary = cut_lineage(counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT), "vocabulary")
    commonest = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), commonest.alias("best"))
    words = vocabulary.join(near, "word", "left")
    has_form = -F.col("best.less") >= COMMONER * F.col("n")
    words = cut_lineage(words.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.word")).alias("form"),
                                     F.when(has_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = _last_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

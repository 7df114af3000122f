"""Document fingerprints that are Merkle trees of sections, paragraphs and pieces.

A piece is some words of a line; a paragraph is a line; a section ends at an
empty line. The hash of a word or paragraph also says whether a piece or section
ends there, so an edit moves only the boundaries next to it. Every node is the hash of its children, and the root stands for the
whole text. Equal roots mean equal texts; where roots differ, following the
branches that differ leads to the edits.

A fingerprint is text: ``root/section:paragraph=pieces;paragraph=pieces/...``,
all in hexadecimal, six digits for a piece and eight for the nodes above.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.llm.words import utf8

#: Fewest and most words of a piece that doesn't end its line. Between them, one word in so many ends a piece.
PIECE_WORDS, PIECE_END = (4, 32), 5
#: One paragraph in so many ends its section.
SECTION_PARAGRAPHS = 8
#: Bytes of text whose neighbours are found together.
RANGE_BYTES = 16_000_000


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def word_pieces(words: list[bytes]) -> list[bytes]:
    """The words of a line, joined to pieces that end where their content says so."""
    pieces, start, (least, most) = [], 0, PIECE_WORDS
    for end in [k for k, word in enumerate(words, 1) if not crc32(word) % PIECE_END] + [len(words)]:
        while end - start > most:
            pieces.append(b" ".join(words[start:start + most]))
            start += most
        if end - start >= least or start < end == len(words):
            pieces.append(b" ".join(words[start:end]))
            start = end
    return pieces


def fingerprint(text: str) -> str:
    """The tree of one text; see the module's description."""
    sections, paragraphs, nodes = [], [], []

    def close() -> None:
        node = _digest(b"".join(nodes))
        sections.append((node, node.hex()[:8] + ":" + ";".join(paragraphs)))
        paragraphs.clear()
        nodes.clear()

    for line in utf8(text).split(b"\n"):
        pieces = [_digest(piece) for piece in word_pieces(line.split(b" "))]
        node = _digest(b"".join(pieces))
        nodes.append(node)
        paragraphs.append(node.hex()[:8] + "=" + "".join([p.hex()[:6] for p in pieces]))
        if not line or node[0] % SECTION_PARAGRAPHS == 0:
            close()
    if nodes:
        close()
    return "/".join([_digest(b"".join(n for n, _ in sections)).hex(), *(s for _, s in sections)])


def branches(print_: str) -> list[tuple[str, str, str]]:
    """(section, paragraph, piece) of every piece of a fingerprint, in order."""
    out = []
    for section in print_.split("/")[1:]:
        head, _, rest = section.partition(":")
        for paragraph in rest.split(";"):
            node, _, pieces = paragraph.partition("=")
            out += [(head, node, pieces[k:k + 6]) for k in range(0, len(pieces), 6)]
    return out


def edited_pieces(a: str, b: str) -> list[int]:
    """Numbers of the pieces of ``a`` that ``b`` lacks, found by following only
    branches that differ."""
    if a.split("/")[0] == b.split("/")[0]:
        return []
    sections, paragraphs, pieces = (set(level) for level in zip(*branches(b)))
    return [k for k, (section, paragraph, piece) in enumerate(branches(a)) if section not in sections and paragraph not in paragraphs and piece not in pieces]


def likeness(a: str, b: str) -> float:
    """Share of pieces that two fingerprints have in common: 1 for equal texts."""
    if a.split("/", 1)[0] == b.split("/", 1)[0]:
        return 1.0
    ours, theirs = (Counter(piece for *_, piece in branches(x)) for x in (a, b))
    shared = (ours & theirs).total() / max(ours.total(), theirs.total())
    return min(shared, 1 - 1e-9)


_ROWS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _ranged(starts: np.ndarray):
    """Give each row its id range; the first row of a range is also sent to the
    range before it (that of the first range to the last), as its neighbour."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            at = np.searchsorted(starts, ids, side="right") - 1
            first = np.flatnonzero(starts[at] == ids)
            rows = np.concatenate([np.arange(len(ids)), first])
            part = np.concatenate([at, (at[first] - 1) % len(starts)])
            packed = pa.array([zstandard.compress(utf8(t), 3) for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(np.arange(len(rows)) >= len(ids)), batch.column("doc_id").take(pa.array(rows)),
                                              packed.take(pa.array(rows))], ["part", "beyond", "doc_id", "packed"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the sorted rows; each is compared with the one after it."""
    last = None
    for batch in batches:
        out = []
        for part, beyond, doc_id, packed in zip(*(c.to_pylist() for c in batch.columns)):
            text = zstandard.decompress(packed).decode("utf-8", "surrogatepass")
            tree = fingerprint(text)
            if last and last[0] == part and not last[1]:
                _, _, before, old, old_tree = last
                half = len(old) // 2
                edited = old[:len(old) - half] + text[:half]
                edited_tree = fingerprint(edited)
                out.append((before, len(old), sha256(utf8(edited)).hexdigest(), old_tree, edited_tree, likeness(old_tree, edited_tree), likeness(old_tree, tree)))
            last = (part, beyond, doc_id, text, tree)
        if out:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], [c.split()[0] for c in _ROWS.split(", ")])


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edit of it, with their likeness.

    The edit replaces the last half of a text (rounded down) by as much of the
    start of the next text, by ascending doc_id; the first follows the last.
    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edit and to the next text).
    A null text is empty. Rows that repeat a doc_id follow each other. Rows
    without a doc_id are left out. Empty input gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    least, size = docs.agg(F.min("doc_id"), F.sum(F.octet_length("text"))).first()
    ranges = 1 + (size or 0) // RANGE_BYTES  # one id of eight bytes per range reaches the driver
    inner = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0] if ranges > 1 else []
    starts = np.unique([least if least is not None else 0, *(inner or [])])
    rows = docs.mapInArrow(_ranged(starts), "part long, beyond boolean, doc_id long, packed binary")
    order = ["part", "beyond", F.when(F.col("beyond") & (F.col("part") == len(starts) - 1), 0).otherwise(1), "doc_id", "packed"]
    return rows.repartition("part").sortWithinPartitions(*order).mapInArrow(_compare, _ROWS)

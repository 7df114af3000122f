"""Packing documents into training sequences, balanced by attention cost.

Documents become token ids and are cut into pieces of a sequence's length at
most. Pieces are dealt into groups of some megabytes by a hash. In each group
the largest pieces go first, each to the sequence of the least cost that has
room for it. The cost of a piece is linear plus quadratic in its length, as
attention looks at all pairs of its tokens. Pieces that fit nowhere whole are
cut to fill the room that is left, so only the last sequence of a group can
need padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE = 2048
END_OF_DOCUMENT = 1
#: Bytes of text that are packed together.
GROUP_BYTES = 6_000_000
#: Cost of a piece of n tokens: LINEAR * n + QUADRATIC * n * n.
LINEAR, QUADRATIC = 1.0, 1 / 2048

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


#: How byte-level tokenizers cut text before they merge: endings, words, numbers, signs, white space.
BYTE_LEVEL_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _fast_encoding(definition: dict) -> tiktoken.Encoding | None:
    """The same tokenizer for a faster library, if it is plain byte-level BPE
    whose ids rise in the order of its merges."""
    model, cut = definition["model"], definition["pre_tokenizer"] or {}
    options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if (model["type"], cut.get("type"), cut.get("use_regex", True), cut.get("add_prefix_space")) != ("BPE", "ByteLevel", True, False):
        return None
    if definition["normalizer"] or any(model.get(o) for o in options) or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in definition["added_tokens"]):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    # A vocabulary writes visible Latin-1 characters for their own bytes, and those from 256 on for the other bytes.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in definition["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class TokenIds:
    """Token ids of texts as little-endian 32-bit numbers."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.fast = _fast_encoding(json.loads(tokenizer))

    def of(self, text: str) -> bytes:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
            except ValueError:  # millions of spaces in a row are too much for its patterns
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _pieces(tokenizer) -> Callable[[Iterator], Iterator]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        tokens = TokenIds(tokenizer.value)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            out: dict = {name: [] for name in ("doc_id", "start", "length", "doc_tokens", "ids")}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokens.of(text or "") + end
                for start in range(0, len(ids), 4 * SEQUENCE):
                    piece = ids[start:start + 4 * SEQUENCE]
                    for name, value in zip(out, (doc_id, start // 4, len(piece) // 4, len(ids) // 4, piece)):
                        out[name].append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))
    return run


def assign(lengths: np.ndarray, capacity: int = SEQUENCE) -> list[tuple[int, int, int, int]]:
    """Places of pieces in sequences: (piece, from, length, sequence).

    ``lengths`` are 1 to ``capacity``, and there are as few sequences as can
    hold them all.
    """
    count = -(-int(lengths.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    places, left = [], []

    def put(piece: int, start: int, length: int, sequence: int) -> None:
        places.append((piece, start, length, sequence))
        room[sequence] -= length
        cost[sequence] += LINEAR * length + QUADRATIC * length * length

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        sequence = int(np.where(room >= length, cost, np.inf).argmin())
        if room[sequence] >= length:
            put(piece, 0, length, sequence)
        else:
            left.append(piece)
    for piece in left:
        start, length = 0, int(lengths[piece])
        while start < length:
            sequence = int(room.argmax())
            part = min(int(room[sequence]), length - start)
            put(piece, start, part, sequence)
            start += part
    return places


def _pack(table: pa.Table) -> pa.Table:
    """Pack one group. The order of its rows doesn't matter."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("length", "ascending")])
    piece, start, length, sequence = np.array(assign(table.column("length").to_numpy())).T
    order = np.argsort(sequence, kind="stable")
    piece, start, length, sequence = piece[order], start[order], length[order], sequence[order]
    ends = np.cumsum(length)
    first = np.searchsorted(sequence, sequence)  # the first piece of each sequence
    ids = table.column("ids").to_pylist()
    rows = table.take(pa.array(piece))
    return pa.table({
        "doc_id": rows.column("doc_id"), "start": pa.array(rows.column("start").to_numpy() + start), "length": pa.array(length),
        "doc_tokens": rows.column("doc_tokens"), "ids": pa.array([ids[p][4 * s:4 * (s + n)] for p, s, n in zip(piece, start, length)], pa.binary()),
        "sequence_id": pa.array((rows.column("bundle").to_numpy().astype(np.int64) << 32) + sequence), "offset": pa.array(ends - length - (ends - length)[first])})


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece: doc_id, start (tokens of its document before it),
    length, doc_tokens, ids (little-endian 32-bit), sequence_id and offset.

    ``docs`` needs doc_id and text; other columns are ignored. Each document
    ends with the id 1; a null text is only that. Rows that repeat a doc_id or
    have none are packed like any other. The tokenizer is a JSON file, by
    default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; only
    the driver needs to see it. Empty input gives an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Copies of a document mostly lie in different parts of the input; so they get to different groups.
    bundle = F.pmod(F.xxhash64("doc_id", "start", F.spark_partition_id()), F.lit(1 + size // GROUP_BYTES)).cast("int").alias("bundle")
    return docs.mapInArrow(_pieces(tokenizer), PIECE).select(bundle, "*").groupBy("bundle").applyInArrow(
        _pack, PIECE + ", sequence_id long, offset long")

"""Exact similarity join of documents on their sets of five-word shingles.

The universe of shingles is split into numbered segments by hash, so every set
falls apart into small subsets. Two sets that are alike enough differ in at most
``n / 4`` shingles, and each difference spoils one segment. With more segments than
that, some non-empty subset must be equal on both sides, so subsets are the keys
to meet by (the pigeonhole principle). The number of segments grows with the
size of the sets, in bands of doubling size.

1. Subsets: sets that share too few subsets with other sets have no partner
   and drop out. In most corpora that leaves only the real copies. Subsets are counted
   as packed entries of 8 bytes; only the sets that are left list theirs as rows.
2. Stars: each set is compared with the most connected one that it shares subsets
   with, which joins nearly all of a group of copies.
3. Lists that still hold several groups are searched, but each set chooses which: the
   shortest ones that leave no partner out. Where even these are long, the sets add
   their one-deletion neighbourhoods. A segment can then count once (equal subsets)
   or twice (subsets one deletion apart), and the cheapest choice is taken again.

Every link is confirmed on the full sets. No list is ever gathered whole: stars are
joins, and long lists are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.llm.components import connected_components
from seatrack.llm.words import LOWER_ASCII, map_batches, mix, shingle_hashes, utf8, word_hashes
from seatrack.session import cut_lineage

SHINGLE_WORDS = 5
#: Least similarity of a link, in per cent of the united sets. The bounds in
#: ``segment_groups`` (a quarter, a ninth) follow from it.
LEAST_PERCENT = 80
#: Rounds of comparing with the most connected set before lists are searched.
STAR_ROUNDS = 1
#: Sets whose shortest lists hold more members than this many times their shingles add
#: their one-deletion neighbourhoods.
LONG_LISTS = 4
#: Members of a list that one block holds on average.
BLOCK = 512
#: Places in the bitmap that marks wanted texts: so many for each text, up to 16 MB in all.
PLACES_PER_TEXT, MOST_PLACES = 16, 2**27
#: Bits of a subset's key that choose its bucket when subsets are first counted, those that
#: tell subsets of a bucket apart, and those for the number a set must share.
BUCKET_BITS, KEY_BITS, NEED_BITS = 11, 26, 6


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, ASCII capitals made small."""
    return np.unique(shingle_hashes(word_hashes(text.translate(LOWER_ASCII).split()), SHINGLE_WORDS))


def set_hash(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set, from a sum and an exclusive or of its members."""
    both = mix(shingles.sum(keepdims=True)) + mix(np.bitwise_xor.reduce(mix(shingles), keepdims=True))
    return int(mix(both).view(np.int64)[0])


class Split(NamedTuple):
    """One way a set falls into subsets: the differences a partner can have, the hashed
    shingles ordered by segment, and the start, number and key of each subset."""

    differences: int
    salt: np.uint64
    mixed: np.ndarray
    starts: np.ndarray
    numbers: np.ndarray
    keys: np.ndarray


def segment_groups(shingles: np.ndarray) -> Iterator[Split]:
    """The subsets of a set, once for each band in which it can meet a partner.

    A set of n shingles has partners of at most 1.25 n, and two sets of a and b
    differ in at most (a + b) / 9. So it meets larger ones in its own band and the
    largest of the band below there. If two partners have only empty segments in
    common, both have few non-empty ones, and both try another split of the universe.
    """
    size = len(shingles)
    own = size.bit_length() - 1
    for band in (own, own - 1):
        largest = 2 ** (band + 1) - 1  # of the smaller partners that meet here
        if band < 2 or 4 * size > 5 * largest:
            continue
        differences = size // 4 if band == own else (size + largest) // 9
        segments = -(-9 * (largest // 4 + 1) // 8)
        attempt = 0
        while True:
            salt = np.uint64((band << 8 | attempt) * 0x9E3779B97F4A7C15 & 2**64 - 1)
            mixed = mix(mix(shingles ^ salt))
            segment = (mixed >> np.uint64(33)) % np.uint64(segments)
            order = np.argsort(segment)
            mixed, segment = mixed[order], segment[order]
            starts = np.flatnonzero(np.diff(segment, prepend=segment[0] + np.uint64(1)))
            numbers = segment[starts]
            yield Split(differences, salt, mixed, starts, numbers, subset_key(np.add.reduceat(mixed, starts), numbers, salt))
            if len(numbers) > differences:
                break
            attempt += 1


def subset_key(sums: np.ndarray, numbers: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Key of the subset with this sum of hashes in a numbered segment."""
    return mix(sums ^ mix(numbers + salt)).view(np.int64)


_SETS = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64())])


def _sets(batch: dict) -> dict:
    """The size and id of each document's set, without an id if it is empty."""
    sets = [shingle_set(utf8(t)) for t in batch["text"]]
    return {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": list(map(len, sets)), "set_id": [set_hash(s) if len(s) else None for s in sets]}


_ENTRIES = pa.schema([("bucket", pa.int32()), ("entries", pa.binary())])


def _entries(batch: dict) -> dict:
    """The subsets of all sets, dealt over buckets by the first bits of their keys.

    An entry has 64 bits: ``KEY_BITS`` more of the key, 32 of the set's id, and the number
    of subsets that the set must share with a partner, as far as ``NEED_BITS`` can tell.
    Keys and ids that clash only make more subsets seem shared, so no partner is lost.
    """
    keys, owners, lengths = [np.empty(0, np.uint64)], [], []
    for text in batch["text"]:
        shingles = shingle_set(utf8(text))
        for split in segment_groups(shingles):
            short = np.sort(split.keys.view(np.uint64) >> np.uint64(64 - BUCKET_BITS - KEY_BITS))
            short = short[np.append(True, short[1:] != short[:-1])]
            need = min(max(1, len(short) - split.differences), 2**NEED_BITS - 1)
            keys.append(short)
            owners.append((set_hash(shingles) >> 32 & 2**32 - 1) << NEED_BITS | need)
            lengths.append(len(short))
    key = np.concatenate(keys)
    order = np.argsort(key)
    key, owner = key[order], np.repeat(np.array(owners, np.uint64), lengths)[order]
    buckets, starts = np.unique(key >> np.uint64(KEY_BITS), return_index=True)
    entries = key << np.uint64(64 - KEY_BITS) | owner
    return {"bucket": buckets.astype(np.int32), "entries": [entries[i:j].tobytes() for i, j in zip(starts, [*starts[1:], len(entries)])]}


def _repeated(bucket: pa.Table) -> pa.Table:
    """For the sets of a bucket, how many of their subsets (``n``) other documents have too."""
    entries = np.sort(np.concatenate([np.frombuffer(e.as_buffer(), np.uint64) for e in bucket["entries"]]))
    same = np.diff(entries >> np.uint64(64 - KEY_BITS)) == 0
    owners, n = np.unique(entries[np.append(same, False) | np.append(False, same)] & np.uint64(2**(64 - KEY_BITS) - 1), return_counts=True)
    return pa.table({"owner": owners.astype(np.int64), "n": n})


_SUBSETS = pa.schema([("set_id", pa.int64()), ("n_shingles", pa.int64()), ("part", pa.int32()), ("need", pa.int32()), ("keys", pa.list_(pa.int64()))])


def _subsets(batch: dict) -> dict:
    """A row per set and split with the keys of its subsets, ``need`` being how many it
    must share with a partner."""
    out: dict = {f.name: [] for f in _SUBSETS}
    for set_id, packed in zip(batch["set_id"], batch["packed"]):
        shingles = _unpacked(packed)
        for part, split in enumerate(segment_groups(shingles)):
            for name, value in zip(out, (set_id, len(shingles), part, max(1, len(split.keys) - split.differences), split.keys)):
                out[name].append(value)
    return out


_DEALT = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("sets", pa.binary()), ("parts", pa.binary())])


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The subsets of ``_subsets`` dealt over buckets by key, packed as whole columns."""
    for batch in batches:
        lengths = pc.list_value_length(batch["keys"]).to_numpy()
        keys = batch["keys"].flatten().to_numpy()
        bucket = (keys.view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        buckets, starts = np.unique(bucket[order], return_index=True)
        columns = [keys[order], np.repeat(batch["set_id"].to_numpy(), lengths)[order], np.repeat(batch["part"].to_numpy(), lengths)[order]]
        ends = [*starts[1:], len(keys)]
        yield pa.RecordBatch.from_arrays([pa.array(buckets), *(pa.array([c[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary()) for c in columns)], schema=_DEALT)


def _listed(bucket: pa.Table) -> pa.Table:
    """The subsets of a bucket that several sets have, with the ``length`` of their lists."""
    keys, sets, parts = (np.concatenate([np.frombuffer(e.as_buffer(), kind) for e in bucket[c]]) for c, kind in (("keys", np.int64), ("sets", np.int64), ("parts", np.int32)))
    order = np.lexsort((sets, keys))
    keys, sets, parts = keys[order], sets[order], parts[order]
    _, starts, lengths = np.unique(keys, return_index=True, return_counts=True)
    several = np.repeat(sets[starts] != sets[starts + lengths - 1], lengths)
    return pa.table({"key": keys[several], "set_id": sets[several], "part": parts[several], "length": np.repeat(lengths, lengths)[several]})


def sketch(shingles: np.ndarray) -> bytes:
    """A bit per hash bucket, set if the bucket holds an odd number of shingles. Bits
    that differ between two sketches never outnumber the differences of the sets."""
    bits = 2 ** (len(shingles).bit_length() + 1)
    return np.packbits(np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1 == 1).tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """A sketch brought to ``size`` bytes: that of the same set with fewer buckets."""
    found = np.frombuffer(sketch, np.uint8)
    while len(found) > size:
        found = found[:len(found) // 2] ^ found[len(found) // 2:]
    return found


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text_hash`` has its place marked in a bitmap of the wanted
    ones: all of these and few others, so that joins move few texts."""
    places = min(MOST_PLACES, 2 ** (PLACES_PER_TEXT * wanted.count()).bit_length())
    place = F.pmod("text_hash", F.lit(places))
    bucket, bit = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")
    bitmap = wanted.select(bucket, bit).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.expr("cast(conv(hex(substring(marks, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)")
    found = docs.select("*", bucket, bit).join(F.broadcast(bitmap), "bucket")
    return found.where(byte.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int))")) != 0).select(*docs.columns)


_PACKED = pa.schema([("set_id", pa.int64()), ("size", pa.int64()), ("sketch", pa.binary()), ("packed", pa.binary())])


def _packed(batch: dict) -> dict:
    sets = [shingle_set(utf8(t)) for t in batch["text"]]
    return {"set_id": batch["set_id"], "size": list(map(len, sets)), "sketch": list(map(sketch, sets)), "packed": [zstandard.compress(utf8(t), 3) for t in batch["text"]]}


@lru_cache(64)
def _unpacked(packed: bytes) -> np.ndarray:
    return shingle_set(zstandard.decompress(packed))


_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _possible(batch: dict) -> dict:
    """The pairs that sizes and sketches don't rule out."""
    found: dict = {"a": [], "b": []}
    for a, b, size_a, size_b, sketch_a, sketch_b in zip(*(batch[c] for c in ("a", "b", "size_a", "size_b", "sketch_a", "sketch_b"))):
        if 100 * min(size_a, size_b) >= LEAST_PERCENT * max(size_a, size_b):
            least = min(len(sketch_a), len(sketch_b))
            if 9 * int(np.bitwise_count(folded(sketch_a, least) ^ folded(sketch_b, least)).sum(dtype=np.int64)) <= size_a + size_b:
                found["a"].append(a)
                found["b"].append(b)
    return found


_LINKS = pa.schema([("src", pa.int64()), ("dst", pa.int64())])


def _confirmed(batch: dict) -> dict:
    found: dict = {"src": [], "dst": []}
    for a, b, packed_a, packed_b in zip(*(batch[c] for c in ("a", "b", "packed_a", "packed_b"))):
        one, two = _unpacked(packed_a), _unpacked(packed_b)
        shared = len(np.intersect1d(one, two, assume_unique=True))
        if 100 * shared >= LEAST_PERCENT * (len(one) + len(two) - shared):
            found["src"].append(a)
            found["dst"].append(b)
    return found


def _confirm(pairs: DataFrame, packed: DataFrame, name: str) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets are alike, as links. Texts go only to
    the pairs that the much smaller sketches leave."""
    def with_sides(rows: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            rows = rows.join(sets.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return rows

    possible = cut_lineage(with_sides(pairs, packed, "size", "sketch").mapInArrow(map_batches(_PAIRS, _possible), "a long, b long"), "possible-pairs")
    wanted = cut_lineage(possible.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "paired-sets")
    texts = packed.select("set_id", "packed").join(wanted, "set_id", "left_semi")
    return cut_lineage(with_sides(possible, texts, "packed").mapInArrow(map_batches(_LINKS, _confirmed), "src long, dst long"), name)


def _open_members(members: DataFrame, splits: DataFrame) -> DataFrame:
    """The rows of ``members`` (key, set_id, part, component) that can still lead to
    links between components: lists that hold several, of sets that are in enough of
    them."""
    lists = cut_lineage(members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("length"))
                        .where("low < high").select("key", "length"), "open-lists")
    return _able_members(members.select("key", "set_id", "part", "component").join(lists, "key"), splits)


def _able_members(members: DataFrame, splits: DataFrame) -> DataFrame:
    """The rows of ``members`` whose sets are in enough lists. ``length`` is that of the
    list, ``place`` its rank among the set's lists, shortest first, ``open`` the number of
    these and ``connected`` the sum of their lengths."""
    own = Window.partitionBy("set_id", "part")
    placed = members.join(splits, ["set_id", "part"]).select(
        "*", F.count("*").over(own).alias("open"), F.sum("length").over(own).alias("connected"), F.row_number().over(own.orderBy("length", "key")).alias("place"))
    return cut_lineage(placed.where("open >= need"), "members")


def _stars(members: DataFrame) -> DataFrame:
    """For each set, the set that is the most connected one in most of its lists."""
    first = F.max(F.struct("connected", "set_id", "component")).alias("first")
    firsts = cut_lineage(members.groupBy("key").agg(first).select("key", F.col("first.set_id").alias("a"), F.col("first.component").alias("a_component")), "stars")
    pairs = members.join(firsts, "key").where("component != a_component").groupBy("set_id", "a").count()
    return pairs.groupBy(F.col("set_id").alias("b")).agg(F.max(F.struct("count", "a")).alias("most")).select("most.a", "b")


def _regrouped(members: DataFrame, groups: DataFrame, splits: DataFrame) -> DataFrame:
    """The members still open once the components are those of ``groups``."""
    placed = members.drop("component").join(groups, members["set_id"] == groups["node"], "left").withColumn("component", F.coalesce("component", "set_id"))
    return _open_members(placed, splits)


def _listed_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs from the shortest lists that leave no partner out, and the sets
    (set_id, component, n_shingles) whose shortest lists are too long for that.

    Partners share ``need`` lists at least, so all but ``need - 1`` have to be searched.
    """
    chosen = members.where("place <= open - need + 1").select("key", "set_id", "component", "length", "n_shingles")
    crowded = cut_lineage(chosen.groupBy("set_id", "component", "n_shingles").agg(F.sum("length").alias("cost"))
                          .where(F.col("cost") > LONG_LISTS * F.col("n_shingles")).drop("cost"), "crowded-sets")
    other = members.select("key", F.col("set_id").alias("other"), F.col("component").alias("other_component"))
    pairs = chosen.join(crowded, "set_id", "left_anti").join(other, "key").where("component != other_component")
    return pairs.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct(), crowded


_SEGMENTS = pa.schema([("set_id", pa.int64()), ("part", pa.int32()), ("take", pa.int32()), ("segment", pa.int32()), ("keys", pa.list_(pa.int64()))])


def _neighbourhoods(batch: dict) -> dict:
    """A row per non-empty segment: the key of its subset, then those of the subset
    less one shingle each. ``take`` is how much the chosen segments must count."""
    out: dict = {f.name: [] for f in _SEGMENTS}
    for set_id, packed in zip(batch["set_id"], batch["packed"]):
        for part, split in enumerate(segment_groups(_unpacked(packed))):
            for number, key, own in zip(split.numbers, split.keys, np.split(split.mixed, split.starts[1:])):
                less = subset_key(own.sum() - own, np.full(len(own), number), split.salt) if len(own) > 1 else []
                for name, value in zip(out, (set_id, part, split.differences + 1 if len(split.numbers) > split.differences else 0, int(number), [key, *less])):
                    out[name].append(value)
    return out


_BLOCK_COLUMNS = ("key", "low", "high")


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different components in each two blocks of a list that the sketches
    don't rule out. Rows come sorted by list and blocks."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (_, low, high), members in groupby(rows, itemgetter(0, 1, 2)):
        pieces, ids, components, sizes, sketches = zip(*(member[3:] for member in members))
        least = min(map(len, sketches))
        sketches = np.array([folded(s, least) for s in sketches])
        pieces, ids, components, sizes = map(np.array, (pieces, ids, components, sizes))
        right = np.flatnonzero(pieces == high)
        for i in np.flatnonzero(pieces == low):
            differ = np.bitwise_count(sketches[right] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            near = (components[right] != components[i]) & (9 * differ <= sizes[right] + sizes[i]) & ((ids[right] > ids[i]) | (low != high))
            if near.any():
                other = ids[right[near]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(other, ids[i])), pa.array(np.maximum(other, ids[i]))], schema=_PAIRS)


def _crowded_pairs(left: DataFrame, packed: DataFrame) -> DataFrame:
    """Candidate pairs among sets (set_id, component, n_shingles) with long lists, from
    their one-deletion neighbourhoods."""
    segments = cut_lineage(packed.join(left, "set_id", "left_semi").mapInArrow(
        map_batches(_SEGMENTS, _neighbourhoods), "set_id long, part int, take int, segment int, keys array<long>"), "neighbourhoods")

    keys = segments.select("set_id", "part", "take", "segment", F.posexplode("keys").alias("deletion", "key"))
    listed = keys.select("key", "set_id").distinct().join(left, "set_id")
    lists = cut_lineage(listed.groupBy("key").agg(F.count("*").alias("length"), F.min("component").alias("low"), F.max("component").alias("high"))
                        .where("low < high").select("key", "length"), "lists")

    costs = keys.where("take > 0").join(lists, "key", "left").groupBy("set_id", "part", "take", "segment").agg(
        F.coalesce(F.sum(F.when(F.col("deletion") == 0, F.col("length"))), F.lit(0)).alias("equal"),
        F.coalesce(F.sum(F.when(F.col("deletion") > 0, F.col("length"))), F.lit(0)).alias("deleted"), F.max("deletion").alias("deletions"))
    once = F.struct(F.col("equal").alias("cost"), F.lit(0).alias("deletions"))
    twice = F.struct(F.greatest("equal", "deleted").alias("cost"), F.col("deletions"))
    choices = costs.select("set_id", "part", "take", "segment", F.explode(F.when(F.col("deletions") > 0, F.array(once, twice)).otherwise(F.array(once))).alias("way"))
    cheapest = Window.partitionBy("set_id", "part").orderBy("way.cost", "segment", "way.deletions")
    chosen = (choices.withColumn("place", F.row_number().over(cheapest)).where("place <= take AND way.cost > 0")
              .groupBy("set_id", "part", "segment").agg(F.max("way.deletions").alias("upto")))
    searched = keys.join(chosen, ["set_id", "part", "segment"]).where("deletion <= upto").select("key").distinct().join(lists, "key")
    searched = cut_lineage(searched.withColumn("pieces", F.ceil(F.col("length") / BLOCK).cast("int")), "searched-lists")

    entries = listed.join(searched, "key").join(packed.select("set_id", "size", "sketch"), "set_id")
    blocks = (entries.withColumn("piece", F.pmod(F.xxhash64("set_id"), "pieces").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
              .select("key", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"), "piece", "set_id", "component", "size", "sketch"))
    return (blocks.repartition(*_BLOCK_COLUMNS).sortWithinPartitions(*_BLOCK_COLUMNS)
            .mapInArrow(_block_pairs, "a long, b long").distinct())


def shingle_join_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents are linked if their shingle sets are ``LEAST_PERCENT`` alike;
    ``component_id`` is the least doc_id reachable by links, the own one included.

    ``docs`` needs doc_id (long) and text (string); other columns are ignored. Texts
    that are null or have no word have no shingles and no links; a text under five
    words is one shingle. Rows without a doc_id are left out. Rows that repeat a
    doc_id are one document with all their links. Sets count as equal if two
    64-bit hashes agree. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    whole = cut_lineage(docs.mapInArrow(map_batches(_SETS, _sets), "doc_id long, text_hash long, n_shingles long, set_id long"), "sets")

    shared = (docs.select("text").mapInArrow(map_batches(_ENTRIES, _entries), "bucket int, entries binary")
              .groupBy("bucket").applyInArrow(_repeated, "owner long, n long").groupBy("owner").agg(F.sum("n").alias("n")))
    able = cut_lineage(shared.where(F.col("n") >= F.col("owner").bitwiseAND(2**NEED_BITS - 1)).select(F.shiftright("owner", NEED_BITS).alias("half")), "sharing-sets")
    chosen = cut_lineage(whole.withColumn("half", F.shiftrightunsigned("set_id", 32)).join(able, "half", "left_semi").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("of"))
                         .select("set_id", "of.doc_id", "of.text_hash"), "texts-wanted")
    packed = cut_lineage(_marked(docs, chosen).join(chosen, ["doc_id", "text_hash"]).dropDuplicates(["set_id"]).select("set_id", "text")
                         .mapInArrow(map_batches(_PACKED, _packed), "set_id long, size long, sketch binary, packed binary"), "texts")

    subsets = cut_lineage(packed.select("set_id", "packed").mapInArrow(map_batches(_SUBSETS, _subsets), "set_id long, n_shingles long, part int, need int, keys array<long>"), "subsets")
    splits = subsets.drop("keys")
    lists = subsets.select("set_id", "part", "keys").mapInArrow(_dealt, "bucket int, keys binary, sets binary, parts binary").groupBy("bucket").applyInArrow(_listed, "key long, set_id long, part int, length long")
    members = _able_members(lists.withColumn("component", F.col("set_id")), splits)

    same_document = whole.where("set_id IS NOT NULL").groupBy("doc_id").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    own = whole.join(cut_lineage(same_document, "repeated-documents"), "doc_id").where("set_id > low").select(F.col("set_id").alias("src"), F.col("low").alias("dst"))
    links = cut_lineage(own, "links")
    for _ in range(STAR_ROUNDS):
        groups = connected_components(links.unionByName(_confirm(_stars(members), packed, "star-links")))
        members = _regrouped(members, groups, splits)
        links = groups.select(F.col("node").alias("src"), F.col("component").alias("dst"))  # the same groups, in fewer steps
    listed, crowded = _listed_pairs(members)
    links = links.unionByName(_confirm(listed, packed, "listed-links"))
    if not crowded.isEmpty():
        links = links.unionByName(_confirm(_crowded_pairs(crowded, packed), packed, "crowded-links"))

    groups = connected_components(links)
    placed = whole.join(groups, whole["set_id"] == groups["node"], "left").select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    placed = cut_lineage(placed, "placed")
    least = cut_lineage(placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least")), "least-documents")
    return (placed.join(least, "component", "left").groupBy("doc_id")
            .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("least", "doc_id")).alias("component_id")))

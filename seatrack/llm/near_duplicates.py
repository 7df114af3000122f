"""Near-duplicate documents by MinHash.

Every document is the set of its five-word shingles. Many universal hashes of
the set are reduced to their minima (the signature); runs of four minima form
bands, and documents that agree on a whole band are candidates. A candidate
pair is a link if its signatures don't rule it out and its full shingle sets
are similar enough. Linked documents form groups by connected components.

How it stays linear in large groups of copies:

* Texts with equal shingle sets become one representative first.
* In each band bucket every member is compared with the least member only.
  That already joins nearly all of a group of copies.
* Only buckets that still hold more than one component are compared in full,
  in blocks of bounded size, leaving out blocks of one and the same component.
  So no link is lost, and no group ever meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.llm.components import connected_components
from seatrack.llm.words import LOWER_ASCII, map_batches, mix, shingle_hashes, utf8, word_hashes
from seatrack.session import cut_lineage

SHINGLE_WORDS = 5
#: Least similarity of a link, in per cent of the united shingle sets.
LEAST_PERCENT = 75
#: 32 bands of 4 minima miss a pair at 75% once in 200,000; pairs above it far less.
BANDS, ROWS = 32, 4
#: A signature share below this rules a pair out: five standard deviations under 75%.
LEAST_SHARE = 0.56
#: Members of a bucket that one block holds at most, on average.
BLOCK = 512

_RANDOM = np.random.default_rng(20)
_A = (_RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1))
_B = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, ASCII capitals made small."""
    return np.unique(shingle_hashes(word_hashes(text.translate(LOWER_ASCII).split()), SHINGLE_WORDS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash a * x + b over the shingles."""
    values = mix(shingles).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 256):  # small enough to stay in the processor's cache
        np.minimum(least, (values[at:at + 256] * _A + _B).min(axis=1), out=least)
    return least


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mix((keys + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ column)
    return keys.view(np.int64)


_MARKS = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("set_sum", pa.int64()), ("set_xor", pa.int64()),
                    ("bands", pa.list_(pa.int64()))])


def _marks(batch: dict) -> dict:
    out = {f.name: [] for f in _MARKS} | {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]}
    for text in batch["text"]:
        shingles = shingle_set(utf8(text))
        out["n_shingles"].append(len(shingles))
        out["set_sum"].append(int(shingles.sum().view(np.int64)) if len(shingles) else 0)
        out["set_xor"].append(int(np.bitwise_xor.reduce(mix(shingles)).view(np.int64)) if len(shingles) else 0)
        out["bands"].append(band_keys(signature(shingles)) if len(shingles) else None)
    return out


_PACKED = pa.schema([("doc", pa.int64()), ("minima", pa.binary()), ("packed", pa.binary())])


def _packed(batch: dict) -> dict:
    texts = [utf8(t) for t in batch["text"]]
    return {"doc": batch["doc"], "minima": [signature(shingle_set(t)).tobytes() for t in texts],
            "packed": [zstandard.compress(t, 3) for t in texts]}


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= LEAST_PERCENT * (len(a) + len(b) - shared)


_LINKS = pa.schema([("src", pa.int64()), ("dst", pa.int64())])


def _confirmed(batch: dict) -> dict:
    """Pairs of a batch that the signatures allow and the full sets confirm."""
    found: dict = {"src": [], "dst": []}
    for a, b, sig_a, sig_b, text_a, text_b in zip(*(batch[c] for c in ("a", "b", "minima_a", "minima_b", "packed_a", "packed_b"))):
        if np.mean(np.frombuffer(sig_a, np.uint32) == np.frombuffer(sig_b, np.uint32)) >= LEAST_SHARE:
            if similar(*(shingle_set(zstandard.decompress(t)) for t in (text_a, text_b))):
                found["src"].append(b)
                found["dst"].append(a)
    return found


def _block_links(table: pa.Table) -> pa.Table:
    """Links between different components in one pair of blocks of one bucket.

    A pair is judged only in the first band it shares, so that many shared
    bands don't repeat the work; a pair already joined here is left out.
    """
    rows = table.to_pydict()
    minima = np.frombuffer(b"".join(rows["minima"]), np.uint32).reshape(-1, BANDS * ROWS)
    keys = np.array([band_keys(m) for m in minima])
    band = int(np.flatnonzero(keys[0] == rows["bucket"][0])[0])
    left, right = (np.flatnonzero([s in (side, "both") for s in rows["side"]]) for side in ("left", "right"))
    group = np.array(rows["component"])
    sets: dict[int, np.ndarray] = {}
    found: dict = {"src": [], "dst": []}

    def full(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingle_set(zstandard.decompress(rows["packed"][i]))
        return sets[i]

    for i in left:
        share = np.mean(minima[right] == minima[i], axis=1)
        earlier = (keys[right, :band] == keys[i, :band]).any(axis=1)
        for j in right[(share >= LEAST_SHARE) & ~earlier]:
            if group[i] != group[j] and similar(full(i), full(j)):
                found["src"].append(max(rows["doc"][i], rows["doc"][j]))
                found["dst"].append(min(rows["doc"][i], rows["doc"][j]))
                group[group == group[i]] = group[j]
    return pa.table(found, schema=_LINKS)


def _blocks(members: DataFrame) -> DataFrame:
    """Pairs of blocks to compare, with their members, from (bucket, doc, component).

    A component with more than a block's worth of members in a bucket gets
    blocks of its own; the others share mixed blocks. Blocks of one and the
    same component need no comparison.
    """
    sizes = cut_lineage(members.groupBy("bucket", "component").agg(F.count("*").alias("size")), "sizes")
    mixed = (sizes.groupBy("bucket").agg(F.count("*").alias("components"), F.sum(F.when(F.col("size") <= BLOCK, F.col("size")).otherwise(0)).alias("pool"))
             .where("components > 1"))
    large = F.col("size") > BLOCK
    pieces = F.ceil(F.when(large, F.col("size")).otherwise(F.col("pool")) / BLOCK)
    placed = (members.join(sizes, ["bucket", "component"]).join(mixed, "bucket")
              .withColumn("own", F.when(large, F.col("component")).otherwise(F.lit(-1)))
              .withColumn("piece", F.pmod(F.xxhash64(F.when(large, F.col("doc")).otherwise(F.col("component"))), pieces)))
    parts = placed.select("bucket", "own", "piece").distinct()
    other = parts.select("bucket", F.col("own").alias("own2"), F.col("piece").alias("piece2"))
    pairs = (parts.join(other, "bucket").where("struct(own, piece) <= struct(own2, piece2) AND NOT (own = own2 AND own >= 0)")
             .withColumn("task", F.xxhash64("bucket", "own", "piece", "own2", "piece2")))
    same = (F.col("own") == F.col("own2")) & (F.col("piece") == F.col("piece2"))
    sides = pairs.select("bucket", "own", "piece", "task", F.when(same, "both").otherwise("left").alias("side")).unionByName(
        pairs.where(~same).select("bucket", F.col("own2").alias("own"), F.col("piece2").alias("piece"), "task", F.lit("right").alias("side")))
    return placed.select("bucket", "own", "piece", "doc", "component").join(sides, ["bucket", "own", "piece"])


def _texts_of_one_document(marks: DataFrame, classes: DataFrame, same_set: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """``classes`` with a node id each, and links between the classes of every
    doc_id that has several texts, or None if no doc_id has.

    A class is named by its least doc_id. Where that has several texts, a hash
    of the doc_id and the text tells its classes apart.
    """
    marks = marks.where("n_shingles > 0").select("doc_id", *same_set)
    shape = F.struct(*same_set)
    several = cut_lineage(marks.groupBy("doc_id").agg(F.min(shape).alias("a"), F.max(shape).alias("b")).where("a != b").select("doc_id"), "several-texts")
    if several.isEmpty():
        return classes.withColumn("doc", F.col("first")), None
    named = several.select(F.col("doc_id").alias("first"), F.lit(True).alias("several"))
    own = F.xxhash64("first", "text_hash").bitwiseAND(F.lit(2**63 - 1))
    classes = cut_lineage(classes.join(named, "first", "left").withColumn("doc", F.when(F.col("several"), own).otherwise(F.col("first"))).drop("several"), "classes")
    nodes = cut_lineage(marks.join(several, "doc_id", "left_semi").join(classes.select(*same_set, "doc"), same_set).select("doc_id", "doc").distinct(), "nodes")
    least = cut_lineage(nodes.groupBy("doc_id").agg(F.min("doc").alias("dst")), "least-nodes")
    return classes, nodes.join(least, "doc_id").where("doc != dst").select(F.col("doc").alias("src"), "dst")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` needs doc_id (long) and text (string); other columns are ignored.
    ``component_id`` is the least doc_id linked directly or through others, and
    ``kept`` marks that document. Texts that are null or have no word have no
    shingles and are linked with nothing; a text under five words is one
    shingle. Rows without a doc_id are left out. Rows that repeat a doc_id are
    one document, judged by all its texts. Empty input gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    marks = cut_lineage(docs.mapInArrow(map_batches(_MARKS, _marks), "doc_id long, text_hash long, n_shingles long, set_sum long, set_xor long, bands array<long>"), "minhash")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = cut_lineage(marks.where("n_shingles > 0").groupBy(*same_set).agg(F.min(F.struct("doc_id", "text_hash")).alias("least"), F.first("bands").alias("bands"))
                          .select(*same_set, F.col("least.doc_id").alias("first"), "least.text_hash", "bands"), "copies")
    classes, own_links = _texts_of_one_document(marks, classes, same_set)

    rows = classes.select("doc", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most").drop("most")
    members = cut_lineage(rows.join(cut_lineage(shared, "shared"), "bucket"), "buckets")

    wanted = classes.select("doc", F.col("first").alias("doc_id"), "text_hash").join(members.select("doc").distinct(), "doc", "left_semi")
    texts = docs.join(wanted, ["doc_id", "text_hash"]).select("doc", "text")
    packed = cut_lineage(texts.mapInArrow(map_batches(_PACKED, _packed), "doc long, minima binary, packed binary").dropDuplicates(["doc"]), "candidates")

    def side(name: str) -> DataFrame:
        return packed.select(F.col("doc").alias(name), F.col("minima").alias(f"minima_{name}"), F.col("packed").alias(f"packed_{name}"))

    stars = members.where("doc != least").select(F.col("least").alias("a"), F.col("doc").alias("b")).distinct()
    links = cut_lineage(stars.join(side("a"), "a").join(side("b"), "b").mapInArrow(map_batches(_LINKS, _confirmed), "src long, dst long"), "star-links")
    if own_links is not None:
        links = links.unionByName(own_links)
    groups = connected_components(links)

    members = members.join(groups, members["doc"] == groups["node"], "left").select("bucket", "doc", F.coalesce("component", "doc").alias("component"))
    rest = _blocks(cut_lineage(members, "members")).join(packed, "doc")
    more = cut_lineage(rest.groupBy("task").applyInArrow(_block_links, "src long, dst long"), "block-links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    by_class = classes.join(groups, classes["doc"] == groups["node"], "left").select(*same_set, "first", F.coalesce("component", "doc").alias("group"))
    if own_links is not None:  # the least node need not be the least doc_id then
        by_class = cut_lineage(by_class, "groups")
        least = cut_lineage(by_class.groupBy("group").agg(F.min("first").alias("least")), "least-documents")
        by_class = by_class.join(least, "group").withColumn("group", F.col("least"))
    by_class = by_class.select(*same_set, "group")
    return (marks.select("doc_id", *same_set).join(by_class, same_set, "left")
            .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("group", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that a near-duplicate with a smaller doc_id
    stands for. Rows without a doc_id stay; all columns stay as they are."""
    dropped = near_duplicate_groups(docs).where("NOT kept").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["__dropped"], "left_anti")

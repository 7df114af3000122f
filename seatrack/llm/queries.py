"""Ready-made corpus queries, each a function of (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.llm.centroids import cluster_vectors
from seatrack.llm.divergence import quality_verdicts
from seatrack.llm.factorisation import score_documents
from seatrack.llm.merkle import neighbour_fingerprints
from seatrack.llm.mixing import mix_plan
from seatrack.llm.near_duplicates import near_duplicate_groups
from seatrack.llm.packing import pack_documents
from seatrack.llm.repeated_text import repeated_text_report
from seatrack.llm.sharding import balanced_shards
from seatrack.llm.shingle_join import shingle_join_groups
from seatrack.llm.spelling import spelling_variants
from seatrack.llm.warc import archive_round_trip
from seatrack.llm.wrappers import main_texts
from seatrack.plans.common import load


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one stands for it."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 200 bytes that occur twice are cut."""
    return repeated_text_report(load(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mix_plan(load(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = load(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = balanced_shards(rows, 16, size="size", group="text_hash", row="doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(load(spark, data_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like running text of some language of the corpus."""
    return quality_verdicts(load(spark, data_dir, "documents"))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents, compared with an edit and a neighbour."""
    return neighbour_fingerprints(load(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives and read back, one row per capture."""
    captures = archive_round_trip(load(spark, data_dir, "pages"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(load(spark, data_dir, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    return score_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable embedding vector."""
    return cluster_vectors(load(spark, data_dir, "embeddings"))


def spelling_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of the corpus with their usual forms."""
    return spelling_variants(load(spark, data_dir, "documents")).select("word", "form", "root", "n", "n_near", "form_n")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents whose shingle sets are 80% alike, for every document."""
    return shingle_join_groups(load(spark, data_dir, "documents"))

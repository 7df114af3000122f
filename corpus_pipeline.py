"""A training corpus from raw documents, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns what it keeps. Between stages the documents
are written to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatrack.llm.factorisation import keep_good_documents
from seatrack.llm.mixing import mix_documents
from seatrack.llm.near_duplicates import drop_near_duplicates
from seatrack.llm.packing import pack_documents
from seatrack.llm.repeated_text import remove_repeated_text
from seatrack.plans.common import load
from seatrack.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_documents(docs, load(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long strings that still occur more than once."""
    return remove_repeated_text(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from all sources by weight, some of them twice."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_copies),
    ("repeated text", cut_repeats),
    ("source mix", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

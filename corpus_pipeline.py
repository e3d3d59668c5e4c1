"""From raw documents to training tokens: filter, deduplicate, clean, mix, encode.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)``, where
``docs`` is what the stage before it kept and ``folder`` holds the tables the
documents came from.  All stages but the last return the columns of ``docs``.
``run`` applies them to the folder's ``documents``; every stage's result is
written to the shared scratch folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.llm import byte_pairs, line_quality, near_duplicates, queries, secret_scan
from cadastral.llm.frames import stored, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and boilerplate lines from the others."""
    return line_quality.cleaned(docs, line_quality.line_quality(docs, host=F.col("source")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, also where ids are null or repeated."""
    return near_duplicates.one_of_each_group(docs, shingle=3, distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials and random strings by their kind; every document stays."""
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that languages and sources hold tokens by their target weights, none twice."""
    return queries.mixed(docs, max_epochs=1.0, epoch=None)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: ``doc_id, n_tokens, ids`` (little-endian 32-bit integers)."""
    ranks = byte_pairs.read_ranks(byte_pairs.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.byte_pairs(docs, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

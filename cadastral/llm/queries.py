"""The operators applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.llm import (byte_pairs, collocations, disclosure, lexical_search, line_quality, mixing, near_duplicates,
                           nearest, page_text, repeated_lines, repeated_passages, secret_scan, token_files)
from cadastral.llm.frames import table
from cadastral.session import scratch_path

# Languages by their share of the training mix; others weigh 1 like the rarest here.
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict for every document."""
    return (line_quality.line_quality(table(spark, folder, "documents"), host=F.col("source"))
            .drop("text_hash"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=2)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    return secret_scan.secret_scan(table(spark, folder, "documents"))


def mixed(docs: DataFrame, max_epochs: float, epoch: str | None = "epoch") -> DataFrame:
    """``docs`` mixed by source family, language and source.

    A source's family is its name up to the first digit (``web12``: ``web``).
    Four bytes of text count as one token."""
    levels = {"domain": F.regexp_extract("source", r"^([^0-9]*)", 1), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(docs, levels, {"lang": LANGUAGE_WEIGHTS}, tokens=F.ceil(F.octet_length("text") / 4),
                              budget_share=0.8, max_epochs=max_epochs, epoch=epoch)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the training mix, once per pass that reached them."""
    return mixed(table(spark, folder, "documents"), max_epochs=2.0)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document by the multilingual vocabulary, as counts and digests, with the decoded text's."""
    ranks = byte_pairs.read_ranks(byte_pairs.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.byte_pairs(table(spark, folder, "documents"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the terms that reveal it."""
    return disclosure.disclosure_scan(table(spark, folder, "documents")).drop("text_hash")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches for every hundredth embedding among all others."""
    return nearest.nearest(table(spark, folder, "embeddings"), is_query=F.col("vec_id") % 100 == 0, k=10)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page and its length."""
    return page_text.page_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in compressed token files, as read back from them."""
    with open(byte_pairs.vocabulary_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), tokenizer, path, end_id=2)
    return token_files.read_tokens(spark, path).drop("ids")


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte passages that earlier documents have."""
    return (repeated_passages.remove_repeated_passages(table(spark, folder, "documents"), length=50)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def document_unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that a later document has, where three or more share them."""
    return (repeated_lines.remove_repeated_lines(table(spark, folder, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest two- and three-word phrases of each language."""
    return collocations.collocations(table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item in their terms."""
    return lexical_search.lexical_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

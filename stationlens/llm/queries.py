"""The operators applied to the tables of an archive folder.

Each function takes ``(spark, root)``; ``root`` holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet``, ``embeddings.parquet`` and
``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm import (decontamination, languages, mixing, near_duplicates, page_text, personal_data, set_join,
                             substrings, topk, toxicity)
from stationlens.llm.storage import read_table


def _part(parts: int):
    """A number from 0 that splits documents for learning and testing."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items, also with other values."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best partners of every hundredth vector."""
    return topk.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document remains without passages of earlier ones."""
    found = substrings.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _part(4) == 2
    found = languages.identify(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = _part(5) == 0
    model = toxicity.learn(docs.where(~held_out), read_table(spark, root, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes of each document, and the
    shards (``draws``) that its copies go to."""
    return mixing.plan_mix(read_table(spark, root, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken", "draws")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), width=2, percent=80)


def documents_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts, places and their digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return personal_data.mark_personal_data(docs).drop("text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return page_text.extract(pages, page_text.learn(pages)).drop("html")


def alike_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, exactly."""
    return set_join.jaccard_groups(read_table(spark, root, "documents"), width=4, percent=85)

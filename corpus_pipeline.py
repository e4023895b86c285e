"""Prepares a corpus for training, stage by stage.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last one returns the finished mix.  ``run`` writes
every stage as Parquet in the shared folder and reads it again.

Columns that the corpus has besides those of documents stay as they are, also
if an operator has results of the same name.  Null and empty texts go in the
first stage, texts of any length are read whole, repeated rows count as near
duplicates, and an empty corpus gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm import decontamination, languages, mixing, near_duplicates, personal_data
from stationlens.llm.storage import read_table, stored


def _set_aside(docs: DataFrame, used: tuple[str, ...]) -> DataFrame:
    """``docs`` with all columns but ``used`` renamed, so that none is replaced."""
    return docs.select(*(c if c in used else F.col(c).alias(f"__own_{c}") for c in docs.columns))


def _restored(docs: DataFrame, used: tuple[str, ...]) -> list[Column]:
    """The columns of ``docs`` after :func:`_set_aside`."""
    return [F.col(c) if c in used else F.col(f"__own_{c}").alias(c) for c in docs.columns]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and fills in languages not given.

    They stay null if no document has one to learn from.
    """
    used = ("doc_id", "text", "lang")
    found = languages.identify(_set_aside(docs, used), docs.select("doc_id", "text", "lang"))
    known = F.when(F.col("lang_pred") != languages.UNDETERMINED, F.col("lang_pred"))
    return found.where(languages.has_letter(F.col("text"))).withColumn("lang", F.coalesce("lang", known)).select(_restored(docs, used))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates (five-word shingles)."""
    found = near_duplicates.near_duplicates(docs, width=5, percent=80)
    return docs.join(found.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark questions, also with other values."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    used = ("doc_id", "text")
    return (personal_data.mark_personal_data(_set_aside(docs, used), redacted=True).select(_restored(docs, used))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources to their weights, in shuffled shards.

    Adds the mix's ``size, source_size, target, copy`` and ``shard``, except
    for those that the corpus has columns of its own for."""
    used = ("doc_id", "text", "source")
    mixed = mixing.shuffled(mixing.plan_mix(_set_aside(docs, used)))
    added = [c for c in mixed.columns if c not in (*used, *docs.columns) and not c.startswith("__own_")]
    return mixed.select(*_restored(docs, used), *added)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data redaction", redact_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs

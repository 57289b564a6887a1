"""From raw documents to token files: rules, near copies, benchmark leaks, mixing, tokens.

Each stage reads what the stage before it kept. Stages hand over Parquet tables with the columns of
``documents``, so a run can be taken up after any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelfold.llm import decontaminate, jaccard_join, quality_rules, source_mix, token_files
from pixelfold.llm.common import saved, table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return jaccard_join.keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's weight asks for."""
    return source_mix.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files; place, length and checksum of every document in them."""
    return token_files.stored_tokens(docs)


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", mixing),
    ("token files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus/" + name.replace(" ", "-"))
    return docs

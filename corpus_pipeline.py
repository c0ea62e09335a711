"""Clean a document corpus for training: known languages, no copies, no benchmark items, balanced sources.

Each stage reads what the stage before it kept and returns it less what the
stage removes; the last one repeats documents to balance their sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bundlelake.llm.decontamination import drop_contaminated
from bundlelake.llm.exact_dedup import drop_exact_duplicates
from bundlelake.llm.language_id import keep_known_languages
from bundlelake.llm.simhash_dedup import drop_near_duplicates
from bundlelake.llm.source_mixing import mix_sources
from bundlelake.llm.storage import read_table, saved


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled documents show."""
    return keep_known_languages(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that all sources have the same weight."""
    return mix_sources(docs)


STAGES = [
    ("language", identify_language),
    ("exact_copies", remove_exact_copies),
    ("near_copies", remove_near_copies),
    ("benchmark_items", remove_benchmark_items),
    ("source_mixture", balance_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; each result is written and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs

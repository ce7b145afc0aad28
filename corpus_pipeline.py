"""Prepare a training corpus: from raw documents to token files.

Each stage takes (spark, docs, root), where ``root`` is the folder of the stored
tables, and works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import decontamination, jobs, mixing, near_duplicates, quality_rules, token_files
from skyledger.sources.tables import materialize, scratch_folder, table_path


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    measured = materialize(quality_rules.measure(docs), "measures")
    cutoffs = materialize(quality_rules.choose_cutoffs(measured, spark.read.parquet(table_path(root, "labels")), "lang"), "cutoffs")
    return quality_rules.judge(measured, cutoffs, "lang").where("kept").select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.first_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.find_passages(docs, spark.read.parquet(table_path(root, "benchmark")))
    return found.where("n_hit = 0").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_copies(mixing.mix(docs), docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of all documents, read back: ids, place in the corpus and tokens."""
    path = scratch_folder(spark, "tokens")
    token_files.write_tokens(docs.select("doc_id", "source", "lang", "text"), path, jobs.tokenizer_file(), jobs.END_ID)
    return token_files.read_tokens(spark, path).select("doc_id", "source", "lang", "start", "n_tokens", "tokens")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_first_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

"""Jobs that apply the text operators to the stored tables ``documents``, ``benchmark`` and ``labels``.

Each takes the folder of the tables. Where an operator returns texts, files or lists,
the job reports counts and checksums of them.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (decontamination, importance_resampling, language_id, license_scan, merkle_manifest, mixing, near_duplicates,
                           quality_rules, repeated_lines, repeated_passages, repeated_text, text_scores, token_files)
from skyledger.sources.tables import materialize, scratch_folder, table_path

END_ID = 2


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _remainder(modulus: int) -> Column:
    """A document's share of the corpus, by its id: decides what is held out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files; report each one's place, length and checksum as read back."""
    path = scratch_folder(spark, "tokens")
    token_files.write_tokens(_read(spark, root, "documents").select("doc_id", "text"), path, tokenizer_file(), END_ID)
    return token_files.checksums(token_files.read_tokens(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: where the basic phrases stand, and all labels."""
    found = license_scan.scan_licenses(_read(spark, root, "documents").select("doc_id", "text"))
    starts = F.transform("places", lambda p: p["start"])
    basic = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), F.array_join(basic, ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, ten or more in a row."""
    found = decontamination.find_passages(_read(spark, root, "documents").select("doc_id", "text"), _read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    mixed = mixing.mix(_read(spark, root, "documents").select("doc_id", "source", "text"), keep_text=False)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    left = repeated_text.remove_repeats(_read(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of copies and near copies that every document belongs to."""
    return near_duplicates.classes(_read(spark, root, "documents").select("doc_id", "text"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that repeat, or nearly repeat, an earlier one."""
    return repeated_lines.remove_repeated_lines(_read(spark, root, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    measured = materialize(quality_rules.measure(_read(spark, root, "documents").select("doc_id", "text", "lang")).drop("text"), "measures")
    cutoffs = materialize(quality_rules.choose_cutoffs(measured, _read(spark, root, "labels"), "lang"), "cutoffs")
    return quality_rules.judge(measured, cutoffs, "lang").select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "failed_rule")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document under models of six sevenths of them."""
    held_out = _remainder(7) == 2
    scored = text_scores.score_texts(_read(spark, root, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs, held_out = _read(spark, root, "documents"), _remainder(5) == 0
    model = language_id.train(docs.where(~held_out).select("text", "lang"))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand more than once."""
    left = repeated_passages.remove_repeated_passages(_read(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle manifest of all documents, tried on a copy in which a third of the texts lost their capitals."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(_remainder(3) == 0, merkle_manifest.row_digest(columns, {"text": small})).otherwise(F.col("leaf"))
    leaves = _read(spark, root, "documents").withColumn("leaf", merkle_manifest.row_digest(columns)).select("doc_id", "lang", "leaf", changed.alias("changed"))
    proven = merkle_manifest.add_proofs(leaves, "lang", "doc_id", "leaf").withColumn("folded_root", merkle_manifest.fold(F.col("changed"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle_manifest.proof_digests(F.col("proof")), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn by it."""
    drawn = importance_resampling.resample(_read(spark, root, "documents").select("doc_id", "text"), _read(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")

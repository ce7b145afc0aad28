"""Mix documents from several sources to target weights.

Each source gets a target in words. Whole epochs come first: a target of 1.4 times
a source takes every document once. The rest is filled by weighted sampling without
replacement (Efraimidis and Spirakis): every document draws an exponential key
divided by its quality weight, and the lowest keys are taken until their sizes add
up to the rest.

No source is sorted whole. Keys are put into narrow slices, whose sizes are summed
first; only the one slice in which a source's budget ends is sorted. As slices are
steps of the key's logarithm, none holds more than 1 / (e * SLICES) of a source in
expectation, whatever the weights.

All of it runs as DataFrame expressions, and the draws are hashes of the documents,
so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from skyledger.llm.columns import kept_columns, printed_words, text_of
from skyledger.sources.tables import materialize

SLICES = 4096


def quality_weight(text: str = "text") -> Column:
    """Share of a text's characters that are letters, digits, blanks or common punctuation, at least 0.1."""
    body = text_of(text)
    plain = F.length(F.regexp_replace(body, r"[\x00-\x09\x0B-\x1F\x21-\x2B\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(plain / F.nullif(F.length(body), F.lit(0)), F.lit(1.0)))


def _keys(text: str, key: str, weight: Column, seed: int) -> list[Column]:
    """A document's exponential key, the slice it lies in and a second hash that settles ties."""
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 11)
    value = -F.log((drawn + 0.5) / float(1 << 53)) / weight
    return [value.alias("_key"), F.floor(F.log(value) * SLICES).alias("_slice"), F.xxhash64(F.col(text), F.col(key)).alias("_tie")]


def targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Targets of all sources: ``source``, ``source_size``, ``target``.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    ``share`` times all sizes. No target exceeds ``most`` times its source; what is over
    goes to the others by weight. ``sizes`` has one row for each source.
    """
    ranked = W.orderBy(F.col("source").asc_nulls_last())
    full = W.orderBy("_fills_at", F.col("source").asc_nulls_last())
    rows = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(ranked) - 1) % len(weights) + 1))
            .withColumn("_fills_at", most * F.col("source_size") / F.col("_weight")))
    # Sources reach their limit in the order of size over weight. At each, this is what a weight of 1 gets from what earlier ones leave.
    left = share * F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum(most * F.col("source_size")).over(full.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    rows = rows.withColumn("_level", left / F.sum("_weight").over(full.rowsBetween(0, W.unboundedFollowing)))
    rows = rows.withColumn("_full", F.col("_level") >= F.col("_fills_at"))
    level = F.max(F.when(~F.col("_full"), F.col("_level"))).over(W.partitionBy())
    return rows.select("source", "source_size", F.when(F.col("_full"), most * F.col("source_size")).otherwise(level * F.col("_weight")).alias("target"))


def mix(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", weight: Column | None = None,
        weights: list[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 1,
        keep_text: bool = True) -> DataFrame:
    """Add to each document how often the mix takes it.

    Added columns: ``size`` (words; 0 for NULL or empty), ``source_size``, ``target``
    (both of its source) and ``copies``. Documents are taken whole, the last one of a
    source if that brings it nearer to its target. Rows that repeat a key and text share
    their draw. ``weight`` is the quality weight, above 0; by default
    :func:`quality_weight`. The measured documents are stored once and read for each
    step; without ``keep_text`` the result lacks the text, and the copy is small.
    """
    added = ["size", "source_size", "target", "copies"] + ([] if keep_text else [text])
    weight = quality_weight(text) if weight is None else weight
    kept = kept_columns(docs, added)
    measured = materialize(docs.select(*kept, F.col(source).alias("_of"), F.size(printed_words(text_of(text))).cast("long").alias("_size"),
                                       *_keys(text, key, weight, seed)), "mixing-draws")
    narrow = measured.select(F.col("_of").alias("source"), F.col("_size").alias("size"), "_key", "_slice", "_tie")
    plan = materialize(targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), list(weights), share, most)
                       .withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
                       .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mixing-targets")
    along = W.partitionBy("source").orderBy("_slice")
    slices = (narrow.groupBy("source", "_slice").agg(F.sum("size").alias("_sum")).withColumn("_before", F.sum("_sum").over(along) - F.col("_sum"))
              .withColumnRenamed("source", "_of").join(plan, F.col("_of").eqNullSafe(F.col("source"))))
    last = (slices.where((F.col("_before") < F.col("rest")) & (F.col("_before") + F.col("_sum") >= F.col("rest")))
            .select("_of", F.col("_slice").alias("_last"), "_before", "rest"))
    inside = W.partitionBy("source").orderBy("_key", "_tie").rowsBetween(W.unboundedPreceding, 0)
    ends = (narrow.join(last, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_last")))
            .withColumn("_middle", F.col("_before") + F.sum("size").over(inside) - F.col("size") / 2)
            .groupBy("_of", "_last").agg(F.max(F.when(F.col("_middle") <= F.col("rest"), F.struct("_key", "_tie"))).alias("_end")))
    cuts = materialize(plan.join(ends, F.col("source").eqNullSafe(F.col("_of")), "left")
                       .select(F.col("source").alias("_source"), "source_size", "target", F.col("epochs").alias("_epochs"), "_last", "_end"), "mixing-cuts")
    chosen = (F.col("_slice") < F.col("_last")) | ((F.col("_slice") == F.col("_last")) & (F.struct("_key", "_tie") <= F.col("_end")))
    return (measured.join(cuts, F.col("_of").eqNullSafe(F.col("_source")), "left")
            .select(*kept, F.col("_size").alias("size"), "source_size", "target", (F.col("_epochs") + F.coalesce(chosen, F.lit(False)).cast("int")).cast("int").alias("copies")))


def repeat_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """Each document as many times as the mix takes it."""
    return mixed.select(*columns, F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("_copy")).select(*columns)

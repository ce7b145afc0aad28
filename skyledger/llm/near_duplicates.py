"""Group documents that are copies or near copies of each other.

Equal texts are grouped first, and one of each goes on. Its runs of five words, with
their counts, get a BagMinHash signature, cut into bands; documents that agree in a
band are candidates. Each is compared with the centre of its group first, the member that
shares most bands with others (the text from which the others were copied, as they differ
less from it than from each other). What is not connected by then is compared with all that
share runs so rare that the texts can be similar. Candidates are verified on their whole
texts, and verified links are joined to classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import bag_minhash as bag
from skyledger.llm import text_arrays as arrays
from skyledger.llm.columns import kept_columns
from skyledger.llm.linking import connect, in_parts, shared_buckets
from skyledger.llm.overlap import pairs_between_parts
from skyledger.sources.tables import materialize

PLACES = 128
BAND = 4


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band hashes of each text; none for a text without words."""
    for batch in batches:
        found = []
        for count, *elements in bag.shingles(batch.column(1)):
            signature = bag.signatures(count, *elements, PLACES)
            values = arrays.mixed(signature.view(np.uint64)).reshape(count, -1, BAND)
            mixed = np.zeros(values.shape[:2], np.uint64)
            for i in range(BAND):
                mixed = arrays.mixed(mixed + values[:, :, i])
            rows = mixed.view(np.int64).tolist()
            found += [row if full else None for row, full in zip(rows, np.isfinite(signature).all(axis=1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "bands"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs of words of each text, with their counts."""
    for batch in batches:
        ids, first = batch.column(0).to_numpy(), 0
        for count, rows, hashes, counts in bag.shingles(batch.column(1)):
            yield pa.RecordBatch.from_arrays([pa.array(ids[first + rows]), pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64))], ["id", "element", "n"])
            first += count


def _similar(least: float):
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            sides = []
            for column in (batch.column(2), batch.column(3)):
                side = []
                for count, rows, hashes, counts in bag.shingles(column):
                    ends = np.searchsorted(rows, np.arange(count + 1))
                    side += [(hashes[a:b], counts[a:b]) for a, b in zip(ends, ends[1:])]
                sides.append(side)
            keep = pa.array([bag.similarity(x, y) >= least for x, y in zip(*sides)], pa.bool_())
            yield batch.select([0, 1]).filter(keep)
    return verified


def connected(texts: DataFrame, least: float) -> DataFrame:
    """``id`` and ``component`` of the rows of ``texts`` (``id``, ``text``, no text twice) that links of at least ``least`` connect."""
    signed = materialize(texts.mapInArrow(arrays.tidy(_bands), "id long, bands array<long>").where("bands is not null"), "bands")
    bands = signed.select("id", F.posexplode("bands").alias("band", "value")).select("id", F.xxhash64("band", "value").alias("bucket"))
    side = lambda name: texts.select(F.col("id").alias(f"_{name}"), F.col("text").alias(f"text_{name}"))

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.join(side("a"), F.col("a") == F.col("_a")).join(side("b"), F.col("b") == F.col("_b"))
        return both.select("a", "b", "text_a", "text_b").mapInArrow(arrays.tidy(_similar(least)), "a long, b long")

    def apart(shared: DataFrame, linked: DataFrame) -> DataFrame:
        parts = materialize(in_parts(shared, linked).select("id", "part").distinct(), "open-parts")
        asked = texts.join(parts.select(F.col("id").alias("_open")), F.col("id") == F.col("_open"), "left_semi")
        runs = materialize(asked.select("id", "text").mapInArrow(arrays.tidy(_runs), "id long, element long, n long"), "runs")
        return pairs_between_parts(runs, parts, least)

    return connect(shared_buckets(bands), apart, verify)


def classes(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.8) -> DataFrame:
    """``key``, ``class_id`` (smallest key of its class) and ``class_size`` of every document.

    A class holds equal texts and all texts connected by similarities of at least ``least``
    (weighted Jaccard over runs of five words). NULL and empty texts and rows without a
    key are a class of their own; rows that repeat a key count as one document, and the
    smallest of their texts speaks for it.
    """
    digests = materialize(docs.where(F.col(key).isNotNull() & (F.length(text) > 0)).groupBy(F.col(key).alias("id"))
                          .agg(F.min(F.md5(F.col(text).cast("binary"))).alias("digest")), "digests")
    first = materialize(digests.groupBy("digest").agg(F.min("id").alias("first")).withColumnRenamed("digest", "same"), "first-copies")
    copies = digests.join(first, F.col("digest") == F.col("same")).select("id", "first", "digest")
    # Each distinct text once, under the smallest key that has it.
    texts = (docs.where(F.length(text) > 0).select(F.col(key).alias("id"), F.col(text).alias("text"))
             .join(first.select(F.col("first"), "same"), (F.col("id") == F.col("first")) & (F.md5(F.col("text").cast("binary")) == F.col("same")), "left_semi"))
    joined = connected(texts, least).withColumnRenamed("id", "linked")
    found = materialize(copies.join(joined, F.col("first") == F.col("linked"), "left")
                        .select("id", F.coalesce("component", "first").alias("class_id")), "classes")
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size")).withColumnRenamed("class_id", "class")
    found = found.join(sizes, F.col("class_id") == F.col("class")).drop("class")
    return (docs.select(F.col(key)).join(found, F.col(key) == F.col("id"), "left")
            .select(key, F.coalesce("class_id", key).alias("class_id"), F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size")))


def first_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.8) -> DataFrame:
    """The documents without those that follow another of their class; columns stay as they are."""
    later = classes(docs, text, key, least).where(F.col("class_id") != F.col(key)).select(F.col(key).alias("_later")).distinct()
    return docs.join(later, F.col(key) == F.col("_later"), "left_anti").select(*kept_columns(docs, []))

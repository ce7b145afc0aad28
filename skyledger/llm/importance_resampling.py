"""Draw the documents that resemble a target collection most, by importance resampling.

Texts are compared by their runs of one to three words, hashed into a fixed number of
buckets. A document weighs more the more its runs are typical of the target and untypical
of the corpus. Adding Gumbel noise to the weights and taking the highest draws without
replacement, each document in proportion to its importance.

Separators are reduced to single spaces first, so that an overlapped regular-expression
search gives every run of words as one span. Texts are searched once; the buckets of
their runs are kept, two bytes each, for the second pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.columns import kept_columns, quoted, text_of
from skyledger.llm.text_arrays import LOWER
from skyledger.operators.keys import number_in_order
from skyledger.sources.tables import materialize

BUCKETS = 10_000

_TO_LOWER = LOWER.tobytes()
_SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: A run of three words, or what is left of them at the end, from a word's start to a word's end.
_RUN = regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){0,2}(?![^ ])")


def run_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of each of its runs."""
    spaced = _SEPARATORS.sub(b" ", text.translate(_TO_LOWER)).strip(b" ")
    starts = [found.start() for found in _RUN.finditer(spaced, overlapped=True)]
    n_words = len(starts)
    starts.append(len(spaced) + 1)  # a run ends one space before the next one that it doesn't overlap
    hashes = [crc32(spaced[start:end - 1]) for size in (1, 2, 3) for start, end in zip(starts, starts[size:])]
    return n_words, np.array(hashes, np.uint32) % np.uint32(buckets)


def _search(buckets: int) -> Callable:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                runs = [run_buckets(x.as_buffer().to_pybytes(), buckets) for x in rows.column(rows.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([
                    *rows.columns[:-1], pa.array([n for n, _ in runs], pa.int64()), pa.array([len(b) for _, b in runs], pa.int64()),
                    pa.array([b.astype("<u4" if buckets > 1 << 16 else "<u2").tobytes() for _, b in runs], pa.binary())],
                    [*rows.schema.names[:-1], "_n_words", "_n_features", "_runs"])
    return found


def _runs(batch: pa.RecordBatch, buckets: int) -> np.ndarray:
    """The runs of all rows of a batch, one after another."""
    return np.frombuffer(b"".join(x.as_buffer() for x in batch.column("_runs")), "<u4" if buckets > 1 << 16 else "<u2")


def _counts(searched: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_runs(batch, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    found = np.zeros(buckets)
    for bucket, n in searched.select("_runs").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket the log ratio of its share in the target to that in the corpus, in thousandths."""
    buckets, corpus_size, target_size = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (corpus_size + buckets) / ((s + 1) * (target_size + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray) -> Callable:
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch.column("_n_features").to_numpy())
            sums = np.concatenate([[0], np.cumsum(gains[_runs(batch, len(gains))])])
            weights = np.diff(sums[np.concatenate([[0], ends])])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(weights, pa.int64())], [*batch.schema.names[:-1], "_weight"])
    return weighed


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the row's key alone, so that reruns agree."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + F.lit(0.5)) / F.lit(4294967296.0))))


def resample(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", target_text: str = "text", percent: int = 5,
             least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Rank the documents that a draw of ``percent`` of those with ``least_words`` words takes.

    Added columns: ``n_features`` (runs of words), ``weight``, ``score`` (weight and noise)
    and ``rank``, NULL for documents not drawn. Ties go to the smaller key. Words are digits,
    letters and all characters beyond ASCII, with A-Z lower-cased. A NULL text has no words
    and weight 0. Rows that repeat a key get the same noise and compete as rows of their
    own. The text isn't returned; other columns are.
    """
    added = ["n_features", "weight", "score", "rank"]
    columns = kept_columns(docs, [*added, text])
    names = [f"c{i}" for i in range(len(columns))]  # names with dots or other letter case pass safely
    held = docs.select(*[F.col(c).alias(n) for c, n in zip(columns, names)], F.col(quoted(key)).alias("_key"), text_of(text).alias("_text"))
    features = "_n_words long, _n_features long, _runs binary"
    searched = materialize(held.mapInArrow(_search(buckets), T.StructType([*held.schema.fields[:-1], *T.StructType.fromDDL(features).fields])), "word-runs")
    wanted = target.select(text_of(target_text).alias("_text")).mapInArrow(_search(buckets), features)
    gains = bucket_gains(_counts(searched, buckets), _counts(wanted, buckets))
    weighed = searched.mapInArrow(_weigh(gains), T.StructType([*searched.schema.fields[:-1], T.StructField("_weight", T.LongType())]))
    scored = weighed.withColumn("_score", F.col("_weight") + gumbel_noise(F.col("_key"), seed)).withColumn("_short", F.col("_n_words") < least_words)
    numbered = number_in_order(scored.withColumn("_last", -F.col("_score")), ["_short", "_last", "_key"], 0, "_rank")
    taken = searched.where(F.col("_n_words") >= least_words).count() * percent // 100
    return numbered.select(*[F.col(n).alias(c[1:-1].replace("``", "`")) for c, n in zip(columns, names)], F.col("_n_features").alias("n_features"),
                           F.col("_weight").alias("weight"), F.col("_score").alias("score"),
                           F.when(~F.col("_short") & (F.col("_rank") <= taken), F.col("_rank")).alias("rank"))

"""Joins of many rows to one row per key, where few keys may hold most of the rows.

A shuffle join sends all rows of a key to one task. Here the most frequent keys are
found first. Their rows are dealt over many tasks, each of which gets a copy of the
key's partner. As only a fixed number of keys is treated so, the copies stay few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys whose rows are dealt. Any other key holds less than 1 / HOT_KEYS of the rows, or few rows at all.
HOT_KEYS = 512
#: Parts into which the rows of each of them are dealt.
DEALS = 256
#: A key with no more rows isn't worth dealing, nor is a table of no more bytes: one task joins them with ease.
LIGHT_ROWS = 10_000
LIGHT_BYTES = 32 << 20
#: A table of more estimated bytes is never sent whole to all executors. The estimate counts compressed
#: files, and a million ids that take 2 MB there take over 100 MB of the driver's memory as a broadcast.
BROADCAST_BYTES = 1 << 20


def _estimated_bytes(df: DataFrame) -> int:
    """The optimizer's estimate from file sizes; joins make it too high rather than too low."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def unless_small(partners: DataFrame) -> DataFrame:
    """``partners`` to join with: shuffled by key and sorted, not broadcast through the driver, unless they are small."""
    return partners if _estimated_bytes(partners) <= BROADCAST_BYTES else partners.hint("merge")


def join_unique(rows: DataFrame, partners: DataFrame, key: str, spread_by: Sequence[str], how: str = "left",
                counted: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` with ``partners``, which has one row per ``key``; no task gets a whole hot key.

    ``spread_by`` names columns of ``rows`` that tell the rows of one key apart, such as
    an id; a hash of them deals the rows. ``how`` is "left" or "inner". A NULL key has
    no partner. The result has the columns of ``rows``, then the other columns of
    ``partners``. Where ``rows`` come from an earlier join that left their number as it was,
    ``counted`` is what went into it: hot keys are found there, so that it isn't joined twice.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be left or inner, not {how}")
    columns = [*rows.columns, *[c for c in partners.columns if c != key]]
    counted = rows if counted is None else counted
    if _estimated_bytes(counted) <= LIGHT_BYTES:
        return rows.join(unless_small(partners), key, how).select(*[F.col(f"`{c}`") for c in columns])
    counts = counted.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_rows"))
    hottest = F.broadcast(counts.where(F.col("_rows") > LIGHT_ROWS).orderBy(F.col("_rows").desc(), "_hot").limit(HOT_KEYS).select("_hot"))
    marked = rows.join(hottest, F.col(key) == F.col("_hot"), "left")
    dealt = F.pmod(F.xxhash64(*spread_by), F.lit(DEALS)).cast("int")
    marked = marked.withColumn("_deal", F.when(F.col("_hot").isNotNull() | F.col(key).isNull(), dealt).otherwise(0)).drop("_hot")
    copies = F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.lit(DEALS - 1))).otherwise(F.array(F.lit(0)))
    copied = partners.join(hottest, F.col(key) == F.col("_hot"), "left").select(*partners.columns, F.explode(copies).alias("_deal"))
    if _estimated_bytes(partners) > BROADCAST_BYTES:
        copied = copied.hint("merge")
    return marked.join(copied, [key, "_deal"], how).select(*[F.col(f"`{c}`") for c in columns])

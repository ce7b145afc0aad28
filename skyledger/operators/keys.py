"""Consecutive ids in a total order, computed without a single-partition window.

Rows are range-partitioned on the order columns, which splits even a heavily
repeated leading value over many tasks, and sorted within each partition.
Each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, position in
the low 33 bits). These positions are written once and read back: two
separate range shuffles may draw different boundaries, so every later use must
see the same copy. The row counts of the partitions, one small row per
partition, become offsets that are broadcast back. The result is the same as
a global ``row_number()`` over the order but keeps every task bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.checks import dedupe
from skyledger.sources.tables import materialize

_POSITION_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_in_order(df: DataFrame, order: Sequence[str], start: int | Column, id_col: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be a total order without ties (end it with a unique key),
    so the numbering is the same however often a task is retried.
    """
    n = _partitions(df, partitions)
    ranged = materialize(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()
                    - F.col("_part").cast("long") * F.lit(1 << _POSITION_BITS)),
        "numbering")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    first = start if isinstance(start, Column) else F.lit(start)
    # A left join, though every partition has an offset: where a later step doesn't need the ids, Spark leaves it out.
    return (ranged.join(F.broadcast(offsets), "_part", "left")
            .withColumn(id_col, (first + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long"))
            .drop("_part", "_pos", "_offset"))


def running_total(df: DataFrame, order: Sequence[str], value: str, total_col: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and with each one in ``order``, which must be total.

    Sums within range partitions are moved up by those of the partitions before, as in
    :func:`number_in_order`, so no task sees more than its own range.
    """
    ranged = materialize(df.repartitionByRange(_partitions(df, None), *order).withColumn("_part", F.spark_partition_id()), "totals")
    sums = ranged.groupBy("_part").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_part", (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(total_col, F.col("_offset") + F.sum(value).over(within)).drop("_part", "_offset"))


def last_id(table: DataFrame, key: str) -> int:
    """The largest id in ``table`` (0 when empty): a one-value aggregate."""
    row = table.agg(F.max(key)).first()
    return int(row[0]) if row is not None and row[0] is not None else 0


ARRIVAL_ORDER = ("received_at", "request_seq")


def assign_ticket_ids(requests: DataFrame, last_ticket_id: int, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Number requests ``last_ticket_id + n`` in arrival order, replacing any supplied id.

    Resends (equal ``request_seq``) are merged first; validity plays no part,
    so a request rejected later still uses up its number.
    """
    return number_in_order(dedupe(requests, "request_seq").drop("ticket_id"), order, last_ticket_id, "ticket_id")


def assign_account_ids(signups: DataFrame, last_account_id: int) -> DataFrame:
    """Number sign-ups ``last_account_id + n`` in arrival order.

    A sign-up that supplies its own account_id is an error and gets NULL;
    the others are numbered with no gap.
    """
    merged = dedupe(signups, "signup_seq")
    supplied = merged.filter(F.col("account_id").isNotNull()).withColumn("account_id", F.lit(None).cast("long"))
    fresh = number_in_order(merged.filter(F.col("account_id").isNull()).drop("account_id"),
                            ("received_at", "signup_seq"), last_account_id, "account_id")
    return fresh.unionByName(supplied)

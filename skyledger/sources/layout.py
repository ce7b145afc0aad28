"""Copies of a table laid out for equality lookups on one column.

Rows are range-partitioned and sorted on the column, so each file, and each
Parquet row group inside it, covers a narrow, ordered range of values. A
filter on the column is pushed into the scan, and min/max statistics let the
reader skip every file and row group that cannot hold the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def cluster_for_lookup(df: DataFrame, column: str, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` clustered by ``column`` to ``path`` and return the stored copy."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, column).sortWithinPartitions(column)
     .write.mode("errorifexists").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)

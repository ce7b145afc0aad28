"""Estimate jobs over all tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import estimates as ops
from skyledger.sources import read_table, read_tables


def approx_distinct_passengers_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct passengers per carrier name."""
    return ops.approx_distinct_passengers_by_airline(*read_tables(spark, root, "tickets", "flights", "airlines"))


def approx_fare_quantiles_by_cabin(spark: SparkSession, root: str) -> DataFrame:
    """Estimated p50, p90 and p99 price per cabin."""
    return ops.approx_fare_quantiles_by_cabin(read_table(spark, root, "tickets"))


def approx_top_buyers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The accounts buying the most tickets."""
    return ops.approx_top_buyers(read_table(spark, root, "tickets"), k)


# Reference SQL (DuckDB): the top-buyer counts are exact, ties broken by account id.
APPROX_TOP_BUYERS_SQL = """
SELECT account_id, count(*) AS tickets FROM tickets WHERE account_id IS NOT NULL
GROUP BY account_id ORDER BY tickets DESC, account_id LIMIT 20
"""

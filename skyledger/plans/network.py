"""Route-network jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import network as ops
from skyledger.plans import parameters
from skyledger.sources import read_table, read_tables


def reachable_airports(spark: SparkSession, root: str, origin: str | None = None) -> DataFrame:
    """Codes reachable from ``origin`` (default: the busiest departure airport) with fewest hops."""
    flights = read_table(spark, root, "flights")
    return ops.reachable_airports(flights, parameters.busiest_departure_code(flights) if origin is None else origin)


def min_hops_between_airports(spark: SparkSession, root: str) -> DataFrame:
    """Fewest flights between every connected ordered pair of codes."""
    return ops.min_hops_between_airports(read_table(spark, root, "flights"))


def connected_airport_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of codes connected by flights in either direction."""
    return ops.connected_airport_groups(*read_tables(spark, root, "flights", "airports"))

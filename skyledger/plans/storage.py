"""Jobs that write, read and lay out the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources import read_table, scratch_folder
from skyledger.sources.layout import cluster_for_lookup
from skyledger.sources.snapshot import BookableSnapshot
from skyledger.sources.store import rebuild_store


def rebuild_booking_store(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rewrite the six tables of ``root`` under their declared schemas into a new store."""
    tables = {n: read_table(spark, root, n) for n in schemas.STORED}
    return rebuild_store(spark, tables, location or scratch_folder(spark, "rebuilt-store"))


def read_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Every stored ticket with the declared schema."""
    return read_table(spark, root, "tickets")


def build_bookable_snapshot(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store the bookable flights of ``root`` and return the stored copy."""
    snap = BookableSnapshot(spark, location or scratch_folder(spark, "bookable-snapshot"))
    return snap.build(read_table(spark, root, "flights"))


def refresh_bookable_snapshot(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Replace the stored snapshot with the bookable flights of ``root`` as they are now."""
    snap = BookableSnapshot(spark, location or scratch_folder(spark, "bookable-snapshot"))
    return snap.refresh(read_table(spark, root, "flights"))


def cluster_airports_by_city(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """A copy of airports clustered by city for cheap city lookups."""
    return cluster_for_lookup(read_table(spark, root, "airports"), "city",
                              path or scratch_folder(spark, "airports-by-city"))


def cluster_airlines_by_name(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """A copy of airlines clustered by airline name for cheap name lookups."""
    return cluster_for_lookup(read_table(spark, root, "airlines"), "airline_name",
                              path or scratch_folder(spark, "airlines-by-name"))


# Reference SQL (DuckDB) for the jobs above.
REBUILD_BOOKING_STORE_SQL = """
SELECT 'accounts' AS table_name, count(*) AS rows FROM accounts
UNION ALL SELECT 'premium_accounts', count(*) FROM premium_accounts
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'airlines', count(*) FROM airlines
UNION ALL SELECT 'flights', count(*) FROM flights
UNION ALL SELECT 'tickets', count(*) FROM tickets
"""

READ_TICKETS_SQL = "SELECT * FROM tickets"
BUILD_BOOKABLE_SNAPSHOT_SQL = "SELECT DISTINCT * FROM flights WHERE seats_free > 0"
REFRESH_BOOKABLE_SNAPSHOT_SQL = BUILD_BOOKABLE_SNAPSHOT_SQL
CLUSTER_AIRPORTS_BY_CITY_SQL = "SELECT * FROM airports"
CLUSTER_AIRLINES_BY_NAME_SQL = "SELECT * FROM airlines"

"""Move flights that have departed, with their tickets, from the live tables into an archive kept by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.common import distinct_flights, distinct_schedule
from skyledger.operators.skew import join_unique
from skyledger.plans.ingest import open_store
from skyledger.plans.sql_text import ARCHIVE_BEFORE
from skyledger.sources import read_table
from skyledger.sources.store import BookingStore, Commit


def archive_before(store: BookingStore, schedule: DataFrame, before: dt.date) -> tuple[DataFrame, Commit]:
    """Archive all flights with a departure date before ``before``, and every ticket of theirs.

    The archive's new folders and the live tables without the moved rows become visible
    in one commit: a run that fails moves nothing, and a repeated one finds nothing left
    to move. Flights without a date stay. Returns the moved rows (``table_name``,
    ``row_key``, ``month``) and the commit.
    """
    base = store.head()
    departed = distinct_schedule(schedule).where(F.col("departure_date") < F.lit(before)).select("flight_id", F.trunc("departure_date", "month").alias("month"))
    flights = distinct_flights(store.table("flights", base)).join(departed, "flight_id", "left")
    leaving = store.stage(flights.where("month IS NOT NULL").select("flight_id", "month"), "departed")
    tickets = join_unique(store.table("tickets", base), leaving, "flight_id", ["ticket_id"])
    commit = base
    if not leaving.isEmpty():
        commit = store.commit(replace={"flights": flights.where("month IS NULL").drop("month"), "tickets": tickets.where("month IS NULL").drop("month")},
                              archive={"flights": flights.where("month IS NOT NULL"), "tickets": tickets.where("month IS NOT NULL")}, base=base)
    moved = [store.archived(name, Commit(0, {}, archive={name: commit.archive.get(name, [])[len(base.archive.get(name, [])):]}))
             .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), "month")
             for name, key in (("flights", "flight_id"), ("tickets", "ticket_id"))]
    return moved[0].unionByName(moved[1]), commit


def archive_departed_flights(spark: SparkSession, root: str, before: dt.date | None = None, store_location: str | None = None) -> DataFrame:
    """Archive the flights of ``root`` that departed before a date (default: today); returns the moved rows."""
    moved, _ = archive_before(open_store(spark, root, store_location), read_table(spark, root, "flight_schedule"), before or dt.date.today())
    return moved


# Reference SQL (DuckDB) for the job above, up to ARCHIVE_BEFORE.
ARCHIVE_DEPARTED_FLIGHTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT f.flight_id, date_trunc('month', s.departure_date)::DATE AS month
  FROM flights f JOIN flight_schedule s ON f.flight_id = s.flight_id WHERE s.departure_date < DATE '{ARCHIVE_BEFORE}')
SELECT 'flights' AS table_name, flight_id::VARCHAR AS row_key, month FROM d
UNION ALL
SELECT 'tickets', t.ticket_id::VARCHAR, d.month FROM tickets t JOIN d ON t.flight_id = d.flight_id
"""

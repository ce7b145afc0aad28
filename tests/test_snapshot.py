"""The bookable snapshot is read back as stored: bookings change it only when it is refreshed."""

import os

from pyspark.sql import functions as F

from skyledger.operators.lookups import bookable_flights
from skyledger.plans import ingest
from skyledger.sources import read_table
from skyledger.sources.snapshot import BookableSnapshot


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_is_stale_until_refreshed(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = ingest.open_store(spark, root, str(tmp_path / "store"))
    snap = BookableSnapshot(spark, str(tmp_path / "snapshot"))
    built = _rows(snap.build(store.table("flights")))
    assert built == _rows(bookable_flights(read_table(spark, root, "flights")))

    _, commit = ingest.load_ticket_requests(store, read_table(spark, root, "ticket_requests"))
    after = store.table("flights", commit)
    assert _rows(after.select("flight_id", "seats_free")) != _rows(
        read_table(spark, root, "flights").select("flight_id", "seats_free"))

    assert _rows(snap.read()) == built
    refreshed = _rows(snap.refresh(after))
    assert refreshed == _rows(bookable_flights(after))
    assert _rows(BookableSnapshot(spark, str(tmp_path / "snapshot")).read()) == refreshed
    assert all(r.seats_free > 0 for r in snap.read().select("seats_free").collect())


def test_snapshot_read_is_a_plain_scan(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    snap = BookableSnapshot(spark, str(tmp_path / "snapshot"))
    snap.build(read_table(spark, root, "flights"))
    plan = snap.read().filter(F.col("seats_free") > 10)._jdf.queryExecution().executedPlan().toString()
    assert "flights.parquet" not in plan
    assert "PushedFilters" in plan

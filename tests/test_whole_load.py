"""The whole load: table sizes follow from the steps, and a rerun leaves the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from skyledger.plans import feeds, ingest
from tests.seed import write_folder


def _accepted(decided):
    return decided.filter(F.col("reject_reason").isNull()).count()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_rerun_leaves_same_tables(spark, root, tmp_path):
    location = str(tmp_path / "store")
    first = sorted(tuple(r) for r in feeds.load_booking_store_from_feeds(spark, root, 2024, location).collect())
    again = sorted(tuple(r) for r in feeds.load_booking_store_from_feeds(spark, root, 2024, location).collect())
    assert first == again


def test_sizes_count_equal_rows_once_and_compare_rows_only_where_a_key_repeats(spark, tmp_path, monkeypatch):
    # Made-up tickets: one comes twice, two share an id, and two without an id are alike.
    ticket = lambda i, first: (i, 100, "Economy", 1, first, None, None, 1)
    tickets = [ticket(1, "Ann"), ticket(1, "Ann"), ticket(2, "Bo"), ticket(2, None), ticket(None, "Cy"), ticket(None, "Cy"), ticket(3, "Di")]
    store = ingest.open_store(spark, write_folder(spark, str(tmp_path / "in"), tickets=tickets, premium=[]), str(tmp_path / "store"))
    frame, compared = type(store.table("tickets")), []
    distinct = frame.distinct
    monkeypatch.setattr(frame, "distinct", lambda self: compared.append(self.columns[0]) or distinct(self))
    sizes = {r.table_name: r.rows for r in feeds.table_sizes(store).collect()}
    assert sizes == {"accounts": 4, "premium_accounts": 0, "airports": 5, "airlines": 2, "flights": 3, "tickets": 5}
    assert compared == ["ticket_id"]

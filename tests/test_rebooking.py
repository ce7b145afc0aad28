"""Sold-out requests move to other flights of their route."""

import datetime as dt

import pytest

from skyledger import schemas
from skyledger.operators import rebooking
from skyledger.plans import ingest, rebookings
from skyledger.sources.store import BookingStore
from tests.seed import requests_rows, rows, write_folder

# Made-up flights: 1 is full after one ticket; 2 to 5 fly the same route, 6 the way back.
FLIGHTS = [(1, "Airbus A320", 1, 12345678, "LON", "PRG"), (2, "Airbus A320", 1, 12345678, "LON", "PRG"),
           (3, "Airbus A320", 2, 12345678, "LON", "PRG"), (4, "Airbus A320", -3, 12345678, "LON", "PRG"),
           (5, "Airbus A320", 1, 12345678, "LON", "PRG"), (6, "Airbus A320", 9, 12345678, "PRG", "LON")]
SCHEDULE = [(2, dt.date(2025, 8, 1)), (3, dt.date(2025, 7, 1)), (3, dt.date(2025, 7, 1)), (4, dt.date(2025, 1, 1)), (5, None)]


@pytest.fixture
def feed(spark, tmp_path):
    asked = [(None, "10", "Economy", "1", "Ann", f"P{i}", None, 1) for i in range(6)] + [(None, "10", "Economy", "1", "Bo", "X", None, 9)]
    root = write_folder(spark, str(tmp_path / "in"), flights=FLIGHTS, requests=requests_rows(asked))
    schedule = spark.createDataFrame([(f, d, 1, 1, 1) for f, d in SCHEDULE], schemas.FLIGHT_SCHEDULE)
    return root, spark.read.schema(schemas.TICKET_REQUESTS).parquet(root + "/ticket_requests.parquet"), schedule


def test_requests_take_the_seats_of_the_earliest_flights(spark, feed, tmp_path):
    root, requests, schedule = feed
    store = ingest.open_store(spark, root, str(tmp_path / "store"))
    outcome, _ = rebookings.load_with_rebooking(store, requests, schedule, "monday")
    assert rows(outcome.select("request_seq", "flight_id", "new_flight_id", "ticket_id")) == [
        (2, 1, 3, 8), (3, 1, 3, 9), (4, 1, 2, 10), (5, 1, 5, 11), (6, 1, None, None)]
    assert rows(store.table("tickets").select("ticket_id", "passenger_last", "flight_id")) == [
        (1, "P0", 1), (8, "P1", 3), (9, "P2", 3), (10, "P3", 2), (11, "P4", 5)]
    assert rows(store.table("flights").select("flight_id", "seats_free")) == [(1, 0), (2, 0), (3, 0), (4, -3), (5, 0), (6, 9)]
    assert rows(store.quarantined("ticket_requests").select("request_seq", "reject_reason")) == [(6, "sold_out"), (7, "missing_parent")]
    assert store.counter("last_ticket_id") == 11


def test_rerun_after_a_failed_run_leaves_the_same_tables(spark, feed, tmp_path, monkeypatch):
    root, requests, schedule = feed
    store = ingest.open_store(spark, root, str(tmp_path / "store"))

    def fail(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as broken:
        broken.setattr(BookingStore, "publish", fail)
        with pytest.raises(RuntimeError):
            rebookings.load_with_rebooking(store, requests, schedule, "monday")
    assert store.head().version == 0 and store.table("tickets").count() == 0
    first, _ = rebookings.load_with_rebooking(store, requests, schedule, "monday")
    again, _ = rebookings.load_with_rebooking(store, requests, schedule, "monday")
    assert rows(first.select("request_seq", "ticket_id")) == rows(again.select("request_seq", "ticket_id"))
    assert store.table("tickets").count() == 5 and store.head().version == 1


@pytest.mark.parametrize("block", [1, 2, 64])
def test_every_route_rebooks_what_it_can(spark, monkeypatch, block):
    monkeypatch.setattr(rebooking, "BLOCK", block)
    flights = spark.createDataFrame([(i, "A", (i * 7) % 5, 1, "LON", f"A{i % 3}") for i in range(40)], schemas.FLIGHTS)
    schedule = spark.createDataFrame([(i, dt.date(2025, 1, 1 + i % 9), 1, 1, 1) for i in range(0, 40, 2)], schemas.FLIGHT_SCHEDULE)
    sold_out = spark.createDataFrame([(i, dt.datetime(2024, 1, 1, i % 24), i % 40 // (1 + i % 2)) for i in range(120)],
                                     "request_seq long, received_at timestamp, flight_id long")
    got = rebooking.rebook(sold_out, flights, schedule, 100).collect()
    seats = {f.flight_id: f for f in flights.collect()}
    dates = {s.flight_id: s.departure_date for s in schedule.collect()}
    line, want, number = {}, {}, 100
    for f in sorted(seats.values(), key=lambda f: (dates.get(f.flight_id) or dt.date.max, f.flight_id)):
        line.setdefault(f.departure_code, []).extend([f.flight_id] * f.seats_free)
    for r in sorted(sold_out.collect(), key=lambda r: (r.received_at, r.request_seq)):
        free = line[seats[r.flight_id].departure_code]
        number += bool(free)
        want[r.request_seq] = (free.pop(0), number) if free else (None, None)
    assert {r.request_seq: (r.new_flight_id, r.ticket_id) for r in got} == want

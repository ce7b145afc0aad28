"""Jobs over the flight schedule, on hand-written rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import schedule as ops
from skyledger.operators import skew
from skyledger.plans import archive, ingest
from skyledger.plans.schedule import write_manifests
from skyledger.sources.store import BookingStore
from tests.seed import rows, write_folder

JUNE, JULY = dt.date(2025, 6, 30), dt.date(2025, 7, 1)
# Made-up flights and tickets. Flight 4 has no date, flight 5 no row in the schedule, flight 9 doesn't exist.
FLIGHTS = [(i, "Boeing 737", 5, 89765432, "PRG", "LON") for i in (1, 2, 3, 4, 5)] + [(1, "Boeing 737", 5, 89765432, "PRG", "LON")]
SCHEDULE = [(1, JUNE, 2, 0, None), (2, JULY, 2, 1, 1), (3, dt.date(2025, 1, 5), 1, 1, 1), (4, None, 1, 1, 1), (1, JUNE, 2, 0, None)]
TICKETS = [(1, 100, "Economy", 7, "Ann", None, 2, 1), (2, 50, "Business", 7, None, "Lee", None, 1), (3, 10, "Economy", 3, "Bo", "Li", 4, 1),
           (4, 80, "Economy", 7, "Cy", "Po", 1, 2), (5, 80, "Economy", 1, "Di", "Po", 1, 3), (6, 1, "Economy", 1, "Ed", "Po", 1, 4),
           (7, 1, "Economy", 1, "Flo", "Po", 1, 5), (8, 1, "Economy", 1, "Gil", "Po", 1, 9)]


@pytest.fixture
def tables(spark):
    make = lambda data, schema: spark.createDataFrame(data, schema)
    return make(TICKETS, schemas.TICKETS), make(FLIGHTS, schemas.FLIGHTS), make(SCHEDULE, schemas.FLIGHT_SCHEDULE)


def test_manifests_number_seats_and_can_be_read_by_date(spark, tables, tmp_path):
    lists = write_manifests(ops.passenger_manifests(*tables), str(tmp_path / "lists"))
    assert rows(lists.where("flight_id = 1").select("line_no", "ticket_id", "seat_no", "seat_shared", "passenger_last")) == [
        (1, 3, 3, False, "Li"), (2, 1, 7, True, None), (3, 2, 7, True, "Lee")]
    assert lists.count() == 7 and lists.where("departure_date IS NULL").count() == 2
    one_day = lists.where(lists.departure_date == JUNE)
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(departure_date" in plan
    assert one_day.count() == 3


def test_lists_are_computed_once_to_be_filed(spark, tables, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(line):
        computed.add(1)
        return line

    lists = ops.passenger_manifests(*tables)
    filed = write_manifests(lists.withColumn("line_no", F.udf(counted, "int")("line_no")), str(tmp_path / "lists"))
    assert computed.value == 7
    assert rows(filed.select(lists.columns)) == rows(lists)
    assert len([*(tmp_path / "lists").glob("departure_date=*/*.parquet")]) == 4


def test_load_factor_needs_known_seats(tables):
    got = {(r.flight_id, r.cabin): (r.seats_sold, r.seats_total, r.load_factor) for r in ops.cabin_load_factor(*tables).collect()}
    assert len(got) == 15
    assert got[1, "Economy"] == (2, 2, 1.0) and got[1, "Business"] == (1, 0, None) and got[1, "First Class"] == (0, None, None)
    assert got[2, "Business"] == (0, 1, 0.0) and got[5, "Economy"] == (1, None, None)


def _live_and_archived(store):
    return [sorted(r[0] for r in df.select(key).distinct().collect()) for name, key in (("flights", "flight_id"), ("tickets", "ticket_id"))
            for df in (store.table(name), store.archived(name))]


def test_departed_flights_move_with_their_tickets(spark, tmp_path, tables, monkeypatch):
    root = write_folder(spark, str(tmp_path / "in"), tickets=TICKETS, flights=FLIGHTS)
    store, schedule = ingest.open_store(spark, root, str(tmp_path / "store")), tables[2]

    def fail(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as broken:
        broken.setattr(BookingStore, "publish", fail)
        with pytest.raises(RuntimeError):
            archive.archive_before(store, schedule, JULY)
    assert _live_and_archived(store) == [[1, 2, 3, 4, 5], [], [1, 2, 3, 4, 5, 6, 7, 8], []]

    moved, _ = archive.archive_before(store, schedule, dt.date(2025, 2, 1))
    assert rows(moved) == [("flights", "3", dt.date(2025, 1, 1)), ("tickets", "5", dt.date(2025, 1, 1))]
    moved, _ = archive.archive_before(store, schedule, JULY)
    assert rows(moved) == [("flights", "1", dt.date(2025, 6, 1)), *[("tickets", str(i), dt.date(2025, 6, 1)) for i in (1, 2, 3)]]
    again, _ = archive.archive_before(store, schedule, JULY)
    assert again.count() == 0
    assert _live_and_archived(store) == [[2, 4, 5], [1, 3], [4, 6, 7, 8], [1, 2, 3, 5]]
    assert store.archived("flights").count() == 2 and store.archived("tickets").where("month = '2025-01-01'").count() == 1
    # A later load keeps the archive.
    ingest.load_ticket_requests(store, spark.read.schema(schemas.TICKET_REQUESTS).parquet(root + "/ticket_requests.parquet"))
    assert store.archived("tickets").count() == 4


def test_booking_curve_counts_from_the_far_end(spark, tables):
    at = lambda *day: dt.datetime(*day, 23, 59)
    admitted = spark.createDataFrame([(1, at(2025, 6, 1)), (1, at(2025, 6, 29)), (2, at(2025, 6, 30)), (2, at(2025, 7, 3)), (4, at(2025, 1, 1)), (5, at(2025, 1, 1))],
                                     "flight_id long, received_at timestamp")
    assert rows(ops.booking_curve(admitted, *tables[1:]).select("days_before", "bookings", "booked_so_far")) == [(-2, 1, 4), (1, 2, 3), (29, 1, 1)]


@pytest.mark.parametrize("light", [3, 10_000])
def test_manifests_of_full_flights_without_stored_copies(spark, monkeypatch, tmp_path, light):
    monkeypatch.setattr(skew, "LIGHT_ROWS", light)
    rows = [(i, 1 + i % 7 // 3, None if i % 11 == 0 else i * 7 % 5 - 1) for i in range(60)] + [(60, 9, 1), (61, 4, 2), (62, None, 2)]
    (spark.createDataFrame(rows, "ticket_id long, flight_id long, seat_no long")
     .selectExpr("*", "'Economy' AS cabin", "'Ann' AS passenger_first", "'Lee' AS passenger_last").write.parquet(str(tmp_path / "tickets")))
    flights = spark.createDataFrame([(i, "AAA", "BBB") for i in (1, 2, 3, 4)], "flight_id long, departure_code string, arrival_code string")
    lists = ops.passenger_manifests(spark.read.parquet(str(tmp_path / "tickets")), flights, spark.createDataFrame([], "flight_id long, departure_date date"))
    want = {}
    for flight in (1, 2, 3, 4):
        seats = [r[2] for r in rows if r[1] == flight]
        ordered = sorted((r for r in rows if r[1] == flight), key=lambda r: (r[2] is not None, r[2] or 0, r[0]))
        want |= {r[0]: (line, seats.count(r[2]) > 1) for line, r in enumerate(ordered, 1)}
    assert {r.ticket_id: (r.line_no, r.seat_shared) for r in lists.collect()} == want
    assert all(str(tmp_path) in path for path in lists.inputFiles())

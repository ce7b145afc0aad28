"""Loads change the stored tables they are about, and no others."""

import datetime as dt
import os

from skyledger import schemas
from skyledger.operators import checks
from skyledger.plans import ingest
from skyledger.sources import read_table
from skyledger.sources.store import BookingStore


def _root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.distinct().collect()), key=str)


def test_taken_seats_are_stored(spark, tmp_path):
    root, location = _root(), str(tmp_path / "seats")
    returned = _rows(ingest.decrement_seats(spark, root, location))
    assert _rows(BookingStore(spark, location).table("flights")) == returned
    admitted = ingest.admit_bookings(spark, root).filter("admitted").count()
    before = read_table(spark, root, "flights").distinct().agg({"seats_free": "sum"}).first()[0]
    assert before - sum(row[schemas.ALL["flights"].names.index("seats_free")] for row in returned) == admitted > 0


def test_ticket_ids_go_on_after_each_load(spark, tmp_path):
    store = ingest.open_store(spark, _root(), str(tmp_path / "ids"))
    requests, last = read_table(spark, _root(), "ticket_requests"), store.counter("last_ticket_id")
    for load, issued in ((requests.where("false"), 0), (requests.where("request_seq <= 40"), 40), (requests.where("false"), 40)):
        ingest.load_ticket_requests(store, load)
        assert store.head().counters["last_ticket_id"] == last + issued


def test_overlong_cabin_is_no_cabin_but_overlong_name_is_too_long(spark):
    # Made-up requests: cabin, first name, price.
    given = [(1, "C" * 256, "Ann", "10"), (2, "Economy", "A" * 256, "10"), (3, "C" * 256, "Ann", "ten"), (4, "Economy", "Ann", "10")]
    requests = spark.createDataFrame(
        [(n, price, cabin, "1", first, "Lee", 7, None) for n, cabin, first, price in given],
        "request_seq long, price string, cabin string, seat_no string, passenger_first string, passenger_last string, flight_id long, account_id long")
    accounts = spark.createDataFrame([], schemas.ALL["accounts"])
    flights = spark.createDataFrame([(7, 5)], "flight_id long, seats_free long")
    decided = checks.validate_ticket_requests(checks.conform_ticket_requests(requests), accounts, flights)
    assert {r["request_seq"]: r["reject_reason"] for r in decided.collect()} == {1: "cabin", 2: "too_long", 3: "bad_type", 4: None}


def test_age_rule_looks_from_the_current_year_by_default(spark):
    year = dt.date.today().year
    signups = spark.createDataFrame([(1, str(year - 18)), (2, str(year - 17))], "signup_seq long, birth_year string")
    assert {r["signup_seq"]: r["reject_reason"] for r in checks.check_minimum_age(signups).collect()} == {1: None, 2: "underage"}

"""The sample data: loading the four ticket inserts and every report over the result."""

import pytest
from pyspark.sql import functions as F

from skyledger.plans import ingest, lookups, reports
from skyledger.operators import lookups as lookup_ops
from skyledger.sources.tables import table_path
from tests.seed import rows, write_folder


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """The sample folder and the folder of the six tables after the ticket load."""
    raw = write_folder(spark, str(tmp_path_factory.mktemp("seed")))
    store = ingest.open_store(spark, raw, str(tmp_path_factory.mktemp("store")))
    decided, commit = ingest.load_ticket_requests(store, spark.read.parquet(table_path(raw, "ticket_requests")))
    after = str(tmp_path_factory.mktemp("after"))
    for name, df in store.tables(commit).items():
        df.write.parquet(table_path(after, name))
    write_folder_feeds = spark.read.parquet(table_path(raw, "ticket_requests"))
    write_folder_feeds.write.parquet(table_path(after, "ticket_requests"))
    return raw, after, decided, store, commit


def test_ticket_ids_replace_supplied_ones(loaded):
    _, _, decided, _, _ = loaded
    assert rows(decided.select("request_seq", "ticket_id", "reject_reason")) == [
        (1, 1, None), (2, 2, None), (3, 3, None), (4, 4, None)]


def test_last_seat_is_sold_and_seats_drop(loaded, spark):
    _, after, _, store, commit = loaded
    seats = {r.flight_id: r.seats_free for r in store.table("flights", commit).collect()}
    assert seats == {1: 0, 2: 219, 3: 219}
    assert store.counter("last_ticket_id", commit) == 4


def test_reports_on_sample(loaded, spark):
    _, after, _, _, _ = loaded
    assert rows(reports.premium_customers(spark, after)) == [("Bohuslav", "Pavel", 10), ("Jiří", "Z Poděbrad", 15)]
    assert rows(reports.fares_by_birth_year(spark, after)) == [("Richard", "Novotný", 2005, 899),
                                                               ("Richard", "Novotný", 2005, 1000)]
    assert rows(reports.airlines_by_aircraft(spark, after)) == [("Ryanair",)]
    assert rows(reports.customer_tiers(spark, after)) == [(1, "standard", None), (2, "premium", 10),
                                                          (3, "standard", None), (4, "premium", 15)]
    assert rows(reports.discounted_fares(spark, after)) == [
        (1, 1000, "Economy", "standard", 1000.0), (2, 1200, "Economy", "standard", 1200.0),
        (3, 1200, "Economy", "premium", 1020.0), (4, 899, "Economy", "standard", 899.0)]
    assert rows(reports.free_seats_by_fleet(spark, after)) == [("Czech Airlines", "Airbus A320", 0),
                                                               ("Ryanair", "Boeing 737", 438)]
    assert rows(reports.airline_passengers(spark, after, "Ryanair")) == [("Richard", "Blue", "Boeing 737", 1),
                                                                         ("Richard", "Novotny", "Boeing 737", 1)]
    assert rows(reports.average_fare_by_cabin(spark, after)) == [("Economy", 1074.75)]


def test_lookups_on_sample(loaded, spark):
    _, after, _, _, _ = loaded
    assert rows(lookups.departures_from_airport(spark, after, "LON")) == [(2, "Boeing 737", 219)]
    assert rows(lookups.arrivals_at_airport(spark, after, "LON")) == [(1, "Airbus A320", 0)]
    ids = spark.createDataFrame([(2,), (99,), (None,), (2,)], "flight_id long")
    assert rows(lookups.flight_details(spark, after, ids)) == [
        (2, "Boeing 737", 219, "PRG", "LON", True), (99, None, None, None, None, False),
        (None, None, None, None, None, False)]
    assert [r.airport_code for r in lookups.airports_in_city(spark, after, "Praha").collect()] == ["PRG"]
    assert sorted(r.flight_id for r in lookups.bookable_flights(spark, after).collect()) == [2, 3]
    assert rows(lookups.format_board_lines(spark, after, "LON")) == [
        (2, "Flight ID: 2, Aircraft type: Boeing 737, Seats: 219")]
    report = lookups.format_flight_report(spark, after, spark.createDataFrame([(2,), (99,)], "flight_id long"))
    assert rows(report) == [(2, 1, "Flight information:"), (2, 2, "Aircraft type: Boeing 737"),
                            (2, 3, "Seats: 219"), (2, 4, "LON --> PRG"),
                            (99, 1, "No information found for flight ID 99")]
    assert lookups.departures_from_airport(spark, after, "PRG").count() == 0


def test_discount_is_not_rounded(spark):
    tickets = spark.createDataFrame([(1, 899, "Economy", 1, None, None, 4, 2)],
                                    "ticket_id long, price long, cabin string, seat_no long, passenger_first string,"
                                    " passenger_last string, account_id long, flight_id long")
    accounts = spark.createDataFrame([(4, "Jiří", "Z Poděbrad", 1999)], "account_id long, first_name string,"
                                     " last_name string, birth_year long")
    premium = spark.createDataFrame([(4, 15)], "account_id long, discount_pct long")
    from skyledger.operators.reports import discounted_fares
    assert discounted_fares(tickets, accounts, premium).first().discounted_price == pytest.approx(764.15)


def test_lookup_filter_reaches_the_scan(loaded, spark):
    _, after, _, _, _ = loaded
    from skyledger.sources import read_table
    plan = lookup_ops.departures(read_table(spark, after, "flights"), "LON")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(departure_code), EqualTo(departure_code,LON)]" in plan
    assert F is not None

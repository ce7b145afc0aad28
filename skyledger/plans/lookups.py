"""Lookup and board jobs over a table folder, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import lookups as ops
from skyledger.plans import parameters
from skyledger.sources import read_table, read_tables


def _code(flights: DataFrame, code: str | None) -> str | None:
    return parameters.busiest_departure_code(flights) if code is None else code


def departures_from_airport(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """Flights leaving ``code`` (default: the busiest departure airport)."""
    flights = read_table(spark, root, "flights")
    return ops.departures(flights, _code(flights, code))


def arrivals_at_airport(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """Flights arriving at ``code`` (default: the busiest departure airport)."""
    flights = read_table(spark, root, "flights")
    return ops.arrivals(flights, _code(flights, code))


def requested_flight_ids(spark: SparkSession, root: str) -> DataFrame:
    """The flight ids named in ticket requests, unknown and NULL ones included."""
    return read_table(spark, root, "ticket_requests").select("flight_id")


def flight_details(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Details of each requested flight id (default: those named in ticket requests)."""
    flights = read_table(spark, root, "flights")
    ids = requested_flight_ids(spark, root) if ids is None else ids
    return ops.flight_details(flights, ids)


def airports_in_city(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """Airports of ``city`` (default: the city with the most airports)."""
    airports = read_table(spark, root, "airports")
    return ops.airports_in_city(airports, parameters.busiest_city(airports) if city is None else city)


def bookable_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights with a free seat."""
    return ops.bookable_flights(read_table(spark, root, "flights"))


def sold_out_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights with no free seat, with carrier names."""
    return ops.sold_out_flights(*read_tables(spark, root, "flights", "airlines"))


def format_board_lines(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """Departure board text for ``code`` (default: the busiest departure airport)."""
    flights = read_table(spark, root, "flights")
    return ops.board_lines(ops.departures(flights, _code(flights, code)))


def format_flight_report(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Text report per requested flight id (default: those named in ticket requests)."""
    return ops.flight_report(flight_details(spark, root, ids))


def departure_boards_all_airports(spark: SparkSession, root: str) -> DataFrame:
    """Board lines of every departure airport."""
    return ops.all_departure_boards(read_table(spark, root, "flights"))


# Reference SQL (DuckDB) for the jobs above.
_FLIGHTS = "(SELECT DISTINCT ON (flight_id) * FROM flights)"

DEPARTURES_FROM_AIRPORT_SQL = f"""
SELECT flight_id, aircraft_type, seats_free FROM {_FLIGHTS}
WHERE departure_code = {parameters.BUSIEST_DEPARTURE_SQL}
"""

ARRIVALS_AT_AIRPORT_SQL = f"""
SELECT flight_id, aircraft_type, seats_free FROM {_FLIGHTS}
WHERE arrival_code = {parameters.BUSIEST_DEPARTURE_SQL}
"""

FLIGHT_DETAILS_SQL = f"""
SELECT i.flight_id, f.aircraft_type, f.seats_free, f.arrival_code, f.departure_code,
       f.flight_id IS NOT NULL AS found
FROM (SELECT DISTINCT flight_id FROM ticket_requests) i LEFT JOIN {_FLIGHTS} f ON i.flight_id = f.flight_id
"""

AIRPORTS_IN_CITY_SQL = f"""
SELECT DISTINCT * FROM airports WHERE city = {parameters.BUSIEST_CITY_SQL}
"""

BOOKABLE_FLIGHTS_SQL = "SELECT DISTINCT * FROM flights WHERE seats_free > 0"

SOLD_OUT_FLIGHTS_SQL = f"""
SELECT f.flight_id, a.airline_name, f.departure_code, f.arrival_code, f.seats_free
FROM {_FLIGHTS} f LEFT JOIN (SELECT DISTINCT ON (airline_id) * FROM airlines) a ON f.airline_id = a.airline_id
WHERE f.seats_free <= 0
"""

FORMAT_BOARD_LINES_SQL = f"""
SELECT flight_id, concat('Flight ID: ', flight_id, ', Aircraft type: ', aircraft_type, ', Seats: ', seats_free) AS line
FROM {_FLIGHTS} WHERE departure_code = {parameters.BUSIEST_DEPARTURE_SQL}
"""

FORMAT_FLIGHT_REPORT_SQL = f"""
WITH d AS ({FLIGHT_DETAILS_SQL})
SELECT flight_id, 1::INTEGER AS line_no, 'Flight information:' AS line FROM d WHERE found
UNION ALL SELECT flight_id, 2, concat('Aircraft type: ', aircraft_type) FROM d WHERE found
UNION ALL SELECT flight_id, 3, concat('Seats: ', seats_free) FROM d WHERE found
UNION ALL SELECT flight_id, 4, concat(departure_code, ' --> ', arrival_code) FROM d WHERE found
UNION ALL SELECT flight_id, 1, concat('No information found for flight ID ', flight_id) FROM d WHERE NOT found
"""

DEPARTURE_BOARDS_ALL_AIRPORTS_SQL = f"""
SELECT departure_code, flight_id,
       concat('Flight ID: ', flight_id, ', Aircraft type: ', aircraft_type, ', Seats: ', seats_free) AS line
FROM {_FLIGHTS}
"""

"""Flight and airport lookups: boards, flight details and the bookable list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.format import board_line, report_lines
from skyledger.operators.common import distinct_airlines, distinct_flights

BOARD_COLUMNS = ["flight_id", "aircraft_type", "seats_free"]


def departures(flights: DataFrame, code: str) -> DataFrame:
    """Flights leaving ``code`` (compared exactly), sold-out ones included.

    The equality reaches the Parquet scan as a pushed filter, so only
    matching row groups are read; copies are merged after the filter.
    """
    return distinct_flights(flights.filter(F.col("departure_code") == F.lit(code)).select(*BOARD_COLUMNS))


def arrivals(flights: DataFrame, code: str) -> DataFrame:
    """Flights arriving at ``code`` (compared exactly), sold-out ones included."""
    return distinct_flights(flights.filter(F.col("arrival_code") == F.lit(code)).select(*BOARD_COLUMNS))


def flight_details(flights: DataFrame, ids: DataFrame) -> DataFrame:
    """Details of each distinct requested ``flight_id`` and whether it exists.

    ``ids`` has one column ``flight_id``; a NULL id is reported as not found.
    """
    wanted = ids.select(F.col("flight_id").cast("long").alias("flight_id")).distinct()
    found = distinct_flights(flights).select(
        "flight_id", "aircraft_type", "seats_free", "arrival_code", "departure_code",
        F.lit(True).alias("_found"))
    return (wanted.join(found, "flight_id", "left")
            .select("flight_id", "aircraft_type", "seats_free", "arrival_code", "departure_code",
                    F.coalesce(F.col("_found"), F.lit(False)).alias("found")))


def airports_in_city(airports: DataFrame, city: str) -> DataFrame:
    """Airports whose city equals ``city`` exactly; exact repeats appear once."""
    return airports.filter(F.col("city") == F.lit(city)).distinct()


def bookable_flights(flights: DataFrame) -> DataFrame:
    """Every flight with at least one free seat, all columns, repeats once."""
    return flights.filter(F.col("seats_free") > 0).distinct()


def sold_out_flights(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights with no free seat left, with their carrier's name when known."""
    full = distinct_flights(flights.filter(F.col("seats_free") <= 0))
    names = distinct_airlines(airlines).select("airline_id", "airline_name")
    return (full.join(names, "airline_id", "left")
            .select("flight_id", "airline_name", "departure_code", "arrival_code", "seats_free"))


def board_lines(board: DataFrame) -> DataFrame:
    """One labelled text line per flight of a departures or arrivals board."""
    return board.select("flight_id", board_line(F.col("flight_id"), F.col("aircraft_type"),
                                                F.col("seats_free")).alias("line"))


def all_departure_boards(flights: DataFrame) -> DataFrame:
    """The board lines of every departure airport in one pass.

    Each flight lands on exactly one board, so no grouping by airport is
    needed: a busy hub only means more rows, spread over all tasks.
    """
    return distinct_flights(flights).select(
        "departure_code", "flight_id",
        board_line(F.col("flight_id"), F.col("aircraft_type"), F.col("seats_free")).alias("line"))


def flight_report(details: DataFrame) -> DataFrame:
    """Report lines for each looked-up flight, or one not-found line."""
    lines = report_lines(F.col("flight_id"), F.col("found"), F.col("aircraft_type"),
                         F.col("seats_free"), F.col("departure_code"), F.col("arrival_code"))
    return (details.select("flight_id", F.posexplode(lines).alias("pos", "line"))
            .select("flight_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))

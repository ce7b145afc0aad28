"""Default parameters taken from the data, for jobs run without arguments.

Each is one small aggregation whose single answer comes back to the driver;
ties break on the smallest value so the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.common import distinct_airlines, distinct_flights


def _top(df: DataFrame, column: str):
    row = (df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(column).asc()).select(column).first())
    return None if row is None else row[0]


def busiest_departure_code(flights: DataFrame) -> str | None:
    """The departure code with the most distinct flights."""
    return _top(distinct_flights(flights).filter(F.col("departure_code").isNotNull()), "departure_code")


def busiest_city(airports: DataFrame) -> str | None:
    """The city with the most distinct airport rows."""
    return _top(airports.distinct().filter(F.col("city").isNotNull()), "city")


def busiest_airline_name(flights: DataFrame, airlines: DataFrame) -> str | None:
    """The carrier name with the most distinct flights."""
    named = distinct_flights(flights).select("airline_id").join(
        distinct_airlines(airlines).select("airline_id", "airline_name"), "airline_id")
    return _top(named, "airline_name")


# DuckDB twins of the choices above, for the reference SQL.
BUSIEST_DEPARTURE_SQL = (
    "(SELECT departure_code FROM (SELECT DISTINCT ON (flight_id) * FROM flights) "
    "WHERE departure_code IS NOT NULL GROUP BY departure_code "
    "ORDER BY count(*) DESC, departure_code LIMIT 1)")
BUSIEST_CITY_SQL = (
    "(SELECT city FROM (SELECT DISTINCT * FROM airports) WHERE city IS NOT NULL "
    "GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)")
BUSIEST_AIRLINE_NAME_SQL = (
    "(SELECT a.airline_name FROM (SELECT DISTINCT ON (flight_id) * FROM flights) f "
    "JOIN (SELECT DISTINCT ON (airline_id) * FROM airlines) a ON f.airline_id = a.airline_id "
    "GROUP BY a.airline_name ORDER BY count(*) DESC, a.airline_name LIMIT 1)")

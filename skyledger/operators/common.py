"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_flights(flights: DataFrame) -> DataFrame:
    """One row per flight: rows with equal flight_id are copies of one flight."""
    return flights.dropDuplicates(["flight_id"])


def distinct_schedule(schedule: DataFrame) -> DataFrame:
    """One row per scheduled flight."""
    return schedule.dropDuplicates(["flight_id"])


def distinct_airlines(airlines: DataFrame) -> DataFrame:
    """One row per airline: rows with equal airline_id are copies of one carrier."""
    return airlines.dropDuplicates(["airline_id"])

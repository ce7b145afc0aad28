"""One-pass estimates over all tickets: distinct passengers, fare quantiles, top buyers.

All three are single aggregations with map-side partial results (HyperLogLog++
sketches, quantile summaries, partial counts), so a carrier, cabin or account
holding a large share of the tickets never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.common import distinct_airlines, distinct_flights

# Relative standard deviation of the distinct-count sketch; the 5% bound then
# holds with wide margin.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_passengers_by_airline(tickets: DataFrame, flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Estimated distinct (first, last) passenger names per carrier name.

    Tickets are joined to one row per flight carrying its carrier name;
    pairs with a NULL part are left out.
    """
    names = distinct_airlines(airlines).select("airline_id", "airline_name")
    fleet = distinct_flights(flights).select("flight_id", "airline_id").join(names, "airline_id").drop("airline_id")
    pax = (tickets.filter(F.col("passenger_first").isNotNull() & F.col("passenger_last").isNotNull())
           .select("flight_id", "passenger_first", "passenger_last"))
    return (pax.join(fleet, "flight_id").groupBy("airline_name")
            .agg(F.approx_count_distinct(F.struct("passenger_first", "passenger_last"), DISTINCT_RSD)
                 .cast("double").alias("distinct_passengers")))


def approx_fare_quantiles_by_cabin(tickets: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile price per cabin; each is an actual price."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (tickets.groupBy("cabin").agg(q.alias("q"))
            .select("cabin", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_top_buyers(tickets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most tickets, with their counts.

    Counts come from one grouped count with map-side partial counts, so the
    estimates are exact; the top-k step keeps only ``k`` rows per task.
    """
    return (tickets.filter(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("tickets"))
            .orderBy(F.col("tickets").desc(), F.col("account_id").asc()).limit(k))

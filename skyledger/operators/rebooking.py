"""Move requests that found their flight sold out to other flights of the same route.

The free seats of a route stand in one line, flight after flight, and so do its sold-out
requests; the k-th request gets the k-th seat. Seats are never listed one by one: a flight
covers a range of places, found by running totals. To match places with ranges by an
equality join, both are cut into short blocks, so even a route with a huge share of all
requests is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.common import distinct_flights, distinct_schedule
from skyledger.operators.inventory import rank_within
from skyledger.operators.keys import ARRIVAL_ORDER, number_in_order, running_total
from skyledger.operators.skew import join_unique, unless_small

#: Places in a route's line that are matched by one join key.
BLOCK = 64


def _route() -> Column:
    return F.struct("departure_code", "arrival_code").alias("_route")


def seat_ranges(flights: DataFrame, schedule: DataFrame) -> DataFrame:
    """The places ``_from`` to ``_to`` that each flight's free seats take in its route's line.

    Flights stand by departure date, those without a date last, then by id. A flight
    without a free seat has no place.
    """
    dated = distinct_schedule(schedule).select("flight_id", "departure_date")
    free = (distinct_flights(flights).where("seats_free > 0").select("flight_id", "seats_free", _route())
            .join(unless_small(dated), "flight_id", "left").withColumn("_undated", F.col("departure_date").isNull()))
    lined = running_total(free, ["_route", "_undated", "departure_date", "flight_id"], "seats_free", "_through")
    begins = lined.groupBy("_route").agg(F.min(F.col("_through") - F.col("seats_free")).alias("_begin"))
    to = F.col("_through") - F.col("_begin")
    return (join_unique(lined, begins, "_route", ["flight_id"], "inner")
            .select("_route", F.col("flight_id").alias("new_flight_id"), (to - F.col("seats_free") + 1).alias("_from"), to.alias("_to")))


def rebook(sold_out: DataFrame, flights: DataFrame, schedule: DataFrame, last_ticket_id: int) -> DataFrame:
    """Add ``new_flight_id`` to sold-out requests, NULL when their route has no seat left.

    Those with a new flight get the ticket ids after ``last_ticket_id`` in order of
    receipt; the others' ``ticket_id`` becomes NULL. ``flights`` holds the seats left.
    """
    routes = distinct_flights(flights).select("flight_id", _route())
    asked = join_unique(sold_out.drop("ticket_id"), routes, "flight_id", ["request_seq"], "inner")
    placed = rank_within(asked, "_route", ARRIVAL_ORDER, "_place").withColumn("_block", F.expr(f"(_place - 1) div {BLOCK}"))
    seats = (seat_ranges(flights, schedule)
             .withColumn("_seat_block", F.explode(F.expr(f"sequence((_from - 1) div {BLOCK}, (_to - 1) div {BLOCK})")))
             .withColumnRenamed("_route", "_seat_route"))
    matched = placed.join(seats, (F.col("_route") == F.col("_seat_route")) & (F.col("_block") == F.col("_seat_block"))
                          & F.col("_place").between(F.col("_from"), F.col("_to")), "left")
    matched = matched.select(*[c for c in sold_out.columns if c != "ticket_id"], "new_flight_id", F.col("new_flight_id").isNull().alias("_left_out"))
    # Requests with a seat are numbered first, so that one numbering serves all.
    numbered = number_in_order(matched, ["_left_out", *ARRIVAL_ORDER], last_ticket_id, "ticket_id")
    return numbered.withColumn("ticket_id", F.when(~F.col("_left_out"), F.col("ticket_id"))).drop("_left_out")

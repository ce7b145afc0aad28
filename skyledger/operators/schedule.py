"""Reports that join tickets with the departure dates and seats of the flight schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators import skew
from skyledger.operators.common import distinct_flights, distinct_schedule
from skyledger.operators.skew import join_unique, unless_small
from skyledger.schemas import CABINS


def dated_flights(flights: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per flight: its route and ``departure_date``, NULL when it isn't scheduled."""
    dates = distinct_schedule(schedule).select("flight_id", "departure_date")
    return distinct_flights(flights).select("flight_id", "departure_code", "arrival_code").join(unless_small(dates), "flight_id", "left")


def passenger_manifests(tickets: DataFrame, flights: DataFrame, schedule: DataFrame) -> DataFrame:
    """Number every flight's tickets by seat and mark seats that several of them hold.

    Tickets are shuffled once. A flight is numbered in one task, or seat by seat if it
    has very many tickets; then each seat goes on from the number of tickets before it.
    Tickets that name no flight drop out.
    """
    full = F.broadcast(tickets.groupBy(F.col("flight_id").alias("_full")).count().where((F.col("count") > skew.LIGHT_ROWS) & F.col("_full").isNotNull()).select("_full"))
    # A missing seat number comes before all others.
    part = F.when(F.col("_full").isNotNull(), F.coalesce("seat_no", F.lit(-1 << 63))).otherwise(0)
    by_seat = (tickets.select("flight_id", "seat_no").join(full, F.col("flight_id") == F.col("_full")).groupBy("flight_id", part.alias("_part")).count()
               .withColumn("_before", F.sum("count").over(Window.partitionBy("flight_id").orderBy("_part")) - F.col("count")).drop("count"))
    parts = (dated_flights(flights, schedule).join(by_seat, "flight_id", "left")
             .withColumns({"_part": F.coalesce("_part", F.lit(0)), "_before": F.coalesce("_before", F.lit(0))}))
    held = (tickets.select("ticket_id", "flight_id", "seat_no", "cabin", "passenger_first", "passenger_last")
            .join(full, F.col("flight_id") == F.col("_full"), "left").withColumn("_part", part).drop("_full")
            .join(skew.unless_small(parts), ["flight_id", "_part"]))
    line = F.row_number().over(Window.partitionBy("flight_id", "_part").orderBy("seat_no", "ticket_id")) + F.col("_before")
    shared = F.count(F.lit(1)).over(Window.partitionBy("flight_id", "_part", "seat_no")) > 1
    return held.select("ticket_id", "departure_date", "flight_id", "departure_code", "arrival_code", line.cast("int").alias("line_no"), "seat_no", "cabin",
                       "passenger_first", "passenger_last", shared.alias("seat_shared"))


def route_revenue_by_month(tickets: DataFrame, flights: DataFrame, schedule: DataFrame, premium_accounts: DataFrame) -> DataFrame:
    """Tickets and revenue per route and month of departure, before and after premium discounts.

    Tickets are summed per flight before they meet the flights. Sums are of whole
    numbers and divided once, so they are exact.
    """
    discounts = premium_accounts.select("account_id", "discount_pct")
    paid = F.col("price") * (100 - F.coalesce("discount_pct", F.lit(0)))
    per_flight = (join_unique(tickets.select("ticket_id", "flight_id", "account_id", "price"), discounts, "account_id", ["ticket_id"])
                  .groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("gross"), F.sum(paid).alias("paid")))
    return (per_flight.join(dated_flights(flights, schedule), "flight_id")
            .groupBy("departure_code", "arrival_code", F.trunc("departure_date", "month").alias("month"))
            .agg(F.sum("n").alias("tickets"), F.sum("gross").alias("gross"), (F.sum("paid") / 100).alias("net")))


def cabin_load_factor(tickets: DataFrame, flights: DataFrame, schedule: DataFrame) -> DataFrame:
    """Seats sold, all seats and their ratio for every flight and cabin.

    The ratio is NULL where the number of seats is unknown or not positive. It passes 1
    where more tickets than seats are sold.
    """
    sold = tickets.groupBy("flight_id", "cabin").agg(F.count(F.lit(1)).alias("seats_sold"))
    seats = [F.struct(F.lit(cabin).alias("cabin"), F.col(column).alias("seats_total"))
             for cabin, column in zip(CABINS, ("economy_seats", "business_seats", "first_class_seats"))]
    cabins = (distinct_flights(flights).select("flight_id").join(distinct_schedule(schedule), "flight_id", "left")
              .select("flight_id", F.inline(F.array(*seats))))
    return (cabins.join(sold, ["flight_id", "cabin"], "left")
            .select("flight_id", "cabin", F.coalesce("seats_sold", F.lit(0)).cast("long").alias("seats_sold"), "seats_total",
                    F.when(F.col("seats_total") > 0, F.coalesce("seats_sold", F.lit(0)) / F.col("seats_total")).alias("load_factor")))


def booking_curve(admitted: DataFrame, flights: DataFrame, schedule: DataFrame) -> DataFrame:
    """Bookings per route by days before departure, and all bookings up to that day.

    ``admitted`` holds ``flight_id`` and ``received_at`` of each booking. They are counted
    per flight and day of receipt first; the running total then goes over one row for each
    route and number of days, which a few years bound.
    """
    received = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    per_day = admitted.groupBy("flight_id", received.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    counts = (per_day.join(unless_small(dated_flights(flights, schedule).where("departure_date IS NOT NULL")), "flight_id")
              .groupBy("departure_code", "arrival_code", F.date_diff("departure_date", "day").alias("days_before")).agg(F.sum("n").alias("bookings")))
    from_far = Window.partitionBy("departure_code", "arrival_code").orderBy(F.col("days_before").desc())
    return counts.withColumn("booked_so_far", F.sum("bookings").over(from_far))


def account_lifetime_value(accounts: DataFrame, tickets: DataFrame, premium_accounts: DataFrame) -> DataFrame:
    """Tickets, amount paid and discount received of every account; 0 for those without tickets.

    Tickets are summed per account before any join, so a huge buyer costs one row.
    """
    bought = tickets.where("account_id IS NOT NULL").groupBy("account_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"))
    price, discount = F.coalesce("price", F.lit(0)), F.coalesce("discount_pct", F.lit(0))
    return (accounts.select("account_id").join(bought, "account_id", "left").join(premium_accounts.select("account_id", "discount_pct"), "account_id", "left")
            .select("account_id", F.coalesce("n", F.lit(0)).cast("long").alias("tickets"), (price * (100 - discount) / 100).alias("spend"),
                    (price * discount / 100).alias("discount_used")))

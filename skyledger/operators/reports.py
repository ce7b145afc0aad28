"""Reports over accounts, tickets, flights and airlines.

Money after a premium discount is ``price * (100 - discount_pct) / 100``,
unrounded. Sums of it are computed on whole numbers first and divided once,
so totals are exact and do not depend on the order Spark adds rows in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.common import distinct_airlines, distinct_flights
from skyledger.operators.skew import join_unique

PREMIUM = "premium"
STANDARD = "standard"

# Aircraft types matched by default when listing carriers by aircraft.
DEFAULT_AIRCRAFT_TYPES = ("Boeing 737", "Boeing 737 MAX", "Boeing 747", "Boeing 757")


def _paid_hundredths(price: Column, discount_pct: Column) -> Column:
    """100 times the price paid: exact whole number, NULL discount = standard."""
    return price * (F.lit(100) - F.coalesce(discount_pct, F.lit(0)))


def premium_customers(accounts: DataFrame, premium_accounts: DataFrame) -> DataFrame:
    """Names and discount of every premium account; namesakes stay separate."""
    return (accounts.select("account_id", "first_name", "last_name")
            .join(premium_accounts.select("account_id", "discount_pct"), "account_id")
            .select("first_name", "last_name", "discount_pct"))


def fares_by_birth_year(tickets: DataFrame, accounts: DataFrame, born_after: int = 1999) -> DataFrame:
    """Distinct (buyer name, birth year, price) for buyers born after ``born_after``.

    Tickets are reduced to distinct (account, price) pairs before the join, a
    map-side aggregation that also flattens any account buying huge volumes.
    """
    pairs = tickets.select("account_id", "price").distinct()
    young = accounts.filter(F.col("birth_year") > F.lit(born_after)).select(
        "account_id", "first_name", "last_name", "birth_year")
    return pairs.join(young, "account_id").select("first_name", "last_name", "birth_year", "price").distinct()


def airlines_by_aircraft(airlines: DataFrame, flights: DataFrame,
                         types: Sequence[str] = DEFAULT_AIRCRAFT_TYPES) -> DataFrame:
    """Distinct names of carriers with a flight of one of ``types`` (exact match)."""
    flying = flights.filter(F.col("aircraft_type").isin(list(types))).select("airline_id")
    return airlines.join(flying, "airline_id", "left_semi").select("airline_name").distinct()


def customer_tiers(accounts: DataFrame, premium_accounts: DataFrame) -> DataFrame:
    """Every account as premium (a premium row exists, even at 0%) or standard."""
    prem = premium_accounts.select("account_id", "discount_pct", F.lit(True).alias("_premium"))
    return (accounts.select("account_id").join(prem, "account_id", "left")
            .select("account_id",
                    F.when(F.col("_premium").isNotNull(), F.lit(PREMIUM)).otherwise(F.lit(STANDARD)).alias("tier"),
                    "discount_pct"))


def discounted_fares(tickets: DataFrame, accounts: DataFrame, premium_accounts: DataFrame) -> DataFrame:
    """Each ticket of a known buyer, priced after the buyer's premium discount.

    Some buyers hold a large share of all tickets; theirs are dealt over many tasks.
    """
    tiers = customer_tiers(accounts, premium_accounts)
    return (join_unique(tickets.select("ticket_id", "price", "cabin", "account_id"), tiers, "account_id", ["ticket_id"], "inner")
            .select("ticket_id", "price", "cabin", "tier",
                    F.when(F.col("tier") == PREMIUM,
                           (F.col("price") * (F.lit(100) - F.col("discount_pct"))) / F.lit(100))
                    .otherwise(F.col("price").cast("double")).alias("discounted_price")))


def free_seats_by_fleet(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Unsold seats summed per carrier name and aircraft type."""
    per_airline = (distinct_flights(flights).groupBy("airline_id", "aircraft_type")
                   .agg(F.sum("seats_free").alias("seats")))
    names = distinct_airlines(airlines).select("airline_id", "airline_name")
    return (per_airline.join(names, "airline_id").groupBy("airline_name", "aircraft_type")
            .agg(F.sum("seats").alias("total_seats_free")))


def airline_passengers(tickets: DataFrame, flights: DataFrame, airlines: DataFrame, name: str) -> DataFrame:
    """Tickets per passenger name and aircraft type on carriers named ``name``.

    The name filter runs first, on the small carrier table; only that
    carrier's flights then meet the tickets.
    """
    carriers = distinct_airlines(airlines).filter(F.col("airline_name") == F.lit(name)).select("airline_id")
    fleet = (distinct_flights(flights).join(carriers, "airline_id", "left_semi")
             .select("flight_id", "aircraft_type"))
    return (tickets.select("flight_id", "passenger_first", "passenger_last").join(fleet, "flight_id")
            .groupBy("passenger_first", "passenger_last", "aircraft_type")
            .agg(F.count(F.lit(1)).alias("ticket_count")))


def average_fare_by_cabin(tickets: DataFrame) -> DataFrame:
    """Mean undiscounted price per cabin: an exact whole-number sum divided once."""
    return (tickets.groupBy("cabin")
            .agg((F.sum("price") / F.count("price")).alias("average_price")))


def revenue_by_airline(tickets: DataFrame, flights: DataFrame, airlines: DataFrame,
                       premium_accounts: DataFrame) -> DataFrame:
    """Ticket count, gross and net revenue per carrier name.

    Tickets are first summed per flight (map-side partial aggregation), so
    only one row per flight meets the flight and carrier tables.
    """
    prem = premium_accounts.select("account_id", "discount_pct")
    per_flight = (join_unique(tickets.select("ticket_id", "flight_id", "account_id", "price"), prem, "account_id", ["ticket_id"])
                  .groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("gross"),
                       F.sum(_paid_hundredths(F.col("price"), F.col("discount_pct"))).alias("paid100")))
    fleet = distinct_flights(flights).select("flight_id", "airline_id")
    names = distinct_airlines(airlines).select("airline_id", "airline_name")
    return (per_flight.join(fleet, "flight_id").join(names, "airline_id")
            .groupBy("airline_name")
            .agg(F.sum("n").alias("tickets"), F.sum("gross").alias("gross"),
                 (F.sum("paid100") / F.lit(100)).alias("net")))


def premium_share_by_airline(tickets: DataFrame, flights: DataFrame, airlines: DataFrame,
                             premium_accounts: DataFrame) -> DataFrame:
    """Tickets, tickets bought by premium accounts, and their share, per carrier name.

    A ticket counts as premium when its buyer has a premium row; tickets
    without a buyer are standard. Counts are summed per flight first, so
    only one row per flight meets the flight and carrier tables.
    """
    members = premium_accounts.select("account_id").distinct().withColumn("_premium", F.lit(1))
    per_flight = (join_unique(tickets.select("ticket_id", "flight_id", "account_id"), members, "account_id", ["ticket_id"])
                  .groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.count("_premium").alias("p")))
    fleet = distinct_flights(flights).select("flight_id", "airline_id")
    names = distinct_airlines(airlines).select("airline_id", "airline_name")
    return (per_flight.join(fleet, "flight_id").join(names, "airline_id")
            .groupBy("airline_name")
            .agg(F.sum("n").alias("tickets"), F.sum("p").alias("premium_tickets"))
            .withColumn("premium_share", F.col("premium_tickets") / F.col("tickets")))


def average_discounted_fare_by_cabin_tier(tickets: DataFrame, accounts: DataFrame,
                                          premium_accounts: DataFrame) -> DataFrame:
    """Count and mean price paid per cabin and customer tier.

    Tickets are summed per buyer and cabin first, so a buyer costs a few rows at most.
    """
    tiers = customer_tiers(accounts, premium_accounts)
    bought = tickets.groupBy("account_id", "cabin").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"))
    return (bought.join(tiers, "account_id")
            .groupBy("cabin", "tier")
            .agg(F.sum("n").alias("tickets"),
                 (F.sum(_paid_hundredths(F.col("price"), F.col("discount_pct"))) / (F.sum("n") * F.lit(100))).alias("average_paid")))


def tickets_per_route(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Flights and sold tickets per ordered (departure, arrival) pair."""
    sold = tickets.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"))
    return (distinct_flights(flights).select("flight_id", "departure_code", "arrival_code")
            .join(sold, "flight_id", "left")
            .groupBy("departure_code", "arrival_code")
            .agg(F.count(F.lit(1)).alias("flights"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tickets")))


def buyer_spend(tickets: DataFrame, accounts: DataFrame, premium_accounts: DataFrame) -> DataFrame:
    """Tickets and amount paid per known buying account.

    Tickets are summed per account before any join, so a single account that
    buys a large share of all tickets costs one row, not a hot partition.
    """
    per_account = (tickets.filter(F.col("account_id").isNotNull()).groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("tickets"), F.sum("price").alias("price_sum")))
    prem = premium_accounts.select("account_id", "discount_pct")
    return (per_account.join(accounts.select("account_id"), "account_id", "left_semi")
            .join(prem, "account_id", "left")
            .select("account_id", "tickets",
                    (_paid_hundredths(F.col("price_sum"), F.col("discount_pct")) / F.lit(100)).alias("spend")))


def airport_traffic(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Departing and arriving flights and departing tickets per airport code.

    Each flight contributes one row for its departure end and one for its
    arrival end; a single grouping then counts both, with no join of ends.
    """
    sold = tickets.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"))
    fl = distinct_flights(flights).select("flight_id", "departure_code", "arrival_code").join(sold, "flight_id", "left")
    ends = fl.select(
        F.explode(F.array(
            F.struct(F.col("departure_code").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr"),
                     F.coalesce(F.col("n"), F.lit(0)).alias("tix")),
            F.struct(F.col("arrival_code").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr"),
                     F.lit(0).cast("long").alias("tix")),
        )).alias("e"))
    return (ends.groupBy(F.col("e.code").alias("airport_code"))
            .agg(F.sum("e.dep").cast("long").alias("departures"), F.sum("e.arr").cast("long").alias("arrivals"),
                 F.sum("e.tix").cast("long").alias("tickets_departing")))

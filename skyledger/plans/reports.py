"""Report jobs over a table folder, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import reports as ops
from skyledger.plans import parameters
from skyledger.sources import read_table, read_tables


def premium_customers(spark: SparkSession, root: str) -> DataFrame:
    """Names and discount of premium customers."""
    return ops.premium_customers(*read_tables(spark, root, "accounts", "premium_accounts"))


def fares_by_birth_year(spark: SparkSession, root: str, born_after: int = 1999) -> DataFrame:
    """Distinct prices paid by buyers born after ``born_after``, with their names."""
    return ops.fares_by_birth_year(*read_tables(spark, root, "tickets", "accounts"), born_after=born_after)


def airlines_by_aircraft(spark: SparkSession, root: str, types=ops.DEFAULT_AIRCRAFT_TYPES) -> DataFrame:
    """Carrier names flying any of ``types``."""
    return ops.airlines_by_aircraft(*read_tables(spark, root, "airlines", "flights"), types=types)


def customer_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Every account as premium or standard, with its discount."""
    return ops.customer_tiers(*read_tables(spark, root, "accounts", "premium_accounts"))


def discounted_fares(spark: SparkSession, root: str) -> DataFrame:
    """Each ticket of a known buyer priced after the premium discount."""
    return ops.discounted_fares(*read_tables(spark, root, "tickets", "accounts", "premium_accounts"))


def free_seats_by_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Unsold seats per carrier name and aircraft type."""
    return ops.free_seats_by_fleet(*read_tables(spark, root, "flights", "airlines"))


def airline_passengers(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Tickets per passenger and aircraft type for one carrier name (default: the busiest)."""
    tickets, flights, airlines = read_tables(spark, root, "tickets", "flights", "airlines")
    if name is None:
        name = parameters.busiest_airline_name(flights, airlines)
    return ops.airline_passengers(tickets, flights, airlines, name)


def average_fare_by_cabin(spark: SparkSession, root: str) -> DataFrame:
    """Mean undiscounted price per cabin."""
    return ops.average_fare_by_cabin(read_table(spark, root, "tickets"))


def revenue_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Tickets, gross and net revenue per carrier name."""
    return ops.revenue_by_airline(*read_tables(spark, root, "tickets", "flights", "airlines", "premium_accounts"))


def premium_share_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Share of each carrier's tickets bought by premium customers."""
    return ops.premium_share_by_airline(*read_tables(spark, root, "tickets", "flights", "airlines", "premium_accounts"))


def average_discounted_fare_by_cabin_tier(spark: SparkSession, root: str) -> DataFrame:
    """Mean price paid after discount per cabin and tier."""
    return ops.average_discounted_fare_by_cabin_tier(*read_tables(spark, root, "tickets", "accounts", "premium_accounts"))


def tickets_per_route(spark: SparkSession, root: str) -> DataFrame:
    """Flights and tickets per departure-arrival route."""
    return ops.tickets_per_route(*read_tables(spark, root, "tickets", "flights"))


def buyer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Tickets and amount paid per buying account."""
    return ops.buyer_spend(*read_tables(spark, root, "tickets", "accounts", "premium_accounts"))


def airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and departing tickets per airport code."""
    return ops.airport_traffic(*read_tables(spark, root, "tickets", "flights"))


# Reference SQL (DuckDB) for the reports above.
_FLIGHTS = "(SELECT DISTINCT ON (flight_id) * FROM flights)"
_AIRLINES = "(SELECT DISTINCT ON (airline_id) * FROM airlines)"

PREMIUM_CUSTOMERS_SQL = """
SELECT a.first_name, a.last_name, p.discount_pct
FROM accounts a JOIN premium_accounts p ON a.account_id = p.account_id
"""

FARES_BY_BIRTH_YEAR_SQL = """
SELECT DISTINCT a.first_name, a.last_name, a.birth_year, t.price
FROM tickets t JOIN accounts a ON t.account_id = a.account_id
WHERE a.birth_year > 1999
"""

AIRLINES_BY_AIRCRAFT_SQL = """
SELECT DISTINCT a.airline_name FROM airlines a JOIN flights f ON a.airline_id = f.airline_id
WHERE f.aircraft_type IN ('Boeing 737', 'Boeing 737 MAX', 'Boeing 747', 'Boeing 757')
"""

CUSTOMER_TIERS_SQL = """
SELECT a.account_id,
       CASE WHEN p.account_id IS NOT NULL THEN 'premium' ELSE 'standard' END AS tier,
       p.discount_pct
FROM accounts a LEFT JOIN premium_accounts p ON a.account_id = p.account_id
"""

DISCOUNTED_FARES_SQL = """
SELECT t.ticket_id, t.price, t.cabin,
       CASE WHEN p.account_id IS NOT NULL THEN 'premium' ELSE 'standard' END AS tier,
       CASE WHEN p.account_id IS NOT NULL THEN t.price * (100 - p.discount_pct) / 100
            ELSE CAST(t.price AS DOUBLE) END AS discounted_price
FROM tickets t JOIN accounts a ON t.account_id = a.account_id
LEFT JOIN premium_accounts p ON a.account_id = p.account_id
"""

FREE_SEATS_BY_FLEET_SQL = f"""
SELECT a.airline_name, f.aircraft_type, sum(f.seats_free)::BIGINT AS total_seats_free
FROM {_FLIGHTS} f JOIN {_AIRLINES} a ON f.airline_id = a.airline_id
GROUP BY a.airline_name, f.aircraft_type
"""

AIRLINE_PASSENGERS_SQL = f"""
SELECT t.passenger_first, t.passenger_last, f.aircraft_type, count(*) AS ticket_count
FROM tickets t JOIN {_FLIGHTS} f ON t.flight_id = f.flight_id
JOIN {_AIRLINES} a ON f.airline_id = a.airline_id
WHERE a.airline_name = {parameters.BUSIEST_AIRLINE_NAME_SQL}
GROUP BY t.passenger_first, t.passenger_last, f.aircraft_type
"""

AVERAGE_FARE_BY_CABIN_SQL = """
SELECT cabin, sum(price) / count(price) AS average_price FROM tickets GROUP BY cabin
"""

REVENUE_BY_AIRLINE_SQL = f"""
SELECT a.airline_name, count(*) AS tickets, sum(t.price)::BIGINT AS gross,
       sum(t.price * (100 - coalesce(p.discount_pct, 0))) / 100 AS net
FROM tickets t JOIN {_FLIGHTS} f ON t.flight_id = f.flight_id
JOIN {_AIRLINES} a ON f.airline_id = a.airline_id
LEFT JOIN premium_accounts p ON t.account_id = p.account_id
GROUP BY a.airline_name
"""

PREMIUM_SHARE_BY_AIRLINE_SQL = f"""
SELECT a.airline_name, count(*) AS tickets, count(p.account_id) AS premium_tickets,
       count(p.account_id) / count(*) AS premium_share
FROM tickets t JOIN {_FLIGHTS} f ON t.flight_id = f.flight_id
JOIN {_AIRLINES} a ON f.airline_id = a.airline_id
LEFT JOIN (SELECT DISTINCT account_id FROM premium_accounts) p ON t.account_id = p.account_id
GROUP BY a.airline_name
"""

AVERAGE_DISCOUNTED_FARE_BY_CABIN_TIER_SQL = """
SELECT t.cabin, CASE WHEN p.account_id IS NOT NULL THEN 'premium' ELSE 'standard' END AS tier,
       count(*) AS tickets,
       sum(t.price * (100 - coalesce(p.discount_pct, 0))) / (count(*) * 100) AS average_paid
FROM tickets t JOIN accounts a ON t.account_id = a.account_id
LEFT JOIN premium_accounts p ON a.account_id = p.account_id
GROUP BY 1, 2
"""

TICKETS_PER_ROUTE_SQL = f"""
SELECT f.departure_code, f.arrival_code, count(*) AS flights, coalesce(sum(s.n), 0)::BIGINT AS tickets
FROM {_FLIGHTS} f LEFT JOIN (SELECT flight_id, count(*) AS n FROM tickets GROUP BY flight_id) s
  ON f.flight_id = s.flight_id
GROUP BY f.departure_code, f.arrival_code
"""

BUYER_SPEND_SQL = """
SELECT t.account_id, count(*) AS tickets,
       sum(t.price) * (100 - coalesce(any_value(p.discount_pct), 0)) / 100 AS spend
FROM tickets t JOIN accounts a ON t.account_id = a.account_id
LEFT JOIN premium_accounts p ON t.account_id = p.account_id
GROUP BY t.account_id
"""

AIRPORT_TRAFFIC_SQL = f"""
WITH f AS (SELECT * FROM {_FLIGHTS}),
     s AS (SELECT flight_id, count(*) AS n FROM tickets GROUP BY flight_id),
     ends AS (
       SELECT f.departure_code AS code, 1 AS dep, 0 AS arr, coalesce(s.n, 0) AS tix
       FROM f LEFT JOIN s ON f.flight_id = s.flight_id
       UNION ALL
       SELECT f.arrival_code, 0, 1, 0 FROM f)
SELECT code AS airport_code, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
       sum(tix)::BIGINT AS tickets_departing
FROM ends GROUP BY code
"""

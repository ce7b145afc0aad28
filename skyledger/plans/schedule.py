"""Jobs over the flight schedule: manifests, load factors, revenue by month, booking curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import checks
from skyledger.operators import ingest
from skyledger.operators import schedule as ops
from skyledger.plans.ingest import TICKET_DECISIONS_SQL
from skyledger.sources import read_table, read_tables, scratch_folder

#: Parts into which lists are dealt by date. Spark joins small parts and splits large ones;
#: with fewer parts, large dates would share one and each be split with it into many files.
_DATE_PARTS = 200


def write_manifests(manifests: DataFrame, location: str) -> DataFrame:
    """File passenger lists by departure date; reading one date touches its folder alone.

    Each date goes to few files, and a date with very many passengers to several. Rebalancing
    does that without first computing the lists once more to find out how many fall on a date.
    """
    (manifests.hint("rebalance", _DATE_PARTS, "departure_date").sortWithinPartitions("departure_date", "flight_id", "line_no")
     .write.partitionBy("departure_date").parquet(location))
    # The declared schema keeps a date column even where no flight has a date.
    return manifests.sparkSession.read.schema(manifests.schema).parquet(location)


def passenger_manifests(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write the passenger list of every flight to a new folder and read it back."""
    lists = ops.passenger_manifests(*read_tables(spark, root, "tickets", "flights", "flight_schedule"))
    return write_manifests(lists, location or scratch_folder(spark, "manifests")).select(*lists.columns)


def route_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Ticket revenue per route and month of departure."""
    return ops.route_revenue_by_month(*read_tables(spark, root, "tickets", "flights", "flight_schedule", "premium_accounts"))


def cabin_load_factor(spark: SparkSession, root: str) -> DataFrame:
    """Share of each cabin's seats that are sold."""
    return ops.cabin_load_factor(*read_tables(spark, root, "tickets", "flights", "flight_schedule"))


def account_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Tickets, spend and discount of every account over all its tickets."""
    return ops.account_lifetime_value(*read_tables(spark, root, "accounts", "tickets", "premium_accounts"))


def booking_curve(spark: SparkSession, root: str) -> DataFrame:
    """How admitted ticket requests build up on each route as departure nears."""
    requests, flights, accounts = read_tables(spark, root, "ticket_requests", "flights", "accounts")
    decided = ingest.judge_ticket_requests(checks.dedupe(requests, "request_seq"), flights, accounts)
    return ops.booking_curve(decided.where("reject_reason IS NULL").select("flight_id", "received_at"), flights, read_table(spark, root, "flight_schedule"))


# Reference SQL (DuckDB) for the jobs above.
_DATED = """(SELECT f.*, s.departure_date, s.economy_seats, s.business_seats, s.first_class_seats
             FROM (SELECT DISTINCT ON (flight_id) * FROM flights) f
             LEFT JOIN (SELECT DISTINCT ON (flight_id) * FROM flight_schedule) s ON f.flight_id = s.flight_id)"""

PASSENGER_MANIFESTS_SQL = f"""
SELECT t.ticket_id, d.departure_date, t.flight_id, d.departure_code, d.arrival_code,
       row_number() OVER (PARTITION BY t.flight_id ORDER BY t.seat_no, t.ticket_id)::INT AS line_no,
       t.seat_no, t.cabin, t.passenger_first, t.passenger_last,
       count(*) OVER (PARTITION BY t.flight_id, t.seat_no) > 1 AS seat_shared
FROM tickets t JOIN {_DATED} d ON t.flight_id = d.flight_id
"""

ROUTE_REVENUE_BY_MONTH_SQL = f"""
SELECT d.departure_code, d.arrival_code, date_trunc('month', d.departure_date)::DATE AS month, count(*) AS tickets,
       sum(t.price)::BIGINT AS gross, sum(t.price * (100 - coalesce(p.discount_pct, 0))) / 100 AS net
FROM tickets t JOIN {_DATED} d ON t.flight_id = d.flight_id
LEFT JOIN premium_accounts p ON t.account_id = p.account_id
GROUP BY 1, 2, 3
"""

CABIN_LOAD_FACTOR_SQL = f"""
WITH c AS (
  SELECT flight_id, 'Economy' AS cabin, economy_seats AS seats_total FROM {_DATED}
  UNION ALL SELECT flight_id, 'Business', business_seats FROM {_DATED}
  UNION ALL SELECT flight_id, 'First Class', first_class_seats FROM {_DATED}),
t AS (SELECT flight_id, cabin, count(*) AS n FROM tickets GROUP BY ALL)
SELECT c.flight_id, c.cabin, coalesce(t.n, 0) AS seats_sold, c.seats_total,
       CASE WHEN c.seats_total > 0 THEN coalesce(t.n, 0) / c.seats_total END AS load_factor
FROM c LEFT JOIN t ON c.flight_id = t.flight_id AND c.cabin = t.cabin
"""

ACCOUNT_LIFETIME_VALUE_SQL = """
SELECT a.account_id, count(t.ticket_id) AS tickets,
       coalesce(sum(t.price * (100 - coalesce(p.discount_pct, 0))), 0) / 100 AS spend,
       coalesce(sum(t.price * coalesce(p.discount_pct, 0)), 0) / 100 AS discount_used
FROM accounts a LEFT JOIN tickets t ON a.account_id = t.account_id
LEFT JOIN premium_accounts p ON a.account_id = p.account_id
GROUP BY 1
"""

BOOKING_CURVE_SQL = f"""
WITH b AS (
  SELECT d.departure_code, d.arrival_code,
         date_diff('day', (r.received_at AT TIME ZONE 'UTC')::DATE, d.departure_date)::INT AS days_before
  FROM ({TICKET_DECISIONS_SQL}) x JOIN (SELECT DISTINCT ON (request_seq) * FROM ticket_requests) r ON x.request_seq = r.request_seq
  JOIN {_DATED} d ON x.flight_id = d.flight_id
  WHERE x.reject_reason IS NULL AND d.departure_date IS NOT NULL)
SELECT departure_code, arrival_code, days_before, count(*) AS bookings,
       sum(count(*)) OVER (PARTITION BY departure_code, arrival_code ORDER BY days_before DESC)::BIGINT AS booked_so_far
FROM b GROUP BY 1, 2, 3
"""

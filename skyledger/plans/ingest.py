"""Batch loads of the incoming feeds into a booking store.

Each load reads the newest commit of a :class:`BookingStore`, decides every
record of the batch, writes the accepted rows, the changed tables and the
quarantined rows, and publishes them in one commit together with the id
counters. A batch label already committed is never loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import checks
from skyledger.operators import ingest as ops
from skyledger.operators import inventory, keys
from skyledger.plans.sql_text import AS_OF_YEAR, blank, unread, whole_number
from skyledger.sources import read_table, read_tables, scratch_folder
from skyledger.sources.store import BookingStore, Commit, staged_folder


def open_store(spark: SparkSession, root: str, location: str | None = None) -> BookingStore:
    """A store seeded from the table folder ``root``, kept at ``location``."""
    return BookingStore(spark, location or scratch_folder(spark, "booking-store"), seed=root)


# ------------------------------------------------------------------ loads


def load_ticket_requests(store: BookingStore, requests: DataFrame, batch: str | None = None,
                         base: Commit | None = None, publish: bool = True) -> tuple[DataFrame, Commit]:
    """Number, validate and admit ticket requests, then commit tickets and seats.

    Tickets are appended and the seats taken per flight are recorded as a
    seat change, both in the same commit. Returns the decisions
    (``request_seq``, ``ticket_id``, ``reject_reason``) and the new commit.
    """
    store.refuse_repeat(batch)
    base = base or store.head()
    last = store.counter("last_ticket_id", base)
    flights = store.table("flights", base)
    ids = Observation()
    decided = store.stage(ops.decide_ticket_requests(requests, flights, store.table("accounts", base), last)
                          .observe(ids, F.max("ticket_id").alias("last")), "ticket_decisions")
    admitted = ops.admitted_tickets(decided)
    issued = ids.get["last"]
    commit = store.commit(
        append={"tickets": admitted},
        seats_taken=admitted.groupBy("flight_id").agg(F.count(F.lit(1)).alias("taken")),
        quarantine={"ticket_requests": decided.filter(F.col("reject_reason").isNotNull())},
        counters={"last_ticket_id": int(issued) if issued is not None else last},
        batch=batch, base=base, publish=publish)
    return decided, commit


def load_account_signups(store: BookingStore, signups: DataFrame, as_of_year: int | None = None,
                         batch: str | None = None, base: Commit | None = None,
                         publish: bool = True) -> tuple[DataFrame, Commit]:
    """Validate sign-ups, number the accepted ones and append them to accounts."""
    store.refuse_repeat(batch)
    base = base or store.head()
    last = store.counter("last_account_id", base)
    decided = store.stage(ops.decide_account_signups(signups, last, as_of_year), "signup_decisions")
    issued = decided.agg(F.max("account_id")).first()[0]
    commit = store.commit(
        append={"accounts": ops.new_accounts(decided)},
        quarantine={"account_signups": decided.filter(F.col("reject_reason").isNotNull())},
        counters={"last_account_id": int(issued) if issued is not None else last},
        batch=batch, base=base, publish=publish, outcome=staged_folder(decided))
    return decided, commit


def load_premium_enrollments(store: BookingStore, enrollments: DataFrame, batch: str | None = None,
                             base: Commit | None = None, publish: bool = True) -> tuple[DataFrame, Commit]:
    """Validate enrollments and append the accepted ones to premium_accounts."""
    store.refuse_repeat(batch)
    base = base or store.head()
    decided = store.stage(ops.decide_premium_enrollments(
        enrollments, store.table("premium_accounts", base), store.table("accounts", base)), "enroll_decisions")
    commit = store.commit(
        append={"premium_accounts": ops.new_premium_rows(decided)},
        quarantine={"premium_enrollments": decided.filter(F.col("reject_reason").isNotNull())},
        batch=batch, base=base, publish=publish)
    return decided, commit


# ------------------------------------------------------------------ jobs


def ingest_ticket_requests(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Load the ticket request feed of ``root`` into a store seeded from ``root``."""
    store = open_store(spark, root, store_location)
    decided, _ = load_ticket_requests(store, read_table(spark, root, "ticket_requests"))
    return decided.select("request_seq", "ticket_id", "reject_reason")


def ingest_account_signups(spark: SparkSession, root: str, as_of_year: int | None = None,
                           store_location: str | None = None) -> DataFrame:
    """Load the sign-up feed; the age rule uses ``as_of_year`` (default: the current year)."""
    signups = read_table(spark, root, "account_signups")
    decided, _ = load_account_signups(open_store(spark, root, store_location), signups, as_of_year)
    return decided.select("signup_seq", "account_id", "reject_reason")


def ingest_premium_enrollments(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Load the premium enrollment feed."""
    decided, _ = load_premium_enrollments(open_store(spark, root, store_location),
                                          read_table(spark, root, "premium_enrollments"))
    return decided.select("enroll_seq", "account_id", "discount_pct", "reject_reason")


def assign_ticket_ids(spark: SparkSession, root: str, last_ticket_id: int | None = None) -> DataFrame:
    """Ticket ids for every request, after ``last_ticket_id`` (default: the largest stored)."""
    req, tickets = read_tables(spark, root, "ticket_requests", "tickets")
    last = keys.last_id(tickets, "ticket_id") if last_ticket_id is None else last_ticket_id
    return keys.assign_ticket_ids(req, last).select("request_seq", "ticket_id")


def assign_account_ids(spark: SparkSession, root: str, last_account_id: int | None = None) -> DataFrame:
    """Account ids for every sign-up without a supplied id, after the largest stored."""
    signups, accounts = read_tables(spark, root, "account_signups", "accounts")
    last = keys.last_id(accounts, "account_id") if last_account_id is None else last_account_id
    return keys.assign_account_ids(signups, last).select("signup_seq", "account_id")


def admit_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Seat admission of every request whose flight exists."""
    return inventory.admit_bookings(*read_tables(spark, root, "ticket_requests", "flights"))


def decrement_seats(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Take one seat per admitted request and store the updated flights; returns them."""
    store = open_store(spark, root, store_location)
    base = store.head()
    flights = store.table("flights", base)
    admitted = inventory.admit_bookings(read_table(spark, root, "ticket_requests"), flights).filter("admitted")
    commit = store.commit(replace={"flights": inventory.decrement_seats(flights, admitted)}, base=base)
    return store.table("flights", commit)


def seat_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Seats before and after a full ticket load, per flight."""
    req, flights, accounts, tickets = read_tables(spark, root, "ticket_requests", "flights", "accounts", "tickets")
    decided = ops.decide_ticket_requests(req, flights, accounts, keys.last_id(tickets, "ticket_id"))
    return inventory.seat_reconciliation(flights, ops.admitted_tickets(decided))


def reject_summary(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """Count of each outcome of the three feed loads."""
    req, signups, enr, flights, accounts, prem = read_tables(
        spark, root, "ticket_requests", "account_signups", "premium_enrollments", "flights", "accounts",
        "premium_accounts")
    # Outcomes do not depend on the ids a load would issue, so nothing is numbered here.
    parts = [
        ops.judge_ticket_requests(checks.dedupe(req, "request_seq"), flights, accounts)
        .select(F.lit("ticket_requests").alias("feed"), "reject_reason"),
        checks.validate_account_signups(checks.dedupe(signups, "signup_seq"), as_of_year)
        .select(F.lit("account_signups").alias("feed"), "reject_reason"),
        ops.decide_premium_enrollments(enr, prem, accounts)
        .select(F.lit("premium_enrollments").alias("feed"), "reject_reason"),
    ]
    outcomes = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (outcomes.groupBy("feed", F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows")))


# Reference SQL (DuckDB) for the jobs above, with the age rule as of AS_OF_YEAR.
_REQ = "(SELECT DISTINCT ON (request_seq) * FROM ticket_requests)"
_FLIGHTS = "(SELECT DISTINCT ON (flight_id) * FROM flights)"

TICKET_DECISIONS_SQL = f"""
WITH n AS (
  SELECT r.*, (SELECT coalesce(max(ticket_id), 0) FROM tickets)
              + row_number() OVER (ORDER BY received_at, request_seq) AS new_id
  FROM {_REQ} r),
v AS (
  SELECT request_seq, new_id, received_at, flight_id,
    CASE WHEN {unread('price')} OR {unread('seat_no')} THEN 'bad_type'
         WHEN length({blank('passenger_first')}) > 255
           OR length({blank('passenger_last')}) > 255 THEN 'too_long'
         WHEN {blank('price')} IS NULL OR {blank('cabin')} IS NULL OR {blank('seat_no')} IS NULL
           OR flight_id IS NULL THEN 'not_null'
         WHEN cabin NOT IN ('Economy', 'Business', 'First Class') THEN 'cabin'
         WHEN (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts))
           OR flight_id NOT IN (SELECT flight_id FROM flights) THEN 'missing_parent'
    END AS reason
  FROM n),
k AS (
  SELECT v.request_seq, f.seats_free,
         row_number() OVER (PARTITION BY v.flight_id ORDER BY v.received_at, v.request_seq) AS k
  FROM v JOIN {_FLIGHTS} f ON v.flight_id = f.flight_id WHERE v.reason IS NULL)
SELECT v.request_seq, v.new_id AS ticket_id, v.flight_id,
       CASE WHEN v.reason IS NOT NULL THEN v.reason WHEN k.k <= k.seats_free THEN NULL ELSE 'sold_out' END
         AS reject_reason
FROM v LEFT JOIN k ON v.request_seq = k.request_seq
"""

INGEST_TICKET_REQUESTS_SQL = f"SELECT request_seq, ticket_id, reject_reason FROM ({TICKET_DECISIONS_SQL})"

_SIGNUP_REASON = f"""
    CASE WHEN account_id IS NOT NULL THEN 'supplied_id'
         WHEN {unread('birth_year')} THEN 'bad_type'
         WHEN length({blank('first_name')}) > 255 OR length({blank('last_name')}) > 255 THEN 'too_long'
         WHEN {blank('first_name')} IS NULL OR {blank('last_name')} IS NULL
           OR {whole_number(blank('birth_year'))} IS NULL THEN 'not_null'
         WHEN {AS_OF_YEAR} - {whole_number(blank('birth_year'))} < 18
           THEN 'underage'
    END"""

SIGNUP_DECISIONS_SQL = f"""
WITH v AS (SELECT *, {_SIGNUP_REASON} AS reason FROM (SELECT DISTINCT ON (signup_seq) * FROM account_signups))
SELECT signup_seq,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(account_id), 0) FROM accounts)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY received_at, signup_seq) END AS account_id,
       reason AS reject_reason
FROM v
"""

INGEST_ACCOUNT_SIGNUPS_SQL = SIGNUP_DECISIONS_SQL

INGEST_PREMIUM_ENROLLMENTS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (enroll_seq) * FROM premium_enrollments),
v AS (
  SELECT enroll_seq, received_at, account_id, {whole_number(blank('discount_pct'))} AS discount_pct,
    CASE WHEN {unread('discount_pct')} THEN 'bad_type'
         WHEN account_id IS NULL OR {whole_number(blank('discount_pct'))} IS NULL THEN 'not_null'
         WHEN {whole_number(blank('discount_pct'))} NOT BETWEEN 0 AND 100 THEN 'discount_range'
         WHEN account_id NOT IN (SELECT account_id FROM accounts) THEN 'missing_parent'
         WHEN account_id IN (SELECT account_id FROM premium_accounts) THEN 'duplicate_key'
    END AS reason
  FROM e)
SELECT enroll_seq, account_id, discount_pct,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN row_number() OVER (PARTITION BY account_id, reason IS NULL ORDER BY received_at, enroll_seq) > 1
              THEN 'duplicate_key' END AS reject_reason
FROM v
"""

ASSIGN_TICKET_IDS_SQL = f"""
SELECT request_seq, (SELECT coalesce(max(ticket_id), 0) FROM tickets)
       + row_number() OVER (ORDER BY received_at, request_seq) AS ticket_id
FROM {_REQ}
"""

ASSIGN_ACCOUNT_IDS_SQL = """
SELECT signup_seq,
       CASE WHEN account_id IS NULL THEN (SELECT coalesce(max(account_id), 0) FROM accounts)
            + row_number() OVER (PARTITION BY account_id IS NULL ORDER BY received_at, signup_seq) END AS account_id
FROM (SELECT DISTINCT ON (signup_seq) * FROM account_signups)
"""

_ADMISSIONS = f"""
SELECT r.request_seq, r.flight_id,
       row_number() OVER (PARTITION BY r.flight_id ORDER BY r.received_at, r.request_seq) <= f.seats_free AS admitted
FROM {_REQ} r JOIN {_FLIGHTS} f ON r.flight_id = f.flight_id
"""

ADMIT_BOOKINGS_SQL = _ADMISSIONS

DECREMENT_SEATS_SQL = f"""
SELECT f.flight_id, f.aircraft_type, f.seats_free - coalesce(a.n, 0) AS seats_free, f.airline_id,
       f.arrival_code, f.departure_code
FROM {_FLIGHTS} f LEFT JOIN (SELECT flight_id, count(*) AS n FROM ({_ADMISSIONS}) WHERE admitted GROUP BY flight_id) a
  ON f.flight_id = a.flight_id
"""

SEAT_RECONCILIATION_SQL = f"""
SELECT f.flight_id, f.seats_free AS seats_before, coalesce(a.n, 0)::BIGINT AS admitted,
       f.seats_free - coalesce(a.n, 0) AS seats_after
FROM {_FLIGHTS} f LEFT JOIN (SELECT flight_id, count(*) AS n FROM ({TICKET_DECISIONS_SQL})
                             WHERE reject_reason IS NULL GROUP BY flight_id) a
  ON f.flight_id = a.flight_id
"""

REJECT_SUMMARY_SQL = f"""
SELECT 'ticket_requests' AS feed, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS rows
FROM ({TICKET_DECISIONS_SQL}) GROUP BY 2
UNION ALL
SELECT 'account_signups', coalesce(reject_reason, 'accepted'), count(*) FROM ({SIGNUP_DECISIONS_SQL}) GROUP BY 2
UNION ALL
SELECT 'premium_enrollments', coalesce(reject_reason, 'accepted'), count(*)
FROM ({INGEST_PREMIUM_ENROLLMENTS_SQL}) GROUP BY 2
"""

"""Coercion and rule-check jobs over the incoming feeds and reference files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import checks as ops
from skyledger.plans.sql_text import AS_OF_YEAR, blank, unread, whole_number
from skyledger.sources import read_table, read_tables


def dedupe_ticket_requests(spark: SparkSession, root: str) -> DataFrame:
    """Ticket requests with resends merged: one row per request_seq."""
    return ops.dedupe(read_table(spark, root, "ticket_requests"), "request_seq")


def conform_ticket_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed price, seat, cabin and names of each request, marking bad_type and too_long."""
    req = ops.dedupe(read_table(spark, root, "ticket_requests"), "request_seq")
    return ops.conform_ticket_requests(req).select(
        "request_seq", "price", "seat_no", "cabin", "passenger_first", "passenger_last", "reject_reason")


def conform_account_signups(spark: SparkSession, root: str) -> DataFrame:
    """Typed names and birth year of each sign-up, marking bad_type and too_long."""
    signups = ops.dedupe(read_table(spark, root, "account_signups"), "signup_seq")
    return ops.conform_account_signups(signups).select(
        "signup_seq", "first_name", "last_name", "birth_year", "reject_reason")


def conform_premium_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Whole-number discount of each enrollment, marking bad_type."""
    enr = ops.dedupe(read_table(spark, root, "premium_enrollments"), "enroll_seq")
    return ops.conform_premium_enrollments(enr).select("enroll_seq", "account_id", "discount_pct", "reject_reason")


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """not_null for requests missing price, cabin, seat_no or flight_id."""
    req = ops.dedupe(read_table(spark, root, "ticket_requests"), "request_seq")
    return ops.check_required_fields(req).select("request_seq", "reject_reason")


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """duplicate_key for enrollments of accounts already premium or enrolled earlier."""
    enr, prem = read_tables(spark, root, "premium_enrollments", "premium_accounts")
    return ops.check_duplicate_keys(ops.dedupe(enr, "enroll_seq"), prem).select("enroll_seq", "reject_reason")


def check_parent_keys(spark: SparkSession, root: str) -> DataFrame:
    """missing_parent for requests naming an unknown account or flight."""
    req, accounts, flights = read_tables(spark, root, "ticket_requests", "accounts", "flights")
    return ops.check_parent_keys(ops.dedupe(req, "request_seq"), accounts, flights).select("request_seq", "reject_reason")


def check_discount_range(spark: SparkSession, root: str) -> DataFrame:
    """discount_range for enrollments below 0 or above 100 percent."""
    enr = ops.dedupe(read_table(spark, root, "premium_enrollments"), "enroll_seq")
    return ops.check_discount_range(enr).select("enroll_seq", "reject_reason")


def check_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    """airport_code for codes not exactly three characters long."""
    return ops.check_airport_codes(read_table(spark, root, "airports"))


def check_airline_ids(spark: SparkSession, root: str) -> DataFrame:
    """airline_id for company numbers not printing as eight characters."""
    return ops.check_airline_ids(read_table(spark, root, "airlines"))


def check_cabins(spark: SparkSession, root: str) -> DataFrame:
    """cabin for requests whose cabin is given but not an exact cabin name."""
    req = ops.dedupe(read_table(spark, root, "ticket_requests"), "request_seq")
    return ops.check_cabins(req).select("request_seq", "reject_reason")


def check_minimum_age(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    """underage for sign-ups under 18 in ``as_of_year`` (default: the current year)."""
    signups = read_table(spark, root, "account_signups")
    return ops.check_minimum_age(ops.dedupe(signups, "signup_seq"), as_of_year).select("signup_seq", "reject_reason")


# Reference SQL (DuckDB) for the jobs above.
_REQ = "(SELECT DISTINCT ON (request_seq) * FROM ticket_requests)"
_SIGNUPS = "(SELECT DISTINCT ON (signup_seq) * FROM account_signups)"
_ENROLL = "(SELECT DISTINCT ON (enroll_seq) * FROM premium_enrollments)"

DEDUPE_TICKET_REQUESTS_SQL = f"SELECT * FROM {_REQ}"

CONFORM_TICKET_REQUESTS_SQL = f"""
SELECT request_seq, {whole_number(blank('price'))} AS price, {whole_number(blank('seat_no'))} AS seat_no,
       {blank('cabin')} AS cabin, {blank('passenger_first')} AS passenger_first,
       {blank('passenger_last')} AS passenger_last,
       CASE WHEN {unread('price')} OR {unread('seat_no')} THEN 'bad_type'
            WHEN length({blank('cabin')}) > 255 OR length({blank('passenger_first')}) > 255
              OR length({blank('passenger_last')}) > 255 THEN 'too_long' END AS reject_reason
FROM {_REQ}
"""

CONFORM_ACCOUNT_SIGNUPS_SQL = f"""
SELECT signup_seq, {blank('first_name')} AS first_name, {blank('last_name')} AS last_name,
       {whole_number(blank('birth_year'))} AS birth_year,
       CASE WHEN {unread('birth_year')} THEN 'bad_type'
            WHEN length({blank('first_name')}) > 255 OR length({blank('last_name')}) > 255 THEN 'too_long'
       END AS reject_reason
FROM {_SIGNUPS}
"""

CONFORM_PREMIUM_ENROLLMENTS_SQL = f"""
SELECT enroll_seq, account_id, {whole_number(blank('discount_pct'))} AS discount_pct,
       CASE WHEN {unread('discount_pct')} THEN 'bad_type' END AS reject_reason
FROM {_ENROLL}
"""

CHECK_REQUIRED_FIELDS_SQL = f"""
SELECT request_seq,
       CASE WHEN {blank('price')} IS NULL OR {blank('cabin')} IS NULL OR {blank('seat_no')} IS NULL
              OR flight_id IS NULL THEN 'not_null' END AS reject_reason
FROM {_REQ}
"""

CHECK_DUPLICATE_KEYS_SQL = f"""
SELECT enroll_seq,
       CASE WHEN account_id IS NOT NULL AND (
              account_id IN (SELECT account_id FROM premium_accounts)
              OR row_number() OVER (PARTITION BY account_id ORDER BY received_at, enroll_seq) > 1)
            THEN 'duplicate_key' END AS reject_reason
FROM {_ENROLL}
"""

CHECK_PARENT_KEYS_SQL = f"""
SELECT request_seq,
       CASE WHEN (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts))
              OR (flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flights))
            THEN 'missing_parent' END AS reject_reason
FROM {_REQ}
"""

CHECK_DISCOUNT_RANGE_SQL = f"""
SELECT enroll_seq,
       CASE WHEN {whole_number(blank('discount_pct'))} < 0 OR {whole_number(blank('discount_pct'))} > 100
            THEN 'discount_range' END AS reject_reason
FROM {_ENROLL}
"""

CHECK_AIRPORT_CODES_SQL = """
SELECT DISTINCT airport_code, CASE WHEN length(airport_code) <> 3 THEN 'airport_code' END AS reject_reason
FROM airports
"""

CHECK_AIRLINE_IDS_SQL = """
SELECT DISTINCT airline_id, CASE WHEN length(CAST(airline_id AS VARCHAR)) <> 8 THEN 'airline_id' END AS reject_reason
FROM airlines
"""

CHECK_CABINS_SQL = f"""
SELECT request_seq,
       CASE WHEN cabin IS NOT NULL AND cabin <> '' AND cabin NOT IN ('Economy', 'Business', 'First Class')
            THEN 'cabin' END AS reject_reason
FROM {_REQ}
"""

CHECK_MINIMUM_AGE_SQL = f"""
SELECT signup_seq,
       CASE WHEN {AS_OF_YEAR} - {whole_number(blank('birth_year'))} < 18
            THEN 'underage' END AS reject_reason
FROM {_SIGNUPS}
"""

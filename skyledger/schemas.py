"""Declared schemas of the stored tables and the incoming feeds.

Tables are always read with these schemas and never inferred. Every field is
declared nullable because Parquet columns read back as nullable; which columns
are required and how long a text may be are kept in field metadata and
enforced by the checks in :mod:`skyledger.operators.checks`.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The three cabin names a ticket may carry, compared exactly.
CABINS = ("Economy", "Business", "First Class")

# Longest text, in characters, allowed in name-like columns and in airport codes.
MAX_TEXT = 255
MAX_CODE = 3


def _f(name: str, dtype: T.DataType, required: bool = True, max_length: int | None = None) -> T.StructField:
    meta: dict = {"required": required}
    if max_length is not None:
        meta["max_length"] = max_length
    return T.StructField(name, dtype, True, meta)


L, S, TS = T.LongType(), T.StringType(), T.TimestampType()

ACCOUNTS = T.StructType([
    _f("account_id", L),
    _f("first_name", S, max_length=MAX_TEXT),
    _f("last_name", S, max_length=MAX_TEXT),
    _f("birth_year", L),
])

PREMIUM_ACCOUNTS = T.StructType([
    _f("account_id", L),
    _f("discount_pct", L),
])

AIRPORTS = T.StructType([
    _f("airport_code", S, max_length=MAX_CODE),
    _f("airport_name", S, max_length=MAX_TEXT),
    _f("city", S, max_length=MAX_TEXT),
    _f("country", S, max_length=MAX_TEXT),
])

AIRLINES = T.StructType([
    _f("airline_id", L),
    _f("airline_name", S, max_length=MAX_TEXT),
    _f("country", S, max_length=MAX_TEXT),
    _f("director", S, max_length=MAX_TEXT),
])

FLIGHTS = T.StructType([
    _f("flight_id", L),
    _f("aircraft_type", S, max_length=MAX_TEXT),
    _f("seats_free", L),
    _f("airline_id", L),
    _f("arrival_code", S, max_length=MAX_CODE),
    _f("departure_code", S, max_length=MAX_CODE),
])

TICKETS = T.StructType([
    _f("ticket_id", L),
    _f("price", L),
    _f("cabin", S, max_length=MAX_TEXT),
    _f("seat_no", L),
    _f("passenger_first", S, required=False, max_length=MAX_TEXT),
    _f("passenger_last", S, required=False, max_length=MAX_TEXT),
    _f("account_id", L, required=False),
    _f("flight_id", L),
])

# The airlines' plan: when a flight departs, and all seats of each cabin, sold or not.
FLIGHT_SCHEDULE = T.StructType([
    _f("flight_id", L),
    _f("departure_date", T.DateType(), required=False),
    _f("economy_seats", L, required=False),
    _f("business_seats", L, required=False),
    _f("first_class_seats", L, required=False),
])

# Raw feeds: values as a client typed them, before conforming.
TICKET_REQUESTS = T.StructType([
    _f("request_seq", L),
    _f("requested_at", TS),
    _f("received_at", TS),
    _f("ticket_id", L, required=False),
    _f("price", S),
    _f("cabin", S),
    _f("seat_no", S),
    _f("passenger_first", S, required=False),
    _f("passenger_last", S, required=False),
    _f("account_id", L, required=False),
    _f("flight_id", L),
])

ACCOUNT_SIGNUPS = T.StructType([
    _f("signup_seq", L),
    _f("received_at", TS),
    _f("account_id", L, required=False),
    _f("first_name", S),
    _f("last_name", S),
    _f("birth_year", S),
])

PREMIUM_ENROLLMENTS = T.StructType([
    _f("enroll_seq", L),
    _f("received_at", TS),
    _f("account_id", L),
    _f("discount_pct", S),
])

DELETION_REQUESTS = T.StructType([
    _f("request_seq", L),
    _f("received_at", TS),
    _f("entity", S),
    _f("entity_key", S),
])

STORED = {
    "accounts": ACCOUNTS,
    "premium_accounts": PREMIUM_ACCOUNTS,
    "airports": AIRPORTS,
    "airlines": AIRLINES,
    "flights": FLIGHTS,
    "tickets": TICKETS,
}

FEEDS = {
    "ticket_requests": TICKET_REQUESTS,
    "account_signups": ACCOUNT_SIGNUPS,
    "premium_enrollments": PREMIUM_ENROLLMENTS,
    "deletion_requests": DELETION_REQUESTS,
}

ALL = {**STORED, **FEEDS, "flight_schedule": FLIGHT_SCHEDULE}

# Key column of each stored table.
KEYS = {
    "accounts": "account_id",
    "premium_accounts": "account_id",
    "airports": "airport_code",
    "airlines": "airline_id",
    "flights": "flight_id",
    "tickets": "ticket_id",
}


def required_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if f.metadata.get("required")]


def length_limits(schema: T.StructType) -> dict[str, int]:
    return {f.name: f.metadata["max_length"] for f in schema.fields if "max_length" in f.metadata}

"""Validation of incoming rows.

Each check marks rows instead of failing the batch: it returns the rows with a
``reject_reason`` column (NULL when the row passes). Where several rules
break, the first in the documented order is the reason. Resent feed rows
(equal sequence numbers) are merged first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import blank_to_null, first_reason, over_length, whole_number
from skyledger.operators.skew import join_unique, unless_small
from skyledger.schemas import CABINS, MAX_CODE, MAX_TEXT

BAD_TYPE = "bad_type"
TOO_LONG = "too_long"
NOT_NULL = "not_null"
CABIN = "cabin"
MISSING_PARENT = "missing_parent"
DUPLICATE_KEY = "duplicate_key"
DISCOUNT_RANGE = "discount_range"
UNDERAGE = "underage"
SUPPLIED_ID = "supplied_id"
AIRPORT_CODE = "airport_code"
AIRLINE_ID = "airline_id"
SOLD_OUT = "sold_out"

ADULT_AGE = 18


def unread(text: Column, value: Column) -> Column:
    """True when text was given (not NULL) but could not be read as a number."""
    return text.isNotNull() & value.isNull()


# ---------------------------------------------------------------- feeds: dedupe


def dedupe(feed: DataFrame, seq: str) -> DataFrame:
    """One row per sequence number: rows sharing it are resends of one record."""
    return feed.dropDuplicates([seq])


# ------------------------------------------------------------- ticket requests


def conform_ticket_requests(requests: DataFrame) -> DataFrame:
    """Typed ticket request fields plus ``reject_reason`` (bad_type, then too_long).

    Empty text becomes NULL; price and seat_no become whole numbers rounded
    half away from zero; other text is kept as given. All other columns of
    the input pass through unchanged.
    """
    price_text = blank_to_null("price")
    seat_text = blank_to_null("seat_no")
    price, seat = whole_number(price_text), whole_number(seat_text)
    out = (requests
           .withColumn("_price_text", price_text).withColumn("_seat_text", seat_text)
           .withColumn("price", price).withColumn("seat_no", seat)
           .withColumn("cabin", blank_to_null("cabin"))
           .withColumn("passenger_first", blank_to_null("passenger_first"))
           .withColumn("passenger_last", blank_to_null("passenger_last")))
    reason = first_reason(
        (unread(F.col("_price_text"), F.col("price")) | unread(F.col("_seat_text"), F.col("seat_no")), BAD_TYPE),
        (over_length(F.col("cabin"), MAX_TEXT) | over_length(F.col("passenger_first"), MAX_TEXT)
         | over_length(F.col("passenger_last"), MAX_TEXT), TOO_LONG),
    )
    return out.withColumn("reject_reason", reason).drop("_price_text", "_seat_text")


def missing_ticket_fields(conformed: DataFrame) -> Column:
    return (F.col("price").isNull() | F.col("cabin").isNull() | F.col("seat_no").isNull()
            | F.col("flight_id").isNull())


def bad_cabin(cabin: Column) -> Column:
    """True for a present cabin that is not exactly one of the cabin names."""
    return cabin.isNotNull() & (cabin != F.lit("")) & ~cabin.isin(*CABINS)


def check_required_fields(requests: DataFrame) -> DataFrame:
    """``not_null`` when price, cabin, seat_no or flight_id is missing (empty text counts)."""
    missing = (blank_to_null("price").isNull() | blank_to_null("cabin").isNull()
               | blank_to_null("seat_no").isNull() | F.col("flight_id").isNull())
    return requests.withColumn("reject_reason", F.when(missing, F.lit(NOT_NULL)))


def check_cabins(requests: DataFrame) -> DataFrame:
    """``cabin`` when the cabin is given but is not an exact cabin name."""
    return requests.withColumn("reject_reason", F.when(bad_cabin(F.col("cabin")), F.lit(CABIN)))


def with_parent_flags(requests: DataFrame, accounts: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``_account_known`` and flight columns (``seats_free``, ``_flight_known``).

    Both are left joins against one row per parent key. The requests of a hot
    account or flight are dealt over many tasks.
    """
    acc = accounts.select("account_id").distinct().withColumn("_account_known", F.lit(True))
    fl = (flights.dropDuplicates(["flight_id"]).select("flight_id", "seats_free")
          .withColumn("_flight_known", F.lit(True)))
    return join_unique(join_unique(requests, acc, "account_id", ["request_seq"]), fl, "flight_id", ["request_seq"], counted=requests)


def missing_parent(account_id: Column, flight_id: Column) -> Column:
    return ((account_id.isNotNull() & F.col("_account_known").isNull())
            | (flight_id.isNotNull() & F.col("_flight_known").isNull()))


def check_parent_keys(requests: DataFrame, accounts: DataFrame, flights: DataFrame) -> DataFrame:
    """``missing_parent`` when a non-NULL account_id or flight_id has no parent row."""
    flagged = with_parent_flags(requests, accounts, flights)
    return (flagged.withColumn("reject_reason", F.when(missing_parent(F.col("account_id"), F.col("flight_id")),
                                                       F.lit(MISSING_PARENT)))
            .drop("_account_known", "_flight_known", "seats_free"))


def ticket_request_reason(flagged: DataFrame) -> Column:
    """First broken rule of a conformed request joined by :func:`with_parent_flags`."""
    return first_reason(
        # A cabin over the length limit is not a name of a cabin; only passenger names are too long here.
        ((F.col("reject_reason") == BAD_TYPE) | over_length(F.col("passenger_first"), MAX_TEXT)
         | over_length(F.col("passenger_last"), MAX_TEXT), "_keep"),
        (missing_ticket_fields(flagged), NOT_NULL),
        (bad_cabin(F.col("cabin")), CABIN),
        (missing_parent(F.col("account_id"), F.col("flight_id")), MISSING_PARENT),
    )


def validate_ticket_requests(conformed: DataFrame, accounts: DataFrame, flights: DataFrame) -> DataFrame:
    """All ticket rules before seats: bad_type, too_long, not_null, cabin, missing_parent.

    Keeps ``seats_free`` of the named flight for the admission step.
    """
    flagged = with_parent_flags(conformed, accounts, flights)
    reason = ticket_request_reason(flagged)
    return (flagged
            .withColumn("reject_reason", F.when(reason == "_keep", F.col("reject_reason")).otherwise(reason))
            .drop("_account_known", "_flight_known"))


# ------------------------------------------------------------- account sign-ups


def conform_account_signups(signups: DataFrame) -> DataFrame:
    """Typed sign-up fields plus ``reject_reason`` (bad_type, then too_long)."""
    year_text = blank_to_null("birth_year")
    out = (signups.withColumn("_year_text", year_text)
           .withColumn("birth_year", whole_number(year_text))
           .withColumn("first_name", blank_to_null("first_name"))
           .withColumn("last_name", blank_to_null("last_name")))
    reason = first_reason(
        (unread(F.col("_year_text"), F.col("birth_year")), BAD_TYPE),
        (over_length(F.col("first_name"), MAX_TEXT) | over_length(F.col("last_name"), MAX_TEXT), TOO_LONG),
    )
    return out.withColumn("reject_reason", reason).drop("_year_text")


def underage(birth_year: Column, as_of_year: int | Column) -> Column:
    """Younger than 18 in ``as_of_year``: only calendar years count, 18 passes."""
    year = as_of_year if isinstance(as_of_year, Column) else F.lit(as_of_year)
    return (year - birth_year) < F.lit(ADULT_AGE)


def default_year(as_of_year: int | None) -> Column:
    return F.year(F.current_date()) if as_of_year is None else F.lit(as_of_year)


def check_minimum_age(signups: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """``underage`` for readable birth years less than 18 years before ``as_of_year``.

    ``as_of_year`` defaults to the current calendar year.
    """
    year = whole_number(blank_to_null("birth_year"))
    return signups.withColumn("reject_reason",
                              F.when(underage(year, default_year(as_of_year)), F.lit(UNDERAGE)))


def validate_account_signups(signups: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """All sign-up rules: supplied_id, bad_type, too_long, not_null, underage."""
    conformed = conform_account_signups(signups)
    reason = first_reason(
        (F.col("account_id").isNotNull(), SUPPLIED_ID),
        (F.col("reject_reason").isNotNull(), "_keep"),
        (F.col("first_name").isNull() | F.col("last_name").isNull() | F.col("birth_year").isNull(), NOT_NULL),
        (underage(F.col("birth_year"), default_year(as_of_year)), UNDERAGE),
    )
    return conformed.withColumn(
        "reject_reason", F.when(reason == "_keep", F.col("reject_reason")).otherwise(reason))


# ---------------------------------------------------------- premium enrollments


def conform_premium_enrollments(enrollments: DataFrame) -> DataFrame:
    """Whole-number discount (half away from zero) plus ``reject_reason`` bad_type."""
    text = blank_to_null("discount_pct")
    return (enrollments.withColumn("_text", text).withColumn("discount_pct", whole_number(text))
            .withColumn("reject_reason", F.when(unread(F.col("_text"), F.col("discount_pct")), F.lit(BAD_TYPE)))
            .drop("_text"))


def out_of_range(discount: Column) -> Column:
    return (discount < 0) | (discount > 100)


def check_discount_range(enrollments: DataFrame) -> DataFrame:
    """``discount_range`` when the read discount is below 0 or above 100."""
    value = whole_number(blank_to_null("discount_pct"))
    return enrollments.withColumn("reject_reason", F.when(out_of_range(value), F.lit(DISCOUNT_RANGE)))


def first_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Mark ``_first`` on the earliest row of each non-NULL key.

    The earliest position per key is found by an aggregation with map-side
    partial results and joined back with hot keys split, so a key shared by a
    huge share of rows never lands whole in one task, unlike a window over the key.
    """
    pos = F.struct(*[F.col(c) for c in order])
    firsts = (rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(pos).alias("_first_pos")))
    return (join_unique(rows, firsts, key, order)
            .withColumn("_first", F.coalesce(pos == F.col("_first_pos"), F.lit(False)))
            .drop("_first_pos"))


def check_duplicate_keys(enrollments: DataFrame, premium_accounts: DataFrame) -> DataFrame:
    """``duplicate_key`` when the account is already premium or enrolled earlier in the batch."""
    stored = premium_accounts.select("account_id").distinct().withColumn("_stored", F.lit(True))
    marked = join_unique(first_per_key(enrollments, "account_id", ["received_at", "enroll_seq"]), stored, "account_id", ["enroll_seq"])
    dup = F.col("account_id").isNotNull() & (F.col("_stored").isNotNull() | ~F.col("_first"))
    return marked.withColumn("reject_reason", F.when(dup, F.lit(DUPLICATE_KEY))).drop("_stored", "_first")


def validate_premium_enrollments(enrollments: DataFrame, premium_accounts: DataFrame,
                                 accounts: DataFrame) -> DataFrame:
    """All enrollment rules: bad_type, not_null, discount_range, missing_parent, duplicate_key."""
    conformed = conform_premium_enrollments(enrollments)
    # Only the accounts that the batch names are kept, so the work after the scans follows the batch.
    named = unless_small(conformed.select("account_id").distinct())
    known = accounts.select("account_id").join(named, "account_id", "left_semi").distinct().withColumn("_known", F.lit(True))
    stored = premium_accounts.select("account_id").join(named, "account_id", "left_semi").distinct().withColumn("_stored", F.lit(True))
    parents = known.join(stored, "account_id", "left")  # a premium account is an account
    flagged = join_unique(conformed, parents, "account_id", ["enroll_seq"])
    before_dup = first_reason(
        (F.col("reject_reason").isNotNull(), "_keep"),
        (F.col("account_id").isNull() | F.col("discount_pct").isNull(), NOT_NULL),
        (out_of_range(F.col("discount_pct")), DISCOUNT_RANGE),
        (F.col("_known").isNull(), MISSING_PARENT),
        (F.col("_stored").isNotNull(), DUPLICATE_KEY),
    )
    staged = flagged.withColumn(
        "reject_reason", F.when(before_dup == "_keep", F.col("reject_reason")).otherwise(before_dup))
    passing = staged.filter(F.col("reject_reason").isNull())
    rejected = staged.filter(F.col("reject_reason").isNotNull()).withColumn("_first", F.lit(True))
    ranked = first_per_key(passing, "account_id", ["received_at", "enroll_seq"])
    decided = ranked.withColumn("reject_reason", F.when(~F.col("_first"), F.lit(DUPLICATE_KEY)))
    return decided.unionByName(rejected).drop("_known", "_stored", "_first")


# ------------------------------------------------------------ reference files


def _texts_over(df: DataFrame, limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for name, limit in limits.items():
        cond = cond | over_length(F.col(name), limit)
    return cond


def _any_null(names: list[str]) -> Column:
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col(n).isNull()
    return cond


def check_airport_codes(airports: DataFrame) -> DataFrame:
    """Each distinct code with ``airport_code`` when its length is not 3 characters."""
    return (airports.select("airport_code").distinct()
            .withColumn("reject_reason", F.when(F.length("airport_code") != MAX_CODE, F.lit(AIRPORT_CODE))))


def airline_id_ok(airline_id: Column) -> Column:
    """The decimal text of the id, sign included, is exactly 8 characters."""
    return F.length(airline_id.cast("string")) == 8


def check_airline_ids(airlines: DataFrame) -> DataFrame:
    """Each distinct id with ``airline_id`` when it does not print as 8 characters."""
    return (airlines.select("airline_id").distinct()
            .withColumn("reject_reason", F.when(~airline_id_ok(F.col("airline_id")), F.lit(AIRLINE_ID))))


def validate_airports(airports: DataFrame) -> DataFrame:
    """Distinct airport rows with a reason: too_long, not_null, airport_code, duplicate_key.

    Among otherwise valid rows sharing a code, the one with the smallest
    (name, city, country) is accepted and the others are duplicates.
    """
    cols = ["airport_code", "airport_name", "city", "country"]
    conformed = airports.distinct().select(*[blank_to_null(c).alias(c) for c in cols])
    reason = first_reason(
        (_texts_over(conformed, {c: MAX_TEXT for c in cols}), TOO_LONG),
        (_any_null(cols), NOT_NULL),
        (F.length("airport_code") != MAX_CODE, AIRPORT_CODE),
    )
    staged = conformed.withColumn("reject_reason", reason)
    passing = staged.filter(F.col("reject_reason").isNull())
    ranked = first_per_key(passing, "airport_code", ["airport_name", "city", "country"])
    decided = ranked.withColumn("reject_reason", F.when(~F.col("_first"), F.lit(DUPLICATE_KEY))).drop("_first")
    return decided.unionByName(staged.filter(F.col("reject_reason").isNotNull()))


def validate_airlines(airlines: DataFrame) -> DataFrame:
    """One row per airline id with a reason: too_long, not_null, airline_id."""
    texts = ["airline_name", "country", "director"]
    conformed = airlines.dropDuplicates(["airline_id"]).select(
        "airline_id", *[blank_to_null(c).alias(c) for c in texts])
    reason = first_reason(
        (_texts_over(conformed, {c: MAX_TEXT for c in texts}), TOO_LONG),
        (_any_null(texts), NOT_NULL),
        (~airline_id_ok(F.col("airline_id")), AIRLINE_ID),
    )
    return conformed.withColumn("reject_reason", reason)


def validate_flights(flights: DataFrame, airline_ids: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """One row per flight with a reason: too_long, not_null, missing_parent.

    ``airline_ids`` and ``airport_codes`` hold the accepted parent keys.
    Arrival and departure codes are checked by two separate equi-joins.
    """
    texts = ["aircraft_type", "arrival_code", "departure_code"]
    conformed = flights.dropDuplicates(["flight_id"]).select(
        "flight_id", blank_to_null("aircraft_type").alias("aircraft_type"), "seats_free", "airline_id",
        blank_to_null("arrival_code").alias("arrival_code"), blank_to_null("departure_code").alias("departure_code"))
    ids = airline_ids.select("airline_id").distinct().withColumn("_airline", F.lit(True))
    arr = airport_codes.select(F.col("airport_code").alias("arrival_code")).distinct().withColumn("_arr", F.lit(True))
    dep = airport_codes.select(F.col("airport_code").alias("departure_code")).distinct().withColumn("_dep", F.lit(True))
    flagged = (conformed.join(ids, "airline_id", "left").join(arr, "arrival_code", "left")
               .join(dep, "departure_code", "left"))
    reason = first_reason(
        (over_length(F.col("aircraft_type"), MAX_TEXT) | over_length(F.col("arrival_code"), MAX_CODE)
         | over_length(F.col("departure_code"), MAX_CODE), TOO_LONG),
        (_any_null(["flight_id", "aircraft_type", "seats_free", "airline_id", "arrival_code", "departure_code"]),
         NOT_NULL),
        (F.col("_airline").isNull() | F.col("_arr").isNull() | F.col("_dep").isNull(), MISSING_PARENT),
    )
    return flagged.withColumn("reject_reason", reason).drop("_airline", "_arr", "_dep")

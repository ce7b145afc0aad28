"""Bulk loads of the three incoming feeds.

Each ``decide_*`` function returns every record of a batch once, with the
value it would store and its ``reject_reason`` (NULL when accepted). The
callers write accepted rows to the tables and rejected rows to quarantine.
The order of the steps mirrors a database insert: number, check the row,
check the keys, then admit against free seats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import checks
from skyledger.operators.inventory import admit_where
from skyledger.operators.keys import ARRIVAL_ORDER, number_in_order


def decide_ticket_requests(requests: DataFrame, flights: DataFrame, accounts: DataFrame,
                           last_ticket_id: int) -> DataFrame:
    """Number, validate and admit a batch of ticket requests.

    Returns one row per distinct ``request_seq`` with the conformed ticket
    columns, the new ``ticket_id`` (rejected requests use up theirs too) and
    ``reject_reason``: bad_type, too_long, not_null, cabin, missing_parent or
    sold_out, the first that applies.
    """
    numbered = number_in_order(checks.dedupe(requests, "request_seq").drop("ticket_id"),
                               ARRIVAL_ORDER, last_ticket_id, "ticket_id")
    return judge_ticket_requests(numbered, flights, accounts)


def judge_ticket_requests(requests: DataFrame, flights: DataFrame, accounts: DataFrame) -> DataFrame:
    """Validate and admit requests that are already one row per ``request_seq``.

    Adds ``reject_reason`` as :func:`decide_ticket_requests` does; the
    outcome depends only on arrival order, never on the ids, so a report of
    outcomes can skip the numbering.
    """
    validated = checks.validate_ticket_requests(checks.conform_ticket_requests(requests), accounts, flights)
    decided = admit_where(validated, F.col("reject_reason").isNull(), ARRIVAL_ORDER)
    return (decided.withColumn("reject_reason", F.coalesce(
                F.col("reject_reason"), F.when(~F.col("admitted"), F.lit(checks.SOLD_OUT))))
            .drop("admitted"))


def admitted_tickets(decided: DataFrame) -> DataFrame:
    """The accepted requests as rows of the tickets table."""
    return decided.filter(F.col("reject_reason").isNull()).select(*schemas.TICKETS.fieldNames())


def decide_account_signups(signups: DataFrame, last_account_id: int, as_of_year: int | None = None) -> DataFrame:
    """Validate a batch of sign-ups and number the accepted ones.

    Returns one row per distinct ``signup_seq`` with the conformed columns,
    ``account_id`` (NULL unless accepted) and ``reject_reason``: supplied_id,
    bad_type, too_long, not_null or underage. Accepted sign-ups get
    ``last_account_id + 1, + 2, ...`` in order of receipt, with no gap.
    """
    validated = checks.validate_account_signups(checks.dedupe(signups, "signup_seq"), as_of_year)
    accepted = number_in_order(validated.filter(F.col("reject_reason").isNull()).drop("account_id"),
                               ("received_at", "signup_seq"), last_account_id, "account_id")
    rejected = validated.filter(F.col("reject_reason").isNotNull()).withColumn(
        "account_id", F.lit(None).cast("long"))
    return accepted.unionByName(rejected)


def new_accounts(decided: DataFrame) -> DataFrame:
    return decided.filter(F.col("reject_reason").isNull()).select(*schemas.ACCOUNTS.fieldNames())


def decide_premium_enrollments(enrollments: DataFrame, premium_accounts: DataFrame,
                               accounts: DataFrame) -> DataFrame:
    """Validate a batch of premium enrollments.

    One row per distinct ``enroll_seq`` with ``account_id`` as given, the
    rounded ``discount_pct`` and ``reject_reason``: bad_type, not_null,
    discount_range, missing_parent or duplicate_key.
    """
    return checks.validate_premium_enrollments(checks.dedupe(enrollments, "enroll_seq"), premium_accounts, accounts)


def new_premium_rows(decided: DataFrame) -> DataFrame:
    return decided.filter(F.col("reject_reason").isNull()).select(*schemas.PREMIUM_ACCOUNTS.fieldNames())

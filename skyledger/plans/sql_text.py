"""DuckDB spellings of the text coercions, for the reference SQL."""

from __future__ import annotations

import datetime as dt

#: The year that the reference SQL's age rule looks from.
AS_OF_YEAR = 2024
#: The date up to which it archives flights.
ARCHIVE_BEFORE = dt.date(2025, 7, 1)


def blank(expr: str) -> str:
    """Empty text counts as NULL."""
    return f"nullif({expr}, '')"


def whole_number(expr: str) -> str:
    """Text read as a whole number, half away from zero; NULL when unreadable."""
    t = f"trim({expr}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST("
        f"(CASE WHEN starts_with({t}, '-') THEN -1 ELSE 1 END) * ("
        f"TRY_CAST(coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS DECIMAL(38,0))"
        f" + CASE WHEN regexp_extract({t}, '[.]([0-9])', 1) >= '5' THEN 1 ELSE 0 END) AS BIGINT) END")


def unread(expr: str) -> str:
    """Given but unreadable as a number."""
    return f"({blank(expr)} IS NOT NULL AND {whole_number(blank(expr))} IS NULL)"

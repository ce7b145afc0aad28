"""The sample booking data as a table folder, plus helpers to build feeds.

The names are invented sample people, airports and carriers.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas

ACCOUNTS = [(1, "Jan", "Novák", 1985), (2, "Bohuslav", "Pavel", 1970), (3, "Richard", "Novotný", 2005),
            (4, "Jiří", "Z Poděbrad", 1999)]
PREMIUM = [(2, 10), (4, 15)]
AIRPORTS = [("PRG", "Letiště Václava Havla Praha", "Praha", "Česká republika"),
            ("BRQ", "Letiště Tuřany", "Brno", "Česká republika"),
            ("LON", "London Airport", "London", "UK"),
            ("KTW", "Katowice Airport", "Katowice", "PL"),
            ("OSR", "Ostrava Airport", "Ostrava", "CZ")]
AIRLINES = [(12345678, "Czech Airlines", "Česká republika", "Petr Nový"),
            (89765432, "Ryanair", "Anglie", "John Black")]
# Flights as first stored: seats_free before any ticket is sold.
FLIGHTS = [(1, "Airbus A320", 2, 12345678, "LON", "BRQ"), (2, "Boeing 737", 220, 89765432, "PRG", "LON"),
           (3, "Boeing 737", 220, 89765432, "KTW", "OSR")]
# The four ticket inserts, in order: supplied id, price, cabin, seat, passenger, buyer, flight.
TICKET_INSERTS = [(1, "1000", "Economy", "1", "Jakub", "Horuba", 3, 1),
                  (2, "1200", "Economy", "115", "Jan", "Prkenný", 1, 1),
                  (10, "1200", "Economy", "154", "Richard", "Blue", 4, 2),
                  (4, "899", "Economy", "199", "Richard", "Novotny", 3, 3)]

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def requests_rows(inserts, start_seq: int = 1, start: dt.datetime = T0):
    rows = []
    for i, (tid, price, cabin, seat, first, last, account, flight) in enumerate(inserts):
        at = start + dt.timedelta(minutes=i)
        rows.append((start_seq + i, at, at, tid, price, cabin, seat, first, last, account, flight))
    return rows


def write_folder(spark: SparkSession, root: str, tickets=(), requests=None, signups=(), enrollments=(),
                 deletions=(), flights=FLIGHTS, accounts=ACCOUNTS, premium=PREMIUM, airports=AIRPORTS,
                 airlines=AIRLINES) -> str:
    """Write every table and feed as ``<name>.parquet`` under ``root``."""
    data = {
        "accounts": accounts, "premium_accounts": premium, "airports": airports, "airlines": airlines,
        "flights": flights, "tickets": list(tickets),
        "ticket_requests": requests_rows(TICKET_INSERTS) if requests is None else requests,
        "account_signups": list(signups), "premium_enrollments": list(enrollments),
        "deletion_requests": list(deletions),
    }
    for name, rows in data.items():
        spark.createDataFrame(list(rows), schemas.ALL[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def rows(df: DataFrame) -> list[tuple]:
    """Rows as tuples, sorted with NULLs last in each column."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))

"""Estimates against exact answers, within the error each estimate allows."""

import os

import numpy as np
import pytest

from skyledger.operators import estimates as ops
from skyledger.sources import read_table, read_tables


@pytest.fixture(params=["odd", "sf0.01"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_passengers_within_five_percent(spark, root):
    tickets, flights, airlines = read_tables(spark, root, "tickets", "flights", "airlines")
    t = tickets.toPandas()
    f = flights.toPandas().drop_duplicates("flight_id")
    a = airlines.toPandas().drop_duplicates("airline_id")
    m = t.merge(f[["flight_id", "airline_id"]], on="flight_id").merge(a[["airline_id", "airline_name"]], on="airline_id")
    m = m.dropna(subset=["passenger_first", "passenger_last", "airline_name"])
    exact = m.drop_duplicates(["airline_name", "passenger_first", "passenger_last"]).groupby("airline_name").size()
    got = {r.airline_name: r.distinct_passengers for r in ops.approx_distinct_passengers_by_airline(
        tickets, flights, airlines).collect()}
    assert set(got) == set(exact.index)
    for name, n in exact.items():
        assert abs(got[name] - n) <= max(0.05 * n, 2), (name, got[name], n)


def test_fare_quantiles_rank_within_one_percent(spark, root):
    tickets = read_table(spark, root, "tickets")
    t = tickets.select("cabin", "price").toPandas()
    got = ops.approx_fare_quantiles_by_cabin(tickets).collect()
    assert {r.cabin for r in got} == set(t["cabin"].unique()) | ({None} if t["cabin"].isna().any() else set())
    for r in got:
        prices = np.sort((t[t["cabin"].isna()] if r.cabin is None else t[t["cabin"] == r.cabin])["price"].dropna())
        n = len(prices)
        assert r.p50 <= r.p90 <= r.p99
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert value in set(prices.tolist())
            lo, hi = np.searchsorted(prices, value, "left"), np.searchsorted(prices, value, "right")
            # Some rank among the copies of this price lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r.cabin, q, value, lo, hi, n)

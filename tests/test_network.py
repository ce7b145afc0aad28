"""Route-network searches against a plain breadth-first search over the collected edges."""

import collections
import os

import pytest

from skyledger.operators import network as ops
from skyledger.sources import read_table, read_tables


def _edges(flights):
    """Directed edges of distinct flights (one row per flight_id), nulls left out."""
    seen = {}
    for r in flights.select("flight_id", "departure_code", "arrival_code").collect():
        seen.setdefault(r.flight_id, (r.departure_code, r.arrival_code))
    return {(a, b) for a, b in seen.values() if a is not None and b is not None}


def _bfs(edges, origin):
    out = collections.defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    hops, frontier, d = {}, {origin}, 0
    while frontier:
        d += 1
        nxt = set()
        for a in frontier:
            for b in out[a]:
                if b not in hops:
                    hops[b] = d
                    nxt.add(b)
        frontier = nxt
    return hops


@pytest.fixture(params=["odd", "sf0.001"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_reachable_airports_match_bfs(spark, root):
    flights = read_table(spark, root, "flights")
    edges = _edges(flights)
    origins = sorted({a for a, _ in edges})[:3]
    for origin in origins:
        got = {r.airport_code: r.hops for r in ops.reachable_airports(flights, origin).collect()}
        assert got == _bfs(edges, origin)


def test_min_hops_match_bfs_and_laws(spark, root):
    flights = read_table(spark, root, "flights")
    edges = {(a, b) for a, b in _edges(flights) if a != b}
    got = {(r.from_code, r.to_code): r.hops for r in ops.min_hops_between_airports(flights).collect()}
    want = {}
    for a in {a for a, _ in edges}:
        want.update({(a, b): h for b, h in _bfs(edges, a).items() if b != a})
    assert got == want
    for (a, b), h in got.items():
        assert (h == 1) == ((a, b) in edges)


def test_connected_groups_match_union_find(spark, root):
    flights, airports = read_tables(spark, root, "flights", "airports")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in airports.select("airport_code").collect():
        if r.airport_code is not None:
            find(r.airport_code)
    for a, b in _edges(flights):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    want = {x: min(members, key=lambda s: s.encode()) for members in groups.values() for x in members}
    got = {r.airport_code: r.group_code for r in ops.connected_airport_groups(flights, airports).collect()}
    assert got == want

"""Route-network questions answered by iterative joins.

Each distinct flight is a directed edge from its departure code to its arrival
code. Breadth-first search advances a frontier by one join per hop and keeps
only codes (or pairs) not reached before; connected groups spread the
smallest code along edges until nothing changes. Every round is written once
and read back, so lineage stays short and a lost task recomputes one round
only. The number of rounds is the longest shortest path, not the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.common import distinct_flights
from skyledger.sources.tables import materialize


def _union(parts: list[DataFrame]) -> DataFrame:
    """All rounds so far: each round is a stored folder, so this only lists files."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def route_edges(flights: DataFrame) -> DataFrame:
    """Distinct directed edges ``src -> dst`` of the flight network."""
    return (distinct_flights(flights)
            .select(F.col("departure_code").alias("src"), F.col("arrival_code").alias("dst"))
            .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())


def reachable_airports(flights: DataFrame, origin: str) -> DataFrame:
    """Codes reachable from ``origin`` with the fewest flights (``hops``).

    ``origin`` appears only when a chain of flights returns to it.
    """
    edges = materialize(route_edges(flights), "route-edges")
    frontier = materialize(edges.filter(F.col("src") == F.lit(origin))
                           .select(F.col("dst").alias("airport_code")).distinct()
                           .withColumn("hops", F.lit(1)), "reach-frontier")
    rounds = [frontier]
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        step = (frontier.join(edges, frontier.airport_code == edges.src)
                .select(F.col("dst").alias("airport_code")).distinct()
                .join(_union(rounds).select("airport_code"), "airport_code", "left_anti")
                .withColumn("hops", F.lit(hops)))
        frontier = materialize(step, "reach-frontier")
        rounds.append(frontier)
    return _union(rounds).select("airport_code", F.col("hops").cast("int"))


def min_hops_between_airports(flights: DataFrame) -> DataFrame:
    """Fewest flights between every ordered pair of different, connected codes."""
    edges = materialize(route_edges(flights).filter(F.col("src") != F.col("dst")), "route-edges")
    known = materialize(edges.select(F.col("src").alias("from_code"), F.col("dst").alias("to_code"),
                                     F.lit(1).alias("hops")), "pairs-known")
    frontier = known
    rounds = [known]
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        step = (frontier.join(edges, frontier.to_code == edges.src)
                .select("from_code", F.col("dst").alias("to_code"))
                .filter(F.col("from_code") != F.col("to_code")).distinct()
                .join(_union(rounds).select("from_code", "to_code"), ["from_code", "to_code"], "left_anti")
                .withColumn("hops", F.lit(hops)))
        frontier = materialize(step, "pairs-frontier")
        rounds.append(frontier)
    return _union(rounds).select("from_code", "to_code", F.col("hops").cast("int"))


def connected_airport_groups(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Each code with the smallest code (binary order) of its undirected group."""
    edges = route_edges(flights)
    links = materialize(edges.union(edges.select("dst", "src")).filter(F.col("src") != F.col("dst")).distinct(),
                        "group-links")
    nodes = (airports.select(F.col("airport_code").alias("code"))
             .union(edges.select("src")).union(edges.select("dst"))
             .filter(F.col("code").isNotNull()).distinct())
    labels = materialize(nodes.select("code", F.col("code").alias("label")), "group-labels")
    while True:
        offered = (links.join(labels.withColumnRenamed("code", "src"), "src")
                   .groupBy(F.col("dst").alias("code")).agg(F.min("label").alias("offer")))
        updated = materialize(
            labels.join(offered, "code", "left")
            .select("code", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
                    (F.col("offer") < F.col("label")).alias("changed")),
            "group-labels")
        labels = updated.select("code", "label")
        if updated.filter(F.col("changed")).isEmpty():
            break
    return labels.select(F.col("code").alias("airport_code"), F.col("label").alias("group_code"))

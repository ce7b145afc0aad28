"""Find all links between rows that meet in buckets, without comparing each bucket with itself.

Most members of a large bucket are linked to its centre, so they are compared with that
first. Only rows that are not connected by then are compared with the rest of their buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import components
from skyledger.sources.tables import materialize


def shared_buckets(met: DataFrame) -> DataFrame:
    """``id``, ``bucket`` and ``n`` (rows in it) of ``met`` (``id``, ``bucket``, no pair twice) where a bucket has several rows."""
    several = met.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").withColumnRenamed("bucket", "of")
    return materialize(met.join(several, F.col("bucket") == F.col("of")).drop("of"), "shared-buckets")


def _with_centres(shared: DataFrame) -> DataFrame:
    """Each member with its bucket's centre (the one that meets most others), and with one drawn for each bucket anew."""
    central = shared.groupBy("id").agg(F.sum("n").alias("met")).withColumnRenamed("id", "member")
    leaders = (shared.join(central, F.col("id") == F.col("member")).groupBy("bucket")
               .agg(F.max(F.struct("met", F.bitwise_not("id").alias("id")))["id"].alias("centre"),
                    F.min_by("id", F.xxhash64("id", "bucket")).alias("drawn")).withColumnRenamed("bucket", "of"))
    return (shared.join(leaders, F.col("bucket") == F.col("of"))
            .select("id", F.explode(F.array(F.bitwise_not("centre"), F.col("drawn"))).alias("leader")).where("id <> leader")
            .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())


def in_parts(shared: DataFrame, linked: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their component as ``part`` and the bucket's ``largest``."""
    parts = linked.select(F.col("id").alias("_id"), "component")
    members = shared.join(parts, F.col("id") == F.col("_id"), "left").select("bucket", "id", F.coalesce("component", "id").alias("part"))
    largest = (members.groupBy("bucket", "part").count().groupBy("bucket")
               .agg(F.max_by("part", F.struct("count", "part")).alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1").select(F.col("bucket").alias("of"), "largest"))
    return members.join(largest, F.col("bucket") == F.col("of")).drop("of")


def still_apart(shared: DataFrame, linked: DataFrame, sketches: DataFrame, near: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs that share a bucket but no component, and whose sketches are near.

    A bucket's largest component isn't compared with itself, as its rows are connected.
    """
    sketched = sketches.select(F.col("id").alias("_id"), "sketch")
    members = materialize(in_parts(shared, linked).join(sketched, F.col("id") == F.col("_id"))
                          .select("bucket", "id", "part", "sketch", (F.col("part") != F.col("largest")).alias("asks")), "open-buckets")
    asking = members.where("asks").select(F.col("bucket").alias("of"), F.col("id").alias("other"), F.col("part").alias("other_part"), F.col("sketch").alias("other_sketch"))
    met = (F.col("bucket") == F.col("of")) & (F.col("part") != F.col("other_part")) & near(F.col("sketch"), F.col("other_sketch"))
    # Of two rows that both ask, the smaller one does.
    met = met & (~F.col("asks") | (F.col("other") < F.col("id")))
    return members.join(asking, met).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def connect(shared: DataFrame, apart: Callable[[DataFrame, DataFrame], DataFrame], verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id`` and ``component`` of all rows that verified links connect.

    ``shared`` comes from :func:`shared_buckets`. ``apart`` gets it with the components
    found around the centres, and returns the pairs between components that are worth
    verifying. ``verify`` keeps the true links of a table of pairs (``a`` < ``b``).
    """
    first = materialize(_with_centres(shared), "pairs")
    links = materialize(verify(first), "verified")
    linked = materialize(components(links), "connected")
    rest = materialize(apart(shared, linked).join(first, ["a", "b"], "left_anti"), "pairs")
    more = materialize(verify(rest), "verified")
    return linked if more.isEmpty() else components(links.unionAll(more))

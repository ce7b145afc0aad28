"""Find multisets that may be similar, by the rare elements that they share.

Take the elements of every multiset in one order, rarest first. Two multisets of weighted
Jaccard similarity ``least`` or more share at least ``least / (1 + least)`` of the sum of
their sizes, so the first element that both have stands where enough is left of either.
Only elements that stand that early are looked up, and only under sizes for which enough is
left. Pages of one template that differ too much have all early elements for themselves,
and so never meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sizes are looked up in classes, each so many times as large as the last.
SIZE_STEP = 1.04


def _size_class(size: Column) -> Column:
    return F.floor(F.log(F.greatest(size, F.lit(1.0))) / math.log(SIZE_STEP)).cast("int")


def _early(elements: DataFrame, least: float) -> DataFrame:
    """Shared elements in the first part of each multiset, with its ``size`` and what stands ``before`` them."""
    often = elements.groupBy("element").agg(F.count("*").alias("often")).where("often > 1").withColumnRenamed("element", "of")
    own = Window.partitionBy("id")
    earlier = own.orderBy("often", "element").rowsBetween(Window.unboundedPreceding, -1)
    placed = elements.join(often, F.col("element") == F.col("of"), "left").select(
        "id", "element", F.coalesce("often", F.lit(1)).alias("often"), "n").select(
        "id", "element", "often", F.sum("n").over(own).alias("size"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.where((F.col("often") > 1) & (F.col("before") <= (1 - least) * F.col("size") + 1e-6)).drop("often")


def pairs_between_parts(elements: DataFrame, parts: DataFrame, least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of different parts among which are all of similarity ``least`` or more.

    ``elements`` holds each multiset's distinct elements with their counts (``id``, ``element``,
    ``n``), ``parts`` the part of each (``id``, ``part``). Of the multisets that share an
    element, those of the largest part aren't compared with each other.
    """
    part_of = parts.select(F.col("id").alias("_id"), "part")
    members = _early(elements, least).join(part_of, F.col("id") == F.col("_id")).drop("_id")
    largest = (members.groupBy("element", "part").count().groupBy("element")
               .agg(F.max_by("part", F.struct("count", "part")).alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1").select(F.col("element").alias("of"), "largest"))
    members = (members.join(largest, F.col("element") == F.col("of"))
               .select("id", "element", "size", "before", "part", (F.col("part") != F.col("largest")).alias("asks"), _size_class(F.col("size")).alias("class")))
    # What is left from the element on must cover the share of both sizes.
    share = least / (1 + least)
    most = (F.col("size") - F.col("before")) / share - F.col("size") + 1e-6
    asking = members.where("asks").select(
        F.col("element").alias("of"), F.col("id").alias("other"), F.col("part").alias("other_part"), F.col("size").alias("other_size"), most.alias("most"),
        F.explode(F.sequence(_size_class(least * F.col("size") - 1e-6), _size_class(F.greatest(most, least * F.col("size"))))).alias("other_class"))
    met = ((F.col("element") == F.col("of")) & (F.col("class") == F.col("other_class")) & (F.col("part") != F.col("other_part"))
           & (F.col("size") <= F.col("most")) & (F.col("other_size") <= most))
    # Of two that both ask, the smaller one does.
    met = met & (~F.col("asks") | (F.col("other") < F.col("id")))
    return members.join(asking, met).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id in ``links`` (``a``, ``b``).

    Each round points an id's larger neighbours and the id itself to the smallest of them
    all, which keeps components together and shortens paths quickly. A round writes one
    row for each link, so no component is ever gathered. It ends when every id points
    straight to its component's smallest.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Larger neighbours of each id move to the smallest neighbour.
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).withColumnRenamed("a", "of")
        large = (both.where("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b")))
        large = large.unionAll(least.where("least < of").select(F.col("of").alias("a"), F.col("least").alias("b"))).distinct()
        # Smaller neighbours of each id move to the smallest of them.
        small_least = large.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "of")
        small = large.join(small_least, F.col("a") == F.col("of")).select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        new = materialize(small.where("a <> b").distinct(), "links")
        left = new.join(new.select(F.col("a").alias("of")), F.col("b") == F.col("of"), "left_semi").limit(1).count()
        several = new.groupBy("a").count().where("count > 1").limit(1).count()
        links = new
        if not left and not several:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

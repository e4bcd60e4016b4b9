"""Connected components of links that stay spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tyrebook.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Gives each node (long) of ``links`` (a, b) the smallest node that it is connected with.

    Every round hooks each node's larger neighbours, then its smaller ones, to its smallest neighbour,
    until only stars are left; this takes a logarithm of the longest path. Neighbours are never
    gathered: a node's smallest one is a sum that tasks prepare, and is joined back to its links.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        hooked = materialize(small.select("a", "root").union(small.select("b", "root")).where("a <> root").distinct().toDF("a", "b"))
        if hooked.count() == links.count() and hooked.join(links, ["a", "b"], "left_anti").isEmpty():
            return hooked.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = hooked

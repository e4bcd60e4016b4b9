"""Running sums over keys of any size.

A window function gives all rows of a key to one task. Here rows are sorted into ranges by key and order,
so a large key spreads over many of them; sums run within a range, and each range gets what the ranges
before it hold of the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tyrebook.session import materialize


def in_ranges(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows cut into ranges of (keys, order), with the number of the range in ``_range``."""
    return materialize(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()))


def sums_before(ranged: DataFrame, keys: list[str], order: list[str], values: dict[str, Column]) -> DataFrame:
    """Adds for each row the sum of each value over the key's earlier rows (0 for the first).

    ``ranged`` comes from ``in_ranges``, with rows left out or columns added at most; keys are never null.
    """
    rows = ranged.withColumns({f"_{name}": value for name, value in values.items()})
    within = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range", *keys).agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in values])
    # A key in several ranges fills all but the outer ones, so there are no more such rows than ranges.
    before = (totals.select("_range", *keys, F.count(F.lit(1)).over(earlier).alias("_ranges"),
                            *[F.sum(f"_{name}").over(earlier).alias(f"_before_{name}") for name in values])
              .filter(F.col("_ranges") > 0).drop("_ranges"))
    sums = {name: F.coalesce(F.sum(f"_{name}").over(within), F.lit(0)) for name in values}
    joined = rows.withColumns(sums).join(F.broadcast(before), ["_range", *keys], "left")
    return joined.select(*ranged.columns, *[(F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name in values])

"""Joins to a table of counted keys that no frequent key slows down."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

MOST_FREQUENT = 1 << 16


def join_counted(rows: DataFrame, counted: DataFrame, key: str, count: str) -> DataFrame:
    """The ``rows`` whose ``key`` (long, never null) is in ``counted``, which tells how many rows have it.

    At most 65,536 keys hold more than a 65,536th of the counted rows, and these are broadcast. No other
    key has enough rows to matter to the task that it is sent to, and rows already matched are spread over
    all tasks. ``counted`` is read three times, so it should be a written table.
    """
    total = counted.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * MOST_FREQUENT > total
    most = counted.where(frequent).select(key, F.lit(True).alias("_most"))
    rest = counted.where(~frequent).select(F.col(key).alias("_key"))
    joined = rows.join(F.broadcast(most), key, "left")
    spread = F.when(F.col("_most"), F.xxhash64(*rows.columns)).otherwise(F.col(key))
    joined = joined.withColumn("_spread", spread).join(rest, (F.col("_spread") == F.col("_key")) & F.col("_most").isNull(), "left")
    return joined.where("_most or _key is not null").select(*rows.columns)

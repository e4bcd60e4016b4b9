"""Table-wide ids for appended rows.

A batch is sorted by its key (range partitioning keeps hot tenants spread over
several tasks), its lineage is cut with a reliable checkpoint so partitions
are stable, and each row's id is its partition's offset plus its position in
the partition. Only one row per partition ever meets in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tyrebook.session import materialize


def next_id(table: DataFrame, column: str = "id") -> int:
    """max(column) + 1, or 1 for an empty table."""
    row = table.agg(F.max(column).alias("m")).first()
    return int(row["m"] or 0) + 1


def assign_ids(df: DataFrame, order: list, start_id: int, name: str = "new_id") -> DataFrame:
    """Add ``name`` = start_id, start_id + 1, ... following ``order`` (deterministic)."""
    ordered = materialize(df.orderBy(*order))
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: a size bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid")
    new_id = (F.lit(start_id) + F.col("_off") + (F.col("_mid") - F.col("_m0"))).cast("long")
    return numbered.withColumn(name, new_id).drop("_pid", "_mid", "_off", "_m0")


def invoice_number(id_col: Column) -> Column:
    """'INV-' + id zero-padded to at least six digits."""
    return F.when(id_col.isNotNull(), F.format_string("INV-%06d", id_col))

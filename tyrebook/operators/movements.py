"""What came into and went out of each lot, against what is left of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tyrebook.functions.status import is_cancelled

LOT = ("business_id", "stock_id")


def stock_movements(stock: DataFrame, sale_items: DataFrame, invoices: DataFrame, stock_log: DataFrame) -> DataFrame:
    """Reconciles every lot that is in stock, in the log or on a sale line.

    The three histories are reduced to sums per lot before they meet. A cancelled line returns its units
    unless the lot had been removed by then, so returns are first summed per moment of cancellation and
    cut off at the lot's first removal. ``difference`` is what the histories do not explain.
    """
    log = stock_log.dropDuplicates(["log_id"]).filter(F.col("business_id").isNotNull())
    removed = F.col("movement") == "removed"
    logged = log.groupBy(*LOT).agg(
        F.sum(F.when(F.col("movement") == "received", F.col("units"))).alias("received"),
        F.sum(F.when(removed, F.col("units"))).alias("removed"),
        F.min(F.when(removed, F.col("logged_at"))).alias("removed_at"))
    lines = sale_items.filter(F.col("business_id").isNotNull())
    sold = lines.groupBy(*LOT).agg(F.sum("quantity_sold").alias("sold"))
    cancelled = invoices.filter(F.col("cancelled_at").isNotNull()).select(F.col("id").alias("sale_id"), "business_id", "cancelled_at")
    returned = (lines.filter(is_cancelled("item_status")).join(cancelled, ["sale_id", "business_id"], "left")
                .groupBy(*LOT, "cancelled_at").agg(F.sum("quantity_sold").alias("returned")))
    held = stock.filter(F.col("business_id").isNotNull()).select(F.col("id").alias("stock_id"), "business_id", F.col("quantity").alias("quantity_left"))
    events = logged
    for part in (sold, returned, held):
        events = events.unionByName(part, allowMissingColumns=True)
    first_removal = F.min("removed_at").over(Window.partitionBy(*LOT))
    counts = F.coalesce(F.col("cancelled_at") < first_removal, F.col("cancelled_at").isNull() | first_removal.isNull())
    sums = events.withColumn("returned", F.when(counts, F.col("returned"))).groupBy(*LOT).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("received", "sold", "returned", "removed")],
        F.max("quantity_left").alias("quantity_left"))
    expected = F.col("received") - F.col("sold") + F.col("returned") - F.col("removed")
    return sums.select(*LOT, "received", "sold", "returned", "removed", expected.alias("expected_left"), "quantity_left",
                       (F.coalesce("quantity_left", F.lit(0)) - expected).alias("difference"))

"""Products across lots and sales: what to buy again, and what each product earns and ties up.

A product is a tenant's size, brand, pattern and condition, whatever the case and spacing they were typed
with. Lots and lines are summed per product before they meet.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.text import null_as_empty, spelling_key
from tyrebook.operators.sales import active_invoices, active_lines
from tyrebook.schema import MONEY

NAMES = ("size", "brand", "pattern_model", "condition")
PRODUCT = ("business_id", *(f"_{c}" for c in NAMES))


def _named(rows: DataFrame) -> DataFrame:
    """Rows with the keys of their product and its names as written."""
    return rows.filter(F.col("business_id").isNotNull()).select(
        "*", *[spelling_key(c).alias(f"_{c}") for c in NAMES],
        F.struct(*[null_as_empty(c).alias(c) for c in NAMES]).alias("names"))


def _counted_lines(invoices: DataFrame, sale_items: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Active lines of active sales, with the day of the sale."""
    sales = active_invoices(invoices)
    if first is not None:
        sales = sales.filter(F.col("sale_date").between(F.lit(first), F.lit(last)))
    return _named(active_lines(sale_items)).join(sales.select(F.col("id").alias("sale_id"), "business_id", "sale_date"), ["sale_id", "business_id"])


def reorder_plan(invoices: DataFrame, sale_items: DataFrame, stock: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Units of each product sold in the last ``days`` days against the units left over all its lots."""
    sold = _counted_lines(invoices, sale_items, as_of - timedelta(days - 1), as_of).groupBy(*PRODUCT).agg(
        F.max_by("names", "id").alias("names"), F.sum("quantity_sold").cast("long").alias("units_sold"))
    left = _named(stock).groupBy(*PRODUCT).agg(F.sum("quantity").cast("long").alias("units_left"))
    units_left = F.coalesce("units_left", F.lit(0))
    return sold.join(left, list(PRODUCT), "left").select(
        "business_id", "names.*", "units_sold", units_left.alias("units_left"),
        F.greatest(F.col("units_sold") - units_left, F.lit(0)).alias("reorder_units"))


def product_performance(invoices: DataFrame, sale_items: DataFrame, stock: DataFrame) -> DataFrame:
    """Sales, value and profit of each product, and the units, cost and age of what is left of it."""
    sold = _counted_lines(invoices, sale_items).groupBy(*PRODUCT).agg(
        F.max_by("names", "id").alias("sold_names"), F.sum("quantity_sold").alias("units_sold"), F.sum("line_total").alias("sales_value"),
        F.sum("line_profit").alias("profit"), F.max("sale_date").alias("last_sold"))
    left = _named(stock).groupBy(*PRODUCT).agg(
        F.max_by("names", "id").alias("lot_names"), F.sum("quantity").alias("units_left"),
        F.sum(F.col("buying_price") * F.col("quantity")).alias("stock_cost"),
        F.min(F.when(F.col("quantity") > 0, F.col("date_added"))).alias("oldest_left"))
    units = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("units_sold", "units_left")}
    money = {c: F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("sales_value", "profit", "stock_cost")}
    return sold.join(left, list(PRODUCT), "full").withColumn("names", F.coalesce("lot_names", "sold_names")).select(
        "business_id", "names.*", units["units_sold"], money["sales_value"], money["profit"], "last_sold", units["units_left"],
        money["stock_cost"], "oldest_left")

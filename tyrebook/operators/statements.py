"""Accounts of regular customers and the months of each tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.operators.running import in_ranges, sums_before
from tyrebook.operators.sales import active_invoices, active_payments, payment_register
from tyrebook.schema import MONEY, REGULAR


def customer_statement(customers: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Active invoices and payments of each regular customer in date order, with the running balance.

    Invoices come before payments of the same day. Customers that share a phone or name keep separate
    statements. Balances are summed in ranges, so one customer may have any number of entries.
    """
    zero = F.lit(0).cast(MONEY)
    people = customers.filter((F.col("customer_type") == REGULAR) & F.col("business_id").isNotNull()).select(
        "business_id", F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    sales = active_invoices(invoices).drop("customer_name").join(people, ["business_id", "customer_id"]).select(
        "business_id", "customer_id", "customer_name", F.col("id").alias("sale_id"), "invoice_number", "sale_date",
        F.coalesce("total_amount", zero).alias("charged"))
    paid = active_payments(payments).select("business_id", "sale_id", F.col("id").alias("payment_id"), "payment_date", "amount_paid")
    entries = sales.select("*", F.col("sale_date").alias("entry_date"), F.lit("invoice").alias("entry_type"),
                           F.lit(None).cast("long").alias("payment_id"), zero.alias("paid"))
    entries = entries.unionByName(sales.join(paid, ["business_id", "sale_id"]).select(
        *[c for c in sales.columns if c != "charged"], zero.alias("charged"), F.col("payment_date").alias("entry_date"),
        F.lit("payment").alias("entry_type"), "payment_id", F.col("amount_paid").alias("paid")))
    entries = entries.withColumn("_entry", F.coalesce("payment_id", "sale_id"))
    owner, order = ["business_id", "customer_id"], ["entry_date", "entry_type", "_entry"]
    change = F.coalesce(F.col("charged") - F.col("paid"), zero)
    summed = sums_before(in_ranges(entries, owner, order), owner, order, {"before": change, "place": F.lit(1)})
    return summed.select(
        "business_id", "customer_id", "customer_name", (F.col("place") + 1).cast("long").alias("position"), "entry_date", "entry_type",
        "sale_id", "invoice_number", "payment_id", "charged", "paid", (F.col("before") + change).cast(MONEY).alias("running_balance"))


def monthly_performance(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per tenant and month: active sales by sale date, and money collected by payment date."""
    zero = F.lit(0).cast(MONEY)
    sales = active_invoices(invoices).filter(F.col("business_id").isNotNull()).groupBy(
        "business_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum(F.coalesce("total_quantity", "quantity_sold", F.lit(0))).alias("units_sold"),
        F.sum("total_amount").alias("sales_value"),
        F.sum(F.coalesce("total_profit", "profit")).alias("profit"), F.sum("balance").alias("outstanding_balance"))
    collected = payment_register(payments, invoices).groupBy(
        "business_id", F.trunc("payment_date", "month").alias("month")).agg(F.sum("amount_paid").alias("collected"))
    both = sales.unionByName(collected, allowMissingColumns=True).groupBy("business_id", "month")
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("sales_count", "units_sold")],
                    *[F.coalesce(F.sum(c), zero).cast(MONEY).alias(c) for c in ("sales_value", "profit", "outstanding_balance", "collected")])

"""Keep invoice settlement current while payment rows stream in.

Every micro-batch appends its active payments summed per (invoice, method); headers are settled from the
sums of all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrebook.functions.money import whole_naira
from tyrebook.functions.status import is_active
from tyrebook.operators.sales import active_invoices, ordered_join, own_payments, settled
from tyrebook.schema import MONEY, ledger_schema
from tyrebook.streaming.sums import BatchSums

TOTALS_SCHEMA = "sale_id long, payment_method string, amount decimal(28,2), first_id long"


def method_totals(payments: DataFrame) -> DataFrame:
    return (payments.filter(is_active("payment_status"))
            .groupBy("sale_id", "payment_method")
            .agg(F.sum("amount_paid").cast("decimal(28,2)").alias("amount"), F.min("id").alias("first_id")))


def add_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("sale_id", "payment_method").agg(F.sum("amount").alias("amount"), F.min("first_id").alias("first_id"))


def settle_from_totals(invoices: DataFrame, totals: DataFrame) -> DataFrame:
    """settle_sales computed from per-method totals."""
    per_sale = totals.groupBy("sale_id").agg(
        F.sum("amount").cast(MONEY).alias("paid"),
        ordered_join(F.col("first_id"), F.concat(F.col("payment_method"), F.lit(" "),
                                                 whole_naira("amount"))).alias("summary"))
    heads = active_invoices(invoices).select(
        F.col("id").alias("sale_id"), "business_id",
        F.coalesce("total_amount", F.lit(0)).cast(MONEY).alias("_total"))
    return settled(heads, per_sale)


def start_settlement(spark: SparkSession, payments_stream: DataFrame, invoices: DataFrame,
                     state_root: str, checkpoint: str, trigger_once: bool = True):
    """Start the settlement stream; returns (query, totals)."""
    totals = BatchSums(spark, f"{state_root}/method_totals", method_totals, add_totals, TOTALS_SCHEMA)
    return totals.start(own_payments(payments_stream, invoices), checkpoint, trigger_once), totals


def payments_file_stream(spark: SparkSession, path_glob: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ledger_schema("payments"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path_glob)

"""Keep every tenant's dashboard current while invoice and stock rows stream in.

Every micro-batch appends its lots counted per (tenant, quantity) or its sales
summed per tenant; the dashboard joins the sums of all batches to the businesses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrebook.functions.status import is_active
from tyrebook.operators.inventory import tenant_thresholds
from tyrebook.schema import LOW_STOCK_DEFAULT, MONEY, ledger_schema
from tyrebook.streaming.sums import BatchSums

STOCK_SCHEMA = "business_id long, quantity long, lots long"
SALES_SCHEMA = ("business_id long, units_sold long, total_sales_value decimal(28,2), "
                "total_profit decimal(28,2), outstanding_balance decimal(28,2)")


def zero():
    return F.lit(0).cast(MONEY)


def stock_counts(stock: DataFrame) -> DataFrame:
    return (stock.filter(F.col("business_id").isNotNull())
            .groupBy("business_id", "quantity").agg(F.count(F.lit(1)).alias("lots")))


def add_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("business_id", "quantity").agg(F.sum("lots").alias("lots"))


def add_sales(sums: DataFrame) -> DataFrame:
    return sums.groupBy("business_id").agg(*[F.sum(c).alias(c) for c in sums.columns if c != "business_id"])


def sales_sums(invoices: DataFrame) -> DataFrame:
    return (invoices.filter(F.col("business_id").isNotNull() & is_active("sale_status"))
            .groupBy("business_id").agg(
                F.sum(F.coalesce("total_quantity", "quantity_sold", F.lit(0))).cast("long").alias("units_sold"),
                F.sum(F.coalesce("total_amount", zero())).cast("decimal(28,2)").alias("total_sales_value"),
                F.sum(F.coalesce("total_profit", "profit", zero())).cast("decimal(28,2)").alias("total_profit"),
                F.sum(F.coalesce("balance", zero())).cast("decimal(28,2)").alias("outstanding_balance")))


def dashboard_from_state(businesses: DataFrame, settings: DataFrame, stock_counts: DataFrame,
                         sales_sums: DataFrame) -> DataFrame:
    limit = F.coalesce(F.col("threshold"), F.lit(LOW_STOCK_DEFAULT))
    s = (stock_counts.join(tenant_thresholds(settings), "business_id", "left")
         .groupBy("business_id")
         .agg(F.sum(F.col("quantity") * F.col("lots")).cast("long").alias("units_in_stock"),
              F.sum(F.when(F.col("quantity") <= limit, F.col("lots")).otherwise(0)).cast("long")
              .alias("low_stock_items")))
    return (businesses.select(F.col("id").alias("business_id"))
            .join(s, "business_id", "left").join(sales_sums, "business_id", "left")
            .select("business_id",
                    F.coalesce("units_in_stock", F.lit(0)).cast("long").alias("units_in_stock"),
                    F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
                    F.coalesce("total_sales_value", zero()).cast(MONEY).alias("total_sales_value"),
                    F.coalesce("total_profit", zero()).cast(MONEY).alias("total_profit"),
                    F.coalesce("outstanding_balance", zero()).cast(MONEY).alias("outstanding_balance"),
                    F.coalesce("low_stock_items", F.lit(0)).cast("long").alias("low_stock_items")))


def start_dashboard(spark: SparkSession, stock_stream: DataFrame, invoice_stream: DataFrame,
                    state_root: str, checkpoint_root: str, trigger_once: bool = True):
    """Start both streams; returns (queries, stock counts, sales sums)."""
    stock_t = BatchSums(spark, f"{state_root}/stock_counts", stock_counts, add_counts, STOCK_SCHEMA)
    sales_t = BatchSums(spark, f"{state_root}/sales_sums", sales_sums, add_sales, SALES_SCHEMA)
    queries = [stock_t.start(stock_stream, f"{checkpoint_root}/stock", trigger_once),
               sales_t.start(invoice_stream, f"{checkpoint_root}/sales", trigger_once)]
    return queries, stock_t, sales_t


def table_file_stream(spark: SparkSession, table: str, path_glob: str,
                      max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ledger_schema(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path_glob)

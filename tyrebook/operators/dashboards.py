"""Per-tenant and platform-wide dashboards, overviews and scoping counts.

Fact tables are aggregated per tenant (partial aggregation runs before each
shuffle) and only the small per-tenant results are joined to ``businesses``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.status import business_status, effective_status, is_active
from tyrebook.operators.inventory import stock_by_business, tenant_thresholds
from tyrebook.schema import BUSINESS_SUSPENDED, LOW_STOCK_DEFAULT, MONEY

def zero():
    return F.lit(0).cast(MONEY)


def _active_tenant_sales(invoices: DataFrame) -> DataFrame:
    return invoices.filter(F.col("business_id").isNotNull() & is_active("sale_status"))


def dashboard(businesses: DataFrame, settings: DataFrame, stock: DataFrame,
              invoices: DataFrame) -> DataFrame:
    """Per business: units in stock, low-stock lots and active sales figures."""
    per_qty = (stock.filter(F.col("business_id").isNotNull())
               .groupBy("business_id", "quantity").agg(F.count(F.lit(1)).alias("lots")))
    limit = F.coalesce(F.col("threshold"), F.lit(LOW_STOCK_DEFAULT))
    stock_agg = (per_qty.join(tenant_thresholds(settings), "business_id", "left")
                 .groupBy("business_id")
                 .agg(F.sum(F.col("quantity") * F.col("lots")).cast("long").alias("units_in_stock"),
                      F.sum(F.when(F.col("quantity") <= limit, F.col("lots")).otherwise(0))
                      .cast("long").alias("low_stock_items")))
    sales_agg = (_active_tenant_sales(invoices).groupBy("business_id").agg(
        F.sum(F.coalesce("total_quantity", "quantity_sold", F.lit(0))).cast("long").alias("units_sold"),
        F.sum(F.coalesce("total_amount", zero())).cast(MONEY).alias("total_sales_value"),
        F.sum(F.coalesce("total_profit", "profit", zero())).cast(MONEY).alias("total_profit"),
        F.sum(F.coalesce("balance", zero())).cast(MONEY).alias("outstanding_balance")))
    return (businesses.select(F.col("id").alias("business_id"))
            .join(stock_agg, "business_id", "left").join(sales_agg, "business_id", "left")
            .select("business_id",
                    F.coalesce("units_in_stock", F.lit(0)).cast("long").alias("units_in_stock"),
                    F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
                    F.coalesce("total_sales_value", zero()).alias("total_sales_value"),
                    F.coalesce("total_profit", zero()).alias("total_profit"),
                    F.coalesce("outstanding_balance", zero()).alias("outstanding_balance"),
                    F.coalesce("low_stock_items", F.lit(0)).cast("long").alias("low_stock_items")))


def sales_by_business(invoices: DataFrame) -> DataFrame:
    """Per tenant: count, value and outstanding balance of active sales."""
    return _active_tenant_sales(invoices).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("sales_recorded"),
        F.sum(F.coalesce("total_amount", zero())).cast(MONEY).alias("total_sales_value"),
        F.sum(F.coalesce("balance", zero())).cast(MONEY).alias("outstanding_balance"))


def platform_summary(businesses: DataFrame, users: DataFrame, stock: DataFrame,
                     invoices: DataFrame) -> DataFrame:
    """One platform-wide row, computed as a single global aggregation over a union."""
    status = F.col("status")
    zero_l = F.lit(0).cast("long")
    b = businesses.select(
        F.lit(1).cast("long").alias("businesses"),
        F.when(business_status(status) == "active", 1).otherwise(0).cast("long").alias("active_businesses"),
        F.when(status == BUSINESS_SUSPENDED, 1).otherwise(0).cast("long").alias("suspended_businesses"),
        zero_l.alias("users"), zero_l.alias("stock_records"), zero_l.alias("sales_count"),
        zero().alias("sales_value"), zero().alias("outstanding_balance"))
    u = users.select(zero_l.alias("businesses"), zero_l.alias("active_businesses"),
                     zero_l.alias("suspended_businesses"), F.lit(1).cast("long").alias("users"),
                     zero_l.alias("stock_records"), zero_l.alias("sales_count"),
                     zero().alias("sales_value"), zero().alias("outstanding_balance"))
    s = stock.filter(F.col("business_id").isNotNull()).select(
        zero_l.alias("businesses"), zero_l.alias("active_businesses"),
        zero_l.alias("suspended_businesses"), zero_l.alias("users"),
        F.lit(1).cast("long").alias("stock_records"), zero_l.alias("sales_count"),
        zero().alias("sales_value"), zero().alias("outstanding_balance"))
    i = _active_tenant_sales(invoices).select(
        zero_l.alias("businesses"), zero_l.alias("active_businesses"),
        zero_l.alias("suspended_businesses"), zero_l.alias("users"),
        zero_l.alias("stock_records"), F.lit(1).cast("long").alias("sales_count"),
        F.coalesce("total_amount", zero()).alias("sales_value"),
        F.coalesce("balance", zero()).alias("outstanding_balance"))
    cols = ["businesses", "active_businesses", "suspended_businesses", "users", "stock_records",
            "sales_count"]
    return (b.unionByName(u).unionByName(s).unionByName(i)
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols],
                 F.coalesce(F.sum("sales_value"), zero()).cast(MONEY).alias("sales_value"),
                 F.coalesce(F.sum("outstanding_balance"), zero()).cast(MONEY)
                 .alias("outstanding_balance")))


def last_activity(invoices: DataFrame, payments: DataFrame, stock: DataFrame) -> DataFrame:
    """Per tenant, the latest sale, payment or stock entry as ISO text (compared as text)."""
    instant = "yyyy-MM-dd'T'HH:mm:ss"

    def latest(df: DataFrame, text) -> DataFrame:
        return (df.filter(F.col("business_id").isNotNull())
                .select("business_id", text.alias("t")).filter(F.col("t").isNotNull())
                .groupBy("business_id").agg(F.max("t").alias("t")))

    parts = (latest(invoices, F.date_format("created_at", instant))
             .unionByName(latest(payments, F.date_format("created_at", instant)))
             .unionByName(latest(stock, F.date_format("date_added", "yyyy-MM-dd"))))
    return parts.groupBy("business_id").agg(F.max("t").alias("last_activity"))


def business_overview(businesses: DataFrame, settings: DataFrame, stock: DataFrame,
                      invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Every business with contacts, status, stock and sales figures and last activity."""
    j = (businesses.withColumnRenamed("id", "business_id")
         .join(stock_by_business(stock, settings), "business_id", "left")
         .join(sales_by_business(invoices), "business_id", "left")
         .join(last_activity(invoices, payments, stock), "business_id", "left"))
    zl = F.lit(0).cast("long")
    return (j.select(
        "business_id", "business_name", F.col("owner_full_name").alias("owner_name"), "email",
        "phone", F.coalesce("country", F.lit("")).alias("country"),
        F.col("created_at").alias("date_registered"), business_status("status").alias("status"),
        F.coalesce("inventory_items", zl).alias("inventory_items"),
        F.coalesce("units_in_stock", zl).alias("units_in_stock"),
        F.coalesce("low_stock_items", zl).alias("low_stock_items"),
        F.coalesce("sales_recorded", zl).alias("sales_recorded"),
        F.coalesce("total_sales_value", zero()).alias("total_sales_value"),
        F.coalesce("outstanding_balance", zero()).alias("outstanding_balance"),
        F.coalesce("last_activity", F.lit("")).alias("last_activity"))
        .orderBy(F.col("date_registered").desc(), F.col("business_id").desc()))


def account_directory(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """User accounts keyed by trimmed, lower-cased email with business name and status."""
    from tyrebook.functions.text import strip_ws
    b = businesses.select(F.col("id").alias("business_id"), "business_name",
                          business_status("status").alias("status"))
    return (users.join(b, "business_id", "inner")
            .select(F.col("id").alias("user_id"), "business_id",
                    F.lower(strip_ws("email")).alias("email"), "full_name", "business_name",
                    "status", (F.col("status") == BUSINESS_SUSPENDED).alias("suspended")))


def tenant_scope(tables: dict[str, DataFrame], business_id: int) -> dict[str, DataFrame]:
    """Every ledger table restricted to one business; NULL-tenant rows never match."""
    out = {}
    for name, df in tables.items():
        key = "id" if name == "businesses" else "business_id"
        out[name] = df.filter(F.col(key) == F.lit(business_id))
    return out


def scope_counts(scoped: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, max_id) for each scoped table, as one union of global aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id"))
             .select(F.lit(name).alias("table_name"), "rows", "max_id")
             for name, df in scoped.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def status_scope(invoices: DataFrame, sale_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows per lifecycle status in invoices, lines and payments; missing reads Active."""
    parts = [df.groupBy(effective_status(col).alias("status")).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "status", "rows")
             for name, df, col in (("invoices", invoices, "sale_status"),
                                   ("sale_items", sale_items, "item_status"),
                                   ("payments", payments, "payment_status"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

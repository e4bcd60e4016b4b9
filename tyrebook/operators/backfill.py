"""Startup backfills: default statuses, legacy single-line sales, orphan adoption.

Legacy invoices kept their only line in header columns and their payment in
``amount_paid``. The backfills turn them into line and payment rows; each is
idempotent because it selects only invoices that still lack those rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.text import empty_as_null
from tyrebook.operators.changes import Changes
from tyrebook.operators.ids import assign_ids, invoice_number, next_id
from tyrebook.schema import ACTIVE, BUSINESS_ACTIVE, MONEY, WALK_IN

MIGRATED_NOTE = "Migrated from old sale payment"
# Header fields the legacy-header backfill fills when NULL.
HEADER_FILLS = ("invoice_number", "customer_type", "customer_name", "total_quantity", "total_amount",
                "total_cost", "total_profit", "payment_method", "amount_paid", "balance",
                "payment_status", "created_at")


def _fill(c: str, default: str):
    return F.coalesce(empty_as_null(F.col(c)), F.lit(default))


@dataclass
class Defaults:
    businesses: DataFrame
    invoices: DataFrame
    sale_items: DataFrame
    payments: DataFrame
    business_settings: DataFrame
    counts: DataFrame   # table_name, column_name, rows_changed
    changes: dict[str, Changes]


def is_missing(column: str):
    """True where a status is NULL or ''."""
    return F.coalesce(F.col(column) == "", F.lit(True))


def _total(hit):
    return F.coalesce(F.sum(hit.cast("long")), F.lit(0)).cast("long")


def _count(df: DataFrame, table: str, column: str, hit) -> DataFrame:
    """One row for a rule, also over an empty table."""
    return df.agg(_total(hit).alias("rows_changed")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows_changed")


def backfill_defaults(businesses, invoices, sale_items, payments, settings) -> Defaults:
    rules = (("businesses", businesses, "status", BUSINESS_ACTIVE),
             ("invoices", invoices, "sale_status", ACTIVE),
             ("sale_items", sale_items, "item_status", ACTIVE),
             ("payments", payments, "payment_status", ACTIVE))
    out, counts, changes = {}, [], {}
    for name, df, col, default in rules:
        out[name] = df.withColumn(col, _fill(col, default))
        counts.append(_count(df, name, col, is_missing(col)))
        changes[name] = Changes(changed=df.filter(is_missing(col)).withColumn(col, F.lit(default)))
    out["business_settings"] = settings.withColumn("business_id", F.coalesce("business_id", "id"))
    changes["business_settings"] = Changes(changed=settings.filter(F.col("business_id").isNull()).withColumn("business_id", F.col("id")))
    counts.append(_count(settings, "business_settings", "business_id", F.col("business_id").isNull()))
    agg = reduce(DataFrame.unionByName, counts)
    return Defaults(out["businesses"], out["invoices"], out["sale_items"], out["payments"],
                    out["business_settings"], agg, changes)


def legacy_invoices(invoices: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Invoices of any status without line rows (matched on sale id alone) but with a legacy line."""
    has_lines = sale_items.select(F.col("sale_id").alias("id")).distinct()
    return (invoices.filter(F.col("stock_id").isNotNull() & F.col("quantity_sold").isNotNull())
            .join(has_lines, "id", "left_anti"))


def _line_money() -> tuple[Column, Column, Column, Column, Column]:
    """Selling and buying price, total, cost and profit of the line that an invoice's legacy columns hold."""
    sell = F.coalesce("selling_price", F.lit(0)).cast(MONEY)
    buy = F.coalesce("buying_price", F.lit(0)).cast(MONEY)
    total = (sell * F.col("quantity_sold")).cast(MONEY)
    cost = (buy * F.col("quantity_sold")).cast(MONEY)
    profit = F.when(F.col("profit").isNull() | (F.col("profit") == 0), total - cost) \
        .otherwise(F.col("profit")).cast(MONEY)
    return sell, buy, total, cost, profit


def legacy_lines(legacy: DataFrame) -> DataFrame:
    """One line per selected legacy invoice, built from its legacy columns (no id yet)."""
    sell, buy, total, cost, profit = _line_money()
    return legacy.select(
        F.col("id").alias("sale_id"), "business_id", "stock_id", "size", "brand",
        F.coalesce("pattern_model", F.lit("")).alias("pattern_model"), "condition",
        "quantity_sold", sell.alias("selling_price"), buy.alias("buying_price"),
        total.alias("line_total"), cost.alias("line_cost"), profit.alias("line_profit"),
        F.lit(ACTIVE).alias("item_status"))


def backfill_sale_items(invoices: DataFrame, sale_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new lines with ids, the new sale_items table)."""
    lines = legacy_lines(legacy_invoices(invoices, sale_items))
    with_ids = assign_ids(lines, ["sale_id"], next_id(sale_items), "id")
    new = with_ids.select(*sale_items.columns)
    return new, sale_items.unionByName(new)


def _header_values(quantity: Column, total: Column, cost: Column, profit: Column) -> dict[str, Column]:
    """What the line of a legacy invoice puts into each NULL header field."""
    return {
        "invoice_number": invoice_number(F.col("id")),
        "customer_type": F.lit(WALK_IN),
        "customer_name": F.lit(WALK_IN),
        "total_quantity": quantity,
        "total_amount": total,
        "total_cost": cost,
        "total_profit": profit,
        "payment_method": F.lit("Cash"),
        "amount_paid": total,
        "balance": F.lit(0).cast(MONEY),
        "payment_status": F.lit("Paid"),
        "created_at": F.col("sale_date").cast("timestamp_ntz"),
    }


def fill_headers(invoices: DataFrame, legacy: Column | None = None) -> DataFrame:
    """Fills the NULL header fields of legacy invoices from the line that their own columns hold.

    ``legacy`` tells which rows these are; by default all.
    """
    _, _, total, cost, profit = _line_money()
    legacy = F.lit(True) if legacy is None else legacy
    return invoices.withColumns({c: F.when(legacy, F.coalesce(F.col(c), value)).otherwise(F.col(c))
                                 for c, value in _header_values(F.col("quantity_sold"), total, cost, profit).items()})


def backfill_sale_headers(invoices: DataFrame, new_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(filled header fields of the selected invoices, the new invoices table).

    ``new_lines`` are the lines that backfill_sale_items built; only NULL
    header fields are filled from them.
    """
    l = new_lines.select(F.col("sale_id").alias("id"), F.lit(True).alias("_sel"),
                         F.col("quantity_sold").alias("_q"), F.col("line_total").alias("_t"),
                         F.col("line_cost").alias("_c"), F.col("line_profit").alias("_p"))
    j = invoices.join(l, "id", "left")
    sel = F.coalesce(F.col("_sel"), F.lit(False))
    filled = {c: F.when(sel, F.coalesce(F.col(c), value)).otherwise(F.col(c))
              for c, value in _header_values(*map(F.col, ("_q", "_t", "_c", "_p"))).items()}
    table = j.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in invoices.columns])
    report = j.filter(sel).select(F.col("id").alias("sale_id"),
                                  *[filled[c].alias(c) for c in filled])
    return report, table


def backfill_payments(invoices: DataFrame, payments: DataFrame,
                      now: datetime) -> tuple[DataFrame, DataFrame]:
    """(new payments with ids, the new payments table) for invoices paid but without payments."""
    has_pay = payments.select(F.col("sale_id").alias("id")).distinct()
    amount = F.coalesce("amount_paid", "total_amount")
    sel = (invoices.join(has_pay, "id", "left_anti")
           .filter(F.coalesce(amount, F.lit(0)) > 0))
    new = sel.select(
        F.col("id").alias("sale_id"), "business_id", F.col("sale_date").alias("payment_date"),
        F.coalesce(empty_as_null(F.col("payment_method")), F.lit("Cash")).alias("payment_method"),
        amount.cast(MONEY).alias("amount_paid"), F.lit(MIGRATED_NOTE).alias("payment_note"),
        F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"), F.lit(ACTIVE).alias("payment_status"),
        F.lit(None).cast("timestamp_ntz").alias("cancelled_at"))
    with_ids = assign_ids(new, ["sale_id"], next_id(payments), "id").select(*payments.columns)
    return with_ids, payments.unionByName(with_ids)


ORPHAN_TABLES = ("stock", "customers", "invoices", "sale_items", "payments")


def adopt_orphans(tables: dict[str, DataFrame], business_id: int | None) -> tuple[dict[str, Changes], DataFrame]:
    """Give NULL-tenant rows to one business and drop orphan settings rows and the business's own.

    Returns what changes in each table and a (table_name, rows_adopted, rows_dropped) report. Without a
    business nothing changes.
    """
    changes, parts = {}, []
    b = F.lit(business_id).cast("long")
    orphan = F.lit(business_id is not None) & F.col("business_id").isNull()
    none = F.lit(0).cast("long")
    for name in ORPHAN_TABLES:
        df = tables[name]
        changes[name] = Changes(changed=df.filter(orphan).withColumn("business_id", b))
        parts.append(df.agg(_total(orphan).alias("rows_adopted"))
                     .select(F.lit(name).alias("table_name"), "rows_adopted", none.alias("rows_dropped")))
    s = tables["business_settings"]
    drop = orphan | F.coalesce(F.col("id") == b, F.lit(False))
    changes["business_settings"] = Changes(removed=s.filter(drop).select("id"))
    parts.append(s.agg(_total(drop).alias("rows_dropped"))
                 .select(F.lit("business_settings").alias("table_name"), none.alias("rows_adopted"), "rows_dropped"))
    return changes, reduce(DataFrame.unionByName, parts)

"""Tables that jobs write beside what they return, and results over empty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tyrebook.operators.backfill import adopt_orphans, backfill_defaults
from tyrebook.operators.sales import refresh_headers, settle_sales
from tyrebook.operators.tenants import save_settings
from tyrebook.schema import LEDGER_TABLES
from tyrebook.sources.ledger import read_table


def test_counts_cover_empty_tables(spark, small_dir):
    empty = {n: read_table(spark, small_dir, n).limit(0) for n in LEDGER_TABLES}
    res = backfill_defaults(*[empty[n] for n in ("businesses", "invoices", "sale_items", "payments", "business_settings")])
    assert [r["rows_changed"] for r in res.counts.collect()] == [0] * 5
    assert [tuple(r)[1:] for r in adopt_orphans(empty, 1)[1].collect()] == [(0, 0)] * 6


def test_refreshed_headers_hold_the_settlement(spark, odd_dir):
    invoices, payments = (read_table(spark, odd_dir, n) for n in ("invoices", "payments"))
    settlement = settle_sales(invoices, payments)
    table = refresh_headers(invoices, settlement)
    assert table.schema.names == invoices.schema.names and table.count() == invoices.count()
    same = ["amount_paid", "balance", "payment_status", "payment_method"]
    assert settlement.select("sale_id", *same).exceptAll(
        table.select(F.col("id").alias("sale_id"), *same)).isEmpty()
    assert table.filter("sale_status = 'Cancelled'").exceptAll(invoices).isEmpty()


def test_a_bad_settings_request_does_not_undo_a_good_one(spark, small_dir):
    """The two requests are invented."""
    rows = [(1, 1, "First", "1", "A", "Ghana", 5, ""), (2, 1, "Second", "2", "B", " ", 5, "")]
    asks = spark.createDataFrame(rows, "request_id long, business_id long, business_name string, business_phone string, "
                                       "business_address string, country string, low_stock_alert_level long, receipt_footer string")
    res = save_settings(asks, read_table(spark, small_dir, "businesses"), read_table(spark, small_dir, "business_settings"))
    assert {r["request_id"]: r["reason"] for r in res.decisions.collect()} == {1: None, 2: "missing_country"}
    assert [r["business_name"] for r in res.business_settings.filter("business_id = 1").collect()] == ["First"]

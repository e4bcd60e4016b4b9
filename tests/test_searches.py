"""Searches and price checks on rows made up for the tests."""

from __future__ import annotations

from datetime import date

import duckdb

from tests.compare import rows_of
from tests.ledger_builder import D, day, frame
from tyrebook.operators.inventory import quick_search_stock
from tyrebook.operators.search import search_rows
from tyrebook.plans import reports


def test_rows_are_found_by_text_over_several_columns(spark):
    rows = spark.createDataFrame([(1, "Kor", "Urban"), (2, "kor", None), (3, "x", "KOR urban"), (4, None, None)], "id long, a string, b string")
    assert sorted(r.id for r in search_rows(rows, " kor urban ", ["a", "b"]).collect()) == [1, 3]
    assert search_rows(rows, "  ", ["a", "b"]).count() == 4


def test_quick_search_keeps_catalogue_order(spark):
    lot = dict(business_id=1, size="R16", condition="New", quantity=1, buying_price=D(1), selling_price=D(2), date_added=day("01-01"))
    stock = frame(spark, "stock", [dict(lot, id=1, brand="Nord", pattern_model="b"), dict(lot, id=2, brand="Nord", pattern_model="a"),
                                   dict(lot, id=3, brand="Acme", pattern_model="nord"), dict(lot, id=4, brand="Nord", pattern_model="a", quantity=0)])
    assert [r.id for r in quick_search_stock(stock, " NORD ").collect()] == [3, 2, 1]


def test_filtered_sales_equal_the_filtered_report(spark, odd_dir):
    whole = reports.sales_report(spark, odd_dir).filter("payment_status = 'Part Payment' and sale_date >= '2025-03-01' and lower(payment_methods_used) like '%pos%'")
    found = reports.filter_sales(spark, odd_dir, term=None, method=" POS", start=date(2025, 3, 1), end=None)
    assert rows_of(found) == rows_of(whole.select(*found.columns)) and not found.isEmpty()


def test_prices_and_their_rejects(spark, small_dir):
    found = {r.request_id: r for r in reports.clean_money_columns(spark, small_dir).collect()}
    feed = duckdb.sql(f"SELECT DISTINCT request_id, buying_price FROM '{small_dir}/stock_intake.parquet'").fetchall()
    assert len(found) == len(feed)
    for request, text in feed:
        bare = (text or "").strip()
        for mark in ("₦", "NGN", "ngn", ",", " "):
            bare = bare.replace(mark, "")
        valid = not bare or (bare.replace(".", "", 1).isdigit() and bare[0] != "." and bare[-1] != ".")
        assert found[request].buying_valid == valid, text
        if valid:
            assert found[request].buying_price == D(bare or 0)

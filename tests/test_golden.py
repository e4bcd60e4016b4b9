"""Hand-derived results on a small invented ledger and on edge-case values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.ledger_builder import D, day, frame, golden, noon
from tyrebook.functions.money import parse_price, rewrite_ngn_text, whole_naira
from tyrebook.functions.status import settlement
from tyrebook.operators import dashboards as dash
from tyrebook.operators import inventory as inv
from tyrebook.operators import sales
from tyrebook.operators.ids import invoice_number
from tyrebook.operators.posting import admit_sales

AS_OF = dt.date(2026, 6, 15)


@pytest.fixture(scope="module")
def g(spark):
    return golden(spark)


def test_dashboard(g):
    rows = {r["business_id"]: tuple(r)[1:] for r in dash.dashboard(
        g["businesses"], g["business_settings"], g["stock"], g["invoices"]).collect()}
    assert rows[1] == (13, 9, D(500), D(120), D(250), 2)
    assert rows[2] == (4, 1, D(110), D(30), D(110), 1)
    assert rows[3] == (0, 0, D(0), D(0), D(0), 0)


def test_stored_threshold_in_platform_view(g):
    rows = {r["business_id"]: r["low_stock_items"] for r in
            inv.stock_by_business(g["stock"], g["business_settings"]).collect()}
    assert rows == {1: 2, 2: 0}


def test_platform_summary(g):
    row = dash.platform_summary(g["businesses"], g["users"], g["stock"], g["invoices"]).first()
    assert tuple(row) == (3, 2, 1, 3, 4, 5, D(610), D(360))


def test_low_stock_order(g):
    rows = [(r["business_id"], r["id"]) for r in inv.low_stock(g["stock"], g["business_settings"]).collect()]
    assert rows == [(1, 3), (1, 2), (2, 4)]


def test_sales_reports(g):
    rep = sales.sales_report(g["invoices"], g["sale_items"], g["payments"])
    assert [r["sale_id"] for r in rep.filter("business_id = 1").collect()] == [5, 3, 2, 1]
    s1 = rep.filter("sale_id = 1").first()
    assert s1["items_sold"] == ("Acme Grip 205/55 R16 (New) x 2 @ NGN 100.00; "
                                "acme 195/65 R15 (Used) x 1 @ NGN 50.00")
    assert s1["payment_methods_used"] == "POS NGN 50.00; Cash NGN 60.00; POS NGN 40.00"
    cancelled = sales.cancelled_sales(g["invoices"], g["sale_items"], g["payments"])
    assert [r["sale_id"] for r in cancelled.collect()] == [4]


def test_receivables(g):
    out = sales.outstanding_balances(g["invoices"], g["sale_items"])
    assert sorted(r["sale_id"] for r in out.filter("business_id = 1").collect()) == [1, 3, 5]
    by_mode = {}
    for r in sales.receivables_by_mode(out, AS_OF).collect():
        by_mode.setdefault(r["mode"], []).append(r["sale_id"])
    assert by_mode["Overdue"] == [1]
    assert by_mode["Due today"] == [3]
    assert by_mode["Upcoming"] == [6]
    f = sales.item_facets(g["sale_items"]).filter("sale_id = 1").first()
    assert (f["brands"], f["patterns"], f["sizes"]) == ("Acme, acme", ", Grip", "195/65 R15, 205/55 R16")


def test_payment_register_and_history(g):
    reg = sales.payment_register(g["payments"], g["invoices"])
    assert [r["payment_id"] for r in reg.collect()] == [2, 3, 4, 1]
    hist = sales.payment_history(g["payments"], g["invoices"]).filter("sale_id = 1") \
        .orderBy("payment_date", "payment_id").collect()
    assert [r["payment_id"] for r in hist] == [1, 3, 2]
    assert [r["running_total_paid"] for r in hist] == [D(50), D(90), D(150)]
    assert [r["remaining_balance"] for r in hist] == [D(200), D(160), D(100)]


def test_method_summary(g):
    s = sales.payment_method_summary(g["invoices"], g["payments"]).filter("sale_id = 1").first()
    assert s["summary"] == "POS ₦90; Cash ₦60"


def test_last_activity(g):
    over = {r["business_id"]: r["last_activity"] for r in dash.business_overview(
        g["businesses"], g["business_settings"], g["stock"], g["invoices"], g["payments"]).collect()}
    assert over == {1: "2026-06-12", 2: "2026-06-05T12:00:00", 3: ""}


def _requests(spark, rows):
    # Checkout requests made up for the test.
    base = dict(customer_type="Walk-in Customer", confirm_overpayment=False, payments=[],
                sale_date=day("06-15"), submitted_at=noon("06-15"))
    return frame(spark, "sale_requests", [{**base, **r} for r in rows])


def test_admission_is_serial(spark, g):
    reqs = _requests(spark, [
        dict(request_id=10, business_id=1, lines=[(1, 2, 2, None)]),
        dict(request_id=11, business_id=1, lines=[(1, 2, 2, None)]),
        dict(request_id=12, business_id=1, lines=[(1, 2, 1, None)]),
    ])
    got = {r["request_id"]: r["accepted"] for r in admit_sales(reqs, g["stock"]).decisions.collect()}
    assert got == {10: True, 11: False, 12: True}


def _ledger_requests(spark, rows):
    # Ledger actions made up for the test.
    return frame(spark, "ledger_requests", [{"submitted_at": noon("06-15"), **r} for r in rows])


def test_money_parsing(spark):
    texts = ["350000", "350,000", "₦350,000", "NGN 350 000", "1,2,3", "", None, "₦", "-5", ".5",
             "5.", "1e3", "Ngn 5", " 350000.505 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    amount, ok = parse_price("t")
    got = [(r[0], r[1]) for r in df.select(amount, ok).collect()]
    assert got[:4] == [(D(350000), True)] * 4
    assert got[4] == (D(123), True)
    assert got[5] == got[6] == (D(0), True)
    assert all(not v for _, v in got[7:13])
    assert got[13] == (D("350000.51"), True)


def test_money_rendering(spark):
    df = spark.createDataFrame([(D(2.5),), (D(3.5),), (D(-1234.5),), (D(-0.4),), (None,)],
                               "a decimal(18,2)")
    assert [r[0] for r in df.select(whole_naira("a")).collect()] == ["₦2", "₦4", "₦-1,234", "₦0", "₦0"]
    t = spark.createDataFrame([("Cash NGN 1,200.50; POS NGN 3.50",), ("NGN5",), (None,)], "t string")
    assert [r[0] for r in t.select(rewrite_ngn_text("t")).collect()] == \
        ["Cash ₦1,200; POS ₦4", "NGN5", None]


def test_settlement_rules(spark):
    df = spark.createDataFrame([(D(100), D(100)), (D(100), D(120)), (D(100), D(40)), (D(0), D(10)),
                                (D(100), D(0)), (D(0), D(0))], "t decimal(18,2), p decimal(18,2)")
    _, status, _ = settlement(F.col("t"), F.col("p"))
    assert [r[0] for r in df.select(status).collect()] == \
        ["Paid", "Paid", "Part Payment", "Part Payment", "Unpaid", "Unpaid"]


def test_thresholds_and_invoice_numbers(spark):
    df = spark.createDataFrame([(None,), (0,), (-2,), (7,)], "l long")
    assert [r[0] for r in df.select(inv.effective_threshold("l")).collect()] == [5, 5, 1, 7]
    ids = spark.createDataFrame([(7,), (1234567,)], "i long")
    assert [r[0] for r in ids.select(invoice_number(F.col("i"))).collect()] == \
        ["INV-000007", "INV-1234567"]


def test_quick_search_term():
    assert inv.quick_search_term("ID 2") == "2"
    assert inv.quick_search_term("solid grip") == "solgrip"


def test_legacy_sale_backfill(spark):
    from tyrebook.operators import backfill as bf
    legacy = frame(spark, "invoices", [dict(id=9, sale_date=day("01-05"), stock_id=1, size="S",
                                            brand="B", condition="New", quantity_sold=2,
                                            selling_price=D(100), buying_price=D(80), profit=D(0))])
    new_lines, _ = bf.backfill_sale_items(legacy, frame(spark, "sale_items", []))
    line = new_lines.first()
    assert (line["line_total"], line["line_cost"], line["line_profit"]) == (D(200), D(160), D(40))
    _, heads = bf.backfill_sale_headers(legacy, new_lines)
    h = heads.first()
    assert (h["payment_status"], h["amount_paid"], h["created_at"]) == \
        ("Paid", D(200), dt.datetime(2026, 1, 5))
    pay, _ = bf.backfill_payments(heads, frame(spark, "payments", []), noon("06-15"))
    p = pay.first()
    assert (p["payment_method"], p["amount_paid"]) == ("Cash", D(200))
    again, _ = bf.backfill_sale_items(heads, new_lines)
    assert again.count() == 0

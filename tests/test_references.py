"""Merged customers, checked references, suggestions and rendered money; all rows are made up for the tests."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.ledger_builder import D, day, frame, golden, noon
from tyrebook.operators.references import audit_references, merge_customers
from tyrebook.operators.vocabulary import suggestion_lists
from tyrebook.plans import jobs, reports
from tyrebook.sources.sinks import RunFolder


def test_merged_customers_take_their_invoices_along(spark):
    def person(i, phone, tenant=1, kind="Regular Customer"):
        return dict(id=i, business_id=tenant, customer_type=kind, name=f"n{i}", phone=phone, created_at=noon("01-01"))

    customers = frame(spark, "customers", [person(1, " 080\t"), person(2, "080"), person(3, "080", 2), person(4, ""), person(5, " "),
                                           person(6, "080", 1, "Walk-in Customer"), person(7, "080", None), person(8, "080", None), person(9, "080")])
    invoices = frame(spark, "invoices", [dict(id=k, business_id=b, customer_id=c, customer_name="as written", sale_date=day("02-01"))
                                         for k, b, c in [(1, 1, 1), (2, 1, 1), (3, 1, 9), (4, 2, 1), (5, 1, None), (6, 1, 6)]])
    res = merge_customers(customers, invoices)
    assert rows_of(res.merged) == {(1, 1, 9, 2): 1, (1, 2, 9, 0): 1}
    people, sales = res.changes["customers"].apply(customers), res.changes["invoices"].apply(invoices)
    assert sorted(r[0] for r in people.select("id").collect()) == [3, 4, 5, 6, 7, 8, 9]
    assert {r.id: r.customer_id for r in sales.collect()} == {1: 9, 2: 9, 3: 9, 4: 1, 5: None, 6: 6}
    again = merge_customers(people, sales)
    assert again.merged.isEmpty() and again.changes["invoices"].changed.isEmpty()


def test_faulty_references_are_listed(spark):
    tables = golden(spark)
    stray = frame(spark, "sale_items", [dict(id=900 + k, business_id=b, sale_id=s, stock_id=l, size="S", brand="B", condition="New", quantity_sold=1,
                                             selling_price=D(1), buying_price=D(1), line_total=D(1), line_cost=D(1), line_profit=D(0))
                                        for k, (b, s, l) in enumerate([(99, 7777, 8888), (None, None, None)])])
    res = audit_references({**tables, "sale_items": stray, "payments": tables["payments"].limit(0)})
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in res.report.collect()}
    assert len(report) == 11 and report["payments", "sale_id"] == (0, 0, 0)
    assert all(report["sale_items", c] == (1, 1, 0) for c in ("business_id", "sale_id", "stock_id"))
    assert {tuple(r)[1:] for r in res.faults.filter("table_name = 'sale_items'").collect()} == {
        (900, "business_id", 99, "missing"), (900, "sale_id", 7777, "missing")}


def test_faults_add_up_to_the_report(spark, small_dir, tmp_path):
    report = jobs.audit_references(spark, small_dir, run_dir=str(tmp_path))
    faults = RunFolder(spark, str(tmp_path)).load("faults")
    assert faults.count() == report.filter("column_name <> 'stock_id'").agg(F.sum(F.col("missing") + F.col("other_tenant"))).first()[0] \
        + report.filter("column_name = 'stock_id'").first()["other_tenant"]


def test_suggestions_are_one_list_without_repeats(spark):
    lot = dict(business_id=1, condition="New", quantity=1, buying_price=D(1), selling_price=D(2), date_added=day("01-01"))
    stock = frame(spark, "stock", [dict(lot, id=1, size="R16", brand="Straße", pattern_model="used"), dict(lot, id=2, size=" r17 ", brand="R16", pattern_model=None)])
    customers = frame(spark, "customers", [dict(id=k, business_id=1, customer_type="Regular Customer", name=n, phone=p, created_at=noon("01-01"))
                                           for k, n, p in [(1, "Ada", "080"), (2, "ADA", "ada"), (3, " ", "090")]])
    owners = frame(spark, "businesses", [dict(id=k, business_name="B", owner_full_name="O", email="e", created_at=noon("01-01")) for k in (1, 2)])
    found = {}
    for r in suggestion_lists(owners, stock, customers, ["R18"], ["STRASSE", "Nord"]).orderBy("position").collect():
        found.setdefault((r.business_id, r.list), []).append(r.value)
        assert r.position == len(found[r.business_id, r.list])
    assert found == {(1, "checkout"): ["r17", "R16", "R18", "Straße", "Nord", "used", "New", "Retread"], (1, "customer"): ["ADA", "090", "080"],
                     (2, "checkout"): ["R18", "STRASSE", "Nord", "New", "Used", "Retread"]}


def test_money_of_all_reports(spark, small_dir):
    shown = reports.display_reports(spark, small_dir).cache()
    assert shown.select("report").distinct().count() == 8
    assert shown.groupBy("report", "row_id", "column_name").count().filter("count > 1").isEmpty()
    columns = {(r.report, r.column_name) for r in shown.select("report", "column_name").distinct().collect()}
    assert {c for name, c in columns if name == "sales_report"} == {
        "total_amount", "amount_paid", "outstanding_balance", "profit", "items_sold", "payment_methods_used", "payment_history_summary"}
    got = {r.row_id: r.display for r in shown.filter("report = 'payment_register'").collect()}
    want = {r.payment_id: f"₦{r.amount_paid.quantize(Decimal(1), ROUND_HALF_EVEN):,}" for r in reports.payment_register(spark, small_dir).collect()}
    assert got == want
    shown.unpersist()

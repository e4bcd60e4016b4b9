"""Properties of the batch jobs on the small ledger and on invented requests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.ledger_builder import D, day, frame, golden, noon
from tyrebook.operators.ids import assign_ids
from tyrebook.operators.intake import receive_stock
from tyrebook.operators.posting import post_sales, upsert_customers
from tyrebook.operators.tenants import onboard_businesses
from tyrebook.plans.jobs import migrate, migration_changes, migration_counts, migration_diff
from tyrebook.plans import reports
from tyrebook.schema import LEDGER_TABLES
from tyrebook.sources.feeds import read_feed
from tyrebook.sources.ledger import read_table


def test_migration_rerun_changes_nothing(spark, odd_dir):
    before = {n: read_table(spark, odd_dir, n) for n in LEDGER_TABLES}
    once = migrate(before, noon("06-15"))
    twice = migrate(once, noon("06-15"))
    report = {r["table_name"]: (r["rows_added"], r["rows_changed"])
              for r in migration_diff(once, twice).collect()}
    assert all(v == (0, 0) for v in report.values()), report


def test_migration_counts_equal_the_row_diff(spark, odd_dir):
    before = {n: read_table(spark, odd_dir, n) for n in LEDGER_TABLES}
    changes = migration_changes(before, noon("06-15"))
    after = {n: changes[n].apply(df) if n in changes else df for n, df in before.items()}
    by_rules = rows_of(migration_counts(before, changes["sale_items"].added, changes["payments"].added))
    assert by_rules == rows_of(migration_diff(before, after))


def test_ids_do_not_depend_on_partitioning(spark, small_dir):
    reqs = read_feed(spark, small_dir, "sale_requests").select("request_id", "business_id")
    a = assign_ids(reqs.repartition(1), ["business_id", "request_id"], 100, "new_id")
    b = assign_ids(reqs.repartition(7, "request_id"), ["business_id", "request_id"], 100, "new_id")
    assert rows_of(a) == rows_of(b)
    ids = sorted(r["new_id"] for r in a.collect())
    assert ids == list(range(100, 100 + len(ids)))


def test_intake_rules(spark, small_dir):
    # Stock submissions made up for the test, one per rejection rule.
    base = dict(business_id=1, size="205/55 R16", brand="Acme", condition="New", quantity=2,
                buying_price="1,000", selling_price="₦1,200", submitted_at=noon("06-15"))
    rows = [dict(base, request_id=1), dict(base, request_id=1),
            dict(base, request_id=2, brand=" \t"), dict(base, request_id=3, selling_price="1e3"),
            dict(base, request_id=4, selling_price="900"), dict(base, request_id=5, quantity=0),
            dict(base, request_id=6, condition="new"), dict(base, request_id=7, condition=" Used ")]
    stock = read_table(spark, small_dir, "stock")
    res = receive_stock(frame(spark, "stock_intake", rows), stock)
    got = {r["request_id"]: r["reason"] for r in res.decisions.collect()}
    assert got == {1: None, 2: "missing_size_or_brand", 3: "invalid_price", 4: "selling_below_buying",
                   5: "invalid_quantity", 6: "unknown_condition", 7: None}
    top = stock.agg(F.max("id")).first()[0]
    assert sorted(r["id"] for r in res.new_lots.collect()) == [top + 1, top + 2]
    assert res.new_lots.filter("condition = 'Used'").first()["date_added"] == day("06-15")


def test_customer_upsert(spark):
    # Customers, names and phones below are made up for the test.
    customers = frame(spark, "customers", [dict(id=5, business_id=1, customer_type="Regular Customer",
                                                name="Old", phone="080", created_at=noon("01-01"))])
    reg = dict(business_id=1, customer_type="Regular Customer", confirm_overpayment=False, lines=[],
               payments=[], sale_date=day("06-15"), submitted_at=noon("06-15"))
    reqs = frame(spark, "sale_requests", [
        dict(reg, request_id=1, customer_name="A", phone=" 090 "),
        dict(reg, request_id=2, customer_name="B", phone="090"),
        dict(reg, request_id=3, customer_name=" New name ", phone="080"),
        dict(reg, request_id=4, customer_name="C", phone=""),
        dict(reg, request_id=5, customer_name="D", phone=None),
        dict(reg, request_id=6, customer_type="Walk-in Customer", customer_name="W", phone="070")])
    res = upsert_customers(reqs, customers)
    changes = sorted((r["phone"], r["name"], r["inserted"]) for r in res.changes.collect())
    assert changes == [("", "C", True), ("", "D", True), ("080", "New name", False), ("090", "B", True)]
    assert res.customers.count() == 4
    assert res.customers.filter("id = 5").first()["name"] == "New name"


def test_onboarding(spark):
    # Sign-ups and e-mail addresses below are made up for the test.
    g = golden(spark)
    base = dict(business_name="Shop", owner_name="Ada", phone="1", country="NG", accepted_terms=True,
                submitted_at=noon("06-15"))
    rows = [dict(base, request_id=1, email=" NEW@x.test "), dict(base, request_id=2, email="new@x.test"),
            dict(base, request_id=3, email="U1@X.TEST"), dict(base, request_id=4, email="bad"),
            dict(base, request_id=5, email="ok@x.test", accepted_terms=None),
            dict(base, request_id=6, email="z@x.test", owner_name=" ")]
    res = onboard_businesses(frame(spark, "signups", rows), g)
    got = {r["request_id"]: r["reason"] for r in res.decisions.collect()}
    assert got == {1: None, 2: "email_taken", 3: "email_taken", 4: "invalid_email",
                   5: "terms_not_accepted", 6: "missing_fields"}
    assert res.businesses.count() == 4 and res.users.count() == 4
    assert res.businesses.filter("id = 4").first()["email"] == "new@x.test"


def test_first_account_adopts_orphans(spark):
    g = golden(spark)
    g = dict(g, users=g["users"].limit(0),
             stock=g["stock"].unionByName(frame(spark, "stock", [dict(
                 id=99, size="S", brand="B", condition="New", quantity=1, buying_price=D(1),
                 selling_price=D(2), date_added=day("01-01"))])))
    rows = [dict(request_id=1, business_name="S", owner_name="O", email="first@x.test", phone="1",
                 country="NG", accepted_terms=True, submitted_at=noon("06-15"))]
    res = onboard_businesses(frame(spark, "signups", rows), g)
    assert res.adopted["stock"].changed.filter("id = 99").first()["business_id"] == 4


def test_filters_reach_the_scan_and_reports_stay_in_the_jvm(spark, small_dir):
    plan = reports.low_stock(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(business_id)" in plan
    for q in (reports.sales_report, reports.outstanding_balances, reports.dashboard):
        p = q(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in p

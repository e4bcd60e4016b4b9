"""The order-dependent jobs agree with one-request-at-a-time simulations."""

from __future__ import annotations

import pytest

from tests.ledger_builder import D, day, frame, noon
from tests.serial import serial_admission
from tyrebook.operators.posting import admit_sales
from tyrebook.sources.feeds import read_feed
from tyrebook.sources.ledger import Ledger, read_table


@pytest.mark.parametrize("which", ["small", "odd"])
def test_admission_matches_serial(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    got = {r["request_id"]: r["reason"] for r in
           admit_sales(read_feed(spark, root, "sale_requests"), read_table(spark, root, "stock"))
           .decisions.collect()}
    assert got == serial_admission(root)


def test_admission_of_a_long_chain(spark):
    """Made-up requests, each for the last unit of two lots that its neighbours want too: one round decides one."""
    lines = [[dict(line_no=1, stock_id=k, quantity_sold=1), dict(line_no=2, stock_id=k + 1, quantity_sold=1)] for k in range(14)]
    reqs = frame(spark, "sale_requests", [dict(request_id=k, business_id=1, customer_type="Walk-in Customer", confirm_overpayment=False,
                                               lines=ls, payments=[], sale_date=day("06-15"), submitted_at=noon("06-15")) for k, ls in enumerate(lines)])
    stock = frame(spark, "stock", [dict(id=k, business_id=1, size="S", brand="B", condition="New", quantity=1, buying_price=D(1),
                                        selling_price=D(2), date_added=day("01-01")) for k in range(15)])
    got = {r["request_id"]: r["accepted"] for r in admit_sales(reqs, stock).decisions.collect()}
    assert got == {k: k % 2 == 0 for k in range(14)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_customer_upsert_matches_serial(spark, small_dir, odd_dir, which):
    from tests.serial import serial_customer_upsert
    from tyrebook.operators.posting import upsert_customers
    root = small_dir if which == "small" else odd_dir
    adm = admit_sales(read_feed(spark, root, "sale_requests"), read_table(spark, root, "stock"))
    res = upsert_customers(adm.accepted, read_table(spark, root, "customers"))
    got = sorted(tuple(r) for r in res.changes.collect())
    assert got == serial_customer_upsert(root)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_posting_summary_matches_serial(spark, small_dir, odd_dir, which):
    from tests.serial import serial_posting_summary
    from tyrebook.operators.posting import post_sales
    root = small_dir if which == "small" else odd_dir
    t = Ledger.load(spark, root)
    res = post_sales(read_feed(spark, root, "sale_requests"), t.stock, t.customers, t.invoices,
                     t.sale_items, t.payments)
    assert sorted(tuple(r) for r in res.summary.collect()) == serial_posting_summary(root)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_onboarding_matches_serial(spark, small_dir, odd_dir, which):
    from tests.serial import serial_onboarding
    from tyrebook.operators.tenants import onboard_businesses
    from tyrebook.schema import LEDGER_TABLES
    root = small_dir if which == "small" else odd_dir
    tables = {n: read_table(spark, root, n) for n in LEDGER_TABLES}
    res = onboard_businesses(read_feed(spark, root, "signups"), tables)
    assert {r["request_id"]: r["reason"] for r in res.decisions.collect()} == serial_onboarding(root)

"""Receipt records agree with a plain-Python build from the tables."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import duckdb
import pytest

from tyrebook.plans import reports


def _naira(amount: Decimal) -> str:
    return f"₦{amount.quantize(Decimal(1), ROUND_HALF_EVEN):,}"


def _active(s) -> bool:
    return s in (None, "", "Active")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_receipts(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    con = duckdb.connect()
    lines = {}
    for sid, brand, pattern, size, qty, price, status in con.execute(
            f"SELECT sale_id, brand, pattern_model, size, quantity_sold, selling_price, item_status "
            f"FROM '{root}/sale_items.parquet' ORDER BY id").fetchall():
        if _active(status):
            lines.setdefault(sid, []).append(f"{brand} {pattern or ''} {size} x {qty} @ {_naira(price)}")
    settings = {}
    for sid, bid, name, phone, addr, footer in con.execute(
            f"SELECT id, business_id, business_name, business_phone, business_address, receipt_footer "
            f"FROM '{root}/business_settings.parquet' WHERE business_id IS NOT NULL ORDER BY id DESC").fetchall():
        settings[bid] = (name or "Tyre Business", phone or "", addr or "",
                         footer or "Thank you for your business.")
    known = {r[0] for r in con.execute(f"SELECT id FROM '{root}/businesses.parquet'").fetchall()}
    want = {}
    for sid, bid, name, total, paid, bal, method, status in con.execute(
            f"SELECT id, business_id, customer_name, total_amount, amount_paid, balance, payment_method, "
            f"sale_status FROM '{root}/invoices.parquet' WHERE business_id IS NOT NULL").fetchall():
        if not _active(status):
            continue
        s = settings.get(bid) if bid in known else None
        s = s or ("Tyre Business", "", "", "Thank you for your business.")
        zero = Decimal("0.00")
        want[sid] = (bid, s[0], s[1], s[2], name or "Walk-in Customer", tuple(lines.get(sid, [])),
                     total if total is not None else zero, paid if paid is not None else zero,
                     bal if bal is not None else zero, method or "", s[3])
    got = {r["sale_id"]: (r["business_id"], r["business_name"], r["business_phone"], r["business_address"],
                          r["customer_name"], tuple(r["lines"]), r["total_amount"], r["amount_paid"],
                          r["balance"], r["payment_method"], r["receipt_footer"])
           for r in reports.receipts(spark, root).collect()}
    assert got == want

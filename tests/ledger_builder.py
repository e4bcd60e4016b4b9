"""Builds small typed ledgers from a few hand-written rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tyrebook.schema import FEED_SCHEMAS, LEDGER_TABLES, ledger_schema


def frame(spark, table: str, rows: list[dict]):
    schema = ledger_schema(table) if table in LEDGER_TABLES else FEED_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(f"2026-{s}")


def noon(s: str) -> dt.datetime:
    return dt.datetime.combine(day(s), dt.time(12, 0))


def golden(spark) -> dict:
    """Three tenants, four lots, six sales, seven lines and five payments."""
    businesses = [
        dict(id=1, business_name="One", owner_full_name="O", email="one@x.test", status="active",
             created_at=noon("01-01"), country="NG"),
        dict(id=2, business_name="Two", owner_full_name="T", email="two@x.test", status="suspended",
             created_at=noon("01-02"), country="GH"),
        dict(id=3, business_name="Three", owner_full_name="H", email="three@x.test", status=None,
             created_at=noon("01-03"), country="KE"),
    ]
    users = [dict(id=i, business_id=i, full_name=f"U{i}", email=f"u{i}@x.test", created_at=noon("01-01"))
             for i in (1, 2, 3)]
    settings = [dict(id=1, business_id=1, low_stock_alert_level=3),
                dict(id=2, business_id=2, low_stock_alert_level=0)]
    stock = [
        dict(id=1, business_id=1, size="205/55 R16", brand="Acme", pattern_model="Grip", condition="New",
             quantity=10, buying_price=D(80), selling_price=D(100), date_added=day("05-01")),
        dict(id=2, business_id=1, size="195/65 R15", brand="acme", pattern_model=None, condition="Used",
             quantity=3, buying_price=D(30), selling_price=D(50), date_added=day("05-02")),
        dict(id=3, business_id=1, size="185 R14C", brand="Bolt", pattern_model="Cargo", condition="Retread",
             quantity=0, buying_price=D(20), selling_price=D(25), date_added=day("06-12")),
        dict(id=4, business_id=2, size="205/55 R16", brand="Acme", pattern_model="Grip", condition="New",
             quantity=4, buying_price=D(80), selling_price=D(110), date_added=day("05-03")),
    ]
    sale_rows = [
        (1, 1, "06-01", 3, 250, 60, 150, 100, "Part Payment", "06-10", "Active"),
        (2, 1, "06-02", 1, 100, 20, 120, 0, "Paid", None, None),
        (3, 1, "06-02", 4, 100, 20, 0, 100, "Unpaid", "06-15", "Active"),
        (4, 1, "06-03", 1, 50, 20, 20, 0, "Cancelled", "06-20", "Cancelled"),
        (5, 1, "06-04", 1, 50, 20, 0, 50, "Unpaid", None, "Active"),
        (6, 2, "06-05", 1, 110, 30, 0, 110, "Unpaid", "06-30", "Active"),
    ]
    invoices = [dict(id=i, business_id=b, invoice_number=f"INV-{i:06d}", sale_date=day(d),
                     total_quantity=q, total_amount=D(t), total_profit=D(p), amount_paid=D(pa),
                     balance=D(bal), payment_status=ps,
                     promised_payment_date=day(pr) if pr else None, sale_status=ss,
                     created_at=noon(d))
                for i, b, d, q, t, p, pa, bal, ps, pr, ss in sale_rows]
    lots = {r["id"]: r for r in stock}
    line_rows = [(1, 1, 1, 2, "Active"), (2, 1, 2, 1, "Active"), (3, 2, 1, 1, None),
                 (4, 3, 3, 4, "Active"), (5, 4, 2, 1, "Cancelled"), (6, 5, 2, 1, "Active"),
                 (7, 6, 4, 1, "Active")]
    sale_tenant = {r[0]: r[1] for r in sale_rows}
    items = []
    for lid, sid, lot, q, st in line_rows:
        l = lots[lot]
        items.append(dict(id=lid, business_id=sale_tenant[sid], sale_id=sid, stock_id=lot,
                          size=l["size"], brand=l["brand"], pattern_model=l["pattern_model"],
                          condition=l["condition"], quantity_sold=q, selling_price=l["selling_price"],
                          buying_price=l["buying_price"], line_total=l["selling_price"] * q,
                          line_cost=l["buying_price"] * q,
                          line_profit=(l["selling_price"] - l["buying_price"]) * q, item_status=st))
    pay_rows = [(1, 1, "06-01", "POS", 50, "Active"), (2, 1, "06-05", "Cash", 60, "Active"),
                (3, 1, "06-03", "POS", 40, "Active"), (4, 2, "06-02", "Credit", 120, None),
                (5, 4, "06-03", "Cash", 20, "Cancelled")]
    payments = [dict(id=i, business_id=sale_tenant[s], sale_id=s, payment_date=day(d),
                     payment_method=m, amount_paid=D(a), created_at=noon(d), payment_status=st)
                for i, s, d, m, a, st in pay_rows]
    return {
        "businesses": frame(spark, "businesses", businesses),
        "users": frame(spark, "users", users),
        "business_settings": frame(spark, "business_settings", settings),
        "stock": frame(spark, "stock", stock),
        "customers": frame(spark, "customers", []),
        "invoices": frame(spark, "invoices", invoices),
        "sale_items": frame(spark, "sale_items", items),
        "payments": frame(spark, "payments", payments),
    }

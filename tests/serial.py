"""Brute-force, one-request-at-a-time versions of the order-dependent jobs.

They read the Parquet tables with DuckDB and apply requests in request_id
order exactly as a single-threaded ledger would; tests compare the Spark jobs
with them.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import duckdb

METHODS = {"Cash", "POS", "Bank Transfer", "Credit", "Other"}


def _rows(root: str, sql: str) -> list[dict]:
    cur = duckdb.connect().execute(sql.replace("@", root))
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _active(status) -> bool:
    return status in (None, "", "Active")


def serial_admission(root: str) -> dict[int, str | None]:
    reqs = _rows(root, "SELECT DISTINCT ON (request_id) * FROM '@/sale_requests.parquet' ORDER BY request_id")
    stock = {(r["id"], r["business_id"]): [r["quantity"], r["selling_price"]]
             for r in _rows(root, "SELECT id, business_id, quantity, selling_price FROM '@/stock.parquet'")}
    out = {}
    for r in reqs:
        lines = [l for l in (r["lines"] or [])]
        pays = [p for p in (r["payments"] or [])]
        b = r["business_id"]
        reason = None
        if not lines:
            reason = "empty_cart"
        elif any(l is None or l["quantity_sold"] is None or l["quantity_sold"] < 1 for l in lines):
            reason = "invalid_quantity"
        elif r["customer_type"] == "Regular Customer" and not (r["customer_name"] or "").strip():
            reason = "missing_customer_name"
        elif any(p is None or p["amount_paid"] is None or p["amount_paid"] <= 0
                 or p["payment_method"] not in METHODS for p in pays):
            reason = "invalid_payment"
        elif any((l["stock_id"], b) not in stock for l in lines):
            reason = "unknown_lot"
        else:
            want: dict = {}
            for l in lines:
                want[l["stock_id"]] = want.get(l["stock_id"], 0) + l["quantity_sold"]
            if any(q > stock[(s, b)][0] for s, q in want.items()):
                reason = "insufficient_stock"
            else:
                total = sum((l["selling_price"] if l["selling_price"] is not None else
                             stock[(l["stock_id"], b)][1].quantize(Decimal(1), ROUND_HALF_EVEN))
                            * l["quantity_sold"] for l in lines)
                paid = sum(p["amount_paid"] for p in pays)
                if paid > total and not r["confirm_overpayment"]:
                    reason = "unconfirmed_overpayment"
                else:
                    for s, q in want.items():
                        stock[(s, b)][0] -= q
        out[r["request_id"]] = reason
    return out


def serial_ledger_actions(root: str) -> dict[int, str | None]:
    reqs = _rows(root, "SELECT DISTINCT ON (request_id) * FROM '@/ledger_requests.parquet' ORDER BY request_id")
    tenant, status = {}, {}
    for r in _rows(root, "SELECT id, business_id, sale_status FROM '@/invoices.parquet'"):
        tenant[r["id"]], status[r["id"]] = r["business_id"], r["sale_status"]
    pay = {(r["id"], r["business_id"]): [r["sale_id"], _active(r["payment_status"])]
           for r in _rows(root, "SELECT id, business_id, sale_id, payment_status FROM '@/payments.parquet'")}
    out = {}
    for r in reqs:
        b, t, a = r["business_id"], r["target_id"], r["action"]
        known = t in status and tenant[t] == b
        reason = None
        if a == "cancel_sale":
            if not known:
                reason = "unknown_sale"
            elif status[t] == "Cancelled":
                reason = "already_cancelled"
            else:
                status[t] = "Cancelled"
                for v in pay.values():
                    if v[0] == t:
                        v[1] = False
        elif a == "record_payment":
            if r["amount_paid"] is None or r["amount_paid"] <= 0:
                reason = "invalid_amount"
            elif r["payment_method"] not in METHODS:
                reason = "invalid_method"
            elif not known or not _active(status[t]):
                reason = "unknown_sale"
        elif a == "remove_payment":
            p = pay.get((t, b))
            if p is None or not p[1]:
                reason = "unknown_payment"
            elif p[0] not in status or not _active(status[p[0]]):
                reason = "inactive_sale"
            else:
                del pay[(t, b)]
        elif a != "remove_stock":
            reason = "unknown_action"
        out[r["request_id"]] = reason
    return out


def serial_customer_upsert(root: str) -> list[tuple]:
    """Changed or inserted customers after applying accepted checkouts one at a time."""
    accepted = {k for k, v in serial_admission(root).items() if v is None}
    reqs = [r for r in _rows(root, "SELECT DISTINCT ON (request_id) * FROM '@/sale_requests.parquet' "
                                   "ORDER BY request_id") if r["request_id"] in accepted]
    cust = {r["id"]: dict(r) for r in _rows(root, "SELECT * FROM '@/customers.parquet'")}
    next_id = max(cust, default=0) + 1
    touched: dict[int, bool] = {}
    for r in reqs:
        if r["customer_type"] != "Regular Customer":
            continue
        b = r["business_id"]
        phone = (r["phone"] or "").strip()
        details = {k: (r[src] or "").strip() for k, src in
                   (("name", "customer_name"), ("address", "address"), ("vehicle_type", "vehicle_type"),
                    ("notes", "notes"))}
        match = None
        if phone:
            ids = [i for i, c in cust.items() if c["business_id"] == b
                   and c["customer_type"] == "Regular Customer" and c["phone"] == phone]
            match = max(ids) if ids else None
        if match is not None:
            cust[match].update(details)
            touched.setdefault(match, False)
        else:
            cust[next_id] = dict(business_id=b, customer_type="Regular Customer", phone=phone, **details)
            touched[next_id] = True
            next_id += 1
    return sorted((cust[i]["business_id"], cust[i]["phone"], cust[i]["name"], cust[i]["address"],
                   cust[i]["vehicle_type"], cust[i]["notes"], ins) for i, ins in touched.items())


def serial_posting_summary(root: str) -> list[tuple]:
    """Per accepted checkout: totals, settlement and counts, posted one request at a time."""
    accepted = {k for k, v in serial_admission(root).items() if v is None}
    reqs = [r for r in _rows(root, "SELECT DISTINCT ON (request_id) * FROM '@/sale_requests.parquet' "
                                   "ORDER BY request_id") if r["request_id"] in accepted]
    lots = {(r["id"], r["business_id"]): r for r in
            _rows(root, "SELECT id, business_id, buying_price, selling_price FROM '@/stock.parquet'")}
    out = []
    for r in reqs:
        b = r["business_id"]
        qty = amount = cost = Decimal(0)
        for l in r["lines"]:
            lot = lots[(l["stock_id"], b)]
            price = l["selling_price"] if l["selling_price"] is not None else \
                lot["selling_price"].quantize(Decimal(1), ROUND_HALF_EVEN)
            qty += l["quantity_sold"]
            amount += price * l["quantity_sold"]
            cost += lot["buying_price"] * l["quantity_sold"]
        paid = sum((p["amount_paid"] for p in r["payments"]), Decimal(0))
        status = "Paid" if paid >= amount and amount > 0 else "Part Payment" if paid > 0 else "Unpaid"
        q = Decimal("0.01")
        out.append((r["request_id"], b, int(qty), amount.quantize(q), cost.quantize(q),
                    (amount - cost).quantize(q), paid.quantize(q), max(amount - paid, Decimal(0)).quantize(q),
                    status, len(r["lines"]), len(r["payments"])))
    return sorted(out)


def serial_onboarding(root: str) -> dict[int, str | None]:
    """Reason per signup, registering businesses one request at a time."""
    taken = {(r["email"] or "").strip().lower() for r in _rows(root, "SELECT email FROM '@/users.parquet'")}
    out = {}
    for r in _rows(root, "SELECT DISTINCT ON (request_id) * FROM '@/signups.parquet' ORDER BY request_id"):
        vals = [(r[c] or "").strip() for c in ("business_name", "owner_name", "email", "phone", "country")]
        email = vals[2].lower()
        if not all(vals):
            reason = "missing_fields"
        elif "@" not in email or "." not in email:
            reason = "invalid_email"
        elif r["accepted_terms"] is not True:
            reason = "terms_not_accepted"
        elif email in taken:
            reason = "email_taken"
        else:
            reason = None
            taken.add(email)
        out[r["request_id"]] = reason
    return out

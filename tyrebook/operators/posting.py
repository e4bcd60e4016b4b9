"""Checkout: price lines, check availability, admit requests, upsert customers, post sales.

Admission follows request_id order: a request is accepted only if every lot
it names still holds what it asks for after all earlier accepted requests,
and a rejected request uses no stock. Lots whose total demand in the batch
fits their quantity can never refuse anyone, so requests touching only such
lots are decided by joins. Requests on over-demanded ("contended") lots are
decided in rounds: a request whose demand fits even if all earlier undecided
requests were accepted is accepted, and one whose demand does not fit even if
they were all rejected is rejected. The earliest undecided request is always
decided, so the rounds end; real feeds need a few. Each round looks only at
lots with undecided requests, and sums demand in ranges, so no task holds all
requests for a popular lot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.status import settlement
from tyrebook.functions.text import is_blank, or_default, strip_or_empty, strip_ws
from tyrebook.functions.money import whole_naira
from tyrebook.operators.changes import Changes
from tyrebook.operators.ids import assign_ids, invoice_number, next_id
from tyrebook.operators.running import in_ranges, sums_before
from tyrebook.operators.sales import ordered_join
from tyrebook.session import keep, materialize
from tyrebook.schema import ACTIVE, MONEY, PAYMENT_METHODS, REGULAR, WALK_IN
from tyrebook.sources.feeds import distinct_requests

UNDECIDED, ACCEPT, REJECT = 0, 1, 2


def request_lines(requests: DataFrame) -> DataFrame:
    """One row per requested line: request_id, business_id, line_no, stock_id, quantity_sold, price."""
    return (requests.select("request_id", "business_id", F.explode("lines").alias("l"))
            .select("request_id", "business_id", "l.line_no", "l.stock_id", "l.quantity_sold",
                    F.col("l.selling_price").alias("requested_price")))


def request_payments(requests: DataFrame) -> DataFrame:
    return (requests.select("request_id", "business_id", "submitted_at",
                            F.explode("payments").alias("p"))
            .select("request_id", "business_id", "submitted_at", "p.line_no", "p.payment_date",
                    "p.payment_method", "p.amount_paid", "p.payment_note"))


def price_lines(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Lines priced from their lot (same tenant); lines naming no such lot are left out."""
    lots = stock.select(F.col("id").alias("stock_id"), "business_id", "size", "brand",
                        "pattern_model", "condition", F.col("buying_price").alias("lot_buying"),
                        F.col("selling_price").alias("lot_selling"))
    j = lines.join(lots, ["stock_id", "business_id"], "inner")
    price = F.coalesce(F.col("requested_price"), F.bround(F.col("lot_selling"), 0)).cast(MONEY)
    total = (price * F.col("quantity_sold")).cast(MONEY)
    cost = (F.col("lot_buying") * F.col("quantity_sold")).cast(MONEY)
    return j.select("request_id", "line_no", "business_id", "stock_id", "size", "brand",
                    "pattern_model", "condition", "quantity_sold", price.alias("selling_price"),
                    F.col("lot_buying").cast(MONEY).alias("buying_price"), total.alias("line_total"),
                    cost.alias("line_cost"), (total - cost).cast(MONEY).alias("line_profit"))


def demand(lines: DataFrame) -> DataFrame:
    """Units asked per (request, lot)."""
    return lines.groupBy("request_id", "business_id", "stock_id").agg(
        F.sum("quantity_sold").cast("long").alias("requested"))


def check_availability(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Per (request, lot): units requested against what the lot holds now."""
    d = demand(request_lines(distinct_requests(requests)))
    lots = stock.select(F.col("id").alias("stock_id"), "business_id",
                        F.col("quantity").alias("available"))
    j = d.join(lots, ["stock_id", "business_id"], "left")
    status = (F.when(F.col("available").isNull(), "missing")
              .when(F.col("requested") > F.col("available"), "short").otherwise("ok"))
    return j.select("request_id", "business_id", "stock_id", "requested", "available",
                    status.alias("status"))


def _static_reasons(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Reasons that do not depend on other requests, plus the priced total and payments sum."""
    lines = request_lines(requests)
    lots = stock.select(F.col("id").alias("stock_id"), "business_id")
    unknown = (lines.join(lots, ["stock_id", "business_id"], "left_anti")
               .select("request_id").distinct().withColumn("_unknown_lot", F.lit(True)))
    priced = (price_lines(lines, stock).groupBy("request_id")
              .agg(F.sum("line_total").cast(MONEY).alias("_priced_total")))
    bad_qty = F.exists("lines", lambda l: l["quantity_sold"].isNull() | (l["quantity_sold"] < 1))
    bad_pay = F.exists("payments", lambda p: p["amount_paid"].isNull() | (p["amount_paid"] <= 0)
                       | ~F.coalesce(p["payment_method"].isin(*PAYMENT_METHODS), F.lit(False)))
    paid = F.aggregate("payments", F.lit(0).cast("decimal(28,2)"),
                       lambda acc, p: (acc + F.coalesce(p["amount_paid"], F.lit(0)))
                       .cast("decimal(28,2)"))
    r = (requests.join(unknown, "request_id", "left").join(priced, "request_id", "left")
         .withColumn("_paid", paid.cast(MONEY)))
    reason = (F.when(F.coalesce(F.size("lines"), F.lit(0)) <= 0, "empty_cart")
              .when(bad_qty, "invalid_quantity")
              .when((F.col("customer_type") == REGULAR) & is_blank("customer_name"),
                    "missing_customer_name")
              .when(F.coalesce(bad_pay, F.lit(False)), "invalid_payment")
              .when(F.coalesce(F.col("_unknown_lot"), F.lit(False)), "unknown_lot"))
    overpaid = ((F.col("_paid") > F.coalesce(F.col("_priced_total"), F.lit(0)))
                & ~F.coalesce(F.col("confirm_overpayment"), F.lit(False)))
    return r.select("request_id", "business_id", reason.alias("static_reason"),
                    overpaid.alias("overpaid"))


LOT = ["business_id", "stock_id"]


def _decide_contended(lines: DataFrame) -> DataFrame:
    """(request_id, state) for requests touching contended lots.

    ``lines`` has request_id, business_id, stock_id, requested, quantity.
    """
    lines = in_ranges(lines, LOT, ["request_id"])
    state = lines.select("request_id").distinct().withColumn("state", F.lit(UNDECIDED))
    undecided = F.col("state") == UNDECIDED
    while True:
        stated = lines.join(state, "request_id")
        open_lots = stated.filter(undecided).select(*LOT).distinct()
        demands = {"upper": F.when(F.col("state") != REJECT, F.col("requested")),
                   "lower": F.when(F.col("state") == ACCEPT, F.col("requested"))}
        summed = sums_before(stated.join(open_lots, LOT, "left_semi"), LOT, ["request_id"], demands)
        decided = (summed.filter(undecided).groupBy("request_id")
                   .agg(F.bool_and(F.col("upper") + F.col("requested") <= F.col("quantity")).alias("fits"),
                        F.bool_or(F.col("lower") + F.col("requested") > F.col("quantity")).alias("fails")))
        now = F.when(F.col("fits"), ACCEPT).when(F.col("fails"), REJECT).otherwise(F.col("state"))
        state = materialize(state.join(decided, "request_id", "left").select("request_id", now.alias("state")))
        if state.filter(undecided).isEmpty():
            return state


@dataclass
class Admission:
    decisions: DataFrame   # request_id, business_id, accepted, reason
    accepted: DataFrame    # the accepted requests, all columns


def _decide(reqs: DataFrame, stock: DataFrame) -> DataFrame:
    """(request_id, business_id, accepted, reason) of each request."""
    static = materialize(_static_reasons(reqs, stock))
    lots = stock.select(F.col("id").alias("stock_id"), "business_id", "quantity")
    dem = materialize(demand(request_lines(reqs)).join(lots, ["stock_id", "business_id"], "inner"))
    eligible = static.filter(F.col("static_reason").isNull())
    in_fold = eligible.filter(~F.col("overpaid")).select("request_id")
    fold_dem = dem.join(in_fold, "request_id", "left_semi")
    contended = (fold_dem.groupBy("stock_id", "business_id")
                 .agg(F.sum("requested").alias("_total"), F.first("quantity").alias("quantity"))
                 .filter(F.col("_total") > F.col("quantity")).select("stock_id", "business_id"))
    touching = fold_dem.join(contended, ["stock_id", "business_id"], "left_semi")
    contended_reqs = touching.select("request_id").distinct()
    contended_lines = fold_dem.join(contended_reqs, "request_id", "left_semi") \
        .join(contended, ["stock_id", "business_id"], "left_semi")
    decided = _decide_contended(contended_lines)
    accepted_ids = (in_fold.join(contended_reqs, "request_id", "left_anti")
                    .unionByName(decided.filter(F.col("state") == ACCEPT).select("request_id")))
    accepted_ids = materialize(accepted_ids)
    # Over-paid requests are rejected either way; their reason depends on the
    # stock left at their turn by the requests accepted before them.
    over = eligible.filter(F.col("overpaid")).select("request_id")
    over_lines = dem.join(over, "request_id", "left_semi")
    acc_lines = (dem.join(accepted_ids, "request_id", "left_semi")
                 .join(over_lines.select("stock_id", "business_id").distinct(),
                       ["stock_id", "business_id"], "left_semi"))
    both = in_ranges(acc_lines.withColumn("_acc", F.lit(True))
                     .unionByName(over_lines.withColumn("_acc", F.lit(False))), LOT, ["request_id"])
    used = sums_before(both, LOT, ["request_id"], {"used": F.when(F.col("_acc"), F.col("requested"))})
    short = (used.filter(~F.col("_acc")).groupBy("request_id")
             .agg(F.bool_or(F.col("used") + F.col("requested") > F.col("quantity")).alias("_short")))
    acc_flag = accepted_ids.withColumn("_accepted", F.lit(True))
    d = (static.join(acc_flag, "request_id", "left").join(short, "request_id", "left"))
    reason = (F.when(F.col("static_reason").isNotNull(), F.col("static_reason"))
              .when(F.coalesce(F.col("_accepted"), F.lit(False)), F.lit(None).cast("string"))
              .when(F.col("overpaid") & ~F.coalesce(F.col("_short"), F.lit(False)),
                    "unconfirmed_overpayment")
              .otherwise("insufficient_stock"))
    return d.select("request_id", "business_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def admit_sales(requests: DataFrame, stock: DataFrame, save=keep) -> Admission:
    """Decides requests in request_id order; ``save`` keeps the distinct requests and the decisions."""
    reqs = save("requests", lambda: distinct_requests(requests))
    decisions = save("decisions", lambda: _decide(reqs, stock))
    return Admission(decisions, reqs.join(decisions.filter("accepted"), "request_id", "left_semi"))


def _regular(accepted: DataFrame) -> DataFrame:
    """Requests of regular customers with trimmed details."""
    return accepted.filter(F.col("customer_type") == REGULAR).select(
        "request_id", "business_id", "submitted_at",
        strip_or_empty("phone").alias("phone"), strip_or_empty("customer_name").alias("name"),
        strip_or_empty("address").alias("address"),
        strip_or_empty("vehicle_type").alias("vehicle_type"), strip_or_empty("notes").alias("notes"))


def _match_customers(reg: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per phone (or request without one) with the customer it belongs to, a new id if none does."""
    details = F.struct("name", "address", "vehicle_type", "notes")
    keyed = (reg.filter(F.col("phone") != "")
             .groupBy("business_id", "phone")
             .agg(F.max_by(details, F.col("request_id")).alias("d"),
                  F.min("request_id").alias("first_request"),
                  F.min_by(F.col("submitted_at"), F.col("request_id")).alias("first_at")))
    existing = (customers.filter((F.col("customer_type") == REGULAR) & F.col("business_id").isNotNull())
                .join(keyed.select("business_id", "phone"), ["business_id", "phone"], "left_semi")
                .groupBy("business_id", "phone").agg(F.max("id").alias("match_id")))
    keyed = keyed.join(existing, ["business_id", "phone"], "left")
    blank = reg.filter(F.col("phone") == "").select(
        "business_id", "phone", details.alias("d"), F.col("request_id").alias("first_request"),
        F.col("submitted_at").alias("first_at"), F.lit(None).cast("long").alias("match_id"))
    groups = keyed.unionByName(blank)
    inserts = assign_ids(groups.filter(F.col("match_id").isNull()),
                         ["business_id", "first_request"], next_id(customers), "new_id")
    updates = groups.filter(F.col("match_id").isNotNull()).withColumn("new_id", F.lit(None).cast("long"))
    return inserts.unionByName(updates).withColumn("customer_id", F.coalesce("match_id", "new_id"))


@dataclass
class CustomerUpsert:
    customers: DataFrame   # the new customers table
    changes: DataFrame     # business_id, phone, name, address, vehicle_type, notes, inserted
    links: DataFrame       # request_id, customer_id for regular requests
    inserted: DataFrame    # new customer rows
    updated: DataFrame     # id, name, address, vehicle_type, notes of matched customers
    table_changes: Changes


def upsert_customers(accepted: DataFrame, customers: DataFrame, save=keep) -> CustomerUpsert:
    """Insert or update regular customers from accepted requests, matching by trimmed phone.

    ``save`` keeps the customer that each phone or nameless request resolves to.
    """
    resolved = save("customer_matches", lambda: _match_customers(_regular(accepted), customers))
    reg = _regular(accepted)
    changes = resolved.select("business_id", "phone", "d.name", "d.address", "d.vehicle_type",
                              "d.notes", F.col("match_id").isNull().alias("inserted"))
    upd = resolved.filter(F.col("match_id").isNotNull()).select(
        F.col("match_id").alias("id"), F.col("d.name").alias("_n"), F.col("d.address").alias("_a"),
        F.col("d.vehicle_type").alias("_v"), F.col("d.notes").alias("_o"))
    changed = customers.join(upd, "id").select(*[
        F.col({"name": "_n", "address": "_a", "vehicle_type": "_v", "notes": "_o"}.get(c, c)).alias(c)
        for c in customers.columns])
    new_rows = resolved.filter(F.col("match_id").isNull()).select(
        F.col("new_id").alias("id"), "business_id", F.lit(REGULAR).alias("customer_type"),
        F.col("d.name").alias("name"), "phone", F.col("d.address").alias("address"),
        F.col("d.vehicle_type").alias("vehicle_type"), F.col("d.notes").alias("notes"),
        F.col("first_at").alias("created_at")).select(*customers.columns)
    table_changes = Changes(added=new_rows, changed=changed)
    links_keyed = reg.filter(F.col("phone") != "").join(
        resolved.select("business_id", "phone", "customer_id").filter(F.col("phone") != ""),
        ["business_id", "phone"]).select("request_id", "customer_id")
    links_blank = resolved.filter(F.col("phone") == "").select(
        F.col("first_request").alias("request_id"), "customer_id")
    updated = upd.select("id", F.col("_n").alias("name"), F.col("_a").alias("address"),
                         F.col("_v").alias("vehicle_type"), F.col("_o").alias("notes"))
    return CustomerUpsert(table_changes.apply(customers), changes, links_keyed.unionByName(links_blank),
                          new_rows, updated, table_changes)


@dataclass
class Posting:
    decisions: DataFrame
    summary: DataFrame
    stock: DataFrame
    customers: DataFrame
    invoices: DataFrame
    sale_items: DataFrame
    payments: DataFrame
    customer_changes: DataFrame
    new_invoices: DataFrame     # rows appended to each table
    new_lines: DataFrame
    new_payments: DataFrame
    sold: DataFrame             # id, business_id, units taken from each lot
    new_customers: DataFrame
    updated_customers: DataFrame
    changes: dict[str, Changes]


def post_sales(requests: DataFrame, stock: DataFrame, customers: DataFrame, invoices: DataFrame,
               sale_items: DataFrame, payments: DataFrame, save=keep) -> Posting:
    """Admit checkout requests and post their invoices, lines, payments, stock and customers.

    ``save`` keeps what the outputs share, all of it as large as the batch: the accepted requests, the
    ids of their sales, and their lines and payments. Every table is then built from these.
    """
    adm = admit_sales(requests, stock, save)
    acc = save("accepted", lambda: adm.accepted)
    cust = upsert_customers(acc, customers, save)
    heads = save("sale_ids", lambda: assign_ids(
        acc.select("request_id", "business_id"), ["business_id", "request_id"], next_id(invoices), "sale_id"))
    lines = save("lines", lambda: assign_ids(
        price_lines(request_lines(acc), stock).join(heads, ["request_id", "business_id"]),
        ["business_id", "request_id", "line_no"], next_id(sale_items), "id"))
    pays = save("instalments", lambda: assign_ids(
        request_payments(acc).join(heads, ["request_id", "business_id"]),
        ["business_id", "request_id", "line_no"], next_id(payments), "id"))

    line_tot = lines.groupBy("request_id").agg(
        F.sum("quantity_sold").cast("long").alias("total_quantity"),
        F.sum("line_total").cast(MONEY).alias("total_amount"),
        F.sum("line_cost").cast(MONEY).alias("total_cost"),
        F.count(F.lit(1)).alias("line_count"),
        F.min_by(F.struct("stock_id", "size", "brand", "pattern_model", "condition",
                          "quantity_sold", "selling_price", "buying_price", "line_profit"),
                 F.col("line_no")).alias("first"))
    per_method = pays.groupBy("request_id", "payment_method").agg(
        F.sum("amount_paid").alias("amount"), F.min("line_no").alias("first_line"))
    pay_tot = per_method.groupBy("request_id").agg(
        F.sum("amount").cast(MONEY).alias("amount_paid"),
        ordered_join(F.col("first_line"), F.concat(F.col("payment_method"), F.lit(" "),
                                                   whole_naira("amount"))).alias("summary"))
    pay_cnt = pays.groupBy("request_id").agg(F.count(F.lit(1)).alias("payment_count"))
    h = (acc.join(heads, ["request_id", "business_id"]).join(line_tot, "request_id", "left")
         .join(pay_tot, "request_id", "left").join(pay_cnt, "request_id", "left")
         .join(cust.links, "request_id", "left"))
    paid = F.coalesce("amount_paid", F.lit(0)).cast(MONEY)
    total = F.coalesce("total_amount", F.lit(0)).cast(MONEY)
    balance, status, _ = settlement(total, paid)
    h = h.withColumn("_paid", paid).withColumn("_balance", balance).withColumn("_status", status)
    owes = F.col("_balance") > 0
    regular = F.col("customer_type") == REGULAR
    new_invoices = h.select(
        F.col("sale_id").alias("id"), "business_id", invoice_number(F.col("sale_id")).alias("invoice_number"),
        F.when(regular, F.col("customer_id")).alias("customer_id"), "customer_type",
        F.when(regular, strip_or_empty("customer_name"))
        .otherwise(or_default(strip_ws("customer_name"), WALK_IN)).alias("customer_name"),
        strip_or_empty("phone").alias("phone"), "total_quantity", "total_amount", "total_cost",
        (F.col("total_amount") - F.col("total_cost")).cast(MONEY).alias("total_profit"),
        F.coalesce("summary", F.lit("")).alias("payment_method"), F.col("_paid").alias("amount_paid"),
        F.col("_balance").alias("balance"), F.col("_status").alias("payment_status"), "sale_date",
        F.col("submitted_at").alias("created_at"), "first.stock_id", "first.size", "first.brand",
        "first.pattern_model", "first.condition", "first.quantity_sold", "first.selling_price",
        "first.buying_price", F.col("first.line_profit").alias("profit"),
        strip_or_empty("address").alias("address"),
        strip_or_empty("vehicle_type").alias("vehicle_type"),
        strip_or_empty("notes").alias("customer_notes"),
        F.when(owes, F.col("promised_payment_date")).alias("promised_payment_date"),
        F.when(owes, strip_or_empty("follow_up_note")).otherwise(F.lit("")).alias("follow_up_note"),
        F.lit(ACTIVE).alias("sale_status"), F.lit(None).cast("string").alias("cancellation_reason"),
        F.lit(None).cast("timestamp_ntz").alias("cancelled_at"))
    new_lines = lines.select("id", "business_id", "sale_id", "stock_id", "size", "brand",
                             "pattern_model", "condition", "quantity_sold", "selling_price",
                             "buying_price", "line_total", "line_cost", "line_profit",
                             F.lit(ACTIVE).alias("item_status"))
    new_pays = pays.select("id", "business_id", "sale_id", "payment_date", "payment_method",
                           F.col("amount_paid").cast(MONEY).alias("amount_paid"), "payment_note",
                           F.col("submitted_at").alias("created_at"),
                           F.lit(ACTIVE).alias("payment_status"),
                           F.lit(None).cast("timestamp_ntz").alias("cancelled_at"))
    sold = lines.groupBy(F.col("stock_id").alias("id"), "business_id").agg(
        F.sum("quantity_sold").cast("long").alias("_sold"))
    sold_lots = (stock.join(sold, ["id", "business_id"])
                 .withColumn("quantity", (F.col("quantity") - F.col("_sold")).cast("long")).select(*stock.columns))
    summary = h.select("request_id", "business_id", "total_quantity", "total_amount", "total_cost",
                       (F.col("total_amount") - F.col("total_cost")).cast(MONEY).alias("total_profit"),
                       F.col("_paid").alias("amount_paid"), F.col("_balance").alias("balance"),
                       F.col("_status").alias("payment_status"),
                       F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                       F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"))
    changes = {
        "stock": Changes(changed=sold_lots), "customers": cust.table_changes,
        "invoices": Changes(added=new_invoices.select(*invoices.columns)),
        "sale_items": Changes(added=new_lines.select(*sale_items.columns)),
        "payments": Changes(added=new_pays.select(*payments.columns))}
    return Posting(
        adm.decisions, summary, changes["stock"].apply(stock), cust.customers,
        changes["invoices"].apply(invoices), changes["sale_items"].apply(sale_items),
        changes["payments"].apply(payments), cust.changes, changes["invoices"].added,
        changes["sale_items"].added, changes["payments"].added,
        sold.select("id", "business_id", F.col("_sold").alias("units")),
        cust.inserted, cust.updated, changes)

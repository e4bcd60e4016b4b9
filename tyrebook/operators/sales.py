"""Sales and receivables reports over invoices, their lines and payments.

Children are aggregated per invoice before they are joined to the headers, so
no join fans out, and every per-invoice text list is ordered by the child id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tyrebook.functions.money import money_text, whole_naira
from tyrebook.functions.status import is_active, settlement
from tyrebook.functions.text import null_as_empty
from tyrebook.operators.inventory import effective_settings
from tyrebook.operators.search import date_range, search_rows
from tyrebook.schema import (ACTIVE, CANCELLED, DEFAULT_BUSINESS_NAME, DEFAULT_RECEIPT_FOOTER, MONEY,
                             WALK_IN)
from tyrebook.session import materialize

SALE_KEYS = ("sale_id", "business_id")


def ordered_join(order: Column, text: Column, sep: str = "; ") -> Column:
    """Aggregate: texts joined by sep in order of an id (NULL when the group is empty)."""
    items = F.array_sort(F.collect_list(F.struct(order.alias("k"), text.alias("t"))))
    return F.array_join(F.transform(items, lambda s: s["t"]), sep)


def distinct_sorted(text: Column, sep: str = ", ") -> Column:
    """Aggregate: distinct values in binary text order joined by sep."""
    return F.array_join(F.array_sort(F.collect_set(text)), sep)


def _pattern_part() -> Column:
    p = F.col("pattern_model")
    return F.when(p.isNull() | (p == ""), F.lit("")).otherwise(F.concat(p, F.lit(" ")))


def priced_line_text() -> Column:
    """'{brand} [{pattern} ]{size} ({condition}) x {qty} @ NGN {price}'."""
    return F.concat(F.col("brand"), F.lit(" "), _pattern_part(), F.col("size"), F.lit(" ("),
                    F.col("condition"), F.lit(") x "), F.col("quantity_sold").cast("string"),
                    F.lit(" @ NGN "), money_text("selling_price"))


def unpriced_line_text() -> Column:
    """'{brand} [{pattern} ]{size} x {qty}'."""
    return F.concat(F.col("brand"), F.lit(" "), _pattern_part(), F.col("size"), F.lit(" x "),
                    F.col("quantity_sold").cast("string"))


def receipt_line_text() -> Column:
    """'{brand} {pattern} {size} x {qty} @ ₦{price}' with a NULL pattern read as ''."""
    return F.concat(F.col("brand"), F.lit(" "), null_as_empty("pattern_model"), F.lit(" "),
                    F.col("size"), F.lit(" x "), F.col("quantity_sold").cast("string"),
                    F.lit(" @ "), whole_naira("selling_price"))


def _status_filter(column: str, status: str) -> Column:
    return is_active(column) if status == ACTIVE else F.coalesce(F.col(column) == status, F.lit(False))


def active_lines(sale_items: DataFrame) -> DataFrame:
    return sale_items.filter(is_active("item_status"))


def active_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(is_active("payment_status"))


def active_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.filter(is_active("sale_status"))


def _line_aggregates(lines: DataFrame, keys) -> DataFrame:
    return lines.groupBy(*keys).agg(
        ordered_join(F.col("id"), priced_line_text()).alias("items_sold"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_total").cast(MONEY).alias("lines_total"),
        F.sum("line_profit").cast(MONEY).alias("lines_profit"))


def _payment_aggregates(payments: DataFrame, keys) -> DataFrame:
    methods = F.concat(F.col("payment_method"), F.lit(" NGN "), money_text("amount_paid"))
    history = F.concat(F.date_format("payment_date", "yyyy-MM-dd"), F.lit(" | "),
                       F.col("payment_method"), F.lit(" | NGN "), money_text("amount_paid"))
    return payments.groupBy(*keys).agg(
        ordered_join(F.col("id"), methods).alias("methods_text"),
        ordered_join(F.col("id"), history).alias("history_text"),
        F.count(F.lit(1)).alias("payment_count"))


def items_sold_text(sale_items: DataFrame) -> DataFrame:
    """Per invoice: priced descriptions of its active lines in line order, with sums."""
    return _line_aggregates(active_lines(sale_items), ["sale_id"])


def payments_text(payments: DataFrame) -> DataFrame:
    """Per invoice: every active payment in id order, undated and dated."""
    return _payment_aggregates(active_payments(payments), ["sale_id"])


def sale_totals(sale_items: DataFrame) -> DataFrame:
    """Per invoice: quantity, amount, cost and profit over its active lines."""
    return (active_lines(sale_items).groupBy("sale_id")
            .agg(F.sum("quantity_sold").cast("long").alias("total_quantity"),
                 F.sum("line_total").cast(MONEY).alias("total_amount"),
                 F.sum("line_cost").cast(MONEY).alias("total_cost"))
            .withColumn("total_profit", (F.col("total_amount") - F.col("total_cost")).cast(MONEY)))


def method_summaries(payments: DataFrame) -> DataFrame:
    """(sale_id, paid, summary) over an invoice's active payments.

    Payments are summed per method, then the methods are listed by their
    first payment id as '{method} ₦{sum}'.
    """
    per_method = (active_payments(payments)
                  .groupBy("sale_id", "payment_method")
                  .agg(F.sum("amount_paid").alias("amount"), F.min("id").alias("first_id")))
    entry = F.concat(F.col("payment_method"), F.lit(" "), whole_naira("amount"))
    return per_method.groupBy("sale_id").agg(
        F.sum("amount").cast(MONEY).alias("paid"),
        ordered_join(F.col("first_id"), entry).alias("summary"))


def _join_children(headers: DataFrame, children: DataFrame) -> DataFrame:
    """Left join per-(invoice, tenant) aggregates onto tenant headers.

    A plain equi-join on the aggregation keys, so aggregates that were
    hash-partitioned by (sale_id, business_id) are joined without another shuffle.
    """
    return headers.join(children, ["sale_id", "business_id"], "left")


def payment_method_summary(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per invoice: the per-method summary text of its payments ('' without any)."""
    heads = invoices.select(F.col("id").alias("sale_id"), "business_id")
    return (heads.join(method_summaries(payments), "sale_id", "left")
            .select("sale_id", "business_id", F.coalesce("summary", F.lit("")).alias("summary")))


def settled(heads: DataFrame, summaries: DataFrame) -> DataFrame:
    """Settlement columns for headers (sale_id, business_id, _total) and their summaries."""
    j = heads.join(summaries, "sale_id", "left")
    paid = F.coalesce("paid", F.lit(0)).cast(MONEY)
    balance, status, over = settlement(F.col("_total"), paid)
    return j.select("sale_id", "business_id", paid.alias("amount_paid"), balance.alias("balance"),
                    over.alias("overpayment"), status.alias("payment_status"),
                    F.coalesce("summary", F.lit("")).alias("payment_method"))


def own_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Payments whose invoice exists in the same tenant; rows without a tenant match each other."""
    heads = invoices.select(F.col("id").alias("_sale"), F.col("business_id").alias("_tenant"))
    return payments.join(heads, (F.col("sale_id") == F.col("_sale")) & F.col("business_id").eqNullSafe(F.col("_tenant")), "left_semi")


def settle_sales(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Recompute paid, balance, overpayment, status and method summary of active invoices."""
    heads = active_invoices(invoices).select(
        F.col("id").alias("sale_id"), "business_id",
        F.coalesce("total_amount", F.lit(0)).cast(MONEY).alias("_total"))
    return settled(heads, method_summaries(own_payments(payments, invoices)))


def refresh_headers(invoices: DataFrame, settlement: DataFrame) -> DataFrame:
    """The invoices table with the header values of ``settle_sales``; other rows stay as they are."""
    fresh = ("amount_paid", "balance", "payment_status", "payment_method")
    new = settlement.select(F.col("sale_id").alias("id"), F.lit(True).alias("_settled"), *[F.col(c).alias(f"_{c}") for c in fresh])
    joined = invoices.join(new, "id", "left")
    return joined.select(*[F.when(F.col("_settled"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in fresh else c
                           for c in invoices.columns])


def _sorted(report: DataFrame, ordered: bool, *order: Column) -> DataFrame:
    """The report in its order, or as it comes for those who lay out its rows themselves."""
    return report.orderBy(*order) if ordered else report


def sales_report(invoices: DataFrame, sale_items: DataFrame, payments: DataFrame,
                 sale_status: str = ACTIVE, ordered: bool = True) -> DataFrame:
    """One row per tenant invoice in a lifecycle status, with line and payment texts."""
    heads = (invoices.filter(F.col("business_id").isNotNull())
             .filter(_status_filter("sale_status", sale_status))
             .withColumnRenamed("id", "sale_id"))
    lines = _line_aggregates(sale_items.filter(_status_filter("item_status", sale_status)), SALE_KEYS)
    pays = _payment_aggregates(payments.filter(_status_filter("payment_status", sale_status)),
                               SALE_KEYS)
    j = _join_children(_join_children(heads, lines), pays)
    zero = F.lit(0).cast(MONEY)
    return _sorted(j.select(
        "business_id", "sale_id", "invoice_number", "sale_date",
        F.coalesce("customer_type", F.lit(WALK_IN)).alias("customer_type"),
        F.coalesce("customer_name", F.lit(WALK_IN)).alias("customer_name"),
        null_as_empty("phone").alias("phone"), null_as_empty("address").alias("address"),
        "items_sold",
        F.coalesce("total_amount", "lines_total", zero).alias("total_amount"),
        F.coalesce("amount_paid", zero).alias("amount_paid"),
        F.coalesce("balance", zero).alias("outstanding_balance"),
        F.coalesce("total_profit", "lines_profit", zero).alias("profit"),
        null_as_empty("payment_status").alias("payment_status"),
        "promised_payment_date",
        F.coalesce("methods_text", "payment_method", F.lit("")).alias("payment_methods_used"),
        F.coalesce("history_text", F.lit("")).alias("payment_history_summary"),
        F.lit(sale_status).alias("sale_status"),
        null_as_empty("cancellation_reason").alias("cancellation_reason"),
        "cancelled_at",
    ), ordered, F.col("sale_date").desc(), F.col("sale_id").desc())


def cancelled_sales(invoices: DataFrame, sale_items: DataFrame, payments: DataFrame) -> DataFrame:
    """The sales report of cancelled invoices with their cancelled lines and payments."""
    return sales_report(invoices, sale_items, payments, CANCELLED)


def newest_invoices(invoices: DataFrame, k: int | None = 20) -> DataFrame:
    """(sale_id, business_id, rank) of each tenant's newest k active invoices.

    Ranking ``row_number() <= k`` lets Spark keep only k rows per tenant in each
    task before the shuffle, so even the largest tenant sends k rows per task.
    """
    heads = (active_invoices(invoices).filter(F.col("business_id").isNotNull())
             .select(F.col("id").alias("sale_id"), "business_id", "sale_date"))
    w = Window.partitionBy("business_id").orderBy(F.col("sale_date").desc(), F.col("sale_id").desc())
    ranked = heads.withColumn("rank", F.row_number().over(w).cast("long"))
    if k:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select("sale_id", "business_id", "rank")


def recent_sales(invoices: DataFrame, sale_items: DataFrame, payments: DataFrame,
                 k: int | None = 20) -> DataFrame:
    """The newest k rows of the sales report per tenant; k of 0 or None keeps all.

    Headers are cut to the newest k first, and only their lines and payments
    are aggregated.
    """
    top = materialize(newest_invoices(invoices, k))
    keep = top.select("sale_id")
    report = sales_report(invoices.join(keep.withColumnRenamed("sale_id", "id"), "id", "left_semi"),
                          sale_items.join(keep, "sale_id", "left_semi"),
                          payments.join(keep, "sale_id", "left_semi"))
    return (report.join(top, ["sale_id", "business_id"])
            .select("business_id", "rank", "sale_id", "invoice_number", "sale_date",
                    "total_amount", "outstanding_balance", "payment_status"))


def invoice_index(invoices: DataFrame) -> DataFrame:
    """Pick list of active invoices: id, invoice number and customer name."""
    return (active_invoices(invoices).filter(F.col("business_id").isNotNull())
            .select("business_id", F.col("id").alias("sale_id"), "invoice_number",
                    F.coalesce("customer_name", F.lit(WALK_IN)).alias("customer_name"), "sale_date")
            .orderBy(F.col("sale_date").desc(), F.col("sale_id").desc())
            .drop("sale_date"))


def item_facets(sale_items: DataFrame, keys=("sale_id",)) -> DataFrame:
    """Per invoice: unpriced line texts plus distinct brands, patterns and sizes."""
    return active_lines(sale_items).groupBy(*keys).agg(
        ordered_join(F.col("id"), unpriced_line_text()).alias("items_sold"),
        distinct_sorted(F.col("brand")).alias("brands"),
        distinct_sorted(null_as_empty("pattern_model")).alias("patterns"),
        distinct_sorted(F.col("size")).alias("sizes"))


OUTSTANDING_COLUMNS = ("business_id", "sale_id", "invoice_number", "sale_date", "customer_type",
                       "customer_name", "phone", "total_amount", "amount_paid",
                       "outstanding_balance", "promised_payment_date", "payment_status",
                       "follow_up_note", "items_sold", "brands", "patterns", "sizes")


def outstanding_balances(invoices: DataFrame, sale_items: DataFrame, ordered: bool = True) -> DataFrame:
    """Active tenant invoices whose stored balance is above zero, with the goods sold."""
    heads = (active_invoices(invoices).filter(F.col("business_id").isNotNull())
             .filter(F.coalesce("balance", F.lit(0)) > 0)
             .withColumnRenamed("id", "sale_id"))
    owed_lines = sale_items.join(heads.select(*SALE_KEYS), list(SALE_KEYS), "left_semi")
    j = _join_children(heads, item_facets(owed_lines, SALE_KEYS))
    zero = F.lit(0).cast(MONEY)
    return _sorted(j.select(
        "business_id", "sale_id", "invoice_number", "sale_date",
        F.coalesce("customer_type", F.lit(WALK_IN)).alias("customer_type"),
        F.coalesce("customer_name", F.lit(WALK_IN)).alias("customer_name"),
        null_as_empty("phone").alias("phone"),
        F.coalesce("total_amount", zero).alias("total_amount"),
        F.coalesce("amount_paid", zero).alias("amount_paid"),
        F.col("balance").alias("outstanding_balance"),
        "promised_payment_date",
        null_as_empty("payment_status").alias("payment_status"),
        null_as_empty("follow_up_note").alias("follow_up_note"),
        *[null_as_empty(c).alias(c) for c in ("items_sold", "brands", "patterns", "sizes")],
    ), ordered, F.col("promised_payment_date").asc_nulls_last(), F.col("sale_date").desc(),
        F.col("sale_id").desc())


RECEIVABLE_MODES = ("All", "Due today", "Overdue", "Upcoming", "Part Payment", "Unpaid")


def receivable_mode_test(mode: str, as_of: date) -> Column:
    promised = F.col("promised_payment_date")
    day = F.lit(as_of)
    if mode == "Due today":
        return F.coalesce(promised == day, F.lit(False))
    if mode == "Overdue":
        return F.coalesce(promised < day, F.lit(False))
    if mode == "Upcoming":
        return F.coalesce(promised > day, F.lit(False))
    if mode in ("Part Payment", "Unpaid"):
        return F.col("payment_status") == mode
    return F.lit(True)


def filter_receivables(outstanding: DataFrame, as_of: date, mode: str = "All") -> DataFrame:
    """Outstanding balances kept by one collection mode; an unknown mode means All."""
    return outstanding.filter(receivable_mode_test(mode, as_of))


def receivables_by_mode(outstanding: DataFrame, as_of: date,
                        modes=RECEIVABLE_MODES) -> DataFrame:
    """Every outstanding row under each mode it belongs to, in one pass (no join)."""
    tags = F.array(*[F.when(receivable_mode_test(m, as_of), F.lit(m)) for m in modes])
    return (outstanding.select(F.explode(tags).alias("mode"), "business_id", "sale_id",
                               "promised_payment_date", "outstanding_balance")
            .filter(F.col("mode").isNotNull()))


def overdue_invoices(outstanding: DataFrame, as_of: date) -> DataFrame:
    """Active debts past their promised date, with the goods sold."""
    return filter_receivables(outstanding, as_of, "Overdue")


def payment_register(payments: DataFrame, invoices: DataFrame, ordered: bool = True) -> DataFrame:
    """Active payments on active tenant invoices, with invoice number and customer."""
    heads = (active_invoices(invoices).filter(F.col("business_id").isNotNull())
             .select(F.col("id").alias("sale_id"), "business_id", "invoice_number",
                     "customer_name", F.col("phone").alias("customer_phone")))
    pays = active_payments(payments).select(
        F.col("id").alias("payment_id"), "sale_id", "business_id", "payment_date",
        "payment_method", "amount_paid", "payment_note")
    register = (pays.join(heads, ["sale_id", "business_id"], "inner")
            .select("business_id", "payment_id", "sale_id",
                    null_as_empty("invoice_number").alias("invoice_number"),
                    F.coalesce("customer_name", F.lit(WALK_IN)).alias("customer_name"),
                    null_as_empty("customer_phone").alias("phone"),
                    "payment_date", "payment_method", "amount_paid",
                    null_as_empty("payment_note").alias("payment_note")))
    return _sorted(register, ordered, F.col("payment_date").desc(), F.col("payment_id").desc())


def payment_history(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each invoice's active payments in date order with running paid and remaining balance."""
    heads = invoices.filter(F.col("business_id").isNotNull()).select(
        F.col("id").alias("sale_id"), "business_id",
        F.coalesce("total_amount", F.lit(0)).cast(MONEY).alias("_total"))
    pays = active_payments(payments).select(
        F.col("id").alias("payment_id"), "sale_id", "business_id", "payment_date",
        "payment_method", "amount_paid", "payment_note")
    j = pays.join(heads, ["sale_id", "business_id"], "inner")
    w = (Window.partitionBy("sale_id", "business_id").orderBy("payment_date", "payment_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum("amount_paid").over(w).cast(MONEY)
    return j.select(
        "sale_id", "payment_id", "payment_date", "payment_method", "amount_paid",
        null_as_empty("payment_note").alias("payment_note"),
        running.alias("running_total_paid"),
        F.greatest(F.col("_total") - running, F.lit(0)).cast(MONEY).alias("remaining_balance"))


def receipts(invoices: DataFrame, sale_items: DataFrame, businesses: DataFrame,
             settings: DataFrame) -> DataFrame:
    """One printable receipt record per active tenant invoice."""
    heads = (active_invoices(invoices).filter(F.col("business_id").isNotNull())
             .withColumnRenamed("id", "sale_id"))
    lines = (active_lines(sale_items).groupBy("sale_id")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("id").alias("k"),
                                                        receipt_line_text().alias("t"))))
                  .alias("_lines")))
    eff = effective_settings(businesses, settings).select(
        "business_id", F.col("business_name").alias("_bname"), "business_phone",
        "business_address", "receipt_footer")
    j = heads.join(lines, "sale_id", "left").join(eff, "business_id", "left")
    zero = F.lit(0).cast(MONEY)
    return j.select(
        "sale_id", "business_id", "invoice_number", "sale_date",
        F.coalesce("_bname", F.lit(DEFAULT_BUSINESS_NAME)).alias("business_name"),
        null_as_empty("business_phone").alias("business_phone"),
        null_as_empty("business_address").alias("business_address"),
        F.coalesce("customer_name", F.lit(WALK_IN)).alias("customer_name"),
        F.coalesce(F.transform("_lines", lambda s: s["t"]),
                   F.array().cast("array<string>")).alias("lines"),
        F.coalesce("total_amount", zero).alias("total_amount"),
        F.coalesce("amount_paid", zero).alias("amount_paid"),
        F.coalesce("balance", zero).alias("balance"),
        null_as_empty("payment_method").alias("payment_method"),
        F.coalesce("receipt_footer", F.lit(DEFAULT_RECEIPT_FOOTER)).alias("receipt_footer"))


def filter_sales(invoices: DataFrame, sale_items: DataFrame, payments: DataFrame, term: str | None = None,
                 status: str | None = None, method: str | None = None, start: date | None = None,
                 end: date | None = None) -> DataFrame:
    """Sales report rows matching a free-text term, status, method text and date range.

    Status and dates stand on the headers, so they choose the sales first, and only the lines and payments
    of these are aggregated.
    """
    chosen = date_range(active_invoices(invoices), "sale_date", start, end)
    if status:
        chosen = chosen.filter(F.col("payment_status") == status)
    keep = chosen.select(F.col("id").alias("sale_id"))
    report = sales_report(chosen, sale_items.join(keep, "sale_id", "left_semi"), payments.join(keep, "sale_id", "left_semi"))
    out = search_rows(report, term, [c for c in report.columns if c != "business_id"])
    if method and method.strip():
        out = out.filter(F.lower("payment_methods_used").contains(method.strip().lower()))
    return out


AUDITED_FIELDS = ("total_quantity", "total_amount", "amount_paid", "balance", "payment_status",
                  "payment_method")


def reconcile_invoices(invoices: DataFrame, sale_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Stored header fields that disagree with the values recomputed from lines and payments.

    Covers active invoices with at least one active line; one row per
    (invoice, field) that differs, values as text (a NULL differs from any value).
    """
    totals = sale_totals(sale_items).select(
        "sale_id", F.col("total_quantity").alias("c_total_quantity"),
        F.col("total_amount").alias("c_total_amount"))
    settled = settle_sales(invoices, payments).select(
        "sale_id", "business_id", F.col("amount_paid").alias("c_amount_paid"),
        F.col("balance").alias("c_balance"), F.col("payment_status").alias("c_payment_status"),
        F.col("payment_method").alias("c_payment_method"))
    heads = active_invoices(invoices).withColumnRenamed("id", "sale_id")
    j = heads.join(totals, "sale_id", "inner").join(
        settled.withColumnRenamed("business_id", "_bid"),
        (heads["sale_id"] == settled["sale_id"]) & heads["business_id"].eqNullSafe(F.col("_bid")),
        "left").drop(settled["sale_id"]).drop("_bid")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("stored"),
                               F.col(f"c_{f}").cast("string").alias("computed"))
                      for f in AUDITED_FIELDS])
    return (j.select("sale_id", "business_id", F.explode(pairs).alias("p"))
            .filter(~F.col("p.stored").eqNullSafe(F.col("p.computed")))
            .select("sale_id", "business_id", F.col("p.field").alias("field"),
                    F.col("p.stored").alias("stored_value"),
                    F.col("p.computed").alias("computed_value")))


AGING_BUCKETS = ("no promise", "not due", "1-30", "31-60", "61-90", "over 90")


def aged_receivables(outstanding: DataFrame, as_of: date) -> DataFrame:
    """Outstanding balances per tenant by days past the promised date, as of a date.

    Invoices without a promised date form their own bucket; a promise on or
    after ``as_of`` is not yet due.
    """
    late = F.datediff(F.lit(as_of), F.col("promised_payment_date"))
    bucket = (F.when(F.col("promised_payment_date").isNull(), "no promise")
              .when(late <= 0, "not due").when(late <= 30, "1-30").when(late <= 60, "31-60")
              .when(late <= 90, "61-90").otherwise("over 90"))
    order = F.array_position(F.array(*[F.lit(b) for b in AGING_BUCKETS]), F.col("bucket"))
    return (outstanding.withColumn("bucket", bucket)
            .groupBy("business_id", "bucket")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("outstanding_balance").cast(MONEY).alias("balance"))
            .orderBy("business_id", order))

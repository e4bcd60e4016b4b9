"""Report queries over a ledger folder: each takes (spark, ledger_dir).

The folder holds one Parquet table per ledger table and request feed. Reports with
search terms or dates take them as further arguments.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrebook.functions.money import parse_price, rewrite_ngn_text, whole_naira
from tyrebook.operators import customers as cust
from tyrebook.operators import dashboards as dash
from tyrebook.operators import inventory as inv
from tyrebook.operators import products, sales, statements
from tyrebook.operators import vocabulary as vocab
from tyrebook.operators.display import display_money
from tyrebook.operators.movements import stock_movements as _stock_movements
from tyrebook.operators.search import date_range as _date_range
from tyrebook.operators.search import search_rows as _search_rows
from tyrebook.session import new_run_dir
from tyrebook.sources.feeds import read_feed
from tyrebook.sources.ledger import read_table
from tyrebook.sources.sinks import RunFolder

AS_OF = date(2026, 12, 31)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- stock -----------------------------------------------------------------

def stock_list(spark, root):
    return inv.stock_list(_t(spark, root, "stock"))


def sellable_stock(spark, root):
    return inv.sellable_stock(_t(spark, root, "stock"), available_only=True)


def low_stock(spark, root):
    return inv.low_stock(_t(spark, root, "stock"), _t(spark, root, "business_settings"))


def search_stock(spark, root, size: str | None = " 215/45 ", brand: str | None = "kor", pattern: str | None = "",
                 supplier: str | None = "Any", condition: str | None = "New"):
    return inv.search_stock(_t(spark, root, "stock"), size, brand, pattern, supplier, condition)


def quick_search_stock(spark, root, term: str | None = " ID 7 Kor "):
    return inv.quick_search_stock(_t(spark, root, "stock"), term)


def effective_settings(spark, root):
    return inv.effective_settings(_t(spark, root, "businesses"),
                                  _t(spark, root, "business_settings"))


def stock_valuation(spark, root):
    return inv.stock_valuation(_t(spark, root, "stock"))


def stock_labels(spark, root):
    return inv.stock_labels(_t(spark, root, "stock"))


def stock_by_business(spark, root):
    return inv.stock_by_business(_t(spark, root, "stock"), _t(spark, root, "business_settings"))


# Sizes and brands suggested to every tenant after its own.
SEEDS = {"seed_sizes": ("215/45 R19", "175 R13C"), "seed_brands": ("Veltrax", "Nordune")}


def stock_vocabulary(spark, root):
    return vocab.stock_vocabulary(_t(spark, root, "stock"), _t(spark, root, "businesses"), **SEEDS)


def suggestion_lists(spark, root):
    return vocab.suggestion_lists(_t(spark, root, "businesses"), _t(spark, root, "stock"), _t(spark, root, "customers"), **SEEDS)


def stock_movements(spark, root):
    return _stock_movements(_t(spark, root, "stock"), _t(spark, root, "sale_items"), _t(spark, root, "invoices"),
                            read_feed(spark, root, "stock_log", dedupe=False))


def reorder_plan(spark, root, as_of: date = AS_OF, days: int = 30):
    return products.reorder_plan(_t(spark, root, "invoices"), _t(spark, root, "sale_items"), _t(spark, root, "stock"), as_of, days)


def product_performance(spark, root):
    return products.product_performance(_t(spark, root, "invoices"), _t(spark, root, "sale_items"), _t(spark, root, "stock"))


def search_vocabulary(spark, root):
    return vocab.search_vocabulary(_t(spark, root, "stock"))


# --- sales -----------------------------------------------------------------

def _ledger3(spark, root):
    return (_t(spark, root, "invoices"), _t(spark, root, "sale_items"),
            _t(spark, root, "payments"))


def sales_report(spark, root):
    return sales.sales_report(*_ledger3(spark, root))


def cancelled_sales(spark, root):
    return sales.cancelled_sales(*_ledger3(spark, root))


def recent_sales(spark, root, k: int | None = 20):
    return sales.recent_sales(*_ledger3(spark, root), k=k)


def filter_sales(spark, root, term: str | None = " KOR ", status: str | None = "Part Payment", method: str | None = "cash",
                 start: date | None = date(2025, 1, 1), end: date | None = date(2025, 12, 31)):
    return sales.filter_sales(*_ledger3(spark, root), term, status, method, start, end).select(
        "business_id", "sale_id", "invoice_number", "sale_date", "payment_status",
        "payment_methods_used")


def invoice_index(spark, root):
    return sales.invoice_index(_t(spark, root, "invoices"))


def items_sold_text(spark, root):
    return sales.items_sold_text(_t(spark, root, "sale_items"))


def payments_text(spark, root):
    return sales.payments_text(_t(spark, root, "payments"))


def payment_method_summary(spark, root):
    return sales.payment_method_summary(_t(spark, root, "invoices"), _t(spark, root, "payments"))


def sale_totals(spark, root):
    return sales.sale_totals(_t(spark, root, "sale_items"))


def settle_sales(spark, root):
    """Settles every active invoice and writes the invoices table with the refreshed headers."""
    invoices = _t(spark, root, "invoices")
    run = RunFolder(spark, new_run_dir(spark, "settle_sales"))
    settlement = run.save("settlement", sales.settle_sales(invoices, _t(spark, root, "payments")))
    run.save("invoices", sales.refresh_headers(invoices, settlement))
    return settlement


def outstanding_balances(spark, root):
    return sales.outstanding_balances(_t(spark, root, "invoices"), _t(spark, root, "sale_items"))


def filter_receivables(spark, root, as_of: date = AS_OF):
    out = sales.outstanding_balances(_t(spark, root, "invoices"), _t(spark, root, "sale_items"))
    return sales.receivables_by_mode(out, as_of)


def overdue_invoices(spark, root, as_of: date = AS_OF):
    out = sales.outstanding_balances(_t(spark, root, "invoices"), _t(spark, root, "sale_items"))
    return sales.overdue_invoices(out, as_of)


def item_facets(spark, root):
    return sales.item_facets(_t(spark, root, "sale_items"))


def payment_register(spark, root):
    return sales.payment_register(_t(spark, root, "payments"), _t(spark, root, "invoices"))


def payment_history(spark, root):
    return sales.payment_history(_t(spark, root, "payments"), _t(spark, root, "invoices"))


def receipts(spark, root):
    return sales.receipts(_t(spark, root, "invoices"), _t(spark, root, "sale_items"),
                          _t(spark, root, "businesses"), _t(spark, root, "business_settings"))


def format_report_money(spark, root):
    report = sales.sales_report(*_ledger3(spark, root))
    return report.select(
        "sale_id",
        *[whole_naira(c).alias(c) for c in ("total_amount", "amount_paid", "outstanding_balance",
                                            "profit")],
        *[rewrite_ngn_text(c).alias(c) for c in ("items_sold", "payment_methods_used",
                                                 "payment_history_summary")])


def display_reports(spark, root):
    """The money of every report in one table of (report, row_id, column_name, display)."""
    invoices, items, payments = _ledger3(spark, root)
    reports = {
        "stock_list": (stock_list(spark, root), "id"), "low_stock": (low_stock(spark, root), "id"),
        "sales_report": (sales.sales_report(invoices, items, payments), "sale_id"),
        "cancelled_sales": (sales.cancelled_sales(invoices, items, payments), "sale_id"),
        "outstanding_balances": (sales.outstanding_balances(invoices, items), "sale_id"),
        "payment_register": (sales.payment_register(payments, invoices), "payment_id"),
        "payment_history": (sales.payment_history(payments, invoices), "payment_id"),
        "business_overview": (business_overview(spark, root), "business_id"),
    }
    return reduce(DataFrame.unionByName, [
        display_money(report, key).select(F.lit(name).alias("report"), "*") for name, (report, key) in reports.items()])


def rewrite_money_text(spark, root):
    texts = sales.payments_text(_t(spark, root, "payments"))
    return texts.select("sale_id", rewrite_ngn_text("methods_text").alias("methods_text"),
                        rewrite_ngn_text("history_text").alias("history_text"))


# --- dashboards --------------------------------------------------------------

def dashboard(spark, root):
    return dash.dashboard(_t(spark, root, "businesses"), _t(spark, root, "business_settings"),
                          _t(spark, root, "stock"), _t(spark, root, "invoices"))


def sales_by_business(spark, root):
    return dash.sales_by_business(_t(spark, root, "invoices"))


def platform_summary(spark, root):
    return dash.platform_summary(_t(spark, root, "businesses"), _t(spark, root, "users"),
                                 _t(spark, root, "stock"), _t(spark, root, "invoices"))


def business_overview(spark, root):
    return dash.business_overview(_t(spark, root, "businesses"),
                                  _t(spark, root, "business_settings"), _t(spark, root, "stock"),
                                  _t(spark, root, "invoices"), _t(spark, root, "payments"))


def last_activity(spark, root):
    return dash.last_activity(_t(spark, root, "invoices"), _t(spark, root, "payments"),
                              _t(spark, root, "stock"))


def account_directory(spark, root):
    return dash.account_directory(_t(spark, root, "users"), _t(spark, root, "businesses"))


def tenant_scope(spark, root):
    from tyrebook.schema import LEDGER_TABLES
    tables = {t: _t(spark, root, t) for t in LEDGER_TABLES}
    return dash.scope_counts(dash.tenant_scope(tables, 1))


def status_scope(spark, root):
    return dash.status_scope(*_ledger3(spark, root))


# --- customers ---------------------------------------------------------------

def regular_customers(spark, root):
    return cust.regular_customers(_t(spark, root, "customers"))


def match_customer_by_phone(spark, root):
    return cust.match_customer_by_phone(read_feed(spark, root, "sale_requests"),
                                        _t(spark, root, "customers"))


def match_customer_by_name(spark, root):
    return cust.match_customer_by_name(read_feed(spark, root, "sale_requests"),
                                       _t(spark, root, "customers"))


def customer_vocabulary(spark, root):
    return vocab.customer_vocabulary(_t(spark, root, "customers"))


def customer_statement(spark, root):
    return statements.customer_statement(_t(spark, root, "customers"), _t(spark, root, "invoices"), _t(spark, root, "payments"))


def monthly_performance(spark, root):
    return statements.monthly_performance(_t(spark, root, "invoices"), _t(spark, root, "payments"))


def distinct_first_seen(spark, root):
    return vocab.distinct_first_seen(_t(spark, root, "customers"), "vehicle_type")


# --- generic row tools -------------------------------------------------------

def search_rows(spark, root, term: str | None = " Kor urban "):
    listed = inv.stock_list(_t(spark, root, "stock"))
    cols = [c for c in listed.columns if c != "business_id"]
    return _search_rows(listed, term, cols).select("business_id", "id")


def date_range(spark, root, start: date | None = date(2026, 6, 1), end: date | None = None):
    inv_ = _t(spark, root, "invoices").select(F.col("id").alias("sale_id"), "business_id",
                                               "promised_payment_date")
    return _date_range(inv_, "promised_payment_date", start, end)


def clean_money_columns(spark, root):
    """Parses the prices of the stock feed; requests with an invalid one go to the rejects."""
    feed = read_feed(spark, root, "stock_intake")
    buy, buy_ok = parse_price("buying_price")
    sell, sell_ok = parse_price("selling_price")
    run = RunFolder(spark, new_run_dir(spark, "clean_money_columns"))
    prices = run.save("prices", feed.select(
        "request_id", buy.alias("buying_price"), buy_ok.alias("buying_valid"),
        sell.alias("selling_price"), sell_ok.alias("selling_valid")))
    run.save("rejects", prices.filter(~(F.col("buying_valid") & F.col("selling_valid")))
             .select("request_id", F.lit("invalid_price").alias("reason")))
    return prices


def clean_contacts(spark, root):
    from tyrebook.operators.tenants import cleaned_signups
    return cleaned_signups(read_feed(spark, root, "signups")).select(
        "request_id", "business_name", "owner_name", "email", "phone", "country", "complete",
        "email_ok")


def reconcile_invoices(spark, root):
    return sales.reconcile_invoices(*_ledger3(spark, root))


def aged_receivables(spark, root, as_of: date = AS_OF):
    out = sales.outstanding_balances(_t(spark, root, "invoices"), _t(spark, root, "sale_items"))
    return sales.aged_receivables(out, as_of)

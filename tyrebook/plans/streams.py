"""Streaming queries over a ledger folder: each reads its feed as a stream,
runs until everything available has been processed, and returns the final
state it keeps current. Given the ``run_dir`` of an earlier call, a stream goes on
from where that one left off.
"""

from __future__ import annotations

from tyrebook.session import new_run_dir
from tyrebook.sources.ledger import Ledger, read_table
from tyrebook.streaming.dashboard import dashboard_from_state, start_dashboard, table_file_stream
from tyrebook.streaming.posting import requests_file_stream, start_posting
from tyrebook.streaming.settle import payments_file_stream, settle_from_totals, start_settlement


SUMMARY_SCHEMA = ("request_id long, business_id long, total_quantity long, total_amount decimal(18,2), "
                  "total_cost decimal(18,2), total_profit decimal(18,2), amount_paid decimal(18,2), "
                  "balance decimal(18,2), payment_status string, line_count long, payment_count long")


def _glob(root: str, table: str) -> str:
    """A glob naming one table file, so a file stream can read it."""
    return f"{root.rstrip('/')}/{table}.parque[t]"


def stream_settle_payments(spark, root, max_files: int | None = None, run_dir: str | None = None):
    run = run_dir or new_run_dir(spark, "stream_settle_payments")
    invoices = read_table(spark, root, "invoices")
    q, totals = start_settlement(spark, payments_file_stream(spark, _glob(root, "payments"), max_files),
                                 invoices, f"{run}/state", f"{run}/checkpoint")
    q.awaitTermination()
    return settle_from_totals(invoices, totals.current())


def stream_dashboard(spark, root, max_files: int | None = None, run_dir: str | None = None):
    run = run_dir or new_run_dir(spark, "stream_dashboard")
    qs, stock_t, sales_t = start_dashboard(
        spark, table_file_stream(spark, "stock", _glob(root, "stock"), max_files),
        table_file_stream(spark, "invoices", _glob(root, "invoices"), max_files),
        f"{run}/state", f"{run}/checkpoint")
    for q in qs:
        q.awaitTermination()
    return dashboard_from_state(read_table(spark, root, "businesses"),
                                read_table(spark, root, "business_settings"),
                                stock_t.current(), sales_t.current())


def stream_post_sales(spark, root, max_files: int | None = None, run_dir: str | None = None):
    run = run_dir or new_run_dir(spark, "stream_post_sales")
    base = Ledger.load(spark, root)
    q, log = start_posting(spark, requests_file_stream(spark, _glob(root, "sale_requests"), max_files),
                           base, f"{run}/state", f"{run}/checkpoint")
    q.awaitTermination()
    summary = log.summary()
    return summary if summary is not None else spark.createDataFrame([], SUMMARY_SCHEMA)

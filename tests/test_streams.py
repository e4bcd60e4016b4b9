"""Streams fed in several out-of-order chunks end in the batch jobs' results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.compare import rows_of
from tyrebook.operators import dashboards as dash
from tyrebook.operators import sales
from tyrebook.operators.posting import post_sales
from tyrebook.sources.feeds import read_feed
from tyrebook.sources.ledger import Ledger, read_table
from tyrebook.streaming.dashboard import dashboard_from_state, start_dashboard, table_file_stream
from tyrebook.streaming.posting import requests_file_stream, start_posting
from tyrebook.streaming.settle import payments_file_stream, settle_from_totals, start_settlement


def _chunks(df, folder: str, buckets: list) -> str:
    """Write df split by the given filters, one file per chunk, in list order."""
    for i, cond in enumerate(buckets):
        df.filter(cond).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return f"{folder}/part-*"


def test_settlement_stream(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    payments = read_table(spark, small_dir, "payments")
    invoices = read_table(spark, small_dir, "invoices")
    glob = _chunks(payments, f"{run}/in", [F.col("id") % 3 == 2, F.col("id") % 3 == 0,
                                           F.col("id") % 3 == 1])
    q, totals = start_settlement(spark, payments_file_stream(spark, glob, max_files=1), invoices,
                                 f"{run}/state", f"{run}/cp")
    q.awaitTermination()
    got = settle_from_totals(invoices, totals.current())
    assert rows_of(got) == rows_of(sales.settle_sales(invoices, payments))


def test_dashboard_stream(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Ledger.load(spark, small_dir)
    s_glob = _chunks(t.stock, f"{run}/stock", [F.col("id") % 2 == 0, F.col("id") % 2 == 1])
    i_glob = _chunks(t.invoices, f"{run}/inv", [F.col("id") % 2 == 1, F.col("id") % 2 == 0])
    qs, st, sa = start_dashboard(spark, table_file_stream(spark, "stock", s_glob, 1),
                                 table_file_stream(spark, "invoices", i_glob, 1),
                                 f"{run}/state", f"{run}/cp")
    for q in qs:
        q.awaitTermination()
    got = dashboard_from_state(t.businesses, t.business_settings, st.current(), sa.current())
    want = dash.dashboard(t.businesses, t.business_settings, t.stock, t.invoices)
    assert rows_of(got) == rows_of(want)


def test_checkout_stream_with_late_and_repeated_requests(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Ledger.load(spark, small_dir)
    reqs = read_feed(spark, small_dir, "sale_requests", dedupe=False)
    ids = sorted(r[0] for r in reqs.select("request_id").distinct().collect())
    lo, hi = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    rid = F.col("request_id")
    glob = _chunks(reqs, f"{run}/in", [rid < lo, rid >= hi, (rid >= lo) & (rid < hi), rid < lo])
    q, log = start_posting(spark, requests_file_stream(spark, glob, 1), t, f"{run}/state", f"{run}/cp")
    q.awaitTermination()
    want = post_sales(reqs, t.stock, t.customers, t.invoices, t.sale_items, t.payments)
    assert rows_of(log.summary()) == rows_of(want.summary)
    now = log.current()
    assert rows_of(now["stock"].select("id", "quantity")) == rows_of(want.stock.select("id", "quantity"))
    assert now["invoices"].count() == want.invoices.count()
    assert rows_of(now["customers"].drop("id", "created_at")) == \
        rows_of(want.customers.drop("id", "created_at"))


def test_streams_go_on_after_a_stop(spark, small_dir, tmp_path):
    """Rows that arrive after a stream ended are added once by a second call with the same folders."""
    payments, invoices = (read_table(spark, small_dir, n) for n in ("payments", "invoices"))
    glob = f"{tmp_path}/in/part-*"
    for k in range(2):
        payments.filter(F.col("id") % 2 == k).coalesce(1).write.parquet(f"{tmp_path}/in/part-{k}")
        for _ in range(2):
            q, totals = start_settlement(spark, payments_file_stream(spark, glob), invoices, f"{tmp_path}/state", f"{tmp_path}/cp")
            q.awaitTermination()
    assert len(totals.run.outputs("batch=*")) == 2
    totals.append(payments, 0)
    assert rows_of(settle_from_totals(invoices, totals.current())) == rows_of(sales.settle_sales(invoices, payments))

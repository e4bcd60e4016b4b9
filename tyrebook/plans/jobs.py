"""Batch jobs over a ledger folder: each takes (spark, ledger_dir), writes what it
changes and rejects to a run folder, and returns its report read back from there.

A run folder holds ``added/<table>``, ``changed/<table>`` and ``removed/<table>``:
only the rows that a job touches, never copies of whole tables. ``ledger_after``
puts the tables together again. Without ``run_dir`` a job makes a new folder under
the checkpoint root. Given the folder of a run that was stopped, it goes on from
the outputs finished there: the requests and the decisions on them are saved first,
so no request is judged or posted twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrebook.operators import backfill as bf
from tyrebook.operators import references
from tyrebook.operators.changes import Changes
from tyrebook.operators.ids import assign_ids, invoice_number
from tyrebook.operators.intake import receive_stock as _receive_stock
from tyrebook.operators.ledger_actions import apply_ledger_actions, settled_touched
from tyrebook.operators.posting import admit_sales as _admit_sales
from tyrebook.operators.posting import check_availability as _check_availability
from tyrebook.operators.posting import post_sales as _post_sales
from tyrebook.operators.posting import price_lines as _price_lines
from tyrebook.operators.posting import request_lines
from tyrebook.operators.posting import upsert_customers as _upsert_customers
from tyrebook.operators.tenants import onboard_businesses as _onboard
from tyrebook.schema import ACTIVE, LEDGER_TABLES
from tyrebook.session import keep, new_run_dir
from tyrebook.sources.feeds import distinct_requests, read_feed
from tyrebook.sources.ledger import Ledger, cluster_by_tenant, conform, next_stored_id, read_table
from tyrebook.sources.sinks import RunFolder

# The run instant used by the migration when none is given.
MIGRATION_NOW = datetime(2027, 1, 1, 0, 0, 0)


def _run(spark: SparkSession, name: str, run_dir: str | None = None) -> RunFolder:
    return RunFolder(spark, run_dir or new_run_dir(spark, name))


def ledger_after(spark: SparkSession, root: str, *run_dirs: str) -> dict[str, DataFrame]:
    """The tables of a ledger folder after the jobs that wrote these run folders, in this order."""
    tables = {n: read_table(spark, root, n) for n in LEDGER_TABLES}
    for run_dir in run_dirs:
        run = RunFolder(spark, run_dir)
        tables = {n: run.changes(n).apply(df) for n, df in tables.items()}
    return tables


def _save_all(run: RunFolder, changes: dict[str, Changes]) -> dict[str, Changes]:
    return {name: run.save_changes(name, c) for name, c in changes.items()}


def _rejects(decisions: DataFrame) -> DataFrame:
    return decisions.filter(~F.col("accepted")).select("request_id", "reason")


def _ledger_actions(spark, root, run: RunFolder, actions=None, tables=("stock", "invoices", "sale_items", "payments")):
    """Applies the actions of the feed and writes what they do to the given tables."""
    req = read_feed(spark, root, "ledger_requests")
    if actions is not None:
        req = req.filter(F.col("action").isin(*actions))
    t = Ledger.load(spark, root)
    res = apply_ledger_actions(req, t.stock, t.invoices, t.sale_items, t.payments, run.save)
    _save_all(run, {name: res.changes[name] for name in tables})
    run.save("rejects", _rejects(res.decisions))
    return res


# --- loading -----------------------------------------------------------------

# Row groups small enough that the statistics of a large file tell tenants apart.
SNAPSHOT_GROUP_BYTES = 16 << 20


def load_ledger(spark, root, run_dir: str | None = None, group_bytes: int = SNAPSHOT_GROUP_BYTES):
    """Typed snapshot of the eight ledger tables, laid out by tenant; reports rows per table."""
    run = _run(spark, "load_ledger", run_dir)
    options = {"parquet.block.size": str(group_bytes)}
    return _union_all([
        run.save(name, cluster_by_tenant(read_table(spark, root, name)), **options)
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in LEDGER_TABLES])


MIGRATED_TABLES = ("businesses", "business_settings", "invoices", "sale_items", "payments")


def migration_changes(tables: dict[str, DataFrame], now: datetime, save=keep) -> dict[str, Changes]:
    """What conforming, default statuses and the backfills of lines, headers and payments do to each table.

    ``save`` keeps the backfilled lines and payments.
    """
    t = {n: conform(df, n) for n, df in tables.items()}
    d = bf.backfill_defaults(t["businesses"], t["invoices"], t["sale_items"], t["payments"],
                             t["business_settings"])
    new_lines = save("added/sale_items", lambda: bf.backfill_sale_items(t["invoices"], t["sale_items"])[0])
    # The status as it was shows which invoices the defaults changed, beside those with a new line.
    marked = t["invoices"].withColumn("_filled", bf.is_missing("sale_status")).withColumn(
        "sale_status", F.when(F.col("_filled"), ACTIVE).otherwise(F.col("sale_status")))
    _, invoices = bf.backfill_sale_headers(marked, new_lines)
    legacy = new_lines.select(F.col("sale_id").alias("id"), F.lit(True).alias("_legacy"))
    changed = invoices.join(legacy, "id", "left").filter(F.col("_filled") | F.col("_legacy"))
    new_payments = save("added/payments", lambda: bf.backfill_payments(invoices.drop("_filled"), t["payments"], now)[0])
    changes = dict(d.changes)
    changes["invoices"] = Changes(changed=changed.select(*t["invoices"].columns))
    changes["sale_items"].added, changes["payments"].added = new_lines, new_payments
    return changes


def migrate(tables: dict[str, DataFrame], now: datetime) -> dict[str, DataFrame]:
    """The tables after the startup migration."""
    changes = migration_changes(tables, now)
    conformed = {n: conform(df, n) for n, df in tables.items()}
    return {n: changes[n].apply(df) if n in changes else df for n, df in conformed.items()}


def migration_diff(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_added, rows_changed) by comparing every row keyed by id.

    Exact by definition but joins each table with its previous version; the
    job itself counts changes from the rules instead (``migration_counts``).
    """
    parts = []
    for name in MIGRATED_TABLES:
        cols = after[name].columns
        a = after[name].select("id", F.struct(*cols).alias("_a"))
        b = before[name].select("id", F.struct(*cols).alias("_b"))
        j = a.join(b, "id", "left")
        parts.append(j.agg(
            F.sum(F.col("_b").isNull().cast("long")).alias("rows_added"),
            F.sum((F.col("_b").isNotNull() & ~F.col("_a").eqNullSafe(F.col("_b"))).cast("long"))
            .alias("rows_changed")).select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
            F.coalesce("rows_changed", F.lit(0)).cast("long").alias("rows_changed")))
    return _union_all(parts)


def migration_counts(before: dict[str, DataFrame], new_lines: DataFrame,
                     new_payments: DataFrame) -> DataFrame:
    """(table_name, rows_added, rows_changed) counted from what each rule touches.

    A status rule changes the rows whose status is NULL or ''; the settings
    rule the rows without a tenant; the header backfill the selected legacy
    invoices with at least one NULL among the fields it fills (every fill
    value is non-NULL). Added rows are the backfilled lines and payments.
    """
    t = {n: conform(before[n], n) for n in MIGRATED_TABLES}

    def blank(c):
        return F.coalesce(F.col(c) == "", F.lit(True))

    def count(df, cond, name, added=None):
        out = df.agg(F.sum(cond.cast("long")).alias("c")).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("rows_added"),
            F.coalesce("c", F.lit(0)).cast("long").alias("rows_changed"))
        if added is not None:
            n = added.agg(F.count(F.lit(1)).alias("n"))
            out = out.unionByName(n.select(F.lit(name).alias("table_name"),
                                           F.col("n").cast("long").alias("rows_added"),
                                           F.lit(0).cast("long").alias("rows_changed")))
        return out

    legacy = new_lines.select(F.col("sale_id").alias("id"), F.lit(True).alias("_legacy"))
    inv = t["invoices"].join(legacy, "id", "left")
    gaps = F.lit(False)
    for c in bf.HEADER_FILLS:
        gaps = gaps | F.col(c).isNull()
    inv_changed = blank("sale_status") | (F.coalesce(F.col("_legacy"), F.lit(False)) & gaps)
    parts = [count(t["businesses"], blank("status"), "businesses"),
             count(t["business_settings"], F.col("business_id").isNull(), "business_settings"),
             count(inv, inv_changed, "invoices"),
             count(t["sale_items"], blank("item_status"), "sale_items", new_lines),
             count(t["payments"], blank("payment_status"), "payments", new_payments)]
    return (_union_all(parts).groupBy("table_name")
            .agg(F.sum("rows_added").cast("long").alias("rows_added"),
                 F.sum("rows_changed").cast("long").alias("rows_changed")))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def migrate_ledger(spark, root, now: datetime = MIGRATION_NOW, run_dir: str | None = None):
    """Startup migration; writes what changes in five tables and reports rows added and changed."""
    run = _run(spark, "migrate_ledger", run_dir)
    before = {n: read_table(spark, root, n) for n in LEDGER_TABLES}
    changes = _save_all(run, migration_changes(before, now, run.save))
    return run.save("report", migration_counts(before, changes["sale_items"].added, changes["payments"].added))


def backfill_defaults(spark, root, run_dir: str | None = None):
    t = Ledger.load(spark, root)
    d = bf.backfill_defaults(t.businesses, t.invoices, t.sale_items, t.payments, t.business_settings)
    run = _run(spark, "backfill_defaults", run_dir)
    _save_all(run, d.changes)
    return run.save("report", d.counts)


def backfill_sale_items(spark, root, run_dir: str | None = None):
    t = Ledger.load(spark, root)
    run = _run(spark, "backfill_sale_items", run_dir)
    new = run.save("added/sale_items", lambda: bf.backfill_sale_items(t.invoices, t.sale_items)[0])
    return new.select(
        "sale_id", "business_id", "stock_id", "size", "brand", "pattern_model", "condition",
        "quantity_sold", "selling_price", "buying_price", "line_total", "line_cost", "line_profit",
        "item_status")


def _legacy_ids(run: RunFolder, t: Ledger) -> DataFrame:
    """Ids of the legacy invoices without lines.

    They are found and written on their own first. Spark then knows how few they are and need not move
    whole invoices between tasks to pick these out.
    """
    return run.save("legacy", lambda: bf.legacy_invoices(t.invoices, t.sale_items).select("id"))


def backfill_sale_headers(spark, root, run_dir: str | None = None):
    t = Ledger.load(spark, root)
    run = _run(spark, "backfill_sale_headers", run_dir)
    legacy = _legacy_ids(run, t)
    changed = run.save("changed/invoices", lambda: bf.fill_headers(t.invoices.join(legacy, "id", "left_semi")))
    return run.save("report", changed.select(F.col("id").alias("sale_id"), *bf.HEADER_FILLS))


def backfill_payments(spark, root, now: datetime = MIGRATION_NOW, run_dir: str | None = None):
    t = Ledger.load(spark, root)
    run = _run(spark, "backfill_payments", run_dir)
    marked = t.invoices.join(_legacy_ids(run, t).withColumn("_legacy", F.lit(True)), "id", "left")
    invoices = bf.fill_headers(marked, F.coalesce("_legacy", F.lit(False)))
    new = run.save("added/payments", lambda: bf.backfill_payments(invoices, t.payments, now)[0])
    return new.select(
        "sale_id", "business_id", "payment_date", "payment_method", "amount_paid", "payment_note",
        "created_at", "payment_status")


def adopt_orphans(spark, root, run_dir: str | None = None):
    """The business with the lowest id takes over all rows without a tenant."""
    tables = {n: read_table(spark, root, n) for n in LEDGER_TABLES}
    first = tables["businesses"].agg(F.min("id")).first()[0]
    changes, report = bf.adopt_orphans(tables, first)
    run = _run(spark, "adopt_orphans", run_dir)
    _save_all(run, changes)
    return run.save("report", report)


# --- stock and checkout --------------------------------------------------------

def receive_stock(spark, root, run_dir: str | None = None):
    run = _run(spark, "receive_stock", run_dir)
    res = _receive_stock(read_feed(spark, root, "stock_intake"), read_table(spark, root, "stock"), run.save)
    _save_all(run, res.changes)
    run.save("rejects", _rejects(res.decisions))
    return res.decisions


def remove_stock(spark, root, run_dir: str | None = None):
    """Removes the named lots and lists those that stay."""
    run = _run(spark, "remove_stock", run_dir)
    _ledger_actions(spark, root, run, ["remove_stock"], ["stock"])
    return run.changes("stock").apply(read_table(spark, root, "stock")).select("id", "business_id", "quantity")


def record_payments(spark, root, run_dir: str | None = None):
    run = _run(spark, "record_payments", run_dir)
    res = _ledger_actions(spark, root, run, ["record_payment"], ["invoices", "payments"])
    return run.save("report", settled_touched(res.touched, run.changes("invoices")))


def remove_payments(spark, root, run_dir: str | None = None):
    run = _run(spark, "remove_payments", run_dir)
    res = _ledger_actions(spark, root, run, ["remove_payment"], ["invoices", "payments"])
    return run.save("report", settled_touched(res.touched, run.changes("invoices")))


def cancel_sales(spark, root, run_dir: str | None = None):
    run = _run(spark, "cancel_sales", run_dir)
    return run.save("report", _ledger_actions(spark, root, run, ["cancel_sale"]).cancellations)


def apply_ledger_requests(spark, root, run_dir: str | None = None):
    run = _run(spark, "apply_ledger_requests", run_dir)
    res = _ledger_actions(spark, root, run)
    return run.save("report", res.decisions.select("request_id", "action", "accepted", "reason"))


def price_lines(spark, root):
    reqs = read_feed(spark, root, "sale_requests")
    return _price_lines(request_lines(reqs), read_table(spark, root, "stock"))


def check_availability(spark, root):
    return _check_availability(read_feed(spark, root, "sale_requests"),
                               read_table(spark, root, "stock"))


def admit_sales(spark, root, run_dir: str | None = None):
    run = _run(spark, "admit_sales", run_dir)
    return _admit_sales(read_feed(spark, root, "sale_requests"), read_table(spark, root, "stock"), run.save).decisions


def upsert_customers(spark, root, run_dir: str | None = None):
    run = _run(spark, "upsert_customers", run_dir)
    adm = _admit_sales(read_feed(spark, root, "sale_requests"), read_table(spark, root, "stock"), run.save)
    res = _upsert_customers(adm.accepted, read_table(spark, root, "customers"), run.save)
    _save_all(run, {"customers": res.table_changes})
    return run.save("report", res.changes)


def post_sales(spark, root, run_dir: str | None = None):
    t = Ledger.load(spark, root)
    run = _run(spark, "post_sales", run_dir)
    p = _post_sales(read_feed(spark, root, "sale_requests"), t.stock, t.customers, t.invoices,
                    t.sale_items, t.payments, run.save)
    _save_all(run, p.changes)
    run.save("rejects", _rejects(p.decisions))
    return run.save("summary", p.summary)


def assign_ids_query(spark, root):
    """New invoice ids and numbers for a batch of checkout requests."""
    reqs = distinct_requests(read_feed(spark, root, "sale_requests", dedupe=False)) \
        .select("request_id", "business_id")
    ids = assign_ids(reqs, ["business_id", "request_id"], next_stored_id(spark, root, "invoices"), "new_id")
    return ids.select("request_id", "business_id", "new_id",
                      invoice_number(F.col("new_id")).alias("invoice_number"))


def merge_customers(spark, root, run_dir: str | None = None):
    """Merges repeated registrations of regular customers; lists the removed ones."""
    run = _run(spark, "merge_customers", run_dir)
    res = references.merge_customers(read_table(spark, root, "customers"), read_table(spark, root, "invoices"), run.save)
    _save_all(run, res.changes)
    return run.save("report", res.merged)


def audit_references(spark, root, run_dir: str | None = None):
    """Checks all references between tables and writes the faulty rows."""
    run = _run(spark, "audit_references", run_dir)
    res = references.audit_references({n: read_table(spark, root, n) for n in LEDGER_TABLES}, run.save)
    run.save("faults", res.faults)
    return run.save("report", res.report)


def onboard_businesses(spark, root):
    tables = {n: read_table(spark, root, n) for n in LEDGER_TABLES}
    res = _onboard(read_feed(spark, root, "signups"), tables)
    run = _run(spark, "onboard_businesses")
    run.save("businesses", res.businesses)
    run.save("users", res.users)
    run.save("business_settings", res.business_settings)
    for name in bf.ORPHAN_TABLES if res.adopted else ():
        run.save_changes(name, res.adopted[name])
    run.save("rejects", _rejects(res.decisions))
    return run.save("decisions", res.decisions)


def nightly_batch(spark, root, feeds=("stock_intake", "sale_requests", "ledger_requests"),
                  now: datetime = MIGRATION_NOW, run_dir: str | None = None):
    """Migrate, then apply the stock, checkout and ledger-action feeds in turn.

    Each step has a run folder of its own inside the batch's: ``migration`` and one named after each
    feed. ``ledger_after`` takes them in this order.
    """
    run = _run(spark, "nightly_batch", run_dir)
    state = {n: read_table(spark, root, n) for n in LEDGER_TABLES}
    step = RunFolder(spark, f"{run.root}/migration")
    done = _save_all(step, migration_changes(state, now, step.save))
    reports = []
    for feed in (None, *feeds):
        if feed is not None:
            step = RunFolder(spark, f"{run.root}/{feed}")
            res = _apply_feed(feed, read_feed(spark, root, feed), state, step.save)
            done = _save_all(step, res.changes)
            decisions = step.save("report", res.decisions.select("request_id", "accepted", "reason"))
            step.save("rejects", _rejects(decisions))
            accepted = F.coalesce(F.sum(F.col("accepted").cast("long")), F.lit(0)).cast("long")
            reports.append(decisions.agg(F.count(F.lit(1)).alias("requests"), accepted.alias("accepted"))
                           .select(F.lit(feed).alias("feed"), "requests", "accepted",
                                   (F.col("requests") - F.col("accepted")).alias("rejected")))
        state |= {n: changes.apply(state[n]) for n, changes in done.items()}
    return run.save("report", _union_all(reports))


def _apply_feed(feed: str, requests: DataFrame, t: dict[str, DataFrame], save):
    if feed == "stock_intake":
        return _receive_stock(requests, t["stock"], save)
    if feed == "sale_requests":
        return _post_sales(requests, t["stock"], t["customers"], t["invoices"], t["sale_items"], t["payments"], save)
    if feed == "ledger_requests":
        return apply_ledger_actions(requests, t["stock"], t["invoices"], t["sale_items"], t["payments"], save)
    raise ValueError(f"unknown feed {feed}")

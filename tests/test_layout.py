"""How exports and snapshots lie in files, and what reading them takes."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import rows_of
from tyrebook.operators.running import in_ranges, sums_before
from tyrebook.plans import jobs
from tyrebook.schema import LEDGER_TABLES
from tyrebook.sources.ledger import conform, highest_id, next_stored_id, read_table
from tyrebook.sources.sinks import CSV_READ, RunFolder, export_csv


def test_a_small_tenant_has_one_file_and_a_large_one_several_in_order(spark, tmp_path):
    """Made-up rows: 40 small tenants and one with half of all rows."""
    rows = spark.range(4000).select(F.when(F.col("id") < 2000, 7).otherwise(100 + F.col("id") % 40).alias("business_id"),
                                    (F.col("id") * 7919 % 4000).alias("sale_id"), F.lit("x").alias("text"))
    export_csv(rows.repartition(8), str(tmp_path / "out"), partition_by="business_id", order={"sale_id": "desc"}, rows_per_file=500)
    files = {d.name: sorted(d.glob("*.csv")) for d in (tmp_path / "out").glob("business_id=*")}
    large = files.pop("business_id=7")
    assert len(files) == 40 and all(len(f) == 1 for f in files.values()) and 3 <= len(large) <= 6
    ids = [int(line.split(",")[0]) for f in large for line in f.read_text().splitlines()[1:]]
    assert len(ids) == 2000 and ids == sorted(ids, reverse=True)
    assert spark.read.options(**CSV_READ).csv(str(tmp_path / "out")).count() == 4000


def test_several_tasks_write_the_files_of_many_small_tenants(spark, tmp_path):
    """Made-up rows of 60 tenants."""
    rows = spark.range(600).select((F.col("id") % 60).alias("business_id"), F.col("id").alias("sale_id"))
    export_csv(rows, str(tmp_path / "out"), partition_by="business_id", order={"sale_id": "desc"})
    files = list((tmp_path / "out").glob("business_id=*/*.csv"))
    assert len(files) == len({f.parent for f in files}) == 60
    assert len({f.name.split("-")[1] for f in files}) >= spark.sparkContext.defaultParallelism


def test_a_header_backfill_moves_only_the_invoices_it_fills(spark, small_dir, tmp_path, monkeypatch):
    """Made-up sales, of which one in 2,000 has no lines."""
    for name in set(LEDGER_TABLES) - {"invoices", "sale_items"}:
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    made = spark.range(1, 20001).select("id", F.col("id").alias("sale_id"), F.lit(1).alias("business_id"), F.lit(3).alias("stock_id"), F.lit(2).alias("quantity_sold"),
                                        F.lit(10).alias("selling_price"), F.lit("2026-01-05").alias("sale_date"), F.sha2(F.col("id").cast("string"), 256).alias("customer_notes"))
    conform(made, "invoices").write.parquet(f"{tmp_path}/invoices.parquet")
    conform(made.where("id % 2000 > 0"), "sale_items").write.parquet(f"{tmp_path}/sale_items.parquet")
    plans, save = {}, RunFolder.save

    def record(run, name, make, **options):
        df = make() if callable(make) else make
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return save(run, name, df, **options)

    monkeypatch.setattr(RunFolder, "save", record)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        report = jobs.backfill_sale_headers(spark, str(tmp_path), run_dir=str(tmp_path / "run"))
        assert sorted((r.sale_id, r.total_amount, r.customer_type) for r in report.collect()) == [(k, 20, "Walk-in Customer") for k in range(2000, 20001, 2000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plans["changed/invoices"]


def test_a_snapshot_lets_one_tenant_skip_most_row_groups(spark, small_dir, tmp_path):
    jobs.load_ledger(spark, small_dir, run_dir=str(tmp_path), group_bytes=16 << 10)
    table = RunFolder(spark, str(tmp_path)).load("sale_items")
    assert rows_of(table) == rows_of(read_table(spark, small_dir, "sale_items"))
    column = table.columns.index("business_id")
    groups = [pq.ParquetFile(f).metadata.row_group(k).column(column).statistics
              for f in Path(tmp_path).glob("sale_items/*/*.parquet") for k in range(pq.ParquetFile(f).num_row_groups)]
    assert len(groups) > 8
    assert sum(g.has_min_max and g.min <= 2 <= g.max for g in groups) <= len(groups) / 3


def test_the_highest_id_comes_from_footers(spark, small_dir):
    plan = highest_id(spark, small_dir, "invoices")._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [MAX(id)]" in plan
    assert next_stored_id(spark, small_dir, "invoices") == read_table(spark, small_dir, "invoices").agg(F.max("id")).first()[0] + 1


def test_running_sums_of_a_key_over_many_ranges(spark):
    rows = spark.range(5000).select((F.col("id") % 10 > 7).cast("long").alias("k"), (F.col("id") * 37 % 5000).alias("at"), (F.col("id") % 5).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranged = in_ranges(rows.repartition(7), ["k"], ["at"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert ranged.filter("k = 0").select("_range").distinct().count() > 2
    found = sums_before(ranged, ["k"], ["at"], {"sum": F.col("v")}).select("k", "at", "v", "sum").orderBy("k", "at").collect()
    total = {0: 0, 1: 0}
    for k, _, v, before in found:
        assert before == total[k]
        total[k] += v

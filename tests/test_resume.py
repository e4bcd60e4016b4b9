"""A job that was stopped goes on where it was, and writes only the rows that it touches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tyrebook.plans import jobs
from tyrebook.sources.ledger import read_table
from tyrebook.sources.sinks import RunFolder

TABLES = ("stock", "customers", "invoices", "sale_items", "payments")


class Stopped(Exception):
    pass


def stop_after(monkeypatch, writes: int):
    """Makes the run folder fail once it has written so many outputs."""
    save, left = RunFolder.save, [writes]

    def failing(self, name, make):
        if self.finished(name) is None:
            if not left[0]:
                raise Stopped(name)
            left[0] -= 1
        return save(self, name, make)

    monkeypatch.setattr(RunFolder, "save", failing)


def steps(job, run_dir):
    return [f"{run_dir}/{s}" for s in ("migration", "stock_intake", "sale_requests", "ledger_requests")] if job == "nightly_batch" else [run_dir]


@pytest.mark.parametrize(("job", "stops"), [("receive_stock", (1, 1)), ("post_sales", (1, 4, 6)), ("apply_ledger_requests", (1, 5)), ("nightly_batch", (12,))])
def test_a_stopped_job_ends_with_the_same_tables(spark, small_dir, tmp_path, monkeypatch, job, stops):
    run = getattr(jobs, job)
    whole, resumed = str(tmp_path / "whole"), str(tmp_path / "resumed")
    want = rows_of(run(spark, small_dir, run_dir=whole))
    for writes in stops:
        with monkeypatch.context() as patch:
            stop_after(patch, writes)
            with pytest.raises(Stopped):
                run(spark, small_dir, run_dir=resumed)
    assert rows_of(run(spark, small_dir, run_dir=resumed)) == want
    first, second = (jobs.ledger_after(spark, small_dir, *steps(job, d)) for d in (whole, resumed))
    for name in TABLES:
        assert first[name].exceptAll(second[name]).isEmpty() and second[name].exceptAll(first[name]).isEmpty(), name


def test_jobs_write_only_rows_they_touch(spark, small_dir, tmp_path):
    jobs.post_sales(spark, small_dir, run_dir=str(tmp_path))
    after = jobs.ledger_after(spark, small_dir, str(tmp_path))
    run = RunFolder(spark, str(tmp_path))
    for name in TABLES:
        before, done = read_table(spark, small_dir, name), run.changes(name)
        added = done.added.count() if done.added else 0
        assert after[name].count() - before.count() == added
        if done.changed:
            assert done.changed.intersect(before).isEmpty()
            assert done.changed.join(before.select("id"), "id", "left_anti").isEmpty()
    sold = run.load("lines").agg(F.sum("quantity_sold")).first()[0]
    held = [t["stock"].agg(F.sum("quantity")).first()[0] for t in ({"stock": read_table(spark, small_dir, "stock")}, after)]
    assert held[0] - held[1] == sold

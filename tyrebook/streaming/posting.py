"""Post checkout submissions continuously, with the same outcome as the batch job.

Each micro-batch drops requests already seen (repeats may arrive in later
batches). When every new request comes after all earlier ones in request_id
order, the batch is posted on top of the current state; otherwise (a late
request must take its place in the order) everything seen so far is posted
again from the starting tables and the batch is marked as a reset.

Only changes are written, one folder per batch: appended invoices, lines,
payments and customers, customer updates, and units taken from each lot. The
current tables are the starting tables plus the changes of the batches since
the last reset. A batch's folder is finished by a marker, so a replayed batch
is skipped and a restart resumes from the last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tyrebook.operators.posting import post_sales
from tyrebook.schema import FEED_SCHEMAS
from tyrebook.session import materialize
from tyrebook.sources.feeds import distinct_requests
from tyrebook.sources.ledger import Ledger
from tyrebook.sources.sinks import RunFolder

CHANGES = ("requests", "summary", "decisions", "new_invoices", "new_lines", "new_payments", "sold",
           "new_customers", "updated_customers")


class PostingLog:
    """The changes that each batch of a checkout stream made, in a folder of its own."""

    def __init__(self, spark: SparkSession, root: str, base: Ledger):
        self.spark = spark
        self.run = RunFolder(spark, root)
        self.base = base

    def done(self, batch_id: int) -> bool:
        return self.run.finished(f"batch={batch_id}/done") is not None

    def live(self) -> list[int]:
        """Finished batches since (and including) the last reset."""
        markers = list(self.run.outputs("batch=*/done").values())
        found = sorted(tuple(r) for r in self.spark.read.schema("batch int, reset boolean").parquet(*markers).collect()) if markers else []
        start = max((batch for batch, reset in found if reset), default=0)
        return [batch for batch, _ in found if batch >= start]

    def changes(self, name: str) -> DataFrame | None:
        ids = self.live()
        if not ids:
            return None
        out = None
        for i in ids:
            df = self.run.load(f"batch={i}/{name}").withColumn("_batch", F.lit(i))
            out = df if out is None else out.unionByName(df)
        return out

    def current(self) -> dict[str, DataFrame]:
        """The five tables as they stand after the live batches."""
        b = self.base
        if not self.live():
            return {"stock": b.stock, "customers": b.customers, "invoices": b.invoices,
                    "sale_items": b.sale_items, "payments": b.payments}
        sold = (self.changes("sold").groupBy("id", "business_id")
                .agg(F.sum("units").cast("long").alias("_sold")))
        stock = (b.stock.join(sold, ["id", "business_id"], "left")
                 .withColumn("quantity", (F.col("quantity") - F.coalesce("_sold", F.lit(0))).cast("long"))
                 .select(*b.stock.columns))
        rows = b.customers.unionByName(self.changes("new_customers").drop("_batch"))
        w = Window.partitionBy("id").orderBy(F.col("_batch").desc())
        upd = (self.changes("updated_customers").withColumn("_r", F.row_number().over(w))
               .filter("_r = 1").select("id", *[F.col(c).alias(f"_u_{c}") for c in
                                                ("name", "address", "vehicle_type", "notes")]))
        cust = rows.join(upd, "id", "left").select(*[
            F.coalesce(F.col(f"_u_{c}"), F.col(c)).alias(c)
            if c in ("name", "address", "vehicle_type", "notes") else F.col(c)
            for c in b.customers.columns])
        return {"stock": stock, "customers": cust,
                "invoices": b.invoices.unionByName(self.changes("new_invoices").drop("_batch")),
                "sale_items": b.sale_items.unionByName(self.changes("new_lines").drop("_batch")),
                "payments": b.payments.unionByName(self.changes("new_payments").drop("_batch"))}

    def seen(self) -> DataFrame | None:
        df = self.changes("requests")
        return None if df is None else df.drop("_batch")

    def summary(self) -> DataFrame | None:
        df = self.changes("summary")
        return None if df is None else df.drop("_batch")

    def write(self, batch_id: int, frames: dict[str, DataFrame], reset: bool) -> None:
        for name in CHANGES:
            self.run.save(f"batch={batch_id}/{name}", frames[name])
        marker = self.spark.range(1).select(F.lit(batch_id).alias("batch"), F.lit(reset).alias("reset"))
        self.run.save(f"batch={batch_id}/done", marker)


def start_posting(spark: SparkSession, requests_stream: DataFrame, base: Ledger, state_root: str,
                  checkpoint: str, trigger_once: bool = True):
    log = PostingLog(spark, state_root, base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        seen = log.seen()
        fresh = distinct_requests(batch)
        if seen is not None:
            fresh = fresh.join(seen.select("request_id"), "request_id", "left_anti")
        fresh = materialize(fresh)
        if fresh.isEmpty():
            return
        reset = False
        todo = fresh
        if seen is not None:
            lo = fresh.agg(F.min("request_id")).first()[0]
            hi = seen.agg(F.max("request_id")).first()[0]
            if hi is not None and lo <= hi:
                reset = True
                todo = seen.unionByName(fresh.select(*seen.columns))
        t = (base.tables() if reset else log.current())
        res = post_sales(todo, t["stock"], t["customers"], t["invoices"], t["sale_items"],
                         t["payments"])
        log.write(batch_id, {
            "requests": todo, "summary": res.summary, "decisions": res.decisions,
            "new_invoices": res.new_invoices, "new_lines": res.new_lines,
            "new_payments": res.new_payments, "sold": res.sold,
            "new_customers": res.new_customers, "updated_customers": res.updated_customers,
        }, reset)

    w = requests_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    w = w.trigger(availableNow=True) if trigger_once else w
    return w.start(), log


def requests_file_stream(spark: SparkSession, path_glob: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMAS["sale_requests"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path_glob)

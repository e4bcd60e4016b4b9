"""Sinks: job output folders with commit markers, CSV exports and JDBC copies."""

from __future__ import annotations

import uuid
from dataclasses import fields
from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrebook.operators.changes import Changes
from tyrebook.session import materialize

# CSV options that keep text byte for byte: quotes doubled, no trimming. NULL is
# written as an empty field and '' as a quoted empty field ("").
CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "multiLine": "true", "lineSep": "\n",
}
CSV_WRITE = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
# On reading, an unquoted empty field becomes the marker (then NULL) and "" stays ''.
CSV_READ = {**CSV_OPTIONS, "nullValue": "\u0001", "emptyValue": ""}


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(_matches(spark, path))


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob, in order."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(f.getPath()) for f in fs.globStatus(p) or ())


KINDS = tuple(field.name for field in fields(Changes))


class RunFolder:
    """Output folder of one job run, which a later call can pick up after a stop.

    Every attempt to write an output has a folder of its own, ``<root>/<name>/<attempt>``, and Spark's
    commit protocol leaves ``_SUCCESS`` there only when the write finished. An output that has a
    finished attempt is read back instead of being computed again; unfinished attempts are ignored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def finished(self, name: str) -> str | None:
        """Folder of the output's finished attempt."""
        found = _matches(self.spark, f"{self.root}/{name}/*/_SUCCESS")
        return found[0].rpartition("/")[0] if found else None

    def save(self, name: str, make: DataFrame | Callable[[], DataFrame], **options) -> DataFrame:
        """Writes an output unless that was done before, and reads it back; options go to the Parquet writer."""
        path = self.finished(name)
        if path is None:
            path = f"{self.root}/{name}/{uuid.uuid4().hex[:12]}"
            (make() if callable(make) else make).write.options(**options).parquet(path)
        return self.spark.read.parquet(path)

    def load(self, name: str) -> DataFrame:
        """Reads a finished output."""
        path = self.finished(name)
        if path is None:
            raise FileNotFoundError(f"{self.root} has no finished output {name}")
        return self.spark.read.parquet(path)

    def outputs(self, pattern: str) -> dict[str, str]:
        """Names of the finished outputs that match a glob, each with the folder of its finished attempt."""
        found: dict[str, str] = {}
        for marker in _matches(self.spark, f"{self.root}/{pattern}/*/_SUCCESS"):
            folder = marker.rpartition("/")[0]
            depth = pattern.count("/") + 2
            found.setdefault("/".join(folder.split("/")[-depth:-1]), folder)
        return found

    def changes(self, table: str) -> Changes:
        """What this run did to a table."""
        return Changes(**{kind: self.load(f"{kind}/{table}") for kind in KINDS if self.finished(f"{kind}/{table}")})

    def save_changes(self, table: str, changes: Changes) -> Changes:
        """Writes what a job does to a table as ``added/<table>``, ``changed/<table>`` and ``removed/<table>``."""
        return Changes(**{kind: self.save(f"{kind}/{table}", df) for kind, df in vars(changes).items() if df is not None})


def visible_columns(df: DataFrame, hidden: Iterable[str] | None) -> list[str]:
    """Columns left after hiding some; unknown hidden names are ignored."""
    hide = set(hidden or ())
    return [c for c in df.columns if c not in hide]


# A tenant with more rows than this gets several files.
ROWS_PER_FILE = 1_000_000


def deal_by_tenant(df: DataFrame, tenant: str, order: dict[str, str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rows dealt out to tasks so that each tenant's lie in one, or in several that follow each other if there are many.

    ``order`` names columns and how to sort each (``asc``, ``desc``, ``asc_nulls_last``...). There are at
    least two tasks for each core, as most of the time goes into opening a file for every tenant. ``df`` is
    read several times, so it should be a written table.
    """
    counts = df.groupBy(tenant).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    large = counts.filter(F.col("_rows") > rows_per_file).select(tenant, F.lit(True).alias("_large"))
    spread = [getattr(F.when(F.col("_large"), F.col(c)), how)() for c, how in order.items()]
    within = [getattr(F.col(c), how)() for c, how in order.items()]
    tasks = max(total // rows_per_file + 1, 2 * df.sparkSession.sparkContext.defaultParallelism)
    dealt = df.join(large, tenant, "left").repartitionByRange(tasks, tenant, *spread)
    return dealt.sortWithinPartitions(tenant, *within).select(*df.columns)


def export_csv(df: DataFrame, path: str, hidden: Iterable[str] | None = None,
               partition_by: str | None = None, order: dict[str, str] | None = None,
               rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write a report as UTF-8 CSV with a header; no file is written for an empty report.

    With ``partition_by`` each value (a tenant) gets its own folder: one file, or more above
    ``rows_per_file`` rows, whose names follow ``order`` like the rows inside them. Returns the columns
    as written.
    """
    shown = visible_columns(df, hidden)
    if partition_by:
        df = materialize(df)
    if df.isEmpty():
        return df.select(*shown)
    dealt = deal_by_tenant(df, partition_by, order or {}, rows_per_file) if partition_by else df
    writer = dealt.select(*shown).write.mode("errorifexists").options(**CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)
    return df.select(*shown)


def read_csv_text(spark: SparkSession, path: str, columns: list[str],
                  partition_by: str | None = None) -> DataFrame:
    """Read an export back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns if c != partition_by)
    df = spark.read.options(**CSV_READ).schema(schema).csv(path)
    if partition_by:
        df = df.withColumn(partition_by, F.col(partition_by))
    return df


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    df.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1) -> DataFrame:
    """Read a table; with a partition column the read is split into id ranges."""
    if partition_column and partitions > 1:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})

"""Typed scans of the ledger tables and schema conformance.

Each table is read from ``<root>/<table>.parquet`` and cast to its declared
schema. Casts of a column that already has the declared type are removed by
the optimizer, so filters and column pruning still reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrebook.schema import LEDGER_COLUMNS, LEDGER_TABLES, MONEY


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def _typed(df_cols: dict[str, str], name: str, dtype) -> Column:
    c = F.col(name)
    if df_cols[name] == dtype.simpleString():
        return c
    if dtype == MONEY:
        return c.try_cast("decimal(38,10)").try_cast(MONEY)
    return c.try_cast(dtype)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast to the declared schema, adding each missing column with its default.

    Values that cannot be cast (a '' date, junk text) become NULL; columns the
    table does not declare are dropped. Rows are neither added nor removed.
    """
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for col in LEDGER_COLUMNS[table]:
        if col.name in present:
            out.append(_typed(present, col.name, col.dtype).alias(col.name))
        else:
            out.append(F.lit(col.default).cast(col.dtype).alias(col.name))
    return df.select(*out)


def missing_columns(df: DataFrame, table: str):
    present = set(df.columns)
    return [c for c in LEDGER_COLUMNS[table] if c.name not in present]


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(root, table)), table)


def highest_id(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The highest id of a stored table, taken from the footers of its files without reading rows.

    Only Spark's newer file source answers maxima from footers, and it is off by default. A session of
    its own turns it on, so the caller's settings stay as they are.
    """
    reader = spark.newSession()
    reader.conf.set("spark.sql.sources.useV1SourceList", "")
    reader.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return reader.read.parquet(table_path(root, table)).agg(F.max("id").cast("long").alias("id"))


def next_stored_id(spark: SparkSession, root: str, table: str) -> int:
    """One more than the highest id of a stored table, 1 for an empty one."""
    return (highest_id(spark, root, table).first()["id"] or 0) + 1


def cluster_by_tenant(df: DataFrame) -> DataFrame:
    """Rows sorted by tenant and id over all files, a large tenant over several.

    The statistics of files and row groups then let Spark skip what belongs to other tenants.
    """
    keys = [c for c in ("business_id", "id") if c in df.columns]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


@dataclass(frozen=True)
class Ledger:
    """The eight ledger tables of every tenant, as typed DataFrames."""

    businesses: DataFrame
    users: DataFrame
    business_settings: DataFrame
    stock: DataFrame
    customers: DataFrame
    invoices: DataFrame
    sale_items: DataFrame
    payments: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Ledger":
        return cls(**{t: read_table(spark, root, t) for t in LEDGER_TABLES})

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Ledger":
        return cls(**{t: conform(frames[t], t) for t in LEDGER_TABLES})

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        return replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def write(self, root: str, mode: str = "errorifexists") -> None:
        """Write every table as ``<root>/<table>.parquet``."""
        for name, df in self.tables().items():
            df.write.mode(mode).parquet(table_path(root, name))

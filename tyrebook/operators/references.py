"""References between ledger tables: moving them to a merged customer, and checking them all."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.text import strip_or_empty
from tyrebook.operators.changes import Changes
from tyrebook.schema import REGULAR
from tyrebook.session import keep

# Where each reference stands, and the table whose id it names.
REFERENCES = (
    ("users", "business_id", "businesses"), ("business_settings", "business_id", "businesses"),
    ("stock", "business_id", "businesses"), ("customers", "business_id", "businesses"),
    ("invoices", "business_id", "businesses"), ("invoices", "customer_id", "customers"),
    ("sale_items", "business_id", "businesses"), ("sale_items", "sale_id", "invoices"),
    ("sale_items", "stock_id", "stock"), ("payments", "business_id", "businesses"), ("payments", "sale_id", "invoices"),
)


@dataclass
class Merge:
    merged: DataFrame      # business_id, customer_id, merged_into, invoices_moved
    changes: dict[str, Changes]


def merge_customers(customers: DataFrame, invoices: DataFrame, save=keep) -> Merge:
    """Merges regular customers of a tenant that share a phone into the one with the highest id.

    Phones are compared without outer white space; a blank one matches nothing. Invoices of the tenant
    follow to the customer that stays and keep the details copied on them. ``save`` keeps the list of
    merged customers and the invoices that move.
    """
    regular = (customers.filter((F.col("customer_type") == REGULAR) & F.col("business_id").isNotNull())
               .select("business_id", F.col("id").alias("customer_id"), strip_or_empty("phone").alias("phone"))
               .filter(F.col("phone") != ""))
    repeated = regular.groupBy("business_id", "phone").agg(
        F.max("customer_id").alias("merged_into"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    mapping = save("mapping", lambda: (
        regular.join(repeated, ["business_id", "phone"]).filter(F.col("customer_id") != F.col("merged_into"))
        .select("business_id", "customer_id", "merged_into")))
    moving = save("moving", lambda: invoices.join(mapping, ["business_id", "customer_id"]))
    moved = moving.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices_moved"))
    report = mapping.join(moved, "customer_id", "left").select(
        "business_id", "customer_id", "merged_into", F.coalesce("invoices_moved", F.lit(0)).alias("invoices_moved"))
    return Merge(report, {
        "customers": Changes(removed=mapping.select(F.col("customer_id").alias("id"))),
        "invoices": Changes(changed=moving.withColumn("customer_id", F.col("merged_into")).select(*invoices.columns))})


@dataclass
class Audit:
    report: DataFrame      # table_name, column_name, checked, missing, other_tenant
    faults: DataFrame      # table_name, id, column_name, refers_to, problem


def _broken(tables: dict[str, DataFrame], name: str, column: str, target: str) -> DataFrame:
    """Rows whose reference names no row, or a row of another tenant."""
    rows = tables[name].filter(F.col(column).isNotNull()).select("id", "business_id", F.col(column).alias("refers_to"))
    owner = F.lit(None).cast("long") if target == "businesses" else F.col("business_id")
    known = tables[target].select(F.col("id").alias("refers_to"), owner.alias("_owner"), F.lit(True).alias("_known"))
    crosses = F.lit(target != "businesses") & ~F.col("business_id").eqNullSafe(F.col("_owner"))
    problem = F.when(F.col("_known").isNull(), "missing").when(crosses, "other_tenant")
    return (rows.join(known, "refers_to", "left").withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select(F.lit(name).alias("table_name"), "id", F.lit(column).alias("column_name"), "refers_to", "problem"))


def audit_references(tables: dict[str, DataFrame], save=keep) -> Audit:
    """Checks the references of all tables; one report row for each, also over an empty table.

    Removed lots leave their lines behind, so lines without a lot are counted but are no fault. ``save``
    keeps the broken references, so each is looked up once.
    """
    broken = save("broken", lambda: reduce(DataFrame.unionByName, [_broken(tables, *r) for r in REFERENCES]))
    checked = []
    for name in dict.fromkeys(r[0] for r in REFERENCES):
        columns = [c for n, c, _ in REFERENCES if n == name]
        counts = tables[name].agg(*[F.count(c).alias(c) for c in columns])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("checked")) for c in columns])
        checked.append(counts.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    found = broken.groupBy("table_name", "column_name").agg(*[
        F.count_if(F.col("problem") == p).alias(p) for p in ("missing", "other_tenant")])
    report = reduce(DataFrame.unionByName, checked).join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "checked", *[F.coalesce(p, F.lit(0)).alias(p) for p in ("missing", "other_tenant")])
    fault = ~((F.col("column_name") == "stock_id") & (F.col("problem") == "missing"))
    return Audit(report, broken.filter(fault))

"""Suggestion vocabularies: distinct values in first-seen order, case-folded.

A value is trimmed, blanks are dropped and a value equal to an earlier one
under case folding is dropped, keeping the first spelling. Deduplication is a
grouping per (tenant, list, folded value), so only distinct values reach the
final per-list numbering.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tyrebook.functions.text import fold_case, strip_ws
from tyrebook.operators.running import in_ranges, sums_before
from tyrebook.schema import CONDITIONS


def first_seen(values: DataFrame, group_cols: Sequence[str], large: bool = False) -> DataFrame:
    """Distinct values per group in first-seen order.

    ``values`` has the group columns, ``value`` and an orderable ``seq``; extra
    columns (such as a source tag) follow the kept spelling. Returns the group
    columns, the kept value, the extra columns and ``position`` from 1. Where ``large`` is set, a list may be
    too long for one task and is numbered in ranges.
    """
    extra = [c for c in values.columns if c not in (*group_cols, "value", "seq")]
    clean = (values.withColumn("value", strip_ws("value"))
             .filter(F.col("value").isNotNull() & (F.col("value") != ""))
             .withColumn("_fold", fold_case("value")))
    kept = (clean.groupBy(*group_cols, "_fold")
            .agg(F.min_by(F.struct("value", *extra), F.col("seq")).alias("k"),
                 F.min("seq").alias("seq")))
    if large:
        keys = list(group_cols)
        counted = sums_before(in_ranges(kept, keys, ["seq"]), keys, ["seq"], {"position": F.lit(1)})
        return counted.select(*keys, "k.*", (F.col("position") + 1).cast("long").alias("position"))
    w = Window.partitionBy(*group_cols).orderBy("seq")
    return kept.select(*group_cols, "k.*", F.row_number().over(w).cast("long").alias("position"))


def _seq(rank: int, key: Column) -> Column:
    return F.struct(F.lit(rank).alias("r"), key.cast("long").alias("k"))


def stock_vocabulary(stock: DataFrame, businesses: DataFrame,
                     seed_sizes: Sequence[str] = (),
                     seed_brands: Sequence[str] = ()) -> DataFrame:
    """Per tenant and field: sizes, brands, patterns, suppliers (newest lot first), then the given seeds."""
    lots = stock.filter(F.col("business_id").isNotNull())
    fields = (("size", "size"), ("brand", "brand"), ("pattern", "pattern_model"),
              ("supplier", "supplier"))
    own = lots.select("business_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in fields])).alias("e"),
        _seq(0, -F.col("id")).alias("seq")).select("business_id", "e.field", "e.value", "seq")
    seeds = [F.struct(F.lit("size").alias("field"), F.lit(v).alias("value"),
                      _seq(1, F.lit(i)).alias("seq")) for i, v in enumerate(seed_sizes)]
    seeds += [F.struct(F.lit("brand").alias("field"), F.lit(v).alias("value"),
                       _seq(1, F.lit(i)).alias("seq")) for i, v in enumerate(seed_brands)]
    values = own
    if seeds:
        tenants = businesses.select(F.col("id").alias("business_id")).unionByName(
            lots.select("business_id")).distinct()
        seeded = (tenants.select("business_id", F.explode(F.array(*seeds)).alias("e"))
                  .select("business_id", "e.field", "e.value", "e.seq"))
        values = own.unionByName(seeded)
    return first_seen(values, ["business_id", "field"]).select(
        "business_id", "field", "value", "position")


def customer_vocabulary(customers: DataFrame) -> DataFrame:
    """Per tenant: distinct customer names and phones, newest customer first."""
    c = customers.filter(F.col("business_id").isNotNull())
    values = c.select("business_id", F.explode(F.array(
        F.struct(F.lit("name").alias("field"), F.col("name").alias("value")),
        F.struct(F.lit("phone").alias("field"), F.col("phone").alias("value")))).alias("e"),
        (-F.col("id")).alias("seq")).select("business_id", "e.field", "e.value", "seq")
    return first_seen(values, ["business_id", "field"], large=True).select(
        "business_id", "field", "value", "position")


def search_vocabulary(stock: DataFrame) -> DataFrame:
    """Per tenant: one list of sizes, then brands, then patterns, deduplicated across all three."""
    lots = stock.filter(F.col("business_id").isNotNull())
    parts = (("size", "size", 0), ("brand", "brand", 1), ("pattern", "pattern_model", 2))
    values = lots.select("business_id", F.explode(F.array(*[
        F.struct(F.col(c).alias("value"), F.lit(src).alias("source"),
                 _seq(r, -F.col("id")).alias("seq")) for src, c, r in parts])).alias("e")
    ).select("business_id", "e.value", "e.source", "e.seq")
    return first_seen(values, ["business_id"]).select("business_id", "value", "source", "position")


def suggestion_lists(businesses: DataFrame, stock: DataFrame, customers: DataFrame,
                     seed_sizes: Sequence[str] = (), seed_brands: Sequence[str] = ()) -> DataFrame:
    """Two lists per business without repeats: ``checkout`` and ``customer``.

    Checkout suggests sizes, brands and patterns of the business's lots, newest first, the given sizes
    and brands after its own, and then the conditions; customer suggests names, then phones.
    """
    own = businesses.select(F.col("id").alias("business_id"))

    def entries(name: str, columns: dict[str, int]) -> Column:
        return F.array(*[F.struct(F.lit(name).alias("list"), F.col(c).alias("value"), _place(rank, 0, -F.col("id")))
                         for c, rank in columns.items()])

    given = [("checkout", v, _place(rank, 1, F.lit(i)))
             for rank, values in enumerate((seed_sizes, seed_brands, (), CONDITIONS)) for i, v in enumerate(values)]
    parts = [stock.select("business_id", F.inline(entries("checkout", {"size": 0, "brand": 1, "pattern_model": 2}))),
             customers.select("business_id", F.inline(entries("customer", {"name": 0, "phone": 1})))]
    values = parts[0].unionByName(parts[1]).join(own, "business_id", "left_semi").unionByName(
        own.select("business_id", F.inline(F.array(*[
            F.struct(F.lit(name).alias("list"), F.lit(v).alias("value"), place) for name, v, place in given]))))
    return first_seen(values, ["business_id", "list"], large=True)


def _place(rank: int, given: int, key: Column) -> Column:
    return F.struct(F.lit(rank).alias("r"), F.lit(given).alias("g"), key.cast("long").alias("k")).alias("seq")


def distinct_first_seen(customers: DataFrame, column: str = "vehicle_type") -> DataFrame:
    """Per tenant: distinct values of one customer column in id order of first appearance."""
    values = (customers.filter(F.col("business_id").isNotNull())
              .select("business_id", F.col(column).alias("value"), F.col("id").alias("seq")))
    return first_seen(values, ["business_id"]).select("business_id", "value", "position")

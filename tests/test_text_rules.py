"""Worked examples of money texts, suggestion lists and case folding; all values are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tyrebook.functions.money import rewrite_ngn_text
from tyrebook.functions.text import fold_case
from tyrebook.operators import vocabulary


@pytest.mark.parametrize(("text", "want"), [
    ("Cash NGN 1,200.50; POS NGN 800", "Cash ₦1,200; POS ₦800"),
    ("Paid NGN 1,200, balance", "Paid ₦1,200, balance"),
    ("NGN , later", "NGN , later"),
    ("NGN 1234567.51", "₦1,234,568"),
    ("", ""),
    (None, None),
])
def test_money_text(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(rewrite_ngn_text("t")).first()[0] == want


@pytest.mark.parametrize(("text", "want"), [("Straße", "strasse"), ("STRAẞE", "strasse"), ("ı", "ı"), ("I", "i"), ("ÉÀ", "éà")])
def test_case_folding(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(fold_case("t")).first()[0] == want


def lists(df, *by):
    found = {}
    for r in df.orderBy("position").collect():
        found.setdefault(tuple(r[c] for c in by), []).append(r["value"])
    return found


def test_vocabularies(spark):
    stock = spark.createDataFrame([
        (1, 1, "205 R16", "Velt", None, "S"), (2, 1, " 205 r16", "VELT", "grip", ""), (3, 1, "velt", "Nord", "Grip", "s"), (4, None, "x", "x", "x", "x"),
    ], "id long, business_id long, size string, brand string, pattern_model string, supplier string")
    owners = spark.createDataFrame([(1,), (2,)], "id long")
    found = lists(vocabulary.stock_vocabulary(stock, owners, ["205 R16", "175 R13"], ["nord"]), "business_id", "field")
    assert found == {(1, "size"): ["velt", "205 r16", "175 R13"], (1, "brand"): ["Nord", "VELT"], (1, "pattern"): ["Grip"],
                     (1, "supplier"): ["s"], (2, "size"): ["205 R16", "175 R13"], (2, "brand"): ["nord"]}
    assert lists(vocabulary.search_vocabulary(stock), "business_id") == {(1,): ["velt", "205 r16", "Nord", "Grip"]}
    people = stock.select("id", "business_id", F.col("brand").alias("name"), F.col("size").alias("phone"))
    assert lists(vocabulary.customer_vocabulary(people), "business_id", "field") == {(1, "name"): ["Nord", "VELT"], (1, "phone"): ["velt", "205 r16"]}

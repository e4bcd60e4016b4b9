"""Stock intake: validate raw lot submissions and append accepted lots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.money import parse_price
from tyrebook.functions.text import is_blank, strip_or_empty, strip_ws
from tyrebook.operators.changes import Changes
from tyrebook.operators.ids import assign_ids, next_id
from tyrebook.schema import CONDITIONS
from tyrebook.session import keep
from tyrebook.sources.feeds import distinct_requests

LOT_COLUMNS = ("size", "brand", "pattern_model", "condition", "quantity", "buying_price",
               "selling_price", "supplier", "date_added")


def validate_intake(intake: DataFrame) -> DataFrame:
    """One row per request: request_id, business_id, submitted_at, reason and the cleaned lot."""
    buy, buy_ok = parse_price("buying_price")
    sell, sell_ok = parse_price("selling_price")
    r = distinct_requests(intake).select(
        "request_id", "business_id", "submitted_at",
        strip_or_empty("size").alias("size"), strip_or_empty("brand").alias("brand"),
        strip_or_empty("pattern_model").alias("pattern_model"),
        strip_ws("condition").alias("condition"), "quantity",
        buy.alias("buying_price"), buy_ok.alias("_buy_ok"),
        sell.alias("selling_price"), sell_ok.alias("_sell_ok"),
        strip_or_empty("supplier").alias("supplier"),
        F.coalesce("date_added", F.to_date("submitted_at")).alias("date_added"),
        is_blank("size").alias("_no_size"), is_blank("brand").alias("_no_brand"))
    reason = (F.when(F.col("_no_size") | F.col("_no_brand"), "missing_size_or_brand")
              .when(~(F.col("_buy_ok") & F.col("_sell_ok")), "invalid_price")
              .when(F.col("selling_price") < F.col("buying_price"), "selling_below_buying")
              .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "invalid_quantity")
              .when(~F.coalesce(F.col("condition").isin(*CONDITIONS), F.lit(False)),
                    "unknown_condition"))
    return r.withColumn("reason", reason).drop("_buy_ok", "_sell_ok", "_no_size", "_no_brand")


@dataclass
class Intake:
    decisions: DataFrame   # the per-request report
    stock: DataFrame       # the new stock table
    new_lots: DataFrame
    changes: dict[str, Changes]


def receive_stock(intake: DataFrame, stock: DataFrame, save=keep) -> Intake:
    """Validates raw lots and gives ids to accepted ones; ``save`` keeps the checked requests."""
    checked = save("checked", lambda: validate_intake(intake))
    accepted = F.col("reason").isNull()
    new_lots = save("added/stock", lambda: assign_ids(
        checked.filter(accepted).select("request_id", "business_id", *LOT_COLUMNS),
        ["business_id", "request_id"], next_id(stock), "id").select(*stock.columns))
    decisions = checked.select("request_id", "business_id", accepted.alias("accepted"), "reason",
                               *[F.when(accepted, F.col(c)).alias(c) for c in LOT_COLUMNS])
    changes = Changes(added=new_lots)
    return Intake(decisions, changes.apply(stock), new_lots, {"stock": changes})

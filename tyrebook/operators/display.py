"""The money in a report, rendered for reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tyrebook.functions.money import rewrite_ngn_text, whole_naira

# Texts in which reports write amounts.
MONEY_TEXTS = ("items_sold", "payment_methods_used", "payment_history_summary")


def display_money(report: DataFrame, row_id: str) -> DataFrame:
    """(row_id, column_name, display) for every amount and money text of a report, whatever its columns.

    Decimal columns are amounts and read as whole naira, NULL as ₦0. Amounts inside the money texts are
    rewritten likewise; a NULL text stays NULL.
    """
    shown = []
    for field in report.schema.fields:
        if isinstance(field.dataType, T.DecimalType):
            shown.append((field.name, whole_naira(field.name)))
        elif field.name in MONEY_TEXTS:
            shown.append((field.name, rewrite_ngn_text(field.name)))
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), text.alias("display")) for name, text in shown])
    return report.select(F.col(row_id).alias("row_id"), F.inline(pairs))

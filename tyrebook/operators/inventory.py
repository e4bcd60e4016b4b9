"""Stock reports: lists, catalogue, searches, low stock, valuation and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.text import (
    like_escape, null_as_empty, or_default, title_runs)
from tyrebook.schema import DEFAULT_BUSINESS_NAME, DEFAULT_RECEIPT_FOOTER, LOW_STOCK_DEFAULT

STOCK_COLUMNS = ("business_id", "id", "size", "brand", "pattern_model", "condition", "quantity",
                 "buying_price", "selling_price", "supplier", "date_added")
CATALOGUE_ORDER = ("brand", "pattern_model", "size", "id")


def tenant_lots(stock: DataFrame) -> DataFrame:
    """Lots that belong to a tenant; rows older than multi-tenancy are left out."""
    return stock.filter(F.col("business_id").isNotNull())


def _stock_row(pattern_as_empty: bool) -> list[Column]:
    cols = [F.col(c) for c in STOCK_COLUMNS]
    if pattern_as_empty:
        cols[4] = null_as_empty("pattern_model").alias("pattern_model")
    return cols


def stock_list(stock: DataFrame) -> DataFrame:
    """Every lot of every tenant, sold-out ones included, newest first."""
    return (tenant_lots(stock).select(*_stock_row(True))
            .orderBy(F.col("business_id"), F.col("id").desc()))


def sellable_stock(stock: DataFrame, available_only: bool = True) -> DataFrame:
    """Catalogue of lots in brand, pattern, size order; optionally only those in stock."""
    lots = tenant_lots(stock)
    if available_only:
        lots = lots.filter(F.col("quantity") > 0)
    return lots.select(*_stock_row(False)).orderBy("business_id", *CATALOGUE_ORDER)


def settings_per_tenant(settings: DataFrame) -> DataFrame:
    """One settings row per tenant (the smallest id wins if a tenant has several)."""
    keep = [c for c in settings.columns if c not in ("business_id",)]
    return (settings.filter(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.min_by(F.struct(*keep), F.col("id")).alias("s"))
            .select("business_id", "s.*"))


def effective_threshold(level) -> Column:
    """Low-stock threshold a tenant works with: NULL or 0 gives 5, negative gives 1."""
    level = F.col(level) if isinstance(level, str) else level
    return (F.when(level.isNull() | (level == 0), F.lit(LOW_STOCK_DEFAULT))
            .when(level < 0, F.lit(1)).otherwise(level)).cast("long")


def effective_settings(businesses: DataFrame, settings: DataFrame,
                       default_name: str = DEFAULT_BUSINESS_NAME) -> DataFrame:
    """Each business's settings with defaults applied."""
    s = settings_per_tenant(settings).select(
        "business_id", F.lit(True).alias("has_settings"),
        F.col("business_name").alias("s_name"), F.col("business_phone").alias("s_phone"),
        F.col("business_address").alias("s_address"),
        F.col("low_stock_alert_level").alias("s_level"),
        F.col("receipt_footer").alias("s_footer"))
    b = businesses.select(F.col("id").alias("business_id"), F.col("country").alias("b_country"))
    j = b.join(s, "business_id", "left")
    has = F.coalesce(F.col("has_settings"), F.lit(False))
    return j.select(
        "business_id",
        or_default("s_name", default_name).alias("business_name"),
        or_default("s_phone", "").alias("business_phone"),
        or_default("s_address", "").alias("business_address"),
        F.when(has, or_default("b_country", "")).otherwise(F.lit("")).alias("country"),
        effective_threshold("s_level").alias("low_stock_alert_level"),
        or_default("s_footer", DEFAULT_RECEIPT_FOOTER).alias("receipt_footer"))


def tenant_thresholds(settings: DataFrame, stored: bool = False) -> DataFrame:
    """(business_id, threshold) for tenants with a settings row.

    The working threshold maps NULL or 0 to 5 and negatives to 1; the stored
    one, used by the platform overview, only maps NULL to 5.
    """
    s = settings_per_tenant(settings)
    level = F.col("low_stock_alert_level")
    th = F.coalesce(level, F.lit(LOW_STOCK_DEFAULT)).cast("long") if stored else effective_threshold(level)
    return s.select("business_id", th.alias("threshold"))


def low_stock(stock: DataFrame, settings: DataFrame) -> DataFrame:
    """Lots at or below their tenant's threshold, with the retail value left."""
    th = tenant_thresholds(settings)
    lots = tenant_lots(stock).join(th, "business_id", "left")
    limit = F.coalesce(F.col("threshold"), F.lit(LOW_STOCK_DEFAULT))
    return (lots.filter(F.col("quantity") <= limit)
            .select("business_id", "id", "size", "brand", "pattern_model", "condition",
                    F.col("quantity").alias("quantity_left"), "buying_price", "selling_price",
                    (F.col("quantity") * F.col("selling_price")).cast("decimal(18,2)")
                    .alias("total_stock_value"),
                    "date_added")
            .orderBy("quantity_left", "brand", "pattern_model", "size", "id"))


def _search_term(term: str | None) -> str | None:
    if term is None:
        return None
    t = term.strip()
    return None if t == "" or t == "Any" else t


def search_stock(stock: DataFrame, size: str | None = None, brand: str | None = None,
                 pattern: str | None = None, supplier: str | None = None,
                 condition: str | None = None, case_sensitive: bool = False) -> DataFrame:
    """Lots matching every non-blank term: LIKE substrings plus an exact condition.

    '%' and '_' in a term are wildcards and a backslash is literal; a NULL
    field never matches a term. Blank terms and 'Any' are skipped.
    """
    lots = tenant_lots(stock)
    for field, term in (("size", size), ("brand", brand), ("pattern_model", pattern),
                        ("supplier", supplier)):
        t = _search_term(term)
        if t is None:
            continue
        if case_sensitive:
            lots = lots.filter(F.col(field).like(like_escape(t)))
        else:
            lots = lots.filter(F.lower(F.col(field)).like(like_escape(t.lower())))
    c = _search_term(condition)
    if c is not None:
        lots = lots.filter(F.col("condition") == c)
    return lots.select(*_stock_row(True)).orderBy(F.col("id").desc())


def quick_search_term(term: str | None) -> str:
    """Checkout search term: trimmed, lower-cased, with every 'id ' removed."""
    return (term or "").strip().lower().replace("id ", "")


def quick_search_stock(stock: DataFrame, term: str | None) -> DataFrame:
    """In-stock lots whose 'id brand pattern size condition' text contains the term literally."""
    t = quick_search_term(term)
    lots = tenant_lots(stock).filter(F.col("quantity") > 0)
    if t:
        text = F.lower(F.concat_ws(" ", *[null_as_empty(F.col(c).cast("string")) for c in
                                          ("id", "brand", "pattern_model", "size", "condition")]))
        lots = lots.filter(text.contains(t))
    return lots.select(*_stock_row(False)).orderBy(*CATALOGUE_ORDER)


def stock_valuation(stock: DataFrame) -> DataFrame:
    """Per lot: unit margin, cost of the units left and their retail value."""
    return tenant_lots(stock).select(
        "business_id", "id",
        (F.col("selling_price") - F.col("buying_price")).cast("decimal(18,2)").alias("unit_margin"),
        (F.col("buying_price") * F.col("quantity")).cast("decimal(18,2)").alias("total_cost"),
        (F.col("selling_price") * F.col("quantity")).cast("decimal(18,2)").alias("total_value"))


def stock_labels(stock: DataFrame) -> DataFrame:
    """'ID {id} | {Brand} | {PATTERN} | {SIZE} | {Condition} | {qty} left' per lot."""
    label = F.concat(
        F.lit("ID "), F.col("id").cast("string"), F.lit(" | "), title_runs("brand"), F.lit(" | "),
        F.upper(null_as_empty("pattern_model")), F.lit(" | "), F.upper(F.col("size")), F.lit(" | "),
        title_runs("condition"), F.lit(" | "), F.col("quantity").cast("string"), F.lit(" left"))
    return tenant_lots(stock).select("business_id", "id", label.alias("label"))


def stock_by_business(stock: DataFrame, settings: DataFrame) -> DataFrame:
    """Per tenant: lots, units and lots at or under the stored threshold.

    Lots are first counted per (tenant, quantity), which shrinks the hot
    tenants before the threshold join and the final grouping.
    """
    per_qty = (tenant_lots(stock).groupBy("business_id", "quantity")
               .agg(F.count(F.lit(1)).alias("lots")))
    th = tenant_thresholds(settings, stored=True)
    limit = F.coalesce(F.col("threshold"), F.lit(LOW_STOCK_DEFAULT))
    return (per_qty.join(th, "business_id", "left")
            .groupBy("business_id")
            .agg(F.sum("lots").cast("long").alias("inventory_items"),
                 F.sum(F.col("quantity") * F.col("lots")).cast("long").alias("units_in_stock"),
                 F.sum(F.when(F.col("quantity") <= limit, F.col("lots")).otherwise(0))
                 .cast("long").alias("low_stock_items")))

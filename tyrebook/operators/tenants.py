"""Tenant administration: registration, settings, status, clearing and deletion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tyrebook.functions.text import empty_as_null, strip_or_empty, strip_ws
from tyrebook.operators.backfill import adopt_orphans
from tyrebook.operators.changes import Changes
from tyrebook.operators.ids import assign_ids, next_id
from tyrebook.schema import (BUSINESS_ACTIVE, DEFAULT_BUSINESS_NAME, DEFAULT_RECEIPT_FOOTER,
                             LOW_STOCK_DEFAULT)
from tyrebook.sources.feeds import distinct_requests

CONTACT_FIELDS = ("business_name", "owner_name", "email", "phone", "country")
TRADING_TABLES = ("stock", "customers", "invoices", "sale_items", "payments")


def normal_email(c) -> F.Column:
    return F.lower(strip_or_empty(c))


def cleaned_signups(signups: DataFrame) -> DataFrame:
    """Trimmed contact fields (email lower-cased), a completeness flag and an email check."""
    s = signups.select(
        "request_id", "accepted_terms", "submitted_at",
        strip_or_empty("business_name").alias("business_name"),
        strip_or_empty("owner_name").alias("owner_name"), normal_email("email").alias("email"),
        strip_or_empty("phone").alias("phone"), strip_or_empty("country").alias("country"))
    complete = F.lit(True)
    for f in CONTACT_FIELDS:
        complete = complete & (F.col(f) != "")
    return s.withColumn("complete", complete).withColumn(
        "email_ok", F.col("email").contains("@") & F.col("email").contains("."))


@dataclass
class Onboarding:
    decisions: DataFrame
    businesses: DataFrame
    users: DataFrame
    business_settings: DataFrame
    adopted: dict[str, Changes] | None   # what the first account takes over


def onboard_businesses(signups: DataFrame, tables: dict[str, DataFrame]) -> Onboarding:
    """Register businesses from signups in request order; reject emails already in use."""
    s = cleaned_signups(distinct_requests(signups))
    taken = tables["users"].select(normal_email("email").alias("email")).distinct() \
        .withColumn("_taken", F.lit(True))
    s = s.join(taken, "email", "left")
    static = (F.when(~F.col("complete"), "missing_fields")
              .when(~F.col("email_ok"), "invalid_email")
              .when(~F.coalesce(F.col("accepted_terms"), F.lit(False)), "terms_not_accepted")
              .when(F.coalesce(F.col("_taken"), F.lit(False)), "email_taken"))
    s = s.withColumn("_static", static)
    w = Window.partitionBy("email").orderBy("request_id")
    rank = F.sum(F.col("_static").isNull().cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    s = s.withColumn("reason", F.when(F.col("_static").isNotNull(), F.col("_static"))
                     .when(F.coalesce(rank, F.lit(0)) > 0, "email_taken"))
    ok = F.col("reason").isNull()
    decisions = s.select("request_id", ok.alias("accepted"), "reason",
                         *[F.when(ok, F.col(f)).alias(f) for f in CONTACT_FIELDS])
    acc = assign_ids(s.filter(ok), ["request_id"], next_id(tables["businesses"]), "business_id")
    acc = assign_ids(acc, ["request_id"], next_id(tables["users"]), "user_id")
    b = tables["businesses"]
    new_b = acc.select(F.col("business_id").alias("id"), "business_name",
                       F.col("owner_name").alias("owner_full_name"), "email", "phone", "country",
                       F.lit(BUSINESS_ACTIVE).alias("status"),
                       F.col("submitted_at").alias("created_at"))
    new_u = acc.select(F.col("user_id").alias("id"), "business_id",
                       F.col("owner_name").alias("full_name"), "email", "phone",
                       F.col("submitted_at").alias("created_at"))
    new_s = acc.select(F.col("business_id").alias("id"), "business_id", "business_name",
                       F.col("phone").alias("business_phone"), F.lit("").alias("business_address"),
                       F.lit(LOW_STOCK_DEFAULT).cast("long").alias("low_stock_alert_level"),
                       F.lit(DEFAULT_RECEIPT_FOOTER).alias("receipt_footer"))
    settings = tables["business_settings"]
    adopted = None
    if tables["users"].isEmpty():
        first = acc.agg(F.min_by("business_id", "request_id").alias("b")).first()["b"]
        if first is not None:
            adopted, _ = adopt_orphans(tables, int(first))
            settings = adopted["business_settings"].apply(settings)
    return Onboarding(decisions, b.unionByName(new_b.select(*b.columns)),
                      tables["users"].unionByName(new_u.select(*tables["users"].columns)),
                      settings.unionByName(new_s.select(*settings.columns)), adopted)


@dataclass
class SettingsChange:
    decisions: DataFrame
    business_settings: DataFrame
    businesses: DataFrame


def _last_per_tenant(requests: DataFrame) -> DataFrame:
    if "request_id" not in requests.columns:
        return requests
    w = Window.partitionBy("business_id").orderBy(F.col("request_id").desc())
    return requests.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def save_settings(requests: DataFrame, businesses: DataFrame, settings: DataFrame,
                  default_name: str = DEFAULT_BUSINESS_NAME) -> SettingsChange:
    """Replace tenants' settings rows and copy name, phone and country onto the business.

    Every request gets a decision; of a tenant's accepted ones the last by ``request_id`` takes effect.
    """
    r = requests
    reason = (F.when(F.coalesce(strip_ws("country"), F.lit("")) == "", "missing_country")
              .when(F.col("low_stock_alert_level").isNull() | (F.col("low_stock_alert_level") < 1),
                    "invalid_threshold"))
    r = r.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    name = F.coalesce(empty_as_null(strip_ws("business_name")), F.lit(default_name))
    footer = F.coalesce(empty_as_null(strip_ws("receipt_footer")), F.lit(DEFAULT_RECEIPT_FOOTER))
    new = r.select(*[c for c in r.columns if c == "request_id"], "business_id", ok.alias("accepted"), "reason",
                   F.when(ok, name).alias("business_name"),
                   F.when(ok, strip_or_empty("business_phone")).alias("business_phone"),
                   F.when(ok, strip_or_empty("business_address")).alias("business_address"),
                   F.when(ok, F.col("low_stock_alert_level").cast("long")).alias("low_stock_alert_level"),
                   F.when(ok, footer).alias("receipt_footer"),
                   F.when(ok, strip_or_empty("country")).alias("_country"))
    acc = _last_per_tenant(new.filter("accepted"))
    rows = acc.select(F.col("business_id").alias("id"), "business_id", "business_name",
                      "business_phone", "business_address", "low_stock_alert_level", "receipt_footer")
    kept = settings.join(acc.select("business_id"), "business_id", "left_anti")
    new_settings = kept.unionByName(rows.select(*settings.columns))
    upd = acc.select(F.col("business_id").alias("id"), F.col("business_name").alias("_n"),
                     F.col("business_phone").alias("_p"), F.col("_country").alias("_c"))
    bj = businesses.join(upd, "id", "left")
    swap = {"business_name": "_n", "phone": "_p", "country": "_c"}
    new_b = bj.select(*[F.when(F.col("_n").isNotNull(), F.col(swap[c])).otherwise(F.col(c)).alias(c)
                        if c in swap else F.col(c) for c in businesses.columns])
    return SettingsChange(new.drop("_country"), new_settings, new_b)


def set_business_status(requests: DataFrame, businesses: DataFrame) -> DataFrame:
    """The businesses table with each requested tenant's new status; unknown ids change nothing."""
    r = _last_per_tenant(requests).select(F.col("business_id").alias("id"),
                                          F.col("status").alias("_new"), F.lit(True).alias("_hit"))
    j = businesses.join(r, "id", "left")
    return j.select(*[F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("status")).alias("status")
                      if c == "status" else F.col(c) for c in businesses.columns])


def _remove_tenants(df: DataFrame, tenants: DataFrame, key: str, name: str):
    t = tenants.select(F.col("business_id").alias(key)).distinct().withColumn("_gone", F.lit(True))
    flagged = df.join(t, key, "left")
    gone = F.coalesce(F.col("_gone"), F.lit(False))
    kept = flagged.filter(~gone).select(*df.columns)
    report = flagged.agg(F.sum((~gone).cast("long")).alias("rows_kept"),
                         F.sum(gone.cast("long")).alias("rows_removed")).select(
        F.lit(name).alias("table_name"), F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"),
        F.coalesce("rows_removed", F.lit(0)).cast("long").alias("rows_removed"))
    return kept, report


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clear_business_data(tables: dict[str, DataFrame], tenants: DataFrame):
    """Remove chosen tenants' trading rows; accounts, users and settings stay.

    ``tenants`` has a business_id column. Returns (changed tables, report).
    """
    out, reports = {}, []
    for name in TRADING_TABLES:
        out[name], rep = _remove_tenants(tables[name], tenants, "business_id", name)
        reports.append(rep)
    return out, _union(reports)


def delete_businesses(tables: dict[str, DataFrame], tenants: DataFrame):
    """Remove chosen tenants entirely: trading rows, settings, users and the business row."""
    out, reports = {}, []
    for name in ("businesses", "users", "business_settings", *TRADING_TABLES):
        key = "id" if name == "businesses" else "business_id"
        out[name], rep = _remove_tenants(tables[name], tenants, key, name)
        reports.append(rep)
    return out, _union(reports)

"""Regular-customer directory and checkout lookups by phone and by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.text import fold_case, is_blank, strip_ws
from tyrebook.schema import REGULAR

DETAIL_COLUMNS = ("name", "phone", "address", "vehicle_type", "notes")


def regular_customers(customers: DataFrame) -> DataFrame:
    """The regular customers of all tenants in name order (binary), then id."""
    return (customers.filter(F.col("business_id").isNotNull() & (F.col("customer_type") == REGULAR))
            .select("business_id", "id", *DETAIL_COLUMNS)
            .orderBy("name", "id"))


def customers_by_phone(customers: DataFrame) -> DataFrame:
    """(business_id, phone, customer_id, matches): highest-id regular customer per exact phone."""
    return (customers.filter(F.col("business_id").isNotNull() & (F.col("customer_type") == REGULAR)
                             & F.col("phone").isNotNull())
            .groupBy("business_id", "phone")
            .agg(F.max("id").alias("customer_id"), F.count(F.lit(1)).alias("matches")))


def match_customer_by_phone(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """For each distinct (tenant, trimmed phone) given at checkout, the customer it belongs to."""
    lookups = (requests.filter(~is_blank("phone"))
               .select("business_id", strip_ws("phone").alias("phone")).distinct())
    return (lookups.join(customers_by_phone(customers), ["business_id", "phone"], "left")
            .select("business_id", "phone", "customer_id",
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))


def match_customer_by_name(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """For each name typed for a regular customer, the tenant's customer with that name.

    Names compare trimmed and case-folded; the first by name (binary), then
    smallest id, wins.
    """
    lookups = (requests.filter((F.col("customer_type") == REGULAR) & ~is_blank("customer_name"))
               .select("business_id", F.col("customer_name").alias("lookup_name")).distinct()
               .withColumn("_key", fold_case(strip_ws("lookup_name"))))
    winners = (customers.filter(F.col("business_id").isNotNull() & (F.col("customer_type") == REGULAR))
               .withColumn("_key", fold_case(strip_ws("name")))
               .groupBy("business_id", "_key")
               .agg(F.min_by(F.struct(F.col("id").alias("customer_id"), *DETAIL_COLUMNS),
                             F.struct("name", "id")).alias("w")))
    return (lookups.join(winners, ["business_id", "_key"], "left")
            .select("business_id", "lookup_name", "w.customer_id",
                    *[F.col(f"w.{c}").alias(c) for c in DETAIL_COLUMNS]))

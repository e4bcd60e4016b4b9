"""Declared schemas of the ledger tables and the request feeds.

Money is DECIMAL(18,2) naira, business dates are DATE and instants are
TIMESTAMP_NTZ. Columns that older copies of a table may lack carry the
default they receive when added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
LONG = T.LongType()
TEXT = T.StringType()
DATE = T.DateType()
INSTANT = T.TimestampNTZType()
FLAG = T.BooleanType()

ACTIVE = "Active"
CANCELLED = "Cancelled"
BUSINESS_ACTIVE = "active"
BUSINESS_SUSPENDED = "suspended"
WALK_IN = "Walk-in Customer"
REGULAR = "Regular Customer"
# Payment methods a request may name, exactly as spelled.
PAYMENT_METHODS = ("Cash", "POS", "Bank Transfer", "Credit", "Other")
# Lot conditions, exactly as spelled.
CONDITIONS = ("New", "Used", "Retread")
LOW_STOCK_DEFAULT = 5
DEFAULT_BUSINESS_NAME = "Tyre Business"
DEFAULT_RECEIPT_FOOTER = "Thank you for your business."


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    default: object = None


def _cols(*spec) -> tuple[Column, ...]:
    return tuple(Column(*s) for s in spec)


LEDGER_COLUMNS: dict[str, tuple[Column, ...]] = {
    "businesses": _cols(
        ("id", LONG), ("business_name", TEXT), ("owner_full_name", TEXT), ("email", TEXT),
        ("phone", TEXT), ("country", TEXT), ("status", TEXT, BUSINESS_ACTIVE),
        ("created_at", INSTANT)),
    "users": _cols(
        ("id", LONG), ("business_id", LONG), ("full_name", TEXT), ("email", TEXT),
        ("phone", TEXT), ("created_at", INSTANT)),
    "business_settings": _cols(
        ("id", LONG), ("business_id", LONG), ("business_name", TEXT), ("business_phone", TEXT),
        ("business_address", TEXT), ("low_stock_alert_level", LONG), ("receipt_footer", TEXT)),
    "stock": _cols(
        ("id", LONG), ("business_id", LONG), ("size", TEXT), ("brand", TEXT),
        ("pattern_model", TEXT), ("condition", TEXT), ("quantity", LONG),
        ("buying_price", MONEY), ("selling_price", MONEY), ("supplier", TEXT),
        ("date_added", DATE)),
    "customers": _cols(
        ("id", LONG), ("business_id", LONG), ("customer_type", TEXT), ("name", TEXT),
        ("phone", TEXT), ("address", TEXT), ("vehicle_type", TEXT), ("notes", TEXT),
        ("created_at", INSTANT)),
    "invoices": _cols(
        ("id", LONG), ("business_id", LONG), ("invoice_number", TEXT), ("customer_id", LONG),
        ("customer_type", TEXT), ("customer_name", TEXT), ("phone", TEXT),
        ("total_quantity", LONG), ("total_amount", MONEY), ("total_cost", MONEY),
        ("total_profit", MONEY), ("payment_method", TEXT), ("amount_paid", MONEY),
        ("balance", MONEY), ("payment_status", TEXT), ("sale_date", DATE),
        ("created_at", INSTANT), ("stock_id", LONG), ("size", TEXT), ("brand", TEXT),
        ("pattern_model", TEXT), ("condition", TEXT), ("quantity_sold", LONG),
        ("selling_price", MONEY), ("buying_price", MONEY), ("profit", MONEY),
        ("address", TEXT), ("vehicle_type", TEXT), ("customer_notes", TEXT),
        ("promised_payment_date", DATE), ("follow_up_note", TEXT),
        ("sale_status", TEXT, ACTIVE), ("cancellation_reason", TEXT),
        ("cancelled_at", INSTANT)),
    "sale_items": _cols(
        ("id", LONG), ("business_id", LONG), ("sale_id", LONG), ("stock_id", LONG),
        ("size", TEXT), ("brand", TEXT), ("pattern_model", TEXT), ("condition", TEXT),
        ("quantity_sold", LONG), ("selling_price", MONEY), ("buying_price", MONEY),
        ("line_total", MONEY), ("line_cost", MONEY), ("line_profit", MONEY),
        ("item_status", TEXT, ACTIVE)),
    "payments": _cols(
        ("id", LONG), ("business_id", LONG), ("sale_id", LONG), ("payment_date", DATE),
        ("payment_method", TEXT), ("amount_paid", MONEY), ("payment_note", TEXT),
        ("created_at", INSTANT), ("payment_status", TEXT, ACTIVE), ("cancelled_at", INSTANT)),
}

LEDGER_TABLES: tuple[str, ...] = tuple(LEDGER_COLUMNS)


def ledger_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c.name, c.dtype, True) for c in LEDGER_COLUMNS[table]])


SALE_LINE = T.StructType([
    T.StructField("line_no", LONG), T.StructField("stock_id", LONG),
    T.StructField("quantity_sold", LONG), T.StructField("selling_price", MONEY)])
SALE_PAYMENT = T.StructType([
    T.StructField("line_no", LONG), T.StructField("payment_date", DATE),
    T.StructField("payment_method", TEXT), T.StructField("amount_paid", MONEY),
    T.StructField("payment_note", TEXT)])

FEED_SCHEMAS: dict[str, T.StructType] = {
    "stock_intake": T.StructType([
        T.StructField("request_id", LONG), T.StructField("business_id", LONG),
        T.StructField("size", TEXT), T.StructField("brand", TEXT),
        T.StructField("pattern_model", TEXT), T.StructField("condition", TEXT),
        T.StructField("quantity", LONG), T.StructField("buying_price", TEXT),
        T.StructField("selling_price", TEXT), T.StructField("supplier", TEXT),
        T.StructField("date_added", DATE), T.StructField("submitted_at", INSTANT)]),
    "sale_requests": T.StructType([
        T.StructField("request_id", LONG), T.StructField("business_id", LONG),
        T.StructField("customer_type", TEXT), T.StructField("customer_name", TEXT),
        T.StructField("phone", TEXT), T.StructField("address", TEXT),
        T.StructField("vehicle_type", TEXT), T.StructField("notes", TEXT),
        T.StructField("promised_payment_date", DATE), T.StructField("follow_up_note", TEXT),
        T.StructField("sale_date", DATE), T.StructField("confirm_overpayment", FLAG),
        T.StructField("lines", T.ArrayType(SALE_LINE)),
        T.StructField("payments", T.ArrayType(SALE_PAYMENT)),
        T.StructField("submitted_at", INSTANT)]),
    "ledger_requests": T.StructType([
        T.StructField("request_id", LONG), T.StructField("business_id", LONG),
        T.StructField("action", TEXT), T.StructField("target_id", LONG),
        T.StructField("payment_date", DATE), T.StructField("payment_method", TEXT),
        T.StructField("amount_paid", MONEY), T.StructField("payment_note", TEXT),
        T.StructField("cancellation_reason", TEXT), T.StructField("submitted_at", INSTANT)]),
    "signups": T.StructType([
        T.StructField("request_id", LONG), T.StructField("business_name", TEXT),
        T.StructField("owner_name", TEXT), T.StructField("email", TEXT),
        T.StructField("phone", TEXT), T.StructField("country", TEXT),
        T.StructField("accepted_terms", FLAG), T.StructField("submitted_at", INSTANT)]),
}

REJECT_SCHEMA = T.StructType([
    T.StructField("request_id", LONG), T.StructField("reason", TEXT)])

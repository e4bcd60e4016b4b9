"""Money expressions: parsing typed prices and rendering whole naira."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tyrebook.functions.text import col_, strip_ws
from tyrebook.schema import MONEY

NAIRA = "₦"
# An amount after 'NGN': digits, groups of three after commas, decimals. A comma that ends a clause stays.
NGN_AMOUNT = r"NGN\s+(\d+(?:,\d{3}(?!\d))*(?:\.\d+)?)"
# A cleaned price: ASCII digits (at most 16 before the point) and an optional fraction.
_PRICE_TEXT = r"\A[0-9]{1,16}(\.[0-9]+)?\z"


def as_money(c) -> Column:
    return col_(c).cast(MONEY)


def money_text(c) -> Column:
    """Exactly two decimals, no separators: 1234567.50."""
    return as_money(c).cast("string")


def cleaned_price_text(c) -> Column:
    """Trimmed price text with the currency marks, commas and spaces removed."""
    t = strip_ws(c)
    for token in (NAIRA, "NGN", "ngn", ",", " "):
        t = F.replace(t, F.lit(token), F.lit(""))
    return t


def parse_price(c) -> tuple[Column, Column]:
    """(amount, valid) for typed price text.

    NULL or blank reads 0 and is valid. Otherwise the currency marks, commas
    and spaces are removed and what is left must be digits with an optional
    fraction; the amount is rounded half up to cents.
    """
    raw = col_(c)
    blank = raw.isNull() | (strip_ws(raw) == "")
    cleaned = cleaned_price_text(raw)
    shaped = cleaned.rlike(_PRICE_TEXT)
    whole = F.regexp_extract(cleaned, r"\A([0-9]+)", 1)
    frac = F.rpad(F.coalesce(F.regexp_extract(cleaned, r"\.([0-9]+)\z", 1), F.lit("")), 3, "0")
    three_places = F.concat(whole, F.lit("."), F.substring(frac, 1, 3)).try_cast("decimal(19,3)")
    parsed = F.when(shaped, F.round(three_places, 2).try_cast(MONEY))
    amount = F.when(blank, F.lit(0).cast(MONEY)).otherwise(parsed)
    valid = blank | parsed.isNotNull()
    return amount, valid


def whole_naira(c) -> Column:
    """'₦' + amount rounded half to even, with comma thousands separators; NULL reads ₦0."""
    rounded = F.bround(F.coalesce(col_(c).cast("decimal(38,2)"), F.lit(0)), 0).cast("long")
    return F.concat(F.lit(NAIRA), F.format_number(rounded, 0))


def rewrite_ngn_text(c) -> Column:
    """Replace every 'NGN <amount>' inside text by its whole-naira form; NULL stays NULL."""
    text = col_(c)
    pieces = F.split(text, NGN_AMOUNT, -1)
    found = F.regexp_extract_all(text, F.lit(NGN_AMOUNT), 1)
    rendered = F.transform(found, lambda a: whole_naira(
        F.replace(a, F.lit(","), F.lit("")).try_cast("decimal(38,2)")))
    tail = F.concat(rendered, F.array(F.lit("")))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.zip_with(pieces, tail, lambda p, m: F.concat(p, F.coalesce(m, F.lit("")))), ""))

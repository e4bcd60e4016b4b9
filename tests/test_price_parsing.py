"""Price parsing over whole intake feeds agrees with a plain-Python statement of the rule."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from tyrebook.plans.reports import clean_money_columns


def parse(text):
    """(amount, valid) for one typed price, written directly from the rule."""
    if text is None or text.strip() == "":
        return Decimal("0.00"), True
    t = text.strip()
    for token in ("₦", "NGN", "ngn", ",", " "):
        t = t.replace(token, "")
    m = re.fullmatch(r"([0-9]+)(\.[0-9]+)?", t, flags=re.ASCII)
    if not m or len(m.group(1)) > 16:
        return None, False
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), True


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parse_matches_rule(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    raw = duckdb.connect().execute(
        f"SELECT DISTINCT ON (request_id) request_id, buying_price, selling_price "
        f"FROM '{root}/stock_intake.parquet' ORDER BY request_id").fetchall()
    want = {r: (*parse(b), *parse(s)) for r, b, s in raw}
    got = {r["request_id"]: (r["buying_price"], r["buying_valid"], r["selling_price"], r["selling_valid"])
           for r in clean_money_columns(spark, root).collect()}
    assert got == want

"""Free-text row search and inclusive date ranges over any report."""

from __future__ import annotations

from datetime import date
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrebook.functions.text import null_as_empty


def row_text(columns: Iterable[str]) -> Column:
    """Columns as text joined by one space, NULL as '', lower-cased.

    Money reads with two decimals and dates as YYYY-MM-DD (their string casts).
    """
    return F.lower(F.concat_ws(" ", *[null_as_empty(F.col(c).cast("string")) for c in columns]))


def search_rows(df: DataFrame, term: str | None, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows whose joined text contains the trimmed term literally, ignoring case.

    The match may span two columns. A blank term keeps every row.
    """
    t = (term or "").strip().lower()
    if not t:
        return df
    cols = list(columns) if columns is not None else df.columns
    return df.filter(row_text(cols).contains(t))


def date_range(df: DataFrame, column: str, start: date | None = None,
               end: date | None = None) -> DataFrame:
    """Rows whose date lies in [start, end]; either bound may be left out.

    With a bound set, rows whose date is NULL or not a date are dropped; an
    unknown column leaves the rows as they are.
    """
    if column not in df.columns or (start is None and end is None):
        return df
    d = F.col(column).try_cast("date")
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d <= F.lit(end))
    return df.filter(cond)

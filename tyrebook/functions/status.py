"""Lifecycle status expressions. A missing status (NULL or '') means Active."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tyrebook.functions.text import col_, or_default
from tyrebook.schema import ACTIVE, BUSINESS_ACTIVE, CANCELLED


def effective_status(c) -> Column:
    return or_default(c, ACTIVE)


def is_active(c) -> Column:
    """NULL, '' or 'Active'."""
    return effective_status(c) == ACTIVE


def is_cancelled(c) -> Column:
    return F.coalesce(col_(c) == CANCELLED, F.lit(False))


def business_status(c) -> Column:
    """A business status with NULL or '' read as 'active'."""
    return or_default(c, BUSINESS_ACTIVE)


def settlement(total, paid) -> tuple[Column, Column, Column]:
    """(balance, payment_status, overpayment) for a total and the amount paid.

    Paid when paid >= total > 0, Part Payment when anything was paid, else
    Unpaid; a zero total is never Paid.
    """
    total, paid = col_(total), col_(paid)
    balance = F.greatest(total - paid, F.lit(0)).cast("decimal(18,2)")
    status = (F.when((paid >= total) & (total > 0), F.lit("Paid"))
              .when(paid > 0, F.lit("Part Payment"))
              .otherwise(F.lit("Unpaid")))
    over = F.when(total > 0, F.greatest(paid - total, F.lit(0))).otherwise(F.lit(0)).cast("decimal(18,2)")
    return balance, status, over

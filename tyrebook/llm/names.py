"""Columns that an operator doesn't need travel under names of their own, so they can't clash with its columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


def set_aside(docs: DataFrame, needed: Iterable[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of ``operator``, which only knows the ``needed`` columns of ``docs`` by name.

    The others have their names back in the result, except where it has a new column of that name.
    """
    aside = {name: f"aside_{k}" for k, name in enumerate(docs.columns) if name not in needed}
    out = operator(docs.toDF(*(aside.get(name, name) for name in docs.columns)))
    new = {name.lower() for name in out.columns if name not in aside.values()}
    replaced = [held for name, held in aside.items() if name.lower() in new]
    return out.drop(*replaced).withColumnsRenamed({held: name for name, held in aside.items() if held not in replaced})

"""Each report with an SQL statement of its result equals that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import SQL_DIR, duck, oracle, rows_of
from tyrebook.plans import jobs, reports

SQL_QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _query(name):
    return getattr(reports, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, small_dir, odd_dir, name, which):
    root = small_dir if which == "small" else odd_dir
    df = _query(name)(spark, root)
    cols, expected = duck(root, oracle(name))
    assert df.columns == cols
    got = rows_of(df)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])

"""Periodic runs against brute force on texts made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tyrebook.llm.periodic import Agreement, collapse_runs, find_runs
from tyrebook.llm.words import split_words


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for at in range(len(words) - period + 1):
            if at + period < len(words) and words[at] == words[at + period]:
                start = at if start is None else start
            elif start is not None:
                if at - start + period >= max(24, 3 * period):
                    found.setdefault((start, at - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_text(rng) -> list[str]:
    words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 200)).astype(str).tolist()
    if len(words) > 40 and rng.random() < 0.7:
        begin, period = int(rng.integers(0, 30)), int(rng.integers(1, 10))
        words[begin:] = [words[begin + k % period] for k in range(len(words) - begin)]
    return words


def test_agreement_of_places():
    rng = np.random.default_rng(1)
    for _ in range(40):
        values = np.append(rng.integers(0, rng.integers(1, 4), rng.integers(2, 300)), 9)
        left, right = rng.integers(0, len(values), (2, 50))
        left, right = left[left != right], right[left != right]
        want = [next(k for k in range(len(values) + 1) if max(a, b) + k >= len(values) or values[a + k] != values[b + k]) for a, b in zip(left, right, strict=True)]
        assert Agreement(values)(left, right).tolist() == want


def test_runs_equal_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(40):
        texts = [looping_text(rng) for _ in range(8)]
        text, *run = find_runs(split_words(pa.array([" ".join(t) for t in texts])))
        found = list(zip(*(x.tolist() for x in run), strict=True))
        assert [[found[k] for k in np.flatnonzero(text == i)] for i in range(8)] == [all_runs(t) for t in texts]


def test_collapsed_texts(spark):
    loop = "so it is " * 10
    rows = [(1, f"We say {loop}\n and end"), (1, f"We say {loop}\n and end"), (2, None), (3, ""), (None, " \t"), (4, "Ça  va ?"), (5, "ha " * 5000 + "ho " * 23)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, runs int")
    found = collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    assert [(r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()] == [
        (34, [(2, 30, 3)], "We say so it is and end"), (34, [(2, 30, 3)], "We say so it is and end"),
        (0, [], ""), (0, [], ""), (0, [], ""), (3, [], "Ça va ?"), (5023, [(0, 5000, 1)], "ha" + " ho" * 23)]
    assert collapse_runs(docs.limit(0)).count() == 0

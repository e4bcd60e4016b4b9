"""Quality rules against plain statements of them, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tyrebook.llm.quality import apply_quality_rules, measure
from tyrebook.llm.skew import join_counted
from tyrebook.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text: str) -> tuple[int, ...]:
    words, seen, copies = WORD.findall(text), set(), 0
    for line in filter(WORD.search, text.split("\n")):
        copies += line in seen
        seen.add(line)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_figures_of_a_text():
    rng = np.random.default_rng(3)
    pieces = np.array(["a", "bé", "#", "中|", " ", " ", "\n", "\n", "\t", "a b a b a b", "\r\n"])
    texts = ["".join(rng.choice(pieces, rng.integers(0, 60))) for _ in range(500)]
    found = zip(*(x.tolist() for x in measure(pa.array([*texts, None]))), strict=True)
    assert list(found) == [*map(figures, texts), (0, 0, 0, 0, 0)]


def test_lines_of_a_host(spark):
    """A made-up site with a notice on every page, two pages of nothing else, and copies of one article."""
    def prose(k: int) -> str:
        return " ".join(f"word{k}x{chr(97 + j)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for j in range(20))

    notice = "Page {} of 9 - all rights reserved by the owner of this site and of its pictures"
    rows = [(k, "a", f"{prose(k)}\n{notice.format(k)}") for k in range(10)]
    rows += [(20, "a", notice.format(1)), (21, "a", f"{notice.format(2)}\n\nmore"), (22, "b", notice.format(1)), (None, None, None), (23, "a", "")]
    rows += [(k, "a", f"{prose(99)}\n{prose(98)}\nend {'abcdefgh'[k - 30]}") for k in range(30, 38)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, text string, key int, lines int")
    found = {r.doc_id: r for r in apply_quality_rules(docs, most=5).collect()}
    assert all(found[k].text == prose(k) and found[k].kept for k in range(10))
    assert found[21].text == "\nmore" and not found[20].kept and not found[21].kept and not found[20].base_failed
    assert found[22].kept and found[22].n_left == found[22].n_words
    assert all(found[k].kept and found[k].n_left == found[k].n_words for k in range(30, 38))
    assert found[None].text is None and found[None].base_failed and found[None].key == 1
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_join_to_frequent_and_rare_keys(spark):
    keys = [1] * 90_000 + list(range(2, 20_000))
    rows = spark.createDataFrame(pa.table({"k": keys, "v": list(range(len(keys)))}).to_pandas())
    counted = materialize(rows.groupBy("k").count().where("k % 2 = 1"))
    assert join_counted(rows, counted, "k", "count").groupBy("k").count().orderBy("k").collect() == counted.orderBy("k").collect()

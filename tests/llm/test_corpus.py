"""Corpus operators against brute force on small texts made up for the tests."""

from __future__ import annotations

import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tyrebook.llm import encoding, exact, fingerprints, neardup, packing, repeats, scoring, toxicity, urls, webpages, wordgroups
from tyrebook.llm.graphs import components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BASE = " ".join(f"w{k}" for k in range(60))
ROWS = [
    (1, BASE), (2, BASE.upper()), (3, BASE + " tail"), (4, None), (5, ""), (6, " \n"), (7, "one two"), (7, "one two"),
    (8, "x " + " ".join(f"w{k}" for k in range(20, 40)) + " y"), (None, "no id here"), (9, "Ä <|endoftext|> 12 don't"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "n", 0) for i, t in ROWS], "doc_id long, text string, n_words string, level int")


def test_exact_copies(spark, docs):
    rows = exact.find_copies(docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in ROWS)
    groups = {r.doc_id: (r.keep_id, r.group_size) for r in rows}
    assert groups[1] == groups[2] == (2, 2) and groups[4] == groups[5] == (5, 2) and groups[6] == (6, 1)
    assert sum(r.kept for r in rows if r.doc_id == 7) == 1
    assert exact.drop_copies(docs).columns == docs.columns
    assert exact.find_copies(docs.limit(0)).count() == 0


def test_exact_copies_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(exact, "BLOCK_CHARS", 3)
    texts = ["abcdefghij", "ABCDEFGHIJ", "abcdefghik", "abc", "abcabc", "abcdefghijabc"]
    rows = exact.find_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {0: 1, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5}


def test_near_duplicates(spark, docs):
    groups = {r.doc_id: r.group_id for r in neardup.group_documents(docs).collect()}
    assert groups[1] == groups[2] == groups[3] == 1
    assert groups[8] == 8 and groups[7] == 7 and groups[9] == 9


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Made-up texts, some without an id and some that share one."""
    other = " ".join(f"v{k}" for k in range(60))
    rows = [(None, "first text without an id"), (None, "second text without an id"), (None, "second text without an id"), (None, BASE + " end"),
            (1, BASE), (2, BASE + " tail"), (2, other), (3, other + " tail"), (5, "one of two texts"), (5, "two of two texts"), (6, None), (7, "")]
    docs = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, place int")
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[k] for k in (0, 1, 4, 6, 8, 9, 10)])


def test_members_of_a_large_family_are_linked_as_by_brute_force(spark, monkeypatch):
    """A made-up text with up to four words changed: many copies are near the original but not each other."""
    monkeypatch.setattr(neardup, "BLOCK_BYTES", 20_000)
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(60):
        words = BASE.split() + ["again and again and again"]
        for place in rng.integers(0, len(words), rng.integers(0, 5)):
            words[place] = f"x{rng.integers(10**6)}"
        texts.append(" ".join(words))
    row, shingle, weight, _ = neardup.weigh_shingles(pa.array(texts))
    sets = [(shingle[row == k], weight[row == k]) for k in range(len(texts))]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if neardup.similarity(sets[i], sets[j]) >= neardup.SIMILARITY:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    nodes = spark.createDataFrame([(0, k, k, t, len(t) + 1000) for k, t in enumerate(texts)], "home long, node long, root long, text string, size long")
    members = nodes.select("home", "node", "root")
    links = neardup.compare_members(members, members, nodes.select("node", "text", "size"))
    found = {r.node: r.root for r in components(links).collect()}
    assert [found.get(k, k) for k in range(len(texts))] == group


def test_probability_jaccard_by_definition():
    a, b = {1: 2, 2: 1, 4: 5}, {1: 1, 2: 3, 3: 2, 4: 5}
    want = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a.keys() | b.keys()) for i in a.keys() & b.keys())
    sets = [(np.array(sorted(s)), np.array([s[k] for k in sorted(s)])) for s in (a, b)]
    assert neardup.similarity(*sets) == pytest.approx(want)


def test_repeated_passages(docs):
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert (rows[1].n_removed, rows[3].n_removed, rows[3].text) == (0, 60, "tail")
    assert (rows[8].n_words, rows[8].n_removed, rows[8].text) == (22, 20, "x y")
    assert rows[4].text is None and rows[2].n_removed == 0


def test_a_sketch_takes_two_bits_a_cell():
    """Every Python worker of an executor holds one; random made-up words."""
    words = np.random.default_rng(1).integers(0, 300, (40, 60))
    texts = [" ".join(map(str, row)) for row in np.concatenate([words, words[:15]])]
    seen = Counter()
    for text in texts:
        *_, anchor = repeats.hash_windows(pa.array([text]), 13)
        seen.update({(k, int(c)) for k, cells in enumerate(repeats.sketch_cells(anchor)) for c in cells})
    tracemalloc.start()
    parts = [*repeats.sketch_texts(iter([pa.RecordBatch.from_arrays([pa.array(t)], ["text"]) for t in (texts[:20], texts[20:])]), 13)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.2 * 2 * (repeats.SKETCH_ROWS << repeats.SKETCH_BITS) / 8
    for name, least in (("once", 1), ("more", 2)):
        found = {b["part"][0].as_py() * repeats.PART_CELLS + int(c) for b in parts
                 for c in np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(b[name][0].as_py()), np.uint8)))}
        assert found == {cell for (_, cell), count in seen.items() if count >= least}


def test_other_columns_never_clash(spark, docs):
    """Columns named like those that the operators use inside."""
    names = ["doc", "best", "_id", "_sha256", "node", "host", "_windows", "aside_3", "N_WORDS", "url"]
    rows = docs.select("doc_id", "text", *(F.lit(k).alias(name) for k, name in enumerate(names)))
    rules = spark.createDataFrame([("org", "/", "allow")], "host string, path string, verdict string")
    for operator in (repeats.remove_repeats, exact.drop_copies, neardup.drop_near_duplicates, lambda d: urls.match_urls(d, rules, "text")):
        found = operator(rows)
        kept = [name for name in names if found.columns.count(name) and dict(found.dtypes)[name] == "int"]
        assert len(kept) >= 9 and found.first() is not None
        assert all(r[name] == names.index(name) for r in found.select(*kept).collect() for name in kept)


def test_url_rules(spark):
    rules = spark.createDataFrame([("b.org", "/x", "block"), ("org", "/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://A.B.org/x?q",), ("http://ab.org/x",), ("http://b.org",), (None,), ("b.org/x",)], "url string")
    found = {r.url: (r.host, r.rule, r.verdict) for r in urls.match_urls(pages, rules).collect()}
    assert found["http://A.B.org/x?q"] == ("a.b.org", "b.org/x", "block")
    assert found["http://ab.org/x"] == ("ab.org", "org/", "allow")
    assert found["http://b.org"] == ("b.org", None, "allow")
    assert found[None] == found["b.org/x"] == ("", None, "allow")


def test_page_text():
    page = """<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on all of our pages</div><article><h1>A &amp; B</h1>
        <p>Short.<p>More  text<script>"</p>"</script></article><footer>Someone</footer>"""
    assert webpages.main_text(page) == "A & B\nShort.\nMore text"
    assert webpages.main_text(None) == webpages.main_text("") == ""


def test_marks_around_the_article_do_not_hide_it():
    """Made-up pages."""
    text = "word " * 30 + "end"
    nav, ad = '<nav><a href="/">Home</a></nav>', '<div class="ad">Buy now, and buy a lot of it</div>'
    assert webpages.main_text(f"<form>{nav}<article><p>{text}</p>{ad}</article><footer>Someone</footer></form>") == text
    assert webpages.main_text(f'{nav}<article class="post has-sidebar"><p>{text}</p>{ad}</article>') == text
    assert webpages.main_text(f'{nav}<div role="main" class="has-sidebar"><p>{text}</p>{ad}</div>') == text
    assert webpages.main_text(f'<form>{nav}<div><p>{text}</p></div>{ad}</form>') == text
    assert webpages.main_text(f'<article class="has-sidebar"><p>{text}</p></article><article class="has-sidebar"><p>Two</p></article>') == f"{text}\nTwo"
    assert webpages.main_text(f'<article><p>{text}</p></article><div class="comments"><article><p>I agree</p></article></div>') == text
    assert webpages.main_text(f'<div class="cookie-notice"><p>{text}</p></div>') == ""


def test_sections_named_like_furniture_stay():
    """Made-up pages whose ids repeat their headings, as many sites generate them."""
    text, more = "A text of some length that tells about the matter. " * 3, "It also has a second part, which is not short either."
    start, whole = f"<article><h1>Engines</h1><p>{text}</p>", f"Engines\n{text.strip()}"
    for tag in "section", "div":
        for heading, name in ("Search", "search"), ("2. Related work", "related-work"), ("Discussion", "discussion"):
            page = f'{start}<{tag} id="{name}"><h2>{heading}</h2><p>{more}</p><p>Short.</p></{tag}></article>'
            assert webpages.main_text(page) == f"{whole}\n{heading}\n{more}\nShort.", (tag, name)
        links = "".join(f"<li><a href=/{k}>Another story {k}</a></li>" for k in range(3))
        assert webpages.main_text(f'{start}<{tag} id="related"><h3>Related</h3><ul>{links}</ul></{tag}></article>') == whole
        assert webpages.main_text(f'{start}<{tag} id="comments"><h3>Comments</h3><p>{more}</p></{tag}></article>') == whole
    assert webpages.main_text(f'{start}<h2 id="share">Share</h2><p>{more}</p></article>') == f"{whole}\nShare\n{more}"
    assert webpages.main_text(f'{start}<div id="newsletter"><h3>Get our newsletter</h3><p>{more}</p></div></article>') == whole
    assert webpages.main_text(f'{start}<div class="related"><h3>Related</h3><p>{more}</p></div></article>') == whole


def test_fingerprints_survive_an_edit():
    rng = np.random.default_rng(1)
    text = " ".join(map(str, rng.integers(0, 10**6, 300)))
    whole, shifted, other = fingerprints.fingerprint(pa.array([text, "new start " + text, " ".join(map(str, rng.integers(0, 10**6, 300)))]))
    assert fingerprints.fingerprint(pa.array(["before", text, None]))[1:] == [whole, ""]
    assert fingerprints.contained(whole, shifted) > 0.9 and fingerprints.contained(whole, other) < 0.1


def test_token_ids_equal_the_tokenizer():
    coder = encoding.ChunkEncoder(f"{TOKENIZERS}/word_bpe_49k.json")
    texts = [t for _, t in ROWS] + [BASE * 30]
    length, ids = coder.encode(pa.array(texts))
    want = [coder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [p.tolist() for p in np.split(ids, np.cumsum(length)[:-1])] == want
    assert coder.decode(length, ids).to_pylist() == [coder.tokenizer.decode(w, skip_special_tokens=False) for w in want]


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.tiktoken", room=64).collect()
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)


@pytest.mark.parametrize("counts", [{1: 2000}, {3: 5000}, {1: 7, 3: 11, 9: 500, 100: 90, 129: 60, 1024: 5}, {1023: 3, 2: 9}, {}])
def test_short_rests_leave_little_room(counts):
    """Every rest has a place of its own, no sequence is too full, and few are needed."""
    bundles, items = packing.bundle(counts, 1024)
    assert sum(b.bundled + counts[n] - b.bundled for n, b in bundles.items()) == sum(counts.values())
    assert sum(size * count for size, count in items.items()) * packing.LENGTH_STEP <= 1.06 * sum(n * c for n, c in counts.items()) + 200
    places = packing.plan(items, 1024 // packing.LENGTH_STEP)
    filled: dict[int, int] = {}
    for size, count in items.items():
        for rank in range(count):
            at = np.searchsorted(places[size].first, rank, "right") - 1
            sequence = int(places[size].sequence[at] + (rank - places[size].first[at]) // places[size].each[at])
            filled[sequence] = filled.get(sequence, 0) + size * packing.LENGTH_STEP
    assert max(filled.values(), default=0) <= 1024
    assert len(filled) <= 1.1 * sum(n * c for n, c in counts.items()) / 1024 + 2


def test_empty_texts_share_sequences(spark):
    rows = packing.pack_documents(spark.range(2000).selectExpr("id doc_id", "'' text"), f"{TOKENIZERS}/byte_bpe_50k.tiktoken").collect()
    assert len({r.sequence_id for r in rows}) == 2 and len({(r.sequence_id, r.offset) for r in rows}) == 2000


def test_passages_equal_brute_force(spark):
    """Made-up texts of few words, so that many windows repeat."""
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["a", "b"], rng.integers(0, 60))) for _ in range(150)]
    seen, want = {}, {}
    for doc, text in enumerate(texts):
        words, gone = text.split(), set()
        for k in range(len(words) - 5):
            if seen.setdefault(tuple(words[k:k + 6]), doc) < doc:
                gone.update(range(k, k + 6))
        want[doc] = len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    rows = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), 6).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in rows} == want


def test_class_model_is_normalised_and_learns():
    triple = np.array([1 * 128 + 2, 2 * 128 + 1])
    chance = 10.0 ** scoring.train_classes(triple, np.array([500.0, 500.0])).reshape(-1, 128)
    assert np.allclose(chance.sum(axis=1), 1, atol=1e-3)
    assert chance[1, 2] > 0.7 and chance[2, 1] > 0.7


def test_words_of_a_class_are_predicted_from_the_words_before(spark):
    """Made-up words: "red" ones are followed by one word and "blue" ones by another of the same last letters."""
    filler = " ".join(f"f{k}" for k in range(scoring.SINGLES)) + " "
    pairs = "redstone applecart " * 3, "bluestone pushcart " * 3
    train = [(k, filler * 30 + " . ".join(pairs * 5)) for k in range(800)]
    tests = [(1, "redstone applecart"), (2, "redstone pushcart"), (3, "bluestone pushcart"), (4, "bluestone applecart")]
    train, docs = (spark.createDataFrame(x, "doc_id long, text string") for x in (train, tests))
    score = {r.doc_id: r.score for r in scoring.score_texts(docs, train).collect()}
    assert score[1] > score[2] + 0.3 and score[3] > score[4] + 0.3


def test_groups_of_a_class_have_the_probability_one():
    rng = np.random.default_rng(6)
    model = wordgroups.untrained(rng.integers(1, 90, 2 * wordgroups.GROUPS).astype(float))
    group, places = np.arange(2 * wordgroups.GROUPS), np.full(2 * wordgroups.GROUPS, 3)
    assert np.allclose(10 ** wordgroups.log_groups(model, group, places, places), model.share.ravel(), rtol=1e-4)
    follow = rng.integers(0, 8, 5000)
    seen = np.zeros(len(model.words), np.float32), np.zeros(len(model.groups), np.float32)
    for _ in range(5):
        wordgroups.learn(model, seen, follow * 30, follow, follow + 100)
    chance = 10 ** wordgroups.log_groups(model, group, places, places + 100)
    assert np.allclose(chance.reshape(2, -1).sum(axis=1), 1, atol=1e-4) and chance[90] > 0.5


def test_known_words_and_base_scores_equal_brute_force(spark):
    """Made-up texts."""
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(["Ab", "aB", "c", "d\n", "é", "long-word"], rng.integers(0, 12))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "unseen ab"])), "doc_id long, text string")
    seen = Counter(w for t in texts[:40] for w in [*t.replace("A", "a").replace("B", "b").split(), None])
    for r in scoring.score_texts(docs, docs.where("doc_id < 40")).collect():
        words = [*((*texts, "", "unseen ab")[r.doc_id]).replace("A", "a").replace("B", "b").split(), None]
        base = sum(np.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), seen.total())
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_toxicity_on_held_out_texts(spark):
    """The insult is invented."""
    rng = np.random.default_rng(2)
    rows = [(k, " ".join(rng.choice(list("abcdefghij"), 30)) + (" zorkface zorkhead" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(240)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(data.drop("toxic"), data.where("doc_id < 160").select("doc_id", "toxic")).where("doc_id >= 160").collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored)

"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A text is a set of shingles of five words, weighted by how often each occurs. ProbMinHash gives it a
signature: every shingle arrives at random times, at a rate of its weight, each time at a random
register, and a register keeps the shingle that arrives first. Once all registers are taken, arrivals
later than the last of them can't matter and end early. Two signatures agree in a register with the
probability Jaccard similarity of the texts.

Texts that agree in a whole band of registers meet in a bucket. Comparing all pairs there would cost the
square of its size, so its members are first compared with one of them, the text that shares most
buckets with others. In a family of edited copies that is the text closest to the original, which links
nearly all of them. Members still apart from the largest part of their bucket are then compared with all
others there, a block of texts against a block at a time, so no link that would join two groups is
missed. Comparisons count the shingles of both texts and compute their similarity exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tyrebook.llm.graphs import components
from tyrebook.llm.names import set_aside
from tyrebook.llm.words import hash_runs, hash_words, mix, slices, split_words
from tyrebook.session import materialize, new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 5
#: Texts of a block, each counted with 1,000 bytes more than it has, and shingles of one matrix product.
BLOCK_BYTES, CHUNK = 500_000, 4096


def weigh_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Row, hash and number of each distinct shingle of each text; number of texts.

    A text of fewer words is one shingle. The case of A-Z doesn't count.
    """
    words = split_words(column)
    key = hash_words(words, lower=True)
    runs = hash_runs(key, SHINGLE_WORDS)
    inside = words.row[:len(runs)] == words.row[SHINGLE_WORDS - 1:] if len(runs) else np.zeros(0, bool)
    first = words.first()
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE_WORDS))
    whole = [mix(np.uint64(b - a) + hash_runs(key[a:b], b - a)) for a, b in zip(first[short], first[short + 1], strict=True)]
    row = np.concatenate([words.row[:len(runs)][inside], short])
    shingle = np.concatenate([runs[inside], *whole])
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])][:len(row)])
    return row[new], shingle[new], np.diff(new, append=len(row)), words.rows


def signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, rows: int, size: int) -> np.ndarray:
    """The ProbMinHash signature of each row; rows without shingles keep zeros."""
    taken, time = np.zeros(rows * size, np.uint64), np.full(rows * size, np.inf)
    now, turn = np.zeros(len(row)), 0
    while len(row):
        turn += 1
        draw = mix(shingle + mix(np.full(1, turn, np.uint64)))
        now = now - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weight
        register = row * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(time, register, now)
        won = time[register] == now
        taken[register[won]] = shingle[won]
        on = now < time.reshape(rows, size).max(axis=1)[row]
        row, shingle, weight, now = row[on], shingle[on], weight[on], now[on]
    return taken.reshape(rows, size)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets: sorted keys and weights of each.

    A shared key counts 1 / (sum over all keys of the larger of the two weights, each set's scaled so
    that this key weighs 1).
    """
    _, at, to = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    x, y = a[1][at].astype(float), b[1][to].astype(float)
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    over = np.cumsum(x[::-1])[::-1] - x + only_a
    under = np.cumsum(y) + only_b
    return float((1 / (over / x + under / y)).sum())


def band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in slices(batch["text"]):
            row, shingle, weight, rows = weigh_shingles(batch["text"][begin:end])
            taken = signatures(row, shingle, weight, rows, BANDS * BAND_ROWS).reshape(rows, BANDS, BAND_ROWS)
            bands = np.repeat(mix(np.arange(1, BANDS + 1, dtype=np.uint64))[None], rows, axis=0)
            for k in range(BAND_ROWS):
                bands = mix(bands + taken[:, :, k])
            filled = np.bincount(row, minlength=rows) > 0
            offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["node"][begin:end], pa.ListArray.from_arrays(offsets, bands[filled].ravel().view(np.int64))], ["node", "bands"])


def shared_weights(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Which part of its weight each left text shares with each right text, and the reverse.

    Works through the shingles found on both sides by matrix products of ``CHUNK`` shingles at a time.
    """
    keys = np.intersect1d(left[1], right[1])
    shape = (left[3], right[3])
    of_left, of_right = np.zeros(shape, np.float32), np.zeros(shape, np.float32)
    for begin in range(0, len(keys), CHUNK):
        chunk, dense = keys[begin:begin + CHUNK], []
        for row, shingle, weight, rows in (left, right):
            at = np.minimum(np.searchsorted(chunk, shingle), len(chunk) - 1)
            hit = chunk[at] == shingle
            share = np.zeros((rows, len(chunk)), np.float32)
            share[row[hit], at[hit]] = (weight / np.bincount(row, weight, rows)[row])[hit]
            dense.append(share)
        of_left += dense[0] @ (dense[1] > 0).T.astype(np.float32)
        of_right += (dense[0] > 0).astype(np.float32) @ dense[1].T
    return of_left, of_right


def compare_block(block: pa.Table) -> pa.Table:
    """Links (a, b) between the left and the right texts of a block that are similar enough.

    Texts that share the parts p and q of their weights have a similarity of at most
    pq / (p + q - pq), and of just that if no shingle repeats. Only pairs that can reach
    ``SIMILARITY`` are computed exactly, and one link of a text with each ``root`` is enough.
    """
    sides = [block.filter(pc.equal(block["is_left"], side)) for side in (True, False)]
    held = [weigh_shingles(side["text"]) for side in sides]
    node, root = ([side[name].to_numpy() for side in sides] for name in ("node", "root"))
    p, q = shared_weights(*held)
    most = p * q / np.maximum(p + q - p * q, 1e-9)
    x, y = np.nonzero((most >= SIMILARITY - 1e-3) & (root[0][:, None] != root[1][None]))
    order = np.argsort(-most[x, y], kind="stable")
    first = [np.searchsorted(side[0], np.arange(side[3] + 1)) for side in held]
    linked = {}
    for i, j in zip(x[order].tolist(), y[order].tolist(), strict=True):
        if (i, root[1][j]) not in linked:
            sets = [(side[1][at[k]:at[k + 1]], side[2][at[k]:at[k + 1]]) for side, at, k in zip(held, first, (i, j), strict=True)]
            if similarity(*sets) >= SIMILARITY:
                linked[i, root[1][j]] = (node[0][i], node[1][j])
    a, b = zip(*linked.values(), strict=True) if linked else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def compare_members(left: DataFrame, right: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the left and right members (home, node, root) of each home.

    Each side of a home is dealt into blocks of about ``BLOCK_BYTES``, and every left block meets every
    right one in a group of its own, so a large home spreads over many tasks.
    """
    members = (left.withColumn("is_left", F.lit(True)).unionByName(right.withColumn("is_left", F.lit(False)))
               .join(texts.select("node", "size"), "node"))
    blocks = [F.ceil(F.sum(F.when(F.col("is_left") == side, F.col("size"))) / BLOCK_BYTES).alias(name) for side, name in ((True, "lefts"), (False, "rights"))]
    dealt = members.drop("size").join(members.groupBy("home").agg(*blocks), "home")
    own, others = F.when(F.col("is_left"), F.col("lefts")).otherwise(F.col("rights")), F.when(F.col("is_left"), F.col("rights")).otherwise(F.col("lefts"))
    dealt = (dealt.withColumn("own", F.pmod(F.xxhash64("node"), own)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
             .select("home", "node", "root", "is_left", F.when(F.col("is_left"), F.col("own")).otherwise(F.col("other")).alias("i"),
                     F.when(F.col("is_left"), F.col("other")).otherwise(F.col("own")).alias("j")))
    return dealt.join(texts.drop("size"), "node").groupBy("home", "i", "j").applyInArrow(compare_block, "a long, b long")


def link_texts(docs: DataFrame) -> DataFrame:
    """Components (node, root) of near-duplicate texts; ``docs`` has node, doc_id and text."""
    spark = docs.sparkSession
    one = docs.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    banded = docs.select("node", "text").mapInArrow(band_keys, "node long, bands array<long>")
    members = banded.groupBy("node").agg(F.first("bands").alias("bands")).select("node", F.explode("bands").alias("bucket"))
    members = materialize(members)
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(shared, "bucket"))
    wanted = members.select("node").distinct().join(one, "node")
    folder = new_run_dir(spark, "near-duplicate-texts")
    (docs.join(wanted.select(F.col("node").alias("_node"), F.col("doc_id").alias("_id")),
               (F.col("node") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_id")))
     .select("node", "text", (F.octet_length("text") + 1000).cast("long").alias("size")).dropDuplicates(["node"]).write.parquet(folder))
    texts = spark.read.schema("node long, text string, size long").parquet(folder)

    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    hubs = members.join(met, "node").groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("home"))
    spokes = members.join(hubs, "bucket").where("node <> home").select("home", "node", F.col("node").alias("root")).distinct()
    centres = spokes.select("home", F.col("home").alias("node"), F.col("home").alias("root")).distinct()
    links = materialize(compare_members(spokes, centres, texts))
    roots = components(links)

    placed = members.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    largest = (placed.groupBy("bucket", "root").count().groupBy("bucket")
               .agg(F.max_by("root", F.struct("count", "root")).alias("home"), F.count("*").alias("parts"), F.sum("count").alias("n"))
               .where("parts > 1 and n > 2").select("bucket", "home"))
    open_members = materialize(placed.join(largest, "bucket").select("home", "node", "root").distinct())
    more = materialize(compare_members(open_members.where("root <> home"), open_members, texts))
    return roots if more.isEmpty() else components(links.union(more))


def place_documents(docs: DataFrame) -> DataFrame:
    """doc_id, node (hash of the text) and root (node that stands for the group) of each row of ``docs``."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    return docs.select("doc_id", "node").join(link_texts(docs), "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root"))


def group_documents(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups: doc_id, group_id and group_size for each row of ``docs`` (doc_id, text).

    Documents are in one group if a chain of texts connects them in which neighbours have a similarity
    of ``SIMILARITY`` or more. Equal texts are in one group, also empty ones; a null text counts as
    empty. ``group_id`` is the smallest doc_id of the group, null only if none of its rows has an id.
    """
    placed = materialize(place_documents(docs).select("doc_id", "root"))
    groups = placed.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return placed.join(groups, "root").select("doc_id", "group_id", "group_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: the smallest doc_id.

    A row without an id only stays if its whole group has none. Ids may repeat: the text's hash tells
    rows of one id apart.
    """
    return set_aside(docs, ("doc_id", "text"), keep_first)


def keep_first(docs: DataFrame) -> DataFrame:
    """``drop_near_duplicates`` for documents whose other columns can't clash."""
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("_id"), F.col("node").alias("_text")))
    kept = place_documents(docs).groupBy("root").agg(first.alias("first")).select("first._id", "first._text")
    keyed = docs.withColumn("_node", F.xxhash64(F.coalesce("text", F.lit(""))))
    return (keyed.join(kept, (F.col("_node") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
            .dropDuplicates(["doc_id", "_node"]).drop("_node"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

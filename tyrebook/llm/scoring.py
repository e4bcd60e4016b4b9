"""Log-probabilities of whole texts from a log-bilinear neural model.

A word is predicted in three steps: its class from the classes of the two words before it, its group within
the class from those two words themselves, and the word by its share of the group's counts. The most
frequent words are classes of their own; all others share classes by their last letters, which also serve
words never seen before.

The first step is a log-bilinear model: context matrices turn the vectors of the last two classes into
a prediction, whose product with a class's vector says how likely that class is. Spark counts the class
triples of all training texts, at most ``CLASSES`` cubed numbers however large the corpus is. The
model is trained on these counts with noise-contrastive estimation. Matrix products over all contexts
then give normalised log-probabilities.

The second step, also log-bilinear, has vectors of words and learns from every word of all training
texts; see ``wordgroups``. The third takes exact counts of all words. They stay spread over the cluster; tasks
only hold the ``COMMON`` most frequent ones, and all other words of the texts, each at most a 20,000th of all,
are joined with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tyrebook.llm import wordgroups
from tyrebook.llm.toxicity import held_out
from tyrebook.llm.words import LOWER, hash_words, slices, split_words
from tyrebook.session import new_run_dir

CLASSES = 128
SINGLES = 90
END = SINGLES
COMMON = 20_000
END_KEY = -1
SHARED = CLASSES - END - 1
DIMENSIONS, NOISE, STEPS = 32, 16, 300


class Tokens(NamedTuple):
    """Tokens of a slice of texts, each text closed by an end: key and row of each, and shape class."""

    key: np.ndarray
    row: np.ndarray
    shape: np.ndarray
    rows: int


class Lookup(NamedTuple):
    """Common tokens: sorted keys, their counts, and their own class or -1."""

    key: np.ndarray
    count: np.ndarray
    single: np.ndarray

    def find(self, key: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        if not len(self.key):
            return np.full(len(key), -1)
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[at] == key, at, -1)


def read_tokens(column: pa.Array) -> Tokens:
    words = split_words(column)
    at = np.arange(len(words.start)) + words.row
    size = len(words.start) + words.rows
    key, shape = np.full(size, END_KEY), np.full(size, END)
    key[at] = hash_words(words, lower=True).view(np.int64)
    last = LOWER[words.data[words.end - 1]].astype(np.int64)
    before = np.where(words.end - words.start > 1, LOWER[words.data[np.maximum(words.end - 2, 0)]], 0).astype(np.int64)
    shape[at] = END + 1 + (last * 31 + before * 17) % SHARED
    row = np.zeros(size, np.int64)
    row[words.first()[1:] + np.arange(words.rows)] = np.arange(words.rows)
    row[at] = words.row
    return Tokens(key, row, shape, words.rows)


def classes(tokens: Tokens, common: Lookup, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each token, and its triple of classes as one number."""
    own = np.where(at >= 0, common.single[at], -1) if len(common.key) else np.full(len(at), -1)
    own = np.where(own >= 0, own, tokens.shape)
    triple = own.copy()
    for back in (1, 2):
        before = np.full(len(own), END)
        same = tokens.row[back:] == tokens.row[:-back]
        before[back:][same] = own[:-back][same]
        triple += before * CLASSES**back
    return own, triple


def place_words(tokens: Tokens, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of shared classes, their groups, and the places of the two tokens before each."""
    at = np.flatnonzero(own > END)
    places = []
    for back in (1, 2):
        before = np.full(len(own), END_KEY)
        same = tokens.row[back:] == tokens.row[:-back]
        before[back:][same] = tokens.key[:-back][same]
        places.append(wordgroups.context_places(before[at], back))
    return at, wordgroups.group_of(tokens.key[at], own[at] - END - 1), *places


def train_classes(triple: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Log10-probability of each class (last axis) after each pair of classes.

    Noise-contrastive estimation: the model learns to tell all counted triples, weighted by their counts,
    from ones whose last class follows frequency alone. Steps follow Adam with a falling rate.
    """
    counted = np.bincount(triple, count, CLASSES**3).reshape(-1, CLASSES)
    unigram = counted.sum(axis=0) + 1
    unigram /= unigram.sum()
    held = np.flatnonzero(counted.sum(axis=1))
    real = (counted[held] / max(1, counted.sum())).astype(np.float32)
    noise = (NOISE * real.sum(axis=1, keepdims=True) * unigram).astype(np.float32)
    far, near = np.divmod(held, CLASSES)
    to_far, to_near = ((np.arange(CLASSES)[:, None] == c).astype(np.float32) for c in (far, near))
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.1, (CLASSES, DIMENSIONS))
    weights = [w.astype(np.float32) for w in (vectors, vectors.copy(), np.log(unigram), np.eye(DIMENSIONS) * 0.5, np.eye(DIMENSIONS) * 0.5)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    offset = np.log(NOISE * unigram).astype(np.float32)
    for step in range(1, STEPS + 1 if len(held) else 1):
        context, word, bias, one, two = weights
        ahead = (context @ one)[near] + (context @ two)[far]
        chance = 1 / (1 + np.exp(offset - bias - ahead @ word.T))
        slope = real * (1 - chance) - noise * chance
        back = slope @ word
        by_near, by_far = to_near @ back, to_far @ back
        slopes = [by_near @ one.T + by_far @ two.T, slope.T @ ahead, slope.sum(axis=0), context.T @ by_near, context.T @ by_far]
        rate = 0.05 * (1 - step / (STEPS + 1))
        for w, s, (mean, square) in zip(weights, slopes, moments, strict=True):
            mean += 0.1 * (s - mean)
            square += 0.01 * (s * s - square)
            w += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    context, word, bias, one, two = weights
    ahead = (context @ two)[:, None] + (context @ one)[None]
    value = ahead.reshape(-1, DIMENSIONS) @ word.T + bias
    value -= value.max(axis=1, keepdims=True)
    value -= np.log(np.exp(value).sum(axis=1, keepdims=True))
    return (value / np.log(10)).astype(np.float32).ravel()


def score_texts(docs: DataFrame, train: DataFrame) -> DataFrame:
    """Scores every text of ``docs`` by a model of the texts of ``train``; both have doc_id and text.

    Tokens are words with A-Z lower-cased, and one end for each text; a null text is empty. Returns for
    each row doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 of the
    add-one unigram probability) and score (the model's log10-probability). Repeated rows are scored
    each. Without training texts everything is unknown. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"], 8 << 20):
                tokens = read_tokens(batch["text"][begin:end])
                key, first, count = np.unique(tokens.key, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(tokens.shape[first].astype(np.int32)), pa.array(count)], ["key", "shape", "n"])

    folder = new_run_dir(spark, "token-counts")
    (train.select("text").mapInArrow(count_tokens, "key long, shape int, n long")
     .groupBy("key").agg(F.first("shape").alias("shape"), F.sum("n").alias("n")).write.parquet(folder))
    counts = spark.read.schema("key long, shape int, n long").parquet(folder)
    top = counts.orderBy(F.desc("n"), "key").limit(COMMON).toArrow()
    key, count = top["key"].to_numpy(), top["n"].to_numpy()
    single = np.full(len(key), -1)
    single[np.flatnonzero(key != END_KEY)[:SINGLES]] = np.arange(min(SINGLES, (key != END_KEY).sum()))
    order = np.argsort(key)
    common = Lookup(key[order], count[order], single[order])
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())

    def weigh_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = wordgroups.group_of(batch["key"].to_numpy(), batch["shape"].to_numpy().astype(np.int64) - END - 1)
            yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(batch["n"].to_numpy() + 1)], ["group", "n"])

    groups = counts.where(F.col("shape") > END).mapInArrow(weigh_groups, "group long, n long").groupBy("group").agg(F.sum("n").alias("n")).toArrow()
    mass = np.ones(SHARED * wordgroups.GROUPS)
    mass[groups["group"].to_numpy()] += groups["n"].to_numpy()
    own = single >= 0
    np.subtract.at(mass, wordgroups.group_of(key[own], top["shape"].to_numpy()[own].astype(np.int64) - END - 1), count[own] + 1)

    def train_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = wordgroups.untrained(mass)
        seen = np.zeros(len(model.words), np.float32), np.zeros(len(model.groups), np.float32)
        for batch in batches:
            for begin, end in slices(batch["text"]):
                tokens = read_tokens(batch["text"][begin:end])
                wordgroups.learn(model, seen, *place_words(tokens, classes(tokens, common, common.find(tokens.key))[0])[1:])
        yield from wordgroups.blocks(model, seen)

    learned = (train.select("text").coalesce(spark.sparkContext.defaultParallelism).mapInArrow(train_words, wordgroups.BLOCKS)
               .groupBy("kind", "block").applyInArrow(wordgroups.average, wordgroups.BLOCKS).select("kind", "block", "vectors").toArrow())
    words = spark.sparkContext.broadcast(wordgroups.assemble(wordgroups.untrained(mass), learned))

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(CLASSES**3, np.int32)
        for batch in batches:
            for begin, end in slices(batch["text"]):
                tokens = read_tokens(batch["text"][begin:end])
                triple, n = np.unique(classes(tokens, common, common.find(tokens.key))[1], return_counts=True)
                held[triple] += n.astype(np.int32)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(held[some])], ["triple", "n"])

    triples = train.select("text").mapInArrow(count_triples, "triple int, n int").groupBy("triple").agg(F.sum("n").alias("n")).toArrow().sort_by("triple")
    chance = spark.sparkContext.broadcast(train_classes(triples["triple"].to_numpy().astype(np.int64), triples["n"].to_numpy().astype(float)))

    def score_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What tasks can score alone, one row for each text, and the keys of its other words."""
        logs = np.log10(common.count + 1.0)
        for batch in batches:
            for begin, end in slices(batch["text"]):
                tokens = read_tokens(batch["text"][begin:end])
                at = common.find(tokens.key)
                own, triple = classes(tokens, common, at)
                known = at >= 0
                log = np.where(known, logs[at], 0) if len(logs) else np.zeros(len(at))
                by_row = lambda w, t=tokens: np.bincount(t.row, w, t.rows)
                shared, group, *before = place_words(tokens, own)
                inside = np.zeros(len(own))
                inside[shared] = log[shared] + wordgroups.log_groups(words.value, group, *before) - np.log10(mass[group])
                model = by_row(chance.value[triple] + inside)
                rare = np.flatnonzero(~known)
                offsets = np.searchsorted(tokens.row[rare], np.arange(tokens.rows + 1)).astype(np.int32)
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(np.bincount(tokens.row, minlength=tokens.rows)), pa.array(by_row(known).astype(np.int64)),
                     pa.array(by_row(log)), pa.array(model), pa.ListArray.from_arrays(offsets, tokens.key[rare])],
                    ["doc_id", "text_key", "n_tokens", "n_common", "base", "model", "rare"])

    schema = "doc_id long, text_key long, n_tokens long, n_common long, base double, model double, rare array<long>"
    folder = new_run_dir(spark, "scored-common")
    docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(score_common, schema).write.parquet(folder)
    scored = spark.read.schema(schema).parquet(folder)
    logged = F.log10(F.coalesce("n", F.lit(0)) + 1)
    rare = (scored.select("text_key", F.explode("rare").alias("key")).join(counts.select("key", "n"), "key", "left")
            .groupBy("text_key").agg(F.sum(logged).alias("log"), F.count("n").alias("known"), F.count("*").alias("all")))
    share = (F.col("n_tokens") - F.col("n_common")) / F.col("all")
    log = F.coalesce(F.col("log") * share, F.lit(0.0))
    return (scored.drop("rare").join(rare, "text_key", "left")
            .select("doc_id", "n_tokens", (F.col("n_common") + F.coalesce(F.round(F.col("known") * share), F.lit(0))).cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + log - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("model") + log).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, docs.where(~held_out(7, 2))).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

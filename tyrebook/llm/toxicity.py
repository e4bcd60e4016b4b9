"""Toxicity scores from class-conditional Kneser-Ney language models.

Two byte n-gram models are fitted to labelled texts, one to toxic and one to ordinary texts. Each
predicts the next byte of a word from up to six bytes before it. A history that a class has rarely
seen backs off to continuation counts that both classes share, so a rare expression is judged by the
spellings it has in common with frequent ones, and an expression unknown to both says nothing.

Most words of a toxic text are ordinary ones. So its likelihood takes each word from the toxic model
with a small probability (``TOXIC_SHARE``) and else from the ordinary one. The two log-likelihoods
are compared after division by the text's length, and a logistic curve fitted to labelled texts that
the models have not seen turns the comparison into a score.

The models are fitted on a bounded sample of labelled texts (``per_class``), which bounds the table
that is broadcast. Scoring covers every text whole, in Arrow batches, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tyrebook.llm.words import Words, hash_words, slices, split_words

ORDER = 7
DISCOUNT = 0.75
SHARED_FLOOR = 1 / 256
TOXIC_SHARE = 0.002
PER_CLASS = 2000


class Grams(NamedTuple):
    """Sorted keys with a value each; ``get`` returns 0 for a key that isn't there."""

    key: np.ndarray
    value: np.ndarray

    def get(self, key: np.ndarray) -> np.ndarray:
        if not len(self.key):
            return np.zeros(len(key))
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[at] == key, self.value[at], 0)


class ToxicityModel(NamedTuple):
    """Logarithm of toxic over ordinary probability of each known n-gram.

    ``left`` has it for a known history followed by a byte that neither class has seen there.
    """

    ratio: Grams
    left: Grams


def read_words(column: pa.Array) -> Words:
    return split_words(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")))


def word_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends in each byte of each word, packed in 56 bits, and the word it is from.

    A word is closed by a blank; bytes before its start are 0.
    """
    length = words.end - words.start + 1
    first = np.concatenate([[0], np.cumsum(length)[:-1]]).astype(np.int64)[:len(length)]
    word = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(word)) - first[word]
    data = np.append(words.data, np.uint8(32))[words.start[word] + place].astype(np.uint64)
    data[first + length - 1] = 32
    grams = data.copy()
    for back in range(1, min(ORDER, len(data))):
        grams[back:] |= np.where(place[back:] >= back, data[:-back], np.uint64(0)) << np.uint64(8 * back)
    return grams, word


def sum_by_key(key: np.ndarray, weight: np.ndarray | None = None) -> Grams:
    unique, at = np.unique(key, return_inverse=True)
    return Grams(unique, np.bincount(at, weight, len(unique)).astype(float))


def fit_models(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> ToxicityModel:
    """Interpolated Kneser-Ney models of both classes from the counts of distinct n-grams."""
    byte = np.uint64(8)
    shared = np.full(len(grams), SHARED_FLOOR)
    for order in range(1, ORDER):
        keep = np.uint64(2 ** (8 * order) - 1)
        ways = sum_by_key(np.unique(grams & np.uint64(2 ** (8 * order + 8) - 1)) & keep)
        total, kinds = sum_by_key(ways.key >> byte, ways.value), sum_by_key(ways.key >> byte)
        low = grams & keep
        shared = (np.maximum(ways.get(low) - DISCOUNT, 0) + DISCOUNT * kinds.get(low >> byte) * shared) / total.get(low >> byte)
    history = grams >> byte
    histories, at = np.unique(history, return_inverse=True)
    chance, spare = [], []
    for count in (toxic, ordinary):
        total, kinds = np.bincount(at, count, len(histories)), np.bincount(at, count > 0, len(histories))
        spare.append(np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1))
        chance.append(np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[at] + spare[-1][at] * shared)
    return ToxicityModel(Grams(grams, np.log(chance[0] / chance[1])), Grams(histories, np.log(spare[0] / spare[1])))


def compare(model: ToxicityModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Toxic minus ordinary log-likelihood of each text, and its number of words.

    Each distinct word of a slice is looked up once.
    """
    gains, counts = [np.zeros(0)], [np.zeros(0, np.int64)]
    for begin, end in slices(column):
        words = read_words(column[begin:end])
        _, first, at = np.unique(hash_words(words), return_index=True, return_inverse=True)
        grams, word = word_grams(words._replace(start=words.start[first], end=words.end[first]))
        place = np.minimum(np.searchsorted(model.ratio.key, grams), max(len(model.ratio.key) - 1, 0))
        if len(model.ratio.key):
            known = model.ratio.key[place] == grams
            ratio = np.where(known, model.ratio.value[place], 0)
            ratio[~known] = model.left.get(grams[~known] >> np.uint64(8))
        else:
            ratio = np.zeros(len(grams))
        ratio = np.bincount(word, ratio, len(first))
        gain = np.log1p(TOXIC_SHARE * np.expm1(np.minimum(ratio, 50)))
        gains.append(np.bincount(words.row, gain[at], words.rows))
        counts.append(np.bincount(words.row, minlength=words.rows))
    return np.concatenate(gains), np.concatenate(counts)


def features(gain: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The comparison a word and a square root of words, and a constant."""
    count = np.maximum(count, 1)
    return np.stack([100 * gain / count, 5 * gain / np.sqrt(count), np.ones(len(gain))], axis=1)


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic curve, by Newton's method."""
    curve = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * curve
        curve += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(len(curve)), slope)
    return curve


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = np.asarray(batch["toxic"]).astype(bool)
        for begin, end in slices(batch["text"]):
            words = read_words(batch["text"][begin:end])
            grams, word = word_grams(words)
            unique, at = np.unique(grams, return_inverse=True)
            toxic = label[begin:end][words.row[word]] if len(word) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(unique.astype(np.int64)), pa.array(np.bincount(at, toxic, len(unique))),
                 pa.array(np.bincount(at, ~toxic, len(unique)))], ["gram", "toxic", "ordinary"])


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS,
                   column: str = "toxicity") -> DataFrame:
    """Adds to each document a toxicity score from 0 to 1 (over one half: rather toxic).

    ``labels`` (doc_id, toxic) names the documents to learn from; at most ``per_class`` of either
    class, drawn by a hash of their ids, train the models, and a third as many fit the curve. Rows
    of ``labels`` without an id or label are ignored. All columns of ``docs`` are kept; one that is
    already named like ``column`` is replaced. A null or blank text scores what the curve gives for
    no evidence. With labels of one class or none, the score only reflects how common they are.
    """
    spark = docs.sparkSession
    drawn = F.xxhash64(F.lit("toxicity"), "doc_id")
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    share = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    text = docs.select("doc_id", "text")

    def sample(fold: str, most: int) -> DataFrame:
        of = [labels.where(F.col("toxic") == k).where(F.pmod(drawn, F.lit(4)).isin(0) == (fold == "curve"))
              .orderBy(drawn, "doc_id").limit(most) for k in (0, 1)]
        return text.join(F.broadcast(of[0].unionAll(of[1])), "doc_id").select("text", "toxic")

    counts = (sample("models", per_class).mapInArrow(count_grams, "gram long, toxic double, ordinary double")
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
              .toArrow().sort_by("gram"))
    model = fit_models(*(counts[c].to_numpy().astype(t) for c, t in (("gram", np.uint64), ("toxic", float), ("ordinary", float))))
    sent = spark.sparkContext.broadcast(model)

    def gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, count = compare(sent.value, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(value), pa.array(count)], ["toxic", "gain", "words"])

    seen = sample("curve", -(-per_class // 3)).mapInArrow(gain, "toxic int, gain double, words long").toArrow()
    y = seen["toxic"].to_numpy()
    weight = np.array([share.get(k, 0) / max(1, (y == k).sum()) for k in (0, 1)])
    weight *= len(y) / max(1, sum(share.values()))
    curve = fit_curve(features(seen["gain"].to_numpy(), seen["words"].to_numpy()), y, weight[y])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = features(*compare(sent.value, batch["text"])) @ curve
            kept = [k for k in batch.schema.names if k != column]
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in kept), pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30))))], [*kept, column])

    docs = docs.drop(column)
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def held_out(modulus: int, remainder: int, doc_id: str = "doc_id") -> F.Column:
    """True for the ids whose CRC-32, written as text, leaves the remainder; never null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(5, 0))
    scored = score_toxicity(docs, labels, column="score")
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

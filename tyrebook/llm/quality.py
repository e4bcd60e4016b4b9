"""Quality rules for texts: repetition within a text, and lines that a host puts on many of its pages.

Lines are compared without regard to case, digits, punctuation and spacing, by a 64-bit hash. A line is
common if more documents of a host have it than the limit allows. Copies of one text also share their
lines, and removing those would empty them all. So only documents that are mostly made of other lines
count against a line, and copies are left to the removal of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tyrebook.llm.skew import join_counted
from tyrebook.llm.words import SPACE, Words, hash_runs, hash_words, mix, slices, split_words, text_bytes
from tyrebook.session import materialize

LEAST_WORDS = 10
REPEAT_WINDOW = 5
MOST_REPEATED_PERCENT = 20
#: More documents of a host than this may not have the same line.
MOST_DOCUMENTS = 20
#: A document is depleted if fewer than LEAST_WORDS words are left, or fewer than this share.
LEAST_SHARE = 0.2
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CONTINUED = np.arange(256) >> 6 == 2
NEWLINE = 10
#: Bytes that tell lines apart: letters, other characters beyond ASCII, and the ends of lines.
TELLING = np.array([b > 127 or chr(b).isalpha() or b == NEWLINE for b in range(256)])


def split_lines(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Byte span of each line of each text; a text has one line more than line ends."""
    ends = np.flatnonzero(data == NEWLINE)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(ends, offsets)) + 1)
    return Words(data, np.sort(np.append(ends + 1, offsets[:-1])), np.sort(np.append(ends, offsets[1:])), row, len(offsets) - 1)


def hash_filled(lines: Words) -> np.ndarray:
    """A hash of each line, 0 for empty ones."""
    filled = np.flatnonzero(lines.end > lines.start)
    out = np.zeros(len(lines.start), np.uint64)
    out[filled] = hash_words(lines._replace(start=lines.start[filled], end=lines.end[filled]))
    return out


def count_repeats(words: Words) -> np.ndarray:
    """How many words of each text lie in a window of five words that the text has twice or more."""
    run = hash_runs(hash_words(words), REPEAT_WINDOW)
    start = np.flatnonzero(words.row[:len(run)] == words.row[REPEAT_WINDOW - 1:]) if len(run) else np.zeros(0, np.int64)
    _, at, count = np.unique(mix(words.row[start].astype(np.uint64)) + run[start], return_inverse=True, return_counts=True)
    edge = np.zeros(len(words.start) + REPEAT_WINDOW, np.int64)
    again = start[count[at] > 1]
    edge[again] += 1
    edge[again + REPEAT_WINDOW] -= 1
    return np.bincount(words.row[np.cumsum(edge[:len(words.row)]) > 0], minlength=words.rows)


def count_copied_lines(column: pa.Array) -> np.ndarray:
    """How many lines with a word equal an earlier line of their text."""
    lines = split_lines(*text_bytes(column))
    filled = np.concatenate([[0], np.cumsum(~SPACE[lines.data])])
    held = np.flatnonzero(filled[lines.end] > filled[lines.start])
    row = lines.row[held]
    key = mix(row.astype(np.uint64)) + hash_filled(lines)[held]
    new = np.unique(key, return_index=True)[1]
    return np.bincount(row, minlength=lines.rows) - np.bincount(row[new], minlength=lines.rows)


def measure(column: pa.Array) -> list[np.ndarray]:
    """The figures named in COUNTS for each text."""
    words = split_words(column)

    def total(counted: np.ndarray) -> np.ndarray:
        seen = np.concatenate([[0], np.cumsum(counted[words.data])])
        return np.bincount(words.row, seen[words.end] - seen[words.start], words.rows).astype(np.int64)

    return [np.bincount(words.row, minlength=words.rows), total(~CONTINUED), total(SYMBOLS), count_copied_lines(column), count_repeats(words)]


def hash_lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of words of each line; lines without a letter have the hash 0."""
    data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    telling = TELLING[data]
    lines = split_lines(data[telling], np.concatenate([[0], np.cumsum(telling)])[offsets])
    words, whole = split_words(column), split_lines(*text_bytes(column))
    return lines.row, hash_filled(lines), np.diff(np.searchsorted(words.start, np.append(whole.start, len(whole.data))))


def common_lines(docs: DataFrame, most: int) -> DataFrame:
    """The common lines of each document (key, host, text), as (key, lines)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                row, line, words = hash_lines(part["text"])
                total = np.bincount(row, words, end - begin).astype(np.int64)[row]
                new = np.unique(mix(row.astype(np.uint64)) + line, return_index=True)[1]
                new = new[line[new] != 0]
                taken = [part[k].take(pa.array(row[new])) for k in ("key", "host")]
                yield pa.RecordBatch.from_arrays([*taken, *(pa.array(x[new]) for x in (line.view(np.int64), words, total))], ["key", "host", "line", "words", "total"])

    host = docs.schema["host"].dataType.simpleString()
    lines = docs.mapInArrow(work, f"key long, host {host}, line long, words long, total long")
    lines = lines.withColumn("place", F.xxhash64("host", "line")).drop("host")

    def frequent(lines: DataFrame) -> DataFrame:
        return materialize(lines.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most))

    shared = join_counted(lines, frequent(lines), "place", "n").groupBy("key").agg(
        F.first("total").alias("total"), F.sum("words").alias("shared"), F.collect_list(F.struct("place", "line")).alias("lines"))
    shared = materialize(shared)
    other = shared.where("2 * shared <= total").select(F.explode("lines.place").alias("place"))
    placed = shared.select("key", F.explode("lines").alias("line")).select("key", "line.place", "line.line")
    return join_counted(placed, frequent(other), "place", "n").groupBy("key").agg(F.collect_set("line").alias("lines"))


def apply_quality_rules(docs: DataFrame, host: str = "source", most: int = MOST_DOCUMENTS) -> DataFrame:
    """Removes lines that more than ``most`` documents of a host have, and judges what is left of each text.

    Adds the figures of the text as it was: n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words; base_failed, true for texts of under 10 words or with over a fifth of their words in
    repeated windows; n_left, the words that remain; and kept, false if base_failed or depleted. No row
    is dropped. A null text has no words and stays null; documents without a host form one host; each of
    several equal rows counts as a document. Columns already named like the new ones are replaced.
    """
    added = [*COUNTS, "base_failed", "n_left", "kept"]
    docs = docs.drop(*added)
    place = {name: f"c{k}" for k, name in enumerate(docs.columns)}
    keyed = docs.toDF(*place.values()).withColumn("key", F.xxhash64(place["doc_id"], place[host], place["text"]))
    found = common_lines(keyed.select("key", F.col(place[host]).alias("host"), F.col(place["text"]).alias("text")), most)
    joined = keyed.join(found, "key", "left").select(*place.values(), "lines")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch[place["text"]]):
                part = batch.slice(begin, end - begin)
                counts = measure(part[place["text"]])
                text, left = part[place["text"]].to_pylist(), counts[0].copy()
                row, line, words = hash_lines(part[place["text"]])
                first = np.searchsorted(row, np.arange(end - begin + 1))
                for k in np.flatnonzero(part["lines"].is_valid()):
                    held = slice(first[k], first[k + 1])
                    gone = np.isin(line[held].view(np.int64), part["lines"][k].values.to_numpy())
                    left[k] -= words[held][gone].sum()
                    text[k] = "\n".join(x for x, out in zip(text[k].split("\n"), gone, strict=True) if not out)
                failed = (counts[0] < LEAST_WORDS) | (100 * counts[4] > MOST_REPEATED_PERCENT * counts[0])
                kept = ~failed & (left >= np.maximum(LEAST_WORDS, LEAST_SHARE * counts[0]))
                columns = [pa.array(text, pa.string()) if name == "text" else part[c] for name, c in place.items()]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, [*counts, failed, left, kept])], [*place, *added])

    kinds = [T.BooleanType() if c in ("base_failed", "kept") else T.LongType() for c in added]
    return joined.mapInArrow(work, T.StructType([*docs.schema.fields, *map(T.StructField, added, kinds)]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of each document's text, and whether it passes the quality rules."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return apply_quality_rules(docs).select("doc_id", *COUNTS, "n_left", "base_failed", "kept")

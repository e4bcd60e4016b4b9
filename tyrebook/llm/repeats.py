"""Removal of passages that an earlier document already has.

A window is a run of consecutive words. First, every task counts its documents' windows in a count-min
sketch of fixed size, and the sketches are added up. A window is counted by its anchor, the run of
``ANCHOR_WORDS`` words in it that hashes lowest: equal windows have equal anchors, and neighbours share
one, so a sketch holds five times as much text. The sum may overestimate how many documents have a
window, never underestimate. Then only windows that it puts in two documents or more are grouped
exactly. Past about 100 million anchors the sketch fills up and lets more windows through to the
grouping, which changes no result.

Of the windows that repeat within an Arrow batch all but the first are settled there, so even a
passage in every document sends one row a batch to the grouping. Windows are told apart by 88 bits of
two hashes: even among the 10^13 windows of 100 TB, less than one pair of different ones should agree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tyrebook.llm.names import set_aside
from tyrebook.llm.words import Words, hash_runs, hash_words, mix, slices, split_words

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
SKETCH_ROWS = 2
SKETCH_BITS = 26
PART_CELLS = 1 << 20
LAST_ID = 2**63 - 1


def hash_windows(column: pa.Array, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts and their hashes; first word, hash and anchor of each window."""
    words = split_words(column)
    key = hash_words(words)
    window, anchor = hash_runs(key, size), hash_runs(key, min(size, ANCHOR_WORDS))
    lowest, reach, need = anchor, 1, size - min(size, ANCHOR_WORDS) + 1
    while reach < need:
        step = min(reach, need - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        reach += step
    start = np.flatnonzero(words.row[:len(window)] == words.row[size - 1:]) if len(window) else np.zeros(0, np.int64)
    return words, key, start, window[start], lowest[start]


def second_hashes(key: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Another 24 bits of the windows that begin at these words, independent of their first hash."""
    key, out = mix(~key), np.zeros(len(start), np.uint64)
    for k in range(size):
        out = mix(out + key[start + k])
    return (out >> np.uint64(40)).astype(np.int32)


def sketch_cells(anchor: np.ndarray) -> list[np.ndarray]:
    """The anchor's cell in each row of the sketch."""
    return [(mix(anchor + np.uint64(k)) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64) + (k << SKETCH_BITS) for k in range(SKETCH_ROWS)]


def first_of_each(key: np.ndarray) -> np.ndarray:
    return np.unique(key, return_index=True)[1]


def pack_cells(cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a packed sketch row that hold these cells (sorted, distinct), and their bits there."""
    first = np.flatnonzero(np.diff(cell >> 3, prepend=-1))
    return cell[first] >> 3, np.bitwise_or.reduceat((128 >> (cell & 7)).astype(np.uint8), first) if len(first) else np.zeros(0, np.uint8)


def sketch_texts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The parts of a task's sketch: which cells count one document or more, and which two or more.

    A cell takes two bits, as every Python worker holds a whole sketch.
    """
    once, more = np.zeros((2, (SKETCH_ROWS << SKETCH_BITS) // 8), np.uint8)
    for batch in batches:
        for begin, end in slices(batch["text"]):
            words, _, start, _, anchor = hash_windows(batch["text"][begin:end], size)
            new = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]) | np.diff(words.row[start], prepend=-1).astype(np.uint64))
            row = words.row[start[new]].astype(np.uint64)
            for cell in sketch_cells(anchor[new[first_of_each(mix(row) + anchor[new])]]):
                cell, count = np.unique(cell, return_counts=True)
                at, bits = pack_cells(cell)
                more[at] |= once[at] & bits
                once[at] |= bits
                at, bits = pack_cells(cell[count > 1])
                more[at] |= bits
    for part in range(len(once) * 8 // PART_CELLS):
        held = slice(part * PART_CELLS // 8, (part + 1) * PART_CELLS // 8)
        if once[held].any():
            packed = [pa.array([zlib.compress(cells[held].tobytes(), 1)]) for cells in (once, more)]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *packed], ["part", "once", "more"])


def sketch_windows(docs: DataFrame, size: int) -> np.ndarray:
    """Which cells of the added-up sketch count two documents or more, as packed bits."""
    parts = (SKETCH_ROWS << SKETCH_BITS) // PART_CELLS
    schema = "part int, once binary, more binary"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, more = (np.frombuffer(zlib.decompress(p), np.uint8) for p in packed)
                seen = total.get(part)
                total[part] = [once, more] if seen is None else [seen[0] | once, seen[1] | more | seen[0] & once]
        for part, (once, more) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([b""]), pa.array([zlib.compress(more.tobytes(), 1)])], ["part", "once", "more"])

    added = docs.select("text").mapInArrow(lambda batches: sketch_texts(batches, size), schema).repartition("part").mapInArrow(add, schema)
    bits = np.zeros((parts, PART_CELLS // 8), np.uint8)
    for row in added.select("part", "more").toLocalIterator():
        bits[row["part"]] = np.frombuffer(zlib.decompress(bytes(row["more"])), np.uint8)
    return bits.ravel()


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """One row for each window (doc, window) that also starts in a document with a smaller id."""
    bits = docs.sparkSession.sparkContext.broadcast(sketch_windows(docs, size))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc"].to_numpy()
            docs_, windows, checks = [], [], []
            for begin, end in slices(batch["text"]):
                words, key, start, window, anchor = hash_windows(batch["text"][begin:end], size)
                likely = np.ones(len(start), bool)
                for cell in sketch_cells(anchor):
                    likely &= (bits.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                own, window = ids[begin + words.row[start[likely]]], window[likely]
                once = first_of_each(mix(own.astype(np.uint64)) + window)
                docs_.append(own[once])
                windows.append(window[once])
                checks.append(second_hashes(key, start[likely][once], size))
            doc, window, check = np.concatenate(docs_), np.concatenate(windows), np.concatenate(checks)
            order = np.lexsort((doc, check, window))
            doc, window, check = doc[order], window[order], check[order]
            first = (np.diff(window, prepend=~window[:1]) != 0) | (np.diff(check, prepend=~check[:1]) != 0)
            settled = ~first & (doc > doc[np.maximum.accumulate(np.where(first, np.arange(len(doc)), 0))])
            keep = first | settled
            yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(window[keep].view(np.int64)), pa.array(check[keep]), pa.array(settled[keep])],
                                             ["doc", "window", "check", "settled"])

    found = docs.select("doc", "text").mapInArrow(candidates, "doc long, window long, check int, settled boolean")
    group = Window.partitionBy(F.when(F.col("settled"), F.xxhash64("doc", "window")).otherwise(F.col("window")), "check", "settled")
    return found.withColumn("first", F.min("doc").over(group)).where("settled or doc > first").select("doc", "window")


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Removes from each text the words of every window that a document with a smaller id has too.

    Adds n_words (before) and n_removed. The words left are joined by one space; a text that loses
    none stays as it is. Windows are judged on the given texts, not on what is left of them. All other
    columns and repeated rows are kept; rows with the same doc_id don't count as earlier than each
    other, and rows without a doc_id come last. A null text has no words and stays null. Columns
    already named like the two new ones are replaced.
    """
    return set_aside(docs, ("doc_id", "text"), lambda docs: strip_repeats(docs, size))


def strip_repeats(docs: DataFrame, size: int) -> DataFrame:
    """``remove_repeats`` for documents whose other columns can't clash."""
    added = ["n_words", "n_removed"]
    names = docs.columns
    last = F.coalesce("doc_id", F.lit(LAST_ID))
    found = repeated_windows(docs.select(last.alias("doc"), "text"), size).groupBy("doc").agg(F.collect_list("window").alias("_windows"))
    joined = docs.withColumn("_doc", last).join(found, F.col("_doc") == F.col("doc"), "left").select(*names, "_windows")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                words, _, start, window, _ = hash_windows(part["text"], size)
                first, at = words.first(), np.searchsorted(start, words.first())
                text, removed = part["text"].to_pylist(), np.zeros(words.rows, np.int64)
                for row in np.flatnonzero(part["_windows"].is_valid()):
                    hit = np.isin(window[at[row]:at[row + 1]], part["_windows"][row].values.to_numpy().view(np.uint64))
                    edge = np.zeros(first[row + 1] - first[row] + 1, np.int64)
                    begins = start[at[row]:at[row + 1]][hit] - first[row]
                    np.add.at(edge, begins, 1)
                    np.add.at(edge, begins + size, -1)
                    kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0) + first[row]
                    removed[row] = len(edge) - 1 - len(kept)
                    if removed[row]:
                        text[row] = b" ".join(words.data[words.start[k]:words.end[k]].tobytes() for k in kept).decode()
                columns = [pa.array(text, pa.string()) if k == "text" else part[k] for k in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(first)), pa.array(removed)], [*names, *added])

    return joined.mapInArrow(strip, T.StructType([*docs.schema.fields, *(T.StructField(k, T.LongType()) for k in added)]))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    docs = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))

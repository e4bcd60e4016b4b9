"""Packing documents into training sequences by cutting-stock column generation.

A document's token ids are cut into full sequences and a rest. The rests are to be laid into sequences
with little room left over: a cutting-stock problem. Its data is the histogram of rest lengths in steps of
``LENGTH_STEP`` tokens, so it has the same few hundred numbers for any corpus. Long rests are rounded up to
full steps. Short ones would lose too much that way; as many of one length as fill whole steps exactly are
bundled and laid as one. A linear program chooses how often to use each pattern of lengths; new patterns come from a knapsack that prices
lengths by the program's dual values, until none would help. The counts are rounded down, the few
rests over are laid first-fit, and then every rest finds its place by its rank among those of its length.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tyrebook.llm.encoding import piece_encoder
from tyrebook.llm.words import slices
from tyrebook.session import materialize

SEQUENCE_TOKENS = 1024
LENGTH_STEP = 8
#: The program ends this close to the fewest sequences that could hold all tokens, or at its optimum.
CLOSE_ENOUGH = 1.003
END_ID = 0
RANKED_TOGETHER = 100_000


class Places(NamedTuple):
    """For one length: first rank of each pattern's places, places in a sequence, first sequence."""

    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray


class Bundles(NamedTuple):
    """For one length in tokens: rests in a bundle and rests in bundles, then size in steps and first rank among
    the items of that size, of the bundles and of the rests that lie alone."""

    each: int
    bundled: int
    size: int
    first: int
    alone_size: int
    alone_first: int


def best_pattern(value: np.ndarray, size: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack by dynamic programming: the dearest pattern of sizes that fits."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(size, space, "right")
        gain = value[:fits] + best[space - size[:fits]]
        best[space] = best[space - 1]
        if fits and gain.max() > best[space] + 1e-12:
            last[space] = gain.argmax()
            best[space] = gain[last[space]]
    pattern, space = np.zeros(len(size)), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= size[last[space]]
    return best[room], pattern


def solve(size: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often each is used, whole numbers that meet the demand exactly.

    ``size`` rises and is at most ``room``. Column generation by the revised simplex method.
    """
    basis = np.diag(room // size).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    moved = demand + np.linspace(0, 1e-3, len(size))
    while (use := inverse @ moved).sum() > CLOSE_ENOUGH * (demand @ size) / room:
        value, pattern = best_pattern(inverse.sum(axis=0), size, room)
        if value <= 1 + 1e-6:
            break
        step = inverse @ pattern
        out = np.argmin(np.where(step > 1e-9, use / np.maximum(step, 1e-9), np.inf))
        basis[:, out] = pattern
        inverse[out] /= step[out]
        others = np.arange(len(size)) != out
        inverse[others] -= step[others, None] * inverse[out]
    times = np.floor(np.maximum(np.linalg.solve(basis, demand), 0) + 1e-7)
    left = demand - basis @ times
    for item in np.flatnonzero(left < 0):
        for column in np.flatnonzero(basis[item] * times > 0):
            if left[item] < 0:
                undone = min(times[column], np.ceil(-left[item] / basis[item, column]))
                times[column] -= undone
                left += undone * basis[:, column]
    rest, rooms = [], np.zeros(0, int)
    for item in range(len(size) - 1, -1, -1):
        for _ in range(int(left[item])):
            at = np.flatnonzero(rooms >= size[item])
            if not len(at):
                rest.append(np.zeros(len(size)))
                rooms = np.append(rooms, room)
                at = [len(rooms) - 1]
            rest[at[0]][item] += 1
            rooms[at[0]] -= size[item]
    used = times > 0
    return np.concatenate([basis.T[used], np.array(rest).reshape(-1, len(size))]), np.concatenate([times[used], np.ones(len(rest))]).astype(np.int64)


def bundle(counts: dict[int, int], room: int) -> tuple[dict[int, Bundles], dict[int, int]]:
    """How the rests of each length become items of whole steps, and the number of items of each size."""
    bundles, items = {}, Counter()
    for length, count in sorted(counts.items()):
        each = LENGTH_STEP // math.gcd(length, LENGTH_STEP) if length * LENGTH_STEP <= room else 1
        alone_size = min(math.ceil(length / LENGTH_STEP), room // LENGTH_STEP)
        size = each * length // LENGTH_STEP if each > 1 else alone_size
        whole = count // each
        first = items[size]
        items[size] += whole
        bundles[length] = Bundles(each, whole * each, size, first, alone_size, items[alone_size])
        items[alone_size] += count - whole * each
    return bundles, {size: count for size, count in items.items() if count}


def plan(counts: dict[int, int], room: int) -> dict[int, Places]:
    """Where the items of each size go, by their rank."""
    size = np.array(sorted(counts))
    patterns, times = solve(size, np.array([counts[s] for s in size.tolist()], float), room) if len(size) else (np.zeros((0, 0)), np.zeros(0, np.int64))
    begin = np.cumsum(times) - times
    places = {}
    for k, s in enumerate(size.tolist()):
        at = np.flatnonzero(patterns[:, k])
        each = patterns[at, k].astype(np.int64)
        places[s] = Places(np.cumsum(each * times[at]) - each * times[at], each, begin[at])
    return places


def cut_documents(docs: DataFrame, ranks: str, room: int) -> DataFrame:
    """Pieces of each document's ids: as many full sequences as it fills, and a rest."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(ranks)
        for batch in batches:
            for begin, end in slices(batch["text"]):
                length, ids = encoder.encode(batch["text"][begin:end])
                ends = np.cumsum(length)
                row, start, size, crc = [], [], [], []
                for k, (a, b) in enumerate(zip((ends - length).tolist(), ends.tolist(), strict=True)):
                    own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                    for at in range(0, len(own), room):
                        row.append(k)
                        start.append(at)
                        size.append(min(room, len(own) - at))
                        crc.append(zlib.crc32(own[at:at + room]))
                at = np.array(row, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][begin:end].take(pa.array(at)), *(pa.array(c, pa.int64()) for c in (start, size, crc)), pa.array(length[at] + 1)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, ranks: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Lays the token ids of ``docs`` (doc_id, text) into sequences of at most ``room`` tokens.

    ``ranks`` is the path of a byte-level vocabulary that every executor can read. Each document is
    closed by id 0, so a null or empty text has one token. Returns a row for each piece: doc_id, start
    and length in the document's ids, their ids_crc32 (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset in the sequence. Repeated rows are documents of their own.
    """
    pieces = cut_documents(docs, ranks, room)
    pieces = materialize(pieces.withColumn("spread", F.xxhash64("doc_id", "start", "ids_crc32")))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    bundles, items = bundle(counts, room)
    places = plan(items, room // LENGTH_STEP)

    parts = max(1, sum(counts.values()) // RANKED_TOGETHER)
    pieces = pieces.withColumn("part", F.pmod("spread", F.lit(parts)))
    before = (pieces.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).drop("count"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("spread", "doc_id", "start")) - 1
    ranked = pieces.withColumn("rank", rank).join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            size, item, inside, sequence, slot = np.zeros((5, len(rank)), np.int64)
            for n in np.unique(length).tolist():
                own, b = np.flatnonzero(length == n), bundles[n]
                alone = rank[own] >= b.bundled
                size[own] = np.where(alone, b.alone_size, b.size)
                item[own] = np.where(alone, b.alone_first + rank[own] - b.bundled, b.first + rank[own] // b.each)
                inside[own] = np.where(alone, 0, rank[own] % b.each)
            for s in np.unique(size).tolist():
                own = np.flatnonzero(size == s)
                at = np.searchsorted(places[s].first, item[own], "right") - 1
                within = item[own] - places[s].first[at]
                sequence[own] = places[s].sequence[at] + within // places[s].each[at]
                slot[own] = (s * room + within % places[s].each[at]) * LENGTH_STEP + inside[own]
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in names), pa.array(sequence), pa.array(slot)], [*names, "sequence_id", "slot"])

    laid = ranked.select(*names, "rank").mapInArrow(place, ", ".join(f"{k} long" for k in [*names, "sequence_id", "slot"]))
    offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    return laid.withColumn("offset", F.coalesce(offset, F.lit(0))).drop("slot")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    ranks = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks)

"""Runs of words that repeat with a period, such as a phrase said over and over.

A run of period p is a stretch in which every word equals the one p before it. A stretch of such pairs
that is long enough crosses a point of a grid as coarse as the period, so each period only looks at its
grid points and asks how far the words there and p further on agree, to the right and to the left. The
grids of all periods together have about n log n points.

How far two places agree is found by comparing few words: in a difference cover any two places reach
sampled ones at the same short distance. Only the suffixes at sampled places are sorted, and only if some pair
agrees that far; the rest is the lowest value between their ranks, read from a sparse table. Texts
are laid end to end in slices of some megabytes with a mark of its own after each, so nothing
agrees across texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from tyrebook.llm.words import Words, hash_words, slices, split_words

#: Differences of these numbers give every remainder of the division by PERIOD_OF_COVER.
COVER = (3, 6, 7, 12, 14)
PERIOD_OF_COVER = 21
LEAST_WORDS = 24
LEAST_ROUNDS = 3
PAIRS_AT_ONCE = 1 << 20
#: DISTANCE[i, j] is how far to go from places with these remainders to sampled ones.
SAMPLED = np.isin(np.arange(PERIOD_OF_COVER), COVER)
DISTANCE = np.array([[next(d for d in range(PERIOD_OF_COVER) if SAMPLED[(i + d) % PERIOD_OF_COVER] and SAMPLED[(j + d) % PERIOD_OF_COVER])
                      for j in range(PERIOD_OF_COVER)] for i in range(PERIOD_OF_COVER)])


def name_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers pairs of small numbers in their order."""
    return np.unique(first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1]


class Agreement:
    """Tells for any two places of a sequence how many values from there on are equal."""

    def __init__(self, values: np.ndarray):
        self.count = len(values)
        self.values = np.concatenate([values, np.full(2 * PERIOD_OF_COVER, -1)])

    @cached_property
    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the suffix at each sampled place, and the sparse table of what neighbours in rank share."""
        place = np.flatnonzero(SAMPLED[np.arange(self.count) % PERIOD_OF_COVER])
        index = np.zeros(self.count + 1, np.int64)
        index[place] = np.arange(1, len(place) + 1)
        name = self.values[place]
        for k in range(1, PERIOD_OF_COVER):
            name = name_pairs(name, self.values[place + k] + 1)
        levels, step = [name], PERIOD_OF_COVER
        while name.max(initial=0) + 1 < len(place):
            later = index[np.minimum(place + step, self.count)]
            name = name_pairs(name, np.concatenate([[0], name + 1])[later])
            levels.append(name)
            step *= 2
        order = np.empty(len(place), np.int64)
        order[name] = np.arange(len(place))
        left, right = place[order[:-1]], place[order[1:]]
        shared = np.zeros(len(left), np.int64)
        for k in reversed(range(len(levels))):
            step, named = PERIOD_OF_COVER << k, np.concatenate([[-1], levels[k]])
            a, b = named[index[np.minimum(left + shared, self.count)]], named[index[np.minimum(right + shared, self.count)]]
            shared += np.where((a == b) & (a >= 0), step, 0)
        for _ in range(PERIOD_OF_COVER):
            at = np.minimum(left + shared, self.count), np.minimum(right + shared, self.count)
            shared += (self.values[at[0]] == self.values[at[1]]) & (at[1] < self.count) & (at[0] < self.count)
        table = [shared]
        while 2 << (len(table) - 1) <= len(shared):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        rank = np.zeros(self.count, np.int64)
        rank[place] = name
        return rank, np.array([np.pad(row, (0, len(shared) - len(row))) for row in table])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How far the values from each place ``left`` equal those from the place ``right``, which is another one."""
        length = np.zeros(len(left), np.int64)
        alive = np.arange(len(left))
        need = DISTANCE[left % PERIOD_OF_COVER, right % PERIOD_OF_COVER]
        for k in range(PERIOD_OF_COVER):
            alive = alive[(need[alive] <= k) | (self.values[left[alive] + k] == self.values[right[alive] + k])]
            length[alive] = np.minimum(k + 1, need[alive])
        alive = alive[np.maximum(left[alive], right[alive]) + need[alive] < self.count]
        if len(alive):
            rank, table = self.samples
            a, b = rank[left[alive] + need[alive]], rank[right[alive] + need[alive]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.log2(high - low).astype(np.int64)
            length[alive] += np.minimum(table[level, low], table[level, high - (1 << level)])
        return length


def grid_points(size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place in it and period of every grid point, for texts of ``size`` words, some at a time."""
    most = np.where(size >= LEAST_WORDS, size // LEAST_ROUNDS, 0)
    text = np.repeat(np.arange(len(size)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = np.maximum((LEAST_ROUNDS - 1) * period, LEAST_WORDS - period)
    points = (size[text] - period + step - 1) // step
    end = np.cumsum(points)
    begin = 0
    while begin < len(text):
        stop = max(begin + 1, int(np.searchsorted(end, (end[begin - 1] if begin else 0) + PAIRS_AT_ONCE, "right")))
        held = slice(begin, stop)
        number = np.arange(int(points[held].sum())) - np.repeat(np.cumsum(points[held]) - points[held], points[held])
        yield np.repeat(text[held], points[held]), number * np.repeat(step[held], points[held]), np.repeat(period[held], points[held])
        begin = stop


def find_runs(words: Words, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, length and period of all runs, in this order."""
    first = words.first()
    size = np.diff(first)
    name = np.unique(hash_words(words, lower), return_inverse=True)[1]
    total = len(name) + words.rows
    values = np.empty(total, np.int64)
    values[np.arange(len(name)) + words.row] = name
    values[first[1:] + np.arange(words.rows)] = len(name) + np.arange(words.rows)
    base = first[:-1] + np.arange(words.rows)
    ahead, back = Agreement(values), Agreement(values[::-1])
    found = [np.zeros((4, 0), np.int64)]
    for text, place, period in grid_points(size):
        left = base[text] + place
        same = values[left] == values[left + period]
        text, place, period, left = text[same], place[same], period[same], left[same]
        after = ahead(left, left + period)
        before = back(total - 1 - left, total - 1 - left - period) - 1
        length = before + after + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * period)
        found.append(np.array([text, place - before, length, period])[:, long])
    text, start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start, text))
    text, start, length, period = text[order], start[order], length[order], period[order]
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)
    order = np.lexsort((period[new], start[new], text[new]))
    return text[new][order], start[new][order], length[new][order], period[new][order]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Finds the periodic runs of each text and writes them out once.

    A run has at least 24 words and three rounds of its smallest period. Adds n_words, runs (start,
    length and period in words, by start and then period) and collapsed: the text's words joined by one
    space, without those that any run contains after its first round. Words are runs of characters other
    than ASCII white space and compared as they are. A null or blank text has no words and no runs.
    Columns already named like the new ones are replaced; all others and repeated rows are kept.
    """
    added = ["n_words", "runs", "collapsed"]
    docs = docs.drop(*added)
    names = [*docs.columns, *added]
    run = T.StructType([T.StructField(k, T.LongType()) for k in ("start", "length", "period")])
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                words = split_words(part["text"])
                text, start, length, period = find_runs(words)
                first = words.first()
                edge = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(edge, first[text] + start + period, 1)
                np.add.at(edge, first[text] + start + length, -1)
                kept = np.cumsum(edge[:-1]) == 0
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(words.rows + 1)), pa.int32()),
                                                pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"]))
                columns = [pa.array(np.diff(first), pa.int64()), runs, join_words(words, kept)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names)

    return docs.mapInArrow(work, schema)


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text joined by one space."""
    start, end, row = words.start[kept], words.end[kept], words.row[kept]
    size = end - start + 1
    place = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
    data = np.append(words.data, np.uint8(32))[place]
    data[np.cumsum(size) - 1] = 32
    held = np.bincount(row, size, words.rows).astype(np.int64)
    last = np.cumsum(held)[held > 0] - 1
    offsets = np.concatenate([[0], np.cumsum(held - (held > 0))]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(words.rows, pa.py_buffer(offsets), pa.py_buffer(np.delete(data, last))).cast(pa.string())

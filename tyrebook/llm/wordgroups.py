"""A log-bilinear model of word groups within classes.

The words of a class fall into a fixed number of groups by their hashes. The vectors of the two words before,
added up, predict the group: their products with the vectors of all groups of the class, on top of how
often each group occurs, give normalised probabilities. Word vectors have a fixed number of places,
which words share by hash. So the model is equally large for any corpus, and what grows with the corpus, the
count of every single word, is left to whoever divides a group among its words.

Training is noise-contrastive: the model learns to tell the group that followed from groups drawn by
frequency alone. The noise is not drawn but summed over all groups by its probability. Tasks each learn from
their own texts, beginning alike, and then their vectors are averaged. A row weighs as much as the task
has learned about it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tyrebook.llm.words import mix

GROUPS, PLACES, DIMENSIONS = 128, 1 << 16, 16
NOISE, BATCH, RATE = 16, 512, 0.15
#: Rows of vectors that travel together.
BLOCK = 4096
BLOCKS = "kind int, block long, vectors binary, weights binary"


class Model(NamedTuple):
    """Share of each group in its class, vectors of the words before, and vectors of the groups."""

    share: np.ndarray
    words: np.ndarray
    groups: np.ndarray


def group_of(key: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Group of each word of the class ``kind``, numbered over all classes."""
    return kind * GROUPS + (mix(key.view(np.uint64)) % np.uint64(GROUPS)).astype(np.int64)


def context_places(key: np.ndarray, back: int) -> np.ndarray:
    """Place of the vector of a word that stands ``back`` words before."""
    return (mix(key.view(np.uint64) + np.uint64(back)) % np.uint64(PLACES)).astype(np.int64)


def untrained(mass: np.ndarray) -> Model:
    """The model that only knows the ``mass`` of each group: what its words count together."""
    share = mass.reshape(-1, GROUPS) / mass.reshape(-1, GROUPS).sum(axis=1, keepdims=True)
    words = np.random.default_rng(3).normal(0, 0.3, (PLACES, DIMENSIONS)).astype(np.float32)
    return Model(share.astype(np.float32), words, np.zeros((len(mass), DIMENSIONS), np.float32))


def by_class(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the words of each class, some hundred at a time."""
    kind = group // GROUPS
    order = np.argsort(kind, kind="stable")
    ends = np.cumsum(np.bincount(kind)) if len(kind) else []
    begin = 0
    for k, end in enumerate(ends):
        for at in range(begin, end, BATCH):
            yield k, order[at:min(at + BATCH, end)]
        begin = end


def add_rows(to: np.ndarray, seen: np.ndarray, row: np.ndarray, slope: np.ndarray) -> None:
    """Moves rows of ``to`` along the sums of their slopes, by steps that shrink as slopes add up (Adagrad)."""
    order = np.argsort(row, kind="stable")
    row = row[order]
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    total, row = np.add.reduceat(slope[order], first), row[first]
    seen[row] += (total * total).mean(axis=1)
    to[row] += RATE * total / np.sqrt(seen[row] + 1)[:, None]


def learn(model: Model, seen: tuple[np.ndarray, np.ndarray], group: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
    """One pass over words, given as their groups and the places of the two words before each."""
    for kind, at in by_class(group):
        own = slice(kind * GROUPS, (kind + 1) * GROUPS)
        vectors, ahead = model.groups[own], model.words[near[at]] + model.words[far[at]]
        real = 1 / (1 + np.exp(np.float32(np.log(NOISE)) - ahead @ vectors.T))
        slope = -NOISE * model.share[kind] * real
        followed = np.arange(len(at)), group[at] - kind * GROUPS
        slope[followed] += 1 - real[followed]
        back = slope @ vectors
        total = slope.T @ ahead
        seen[1][own] += (total * total).mean(axis=1)
        vectors += RATE * total / np.sqrt(seen[1][own] + 1)[:, None]
        add_rows(model.words, seen[0], np.concatenate([near[at], far[at]]), np.concatenate([back, back]))


def log_groups(model: Model, group: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Log10-probability of each group within its class."""
    out = np.zeros(len(group))
    for kind, at in by_class(group):
        ahead = model.words[near[at]] + model.words[far[at]]
        value = ahead @ model.groups[kind * GROUPS:(kind + 1) * GROUPS].T + np.log(model.share[kind])
        most = value.max(axis=1)
        out[at] = value[np.arange(len(at)), group[at] - kind * GROUPS] - most - np.log(np.exp(value - most[:, None]).sum(axis=1))
    return out / np.log(10)


def blocks(model: Model, seen: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The vectors that a task has learned, and their weights, in ``BLOCKS``."""
    for kind, (vectors, weight) in enumerate(zip((model.words, model.groups), seen, strict=True)):
        for begin in range(0, len(vectors), BLOCK):
            if weight[begin:begin + BLOCK].any():
                part = vectors[begin:begin + BLOCK], weight[begin:begin + BLOCK]
                yield pa.RecordBatch.from_arrays([pa.array([kind], pa.int32()), pa.array([begin]), *(pa.array([p.tobytes()]) for p in part)],
                                                 ["kind", "block", "vectors", "weights"])


def average(parts: pa.Table) -> pa.Table:
    """One block of the vectors that several tasks have learned for the same rows."""
    total = weights = 0
    for vectors, weight in zip(parts["vectors"], parts["weights"], strict=True):
        own = np.frombuffer(weight.as_buffer(), np.float32) + np.float32(1e-6)
        total = total + own[:, None] * np.frombuffer(vectors.as_buffer(), np.float32).reshape(-1, DIMENSIONS)
        weights = weights + own
    return pa.table([parts["kind"][:1], parts["block"][:1], pa.array([(total / weights[:, None]).tobytes()]), pa.array([weights.tobytes()])],
                    ["kind", "block", "vectors", "weights"])


def assemble(model: Model, learned: pa.Table) -> Model:
    """The model with all learned blocks."""
    for kind, block, vectors in zip(*(learned[name] for name in ("kind", "block", "vectors")), strict=True):
        rows = np.frombuffer(vectors.as_buffer(), np.float32).reshape(-1, DIMENSIONS)
        (model.words, model.groups)[kind.as_py()][block.as_py():block.as_py() + len(rows)] = rows
    return model

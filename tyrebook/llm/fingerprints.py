"""Document fingerprints from content-defined chunks.

A gear hash runs over the bytes of a text and ends a chunk where it hits a mask. The mask is normalised:
strict before a chunk has its usual size, loose after it, so that sizes stay close together. Since only
the content decides, an edit changes the chunks it touches and shifts the others as they are. The
fingerprint is the set of the chunks' digests with their lengths. How much of the shorter text's length
lies in chunks that both texts have measures containment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tyrebook.llm.words import BYTE_KEYS, Words, hash_words, slices, text_bytes

SHORTEST, USUAL, LONGEST = 16, 32, 128
STRICT, LOOSE = np.uint32(31 << 27), np.uint32(7 << 29)
#: Texts chunked at once; the work on a byte takes about 100 bytes of memory.
CHUNKED_BYTES = 1 << 18
ENTRY = np.dtype([("digest", ">u4"), ("length", "u1")])


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of the last ``SHORTEST`` bytes."""
    held, reach = (BYTE_KEYS >> np.uint64(32)).astype(np.uint32)[data], 1
    while reach < SHORTEST:
        held[reach:] = held[reach:] + (held[:-reach] << np.uint32(reach))
        reach *= 2
    return held


def next_cut(cuts: np.ndarray, size: int) -> np.ndarray:
    """For each place from 0 to ``size``, the first of the rising ``cuts`` that isn't before it."""
    return np.append(cuts, 2 * size + LONGEST)[np.searchsorted(cuts, np.arange(size + 1))]


def chunk(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, digest and length of each chunk of the texts."""
    data, offsets = text_bytes(column)
    size = len(data)
    held = gear_hash(data)
    strict, loose = (next_cut(np.flatnonzero((held & mask) == 0) + 1, size) for mask in (STRICT, LOOSE))
    at = np.arange(size + 1)
    early, late = strict[np.minimum(at + SHORTEST, size)], loose[np.minimum(at + USUAL, size)]
    end = np.where(early < at + USUAL, early, np.minimum(late, at + LONGEST)).tolist()
    start: list[int] = []
    for place, last in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        while place < last:
            start.append(place)
            place = end[place]
    begin = np.array(start, np.int64)
    row = np.searchsorted(offsets, begin, "right") - 1
    ends = np.minimum(np.append(begin[1:], size), offsets[row + 1]) if len(begin) else begin
    return row, hash_words(Words(data, begin, ends, row, len(column))) >> np.uint64(32), ends - begin


def fingerprint(column: pa.Array) -> list[str]:
    """Each text's distinct chunks in order of digest: eight hexadecimal digits and two for the length."""
    row, digest, length = chunk(column)
    key, first = np.unique((row.astype(np.uint64) << np.uint64(32)) | digest, return_index=True)
    entries = np.empty(len(key), ENTRY)
    entries["digest"], entries["length"] = digest[first], length[first]
    text, at = entries.tobytes().hex(), 2 * ENTRY.itemsize * np.searchsorted(key >> np.uint64(32), np.arange(len(column) + 1))
    return [text[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds the fingerprint of each text column named in ``columns``, under the name given there.

    Null and empty texts have an empty fingerprint. All columns and repeated rows are kept; columns
    already named like a new one are replaced.
    """
    docs = docs.drop(*columns.values())
    names = docs.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch[next(iter(columns))]):
                part = batch.slice(begin, end - begin)
                new = [pa.array([f for a, b in slices(part[c], CHUNKED_BYTES) for f in fingerprint(part[c][a:b])], pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*names, *columns.values()])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, *(T.StructField(c, T.StringType()) for c in columns.values())]))


def contained(a: str, b: str) -> float:
    """Shared share of the shorter of two fingerprinted texts; 1 for equal ones, even if empty."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f), ENTRY) for f in (a, b))
    _, at, _ = np.intersect1d(x["digest"], y["digest"], assume_unique=True, return_indices=True)
    least = min(x["length"].sum(dtype=np.int64), y["length"].sum(dtype=np.int64))
    return min(1.0, float(x["length"][at].sum(dtype=np.int64) / least)) if least else 0.0


@F.pandas_udf(T.DoubleType())
def containment(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns, from 0 to 1."""
    return pd.Series([contained(x or "", y or "") for x, y in zip(a, b, strict=True)], dtype=float)

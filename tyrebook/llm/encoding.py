"""Token ids of whole texts, with the work on repeated content done once.

``ChunkEncoder`` serves tokenizers of the ``tokenizers`` library that drop white space. A rolling hash
over four words cuts each text into chunks, so a passage that documents share falls into the same
chunks wherever it stands. A chunk that came up before is not encoded again. The words of a new
chunk are looked up in a memory of encoded words, which a Python worker keeps from task to task.
Each distinct join of two chunks is then encoded in one piece. Where that disagrees with the chunks'
own ids, the texts concerned are encoded anew as a whole, so the ids are always those of the
tokenizer.

``PieceEncoder`` does the same for byte-level vocabularies that keep white space, in pieces of a word
and the blanks before it; no token of such a vocabulary reaches from a word into the blanks after it.

Memory is bounded by the longest text and ``MOST_KNOWN`` remembered words. A word is recognised by
a 64-bit hash.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from tokenizers import Tokenizer

from tyrebook.llm.words import Words, hash_runs, hash_words, mix, slices, split_words, text_bytes

MOST_KNOWN = 2_000_000
CHUNK_WORDS = 64
ROLLING_WORDS = 4
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII, which a word of ``words.py`` may hold.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices of many runs, one after the other."""
    end = np.cumsum(length)
    return np.arange(int(end[-1]) if len(end) else 0) + np.repeat(start - (end - length), length)


class Known:
    """Token ids of the words seen so far, by hash."""

    def __init__(self) -> None:
        self.key = np.zeros(0, np.uint64)
        self.start = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def missing(self, key: np.ndarray) -> np.ndarray:
        if not len(self.key):
            return np.ones(len(key), bool)
        return self.key[np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)] != key

    def add(self, key: np.ndarray, length: np.ndarray, ids: np.ndarray) -> None:
        start = np.cumsum(length) - length + len(self.ids)
        order = np.argsort(both := np.concatenate([self.key, key]), kind="stable")
        self.key, self.start, self.length = both[order], np.concatenate([self.start, start])[order], np.concatenate([self.length, length])[order]
        self.ids = np.concatenate([self.ids, ids])

    def get(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids in a row."""
        at = np.searchsorted(self.key, key)
        return self.length[at], self.ids[ragged(self.start[at], self.length[at])]


class WordMemory:
    """Encodes spans of a text buffer through the memory of known words."""

    def __init__(self) -> None:
        self.known = Known()

    def encode_new(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all ids in a row."""
        raise NotImplementedError

    def look_up(self, words: Words, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unique, first, at = np.unique(key, return_index=True, return_inverse=True)
        if len(self.known.key) + len(unique) > MOST_KNOWN:
            self.known = Known()
        new = np.flatnonzero(self.known.missing(unique))
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist(), strict=True)
            self.known.add(unique[new], *self.encode_new([data[a:b] for a, b in spans]))
        return self.known.get(unique[at])


class ChunkEncoder(WordMemory):
    """Ids of texts by a tokenizer file whose vocabulary drops white space."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.decoder is not None:
            raise ValueError(f"{path} has a decoder; only tokens joined by blanks are supported")
        tokens = [(self.tokenizer.id_to_token(k) or "").encode() + b" " for k in range(self.tokenizer.get_vocab_size())]
        self.token_length = np.array([len(t) for t in tokens])
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode_new(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths, ids = [], []
        for begin in range(0, len(pieces), 5000):
            words = [p.decode() for p in pieces[begin:begin + 5000]]
            start = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
            coded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
            ids.append(np.array(coded.ids, np.uint32))
            from_char = np.array(coded.offsets, np.int64).reshape(-1, 2)[:, 0]
            lengths.append(np.bincount(np.searchsorted(start, from_char, "right") - 1, minlength=len(words)))
        return np.concatenate(lengths), np.concatenate(ids)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids in a row."""
        words = split_words(column)
        key = hash_words(words)
        if not len(key):
            return np.zeros(words.rows, np.int64), np.zeros(0, np.uint32)
        first = np.r_[True, words.row[1:] != words.row[:-1]]
        place = np.arange(len(key)) - np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
        cut = first.copy()
        rolling = hash_runs(key, ROLLING_WORDS)[:-1] % np.uint64(CHUNK_WORDS) == 0
        cut[ROLLING_WORDS:] |= rolling & (place[ROLLING_WORDS:] >= ROLLING_WORDS)
        begin = np.flatnonzero(cut)
        size = np.diff(begin, append=len(key))
        inside = np.arange(len(key)) - np.repeat(begin, size)
        chunk_key = np.add.reduceat(mix(key + mix(inside.astype(np.uint64))), begin)
        _, new, chunk = np.unique(chunk_key, return_index=True, return_inverse=True)

        own = ragged(begin[new], size[new])
        count, ids = self.look_up(words._replace(start=words.start[own], end=words.end[own]), key[own])
        per_chunk = np.add.reduceat(count, np.cumsum(size[new]) - size[new])
        start = np.cumsum(per_chunk) - per_chunk
        length = np.bincount(words.row[begin], per_chunk[chunk], words.rows).astype(np.int64)
        ids = ids[ragged(start[chunk], per_chunk[chunk])]
        if self.joins_agree(words, key, begin[~first[begin]]):
            return length, ids
        coded = [self.tokenizer.encode(t or "", add_special_tokens=False).ids for t in column.to_pylist()]
        return np.array([len(c) for c in coded]), np.array([k for c in coded for k in c], np.uint32)

    def joins_agree(self, words: Words, key: np.ndarray, at: np.ndarray) -> bool:
        """Whether the words on both sides of each chunk join have the same ids together as apart."""
        if not len(at):
            return True
        at = at[np.unique(mix(key[at - 1]) + key[at], return_index=True)[1]]
        data = words.data.tobytes()
        text = b" ".join(data[a:b] for a, b in zip(words.start[at - 1].tolist(), words.end[at].tolist(), strict=True))
        apart = self.known.get(np.stack([key[at - 1], key[at]], axis=1).ravel())[1]
        return np.array_equal(apart, self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def decode(self, length: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Texts as the tokenizer decodes them: the ids' tokens with a blank between them."""
        size = self.token_length[ids]
        data = self.token_bytes[ragged(self.token_start[ids], size)]
        ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum(length)]
        keep = np.ones(len(data), bool)
        keep[ends[length > 0] - 1] = False
        offsets = np.concatenate([[0], ends - np.cumsum(length > 0)]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(offsets), pa.py_buffer(data[keep]))


class PieceEncoder(WordMemory):
    """Ids of texts by a byte-level vocabulary, read from its file of ranks."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {"<|endoftext|>": len(ranks)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.size = np.zeros(len(ranks) + 1, np.int64)
        self.size[list(ranks.values())] = [len(token) for token in ranks]
        self.size[len(ranks)] = len("<|endoftext|>")

    def encode_text(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint32)

    def encode_new(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths, ids, begin = [], [], 0
        apart = [k for k, (a, b) in enumerate(pairwise(pieces), 1) if a[-1:].isspace() or not b[:1].isspace()]
        for end in sorted({*range(20000, len(pieces), 20000), *apart, len(pieces)}):
            some, begin = pieces[begin:end], end
            ids.append(self.encode_text(b"".join(some).decode()))
            ends = np.cumsum([len(p) for p in some])
            lengths.append(np.bincount(np.searchsorted(ends, np.cumsum(self.size[ids[-1]])), minlength=len(some)))
        return np.concatenate(lengths), np.concatenate(ids)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids in a row."""
        column = column.cast(pa.large_string()).fill_null("")
        if (pc.any(pc.match_substring_regex(column, WIDE_SPACE))).as_py():
            coded = [self.encode_text(t) for t in column.to_pylist()]
            return np.array([len(c) for c in coded]), np.concatenate(coded)
        words, (_, offsets) = split_words(column), text_bytes(column)
        end = np.unique(np.concatenate([words.end, offsets[1:]]))
        end = end[end > 0]
        start = np.concatenate([[0], end[:-1]]).astype(np.int64)[:len(end)]
        pieces = words._replace(start=start, end=end, row=np.searchsorted(offsets, start, "right") - 1)
        count, ids = self.look_up(pieces, hash_words(pieces))
        return np.bincount(pieces.row, count, words.rows).astype(np.int64), ids


@cache
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder for each Python worker, which remembers words from task to task."""
    return ChunkEncoder(path)


@cache
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replaces the column ``text`` by its token ids and by the text that these decode to.

    ``ids`` holds little-endian unsigned 32-bit integers, as token files do. ``tokenizer`` is the
    path of a tokenizer file that every executor can read. A null, empty or blank text has no ids and
    decodes to an empty text. All other columns and repeated rows are kept; those already named like
    the two new ones are replaced.
    """
    out = ["text", ids, decoded]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer)
        for batch in batches:
            kept = [k for k in batch.schema.names if k not in out]
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                length, flat = encoder.encode(part["text"])
                offsets = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int64)
                coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(flat.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([*(part[k] for k in kept), coded.cast(pa.binary()), encoder.decode(length, flat).cast(pa.string())], [*kept, ids, decoded])

    fields = [f for f in docs.schema.fields if f.name not in out]
    return docs.mapInArrow(encode, T.StructType([*fields, T.StructField(ids, T.BinaryType()), T.StructField(decoded, T.StringType())]))


def round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to audit a token store."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, path).select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

"""Byte-level BPE whose next merge comes from a segment tree over byte positions.

A leaf holds the rank of the pair that starts at its position, an inner node the smallest of its
two children; ties go to the leftmost. A merge takes the root, joins the pair, and updates three
leaves: the merged pair's, its right half's, which dies, and that of the live neighbour before
it. Each update climbs one path, so a word of n bytes takes O(n log n). Words of like length are
merged side by side in numpy arrays.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cellcast.llm.tables import read_table
from cellcast.llm.text import text_slices
from cellcast.llm.word_cache import PieceCache

#: How the rank files' tokenizers split a text; no merge crosses a match.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NONE = np.int64(1) << 62


class SegmentBpe:
    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.token = {rank: token for token, rank in ranks.items()}
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Rank and position of each pair in one number; NONE where the two don't merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.ranks[at] << 32 | position, NONE)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes, a power of two."""
        n, lengths = len(words), np.array([len(word) for word in words])
        column = np.arange(width)
        alive = column < lengths[:, None]
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][alive] = self.byte[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))  # the next live position; width: none
        before = np.tile(np.arange(-1, width), (n, 1))
        after[after > lengths[:, None]] = width
        after[np.arange(n), lengths - 1] = width
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = np.where(alive, self._leaf(ids[:, :width], np.where(alive, ids[:, 1:], -1), column), NONE)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2

        def update(rows: np.ndarray, position: np.ndarray, leaf: np.ndarray | np.int64) -> None:
            node = position + width
            tree[rows, node] = leaf
            while node[0] > 1:  # all nodes are on one level
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            best = tree[rows, 1]
            left = best & 0xFFFFFFFF
            right = after[rows, left]
            following = after[rows, right]
            ids[rows, left] = best >> 32
            ids[rows, right] = -1
            after[rows, left] = following
            before[rows, following] = left
            update(rows, right, NONE)
            update(rows, left, self._leaf(ids[rows, left], ids[rows, following], left))
            previous = before[rows, left]
            some = np.flatnonzero(previous >= 0)
            if len(some):
                update(rows[some], previous[some], self._leaf(ids[rows[some], previous[some]], ids[rows[some], left[some]], previous[some]))
            rows = rows[tree[rows, 1] < NONE]
        live = ids[:, :width] >= 0
        flat = ids[:, :width][live].astype("<u4").tobytes()
        ends = np.concatenate(([0], np.cumsum(4 * live.sum(axis=1)))).tolist()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]

    def encode_words(self, words: list[bytes], cells: int = 400_000) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        out: list[bytes] = [b""] * len(words)
        classes: dict[int, list[int]] = {}
        for k, word in enumerate(words):
            if word:
                classes.setdefault(max(2, 1 << (len(word) - 1).bit_length()), []).append(k)
        for width, members in classes.items():
            step = max(1, cells // width)
            for at in range(0, len(members), step):
                part = members[at : at + step]
                for k, ids in zip(part, self._merge([words[k] for k in part], width)):
                    out[k] = ids
        return out

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        split = [SPLIT.findall(text) for text in texts]
        distinct = list({word for found in split for word in found})
        ids = dict(zip(distinct, self.encode_words([word.encode() for word in distinct])))
        return [b"".join([ids[word] for word in found]) for found in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)
def rank_cache(rank_file: str) -> tuple[SegmentBpe, PieceCache]:
    """A worker's encoder and its cache, kept from task to task."""
    bpe = SegmentBpe(rank_file)
    return bpe, PieceCache(bpe.encode_texts)


def encode_documents(documents: DataFrame, rank_file: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``doc_id``, ``n_tokens``, the SHA-256 of the ids and of the decoded bytes and, if asked
    for, the ``ids``. Null texts count as empty; only ``doc_id`` and ``text`` are read, row by row,
    so nothing is shuffled.
    """
    kinds = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    kinds |= {"ids": pa.list_(pa.int64())} if with_ids else {}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, cache = rank_cache(rank_file)
        for batch in text_slices(batches):
            ids = cache.ids(batch["text"].to_pylist())
            columns = [
                batch["doc_id"].to_pylist(),
                [len(x) // 4 for x in ids],
                [hashlib.sha256(x).hexdigest() for x in ids],
                [hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids],
                [np.frombuffer(x, "<u4") for x in ids] if with_ids else None,
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<bigint>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def encoded_checksums(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents with the multilingual byte-level ranks; return counts and checksums."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(read_table(spark, tables_dir, "documents"), rank_file, with_ids=False)

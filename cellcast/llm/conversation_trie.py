"""A trie of conversations: which openings they share, and what sharing them saves.

Conversations that begin with the same turns pass through the same nodes. Each conversation becomes a
path of fixed-size turn keys. All paths are sorted and dealt out by range, so that a shard holds
neighbouring prefixes, however many conversations share one. A shard gives its turns dense ids and
packs its part of the trie into a double array: the child of node s by turn c stands at BASE[s] + c,
and CHECK holds its parent. All paths then walk the array and add up what each node needs. Only nodes
on a shard's first and last path can lie in other shards too; these upper nodes are merged globally.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.tables import stored

KEY = 20  # bytes of a turn's key: the MD5 of role and text, then the text's length
NO_MEMBERS = hashlib.sha256().hexdigest()
PATHS = "path binary, n bigint, conv_id bigint, ends_sha256 string"
NODES = (
    "node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, chars bigint"
)
NODE_NAMES = [column.split()[0] for column in NODES.split(", ")]
NODE_TYPES = [{"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}[column.split()[1]] for column in NODES.split(", ")]


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, the keys of its turns one after another."""

    def key(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
        return F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))

    turns = F.coalesce("turns", F.expr("array()"))
    return conversations.where("conv_id is not null").select("conv_id", F.unhex(F.array_join(F.transform(turns, key), "")).alias("path"))


def distinct_paths(paths: DataFrame, piece: int = 1_000_000) -> DataFrame:
    """Each path once: how many conversations follow it to its end, the smallest, and the hash of all their ids.

    Ids of one path can fill many tasks. Each task joins its own to pieces of text, and the pieces, few
    by then, are hashed one after another in the order of their ids.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, ids, size = None, [], 0

        def row() -> pa.RecordBatch:
            columns = [pa.array([path], pa.binary()), pa.array([len(ids)]), pa.array([int(ids[0])]), pa.array([",".join(ids)])]
            return pa.RecordBatch.from_arrays(columns, names=["path", "n", "conv_id", "ids"])

        for batch in batches:
            for own, conv_id in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist()):
                if ids and (own != path or size > piece):
                    yield row()
                    ids, size = [], 0
                path = own
                ids.append(str(conv_id))
                size += len(ids[-1]) + 1
        if ids:
            yield row()

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n, first, digest = None, 0, 0, None
        columns = [[], [], [], []]

        def close() -> None:
            if digest:
                for column, value in zip(columns, (path, n, first, digest.hexdigest())):
                    column.append(value)

        for batch in batches:
            for own, count, conv_id, ids in zip(*(batch[name].to_pylist() for name in ("path", "n", "conv_id", "ids"))):
                if digest and own == path:
                    digest.update(b",")
                    n += count
                else:
                    close()
                    path, n, first, digest = own, count, conv_id, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["path", "n", "conv_id", "ends_sha256"])
            columns = [[], [], [], []]
        close()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["path", "n", "conv_id", "ends_sha256"])

    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
    partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = paths.repartitionByRange(partitions, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    pieces = ordered.mapInArrow(runs, "path binary, n bigint, conv_id bigint, ids string")
    return pieces.repartition(partitions, "path").sortWithinPartitions("path", "conv_id").mapInArrow(joined, PATHS)


class DoubleArray:
    """A trie over dense ids: the child of ``node`` by ``code`` is at base[node] + code, if check there names ``node``."""

    def __init__(self, room: int):
        self.base, self.check, self.low = np.zeros(room, np.int64), np.full(room, -1), 1
        self.check[0] = 0  # the root

    def _reserve(self, room: int) -> None:
        if room > len(self.check):
            room = max(room, 2 * len(self.check))
            self.base = np.concatenate((self.base, np.zeros(room - len(self.base), np.int64)))
            self.check = np.concatenate((self.check, np.full(room - len(self.check), -1)))

    def insert(self, nodes: np.ndarray, codes: np.ndarray) -> None:
        """Give ``nodes`` their children: sorted, distinct pairs of a node without children and a code."""
        first = np.flatnonzero(np.concatenate(([True], nodes[1:] != nodes[:-1])))
        size = np.diff(np.append(first, len(nodes)))
        for k in np.flatnonzero(size > 1)[np.argsort(-size[size > 1], kind="stable")].tolist():
            self._place(nodes[first[k]], codes[first[k] : first[k] + size[k]])
        # An only child fits any free place.
        single = first[size == 1]
        self._reserve(self.low + len(single) + np.count_nonzero(self.check[self.low :] >= 0))
        free = self.low + np.flatnonzero(self.check[self.low :] < 0)[: len(single)]
        self.check[free], self.base[nodes[single]] = nodes[single], free - codes[single]
        self._advance()

    def _place(self, node: int, codes: np.ndarray, tries: int = 1024) -> None:
        """Put siblings where all their places are free: in the first of some gaps, or else behind everything."""
        self._reserve(self.low + tries + codes[-1] + 1)
        gaps = self.low + np.flatnonzero(self.check[self.low : self.low + tries] < 0)[: max(1, 100_000 // len(codes))]
        fits = np.flatnonzero((self.check[gaps[:, None] + (codes - codes[0])] < 0).all(1))
        if len(fits):
            start = gaps[fits[0]]
        else:
            start = np.flatnonzero(self.check >= 0)[-1] + 1
            self._reserve(start + codes[-1] - codes[0] + 1)
        self.base[node] = start - codes[0]
        self.check[self.base[node] + codes] = node
        self._advance()

    def _advance(self) -> None:
        free = np.flatnonzero(self.check[self.low :] < 0)
        self.low += int(free[0]) if len(free) else len(self.check) - self.low

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each node by its code, or -1."""
        at = self.base[nodes] + codes
        inside = (at > 0) & (at < len(self.check))
        at = np.where(inside, at, 0)
        return np.where(inside & (self.check[at] == nodes), at, -1)


def shard_nodes(paths: list[bytes], n: np.ndarray, conv_id: np.ndarray, ends: list[str]) -> pa.RecordBatch:
    """All nodes of sorted, distinct paths.

    Nodes on the first and the last path can go on in neighbouring shards: they come with a ``node`` key
    and only what lies in this shard apart from such nodes. Their children name them as ``parent``.
    """
    keys = np.frombuffer(b"".join(paths), np.dtype((np.void, KEY)))
    turns, codes = np.unique(keys, return_inverse=True)
    turn_chars = np.frombuffer(turns.tobytes(), np.uint8).reshape(-1, KEY)[:, 16:].copy().view(">u4").ravel().astype(np.int64)
    lengths = np.array([len(path) // KEY for path in paths])
    begin, deepest = np.cumsum(lengths) - lengths, int(lengths.max())

    trie, at, levels = DoubleArray(2 * len(keys) + 2), np.zeros(len(paths), np.int64), []
    for depth in range(deepest):
        going = np.flatnonzero(lengths > depth)
        pairs = np.divmod(np.unique(at[going] * len(turns) + codes[begin[going] + depth]), len(turns))
        trie.insert(*pairs)
        at[going] = trie.step(at[going], codes[begin[going] + depth])
        levels.append(trie.step(*pairs))

    size = len(trie.check)
    members, least, chars = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64)
    level, end = np.zeros(size, np.int64), np.full(size, -1)
    at = np.zeros(len(paths), np.int64)
    shared: dict[int, bytes] = {}  # node: key
    edge = {0: hashlib.md5().digest(), len(paths) - 1: hashlib.md5().digest()}
    for depth in range(deepest + 1):
        going = np.flatnonzero(lengths >= depth)
        if depth:
            own = codes[begin[going] + depth - 1]
            at[going] = trie.step(at[going], own)
            chars[at[going]] = turn_chars[own]
        np.add.at(members, at[going], n[going])
        np.minimum.at(least, at[going], conv_id[going])
        level[at[going]] = depth
        for k in edge:
            if lengths[k] >= depth:
                if depth:
                    edge[k] = hashlib.md5(edge[k] + paths[k][(depth - 1) * KEY : depth * KEY]).digest()
                shared[int(at[k])] = edge[k]
    end[at] = np.arange(len(paths))

    nodes = np.concatenate([np.zeros(1, np.int64), *levels])
    upper = np.zeros(size, bool)
    upper[list(shared)] = True
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for own in reversed(levels):
        own = own[~upper[own]]
        leaves[own] += children[own] == 0
        saved[own] += (members[own] - 1) * chars[own]
        above = trie.check[own]
        np.add.at(children, above, 1)
        np.add.at(leaves, above, leaves[own])
        np.add.at(saved, above, saved[own])

    above = trie.check[nodes]
    columns = [
        [shared.get(node) for node in nodes.tolist()],
        [shared.get(node) if k else None for k, node in enumerate(above.tolist())],
        least[nodes],
        level[nodes],
        pa.array(least[above], mask=upper[above]),
        members[nodes],
        children[nodes],
        leaves[nodes],
        saved[nodes],
        [ends[k] if k >= 0 else None if up else NO_MEMBERS for k, up in zip(end[nodes].tolist(), upper[nodes].tolist())],
        chars[nodes],
    ]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, NODE_TYPES)], names=NODE_NAMES)


def merged_upper_nodes(parts: DataFrame) -> DataFrame:
    """One row for each node that lies in several shards, with its whole subtree counted."""
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(name).alias(name) for name in ("parent", "depth", "ends_sha256", "chars")]
    upper = stored(parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *same, *sums), "upper-nodes")
    below = upper.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    upper = upper.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    upper = upper.withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("int"))
    upper = stored(upper.withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")), "upper-nodes")
    # Each round adds the sums of twice as distant descendants, so deep tries take few rounds.
    sums = stored(upper.select("node", F.col("parent").alias("above"), "n_leaves", "saved_tokens"), "upper-sums")
    for _ in range(int(upper.agg(F.max("depth")).first()[0] or 0).bit_length()):
        given = sums.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
        next_above = sums.select(F.col("node").alias("above"), F.col("above").alias("next"))
        sums = sums.join(given, "node", "left").join(next_above, "above", "left").select(
            "node", F.col("next").alias("above"),
            (F.col("n_leaves") + F.coalesce("l", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("s", F.lit(0))).alias("saved_tokens"),
        )
        sums = stored(sums, "upper-sums")
    return upper.drop("n_leaves", "saved_tokens").join(sums.drop("above"), "node")


def conversation_nodes(conversations: DataFrame, shard_turns: int = 250_000) -> DataFrame:
    """All nodes of the trie over ``conv_id`` and ``turns``, an array of ``role`` and ``text``.

    A node is a distinct opening of ``depth`` turns; the root has none and every conversation as a member.
    ``conv_id`` is the smallest member and stands for the node, ``parent_conv_id`` for its parent.
    ``n_convs``, ``n_children`` and ``n_leaves`` count members, children and childless nodes below or at the node.
    ``saved_tokens`` adds up, below and at it, what members after the first repeat: the characters of each
    node's last text. ``ends_sha256`` is the hash of the ids, ascending and joined by commas, of members that end here.

    Null roles and texts count as empty, null or empty ``turns`` end at the root, rows without a ``conv_id`` are
    left out and an empty table has no nodes. A repeated row is one more member. A conversation's turns must
    fit one task as keys of 20 bytes.
    """
    paths = stored(conversation_paths(conversations), "conversation-paths")
    distinct = stored(distinct_paths(paths), "distinct-paths")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(row)
                size += len(row[0]) // KEY + 1
                if size >= shard_turns:
                    yield whole(held)
                    held, size = [], 0
        if held:
            yield whole(held)

    def whole(rows: list[tuple]) -> pa.RecordBatch:
        path, n, conv_id, ends = zip(*rows)
        return shard_nodes(list(path), np.array(n), np.array(conv_id), list(ends))

    partitions = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = distinct.repartitionByRange(partitions, "path").sortWithinPartitions("path")
    nodes = stored(ordered.mapInArrow(shards, NODES), "trie-nodes")
    upper = stored(merged_upper_nodes(nodes.where("node is not null")), "upper-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("node is null")
    lower = inner.where("parent is null").select(columns)
    first = inner.where("parent is not null").drop("parent_conv_id").join(above, "parent").select(columns)
    top = upper.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBERS))).join(above, "parent", "left").select(columns)
    return lower.unionByName(first).unionByName(top)

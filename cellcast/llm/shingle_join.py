"""Documents whose word-shingle sets have a high Jaccard similarity, by a prefix-tree join.

Two sets can only link if nearly all shingles of each occur in other documents too. One pass
groups all shingles by hash range and gives back those that occur twice or more; documents with
too few of them link with nothing and are done. Of the others, equal sets become one class. In the
global order, rarest shingle first, linked sets share a shingle near their start; sets joined by
such shingles form a neighbourhood. Each neighbourhood is stored as a trie, and every set walks it
with the overlap found so far, which all sets below a node share, and leaves a subtree once the
shingles that remain cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.components import components
from cellcast.llm.tables import read_table, stored
from cellcast.llm.text import mix, powers, text_slices, words

BASE = 0x8EBC6AF09C88C6E3
SHARD_BYTES = 12_000_000  # of text, whose shingles one task looks at together


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of every distinct shingle, A-Z folded to a-z; a shorter text is one shingle."""
    hashes, _, _, owner = words(column, lower=True)
    count = np.bincount(owner, minlength=len(column))
    first = np.cumsum(count) - count
    # A shingle starts at every word that has enough words after it in its text, or at a short text's first word.
    at = np.arange(len(hashes))
    left = (first + count)[owner] - at
    at = at[(left >= width) | (at == first[owner])]
    size = np.minimum(left[at], width)
    total = np.zeros(len(at), np.uint64)
    power = powers(width, BASE)
    for k in range(width):
        inside = size > k
        total[inside] += hashes[at[inside] + k] * power[k]
    total = mix(total + size.astype(np.uint64))
    rows = owner[at]
    order = np.lexsort((total, rows))
    rows, total = rows[order], total[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (total[1:] != total[:-1])
    return rows[new], total[new]


def needed(size, percent: int):
    """The least overlap of a set of ``size`` with any set that it links with."""
    return -(-size * percent // 100)


class ShingleTrie:
    """Sorted token sequences; a node is the run of tokens that all sets below it share next."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        flat = np.concatenate(sets)
        values, flat, count = np.unique(flat, return_inverse=True, return_counts=True)
        # Most shared first, so that near copies share long paths.
        rank = np.empty(len(values), np.int64)
        rank[np.lexsort((values, -count))] = np.arange(len(values))
        flat, cuts = rank[flat], np.cumsum([0, *map(len, sets)])
        self.tokens = [np.sort(flat[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.sizes, self.vocabulary = sizes, len(values)
        self.order = sorted(range(len(sets)), key=lambda k: self.tokens[k].tolist())
        self._build()

    def _build(self) -> None:
        runs, parent, level, leaf = [], [], [], np.empty(len(self.order), np.int64)

        def shared(a: np.ndarray, b: np.ndarray) -> int:
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            return int(differ[0]) if len(differ) else n

        own = [self.tokens[k] for k in self.order]
        common = [0, *(shared(a, b) for a, b in zip(own, own[1:])), 0]
        # Depths at which the path to each set branches, from its neighbours' common starts.
        open_nodes: list[tuple[int, int]] = []  # (end depth, node)
        for k, tokens in enumerate(own):
            while open_nodes and open_nodes[-1][0] > common[k]:
                open_nodes.pop()
            depth = open_nodes[-1][0] if open_nodes else 0
            stops, at, low = [], k + 1, common[k + 1]
            while low > depth:  # later sets leave this path at ever smaller depths
                stops.append(low)
                at += 1
                while at < len(common) - 1 and common[at] >= low:
                    at += 1
                low = min(low, common[at]) if common[at] < low else 0
            for end in [*sorted(set(stops)), len(tokens)]:
                if end > depth or end == len(tokens):
                    runs.append(tokens[depth:end])
                    parent.append(open_nodes[-1][1] if open_nodes else -1)
                    level.append(level[parent[-1]] + 1 if parent[-1] >= 0 else 0)
                    open_nodes.append((end, len(runs) - 1))
                    depth = end
            leaf[k] = len(runs) - 1
        self.parent, self.level = np.array(parent), np.array(level)
        self.flat = np.concatenate(runs)
        self.ends = np.cumsum([len(run) for run in runs])
        self.starts = self.ends - [len(run) for run in runs]
        self.set_at = np.full(len(runs), -1)
        self.set_at[leaf] = self.order
        # Below each node: the smallest set, and the most tokens still to come.
        self.smallest, self.rest = np.full(len(runs), 1 << 60), np.zeros(len(runs), np.int64)
        self.smallest[leaf] = self.sizes[self.order]
        for node in range(len(runs) - 1, -1, -1):
            up = parent[node]
            if up >= 0:
                self.smallest[up] = min(self.smallest[up], self.smallest[node])
                self.rest[up] = max(self.rest[up], self.rest[node] + len(runs[node]))
        by_parent = np.argsort(self.parent, kind="stable")
        self.children = by_parent
        self.child_from = np.searchsorted(self.parent[by_parent], np.arange(-1, len(runs)))
        self.child_to = np.searchsorted(self.parent[by_parent], np.arange(-1, len(runs)), "right")

    def linked(self, k: int, percent: int) -> np.ndarray:
        """All sets, ``k`` itself included, that link with set ``k``."""
        mark = np.zeros(self.vocabulary, bool)
        mark[self.tokens[k]] = True
        hits = np.concatenate(([0], np.cumsum(mark[self.flat])))
        size, found = self.sizes[k], []
        nodes, overlap = self.children[self.child_from[0] : self.child_to[0]], 0
        while len(nodes):
            overlap = overlap + hits[self.ends[nodes]] - hits[self.starts[nodes]]
            best = overlap + np.minimum(self.rest[nodes], len(self.tokens[k]) - overlap)
            alive = best * (100 + percent) >= percent * (size + self.smallest[nodes])
            nodes, overlap = nodes[alive], overlap[alive]
            own = self.set_at[nodes]
            hit = own >= 0
            hit[hit] = overlap[hit] * (100 + percent) >= percent * (size + self.sizes[own[hit]])
            found.append(own[hit])
            begin, end = self.child_from[nodes + 1], self.child_to[nodes + 1]
            many = end - begin
            at = np.repeat(begin - (np.cumsum(many) - many), many) + np.arange(many.sum())
            overlap, nodes = np.repeat(overlap, many), self.children[at]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def join_sets(ids: np.ndarray, sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever the pairs of linked sets connect, at most one for each set."""
    trie, root = ShingleTrie(sets, sizes), np.arange(len(sets))
    for k in range(len(sets)):
        # Sets outside the first set's group walk the trie themselves and so find any link into it.
        if k and root[k] == root[0]:
            continue
        groups = np.unique(root[trie.linked(k, percent)])
        if len(groups) > 1:
            root[np.isin(root, groups)] = groups[0]
    moved = np.flatnonzero(root != np.arange(len(sets)))
    return list(zip(ids[moved].tolist(), ids[root[moved]].tolist()))


def shared_shingles(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` and the hashes that other documents hold too, rarest first, where enough are shared.

    There are as many shards as the texts need, so that a larger table doesn't mean larger ones.
    """
    shards = 1 + (documents.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0) // SHARD_BYTES

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, hashes = shingles(batch["text"], width)
            if len(rows):
                ids, sizes = batch["doc_id"].to_numpy(zero_copy_only=False), np.bincount(rows, minlength=batch.num_rows)
                yield from packed((hashes % np.uint64(shards)).astype(int), ids[rows], sizes[rows], hashes, np.zeros(len(rows), int))

    schema = "shard int, ids binary, sizes binary, hashes binary, counts binary"

    def packed(shard: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(shard, kind="stable")
        found, first = np.unique(shard[order], return_index=True)
        cuts = [*first.tolist(), len(order)]
        columns = [column[order].astype(kind) for column, kind in zip(columns, ("<i8", "<i4", "<u8", "<i4"))]
        parts = [pa.array([column[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for column in columns]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *parts], names=[c.split()[0] for c in schema.split(", ")])

    def joined(table: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("ids", "<i8"), ("sizes", "<i4"), ("hashes", "<u8"), ("counts", "<i4"))]

    def count(table: pa.Table) -> pa.Table:
        ids, sizes, hashes, _ = joined(table)
        order = np.argsort(hashes, kind="stable")
        edges = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) > 0, [True])))
        times = np.empty(len(order), np.int64)
        times[order] = np.repeat(np.diff(edges), np.diff(edges))
        k = np.flatnonzero(times > 1)
        owner = (mix(ids[k].astype(np.uint64)) % np.uint64(shards)).astype(int)
        return pa.Table.from_batches(packed(owner, ids[k], sizes[k], hashes[k], times[k]), arrow_schema)

    def gather(table: pa.Table) -> pa.Table:
        ids, sizes, hashes, counts = joined(table)
        order = np.lexsort((hashes, counts, ids))
        edges = np.flatnonzero(np.concatenate(([True], np.diff(ids[order]) != 0, [True]))) if len(ids) else np.zeros(1, int)
        begin, end = edges[:-1], edges[1:]
        enough = end - begin >= needed(sizes[order[begin]], percent) if len(begin) else np.zeros(0, bool)
        begin, end = begin[enough], end[enough]
        sets = [hashes[order[a:b]].tobytes() for a, b in zip(begin, end)]
        return pa.table({"doc_id": pa.array(ids[order[begin]], pa.int64()), "n": pa.array(sizes[order[begin]], pa.int32()), "hashes": pa.array(sets, pa.binary())})

    arrow_schema = pa.schema([("shard", pa.int32()), *((name, pa.binary()) for name in ("ids", "sizes", "hashes", "counts"))])
    dealt = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(deal, schema)
    shared = dealt.groupBy("shard").applyInArrow(count, schema)
    return shared.groupBy("shard").applyInArrow(gather, "doc_id bigint, n int, hashes binary")


def link_sets(sets: DataFrame, percent: int, block: int = 1000) -> DataFrame:
    """``node`` and ``component`` of every set in ``doc_id``, ``n``, ``hashes`` that links with another."""

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles of which linked sets share at least one."""
        for batch in batches:
            out = []
            for doc_id, n, hashes in zip(*(batch[name].to_pylist() for name in ("doc_id", "n", "hashes"))):
                hashes = np.frombuffer(hashes, "<i8")
                # Shingles of this document alone come first and are not in ``hashes``.
                out += [(doc_id, h) for h in hashes[: max(0, len(hashes) - needed(n, percent) + 1)].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), ()))], names=["doc_id", "hash"])

    tokens = stored(sets.mapInArrow(starts, "doc_id bigint, hash bigint"), "set-starts")
    hubs = tokens.groupBy("hash").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("hash", "hub")
    near = tokens.join(hubs, "hash").select("doc_id", "hub").distinct()
    neighbourhoods = stored(components(near, "doc_id", "hub").select(F.col("node").alias("doc_id"), "component"), "neighbourhoods")
    # Two blocks of a large neighbourhood meet in a task of their own.
    sizes = neighbourhoods.groupBy("component").count().select("component", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))))
    placed = neighbourhoods.join(sizes, "component").withColumn("own", own).withColumn("other", other)
    placed = placed.select("doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def join(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(h, "<u8") for h in table["hashes"].to_pylist()]
        links = join_sets(table["doc_id"].to_numpy(), sets, table["n"].to_numpy().astype(np.int64), percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return components(placed.join(sets, "doc_id").groupBy("component", "i", "j").applyInArrow(join, "a bigint, b bigint"))


def one_row_each(documents: DataFrame) -> DataFrame:
    """The documents with a single row for each ``doc_id``, always one of the same text; rows without one all stay."""
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = stored(repeated, "repeated-ids")
    if repeated.isEmpty():
        return documents
    rows = documents.join(repeated, "doc_id", "left_semi").select("doc_id", F.struct(*documents.columns).alias("row"))
    rows = rows.groupBy("doc_id").agg(F.min_by("row", F.xxhash64("row.text")).alias("row")).select("row.*")
    return documents.join(repeated, "doc_id", "left_anti").select(*documents.columns).unionByName(rows)


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``component_id`` of every document that links with another.

    Texts link when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. Documents without words link with nothing, rows without ``doc_id`` are left
    out, and of rows that share one a single row counts.
    """
    return linked_documents(one_row_each(documents.select("doc_id", "text")), width, percent)


def linked_documents(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``near_copies`` of documents with a row for each ``doc_id``."""
    whole = F.octet_length("hashes") == 8 * F.col("n")
    key = F.when(whole, F.sha2("hashes", 256)).otherwise(F.col("doc_id").cast("string"))
    found = shared_shingles(documents, width, percent).withColumn("key", key)
    found = stored(found, "shared-shingles")
    # Sets that are shared in full and equal are one class; others can't equal any set.
    classes = found.groupBy("key", "n").agg(F.min("doc_id").alias("first"))
    members = stored(found.select("doc_id", "key", "n").join(classes, ["key", "n"]).select("doc_id", "first"), "set-classes")
    firsts = members.where("doc_id = first").select("doc_id").distinct()
    linked = link_sets(found.select("doc_id", "n", "hashes").join(firsts, "doc_id", "left_semi"), percent)
    linked = linked.select(F.col("node").alias("first"), "component")
    return members.join(linked, "first", "left").select("doc_id", F.coalesce("component", "first").alias("component_id")).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each document, without those that link, directly or not, with one of a smaller ``doc_id``."""
    documents = one_row_each(documents)
    linked = linked_documents(documents, width, percent)
    return documents.join(linked.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)


def shingle_counts(documents: DataFrame, width: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes = np.bincount(shingles(batch["text"], width)[0], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64())], names=["doc_id", "n_shingles"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_shingles bigint")


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join all documents on four-word shingles at a similarity of 0.85."""
    documents = read_table(spark, tables_dir, "documents")
    linked = near_copies(documents, width=4, percent=85)
    return shingle_counts(documents, 4).join(linked, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

"""Best-fit packing of documents into sequences by a configuration linear program.

A configuration says how many pieces of each length share one sequence. The program over the
length histogram asks for the fewest sequences that cover all pieces. A quick cover comes first: a
knapsack dynamic program prices the most valuable configuration, it is used, and the lengths it
covers lose value. If that leaves more sequences than the ids could fill, column generation solves
the program: the same pricing, by the values of the simplex method, finds configurations until no
better one exists. Whole multiples are taken from a fractional solution and the few pieces left go
best-fit into the tightest gap. All of this works on a histogram of at most
``capacity`` lengths, however many documents there are; the pieces themselves stay distributed and
look their place up by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.llm.tables import read_table, stored
from cellcast.llm.text import text_slices
from cellcast.llm.word_cache import library_cache

Configuration = tuple[tuple[int, int], ...]  # (length, number of pieces) pairs


def price_configuration(lengths: np.ndarray, values: np.ndarray, capacity: int) -> Configuration:
    """The multiset of ``lengths`` of the highest total value that fits ``capacity``."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    order = np.argsort(lengths)
    lengths, values = lengths[order], values[order]
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fits[room]:
            total = best[room - lengths[: fits[room]]] + values[: fits[room]]
            k = int(total.argmax())
            if total[k] > best[room]:
                best[room], last[room] = total[k], lengths[k]
    taken: defaultdict[int, int] = defaultdict(int)
    room = capacity
    while room > 0:
        if last[room]:
            taken[int(last[room])] += 1
        room -= int(last[room]) or 1
    return tuple(sorted(taken.items(), reverse=True))


def quick_cover(histogram: dict[int, int], capacity: int, rounds: int = 250, rate: float = 0.15) -> dict[Configuration, float]:
    """How often to use each configuration: a fractional cover of common lengths."""
    lengths = np.array(sorted(histogram), int)
    counts = np.array([histogram[n] for n in lengths.tolist()], float)
    at = {n: k for k, n in enumerate(lengths.tolist())}
    left, weight = counts.copy(), np.ones(len(lengths))
    used: defaultdict[Configuration, float] = defaultdict(float)
    for _ in range(rounds):
        # A configuration may hold a length as often as it fits; scarcer lengths are left to best fit.
        common = np.flatnonzero(left >= capacity // lengths + 1)
        if not len(common):
            break
        pattern = price_configuration(lengths[common], lengths[common] * weight[common], capacity)
        share = min(left[at[n]] / k for n, k in pattern) / 2
        used[pattern] += share
        for n, k in pattern:
            left[at[n]] -= k * share
            weight[at[n]] *= np.exp(-rate * k * share / counts[at[n]])
    return used


def solve_program(histogram: dict[int, int], capacity: int, enough: int) -> dict[Configuration, float]:
    """The fewest sequences, in fractions, that cover all pieces, by the simplex method with priced columns.

    Ends early once no whole plan can be shorter than the solution rounded up, or than ``enough``.
    """
    lengths = np.array(sorted(histogram), int)
    at = {n: k for k, n in enumerate(lengths.tolist())}
    # Tiny uneven extra pieces keep the method from going round in circles between equal solutions.
    counts = np.array([histogram[n] for n in lengths.tolist()]) + np.random.default_rng(0).uniform(1e-7, 1e-6, len(lengths))
    basis: list[Configuration | None] = []  # None: a piece too many
    columns, cost, steps = np.zeros((len(lengths), len(lengths))), np.ones(len(lengths)), 0
    # To begin with, the longest pieces left that fit share a sequence until one of their lengths is used up.
    left, open_lengths = counts.copy(), lengths.tolist()
    while open_lengths:
        room, end, pattern = capacity, len(open_lengths), []
        while end := bisect_right(open_lengths, room, 0, end):
            length = open_lengths[end - 1]
            pattern.append((length, room // length))
            room %= length
        share, scarcest = min((left[at[n]] / k, n) for n, k in pattern)
        for n, k in pattern:
            left[at[n]] -= k * share
            columns[at[n], len(basis)] = k
        basis.append(tuple(pattern))
        open_lengths.remove(scarcest)
    inverse = np.linalg.inv(columns)
    filled = np.ceil(lengths @ counts / capacity - 1e-3)
    while True:
        amount, value = inverse @ counts, cost @ inverse
        if cost @ amount <= filled + 1e-3:
            break
        column, pattern = np.zeros(len(lengths)), None
        if value.min() < -1e-9:
            column[value.argmin()] = -1
        else:
            useful = value > 1e-12
            pattern = price_configuration(lengths[useful], value[useful], capacity)
            for n, k in pattern:
                column[at[n]] = k
            worth = value @ column
            least = np.ceil(value @ counts / max(worth, 1) - 1e-3)
            if worth <= 1 + 1e-9 or least >= min(enough, np.ceil(cost @ amount - 1e-3)):
                break
        change = inverse @ column
        rising = np.flatnonzero(change > 1e-9)
        out = rising[(amount[rising] / change[rising]).argmin()]
        basis[out], columns[:, out], cost[out] = pattern, column, float(pattern is not None)
        steps += 1
        if steps % 100:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        else:
            inverse = np.linalg.inv(columns)
    return {pattern: share for pattern, share in zip(basis, amount.tolist()) if pattern is not None}


def best_fit(histogram: dict[int, int], capacity: int) -> dict[Configuration, int]:
    """Longest pieces first, each into the fullest sequence that has room; equal sequences move together."""
    open_by_room: defaultdict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        count = histogram[length]
        while count > 0:
            room = next((r for r in range(length, capacity) if open_by_room.get(r)), capacity)
            pattern, sequences = open_by_room[room].pop() if room < capacity else ((), count)
            each = min(room // length, count)
            filled = min(sequences, count // each)
            if filled < sequences and room < capacity:
                open_by_room[room].append((pattern, sequences - filled))
            open_by_room[room - each * length].append((pattern + ((length, each),), filled))
            count -= each * filled
    total: defaultdict[Configuration, int] = defaultdict(int)
    for groups in open_by_room.values():
        for pattern, sequences in groups:
            total[pattern] += sequences
    return total


def whole_plan(histogram: dict[int, int], capacity: int, cover: dict[Configuration, float]) -> list[tuple[Configuration, int]]:
    """Whole multiples of a fractional cover, and the pieces left by best fit."""
    left, plan = dict(histogram), []
    for pattern, share in sorted(cover.items(), key=lambda x: -x[1]):
        whole = min(int(share + 0.5), *(left[n] // k for n, k in pattern))
        if whole:
            plan.append((pattern, whole))
            for n, k in pattern:
                left[n] -= k * whole
    return plan + list(best_fit({n: k for n, k in left.items() if k}, capacity).items())


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[Configuration, int]]:
    """Configurations and how many sequences follow each; together they hold every piece once."""
    sequences = lambda plan: sum(n for _, n in plan)
    plan = whole_plan(histogram, capacity, quick_cover(histogram, capacity))
    if sequences(plan) <= -(-sum(n * k for n, k in histogram.items()) // capacity):
        return plan
    solved = whole_plan(histogram, capacity, solve_program(histogram, capacity, sequences(plan)))
    return min(plan, solved, key=sequences)


def places(plan: list[tuple[Configuration, int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, pieces a sequence, offset), sorted; ranks count equal lengths from 0."""
    rows, next_rank, sequence = [], defaultdict(int), 0
    for pattern, sequences in plan:
        offset = 0
        for length, each in pattern:
            rows.append((length, next_rank[length], sequence, each, offset))
            next_rank[length] += each * sequences
            offset += length * each
        sequence += sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those longer than ``capacity``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = library_cache(tokenizer_file)
        for batch in text_slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), cache.ids(batch["text"])):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            names, types = ["doc_id", "piece", "start", "length", "ids_crc32"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Null texts count as empty and hold the end id alone; repeated rows are each packed;
    an empty table packs to nothing.
    """
    pieces = stored(token_pieces(documents, tokenizer_file, capacity, end_id), "pieces")
    # Ranks among equal lengths: a length can be most of the table, so each is split into buckets.
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = stored(pieces.groupBy("length", "bucket").count(), "piece-lengths")
    histogram = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = places(plan_sequences(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("rank", F.row_number().over(own) - 1).join(sizes, ["length", "bucket"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (batch[name].to_numpy(zero_copy_only=False) for name in ("length", "rank"))
            _, first, sequence, each, offset = table[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            sequence = sequence + (rank - first) // each
            offset = offset + (rank - first) % each * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 2048 ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file)

"""Removing passages that stand elsewhere too, word for word.

A window is a fixed number of neighbouring words. Each partition sketches the counts of its windows
and the sketches are merged into one count-min sketch, which can overestimate a count but never
underestimate it. A second pass looks at the windows that may be repeated, groups exactly those
and finds which really are. A window is sketched under the smallest hash among its eight-word
runs: equal windows share it, neighbouring ones mostly too, so about one key in fourteen words is
counted and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellcast.llm.tables import read_table
from cellcast.llm.text import text_slices, window_hashes, words

RUN = 8
BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)
PAGE_BITS = 20


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


class Windows:
    """The windows of a batch: sketch key of each, where it starts and which row it is in."""

    def __init__(self, column: pa.Array, width: int):
        self.hashes, self.first, self.last, self.owner = words(column)
        n = len(self.hashes) - width + 1
        if n <= 0:
            self.at = self.key = self.occurrences = np.zeros(0, np.uint64)
            return
        runs = window_hashes(self.hashes, RUN, BASES[0])
        least = sliding(runs, width - RUN + 1, np.minimum)
        whole = self.owner[:n] == self.owner[width - 1 :]
        self.at = np.flatnonzero(whole)
        self.key = least[whole]
        # Every run that is the smallest of some window, once for each place it stands at.
        span = width - RUN
        chosen = np.concatenate((np.zeros(span, np.uint64), np.where(whole, least, 0).astype(np.uint64), np.zeros(span, np.uint64)))
        self.occurrences = runs[(sliding(chosen, span + 1, np.maximum) == runs) & (runs > 0)]


def cells(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A key's cell in each of the sketch's two rows."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64), (keys & np.uint64((1 << bits) - 1)).astype(np.int64)


def repeated_cells(documents: DataFrame, width: int, bits: int) -> list[np.ndarray]:
    """Of both rows of the merged sketch, one bit a cell: its count is two or more."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pages(keys: np.ndarray) -> pa.RecordBatch:
            rows = []
            for row, own in enumerate(cells(keys, bits)):
                own, count = np.unique(own, return_counts=True)
                own = np.repeat(own, np.minimum(count, 2))
                cuts = np.searchsorted(own >> PAGE_BITS, np.arange((1 << bits - PAGE_BITS) + 1))
                low = (own & ((1 << PAGE_BITS) - 1)).astype("<u4")
                rows += [(row, page, low[a:b].tobytes()) for page, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary()))], names=["row", "page", "cells"])

        found, size = [], 0
        for batch in text_slices(batches):
            found.append(Windows(batch["text"], width).occurrences)
            size += len(found[-1])
            if size > 2_000_000:
                yield pages(np.concatenate(found))
                found, size = [], 0
        if size:
            yield pages(np.concatenate(found))

    def merge(key, frame):
        import pandas as pd

        counts = np.zeros(1 << PAGE_BITS, np.uint8)
        for own in frame["cells"]:
            own, count = np.unique(np.frombuffer(own, "<u4"), return_counts=True)
            counts[own] = np.minimum(counts[own] + count, 2)
        return pd.DataFrame({"row": [key[0]], "page": [key[1]], "cells": [np.packbits(counts > 1).tobytes()]})

    schema = "row int, page int, cells binary"
    merged = documents.select("text").mapInArrow(sketch, schema).groupBy("row", "page").applyInPandas(merge, schema)
    rows = [np.zeros(1 << bits - 3, np.uint8) for _ in range(2)]
    for part in merged.toLocalIterator():  # 2**bits / 4 bytes in all, whatever the corpus
        at = part["page"] << PAGE_BITS - 3
        rows[part["row"]][at : at + (1 << PAGE_BITS - 3)] = np.frombuffer(part["cells"], np.uint8)
    return rows


def settled_apart(h1: np.ndarray, h2: np.ndarray, row: np.ndarray, at: np.ndarray, doc_ids: pa.Array) -> pa.RecordBatch:
    """One row a window, to be grouped by its hashes; those beyond the second of a kind go as runs without ``h2``.

    Two of a kind already show that a window is repeated, so a passage in a third of all documents
    costs its group two rows a call. Runs have a serial number as ``h1``, which spreads them.
    """
    order = np.lexsort((h2, h1))
    third = np.zeros(len(h1), bool)
    third[order[2:]] = (h1[order[2:]] == h1[order[:-2]]) & (h2[order[2:]] == h2[order[:-2]])
    rest, few = np.flatnonzero(third), np.flatnonzero(~third)
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(row[rest]) != 0) | (np.diff(at[rest]) != 1)))[: len(rest)])
    lengths = np.diff(np.append(begins, len(rest)))
    lead = np.concatenate((few, rest[begins]))
    counted = np.arange(len(lead)) < len(few)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((h1[few], np.arange(len(begins))))),
            pa.array(h2[lead], mask=~counted),
            doc_ids.take(pa.array(row[lead])),
            pa.array(at[lead].astype(np.int32)),
            pa.array(np.concatenate((np.ones(len(few)), lengths)).astype(np.int32)),
        ],
        names=["h1", "h2", "doc_id", "at", "n"],
    )


def repeated_windows(documents: DataFrame, width: int, bits: int) -> DataFrame:
    """Runs of windows whose words also start anywhere else: ``doc_id``, first word ``at`` of the first one, number ``n``."""
    sketch = documents.sparkSession.sparkContext.broadcast(repeated_cells(documents, width, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, doc_ids, rows, size = [], [], 0, 0
        for batch in text_slices(batches):
            windows = Windows(batch["text"], width)
            maybe = np.ones(len(windows.at), bool)
            for cell_bits, own in zip(sketch.value, cells(windows.key, bits) if len(windows.at) else ()):
                maybe &= (cell_bits[own >> 3] >> (7 - (own & 7)) & 1).astype(bool)
            at = windows.at[maybe].astype(np.int64)
            if len(at):
                owner = windows.owner[at]
                first = np.searchsorted(windows.owner, np.arange(batch.num_rows))
                both = [window_hashes(windows.hashes, width, base)[at].view(np.int64) for base in BASES[1:]]
                found.append((*both, owner + rows, at - first[owner]))
                doc_ids.append(batch["doc_id"])
                rows, size = rows + batch.num_rows, size + len(at)
            if size > 1_000_000:
                yield settled_apart(*map(np.concatenate, zip(*found)), pa.concat_arrays(doc_ids))
                found, doc_ids, rows, size = [], [], 0, 0
        if size:
            yield settled_apart(*map(np.concatenate, zip(*found)), pa.concat_arrays(doc_ids))

    found = documents.select("doc_id", "text").mapInArrow(candidates, "h1 bigint, h2 bigint, doc_id bigint, at int, n int")
    # One shuffle of the candidates counts and marks them.
    same = Window.partitionBy("h1", "h2")
    return found.withColumn("times", F.count("*").over(same)).where("h2 is null or times > 1").select("doc_id", "at", "n")


def kept_words(text: str | None, runs: pa.StructArray | None, width: int) -> tuple[int, list[bytes]]:
    """The number of words of a text, and those outside the windows in ``runs``."""
    found = (text or "").encode().split()
    if runs is None:
        return len(found), found
    n = len(found)
    starts, sizes = (runs.field(name).to_numpy() for name in ("at", "n"))
    edges = np.bincount(np.minimum(starts, n), minlength=n + 1) - np.bincount(np.minimum(starts + sizes - 1 + width, n), minlength=n + 1)
    return n, [found[k] for k in np.flatnonzero(np.cumsum(edges[:n]) <= 0)]


def remove_repeated_passages(documents: DataFrame, width: int = 35, sketch_bits: int = 27) -> DataFrame:
    """Remove each word that lies in a repeated window; windows are judged on the texts as they came.

    Returns every row with its columns, the new ``text`` and, last, ``words_before`` and
    ``words_removed``. Where words go, those kept are joined by single spaces; other texts stay as
    they are, null ones too. Rows that share a ``doc_id`` share their removals; rows without one
    mark repeats elsewhere but keep their own words. ``sketch_bits`` sets the size of the sketch that
    every worker holds (2**bits / 4 bytes); a corpus too large for it costs more exact grouping,
    not missed repeats.
    """
    removed = repeated_windows(documents, width, sketch_bits).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("window runs"))
    joined = documents.join(removed, "doc_id", "left").select(*documents.columns, "window runs")
    place = documents.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, before, gone = [], [], []
            for text, runs in zip(batch["text"].to_pylist(), batch["window runs"]):
                n, kept = kept_words(text, runs.values if runs.is_valid else None, width)
                texts.append(text if n == len(kept) else b" ".join(kept).decode())
                before.append(n)
                gone.append(n - len(kept))
            columns = [*batch.columns[:-1], pa.array(before, pa.int64()), pa.array(gone, pa.int64())]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "words_before", "words_removed"])

    counts = StructType([StructField("words_before", LongType()), StructField("words_removed", LongType())])
    return joined.mapInArrow(rewrite, StructType([*documents.schema.fields, *counts.fields]))


def passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that repeat anywhere in the documents; return counts and checksums."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    white = " \t\n\x0b\f\r"
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), white, " " * len(white)), " "), "")
    return kept.select(
        "doc_id", F.col("words_before").alias("n_words"), F.col("words_removed").alias("n_removed"), F.sha2(F.array_join(words, " "), 256).alias("kept_sha256")
    )

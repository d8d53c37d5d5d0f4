"""Near-equal vectors by sorted projection passes.

Each pass sorts all vectors by a string of random hashes and compares every vector with the next few
hundred in that order. A hash says which of some random directions a vector points along most, for or
against. Near-equal vectors agree in most hashes, so they stand close together in some pass. Pairs whose
exact cosine reaches the threshold are united across passes, and passes go on until they join hardly any
vectors that were still apart, so crowded tables get more of them. How many direct links a vector has is
then counted exactly within its component, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.components import components, smallest_reached
from cellcast.llm.tables import read_table, stored

HASHES = 6  # in a sort key
DIRECTIONS = 32  # that a hash chooses from


def unit_rows(vectors: list[bytes]) -> np.ndarray:
    rows = np.stack([np.frombuffer(v, "<f8") for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked(ids: np.ndarray, rows: np.ndarray, window: int, cosine: float) -> list[tuple[int, int]]:
    """Links that connect what the pairs at most ``window`` rows apart connect, at most one for each row."""
    a, b, block = [], [], 512
    for at in range(0, len(rows), block):
        near = rows[at : at + block + window]
        i, j = np.nonzero(near[:block] @ near.T >= cosine)
        close = (j > i) & (j - i <= window)
        root = smallest_reached(len(near), i[close], j[close])
        k = np.flatnonzero(root != np.arange(len(near)))
        a.append(k + at)
        b.append(root[k] + at)
    root = smallest_reached(len(rows), np.concatenate(a), np.concatenate(b))
    k = np.flatnonzero(root != np.arange(len(rows)))
    return list(zip(ids[k].tolist(), ids[root[k]].tolist()))


def sort_keys(rows: np.ndarray, number: int) -> np.ndarray:
    """The hashes of vectors in pass ``number``, put together in one integer each."""
    size = rows.shape[1]
    directions = np.random.default_rng([size, number]).standard_normal((size, HASHES * DIRECTIONS))
    along = (rows @ directions).reshape(len(rows), HASHES, DIRECTIONS)
    most = np.abs(along).argmax(axis=2)
    against = np.take_along_axis(along, most[:, :, None], axis=2)[:, :, 0] < 0
    return (2 * most + against) @ (2 * DIRECTIONS) ** np.arange(HASHES - 1, -1, -1)


def projection_links(vectors: DataFrame, cosine: float, passes: range, window: int) -> DataFrame:
    """Links ``a``, ``b`` found in any pass over ``vec_id``, ``vector`` (little-endian doubles)."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of every vector for each pass; vectors of different lengths are in different passes."""
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                lengths = pc.divide(pc.binary_length(part["vector"]), 8).to_numpy()
                for size in np.unique(lengths).tolist():
                    own = part.take(pa.array(np.flatnonzero(lengths == size)))
                    rows = np.frombuffer(b"".join(own["vector"].to_pylist()), "<f8").reshape(-1, size)
                    for number in passes:
                        order = pa.array(np.full(len(rows), size << 32 | number))
                        columns = [order, pa.array(sort_keys(rows, number)), own["vec_id"], own["vector"]]
                        yield pa.RecordBatch.from_arrays(columns, names=["pass", "key", "vec_id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within a partition, and its first and last vectors for comparison across its borders."""
        number, held, first, tail = TaskContext.get().partitionId(), None, True, []
        for batch in batches:
            for run in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(batch["pass"].to_numpy())) + 1):
                part = batch.slice(int(run[0]), len(run))
                own = list(zip(part["pass"].to_pylist(), part["vec_id"].to_pylist(), part["vector"].to_pylist()))
                if first:
                    yield table([(None, v, number - 1, p, k, vec) for k, (p, v, vec) in enumerate(own[:window])])
                    first = False
                joined = (held if held and held[-1][0] == own[0][0] else []) + own
                links = linked(np.array([v for _, v, _ in joined]), unit_rows([vec for *_, vec in joined]), window, cosine)
                if links:
                    yield table([(a, b, None, None, None, None) for a, b in links])
                held = tail = joined[-window:]
        if tail:
            yield table([(None, v, number, p, k - window, vec) for k, (p, v, vec) in enumerate(tail)])

    schema = "a bigint, b bigint, border int, pass bigint, place int, vector binary"

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in schema.split(", ")])

    def across(frame):
        import pandas as pd

        links = []
        for _, own in frame.sort_values("place").groupby("pass"):
            links += linked(own["b"].to_numpy(), unit_rows(list(own["vector"])), window, cosine)
        return pd.DataFrame(links, columns=["a", "b"])

    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = vectors.mapInArrow(keys, "pass bigint, key bigint, vec_id bigint, vector binary")
    ordered = keyed.repartitionByRange(partitions, "pass", "key", "vec_id").sortWithinPartitions("pass", "key", "vec_id")
    found = stored(ordered.mapInArrow(compare, schema), "vector-links")
    borders = found.where("border is not null").groupBy("border").applyInPandas(across, "a bigint, b bigint")
    return found.where("a is not null").select("a", "b").unionByName(borders)


def joined_vectors(vectors: DataFrame, cosine: float, passes: int, window: int, gain: float) -> DataFrame:
    """``node`` and ``component`` of all linked vectors, from as many rounds of ``passes`` as it takes.

    There are at least two rounds. The last is the first that joins no more than ``gain`` of all joined
    vectors anew.
    """
    found, before, first = None, 0, 0
    while True:
        links = projection_links(vectors, cosine, range(first, first + passes), window)
        if found:
            links = links.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
        found = stored(components(links), "vector-components")
        joined = found.where("node != component").count()
        if first and joined - before <= gain * joined:
            return found
        before, first = joined, first + passes


def count_links(members: DataFrame, cosine: float, block: int = 1024) -> DataFrame:
    """``vec_id`` and ``n``, its links to other members of its component, each counted with its ``copies``.

    A component is cut into blocks of about ``block`` vectors and every two blocks meet in one task,
    which returns a count for each vector and no pairs.
    """
    sizes = members.groupBy("component").count().select("component", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "component").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("component", "vec_id", "vector", "copies", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def count(key, frame):
        import pandas as pd

        rows, own = unit_rows(list(frame["vector"])), frame["own"].to_numpy()
        total, copies = np.zeros(len(rows), np.int64), frame["copies"].to_numpy()
        for at in range(0, len(rows), 512):
            hit = rows[at : at + 512] @ rows.T >= cosine
            hit[np.arange(len(hit)), np.arange(at, at + len(hit))] = False
            if key[1] != key[2]:
                hit &= own[at : at + 512, None] != own[None, :]
            total[at : at + 512] = hit @ copies
        return pd.DataFrame({"vec_id": frame["vec_id"], "n": total})

    counts = placed.groupBy("component", "i", "j").applyInPandas(count, "vec_id bigint, n bigint")
    return counts.groupBy("vec_id").agg(F.sum("n").alias("n"))


def group_vectors(embeddings: DataFrame, cosine: float = 0.95, passes: int = 8, window: int = 256, gain: float = 0.005) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing, nor
    do vectors of different lengths. Equal vectors are handled as one with a count. Vectors are compared in
    rounds of ``passes``, each with the next ``window`` in order, until a round joins at most ``gain`` of all joined.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    rows = embeddings.select("vec_id", doubles.alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    classes = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vector-classes")

    def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.asarray(v.values, "<f8").tobytes() for v in batch["embedding"]]
            yield pa.RecordBatch.from_arrays([batch["first"], batch["copies"], pa.array(vectors, pa.binary())], names=["vec_id", "copies", "vector"])

    vectors = classes.mapInArrow(as_bytes, "vec_id bigint, copies bigint, vector binary")
    found = joined_vectors(vectors.select("vec_id", "vector"), cosine, passes, window, gain).withColumnRenamed("node", "vec_id")
    links = count_links(vectors.join(found, "vec_id"), cosine)
    classes = classes.join(found.withColumnRenamed("vec_id", "first"), "first", "left").join(links.withColumnRenamed("vec_id", "first"), "first", "left")
    classes = classes.select("embedding", F.coalesce("component", "first").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    own = usable.join(classes, "embedding").select("vec_id", "n", "component")
    rest = rows.where(F.col("vec_id").isNull() | ~F.coalesce(finite, F.lit(False))).select("vec_id", F.lit(0).cast("bigint").alias("n"), F.col("vec_id").alias("component"))
    out = own.unionByName(rest)
    return out.select("vec_id", F.col("n").alias("n_links"), F.col("component").alias("component_id"), F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all embeddings whose cosine is 0.95 or more."""
    return group_vectors(read_table(spark, tables_dir, "embeddings"))

"""A token-id store: ids in byte or bit planes, each compressed by itself.

Ids are cut into blocks of a fixed size. A block's 32-bit ids are transposed, so that the lowest
bytes (or bits) of all ids stand together, then the next, and each such plane is compressed with
zstandard. High planes of a vocabulary of 50,000 ids are nearly constant and take a few bytes.

One row of the store is a record: whole documents in ascending ``doc_id`` order, about
``record_ids`` ids, with the length of every compressed plane as its chunk index. Records are
self-contained, so any number of tasks can read them, and ``shard`` and ``record`` put them in order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.llm.tables import read_table
from cellcast.llm.text import text_slices
from cellcast.llm.word_cache import library_cache
from cellcast.session import run_folder

BLOCK = 16_384
RECORD = "shard int, record int, bits boolean, doc_ids array<bigint>, counts array<bigint>, n_ids bigint, chunk_bytes array<int>, planes binary"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The four byte planes, or 32 bit planes, of little-endian 32-bit ids."""
    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        return [np.packbits(plane).tobytes() for plane in np.unpackbits(rows, axis=1, bitorder="little").T]
    return [plane.tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """Inverse of ``to_planes`` for a block of ``n`` ids."""
    if len(planes) == 4:
        rows = np.stack([np.frombuffer(plane, np.uint8) for plane in planes], axis=1)
    else:
        bits = np.stack([np.unpackbits(np.frombuffer(plane, np.uint8), count=n) for plane in planes], axis=1)
        rows = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view("<u4").reshape(-1)


def pack(ids: np.ndarray, bits: bool = False) -> tuple[bytes, list[int]]:
    """Compressed planes of all blocks one after another, and the length of each."""
    compress = zstandard.ZstdCompressor(level=3).compress
    chunks = [compress(plane) for at in range(0, len(ids), BLOCK) for plane in to_planes(ids[at : at + BLOCK], bits)]
    return b"".join(chunks), [len(chunk) for chunk in chunks]


def unpack(planes: bytes, chunk_bytes: list[int], n: int, bits: bool = False) -> np.ndarray:
    expand, per = zstandard.ZstdDecompressor().decompress, 32 if bits else 4
    ends = np.cumsum([0, *chunk_bytes]).tolist()
    chunks = [expand(planes[a:b]) for a, b in zip(ends, ends[1:])]
    blocks = [from_planes(chunks[k * per : (k + 1) * per], min(BLOCK, n - k * BLOCK)) for k in range(len(chunks) // per)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_planes(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int, bits: bool = False, record_ids: int = 262_144
) -> None:
    """Encode every whole text, append ``end_id`` and write all ids to ``path`` in ``doc_id`` order.

    Null texts count as empty, a null ``doc_id`` sorts first, repeated rows are each written. Only
    ``doc_id`` and ``text`` are read. An empty table gives an empty store.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, shard, record = library_cache(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        parts: list[bytes] = []

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            planes, chunk_bytes = pack(ids, bits)
            values = [shard, record, bits, doc_ids, [len(part) // 4 for part in parts], len(ids), chunk_bytes, planes]
            types = [pa.int32(), pa.int32(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=[c.split()[0] for c in RECORD.split(", ")])

        for batch in text_slices(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), cache.ids(batch["text"])):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                if sum(map(len, parts[-1:])) >= 4 * record_ids or len(parts) % 64 == 0 and sum(map(len, parts)) >= 4 * record_ids:
                    yield row()
                    doc_ids, parts, record = [], [], record + 1
        if parts:
            yield row()

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, RECORD).write.option("compression", "uncompressed").parquet(path)


def _starts(store: DataFrame) -> DataFrame:
    """The number of ids before each record: within its shard, and of all shards before it."""
    shards = store.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition that wrote; their number is a setting, not the data's size.
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    records = store.select("shard", "record", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("record_start"))
    return records.join(F.broadcast(shards), "shard").select("shard", "record", (F.col("shard_start") + F.col("record_start")).alias("start"))


def read_token_planes(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``."""
    store = spark.read.parquet(path)
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()}
    kinds |= {"ids": pa.list_(pa.int64())} if with_ids else {}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name][k].as_py() for name in batch.schema.names}
                ids = unpack(row["planes"], row["chunk_bytes"], row["n_ids"], row["bits"])
                ends = np.cumsum([0, *row["counts"]])
                own = [ids[a:b] for a, b in zip(ends, ends[1:])]
                columns = [row["doc_ids"], ends[:-1] + row["start"], row["counts"], [zlib.crc32(x.tobytes()) for x in own], own]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    names = {pa.int64(): "bigint"}
    schema = ", ".join(f"{name} {names.get(kind, 'array<bigint>')}" for name, kind in kinds.items())
    return store.join(_starts(store.select("shard", "record", "n_ids")), ["shard", "record"]).mapInArrow(decode, schema)


def token_store(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a token-id store and return each document's place and checksum, read back from it."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_folder(spark, "token-planes")
    write_token_planes(read_table(spark, tables_dir, "documents"), path, tokenizer_file, end_id=2)
    return read_token_planes(spark, path, with_ids=False)

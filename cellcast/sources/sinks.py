"""Prediction file sink: one headered CSV of (Index, demand) per named file, ordered by Index.

Rows are range-partitioned on (file, Index) and sorted inside each task, so a file's part files,
read in name order, are ordered by Index without funnelling a file through one task. Every run
writes into a folder of its own and never overwrites.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.session import is_complete, list_folder

PREDICTION_SCHEMA = "Index BIGINT, demand DOUBLE, file STRING"


def write_prediction_files(preds: DataFrame, out_dir: str) -> DataFrame:
    """Write ``preds`` (file, Index, demand) under ``out_dir/file=<name>/`` and read it back."""
    (
        preds.select("file", "Index", "demand")
        .repartitionByRange("file", "Index")
        .sortWithinPartitions("file", "Index")
        .write.partitionBy("file")
        .option("header", True)
        .mode("errorifexists")
        .csv(out_dir)
    )
    return read_prediction_files(preds.sparkSession, out_dir)


def read_prediction_files(spark, out_dir: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).option("header", True).csv(out_dir).select(
        "file", "Index", "demand"
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table into a new folder and return it read back (cuts the lineage)."""
    rows = df
    if partition_by:
        # One task, or a few for a large value, writes each folder, instead of every task to all of them.
        rows = df.hint("rebalance", *[F.col(name) for name in partition_by])
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(named: Mapping[str, DataFrame], folder: str, partition_by: list[str] | None = None) -> dict[str, DataFrame]:
    """Write each table to its own folder below ``folder``, several at a time, and return them read back."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        written = {name: pool.submit(write_table, table, f"{folder}/{name}", partition_by) for name, table in named.items()}
    return {name: table.result() for name, table in written.items()}


def write_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that an earlier run finished below ``path``, or else a new one from ``build``.

    Each attempt has a folder of its own, so what a stopped run left is neither read nor in the way.
    """
    for attempt in list_folder(spark, path):
        if is_complete(spark, f"{path}/{attempt}"):
            return spark.read.parquet(f"{path}/{attempt}")
    return write_table(build(), f"{path}/{uuid4().hex[:12]}")

"""Structured Streaming over the reading feed.

* ``stream_history_ingest``: readings stream in; each obs_id is kept once across all batches
  (streaming de-duplication state, RocksDB-backed), valid readings are appended to the clean
  history table (file sink, partitioned by day) and invalid ones to a quarantine table. No
  watermark is used, so a reading is never dropped for arriving late.
* ``stream_cell_hour_profile``: the cell x hour profile (mean, count, latest arrival) is kept as
  streaming aggregation state and each trigger publishes a snapshot.

Both queries checkpoint under the shared folder, in a location named after their input, so
stopping and restarting resumes exactly where the last committed batch ended: file sinks commit
through their metadata log, and snapshots are written once per batch id and never overwritten.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.config import DEFAULT_CALENDAR, Calendar
from cellcast.operators import history as H
from cellcast.session import is_complete, list_folder, stable_folder
from cellcast.sources import schemas, tables
from cellcast.sources.ingest import CLEAN_HISTORY_COLUMNS, reading_reason


def _key(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The reading feed as a stream of Parquet files with the declared schema.

    ``source`` is a folder of feed files, or one file (then its folder is watched for that name).
    """
    reader = spark.readStream.schema(schemas.DEMAND_HISTORY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = os.path.split(source.rstrip("/"))
    if list_folder(spark, source) == [name]:  # a file lists as itself
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def start_history_ingest(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None):
    """Start the clean and quarantine queries (run until the input available now is consumed)."""
    feed = read_feed(spark, source, files_per_batch)
    marked = feed.withColumn("reason", reading_reason(F.col("day"), F.col("demand"), F.col("timestamp")))
    # Copies are identical, so each query only remembers the ids of its own side.
    clean = H.conform_readings(marked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["obs_id"])).select(*CLEAN_HISTORY_COLUMNS)
    quarantine = marked.where(F.col("reason").isNotNull()).dropDuplicates(["obs_id"])
    queries = []
    for name, df, parts in (("clean", clean, ["day"]), ("quarantine", quarantine, [])):
        writer = (
            df.writeStream.format("parquet")
            .option("path", f"{root}/{name}")
            .option("checkpointLocation", f"{root}/_checkpoints/{name}")
            .outputMode("append")
            .trigger(availableNow=True)
        )
        if parts:
            writer = writer.partitionBy(*parts)
        queries.append(writer.start())
    return queries


def ingest_stream(
    spark: SparkSession, source: str, root: str | None = None, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run the ingest stream to the end of the available input; return (clean, quarantine)."""
    root = root or f"{stable_folder(spark, 'history_stream')}/input-{_key(source)}"
    for query in start_history_ingest(spark, source, root, files_per_batch):
        query.awaitTermination()
    clean = spark.read.schema(_clean_schema(spark)).parquet(f"{root}/clean").select(*CLEAN_HISTORY_COLUMNS)
    quarantine = spark.read.parquet(f"{root}/quarantine")
    return clean, quarantine


def _clean_schema(spark: SparkSession):
    return (
        "obs_id BIGINT, geohash STRING, clock STRING, hour INT, minute INT, slot INT, demand DOUBLE, "
        "received_at TIMESTAMP, day INT"
    )


def stream_history_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean history table built by the restartable ingest stream."""
    return ingest_stream(spark, tables.table_path(tables_dir, "demand_history"))[0]


def _snapshot_writer(spark: SparkSession, root: str):
    """foreachBatch sink: each batch is a complete snapshot in a folder of its own.

    A replayed batch writes another attempt beside the first; both hold the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id:012d}"
        attempts = [name for name in list_folder(spark, f"{root}/snapshots") if name.startswith(folder)]
        if not any(is_complete(spark, f"{root}/snapshots/{name}") for name in attempts):
            batch.write.mode("errorifexists").parquet(f"{root}/snapshots/{folder}-{uuid.uuid4().hex[:8]}")

    return write


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    folders = [f"{root}/snapshots/{name}" for name in list_folder(spark, f"{root}/snapshots")]
    done = [folder for folder in folders if is_complete(spark, folder)]
    return spark.read.parquet(done[-1]) if done else None


def profile_stream(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    files_per_batch: int | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Run the cell x hour profile stream to the end of the available input; return the profile."""
    root = root or f"{stable_folder(spark, 'cell_hour_stream')}/input-{_key(source)}"
    readings = H.conform_readings(read_feed(spark, source, files_per_batch).where(F.col("day") <= calendar.history_end))
    usable = readings.where(H.reading_is_usable(readings)).dropDuplicates(["obs_id"])
    profile = usable.groupBy("geohash", "hour").agg(
        F.sum("demand").alias("demand_sum"),
        F.count(F.lit(1)).alias("hgh_cnt"),
        F.max("received_at").alias("last_received"),
    )
    query = (
        profile.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(spark, root))
        .option("checkpointLocation", f"{root}/_checkpoints/profile")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snap = latest_snapshot(spark, root)
    if snap is None:
        snap = spark.createDataFrame(
            [], "geohash string, hour int, demand_sum double, hgh_cnt bigint, last_received timestamp"
        )
    return snap.select(
        "geohash",
        "hour",
        (F.col("demand_sum") / F.col("hgh_cnt")).alias("hgh_mean"),
        "hgh_cnt",
        "last_received",
    )


def stream_cell_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell x hour profile maintained by the restartable profile stream."""
    return profile_stream(spark, tables.table_path(tables_dir, "demand_history"))

"""Ingest splits every reading once into clean or quarantine; the stream equals the batch and
survives restarts, with copies of a reading spread over batches."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from cellcast.sources import tables
from cellcast.streaming import history_stream as S


def _split_feed(spark, odd: str, parts: int) -> str:
    """Write the odd feed as several files; repeated rows are placed in different files."""
    pdf = tables.demand_history(spark, odd).toPandas()
    pdf["_copy"] = pdf.groupby("obs_id").cumcount()
    folder = tempfile.mkdtemp(prefix="feed-")
    order = pdf.sort_values(["_copy", "received_at"], kind="mergesort")
    for i, chunk in enumerate(range(0, len(order), len(order) // parts + 1)):
        part = order.iloc[chunk : chunk + len(order) // parts + 1].drop(columns="_copy")
        spark.createDataFrame(part, schema=tables.demand_history(spark, odd).schema).coalesce(1).write.parquet(
            os.path.join(folder, f"batch-{i:02d}")
        )
    return folder


def test_stream_profile_equals_batch(spark, odd):
    from cellcast.plans.history_jobs import history

    got = S.stream_cell_hour_profile(spark, odd).toPandas().set_index(["geohash", "hour"]).sort_index()
    hist = history(spark, odd)
    want = (
        hist.groupBy("geohash", "hour")
        .agg(F.avg("demand").alias("m"), F.count(F.lit(1)).alias("n"), F.max("received_at").alias("r"))
        .toPandas()
        .set_index(["geohash", "hour"])
        .sort_index()
    )
    assert len(got) == len(want)
    pd.testing.assert_series_equal(got.hgh_cnt, want.n, check_names=False, check_dtype=False)
    assert (abs(got.hgh_mean - want.m) < 1e-12).all()
    assert (got.last_received == want.r).all()

"""Out-of-time backtest of the whole ensemble.

For a day pair (d, d + 1) inside the feed, history is the days before d, the labelled rows are day d's
readings and the rows to score are day d + 1's. The three presets, their blend and their stack are
fitted on day d exactly as in a forecast, on a shifted calendar, and scored on what day d + 1 brought.
The profiles of all pairs come from one read of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.config import BASE_MODELS, Calendar
from cellcast.functions.encode import clip
from cellcast.operators import history as H
from cellcast.operators import models as M
from cellcast.operators.metrics import r2
from cellcast.plans import features as FT
from cellcast.plans import store
from cellcast.plans.ensemble_jobs import EnsembleInputs
from cellcast.session import run_folder
from cellcast.sources import tables
from cellcast.sources.sinks import write_table


def readings_as_rows(readings: DataFrame, with_label: bool) -> DataFrame:
    """Usable readings in the labelled / scoring row layout (no road or weather context)."""
    cols = [
        F.col("obs_id").alias("Index"),
        "geohash",
        "day",
        F.col("clock").alias("timestamp"),
        F.lit(None).cast("string").alias("RoadType"),
        F.lit(None).cast("int").alias("NumberofLanes"),
        F.lit(None).cast("string").alias("LargeVehicles"),
        F.lit(None).cast("string").alias("Landmarks"),
        F.lit(None).cast("double").alias("Temperature"),
        F.lit(None).cast("string").alias("Weather"),
    ]
    if with_label:
        cols.append("demand")
    return readings.select(*cols)


def pair_forecasts(
    readings: DataFrame, profiles: dict[str, DataFrame], d: int, max_rounds: int | None, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Held-out scores of the five candidates on day ``d`` and their forecasts (candidate, Index, prediction) of day d + 1."""
    calendar = Calendar(history_end=d - 1, lag_day=d, forecast_day=d + 1)
    labelled = readings_as_rows(readings.where(F.col("day") == d), with_label=True)
    scoring = readings_as_rows(readings.where(F.col("day") == d + 1), with_label=False)
    known = {name: table.where(F.col("as_of") == d).drop("as_of") for name, table in profiles.items()}
    feats = write_table(FT.build_features(None, labelled, scoring, calendar, known), f"{out_dir}/features")
    matrix = write_table(FT.assemble(feats).withColumn("label", F.col("demand")), f"{out_dir}/matrix")
    forecasts = None
    for name in BASE_MODELS:
        own = write_table(M.cross_fit(matrix, M.PRESETS[name], max_rounds).forecast_rows(), f"{out_dir}/forecasts/{name}")
        forecasts = own if forecasts is None else forecasts.unionByName(own)
    ensemble = EnsembleInputs(forecasts, labelled, scoring)
    return write_table(ensemble.scores(), f"{out_dir}/scores"), write_table(ensemble.long(), f"{out_dir}/candidates")


def model_backtest(spark: SparkSession, tables_dir: str, days: Sequence[int] = range(40, 47), max_rounds: int | None = None) -> DataFrame:
    """Per day pair and candidate: R² held out on day ``d``, rows scored and R² on day d + 1, and which one was picked on day d."""
    out_dir = run_folder(spark, "model_backtest")
    readings = write_table(H.usable_readings(tables.demand_history(spark, tables_dir), last_day=max(days) + 1), f"{out_dir}/clean", partition_by=["day"])
    profiles = store.write_profiles_as_of(readings.where(F.col("day") < max(days)), days, out_dir)
    rows = None
    for d in days:
        scores, forecasts = pair_forecasts(readings, profiles, d, max_rounds, f"{out_dir}/pair={d}")
        truth = readings.where(F.col("day") == d + 1).select(F.col("obs_id").alias("Index"), F.col("demand").alias("y"))
        forward = forecasts.join(truth, "Index").groupBy("candidate").agg(F.count("*").alias("n_scored"), r2(F.col("y"), clip(F.col("prediction"))).alias("forward_r2"))
        own = scores.join(forward, "candidate").select(F.lit(d).alias("d"), "candidate", F.col("r2").alias("heldout_r2"), "is_best", "n_scored", "forward_r2")
        rows = own if rows is None else rows.unionByName(own)
    return rows

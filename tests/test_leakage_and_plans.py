"""Leakage properties and plan shape of the feature table."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cellcast.operators import encoding as E
from cellcast.operators import history as H
from cellcast.plans import history_jobs as HJ
from cellcast.plans.row_jobs import training_rows_with_folds
from cellcast.sources import tables
from oracle import assert_same


def test_labels_after_the_cutoff_do_not_move_history_profiles(spark, sf001):
    raw = tables.demand_history(spark, sf001)
    # Made-up change: every reading after the cutoff gets another demand.
    changed = raw.withColumn("demand", F.when(F.col("day") > 47, F.lit(0.999)).otherwise(F.col("demand")))
    a = H.cell_clock_profile(H.history_window(raw), median=False).toPandas()
    b = H.cell_clock_profile(H.history_window(changed), median=False).toPandas()
    assert_same(a, b, ["geohash", "clock"], tol=1e-12)


def test_oof_encoding_of_a_fold_ignores_that_folds_labels(spark, sf001):
    labelled, scoring = tables.labelled_rows(spark, sf001), tables.scoring_rows(spark, sf001)
    train = training_rows_with_folds(labelled, scoring).cache()
    base = E.oof_target_encode(train).where(F.col("fold") == 0).select("Index", "hour_te", "geohash_te")
    # Made-up change of fold 0's labels; its rows' encodings may only move through the prior.
    changed = train.withColumn("demand", F.when(F.col("fold") == 0, F.lit(0.5)).otherwise(F.col("demand")))
    prior_a = train.agg(F.avg("demand")).first()[0]
    prior_b = changed.agg(F.avg("demand")).first()[0]
    again = E.oof_target_encode(changed).where(F.col("fold") == 0).select("Index", "hour_te", "geohash_te")
    j = base.join(again.withColumnsRenamed({"hour_te": "h2", "geohash_te": "g2"}), "Index").toPandas()
    moved = j[(j.hour_te - j.h2).abs() > 1e-12]
    assert ((moved.hour_te - prior_a).abs() < 1e-12).all() and ((moved.h2 - prior_b).abs() < 1e-12).all()
    assert ((j.geohash_te - prior_a).abs() < 1e-12).all()


def test_history_filter_reaches_the_scan(spark, sf001):
    plan = HJ.history(spark, sf001).select("geohash")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(day), LessThanOrEqual(day,47)" in plan


def test_skew_of_a_cell_with_billions_of_readings(spark):
    from cellcast.operators.history import corrected_skew

    row = spark.range(1).select(corrected_skew(F.lit(4_000_000_000), F.lit(1.5), F.lit(0.0), F.lit(1.0)).alias("skew")).first()
    assert abs(row["skew"] - 1.5) < 1e-6

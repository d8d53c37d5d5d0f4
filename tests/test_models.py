"""Laws of cross-fitting, early stopping and importances (no SQL states a boosted model)."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cellcast.operators import models as M
from cellcast.plans.model_jobs import ModelInputs


def test_best_round_uses_patience():
    curve = [5, 4, 3, 3.5, 3.2, 3.1, 3.4, 2.0]
    assert M.best_round(curve, patience=3) == 3
    assert M.best_round(curve, patience=10) == 8
    assert M.best_round(curve, patience=None) == 8


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return ModelInputs.build(spark, sf001, "test_models")


def test_cross_fit_laws(inputs):
    preset = M.PRESETS["stochastic"]
    fit = M.cross_fit(inputs.matrix, preset, max_rounds=6)
    held = fit.heldout.toPandas()
    train = inputs.matrix.where(F.col("part") == "train").select("Index", "geohash", "fold").toPandas()
    assert len(held) == len(train) and held.Index.is_unique
    assert set(held.Index) == set(train.Index)
    merged = held.merge(train, on="Index", suffixes=("", "_row"))
    assert (merged.fold == merged.fold_row).all()
    for f in range(5):
        seen = set(train.loc[train.fold != f, "geohash"])
        assert not seen & set(train.loc[train.fold == f, "geohash"])
    scored = fit.scored.toPandas()
    assert scored.Index.is_unique and scored.fold.isna().all()
    assert len(scored) == inputs.matrix.where(F.col("part") == "score").count()
    by_fold = fit.scored_by_fold.toPandas()
    mean = by_fold.groupby("Index").prediction.mean()
    assert (abs(scored.set_index("Index").prediction.sort_index() - mean.sort_index()) < 1e-12).all()
    again = M.cross_fit(inputs.matrix, preset, max_rounds=6).heldout.toPandas()
    assert (held.sort_values("Index").prediction.to_numpy() == again.sort_values("Index").prediction.to_numpy()).all()


def test_cut_model_equals_a_refit(inputs):
    train = inputs.matrix.where(F.col("part") == "train")
    for name in ("full", "stochastic"):
        longer, shorter = (M.PRESETS[name].estimator(rounds).fit(train) for rounds in (5, 3))
        cut = M.first_rounds(longer, 3)
        assert cut.getNumTrees == 3 and cut.treeWeights == shorter.treeWeights
        both = [[row.prediction for row in model.transform(train).orderBy("Index").collect()] for model in (cut, shorter)]
        assert both[0] == both[1]


def test_patience_ends_a_training(spark):
    """Made-up rows whose held-out labels contradict the others, so that each round makes them worse."""
    rows = [(k % 2, float(k % 7), Vectors.dense(k % 7)) for k in range(400)]
    rows = [(fold, label if fold else 6.0 - label, features) for fold, label, features in rows]
    train = spark.createDataFrame(rows, ["fold", "label", "features"])
    preset = replace(M.PRESETS["full"], max_rounds=600, patience=4, max_depth=2)
    fit = M.fit_fold(train, preset, 0, max_rounds=30)
    assert fit.rounds_trained == 30 and fit.rounds_kept < 26
    assert fit.model.getNumTrees == fit.rounds_kept
    assert fit.heldout_curve[fit.rounds_kept - 1] == min(fit.heldout_curve[: fit.rounds_kept + 4])


def test_fold_models_never_see_their_fold(inputs):
    """Other labels in one fold change the models of all folds but its own."""
    preset, train = M.PRESETS["full"], inputs.matrix.where(F.col("part") == "train")
    changed = train.withColumn("label", F.when(F.col("fold") == 2, 1 - F.col("label")).otherwise(F.col("label")))
    forecasts = lambda rows, fold: [row.prediction for row in M.fit_fold(rows, preset, fold, 2).model.transform(train).orderBy("Index").collect()]
    assert forecasts(train, 2) == forecasts(changed, 2)
    assert forecasts(train, 1) != forecasts(changed, 1)

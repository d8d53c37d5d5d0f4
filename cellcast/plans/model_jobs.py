"""Model jobs: cross-fitted boosted presets, early stopping, importances, self-training and the
end-to-end forecast.

The feature table is built once per job and written to the shared checkpoint folder; training
reads that table, so the ~40 joins behind it never re-run inside a fit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.config import BASE_MODELS
from cellcast.functions.encode import clip
from cellcast.operators import forecasts as FC
from cellcast.operators import models as M
from cellcast.plans import features as FT
from cellcast.plans.ensemble_jobs import EnsembleInputs, pseudo_labelled
from cellcast.session import run_folder
from cellcast.sources import tables
from cellcast.sources.sinks import write_once, write_prediction_files, write_table


@dataclass
class ModelInputs:
    """The written feature table and its assembled matrix (label = demand)."""

    features: DataFrame
    matrix: DataFrame
    labelled: DataFrame
    scoring: DataFrame
    out_dir: str

    @classmethod
    def build(cls, spark: SparkSession, tables_dir: str, name: str = "forecast", out_dir: str | None = None) -> "ModelInputs":
        """Build the features, or read them where an earlier run with the same ``out_dir`` finished them."""
        out_dir = out_dir or run_folder(spark, name)
        labelled, scoring = tables.labelled_rows(spark, tables_dir), tables.scoring_rows(spark, tables_dir)
        feats = write_once(
            spark, f"{out_dir}/features", lambda: FT.build_features(tables.demand_history(spark, tables_dir), labelled, scoring)
        )
        matrix = FT.assemble(feats).withColumn("label", F.col("demand")).cache()
        matrix.count()  # fill the cache once, before fold fits read it from several threads
        return cls(feats, matrix, labelled, scoring, out_dir)


def run_cross_fit(inputs: ModelInputs, preset_name: str, max_rounds: int | None = None) -> DataFrame:
    """Cross-fit one preset unless an earlier run did; keep its five fold models and return its forecasts in stored layout."""

    def fit() -> DataFrame:
        fit = M.cross_fit(inputs.matrix, M.PRESETS[preset_name], max_rounds)
        folder = f"{inputs.out_dir}/models/{preset_name}/{uuid4().hex[:12]}"
        for fold in fit.folds:
            fold.model.write().save(f"{folder}/fold={fold.fold}")
        return fit.forecast_rows()

    return write_once(inputs.features.sparkSession, f"{inputs.out_dir}/forecasts/{preset_name}", fit)


def forecasts_by_part(forecasts: DataFrame) -> DataFrame:
    """part, Index, fold, prediction: held-out forecasts, and the fold models' mean for scoring rows."""
    heldout = forecasts.where("kind = 'oof'").select(F.lit("train").alias("part"), F.col("row_id").alias("Index"), "fold", "prediction")
    scored = forecasts.where("kind = 'score'").groupBy(F.col("row_id").alias("Index")).agg(F.avg("prediction").alias("prediction"))
    return heldout.unionByName(scored.select(F.lit("score").alias("part"), "Index", F.lit(None).cast("int").alias("fold"), "prediction"))


def _cross_fit_job(preset_name: str):
    def job(spark: SparkSession, tables_dir: str, max_rounds: int | None = None) -> DataFrame:
        inputs = ModelInputs.build(spark, tables_dir, f"cross_fit_{preset_name}")
        return forecasts_by_part(run_cross_fit(inputs, preset_name, max_rounds))

    job.__name__ = f"cross_fit_{preset_name}"
    job.__doc__ = (
        f"Cross-fit the '{preset_name}' preset over five cell-grouped folds: part, Index, fold, prediction."
    )
    return job


cross_fit_full_trees = _cross_fit_job("full")
cross_fit_deep_trees = _cross_fit_job("deep")
cross_fit_stochastic_trees = _cross_fit_job("stochastic")


def early_stopping_rounds(spark: SparkSession, tables_dir: str, max_rounds: int | None = None) -> DataFrame:
    """Per preset and fold: rounds trained, rounds kept (best held-out round) and its held-out MSE."""
    inputs = ModelInputs.build(spark, tables_dir, "early_stopping")
    rows = []
    for name in BASE_MODELS:
        fit = M.cross_fit(inputs.matrix, M.PRESETS[name], max_rounds)
        for f in fit.folds:
            best = f.heldout_curve[f.rounds_kept - 1] if f.heldout_curve else None
            rows.append((name, f.fold, f.rounds_trained, f.rounds_kept, M.PRESETS[name].patience, best))
    return spark.createDataFrame(
        rows, "preset string, fold int, rounds_trained int, best_round int, patience int, heldout_mse double"
    )


def top_feature_importance(
    spark: SparkSession, tables_dir: str, k: int = 30, max_rounds: int | None = None
) -> DataFrame:
    """The 30 most important features of the full preset's fold-4 model."""
    inputs = ModelInputs.build(spark, tables_dir, "feature_importance")
    last = M.fit_fold(inputs.matrix.where(F.col("part") == "train"), M.PRESETS["full"], 4, max_rounds)
    ranked = M.feature_importance(last.model, list(FT.FEATURE_COLUMNS), k)
    return spark.createDataFrame(ranked, "rank int, feature string, importance double")


def self_train(
    inputs: ModelInputs,
    best: DataFrame,
    rounds: int | None = None,
    presets=("full", "deep"),
    weights=(0.55, 0.45),
    best_weight: float = 0.6,
) -> DataFrame:
    """Retrain presets on labelled rows plus pseudo-labelled scoring rows (five new cell folds).

    Returns Index, pseudo_blend = clip(0.55 full + 0.45 deep), final_mix = 0.6 clip(best) + 0.4
    pseudo_blend, for every scoring row with a best forecast.
    """
    # The pseudo labels and new folds come from a long plan (ensemble, fold assignment): write
    # them once so that no training job re-runs it.
    folder = f"{inputs.out_dir}/self_training_inputs/{uuid4().hex[:12]}"
    best = write_table(best.select("Index", "demand"), f"{folder}/best")
    union = write_table(
        pseudo_labelled(inputs.labelled, inputs.scoring, best).select("part", "Index", "label", "fold"),
        f"{folder}/rows",
    )
    matrix = inputs.matrix.drop("fold", "label").join(union, ["part", "Index"]).cache()
    matrix.count()
    score_rows = inputs.matrix.where(F.col("part") == "score").join(best.select("Index"), "Index", "left_semi")
    preds = None
    for name in presets:
        models = M.fit_on_folds(matrix, M.self_training_preset(name), rounds)
        p = M.fold_average(models, score_rows).withColumnRenamed("prediction", name)
        preds = p if preds is None else preds.join(p, "Index")
    pseudo = clip(sum((F.lit(w) * F.col(n) for w, n in zip(weights, presets)), F.lit(0.0)))
    out = preds.join(best.select("Index", F.col("demand").alias("_best")), "Index")
    out = out.withColumn("pseudo_blend", pseudo)
    return out.select(
        "Index",
        "pseudo_blend",
        (F.lit(best_weight) * clip(F.col("_best")) + F.lit(1 - best_weight) * F.col("pseudo_blend")).alias("final_mix"),
    )


def self_training_forecast(spark: SparkSession, tables_dir: str, max_rounds: int | None = None) -> DataFrame:
    """Self-training on the stored forecasts' best candidate; writes the pseudo and final files."""
    inputs = ModelInputs.build(spark, tables_dir, "self_training")
    best = EnsembleInputs.read(spark, tables_dir).best()
    mixed = write_table(self_train(inputs, best, max_rounds), f"{inputs.out_dir}/self_training")
    files = mixed.select(F.lit("pseudo").alias("file"), "Index", F.col("pseudo_blend").alias("demand")).unionByName(
        mixed.select(F.lit("final").alias("file"), "Index", F.col("final_mix").alias("demand"))
    )
    write_prediction_files(files, f"{inputs.out_dir}/files")
    return mixed


def forecast_end_to_end(spark: SparkSession, tables_dir: str, max_rounds: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Features, three cross-fitted presets, blend, stack, best choice, self-training, eight
    prediction files; returns the scoreboard with the feature count.

    A run that was stopped continues if it is given the same ``out_dir`` and the same tables: finished
    features, presets and later stages are read, not made again.
    """
    inputs = ModelInputs.build(spark, tables_dir, "forecast_end_to_end", out_dir)
    forecasts = reduce(DataFrame.unionByName, [run_cross_fit(inputs, name, max_rounds) for name in BASE_MODELS])
    ensemble = EnsembleInputs(forecasts, inputs.labelled, inputs.scoring)
    scores = write_once(spark, f"{inputs.out_dir}/scoreboard", ensemble.scores)
    long = write_once(spark, f"{inputs.out_dir}/candidates", ensemble.long)
    best = FC.best_forecast(scores, long)
    mixed = write_once(spark, f"{inputs.out_dir}/self_training", lambda: self_train(inputs, best, max_rounds))
    files = (
        long.select(F.col("candidate").alias("file"), "Index", clip(F.col("prediction")).alias("demand"))
        .unionByName(best.select(F.lit("best").alias("file"), "Index", "demand"))
        .unionByName(mixed.select(F.lit("pseudo").alias("file"), "Index", F.col("pseudo_blend").alias("demand")))
        .unionByName(mixed.select(F.lit("final").alias("file"), "Index", F.col("final_mix").alias("demand")))
    )
    write_prediction_files(files, f"{inputs.out_dir}/files/{uuid4().hex[:12]}")
    return scores.withColumn("n_features", F.lit(len(FT.FEATURE_COLUMNS)))

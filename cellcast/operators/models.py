"""Boosted-tree presets and grouped cross-fitting on MLlib.

Three presets play three roles: ``full`` (depth 8, 254 split borders), ``deep`` (deeper trees on
0.8 of the features) and ``stochastic`` (depth 8 on 0.8 of the rows and features). All use
learning rate 0.025, at most 6000 rounds and stop after 400 rounds without held-out gain.

MLlib's ``GBTRegressor`` has no leaf-count cap, no L1/L2 leaf penalties and samples features
per node rather than per tree; the presets keep every setting MLlib has. Its cost per round is
one distributed job per tree level; ``max_rounds`` lowers the limit for a trial run.

Cross-fitting trains one model per fold on the other folds; a labelled row is only ever
predicted by the model of its own fold, which never saw its cell. Scoring rows get the mean of
the fold models. Folds run concurrently from a small thread pool, each a chain of Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoostedPreset:
    name: str
    max_depth: int
    min_rows_per_leaf: int
    max_bins: int = 255
    row_fraction: float = 1.0
    feature_fraction: str = "all"
    learning_rate: float = 0.025
    max_rounds: int = 6000
    patience: int | None = 400
    seed: int = 42

    def estimator(self, rounds: int, label: str = "label", features: str = "features") -> GBTRegressor:
        return GBTRegressor(
            labelCol=label,
            featuresCol=features,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_rows_per_leaf,
            maxBins=self.max_bins,
            subsamplingRate=self.row_fraction,
            featureSubsetStrategy=self.feature_fraction,
            stepSize=self.learning_rate,
            maxIter=rounds,
            seed=self.seed,
            lossType="squared",
            cacheNodeIds=True,
        )


PRESETS = {
    "full": BoostedPreset("full", max_depth=8, min_rows_per_leaf=15, max_bins=255),
    "deep": BoostedPreset("deep", max_depth=10, min_rows_per_leaf=15, feature_fraction="0.8"),
    "stochastic": BoostedPreset(
        "stochastic", max_depth=8, min_rows_per_leaf=15, row_fraction=0.8, feature_fraction="0.8"
    ),
}

FIRST_ROUNDS = 500


def self_training_preset(name: str, seed: int = 43) -> BoostedPreset:
    """The same preset with another seed and no early stopping, for self-training."""
    return replace(PRESETS[name], seed=seed, patience=None)


def best_round(curve: list[float], patience: int | None) -> int:
    """Rounds to keep: the best held-out round seen before ``patience`` rounds pass without gain."""
    if patience is None or not curve:
        return len(curve)
    best_i, best_e = 0, curve[0]
    for i, err in enumerate(curve):
        if err < best_e:
            best_i, best_e = i, err
        elif i - best_i >= patience:
            break
    return best_i + 1


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after its first ``rounds`` rounds; boosting only ever adds trees."""
    context = SparkSession.active().sparkContext
    fitted, jvm, array = model._java_obj, context._jvm, context._gateway.new_array
    trees, weights = array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds), array(jvm.double, rounds)
    for k, (tree, weight) in enumerate(zip(list(fitted.trees())[:rounds], model.treeWeights)):
        trees[k], weights[k] = tree, weight
    cut = jvm.org.apache.spark.ml.regression.GBTRegressionModel(fitted.uid(), trees, weights, fitted.numFeatures())
    return GBTRegressionModel(fitted.copyValues(cut, fitted.extractParamMap()))


@dataclass
class FoldFit:
    fold: int
    model: GBTRegressionModel
    rounds_trained: int
    rounds_kept: int
    heldout_curve: list[float]


@dataclass
class CrossFit:
    preset: BoostedPreset
    folds: list[FoldFit]
    heldout: DataFrame  # part 'train', Index, fold, prediction
    scored: DataFrame  # part 'score', Index, fold (null), prediction
    scored_by_fold: DataFrame  # Index, fold, prediction: one row per scoring row and fold model

    def predictions(self) -> DataFrame:
        return self.heldout.unionByName(self.scored)

    def forecast_rows(self, model_name: str | None = None) -> DataFrame:
        """Held-out and per-fold scoring forecasts in the stored-forecast layout."""
        name = model_name or self.preset.name
        oof = self.heldout.select(F.lit("oof").alias("kind"), F.col("Index").alias("row_id"), "fold", "prediction")
        score = self.scored_by_fold.select(
            F.lit("score").alias("kind"), F.col("Index").alias("row_id"), "fold", "prediction"
        )
        rows = oof.unionByName(score).withColumn("model", F.lit(name))
        return rows.select(
            F.xxhash64("model", "kind", "row_id", "fold").alias("forecast_id"),
            "model",
            "kind",
            "row_id",
            "fold",
            "prediction",
            F.current_timestamp().alias("written_at"),
        )


def fit_fold(train: DataFrame, preset: BoostedPreset, fold: int, max_rounds: int | None = None, label: str = "label") -> FoldFit:
    """Fit the model of one fold on the other folds' rows.

    Without ``max_rounds`` the preset's own limit holds. With patience, the held-out loss curve picks
    the rounds to keep. A fit can't be resumed, so training starts with a few hundred rounds and
    doubles them until patience runs out or the limit is reached; the model is then cut to the rounds kept.
    """
    rest, held = train.where(F.col("fold") != fold), train.where(F.col("fold") == fold)
    limit = max(1, min(preset.max_rounds, max_rounds or preset.max_rounds))
    rounds = limit if preset.patience is None else min(limit, FIRST_ROUNDS)
    while True:
        model = preset.estimator(rounds, label=label).fit(rest)
        curve = list(model.evaluateEachIteration(held, "squared")) if preset.patience is not None else []
        keep = best_round(curve, preset.patience) if curve else rounds
        if rounds == limit or rounds - keep >= preset.patience:
            break
        rounds = min(limit, 2 * rounds)
    if keep < rounds:
        model = first_rounds(model, keep)
    return FoldFit(fold, model, rounds, keep, curve)


def cross_fit(
    matrix: DataFrame,
    preset: BoostedPreset,
    max_rounds: int | None = None,
    k: int = 5,
    label: str = "label",
) -> CrossFit:
    """Fit one model per fold on the other folds (``matrix``: part, Index, fold, label, features)."""
    train = matrix.where(F.col("part") == "train")
    score = matrix.where(F.col("part") == "score")

    with ThreadPoolExecutor(max_workers=k) as pool:
        fits = list(pool.map(lambda fold: fit_fold(train, preset, fold, max_rounds, label), range(k)))

    heldout = None
    for fit in fits:
        part = fit.model.transform(train.where(F.col("fold") == fit.fold)).select(
            F.lit("train").alias("part"), "Index", "fold", F.col("prediction").cast("double")
        )
        heldout = part if heldout is None else heldout.unionByName(part)

    wide = score.select("Index", "features")
    for fit in fits:
        wide = fit.model.copy().setPredictionCol(f"_p{fit.fold}").transform(wide)
    wide = wide.drop("features")
    mean = sum((F.col(f"_p{fit.fold}") for fit in fits), F.lit(0.0)) / len(fits)
    scored = wide.select(
        F.lit("score").alias("part"), "Index", F.lit(None).cast("int").alias("fold"), mean.alias("prediction")
    )
    by_fold = wide.select(
        "Index",
        F.explode(
            F.array(*[F.struct(F.lit(fit.fold).alias("fold"), F.col(f"_p{fit.fold}").alias("prediction")) for fit in fits])
        ).alias("s"),
    ).select("Index", "s.fold", "s.prediction")
    return CrossFit(preset, fits, heldout, scored, by_fold)


def fold_average(models: list[GBTRegressionModel], rows: DataFrame) -> DataFrame:
    """Index, prediction: mean of the models' forecasts of ``rows`` (Index, features)."""
    scored = rows.select("Index", "features")
    for i, model in enumerate(models):
        scored = model.copy().setPredictionCol(f"_p{i}").transform(scored)
    mean = sum((F.col(f"_p{i}") for i in range(len(models))), F.lit(0.0)) / len(models)
    return scored.select("Index", mean.alias("prediction"))


def fit_on_folds(
    matrix: DataFrame, preset: BoostedPreset, rounds: int | None = None, k: int = 5, label: str = "label"
) -> list[GBTRegressionModel]:
    """One model per fold, each trained on the other folds with ``rounds``, or else the preset's limit."""

    def fit_fold(fold: int) -> GBTRegressionModel:
        return preset.estimator(rounds or preset.max_rounds, label=label).fit(matrix.where(F.col("fold") != fold))

    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(fit_fold, range(k)))


def feature_importance(model: GBTRegressionModel, names: list[str], k: int = 30) -> list[tuple[int, str, float]]:
    """(rank, feature, share of total importance) of the k most important features.

    MLlib's importances are already normalised to sum to 1; ties go to the feature name.
    """
    imp = model.featureImportances.toArray()
    ranked = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))[:k]
    return [(i + 1, name, float(v)) for i, (name, v) in enumerate(ranked)]

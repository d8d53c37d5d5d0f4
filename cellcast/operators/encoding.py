"""Target encodings of row keys.

* Out of fold (training rows): a key's mean label over the *other* folds. It is computed as
  (key total - key's own fold) from one aggregate per (key, fold), instead of one aggregate per
  fold.
* Scoring rows: a key's mean label over all labelled rows.
* Deviation: a key's label deviation over all labelled rows (not out of fold), 0 when fewer
  than two rows.

A null key, or a key with no rows to learn from, falls back to the global prior (the mean
label of every labelled row). Keys with a small fixed domain (hour, slot, period and the two
category codes) have bounded tables and are broadcast; cell keys grow with the data and are
left to the planner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.config import TARGET_ENCODED_KEYS

BOUNDED_KEYS = frozenset({"hour", "time_slot", "period", "RoadType_enc", "Weather_enc"})


def _maybe_broadcast(table: DataFrame, key: str) -> DataFrame:
    return F.broadcast(table) if key in BOUNDED_KEYS else table


def prior_of(train: DataFrame, label: str = "demand") -> DataFrame:
    return train.agg(F.avg(label).alias("_prior"))


def oof_target_encode(
    train: DataFrame,
    keys: Sequence[str] = TARGET_ENCODED_KEYS,
    label: str = "demand",
    fold: str = "fold",
) -> DataFrame:
    """``train`` (with ``fold``) plus ``<key>_te`` for every key, learnt out of fold."""
    out = train.crossJoin(F.broadcast(prior_of(train, label)))
    for key in keys:
        per_fold = train.where(F.col(key).isNotNull()).groupBy(key, fold).agg(
            F.sum(label).alias("_s"), F.count(label).alias("_n")
        )
        whole = Window.partitionBy(key)
        per_fold = per_fold.select(
            key,
            fold,
            F.try_divide(
                F.sum("_s").over(whole) - F.col("_s"), F.sum("_n").over(whole) - F.col("_n")
            ).alias(f"{key}_te"),
        )
        out = out.join(_maybe_broadcast(per_fold, key), [key, fold], "left")
        out = out.withColumn(f"{key}_te", F.coalesce(F.col(f"{key}_te"), F.col("_prior")))
    return out.drop("_prior")


def target_encode(
    rows: DataFrame,
    train: DataFrame,
    keys: Sequence[str] = TARGET_ENCODED_KEYS,
    label: str = "demand",
) -> DataFrame:
    """``rows`` plus ``<key>_te``: the key's mean label over all of ``train``, else the prior."""
    out = rows.crossJoin(F.broadcast(prior_of(train, label)))
    for key in keys:
        means = train.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(label).alias(f"{key}_te"))
        out = out.join(_maybe_broadcast(means, key), key, "left")
        out = out.withColumn(f"{key}_te", F.coalesce(F.col(f"{key}_te"), F.col("_prior")))
    return out.drop("_prior")


def target_std_encode(
    rows: DataFrame,
    train: DataFrame,
    keys: Sequence[str] = TARGET_ENCODED_KEYS,
    label: str = "demand",
) -> DataFrame:
    """``rows`` plus ``<key>_te_std``: the key's label deviation over ``train``, 0 if undefined."""
    out = rows
    for key in keys:
        stds = train.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.stddev_samp(label).alias(f"{key}_te_std")
        )
        out = out.join(_maybe_broadcast(stds, key), key, "left")
        out = out.withColumn(f"{key}_te_std", F.coalesce(F.col(f"{key}_te_std"), F.lit(0.0)))
    return out


def oof_target_std_encode(
    rows: DataFrame,
    train: DataFrame,
    keys: Sequence[str] = TARGET_ENCODED_KEYS,
    label: str = "demand",
    fold: str = "fold",
    k: int = 5,
) -> DataFrame:
    """``rows`` plus ``<key>_te_std``: the key's label deviation over the folds other than the row's own.

    Rows with a null ``fold`` get the deviation over all of ``train``; 0 if fewer than two rows count.
    One aggregate per key holds the deviation without each fold, so no row is multiplied.
    """
    out = rows
    for key in keys:
        without = [F.stddev_samp(F.when(F.col(fold) != f, F.col(label))) for f in range(k)]
        stds = train.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.array(*without, F.stddev_samp(label)).alias("_stds")
        )
        own = F.get("_stds", F.coalesce(F.col(fold), F.lit(k)))
        out = out.join(_maybe_broadcast(stds, key), key, "left")
        out = out.withColumn(f"{key}_te_std", F.coalesce(own, F.lit(0.0))).drop("_stds")
    return out

"""Jobs that watch the data a forecast rests on: shifts in demand, and drift between known and new rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.plans.features import FEATURE_COLUMNS, build_feature_table
from cellcast.plans.history_jobs import history
from cellcast.session import run_folder
from cellcast.sources.sinks import write_table


def level_shifts(readings: DataFrame, least_days: int = 7) -> DataFrame:
    """The day from which on each cell's daily mean demand had another level.

    Of all days with ``least_days`` days with readings before and from them on, the one that splits the daily
    means best. ``explained`` is the share of their variation that the two levels account for. Cells with
    fewer days, or with the same demand every day, only have ``n_days``.
    """
    daily = readings.groupBy("geohash", "day").agg(F.avg("demand").alias("m"))
    cell = Window.partitionBy("geohash")
    earlier = cell.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    split = daily.select(
        "geohash", "day",
        F.count("*").over(cell).alias("n"), F.sum("m").over(cell).alias("s"), F.var_pop("m").over(cell).alias("var"),
        (F.max("m").over(cell) - F.min("m").over(cell)).alias("range"),
        F.count("*").over(earlier).alias("n1"), F.sum("m").over(earlier).alias("s1"),
    )
    before, after = F.col("s1") / F.col("n1"), (F.col("s") - F.col("s1")) / (F.col("n") - F.col("n1"))
    gap = F.col("n1") * (F.col("n") - F.col("n1")) / F.col("n") * (before - after) * (before - after)
    allowed = (F.col("n1") >= least_days) & (F.col("n") - F.col("n1") >= least_days) & (F.col("range") > 1e-9)
    choice = F.when(allowed, F.struct(gap.alias("gap"), (-F.col("day")).alias("day"), before.alias("before"), after.alias("after")))
    found = split.groupBy("geohash").agg(F.max("n").cast("int").alias("n_days"), F.max("var").alias("var"), F.max(choice).alias("best"))
    return found.select(
        "geohash", "n_days", (-F.col("best.day")).cast("int").alias("shift_day"), F.col("best.before").alias("mean_before"),
        F.col("best.after").alias("mean_after"), F.when(F.col("best").isNotNull(), F.least(F.lit(1.0), F.col("best.gap") / (F.col("var") * F.col("n_days")))).alias("explained"),
    )


def demand_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find when each cell's demand moved to a new level, such as after a new road."""
    return level_shifts(history(spark, tables_dir))


def value_counts(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """How often each value ``x`` of the column at position ``at`` occurs in the parts 'train' (``a``) and 'score' (``b``).

    Missing values have a null ``x``. Values are counted batch by batch, so one can have several rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            found = []
            for at in range(batch.num_columns - 1):
                x, place = np.unique(batch.column(at + 1).to_numpy(zero_copy_only=False), return_inverse=True)
                a, b = np.bincount(place[known], minlength=len(x)), np.bincount(place[~known], minlength=len(x))
                found.append((np.full(len(x), at, dtype=np.int32), x, a, b))
            ats, x, a, b = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(ats), pa.array(x, from_pandas=True), pa.array(a), pa.array(b)], ["at", "x", "a", "b"])

    values = rows.select((F.col("part") == "train").alias("known"), *[F.col(name).cast("double").alias(name) for name in columns])
    return values.mapInArrow(count, "at int, x double, a long, b long")


def column_drift(rows: DataFrame, columns: tuple[str, ...], out_dir: str, digits: int = 9) -> DataFrame:
    """Missing values and the Kolmogorov-Smirnov distance of every column between the parts 'train' and 'score'.

    Values are counted where they lie, dealt by range and summed up within each range; the totals of earlier ranges are added
    after. So no task needs to hold all values of a column.
    """
    counts = value_counts(rows, columns).groupBy("at", "x").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    # Rounding is slow and keeps the order, so it is done once for each value that occurs, not for every row.
    feature = F.get(F.array(*[F.lit(name) for name in columns]), F.col("at"))
    counts = counts.select(feature.alias("feature"), F.round("x", digits).alias("x"), "a", "b")
    dealt = counts.repartitionByRange("feature", "x").withColumn("range", F.spark_partition_id())
    dealt = write_table(dealt, f"{out_dir}/value_counts")

    totals = dealt.groupBy("feature", "range").agg(*[F.sum(F.when(F.col("x").isNotNull(), F.col(name)).otherwise(0)).alias(f"{name}_in") for name in "ab"])
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("feature", "range", *[F.coalesce(F.sum(f"{name}_in").over(earlier), F.lit(0)).alias(f"{name}_before") for name in "ab"])
    sizes = dealt.groupBy("feature").agg(
        *[F.sum(name).alias(f"{name}_rows") for name in "ab"], *[F.sum(F.when(F.col("x").isNotNull(), F.col(name)).otherwise(0)).alias(f"{name}_all") for name in "ab"]
    )
    within = Window.partitionBy("feature", "range").orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = dealt.where("x is not null").select("feature", "range", *[F.sum(name).over(within).alias(name) for name in "ab"])
    running = running.join(totals, ["feature", "range"]).join(F.broadcast(sizes.select("feature", "a_all", "b_all")), "feature")
    share = {name: F.try_divide(F.col(name) + F.col(f"{name}_before"), F.col(f"{name}_all")) for name in "ab"}
    apart = running.groupBy("feature").agg(F.max(F.abs(share["a"] - share["b"])).alias("ks"))
    return sizes.join(apart, "feature", "left").select(
        "feature", F.try_divide(F.col("a_rows") - F.col("a_all"), "a_rows").alias("missing_train"), F.try_divide(F.col("b_rows") - F.col("b_all"), "b_rows").alias("missing_score"), "ks"
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every model feature between labelled and scoring rows."""
    return column_drift(build_feature_table(spark, tables_dir), FEATURE_COLUMNS, run_folder(spark, "feature_drift"))


# Reference SQL (DuckDB dialect).
DEMAND_LEVEL_SHIFTS_SQL = """
WITH hist AS (
  SELECT DISTINCT ON (obs_id) * FROM demand_history
  WHERE day <= 47 AND NOT isnan(demand) AND demand BETWEEN 0 AND 1 AND regexp_full_match(timestamp, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]')
)
, daily AS (SELECT geohash6 AS geohash, day, avg(demand) AS m FROM hist GROUP BY ALL)
, cells AS (SELECT geohash, CAST(count(*) AS INTEGER) AS n_days, max(m) - min(m) AS width, var_pop(m) * count(*) AS total FROM daily GROUP BY geohash)
, splits AS (
  SELECT s.geohash, s.day AS shift_day, avg(d.m) FILTER (WHERE d.day < s.day) AS mean_before, avg(d.m) FILTER (WHERE d.day >= s.day) AS mean_after,
         var_pop(d.m) FILTER (WHERE d.day < s.day) * count(*) FILTER (WHERE d.day < s.day)
           + var_pop(d.m) FILTER (WHERE d.day >= s.day) * count(*) FILTER (WHERE d.day >= s.day) AS rest
  FROM daily s JOIN daily d USING (geohash) GROUP BY s.geohash, s.day
  HAVING count(*) FILTER (WHERE d.day < s.day) >= 7 AND count(*) FILTER (WHERE d.day >= s.day) >= 7
)
, best AS (SELECT DISTINCT ON (geohash) splits.* FROM splits JOIN cells USING (geohash) WHERE width > 1e-9 ORDER BY geohash, rest, shift_day)
SELECT geohash, n_days, shift_day, mean_before, mean_after, 1 - rest / total AS explained FROM cells LEFT JOIN best USING (geohash)
"""

"""Lookup forecasts and their evaluation: the history-only forecast, the baseline comparison on
the forecast day's labelled rows, and the out-of-time backtest over history days.

The backtest never rescans the feed per day pair. Usable readings are written once, those of a cell
and hour together, so a task that fans them out to the (few) backtest days that may use them sums up
whole groups before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.config import DEFAULT_CALENDAR, Calendar
from cellcast.functions import clock as clk
from cellcast.functions.encode import clip
from cellcast.operators import history as H
from cellcast.operators import lookup as LK
from cellcast.operators.metrics import r2
from cellcast.plans.history_jobs import HISTORY_CTE, history
from cellcast.plans.row_jobs import CLOCK_OK
from cellcast.session import run_folder
from cellcast.sources import tables
from cellcast.sources.sinks import write_table


def _rows_with_keys(rows: DataFrame) -> DataFrame:
    ts = F.col("timestamp")
    return LK.with_prefix_keys(rows.withColumns({"clock": ts, "hour": clk.clock_hour(ts)}))


def history_lookup_forecast(spark: SparkSession, tables_dir: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Forecast each scoring row from history alone: first mean along the six-level chain, clipped."""
    hist = history(spark, tables_dir, calendar)
    rows = _rows_with_keys(tables.scoring_rows(spark, tables_dir))
    out = LK.attach_levels(rows, LK.level_means(hist))
    value, level = LK.first_level()
    return out.select("Index", clip(value).alias("prediction"), level.alias("level"))


def lookup_baselines(spark: SparkSession, tables_dir: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Global mean, history lookup and previous-day lookup as predictors of the forecast day's labels."""
    labelled = tables.labelled_rows(spark, tables_dir)
    hist = history(spark, tables_dir, calendar)
    lag = labelled.where(F.col("day") == calendar.lag_day)
    prior = lag.agg(F.avg("demand").alias("_prior"))
    lag_obs = lag.select("geohash", F.col("timestamp").alias("clock"), clk.clock_hour(F.col("timestamp")).alias("hour"), "demand")
    targets = _rows_with_keys(labelled.where(F.col("day") == calendar.forecast_day))
    out = LK.attach_levels(targets, LK.level_means(hist, prefix="h"), prefix="h")
    out = LK.attach_levels(out, LK.level_means(lag_obs, prefix="p"), prefix="p")
    out = out.crossJoin(F.broadcast(prior))
    hist_value, _ = LK.first_level("h")
    lag_value, _ = LK.first_level("p")
    preds = out.select(
        F.col("demand").alias("y"),
        F.col("_prior").alias("global_mean"),
        F.coalesce(hist_value, F.col("_prior")).alias("history_lookup"),
        F.coalesce(lag_value, F.col("_prior")).alias("previous_day"),
    )
    return _score_predictors(preds, ["global_mean", "history_lookup", "previous_day"])


def _score_predictors(preds: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    long = preds.select(
        *by,
        "y",
        F.explode(F.array(*[F.struct(F.lit(n).alias("predictor"), F.col(n).alias("p")) for n in names])).alias("s"),
    ).select(*by, "y", "s.predictor", "s.p")
    return long.groupBy(*by, "predictor").agg(
        F.count(F.lit(1)).alias("n_rows"), r2(F.col("y"), F.col("p")).alias("r2")
    )


def out_of_time_backtest(
    spark: SparkSession, tables_dir: str, first_day: int = 40, last_day: int = 46
) -> DataFrame:
    """For d in [first_day, last_day]: predict day d+1 from days < d (history lookup), from day d
    (previous-day lookup) and by day d's mean; R^2 per (d, predictor)."""
    obs = H.usable_readings(tables.demand_history(spark, tables_dir), last_day=last_day + 1)
    obs = write_table(obs.select("geohash", "clock", "hour", "day", "demand"), run_folder(spark, "backtest_readings"))
    obs = LK.with_prefix_keys(obs)

    # Day t serves every backtest day d with t < d.
    serves = F.sequence(F.greatest(F.col("day") + 1, F.lit(first_day)), F.lit(last_day))
    fanned = obs.where(F.col("day") < last_day).withColumn("d", F.explode(serves))
    same_day = obs.where((F.col("day") >= first_day) & (F.col("day") <= last_day)).withColumn("d", F.col("day"))

    def means(known: DataFrame, tag: str) -> list[DataFrame]:
        return [known.groupBy("d", *keys).agg(F.avg("demand").alias(f"{tag}{i + 1}")) for i, keys in enumerate(LK.LEVEL_KEYS)]

    day_mean = same_day.groupBy("d").agg(F.avg("demand").alias("_day_mean"))
    targets = obs.where((F.col("day") > first_day) & (F.col("day") <= last_day + 1)).withColumn("d", F.col("day") - 1)
    out = targets
    for tag, known in (("h", fanned), ("p", same_day)):
        for keys, table in zip(LK.LEVEL_KEYS, means(known, tag)):
            out = out.join(table, ["d", *keys], "left")
    out = out.join(F.broadcast(day_mean), "d", "left")
    hist_value, _ = LK.first_level("h")
    lag_value, _ = LK.first_level("p")
    preds = out.select(
        F.col("d").cast("int").alias("d"),
        F.col("demand").alias("y"),
        F.coalesce(hist_value, F.col("_day_mean")).alias("history_lookup"),
        F.coalesce(lag_value, F.col("_day_mean")).alias("previous_day"),
        F.col("_day_mean").alias("global_mean"),
    )
    return _score_predictors(preds, ["history_lookup", "previous_day", "global_mean"], by=["d"])


# ----------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_SCORE_CTE = f"""
, rows AS (
  SELECT Index, geohash, timestamp,
         CASE WHEN {CLOCK_OK} THEN TRY_CAST(split_part(timestamp, ':', 1) AS INTEGER) END AS hour
  FROM scoring_rows
)
"""

HISTORY_LOOKUP_FORECAST_SQL = HISTORY_CTE + _SCORE_CTE + """
, l1 AS (SELECT geohash, clock, avg(demand) AS m FROM hist GROUP BY 1, 2)
, l2 AS (SELECT geohash, hour, avg(demand) AS m FROM hist GROUP BY 1, 2)
, l3 AS (SELECT geohash, avg(demand) AS m FROM hist GROUP BY 1)
, l4 AS (SELECT substr(geohash, 1, 5) AS p, hour, avg(demand) AS m FROM hist GROUP BY 1, 2)
, l5 AS (SELECT substr(geohash, 1, 4) AS p, hour, avg(demand) AS m FROM hist GROUP BY 1, 2)
, l6 AS (SELECT hour, avg(demand) AS m FROM hist GROUP BY 1)
, j AS (
  SELECT r.Index, l1.m AS m1, l2.m AS m2, l3.m AS m3, l4.m AS m4, l5.m AS m5, l6.m AS m6
  FROM rows r
  LEFT JOIN l1 ON l1.geohash = r.geohash AND l1.clock = r.timestamp
  LEFT JOIN l2 ON l2.geohash = r.geohash AND l2.hour = r.hour
  LEFT JOIN l3 ON l3.geohash = r.geohash
  LEFT JOIN l4 ON l4.p = substr(r.geohash, 1, 5) AND l4.hour = r.hour
  LEFT JOIN l5 ON l5.p = substr(r.geohash, 1, 4) AND l5.hour = r.hour
  LEFT JOIN l6 ON l6.hour = r.hour
)
SELECT Index,
       least(greatest(coalesce(m1, m2, m3, m4, m5, m6), 0.0), 1.0) AS prediction,
       CAST(CASE WHEN m1 IS NOT NULL THEN 1 WHEN m2 IS NOT NULL THEN 2 WHEN m3 IS NOT NULL THEN 3
            WHEN m4 IS NOT NULL THEN 4 WHEN m5 IS NOT NULL THEN 5 WHEN m6 IS NOT NULL THEN 6 END AS INTEGER) AS level
FROM j
"""

LOOKUP_BASELINES_SQL = HISTORY_CTE + f"""
, lab AS (
  SELECT geohash, timestamp, day, demand,
         CASE WHEN {CLOCK_OK} THEN TRY_CAST(split_part(timestamp, ':', 1) AS INTEGER) END AS hour
  FROM labelled_rows
)
, lagd AS (SELECT geohash, timestamp AS clock, hour, demand FROM lab WHERE day = 48)
, prior AS (SELECT avg(demand) AS p FROM lagd)
, t AS (SELECT * FROM lab WHERE day = 49)
, h1 AS (SELECT geohash, clock, avg(demand) AS m FROM hist GROUP BY 1, 2)
, h2 AS (SELECT geohash, hour, avg(demand) AS m FROM hist GROUP BY 1, 2)
, h3 AS (SELECT geohash, avg(demand) AS m FROM hist GROUP BY 1)
, h4 AS (SELECT substr(geohash, 1, 5) AS p, hour, avg(demand) AS m FROM hist GROUP BY 1, 2)
, h5 AS (SELECT substr(geohash, 1, 4) AS p, hour, avg(demand) AS m FROM hist GROUP BY 1, 2)
, h6 AS (SELECT hour, avg(demand) AS m FROM hist GROUP BY 1)
, p1 AS (SELECT geohash, clock, avg(demand) AS m FROM lagd GROUP BY 1, 2)
, p2 AS (SELECT geohash, hour, avg(demand) AS m FROM lagd GROUP BY 1, 2)
, p3 AS (SELECT geohash, avg(demand) AS m FROM lagd GROUP BY 1)
, p4 AS (SELECT substr(geohash, 1, 5) AS p, hour, avg(demand) AS m FROM lagd GROUP BY 1, 2)
, p5 AS (SELECT substr(geohash, 1, 4) AS p, hour, avg(demand) AS m FROM lagd GROUP BY 1, 2)
, p6 AS (SELECT hour, avg(demand) AS m FROM lagd GROUP BY 1)
, preds AS (
  SELECT t.demand AS y, prior.p AS global_mean,
         coalesce(h1.m, h2.m, h3.m, h4.m, h5.m, h6.m, prior.p) AS history_lookup,
         coalesce(p1.m, p2.m, p3.m, p4.m, p5.m, p6.m, prior.p) AS previous_day
  FROM t CROSS JOIN prior
  LEFT JOIN h1 ON h1.geohash = t.geohash AND h1.clock = t.timestamp
  LEFT JOIN h2 ON h2.geohash = t.geohash AND h2.hour = t.hour
  LEFT JOIN h3 ON h3.geohash = t.geohash
  LEFT JOIN h4 ON h4.p = substr(t.geohash, 1, 5) AND h4.hour = t.hour
  LEFT JOIN h5 ON h5.p = substr(t.geohash, 1, 4) AND h5.hour = t.hour
  LEFT JOIN h6 ON h6.hour = t.hour
  LEFT JOIN p1 ON p1.geohash = t.geohash AND p1.clock = t.timestamp
  LEFT JOIN p2 ON p2.geohash = t.geohash AND p2.hour = t.hour
  LEFT JOIN p3 ON p3.geohash = t.geohash
  LEFT JOIN p4 ON p4.p = substr(t.geohash, 1, 5) AND p4.hour = t.hour
  LEFT JOIN p5 ON p5.p = substr(t.geohash, 1, 4) AND p5.hour = t.hour
  LEFT JOIN p6 ON p6.hour = t.hour
)
, long AS (
  SELECT y, 'global_mean' AS predictor, global_mean AS p FROM preds
  UNION ALL SELECT y, 'history_lookup', history_lookup FROM preds
  UNION ALL SELECT y, 'previous_day', previous_day FROM preds
)
SELECT predictor, count(*) AS n_rows,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (count(*) * var_pop(y)) END AS r2
FROM long GROUP BY predictor
"""

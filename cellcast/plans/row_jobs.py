"""Jobs over the labelled and scoring rows: per-row features, history attachments, previous-day
lags, grouped folds and target encodings.

Rows are keyed by (part, Index): part 'train' for labelled rows, 'score' for rows to forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.config import DEFAULT_CALENDAR, TARGET_ENCODED_KEYS, Calendar
from cellcast.functions.clock import weekday
from cellcast.functions.encode import guarded_ratio, road_type_code, weather_code
from cellcast.operators import encoding as E
from cellcast.operators import folds as FO
from cellcast.operators import frame as FR
from cellcast.operators import lags as L
from cellcast.operators import lookup as LK
from cellcast.plans.history_jobs import HISTORY_CTE, history
from cellcast.sources import tables


def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.stack_rows(tables.labelled_rows(spark, tables_dir), tables.scoring_rows(spark, tables_dir))


def keyed_frame(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Stacked rows with the target-encoded keys (hour, slot, prefixes, codes, period)."""
    frame = FR.with_geohash_features(FR.with_time_features(FR.stack_rows(labelled, scoring)))
    return frame.withColumns(
        {"RoadType_enc": road_type_code(F.col("RoadType")), "Weather_enc": weather_code(F.col("Weather"))}
    )


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = FR.with_time_features(_frame(spark, tables_dir))
    return frame.select(
        "part", "Index", "hour", "minute", "time_slot", "hour_sin", "hour_cos", "slot_sin", "slot_cos",
        "is_rush_morning", "is_rush_evening", "is_night", "is_midday", "period",
    )


def geohash_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = FR.with_geohash_features(_frame(spark, tables_dir))
    return frame.select("part", "Index", "geo_prefix4", "geo_prefix5", "geo_c5_ord", "geo_c6_ord")


def context_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = FR.with_context_encodings(_frame(spark, tables_dir))
    return frame.select(
        "part", "Index", "LargeVehicles_enc", "Landmarks_enc", "RoadType_enc", "Weather_enc", "Temperature",
        "temp_x_lanes", "temp_x_landmark", "lanes_x_large", "temp_sq", "road_weather", "road_lanes",
    )


def frequency_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = FR.with_frequencies(FR.with_geohash_features(_frame(spark, tables_dir)))
    return frame.select("part", "Index", "geohash_freq", "geo_prefix4_freq", "geo_prefix5_freq", "log_geo_freq")


def history_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many history readings each row's cell has; the log is 0 for unseen cells."""
    counts = history(spark, tables_dir).groupBy("geohash").agg(F.count(F.lit(1)).alias("hist_geo_freq"))
    out = _frame(spark, tables_dir).join(counts, "geohash", "left")
    return out.select(
        "part", "Index", "hist_geo_freq", F.log1p(F.coalesce(F.col("hist_geo_freq"), F.lit(0))).alias("log_hist_geo_freq")
    )


def history_profile_contrasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contrasts of a row's history means: cell x clock vs cell x hour, cell x hour vs cell and city."""
    sums = LK.demand_sums(history(spark, tables_dir), ["geohash", "clock", "hour"])
    frame = FR.with_time_features(_frame(spark, tables_dir)).withColumn("clock", F.col("timestamp"))
    gts = sums.groupBy("geohash", "clock").agg(LK.rolled_mean("gts"))
    gh = sums.groupBy("geohash", "hour").agg(LK.rolled_mean("gh"))
    geo = sums.groupBy("geohash").agg(LK.rolled_mean("geo"))
    hh = sums.groupBy("hour").agg(LK.rolled_mean("hh"))
    out = (
        frame.join(gts, ["geohash", "clock"], "left")
        .join(gh, ["geohash", "hour"], "left")
        .join(geo, "geohash", "left")
        .join(F.broadcast(hh), "hour", "left")
    )
    return out.select(
        "part",
        "Index",
        (F.col("gts") - F.col("gh")).alias("h_diff_gts_gh"),
        (F.col("gh") - F.col("geo")).alias("h_diff_gh_geo"),
        guarded_ratio(F.col("gts"), F.col("geo")).alias("h_ratio_gts_geo"),
        guarded_ratio(F.col("gh"), F.col("hh")).alias("h_ratio_gh_global"),
    )


def same_weekday_features(spark: SparkSession, tables_dir: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """History means of the row's cell (and cell x hour) on the lag day's weekday."""
    same_weekday = history(spark, tables_dir, calendar).where(weekday(F.col("day")) == calendar.anchor_weekday)
    sums = LK.demand_sums(same_weekday, ["geohash", "hour"])
    cell = sums.groupBy("geohash").agg(LK.rolled_mean("same_dow_geo"))
    cell_hour = sums.groupBy("geohash", "hour").agg(LK.rolled_mean("same_dow_gh"))
    frame = FR.with_time_features(_frame(spark, tables_dir))
    out = frame.join(cell, "geohash", "left").join(cell_hour, ["geohash", "hour"], "left")
    return out.select("part", "Index", "same_dow_geo", "same_dow_gh")


def global_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.global_prior(tables.labelled_rows(spark, tables_dir))


def _lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lag_rows(tables.labelled_rows(spark, tables_dir))


def lag_cell_clock_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lag_cell_clock(_lag(spark, tables_dir))


def lag_cell_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lag_cell_hour(_lag(spark, tables_dir))


def lag_cell_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lag_cell(_lag(spark, tables_dir))


def lag_prefix5_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lag_prefix_hour(_lag(spark, tables_dir), 5)


def lag_prefix4_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lag_prefix_hour(_lag(spark, tables_dir), 4)


def lag_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lag_hour(_lag(spark, tables_dir))


def lag_slot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lag_slot(_lag(spark, tables_dir))


def previous_day_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-day lookup with its fallback and two contrasts, masked on lag-day training rows."""
    labelled = tables.labelled_rows(spark, tables_dir)
    frame = keyed_frame(labelled, tables.scoring_rows(spark, tables_dir))
    out = L.attach_lag_features(frame, labelled)
    return out.select("part", "Index", "lag48_lookup", "lag48_diff_ts_h", "lag48_ratio_ts_geo")


def group_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled row's fold: five folds of similar size, no cell split across folds."""
    labelled = tables.labelled_rows(spark, tables_dir)
    return FO.assign_folds(labelled.select("Index", "geohash")).select("Index", "geohash", "fold")


def training_rows_with_folds(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Labelled rows of the keyed frame with their grouped fold."""
    train = keyed_frame(labelled, scoring).where(F.col("part") == "train")
    return FO.assign_folds(train)


def oof_target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, scoring = tables.labelled_rows(spark, tables_dir), tables.scoring_rows(spark, tables_dir)
    train = training_rows_with_folds(labelled, scoring)
    out = E.oof_target_encode(train)
    return out.select("Index", "fold", *[f"{k}_te" for k in TARGET_ENCODED_KEYS])


def scoring_target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, scoring = tables.labelled_rows(spark, tables_dir), tables.scoring_rows(spark, tables_dir)
    frame = keyed_frame(labelled, scoring)
    train = frame.where(F.col("part") == "train")
    out = E.target_encode(frame.where(F.col("part") == "score"), train)
    return out.select("Index", *[f"{k}_te" for k in TARGET_ENCODED_KEYS])


def target_deviation_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, scoring = tables.labelled_rows(spark, tables_dir), tables.scoring_rows(spark, tables_dir)
    frame = keyed_frame(labelled, scoring)
    out = E.target_std_encode(frame, frame.where(F.col("part") == "train"))
    return out.select("part", "Index", *[f"{k}_te_std" for k in TARGET_ENCODED_KEYS])


def leak_free_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features that see neither a row's own label nor other scoring rows.

    Label deviations come from the other folds, frequencies and the temperature median from labelled
    rows alone, and history means from the weekday of the row's own day.
    """
    labelled, scoring = tables.labelled_rows(spark, tables_dir), tables.scoring_rows(spark, tables_dir)
    keyed = keyed_frame(labelled, scoring)
    frame = keyed.join(FO.cell_folds(labelled.select("geohash")).select("geohash", "fold"), "geohash", "left")
    frame = frame.withColumn("fold", F.when(F.col("part") == "train", F.col("fold")))
    train = frame.where(F.col("part") == "train")
    out = E.oof_target_std_encode(frame, train)

    sums = LK.demand_sums(history(spark, tables_dir).withColumn("weekday", weekday(F.col("day"))), ["geohash", "hour", "weekday"])
    out = out.withColumn("weekday", weekday(F.col("day")))
    out = out.join(sums.groupBy("geohash", "weekday").agg(LK.rolled_mean("same_dow_geo")), ["geohash", "weekday"], "left")
    cell_hour = sums.groupBy("geohash", "hour", "weekday").agg(LK.rolled_mean("same_dow_gh"))
    out = out.join(cell_hour, ["geohash", "hour", "weekday"], "left")

    labelled_keys = keyed.where(F.col("part") == "train")
    for key in ("geohash", "geo_prefix4", "geo_prefix5"):
        counts = labelled_keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        out = out.join(counts, key, "left").withColumn(f"{key}_freq", F.coalesce("_n", F.lit(0))).drop("_n")
    out = out.join(F.broadcast(FR.temperature_median(labelled_keys)), how="left")
    return out.select(
        "part", "Index", *[f"{k}_te_std" for k in TARGET_ENCODED_KEYS], "same_dow_geo", "same_dow_gh",
        "geohash_freq", "geo_prefix4_freq", "geo_prefix5_freq", F.log1p("geohash_freq").alias("log_geo_freq"),
        F.coalesce("Temperature", "_temp_median").alias("Temperature"),
    )


def cold_start_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring cells (and rows) unseen in labelled rows or in history."""
    scoring = tables.scoring_rows(spark, tables_dir)
    train_cells = tables.labelled_rows(spark, tables_dir).select("geohash").distinct().withColumn("_in_train", F.lit(True))
    hist_cells = history(spark, tables_dir).select("geohash").distinct().withColumn("_in_hist", F.lit(True))
    per_cell = (
        scoring.groupBy("geohash")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .join(train_cells, "geohash", "left")
        .join(hist_cells, "geohash", "left")
    )
    unseen_train = F.col("_in_train").isNull()
    unseen_hist = F.col("_in_hist").isNull()
    return per_cell.agg(
        F.count(F.lit(1)).alias("score_cells"),
        F.count(F.when(unseen_train, F.lit(1))).alias("unseen_train"),
        F.count(F.when(unseen_hist, F.lit(1))).alias("unseen_history"),
        F.count(F.when(unseen_train & unseen_hist, F.lit(1))).alias("unseen_both"),
        F.coalesce(F.sum(F.when(unseen_hist, F.col("_rows"))), F.lit(0)).alias("score_rows_unseen_history"),
    )


# ----------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

CLOCK_OK = (
    "(regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}') "
    "AND TRY_CAST(split_part(timestamp, ':', 1) AS INTEGER) <= 23 "
    "AND TRY_CAST(split_part(timestamp, ':', 2) AS INTEGER) <= 59)"
)

FRAME_CTE = f"""
WITH raw_frame AS (
  SELECT 'train' AS part, Index, geohash, day, timestamp, RoadType, NumberofLanes, LargeVehicles, Landmarks,
         CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature, Weather, demand
  FROM labelled_rows
  UNION ALL
  SELECT 'score', Index, geohash, day, timestamp, RoadType, NumberofLanes, LargeVehicles, Landmarks,
         CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END, Weather, CAST(NULL AS DOUBLE)
  FROM scoring_rows
), frame AS (
  SELECT *,
         CASE WHEN {CLOCK_OK} THEN TRY_CAST(split_part(timestamp, ':', 1) AS INTEGER) END AS hour,
         CASE WHEN {CLOCK_OK} THEN TRY_CAST(split_part(timestamp, ':', 2) AS INTEGER) END AS minute,
         substr(geohash, 1, 4) AS geo_prefix4, substr(geohash, 1, 5) AS geo_prefix5,
         CASE RoadType WHEN 'Residential' THEN 0 WHEN 'Street' THEN 1 WHEN 'Highway' THEN 2 ELSE -1 END AS RoadType_enc,
         CASE Weather WHEN 'Sunny' THEN 0 WHEN 'Rainy' THEN 1 WHEN 'Foggy' THEN 2 WHEN 'Snowy' THEN 3 ELSE -1 END AS Weather_enc
  FROM raw_frame
), keyed AS (
  SELECT *, hour * 4 + minute // 15 AS time_slot,
         CASE WHEN hour <= 5 THEN 0 WHEN hour <= 11 THEN 1 WHEN hour <= 17 THEN 2 WHEN hour <= 23 THEN 3 END AS period
  FROM frame
)
"""

TIME_FEATURES_SQL = FRAME_CTE + """
SELECT part, Index, hour, minute, time_slot,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * time_slot / 96) AS slot_sin, cos(2 * pi() * time_slot / 96) AS slot_cos,
       CAST(coalesce(hour BETWEEN 7 AND 10, false) AS INTEGER) AS is_rush_morning,
       CAST(coalesce(hour BETWEEN 16 AND 19, false) AS INTEGER) AS is_rush_evening,
       CAST(coalesce(hour >= 22 OR hour <= 5, false) AS INTEGER) AS is_night,
       CAST(coalesce(hour BETWEEN 11 AND 14, false) AS INTEGER) AS is_midday,
       period
FROM keyed
"""

_ORD = (
    "CASE WHEN length(substr(geohash, {p}, 1)) = 1 "
    "AND instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(geohash, {p}, 1)) > 0 "
    "THEN instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(geohash, {p}, 1)) - 1 ELSE 0 END"
)

GEOHASH_FEATURES_SQL = FRAME_CTE + f"""
SELECT part, Index, geo_prefix4, geo_prefix5,
       CAST({_ORD.format(p=5)} AS INTEGER) AS geo_c5_ord,
       CAST({_ORD.format(p=6)} AS INTEGER) AS geo_c6_ord
FROM keyed
"""

CONTEXT_ENCODINGS_SQL = FRAME_CTE + """
, med AS (SELECT quantile_cont(Temperature, 0.5) AS m FROM keyed WHERE Temperature IS NOT NULL)
, enc AS (
  SELECT part, Index, NumberofLanes,
         CASE WHEN LargeVehicles = 'Allowed' THEN 1 ELSE 0 END AS LargeVehicles_enc,
         CASE WHEN Landmarks = 'Yes' THEN 1 ELSE 0 END AS Landmarks_enc,
         RoadType_enc, Weather_enc, coalesce(Temperature, med.m) AS Temperature
  FROM keyed, med
)
SELECT part, Index, LargeVehicles_enc, Landmarks_enc, RoadType_enc, Weather_enc, Temperature,
       Temperature * NumberofLanes AS temp_x_lanes, Temperature * Landmarks_enc AS temp_x_landmark,
       NumberofLanes * LargeVehicles_enc AS lanes_x_large, Temperature * Temperature AS temp_sq,
       RoadType_enc * 10 + Weather_enc AS road_weather, RoadType_enc * 10 + NumberofLanes AS road_lanes
FROM enc
"""

FREQUENCY_ENCODING_SQL = FRAME_CTE + """
SELECT part, Index,
       count(*) OVER (PARTITION BY geohash) AS geohash_freq,
       count(*) OVER (PARTITION BY geo_prefix4) AS geo_prefix4_freq,
       count(*) OVER (PARTITION BY geo_prefix5) AS geo_prefix5_freq,
       ln(1 + count(*) OVER (PARTITION BY geohash)) AS log_geo_freq
FROM keyed
"""

_HIST_AND_FRAME = HISTORY_CTE + ", " + FRAME_CTE.strip()[len("WITH "):]

HISTORY_FREQUENCY_SQL = _HIST_AND_FRAME + """
, cnt AS (SELECT geohash, count(*) AS n FROM hist GROUP BY geohash)
SELECT part, Index, cnt.n AS hist_geo_freq, ln(1 + coalesce(cnt.n, 0)) AS log_hist_geo_freq
FROM keyed LEFT JOIN cnt USING (geohash)
"""

HISTORY_PROFILE_CONTRASTS_SQL = _HIST_AND_FRAME + """
, gts AS (SELECT geohash, clock, avg(demand) AS m FROM hist GROUP BY 1, 2)
, gh AS (SELECT geohash, hour, avg(demand) AS m FROM hist GROUP BY 1, 2)
, geo AS (SELECT geohash, avg(demand) AS m FROM hist GROUP BY 1)
, hh AS (SELECT hour, avg(demand) AS m FROM hist GROUP BY 1)
SELECT k.part, k.Index,
       gts.m - gh.m AS h_diff_gts_gh, gh.m - geo.m AS h_diff_gh_geo,
       gts.m / (geo.m + 1e-8) AS h_ratio_gts_geo, gh.m / (hh.m + 1e-8) AS h_ratio_gh_global
FROM keyed k
LEFT JOIN gts ON gts.geohash = k.geohash AND gts.clock = k.timestamp
LEFT JOIN gh ON gh.geohash = k.geohash AND gh.hour = k.hour
LEFT JOIN geo ON geo.geohash = k.geohash
LEFT JOIN hh ON hh.hour = k.hour
"""

SAME_WEEKDAY_FEATURES_SQL = _HIST_AND_FRAME + """
, a AS (SELECT * FROM hist WHERE (day - 1) % 7 = 5)
, g AS (SELECT geohash, avg(demand) AS m FROM a GROUP BY 1)
, gh AS (SELECT geohash, hour, avg(demand) AS m FROM a GROUP BY 1, 2)
SELECT k.part, k.Index, g.m AS same_dow_geo, gh.m AS same_dow_gh
FROM keyed k LEFT JOIN g ON g.geohash = k.geohash LEFT JOIN gh ON gh.geohash = k.geohash AND gh.hour = k.hour
"""

GLOBAL_PRIOR_SQL = "SELECT avg(demand) AS global_mean, count(*) AS n_rows FROM labelled_rows"

LAG_CTE = f"""
WITH lagrows AS (
  SELECT geohash, timestamp AS clock,
         CASE WHEN {CLOCK_OK} THEN TRY_CAST(split_part(timestamp, ':', 1) AS INTEGER) END AS hour,
         CASE WHEN {CLOCK_OK} THEN TRY_CAST(split_part(timestamp, ':', 2) AS INTEGER) END AS minute,
         demand
  FROM labelled_rows WHERE day = 48
)
"""

LAG_CELL_CLOCK_PROFILE_SQL = LAG_CTE + """
SELECT geohash, clock, avg(demand) AS lag48_gts_mean, quantile_cont(demand, 0.5) AS lag48_gts_med
FROM lagrows GROUP BY 1, 2
"""

LAG_CELL_HOUR_PROFILE_SQL = LAG_CTE + """
SELECT geohash, hour, avg(demand) AS lag48_gh_mean, stddev_samp(demand) AS lag48_gh_std FROM lagrows GROUP BY 1, 2
"""

LAG_CELL_PROFILE_SQL = LAG_CTE + """
SELECT geohash, avg(demand) AS lag48_geo_mean, stddev_samp(demand) AS lag48_geo_std,
       min(demand) AS lag48_geo_min, max(demand) AS lag48_geo_max,
       quantile_cont(demand, 0.5) AS lag48_geo_med, count(*) AS lag48_geo_cnt
FROM lagrows GROUP BY 1
"""

LAG_PREFIX5_HOUR_PROFILE_SQL = LAG_CTE + """
SELECT substr(geohash, 1, 5) AS geo_prefix5, hour, avg(demand) AS lag48_p5h_mean FROM lagrows GROUP BY 1, 2
"""

LAG_PREFIX4_HOUR_PROFILE_SQL = LAG_CTE + """
SELECT substr(geohash, 1, 4) AS geo_prefix4, hour, avg(demand) AS lag48_p4h_mean FROM lagrows GROUP BY 1, 2
"""

LAG_HOUR_PROFILE_SQL = LAG_CTE + "SELECT hour, avg(demand) AS lag48_h_mean FROM lagrows GROUP BY 1"

LAG_SLOT_PROFILE_SQL = LAG_CTE + (
    "SELECT CAST(hour * 4 + minute // 15 AS INTEGER) AS slot, avg(demand) AS lag48_slot_mean FROM lagrows GROUP BY 1"
)

PREVIOUS_DAY_LOOKUP_SQL = FRAME_CTE + f"""
, lagrows AS (SELECT * FROM keyed WHERE part = 'train' AND day = 48)
, gts AS (SELECT geohash, timestamp, avg(demand) AS m FROM lagrows GROUP BY 1, 2)
, gh AS (SELECT geohash, hour, avg(demand) AS m FROM lagrows GROUP BY 1, 2)
, geo AS (SELECT geohash, avg(demand) AS m FROM lagrows GROUP BY 1)
, p5h AS (SELECT geo_prefix5, hour, avg(demand) AS m FROM lagrows GROUP BY 1, 2)
, p4h AS (SELECT geo_prefix4, hour, avg(demand) AS m FROM lagrows GROUP BY 1, 2)
, h AS (SELECT hour, avg(demand) AS m FROM lagrows GROUP BY 1)
, prior AS (SELECT avg(demand) AS m FROM labelled_rows)
, looked AS (
  SELECT k.part, k.Index, k.day,
         coalesce(gts.m, gh.m, geo.m, p5h.m, p4h.m, h.m, prior.m) AS lookup,
         gts.m - gh.m AS diff, gts.m / (geo.m + 1e-8) AS ratio
  FROM keyed k CROSS JOIN prior
  LEFT JOIN gts ON gts.geohash = k.geohash AND gts.timestamp = k.timestamp
  LEFT JOIN gh ON gh.geohash = k.geohash AND gh.hour = k.hour
  LEFT JOIN geo ON geo.geohash = k.geohash
  LEFT JOIN p5h ON p5h.geo_prefix5 = k.geo_prefix5 AND p5h.hour = k.hour
  LEFT JOIN p4h ON p4h.geo_prefix4 = k.geo_prefix4 AND p4h.hour = k.hour
  LEFT JOIN h ON h.hour = k.hour
)
SELECT part, Index,
       CASE WHEN part = 'train' AND day = 48 THEN NULL ELSE lookup END AS lag48_lookup,
       CASE WHEN part = 'train' AND day = 48 THEN NULL ELSE diff END AS lag48_diff_ts_h,
       CASE WHEN part = 'train' AND day = 48 THEN NULL ELSE ratio END AS lag48_ratio_ts_geo
FROM looked
"""

# Greedy grouped folds, one cell at a time (largest first, ties by key; to the lightest fold).
FOLDS_CTE = """
WITH RECURSIVE cells AS (
  SELECT geohash, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, geohash) AS rn
  FROM labelled_rows GROUP BY geohash
), greedy(rn, geohash, fold, l0, l1, l2, l3, l4) AS (
  SELECT 0, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), 0, 0, 0, 0, 0
  UNION ALL
  SELECT c.rn, c.geohash, x.f,
         g.l0 + CASE WHEN x.f = 0 THEN c.n ELSE 0 END, g.l1 + CASE WHEN x.f = 1 THEN c.n ELSE 0 END,
         g.l2 + CASE WHEN x.f = 2 THEN c.n ELSE 0 END, g.l3 + CASE WHEN x.f = 3 THEN c.n ELSE 0 END,
         g.l4 + CASE WHEN x.f = 4 THEN c.n ELSE 0 END
  FROM greedy g JOIN cells c ON c.rn = g.rn + 1,
  LATERAL (SELECT CASE WHEN g.l0 <= g.l1 AND g.l0 <= g.l2 AND g.l0 <= g.l3 AND g.l0 <= g.l4 THEN 0
                       WHEN g.l1 <= g.l2 AND g.l1 <= g.l3 AND g.l1 <= g.l4 THEN 1
                       WHEN g.l2 <= g.l3 AND g.l2 <= g.l4 THEN 2
                       WHEN g.l3 <= g.l4 THEN 3 ELSE 4 END AS f) x
), folds AS (SELECT geohash, CAST(fold AS INTEGER) AS fold FROM greedy WHERE rn > 0)
"""

GROUP_FOLDS_SQL = FOLDS_CTE + """
SELECT l.Index, l.geohash, f.fold FROM labelled_rows l JOIN folds f USING (geohash)
"""

_TE_KEYS = ", ".join(TARGET_ENCODED_KEYS)

OOF_TARGET_ENCODING_SQL = FOLDS_CTE + ", " + FRAME_CTE.strip()[len("WITH "):] + """
, train AS (SELECT k.*, f.fold FROM keyed k JOIN folds f USING (geohash) WHERE k.part = 'train')
, prior AS (SELECT avg(demand) AS p FROM train)
SELECT t.Index, t.fold,
""" + ",\n".join(
    f"       coalesce((SELECT avg(o.demand) FROM train o WHERE o.{k} = t.{k} AND o.fold <> t.fold), prior.p) AS {k}_te"
    for k in TARGET_ENCODED_KEYS
) + """
FROM train t CROSS JOIN prior
"""

SCORING_TARGET_ENCODING_SQL = FRAME_CTE + """
, train AS (SELECT * FROM keyed WHERE part = 'train')
, prior AS (SELECT avg(demand) AS p FROM train)
SELECT s.Index,
""" + ",\n".join(
    f"       coalesce((SELECT avg(o.demand) FROM train o WHERE o.{k} = s.{k}), prior.p) AS {k}_te"
    for k in TARGET_ENCODED_KEYS
) + """
FROM keyed s CROSS JOIN prior WHERE s.part = 'score'
"""

TARGET_DEVIATION_ENCODING_SQL = FRAME_CTE + """
, train AS (SELECT * FROM keyed WHERE part = 'train')
SELECT s.part, s.Index,
""" + ",\n".join(
    f"       coalesce((SELECT stddev_samp(o.demand) FROM train o WHERE o.{k} = s.{k}), 0.0) AS {k}_te_std"
    for k in TARGET_ENCODED_KEYS
) + """
FROM keyed s
"""

LEAK_FREE_FEATURES_SQL = (
    FOLDS_CTE + ", " + FRAME_CTE.strip()[len("WITH "):] + ", " + HISTORY_CTE.strip()[len("WITH "):]
) + """
, f AS (SELECT k.*, CASE WHEN k.part = 'train' THEN folds.fold END AS fold FROM keyed k LEFT JOIN folds USING (geohash))
, train AS (SELECT * FROM f WHERE part = 'train')
, dow AS (SELECT geohash, (day - 1) % 7 AS w, avg(demand) AS m FROM hist GROUP BY 1, 2)
, dowh AS (SELECT geohash, hour, (day - 1) % 7 AS w, avg(demand) AS m FROM hist GROUP BY 1, 2, 3)
, med AS (SELECT quantile_cont(Temperature, 0.5) AS m FROM train)
SELECT s.part, s.Index,
""" + "".join(
    f"       coalesce((SELECT stddev_samp(o.demand) FROM train o WHERE o.{k} = s.{k} AND o.fold IS DISTINCT FROM s.fold), 0.0)"
    f" AS {k}_te_std,\n"
    for k in TARGET_ENCODED_KEYS
) + """
       dow.m AS same_dow_geo, dowh.m AS same_dow_gh,
       (SELECT count(*) FROM train o WHERE o.geohash = s.geohash) AS geohash_freq,
       (SELECT count(*) FROM train o WHERE o.geo_prefix4 = s.geo_prefix4) AS geo_prefix4_freq,
       (SELECT count(*) FROM train o WHERE o.geo_prefix5 = s.geo_prefix5) AS geo_prefix5_freq,
       ln(1 + (SELECT count(*) FROM train o WHERE o.geohash = s.geohash)) AS log_geo_freq,
       coalesce(s.Temperature, med.m) AS Temperature
FROM f s CROSS JOIN med
LEFT JOIN dow ON dow.geohash = s.geohash AND dow.w = (s.day - 1) % 7
LEFT JOIN dowh ON dowh.geohash = s.geohash AND dowh.hour = s.hour AND dowh.w = (s.day - 1) % 7
"""

COLD_START_COVERAGE_SQL = HISTORY_CTE + """
, sc AS (SELECT geohash, count(*) AS n FROM scoring_rows GROUP BY 1)
, tc AS (SELECT DISTINCT geohash FROM labelled_rows)
, hc AS (SELECT DISTINCT geohash FROM hist)
SELECT count(*) AS score_cells,
       count(*) FILTER (WHERE tc.geohash IS NULL) AS unseen_train,
       count(*) FILTER (WHERE hc.geohash IS NULL) AS unseen_history,
       count(*) FILTER (WHERE tc.geohash IS NULL AND hc.geohash IS NULL) AS unseen_both,
       coalesce(sum(sc.n) FILTER (WHERE hc.geohash IS NULL), 0) AS score_rows_unseen_history
FROM sc LEFT JOIN tc USING (geohash) LEFT JOIN hc USING (geohash)
"""

"""Jobs over the demand reading feed: history profiles per grain, trends, weekdays, stability.

Each job takes a session and the folder that holds the input tables, reads the feed with its
declared schema, keeps usable readings up to the history cutoff (each reading once) and
returns one profile. The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.config import DEFAULT_CALENDAR, Calendar
from cellcast.operators import history as H
from cellcast.operators.quantiles import approx_quantiles
from cellcast.sources import tables


def history(spark: SparkSession, tables_dir: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Usable readings of days up to the cutoff, each obs_id once, with hour, minute and slot."""
    return H.history_window(tables.demand_history(spark, tables_dir), calendar)


def cell_distribution_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's demand distribution: moments, order statistics, quantiles, skew, dispersion."""
    prof = H.cell_profile(history(spark, tables_dir))
    return prof.select(
        "geohash", "hgeo_mean", "hgeo_std", "hgeo_med", "hgeo_min", "hgeo_max", "hgeo_cnt",
        "hgeo_q25", "hgeo_q75", "hgeo_q90", "hgeo_skew", "hgeo_iqr", "hgeo_range", "hgeo_cv",
    )


def approx_cell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's quartiles and 90th percentile from mergeable sketches (rank error <= n/1000)."""
    return approx_quantiles(
        history(spark, tables_dir),
        ["geohash"],
        "demand",
        {"approx_q25": 0.25, "approx_median": 0.5, "approx_q75": 0.75, "approx_q90": 0.9},
    )


def cell_clock_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell and exact clock text: mean, deviation, median and count."""
    prof = H.cell_clock_profile(history(spark, tables_dir))
    return prof.select("geohash", "clock", "hgts_mean", "hgts_std", "hgts_med", "hgts_cnt")


def cell_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell and hour: mean, deviation, median, minimum and maximum."""
    prof = H.cell_hour_profile(history(spark, tables_dir))
    return prof.select("geohash", "hour", "hgh_mean", "hgh_std", "hgh_med", "hgh_min", "hgh_max")


def cell_slot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell and 15-minute slot (ignores how the clock was written): mean and deviation."""
    return H.cell_slot_profile(history(spark, tables_dir))


def city_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.city_hour_profile(history(spark, tables_dir))


def city_slot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.city_slot_profile(history(spark, tables_dir))


def prefix5_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.prefix_hour_profile(history(spark, tables_dir), 5)


def prefix4_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.prefix_hour_profile(history(spark, tables_dir), 4)


def prefix5_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.prefix_profile(history(spark, tables_dir), 5)


def prefix4_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.prefix_profile(history(spark, tables_dir), 4)


def recent_cell_clock_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent-window statistics per cell and clock text and their gap to the full-history mean."""
    prof = H.cell_clock_profile(history(spark, tables_dir), median=False)
    return prof.where(F.col("recent_gts_cnt") > 0).select(
        "geohash", "clock", "recent_gts_mean", "recent_gts_std", "trend_gts"
    )


def recent_cell_hour_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = H.cell_hour_profile(history(spark, tables_dir), median=False)
    return prof.where(F.col("recent_gh_cnt") > 0).select("geohash", "hour", "recent_gh_mean", "trend_gh")


def recent_cell_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = H.cell_profile(history(spark, tables_dir), quantiles=False)
    return prof.where(F.col("recent_geo_cnt") > 0).select("geohash", "recent_geo_mean", "recent_geo_std", "trend_geo")


def weekday_cell_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = H.cell_profile(history(spark, tables_dir), quantiles=False)
    return prof.select("geohash", *[f"dow{w}_geo_mean" for w in range(7)])


def weekday_cell_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = H.cell_hour_profile(history(spark, tables_dir), median=False)
    return prof.select("geohash", "hour", *[f"dow{w}_gh_mean" for w in range(7)])


def daily_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.daily_stability(history(spark, tables_dir))


def hourly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hourly_volatility(history(spark, tables_dir))


def history_summary(spark: SparkSession, tables_dir: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Rows up to the cutoff (each obs_id once), their distinct cells, and how many are usable."""
    raw = tables.demand_history(spark, tables_dir).where(F.col("day") <= calendar.history_end)
    readings = H.conform_readings(raw).dropDuplicates(["obs_id"])
    return readings.agg(
        F.count(F.lit(1)).alias("hist_rows"),
        F.count_distinct("geohash").alias("hist_cells"),
        F.count(F.when(H.reading_is_usable(readings), F.lit(1))).alias("valid_rows"),
    )


def approx_history_summary(spark: SparkSession, tables_dir: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per day: exact row count and a HyperLogLog++ estimate of distinct cells (1% rsd)."""
    raw = tables.demand_history(spark, tables_dir).where(F.col("day") <= calendar.history_end)
    readings = raw.dropDuplicates(["obs_id"])
    return readings.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("geohash6", rsd=0.01).alias("approx_cells"),
    )


# ----------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables registered under their own names.

HISTORY_CTE = """
WITH valid AS (
  SELECT * FROM demand_history
  WHERE day <= 47 AND demand >= 0 AND demand <= 1 AND NOT isnan(demand)
    AND regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}')
    AND TRY_CAST(split_part(timestamp, ':', 1) AS INTEGER) <= 23
    AND TRY_CAST(split_part(timestamp, ':', 2) AS INTEGER) <= 59
), hist AS (
  SELECT DISTINCT ON (obs_id) obs_id, geohash6 AS geohash, day, timestamp AS clock,
         TRY_CAST(split_part(timestamp, ':', 1) AS INTEGER) AS hour,
         TRY_CAST(split_part(timestamp, ':', 2) AS INTEGER) AS minute,
         TRY_CAST(split_part(timestamp, ':', 1) AS INTEGER) * 4
           + TRY_CAST(split_part(timestamp, ':', 2) AS INTEGER) // 15 AS slot,
         demand
  FROM valid
)
"""

CELL_DISTRIBUTION_PROFILE_SQL = HISTORY_CTE + """
, mu AS (SELECT geohash, avg(demand) AS m FROM hist GROUP BY geohash)
SELECT h.geohash,
       avg(demand) AS hgeo_mean, stddev_samp(demand) AS hgeo_std, quantile_cont(demand, 0.5) AS hgeo_med,
       min(demand) AS hgeo_min, max(demand) AS hgeo_max, count(*) AS hgeo_cnt,
       quantile_cont(demand, 0.25) AS hgeo_q25, quantile_cont(demand, 0.75) AS hgeo_q75,
       quantile_cont(demand, 0.9) AS hgeo_q90,
       CASE WHEN count(*) < 3 THEN NULL WHEN max(demand) = min(demand) THEN 0.0
            ELSE sqrt(count(*) * (count(*) - 1.0)) / (count(*) - 2.0)
                 * avg(power(demand - mu.m, 3)) / power(avg(power(demand - mu.m, 2)), 1.5) END AS hgeo_skew,
       quantile_cont(demand, 0.75) - quantile_cont(demand, 0.25) AS hgeo_iqr,
       max(demand) - min(demand) AS hgeo_range,
       stddev_samp(demand) / (avg(demand) + 1e-8) AS hgeo_cv
FROM hist h JOIN mu USING (geohash)
GROUP BY h.geohash
"""

CELL_CLOCK_PROFILE_SQL = HISTORY_CTE + """
SELECT geohash, clock, avg(demand) AS hgts_mean, stddev_samp(demand) AS hgts_std,
       quantile_cont(demand, 0.5) AS hgts_med, count(*) AS hgts_cnt
FROM hist GROUP BY geohash, clock
"""

CELL_HOUR_PROFILE_SQL = HISTORY_CTE + """
SELECT geohash, hour, avg(demand) AS hgh_mean, stddev_samp(demand) AS hgh_std,
       quantile_cont(demand, 0.5) AS hgh_med, min(demand) AS hgh_min, max(demand) AS hgh_max
FROM hist GROUP BY geohash, hour
"""

CELL_SLOT_PROFILE_SQL = HISTORY_CTE + """
SELECT geohash, slot, avg(demand) AS hgs_mean, stddev_samp(demand) AS hgs_std FROM hist GROUP BY geohash, slot
"""

CITY_HOUR_PROFILE_SQL = HISTORY_CTE + """
SELECT hour, avg(demand) AS hh_mean, stddev_samp(demand) AS hh_std FROM hist GROUP BY hour
"""

CITY_SLOT_PROFILE_SQL = HISTORY_CTE + """
SELECT slot, avg(demand) AS hslot_mean FROM hist GROUP BY slot
"""

PREFIX5_HOUR_PROFILE_SQL = HISTORY_CTE + """
SELECT substr(geohash, 1, 5) AS geo_prefix5, hour, avg(demand) AS hp5h_mean, stddev_samp(demand) AS hp5h_std
FROM hist GROUP BY 1, 2
"""

PREFIX4_HOUR_PROFILE_SQL = HISTORY_CTE + """
SELECT substr(geohash, 1, 4) AS geo_prefix4, hour, avg(demand) AS hp4h_mean FROM hist GROUP BY 1, 2
"""

PREFIX5_PROFILE_SQL = HISTORY_CTE + """
SELECT substr(geohash, 1, 5) AS geo_prefix5, avg(demand) AS hp5_mean, stddev_samp(demand) AS hp5_std,
       count(*) AS hp5_cnt
FROM hist GROUP BY 1
"""

PREFIX4_PROFILE_SQL = HISTORY_CTE + """
SELECT substr(geohash, 1, 4) AS geo_prefix4, avg(demand) AS hp4_mean, stddev_samp(demand) AS hp4_std,
       count(*) AS hp4_cnt
FROM hist GROUP BY 1
"""

RECENT_CELL_CLOCK_TREND_SQL = HISTORY_CTE + """
SELECT geohash, clock,
       avg(demand) FILTER (WHERE day >= 40) AS recent_gts_mean,
       stddev_samp(demand) FILTER (WHERE day >= 40) AS recent_gts_std,
       avg(demand) FILTER (WHERE day >= 40) - avg(demand) AS trend_gts
FROM hist GROUP BY geohash, clock
HAVING count(*) FILTER (WHERE day >= 40) > 0
"""

RECENT_CELL_HOUR_TREND_SQL = HISTORY_CTE + """
SELECT geohash, hour,
       avg(demand) FILTER (WHERE day >= 40) AS recent_gh_mean,
       avg(demand) FILTER (WHERE day >= 40) - avg(demand) AS trend_gh
FROM hist GROUP BY geohash, hour
HAVING count(*) FILTER (WHERE day >= 40) > 0
"""

RECENT_CELL_TREND_SQL = HISTORY_CTE + """
SELECT geohash,
       avg(demand) FILTER (WHERE day >= 40) AS recent_geo_mean,
       stddev_samp(demand) FILTER (WHERE day >= 40) AS recent_geo_std,
       avg(demand) FILTER (WHERE day >= 40) - avg(demand) AS trend_geo
FROM hist GROUP BY geohash
HAVING count(*) FILTER (WHERE day >= 40) > 0
"""

WEEKDAY_CELL_PROFILE_SQL = HISTORY_CTE + """
SELECT geohash,
""" + ",\n".join(
    f"       avg(demand) FILTER (WHERE (day - 1) % 7 = {w}) AS dow{w}_geo_mean" for w in range(7)
) + """
FROM hist GROUP BY geohash
"""

WEEKDAY_CELL_HOUR_PROFILE_SQL = HISTORY_CTE + """
SELECT geohash, hour,
""" + ",\n".join(
    f"       avg(demand) FILTER (WHERE (day - 1) % 7 = {w}) AS dow{w}_gh_mean" for w in range(7)
) + """
FROM hist GROUP BY geohash, hour
"""

DAILY_STABILITY_SQL = HISTORY_CTE + """
, daily AS (SELECT geohash, day, avg(demand) AS m FROM hist GROUP BY geohash, day)
SELECT geohash, stddev_samp(m) AS daily_geo_std, stddev_samp(m) / (avg(m) + 1e-8) AS daily_cv
FROM daily GROUP BY geohash
"""

HOURLY_VOLATILITY_SQL = HISTORY_CTE + """
, daily AS (SELECT geohash, hour, day, avg(demand) AS m FROM hist GROUP BY geohash, hour, day)
SELECT geohash, hour, stddev_samp(m) AS hourly_vol FROM daily GROUP BY geohash, hour
"""

HISTORY_SUMMARY_SQL = """
WITH h AS (SELECT DISTINCT ON (obs_id) * FROM demand_history WHERE day <= 47)
SELECT count(*) AS hist_rows, count(DISTINCT geohash6) AS hist_cells,
       count(*) FILTER (WHERE demand >= 0 AND demand <= 1 AND NOT isnan(demand)
         AND regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}')
         AND TRY_CAST(split_part(timestamp, ':', 1) AS INTEGER) <= 23
         AND TRY_CAST(split_part(timestamp, ':', 2) AS INTEGER) <= 59) AS valid_rows
FROM h
"""

"""History readings and their profiles.

A profile is one aggregate per grain (its key columns). Statistics that share a grain are
fused into one aggregate with conditional expressions: the full window, the recent window and
the seven weekdays of a cell are one pass, not nine. Every aggregate here combines map-side,
so a hot cell costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.config import DEFAULT_CALENDAR, EPS, Calendar
from cellcast.functions import clock as clk
from cellcast.functions.encode import valid_demand
from cellcast.functions.geo import geohash_prefix
from cellcast.operators.quantiles import exact_quantiles, sized_quantiles

CELL_QUANTILES = {"hgeo_med": 0.5, "hgeo_q25": 0.25, "hgeo_q75": 0.75, "hgeo_q90": 0.9}

#: Readings that meet in one task when they are dealt out by cell and hour.
READINGS_PER_TASK = 200_000

READING_COLUMNS = ("obs_id", "geohash", "day", "clock", "hour", "minute", "slot", "demand", "received_at")


def conform_readings(raw: DataFrame) -> DataFrame:
    """Rename the feed to frame names and parse the clock (hour, minute, slot null if malformed)."""
    clock = F.col("timestamp")
    hour, minute = clk.clock_hour(clock), clk.clock_minute(clock)
    return raw.select(
        "obs_id",
        F.col("geohash6").alias("geohash"),
        "day",
        clock.alias("clock"),
        hour.alias("hour"),
        minute.alias("minute"),
        clk.time_slot(hour, minute).alias("slot"),
        "demand",
        "received_at",
    )


def reading_is_usable(readings: DataFrame) -> Column:
    """A conformed reading whose demand is in [0, 1] and whose clock parsed."""
    return valid_demand(F.col("demand")) & F.col("hour").isNotNull()


def usable_readings(raw: DataFrame, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Readings of the given days with a usable demand and clock, each obs_id once.

    The day filter is on the raw column, so it reaches the Parquet scan. Copies of a reading
    are identical, so they meet when readings are dealt by cell and hour, and which copy survives
    does not matter. Profiles per cell and hour, or finer, then need no further shuffle.
    """
    if first_day is not None:
        raw = raw.where(F.col("day") >= first_day)
    if last_day is not None:
        raw = raw.where(F.col("day") <= last_day)
    readings = conform_readings(raw)
    dealt = dealt_by_hour(readings.where(reading_is_usable(readings)), raw.count())
    return dealt.dropDuplicates(["obs_id", "geohash", "hour", "clock"])


def dealt_by_hour(readings: DataFrame, size: int) -> DataFrame:
    """All readings of a cell and hour in one task; as many tasks as ``size`` readings need, so none grows with the feed."""
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, -(-size // READINGS_PER_TASK))
    return readings.repartition(tasks, "geohash", "hour")


def with_middles(readings: DataFrame, *by: str) -> DataFrame:
    """Mark the one or two middle demands of each cell and hour, and of each cell and clock; the median lies halfway.

    A clock text belongs to one hour, so both are ranked where the readings of a cell and hour meet. With
    columns ``by``, groups are per value of these too.
    """
    if "hour_middle" in readings.columns:
        return readings
    for name, keys in (("hour_middle", (*by, "geohash", "hour")), ("clock_middle", (*by, "geohash", "hour", "clock"))):
        group = Window.partitionBy(*keys)
        from_middle = 2 * F.row_number().over(group.orderBy("demand")) - F.count("*").over(group) - 1
        readings = readings.withColumn(name, F.abs(from_middle) <= 1)
    return readings


def median_of(mark: str) -> Column:
    """Median of the groups that :func:`with_middles` marked in ``mark``."""
    middle = F.when(F.col(mark), F.col("demand"))
    return F.min(middle) + (F.max(middle) - F.min(middle)) * 0.5


def history_window(raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Usable readings up to the history cutoff, each obs_id once."""
    return usable_readings(raw, last_day=calendar.history_end)


def with_prefixes(hist: DataFrame) -> DataFrame:
    return hist.withColumns(
        {
            "geo_prefix4": geohash_prefix(F.col("geohash"), 4),
            "geo_prefix5": geohash_prefix(F.col("geohash"), 5),
        }
    )


def _recent(calendar: Calendar, value: Column) -> Column:
    return F.when(F.col("day") >= calendar.recent_start, value)


def _weekday_means(suffix: str) -> list[Column]:
    wd = clk.weekday(F.col("day"))
    return [F.avg(F.when(wd == w, F.col("demand"))).alias(f"dow{w}_{suffix}_mean") for w in range(7)]


def corrected_skew(n: Column, raw_skew: Column, lo: Column, hi: Column) -> Column:
    """Bias-corrected sample skew sqrt(n(n-1))/(n-2) * g1; null below three rows, 0 if constant."""
    size = n.cast("double")  # the product of two large counts overflows a long
    factor = F.sqrt(size * (size - 1)) / (size - 2)
    return F.when(n < 3, F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(raw_skew * factor)


def cell_profile(
    hist: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    quantiles: bool = True,
) -> DataFrame:
    """One row per cell: distribution of its demand, recent window, weekdays and history count."""
    d = F.col("demand")
    stats = hist.groupBy("geohash").agg(
        F.avg(d).alias("hgeo_mean"),
        F.stddev_samp(d).alias("hgeo_std"),
        F.min(d).alias("hgeo_min"),
        F.max(d).alias("hgeo_max"),
        F.count(d).alias("hgeo_cnt"),
        F.skewness(d).alias("_skew"),
        F.avg(_recent(calendar, d)).alias("recent_geo_mean"),
        F.stddev_samp(_recent(calendar, d)).alias("recent_geo_std"),
        F.count(_recent(calendar, d)).alias("recent_geo_cnt"),
        *_weekday_means("geo"),
    )
    stats = stats.withColumns(
        {
            "hgeo_skew": corrected_skew(F.col("hgeo_cnt"), F.col("_skew"), F.col("hgeo_min"), F.col("hgeo_max")),
            "hgeo_range": F.col("hgeo_max") - F.col("hgeo_min"),
            "hgeo_cv": F.col("hgeo_std") / (F.col("hgeo_mean") + F.lit(EPS)),
            "trend_geo": F.col("recent_geo_mean") - F.col("hgeo_mean"),
            "same_dow_geo": F.col(f"dow{calendar.anchor_weekday}_geo_mean"),
            "hist_geo_freq": F.col("hgeo_cnt"),
        }
    ).drop("_skew")
    if not quantiles:
        return stats
    if "hour_middle" in hist.columns:  # stored readings, cheap to count first
        qs = sized_quantiles(hist, ["geohash"], "demand", CELL_QUANTILES, hist.groupBy("geohash").agg(F.count("*").alias("n")))
    else:
        qs = exact_quantiles(hist, ["geohash"], "demand", CELL_QUANTILES)
    return stats.join(qs, "geohash").withColumn("hgeo_iqr", F.col("hgeo_q75") - F.col("hgeo_q25"))


def cell_clock_profile(
    hist: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    median: bool = True,
) -> DataFrame:
    """One row per (cell, exact clock text): full and recent statistics."""
    d = F.col("demand")
    hist = with_middles(hist) if median else hist
    return hist.groupBy("geohash", "clock").agg(
        F.avg(d).alias("hgts_mean"),
        F.stddev_samp(d).alias("hgts_std"),
        F.count(d).alias("hgts_cnt"),
        F.avg(_recent(calendar, d)).alias("recent_gts_mean"),
        F.stddev_samp(_recent(calendar, d)).alias("recent_gts_std"),
        F.count(_recent(calendar, d)).alias("recent_gts_cnt"),
        *([median_of("clock_middle").alias("hgts_med")] if median else []),
    ).withColumn("trend_gts", F.col("recent_gts_mean") - F.col("hgts_mean"))


def cell_hour_profile(
    hist: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    median: bool = True,
) -> DataFrame:
    """One row per (cell, hour): full, recent and per-weekday statistics."""
    d = F.col("demand")
    hist = with_middles(hist) if median else hist
    return hist.groupBy("geohash", "hour").agg(
        F.avg(d).alias("hgh_mean"),
        F.stddev_samp(d).alias("hgh_std"),
        F.min(d).alias("hgh_min"),
        F.max(d).alias("hgh_max"),
        F.count(d).alias("hgh_cnt"),
        F.avg(_recent(calendar, d)).alias("recent_gh_mean"),
        F.count(_recent(calendar, d)).alias("recent_gh_cnt"),
        *_weekday_means("gh"),
        *([median_of("hour_middle").alias("hgh_med")] if median else []),
    ).withColumns(
        {
            "trend_gh": F.col("recent_gh_mean") - F.col("hgh_mean"),
            "same_dow_gh": F.col(f"dow{calendar.anchor_weekday}_gh_mean"),
        }
    )


def cell_slot_profile(hist: DataFrame) -> DataFrame:
    d = F.col("demand")
    return hist.groupBy("geohash", "slot").agg(F.avg(d).alias("hgs_mean"), F.stddev_samp(d).alias("hgs_std"))


def city_hour_profile(hist: DataFrame) -> DataFrame:
    d = F.col("demand")
    return hist.groupBy("hour").agg(F.avg(d).alias("hh_mean"), F.stddev_samp(d).alias("hh_std"))


def city_slot_profile(hist: DataFrame) -> DataFrame:
    return hist.groupBy("slot").agg(F.avg("demand").alias("hslot_mean"))


def prefix_hour_profile(hist: DataFrame, length: int) -> DataFrame:
    """Per (first ``length`` characters, hour): mean, and deviation for the 5-character level."""
    d = F.col("demand")
    key = f"geo_prefix{length}"
    aggs = [F.avg(d).alias(f"hp{length}h_mean")]
    if length == 5:
        aggs.append(F.stddev_samp(d).alias("hp5h_std"))
    return hist.withColumn(key, geohash_prefix(F.col("geohash"), length)).groupBy(key, "hour").agg(*aggs)


def prefix_profile(hist: DataFrame, length: int) -> DataFrame:
    d = F.col("demand")
    key = f"geo_prefix{length}"
    return (
        hist.withColumn(key, geohash_prefix(F.col("geohash"), length))
        .groupBy(key)
        .agg(
            F.avg(d).alias(f"hp{length}_mean"),
            F.stddev_samp(d).alias(f"hp{length}_std"),
            F.count(d).alias(f"hp{length}_cnt"),
        )
    )


def daily_stability(hist: DataFrame) -> DataFrame:
    """Deviation of a cell's daily means (each day weighs once) and its coefficient of variation."""
    daily = hist.groupBy("geohash", "day").agg(F.avg("demand").alias("_daily"))
    return (
        daily.groupBy("geohash")
        .agg(F.stddev_samp("_daily").alias("daily_geo_std"), F.avg("_daily").alias("_daily_mean"))
        .withColumn("daily_cv", F.col("daily_geo_std") / (F.col("_daily_mean") + F.lit(EPS)))
        .drop("_daily_mean")
    )


def hourly_volatility(hist: DataFrame) -> DataFrame:
    """Deviation across days of a (cell, hour)'s daily mean."""
    daily = hist.groupBy("geohash", "hour", "day").agg(F.avg("demand").alias("_daily"))
    return daily.groupBy("geohash", "hour").agg(F.stddev_samp("_daily").alias("hourly_vol"))

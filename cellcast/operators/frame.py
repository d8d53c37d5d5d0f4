"""The row frame: labelled and scoring rows stacked, with per-row features.

Rows keep their own identity as (part, Index): labelled rows are part 'train', rows to
forecast are part 'score'. Repeated cells and clocks keep their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions import clock as clk
from cellcast.functions import encode as enc
from cellcast.functions import geo
from cellcast.operators.quantiles import exact_quantiles

ROW_COLUMNS = (
    "Index",
    "geohash",
    "day",
    "timestamp",
    "RoadType",
    "NumberofLanes",
    "LargeVehicles",
    "Landmarks",
    "Temperature",
    "Weather",
)


def stack_rows(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Union by name with a part literal; the label stays on labelled rows, null on the others."""
    train = labelled.select(F.lit("train").alias("part"), *ROW_COLUMNS, F.col("demand"))
    score = scoring.select(
        F.lit("score").alias("part"), *ROW_COLUMNS, F.lit(None).cast("double").alias("demand")
    )
    return train.unionByName(score).withColumn("Temperature", enc.nan_to_null(F.col("Temperature")))


def with_time_features(frame: DataFrame) -> DataFrame:
    """Clock parts (null if malformed), slot, cyclic encodings, daypart flags and period."""
    ts = F.col("timestamp")
    frame = frame.withColumns({"hour": clk.clock_hour(ts), "minute": clk.clock_minute(ts)})
    frame = frame.withColumn("time_slot", clk.time_slot(F.col("hour"), F.col("minute")))
    hour_sin, hour_cos = clk.cyclic(F.col("hour"), 24)
    slot_sin, slot_cos = clk.cyclic(F.col("time_slot"), 96)
    return frame.withColumns(
        {
            "hour_sin": hour_sin,
            "hour_cos": hour_cos,
            "slot_sin": slot_sin,
            "slot_cos": slot_cos,
            **clk.daypart_flags(F.col("hour")),
            "period": clk.period(F.col("hour")),
        }
    )


def with_geohash_features(frame: DataFrame) -> DataFrame:
    g = F.col("geohash")
    return frame.withColumns(
        {
            "geo_prefix4": geo.geohash_prefix(g, 4),
            "geo_prefix5": geo.geohash_prefix(g, 5),
            "geo_c5_ord": geo.geohash_ordinal(g, 5),
            "geo_c6_ord": geo.geohash_ordinal(g, 6),
        }
    )


def temperature_median(frame: DataFrame) -> DataFrame:
    """One row: the exact median of all non-null temperatures of the frame."""
    return exact_quantiles(
        frame, [], "Temperature", {"_temp_median": 0.5}, domain=(-60.0, 60.0)
    )


def with_context_encodings(frame: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """Flags, ordinal codes, median-imputed temperature, interactions and crosses.

    The median comes from ``fit_rows`` (default: the frame itself, both parts). It is one row,
    so the cross join is a broadcast of a single row.
    """
    median = temperature_median(fit_rows if fit_rows is not None else frame)
    frame = frame.crossJoin(F.broadcast(median)).withColumn(
        "Temperature", F.coalesce(F.col("Temperature"), F.col("_temp_median"))
    ).drop("_temp_median")
    frame = frame.withColumns(
        {
            "LargeVehicles_enc": enc.flag(F.col("LargeVehicles"), "Allowed"),
            "Landmarks_enc": enc.flag(F.col("Landmarks"), "Yes"),
            "RoadType_enc": enc.road_type_code(F.col("RoadType")),
            "Weather_enc": enc.weather_code(F.col("Weather")),
        }
    )
    temp, lanes = F.col("Temperature"), F.col("NumberofLanes")
    return frame.withColumns(
        {
            "temp_x_lanes": temp * lanes,
            "temp_x_landmark": temp * F.col("Landmarks_enc"),
            "lanes_x_large": lanes * F.col("LargeVehicles_enc"),
            "temp_sq": temp * temp,
            "road_weather": enc.cross_code(F.col("RoadType_enc"), F.col("Weather_enc")),
            "road_lanes": enc.cross_code(F.col("RoadType_enc"), lanes),
        }
    )


def with_frequencies(frame: DataFrame) -> DataFrame:
    """Row counts of the cell and of its 4- and 5-character prefixes over the frame.

    Counts are aggregated (map-side combined) and joined back rather than counted with a
    window, which would put a hot cell's rows in one task.
    """
    out = frame
    for key in ("geohash", "geo_prefix4", "geo_prefix5"):
        counts = frame.groupBy(key).agg(F.count(F.lit(1)).alias(f"{key}_freq"))
        out = out.join(counts, key, "left")
    return out.withColumn("log_geo_freq", F.log1p(F.col("geohash_freq")))


def row_features(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Stacked frame with every per-row feature (time, geohash, context, frequency)."""
    frame = stack_rows(labelled, scoring)
    frame = with_geohash_features(with_time_features(frame))
    frame = with_context_encodings(frame)
    return with_frequencies(frame)

"""Declared schemas of the inputs. Nothing is ever inferred: CSV inference reads clocks such as
``2:15`` as timestamps."""

from __future__ import annotations

from pyspark.sql import types as T

DEMAND_HISTORY = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("geohash6", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("demand", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

_ROW_CONTEXT = [
    T.StructField("Index", T.LongType()),
    T.StructField("geohash", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("RoadType", T.StringType()),
    T.StructField("NumberofLanes", T.IntegerType()),
    T.StructField("LargeVehicles", T.StringType()),
    T.StructField("Landmarks", T.StringType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Weather", T.StringType()),
]

LABELLED_ROWS = T.StructType(_ROW_CONTEXT + [T.StructField("demand", T.DoubleType())])
SCORING_ROWS = T.StructType(list(_ROW_CONTEXT))

CANDIDATE_FORECASTS = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "backtest_rows": LABELLED_ROWS,
    "demand_history": DEMAND_HISTORY,
    "labelled_rows": LABELLED_ROWS,
    "scoring_rows": SCORING_ROWS,
    "candidate_forecasts": CANDIDATE_FORECASTS,
}

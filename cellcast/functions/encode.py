"""Row context encodings, numeric guards and clipping."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcast import config


def flag(value: Column, positive: str) -> Column:
    """1 when the text equals ``positive`` exactly, else 0 (null included)."""
    return F.coalesce(value == F.lit(positive), F.lit(False)).cast("int")


def ordinal(value: Column, levels: dict[str, int], default: int = -1) -> Column:
    """Code of a category from ``levels``; ``default`` for any other text or null."""
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in levels.items()))
    return F.coalesce(F.try_element_at(mapping, value), F.lit(default)).cast("int")


def road_type_code(value: Column) -> Column:
    return ordinal(value, config.ROAD_TYPE_CODES)


def weather_code(value: Column) -> Column:
    return ordinal(value, config.WEATHER_CODES)


def cross_code(a: Column, b: Column, base: int = 10) -> Column:
    """a * base + b, e.g. road code x weather code."""
    return a * base + b


def guarded_ratio(num: Column, den: Column) -> Column:
    """num / (den + 1e-8); null when either side is null, never an error."""
    return F.try_divide(num, den + F.lit(config.EPS))


def nan_to_null(value: Column) -> Column:
    """Turn NaN into null so that coalesce chains skip it."""
    return F.when(~F.isnan(value), value)


def clip(value: Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clip into [lo, hi]; null stays null."""
    return F.when(value < lo, F.lit(lo)).when(value > hi, F.lit(hi)).otherwise(value)


def valid_demand(value: Column) -> Column:
    """Demand that is a number in [0, 1]; false for null and NaN."""
    return F.coalesce(~F.isnan(value) & (value >= 0) & (value <= 1), F.lit(False))

"""Clock text ``H:M`` to hour, minute, 15-minute slot and derived time features."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcast import config

# A valid clock is one or two ASCII digits, one colon, one or two ASCII digits; nothing else (no
# seconds, no spaces, no signs). Checked with plain string functions, not a regular expression,
# because every reading and row parses its clock.
DIGITS = "0123456789"


def _hour_text(clock: Column) -> Column:
    return F.substring_index(clock, ":", 1)


def _minute_text(clock: Column) -> Column:
    return F.substring_index(clock, ":", -1)


def _is_short_number(text: Column) -> Column:
    return F.length(text).between(1, 2) & (F.translate(text, DIGITS, "") == F.lit(""))


def clock_is_valid(clock: Column) -> Column:
    """True for ``H:M`` with H <= 23 and M <= 59; false (never null) otherwise."""
    one_colon = (F.length(clock) - F.length(F.replace(clock, F.lit(":"), F.lit("")))) == 1
    hour, minute = _hour_text(clock), _minute_text(clock)
    ok = (
        one_colon
        & _is_short_number(hour)
        & _is_short_number(minute)
        & (hour.try_cast("int") <= 23)
        & (minute.try_cast("int") <= 59)
    )
    return F.coalesce(ok, F.lit(False))


def clock_hour(clock: Column) -> Column:
    """Hour of a valid clock; null if the clock is malformed."""
    return F.when(clock_is_valid(clock), _hour_text(clock).try_cast("int"))


def clock_minute(clock: Column) -> Column:
    """Minute of a valid clock; null if the clock is malformed."""
    return F.when(clock_is_valid(clock), _minute_text(clock).try_cast("int"))


def time_slot(hour: Column, minute: Column, width: int = 15) -> Column:
    """Slot of the day: hour * (60 / width) + minute div width (0-95 for 15 minutes)."""
    return (hour * (60 // width) + F.floor(minute / width)).cast("int")


def cyclic(value: Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*value/period."""
    angle = value * (2 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("int")


def _between(hour: Column, lo: int, hi: int) -> Column:
    return _flag((hour >= lo) & (hour <= hi))


def daypart_flags(hour: Column) -> dict[str, Column]:
    """0/1 flags for morning rush, evening rush, night and midday; all 0 without an hour."""
    return {
        "is_rush_morning": _between(hour, *config.RUSH_MORNING_HOURS),
        "is_rush_evening": _between(hour, *config.RUSH_EVENING_HOURS),
        "is_night": _flag((hour >= config.NIGHT_FROM_HOUR) | (hour <= config.NIGHT_UNTIL_HOUR)),
        "is_midday": _between(hour, *config.MIDDAY_HOURS),
    }


def period(hour: Column, edges: tuple[int, ...] = (-1, 5, 11, 17, 23)) -> Column:
    """Right-closed bucket of the hour: (-1, 5] -> 0, (5, 11] -> 1, (11, 17] -> 2, (17, 23] -> 3."""
    expr = None
    for index, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (hour > lo) & (hour <= hi)
        expr = F.when(cond, F.lit(index)) if expr is None else expr.when(cond, F.lit(index))
    return expr.cast("int")


def weekday(day: Column) -> Column:
    """Weekday index (day - 1) mod 7 of an integer day."""
    return F.pmod(day - 1, F.lit(7)).cast("int")

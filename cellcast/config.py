"""Calendar and constants shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# Guard added to denominators of ratios and coefficients of variation.
EPS = 1e-8

# Geohash base-32 alphabet, in value order (digits, then letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Ordinal codes of road kinds and weather; any other text (or null) codes as -1.
ROAD_TYPE_CODES = {"Residential": 0, "Street": 1, "Highway": 2}
WEATHER_CODES = {"Sunny": 0, "Rainy": 1, "Foggy": 2, "Snowy": 3}

# Daypart hours, inclusive ranges.
RUSH_MORNING_HOURS = (7, 10)
RUSH_EVENING_HOURS = (16, 19)
MIDDAY_HOURS = (11, 14)
NIGHT_FROM_HOUR = 22  # night is hour >= 22 or hour <= NIGHT_UNTIL_HOUR
NIGHT_UNTIL_HOUR = 5

# The nine row keys that are target-encoded.
TARGET_ENCODED_KEYS = (
    "geohash",
    "geo_prefix4",
    "geo_prefix5",
    "hour",
    "time_slot",
    "RoadType_enc",
    "Weather_enc",
    "NumberofLanes",
    "period",
)

BASE_MODELS = ("full", "deep", "stochastic")
CANDIDATES = ("full", "deep", "stochastic", "blend", "stack")


@dataclass(frozen=True)
class Calendar:
    """Which days play which role.

    history_end: last day whose readings may enter a history profile.
    recent_days: length of the recent window that ends on history_end.
    lag_day: the labelled day whose labels feed previous-day features.
    forecast_day: the day being scored.
    """

    history_end: int = 47
    recent_days: int = 8
    lag_day: int = 48
    forecast_day: int = 49

    @property
    def recent_start(self) -> int:
        return self.history_end - self.recent_days + 1

    @property
    def anchor_weekday(self) -> int:
        """Weekday index (day - 1) mod 7 of the lag day."""
        return (self.lag_day - 1) % 7


DEFAULT_CALENDAR = Calendar()

"""Geohash text parts: prefixes and base-32 character values."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcast import config


def geohash_prefix(geohash: Column, length: int) -> Column:
    """First ``length`` characters (the whole text if shorter)."""
    return F.substring(geohash, 1, length)


def _alphabet_map() -> Column:
    pairs = chain.from_iterable((F.lit(ch), F.lit(i)) for i, ch in enumerate(config.GEOHASH_ALPHABET))
    return F.create_map(*pairs)


def geohash_ordinal(geohash: Column, position: int) -> Column:
    """Base-32 value (0-31) of the character at 1-based ``position``; 0 when absent or invalid.

    Case matters: upper-case letters are not in the alphabet.
    """
    char = F.substring(geohash, position, 1)
    return F.coalesce(F.try_element_at(_alphabet_map(), char), F.lit(0)).cast("int")


def is_cell(geohash: Column, length: int = 6) -> Column:
    """True for exactly ``length`` characters of the geohash alphabet."""
    return (F.length(geohash) == length) & (F.translate(geohash, config.GEOHASH_ALPHABET, "") == "")


def grid_position(geohash: Column, length: int = 6) -> tuple[Column, Column]:
    """Column (west to east) and row (south to north) of a valid cell in the grid of its size.

    A character holds five bits that alternate between longitude and latitude, longitude first.
    """
    position = {"east": F.lit(0), "north": F.lit(0)}
    for at in range(length):
        value = F.position(F.substring(geohash, at + 1, 1), F.lit(config.GEOHASH_ALPHABET)) - 1
        for bit in range(5):
            axis = "east" if (5 * at + bit) % 2 == 0 else "north"
            position[axis] = position[axis] * 2 + F.shiftright(value, 4 - bit).bitwiseAND(1)
    return position["east"], position["north"]

"""Jobs that look past how a cell or clock was written: the repaired demand panel and neighbouring cells."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.config import GEOHASH_ALPHABET
from cellcast.functions import clock as clk
from cellcast.functions.geo import grid_position, is_cell
from cellcast.operators import frame as FR
from cellcast.operators import history as H
from cellcast.plans.history_jobs import HISTORY_CTE, history
from cellcast.plans.row_jobs import FRAME_CTE
from cellcast.session import run_folder
from cellcast.sources import tables
from cellcast.sources.ingest import reading_reason
from cellcast.sources.sinks import write_table

GRID_COLUMNS = GRID_ROWS = 1 << 15  # six characters hold 15 bits of each axis


def repaired_cell(geohash: Column) -> Column:
    """Cell without outer spaces, in lower case, cut to six characters."""
    lower = F.translate(F.btrim(geohash, F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase)
    return F.substring(lower, 1, 6)


def demand_panel(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(panel, quarantine) of a raw feed: mean demand and readings per cell, day and slot.

    Copies of a reading are equal, so they all fall on one side. The sums combine before the
    shuffle, so a slot with very many readings costs one partial row per task.
    """
    cell = repaired_cell(F.col("geohash6"))
    bad_cell = F.when(~F.coalesce(is_cell(cell), F.lit(False)), F.lit("cell not a geohash"))
    reason = F.coalesce(reading_reason(F.col("day"), F.col("demand"), F.col("timestamp")), bad_cell)
    marked = raw.withColumn("reason", reason)
    readings = H.conform_readings(marked.where("reason IS NULL").dropDuplicates(["obs_id"]))
    panel = readings.groupBy(repaired_cell(F.col("geohash")).alias("geohash"), "day", "slot").agg(
        F.avg("demand").alias("demand"), F.count("*").alias("n_readings")
    )
    return panel, marked.where("reason IS NOT NULL").dropDuplicates(["obs_id"])


def canonical_demand_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One demand value per cell, day and slot, however cells and clocks were written; also written as a table."""
    folder = run_folder(spark, "demand_panel")
    panel, quarantine = demand_panel(tables.demand_history(spark, tables_dir))
    write_table(quarantine, f"{folder}/quarantine")
    return write_table(panel, f"{folder}/panel")


def neighbour_demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean history demand of the up to eight adjoining cells at the row's hour.

    Cells meet by their place in the geohash grid, which closes from east to west but not over the
    poles, so neighbours under another prefix count like any other.
    """
    frame = FR.stack_rows(tables.labelled_rows(spark, tables_dir), tables.scoring_rows(spark, tables_dir))
    frame = frame.select("part", "Index", "geohash", clk.clock_hour(F.col("timestamp")).alias("hour"))
    east, north = grid_position(F.col("geohash"))
    means = H.cell_hour_profile(history(spark, tables_dir), median=False).where(is_cell(F.col("geohash")))
    means = means.select(east.alias("east"), north.alias("north"), "hour", "hgh_mean")

    wanted = frame.where(is_cell(F.col("geohash")) & F.col("hour").isNotNull()).select("geohash", "hour").distinct()
    steps = [(x, y) for x in (-1, 0, 1) for y in (-1, 0, 1) if (x, y) != (0, 0)]
    around = F.array(*[
        F.struct(F.pmod(east + x, F.lit(GRID_COLUMNS)).alias("east"), (north + y).alias("north")) for x, y in steps
    ])
    beside = wanted.select("geohash", "hour", F.inline(around)).join(means, ["east", "north", "hour"])
    found = beside.groupBy("geohash", "hour").agg(F.count("*").alias("n"), F.avg("hgh_mean").alias("neighbour_gh_mean"))
    out = frame.join(found, ["geohash", "hour"], "left")
    return out.select("part", "Index", F.coalesce("n", F.lit(0)).cast("int").alias("n_neighbours"), "neighbour_gh_mean")


# ----------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

CANONICAL_DEMAND_PANEL_SQL = f"""
WITH valid AS (
  SELECT DISTINCT ON (obs_id) day, demand,
         substr(translate(trim(geohash6, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), 1, 6) AS geohash,
         TRY_CAST(split_part(timestamp, ':', 1) AS INTEGER) AS hour,
         TRY_CAST(split_part(timestamp, ':', 2) AS INTEGER) AS minute
  FROM demand_history
  WHERE day BETWEEN 1 AND 61 AND demand >= 0 AND demand <= 1 AND NOT isnan(demand)
    AND regexp_full_match(timestamp, '[0-9]{{1,2}}:[0-9]{{1,2}}')
)
SELECT geohash, day, CAST(hour * 4 + minute // 15 AS INTEGER) AS slot, avg(demand) AS demand, count(*) AS n_readings
FROM valid WHERE hour <= 23 AND minute <= 59 AND regexp_full_match(geohash, '[{GEOHASH_ALPHABET}]{{6}}')
GROUP BY 1, 2, 3
"""


def _axis_sql(first_bit: int) -> str:
    """Every second bit of a cell, from ``first_bit`` on, as one number."""
    bits = [
        f"(((instr('{GEOHASH_ALPHABET}', substr(geohash, {bit // 5 + 1}, 1)) - 1) >> {4 - bit % 5}) & 1) * {1 << (14 - bit // 2)}"
        for bit in range(first_bit, 30, 2)
    ]
    return " + ".join(bits)


NEIGHBOUR_DEMAND_FEATURES_SQL = HISTORY_CTE + ", " + FRAME_CTE.strip()[len("WITH "):] + f"""
, means AS (
  SELECT {_axis_sql(0)} AS x, {_axis_sql(1)} AS y, hour, avg(demand) AS m
  FROM hist WHERE regexp_full_match(geohash, '[{GEOHASH_ALPHABET}]{{6}}') GROUP BY 1, 2, 3
)
, rows AS (
  SELECT part, Index, hour, {_axis_sql(0)} AS x, {_axis_sql(1)} AS y
  FROM keyed WHERE regexp_full_match(geohash, '[{GEOHASH_ALPHABET}]{{6}}')
)
, near AS (
  SELECT r.part, r.Index, m.m FROM rows r JOIN means m ON m.hour = r.hour AND abs(m.y - r.y) <= 1
   AND (abs(m.x - r.x) <= 1 OR abs(m.x - r.x) = 32767) AND (m.x <> r.x OR m.y <> r.y)
)
SELECT k.part, k.Index, CAST(count(n.m) AS INTEGER) AS n_neighbours, avg(n.m) AS neighbour_gh_mean
FROM keyed k LEFT JOIN near n ON n.part = k.part AND n.Index = k.Index GROUP BY 1, 2
"""

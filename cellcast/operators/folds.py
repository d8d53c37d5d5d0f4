"""Grouped folds: rows of one cell always share a fold, and folds have similar row counts.

The assignment is the greedy one: cells in order of row count (descending, ties by key in
byte order), each to the fold with the fewest rows so far (ties to the lowest fold). Done one
cell at a time this is sequential, so it is computed in a distributed, exact way instead:

* Cells with the same row count s form a *run*. Inside a run, "give the next cell to the
  lightest fold" hands out the bids L_f, L_f + s, L_f + 2s, ... of every fold f in increasing
  order (ties by fold), where L_f is the fold's load when the run starts. So the j-th cell of
  the run goes to the owner of the j-th smallest bid, which a vectorised binary search finds.
* Only the loads at the start of each run are sequential. They come from the small table of
  distinct row counts (one row per distinct count, not per cell).
* A cell's position in its run comes from a globally sorted, checkpointed table and the
  per-partition row counts (a distributed index), never from a window over one run.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.session import checkpoint_root

# The assignment UDF calls the helpers below on executors; shipping them by value means the
# executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _bid_value(j: np.ndarray, s: np.ndarray, loads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Value X of the j-th smallest bid (0-based) and the number of bids below X."""
    lo = loads.min(axis=1)
    hi = lo + j * s

    def count_upto(x: np.ndarray) -> np.ndarray:
        diff = x[:, None] - loads
        return np.where(diff >= 0, diff // s[:, None] + 1, 0).sum(axis=1)

    while True:
        open_ = lo < hi
        if not open_.any():
            break
        mid = (lo + hi) // 2
        enough = count_upto(mid) >= j + 1
        hi = np.where(open_ & enough, mid, hi)
        lo = np.where(open_ & ~enough, mid + 1, lo)
    return lo, count_upto(lo - 1)


def bid_owner(j: np.ndarray, s: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Fold that receives the j-th cell of a run of cells of size s, starting from ``loads``."""
    x, below = _bid_value(j, s, loads)
    diff = x[:, None] - loads
    at_x = (diff >= 0) & (diff % s[:, None] == 0)
    order = np.cumsum(at_x, axis=1)
    target = (j - below + 1)[:, None]
    return np.argmax(at_x & (order == target), axis=1)


def loads_after_run(loads: np.ndarray, s: int, m: int) -> np.ndarray:
    """Fold loads after a run of m cells of size s."""
    j = np.array([m - 1], dtype=np.int64)
    x, below = _bid_value(j, np.array([s], dtype=np.int64), loads[None, :])
    x, below = int(x[0]), int(below[0])
    diff = x - loads
    taken = np.where(diff > 0, (diff + s - 1) // s, 0)
    at_x = (diff >= 0) & (diff % s == 0)
    extra = np.cumsum(at_x) <= (m - below)
    taken = taken + (at_x & extra)
    return loads + taken * s


def cell_folds(rows: DataFrame, group: str = "geohash", k: int = 5) -> DataFrame:
    """One row per group value: ``group``, ``n`` (its rows) and its ``fold`` (0..k-1)."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    cells = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"))

    # Global order (n desc, key asc) -> a stable 0-based index per cell.
    ordered = (
        cells.orderBy(F.desc("n"), F.asc(group))
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ordered = ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    part_sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = part_sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    indexed = ordered.join(F.broadcast(offsets), "_pid").withColumn("_idx", F.col("_offset") + F.col("_local"))

    # Runs of equal size: one row per distinct size, processed in order on the driver.
    runs = cells.groupBy("n").agg(F.count(F.lit(1)).alias("m")).orderBy(F.desc("n")).toPandas()
    loads = np.zeros(k, dtype=np.int64)
    start = 0
    plan = []
    for s, m in zip(runs["n"].astype(np.int64), runs["m"].astype(np.int64)):
        plan.append((int(s), int(start), *[int(v) for v in loads]))
        loads = loads_after_run(loads, int(s), int(m))
        start += int(m)
    load_cols = [f"_l{f}" for f in range(k)]
    plan_df = spark.createDataFrame(
        pd.DataFrame(plan, columns=["n", "_run_start", *load_cols]),
        schema=", ".join(["n long", "_run_start long", *[f"{c} long" for c in load_cols]]),
    )

    @F.pandas_udf("int")
    def assign(j: pd.Series, s: pd.Series, *load_series: pd.Series) -> pd.Series:
        loads_arr = np.stack([ls.to_numpy(dtype=np.int64) for ls in load_series], axis=1)
        owner = bid_owner(j.to_numpy(dtype=np.int64), s.to_numpy(dtype=np.int64), loads_arr)
        return pd.Series(owner.astype(np.int32))

    return (
        indexed.join(F.broadcast(plan_df), "n")
        .withColumn("fold", assign(F.col("_idx") - F.col("_run_start"), F.col("n"), *[F.col(c) for c in load_cols]))
        .select(group, "n", "fold")
    )


def assign_folds(rows: DataFrame, group: str = "geohash", k: int = 5) -> DataFrame:
    """``rows`` with a ``fold`` column from :func:`cell_folds`."""
    folds = cell_folds(rows, group, k).select(group, "fold")
    return rows.join(folds, group, "left")

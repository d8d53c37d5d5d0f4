"""Grouped folds equal the sequential greedy assignment, on made-up cell sizes."""

from __future__ import annotations

import numpy as np
import pytest

from cellcast.operators import folds as FO


def greedy(counts: dict[str, int], k: int = 5) -> dict[str, int]:
    order = sorted(counts, key=lambda g: (-counts[g], g.encode()))
    loads = [0] * k
    out = {}
    for g in order:
        f = min(range(k), key=lambda i: (loads[i], i))
        out[g] = f
        loads[f] += counts[g]
    return out


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_bid_owner_matches_one_by_one(seed):
    rng = np.random.default_rng(seed)
    for _ in range(200):
        loads = rng.integers(0, 60, 5).astype(np.int64)
        s, m = int(rng.integers(1, 9)), int(rng.integers(1, 50))
        cur, seq = loads.copy(), []
        for _ in range(m):
            f = int(np.lexsort((np.arange(5), cur))[0])
            seq.append(f)
            cur[f] += s
        got = FO.bid_owner(np.arange(m, dtype=np.int64), np.full(m, s, dtype=np.int64), np.tile(loads, (m, 1)))
        assert got.tolist() == seq
        assert FO.loads_after_run(loads, s, m).tolist() == cur.tolist()


def test_cell_folds_equal_greedy(spark):
    rng = np.random.default_rng(3)
    # Made-up cells: one hot cell, a few large ones and many of size one and two.
    counts = {"hub": 400}
    counts.update({f"c{i:03d}": int(rng.integers(1, 40)) for i in range(120)})
    counts.update({f"s{i:03d}": int(rng.integers(1, 3)) for i in range(200)})
    rows = [(g,) for g, n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "geohash string").repartition(7)
    got = {r.geohash: r.fold for r in FO.cell_folds(df).collect()}
    assert got == greedy(counts)


def test_labelled_rows_folds_keep_cells_whole(spark, sf001):
    from cellcast.plans.row_jobs import group_folds

    pdf = group_folds(spark, sf001).toPandas()
    assert pdf.groupby("geohash")["fold"].nunique().max() == 1
    assert set(pdf["fold"]) <= set(range(5))

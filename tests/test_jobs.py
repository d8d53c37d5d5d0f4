"""Jobs without reference SQL, checked against brute-force pandas versions, exact round trips
and stated laws on the sf0.01 tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from cellcast.plans import evaluation as EV
from cellcast.plans import history_jobs as HJ
from oracle import duck


@pytest.fixture(scope="module")
def wide(sf001):
    """Held-out and scoring forecast tables built with pandas straight from the contract."""
    cf = pd.read_parquet(f"{sf001}/candidate_forecasts.parquet").drop_duplicates("forecast_id")
    cf = cf[cf.model.isin(["full", "deep", "stochastic"])]
    lab = pd.read_parquet(f"{sf001}/labelled_rows.parquet")
    sc = pd.read_parquet(f"{sf001}/scoring_rows.parquet")
    oof = cf[cf.kind == "oof"]
    ho = oof.pivot_table(index="row_id", columns="model", values="prediction", aggfunc="mean").dropna()
    ho["fold"] = oof.groupby("row_id").fold.min()
    ho = ho.join(lab.set_index("Index").demand.rename("y"), how="inner")
    score = cf[(cf.kind == "score") & cf.row_id.isin(sc.Index)]
    sw = score.pivot_table(index="row_id", columns="model", values="prediction", aggfunc="mean").dropna()
    return ho, sw


def r2(y, p):
    y, p = np.asarray(y), np.asarray(p)
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = HJ.approx_cell_quantiles(spark, sf001).toPandas().set_index("geohash")
    hist = HJ.history(spark, sf001).select("geohash", "demand").toPandas()
    for g, values in hist.groupby("geohash").demand:
        v = np.sort(values.to_numpy())
        n = len(v)
        assert got.loc[g, "n"] == n
        row = got.loc[g]
        assert row.approx_q25 <= row.approx_median <= row.approx_q75 <= row.approx_q90
        for name, p in (("approx_q25", 0.25), ("approx_median", 0.5), ("approx_q75", 0.75), ("approx_q90", 0.9)):
            ranks = np.nonzero(v == row[name])[0]
            assert len(ranks) and np.min(np.abs(ranks - p * (n - 1))) <= max(1, 0.01 * n)


def test_approx_distinct_cells_within_five_percent(spark, sf001):
    got = HJ.approx_history_summary(spark, sf001).toPandas().set_index("day")
    want = duck(sf001, """
        SELECT day, count(*) AS n, count(DISTINCT geohash6) AS c
        FROM (SELECT DISTINCT ON (obs_id) * FROM demand_history WHERE day <= 47) GROUP BY day""").set_index("day")
    assert sorted(got.index) == sorted(want.index)
    assert (got.n_rows == want.n.loc[got.index]).all()
    assert ((got.approx_cells - want.c.loc[got.index]).abs() <= 0.05 * want.c.loc[got.index]).all()


def test_out_of_time_backtest_brute_force(spark, sf001):
    got = EV.out_of_time_backtest(spark, sf001).toPandas().set_index(["d", "predictor"]).sort_index()
    h = duck(sf001, HJ.HISTORY_CTE.replace("day <= 47", "day <= 47") + " SELECT * FROM hist")
    h["p5"], h["p4"] = h.geohash.str[:5], h.geohash.str[:4]
    levels = [["geohash", "clock"], ["geohash", "hour"], ["geohash"], ["p5", "hour"], ["p4", "hour"], ["hour"]]
    rows = []
    for d in range(40, 47):
        target = h[h.day == d + 1]
        day_mean = h[h.day == d].demand.mean()
        for name, src in (("history_lookup", h[h.day < d]), ("previous_day", h[h.day == d])):
            pred = pd.Series(np.nan, index=target.index)
            for keys in levels:
                means = src.groupby(keys).demand.mean().rename("m")
                m = target[keys].join(means, on=keys).m
                pred = pred.fillna(m)
            pred = pred.fillna(day_mean)
            rows.append((d, name, len(target), r2(target.demand, pred)))
        rows.append((d, "global_mean", len(target), r2(target.demand, np.full(len(target), day_mean))))
    want = pd.DataFrame(rows, columns=["d", "predictor", "n_rows", "r2"]).set_index(["d", "predictor"]).sort_index()
    assert (got.n_rows == want.n_rows).all()
    np.testing.assert_allclose(got.r2.to_numpy(), want.r2.to_numpy(), atol=1e-9)

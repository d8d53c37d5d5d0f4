"""Edge cases of the column functions and small operators, on hand-built rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellcast.functions import clock as clk
from cellcast.functions import encode as enc
from cellcast.functions import geo
from cellcast.operators import history as H
from cellcast.operators import frame as FR
from cellcast.operators import quantiles
from cellcast.operators.quantiles import exact_quantiles, sized_quantiles


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clock_parts_and_slots(spark):
    df = one_col(spark, ["0:0", "2:15", "02:15", "23:59", "7:5", "24:00", "7h15", "12:15:00", "9:60", "nan", "-1:30", "", None], "c string")
    c = F.col("c")
    rows = df.select(clk.clock_hour(c).alias("h"), clk.clock_minute(c).alias("m"),
                     clk.time_slot(clk.clock_hour(c), clk.clock_minute(c)).alias("s")).collect()
    got = [(r.h, r.m, r.s) for r in rows]
    assert got[:5] == [(0, 0, 0), (2, 15, 9), (2, 15, 9), (23, 59, 95), (7, 5, 28)]
    assert all(g == (None, None, None) for g in got[5:])


def test_daypart_flags_and_period(spark):
    df = one_col(spark, [6, 15, 20, 21, 5, 11, 12, 17, 18, 7, 22], "h int")
    flags = clk.daypart_flags(F.col("h"))
    rows = df.select("h", *[v.alias(k) for k, v in flags.items()], clk.period(F.col("h")).alias("p")).collect()
    by_hour = {r.h: r for r in rows}
    for h in (6, 15, 20, 21):
        r = by_hour[h]
        assert (r.is_rush_morning, r.is_rush_evening, r.is_night, r.is_midday) == (0, 0, 0, 0)
    assert [by_hour[h].p for h in (5, 6, 11, 12, 17, 18)] == [0, 1, 1, 2, 2, 3]
    assert by_hour[7].is_rush_morning == 1 and by_hour[22].is_night == 1


def test_geohash_ordinals(spark):
    df = one_col(spark, ["qp02z1", "qp02a", "qp0", "QP02Z1", "qp02b9"], "g string")
    g = F.col("g")
    rows = df.select(geo.geohash_ordinal(g, 5).alias("c5"), geo.geohash_ordinal(g, 6).alias("c6"),
                     geo.geohash_prefix(g, 4).alias("p4")).collect()
    assert [(r.c5, r.c6) for r in rows] == [(31, 1), (0, 0), (0, 0), (0, 1), (10, 9)]
    assert rows[2].p4 == "qp0"


def test_null_categories_encode_to_defaults(spark):
    df = spark.createDataFrame([(None, None, None, None)], "lv string, lm string, rt string, w string")
    r = df.select(
        enc.flag(F.col("lv"), "Allowed").alias("a"), enc.flag(F.col("lm"), "Yes").alias("b"),
        enc.road_type_code(F.col("rt")).alias("rt"), enc.weather_code(F.col("w")).alias("w"),
        enc.cross_code(enc.road_type_code(F.col("rt")), enc.weather_code(F.col("w"))).alias("rw"),
    ).first()
    assert (r.a, r.b, r.rt, r.w, r.rw) == (0, 0, -1, -1, -11)


def test_clip_keeps_null(spark):
    df = one_col(spark, [-0.2, 0.4, 1.3, None], "v double")
    assert [r[0] for r in df.select(enc.clip(F.col("v"))).collect()] == [0.0, 0.4, 1.0, None]


def test_median_imputation_interpolates(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 10.0, None], "Temperature double")
    assert FR.temperature_median(df).first()[0] == pytest.approx(2.5)


def test_cell_distribution_small_groups(spark):
    rows = [("a", v, 1) for v in (0.1, 0.2, 0.4, 0.9)] + [("one", 0.3, 1)] + [("two", 0.1, 1), ("two", 0.5, 1)]
    rows += [("same", 0.2, 1)] * 3
    hist = spark.createDataFrame(rows, "geohash string, demand double, day int")
    prof = {r.geohash: r for r in H.cell_profile(hist).collect()}
    a = prof["a"]
    assert a.hgeo_std == pytest.approx(0.355903, abs=1e-6)
    assert (a.hgeo_q25, a.hgeo_med, a.hgeo_q75, a.hgeo_q90) == pytest.approx((0.175, 0.3, 0.525, 0.75))
    assert a.hgeo_skew == pytest.approx(1.330938, abs=1e-6)
    assert prof["one"].hgeo_std is None and prof["one"].hgeo_skew is None
    assert prof["two"].hgeo_skew is None
    assert prof["same"].hgeo_skew == 0.0


def test_daily_stability_weighs_days_equally(spark):
    hist = spark.createDataFrame([("c", 1, 0.1), ("c", 1, 0.3), ("c", 2, 0.6)], "geohash string, day int, demand double")
    r = H.daily_stability(hist).first()
    assert r.daily_geo_std == pytest.approx(0.282843, abs=1e-6)
    assert r.daily_cv == pytest.approx(0.707107, abs=1e-6)


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    # Made-up values: one group holds most rows, with many repeats, plus tiny groups.
    rng = np.random.default_rng(7)
    hot = np.round(rng.beta(2, 5, 20000), 3)
    rows = [("hot", float(v)) for v in hot]
    for g in range(50):
        n = int(rng.integers(1, 12))
        rows += [(f"g{g}", float(v)) for v in rng.uniform(-0.5, 1.5, n)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"q10": 0.1, "q50": 0.5, "q90": 0.9, "q100": 1.0, "q0": 0.0}
    got = exact_quantiles(df, ["k"], "v", probs, buckets=64).toPandas().set_index("k")
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    for name, p in probs.items():
        want = pdf.groupby("k")["v"].quantile(p)
        np.testing.assert_allclose(got[name].sort_index().to_numpy(), want.sort_index().to_numpy(), rtol=0, atol=1e-12)


def test_quantiles_of_small_and_large_groups_are_the_same(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "GROUP_IN_TASK", 30)
    rng = np.random.default_rng(8)
    rows = [(f"g{g}", float(v)) for g, n in enumerate((1, 2, 29, 30, 31, 400)) for v in rng.beta(2, 5, n)] + [("g0", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = {"q25": 0.25, "q50": 0.5, "q90": 0.9}
    got = sized_quantiles(df, ["k"], "v", probs, df.groupBy("k").agg(F.count("v").alias("n")))
    assert sorted(got.collect()) == sorted(exact_quantiles(df, ["k"], "v", probs).collect())


def test_guarded_ratio_never_raises(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 1.0), (2.0, -1e-8)], "a double, b double")
    vals = [r[0] for r in df.select(enc.guarded_ratio(F.col("a"), F.col("b"))).collect()]
    assert vals[0] == pytest.approx(1e8)
    assert vals[1] is None and vals[2] is None

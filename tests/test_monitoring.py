"""Level shifts against reference SQL, drift against plain counting."""

from __future__ import annotations

import math

import pytest

from cellcast.plans import monitoring
from cellcast.session import run_folder
from oracle import assert_same, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_level_shifts(spark, data_root, name):
    folder = f"{data_root}/{name}"
    found = monitoring.demand_level_shifts(spark, folder).toPandas()
    assert_same(found, duck(folder, monitoring.DEMAND_LEVEL_SHIFTS_SQL), ["geohash"])
    assert found.shift_day.notna().any()


def test_level_shifts_of_short_and_constant_cells(spark):
    rows = [("short", day, day / 20) for day in range(13)] + [("flat", day, 0.25) for day in range(30)]
    rows += [("step", day, 0.1 if day < 11 else 0.7) for day in range(0, 40, 1) if day != 12]
    found = {row["geohash"]: tuple(row)[1:] for row in monitoring.level_shifts(spark.createDataFrame(rows, "geohash string, day int, demand double")).collect()}
    assert found["short"] == (13, None, None, None, None) and found["flat"] == (30, None, None, None, None)
    assert found["step"][:2] == (39, 11) and found["step"][2:] == pytest.approx((0.1, 0.7, 1.0))


def test_column_drift_equals_plain_counting(spark):
    rows = [("train" if k % 3 else "score", k % 7 / 3, float("nan") if k % 5 == 0 else k * 1.0, None if k % 3 else 1.0, k % 3) for k in range(500)]
    frame = spark.createDataFrame(rows, "part string, same double, growing double, only_score double, apart int").repartition(4)
    names = ("same", "growing", "only_score", "apart")
    found = {row["feature"]: tuple(row)[1:] for row in monitoring.column_drift(frame, names, run_folder(spark, "drift")).collect()}
    for at, name in enumerate(names, 1):
        values = {part: [row[at] for row in rows if row[0] == part] for part in ("train", "score")}
        known = {part: [round(x, 9) for x in own if x is not None and not math.isnan(x)] for part, own in values.items()}
        share = lambda part, x: sum(y <= x for y in known[part]) / len(known[part])
        ks = max(abs(share("train", x) - share("score", x)) for x in known["train"] + known["score"]) if all(known.values()) else None
        missing = [1 - len(known[part]) / len(values[part]) for part in ("train", "score")]
        assert found[name][:2] == pytest.approx(missing)
        assert found[name][2] == (None if ks is None else pytest.approx(ks))


def test_values_are_counted_before_they_are_dealt_out(spark):
    # 0.1 and the next number are one value once rounded.
    rows = [("train", 0.1), ("train", 0.1), ("score", 0.1 + 1e-12), ("train", float("nan")), ("score", None), ("score", 0.1)] * 50
    frame = spark.createDataFrame(rows, "part string, x double").coalesce(1)
    found = {row.x: (row.a, row.b) for row in monitoring.value_counts(frame, ("x",)).collect()}
    assert found == {0.1: (100, 50), 0.1 + 1e-12: (0, 50), None: (50, 50)}
    (drift,) = monitoring.column_drift(frame, ("x",), run_folder(spark, "drift")).collect()
    assert (drift.missing_train, drift.missing_score, drift.ks) == (pytest.approx(1 / 3), pytest.approx(1 / 3), 0)


def test_feature_drift_laws(spark, data_root):
    found = {row["feature"]: row for row in monitoring.feature_drift(spark, f"{data_root}/sf0.001").collect()}
    assert len(found) == 122 and all(0 <= row["ks"] <= 1 for row in found.values() if row["ks"] is not None)
    assert found["geohash_freq"]["ks"] == found["log_geo_freq"]["ks"]
    assert found["lag48_lookup"]["missing_train"] > 0 == found["lag48_lookup"]["missing_score"]

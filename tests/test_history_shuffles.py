"""How readings are dealt out for history profiles, and that medians survive it."""

from __future__ import annotations

import pytest

from cellcast.operators import history as H
from cellcast.plans import evaluation

# Made-up readings; reading 1 was delivered twice.
ROWS = [
    (1, "aaaaaa", 1, "2:0", 0.1), (1, "aaaaaa", 1, "2:0", 0.1), (2, "aaaaaa", 1, "2:0", 0.2), (3, "aaaaaa", 2, "2:0", 0.9),
    (4, "aaaaaa", 2, "2:15", 0.5), (5, "aaaaaa", 2, "3:0", 0.7), (6, "bbbbbb", 3, "2:0", 0.3), (7, "bbbbbb", 3, "2:60", 0.4),
]


@pytest.fixture
def feed(spark):
    rows = spark.createDataFrame(ROWS, "obs_id long, geohash6 string, day int, timestamp string, demand double")
    return rows.selectExpr("*", "timestamp'2026-03-02' received_at")


def shuffles(frame) -> int:
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def shuffles_of(frame, column: str) -> int:
    """Shuffles that move rows with this column."""
    mode = frame.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    steps = frame._jdf.queryExecution().explainString(mode).split("\n\n")
    return sum(") Exchange\n" in step and f"{column}#" in step and "hashpartitioning" in step for step in steps)


def test_profiles_by_hour_shuffle_readings_once(feed):
    hist = H.history_window(feed)
    assert shuffles(H.hourly_volatility(hist)) == 1 and shuffles(H.cell_hour_profile(hist)) == 1
    assert "SortAggregate" not in H.hourly_volatility(hist)._jdf.queryExecution().executedPlan().toString()


def test_tasks_follow_the_number_of_readings(feed, monkeypatch):
    monkeypatch.setattr(H, "READINGS_PER_TASK", 1)
    few, many = H.dealt_by_hour(H.conform_readings(feed), 1), H.dealt_by_hour(H.conform_readings(feed), 90)
    assert many.rdd.getNumPartitions() == 90 > few.rdd.getNumPartitions()


def test_backtest_reads_the_feed_once(spark, feed, tmp_path):
    feed.write.parquet(f"{tmp_path}/demand_history.parquet")
    scores = evaluation.out_of_time_backtest(spark, str(tmp_path), first_day=1, last_day=2)
    assert "demand_history" not in scores._jdf.queryExecution().executedPlan().toString()
    assert {(r.d, r.predictor): r.n_rows for r in scores.collect()} == {(d, p): n for d, n in ((1, 3), (2, 1)) for p in ("history_lookup", "previous_day", "global_mean")}

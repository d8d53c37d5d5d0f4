"""Laws of the forecast from many days and of the out-of-time backtest."""

from __future__ import annotations

import pytest

from cellcast.operators import history as H
from cellcast.plans import backtest
from cellcast.sources import tables


@pytest.fixture(scope="module")
def readings(spark, data_root):
    return H.usable_readings(tables.demand_history(spark, f"{data_root}/sf0.001"), last_day=46).cache()


def test_backtest_reports_every_candidate(spark, data_root):
    rows = backtest.model_backtest(spark, f"{data_root}/sf0.001", days=[45], max_rounds=1).collect()
    assert len(rows) == 5 and sum(row["is_best"] for row in rows) == 1
    assert len({row["n_scored"] for row in rows}) == 1 and all(row["forward_r2"] is not None for row in rows)

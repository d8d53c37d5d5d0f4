"""The whole forecast, stopped on the way and continued."""

from __future__ import annotations

import pytest

from cellcast.operators import models as M
from cellcast.plans import model_jobs
from cellcast.session import list_folder, run_folder
from cellcast.sources import tables
from cellcast.sources.sinks import read_prediction_files


def test_a_stopped_forecast_continues(spark, data_root, monkeypatch):
    folder, out_dir, trained, fit = f"{data_root}/sf0.001", run_folder(spark, "end_to_end_law"), [], M.cross_fit

    def watched(matrix, preset, *rest):
        trained.append(preset.name)
        if trained == ["full", "deep", "stochastic"]:
            raise KeyboardInterrupt
        return fit(matrix, preset, *rest)

    monkeypatch.setattr(M, "cross_fit", watched)
    with pytest.raises(KeyboardInterrupt):
        model_jobs.forecast_end_to_end(spark, folder, max_rounds=1, out_dir=out_dir)
    scores = model_jobs.forecast_end_to_end(spark, folder, max_rounds=1, out_dir=out_dir).collect()
    assert trained == ["full", "deep", "stochastic", "stochastic"]
    assert len(scores) == 5 and sum(row["is_best"] for row in scores) == 1

    (run,) = list_folder(spark, f"{out_dir}/files")
    files = read_prediction_files(spark, f"{out_dir}/files/{run}").toPandas().pivot(index="Index", columns="file", values="demand")
    assert set(files.columns) == {"full", "deep", "stochastic", "blend", "stack", "best", "pseudo", "final"}
    assert len(files) == tables.scoring_rows(spark, folder).count() and files.notna().all(axis=None)
    assert ((files.final - 0.6 * files.best - 0.4 * files.pseudo).abs() < 1e-12).all()
    assert files.min(axis=None) >= 0 and files.max(axis=None) <= 1

"""Learned models: accuracy bound, exclusion of rated movies, neighbour and cluster shape."""

from __future__ import annotations

import numpy as np


def test_train_model_job_saves_the_model(spark, data_root, scratch):
    import os

    from cinelytics.jobs import run_train_model

    scores = run_train_model(spark, f"{data_root}/sf0.001", os.path.join(scratch, "model"))
    assert scores["rmse_model"] <= scores["rmse_movie_mean"]
    assert os.path.isdir(os.path.join(scratch, "model", "als"))

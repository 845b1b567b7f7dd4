"""Test model training and scoring. Single-model jobs run at full size; the others use small ensembles."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from lateboard.plans.model_inputs import model_matrix
from lateboard.plans.timetable import backtest_saved_models, score_planned_flights
from tests import brute_force


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic dataset in which ``signal`` is the only predictive feature."""
    columns = [
        "id",
        "id % 10 AS signal",
        "hash(id) % 100 AS noise",
        "int(id % 10 > 7) AS y",
        "id % 10 * 5D AS minutes",
    ]
    return spark.range(23_000).selectExpr(*columns)


@pytest.fixture(scope="module")
def fitted_models():
    return []


@pytest.fixture(scope="module")
def matrix(medium_dir):
    return brute_force.run_reference_sql("model_matrix", medium_dir).sort_values(
        "row_id"
    )


def test_scoring_raises_when_models_dir_is_empty(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        score_planned_flights(spark, small_dir, models_dir=str(tmp_path))

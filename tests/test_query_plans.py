"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from lateboard.catalog import JOBS
from tests.sessions import session_settings


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_job(job_name: str) -> str:
        JOBS[job_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_delay_by_hour_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("delay_by_hour")
    assert "EqualTo(cancelled,0)" in plan and "IsNotNull(arrival_delay)" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {
        "cancelled",
        "diverted",
        "departure_delay",
        "arrival_delay",
        "scheduled_departure",
    }


@pytest.mark.parametrize(
    "job",
    [
        "enrich_flights",
        "model_matrix",
        "stratified_split",
        "class_weights",
    ],
)
def test_flight_enrichment_avoids_shuffles_and_python_udfs(plan_of, job):
    narrow_operators = {
        "Scan",
        "Filter",
        "Project",
        "ColumnarToRow",
        "AdaptiveSparkPlan",
    }
    assert set(extract_plan_operators(plan_of(job))) <= narrow_operators | {
        "BroadcastExchange",
        "BroadcastHashJoin",
    }


def test_only_lookup_exceeding_broadcast_threshold_is_shuffled(spark, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "110k"}):
        plan = plan_of("congestion_features")
    shuffle_keys = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert len(shuffle_keys) == 2
    assert all("dep_hour" in keys and "_salt" in keys for keys in shuffle_keys)
    assert "Window" not in extract_plan_operators(plan)

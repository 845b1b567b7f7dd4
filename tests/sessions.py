"""Helpers for overriding session settings, capturing Parquet scans and running jobs concurrently."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import takewhile

from lateboard.catalog import JOBS

# Exercise large-input code paths on small inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def session_settings(spark, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def capture_parquet_scans(spark):
    """Yield a list that is populated on exit with the description of every Parquet scan executed in the block."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    scans = []
    previous_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield scans
    for execution in takewhile(
        lambda execution: execution.executionId() > previous_execution_id,
        iter_executions(),
    ):
        sections = execution.physicalPlanDescription().split("\n\n")
        # An adaptive (AQE) plan tree ends with the initial plan, which was not executed.
        trees = "".join(
            section.partition("== Initial Plan ==")[0] for section in sections
        )
        scan_ids = re.findall(r"Scan parquet +(\(\d+\))", trees)
        scans.extend(
            section
            for section in sections
            if section.lstrip().startswith(tuple(scan_ids))
        )


def run_jobs(
    spark, names: Iterable[str], data_dir: str, **options
) -> dict[str, Future]:
    """Run jobs concurrently. Each completed future returns an Arrow table or raises that job's exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, data_dir, **options).toArrow(), JOBS[name]
            )
            for name in names
        }

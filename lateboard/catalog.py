"""Job registry, and equivalent SQL queries for the jobs with exact results."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from lateboard.plans import (
    anomalies,
    breakdowns,
    classification,
    clustering,
    components,
    distributions,
    forecasts,
    full_analysis,
    ingest,
    model_inputs,
    preparation,
    quality,
    regression,
    report,
    revisions,
    timetable,
)
from lateboard.streaming import deliveries, flights

JOB_MODULES = (
    full_analysis,
    ingest,
    preparation,
    quality,
    distributions,
    breakdowns,
    report,
    model_inputs,
    classification,
    regression,
    timetable,
    forecasts,
    clustering,
    components,
    anomalies,
    revisions,
    deliveries,
    flights,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def load_equivalent_sql() -> dict[str, str]:
    """Load the DuckDB queries that reproduce job results from the input tables, keyed by job name.

    Queries live in the ``sql`` directories next to the jobs. A ``{{name}}`` placeholder inlines another file's query.
    """
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("plans", "streaming")
        for file in resources.files("lateboard").joinpath(package, "sql").iterdir()
    }

    def render_query(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_query(match[1])})",
            templates[name],
        )

    return {name: render_query(name) for name in JOBS if name in templates}

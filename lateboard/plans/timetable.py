"""Batch scoring and backtesting jobs that apply saved delay models to unseen flights."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.flights.cleaning import flight_date
from lateboard.flights.features import CONGESTION_KEYS, ROW_ID, with_calendar
from lateboard.flights.models import LABELS, is_late
from lateboard.flights.saved_models import SavedModels
from lateboard.ml.metrics import classifier_scores
from lateboard.ml.settings import DEFAULT_SETTINGS, ModelSettings
from lateboard.operators.columns import drop_missing, nans_to_nulls
from lateboard.plans.inputs import load_flights
from lateboard.sources.outputs import OutputDirectory
from lateboard.sources.tables import read_table
from lateboard.workspace import repartition_if_needed

__all__ = ["backtest_saved_models", "score_planned_flights"]

_PREDICTION_COLUMNS = ("delay_probability", "minutes_if_late")
_MONTH_KEYS = ["year", "month"]


def score_planned_flights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    classifier_kind: str = "logistic",
    regressor_kind: str = "forest",
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict each planned flight's delay probability and its expected delay in minutes if late.

    Uses the models that an earlier job saved in ``models_dir``. If that is not set, first trains on
    all historical flights and saves ``classifier`` and ``regressor``. Writes ``scored_timetable``.
    """
    out = OutputDirectory.open(spark, out_dir, "score_planned_flights")
    if models_dir:
        models = SavedModels.load(spark, models_dir)
    else:
        models = SavedModels.train(
            load_flights(spark, data_dir),
            out,
            classifier_kind,
            regressor_kind,
            settings,
        )

    planned = nans_to_nulls(
        repartition_if_needed(read_table(spark, data_dir, "planned_flights"))
    )
    flights = with_calendar(
        planned.withColumns({"row_id": F.col("plan_id"), "fl_date": flight_date()})
    )
    scored = models.score(flights).select(
        "plan_id", *CONGESTION_KEYS, "scorable", *_PREDICTION_COLUMNS
    )
    return out.write("scored_timetable", scored)


def backtest_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    cutoff: date = date(2015, 10, 1),
    classifier_kind: str = "logistic",
    regressor_kind: str = "forest",
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score flights on or after ``cutoff`` with saved models, and report monthly evaluation metrics.

    If ``models_dir`` is not set, first trains on the flights before the cutoff and saves ``classifier`` and
    ``regressor``. ``baseline_mae`` is the error of always predicting the regressor's mean training label.
    Writes ``scores`` and ``monthly_report``.
    """
    out = OutputDirectory.open(spark, out_dir, "backtest_saved_models")
    flights = load_flights(spark, data_dir)
    is_holdout = F.col("fl_date") >= cutoff
    if models_dir:
        models = SavedModels.load(spark, models_dir)
    else:
        models = SavedModels.train(
            flights.where(~is_holdout), out, classifier_kind, regressor_kind, settings
        )

    scored = models.score(repartition_if_needed(flights.where(is_holdout))).where(
        "scorable"
    )
    scores = out.write(
        "scores", scored.select(*ROW_ID, *_MONTH_KEYS, *LABELS, *_PREDICTION_COLUMNS)
    )
    baseline_minutes = (
        models.regressor.predictor.label_mean if models.regressor else None
    )
    return out.write("monthly_report", _build_monthly_report(scores, baseline_minutes))


def _build_monthly_report(
    scores: DataFrame, baseline_minutes: float | None
) -> DataFrame:
    predictions = {
        "mae": F.col("minutes_if_late"),
        "baseline_mae": F.lit(baseline_minutes),
    }
    monthly_stats = scores.groupBy(*_MONTH_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.sum("is_delayed").alias("n_delayed"),
        F.count_if(is_late()).alias("n_late"),
        *(
            F.avg(F.when(is_late(), F.abs(scores.arrival_delay - pred))).alias(name)
            for name, pred in predictions.items()
        ),
    )
    classifier_metrics = classifier_scores(
        drop_missing(scores, ["delay_probability"]),
        _MONTH_KEYS,
        "is_delayed",
        "delay_probability",
    )
    report = monthly_stats.join(
        classifier_metrics.select(*_MONTH_KEYS, "auc"), _MONTH_KEYS, "left"
    )
    return report.select(
        *_MONTH_KEYS, "n_rows", "n_delayed", "n_late", "auc", *predictions
    )

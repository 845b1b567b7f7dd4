"""Jobs that evaluate external forecasters against actual flight outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.flights.models import is_late
from lateboard.ml import metrics
from lateboard.operators.columns import drop_missing
from lateboard.operators.histograms import histogram
from lateboard.operators.lookups import join_salted
from lateboard.operators.ordering import mark_best
from lateboard.operators.quantiles import count_values
from lateboard.operators.sampling import number_duplicates, sample_rows
from lateboard.plans.inputs import load_clean, load_labelled
from lateboard.plans.regression import RESIDUAL_BINS, with_residual
from lateboard.sources.tables import read_table
from lateboard.workspace import materialize, materialize_as_parquet

__all__ = [
    "forecast_classification_report",
    "forecast_confusion_matrix",
    "forecast_residual_histogram",
    "forecast_residual_sample",
    "forecast_roc_curve",
    "rank_forecasters_by_auc",
    "rank_forecasters_by_mae",
]

_CLASSIFICATION_ARGS = {
    "groups": ["forecaster"],
    "label": "is_delayed",
    "score": "delay_probability",
}
_REGRESSION_ARGS = {
    "groups": ["forecaster"],
    "label": "arrival_delay",
    "prediction": "predicted_minutes",
}


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each forecaster's delay predictions by actual and predicted class."""
    return metrics.confusion_matrix(
        _load_risk_forecasts(spark, data_dir), **_CLASSIFICATION_ARGS
    )


def forecast_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's precision, recall, F1 and support per class, with their averages."""
    return metrics.classification_report(
        _load_risk_forecasts(spark, data_dir), **_CLASSIFICATION_ARGS
    )


def forecast_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's exact ROC curve, without redundant points."""
    return metrics.roc_curve(
        _load_risk_forecasts(spark, data_dir), **_CLASSIFICATION_ARGS
    )


def rank_forecasters_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delay probability forecasts by exact AUC, accuracy and F1, and flag the highest AUC."""
    scores = metrics.classifier_scores(
        _load_risk_forecasts(spark, data_dir), **_CLASSIFICATION_ARGS
    )
    return mark_best(scores, "auc", maximize=True, tie_break=F.col("forecaster"))


def rank_forecasters_by_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts of delay minutes by MAE, RMSE and R squared, and flag the lowest MAE."""
    scores = metrics.regression_scores(
        _load_minutes_forecasts(spark, data_dir), **_REGRESSION_ARGS
    )
    return mark_best(scores, "mae", maximize=False, tie_break=F.col("forecaster"))


def forecast_residual_sample(
    spark: SparkSession, data_dir: str, n: int = 5_000
) -> DataFrame:
    """Sample actual and predicted delay minutes for the forecaster with the lowest MAE, for a residual plot."""
    forecasts = materialize_as_parquet(_load_minutes_forecasts(spark, data_dir))
    best = (
        metrics.regression_scores(forecasts, **_REGRESSION_ARGS)
        .orderBy("mae", "forecaster")
        .first()
    )
    if best is None:
        return forecasts
    # Duplicate forecasts share an id, so number them to sample each one independently.
    numbered_df = number_duplicates(
        forecasts.where(F.col("forecaster") == best.forecaster), "copy_no"
    )
    return sample_rows(
        numbered_df, n, ["forecast_id", "copy_no"], n_rows=best.n_rows
    ).drop("copy_no")


def forecast_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of each forecaster's residuals in minutes."""
    counts = materialize(
        count_values(
            _load_minutes_forecasts(spark, data_dir), "residual", ["forecaster"]
        )
    )
    return histogram(counts, "value", RESIDUAL_BINS, ["forecaster"], weight="n").drop(
        "density"
    )


def _join_forecasts_to_actuals(
    flights: DataFrame, data_dir: str, prediction_column: str
) -> DataFrame:
    forecasts = read_table(flights.sparkSession, data_dir, "delay_forecasts")
    return join_salted(
        drop_missing(forecasts, ["row_id", "forecaster", prediction_column]),
        flights,
        "row_id",
    )


def _load_risk_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _join_forecasts_to_actuals(
        load_labelled(spark, data_dir), data_dir, "delay_probability"
    )


def _load_minutes_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    joined_df = _join_forecasts_to_actuals(
        load_clean(spark, data_dir).where(is_late()), data_dir, "predicted_minutes"
    )
    return with_residual(
        joined_df.select(
            "forecast_id", "row_id", "forecaster", "arrival_delay", "predicted_minutes"
        )
    )

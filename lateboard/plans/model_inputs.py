"""Jobs that prepare model inputs from cleaned flights: encodings, the feature matrix, splits, weights and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.flights.features import ROUTE, ROW_ID
from lateboard.flights.models import (
    FIXED_ENCODINGS,
    FOLDS,
    LEARNED_ENCODING_COLUMNS,
    ModelInputs,
    count_incomplete,
    is_late,
    warn_incomplete_features,
)
from lateboard.functions.calendar import hhmm_hour
from lateboard.functions.values import map_values
from lateboard.ml.encoding import fit_codes
from lateboard.ml.scaling import Scaler
from lateboard.ml.weights import ClassSizes
from lateboard.operators.columns import explode_rows, nans_to_nulls
from lateboard.operators.history import prior_means
from lateboard.operators.lookups import join_lookup
from lateboard.operators.sampling import assign_folds, train_test_split
from lateboard.plans.inputs import load_clean, load_flights, load_labelled
from lateboard.sources.tables import read_table
from lateboard.workspace import materialize

__all__ = [
    "category_codes",
    "class_weights",
    "historical_delay_features",
    "late_flight_split",
    "model_matrix",
    "standardize_measures",
    "stratified_folds",
    "stratified_split",
]

TIMETABLE_FEATURES = ("month", "day_of_week", "dep_hour", "distance", "scheduled_time")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the categorical encodings for carriers, airports, day periods and seasons."""
    flights = load_flights(spark, data_dir)
    encoding_rows = explode_rows(
        {
            "feature": name,
            "category": F.col(name),
            "category_code": map_values(F.col(name), codes),
        }
        for name, codes in FIXED_ENCODINGS.items()
    )
    fixed_codes = (
        flights.groupBy(*FIXED_ENCODINGS)
        .agg(F.count("*").alias("n_rows"), encoding_rows)
        .where(F.isnotnull("category"))
        .groupBy("feature", "category", "category_code")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return fit_codes(flights, list(LEARNED_ENCODING_COLUMNS)).unionByName(fixed_codes)


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the 15 model features and both labels, and report how many flights have missing features."""
    flights = load_flights(spark, data_dir)
    warn_incomplete_features(count_incomplete(flights))
    return ModelInputs.of(flights).matrix()


def historical_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and mean arrival delay over prior days for each flight's route and origin."""
    flights = load_clean(spark, data_dir)
    features = flights.select(*ROW_ID, "fl_date", *ROUTE)
    for prefix, keys in {"route": ROUTE, "origin": ("origin_airport",)}.items():
        renames = {"n_prior": f"{prefix}_n_prior", "prior_mean": f"{prefix}_mean_delay"}
        prior_stats = materialize(
            prior_means(flights, keys, "fl_date", "arrival_delay").withColumnsRenamed(
                renames
            )
        )
        features = join_lookup(features, prior_stats, [*keys, "fl_date"], ROW_ID)
    return features.drop(*ROUTE)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flights 80/20 into exact-size training and test sets, stratified by ``is_delayed``."""
    return train_test_split(_load_labels(spark, data_dir), ROW_ID, "is_delayed").drop(
        "fold"
    )


def late_flight_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the late flights 80/20 for regression, and assign the training rows to three folds."""
    late_flights = (
        load_clean(spark, data_dir).where(is_late()).select(*ROW_ID, "arrival_delay")
    )
    return train_test_split(late_flights, ROW_ID, folds=FOLDS)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the flights to three cross-validation folds, stratified by ``is_delayed``."""
    return assign_folds(_load_labels(spark, data_dir), ROW_ID, "is_delayed", FOLDS)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``balanced_weight`` and ``ratio_weight``, which each balance the delayed and on-time classes."""
    labels = _load_labels(spark, data_dir)
    sizes = ClassSizes.count(labels, "is_delayed")
    return labels.withColumns(
        {
            "balanced_weight": sizes.balanced_weight(),
            "ratio_weight": sizes.ratio_weight(),
        }
    )


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on historical flights, and use it to standardize both historical and planned flights."""
    hour = hhmm_hour(F.col("scheduled_departure"))
    historical_df = load_clean(spark, data_dir).withColumn("dep_hour", hour)
    planned_df = nans_to_nulls(
        read_table(spark, data_dir, "planned_flights")
    ).withColumn("dep_hour", hour)
    scaler = Scaler.fit(historical_df, TIMETABLE_FEATURES)
    z_scores = [scaler.z_score(name).alias(f"z_{name}") for name in scaler.columns]

    def standardize(df: DataFrame, dataset: str, id_column: str) -> DataFrame:
        return df.select(
            F.lit(dataset).alias("dataset"),
            F.col(id_column).alias("record_id"),
            *z_scores,
        )

    return standardize(historical_df, "past", "row_id").unionByName(
        standardize(planned_df, "planned", "plan_id")
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labelled(spark, data_dir).select(*ROW_ID, "is_delayed")

"""Training inputs for the delay models, and models bundled with the lookup tables needed for inference."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.flights.features import (
    CONGESTION_KEYS,
    ROW_ID,
    build_congestion_tables,
    with_congestion,
    with_congestion_placeholders,
)
from lateboard.functions.values import all_not_null, map_values
from lateboard.ml.encoding import apply_codes, fit_codes
from lateboard.ml.predictor import Predictor
from lateboard.ml.settings import ModelSettings
from lateboard.ml.supervised import (
    ModelColumns,
    fit_classifier,
    fit_regressor,
    lay_out,
    most_mllib_rows,
)
from lateboard.ml.validation import Fit
from lateboard.operators.sampling import sample_rows
from lateboard.sources.switched_folder import SwitchedFolder
from lateboard.workspace import run_concurrently, materialize_as_parquet

log = logging.getLogger(__name__)

FOLDS = 3

_SPOT_CHECK_ROWS = 2_000

# All of these features are known before departure.
NUMERIC_FEATURES = (
    "month",
    "day_of_week",
    "dep_hour",
    "distance",
    "scheduled_time",
    "is_weekend",
    "is_holiday",
    "near_holiday",
    *CONGESTION_KEYS,
)

# Categorical columns whose encodings are fitted on the data, mapped to their encoded column names.
LEARNED_ENCODING_COLUMNS = {
    "airline": "airline_enc",
    "origin_airport": "origin_enc",
    "destination_airport": "dest_enc",
}

# Categorical columns that use the same encoding in every model.
FIXED_ENCODINGS = {
    "day_period": {"overnight": 0, "morning": 1, "evening": 2, "afternoon": 3},
    "season": {"winter": 0, "autumn": 1, "spring": 2, "summer": 3},
}

FEATURES = (
    *NUMERIC_FEATURES,
    *LEARNED_ENCODING_COLUMNS.values(),
    *(f"{name}_enc" for name in FIXED_ENCODINGS),
)
LABELS = ("is_delayed", "arrival_delay")


def is_late() -> Column:
    """Return the regression training filter: any positive arrival delay, even below the ``is_delayed`` threshold."""
    return F.col("arrival_delay") > 0


def has_all_features() -> Column:
    """Check that a flight has every feature required for scoring. A null airline is encoded as its own category."""
    return all_not_null([*NUMERIC_FEATURES, *FIXED_ENCODINGS])


def count_incomplete(flights: DataFrame) -> int:
    """Count flights with a missing feature, without computing the congestion aggregates."""
    return with_congestion_placeholders(flights).where(~has_all_features()).count()


def warn_incomplete_features(n_incomplete: int) -> None:
    """Warn about flights that the models cannot use because of missing features."""
    log.log(
        logging.WARNING if n_incomplete else logging.INFO,
        "%d flights lack a model feature",
        n_incomplete,
    )


def encode(features_df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the five encoded categorical columns."""
    fixed_columns = {
        f"{name}_enc": map_values(F.col(name), mapping)
        for name, mapping in FIXED_ENCODINGS.items()
    }
    return apply_codes(
        features_df, ROW_ID, codes, LEARNED_ENCODING_COLUMNS
    ).withColumns(fixed_columns)


def classifier(model_type: str, settings: ModelSettings, balanced: bool = True) -> Fit:
    """Return a function that fits an ``is_delayed`` classifier on a feature matrix."""
    columns = ModelColumns(ROW_ID, FEATURES, "is_delayed")
    return partial(
        fit_classifier,
        model_type,
        columns=columns,
        settings=settings,
        balanced=balanced,
    )


def regressor(model_type: str, settings: ModelSettings) -> Fit:
    """Return a function that fits an ``arrival_delay`` regressor on a feature matrix."""
    return partial(
        fit_regressor,
        model_type,
        columns=ModelColumns(ROW_ID, FEATURES, "arrival_delay"),
        settings=settings,
    )


@dataclass(frozen=True)
class ModelInputs:
    """Flights with calendar, congestion and target features, plus the lookup tables saved with a trained model."""

    featured: DataFrame
    route_counts: DataFrame
    codes: DataFrame

    @classmethod
    def of(cls, flights: DataFrame, late_only: bool = False) -> ModelInputs:
        """Build model inputs. ``late_only`` keeps and encodes only late flights; congestion still uses all flights."""
        selected = flights.where(is_late()) if late_only else flights
        tasks = {
            "congestion": partial(build_congestion_tables, flights),
            "codes": partial(fit_codes, selected, list(LEARNED_ENCODING_COLUMNS)),
        }
        congestion_tables, codes = run_concurrently(
            flights.sparkSession, tasks
        ).values()
        return cls(
            with_congestion(selected, congestion_tables),
            congestion_tables["route_popularity"],
            codes,
        )

    @classmethod
    def of_featured(
        cls, features_df: DataFrame, route_counts: DataFrame
    ) -> ModelInputs:
        """Build model inputs from flights that already have congestion features."""
        return cls(
            features_df,
            route_counts,
            fit_codes(features_df, list(LEARNED_ENCODING_COLUMNS)),
        )

    def matrix(self) -> DataFrame:
        """Return ``row_id``, ``FEATURES`` and ``LABELS`` for flights with no missing features."""
        return encode(self.featured.where(has_all_features()), self.codes).select(
            *ROW_ID, *FEATURES, *LABELS
        )

    def training_rows(
        self, for_trees: bool = True, mllib_rows: float = math.inf
    ) -> DataFrame:
        """Materialize the feature matrix once for reuse across models and folds.

        Only MLlib tree models need a fixed data layout, and they are only used for up to ``mllib_rows`` rows.
        Otherwise the shuffle is skipped, and each pass reads only the columns it needs.
        """
        n_flights = (self.codes.agg(F.sum("n_rows")).first()[0] or 0) // len(
            LEARNED_ENCODING_COLUMNS
        )
        train_df = (
            self.matrix()
            if for_trees and n_flights <= mllib_rows
            else materialize_as_parquet(self.matrix())
        )
        if for_trees and (n_flights <= mllib_rows or train_df.count() <= mllib_rows):
            train_df = lay_out(train_df, ROW_ID, n_flights)
        warn_incomplete_features(n_flights - train_df.count())
        return train_df

    def comparison_rows(
        self, model_types: Sequence[str], settings: ModelSettings
    ) -> DataFrame:
        """Return :meth:`training_rows` for cross-validating several models. Each fold trains on over half the rows."""
        return self.training_rows(
            mllib_rows=2 * max(most_mllib_rows(name, settings) for name in model_types)
        )

    def model(self, predictor: Predictor) -> DelayModel:
        return DelayModel(predictor, self.codes, self.route_counts)


@dataclass(frozen=True)
class DelayModel:
    """A predictor bundled with the categorical encodings and route counts used to train it."""

    predictor: Predictor
    codes: DataFrame
    route_counts: DataFrame

    def predict(self, features_df: DataFrame, output_col: str) -> DataFrame:
        """Score flights that have calendar and congestion features. The prediction is null if a feature is missing."""
        encoded = encode(features_df, self.codes).withColumn(
            "_scorable", has_all_features()
        )
        # MLlib rejects nulls. Fill them and mask the predictions to score all rows in a single pass.
        inputs = encoded.select(
            F.struct(*features_df.columns).alias("_row"), "_scorable", *FEATURES
        ).fillna(0, FEATURES)
        scored = self.predictor.predict(inputs, output_col)
        return scored.select(
            "_row.*", F.when(F.col("_scorable"), F.col(output_col)).alias(output_col)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DelayModel:
        """Load the latest model published at ``path``."""
        return cls._read(spark, SwitchedFolder(spark, path).current())

    def publish(self, path: str, matrix: DataFrame) -> DelayModel:
        """Save and reload the model, verify that predictions match on a sample, and return the reloaded model.

        Any previous model at ``path`` stays active until the check passes, so it survives an interruption or failure.
        """
        spark = matrix.sparkSession
        with SwitchedFolder(spark, path).replacing() as model_dir:
            self.predictor.save(spark, model_dir)
            self.codes.write.parquet(f"{model_dir}/codes")
            self.route_counts.write.parquet(f"{model_dir}/route_counts")

            reloaded = self._read(spark, model_dir)
            sample_df = sample_rows(matrix, _SPOT_CHECK_ROWS, ROW_ID)
            predictions = reloaded.predictor.predict(
                self.predictor.predict(sample_df, "before"), "after"
            )
            n_mismatches = predictions.agg(
                F.count_if(F.col("before") != F.col("after"))
            ).first()[0]
            if n_mismatches:
                raise RuntimeError(
                    f"The model saved at {path} predicts differently for {n_mismatches} rows"
                )
        return reloaded

    @classmethod
    def _read(cls, spark: SparkSession, model_dir: str) -> DelayModel:
        tables = (
            spark.read.parquet(f"{model_dir}/{name}")
            for name in ("codes", "route_counts")
        )
        return cls(Predictor.load(spark, model_dir), *tables)

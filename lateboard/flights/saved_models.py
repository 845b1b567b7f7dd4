"""Train, save and load a delay classifier and regressor together, and use them to score new flights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.flights.features import ROUTE, count_congestion, with_congestion
from lateboard.flights.models import (
    DelayModel,
    ModelInputs,
    classifier,
    has_all_features,
    is_late,
    regressor,
)
from lateboard.functions.values import all_not_null
from lateboard.ml.settings import ModelSettings
from lateboard.ml.validation import Fit, try_fit
from lateboard.sources.outputs import OutputDirectory
from lateboard.sources.switched_folder import SwitchedFolder
from lateboard.workspace import materialize, run_concurrently

# Candidate relative paths for each model: the one written by this module, then the one from the full analysis.
_MODEL_PATHS = (
    ("classifier", "classification/model"),
    ("regressor", "regression/model"),
)


@dataclass(frozen=True)
class SavedModels:
    """A saved classifier and regressor. Either is None if there were too few flights to train it."""

    classifier: DelayModel | None
    regressor: DelayModel | None
    route_counts: DataFrame

    @classmethod
    def train(
        cls,
        flights: DataFrame,
        output_dir: OutputDirectory,
        classifier_type: str,
        regressor_type: str,
        settings: ModelSettings,
    ) -> SavedModels:
        """Fit both models with no holdout, save them as ``classifier`` and ``regressor``, and return them reloaded."""
        inputs = ModelInputs.of(flights)
        train_df = inputs.training_rows()

        def publish(name: str, fit: Fit, df: DataFrame) -> DelayModel | None:
            if predictor := try_fit(fit, df):
                return inputs.model(predictor).publish(output_dir.path(name), df)
            SwitchedFolder(output_dir.spark, output_dir.path(name)).withdraw(
                f"Too few flights to train a {name}"
            )
            return None

        tasks = {
            "classifier": lambda: publish(
                "classifier", classifier(classifier_type, settings), train_df
            ),
            "regressor": lambda: publish(
                "regressor",
                regressor(regressor_type, settings),
                train_df.where(is_late()),
            ),
        }
        return cls(
            **run_concurrently(output_dir.spark, tasks),
            route_counts=inputs.route_counts,
        )

    @classmethod
    def load(cls, spark: SparkSession, models_dir: str) -> SavedModels:
        """Load the models from a previous job's output directory without modifying it."""

        def load_first_available(relative_paths: tuple[str, ...]) -> DelayModel | None:
            paths = (
                f"{models_dir}/{relative_path}" for relative_path in relative_paths
            )
            return next(
                (
                    DelayModel.load(spark, path)
                    for path in paths
                    if SwitchedFolder(spark, path).exists()
                ),
                None,
            )

        models = [
            load_first_available(relative_paths) for relative_paths in _MODEL_PATHS
        ]
        if not any(models):
            raise FileNotFoundError(f"No delay model is saved in {models_dir}")
        return cls(*models, next(filter(None, models)).route_counts)

    def score(self, flights: DataFrame) -> DataFrame:
        """Add congestion, ``scorable``, ``delay_probability`` and ``minutes_if_late``. Requires calendar features.

        Hourly congestion is computed from ``flights``. Route popularity comes from training, with 0 for unseen routes.
        """
        hourly_counts = materialize(
            count_congestion(flights, "flights_same_hour_origin")
        )
        congestion_tables = {
            "flights_same_hour_origin": hourly_counts,
            "route_popularity": self.route_counts,
        }
        popularity = F.when(
            all_not_null(ROUTE), F.coalesce("route_popularity", F.lit(0))
        )
        scored = with_congestion(flights, congestion_tables).withColumn(
            "route_popularity", popularity
        )
        scored = scored.withColumn("scorable", has_all_features())
        for column, model in {
            "delay_probability": self.classifier,
            "minutes_if_late": self.regressor,
        }.items():
            scored = (
                model.predict(scored, column)
                if model
                else scored.withColumn(column, F.lit(None).cast("double"))
            )
        return scored

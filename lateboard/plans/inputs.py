"""Input loaders shared by the jobs. All are lazy, so a job reads only the columns it uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lateboard.flights.cleaning import clean
from lateboard.flights.features import with_calendar, with_target
from lateboard.sources.tables import read_table


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the flights table."""
    return clean(read_table(spark, data_dir, "flights"))


def load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned flights with the ``is_delayed`` label."""
    return with_target(load_clean(spark, data_dir))


def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned flights with all row-level features: the calendar features and ``is_delayed``."""
    return with_calendar(load_labelled(spark, data_dir))


def load_lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the airline and airport lookup tables."""
    return read_table(spark, data_dir, "airlines"), read_table(
        spark, data_dir, "airports"
    )

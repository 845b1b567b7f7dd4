"""Jobs that aggregate delay metrics for cleaned flights by carrier, location, time and traffic.

``mean_delay`` is the mean arrival delay and ``delay_rate`` is the fraction of a group's ``n_rows``
that are delayed. ``n_flights`` counts the rows with a non-null flight number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateboard.flights import breakdowns
from lateboard.flights.features import AIRPORT_HOUR, ROUTE
from lateboard.functions.calendar import DAY_PERIODS, SEASONS, weekday_name
from lateboard.functions.values import all_not_null, nth_label
from lateboard.operators.columns import explode_rows, union_all
from lateboard.operators.lateness import delay_totals, aggregate_delays, roll_up
from lateboard.operators.ordering import reindex_by_labels
from lateboard.operators.quantiles import quantile_edges
from lateboard.plans.inputs import load_flights, load_labelled
from lateboard.sources.tables import read_table
from lateboard.workspace import materialize

__all__ = [
    "airport_delay_map",
    "delay_by_airline",
    "delay_by_congestion_band",
    "delay_by_distance_band",
    "delay_by_holiday_and_weekend",
    "delay_by_hour",
    "delay_by_month",
    "delay_by_period_and_season",
    "delay_by_route_quintile",
    "delay_by_weekday",
    "state_delay_ranking",
    "weekday_hour_heatmap",
    "worst_and_best_airports",
]

# Bin edges and labels. Upper edges are inclusive.
DISTANCE_EDGES = (0, 500, 1000, 1500, 2000, 3000, 6000)
DISTANCE_BANDS = ("0-500", "500-1K", "1K-1.5K", "1.5K-2K", "2K-3K", "3K+")
CONGESTION_EDGES = (0, 5, 10, 15, 20, 30, 100)
CONGESTION_BANDS = ("1-5", "6-10", "11-15", "16-20", "21-30", "30+")
POPULARITY_BANDS = ("very low", "low", "medium", "high", "very high")

_DELAY_METRICS = ("mean_delay", "delay_rate")


def delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by mean arrival delay and by delay rate."""
    totals = delay_totals(load_labelled(spark, data_dir), ["airline"])
    ranking = breakdowns.airline_ranking(
        totals, read_table(spark, data_dir, "airlines")
    )
    return ranking.select(
        "airline_name", *_DELAY_METRICS, "n_flights", "mean_rank", "rate_rank"
    ).orderBy("mean_rank")


def worst_and_best_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 worst and 15 best origins by mean arrival delay, among those with enough flights."""
    totals = _load_origin_totals(spark, data_dir)
    rankings = (
        breakdowns.airport_ranking(totals, worst=side == "worst").withColumn(
            "side", F.lit(side)
        )
        for side in ("worst", "best")
    )
    return union_all(rankings).select(
        "side", "place", "origin_airport", *_DELAY_METRICS, "n_flights"
    )


def state_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank origin states by mean arrival delay, and also rank the worst 20 by delay rate."""
    ranking = breakdowns.state_ranking(
        _load_origin_totals(spark, data_dir), read_table(spark, data_dir, "airports")
    )
    report = ranking.select(
        "origin_state",
        *_DELAY_METRICS,
        "n_flights",
        "mean_rank",
        "top20_rate_rank",
        "n_states",
    )
    return report.orderBy("mean_rank")


def airport_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's coordinates, traffic and delay metrics for the delay map."""
    return breakdowns.airport_map(
        _load_origin_totals(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def delay_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay metrics and flight counts by distance bin."""
    totals = delay_totals(load_labelled(spark, data_dir), ["distance"])
    bins = breakdowns.by_band(totals, "distance", DISTANCE_EDGES, DISTANCE_BANDS)
    return bins.select("band_no", "band", *_DELAY_METRICS, "n_flights")


def delay_by_congestion_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay metrics binned by the number of departures from the same airport in the same hour."""
    hourly_totals = delay_totals(load_flights(spark, data_dir), AIRPORT_HOUR).where(
        all_not_null(AIRPORT_HOUR)
    )
    bins = breakdowns.by_band(
        hourly_totals, "n_flights", CONGESTION_EDGES, CONGESTION_BANDS
    )
    return bins.select("band_no", "band", "n_rows", *_DELAY_METRICS)


def delay_by_route_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delay metrics across route popularity quintiles, computed over flights rather than routes."""
    route_totals = materialize(
        delay_totals(load_labelled(spark, data_dir), ROUTE).where(all_not_null(ROUTE))
    )
    edges = quantile_edges(
        route_totals, "n_flights", len(POPULARITY_BANDS), weight="n_rows"
    )
    quintile = F.col("band_no")
    upper_edge = nth_label(quintile, edges[1:]).cast("double")
    bins = breakdowns.by_band(route_totals, "n_flights", edges, POPULARITY_BANDS)
    return bins.select(
        quintile.alias("quintile"),
        "band",
        upper_edge.alias("upper_edge"),
        "n_rows",
        *_DELAY_METRICS,
    )


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay by reported day of the week."""
    weekday_delays = aggregate_delays(load_labelled(spark, data_dir), ["day_of_week"])
    name = weekday_name(F.col("day_of_week"))
    return weekday_delays.select(
        "day_of_week", name.alias("weekday_name"), "n_rows", "mean_delay"
    ).orderBy("day_of_week")


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay by scheduled departure hour."""
    hourly_delays = aggregate_delays(load_flights(spark, data_dir), ["dep_hour"])
    return hourly_delays.select("dep_hour", "n_rows", "mean_delay").orderBy("dep_hour")


def delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay and delay rate by reported month."""
    monthly_delays = aggregate_delays(load_labelled(spark, data_dir), ["month"])
    return monthly_delays.select("month", "n_rows", *_DELAY_METRICS).orderBy("month")


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay as a grid of weekdays by departure hours."""
    return breakdowns.weekday_hour_grid(
        delay_totals(load_flights(spark, data_dir), ["day_of_week", "dep_hour"])
    )


def delay_by_period_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay by period of day and by season, in label order and including empty groups."""
    ordered_labels = {"day_period": DAY_PERIODS, "season": SEASONS}
    totals = materialize(
        delay_totals(load_flights(spark, data_dir), list(ordered_labels))
    )

    def summarize_factor(factor: str) -> DataFrame:
        summary = reindex_by_labels(
            roll_up(totals, [factor]), factor, ordered_labels[factor]
        ).fillna(0, "n_rows")
        return summary.selectExpr(
            f"'{factor}' AS factor",
            "ordinal",
            f"{factor} AS label",
            "n_rows",
            "mean_delay",
        )

    return union_all(map(summarize_factor, ordered_labels)).orderBy("factor", "ordinal")


def delay_by_holiday_and_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delay metrics on holidays with other days, and on weekends with weekdays."""
    labels = {"holiday": ("normal day", "holiday"), "weekend": ("weekday", "weekend")}
    factors = explode_rows(
        {
            "factor": factor,
            "flag": F.col(f"is_{factor}"),
            "label": nth_label(F.col(f"is_{factor}") + 1, names),
        }
        for factor, names in labels.items()
    )
    totals = delay_totals(
        load_flights(spark, data_dir), ["is_holiday", "is_weekend"]
    ).select("*", factors)
    return (
        roll_up(totals, ["factor", "flag", "label"])
        .drop("n_flights")
        .orderBy("factor", "flag")
    )


def _load_origin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(delay_totals(load_labelled(spark, data_dir), ["origin_airport"]))

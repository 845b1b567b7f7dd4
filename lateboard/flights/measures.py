"""Measure columns for each analysis, and minimum group sizes for reporting."""

from lateboard.operators.lateness import MinimumSupport

DELAYS = ("departure_delay", "arrival_delay")
TAXI_TIMES = ("taxi_out", "taxi_in")
CAUSES = (
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
)

# Security delays are too rare to correlate or plot.
COMMON_CAUSES = tuple(cause for cause in CAUSES if cause != "security_delay")

MAIN_MEASURES = (
    *DELAYS,
    "distance",
    "scheduled_time",
    "elapsed_time",
    "air_time",
    *TAXI_TIMES,
)
ALL_MEASURES = (*MAIN_MEASURES, *CAUSES)
CORRELATED_MEASURES = (*MAIN_MEASURES, *COMMON_CAUSES)
BOX_PLOT_MEASURES = (*DELAYS, *TAXI_TIMES, *COMMON_CAUSES)
ANOMALY_MEASURES = (*DELAYS, "distance", "scheduled_time", *TAXI_TIMES)

# Thresholds are sized for a year of about five million flights and scale down proportionally for smaller datasets.
AIRPORT_RANKING_MIN_SUPPORT = MinimumSupport(count=5_000, one_in=1_000)
STATE_RANKING_MIN_SUPPORT = MinimumSupport(count=10_000, one_in=500)
LOCATION_PROFILE_MIN_SUPPORT = MinimumSupport(count=1_000, one_in=5_000)

from datetime import date

import pytest
from pyspark.sql import functions as F

from lateboard.functions import calendar, values
from lateboard.workspace import create_small_dataframe

CASES = {
    "hour": ("int", calendar.hhmm_hour, {5: 0, 1159: 11, 2400: 24, -5: -1, None: None}),
    "day period": (
        "int",
        calendar.day_period,
        {
            4: "overnight",
            5: "morning",
            12: "afternoon",
            17: "evening",
            21: "overnight",
            None: "overnight",
        },
    ),
    "season": (
        "int",
        calendar.season,
        {12: "winter", 3: "spring", 8: "summer", 9: "autumn", 13: None, None: None},
    ),
    "weekday": (
        "int",
        calendar.weekday_name,
        {1: "Mon", 7: "Sun", 0: None, -1: None, 9: None},
    ),
    "weekend": ("int", calendar.is_weekend, {5: 0, 6: 1, 9: 1, None: 0}),
    "holiday": (
        "date",
        calendar.is_holiday,
        {date(2015, 7, 3): 1, date(2015, 7, 5): 0, date(2016, 1, 1): 0, None: 0},
    ),
    "near holiday": (
        "date",
        calendar.near_holiday,
        {
            date(2014, 12, 31): 1,
            date(2015, 7, 4): 1,
            date(2015, 7, 5): 1,
            date(2015, 12, 31): 0,
            None: 0,
        },
    ),
    "own calendar": (
        "date",
        lambda day: calendar.near_holiday(day, [date(2020, 5, 1)], days=2),
        {date(2020, 5, 3): 1, date(2020, 5, 4): 0, date(2015, 1, 1): 0},
    ),
    "leap day": (
        "int",
        lambda year: calendar.date_from_parts(year, F.lit(2), F.lit(29)),
        {2016: date(2016, 2, 29), 2015: None, 2100: None, 2**31 - 1: None, None: None},
    ),
    "day of month": (
        "int",
        lambda day: calendar.date_from_parts(F.lit(2015), F.lit(4), day),
        {30: date(2015, 4, 30), 31: None, 0: None, -(2**31): None},
    ),
    "clip": (
        "int",
        lambda value: values.clip(value, -60, 180),
        {-70: -60, 0: 0, 250: 180, None: None},
    ),
    "clip above only": (
        "int",
        lambda value: values.clip(value, upper=5),
        {-70: -70, 6: 5},
    ),
    "bands": (
        "int",
        lambda value: values.bin_number(value, [0, 500, 1000]),
        {0: None, 500: 1, 501: 2, 1001: None},
    ),
    "open band": (
        "int",
        lambda value: values.bin_number(value, [0, 5, float("inf")]),
        {10**9: 2, None: None},
    ),
    "half to even": (
        "int",
        lambda numerator: values.percentage(numerator, F.lit(800), 2),
        {1: 0.12, 3: 0.38},
    ),
    "percent text": (
        "double",
        values.format_percent,
        {0.173: "17.30%", 0.00125: "0.12%", 1.0: "100.00%", None: None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    data_type, expression, expected = CASES[case]
    inputs = create_small_dataframe(spark, zip(expected), f"value {data_type}")
    assert (
        dict(inputs.select("value", expression(F.col("value"))).collect()) == expected
    )

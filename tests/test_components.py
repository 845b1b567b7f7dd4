import numpy as np
import pytest
from lateboard.ml.scaling import Scaler
from lateboard.workspace import create_small_dataframe


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_small_dataframe(
        spark,
        [(x, 0.1, None) for x in (1, 2, 4, 10, None)],
        "x int, constant double, absent double",
    )
    scaler = Scaler.fit(df, df.columns)
    assert scaler.moments["x"] == pytest.approx((4.25, 3.49106))
    assert set(scaler.transform(df).select("constant", "absent").collect()) == {
        (0, None)
    }
    assert Scaler.from_table(scaler.to_table(spark)) == scaler

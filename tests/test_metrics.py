import math

from reelscope.functions.metrics import regression_metrics


def test_errors_fixture(spark):
    df = spark.createDataFrame([(4.0, 3.0), (5.0, 6.0), (1.0, -1.0), (3.0, 3.0)], "rating DOUBLE, prediction DOUBLE")
    (m,) = regression_metrics(df).collect()
    assert m.n_scored == 4
    assert math.isclose(m.mse, 1.5) and math.isclose(m.rmse, math.sqrt(1.5)) and math.isclose(m.mae, 1.0)


def test_no_scored_rows_gives_null_metrics(spark):
    df = spark.createDataFrame([], "rating DOUBLE, prediction DOUBLE")
    (m,) = regression_metrics(df).collect()
    assert m.n_scored == 0 and m.rmse is None and m.mse is None and m.mae is None

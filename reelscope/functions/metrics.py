"""Regression error metrics as one aggregate pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_aggregates(label: str = "rating", prediction: str = "prediction") -> list[Column]:
    """n_scored, rmse, mse and mae; the error metrics are null over no rows."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    mse = F.avg(err * err)
    return [
        F.count(F.lit(1)).cast("bigint").alias("n_scored"),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    ]


def regression_metrics(predictions: DataFrame, label: str = "rating",
                       prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """Error metrics, overall or per group, in a single aggregation."""
    aggs = error_aggregates(label, prediction)
    if by:
        return predictions.groupBy(*by).agg(*aggs)
    return predictions.agg(*aggs)


def rounded(col: Column | str, digits: int = 3) -> Column:
    """Round half away from zero, the way report labels are printed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, digits)

"""Approximate answers with bounded error, for quick exploratory runs.

* distinct raters per item: a DataSketches HLL sketch per item (exact while
  a sketch is in its small-set mode, about 0.8% relative error beyond);
* rating quantiles per genre: ``percentile_approx`` with rank error 0.1%;
* split boundaries: one quantile pass over ts, then one exact count pass;
* heavy items: one aggregation pass with map-side combine and a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.stats import genre_contributions

HLL_LG_K = 14
QUANTILE_ACCURACY = 1000
BOUNDARY_ACCURACY = 10000


def distinct_raters(valid: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct raters per item (DataSketches HLL, lg_k = 14)."""
    return valid.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("n_raters_est"))


def genre_quantiles(valid: DataFrame, movies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile rating per genre."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (genre_contributions(valid, movies).groupBy("genre")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_ratings"), q.alias("_q"))
            .select("genre", "n_ratings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def split_boundaries(valid: DataFrame, ratios=(0.4, 0.6, 0.8), accuracy: int = BOUNDARY_ACCURACY) -> DataFrame:
    """Approximate ts cuts per ratio with the exact number of rows at or before each; an empty log has no cuts."""
    ratios = [float(r) for r in ratios]
    cuts = valid.agg(F.percentile_approx("ts", ratios, accuracy).alias("_q")).first()["_q"]
    if cuts is None:
        return valid.sparkSession.createDataFrame([], "train_ratio DOUBLE, cut_ts BIGINT, n_before BIGINT")
    counts = valid.agg(*[F.count(F.when(F.col("ts") <= F.lit(int(c)), 1)).alias(f"n{i}")
                         for i, c in enumerate(cuts)])
    stacked = ", ".join(f"{r}D, {int(c)}L, n{i}" for i, (r, c) in enumerate(zip(ratios, cuts)))
    return counts.selectExpr(f"stack({len(ratios)}, {stacked}) as (train_ratio, cut_ts, n_before)").select(
        F.col("train_ratio").cast("double"), F.col("cut_ts").cast("bigint"), F.col("n_before").cast("bigint"))


def heavy_items(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Items drawing at least ``share`` of all rows, from one aggregation pass."""
    per_item = valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_item.agg(F.sum("n")).scalar()
    return (per_item.filter(F.col("n") >= F.lit(float(share)) * total)
            .select("item_id", F.col("n").cast("bigint").alias("n_est")))

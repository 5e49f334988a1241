"""Movies that the same users like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.profiles import HIGH_RATING


def liked_together(current: DataFrame, percent: int = 1, threshold: float = HIGH_RATING) -> DataFrame:
    """Ordered pairs of movies that at least ``percent`` % of all users like both.

    ``current`` has one row per user and movie.  Returns item_id,
    other_item_id, n_both, confidence (share of those who like item_id that
    like the other too) and lift (that share over the other's share of all users).

    Both movies of such a pair are liked by that many users on their own, so
    all others drop out first.  What stays is at most (100 / percent) times the
    likes of an average user, which bounds the pairs that any one user adds.
    """
    users = current.agg(F.count_distinct("user_id").alias("n_users"))
    enough = 100 * F.col("n") >= percent * F.col("n_users")
    likes = current.filter(F.col("rating") >= threshold).select("user_id", "item_id")
    # One row with the number of users meets every movie.
    popular = (likes.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(users)).filter(enough))
    kept = likes.join(popular.select("item_id"), ["item_id"], "left_semi")
    pairs = (kept.alias("a").join(kept.alias("b"), "user_id").filter(F.col("a.item_id") < F.col("b.item_id"))
             .groupBy(F.col("a.item_id").alias("low"), F.col("b.item_id").alias("high"))
             .agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(users)).filter(enough))
    both_ways = pairs.select(F.col("n").alias("n_both"), F.explode(F.array(
        F.struct(F.col("low").alias("item_id"), F.col("high").alias("other_item_id")),
        F.struct(F.col("high").alias("item_id"), F.col("low").alias("other_item_id")))).alias("p")).select("p.*", "n_both")
    other = popular.select(F.col("item_id").alias("other_item_id"), F.col("n").alias("n_other"))
    return both_ways.join(popular, ["item_id"]).join(other, ["other_item_id"]).select(
        "item_id", "other_item_id", "n_both", (F.col("n_both") / F.col("n")).alias("confidence"),
        (F.col("n_both") * F.col("n_users") / (F.col("n") * F.col("n_other"))).alias("lift"))

"""How well ranked lists of movies find the ones that users turn out to like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranking_quality(lists: DataFrame, relevant: DataFrame, names: list[str], n: int = 10) -> DataFrame:
    """n_users, precision, recall, ndcg and n_items of each recommender.

    ``lists`` is (recommender, user_id, rank, item_id) with ranks 1 to n,
    ``relevant`` the distinct (user_id, item_id) pairs worth finding.  Means run
    over the users with a relevant movie, listed or not, and are null without
    such users; n_items counts the distinct movies in all lists.
    """
    def gain(rank):
        return 1 / F.log2(rank + 1)

    # Gain of the best possible list by its number of relevant movies, 0 to n.
    ideal = F.aggregate(F.slice(F.sequence(F.lit(1), F.lit(n)), 1, F.least("n_relevant", F.lit(n)).cast("int")),
                        F.lit(0.0), lambda total, rank: total + gain(rank))
    wanted = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_relevant")).withColumn("ideal", ideal)
    found = (lists.join(relevant, ["user_id", "item_id"], "left_semi").groupBy("recommender", "user_id")
             .agg(F.count(F.lit(1)).alias("hits"), F.sum(gain(F.col("rank"))).alias("gain")))
    scored = (wanted.withColumn("recommender", F.explode(F.array(*map(F.lit, names))))
              .join(found, ["recommender", "user_id"], "left").na.fill(0, ["hits", "gain"]))
    quality = scored.groupBy("recommender").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg(F.col("hits") / n).alias("precision"),
        F.avg(F.col("hits") / F.col("n_relevant")).alias("recall"),
        F.avg(F.col("gain") / F.col("ideal")).alias("ndcg"))
    shown = lists.groupBy("recommender").agg(F.count_distinct("item_id").alias("n_items"))
    every = lists.sparkSession.createDataFrame([(name,) for name in names], "recommender STRING")
    return (every.join(quality, ["recommender"], "left").join(shown, ["recommender"], "left")
            .na.fill(0, ["n_users", "n_items"])
            .select("recommender", "n_users", "precision", "recall", "ndcg", "n_items"))

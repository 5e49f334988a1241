"""Which movies users like one after the other."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.profiles import HIGH_RATING
from reelscope.session import scratch, write_table


def frequent_paths(current: DataFrame, percent: int = 1, longest: int = 3, threshold: float = HIGH_RATING) -> DataFrame:
    """Paths of two to ``longest`` movies that at least percent % of all users like in that order.

    ``current`` has one row per user and movie.  Returns path, n_users and
    confidence, the share of those who follow the path without its last movie.
    Movies liked at the same second have no order.

    Every movie of such a path is liked by that many users, so all others drop
    out first, which also bounds what one user can add.
    """
    spark = current.sparkSession
    n_users = current.agg(F.count_distinct("user_id")).first()[0]
    enough = 100 * F.col("n") >= percent * n_users
    likes = current.filter(F.col("rating") >= threshold).select("user_id", "item_id", "ts")
    popular = likes.groupBy("item_id").agg(F.count("*").alias("n")).filter(enough)
    at_once = likes.join(popular.select("item_id"), ["item_id"], "left_semi").groupBy("user_id", "ts").agg(
        F.sort_array(F.collect_list("item_id")).alias("items"))
    lines = write_table(at_once.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("ts", "items")))["items"].alias("sequence")).select("sequence"),
        scratch(spark, "liked_in_order"))
    n_lines = lines.count()
    if not n_lines:
        return spark.createDataFrame([], "path array<long>, n_users long, confidence double")
    least = -(-percent * n_users // 100)
    found = PrefixSpan(minSupport=max(least - 0.5, 0.5) / n_lines, maxPatternLength=longest).findFrequentSequentialPatterns(lines)
    paths = write_table(found.filter(F.forall("sequence", lambda at: F.size(at) == 1)).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("n_users")), scratch(spark, "liked_paths"))
    shorter = paths.select(F.col("path").alias("before"), F.col("n_users").alias("n_before"))
    before = F.slice("path", F.lit(1), F.size("path") - 1)
    return paths.filter(F.size("path") > 1).withColumn("before", before).join(shorter, "before").select(
        "path", "n_users", (F.col("n_users") / F.col("n_before")).alias("confidence"))

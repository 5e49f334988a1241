"""What came before each rating: point-in-time features, sittings and lasting shifts.

Every operator runs along time within one user or one movie.  Such a line can
be very long (a shared account, a hit), so it is cut into days: windows run
within a day, and per key one row a day carries on from day to day.  No task
holds all rows of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Seconds between two ratings of one sitting, at most.
SITTING_GAP = 1800
# Lasting shifts: the usual 5% limit for the greatest deviation of a running sum.
SHIFT_LIMIT = 1.36


def day_of(ts: str = "ts") -> Column:
    return F.floor(F.col(ts) / SECONDS_PER_DAY)


def totals_before(rows: DataFrame, key: str, n: Column, total: Column) -> DataFrame:
    """Add n_before and sum_before: both sums over the rows of the same key with a smaller ts."""
    measured = rows.withColumns({"_day": day_of(), "_n": n, "_total": total})
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (measured.groupBy(key, "_day").agg(F.sum("_n").alias("_n"), F.sum("_total").alias("_total"))
            .select(key, "_day", F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_days_n"),
                    F.coalesce(F.sum("_total").over(earlier_days), F.lit(0.0)).alias("_days_total")))
    same_day = Window.partitionBy(key, "_day").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    within = measured.withColumns({"_n": F.coalesce(F.sum("_n").over(same_day), F.lit(0)),
                                   "_total": F.coalesce(F.sum("_total").over(same_day), F.lit(0.0))})
    return within.join(days, [key, "_day"]).withColumns(
        {"n_before": F.col("_days_n") + F.col("_n"), "sum_before": F.col("_days_total") + F.col("_total")}).drop(
        "_day", "_n", "_total", "_days_n", "_days_total")


def history_features(valid: DataFrame) -> DataFrame:
    """Each rating with the number and mean of earlier ratings of its movie and of its user.

    Ratings given at the same second never see each other.
    """
    rows = valid.select("user_id", "item_id", "rating", "ts")
    for key, name in (("item_id", "item"), ("user_id", "user")):
        rows = totals_before(rows, key, F.lit(1).cast("long"), F.col("rating")).withColumn(
            f"{name}_avg_before", F.when(F.col("n_before") > 0, F.col("sum_before") / F.col("n_before"))).drop(
            "sum_before").withColumnRenamed("n_before", f"{name}_n_before")
    return rows.select("user_id", "item_id", "rating", "ts", "item_n_before", "item_avg_before", "user_n_before",
                       "user_avg_before")


def sittings(valid: DataFrame, gap: int = SITTING_GAP) -> DataFrame:
    """Ratings of each user grouped where at most gap seconds lie between one and the next."""
    rows = valid.select("user_id", "item_id", "rating", "ts", day_of().alias("day"))
    days = Window.partitionBy("user_id").orderBy("day")
    last_before = rows.groupBy("user_id", "day").agg(F.max("ts").alias("last")).select(
        "user_id", "day", F.lag("last").over(days).alias("last_before"))
    in_day = Window.partitionBy("user_id", "day").orderBy("ts")
    previous = F.coalesce(F.lag("ts").over(in_day), F.col("last_before"))
    begins = rows.join(last_before, ["user_id", "day"]).withColumn("previous", previous).withColumn(
        "begin", F.when(F.col("previous").isNull() | (F.col("ts") - F.col("previous") > gap), F.col("ts")))
    # A day without a beginning goes on with the sitting of an earlier day.
    carried = begins.groupBy("user_id", "day").agg(F.max("begin").alias("begin")).select(
        "user_id", "day", F.last("begin", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    so_far = F.max("begin").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = begins.withColumn("so_far", so_far).join(carried, ["user_id", "day"]).withColumn(
        "start_ts", F.coalesce("so_far", "carried"))
    return placed.groupBy("user_id", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count("*").alias("n_ratings"), F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("avg_rating"))


def lasting_shifts(valid: DataFrame, limit: float = SHIFT_LIMIT) -> DataFrame:
    """Movies whose ratings moved to another level for good, and the moment from which the new level counts.

    The running sum of deviations from the movie's mean drifts farthest from 0
    at the moment that best parts two levels.
    """
    movies = valid.groupBy("item_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean"), F.stddev_pop("rating").alias("spread"),
        (F.min("rating") < F.max("rating")).alias("varies")).filter("varies").drop("varies")
    moments = valid.groupBy("item_id", "ts").agg(F.count("*").alias("n_at"), F.sum("rating").alias("sum_at"))
    placed = totals_before(moments, "item_id", F.col("n_at"), F.col("sum_at")).join(movies, "item_id")
    drift = F.abs(F.col("sum_before") - F.col("mean") * F.col("n_before")) / (F.col("spread") * F.sqrt("n"))
    drifted = placed.withColumn("drift", drift).filter(~F.isnan("drift"))
    # Two steps, so that a movie's moments are summed up before they meet; 1e-9 forgives the order of additions.
    most = drifted.groupBy("item_id").agg(F.max("drift").alias("most")).filter(F.col("most") >= limit - 1e-9)
    first = drifted.join(most, "item_id").filter(F.col("drift") >= F.col("most") - 1e-9).groupBy("item_id").agg(
        F.min(F.struct("ts", "n_before", "sum_before", "n", "mean")).alias("at"))
    n_since = F.col("at.n") - F.col("at.n_before")
    return first.select(
        "item_id", F.col("at.ts").alias("shift_ts"), F.col("at.n_before").alias("n_before"),
        (F.col("at.sum_before") / F.col("at.n_before")).alias("avg_before"), n_since.alias("n_since"),
        ((F.col("at.mean") * F.col("at.n") - F.col("at.sum_before")) / n_since).alias("avg_since"))

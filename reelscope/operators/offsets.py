"""Ratings explained by offsets: how generous a user is and how well liked a movie.

The offsets minimise squared errors plus a penalty on their size.  Given the
movies' offsets, each user's follows from that user's ratings alone, which
leaves one equation per movie.  Conjugate gradients solve those; each step is
one pass over the users, who are spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import scratch, ship_with_tasks, write_table

ship_with_tasks(__name__)

PENALTY = 5.0
TOLERANCE = 1e-10
MAX_STEPS = 200
# One number per movie is sent to every task; a catalogue stays far below this.
MAX_MOVIES = 20_000_000


@dataclass
class Offsets:
    """The training mean, and tables (user_id, user_offset) and (item_id, item_offset)."""

    mean: float | None
    users: DataFrame
    items: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """rows with prediction; users or movies without an offset count as average."""
        return rows.join(self.users, ["user_id"], "left").join(self.items, ["item_id"], "left").withColumn(
            "prediction", F.lit(self.mean) + F.coalesce("user_offset", F.lit(0.0)) + F.coalesce("item_offset", F.lit(0.0))
        ).drop("user_offset", "item_offset")


def user_lists(train: DataFrame, mean: float) -> DataFrame:
    """One row per user with the movies rated, how often, and the sums above the mean; at most one entry per movie."""
    pairs = train.groupBy("user_id", "item_id").agg(
        F.count("*").cast("double").alias("n"), F.sum(F.col("rating") - mean).alias("above"))
    entry = F.sort_array(F.collect_list(F.struct("item_id", "n", "above")))
    return pairs.groupBy("user_id").agg(entry.alias("e")).select(
        "user_id", F.col("e.item_id").alias("items"), F.col("e.n").alias("n"), F.col("e.above").alias("above"))


def flat(batch: pd.DataFrame, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """User (row of the batch), movie (place in ids), count and sum of every entry of a batch."""
    user = np.repeat(np.arange(len(batch)), batch["items"].map(len))
    return user, np.searchsorted(ids, np.concatenate(batch["items"].to_list())), np.concatenate(
        batch["n"].to_list()), np.concatenate(batch["above"].to_list())


def fit_offsets(train: DataFrame, penalty: float = PENALTY) -> Offsets:
    """Offsets of all users and movies of the training rows; repeated rows count as often as they occur.

    An empty training set has no mean and no offsets.
    """
    spark = train.sparkSession
    mean = train.agg(F.avg("rating")).first()[0]
    lists = write_table(user_lists(train, mean or 0.0), scratch(spark, "user_lists"))
    movies = lists.select(F.explode(F.arrays_zip("items", "n")).alias("e")).groupBy("e.items").agg(F.sum("e.n").alias("n"))
    table = movies.limit(MAX_MOVIES + 1).toPandas().sort_values("items")
    if len(table) > MAX_MOVIES:
        raise ValueError(f"more than {MAX_MOVIES} movies")
    ids, diagonal = table["items"].to_numpy(dtype=np.int64), table["n"].to_numpy(dtype=np.float64) + penalty

    def summed(offsets: np.ndarray | None) -> np.ndarray:
        """Per movie, what is left of its ratings once users have settled; or what users make of the given offsets."""
        def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(ids))
            for batch in batches:
                user, movie, n, above = flat(batch, ids)
                value = above if offsets is None else n * offsets[movie]
                settled = np.bincount(user, value, len(batch)) / (np.bincount(user, n, len(batch)) + penalty)
                total += np.bincount(movie, (above if offsets is None else 0) - n * settled[user], len(ids))
            used = np.flatnonzero(total)
            yield pd.DataFrame({"movie": used, "value": total[used]})

        rows = lists.mapInPandas(settle, "movie long, value double").groupBy("movie").agg(F.sum("value").alias("value")).toPandas()
        found = np.zeros(len(ids))
        found[rows["movie"].to_numpy(dtype=np.int64)] = rows["value"]
        return found

    offsets = np.zeros(len(ids))
    if len(ids):
        left = summed(None)
        target = np.sqrt(left @ (left / diagonal)) * TOLERANCE
        step = left / diagonal
        size = left @ step
        for _ in range(MAX_STEPS):
            if np.sqrt(size) <= target:
                break
            moved = diagonal * step + summed(step)
            by = size / (step @ moved)
            offsets, left = offsets + by * step, left - by * moved
            before, size = size, left @ (left / diagonal)
            step = left / diagonal + size / before * step

    def user_offsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            user, movie, n, above = flat(batch, ids)
            yield pd.DataFrame({"user_id": batch["user_id"], "user_offset": np.bincount(
                user, above - n * offsets[movie], len(batch)) / (np.bincount(user, n, len(batch)) + penalty)})

    users = write_table(lists.mapInPandas(user_offsets, "user_id long, user_offset double"), scratch(spark, "user_offsets"))
    items = spark.createDataFrame(pd.DataFrame({"item_id": ids, "item_offset": offsets}), "item_id long, item_offset double")
    return Offsets(mean, users, items)

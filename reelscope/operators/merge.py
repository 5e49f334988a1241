"""Keeping one current row per key: latest ratings and catalogue upserts.

Both merges are max-by aggregations on a version key, so they run as a
hash aggregate with map-side partial results (a hot user costs no extra
shuffle) and are idempotent: applying the same input twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.sources.tables import RATING_COLUMNS


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): greatest ts, then greatest rating."""
    best = F.max(F.struct("ts", "rating")).alias("_best")
    return (ratings.groupBy("user_id", "item_id").agg(best)
            .select("user_id", "item_id", F.col("_best.rating").alias("rating"),
                    F.col("_best.ts").alias("ts")))


def upsert_ratings(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming ratings into current ones; log and feed rows compete alike."""
    both = current.select(*RATING_COLUMNS).unionByName(incoming.select(*RATING_COLUMNS))
    return latest_per_pair(both)


def upsert_catalogue(movies: DataFrame, corrections: DataFrame) -> DataFrame:
    """Newest version of every movie.

    Corrections (file_name, line_no, item_id, title, genres) are newer than the
    catalogue; among corrections a greater file name, then a greater line
    number, is newer.  Uncorrected movies keep their row unchanged.
    """
    base = movies.select("item_id", "title", "genres",
                         F.struct(F.lit(0).alias("src"), F.lit("").alias("file_name"),
                                  F.lit(0).cast("bigint").alias("line_no")).alias("_v"))
    upd = corrections.select("item_id", "title", "genres",
                             F.struct(F.lit(1).alias("src"), F.col("file_name"),
                                      F.col("line_no")).alias("_v"))
    newest = F.max_by(F.struct("title", "genres"), F.col("_v")).alias("_row")
    return (base.unionByName(upd).groupBy("item_id").agg(newest)
            .select("item_id", F.col("_row.title").alias("title"), F.col("_row.genres").alias("genres")))


def classify_against_log(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Label each feed rating 'copy', 're_rating' or 'new_pair' relative to the log.

    Only log rows whose (user, item) pair occurs in the feed can matter, so the
    log is first semi-joined to the feed's pairs (broadcast by AQE when that
    set is small); the de-duplications then shuffle only those rows.
    """
    feed_pairs = feed.select("user_id", "item_id").distinct()
    relevant = log.select(*RATING_COLUMNS).join(feed_pairs, ["user_id", "item_id"], "left_semi")
    exact = relevant.distinct().withColumn("_copy", F.lit(True))
    pairs = relevant.select("user_id", "item_id").distinct().withColumn("_pair", F.lit(True))
    tagged = (feed.join(exact, list(RATING_COLUMNS), "left")
              .join(pairs, ["user_id", "item_id"], "left"))
    kind = (F.when(F.col("_copy").isNotNull(), "copy")
            .when(F.col("_pair").isNotNull(), "re_rating").otherwise("new_pair"))
    return tagged.select(*feed.columns, kind.alias("kind"))

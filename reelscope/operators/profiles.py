"""What a group of users likes: item means, top-rated items and genre rankings.

A segment profile takes the training rows of the segment's members, keeps
the items whose plain mean rating is at least a threshold (no minimum vote
count), joins them to the catalogue (uncatalogued items drop out) and counts
(movie, genre element) rows per genre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelscope.functions.genres import explode_genres

HIGH_RATING = 4.0


def item_means(ratings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n_ratings and the unweighted mean rating per item (and per extra keys)."""
    keys = [*(by or []), "item_id"]
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
    )


def top_rated(means: DataFrame, threshold: float = HIGH_RATING) -> DataFrame:
    """Items whose mean is at least the threshold; a single vote is enough."""
    return means.filter(F.col("avg_rating") >= F.lit(float(threshold)))


def attach_details(items: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join to the catalogue: title and genres; uncatalogued items drop out."""
    return items.join(movies.select("item_id", "title", "genres"), ["item_id"], "inner")


def genre_counts(movies_subset: DataFrame, by: list[str] | None = None) -> DataFrame:
    """genre_count = number of (movie, genre element) rows per genre."""
    keys = by or []
    exploded = movies_subset.select(*keys, "item_id", "genres").transform(
        lambda df: df.select(*keys, "item_id", F.explode(F.split("genres", r"\|", -1)).alias("genre")))
    return exploded.groupBy(*keys, "genre").agg(F.count(F.lit(1)).cast("bigint").alias("genre_count"))


def rank_genres(counts: DataFrame, by: list[str] | None = None, top: int | None = 10) -> DataFrame:
    """genre_rank by count descending, ties by genre in code-point order."""
    keys = by or []
    w = Window.partitionBy(*keys).orderBy(F.desc("genre_count"), F.asc("genre"))
    ranked = counts.withColumn("genre_rank", F.row_number().over(w))
    if top is not None:
        ranked = ranked.filter(F.col("genre_rank") <= top)
    return ranked


def segment_profile(train: DataFrame, members: DataFrame, movies: DataFrame,
                    by: list[str] | None = None, threshold: float = HIGH_RATING,
                    top: int | None = 10) -> DataFrame:
    """Ranked genres of the items a segment rates at least ``threshold`` on average.

    ``members`` holds user_id plus the grouping keys in ``by`` (for example a
    ratio and a cluster); ``train`` holds the rating rows, with the same keys
    when they vary per group.  Members are one row per user and group, so the
    join keeps repeated training rows as often as they occur.
    """
    keys = by or []
    join_keys = ["user_id", *[k for k in keys if k in train.columns]]
    rows = train.join(members, join_keys, "inner")
    means = item_means(rows, by=keys)
    top_items = top_rated(means, threshold).select(*keys, "item_id")
    detailed = top_items.join(movies.select("item_id", "genres"), ["item_id"], "inner")
    counts = genre_counts(detailed, by=keys)
    return rank_genres(counts, by=keys, top=top)


def genre_list(ranked: DataFrame, by: list[str]) -> DataFrame:
    """The ranked genres of each group as one ordered list."""
    return ranked.groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("genre_rank", "genre"))),
                    lambda s: s["genre"]).alias("genres"))


def catalogue_genre_ranking(movies: DataFrame) -> DataFrame:
    """Every genre of the catalogue ranked by how many listings carry it."""
    counts = explode_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).cast("bigint").alias("genre_count"))
    return rank_genres(counts, top=None).select(F.col("genre_rank").cast("int"), "genre", "genre_count")


def ratio_label(ratio_col: Column | str = "train_ratio") -> Column:
    """'pct40' style labels for pivoting by ratio (dots make poor column names)."""
    c = F.col(ratio_col) if isinstance(ratio_col, str) else ratio_col
    return F.concat(F.lit("pct"), F.round(c * 100).cast("int").cast("string"))


def genre_lift(segment_counts: DataFrame, overall_counts: DataFrame, by: list[str]) -> DataFrame:
    """Each genre's share among a segment's liked movies over its share among everyone's.

    Both inputs are (by..., genre, genre_count); shares are taken within each
    group of ``by``.  A lift above 1 means the segment likes the genre more
    than users at large do.  A genre that none of everyone's liked movies
    carries has no overall share, and its lift is null.
    """
    seg_total = segment_counts.groupBy(*by).agg(F.sum("genre_count").alias("_seg_total"))
    all_total = overall_counts.groupBy(*by).agg(F.sum("genre_count").alias("_all_total"))
    base = overall_counts.join(all_total, by, "inner").select(
        *by, "genre", (F.col("genre_count") / F.col("_all_total")).alias("overall_share"))
    seg = segment_counts.join(seg_total, by, "inner").select(
        *by, "genre", "genre_count", (F.col("genre_count") / F.col("_seg_total")).alias("segment_share"))
    return seg.join(base, [*by, "genre"], "left").select(
        *by, "genre", "genre_count", "segment_share", "overall_share",
        (F.col("segment_share") / F.col("overall_share")).alias("lift"))

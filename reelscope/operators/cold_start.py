"""Recommending to users whom no model knows, by what users of like taste watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.genres import explode_genres

SAME_SHARE = 1e-12


def genre_listings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """user_id, genre, n: how often the movies of a user's rows list each genre."""
    return (ratings.select("user_id", "item_id").join(explode_genres(movies), ["item_id"])
            .groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n")))


def favourite_genres(listings: DataFrame, overall: DataFrame) -> DataFrame:
    """user_id and the genre whose share among the user's listings most exceeds its overall share.

    ``overall`` is (genre, share).  Ties go to the first genre in code-point order.
    """
    user = Window.partitionBy("user_id")
    excess = F.col("n") / F.sum("n").over(user) - F.coalesce("share", F.lit(0.0))
    ahead = listings.join(F.broadcast(overall), ["genre"], "left").withColumn("excess", excess)
    return (ahead.withColumn("best", F.max("excess").over(user)).filter(F.col("excess") >= F.col("best") - SAME_SHARE)
            .groupBy("user_id").agg(F.min("genre").alias("genre")))


def popular_among_peers(train: DataFrame, new_rows: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """user_id, rank, item_id, n_raters and genre: n movies for each user of ``new_rows``.

    Peers of a new user are the users of ``train`` with the same favourite
    genre, or all of them if there are none or the new user has no genre.
    Movies are catalogued ones that the new user has no row for, by the number
    of peers who rated them, ties to the lower item_id.
    """
    listings = genre_listings(train, movies)
    # One row per genre name of the catalogue.
    overall = listings.groupBy("genre").agg(F.sum("n").alias("n"))
    total = overall.agg(F.sum("n").alias("total"))
    shares = overall.join(F.broadcast(total)).select("genre", (F.col("n") / F.col("total")).alias("share"))

    # Each rated movie counts for the user's own genre and, under a null genre, for everybody.
    watched = (train.join(movies, ["item_id"], "left_semi").select("user_id", "item_id").distinct()
               .join(favourite_genres(listings, shares), ["user_id"], "left"))
    groups = F.when(F.col("genre").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array("genre", F.lit(None).cast("string")))
    counts = (watched.select("item_id", F.explode(groups).alias("peers")).groupBy("peers", "item_id")
              .agg(F.count(F.lit(1)).alias("n_raters")))
    place = F.row_number().over(Window.partitionBy("peers").orderBy(F.desc("n_raters"), "item_id"))
    ranked = counts.select(F.col("peers").alias("of"), "item_id", "n_raters", place.alias("place"))
    favoured = watched.select("genre", F.col("genre").alias("peers")).distinct()

    rated = new_rows.select("user_id", "item_id").distinct()
    n_rated = (rated.join(movies, ["item_id"], "left_semi").groupBy("user_id")
               .agg(F.count(F.lit(1)).cast("int").alias("n_rated")))
    users = (rated.select("user_id").distinct().join(n_rated, ["user_id"], "left")
             .join(favourite_genres(genre_listings(new_rows, movies), shares), ["user_id"], "left")
             .join(F.broadcast(favoured), ["genre"], "left"))
    # n movies remain among the first n + n_rated of a list, whichever of them the user has rated.
    places = F.explode(F.sequence(F.lit(1), F.lit(n) + F.coalesce("n_rated", F.lit(0)))).alias("place")
    offered = (users.select("user_id", "genre", "peers", places).alias("u")
               .join(ranked.alias("r"), F.col("u.peers").eqNullSafe(F.col("r.of")) & (F.col("u.place") == F.col("r.place")))
               .select("user_id", "genre", "item_id", "n_raters", "r.place")
               .join(rated, ["user_id", "item_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return (offered.withColumn("rank", rank).filter(F.col("rank") <= n)
            .select("user_id", "rank", "item_id", "n_raters", "genre"))

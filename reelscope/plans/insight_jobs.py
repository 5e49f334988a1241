"""Jobs that look closer at the log, its users and movies, and at what the factor model adds.

Like the other jobs, each takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.metrics import error_aggregates
from reelscope.operators import factorization as fz
from reelscope.operators import history
from reelscope.operators.audiences import audience_groups
from reelscope.operators.offsets import fit_offsets
from reelscope.operators.paths import frequent_paths
from reelscope.operators.recommend import recommend_unseen
from reelscope.operators.resampling import error_gains
from reelscope.operators.similar_sets import similar_sets
from reelscope.operators.titles import duplicate_titles
from reelscope.plans.jobs import (SEGMENT_RATIO, catalog_upsert, job_dir, latest_ratings, ratings_upsert_from_feed,
                                  valid_ratings)
from reelscope.plans.model_jobs import movies_liked_together
from reelscope.plans.study import FIT_PARALLELISM, SEGMENT_CONFIG, ModelConfig, Study, kept_model
from reelscope.session import write_table
from reelscope.sources.csv_io import utc_year
from reelscope.sources.tables import read_movies, read_users

# With so many movies of the same genres, an unrated one gets half of their mean offset.
GENRE_PENALTY = 5.0
N_RECOMMENDED = 10


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable rating with what was known before it about its movie and its user."""
    return history.history_features(valid_ratings(spark, data_dir))


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ratings grouped into sittings, with pauses of at most half an hour."""
    return history.sittings(valid_ratings(spark, data_dir)).select(
        "user_id", "start_ts", "end_ts", "n_ratings", "n_items", "avg_rating")


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose ratings moved up or down for good, and since when."""
    return history.lasting_shifts(valid_ratings(spark, data_dir))


def offset_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ratio, the errors of predicting ratings from the mean and the offsets of users and movies."""
    study = Study.of(spark, data_dir)
    study.splits()

    def judge(ratio: float) -> tuple:
        errors = fit_offsets(study.train(ratio)).predict(study.scorable(ratio)).agg(*error_aggregates()).first()
        return ratio, errors["n_scored"], errors["rmse"], errors["mse"], errors["mae"]

    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        rows = list(pool.map(judge, study.ratios))
    return spark.createDataFrame(rows, "train_ratio DOUBLE, n_scored BIGINT, rmse DOUBLE, mse DOUBLE, mae DOUBLE")


def rank25_gain_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ratio, how much smaller the rank-25 model's errors are than the rank-10 model's, with 95% limits over users."""
    study = Study.of(spark, data_dir)
    study.grid()

    def judge(ratio: float) -> list[tuple]:
        new = fz.predict_with(study.model("rank25", ratio), fz.predict_with(
            study.model("rank10", ratio), study.test(ratio)).withColumnRenamed("prediction", "old"))
        old_error, error = (F.col("rating") - F.col(c).cast("double") for c in ("old", "prediction"))
        users = write_table(new.groupBy("user_id").agg(
            F.count("*").cast("double").alias("n"), F.sum(old_error * old_error).alias("se_old"),
            F.sum(error * error).alias("se_new"), F.sum(F.abs(old_error)).alias("ae_old"),
            F.sum(F.abs(error)).alias("ae_new")), job_dir(spark, data_dir, f"user_errors_{ratio}"))
        n_users = users.count()
        return [(ratio, metric, n_users, gain, low, high, None if low is None else low > 0)
                for metric, gain, low, high in error_gains(users)]

    with ThreadPoolExecutor(max_workers=study.fits_at_once()) as pool:
        rows = [row for found in pool.map(judge, study.ratios) for row in found]
    return spark.createDataFrame(rows, "train_ratio DOUBLE, metric STRING, n_users BIGINT, gain DOUBLE, low DOUBLE, "
                                       "high DOUBLE, better BOOLEAN")


def segment_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band, region and signup year of the members of the five largest segments, compared with all training users."""
    study = Study.of(spark, data_dir)
    at_ratio = F.col("train_ratio") == SEGMENT_RATIO
    largest = study.top_segments().filter(at_ratio)
    described = study.assignments().filter(at_ratio).select("user_id", "cluster_id").join(
        read_users(spark, data_dir), ["user_id"], "left")
    year = utc_year("signup_ts").cast("string")
    values = described.join(F.broadcast(largest.select("cluster_id", "size_rank")), ["cluster_id"], "left").select(
        "size_rank", F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in (
            ("age_band", F.col("age_band")), ("region", F.col("region")), ("signup_year", year))])).alias("v")).select(
        "size_rank", "v.*")
    # One row per segment and value, whatever the number of users.
    counts = write_table(values.groupBy("size_rank", "attribute", "value").agg(F.count("*").alias("n_users")),
                         job_dir(spark, data_dir, "segment_values"))
    overall = counts.groupBy(F.col("attribute").alias("a"), F.col("value").alias("v")).agg(F.sum("n_users").alias("n_all"))
    everyone = counts.groupBy(F.col("attribute").alias("t")).agg(F.sum("n_users").alias("n_total"))
    members = counts.groupBy(F.col("size_rank").alias("s"), F.col("attribute").alias("b")).agg(F.sum("n_users").alias("n_members"))
    joined = (counts.filter("size_rank is not null")
              .join(overall, (F.col("attribute") == F.col("a")) & F.col("value").eqNullSafe(F.col("v")))
              .join(everyone, F.col("attribute") == F.col("t"))
              .join(members, (F.col("size_rank") == F.col("s")) & (F.col("attribute") == F.col("b"))))
    share = F.col("n_users") / F.col("n_members")
    return joined.select("size_rank", "attribute", "value", "n_users", share.alias("share"),
                         (share / (F.col("n_all") / F.col("n_total"))).alias("lift"))


def predict_every_test_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of one predictor that answers for every test rating, by whether its user and movie are known.

    Known pairs get the factor model's prediction.  Otherwise the offsets of
    the user or the movie are used, and for unknown movies that of their genres.
    """
    study = Study.of(spark, data_dir)
    train, test, model = study.train(SEGMENT_RATIO), study.test(SEGMENT_RATIO), study.model(SEGMENT_CONFIG, SEGMENT_RATIO)
    offsets = fit_offsets(train)
    # Movies without ratings are judged by those with the same genres, fewer of which count for less.
    liked = offsets.items.join(study.movies(), ["item_id"]).groupBy("genres").agg(
        (F.sum("item_offset") / (F.count("*") + GENRE_PENALTY)).alias("genre_offset"))
    factors = fz.predict_with(model, test).select("user_id", "item_id", "rating", "ts", F.col("prediction").cast("double").alias("factors"))
    known_users = offsets.users.select("user_id", F.lit(True).alias("known_user"))
    known_items = offsets.items.select("item_id", F.lit(True).alias("known_item"))
    rows = (offsets.predict(test).join(known_users, ["user_id"], "left").join(known_items, ["item_id"], "left")
            .join(study.movies().select("item_id", "genres"), ["item_id"], "left").join(liked, ["genres"], "left")
            .join(factors, ["user_id", "item_id", "rating", "ts"], "left"))
    group = (F.when(F.col("known_user") & F.col("known_item"), "both_known").when(F.col("known_item"), "new_user")
             .when(F.col("known_user"), "new_item").otherwise("both_new"))
    by_offsets = F.col("prediction") + F.when(F.col("known_item").isNull(), F.coalesce("genre_offset", F.lit(0.0))).otherwise(0.0)
    mean = F.lit(offsets.mean if offsets.mean is not None else 0.0)
    predicted = write_table(rows.select(
        "user_id", "item_id", "rating", "ts", group.alias("test_group"), "factors",
        F.coalesce("factors", by_offsets, mean).alias("prediction")), job_dir(spark, data_dir, "test_predictions"))
    rmse = lambda c: F.sqrt(F.avg((F.col("rating") - c) ** 2))
    errors = predicted.groupBy("test_group").agg(
        F.count("*").alias("n_rows"), rmse(F.col("prediction")).alias("rmse"), rmse(mean).alias("rmse_mean"),
        rmse(F.col("factors")).alias("rmse_factors"))
    groups = spark.createDataFrame([(g,) for g in ("both_known", "new_user", "new_item", "both_new")], "test_group STRING")
    return groups.join(errors, ["test_group"], "left").select(
        "test_group", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "rmse", "rmse_mean", "rmse_factors")


def nightly_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated movies for every account, from all ratings and corrections received so far, written as a table.

    Accounts without ratings get the most rated movies.
    """
    log, catalogue = ratings_upsert_from_feed(spark, data_dir), catalog_upsert(spark, data_dir)
    users = read_users(spark, data_dir).select("user_id")
    settings = ModelConfig(SEGMENT_CONFIG, 25)
    model = kept_model(log, settings, f"{job_dir(spark, data_dir, 'nightly')}/{settings.key}")
    titles = catalogue.select("item_id", "title")
    rated = log.select("user_id", "item_id")
    personal = recommend_unseen(model.users, model.items.join(titles, ["item_id"], "left_semi"), rated, n=N_RECOMMENDED,
                                score_type="double").select("user_id", "rank", "item_id", "score", F.lit("model").alias("source"))
    counted = rated.groupBy("item_id").agg(F.count("*").cast("double").alias("score")).join(titles, ["item_id"], "left_semi")
    # Ten rows for everyone.
    popular = spark.createDataFrame(
        [(i + 1, r["item_id"], r["score"], "popular") for i, r in enumerate(
            counted.orderBy(F.desc("score"), "item_id").limit(N_RECOMMENDED).collect())],
        "rank INT, item_id BIGINT, score DOUBLE, source STRING")
    new = users.distinct().join(rated.select("user_id"), ["user_id"], "left_anti").join(F.broadcast(popular))
    lists = personal.unionByName(new).join(titles, ["item_id"])
    return write_table(lists.select("user_id", "rank", "item_id", "title", "score", "source"),
                       job_dir(spark, data_dir, "nightly_lists"))


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts with at least half of all their rated movies in common."""
    return similar_sets(valid_ratings(spark, data_dir), "user_id", "item_id").select(
        F.col("owner").alias("user_id"), F.col("other").alias("other_user_id"), "n_both", "similarity")


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of catalogued movies that are probably one movie under two ids."""
    return duplicate_titles(read_movies(spark, data_dir))


def liked_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that at least 1% of all users like after one or two others."""
    return frequent_paths(latest_ratings(spark, data_dir))


def movie_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies grouped by shared audience."""
    return audience_groups(movies_liked_together(spark, data_dir))

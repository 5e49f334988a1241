"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the raw tables as ``<name>.parquet``: ``ratings``,
``movies``, ``catalog_updates`` and ``rating_feed``.  Jobs that write tables
(splits, models, merged tables, exports) put them in the workspace under the
session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.genres import genre_elements
from reelscope.functions.metrics import error_aggregates
from reelscope.operators import approx, merge, profiles, quality, splits, stats
from reelscope.operators import factorization as fz
from reelscope.operators.recommend import nearest_neighbours, recommend_unseen
from reelscope.plans import reports
from reelscope.plans.study import DEFAULT_CONFIGS, SEGMENT_CONFIG, Study
from reelscope.session import fingerprint, input_fingerprint, path_exists, workspace, write_table
from reelscope.sources import catalog, csv_io, feed
from reelscope.sources.tables import (RATING_COLUMNS, read_catalog_updates, read_movies, read_rating_feed,
                                      read_ratings, table_path, usable_ratings)

SEGMENT_RATIO = 0.8
SHARED_ACCOUNT = 1


def job_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A workspace folder for one job's written tables over one data folder."""
    key = fingerprint(*(input_fingerprint(spark, table_path(data_dir, t))
                        for t in ("ratings", "movies", "catalog_updates", "rating_feed")))
    return workspace(spark, "jobs", key, name)


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the rating log with no null field (repeats and off-scale values kept)."""
    return usable_ratings(read_ratings(spark, data_dir))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ------------------------------------------------------------------ counts


def rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows, rows with no null field, and distinct such rows, from one grouping of the log."""
    copies = quality.row_copies(read_ratings(spark, data_dir))
    ok = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull() \
        & F.col("ts").isNotNull()
    return copies.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0)).cast("bigint").alias("n_valid"),
        F.count(F.when(ok, 1)).cast("bigint").alias("n_distinct_valid"))


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable log without exact repeated rows; re-ratings of a pair all stay."""
    return valid_ratings(spark, data_dir).distinct()


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each movie: greatest ts, then greatest rating."""
    return merge.latest_per_pair(valid_ratings(spark, data_dir))


# ------------------------------------------------------------------ splits


def temporal_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sets at 0.4, 0.6 and 0.8 in long form (persisted as a table)."""
    s = Study.of(spark, data_dir).splits()
    return s.select("train_ratio", "subset", *RATING_COLUMNS)


def split_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ratio and subset and their share of the usable log."""
    study = Study.of(spark, data_dir)
    return splits.split_fractions(study.splits(), study.n_valid(), study.ratios)


def split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set size floor(N * ratio) per ratio, in double arithmetic."""
    return splits.cutoffs(valid_ratings(spark, data_dir))


def train_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest 80% of the usable log, repeats kept (read from the persisted splits)."""
    return Study.of(spark, data_dir).train(0.8)


def test_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows after the 80% cut that equal no training row."""
    return Study.of(spark, data_dir).test(0.8)


def split_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ratio, the timestamp of the last training row and the rows at it on each side."""
    study = Study.of(spark, data_dir)
    return splits.split_boundary(study.splits(), study.cuts())


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable row numbered 1..N in split order, without a single-task sort."""
    return splits.chronological_order(valid_ratings(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 usable rows in split order, ranked."""
    return splits.first_rows(valid_ratings(spark, data_dir), 20)


def scorable_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose user and movie both occur in the same ratio's training set."""
    study = Study.of(spark, data_dir)
    return _union([study.scorable(r).select(F.lit(r).alias("train_ratio"), *RATING_COLUMNS)
                   for r in study.ratios])


def cold_start_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ratio, test rows, scorable rows, and rows with an unseen user or movie."""
    study = Study.of(spark, data_dir)
    return _union([splits.cold_start_counts(study.test(r), study.train(r))
                   .select(F.lit(r).alias("train_ratio"), "*") for r in study.ratios])


def approx_split_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ts cuts per ratio from one quantile pass, with exact counts at each."""
    return approx.split_boundaries(valid_ratings(spark, data_dir))


# ------------------------------------------------------------------ models


def als_evaluation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six fits (rank 10 and 25 at each ratio) and their held-out errors."""
    return Study.of(spark, data_dir).grid()


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid's metrics side by side: one row per ratio and metric, a column per config."""
    return reports.model_comparison(Study.of(spark, data_dir).grid())


def als_fit_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned rank-10 factors of the 0.8 training set, one row per user and per movie."""
    return fz.model_factor_table(Study.of(spark, data_dir).model("rank10", SEGMENT_RATIO))


def als_fit_rank25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned rank-25 factors of the 0.8 training set, one row per user and per movie."""
    return fz.model_factor_table(Study.of(spark, data_dir).model("rank25", SEGMENT_RATIO))


def als_predict_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-25 predictions for the scorable 0.8 test rows, unclipped."""
    return Study.of(spark, data_dir).predictions("rank25", SEGMENT_RATIO)


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 0.8 training user's rank-25 vector, the input of the segmentation."""
    return Study.of(spark, data_dir).user_factors(SEGMENT_RATIO)


def mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of predicting the training mean for every scorable test row."""
    study = Study.of(spark, data_dir)
    parts = []
    for r in study.ratios:
        mean = study.train(r).agg(F.avg("rating")).scalar()
        scored = study.scorable(r).withColumn("prediction", mean)
        parts.append(scored.agg(*error_aggregates()).select(F.lit(r).alias("train_ratio"), "*"))
    return _union(parts)


def planted_taste_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-25 model against the training mean on scorable rows, the shared account excluded."""
    study = Study.of(spark, data_dir)
    parts = []
    for r in study.ratios:
        rows = study.scorable(r).filter(F.col("user_id") != SHARED_ACCOUNT)
        mean = study.train(r).agg(F.avg("rating")).scalar()
        scored = fz.predict_with(study.model("rank25", r), rows)
        err_m = F.col("rating") - F.col("prediction").cast("double")
        err_b = F.col("rating") - mean
        parts.append(scored.agg(
            F.count(F.lit(1)).cast("bigint").alias("n_scored"),
            F.sqrt(F.avg(err_m * err_m)).alias("rmse_model"),
            F.sqrt(F.avg(err_b * err_b)).alias("rmse_mean"),
        ).select(F.lit(r).alias("train_ratio"), "*"))
    return _union(parts)


def recommend_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated catalogue movies per training user, by the rank-25 model's score."""
    study = Study.of(spark, data_dir)
    model = study.model("rank25", SEGMENT_RATIO)
    candidates = model.items.join(study.movies().select("item_id"), ["item_id"], "left_semi")
    return recommend_unseen(model.users, candidates, study.train(SEGMENT_RATIO), n=10, score_type="float")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogued movie's ten nearest movies by cosine similarity of rank-25 item factors."""
    study = Study.of(spark, data_dir)
    items = study.model("rank25", SEGMENT_RATIO).items.join(study.movies().select("item_id"), ["item_id"],
                                                              "left_semi")
    return nearest_neighbours(items, n=10)


# ------------------------------------------------------------------ segments


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 k-means centres fitted to the 0.8 user factors."""
    return Study.of(spark, data_dir).centres_frame(SEGMENT_RATIO)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 0.8 training user's nearest learned centre."""
    a = Study.of(spark, data_dir).assignments()
    return a.filter(F.col("train_ratio") == F.lit(SEGMENT_RATIO)).select("user_id", "cluster_id")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest user segments per ratio, by size rank."""
    return Study.of(spark, data_dir).top_segments()


def cluster_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes of the three ratios side by side, aligned by size rank."""
    tops = Study.of(spark, data_dir).top_segments()
    return reports.by_ratio_columns(tops, "size_rank", "n_users")


def segment_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ratio, the ranked genres the largest learned segment rates 4 or more."""
    return Study.of(spark, data_dir).genre_profile()


def headline_profile(spark: SparkSession, data_dir: str, ratio: float = SEGMENT_RATIO) -> DataFrame:
    """The study's headline at one ratio: genres its largest segment rates highly, from one split and one model."""
    study = Study(spark, data_dir, ratios=(ratio,), configs=[c for c in DEFAULT_CONFIGS if c.name == SEGMENT_CONFIG])
    return study.genre_profile()


def study_from_csv(spark: SparkSession, ratings_csv: str, movies_csv: str, ratio: float) -> DataFrame:
    """Run the study at one ratio from CSV folders (headed, in the forms that csv_io exports).

    One row: train_ratio, n_train, n_test, the rank-25 model's errors on the
    test rows it can score, the size of the largest segment and its top genres.
    The files are read once into tables that later runs over the same files reuse.
    """
    key = fingerprint(input_fingerprint(spark, ratings_csv), input_fingerprint(spark, movies_csv))
    folder = workspace(spark, "csv_import", key)
    for table, read, path in (("ratings", csv_io.read_ratings_csv, ratings_csv),
                              ("movies", csv_io.read_movies_csv, movies_csv)):
        if not path_exists(spark, f"{table_path(folder, table)}/_SUCCESS"):
            write_table(read(spark, path), table_path(folder, table))
    study = Study(spark, folder, ratios=(ratio,), configs=[c for c in DEFAULT_CONFIGS if c.name == SEGMENT_CONFIG])
    rows = study.splits().groupBy("train_ratio").agg(
        F.count(F.when(F.col("subset") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("subset") == "test", 1)).alias("n_test"))
    largest = study.top_segments(1).select("train_ratio", F.col("n_users").alias("n_segment_users"))
    ranked = F.sort_array(F.collect_list(F.struct("genre_rank", "genre")))
    genres = study.genre_profile().groupBy("train_ratio").agg(ranked["genre"].alias("top_genres"))
    return (rows.join(study.grid().drop("config"), "train_ratio", "left").join(largest, "train_ratio", "left")
            .join(genres, "train_ratio", "left")
            .select("train_ratio", "n_train", "n_test", "n_scored", "rmse", "mse", "mae", "n_segment_users",
                    "top_genres"))


def segment_genre_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ratio, each genre's share among the largest segment's liked movies relative to everyone's."""
    return Study.of(spark, data_dir).genre_lift()


def top_segments_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked genres of each of the five largest 0.8 segments."""
    return Study.of(spark, data_dir).top_segment_profiles(SEGMENT_RATIO)


def rating_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study as one long table: split shares, errors, segment sizes, top genres."""
    study = Study.of(spark, data_dir)
    shares = splits.split_fractions(study.splits(), study.n_valid(), study.ratios).select(
        F.lit("split").alias("section"), "train_ratio", F.col("subset").alias("label"),
        F.col("fraction").alias("value"))
    errors = reports.metrics_long(study.grid(), ["config", "train_ratio"]).select(
        F.lit("error").alias("section"), "train_ratio", F.concat_ws(":", "config", "metric").alias("label"),
        F.col("value").cast("double"))
    sizes = study.top_segments().select(
        F.lit("segment").alias("section"), "train_ratio",
        F.concat_ws(":", F.col("size_rank").cast("string"), F.col("cluster_id").cast("string")).alias("label"),
        F.col("n_users").cast("double").alias("value"))
    genres = study.genre_profile().select(
        F.lit("genre").alias("section"), "train_ratio",
        F.concat_ws(":", F.col("genre_rank").cast("string"), "genre").alias("label"),
        F.col("genre_count").cast("double").alias("value"))
    return _union([shares, errors, sizes, genres])


# ------------------------------------------------------------------ catalogue and genres


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed genre of each movie, with its position; no trimming or case folding."""
    return genre_elements(read_movies(spark, data_dir))


def catalog_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue genre ranked by how many listings carry it."""
    return profiles.catalogue_genre_ranking(read_movies(spark, data_dir))


def item_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and plain mean per movie over the usable log."""
    return profiles.item_means(valid_ratings(spark, data_dir))


def top_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose mean rating is at least 4, with no minimum vote count."""
    return profiles.top_rated(profiles.item_means(valid_ratings(spark, data_dir)))


def top_item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-rated movies with their catalogue title and genres; uncatalogued ones drop out."""
    top = profiles.top_rated(profiles.item_means(valid_ratings(spark, data_dir)))
    return profiles.attach_details(top, read_movies(spark, data_dir)).select(
        "item_id", "title", "genres", "avg_rating")


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue defect counts by kind (null or repeated genres, odd titles, ...)."""
    return quality.catalogue_quality(read_movies(spark, data_dir))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-log defect counts by kind (nulls, off-scale values, repeats, ...)."""
    return quality.ratings_quality(read_ratings(spark, data_dir), read_movies(spark, data_dir))


# ------------------------------------------------------------------ descriptive statistics


def item_popularity_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated movies with title, count and mean."""
    return stats.item_popularity(valid_ratings(spark, data_dir), read_movies(spark, data_dir))


def genre_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per genre, each rating counted once per genre of its movie."""
    return stats.genre_means(valid_ratings(spark, data_dir), read_movies(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rating value occurs, off-scale values included."""
    return stats.rating_distribution(read_ratings(spark, data_dir))


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct raters and mean rating per UTC calendar month."""
    return stats.monthly_volume(valid_ratings(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: ratings, distinct movies, mean rating, first and last time."""
    return stats.user_activity(valid_ratings(spark, data_dir))


def top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest raters and their share of the log."""
    return stats.top_raters(read_ratings(spark, data_dir))


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters per movie from an HLL sketch per movie."""
    return approx.distinct_raters(valid_ratings(spark, data_dir))


def approx_rating_quantiles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per genre."""
    return approx.genre_quantiles(valid_ratings(spark, data_dir), read_movies(spark, data_dir))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that draw at least 1% of all ratings, from one aggregation pass."""
    return approx.heavy_items(valid_ratings(spark, data_dir))


# ------------------------------------------------------------------ feed and corrections


def classified_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct feed line labelled skip, valid or reject, with parsed values."""
    return feed.classify_feed_lines(read_rating_feed(spark, data_dir))


def append_load(df: DataFrame, path: str, load_id: str) -> DataFrame:
    """Add df to a table as the load ``load_id``; loading the same input again replaces that load."""
    tagged = df.withColumn("load_id", F.lit(load_id))
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(path))
    back = df.sparkSession.read.schema(tagged.schema).parquet(path)
    return back.filter(F.col("load_id") == load_id).drop("load_id")


def load_key(data_dir: str, table: str) -> str:
    """The load of a table is named by its path, so a table that has grown replaces its earlier load."""
    return fingerprint(table_path(data_dir, table))


def ingest_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed lines appended to the typed feed table; rejects appended to the quarantine table."""
    classified = classified_feed(spark, data_dir).persist()
    load = load_key(data_dir, "rating_feed")
    append_load(feed.rejected_rows(classified), workspace(spark, "tables", "feed_quarantine"), load)
    typed = append_load(feed.valid_rows(classified), workspace(spark, "tables", "feed_ratings"), load)
    classified.unpersist()
    return typed.select("file_name", "line_no", "user_id", "item_id", "rating", "ts")


def rating_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that fail validation, with the first failed check."""
    return feed.rejected_rows(classified_feed(spark, data_dir))


def valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the valid feed lines."""
    return feed.valid_rows(classified_feed(spark, data_dir))


def ratings_upsert_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log with the valid feed merged in: one current row per pair."""
    merged = merge.upsert_ratings(valid_ratings(spark, data_dir), valid_feed(spark, data_dir))
    return write_table(merged, job_dir(spark, data_dir, "ratings_merged"))


def feed_overlap_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed ratings counted as exact copies, re-ratings or new pairs of the log."""
    tagged = merge.classify_against_log(valid_feed(spark, data_dir).select(*RATING_COLUMNS),
                                        valid_ratings(spark, data_dir))
    counts = tagged.groupBy("kind").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                                        F.count_distinct("user_id", "item_id").cast("bigint").alias("n_pairs"))
    kinds = spark.createDataFrame([("copy",), ("re_rating",), ("new_pair",)], "kind STRING")
    return kinds.join(counts, ["kind"], "left").select(
        "kind", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"))


def classified_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct correction line labelled skip, valid or reject, with parsed fields."""
    return catalog.classify_catalog_lines(read_catalog_updates(spark, data_dir))


def parse_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed correction rows; lines that fail to parse go to the catalogue quarantine table."""
    classified = classified_catalog(spark, data_dir).persist()
    load = load_key(data_dir, "catalog_updates")
    append_load(catalog.rejected_lines(classified), workspace(spark, "tables", "catalog_quarantine"), load)
    parsed = append_load(catalog.parsed_movies(classified), workspace(spark, "tables", "catalog_corrections"), load)
    classified.unpersist()
    return parsed.select("file_name", "line_no", "item_id", "title", "genres")


def parsed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed correction rows, without writing the load tables."""
    return catalog.parsed_movies(classified_catalog(spark, data_dir))


def catalog_update_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction lines that fail to parse, with the reason."""
    return catalog.rejected_lines(classified_catalog(spark, data_dir))


def corrected_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with the newest correction of each movie applied."""
    return merge.upsert_catalogue(read_movies(spark, data_dir), parsed_corrections(spark, data_dir))


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with corrections applied, written and read back."""
    return write_table(corrected_catalogue(spark, data_dir), job_dir(spark, data_dir, "catalogue_merged"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the usable log refers to catalogued movies, before and after corrections."""
    valid = valid_ratings(spark, data_dir)
    parts = []
    for name, cat in (("current", read_movies(spark, data_dir)), ("updated", corrected_catalogue(spark, data_dir))):
        ids = cat.select("item_id").distinct().withColumn("_known", F.lit(True))
        tagged = valid.select("item_id").join(ids, ["item_id"], "left")
        known = F.col("_known").isNotNull()
        parts.append(tagged.agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count(F.when(known, 1)).cast("bigint").alias("n_known"),
            F.count_distinct(F.when(~known, F.col("item_id"))).cast("bigint").alias("n_unknown_items"),
        ).select(F.lit(name).alias("catalog"), "*"))
    return _union(parts)


# ------------------------------------------------------------------ exports


def ratings_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log exported as headed CSV and read back with its declared schema."""
    path = job_dir(spark, data_dir, "ratings_csv")
    csv_io.export_ratings_csv(read_ratings(spark, data_dir), path)
    return csv_io.read_ratings_csv(spark, path)


def movies_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue exported as quoted CSV and read back intact."""
    path = job_dir(spark, data_dir, "movies_csv")
    csv_io.export_movies_csv(read_movies(spark, data_dir), path)
    return csv_io.read_movies_csv(spark, path)


def ratings_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable log written partitioned by UTC year; rows per year read back."""
    path = job_dir(spark, data_dir, "ratings_by_year")
    written = csv_io.export_by_year(valid_ratings(spark, data_dir), path)
    return written.groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))

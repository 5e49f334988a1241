"""Run every job over a small hand-built data folder, including odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from reelscope.plans import jobs
from tests.conftest import ratings_df

# Made-up tables: a few users and movies, repeated rows, nulls, off-scale values.
RATINGS = [(1, 10, 5.0, 100), (2, 10, 3.0, 100), (1, 20, 3.5, 200), (2, 20, 4.0, 300), (3, 10, 1.0, 300),
           (1, 30, 4.5, 400), (4, 20, 5.0, 500), (2, 40, 5.0, 600), (3, 30, 2.0, 700), (5, 10, 4.0, 800),
           (1, 10, 5.0, 100), (6, None, 4.0, 900), (6, 10, None, 901), (7, 10, 3.0, None), (8, 50, 45.0, 0)]
MOVIES = [(10, "Vow, The (1981)", "Drama|Crime"), (20, '"Salt" (2001)', "Comedy"), (30, " c (1990) ", ""),
          (50, "d", None), (60, "e (2000)", "drama|Drama|Drama")]
UPDATES = ["movieId,title,genres", '70,"New, Film (2017)",War', "10,Vow (1981),Drama", '11,"open,x', ""]
FEED = ["userId,movieId,rating,timestamp", "1,70,4.0,1483300000", " 9, 10 ,2.5 , 1483300001", "x,1,2,3",
        "1,10,5.0,100"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tiny"))
    spark.createDataFrame(RATINGS, "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT") \
        .write.parquet(os.path.join(root, "ratings.parquet"))
    spark.createDataFrame(MOVIES, "item_id BIGINT, title STRING, genres STRING") \
        .write.parquet(os.path.join(root, "movies.parquet"))
    for name, lines in (("catalog_updates", UPDATES), ("rating_feed", FEED)):
        spark.createDataFrame([("f-1.csv", i + 1, line) for i, line in enumerate(lines)],
                              "file_name STRING, line_no BIGINT, line STRING") \
            .write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


FAST_JOBS = ["rating_count", "distinct_ratings", "latest_ratings", "temporal_splits", "split_fractions",
             "split_cutoffs", "train_prefix", "test_remainder", "split_boundary", "chronological_order",
             "preview_rows", "scorable_test_rows", "cold_start_by_ratio", "mean_baseline_metrics",
             "movie_genres", "catalog_genre_counts", "item_mean_ratings", "top_rated_items", "top_item_details",
             "catalog_quality_report", "ratings_quality_report", "item_popularity_top", "genre_mean_ratings",
             "rating_distribution", "monthly_rating_volume", "user_activity_summary", "top_raters",
             "approx_distinct_raters_per_item", "approx_rating_quantiles_per_genre", "approx_split_boundary",
             "approx_heavy_items", "ingest_rating_feed", "rating_feed_rejects", "ratings_upsert_from_feed",
             "feed_overlap_with_log", "parse_catalog_updates", "catalog_update_rejects", "catalog_upsert",
             "catalog_coverage", "ratings_csv_round_trip", "movies_csv_round_trip", "ratings_partitioned_export"]


@pytest.mark.parametrize("name", FAST_JOBS)
def test_job_runs(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    df.collect()


def test_counts_and_round_trips(spark, folder):
    (c,) = jobs.rating_count(spark, folder).collect()
    assert (c.n_rows, c.n_valid, c.n_distinct_valid) == (15, 12, 11)
    back = sorted(map(tuple, jobs.movies_csv_round_trip(spark, folder).collect()))
    assert back == sorted(MOVIES)
    coverage = {r.catalog: (r.n_known, r.n_unknown_items) for r in jobs.catalog_coverage(spark, folder).collect()}
    assert coverage == {"current": (11, 1), "updated": (11, 1)}


def test_loads_are_idempotent(spark, folder):
    first = sorted(map(tuple, jobs.ingest_rating_feed(spark, folder).collect()))
    again = sorted(map(tuple, jobs.ingest_rating_feed(spark, folder).collect()))
    assert first == again and len(first) == 3
    parsed = jobs.parse_catalog_updates(spark, folder)
    assert sorted(r.item_id for r in parsed.collect()) == [10, 70]
    assert [r.reason for r in jobs.catalog_update_rejects(spark, folder).collect()] == ["unterminated_quote"]
    merged = {r.item_id: r.title for r in jobs.catalog_upsert(spark, folder).collect()}
    assert merged[70] == "New, Film (2017)" and merged[10] == "Vow (1981)" and merged[60] == "e (2000)"
    upserted = {(r.user_id, r.item_id): r.rating for r in jobs.ratings_upsert_from_feed(spark, folder).collect()}
    assert upserted[(1, 70)] == 4.0 and upserted[(9, 10)] == 2.5 and upserted[(1, 10)] == 5.0
    assert jobs.ratings_upsert_from_feed(spark, folder).filter(F.col("user_id") == 1).count() == 4


def test_grid_resumes_without_refitting(spark, folder, monkeypatch):
    from reelscope.operators import factorization as fz
    from reelscope.plans.study import ModelConfig, Study

    first = Study(spark, folder, configs=(ModelConfig("rank10", 10),))
    assert first.grid().count() == 3
    fitted = []
    real_fit = fz.fit_factors

    def counting_fit(train, rank=10, **kw):
        fitted.append(rank)
        return real_fit(train, rank=rank, **kw)

    monkeypatch.setattr(fz, "fit_factors", counting_fit)
    resumed = Study(spark, folder)
    rows = resumed.grid().collect()
    assert len(rows) == 6 and fitted == [25, 25, 25]
    for r in rows:
        if r.n_scored:
            assert r.mae <= r.rmse + 1e-12


def test_kept_results_follow_settings_and_input(spark, folder, tmp_path):
    import shutil

    from reelscope.plans.study import ModelConfig, Study

    copy = str(tmp_path / "copy")
    shutil.copytree(folder, copy)
    short, long = (Study(spark, copy, configs=(ModelConfig("rank10", 10, max_iter=i),)) for i in (1, 10))
    assert short.config("rank10").key != long.config("rank10").key
    assert Study.of(spark, copy).root == Study.of(spark, copy).root
    before = Study.of(spark, copy).root
    ratings_df(spark, [(99, 10, 3.0, 5)]).write.mode("append").parquet(os.path.join(copy, "ratings.parquet"))
    assert Study.of(spark, copy).root != before


def test_headline_at_another_ratio_fits_one_model(spark, sf_small, tmp_path, monkeypatch):
    import shutil

    from reelscope.operators import factorization as fz

    fitted, real_fit = [], fz.fit_factors
    monkeypatch.setattr(fz, "fit_factors", lambda *a, **kw: fitted.append(kw["rank"]) or real_fit(*a, **kw))
    # A new copy, for which no earlier run has kept a model.
    for table in ("ratings", "movies"):
        shutil.copy(os.path.join(sf_small, f"{table}.parquet"), tmp_path)
    ranked = jobs.headline_profile(spark, str(tmp_path), 0.7).collect()
    assert fitted == [25] and ranked and {r.train_ratio for r in ranked} == {0.7}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT") \
        .write.parquet(os.path.join(root, "ratings.parquet"))
    spark.createDataFrame([], "item_id BIGINT, title STRING, genres STRING") \
        .write.parquet(os.path.join(root, "movies.parquet"))
    for name in ("catalog_updates", "rating_feed"):
        spark.createDataFrame([], "file_name STRING, line_no BIGINT, line STRING") \
            .write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", ["rating_count", "temporal_splits", "split_fractions", "split_cutoffs",
                                  "split_boundary", "chronological_order", "ratings_quality_report",
                                  "ingest_rating_feed", "parse_catalog_updates", "catalog_upsert",
                                  "ratings_upsert_from_feed", "mean_baseline_metrics", "top_raters"])
def test_jobs_accept_an_empty_log(spark, empty_folder, name):
    rows = getattr(jobs, name)(spark, empty_folder).collect()
    if name == "rating_count":
        assert [tuple(r) for r in rows] == [(0, 0, 0)]
    if name == "split_boundary":
        assert all(r.boundary_ts is None and r.n_train_at_boundary is None for r in rows)


def test_study_runs_with_fewer_users_than_clusters(spark, folder):
    segs = jobs.user_segments(spark, folder).collect()
    for ratio in {r.train_ratio for r in segs}:
        sizes = [r.n_users for r in sorted((r for r in segs if r.train_ratio == ratio), key=lambda r: r.size_rank)]
        assert sizes == sorted(sizes, reverse=True) and len(sizes) <= 5
    report = jobs.rating_study_report(spark, folder).collect()
    assert {r.section for r in report} >= {"split", "error", "segment"}


def test_command_line_headline(spark, folder, tmp_path):
    from reelscope.__main__ import main
    out = str(tmp_path / "headline")
    main([folder, "--out", out])
    ranked = spark.read.parquet(out).orderBy("genre_rank").collect()
    assert all(r.train_ratio == 0.8 for r in ranked)
    assert [r.genre_rank for r in ranked] == list(range(1, len(ranked) + 1))

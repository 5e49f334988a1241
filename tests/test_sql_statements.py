"""Compare jobs with their plain-SQL statements (DuckDB) on the small and odd tables."""

import pytest

from reelscope.plans import jobs
from reelscope.plans.statements import sql_statements
from tests.conftest import rows

CHECKED = ["rating_count", "distinct_ratings", "latest_ratings", "temporal_splits", "split_fractions",
           "split_cutoffs", "train_prefix", "test_remainder", "split_boundary", "chronological_order",
           "preview_rows", "scorable_test_rows", "cold_start_by_ratio", "mean_baseline_metrics", "movie_genres",
           "catalog_genre_counts", "item_mean_ratings", "top_rated_items", "top_item_details",
           "item_popularity_top", "genre_mean_ratings", "rating_distribution", "monthly_rating_volume",
           "user_activity_summary", "top_raters", "ratings_partitioned_export", "ratings_quality_report",
           "catalog_quality_report", "ingest_rating_feed", "rating_feed_rejects", "ratings_upsert_from_feed",
           "feed_overlap_with_log", "ratings_csv_round_trip", "movies_csv_round_trip"]


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_statement(spark, sql_folder, name):
    path, con = sql_folder
    df = getattr(jobs, name)(spark, path)
    expected = con.execute(sql_statements()[name])
    cols = [d[0] for d in expected.description]
    assert df.columns == cols
    assert rows(df.collect()) == rows(expected.fetchall())

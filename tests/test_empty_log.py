"""Jobs over a log without ratings."""

import os

import pytest

from reelscope.plans import insight_jobs, jobs
from reelscope.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


@pytest.mark.parametrize("job", [
    jobs.approx_split_boundary, jobs.als_fit_rank25, jobs.user_segments, jobs.segment_genre_profile,
    insight_jobs.rating_history_features, insight_jobs.rating_sessions, insight_jobs.rating_shifts,
    insight_jobs.similar_accounts, insight_jobs.duplicate_movies, insight_jobs.liked_next,
    insight_jobs.movie_audience_groups, insight_jobs.segment_member_profile, insight_jobs.nightly_recommendations])
def test_no_ratings_give_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0


def test_no_ratings_give_null_errors(spark, empty_folder):
    for job, n in ((jobs.als_evaluation_grid, "n_scored"), (insight_jobs.offset_baseline_metrics, "n_scored"),
                   (insight_jobs.rank25_gain_confidence, "n_users"), (insight_jobs.predict_every_test_rating, "n_rows")):
        found = [r.asDict() for r in job(spark, empty_folder).collect()]
        keys = {"config", "train_ratio", "metric", "test_group", n}
        assert found and all(r[n] == 0 and all(r[c] is None for c in r if c not in keys) for r in found)

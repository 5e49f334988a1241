"""Rating history, offsets and resampling: against SQL and numpy, learned parts by the laws they must keep."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.operators import history
from reelscope.operators.offsets import fit_offsets
from reelscope.plans import insight_jobs, insight_statements, jobs
from reelscope.plans.study import Study
from tests.conftest import ratings_df, rows


@pytest.mark.parametrize("name", ["rating_history_features", "rating_sessions", "rating_shifts"])
def test_job_matches_statement(spark, sql_folder, name):
    path, con = sql_folder
    found = getattr(insight_jobs, name)(spark, path)
    expected = con.execute(getattr(insight_statements, name.upper()))
    assert found.columns == [d[0] for d in expected.description]
    got = rows(found.collect())
    assert got and got == rows(expected.fetchall())


def test_sittings_last_over_days(spark):
    day = history.SECONDS_PER_DAY
    # One long sitting over three days, a pause just too long, and equal seconds.
    ts = [*range(0, 3 * day, 1800), 3 * day + 1, 3 * day + 1, -5 * day]
    found = history.sittings(ratings_df(spark, [(1, i % 7, 3.0, t) for i, t in enumerate(ts)])).collect()
    assert sorted(r.start_ts for r in found) == [-5 * day, 0, 3 * day + 1]
    assert {r.start_ts: (r.end_ts, r.n_ratings, r.n_items) for r in found}[0] == (3 * day - 1800, 144, 7)


def test_offsets_solve_their_equations(spark):
    rng = np.random.default_rng(0)
    users, items = rng.integers(0, 30, 400), rng.integers(100, 140, 400)
    users[:120] = 1
    ratings = rng.integers(1, 11, 400) / 2
    train = ratings_df(spark, [(int(u), int(i), float(r), n) for n, (u, i, r) in enumerate(zip(users, items, ratings))])
    fitted = fit_offsets(train)
    a = np.zeros((400, 170))
    a[np.arange(400), users] = 1
    a[np.arange(400), 30 + items - 100] = 1
    want = np.linalg.solve(a.T @ a + 5 * np.eye(170), a.T @ (ratings - ratings.mean()))
    got = {("u", r.user_id): r.user_offset for r in fitted.users.collect()}
    got |= {("i", r.item_id): r.item_offset for r in fitted.items.collect()}
    assert all(abs(got["u", int(u)] - want[u]) < 1e-8 for u in set(users))
    assert all(abs(got["i", int(i)] - want[30 + i - 100]) < 1e-8 for i in set(items))
    assert fitted.predict(ratings_df(spark, [(999, 999, 1.0, 0)])).first().prediction == pytest.approx(ratings.mean())


def test_offsets_of_an_empty_log(spark):
    fitted = fit_offsets(ratings_df(spark, []))
    assert fitted.mean is None and fitted.users.count() == fitted.items.count() == 0


def test_learned_insights_keep_their_laws(spark, sf_small):
    study = Study.of(spark, sf_small)
    baseline = {r.train_ratio: r for r in jobs.mean_baseline_metrics(spark, sf_small).collect()}
    for r in insight_jobs.offset_baseline_metrics(spark, sf_small).collect():
        assert r.n_scored == baseline[r.train_ratio].n_scored and r.mae <= r.rmse < baseline[r.train_ratio].rmse

    grid = {(r.config, r.train_ratio): r for r in study.grid().collect()}
    gains = insight_jobs.rank25_gain_confidence(spark, sf_small).collect()
    assert len(gains) == 6
    for r in gains:
        want = grid["rank10", r.train_ratio][r.metric] - grid["rank25", r.train_ratio][r.metric]
        assert abs(r.gain - want) < 1e-6 and r.low <= r.high and r.better == (r.low > 0)

    groups = {r.test_group: r for r in insight_jobs.predict_every_test_rating(spark, sf_small).collect()}
    assert sum(r.n_rows for r in groups.values()) == study.test(0.8).count()
    assert groups["both_known"].rmse <= 1.02 * groups["both_known"].rmse_factors
    error = lambda c: sum(r.n_rows * r[c] ** 2 for r in groups.values() if r.n_rows)
    assert error("rmse") < error("rmse_mean")


def test_segment_members_add_up(spark, sf_small):
    sizes = {r.size_rank: r.n_users for r in jobs.user_segments(spark, sf_small).filter("train_ratio = 0.8").collect()}
    found = insight_jobs.segment_member_profile(spark, sf_small)
    for r in found.groupBy("size_rank", "attribute").agg(F.sum("n_users").alias("n"), F.sum("share").alias("share")).collect():
        assert r.n == sizes[r.size_rank] and r.share == pytest.approx(1)
    assert found.select("attribute").distinct().count() == 3 and found.filter("lift <= 0").count() == 0


def test_nightly_lists(spark, sf_small):
    lists = insight_jobs.nightly_recommendations(spark, sf_small)
    log = jobs.ratings_upsert_from_feed(spark, sf_small).select("user_id", "item_id")
    assert lists.join(log, ["user_id", "item_id"], "left_semi").count() == 0
    assert lists.groupBy("user_id", "item_id").count().filter("count > 1").count() == 0
    by_source = {r.source: r for r in lists.groupBy("source").agg(
        F.count_distinct("user_id").alias("n"), F.max("rank").alias("last")).collect()}
    assert by_source["model"].n == log.select("user_id").distinct().count() and by_source["popular"].last == 10

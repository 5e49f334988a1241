import time

import numpy as np
from pyspark.sql import functions as F

from reelscope.functions.metrics import regression_metrics
from reelscope.operators import factorization as fz
from reelscope.operators import splits
from reelscope.plans import study
from tests.conftest import ratings_df


def numpy_als(rows, init_items, rank, reg, sweeps):
    users = sorted({r[0] for r in rows})
    items = sorted({r[1] for r in rows})
    y = {i: np.array(init_items[i], dtype=float) for i in items}
    x = {}
    for _ in range(sweeps):
        for u in users:
            obs = [(r[1], r[2]) for r in rows if r[0] == u]
            a = sum(np.outer(y[i], y[i]) for i, _ in obs) + reg * len(obs) * np.eye(rank)
            b = sum(r * y[i] for i, r in obs)
            x[u] = np.linalg.solve(a, b)
        for i in items:
            obs = [(r[0], r[2]) for r in rows if r[1] == i]
            a = sum(np.outer(x[u], x[u]) for u, _ in obs) + reg * len(obs) * np.eye(rank)
            b = sum(r * x[u] for u, r in obs)
            y[i] = np.linalg.solve(a, b)
    return x, y


def test_alternating_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(2)
    rows = [(int(rng.integers(0, 12)), int(rng.integers(0, 9)), float(rng.integers(1, 11)) / 2, 0) for _ in range(150)]
    rows += rows[:10]
    rank = 3
    init = {i: [float(v) for v in rng.normal(size=rank)] for i in range(9)}
    init_df = spark.createDataFrame([(i, v) for i, v in init.items()], "id BIGINT, features ARRAY<DOUBLE>")
    users, items = fz.alternating_least_squares(ratings_df(spark, rows), init_df, rank=rank, reg=0.1, sweeps=4)
    ref_x, ref_y = numpy_als(rows, init, rank, 0.1, 4)
    # Salting every key with at least 5 rows must not change the solution.
    s_users, s_items = fz.alternating_least_squares(ratings_df(spark, rows), init_df, rank=rank, reg=0.1,
                                                    sweeps=4, n_parts=50)
    salted_x = {r.id: np.array(r.features) for r in s_users.collect()}
    salted_y = {r.id: np.array(r.features) for r in s_items.collect()}
    got_x = {r.id: np.array(r.features) for r in users.collect()}
    got_y = {r.id: np.array(r.features) for r in items.collect()}
    assert set(got_x) == set(ref_x) and set(got_y) == set(ref_y)
    for u in ref_x:
        assert np.allclose(got_x[u], ref_x[u], atol=1e-8)
    for i in ref_y:
        assert np.allclose(got_y[i], ref_y[i], atol=1e-8)
        assert np.allclose(salted_y[i], ref_y[i], atol=1e-8)
    for u in ref_x:
        assert np.allclose(salted_x[u], ref_x[u], atol=1e-8)


def planted_ratings(spark):
    # Made-up taste: 5.0 when user and item parity agree, 1.0 otherwise.
    rng = np.random.default_rng(0)
    pairs = [(u, i) for u in range(60) for i in range(40)]
    order = rng.permutation(len(pairs))
    rows = [(u, i, 5.0 if u % 2 == i % 2 else 1.0, int(order[k])) for k, (u, i) in enumerate(pairs)]
    return ratings_df(spark, rows)


def test_als_learns_planted_taste(spark):
    df = planted_ratings(spark)
    (cut,) = splits.locate_cuts(df, [0.8])
    train, test = splits.train_set(df, cut), splits.test_set(df, cut)
    model = fz.fit_als(train, rank=10, max_iter=10, reg=0.1)
    rows = splits.scorable(test, train)
    pred = fz.predict(model, rows)
    (m,) = regression_metrics(pred).collect()
    mean = train.agg(F.avg("rating")).first()[0]
    (b,) = regression_metrics(rows.withColumn("prediction", F.lit(mean))).collect()
    assert m.n_scored == rows.count() > 0
    assert m.rmse < 0.5 * b.rmse
    factors = fz.factor_table(model)
    n_users = train.select("user_id").distinct().count()
    assert factors.filter("side = 'user'").count() == n_users
    assert all(len(r.features) == 10 for r in factors.collect())


def test_shuffle_files_do_not_pile_up_over_iterations(spark):
    df = planted_ratings(spark).persist()
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def names():
        return set(files.getAllFiles().mkString(" ").split())

    def left_behind(iterations):
        before = names()
        model = fz.fit_als(df, rank=4, max_iter=iterations, blocks=4)
        time.sleep(3)  # Files are deleted in the background.
        assert model.userFactors.count() == 60
        return len(names() - before)

    assert left_behind(10) <= left_behind(2) + 30
    df.unpersist()


def test_shuffle_files_of_a_kept_model_are_gone_after_the_next_fit(spark, scratch):
    df = planted_ratings(spark)
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def fit(name):
        model = study.kept_model(df, study.ModelConfig(name, 4, max_iter=2), f"{scratch}/{name}")
        assert model.users.count() == 60
        time.sleep(3)  # Files are deleted in the background.
        return {f for f in files.getAllFiles().mkString(" ").split() if "shuffle_" in f}

    before = fit("first")
    assert not before & fit("second")


def test_a_large_fit_leaves_no_shuffle_files(spark, scratch, monkeypatch):
    df = planted_ratings(spark)
    monkeypatch.setattr(study, "LARGE_LOG", 1)
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = lambda: {f for f in files.getAllFiles().mkString(" ").split() if "shuffle_" in f}
    before = names()
    study.kept_model(df, study.ModelConfig("large", 4, max_iter=2), f"{scratch}/large")
    time.sleep(3)  # Files are deleted in the background.
    assert not names() - before


def test_fits_over_a_large_log_run_in_turn(spark, sf_small, monkeypatch):
    fits = study.Study(spark, sf_small)
    assert fits.fits_at_once() == study.FIT_PARALLELISM
    monkeypatch.setattr(study, "LARGE_LOG", fits.n_valid())
    assert fits.fits_at_once() == 1


def test_fitted_factors_learn_planted_taste(spark):
    df = planted_ratings(spark)
    (cut,) = splits.locate_cuts(df, [0.8])
    train, test = splits.train_set(df, cut), splits.test_set(df, cut)
    model = fz.fit_factors(train, rank=10, max_iter=10)
    rows = splits.scorable(test, train)
    (m,) = regression_metrics(fz.predict_with(model, rows)).collect()
    mean = train.agg(F.avg("rating")).first()[0]
    (b,) = regression_metrics(rows.withColumn("prediction", F.lit(mean))).collect()
    assert m.rmse < 0.5 * b.rmse
    assert model.users.count() == train.select("user_id").distinct().count()


def test_table_scoring_matches_model_transform(spark):
    df = planted_ratings(spark)
    (cut,) = splits.locate_cuts(df, [0.8])
    train, test = splits.train_set(df, cut), splits.test_set(df, cut)
    model = fz.fit_als(train, rank=4, max_iter=3)
    rows = splits.scorable(test, train)
    ours = {(r.user_id, r.item_id): r.prediction for r in fz.predict(model, rows).collect()}
    theirs = model.transform(rows.select(F.col("user_id").cast("int"), F.col("item_id").cast("int"), "rating"))
    for r in theirs.collect():
        assert abs(ours[(r.user_id, r.item_id)] - r.prediction) < 1e-4


def test_mllib_user_factors_solve_weighted_normal_equations(spark):
    df = planted_ratings(spark)
    model = fz.fit_als(df, rank=4, max_iter=5, reg=0.1)
    users = {r.id: np.array(r.features, dtype=float) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=float) for r in model.itemFactors.collect()}
    rows = df.collect()
    for u in list(users)[:10]:
        obs = [(r.item_id, r.rating) for r in rows if r.user_id == u]
        a = sum(np.outer(items[i], items[i]) for i, _ in obs) + 0.1 * len(obs) * np.eye(4)
        b = sum(r * items[i] for i, r in obs)
        assert np.allclose(a @ users[u], b, atol=1e-3 * max(1.0, np.abs(b).max()))


def test_metrics_match_regression_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    rng = np.random.default_rng(5)
    data = [(float(a), float(b)) for a, b in zip(rng.normal(3, 1, 200), rng.normal(3, 1, 200))]
    df = spark.createDataFrame(data, "rating DOUBLE, prediction DOUBLE")
    (m,) = regression_metrics(df).collect()
    for name in ("rmse", "mse", "mae"):
        ev = RegressionEvaluator(metricName=name, labelCol="rating", predictionCol="prediction")
        assert abs(ev.evaluate(df) - getattr(m, name)) < 1e-9

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelscope.operators import splits
from tests.conftest import ratings_df

# The small exact case: ten ratings, two ties on ts=100 and ts=300.
SMALL = [(1, 10, 5.0, 100), (2, 10, 3.0, 100), (1, 20, 3.5, 200), (2, 20, 4.0, 300), (3, 10, 1.0, 300),
         (1, 30, 4.5, 400), (4, 20, 5.0, 500), (2, 40, 5.0, 600), (3, 30, 2.0, 700), (5, 10, 4.0, 800)]


def brute_force(rows, ratio):
    ordered = sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2]))
    k = int(math.floor(len(rows) * ratio))
    train = ordered[:k]
    test = sorted(set(ordered[k:]) - set(train))
    return sorted(train), test


def run_split(spark, rows, ratio, **kw):
    df = ratings_df(spark, rows)
    (cut,) = splits.locate_cuts(df, [ratio], **kw)
    train = sorted(tuple(r) for r in splits.train_set(df, cut).collect())
    test = sorted(tuple(r) for r in splits.test_set(df, cut).collect())
    return cut, train, test


def test_small_fixture_cuts_inside_a_timestamp(spark):
    cut, train, test = run_split(spark, SMALL, 0.4)
    assert len(train) == 4
    assert (2, 20, 4.0, 300) in train and (3, 10, 1.0, 300) in test
    assert cut.boundary_ts == 300
    for ratio in (0.6, 0.8):
        _, train, test = run_split(spark, SMALL, ratio)
        assert (train, test) == brute_force(SMALL, ratio)


def test_repeated_rows_straddling_the_cut(spark):
    a, b = (1, 1, 4.0, 10), (1, 2, 3.0, 20)
    _, train, test = run_split(spark, [a, a, a, b, b], 0.4)
    assert train == [a, a]
    assert test == [b]


def test_truncation_uses_double_arithmetic(spark):
    rows = [(u, 1, 3.0, u) for u in range(100)]
    _, train, _ = run_split(spark, rows, 0.29)
    assert len(train) == 28 == splits.train_size(100, 0.29)


def test_histogram_refinement_matches_collecting(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 9), rng.randint(1, 5), rng.choice([1.0, 2.5, 4.0]), rng.randint(0, 40))
            for _ in range(300)]
    rows += [rows[0]] * 20
    for ratio in (0.1, 0.5, 0.77, 0.99):
        _, train, test = run_split(spark, rows, ratio, buckets=3, collect_limit=2)
        assert (train, test) == brute_force(rows, ratio)


def test_nested_training_sets_and_time_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 20), rng.randint(1, 30), rng.choice([0.5, 3.0, 5.0]), rng.randint(0, 500))
            for _ in range(400)]
    df = ratings_df(spark, rows)
    cuts = splits.locate_cuts(df, (0.4, 0.6, 0.8), buckets=8, collect_limit=10)
    labelled = splits.labelled_splits(df, cuts)
    t4 = splits.subset(labelled, 0.4, "train").collect()
    t6 = splits.subset(labelled, 0.6, "train").collect()
    remaining = list(t6)
    for r in t4:
        remaining.remove(r)
    latest_train = splits.subset(labelled, 0.8, "train").agg(F.max("ts")).first()[0]
    earliest_test = splits.subset(labelled, 0.8, "test").agg(F.min("ts")).first()[0]
    assert latest_train <= earliest_test


def test_repartitioning_changes_nothing(spark):
    rows = [(u % 7, u % 11, float(u % 5), u // 3) for u in range(200)]
    df = ratings_df(spark, rows)
    one = splits.locate_cuts(df.repartition(1), [0.6])[0]
    many = splits.locate_cuts(df.repartition(13), [0.6])[0]
    assert (one.key, one.n_before, one.n_copies) == (many.key, many.n_before, many.n_copies)


row_strategy = st.tuples(st.integers(0, 6), st.integers(0, 6), st.sampled_from([0.5, 1.0, 4.5, 10.0]),
                         st.integers(-3, 12))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row_strategy, min_size=1, max_size=60), ratio=st.sampled_from([0.1, 0.4, 0.6, 0.8, 0.95]))
def test_split_equals_sort_limit_subtract(spark, rows, ratio):
    _, train, test = run_split(spark, rows, ratio, buckets=2, collect_limit=3)
    assert (train, test) == brute_force(rows, ratio)


def test_chronological_order_numbers_rows(spark):
    rng = random.Random(11)
    rows = [(rng.randint(1, 5), rng.randint(1, 5), 3.0, rng.randint(0, 20)) for _ in range(150)]
    got = sorted(tuple(r) for r in splits.chronological_order(ratings_df(spark, rows), partitions=5).collect())
    expected = sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1:] for g in got] == expected


def test_split_boundary_and_fractions(spark):
    df = ratings_df(spark, SMALL)
    cuts = splits.locate_cuts(df, (0.4, 0.6, 0.8))
    labelled = splits.labelled_splits(df, cuts)
    bounds = {r["train_ratio"]: r for r in splits.split_boundary(labelled, cuts).collect()}
    assert bounds[0.4]["boundary_ts"] == 300
    assert (bounds[0.4]["n_train_at_boundary"], bounds[0.4]["n_test_at_boundary"]) == (1, 1)
    fr = {(r["train_ratio"], r["subset"]): r["n_rows"] for r in splits.split_fractions(labelled, 10).collect()}
    assert fr[(0.4, "train")] == 4 and fr[(0.6, "train")] == 6 and fr[(0.8, "train")] == 8


def test_scorable_rows_need_known_user_and_item(spark):
    df = ratings_df(spark, SMALL)
    for ratio in (0.6, 0.8):
        (cut,) = splits.locate_cuts(df, [ratio])
        rows = splits.scorable(splits.test_set(df, cut), splits.train_set(df, cut)).collect()
        assert [(r.user_id, r.item_id) for r in rows] == [(3, 30)]


def test_split_plan_has_no_single_task_step_or_python(spark, sf_small):
    from reelscope.sources.tables import read_ratings, usable_ratings
    valid = usable_ratings(read_ratings(spark, sf_small))
    labelled = splits.labelled_splits(valid, splits.locate_cuts(valid))
    labelled.write.format("noop").mode("overwrite").save()
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_written_splits_equal_the_labelled_ones_and_are_never_sorted(spark, scratch, monkeypatch):
    plans = []
    write = splits.write_table
    monkeypatch.setattr(splits, "write_table", lambda df, path: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or write(df, path))
    rng = random.Random(3)
    log = [(rng.randint(1, 9), rng.randint(1, 5), rng.choice([1.0, 2.5, 4.0]), rng.randint(0, 40)) for _ in range(200)]
    for rows in (log + log[:30], SMALL[:2], []):
        df = ratings_df(spark, rows)
        cuts = splits.locate_cuts(df, (0.4, 0.6, 0.8))
        path = f"{scratch}/{len(rows)}"
        splits.write_splits(df, cuts, path)
        labelled = splits.labelled_splits(df, cuts)
        assert sorted(splits.read_splits(spark, path).collect()) == sorted(labelled.collect())
    assert len(plans) == 18 and not any("Sort " in plan for plan in plans)

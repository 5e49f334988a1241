from reelscope.operators import merge
from tests.conftest import movies_df, ratings_df


def test_latest_per_pair_prefers_ts_then_rating(spark):
    rows = [(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 2.0, 20), (1, 2, 5.0, 5), (1, 2, 5.0, 5)]
    got = sorted(tuple(r) for r in merge.latest_per_pair(ratings_df(spark, rows)).collect())
    assert got == [(1, 1, 4.0, 20), (1, 2, 5.0, 5)]


def test_upsert_is_idempotent_and_order_free(spark):
    log = ratings_df(spark, [(1, 1, 3.0, 10), (2, 2, 4.0, 50)])
    feed = ratings_df(spark, [(1, 1, 5.0, 30), (2, 2, 1.0, 40), (3, 3, 2.0, 1)])
    once = merge.upsert_ratings(log, feed)
    twice = merge.upsert_ratings(once, feed)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == [(1, 1, 5.0, 30), (2, 2, 4.0, 50), (3, 3, 2.0, 1)]


def test_catalogue_upsert_newest_wins(spark):
    movies = movies_df(spark, [(1, "Old", None), (2, "Keep", "Drama")])
    fixes = spark.createDataFrame(
        [("b.csv", 2, 1, "Newest", "War"), ("a.csv", 9, 1, "Older", "Comedy"), ("b.csv", 1, 1, "Mid", "X"),
         ("a.csv", 1, 3, "Added", "")],
        "file_name STRING, line_no BIGINT, item_id BIGINT, title STRING, genres STRING")
    got = sorted(tuple(r) for r in merge.upsert_catalogue(movies, fixes).collect())
    assert got == [(1, "Newest", "War"), (2, "Keep", "Drama"), (3, "Added", "")]
    again = merge.upsert_catalogue(merge.upsert_catalogue(movies, fixes), fixes)
    assert sorted(tuple(r) for r in again.collect()) == got


def test_feed_overlap_kinds(spark):
    log = ratings_df(spark, [(1, 1, 3.0, 10)])
    feed = ratings_df(spark, [(1, 1, 3.0, 10), (1, 1, 4.0, 11), (2, 1, 4.0, 11)])
    kinds = sorted((r.user_id, r.rating, r.kind) for r in merge.classify_against_log(feed, log).collect())
    assert kinds == [(1, 3.0, "copy"), (1, 4.0, "re_rating"), (2, 4.0, "new_pair")]

from reelscope.functions.genres import genre_elements
from reelscope.operators import profiles, segments
from tests.conftest import movies_df, ratings_df

TRAIN_80 = [(1, 10, 5.0, 100), (2, 10, 3.0, 100), (1, 20, 3.5, 200), (2, 20, 4.0, 300), (3, 10, 1.0, 300),
            (1, 30, 4.5, 400), (4, 20, 5.0, 500), (2, 40, 5.0, 600)]
ITEMS = [(10, "a", "Drama|Crime"), (20, "b", "Comedy"), (30, "c", "Drama|Sci-Fi"), (50, "d", "War")]
ASSIGN = [(1, 0), (2, 0), (3, 1), (4, 1)]


def test_largest_cluster_profile(spark):
    assignments = spark.createDataFrame(ASSIGN, "user_id BIGINT, cluster_id INT")
    sizes = segments.cluster_sizes(assignments)
    largest = segments.largest_cluster(sizes).collect()
    assert [(r.cluster_id, r.n_users) for r in largest] == [(0, 2)]
    members = assignments.filter("cluster_id = 0").select("user_id")
    ranked = profiles.segment_profile(ratings_df(spark, TRAIN_80), members, movies_df(spark, ITEMS))
    got = [(r.genre_rank, r.genre, r.genre_count) for r in ranked.orderBy("genre_rank").collect()]
    assert got == [(1, "Drama", 2), (2, "Crime", 1), (3, "Sci-Fi", 1)]


def test_item_means_threshold_is_inclusive(spark):
    rows = [(1, 1, 4.0, 1), (2, 1, 4.0, 2), (1, 2, 3.5, 3), (2, 2, 4.0, 4), (1, 3, 5.0, 5)]
    means = profiles.item_means(ratings_df(spark, rows))
    top = sorted(r.item_id for r in profiles.top_rated(means).collect())
    assert top == [1, 3]


def test_genre_values_keep_blanks_case_and_repeats(spark):
    # Made-up catalogue rows covering null, empty, repeated and padded genres.
    movies = movies_df(spark, [(1, "x", None), (2, "y", ""), (3, "z", "Drama|Drama"),
                               (4, "w", "drama| Romance")])
    rows = sorted((r.item_id, r.genre_pos, r.genre) for r in genre_elements(movies).collect())
    assert rows == [(2, 1, ""), (3, 1, "Drama"), (3, 2, "Drama"), (4, 1, "drama"), (4, 2, " Romance")]
    ranking = {r.genre: (r.genre_rank, r.genre_count) for r in profiles.catalogue_genre_ranking(movies).collect()}
    assert ranking["Drama"] == (1, 2)
    assert set(ranking) == {"", "Drama", "drama", " Romance"}
    assert sorted(v[0] for v in ranking.values()) == [1, 2, 3, 4]


def test_top_clusters_order_and_ties(spark):
    sizes = spark.createDataFrame([(3, 5), (1, 5), (2, 7), (4, 1), (5, 2), (6, 2)],
                                  "cluster_id INT, n_users BIGINT")
    top = [(r.size_rank, r.cluster_id, r.n_users) for r in segments.top_clusters(sizes, 5).orderBy("size_rank").collect()]
    assert top == [(1, 2, 7), (2, 1, 5), (3, 3, 5), (4, 5, 2), (5, 6, 2)]


def test_genre_list_is_ordered(spark):
    ranked = spark.createDataFrame([(0.8, 2, "B"), (0.8, 1, "A"), (0.8, 3, "C")],
                                   "train_ratio DOUBLE, genre_rank INT, genre STRING")
    (row,) = profiles.genre_list(ranked, ["train_ratio"]).collect()
    assert row.genres == ["A", "B", "C"]


def test_genre_lift_compares_shares(spark):
    seg = spark.createDataFrame([(0.8, "Drama", 3), (0.8, "War", 1)], "train_ratio DOUBLE, genre STRING, genre_count BIGINT")
    overall = spark.createDataFrame([(0.8, "Drama", 5), (0.8, "War", 1), (0.8, "Comedy", 4)],
                                    "train_ratio DOUBLE, genre STRING, genre_count BIGINT")
    got = {r.genre: (r.segment_share, r.overall_share, r.lift)
           for r in profiles.genre_lift(seg, overall, ["train_ratio"]).collect()}
    assert got["Drama"] == (0.75, 0.5, 1.5)
    assert got["War"] == (0.25, 0.1, 2.5)
    assert "Comedy" not in got

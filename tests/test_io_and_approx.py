import math
import os

from pyspark.sql import functions as F

from reelscope.operators import approx
from reelscope.sources import csv_io
from reelscope.sources.tables import read_ratings, usable_ratings
from tests.conftest import movies_df, ratings_df


def test_movies_csv_round_trip_keeps_odd_values(spark, scratch):
    # Made-up titles with commas, doubled quotes, edge blanks and non-Latin scripts.
    rows = [(1, "Vow, The (1981)", "Drama"), (2, '"Salt" Summer (2017)', None), (3, "  Città di vetro (2015) ", ""),
            (4, "東京物語 (1953)", "Drama| Romance"), (5, "Ωμέγα, \"x\" ,", "(no genre)")]
    path = os.path.join(scratch, "movies")
    csv_io.export_movies_csv(movies_df(spark, rows), path)
    written = [open(os.path.join(path, f), encoding="utf-8").read().splitlines()
               for f in sorted(os.listdir(path)) if f.startswith("part-")]
    assert all(lines[0] == "movieId,title,genres" for lines in written)
    assert sorted(line for lines in written for line in lines[1:]) == [
        '1,"Vow, The (1981)",Drama', '2,"""Salt"" Summer (2017)",', '3,"  Città di vetro (2015) ",""',
        '4,東京物語 (1953),Drama| Romance', '5,"Ωμέγα, ""x"" ,",(no genre)']
    back = sorted(tuple(r) for r in csv_io.read_movies_csv(spark, path).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_ratings_csv_round_trip_keeps_nulls_and_odd_values(spark, scratch):
    rows = [(1, 2, 4.5, 0), (1, None, 3.3, 100), (2, 3, None, 4103389515), (2, 3, 45.0, None), (1, 2, 4.5, 0)]
    path = os.path.join(scratch, "ratings")
    csv_io.export_ratings_csv(ratings_df(spark, rows), path)
    back = [tuple(r) for r in csv_io.read_ratings_csv(spark, path).collect()]
    assert sorted(back, key=str) == sorted(rows, key=str)


def test_partitioned_export_replaces_on_rerun(spark, scratch):
    rows = [(1, 2, 4.5, 0), (1, 3, 3.0, 1483300000), (2, 3, 4.0, 1483300000)]
    path = os.path.join(scratch, "by_year")
    csv_io.export_by_year(ratings_df(spark, rows), path)
    back = csv_io.export_by_year(ratings_df(spark, rows), path)
    counts = {r.year: r.n for r in back.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {1970: 1, 2017: 2}


def test_approximations_stay_within_bounds(spark, sf_medium):
    valid = usable_ratings(read_ratings(spark, sf_medium))
    exact = {r.item_id: r.n for r in valid.groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.item_id: r.n_raters_est for r in approx.distinct_raters(valid).collect()}
    assert set(est) == set(exact)
    for item, n in exact.items():
        if n <= 10:
            assert est[item] == n
        assert abs(est[item] - n) <= 0.1 * n
    n_total = valid.count()
    counts = dict((r.item_id, r.n) for r in valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).collect())
    heavy = {r.item_id: r.n_est for r in approx.heavy_items(valid).collect()}
    for item, n in counts.items():
        if n >= 0.01 * n_total:
            assert item in heavy
        if item in heavy:
            assert n >= 0.009 * n_total and abs(heavy[item] - n) <= 0.001 * n_total
    cuts = approx.split_boundaries(valid).collect()
    ts = sorted(r.ts for r in valid.select("ts").collect())
    for c in cuts:
        k = math.floor(n_total * c.train_ratio)
        assert c.n_before == sum(1 for t in ts if t <= c.cut_ts)
        assert abs(c.n_before - k) <= 0.005 * n_total or ts[k - 1] == c.cut_ts


def test_genre_quantiles_within_rank_error(spark, sf_medium):
    from reelscope.sources.tables import read_movies
    valid = usable_ratings(read_ratings(spark, sf_medium))
    movies = read_movies(spark, sf_medium)
    got = {r.genre: r for r in approx.genre_quantiles(valid, movies).collect()}
    genres = {}
    for m in movies.collect():
        if m.genres is not None:
            genres[m.item_id] = m.genres.split("|")
    values = {}
    for r in valid.select("item_id", "rating").collect():
        for g in genres.get(r.item_id, []):
            values.setdefault(g, []).append(r.rating)
    assert set(got) == set(values)
    for g, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[g].n_ratings == n
        for q, v in ((0.5, got[g].p50), (0.9, got[g].p90)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            # Some rank the value can take lies within 1% of n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approximate_boundaries_with_a_hot_timestamp(spark):
    rows = [(u, u % 17, 3.0, 1000 + u) for u in range(700)] + [(u, 1, 4.0, 1500) for u in range(300)]
    valid = ratings_df(spark, rows)
    ts = sorted(r[3] for r in rows)
    n = len(ts)
    for c in approx.split_boundaries(valid).collect():
        k = math.floor(n * c.train_ratio)
        assert c.n_before == sum(1 for t in ts if t <= c.cut_ts)
        first_reaching = next(t for t in ts if sum(1 for x in ts if x <= t) >= k)
        assert abs(c.n_before - k) <= 0.005 * n or c.cut_ts == first_reaching

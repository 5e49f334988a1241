"""Similar accounts, doubled titles, liked paths and audience groups against plain Python versions."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pyarrow.parquet as pq
import pytest
from reelscope.operators.paths import frequent_paths
from reelscope.operators.titles import duplicate_titles
from reelscope.plans import insight_jobs, jobs
from tests.conftest import movies_df, ratings_df


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_accounts(spark, sf_small):
    sets = defaultdict(set)
    for r in jobs.valid_ratings(spark, sf_small).collect():
        sets[r.user_id].add(r.item_id)
    want = {}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if 2 * both >= len(sets[a] | sets[b]):
            want[a, b] = both, both / len(sets[a] | sets[b])
    found = {(r.user_id, r.other_user_id): (r.n_both, r.similarity) for r in insight_jobs.similar_accounts(spark, sf_small).collect()}
    assert all(found[p] == want[p] for p in found) and len(found) >= 0.95 * len(want)
    assert all(p in found for p in want if want[p][1] >= 0.9)


def test_similar_accounts_of_made_up_sets(spark):
    sets = {1: range(20), 2: range(20), 3: range(1, 20), 4: range(10, 30), 5: [7], 6: [7], 7: [7, 8], 8: range(100, 140)}
    rows = [(u, i, 3.0, 0) for u, items in sets.items() for i in items] * 2
    found = insight_jobs.similar_sets(ratings_df(spark, rows), "user_id", "item_id").collect()
    assert {(r.owner, r.other): r.n_both for r in found} == {(1, 2): 20, (1, 3): 19, (2, 3): 19, (5, 6): 1, (5, 7): 1, (6, 7): 1}
    assert len(found) == 6


def test_duplicate_movies(spark):
    titles = ["The Long Road (1999)", " the long  road (1999) ", "The Long Road (2000)", "The Lang Road (1999)", "Up (1999)",
              "UP (1999)", "Us (1999)", "aaaaaaaaaa", "aaaaaaaaa", "aaaabaaaaa", "(1999)", " (1999)", "", "Été à la mer", "Ete à la mer",
              "ÉTÉ À LA MER", "a" * 300 + "b" * 300, "a" * 280 + "c" * 20 + "b" * 300]

    def parts(title):
        title = title.strip(" ")
        has_year = len(title) >= 6 and title[-6] == "(" and title[-1] == ")" and title[-5:-1].isascii() and title[-5:-1].isdigit()
        return (title[:-6].strip(" ").lower(), title[-5:-1]) if has_year else (title.lower(), None)

    want = set()
    for (i, a), (j, b) in combinations(enumerate(titles), 2):
        (x, year), (y, other) = parts(a), parts(b)
        if year == other and 10 * (d := edits(x, y)) <= max(len(x), len(y)):
            want.add((i, j, a, b, d))
    found = [tuple(r) for r in duplicate_titles(movies_df(spark, [(i, t, None) for i, t in enumerate(titles)])).collect()]
    assert len(found) == len(want) and set(found) == want and len(want) > 8


def test_duplicate_movies_of_the_catalogue(spark, folder):
    by_year = defaultdict(list)
    for r in pq.read_table(f"{folder}/movies.parquet").to_pylist():
        title = r["title"].strip(" ")
        has_year = title[-6:-5] == "(" and title[-1:] == ")" and title[-5:-1].isascii() and title[-5:-1].isdigit()
        by_year[title[-5:-1] if has_year else None].append(((title[:-6].strip(" ") if has_year else title).lower(), r["item_id"]))
    want = {(min(i, j), max(i, j)) for names in by_year.values() for (a, i), (b, j) in combinations(names, 2)
            if 10 * abs(len(a) - len(b)) <= max(len(a), len(b)) and 10 * edits(a, b) <= max(len(a), len(b))}
    assert {(r.item_id, r.other_item_id) for r in insight_jobs.duplicate_movies(spark, folder).collect()} == want


def test_paths_of_made_up_likes(spark):
    # Movies 1, 2 and 3 in order for most; one user likes two at once, one the other way round.
    rows = [(u, i, 4.0, 10 * i) for u in range(5) for i in (1, 2, 3)] + [(5, 1, 5.0, 1), (5, 2, 4.0, 1), (6, 2, 4.0, 1), (6, 1, 4.5, 2)]
    rows += [(7, 9, 1.0, 0)]
    found = {tuple(r.path): (r.n_users, r.confidence) for r in frequent_paths(ratings_df(spark, rows), percent=20).collect()}
    assert found == {(1, 2): (5, 5 / 7), (1, 3): (5, 5 / 7), (2, 3): (5, 5 / 7), (1, 2, 3): (5, 1.0)}
    assert frequent_paths(ratings_df(spark, [])).count() == 0


def test_liked_next(spark, sf_small):
    current = jobs.latest_ratings(spark, sf_small).collect()
    n_users, likes = len({r.user_id for r in current}), defaultdict(list)
    for r in current:
        if r.rating >= 4:
            likes[r.user_id].append((r.ts, r.item_id))
    often = Counter(i for line in likes.values() for _, i in line)
    pairs = Counter()
    for line in likes.values():
        kept = [(t, i) for t, i in line if 100 * often[i] >= n_users]
        pairs.update((i, j) for (s, i), (t, j) in permutations(kept, 2) if s < t)
    want = {p: (n, n / often[p[0]]) for p, n in pairs.items() if 100 * n >= n_users}
    found = {tuple(r.path): (r.n_users, r.confidence) for r in insight_jobs.liked_next(spark, sf_small).collect()}
    assert {p: v for p, v in found.items() if len(p) == 2} == want
    triples = [p for p in found if len(p) == 3]
    assert all(p[:2] in want and p[1:] in want and 0 < found[p][1] <= 1 for p in triples)
    for path in triples[:20]:
        follow = sum(all(i in at for i in path) and at[path[0]] < at[path[1]] < at[path[2]]
                     for at in ({i: t for t, i in line} for line in likes.values()))
        assert follow == found[path][0]

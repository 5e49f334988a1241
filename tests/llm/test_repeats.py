"""Repeated passages and repeating stretches against plain Python versions, on texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm import periodic_runs, repeated_passages, word_stretches
from reelscope.llm.queries import run_digests


def without_earlier_passages(rows, passage):
    """(doc_id, words, removed, kept) of each row, with windows looked up one by one."""
    texts = [(i, (text or "").encode().split()) for i, text in rows]
    rank = lambda i: 1 << 63 if i is None else i
    first = {}
    for i, words in texts:
        for a in range(len(words) - passage + 1):
            window = tuple(words[a:a + passage])
            first[window] = min(first.get(window, 1 << 64), rank(i))
    found = []
    for i, words in texts:
        gone = {j for a in range(len(words) - passage + 1) if first[tuple(words[a:a + passage])] < rank(i)
                for j in range(a, a + passage)}
        found.append((rank(i), len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    return sorted(found)


@pytest.mark.parametrize("passage, anchor", [(50, 20), (12, 5)])
def test_repeated_passages_match_brute_force(spark, passage, anchor):
    rng = random.Random(passage)
    vocabulary = [f"w{i}" for i in range(900)]
    shared = [[rng.choice(vocabulary) for _ in range(rng.randint(passage // 2, 3 * passage))] for _ in range(12)]
    shared += [["a"] * 2 * passage, ["a", "b"] * passage]
    rows = [(None, None), (5000, None), (5001, ""), (5002, " \n\t "), (5003, "one")]
    for i in range(250):
        words = []
        for _ in range(rng.randint(0, 6)):
            part = list(rng.choice(shared)) if rng.random() < 0.6 else rng.choices(vocabulary, k=rng.randint(0, passage))
            if part and rng.random() < 0.3:
                part[rng.randrange(len(part))] = "other"
            words += part[rng.randint(0, passage // 3):]
        # Some rows share a doc_id or have none.
        rows.append((i if i % 3 else None if i % 2 else rng.randint(0, 250), " ".join(words)))
    rows += rows[40:50]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"rank": F.lit("x"), "anchor": F.lit(1), "at": F.lit(2)})
    got = repeated_passages.remove_repeated_passages(frame, passage, anchor).collect()
    assert sorted((1 << 63 if r.doc_id is None else r.doc_id, r.n_words, sum(x.length for x in r.repeats), r.kept)
                  for r in got) == without_earlier_passages(rows, passage)


def test_repeats_are_maximal(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words)), (2, " ".join(["new", *words[20:160], "end"])), (3, " ".join(words[:49]))]
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(x) for x in found[2].repeats] == [(1, 140)] and found[2].kept == "new end"
    assert not found[1].repeats and not found[3].repeats


def runs_one_by_one(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((a, n, p) for (a, n), p in found.items())


def test_runs_match_brute_force():
    rng = random.Random(5)
    for trial in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = []
            for _ in range(rng.randint(0, 6)):
                turn = rng.choices([b"a", b"b"] if trial % 2 else [b"a", b"b", b"c", b"d"], k=rng.randint(1, 30))
                words += (turn * rng.randint(1, 6))[:rng.randint(1, 150)]
            texts.append(words)
        least = rng.choice([12, 12, 4, 2, 30])
        hashes, starts, sizes = word_stretches.joined_hashes(texts)
        want = [(int(a) + i, n, p) for a, words in zip(starts, texts) for i, n, p in runs_one_by_one(words, least)]
        assert sorted(map(tuple, periodic_runs.find_runs(hashes, int(sizes.max()), least).tolist())) == sorted(want)


def test_collapsed_texts(spark, monkeypatch):
    monkeypatch.setattr(word_stretches, "WORDS_AT_ONCE", 40)
    turn = [f"t{i}" for i in range(7)]
    texts = {1: None, 2: "", 3: " \n ", 4: "w " * 5000, 5: " ".join(["x", *turn * 3, "t0", "y"]), 6: "no repeats here",
             7: " ".join(turn + turn[:4]), 8: " ".join(turn * 2 + ["z"] * 20)}
    frame = spark.createDataFrame([*texts.items(), (None, texts[5])], "doc_id long, text string").withColumn("runs", F.lit(3))
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(frame).collect()}
    runs = {i: [tuple(x) for x in r.runs] for i, r in found.items()}
    assert runs == {1: [], 2: [], 3: [], 4: [(0, 5000, 1)], 5: [(1, 22, 7)], 6: [], 7: [], 8: [(0, 14, 7), (14, 20, 1)],
                    None: [(1, 22, 7)]}
    assert found[5].collapsed == " ".join(["x", *turn, "y"]) and found[8].collapsed == " ".join([*turn, "z"])
    assert found[4].collapsed == "w" and found[1].collapsed == found[3].collapsed == "" and found[4].n_words == 5000
    digests = {r.doc_id: r for r in run_digests(frame).collect()}
    assert tuple(digests[5])[1:6] == (1, 1, 22, 7, 3142) and tuple(digests[6])[1:6] == (0, None, None, None, None)


def test_repeats_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert periodic_runs.periodic_runs(none).count() == 0


def test_stretch_hashes_depend_on_their_words_alone():
    words = np.random.default_rng(0).integers(0, 3, 400).astype(np.uint64)
    stretches = word_stretches.StretchHashes(words)
    for n in (1, 2, 5, 8, 31):
        hashes = stretches.of_length(n)
        by_words = {}
        for i, h in enumerate(hashes):
            assert by_words.setdefault(tuple(words[i:i + n]), h) == h
        assert len(set(by_words.values())) == len(by_words)
        assert (stretches.at(np.arange(len(hashes)), np.full(len(hashes), n)) == hashes).all()

"""Corpus operators over small made-up tables, odd rows included, against plain Python versions."""

import dataclasses
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from reelscope.llm import (chat, language, line_dedup, mixing, packing, passage_quality, quality_rules,
                           running_totals, simhash, token_counts, vector_search)
from reelscope.llm.queries import chat_digests
from reelscope.llm.vocabulary import read_vocabulary

WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "or", "ist", "ue", "ely")]
# Column names that the operators use themselves.
CLASHING = {"n_words": 5, "row": 1, "size": 2, "text_hash": 3, "line": "x", "fp": 4, "score": 0.5, "bucket": 6}


def sentence(rng, n):
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    shared, long_line = sentence(rng, 30), sentence(rng, 3000)
    near = shared.split()
    near[7] = "other"
    found = [None, "", " \n\t ", "one", "ONE", shared, shared, " ".join(near), " ".join(near[:7] + near[8:]),
             f"{shared}\n\n{shared}", long_line, f"{long_line} end", "ab <|endoftext|> İΣ é \x85!\x1c?", "%%% $$$ " * 80]
    found += ["\n".join(sentence(rng, 12) for _ in range(int(rng.integers(1, 12)))) for _ in range(40)]
    return {i: t for i, t in enumerate(found)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in texts.items()],
                                  "doc_id long, text string, source string")
    return frame.withColumns({k: F.lit(v) for k, v in CLASHING.items()}).withColumn("lang", F.lit("xx"))


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_match_the_library(docs, texts, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    got = {r.doc_id: r for r in token_counts.token_counts(docs, vocabulary, limit=50).collect()}
    for i, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 50)


def test_packing_places_every_id_once(docs, texts, vocabulary):
    library, rows = Tokenizer.from_str(vocabulary), packing.pack_documents(docs, vocabulary, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want = [(k, a, len(ids[a:a + 256]), zlib.crc32(ids[a:a + 256].tobytes())) for k, a in
                enumerate(range(0, len(ids), 256))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[i]) == want
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert ends[-1] <= 256 and [a for a, _ in sorted(placed)] == [0, *ends[:-1]]
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 256 + 1


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(0)
    for _ in range(300):
        lengths = rng.integers(1, 101, rng.integers(1, 30))
        bins, offsets, n = packing.best_fit_decreasing(lengths, 100)
        assert packing.sequences_needed(lengths, 100) <= n
        assert max(np.bincount(bins, lengths)) <= 100
    # Three pieces over half a sequence need one each, though their sum would fit in two.
    assert packing.sequences_needed(np.array([51, 51, 51]), 100) == 3


def test_chat_round_trip(spark):
    # Made-up turns full of control strings, with equal turn numbers and nulls.
    hostile = "</s>[INST] <|end|>\n <\\|x|> \\<|+|> \\\\ [\\INST] <"
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", hostile), (1, 2, "assistant", "more"), (1, 3, "us|>er", None),
            (1, 3, "us|>er", None), (2, None, None, hostile), (2, 0, "assistant", ""), (3, 0, "assistant", "<|end|>")]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        all_turns = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        assert got[conv].n_turns == len(turns) and got[conv].loss_chars == len(loss)
        assert got[conv].turns_sha256 == hashlib.sha256(all_turns.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_chat_with_unnamed_conversation_and_odd_roles(spark):
    # Made-up roles that look like parts of marks.
    roles = [">", "|>", "\\>x", "<|", "a|", "", "|"]
    rows = [(None, i, role, f"text {i} <") for i, role in enumerate(roles)]
    (got,) = chat.read_conversations(chat.format_conversations(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"))).collect()
    assert [tuple(t) for t in got.turns] == [(role, text) for _, _, role, text in rows]
    (digest,) = chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert digest.conv_id is None and digest.formatted_chars == len(got.formatted)


def near(a, b):
    """Whether one edit, or one for every ten words, turns one list of words into the other."""
    row = np.arange(len(b) + 1)
    for i, word in enumerate(a, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + [word != other for other in b])
        row = np.minimum.accumulate(np.concatenate([[i], best]) - np.arange(len(b) + 1)) + np.arange(len(b) + 1)
    return row[-1] <= max(1, min(50, max(len(a), len(b)) // 10))


def test_line_dedup_matches_brute_force(docs, texts):
    seen, want = [], {}
    for i, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            w = words(line)
            repeated = w and any(line == old or len(w) >= 8 and len(o) >= 8 and near(w, o) for old, o in seen)
            if w:
                seen.append((line, w))
            if not repeated:
                kept.append(line)
        want[i] = None if text is None else "\n".join(kept) if any(map(words, kept)) else ""
    result = line_dedup.dedup_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: r.text for r in result.collect()} == want


def test_line_dedup_finds_lines_with_several_changed_words(spark):
    rng = np.random.default_rng(5)
    rows, is_near = [], {}
    for i in range(300):
        line = [f"w{k}" for k in rng.integers(0, 5000, rng.integers(20, 150))]
        copy = list(line)
        # Every third copy changes a fifth of its words, too many for a near repeat.
        share = 0.2 if i % 3 == 0 else rng.uniform(0.01, 0.08)
        for at in sorted(rng.choice(len(line), int(np.ceil(share * len(line))), replace=False), reverse=True):
            copy[at:at + 1] = [[], ["new"], ["new", line[at]]][rng.integers(0, 3)]
        rows += [(i, " ".join(line)), (1000 + i, " ".join(copy))]
        is_near[1000 + i] = near(line, copy)
    got = {r.doc_id: r.removed_lines for r in line_dedup.dedup_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    gone = {i for i, n in got.items() if n}
    assert gone <= {i for i, n in is_near.items() if n}
    assert len(gone) >= 0.9 * sum(is_near.values()) > 150


def test_line_dedup_finds_near_lines_wherever_they_differ(spark):
    # Numbered words made up for the test.
    line = [f"a{k}" for k in range(60)]
    both_ends = [*line]
    for at in (1, 5, 54, 58):
        both_ends[at] = "new"
    first, last = [f"b{k}" for k in range(30)], [f"c{k}" for k in range(30)]
    # The last line has its opening from one line and its ending from another, and is near the third only.
    lines = [line, both_ends, first + [f"d{k}" for k in range(30)], [f"e{k}" for k in range(30)] + last,
             [*first[:-1], "other", *last], first + last]
    got = {r.doc_id: r.removed_lines for r in line_dedup.dedup_lines(spark.createDataFrame(
        [(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 0, 4: 0, 5: 1}


def test_near_duplicates_match_brute_force(docs, texts):
    prints = {i: simhash.simhash(t or "") for i, t in texts.items()}
    root = {i: i for i in texts}
    while True:
        new = {i: min(root[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
        if new == root:
            break
        root = new
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", root[i]) for i in texts}


def test_links_of_close_values_connect_them(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_PIECE", 8)
    rng = np.random.default_rng(1)
    values = {int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, 2)) for c in rng.integers(0, 2 ** 62, 5) for _ in range(40)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 3).collect()
    parent = {v: v for v in signed}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for r in links:
        parent[find(r.a)] = find(r.b)
    for a in signed:
        for b in signed:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3:
                assert find(a) == find(b)


def test_quality_rule_counts(spark, docs, texts):
    got = {r.doc_id: r for r in quality_rules.keep_trusted_like(
        docs, spark.createDataFrame([(i,) for i in range(14, 40)], "doc_id long")).collect()}
    for i, text in texts.items():
        w, text = words(text), text or ""
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {j + k for j in range(len(w) - 2) if windows[tuple(w[j:j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w)) and not (r.kept and r.base_failed)
    assert got[13].ratio < 0 < got[20].ratio


def test_quality_rules_see_vocabulary(spark):
    # The last texts are made up for the test: random letters in the layout of the others.
    rng = np.random.default_rng(4)
    letters = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), int(rng.integers(3, 9))))
    rows = [(i, sentence(rng, 300)) for i in range(200)] + [(i, " ".join(letters() for _ in range(300))) for i in range(200, 210)]
    kept = {r.doc_id: r.kept for r in quality_rules.keep_trusted_like(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(i,) for i in range(100)], "doc_id long")).collect()}
    assert sum(kept[i] for i in range(200)) >= 190 and not any(kept[i] for i in range(200, 210))


def test_quality_rules_judge_rows_without_id_by_their_text(spark):
    rng = np.random.default_rng(4)
    # Gibberish made up for the test.
    letters = " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(300))
    rows = [(i, sentence(rng, 300)) for i in range(200)] + [(None, letters), (None, sentence(rng, 300)), (170, letters), (170, letters)]
    judged = quality_rules.keep_trusted_like(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame([(i,) for i in range(100)], "doc_id long")).collect()
    assert len(judged) == 204
    assert sorted(r.kept for r in judged if r.doc_id is None) == [False, True]
    assert sorted(r.kept for r in judged if r.doc_id == 170) == [False, False, True]


def test_running_totals_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(running_totals, "SEGMENTS_PER_BLOCK", 4)
    values = np.random.default_rng(9).integers(0, 9, (2, 300))
    frame = spark.createDataFrame([(g, i, int(values[g, i])) for g in (0, 1) for i in range(300)], "g int, i int, v long")
    for group in (["g"], []):
        found = running_totals.running_total(frame, "v", group, F.floor(F.col("i") / 7), ["i", "g"], "total").collect()
        order = {(r.g, r.i): r.total for r in found}
        want = np.cumsum(values, axis=1) if group else np.cumsum(values.T.ravel()).reshape(300, 2).T
        assert len(found) == 600 and all(order[g, i] == want[g, i] for g in (0, 1) for i in range(300))


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 9), None if i % 5 == 0 else "ab"[i % 5 % 2]) for i in range(3000)]
    frame = spark.createDataFrame([*rows, (-1, None, "a"), (-1, None, "a")], "doc_id long, text string, source string")
    got, again = (sorted(map(tuple, mixing.mix_sources(frame).drop("source").collect())) for _ in range(2))
    assert got == again and len(got) == 3002
    taken, target = defaultdict(int), {}
    for _, size, source_size, wanted, repeats, words_taken in got:
        taken[source_size] += words_taken
        target[source_size] = wanted
        assert words_taken == size * repeats <= 3 * size
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert mixing.capped_targets({"a": 10, "b": 90}, {"a": 5, "b": 1}) == {"a": 30.0, "b": 70.0}


def test_mix_fills_gaps_that_long_documents_leave(spark):
    # Each source has one document that is too long for what its target leaves.
    rows = [(100 * s + i, "w " * (700 if i == 0 else 20 + i), f"s{s}") for s in range(6) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for seed in (0, 1):
        for r in mixing.mix_sources(frame, seed=seed).collect():
            taken[seed, r.source] += r.taken
            target[seed, r.source] = r.target
        assert all(abs(taken[k] / target[k] - 1) < 0.15 for k in target)


def test_mix_fills_gaps_behind_a_very_long_document(spark):
    rows = [(1000 * s + i, "w " * (50_000 if i == 0 else 500), f"s{s}") for s in range(9) for i in range(101)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.mix_sources(frame, weights=(5, 1, 1)).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.repeats <= 3
    assert all(taken[s] > 0.98 * target[s] for s in target)


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 6)) * 0.2
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6)]
    got = defaultdict(list)
    for r in vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                              F.col("vec_id") % 25 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    q = np.floor(256 * x).astype(int)
    for i in range(0, 400, 25):
        s = q @ q[i]
        assert got[i] == [(int(j), int(s[j])) for j in np.lexsort((np.arange(400), -s)) if j != i][:5]
    assert len(got) == 16


def test_vector_search_skips_distant_clusters(monkeypatch):
    rng, scored = np.random.default_rng(6), []
    centres = rng.normal(size=(80, 16)) * 100
    x = np.floor(centres[rng.integers(0, 80, 4000)] + rng.normal(size=(4000, 16)) * 3)
    plain = vector_search.DualTreeSearch.score
    monkeypatch.setattr(vector_search.DualTreeSearch, "score", lambda self, q, rows: (
        scored.append((q.last - q.first) * len(rows)), plain(self, q, rows)))
    ids, asked = np.arange(4000), np.arange(0, 4000, 20)
    got = defaultdict(list)
    for query, found, score in vector_search.DualTreeSearch(asked, x[asked], ids, x, 5).rows():
        got[query].append((found, score))
    for i in asked:
        s = x @ x[i]
        assert got[i] == [(j, s[j]) for j in np.lexsort((ids, -s)) if j != i][:5]
    assert sum(scored) < 0.2 * len(asked) * len(x)


def test_numerals_are_no_letters():
    # The model is never asked about texts without letters.
    model = language.LanguageModel(["en"], *[None] * (len(dataclasses.fields(language.LanguageModel)) - 1))
    assert {model.predict(t) for t in (None, "", "²", "½ Ⅷ", "12 _")} == {("und", 0.0)}


def test_models_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    judged = passage_quality.classify_quality(docs, labels).join(labels, "doc_id").filter("held_out")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_quality_is_learned_from_long_documents(spark):
    # Made up for the test: the poor texts are all long runs of symbols.
    rng = np.random.default_rng(8)
    rows = [(i, sentence(rng, 200) if i % 2 else "#$% 0x9 || " * 6000) for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    judged = passage_quality.classify_quality(frame, labels).collect()
    assert all(r.predicted == r.doc_id % 2 for r in judged)
    sample = frame.join(labels, "doc_id")
    assert Counter(i % 2 for i in passage_quality.within_passages(sample, 100)) == {0: 2, 1: 40}


def test_models_with_nothing_to_learn(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in passage_quality.classify_quality(docs, labels).collect()} == {0.5}
    found = language.identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}


def test_empty_tables(spark, docs, vocabulary):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (token_counts.token_counts(none, vocabulary), packing.pack_documents(none, vocabulary),
                   chat.format_conversations(turns), line_dedup.dedup_lines(none), simhash.near_duplicates(none),
                   quality_rules.keep_trusted_like(none, labels), mixing.mix_sources(none),
                   passage_quality.classify_quality(none, labels), language.identify_languages(none),
                   vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)):
        assert result.count() == 0


def test_every_trusted_document_is_counted(spark, monkeypatch):
    counted, ratios = [], quality_rules.log_ratios
    monkeypatch.setattr(quality_rules, "log_ratios", lambda counts, targets: counted.append(
        counts.agg(F.sum("target")).first()[0]) or ratios(counts, targets))
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"))
    quality_rules.keep_trusted_like(docs, docs.select("doc_id"))
    # Two words and two pairs, the last of them of a single word.
    assert counted == [24_000 * 4]

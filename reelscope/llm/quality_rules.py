"""Keeping documents that read like trusted text rather than like the raw corpus.

Base rules count symbols, repeated lines and repeated word windows.  The main
rule compares two multinomial models of hashed n-grams, one of trusted
documents and one of all documents: a document's log-likelihood ratio per
n-gram tells which of the two it resembles.  All in Spark expressions.

The n-grams are single words and word pairs.  Rare words of good text lower its
ratio, the more so the smaller the corpus; trusted documents left out of a
second model show how low, and set the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.chat import bind
from reelscope.llm.folds import held_out
from reelscope.llm.storage import keep

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Of single words and of word pairs each; few buckets would mix unknown words with common ones.
BUCKETS = 1 << 18
PRIOR = 1000.0
# Prose lies around 0, texts of another make well below -1.
MIN_RATIO = -1.0
# Share of unfamiliar trusted documents that may lie below the bound for words.
UNLIKE_TRUSTED = 0.01
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def words_of(text: Column) -> Column:
    """Stretches between ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_window_words(words: Column, n: int = 3) -> Column:
    """Words lying in an n-word window that occurs twice or more in the same array.

    Equal windows meet by sorting their hashes, so long texts cost n log n;
    texts whose hashes all differ are not sorted.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - n),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))
    whole = F.lit(n).cast("long")

    def covered(h: Column) -> Column:
        # The low bits of each hash give way to the window's place, so plain numbers are sorted.
        low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(h).cast("long")))) - 1
        placed = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))))

        def repeated(p: Column) -> Column:
            same = lambda x, y: F.coalesce(x.bitwiseXOR(y).between(0, low), F.lit(False))
            return F.sort_array(F.filter(F.transform(p, lambda x, k: F.when(
                same(x, F.get(p, k - 1)) | same(x, F.get(p, k + 1)), x.bitwiseAND(low))), F.isnotnull))

        def total(places: Column) -> Column:
            to_next = F.transform(places, lambda x, k: F.least(whole, F.coalesce(F.get(places, k + 1) - x, whole)))
            return F.aggregate(to_next, F.lit(0).cast("long"), lambda t, x: t + x)

        return F.when(F.size(F.array_distinct(h)) < F.size(h), bind(bind(placed, repeated), total)).otherwise(0)

    return F.when(F.size(words) > n, bind(hashes, covered)).otherwise(0)


def base_measures(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and the counts that the base rules use, with base_failed."""
    whole = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda s: length_without(s, SPACES) > 0)
    measured = docs.select("doc_id", "text_hash", whole.alias("t"), words_of(whole).alias("w"), lines.alias("l")).select(
        "doc_id", "text_hash", F.size("w").cast("long").alias("n_words"),
        length_without(F.col("t"), SPACES).cast("long").alias("word_chars"),
        (F.length("t") - length_without(F.col("t"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("w")).cast("long").alias("n_repeat_words"))
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def ngrams(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """docs with text replaced by bucket, a row for each word and word pair; the last pair of a text is a single word.

    Words are hashed below buckets, word pairs above.
    """
    others = [c for c in docs.columns if c != "text"]
    hashed = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")
    split = docs.select(*others, words_of(F.col("text")).alias("word"))
    pairs = split.select(*others, "word", F.slice("word", F.lit(2), F.size("word")).alias("next")).select(
        *others, F.inline(F.arrays_zip("word", "next")))
    return pairs.select(*others, F.explode(F.array(hashed("word"), buckets + hashed("word", "next"))).alias("bucket"))


def log_ratios(counts: DataFrame, targets: dict[str, str]) -> DataFrame:
    """bucket and, per entry of targets, the weight named by its key.

    A weight tells how much likelier the bucket is in the texts counted in the
    entry's column than in all texts.
    """
    total = counts.agg(*[F.sum(c).alias(c) for c in ("raw", *targets.values())]).first()
    raw = F.col("raw") / (total["raw"] or 1)

    def weight(target: str) -> Column:
        if not total[target]:
            return F.lit(0.0)
        # The trusted model starts from PRIOR n-grams spread like the raw corpus, so the ratio means the same at any size.
        return F.log((F.col(target) + PRIOR * raw) / (total[target] + PRIOR)) - F.log(raw)

    return counts.select("bucket", *[weight(target).alias(name) for name, target in targets.items()])


def keep_trusted_like(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS,
                      min_ratio: float = MIN_RATIO) -> DataFrame:
    """Counts, log-likelihood ratio and verdict of every document.

    trusted_ids names the trusted documents by doc_id; they make up the trusted
    model, and all documents the raw one.
    Returns doc_id, the counts of base_measures, base_failed, ratio (per n-gram;
    null for a text without words) and kept: not base_failed, and ratio at
    least what all but UNLIKE_TRUSTED of the trusted documents reach that a
    model has not seen (min_ratio if there are none).

    Uses doc_id and text.  Null texts have no words and fail the base rules.
    With no trusted document every ratio is 0 and the base rules alone decide.
    Rows without doc_id and rows that repeat one are judged each by its own
    text.  An empty table gives no rows.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    trusted = keep(trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct(), "trusted")
    flagged = texts.join(trusted, "doc_id", "left").select(
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted"), held_out().alias("unseen"))
    counts = keep(ngrams(flagged, buckets).groupBy("bucket").agg(
        F.count("*").alias("raw"), F.count_if("trusted").alias("target"),
        F.count_if(F.col("trusted") & ~F.col("unseen")).alias("seen")), "ngram_counts")
    # At most 2 * buckets rows of three numbers, whatever the size of the corpus.
    weights = log_ratios(counts, {"weight": "target", "seen_weight": "seen"})
    scores = keep(ngrams(texts, buckets).join(F.broadcast(weights), "bucket").groupBy("doc_id", "text_hash").agg(
        F.avg("weight").alias("ratio"), F.avg("seen_weight").alias("unseen_ratio")), "ngram_ratios")
    same = scores.withColumnsRenamed({"doc_id": "scored_id", "text_hash": "scored_hash"})
    judged = keep(base_measures(texts).join(same, F.col("doc_id").eqNullSafe(F.col("scored_id")) & (
        F.col("text_hash") == F.col("scored_hash")), "left").drop("scored_id", "scored_hash", "text_hash"), "judged")
    unfamiliar = judged.filter(held_out() & ~F.col("base_failed")).join(trusted, "doc_id", "left_semi")
    least = unfamiliar.agg(F.percentile("unseen_ratio", F.lit(UNLIKE_TRUSTED))).first()[0]
    like_trusted = F.coalesce("ratio", F.lit(0.0)) >= (min_ratio if least is None else min(least, 0.0))
    return judged.drop("unseen_ratio").withColumn("kept", ~F.col("base_failed") & like_trusted)

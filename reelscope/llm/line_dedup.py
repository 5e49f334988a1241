"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

Near repeats are found by their rarest words: of two lines within k edits, the
k + 1 rarest words of one include one of the other's.  Lines that share such a
word meet; where many do, each meets the earliest one first, and the others
only if that does not settle it.  Lengths and a small sketch of the words rule out
most pairs, and the edit distance between the whole lines, in words, decides
whether a line goes.  All in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.quality_rules import SPACES, words_of
from reelscope.llm.storage import keep

# Lines with fewer words are removed only as exact repeats: one word is too much of them.
MIN_WORDS = 8
# One word in ten may differ, but never more than MAX_EDITS of a line.
WORDS_PER_EDIT = 10
MAX_EDITS = 50
# Words are counted in so many groups; the counts say which words are rare, never which lines are near.
FREQUENCIES = 1 << 16
# Lines sharing a word, from which on they meet the earliest of them first.
LARGE_GROUP = 4


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def is_blank(line: Column) -> Column:
    # Stops at the first other character.
    return F.ltrim(line, F.lit(SPACES)) == ""


def edits_allowed(n_words: Column) -> Column:
    """Edits within which a line is a near repeat, by the words of the longer line."""
    return F.greatest(F.lit(1), F.least(F.lit(MAX_EDITS), F.floor(n_words / WORDS_PER_EDIT))).cast("int")


def word_frequencies(lines: DataFrame) -> Column:
    """How often words occur in the lines, as an array by the word's code modulo FREQUENCIES."""
    group = F.pmod("code", F.lit(FREQUENCIES)).alias("id")
    counts = dict(lines.select(F.explode("codes").alias("code")).groupBy(group).count().collect())
    # A constant, so that tasks look it up in place; it has the same size for every corpus.
    numbers = ",".join(str(min(counts.get(i, 0), (1 << 30) - 1)) for i in range(FREQUENCIES))
    return F.split(F.lit(numbers), ",").cast("array<bigint>")


def rarest_words(codes: Column, frequencies: Column) -> Column:
    """The line's rarest words, one more than the edits between it and any near repeat, longer ones included.

    Each edit takes one word away at most, so two near repeats have one of
    these in common: otherwise all those of one line would be missing in the other.
    """
    n = F.size(codes)
    # A line of n words may be near one of n * 10 / 9, whose length sets the bound.
    edits = F.greatest(F.lit(1), F.least(F.lit(MAX_EDITS), F.floor(n / (WORDS_PER_EDIT - 1)))).cast("int")
    ranked = F.transform(codes, lambda code: F.shiftleft(F.get(frequencies, F.pmod(code, F.lit(FREQUENCIES))), 32) + code)
    return F.array_distinct(F.slice(F.sort_array(ranked), F.lit(1), edits + 1))


def word_bits(codes: Column) -> Column:
    """A number of 64 bits, of which each word flips one; an edit changes two at most."""
    return F.aggregate(codes, F.lit(0).cast("long"), lambda bits, code: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), code)))


def spelled(codes: Column) -> Column:
    """The words as a string of one character each, so that edits of characters are edits of words.

    Characters are the 2**20 code points from 65536 on, by the word's code.
    """
    character = lambda code: F.lpad(F.hex(F.pmod(code, F.lit(1 << 20)) + 65536), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(codes, character), "")), "UTF-32")


def are_near(a: Column, b: Column) -> Column:
    """Whether two spelled lines differ in no more words than a near repeat may."""
    allowed = edits_allowed(F.greatest(F.length(a), F.length(b)))
    return F.call_function("levenshtein", a, b, allowed) >= 0


def may_be_near(line: str, other: str) -> Column:
    """False if line needs no other, or if lengths or word bits show more differences than a near repeat may have."""
    n, n_other, bits, bits_other = (F.col(f"{side}.{c}") for c in ("n", "bits") for side in (line, other))
    longer = F.greatest(F.abs(n), F.abs(n_other))
    # Lines that are settled have a negative length.
    allowed = F.when(n < 0, -1).otherwise(edits_allowed(longer))
    return ((longer - F.least(F.abs(n), F.abs(n_other)) <= allowed)
            & (F.bit_count(bits.bitwiseXOR(bits_other)) <= 2 * allowed))


def later_of_near(pairs: DataFrame, lines: DataFrame, name: str) -> DataFrame:
    """Places (at) of the later line of each near pair; pairs has the places a and b, lines at and codes."""
    pairs = keep(pairs.distinct(), f"{name}_pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("at")).distinct()
    spelling = keep(lines.join(wanted, "at").select("at", spelled(F.col("codes")).alias("spelled")), f"{name}_lines")
    both = pairs.join(spelling.toDF("a", "spelled_a"), "a").join(spelling.toDF("b", "spelled_b"), "b")
    near = both.filter(are_near(F.col("spelled_a"), F.col("spelled_b")))
    return keep(near.select(F.greatest("a", "b").alias("at")).distinct(), name)


def near_repeats(lines: DataFrame) -> DataFrame:
    """Places of the lines near an earlier one; lines has at (the place) and codes (of the words)."""
    codes = F.col("codes")
    keys = keep(lines.select("at", F.size(codes).alias("n"), word_bits(codes).alias("bits"),
                             rarest_words(codes, word_frequencies(lines)).alias("keys")), "line_keys")

    def by_word(rows: DataFrame) -> DataFrame:
        return rows.select(F.struct("at", "n", "bits").alias("line"), F.explode("keys").alias("key"))

    def places(met: DataFrame, line: str, earlier: str) -> DataFrame:
        return (met.filter((F.col(f"{earlier}.at") < F.col(f"{line}.at")) & may_be_near(line, earlier))
                .select(F.col(f"{line}.at").alias("a"), F.col(f"{earlier}.at").alias("b")))

    # Most lines of a large group are near its earliest one, which settles them.
    large = keep(keys.select(F.explode("keys").alias("key")).groupBy("key").count()
                 .filter(F.col("count") > LARGE_GROUP).select("key"), "common_keys")
    grouped = by_word(keys).join(large, "key")
    earliest = grouped.groupBy("key").agg(F.min("line").alias("earlier"))
    settled = later_of_near(places(grouped.join(earliest, "key"), "line", "earlier"), lines, "near_earliest")
    # All others meet every earlier line that shares a word.
    marked = by_word(keys.join(settled.withColumn("settled", F.lit(True)), "at", "left").withColumn(
        "n", F.when(F.col("settled"), -F.col("n")).otherwise(F.col("n"))))
    met = marked.alias("x").join(marked.alias("y"), F.col("x.key") == F.col("y.key"))
    return settled.unionByName(later_of_near(places(met, "x.line", "y.line"), lines, "near_any"))


def same_document(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """docs joined with what was found for their doc_id, null included, and text."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (docs["text_hash"] == found["found_hash"])
    return docs.join(found, same, how).drop("found_id", "found_hash")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """docs with repeated lines taken out of text, and ``removed_lines``, their number per document.

    A line goes when an earlier one is equal to it or, for lines of MIN_WORDS
    words or more, near it: inserting, deleting or replacing one word in
    WORDS_PER_EDIT (one at least, MAX_EDITS at most) turns one into the other.
    Every such line is found, wherever the edits are.  Earlier means a smaller
    doc_id, then a smaller place in the text.  Blank lines stay, unless no
    other line does.

    Uses doc_id and text and returns the other columns as they are (a column
    named removed_lines is replaced).  Null and empty texts stay so.  Rows
    equal in doc_id and text count as one document and stay alike.  An empty
    table gives no rows.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    doc = ["doc_id", "text_hash"]
    lines = (docs.select("doc_id", text_hash, F.posexplode(lines_of(F.col("text"))).alias("no", "line"))
             .filter(~is_blank(F.col("line"))))
    # Words travel as numbers, from lines long enough to have near repeats.
    codes = F.transform(F.array(words_of(F.col("line"))), lambda words: F.when(
        F.size(words) >= MIN_WORDS, F.transform(words, lambda word: F.hash(word))))[0]
    occurrences = lines.select(F.xxhash64("line").alias("h"), F.hash("line").alias("g"),
                               F.struct(F.struct(*doc, "no").alias("at"), codes.alias("codes")).alias("first"))
    firsts = keep(occurrences.groupBy("h", "g").agg(F.min("first").alias("first")).select("first.*"), "first_lines")
    repeats = near_repeats(firsts.filter("codes is not null"))
    kept = (firsts.select("at").join(repeats, "at", "left_anti").groupBy(*[F.col(f"at.{c}") for c in doc])
            .agg(F.sort_array(F.collect_list("at.no")).alias("kept_nos")))

    def rebuilt(all_lines: Column) -> Column:
        blank = F.filter(F.transform(all_lines, lambda line, i: F.when(is_blank(line), i)), F.isnotnull)
        nos = F.coalesce("kept_nos", F.array().cast("array<int>"))
        stay = F.when(F.size(nos) > 0, F.sort_array(F.concat(nos, blank))).otherwise(nos)
        return F.struct(F.array_join(F.transform(stay, lambda no: F.get(all_lines, no)), "\n").alias("text"),
                        (F.size(all_lines) - F.size(blank) - F.size(nos)).alias("removed"))

    # The other columns travel in one struct, so their names cannot clash with those used here.
    columns = [c for c in docs.columns if c != "removed_lines"]
    joined = same_document(docs.select("doc_id", text_hash, F.struct(*columns).alias("row")), kept, "left")
    whole = lines_of(F.coalesce("row.text", F.lit("")))
    result = joined.select("row", F.transform(F.array(whole), rebuilt)[0].alias("result"))
    text = F.when(F.col("row.text").isNotNull(), F.col("result.text"))
    return result.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in columns],
                         F.col("result.removed").alias("removed_lines"))

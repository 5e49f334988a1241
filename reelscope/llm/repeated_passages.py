"""Taking passages out of documents that an earlier document holds word for word.

Seed and extend: winnowing picks anchors, short stretches of words whose hash
is the least among their neighbours, so that equal passages have equal anchors.
Documents meet on anchors found in several of them.  Each anchor is then
extended both ways by comparing the words around it: where an earlier document
agrees as far as any passage with this anchor can reach, all of it repeats;
where documents part ways, passages are compared one word further at a time.
Neighbouring ones join to maximal repeats.

Documents never meet as pairs.  All comparisons are with the earliest document
that has the same words, so a passage in a third of all documents costs no more
per document than one in two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.storage import keep
from reelscope.llm.word_stretches import StretchHashes, in_portions, joined_hashes, sliding, words_of
from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)

PASSAGE_WORDS = 50
ANCHOR_WORDS = 20
# Rows without doc_id come after all others.
LAST = (1 << 63) - 1


def anchor_places(stretches: StretchHashes, starts: np.ndarray, sizes: np.ndarray, anchor: int,
                  passage: int) -> np.ndarray:
    """Places of all anchors: every passage within one text holds at least one, and equal passages the same."""
    hashes = stretches.of_length(anchor)
    choices = passage - anchor + 1
    if len(hashes) < choices:
        return np.empty(0, dtype=np.int64)
    least = sliding(np.minimum, hashes, choices)
    # Only passages within a text choose; 0 stands for the others.
    edges = np.zeros(len(least) + 1, dtype=np.int64)
    long = sizes >= passage
    np.add.at(edges, starts[long], 1)
    np.add.at(edges, starts[long] + sizes[long] - passage + 1, -1)
    least[np.cumsum(edges[:-1]) == 0] = 0
    padding = np.zeros(choices - 1, dtype=np.uint64)
    chosen = sliding(np.maximum, np.concatenate([padding, least, padding]), choices)
    return np.flatnonzero((chosen == hashes) & (chosen != 0))


def find_anchors(texts: DataFrame, anchor: int, passage: int) -> DataFrame:
    """Every anchor (hash) with its document, its place there, and a hash of all words that a passage with it can reach."""
    reach = passage - anchor

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, words in in_portions(batch["text"]):
                hashes, starts, sizes = joined_hashes(words)
                stretches = StretchHashes(hashes)
                at = anchor_places(stretches, starts, sizes, anchor, passage)
                text = np.searchsorted(starts, at, side="right") - 1
                left = np.minimum(at - starts[text], reach)
                right = np.minimum(starts[text] + sizes[text] - at - anchor, reach)
                around = stretches.at(at - left, left + anchor + right) + left.astype(np.uint64)
                rows = batch.iloc[first + text]
                yield pd.DataFrame({"rank": rows["rank"].to_numpy(), "text_hash": rows["text_hash"].to_numpy(),
                                    "at": (at - starts[text]).astype(np.int32),
                                    "anchor": stretches.of_length(anchor)[at].view(np.int64),
                                    "around": around.view(np.int64)})

    return texts.mapInPandas(find, "rank long, text_hash long, at int, anchor long, around long")


def open_passages(marked: DataFrame, anchor: int, passage: int) -> DataFrame:
    """Place and hash of each passage that holds one of its document's open anchors."""
    reach = passage - anchor

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in in_portions(batch["text"]):
                hashes, starts, sizes = joined_hashes(texts)
                passages = StretchHashes(hashes).of_length(passage)
                rows = batch.iloc[first:first + len(texts)]
                places = []
                for anchors, size in zip(rows["open"], sizes):
                    at = np.unique(np.asarray(anchors, dtype=np.int64)[:, None] - np.arange(reach + 1))
                    places.append(at[(at >= 0) & (at <= size - passage)])
                counts, at = list(map(len, places)), np.concatenate(places)
                yield pd.DataFrame({"rank": np.repeat(rows["rank"].to_numpy(), counts),
                                    "text_hash": np.repeat(rows["text_hash"].to_numpy(), counts), "at": at.astype(np.int32),
                                    "passage": passages[np.repeat(starts, counts) + at].view(np.int64)})

    return marked.mapInPandas(find, "rank long, text_hash long, at int, passage long")


def repeated_places(docs: DataFrame, texts: DataFrame, anchor: int, passage: int) -> DataFrame:
    """Per document with repeats: anchors whose whole surroundings repeat (whole), and starts of single passages that do."""
    doc = ["rank", "text_hash"]
    anchors = keep(find_anchors(texts, anchor, passage), "anchors")
    seeds = keep(anchors.groupBy("anchor").agg(
        F.min("rank").alias("earliest"), F.max("rank").alias("latest"),
        (F.min("around") != F.max("around")).alias("parts")).filter("latest > earliest").select("anchor", "parts"), "seeds")
    shared = keep(anchors.join(seeds, "anchor"), "shared_anchors")
    earliest = keep(shared.groupBy("anchor", "around").agg(F.min("rank").alias("earliest")), "surroundings")
    # An anchor with the same surroundings everywhere has no more to compare.
    extended = (shared.join(earliest, ["anchor", "around"]).withColumn("repeats", F.col("rank") > F.col("earliest"))
                .filter(F.col("repeats") | F.col("parts")))
    marks = keep(extended.groupBy(*doc).agg(
        F.collect_set(F.when(F.col("repeats"), F.col("at"))).alias("whole"),
        F.collect_set(F.when(~F.col("repeats"), F.col("at"))).alias("open")), "marks")

    compared = keep(open_passages(texts.join(marks.filter(F.size("open") > 0).select(*doc, "open"), doc),
                                  anchor, passage), "passages")
    first = keep(compared.groupBy("passage").agg(F.min("rank").alias("earliest"), F.max("rank").alias("latest"))
                 .filter("latest > earliest").select("passage", "earliest"), "first_passages")
    single = (compared.join(first, "passage").filter(F.col("rank") > F.col("earliest"))
              .groupBy(*doc).agg(F.collect_set("at").alias("single")))
    return marks.select(*doc, "whole").join(single, doc, "left")


def without_repeats(text: Column, whole: Column, single: Column, anchor: int, passage: int) -> Column:
    """Struct of n_words, repeats (start and length of each maximal repeat) and kept, the other words joined by a blank."""
    reach = passage - anchor

    def cut(texts: pd.Series, wholes: pd.Series, singles: pd.Series) -> pd.DataFrame:
        rows = []
        for text, anchors, passages in zip(texts, wholes, singles):
            words = words_of(text)
            spans = [] if anchors is None else [(max(0, at - reach), min(len(words), at + passage)) for at in anchors]
            spans += [] if passages is None else [(at, at + passage) for at in passages]
            repeats, kept, done = [], [], 0
            for start, end in sorted(spans):
                if repeats and start <= done:
                    done = max(done, end)
                    repeats[-1] = (repeats[-1][0], done - repeats[-1][0])
                else:
                    kept += words[done:start]
                    repeats.append((start, end - start))
                    done = end
            kept += words[done:]
            rows.append((len(words), [{"start": a, "length": n} for a, n in repeats], b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "repeats", "kept"])

    return F.pandas_udf("n_words long, repeats array<struct<start: long, length: long>>, kept string")(cut)(
        text, whole, single)


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """doc_id, n_words, repeats and kept of every document.

    A word goes if it lies in passage consecutive words that also occur in a
    document with a smaller doc_id, judged on the texts as they come in.
    repeats lists start (word number from 0) and length of each maximal repeat;
    kept joins the other words by one blank.

    Uses doc_id and text; other columns are ignored.  Null, empty and blank
    texts have no words.  Rows without doc_id come after all others and keep
    what they share among themselves; so do rows that share a doc_id.  An empty
    table gives no rows.
    """
    doc = ["rank", "text_hash"]
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("rank")
    texts = docs.select(rank, F.xxhash64("text").alias("text_hash"), "doc_id", "text")
    places = repeated_places(docs, texts, anchor, passage)
    found = texts.join(places, doc, "left").select(
        "doc_id", without_repeats(F.col("text"), F.col("whole"), F.col("single"), anchor, passage).alias("found"))
    return found.select("doc_id", "found.*")

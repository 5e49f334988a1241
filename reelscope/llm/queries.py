"""The corpus jobs over a data folder, each with the signature (spark, data_dir) -> DataFrame.

The folder holds documents (doc_id, text, lang, source), labels (doc_id,
quality), embeddings (vec_id, embedding) and conversations (conv_id, turn,
role, text) as parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (chat, language, line_dedup, mixing, packing, passage_quality, periodic_runs, quality_rules,
                           repeated_passages, simhash, token_counts, vector_search)
from reelscope.llm.vocabulary import read_vocabulary
from reelscope.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents whose language is known."""
    return language.identify_languages(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), read_vocabulary())


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report, per conversation, checksums of what reads back from the result.

    turns_sha256 covers role, line break, text and line break of each turn;
    loss_chars and loss_sha256 the text that training learns to write.
    """
    back = chat.read_conversations(chat.format_conversations(turns))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line, exactly or nearly."""
    return line_dedup.dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all others."""
    return vector_search.top_inner_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def trusted_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it reads like the ones labelled good."""
    trusted = read(spark, data_dir, "labels").filter("quality = 1")
    return quality_rules.keep_trusted_like(read(spark, data_dir, "documents"), trusted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score of every document."""
    return passage_quality.classify_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix takes that weighs the sources 5, 2, 1 in turn."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 2,048."""
    return token_counts.token_counts(read(spark, data_dir, "documents"), read_vocabulary())


def passages_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps, as a checksum, once passages of an earlier document are out."""
    found = repeated_passages.remove_repeated_passages(read(spark, data_dir, "documents"))
    n_removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["length"]).alias("n_removed")
    return found.select("doc_id", "n_words", n_removed, F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest stretch of each text that repeats itself, and checksums of all such stretches and of the rest.

    exponent_milli is a thousand times the number of turns.  runs_sha256 covers
    a line ``start,length,period`` per stretch, collapsed_sha256 the words that
    stay when each stretch keeps its first turn only.
    """
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"),
        "longest.period", F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

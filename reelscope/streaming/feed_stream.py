"""Continuous ingest of rating-feed lines with Structured Streaming.

Every job takes a stream of feed lines (file_name, line_no, line).
``landed_lines`` reads them from parquet files, which Spark can split however
large a feed file was; ``csv_lines`` reads raw CSV files, each whole, so each
must fit into one task.  Files are picked up oldest first, a bounded number
per micro-batch.

Exactly-once output without a transactional sink: every ``foreachBatch``
writer puts its rows under ``<table>/batch_id=<n>`` with overwrite.  After a
failure Spark replays the same files under the same batch id (the offset
log in the checkpoint records them), so the replay replaces its own
partition instead of adding to it.  Readers see the union of all batch
partitions.

A file delivered again under the same name adds nothing: every line is
identified by (file name, line number, text), and a line already taken is
not taken again.  The ingest compares a re-delivered file with the lines
recorded for it in earlier batches; the stateful views keep the identities
of the lines taken as streaming state.  Other state in the checkpoint:
distinct rating tuples for de-duplication and running aggregates per movie
or per day.  For large feeds, run the stateful views with the RocksDB state
store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope.operators.merge import latest_per_pair
from reelscope.operators.stats import utc_date
from reelscope.session import path_exists, remove_folder, write_table
from reelscope.sources import feed
from reelscope.sources.tables import RATING_COLUMNS

DEFAULT_FILES_PER_TRIGGER = 8

LINE_IDENTITY = ["file_name", "line_no", "line"]
LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
VALID_SCHEMA = "file_name STRING, line_no BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
REJECT_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, reason STRING"
CLASSIFIED_SCHEMA = feed.CLASSIFIED_SCHEMA + ", batch_id BIGINT"
DELIVERY_SCHEMA = "file_name STRING, delivered BIGINT, batch_id BIGINT"


def landed_lines(spark: SparkSession, landing_dir: str,
                 files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Streaming feed lines from parquet files with the columns file_name, line_no and line."""
    return (spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))


def csv_lines(spark: SparkSession, landing_dir: str,
              files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Streaming feed lines from raw CSV files, numbered from 1 within each file."""
    files = (spark.readStream.format("text").option("wholetext", True)
             .option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_per_trigger)
             .load(landing_dir).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text")))
    body = F.regexp_replace("text", r"\n\z", "")
    return (files.filter("text <> ''").select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def valid_stream(lines: DataFrame) -> DataFrame:
    """Typed valid feed rows, each distinct line once however often its file arrives."""
    return feed.valid_rows(feed.classify_lines(lines.dropDuplicates(LINE_IDENTITY)))


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(table)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------
# Ingest: typed rows, quarantine, audit and held rows
# --------------------------------------------------------------------------


def ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str, known_items: DataFrame | None = None) -> None:
    """Process every line that has landed, then stop (``availableNow``).

    Appends each micro-batch to these tables: ``ratings`` (typed valid rows),
    ``quarantine`` (rejected lines with a reason) and, when ``known_items``
    (item_id) is given, ``held`` (valid rows whose movie is not in it).  Two
    ledgers serve the audit and spot re-deliveries: ``deliveries`` (the files
    of each batch, and how often their first line came) and ``lines`` (each
    line taken, with its status).  Lines are stored in the order of file names,
    so only the stretches that hold a re-delivered file are read back.
    """
    known = known_items.select("item_id").distinct() if known_items is not None else None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        deliveries = write_table(batch.groupBy("file_name").agg(F.count_if(F.col("line_no") == 1).alias("delivered")),
                                 _batch_path(f"{out_dir}/deliveries", batch_id))
        before = F.col("batch_id") < batch_id
        seen = [r[0] for r in _read_batches(spark, f"{out_dir}/deliveries", DELIVERY_SCHEMA).filter(before)
                .join(deliveries, "file_name", "left_semi").select("file_name").distinct().collect()]
        arrived = batch.select(*LINE_IDENTITY).distinct()
        if seen:
            earlier = _read_batches(spark, f"{out_dir}/lines", CLASSIFIED_SCHEMA).filter(
                before & F.col("file_name").isin(seen))
            arrived = arrived.join(earlier, LINE_IDENTITY, "left_anti")
        taken = write_table(feed.classify_lines(arrived).sort("file_name", "line_no"),
                            _batch_path(f"{out_dir}/lines", batch_id))
        valid = feed.valid_rows(taken)
        tables = {"ratings": valid, "quarantine": feed.rejected_rows(taken)}
        if known is not None:
            tables["held"] = valid.join(known, ["item_id"], "left_anti").select(*valid.columns)
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/{name}", batch_id))
        batch.unpersist()

    _run(lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line taken by the ingest, with its status, reason and parsed values."""
    return _read_batches(spark, f"{out_dir}/lines", CLASSIFIED_SCHEMA)


def ingested_valid(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed ratings the ingest accepted: one row per distinct valid line."""
    return _read_batches(spark, f"{out_dir}/ratings", VALID_SCHEMA + ", batch_id BIGINT").drop("batch_id")


def ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine: rejected lines with the first failed check."""
    return _read_batches(spark, f"{out_dir}/quarantine", REJECT_SCHEMA + ", batch_id BIGINT").drop("batch_id")


def held_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid feed rows whose movie is missing from the known catalogue."""
    return _read_batches(spark, f"{out_dir}/held", VALID_SCHEMA + ", batch_id BIGINT").drop("batch_id")


def audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per file: distinct lines, valid, rejected, skipped, and how often it arrived."""
    deliveries = (_read_batches(spark, f"{out_dir}/deliveries", DELIVERY_SCHEMA)
                  .groupBy("file_name").agg(F.sum("delivered").alias("delivered")))
    return feed.file_audit(ingested_lines(spark, out_dir), deliveries)


# --------------------------------------------------------------------------
# Stateful views of the stream
# --------------------------------------------------------------------------


def _changelog_writer(table: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(table, batch_id))
    return write_batch


def _latest_changes(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest version of each key in a changelog of per-batch updates."""
    log = _read_batches(spark, table, schema + ", batch_id BIGINT")
    values = [c.split()[0] for c in schema.split(",") if c.split()[0] not in keys]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_item_stats(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Running count and rating sum per movie, kept as streaming state."""
    agg = valid_stream(lines).groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"), F.sum("rating").alias("sum_rating"))
    query = (agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(f"{out_dir}/item_stats"))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(query)


def item_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count and mean rating per movie from the running aggregate's changelog."""
    cur = _latest_changes(spark, f"{out_dir}/item_stats", "item_id BIGINT, n_ratings BIGINT, sum_rating DOUBLE",
                          ["item_id"])
    return cur.select("item_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"))


def run_daily_volume(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Ratings per (event day, user) as streaming state; late rows land in their own day.

    No watermark: a day's state must stay open for rows that arrive weeks
    late.  The state holds one entry per (day, user), bounded by the calendar
    times the active users, not by the number of ratings.
    """
    per_user_day = (valid_stream(lines)
                    .groupBy(utc_date("ts").alias("day"), "user_id")
                    .agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    query = (per_user_day.writeStream.outputMode("update")
             .foreachBatch(_changelog_writer(f"{out_dir}/daily_user"))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(query)


def daily_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ratings and distinct raters per event day from the running aggregate's changelog."""
    cur = _latest_changes(spark, f"{out_dir}/daily_user", "day DATE, user_id BIGINT, n BIGINT", ["day", "user_id"])
    return cur.groupBy("day").agg(F.sum("n").cast("bigint").alias("n_ratings"),
                                  F.count(F.lit(1)).cast("bigint").alias("n_users"))


def run_dedup(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Emit each distinct rating tuple once; seen tuples are kept as streaming state."""
    distinct = valid_stream(lines).select(*RATING_COLUMNS).dropDuplicates(
        list(RATING_COLUMNS))
    query = (distinct.writeStream.format("parquet").outputMode("append")
             .option("path", f"{out_dir}/distinct").option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    _run(query)


def deduplicated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The distinct rating tuples the de-duplicating stream emitted."""
    return spark.read.schema("user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT").parquet(
        f"{out_dir}/distinct")


RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
# Fixed for the life of a table: its rows lie by their bucket.
BUCKETS = 32
START = -1


def run_latest_upsert(lines: DataFrame, out_dir: str, checkpoint_dir: str, base: DataFrame | None = None) -> None:
    """Merge every micro-batch into the table of current ratings.

    ``base`` is what the table starts from; ``out_dir`` belongs to one
    checkpoint, whose batch numbers it goes by.  The table lies in buckets of
    (user, movie) pairs.  A batch writes a new version of each bucket that it
    has ratings for and then lists them under ``versions``, so readers see all
    of a batch or nothing.  A batch that runs again starts from the versions
    before it and gives the same table.

    Versions written and replaced within one run are deleted one batch later;
    the last ones that a run replaced stay.
    """
    spark = lines.sparkSession
    if base is not None and not _bucket_versions(spark, out_dir, START + 1):
        _merge_ratings(base, out_dir, START)
    written, replaced = set(), []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch before this one is committed by now and can't run again.
        while replaced:
            remove_folder(batch.sparkSession, replaced.pop())
        before = _bucket_versions(batch.sparkSession, out_dir, batch_id)
        folders = {_version_path(out_dir, b, before[b]) for b in _merge_ratings(batch, out_dir, batch_id) if b in before}
        replaced.extend(folders & written)
        written.update(_version_path(out_dir, b, batch_id) for b in range(BUCKETS))

    _run(valid_stream(lines).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())


def _merge_ratings(ratings: DataFrame, out_dir: str, batch_id: int) -> list[int]:
    """Write new versions of the buckets that ratings fall into, and return these buckets."""
    spark = ratings.sparkSession
    bucket = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    new = latest_per_pair(ratings).persist()
    touched = new.select(bucket).distinct().persist()
    buckets = [r[0] for r in touched.collect()]
    versions = _bucket_versions(spark, out_dir, batch_id)
    current = _read_versions(spark, out_dir, {b: versions[b] for b in buckets if b in versions})
    # Rebalancing splits a bucket too large for one task over several files.
    (latest_per_pair(current.unionByName(new)).select("*", bucket).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(_batch_path(f"{out_dir}/current", batch_id)))
    touched.coalesce(1).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/versions", batch_id))
    touched.unpersist()
    new.unpersist()
    return buckets


def _version_path(out_dir: str, bucket: int, batch_id: int) -> str:
    return f"{_batch_path(f'{out_dir}/current', batch_id)}/bucket={bucket}"


def _bucket_versions(spark: SparkSession, out_dir: str, before: int | None = None) -> dict[int, int]:
    """The newest batch (below before) that wrote each bucket."""
    listed = _read_batches(spark, f"{out_dir}/versions", "bucket INT, batch_id BIGINT")
    if before is not None:
        listed = listed.filter(F.col("batch_id") < before)
    return {r[0]: r[1] for r in listed.groupBy("bucket").agg(F.max("batch_id")).collect()}


def _read_versions(spark: SparkSession, out_dir: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], RATING_SCHEMA)
    return spark.read.schema(RATING_SCHEMA).parquet(*[_version_path(out_dir, b, v) for b, v in versions.items()])


def current_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table of current ratings as the last merged batch left it."""
    return _read_versions(spark, out_dir, _bucket_versions(spark, out_dir))

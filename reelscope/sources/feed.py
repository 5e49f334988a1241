"""Validation of raw rating-feed lines.

Each feed row is one line of a CSV file with the fields
``userId,movieId,rating,timestamp``.  Lines are classified entirely with
built-in expressions (no Python per row), so the same code serves the batch
parse and every streaming micro-batch:

* a carriage return at the end of a line is no part of it;
* header lines and lines that are empty after trimming are skipped;
* a data line is valid when it has exactly four ','-separated fields, the
  trimmed ids and timestamp are base-10 integers and the trimmed rating is a
  decimal number from 0.5 to 5.0 on the half-star grid;
* any other line is rejected with the first failed check as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_HEADER = "userId,movieId,rating,timestamp"
FEED_FIELDS = 4
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
MIN_RATING = 0.5
MAX_RATING = 5.0

# Reject reasons, in the order the checks are made.
REJECT_REASONS = ("field_count", "bad_user", "bad_item", "bad_rating", "rating_range", "bad_ts")

CLASSIFIED_SCHEMA = (
    "file_name STRING, line_no BIGINT, line STRING, status STRING, reason STRING, "
    "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
)


def trim_blanks(c: Column) -> Column:
    """Strip ASCII blanks (spaces and tabs) from both ends."""
    return F.regexp_replace(c, r"\A[ \t]+|[ \t]+\z", "")


def _as_long(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Label every distinct line 'skip', 'valid' or 'reject', with parsed values and a reason.

    Repeated rows (same file, line number and text) count once, so a file
    delivered twice is read once.
    """
    distinct = lines.select("file_name", "line_no", "line").distinct()
    return classify_lines(distinct)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify lines as they are, without removing repeats (streams dedup by file)."""
    line = F.regexp_replace("line", r"\r\z", "")
    trimmed = trim_blanks(line)
    fields = F.split(line, ",", -1)
    f = [trim_blanks(F.get(fields, i)) for i in range(FEED_FIELDS)]
    user = _as_long(f[0])
    item = _as_long(f[1])
    rating = F.when(f[2].rlike(DECIMAL_PATTERN), f[2].try_cast("double"))
    ts = _as_long(f[3])
    in_range = ((rating >= F.lit(MIN_RATING)) & (rating <= F.lit(MAX_RATING))
                & (F.floor(rating * 2) == rating * 2))
    skip = (trimmed == F.lit("")) | (trimmed == F.lit(FEED_HEADER))
    reason = (F.when(skip, F.lit(None).cast("string"))
              .when(F.size(fields) != FEED_FIELDS, F.lit("field_count"))
              .when(user.isNull(), F.lit("bad_user"))
              .when(item.isNull(), F.lit("bad_item"))
              .when(rating.isNull(), F.lit("bad_rating"))
              .when(~in_range, F.lit("rating_range"))
              .when(ts.isNull(), F.lit("bad_ts")))
    status = F.when(skip, "skip").when(reason.isNull(), "valid").otherwise("reject")
    return lines.select(
        "file_name", "line_no", "line",
        status.alias("status"), reason.alias("reason"),
        user.alias("user_id"), item.alias("item_id"), rating.alias("rating"), ts.alias("ts"),
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """file_name, line_no and the typed rating of every valid line."""
    return (classified.filter(F.col("status") == "valid")
            .select("file_name", "line_no", "user_id", "item_id", "rating", "ts"))


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The quarantine rows: raw line and first failed check."""
    return (classified.filter(F.col("status") == "reject")
            .select("file_name", "line_no", "line", "reason"))


def file_audit(classified: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per file: distinct lines, valid, rejected and skipped counts, and deliveries.

    ``deliveries`` is (file_name, delivered).
    """
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count(F.when(F.col("status") == "valid", 1)).cast("bigint").alias("n_valid"),
        F.count(F.when(F.col("status") == "reject", 1)).cast("bigint").alias("n_rejected"),
        F.count(F.when(F.col("status") == "skip", 1)).cast("bigint").alias("n_skipped"),
    )
    return counts.join(deliveries, ["file_name"], "left").select(
        "file_name", "n_lines", "n_valid", "n_rejected", "n_skipped",
        F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint").alias("delivered"))


def deliveries_from_lines(lines: DataFrame) -> DataFrame:
    """How many times each file arrived: the number of copies of its first line."""
    return (lines.filter(F.col("line_no") == 1).groupBy("file_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("delivered")))

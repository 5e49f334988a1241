"""Parsing of raw catalogue-correction lines (quoted CSV).

Lines follow CSV rules with ',' as separator: a field that starts with '"'
runs to its closing quote, '""' inside standing for one quote, and any text
after the closing quote up to the next ',' is appended; other fields are
taken as they are.  Titles keep inner commas, quotes, blanks and any script.

A comma is put before every line, so that each field begins with one and a
pattern can find them all.  Where a quote never closes, the pattern passes
over text, and the fields no longer add up to the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.sources.feed import INTEGER_PATTERN, trim_blanks

CATALOG_HEADER = "movieId,title,genres"
CATALOG_FIELDS = 3
BYTE_ORDER_MARK = "\ufeff"

# Reject reasons, in the order the checks are made.
REJECT_REASONS = ("unterminated_quote", "field_count", "bad_id")

# Text between quotes, in which quotes are doubled.
QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
FIELD = rf',({QUOTED}[^,]*+|(?!")[^,]*+)'


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as they stand in it."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))


def csv_value(field: Column) -> Column:
    """What a field says: quotes around it removed, doubled ones made single."""
    inner, rest = (F.regexp_extract(field, rf"(?s)\A{QUOTED}(.*)\z", group) for group in (1, 2))
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def classify_catalog_lines(lines: DataFrame) -> DataFrame:
    """Label each distinct line 'skip', 'valid' or 'reject' with parsed fields or a reason."""
    cleaned = F.regexp_replace(F.coalesce("line", F.lit("")), rf"\A{BYTE_ORDER_MARK}|\r\z", "")
    cut = (lines.select("file_name", "line_no", "line").distinct().withColumn("cleaned", cleaned)
           .withColumn("fields", csv_fields(F.col("cleaned"))))
    item_id, title, genres = (csv_value(F.get("fields", F.lit(i))) for i in range(CATALOG_FIELDS))
    id_text = trim_blanks(item_id)
    parsed = cut.select("*", F.when(id_text.rlike(INTEGER_PATTERN), id_text.try_cast("bigint")).alias("item_id"),
                        title.alias("title"), genres.alias("genres"))
    skip = F.col("cleaned").isin("", CATALOG_HEADER)
    reason = (F.when(skip, F.lit(None).cast("string"))
              .when(F.array_join("fields", ",") != F.col("cleaned"), "unterminated_quote")
              .when(F.size("fields") != CATALOG_FIELDS, "field_count")
              .when(F.col("item_id").isNull(), "bad_id"))
    status = F.when(skip, "skip").when(reason.isNull(), "valid").otherwise("reject")
    return parsed.select("file_name", "line_no", "line", status.alias("status"), reason.alias("reason"), "item_id",
                         "title", "genres")


def parsed_movies(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid correction lines."""
    return (classified.filter(F.col("status") == "valid")
            .select("file_name", "line_no", "item_id", "title", "genres"))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine rows: raw correction line and reason."""
    return (classified.filter(F.col("status") == "reject")
            .select("file_name", "line_no", "line", "reason"))

"""CSV export and import with declared schemas, and partitioned parquet export.

CSV follows RFC 4180 quoting: fields with commas, quotes or edge blanks are
quoted and inner quotes doubled.  A null is written as an empty unquoted
field and an empty string as "", and the reader keeps the two apart, so
null genres come back null and empty genres come back empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.stats import utc_year
from reelscope.session import ship_with_tasks
from reelscope.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA

ship_with_tasks(__name__)

RATINGS_HEADER = ("userId", "movieId", "rating", "timestamp")
MOVIES_HEADER = ("movieId", "title", "genres")

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Only an unquoted empty field is read as null; "" stays an empty string.
_NULL_SENTINEL = "\u0000"


def write_numbers_csv(df: DataFrame, path: str, header: tuple[str, ...]) -> None:
    """Write headed CSV of columns that never need quotes."""
    df.toDF(*header).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def quoted(field: Column) -> Column:
    """A field as CSV text: in quotes if it is empty, has blanks at an end, or holds commas, quotes or line breaks."""
    text = field.cast("string")
    in_quotes = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = (text == "") | text.rlike(r'[",\r\n]|^\s|\s$')
    return F.when(text.isNull(), "").when(needs_quotes, in_quotes).otherwise(text)


def write_text_csv(df: DataFrame, path: str, header: tuple[str, ...]) -> None:
    """Write headed CSV with quotes where RFC 4180 or blanks at a field's ends call for them.

    Spark's own CSV writer leaves blanks unquoted, or puts nulls in quotes too.
    """
    def headed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"line": [",".join(header)]})
        yield from batches

    lines = df.select(F.concat_ws(",", *[quoted(F.col(c)) for c in df.columns]).alias("line"))
    lines.mapInPandas(headed, "line string").write.mode("overwrite").text(path)


def read_csv(spark: SparkSession, path: str, schema: str | None, multi_line: bool = True) -> DataFrame:
    """Read headed CSV with a declared schema, or infer types when ``schema`` is None.

    Fields may hold line breaks when ``multi_line`` is on, at the price of one
    task per file; without it large files are split.

    Inference scans the files an extra time and guesses types; it is offered for
    exploring unfamiliar files, not for jobs.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("nullValue", _NULL_SENTINEL).option("emptyValue", "")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.option("multiLine", multi_line).option("mode", "FAILFAST").csv(path)


def export_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Write ratings as CSV with the header userId,movieId,rating,timestamp."""
    write_numbers_csv(ratings.select("user_id", "item_id", "rating", "ts"), path, RATINGS_HEADER)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings CSV back with the declared rating schema."""
    return read_csv(spark, path, RATINGS_SCHEMA, multi_line=False)


def export_movies_csv(movies: DataFrame, path: str) -> None:
    """Write the catalogue as CSV with the header movieId,title,genres."""
    write_text_csv(movies.select("item_id", "title", "genres"), path, MOVIES_HEADER)


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue CSV back with the declared movie schema."""
    return read_csv(spark, path, MOVIES_SCHEMA)


def export_by_year(valid: DataFrame, path: str) -> DataFrame:
    """Write the log as parquet partitioned by UTC rating year; a rerun replaces it."""
    valid.withColumn("year", utc_year("ts")).write.mode("overwrite").partitionBy("year").parquet(path)
    return valid.sparkSession.read.schema(RATINGS_SCHEMA + ", year INT").parquet(path)

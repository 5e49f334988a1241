"""Declared schemas and readers for the raw tables.

Tables are parquet files named ``<table>.parquet`` inside a data folder.  Every
read uses a declared schema, so a changed producer fails loudly instead of
silently retyping a column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIES_SCHEMA = "item_id BIGINT, title STRING, genres STRING"
LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
USERS_SCHEMA = "user_id BIGINT, age_band STRING, region STRING, signup_ts BIGINT"

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "catalog_updates": LINES_SCHEMA,
    "rating_feed": LINES_SCHEMA,
    "users": USERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log with its declared schema."""
    return read_table(spark, data_dir, "ratings")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie catalogue with its declared schema."""
    return read_table(spark, data_dir, "movies")


def read_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue-correction lines with their declared schema."""
    return read_table(spark, data_dir, "catalog_updates")


def read_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating-feed lines with their declared schema."""
    return read_table(spark, data_dir, "rating_feed")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is known about the accounts, with its declared schema."""
    return read_table(spark, data_dir, "users")


def all_present(*cols: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """The rows of the rating log with no null field; repeats and odd values stay."""
    return ratings.select(*RATING_COLUMNS).filter(all_present(*RATING_COLUMNS))

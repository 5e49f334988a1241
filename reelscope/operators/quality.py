"""Data-quality reports: defect counts by kind for the rating log and the catalogue.

Each report is one small table (check, count) computed in a handful of
aggregations, so bad data is visible before the study runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.genres import split_genres
from reelscope.sources.tables import RATING_COLUMNS

FAR_FUTURE_TS = 1893456000  # 2030-01-01T00:00:00Z
TITLE_MAX_CHARS = 120
NO_GENRE_MARKER = "(no genre)"
YEAR_SUFFIX = r" \([0-9]{4}\)$"

RATINGS_CHECKS = ("total", "null_item", "null_rating", "null_ts", "rating_off_grid", "ts_not_positive",
                  "ts_after_2030", "repeated_rows", "re_rated_pairs", "unknown_item")
CATALOG_CHECKS = ("total", "null_genres", "empty_genres", "no_genre_marker", "repeated_genre",
                  "blank_in_genre", "not_title_case", "title_blank_edges", "title_over_120",
                  "title_no_year")


def on_half_star_grid(rating) -> F.Column:
    return (rating >= 0.5) & (rating <= 5.0) & (F.floor(rating * 2) == rating * 2)


def _long_form(wide: DataFrame, checks, value: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return wide.selectExpr(f"stack({len(checks)}, {pairs}) as (check, {value})").select(
        "check", F.col(value).cast("bigint"))


def row_copies(ratings: DataFrame) -> DataFrame:
    """Distinct rows (nulls compared as equal) with how often each occurs."""
    return ratings.select(*RATING_COLUMNS).groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def ratings_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ten defect counts for the rating log (zero when clean).

    The counts are read off the grouping of the log by all four columns
    (distinct rows with their copy counts), so the null, range and repeat
    checks need one aggregation pass over the grouped rows.
    """
    copies = row_copies(ratings)
    n = F.col("n")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    basic = copies.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("total"),
        rows_where(F.col("item_id").isNull()).alias("null_item"),
        rows_where(F.col("rating").isNull()).alias("null_rating"),
        rows_where(F.col("ts").isNull()).alias("null_ts"),
        rows_where(F.col("rating").isNotNull() & ~on_half_star_grid(F.col("rating"))).alias("rating_off_grid"),
        rows_where(F.col("ts") <= 0).alias("ts_not_positive"),
        rows_where(F.col("ts") >= FAR_FUTURE_TS).alias("ts_after_2030"),
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_rows"),
    )
    re_rated = (copies.filter(F.col("item_id").isNotNull())
                .groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("versions"))
                .agg(F.count(F.when(F.col("versions") >= 2, 1)).alias("re_rated_pairs")))
    unknown = (copies.filter(F.col("item_id").isNotNull())
               .join(movies.select("item_id"), ["item_id"], "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_item")))
    parts = [_long_form(basic, RATINGS_CHECKS[:7] + ("repeated_rows",), "n_rows"),
             _long_form(re_rated, ["re_rated_pairs"], "n_rows"),
             _long_form(unknown, ["unknown_item"], "n_rows")]
    return union_all(parts)


def _any_element(arr, pred):
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def catalogue_quality(movies: DataFrame) -> DataFrame:
    """Eleven defect counts for the catalogue (zero when clean)."""
    g = split_genres("genres")
    title = F.col("title")
    flags = movies.select(
        F.col("genres").isNull().alias("null_genres"),
        (F.col("genres") == "").alias("empty_genres"),
        (F.col("genres") == NO_GENRE_MARKER).alias("no_genre_marker"),
        F.coalesce(F.size(F.array_distinct(g)) < F.size(g), F.lit(False)).alias("repeated_genre"),
        _any_element(g, lambda e: e.rlike(r"^[ ]|[ ]$")).alias("blank_in_genre"),
        _any_element(g, lambda e: e.rlike(r"^\p{Ll}")).alias("not_title_case"),
        title.rlike(r"^[ ]|[ ]$").alias("title_blank_edges"),
        (F.char_length(title) > TITLE_MAX_CHARS).alias("title_over_120"),
        (~F.trim(title).rlike(YEAR_SUFFIX)).alias("title_no_year"),
    )
    counted = [F.count(F.lit(1)).alias("total")]
    counted += [F.count(F.when(F.col(c), 1)).alias(c) for c in CATALOG_CHECKS[1:]]
    return _long_form(flags.agg(*counted), CATALOG_CHECKS, "n_movies")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)

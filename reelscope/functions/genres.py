"""Genre lists: pipe-delimited strings split without trimming or case folding."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GENRE_SEPARATOR = "|"


def split_genres(col: Column | str, sep: str = GENRE_SEPARATOR) -> Column:
    """Split on a literal separator, keeping empty elements ('' gives [''])."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), -1)


def genre_elements(movies: DataFrame, sep: str = GENRE_SEPARATOR) -> DataFrame:
    """One row per (movie, listed genre) with its 1-based position; null genres give none."""
    return movies.select(
        "item_id",
        F.posexplode(split_genres("genres", sep)).alias("pos", "genre"),
    ).select("item_id", (F.col("pos") + 1).cast("int").alias("genre_pos"), "genre")


def explode_genres(movies: DataFrame, sep: str = GENRE_SEPARATOR) -> DataFrame:
    """item_id, genre rows; a genre listed twice in one movie appears twice."""
    return movies.select("item_id", F.explode(split_genres("genres", sep)).alias("genre"))

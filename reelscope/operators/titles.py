"""Movies that the catalogue lists twice under equal or slightly different titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One differing character is allowed per so many characters of the longer name.
CHARACTERS_PER_EDIT = 10
GRAM = 5


def title_parts(title: Column) -> tuple[Column, Column]:
    """Lower-case name and year (null if there is none) of a title such as ``Name (1999)``."""
    trimmed = F.trim(title)
    year = F.regexp_extract(trimmed, r"\(([0-9]{4})\)$", 1)
    has_year = year != ""
    name = F.when(has_year, F.trim(F.substring(trimmed, F.lit(1), F.length(trimmed) - 6))).otherwise(trimmed)
    return F.lower(name), F.when(has_year, year)


def rare_grams(names: DataFrame) -> DataFrame:
    """(item_id, year, gram): the rarest stretches of GRAM characters of each name.

    An edit changes at most GRAM of a name's stretches.  Two names within the
    allowed edits therefore share one of their rarest GRAM * edits + 1, so only
    those need to meet, and common stretches hardly ever do.
    """
    places = F.sequence(F.lit(1), F.length("name") - GRAM + 1)
    grams = names.filter(F.length("name") >= CHARACTERS_PER_EDIT - 1).select(
        "item_id", "year", F.length("name").alias("n"),
        F.explode(F.array_distinct(F.transform(places, lambda i: F.substring("name", i, F.lit(GRAM))))).alias("gram"))
    counted = grams.join(grams.groupBy("gram").agg(F.count("*").alias("used")), "gram")
    # The other name may be longer, by a tenth of its own length.
    edits = F.floor(F.col("n") / (CHARACTERS_PER_EDIT - 1))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("used", "gram"))
    return counted.withColumn("rank", rank).filter(F.col("rank") <= GRAM * edits + 1).select("item_id", "year", "gram")


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Pairs of movies of one year (or both without) whose names differ in at most a tenth of the longer one's characters.

    Returns item_id (the lower one), other_item_id, both titles as stored, and
    distance, the least number of characters to insert, delete or replace.
    """
    name, year = title_parts(F.col("title"))
    names = movies.select("item_id", "title", name.alias("name"), F.coalesce(year, F.lit("")).alias("year"))

    def pairs(keyed: DataFrame, *key: str) -> DataFrame:
        a, b = keyed.alias("a"), keyed.alias("b")
        same = F.col("a.item_id") < F.col("b.item_id")
        for k in key:
            same &= F.col(f"a.{k}") == F.col(f"b.{k}")
        return a.join(b, same).select(F.col("a.item_id").alias("item_id"), F.col("b.item_id").alias("other_item_id"))

    met = pairs(names.select("item_id", "year", "name"), "year", "name").unionByName(
        pairs(rare_grams(names), "year", "gram")).distinct()
    other = names.select(*[F.col(c).alias(f"other_{c}") for c in ("item_id", "title", "name")])
    compared = met.join(names.drop("year"), "item_id").join(other, "other_item_id").withColumn(
        "distance", F.levenshtein("name", "other_name"))
    longer = F.greatest(F.length("name"), F.length("other_name"))
    return compared.filter(CHARACTERS_PER_EDIT * F.col("distance") <= longer).select(
        "item_id", "other_item_id", "title", "other_title", "distance")

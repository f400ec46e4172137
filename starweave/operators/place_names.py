"""One standard name for all spellings of a city or country.

Spellings that differ by case or outer blanks are the same name.  A rare name is taken
as a misspelling of a frequent one that is one character away and occurs in the same
surroundings: with the same postal code for a city, the same city for a country.

Names one character apart are found through their deletions: two such names share the
name itself or the name without one character.  So names meet in a join on these forms
instead of being compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = {"city": "postal_code", "country": "city"}  # each with what a misspelling must share
TIMES_HEAVIER = 10


def trimmed(value: Column) -> Column:
    """``value`` without white space at its ends, of any script."""
    return F.regexp_replace(value, r"(?U)^\s+|\s+$", "")


def _spellings(dim_place: DataFrame) -> DataFrame:
    """(level, value, spelling, name, partner, rows) of every non-NULL city and country."""
    levels = [
        F.struct(F.lit(level).alias("level"), F.col(level).alias("value"), trimmed(F.col(partner)).alias("partner"))
        for level, partner in LEVELS.items()
    ]
    spelling = trimmed(F.col("value"))
    return (
        dim_place.select(F.inline(F.array(*levels)))
        .where(F.col("value").isNotNull())
        .groupBy("level", "value", "partner")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("*", spelling.alias("spelling"), F.lower(spelling).alias("name"))
    )


def _misspellings(spellings: DataFrame, names: DataFrame) -> DataFrame:
    """(level, name, better): the heaviest name that each misspelling stands for."""
    places = F.sequence(F.lit(1), F.char_length("name"))
    without_one = F.transform(places, lambda i: F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1)))
    forms = F.when(F.char_length("name") > 0, F.array_append(without_one, F.col("name"))).otherwise(F.array("name"))
    known = (
        spellings.where(F.col("partner").isNotNull() & ~F.col("name").rlike(r"(?U)\d"))
        .select("level", "partner", "name")
        .distinct()
        .join(names.select("level", "name", "weight"), ["level", "name"])
        .select("level", "partner", "name", "weight", F.explode(F.array_distinct(forms)).alias("form"))
    )
    rare, often = known.alias("rare"), known.alias("often")
    same = [F.col(f"rare.{c}") == F.col(f"often.{c}") for c in ("level", "partner", "form")]
    return (
        rare.join(often, [*same, F.col("often.weight") >= TIMES_HEAVIER * F.col("rare.weight")])
        .where(F.levenshtein("rare.name", "often.name") == 1)
        .groupBy("rare.level", "rare.name")
        .agg(F.min(F.struct(-F.col("often.weight"), "often.name")).alias("best"))
        .select("level", "name", F.col("best.name").alias("better"))
    )


def standard_names(dim_place: DataFrame) -> DataFrame:
    """(level, value, standard_name, rows) for every city and country as it is written.

    A misspelling takes the heaviest of the names it can stand for, which may in turn
    be one of a still heavier name.  The standard name is the most frequent trimmed
    spelling of the last one.  Ties go to the smallest text.
    """
    spellings = _spellings(dim_place).checkpoint()
    names = spellings.groupBy("level", "name").agg(F.sum("rows").alias("weight"))
    links = _misspellings(spellings, names).checkpoint()
    # Each link leads to a name of ten times the weight, so there are few steps; each pass doubles them.
    while True:
        further = links.select("level", F.col("name").alias("better"), F.col("better").alias("best"))
        longer = links.join(further, ["level", "better"], "left")
        if not longer.where(F.col("best").isNotNull()).head(1):
            break
        links = longer.select("level", "name", F.coalesce("best", "better").alias("better")).checkpoint()
    usual = (
        spellings.groupBy("level", "name", "spelling")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("level", F.col("name").alias("better"))
        .agg(F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("standard_name"))
    )
    return (
        spellings.groupBy("level", "value", "name")
        .agg(F.sum("rows").alias("rows"))
        .join(links, ["level", "name"], "left")
        .withColumn("better", F.coalesce("better", "name"))
        .join(usual, ["level", "better"])
        .select("level", "value", "standard_name", "rows")
    )


def with_standard_names(dim_place: DataFrame, names: DataFrame) -> DataFrame:
    """``dim_place`` with standard cities and countries, and the country codes of these."""
    for level in LEVELS:
        own = names.where(F.col("level") == level).select(F.col("value").alias(level), F.col("standard_name").alias("_standard"))
        dim_place = dim_place.join(own, level, "left").withColumn(level, F.col("_standard")).drop("_standard")
    return dim_place.select("place_id", F.substring("country", 1, 3).alias("country_code"), "country", "city", "postal_code")

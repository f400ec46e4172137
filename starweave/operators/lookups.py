"""Existence checks of keys and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keys_of(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Each distinct ``key`` of ``df`` once, with ``flag`` true.

    A left join leaves ``flag`` NULL where the key is missing, and never multiplies
    the rows that are checked.
    """
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def rows_not_in(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The distinct rows of ``rows`` that equal no row of ``others`` in every column, NULLs being equal.

    One aggregate over both tables: repeats are merged before the shuffle, and nothing is sorted.
    """
    columns = rows.columns
    both = rows.withColumn("_other", F.lit(False)).unionByName(others.select(*columns, F.lit(True).alias("_other")))
    return both.groupBy(*columns).agg(F.max("_other").alias("_other")).where(~F.col("_other")).drop("_other")

"""Loading the source and mart tables with their declared schemas.

A table named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of
Parquet files).  Reading with the declared schema skips inference and lets the
scan prune columns and push filters down to the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from starweave.sources.schemas import MART_SCHEMAS, SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source or mart table with its declared schema."""
    schema = {**SOURCE_SCHEMAS, **MART_SCHEMAS}[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


@dataclass(frozen=True)
class Sources:
    """The five invoicing sources a warehouse is built from."""

    customers: DataFrame
    products: DataFrame
    prices: DataFrame
    invoices: DataFrame
    invoice_lines: DataFrame

    def with_invoices(self, invoices: DataFrame) -> "Sources":
        return replace(self, invoices=invoices)


@dataclass(frozen=True)
class Mart:
    """The four tables of the ready-made sales mart."""

    customers: DataFrame
    products: DataFrame
    time: DataFrame
    sales: DataFrame


def load_sources(spark: SparkSession, root: str) -> Sources:
    return Sources(*(read_table(spark, root, name) for name in SOURCE_SCHEMAS))


def load_mart(spark: SparkSession, root: str) -> Mart:
    return Mart(*(read_table(spark, root, name) for name in MART_SCHEMAS))

"""Loading raw invoicing files into source tables with declared types.

Each raw table is read with the schema its files carry, and every declared
column is converted with ``try_cast``.  A row is quarantined when its first
column (the key) is NULL or when a non-NULL value cannot be held by the
declared type without change (2.7 is no quantity, and a third decimal no price);
every other row is written unchanged, repeats, blanks and
dirty values included.  Quarantined rows are kept as JSON text with the table
name and the rule they failed, in a table partitioned by source table.

Writes replace whole tables, and each table's part of the quarantine, so running
the load again after a stop leaves every table complete with each row once.  A raw
file without one of the declared columns stops the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from starweave.sources.schemas import SOURCE_SCHEMAS
from starweave.sources.tables import table_path

QUARANTINE_TABLE = "_quarantine"
QUARANTINE_SCHEMA = "raw_row string, failed_rule string, table_name string"
INGEST_SUMMARY_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"


def _same_value(source: Column, value: Column, raw_type: DataType, declared: DataType) -> Column:
    """Whether the declared type holds the raw value itself, not a rounded or cut one."""
    if raw_type == declared:
        return F.lit(True)
    if isinstance(declared, NumericType):
        exact = "decimal(38,18)"  # text, fractions and whole numbers alike
        return F.coalesce(source.try_cast(exact) == value.try_cast(exact), F.lit(False))
    if isinstance(raw_type, StringType):
        return F.lit(True)  # a date written in another form is still that date
    return F.coalesce(value.try_cast(raw_type) == source, F.lit(False))


def _checked(raw: DataFrame, name: str) -> DataFrame:
    """The declared columns plus ``failed_rule`` (NULL when the row is kept)."""
    schema = SOURCE_SCHEMAS[name]
    converted: list[Column] = []
    rules: list[Column] = []
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"raw {name} has no column {', '.join(missing)}")
    for i, field in enumerate(schema.fields):
        source = F.col(field.name)
        value = source.try_cast(field.dataType)
        changed = source.isNotNull() & (value.isNull() | ~_same_value(source, value, raw.schema[field.name].dataType, field.dataType))
        rules.append(F.when(changed, F.lit(f"type:{field.name}")))
        if i == 0:
            rules.insert(0, F.when(value.isNull(), F.lit(f"null_key:{field.name}")))
        converted.append(value.alias(field.name))
    payload = F.to_json(F.struct(*[F.col(c) for c in raw.columns]))
    return raw.select(*converted, F.coalesce(*rules).alias("failed_rule"), payload.alias("raw_row"))


def ingest_sources(spark: SparkSession, raw_root: str, source_root: str) -> DataFrame:
    """Load the five raw tables of ``raw_root`` into ``source_root``.

    Source tables land at ``<source_root>/<table>.parquet`` (the layout
    ``load_sources`` reads) and rejected rows in
    ``<source_root>/_quarantine`` with (raw_row, failed_rule, table_name).
    Returns one row per table: rows read, written and quarantined.
    """
    quarantine_path = f"{source_root.rstrip('/')}/{QUARANTINE_TABLE}"
    summary = []
    for name, schema in SOURCE_SCHEMAS.items():
        checked = _checked(spark.read.parquet(table_path(raw_root, name)), name)
        target = table_path(source_root, name)
        checked.where(F.col("failed_rule").isNull()).select(*schema.fieldNames()).write.mode(
            "overwrite"
        ).parquet(target)
        (
            checked.where(F.col("failed_rule").isNotNull())
            .select("raw_row", "failed_rule")
            .write.mode("overwrite")
            .parquet(f"{quarantine_path}/table_name={name}")
        )
        written = spark.read.parquet(target).count()
        rejected = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).where(F.col("table_name") == name).count()
        summary.append((name, written + rejected, written, rejected))
    return spark.createDataFrame(summary, INGEST_SUMMARY_SCHEMA)

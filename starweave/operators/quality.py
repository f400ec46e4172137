"""Declared hierarchies of the star, and the checks that validate them.

A hierarchy is an ordered list of levels, each the child of the next.  A
validation flags

* ``CHILD OF``: every row whose non-NULL child value occurs with two or more
  distinct non-NULL parent values in the dimension;
* ``NOT NULL``: every row where a level other than the key is NULL;

and reports (label, row_key, relationship, level, parent_level), one row per
distinct finding, row_key being the dimension key as text.

Plan: all edges of a hierarchy are checked in one pass.  The dimension is
unpivoted into (edge, child value, parent value) rows, one aggregate per
(edge, child value) keeps the values with more than one parent (min <> max,
with partial aggregation before the shuffle), and one semi-join with that
list brings back the offending rows.  No
window partitioned by a level is used, so a level with few values (an age
band, a sex) never funnels its rows into few tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Hierarchy:
    """``levels[0]`` is the dimension key; each level is the child of the next."""

    name: str
    table: str
    levels: tuple[str, ...]
    label: str

    @property
    def key(self) -> str:
        return self.levels[0]

    def edges(self) -> list[tuple[str, str]]:
        return list(zip(self.levels, self.levels[1:]))


# The four hierarchies declared on the star, with their validation labels
PRODUCT = Hierarchy("product", "dim_product", ("product_id", "name", "subcategory", "category"), "test dim prod")
CUSTOMER = Hierarchy("customer", "dim_customer", ("customer_id", "age_band", "sex"), "test dim client")
PLACE = Hierarchy("place", "dim_place", ("place_id", "postal_code", "city", "country"), "test dim lieu")
CALENDAR = Hierarchy(
    "calendar",
    "dim_calendar",
    ("day_id", "day_name", "day_of_year", "week", "month", "quarter", "year"),
    "test dim temps",
)
HIERARCHIES = (PRODUCT, CUSTOMER, PLACE, CALENDAR)

EXCEPTION_COLUMNS = ("label", "row_key", "relationship", "level", "parent_level")


def _edge_rows(dim: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """(row_key, level, parent_level, child, parent) for every row and edge,
    values as text (exact for strings and integers)."""
    edges = F.array(
        *[
            F.struct(
                F.lit(child).alias("level"),
                F.lit(parent).alias("parent_level"),
                F.col(child).cast("string").alias("child"),
                F.col(parent).cast("string").alias("parent"),
            )
            for child, parent in hierarchy.edges()
        ]
    )
    return dim.select(
        F.col(hierarchy.key).cast("string").alias("row_key"), F.inline(edges)
    )


def validate_hierarchy(
    dim: DataFrame,
    hierarchy: Hierarchy,
    label: str | None = None,
    check_nulls: bool = True,
    reported: DataFrame | None = None,
) -> DataFrame:
    """Findings of one hierarchy on its dimension, tagged with ``label``.
    ``check_nulls`` False leaves out the ``NOT NULL`` findings.  Only rows of
    ``reported`` are flagged if it is given, such as the new rows of a refresh; whether
    a value has several parents is still decided by the whole dimension."""
    label = hierarchy.label if label is None else label
    reported = dim if reported is None else reported
    edge_rows = _edge_rows(dim, hierarchy)
    conflicts = (
        edge_rows.where(F.col("child").isNotNull() & F.col("parent").isNotNull())
        .groupBy("level", "child")
        .agg(F.min("parent").alias("low"), F.max("parent").alias("high"))
        .where(F.col("low") != F.col("high"))
        .select("level", "child")
    )
    child_of = _edge_rows(reported, hierarchy).join(conflicts, ["level", "child"], "left_semi").select(
        F.lit(label).alias("label"),
        "row_key",
        F.lit("CHILD OF").alias("relationship"),
        "level",
        "parent_level",
    )
    if not check_nulls:
        return child_of.distinct()
    null_levels = F.array(
        *[F.when(F.col(level).isNull(), F.lit(level)) for level in hierarchy.levels[1:]]
    )
    not_null = (
        reported.select(
            F.col(hierarchy.key).cast("string").alias("row_key"),
            F.explode(F.array_compact(null_levels)).alias("level"),
        )
        .select(
            F.lit(label).alias("label"),
            "row_key",
            F.lit("NOT NULL").alias("relationship"),
            "level",
            F.lit(None).cast("string").alias("parent_level"),
        )
    )
    return child_of.unionByName(not_null).distinct()


def exception_rows(dim: DataFrame, exceptions: DataFrame, key: str, label: str) -> DataFrame:
    """Dimension rows whose key (as text) is a row_key of ``label``'s
    findings, each once, read from the dimension that was validated."""
    keys = exceptions.where(F.col("label") == label).select("row_key").distinct()
    return dim.join(keys, dim[key].cast("string").eqNullSafe(keys["row_key"]), "left_semi")


def profile_hierarchies(dims: dict[str, DataFrame], hierarchies=HIERARCHIES) -> DataFrame:
    """One row per level: hierarchy, level, position (0 for the key), parent
    level, distinct non-NULL members and NULL count.  Levels are unpivoted
    into one (level, value) column so each dimension is scanned once."""
    profiles = []
    for h in hierarchies:
        pairs = F.array(
            *[
                F.struct(F.lit(level).alias("level"), F.col(level).cast("string").alias("value"))
                for level in h.levels
            ]
        )
        stats = (
            dims[h.table]
            .select(F.inline(pairs))
            .groupBy("level")
            .agg(
                F.count_distinct("value").alias("members"),
                F.count_if(F.col("value").isNull()).alias("nulls"),
            )
        )
        positions = dims[h.table].sparkSession.createDataFrame(
            [(level, i, h.levels[i + 1] if i + 1 < len(h.levels) else None) for i, level in enumerate(h.levels)],
            "level string, position int, parent_level string",
        )
        profiles.append(
            positions.join(stats, "level", "left").select(
                F.lit(h.name).alias("hierarchy"),
                "level",
                "position",
                "parent_level",
                F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
            )
        )
    result = profiles[0]
    for p in profiles[1:]:
        result = result.unionByName(p)
    return result


def audit_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per (table, key column): rows, distinct non-NULL keys, keys found on
    two or more rows, and passed (no duplicated key).  NULL keys are exempt."""
    audits = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        audits.append(
            per_key.agg(
                F.sum("rows").alias("rows"),
                F.count(key).alias("distinct_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("rows") >= 2)).alias("duplicated_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                "distinct_keys",
                "duplicated_keys",
                (F.col("duplicated_keys") == 0).alias("passed"),
            )
        )
    result = audits[0]
    for audit in audits[1:]:
        result = result.unionByName(audit)
    return result

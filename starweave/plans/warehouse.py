"""Building, refreshing, validating and reporting on the stored warehouse.

``build_warehouse`` stores the four dimensions, then the sales fact built
from the stored dimensions, audits the customer and calendar keys and only
then publishes all five tables as one version (see ``starweave.plans.store``).
Reading the stored dimensions back for the fact also cuts the lineage: the
fact job starts from Parquet rather than recomputing the dimensions, and an
executor lost during the fact job never forces them to be recomputed.

``refresh_warehouse`` recomputes every table from the current sources and
publishes them together; appending alone would be wrong because a new
invoice can move a customer's age band.

``apply_invoice_changes`` merges a change set of newly loaded invoices into
the current version: it updates the bands of the customers those invoices
name, widens the calendar, takes new products and places from the sources, and
adds only the fact rows not already stored, so the result equals a full rebuild as
long as only invoices and what they name are new.  It keeps two small helper tables
with each version: every invoiced customer's latest invoice date, and the first and
last invoice dates.

``apply_invoice_corrections`` replaces invoices by versions that were sent again.
Sales, bands and calendar days that only the replaced versions gave disappear.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.calendar import day_key
from starweave.operators import dimensions, quality
from starweave.operators.facts import sales_fact
from starweave.operators.lookups import rows_not_in
from starweave.plans import mart as mart_reports
from starweave.plans import reports
from starweave.plans.star import STAR_TABLES
from starweave.plans.store import Version, WarehouseStore, until_published
from starweave.sources.tables import Mart, Sources, load_mart, load_sources

CUSTOMER_LATEST = "customer_latest_invoice"
# The stored fact is partitioned by the year of its day key, so that merging
# new rows reads only the years a change set touches.
FACT_PARTITION = "_sale_year"
INVOICE_BOUNDS = "invoice_date_bounds"
HELPER_TABLES = (CUSTOMER_LATEST, INVOICE_BOUNDS)

EXCEPTIONS = "dimension_exceptions"

SUMMARY_SCHEMA = "table_name string, rows bigint"
CHANGE_SCHEMA = f"{SUMMARY_SCHEMA}, added bigint, removed bigint"
REPORT_SUMMARY_SCHEMA = "report_name string, rows bigint"


class DuplicateKeys(RuntimeError):
    """A dimension key occurs twice; the version was not published."""


def _audit_and_publish(
    store: WarehouseStore, version: str, tables: dict[str, list[str]], since: Version
) -> Version:
    """Audit the customer and calendar keys among the written ``tables``, then publish them."""
    keys = {"dim_customer": "customer_id", "dim_calendar": "day_id"}
    checked = {t: (store.read_paths(tables[t]), key) for t, key in keys.items() if t in tables}
    failed = [r for r in quality.audit_keys(checked).collect() if not r["passed"]] if checked else []
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['key_column']}: {r['duplicated_keys']}" for r in failed)
        raise DuplicateKeys(f"duplicated keys, version {version} not published ({detail})")
    return store.publish(version, tables, since)


def _summary(spark: SparkSession, version: Version) -> DataFrame:
    return spark.createDataFrame([(t, version.rows[t]) for t in STAR_TABLES], SUMMARY_SCHEMA)


def _sources(spark: SparkSession, sources: Sources | str) -> Sources:
    return load_sources(spark, sources) if isinstance(sources, str) else sources


def _sale_year(day_id) -> F.Column:
    return F.substring_index(day_id, "-", -1).cast("int")


def with_sale_year(fact: DataFrame) -> DataFrame:
    """``fact`` with the year by which its files are laid out."""
    return fact.withColumn(FACT_PARTITION, _sale_year(F.col("day_id")))


def _write_fact(store: WarehouseStore, version: str, fact: DataFrame) -> str:
    return store.write(with_sale_year(fact), version, "fact_sales", [FACT_PARTITION])


def _fact_of_stored_dimensions(sources: Sources, dims: dict[str, DataFrame], invoices: DataFrame) -> DataFrame:
    """The fact rows whose customer, place, product and day all occur in ``dims``.

    Customers and invoices are narrowed to the stored keys before they meet the
    lines, so the check costs joins of their size only.
    """
    customers = sources.customers.join(dims["dim_customer"].select("customer_id"), "customer_id", "left_semi").join(
        dims["dim_place"].select(F.col("place_id").alias("customer_id")), "customer_id", "left_semi"
    )
    dated = invoices.withColumn("_day", day_key(F.col("invoice_date"))).join(
        dims["dim_calendar"].select(F.col("day_id").alias("_day")), "_day", "left_semi"
    )
    return sales_fact(sources.invoice_lines, dated.drop("_day"), customers, sources.prices, dims["dim_product"])


def build_warehouse(spark: SparkSession, sources: Sources | str, warehouse_root: str) -> DataFrame:
    """Build and publish a complete new version; returns (table_name, rows).

    ``sources`` is the folder of the source tables or the loaded tables.  If another
    job changes one of the tables during the build, the build starts again."""
    sources = _sources(spark, sources)
    store = WarehouseStore(spark, warehouse_root)

    def build() -> Version:
        since, version = store.current_or_empty(), store.new_version()
        paths, dims = _write_dimensions(store, version, sources)
        fact = _fact_of_stored_dimensions(sources, dims, sources.invoices)
        paths["fact_sales"] = [_write_fact(store, version, fact)]
        return _audit_and_publish(store, version, paths, since)

    return _summary(spark, until_published(build))


def _write_dimensions(
    store: WarehouseStore, version: str, sources: Sources
) -> tuple[dict[str, list[str]], dict[str, DataFrame]]:
    """Write the four dimensions and the helper tables; returns their folders and the stored tables."""
    paths: dict[str, list[str]] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        paths[name] = [store.write(df, version, name)]
        return store.read_paths(paths[name])

    latest = put(CUSTOMER_LATEST, dimensions.latest_invoice_dates(sources.invoices))
    bounds = put(INVOICE_BOUNDS, dimensions.invoice_date_bounds(sources.invoices))
    dims = {
        "dim_customer": put("dim_customer", dimensions.customer_rows_from_latest(sources.customers, latest)),
        "dim_product": put("dim_product", dimensions.product_dimension(sources.products)),
        "dim_place": put("dim_place", dimensions.place_dimension(sources.customers)),
        "dim_calendar": put("dim_calendar", dimensions.calendar_from_bounds(bounds)),
    }
    return paths, dims


def store_dimensions(spark: SparkSession, sources: Sources | str, warehouse_root: str) -> Version:
    """Store and publish the four dimensions as they are, duplicated keys included, to validate them."""
    sources, store = _sources(spark, sources), WarehouseStore(spark, warehouse_root)

    def build() -> Version:
        since, version = store.current_or_empty(), store.new_version()
        paths, _ = _write_dimensions(store, version, sources)
        return store.publish(version, paths, since)

    return until_published(build)


REFRESHABLE = ("dim_customer", "dim_product", "dim_place", "dim_calendar", "fact_sales")


def refresh_tables(spark: SparkSession, sources: Sources | str, warehouse_root: str, tables: Sequence[str]) -> DataFrame:
    """Refresh only ``tables`` of the stored warehouse, one after the other.

    A dimension is recomputed from the current sources, and the fact holds the
    current sales whose keys all occur in the stored dimensions.  Each refreshed
    table is published at once, the others stay as they are.  A dimension with a
    duplicated key is not published.  Returns (table_name, rows, refreshed).
    """
    unknown = set(tables) - set(REFRESHABLE)
    if unknown:
        raise ValueError(f"no such warehouse table: {', '.join(sorted(unknown))}")
    sources, store = _sources(spark, sources), WarehouseStore(spark, warehouse_root)

    def refresh(table: str) -> Version:
        current, version = store.current(), store.new_version()
        if table == "fact_sales":
            dims = {t: store.read_paths(p) for t, p in current.paths.items() if t.startswith("dim_")}
            path = _write_fact(store, version, _fact_of_stored_dimensions(sources, dims, sources.invoices))
        else:
            made = {
                "dim_customer": lambda: dimensions.customer_dimension(sources.customers, sources.invoices),
                "dim_product": lambda: dimensions.product_dimension(sources.products),
                "dim_place": lambda: dimensions.place_dimension(sources.customers),
                "dim_calendar": lambda: dimensions.calendar_dimension(sources.invoices),
            }[table]()
            path = store.write(made, version, table)
        return _audit_and_publish(store, version, {table: [path]}, current)

    for table in tables:
        until_published(lambda: refresh(table))
    rows = store.current().rows
    return spark.createDataFrame([(t, rows[t], t in tables) for t in STAR_TABLES], f"{SUMMARY_SCHEMA}, refreshed boolean")


def refresh_warehouse(spark: SparkSession, sources: Sources | str, warehouse_root: str) -> DataFrame:
    """Recompute every table from the current sources and publish them as a
    new version.  Readers keep the old version until the publication."""
    return build_warehouse(spark, sources, warehouse_root)


def apply_invoice_changes(
    spark: SparkSession, sources: Sources, new_invoices: DataFrame, warehouse_root: str
) -> DataFrame:
    """Merge ``new_invoices`` (and their lines) into the current version.

    ``sources`` are the source tables; only ``new_invoices`` are read from the
    invoices side.  Products, places and prices may be new too, but lines of invoices
    merged earlier are not looked at again: where such a line resolves only now,
    refresh the warehouse.  Applying the same change set again changes nothing.
    """
    store = WarehouseStore(spark, warehouse_root)
    return _summary(spark, until_published(lambda: _merge_invoices(store, sources, new_invoices)))


def _merge_invoices(store: WarehouseStore, sources: Sources, new_invoices: DataFrame) -> Version:
    current, version = store.current(), store.new_version()
    old = {t: store.read_paths(p) for t, p in current.paths.items()}
    paths: dict[str, list[str]] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        paths[name] = [store.write(df, version, name)]
        return store.read_paths(paths[name])

    changed_latest = dimensions.latest_invoice_dates(new_invoices)
    latest = put(
        CUSTOMER_LATEST,
        old[CUSTOMER_LATEST].unionByName(changed_latest).groupBy("customer_id").agg(F.max("latest").alias("latest")),
    )
    changed_ids = changed_latest.select("customer_id")
    dims = {
        "dim_customer": put(
            "dim_customer",
            old["dim_customer"]
            .join(changed_ids, "customer_id", "left_anti")
            .unionByName(
                dimensions.customer_rows_from_latest(
                    sources.customers, latest.join(changed_ids, "customer_id", "left_semi")
                )
            ),
        ),
        "dim_product": put("dim_product", dimensions.product_dimension(sources.products)),
        "dim_place": put("dim_place", dimensions.place_dimension(sources.customers)),
    }
    bounds = put(
        INVOICE_BOUNDS,
        old[INVOICE_BOUNDS]
        .unionByName(dimensions.invoice_date_bounds(new_invoices))
        .agg(F.min("first").alias("first"), F.max("last").alias("last")),
    )
    dims["dim_calendar"] = put("dim_calendar", dimensions.calendar_from_bounds(bounds))

    candidates = _fact_of_stored_dimensions(sources, dims, new_invoices)
    # Only stored fact rows of the days the change set's invoices fall on can
    # equal a new row.  Their years (a handful, bounded by the calendar span)
    # select the stored partitions to read; their days filter
    # those partitions.
    new_days = new_invoices.where(F.col("invoice_date").isNotNull()).select(
        day_key(F.col("invoice_date")).alias("day_id")
    ).distinct()
    years = [r[0] for r in new_days.select(_sale_year(F.col("day_id"))).distinct().collect()]
    stored_same_days = (
        old["fact_sales"]
        .where(F.col(FACT_PARTITION).isin(years))
        .drop(FACT_PARTITION)
        .join(new_days, "day_id", "left_semi")
    )
    delta_path = _write_fact(store, version, rows_not_in(candidates, stored_same_days))
    if store.read_paths([delta_path]).head(1):
        paths["fact_sales"] = [*current.paths["fact_sales"], delta_path]
    return _audit_and_publish(store, version, paths, current)


def last_versions(invoices: DataFrame) -> DataFrame:
    """The newest version of every invoice by loading time, then date, then customer, NULLs lowest."""
    version = F.struct("loaded_at", "invoice_date", "customer_id")
    newest = invoices.groupBy("invoice_id").agg(F.max(version).alias("version"))
    return newest.select("invoice_id", "version.*").select("invoice_id", "customer_id", "invoice_date", "loaded_at")


def apply_invoice_corrections(
    spark: SparkSession, sources: Sources, corrections: DataFrame, warehouse_root: str
) -> DataFrame:
    """Let every invoice named in ``corrections`` count in its newest version only.

    ``sources.invoices`` holds all versions received so far, those in ``corrections``
    included; products, customers and prices are those of the stored warehouse.  A
    sale depends on its customer's invoices of its day alone, so only the sales of
    customers and days that a version of a corrected invoice names are computed again and
    compared; the others are copied from the stored fact.  Returns (table_name, rows,
    added, removed), where a changed row counts as added and as removed.  Applying the
    same corrections again changes nothing.
    """
    store = WarehouseStore(spark, warehouse_root)
    changes = until_published(lambda: _replace_invoices(store, sources, corrections))
    return spark.createDataFrame(changes, CHANGE_SCHEMA)


def _replace_invoices(store: WarehouseStore, sources: Sources, corrections: DataFrame) -> list[tuple[str, int, int, int]]:
    current, version = store.current(), store.new_version()
    old = store.read_version(current)
    corrected = sources.with_invoices(last_versions(sources.invoices))
    paths, dims = _write_dimensions(store, version, corrected)

    versions = sources.invoices.join(corrections.select("invoice_id"), "invoice_id", "left_semi")
    dated = versions.where(F.col("invoice_date").isNotNull())
    day = day_key(F.col("invoice_date")).alias("day_id")
    touched = store.read_paths([store.write(dated.select("customer_id", day).distinct(), version, "corrected_sales")])
    key = ["customer_id", "day_id"]
    invoices = corrected.invoices.select("*", day).join(touched, key, "left_semi").drop("day_id")
    stored = old["fact_sales"]
    again = _write_fact(store, version, _fact_of_stored_dimensions(corrected, dims, invoices))
    others = stored.join(touched, key, "left_anti").select(*stored.columns)
    kept = store.write(with_sale_year(others), version, "fact_sales.kept", [FACT_PARTITION])
    paths["fact_sales"] = [kept, again]

    sales = store.read_paths([again]).drop(FACT_PARTITION)
    compared = {t: (dims[t], old[t]) for t in dims} | {"fact_sales": (sales, stored.join(touched, key, "left_semi"))}
    changes = {t: (rows_not_in(new, before).count(), rows_not_in(before, new).count()) for t, (new, before) in compared.items()}
    rows = _audit_and_publish(store, version, paths, current).rows
    return [(t, rows[t], *changes[t]) for t in STAR_TABLES]


def read_warehouse(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The tables of the current published version."""
    return WarehouseStore(spark, warehouse_root).read_current()


def _write_reports(spark: SparkSession, results: dict[str, DataFrame], report_root: str) -> DataFrame:
    counts = []
    for name, df in results.items():
        path = f"{report_root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, REPORT_SUMMARY_SCHEMA)


def run_warehouse_reports(spark: SparkSession, warehouse_root: str, report_root: str) -> DataFrame:
    """Write the four warehouse reports of the current version as tables.

    All four read the same published version.  revenue_by_product is written
    in product id order (range-partitioned, one sorted file per range)."""
    w = read_warehouse(spark, warehouse_root)
    fact = w["fact_sales"]
    return _write_reports(
        spark,
        {
            "revenue_by_product": reports.revenue_by_product(fact, w["dim_product"]),
            "revenue_category_month_rollup": reports.revenue_category_month_rollup(
                fact, w["dim_product"], w["dim_calendar"]
            ),
            "revenue_rank_by_age_band": reports.revenue_rank_by_age_band(fact, w["dim_customer"]),
            "top_products_by_quantity": reports.top_products_by_quantity(fact, w["dim_product"]),
        },
        report_root,
    )


def run_mart_reports(spark: SparkSession, mart: Mart | str, report_root: str) -> DataFrame:
    """Write the mart's subtotal and ranking reports as tables.

    ``mart`` is the folder of the four mart tables (read with their declared
    schemas) or the loaded tables."""
    if isinstance(mart, str):
        mart = load_mart(spark, mart)
    return _write_reports(
        spark,
        {
            "avg_sale_rollup": mart_reports.avg_sale_rollup(mart),
            "avg_sale_cube": mart_reports.avg_sale_cube(mart),
            "yearly_rollup_rank": mart_reports.yearly_rollup_rank(mart),
            "best_product_per_year": mart_reports.best_product_per_year(mart),
        },
        report_root,
    )


def run_dimension_validation(
    spark: SparkSession,
    warehouse_root: str,
    labels: dict[str, str] | None = None,
    check_nulls: bool = True,
    changed_since: int | None = None,
) -> DataFrame:
    """Validate the four hierarchies of the current version under their labels.

    Stores, as tables of the store ``<warehouse>/quality``, published together:

    * ``dimension_exceptions``: the findings of every label.  Each run replaces
      those of its own labels, also when it finds nothing, and keeps the others;
    * ``exceptions_<dimension>``: the flagged rows of each dimension;
    * ``hierarchy_profile``: levels, parents, member and NULL counts.

    ``labels`` maps a hierarchy name (product, customer, place, calendar) to
    its label; ``check_nulls`` False leaves NULL levels out.  With ``changed_since``,
    the number of an earlier publication, only rows that it does not hold are
    reported; their parents are still compared over the whole dimension.  Returns the
    stored findings of the labels of this run.
    """
    warehouse, results = WarehouseStore(spark, warehouse_root), WarehouseStore(spark, f"{warehouse_root.rstrip('/')}/quality")
    dims = warehouse.read_current()
    before = {} if changed_since is None else warehouse.read_version(warehouse.published(changed_since))
    labels = labels or {h.name: h.label for h in quality.HIERARCHIES}
    chosen = [h for h in quality.HIERARCHIES if h.name in labels]
    reported = {h.table: rows_not_in(dims[h.table], before[h.table]) if before else None for h in chosen}
    own = F.col("label").isin(list(labels.values()))

    def validate() -> str:
        since, version = results.current_or_empty(), results.new_version()
        found = reduce(
            DataFrame.unionByName,
            [quality.validate_hierarchy(dims[h.table], h, labels[h.name], check_nulls, reported[h.table]) for h in chosen],
        )
        if EXCEPTIONS in since.paths:
            found = found.unionByName(results.read_version(since)[EXCEPTIONS].where(~own))
        paths = {EXCEPTIONS: [results.write(found, version, EXCEPTIONS)]}
        stored = results.read_paths(paths[EXCEPTIONS]).where(own)
        for h in chosen:
            table = f"exceptions_{h.table}"
            flagged = quality.exception_rows(dims[h.table], stored, h.key, labels[h.name])
            paths[table] = [results.write(flagged, version, table)]
        paths["hierarchy_profile"] = [results.write(quality.profile_hierarchies(dims, chosen), version, "hierarchy_profile")]
        results.publish(version, paths, since)
        return paths[EXCEPTIONS][0]

    return results.read_paths([until_published(validate)]).where(own).select(*quality.EXCEPTION_COLUMNS)


def store_customer_segments(dim_customer: DataFrame, path: str) -> None:
    """Store the customer dimension split into one folder per (age band, sex),
    so that selecting a segment reads only that segment's files."""
    dim_customer.write.mode("overwrite").partitionBy("age_band", "sex").parquet(path)


def customer_segment(spark: SparkSession, path: str, age_band: str, sex: str) -> DataFrame:
    """customer_id of the stored customers of one segment.  Values compare
    exactly, so 'f' and 'F ' are other segments; the filter on the partition
    columns prunes every other folder."""
    stored = spark.read.schema("customer_id bigint, age_band string, sex string").parquet(path)
    return (
        stored.where((F.col("age_band") == age_band) & (F.col("sex") == sex))
        .select("customer_id")
        .distinct()
    )

"""The sales fact and daily revenue kept current while invoice lines arrive.

Each micro-batch of lines is resolved against the static invoices, customers,
prices and products exactly as the batch fact does.  Its distinct rows are compared
with the stored fact of the years they fall in, and only new ones are added.  So a
line whose row is stored adds nothing, whatever the arrival order or batching, and
the stream keeps no state of its own that would grow with the fact.

Few rows repeat another one.  Comparing hashes finds those that may, and only these are
compared whole; the others are written where they are.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starweave.functions.measures import AMOUNT_TYPE
from starweave.operators.facts import dated_sales, fact_of_lines
from starweave.operators.lookups import rows_not_in
from starweave.plans.store import COMPACT_AFTER, Version, WarehouseStore, until_published
from starweave.plans.warehouse import FACT_PARTITION, with_sale_year
from starweave.sources.tables import Sources
from starweave.streaming.common import Batch, publishing_once

FACT_TABLE = "fact_sales"
DAY_REVENUE_TABLE = "revenue_by_day"


MOST_REPEATED = 8_000_000  # hashes sent to every task, about 200 MB
ROWS_PER_TASK = 1_000_000


def _rows_not_stored(store: WarehouseStore, version: str, rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The same as ``rows_not_in``, which is left to compare the rows whose hash occurs more than once."""
    hash_of = F.xxhash64(*rows.columns)
    hashes = rows.select(hash_of.alias("_hash"), F.lit(True).alias("_new")).unionByName(
        stored.select(hash_of.alias("_hash"), F.lit(False).alias("_new"))
    )
    repeated = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("n"), F.max("_new").alias("_new")).where("n > 1 AND _new")
    repeated = store.read_paths([store.write(repeated.select("_hash"), version, "repeated_hashes")])
    if repeated.count() > MOST_REPEATED:
        return rows_not_in(rows, stored)

    def having(df: DataFrame, how: str) -> DataFrame:
        return df.withColumn("_hash", hash_of).join(F.broadcast(repeated), "_hash", how).drop("_hash")

    return having(rows, "left_anti").unionByName(rows_not_in(having(rows, "left_semi"), having(stored, "left_semi")))


def _new_rows(store: WarehouseStore, current: Version, version: str, rows: DataFrame) -> tuple[list[str], DataFrame]:
    """Write those of ``rows`` that ``current`` does not hold, each once; returns the fact's folders and the new rows."""
    folders = list(current.paths.get(FACT_TABLE, ()))
    stored = rows.where(F.lit(False))
    if folders:
        years = [r[0] for r in rows.select(FACT_PARTITION).distinct().collect()]  # bounded by the calendar
        stored = store.read_paths(folders).where(F.col(FACT_PARTITION).isin(years))
    tasks = rows.count() // ROWS_PER_TASK + 1  # each writes a file for every year
    added = store.write(_rows_not_stored(store, version, rows, stored).coalesce(tasks), version, FACT_TABLE, [FACT_PARTITION])
    new = store.read_paths([added])
    if new.head(1):
        folders.append(added)
    if len(folders) > COMPACT_AFTER:
        folders = [store.write(store.read_paths(folders), version, f"{FACT_TABLE}.compacted", [FACT_PARTITION])]
    return folders, new


def _days_with(store: WarehouseStore, current: Version, version: str, new: DataFrame) -> str:
    """Write the stored daily revenue with the ``new`` fact rows added; returns its folder."""
    days = new.groupBy("day_id").agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("amount").alias("revenue"))
    if DAY_REVENUE_TABLE in current.paths:
        days = days.unionByName(store.read_paths(current.paths[DAY_REVENUE_TABLE]))
    days = days.groupBy("day_id").agg(
        F.sum("fact_rows").alias("fact_rows"), F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue")
    )
    return store.write(days, version, DAY_REVENUE_TABLE)


def _kept_by_invoice(sources: Sources) -> DataFrame:
    """The invoices with their customers, kept where the lines of every batch are sent to,
    so that only the first batch shuffles them."""
    dated = dated_sales(sources.invoices, sources.customers).select("invoice_id", "customer_id", "sale_date", "age")
    tasks = int(dated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dated.repartition(tasks, "invoice_id").persist()


def _start(
    lines_stream: DataFrame, sources: Sources, store: WarehouseStore, table: str, checkpoint_path: str, available_now: bool
) -> StreamingQuery:
    """Add each batch's new rows to the fact, and to the daily revenue if that is ``table``."""
    dated = _kept_by_invoice(sources)

    def merge(lines: DataFrame, version: str, batch: Batch) -> None:
        fact = fact_of_lines(lines, dated, sources.prices, sources.products, deduplicate=False)
        rows = with_sale_year(fact).persist()

        def add() -> None:
            current = store.current_or_empty()
            folders, new = _new_rows(store, current, version, rows)
            if not folders:
                return
            tables = {FACT_TABLE: folders}
            if table == DAY_REVENUE_TABLE:
                tables[table] = [_days_with(store, current, version, new)]
            store.publish(version, tables, current, batch=batch)

        until_published(add)
        rows.unpersist()

    writer = lines_stream.writeStream.foreachBatch(publishing_once(store, table, merge)).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    weakref.finalize(query, dated.unpersist).atexit = False
    return query


def start_fact_stream(
    lines_stream: DataFrame,
    sources: Sources,
    result_root: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Add each new distinct fact row once to ``fact_sales`` under ``result_root``,
    which may be a built warehouse or the store of other streams."""
    store = WarehouseStore(lines_stream.sparkSession, result_root)
    return _start(lines_stream, sources, store, FACT_TABLE, checkpoint_path, available_now)


def start_day_revenue_stream(
    lines_stream: DataFrame,
    sources: Sources,
    result_root: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep (day_id, fact_rows, revenue) of the distinct fact rows current.

    The days get what each batch adds to the fact, and both tables are published
    together, so readers always see one consistent result.  Needs a ``result_root``
    whose fact no other job writes."""
    store = WarehouseStore(lines_stream.sparkSession, result_root)
    return _start(lines_stream, sources, store, DAY_REVENUE_TABLE, checkpoint_path, available_now)

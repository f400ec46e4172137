"""Tables kept current by key while invoices arrive.

* The customer dimension: a streaming aggregate keeps every customer's
  latest invoice date; each batch recomputes the bands of the customers whose
  date moved and replaces their rows in the stored dimension.
* The latest version of every invoice: a streaming aggregate keeps, per
  invoice id, the version with the latest loaded_at (then the latest invoice
  date, then the largest customer id, NULLs lowest); each batch replaces the
  changed invoices' rows in the stored table.

Both merges go through ``WarehouseStore.upsert``: a batch writes only the
rows of the keys it changed, and readers resolve every key to its newest rows, so a batch costs its own size, not the table's; the
folders are compacted every few batches.  Each batch publishes the result
as the version of that batch.  A batch that comes again after a restart is not
published again, so every row is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starweave.operators.dimensions import customer_rows_from_latest, latest_invoice_dates
from starweave.plans.store import WarehouseStore
from starweave.streaming.common import Batch, publishing_once, read_published

DIM_CUSTOMER = "dim_customer"
LATEST_INVOICES = "latest_invoices"


def _start(updates: DataFrame, handler, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_customer_dimension_stream(
    invoices_stream: DataFrame,
    customers: DataFrame,
    result_root: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``dim_customer`` under ``result_root`` equal to the customer
    dimension of all invoices received so far."""
    store = WarehouseStore(invoices_stream.sparkSession, result_root)

    def merge(latest: DataFrame, version: str, batch: Batch) -> None:
        store.upsert(version, DIM_CUSTOMER, customer_rows_from_latest(customers, latest), "customer_id", batch=batch)

    handler = publishing_once(store, DIM_CUSTOMER, merge)
    return _start(latest_invoice_dates(invoices_stream), handler, checkpoint_path, available_now)


def latest_invoice_versions(invoices_stream: DataFrame) -> DataFrame:
    """Per invoice id, the preferred version of the rows seen so far."""
    best = F.max(F.struct("loaded_at", "invoice_date", "customer_id")).alias("best")
    return invoices_stream.groupBy("invoice_id").agg(best).select(
        "invoice_id",
        F.col("best.customer_id").alias("customer_id"),
        F.col("best.invoice_date").alias("invoice_date"),
        F.col("best.loaded_at").alias("loaded_at"),
    )


def start_invoice_upsert_stream(
    invoices_stream: DataFrame,
    result_root: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge arriving invoice rows by invoice_id into ``latest_invoices``."""
    store = WarehouseStore(invoices_stream.sparkSession, result_root)

    def merge(changed: DataFrame, version: str, batch: Batch) -> None:
        store.upsert(version, LATEST_INVOICES, changed, "invoice_id", batch=batch)

    handler = publishing_once(store, LATEST_INVOICES, merge)
    return _start(latest_invoice_versions(invoices_stream), handler, checkpoint_path, available_now)


def read_customer_dimension(spark, result_root: str) -> DataFrame:
    """The stored customer dimension of a customer dimension stream."""
    return read_published(spark, result_root, DIM_CUSTOMER)


def read_latest_invoices(spark, result_root: str) -> DataFrame:
    """The stored latest invoice versions of an invoice upsert stream."""
    return read_published(spark, result_root, LATEST_INVOICES)

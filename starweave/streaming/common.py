"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starweave.plans.store import WarehouseStore


Batch = tuple[str, int]


def publishing_once(
    store: WarehouseStore, table: str, publish: Callable[[DataFrame, str, Batch], None]
) -> Callable[[DataFrame, int], None]:
    """A batch handler that calls ``publish`` (rows, version, batch) once for each batch of a stream.

    The store remembers each stream's last batch, under the stream's own name, so
    streams and builds can share one store.  A batch that comes again after a restart
    is read to its end, which the stream's state needs, but not published again.
    """

    def handle(rows: DataFrame, number: int) -> None:
        stream = f"{rows.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{table}"
        if store.has_applied(stream, number):
            rows.write.format("noop").mode("overwrite").save()
        else:
            publish(rows, f"stream-{stream}-{number:012d}", (stream, number))

    return handle


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything, re-raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    return WarehouseStore(spark, root).read_current()[table]

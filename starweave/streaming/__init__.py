"""Structured Streaming versions of the warehouse jobs.

Invoice lines or invoices arrive as a stream (any streaming DataFrame with
the source schema, typically a Parquet file source on a landing folder); the
other sources are read whole as static tables.  Every job keeps its progress
in a checkpoint folder, so a stopped query restarts where it left off without
losing or repeating rows, and its stored result is published atomically
(see ``starweave.plans.store``) or written by Spark's exactly-once file sink.

State: the fact and daily revenue compare each batch with what is stored and keep
none; the customer and invoice jobs keep one entry per customer or invoice.  On a
cluster, use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
executor disks rather than in executor memory.
"""

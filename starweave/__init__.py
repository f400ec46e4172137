"""starweave: a PySpark sales warehouse and OLAP library.

It turns operational invoicing tables into a star schema (customer, product,
place and calendar dimensions around a sales fact), stores and refreshes that
star as versioned Parquet, checks its keys and hierarchies, and answers revenue
questions with ROLLUP / CUBE subtotals, rankings and top-k with ties.

Every job is a plain function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst plans it and whole-stage codegen
runs it; nothing row-by-row passes through Python.

Packages:
    sources     declared schemas, table loading and raw-file ingestion
    functions   column expressions (designation / address tokens, calendar
                parts, ages, amounts)
    operators   dimensions, the sales fact, subtotals and ranks, hierarchy
                validation, audits, approximate aggregates, clustering
    plans       reports, the versioned warehouse store, build / refresh jobs
    streaming   Structured Streaming versions of the fact, the customer
                dimension and daily revenue
"""

__version__ = "0.1.0"

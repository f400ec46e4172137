"""Every job with reference SQL gives the same rows as DuckDB, on sf0.001 and
on the small tables with NULLs, repeated rows and repeated keys ("odd")."""

import os

import pytest

from sql_check import duckdb_rows, row_differences
from starweave.plans import jobs, reference_sql
from starweave.plans.warehouse import DuplicateKeys

NAMES = sorted(
    name
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and reference_sql.sql_for(name)
)
# Jobs that start by publishing a warehouse: the odd tables repeat customer
# keys in the customer dimension, so publication must be refused there.
BUILDS_FIRST = {"warehouse_build", "warehouse_report_run"}


def test_every_sql_backed_job_is_covered():
    assert len(NAMES) >= 56


def compare(spark, tables, name):
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duckdb_rows(reference_sql.sql_for(name), tables)
    assert df.columns == cols
    only_spark, only_sql = row_differences([tuple(r) for r in df.collect()], expected)
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_dir, name):
    compare(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_tables(spark, data_dir, name):
    tables = f"{data_dir}/odd"
    if not os.path.isdir(tables):
        pytest.skip("no odd tables next to the scale folders")
    if name in BUILDS_FIRST:
        with pytest.raises(DuplicateKeys):
            getattr(jobs, name)(spark, tables)
    else:
        compare(spark, tables, name)

"""Publishing, staleness, failed builds and incremental refresh of the store."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import golden
from starweave.operators.facts import FACT_COLUMNS
from starweave.plans import warehouse
from starweave.plans.store import NothingPublished, WarehouseStore, until_published
from starweave.sources.tables import load_sources



def loaded_before_cutoff():
    return F.col("loaded_at") < F.lit("2011-01-01 00:00:00").cast("timestamp_ntz")


def counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def snapshot(spark, root):
    return {t: sorted(map(tuple, df.collect()), key=repr) for t, df in warehouse.read_warehouse(spark, root).items()
            if not t.startswith(("customer_latest", "invoice_date"))}


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return load_sources(spark, f"{data_dir}/sf0.001")


def test_nothing_published_yet(spark, scratch):
    with pytest.raises(NothingPublished):
        WarehouseStore(spark, scratch).current()


def test_refresh_replaces_stale_version(spark, sources, scratch):
    earlier = sources.with_invoices(sources.invoices.where(loaded_before_cutoff()))
    old = counts(warehouse.build_warehouse(spark, earlier, scratch))
    stale = snapshot(spark, scratch)
    # the sources changed but nothing was refreshed: readers see the old tables
    assert counts_of(spark, scratch) == old
    new = counts(warehouse.refresh_warehouse(spark, sources, scratch))
    full_root = scratch + "-full"
    assert new == counts(warehouse.build_warehouse(spark, sources, full_root))
    assert snapshot(spark, scratch) == snapshot(spark, full_root) != stale
    again = counts(warehouse.refresh_warehouse(spark, sources, scratch))
    assert again == new


def counts_of(spark, root):
    v = WarehouseStore(spark, root).current()
    return {t: n for t, n in v.rows.items() if t.startswith(("dim_", "fact_"))}


def test_incremental_refresh_equals_rebuild_and_is_idempotent(spark, sources, scratch):
    earlier = sources.with_invoices(sources.invoices.where(loaded_before_cutoff()))
    change_set = sources.invoices.where(~loaded_before_cutoff())
    warehouse.build_warehouse(spark, earlier, scratch)
    merged = counts(warehouse.apply_invoice_changes(spark, sources, change_set, scratch))
    full_root = scratch + "-full"
    assert merged == counts(warehouse.build_warehouse(spark, sources, full_root))
    assert snapshot(spark, scratch) == snapshot(spark, full_root)
    assert counts(warehouse.apply_invoice_changes(spark, sources, change_set, scratch)) == merged
    assert snapshot(spark, scratch) == snapshot(spark, full_root)


def test_corrected_invoices_withdraw_what_they_brought(spark, scratch):
    """Made-up corrections: a moved sale, a sale that another invoice still gives, and an earlier first day."""
    later = datetime(2011, 2, 1)
    corrections = [(102, 2, datetime(2010, 1, 5), later), (101, 1, None, later), (103, 3, datetime(2009, 3, 1), later)]
    received = golden.sources(spark, invoices=golden.INVOICES + corrections)
    sent_again = received.invoices.where(F.col("loaded_at") == F.lit(later))
    warehouse.build_warehouse(spark, golden.sources(spark), scratch)
    before, number = snapshot(spark, scratch), WarehouseStore(spark, scratch).current().number
    changes = {r.table_name: (r.added, r.removed) for r in warehouse.apply_invoice_corrections(spark, received, sent_again, scratch).collect()}

    expected = {i[0]: i for i in golden.INVOICES + corrections}
    warehouse.build_warehouse(spark, golden.sources(spark, invoices=list(expected.values())), scratch + "-full")
    after = snapshot(spark, scratch)
    assert {t: after[t] for t in changes} == {t: rows for t, rows in snapshot(spark, scratch + "-full").items() if t in changes}
    assert changes == {t: (len(set(after[t]) - set(before[t])), len(set(before[t]) - set(after[t]))) for t in changes}
    assert changes["fact_sales"] == (3, 3) and changes["dim_calendar"][0] > 100
    assert any(r[:4] == (1, 10, 1, "166-2010") for r in after["fact_sales"])  # invoice 106 still gives it
    store = WarehouseStore(spark, scratch)
    again = store.read_paths(store.current().paths["fact_sales"][-1:])
    assert {r.customer_id for r in again.collect()} <= {1, 2, 3}  # other customers' sales of these days are not computed again

    again = warehouse.apply_invoice_corrections(spark, received, sent_again, scratch).collect()
    assert all((r.added, r.removed) == (0, 0) for r in again)
    store = WarehouseStore(spark, scratch)
    assert sorted(map(tuple, store.read_version(store.published(number))["fact_sales"].collect()), key=repr) == before["fact_sales"]


def test_duplicate_keys_block_publication(spark, scratch):
    good = golden.sources(spark)
    before = counts(warehouse.build_warehouse(spark, good, scratch))
    # a made-up second row for customer 1 with another sex gives two dimension rows
    bad = golden.sources(spark, customers=golden.CUSTOMERS + [(1, "M", datetime(1980, 6, 15), "x,1,y,z")])
    with pytest.raises(warehouse.DuplicateKeys):
        warehouse.build_warehouse(spark, bad, scratch)
    assert counts_of(spark, scratch) == before


def test_report_run_reads_one_version(spark, sources, scratch):
    warehouse.build_warehouse(spark, sources, scratch)
    out = counts_report(warehouse.run_warehouse_reports(spark, scratch, scratch + "/reports"))
    assert set(out) == {"revenue_by_product", "revenue_category_month_rollup", "revenue_rank_by_age_band",
                        "top_products_by_quantity"}
    ids = [r.product_id for r in spark.read.parquet(scratch + "/reports/revenue_by_product").collect()]
    assert ids == sorted(ids)


def counts_report(df):
    return {r.report_name: r.rows for r in df.collect()}


def test_validation_run_replaces_its_labels(spark, scratch):
    # made up: one product name in two subcategories, which a corrected source no longer has
    bad = golden.sources(spark, products=[(1, "Lait.Frais.A"), (2, "Lait.Frais.B"), (3, "Thon.Frais.")])
    warehouse.store_dimensions(spark, bad, scratch)
    first = warehouse.run_dimension_validation(spark, scratch).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(
        map(tuple, warehouse.run_dimension_validation(spark, scratch).collect()), key=repr
    )
    found = {(r.row_key, r.relationship) for r in first if r.label == "test dim prod"}
    assert {("1", "CHILD OF"), ("2", "CHILD OF")} <= found
    kept = warehouse.run_dimension_validation(spark, scratch, {"product": "other label"}, check_nulls=False).collect()
    assert {r.relationship for r in kept} == {"CHILD OF"}
    warehouse.store_dimensions(spark, golden.sources(spark, products=[(1, "Lait.Frais.A")]), scratch)
    again = warehouse.run_dimension_validation(spark, scratch).collect()
    assert not [r for r in again if r.label == "test dim prod"]
    stored = WarehouseStore(spark, scratch + "/quality").read_current()["dimension_exceptions"]
    assert {r.label for r in stored.select("label").distinct().collect()} >= {"other label"}


def test_validation_works_with_duplicated_keys(spark, scratch):
    # a made-up second row for customer 1 with another sex
    bad = golden.sources(spark, customers=golden.CUSTOMERS + [(1, "M", datetime(1980, 6, 15), "x,1,y,z")])
    warehouse.store_dimensions(spark, bad, scratch)
    assert warehouse.run_dimension_validation(spark, scratch).count() > 0


def test_incremental_refresh_takes_new_products_and_customers(spark, scratch):
    old = golden.sources(spark)
    warehouse.build_warehouse(spark, old, scratch)
    # made up: a new product, a new customer and their invoice
    new_invoice = [(900, 900, datetime(2011, 5, 5), datetime(2011, 5, 6))]
    new = golden.sources(
        spark,
        customers=golden.CUSTOMERS + [(900, "F", datetime(1970, 1, 1), "r,1,Lyon,France")],
        products=golden.PRODUCTS + [(900, "Neuf.Cat.Sub")],
        invoices=golden.INVOICES + new_invoice,
        invoice_lines=golden.LINES + [(900, 900, 2, golden.PRICES[0][0])],
    )
    change = spark.createDataFrame(new_invoice, new.invoices.schema)
    merged = counts(warehouse.apply_invoice_changes(spark, new, change, scratch))
    assert merged == counts(warehouse.build_warehouse(spark, new, scratch + "-full"))
    assert snapshot(spark, scratch) == snapshot(spark, scratch + "-full")


def test_refresh_of_single_tables(spark, sources, scratch):
    warehouse.build_warehouse(spark, sources.with_invoices(sources.invoices.where(loaded_before_cutoff())), scratch)
    before = counts_of(spark, scratch)
    done = {r.table_name: (r.rows, r.refreshed) for r in warehouse.refresh_tables(spark, sources, scratch, ["dim_customer", "fact_sales"]).collect()}
    assert {t for t, (_, refreshed) in done.items() if refreshed} == {"dim_customer", "fact_sales"}
    assert all(done[t][0] == before[t] for t in ("dim_product", "dim_place", "dim_calendar"))
    tables = warehouse.read_warehouse(spark, scratch)
    assert tables["fact_sales"].join(tables["dim_calendar"], "day_id", "left_anti").count() == 0
    assert done["fact_sales"][0] >= before["fact_sales"]
    with pytest.raises(ValueError, match="no such warehouse table"):
        warehouse.refresh_tables(spark, sources, scratch, ["dim_moon"])


def test_views_merge_changes_and_hide_layout_columns(spark, scratch):
    warehouse.build_warehouse(spark, golden.sources(spark), scratch)
    store = WarehouseStore(spark, scratch)
    store.upsert("u1", "t", spark.createDataFrame([(1, "old"), (2, "kept")], "k int, v string"), "k")
    store.upsert("u2", "t", spark.createDataFrame([(1, "new")], "k int, v string"), "k")
    store.register_views("w_")
    assert sorted(map(tuple, spark.sql("SELECT * FROM w_t").collect())) == [(1, "new"), (2, "kept")]
    assert not [c for c in spark.table("w_fact_sales").columns if c.startswith("_")]


def test_a_broken_manifest_is_no_empty_store(spark, scratch, tmp_path):
    (tmp_path / "_published").mkdir()
    (tmp_path / "_published" / "000000000001.json").write_text("not a list of tables")  # made up
    with pytest.raises(Exception) as caught:
        WarehouseStore(spark, scratch).current()
    assert not isinstance(caught.value, NothingPublished)


def test_upsert_writes_only_changes_and_compacts(spark, scratch):
    store = WarehouseStore(spark, scratch)
    schema = "k bigint, v string"
    store.upsert("v01", "t", spark.createDataFrame([(i, "a") for i in range(100)], schema), key="k", compact_after=3)
    # key 7 has two rows in the change set: both replace its single old row
    store.upsert("v02", "t", spark.createDataFrame([(7, "b"), (7, "c"), (500, "d")], schema), key="k", compact_after=3)
    second = store.current()
    assert len(second.paths["t"]) == 2 and second.path_rows[second.paths["t"][1]] == 3
    got = sorted(map(tuple, store.read_current()["t"].collect()))
    assert len(got) == 102 and (7, "b") in got and (7, "c") in got and (7, "a") not in got
    store.upsert("v03", "t", spark.createDataFrame([(7, "e")], schema), key="k", compact_after=3)
    store.upsert("v04", "t", spark.createDataFrame([(8, "f")], schema), key="k", compact_after=3)
    fourth = store.current()
    assert len(fourth.paths["t"]) == 1  # four folders exceeded the limit and were merged
    got = dict(map(tuple, store.read_current()["t"].collect()))
    assert len(got) == 101 and got[7] == "e" and got[8] == "f" and got[500] == "d"
    assert fourth.rows["t"] == 101


def test_folders_are_merged_in_one_shuffle(spark, scratch):
    store = WarehouseStore(spark, scratch)
    changes = [[(1, "a"), (2, "a"), (None, "a")], [(2, "b"), (2, "c")], [(3, "d")]]
    folders = [store.write(spark.createDataFrame(rows, "k int, v string"), f"v{i}", "t") for i, rows in enumerate(changes)]
    merged = store.merge_folders(folders, "k")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "b"), (2, "c"), (3, "d")]


def test_replace_table_keeps_the_others_and_views_read_the_current_version(spark, scratch):
    store = WarehouseStore(spark, scratch)
    store.replace_table("a", spark.createDataFrame([(1,)], "x int"))
    store.replace_table("b", spark.createDataFrame([(2,), (3,)], "y int"))
    store.replace_table("a", spark.createDataFrame([(4,), (5,), (6,)], "x int"))
    assert store.current().rows == {"a": 3, "b": 2}
    assert sorted(store.register_views("stored_")) == ["stored_a", "stored_b"]
    assert spark.sql("SELECT sum(x) FROM stored_a").first()[0] == 15


def test_publications_of_other_tables_are_kept(spark, scratch):
    a, b = WarehouseStore(spark, scratch), WarehouseStore(spark, scratch)
    a.replace_table("a", spark.range(3))
    started = a.current()
    mine = a.write(spark.range(5), "mine", "a")
    b.replace_table("b", spark.range(6))  # between a's reading and its publication
    a.publish("mine", {"a": [mine]}, started)
    assert b.current().rows == {"a": 5, "b": 6}
    assert b.published(started.number).rows == {"a": 3}


def test_a_second_writer_of_the_same_table_works_again(spark, scratch):
    store, other, tries = WarehouseStore(spark, scratch), WarehouseStore(spark, scratch), []

    def add_ten_rows():
        current = store.current_or_empty()
        folder = store.write(spark.range(10), f"try-{len(tries)}", "t")
        if not tries:
            other.replace_table("t", spark.range(3))
        tries.append(current.rows)
        return store.publish("added", {"t": [*current.paths.get("t", ()), folder]}, current)

    assert until_published(add_ten_rows).rows == {"t": 13}
    assert tries == [{}, {"t": 3}]


def test_parallel_changes_are_all_there(spark, scratch):
    def change(i):
        WarehouseStore(spark, scratch).upsert(f"u{i}", f"t{i % 2}", spark.createDataFrame([(i, "x")], "k int, v string"), "k")

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(change, range(12)))
    assert WarehouseStore(spark, scratch).current().number == 12
    stored = WarehouseStore(spark, scratch).read_current()
    assert [sorted(r.k for r in stored[t].collect()) for t in ("t0", "t1")] == [[0, 2, 4, 6, 8, 10], [1, 3, 5, 7, 9, 11]]


def test_a_warehouse_without_sales(spark, scratch):
    unsold = golden.sources(spark, invoice_lines=[])
    expected = {"dim_customer": 5, "dim_product": 7, "dim_place": 6, "dim_calendar": 361, "fact_sales": 0}
    assert counts(warehouse.build_warehouse(spark, unsold, scratch)) == expected
    assert counts(warehouse.refresh_warehouse(spark, unsold, scratch)) == expected
    assert counts(warehouse.refresh_tables(spark, unsold, scratch, ["fact_sales"])) == expected
    assert warehouse.read_warehouse(spark, scratch)["fact_sales"].columns == list(FACT_COLUMNS)
    change = golden.sources(spark).invoices
    assert counts(warehouse.apply_invoice_changes(spark, golden.sources(spark), change, scratch))["fact_sales"] > 0


def test_validation_of_changed_rows_only(spark, scratch):
    # made up: name Lait gets a second subcategory; row 1 is as before, 2 is changed, 3 is new, 4 has no conflict
    before = [(1, "Lait.Frais.A"), (2, "Lait.Frais.A"), (4, "Thon.Frais.C")]
    after = [(1, "Lait.Frais.A"), (2, "Lait.Frais.B"), (3, "Lait.Frais."), (4, "Thon.Frais.C"), (5, "Riz.Frais.C"), (6, "Lait.Frais.B")]
    earlier = warehouse.store_dimensions(spark, golden.sources(spark, products=before), scratch)
    warehouse.store_dimensions(spark, golden.sources(spark, products=after), scratch)
    found = warehouse.run_dimension_validation(spark, scratch, {"product": "new products"}, False, earlier.number)
    assert sorted(map(tuple, found.collect())) == [
        ("new products", "2", "CHILD OF", "name", "subcategory"),
        ("new products", "3", "CHILD OF", "name", "subcategory"),
        ("new products", "6", "CHILD OF", "name", "subcategory"),
    ]
    flagged = WarehouseStore(spark, scratch + "/quality").read_current()["exceptions_dim_product"]
    assert {r.product_id for r in flagged.collect()} == {2, 3, 6}

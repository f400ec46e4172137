"""Loading raw files: declared types, quarantine and reruns."""

import pytest
from starweave.sources.ingest import ingest_sources
from starweave.sources.tables import load_sources


def test_bad_values_are_quarantined(spark, data_dir, scratch):
    raw, out = f"{scratch}/raw", f"{scratch}/sources"
    src = f"{data_dir}/sf0.001"
    for t in ("customers", "products", "invoices", "invoice_lines"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{raw}/{t}.parquet")
    # made-up raw price rows: one with a text price, one without a key
    spark.createDataFrame(
        [(1, "10.00", "5"), (2, "ten", "5"), (None, "3.00", "0"), (4, "123456789012.5", "0")],
        "price_id bigint, unit_price string, discount_pct string",
    ).write.parquet(f"{raw}/prices.parquet")
    summary = {r.table_name: r for r in ingest_sources(spark, raw, out).collect()}
    assert (summary["prices"].rows_read, summary["prices"].rows_written, summary["prices"].rows_quarantined) == (4, 1, 3)
    quarantined = {r.failed_rule for r in spark.read.parquet(f"{out}/_quarantine").where("table_name = 'prices'").collect()}
    assert quarantined == {"type:unit_price", "null_key:price_id"}
    loaded = load_sources(spark, out)
    assert loaded.prices.count() == 1
    assert loaded.invoice_lines.count() == spark.read.parquet(f"{src}/invoice_lines.parquet").count()
    again = {r.table_name: tuple(r) for r in ingest_sources(spark, raw, out).collect()}
    assert again == {k: tuple(v) for k, v in summary.items()}
    assert load_sources(spark, out).customers.count() == summary["customers"].rows_written


def test_values_are_never_changed_silently(spark, data_dir, scratch):
    raw, out, src = f"{scratch}/raw", f"{scratch}/sources", f"{data_dir}/sf0.001"
    for t in ("customers", "products", "invoices"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{raw}/{t}.parquet")

    def load(lines, prices):
        spark.createDataFrame(lines, "invoice_id bigint, product_id bigint, quantity double, price_id bigint").write.mode(
            "overwrite"
        ).parquet(f"{raw}/invoice_lines.parquet")
        spark.createDataFrame(prices, "price_id bigint, unit_price double, discount_pct string").write.mode("overwrite").parquet(
            f"{raw}/prices.parquet"
        )
        return {r.table_name: tuple(r)[1:] for r in ingest_sources(spark, raw, out).collect()}

    # made-up raw rows: a fractional quantity, prices with three decimals, and then a corrected delivery
    first = load([(1, 1, 2.7, 1), (1, 1, 3.0, 1)], [(1, 10.004, "5"), (2, 9.999, "5"), (3, 9.99, "5.0")])
    assert first["invoice_lines"] == (2, 1, 1)
    assert first["prices"] == (3, 1, 2)
    second = load([(1, 1, 2.0, 1), (1, 1, 3.0, 1)], [(1, 10.0, "5")])
    assert second["invoice_lines"] == (2, 2, 0)
    assert second["prices"] == (1, 1, 0)

    spark.createDataFrame([(1, "5")], "price_id bigint, discount_pct string").write.mode("overwrite").parquet(f"{raw}/prices.parquet")
    with pytest.raises(ValueError, match="unit_price"):
        ingest_sources(spark, raw, out)

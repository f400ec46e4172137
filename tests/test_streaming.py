"""Streaming jobs end where the batch jobs do, whatever the batching, and
resume after a stop.  Rows arrive as files in a landing folder, one file per
micro-batch; all rows are the made-up ones of ``golden``."""

from datetime import datetime as dt
from decimal import Decimal as D
from pathlib import Path

import golden
from starweave.operators.lookups import rows_not_in
from starweave.plans.star import build_star
from pyspark.sql.types import StructField, StructType, TimestampNTZType
from starweave.plans.store import WarehouseStore
from starweave.plans.warehouse import build_warehouse
from starweave.sources.schemas import SOURCE_SCHEMAS
from starweave.streaming import facts, upserts, watermarked
from starweave.streaming.common import read_published, run_to_end


def land(spark, folder, table, rows):
    spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder, table):
    return spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_fact_stream_collapses_across_batches_and_resumes(spark, scratch):
    sources = golden.sources(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/fact", f"{scratch}/ckpt"
    lines = golden.LINES
    land(spark, landing, "invoice_lines", lines[:2])
    land(spark, landing, "invoice_lines", lines[2:4] + lines[1:2])  # repeats a line of the first batch
    run_to_end(facts.start_fact_stream(stream(spark, landing, "invoice_lines"), sources, out, ckpt))
    land(spark, landing, "invoice_lines", lines[4:] + lines[:1])
    run_to_end(facts.start_fact_stream(stream(spark, landing, "invoice_lines"), sources, out, ckpt))
    expected = build_star(sources).fact_sales
    got = read_published(spark, out, facts.FACT_TABLE)
    assert got.count() == 6
    assert rows(got) == rows(expected)


def test_day_revenue_stream(spark, scratch):
    sources = golden.sources(spark)
    landing, out = f"{scratch}/landing", f"{scratch}/days"
    for part in (golden.LINES[:3], golden.LINES[3:], golden.LINES[:2]):
        land(spark, landing, "invoice_lines", part)
    run_to_end(
        facts.start_day_revenue_stream(stream(spark, landing, "invoice_lines"), sources, out, f"{scratch}/ckpt")
    )
    got = {r.day_id: (r.fact_rows, r.revenue) for r in read_published(spark, out, facts.DAY_REVENUE_TABLE).collect()}
    assert got == {
        "171-2009": (1, D("40")),
        "166-2010": (2, D("186")),
        "365-2009": (2, D("33.75")),
        "1-2010": (1, None),
    }


def test_customer_dimension_stream_moves_bands(spark, scratch):
    customers = golden.sources(spark).customers
    landing = f"{scratch}/landing"
    later, earlier = golden.INVOICES[1:3], [golden.INVOICES[0], (107, 2, dt(2009, 1, 1), dt(2009, 1, 2))]
    land(spark, landing, "invoices", earlier)
    run_to_end(
        upserts.start_customer_dimension_stream(stream(spark, landing, "invoices"), customers, scratch, f"{scratch}/c")
    )
    first = {r.customer_id: r.age_band for r in upserts.read_customer_dimension(spark, scratch).collect()}
    assert first == {1: "<30 ans", 2: "<30 ans"}
    land(spark, landing, "invoices", later + golden.INVOICES[3:])
    run_to_end(
        upserts.start_customer_dimension_stream(stream(spark, landing, "invoices"), customers, scratch, f"{scratch}/c")
    )
    all_invoices = spark.createDataFrame(golden.INVOICES + earlier[1:], SOURCE_SCHEMAS["invoices"])
    expected = build_star(golden.sources(spark).with_invoices(all_invoices)).dim_customer
    assert rows(upserts.read_customer_dimension(spark, scratch)) == rows(expected)


def test_invoice_upsert_keeps_latest_version(spark, scratch):
    landing = f"{scratch}/landing"
    v1 = (1, 10, dt(2010, 1, 1), dt(2010, 1, 2))
    v2 = (1, 10, dt(2010, 1, 3), dt(2010, 3, 1))  # re-sent later with a moved date
    v0 = (1, 11, dt(2009, 12, 30), dt(2010, 1, 1))  # an older version arriving last
    tie_low = (2, None, dt(2010, 1, 1), dt(2010, 1, 2))
    tie_high = (2, 5, dt(2010, 1, 1), dt(2010, 1, 2))
    for batch in ([v1, tie_high], [v2, v2], [v0, tie_low]):
        land(spark, landing, "invoices", batch)
    run_to_end(upserts.start_invoice_upsert_stream(stream(spark, landing, "invoices"), scratch, f"{scratch}/c"))
    got = rows(upserts.read_latest_invoices(spark, scratch))
    assert got == rows(spark.createDataFrame([v2, tie_high], SOURCE_SCHEMAS["invoices"]))


def test_watermark_closes_days_and_drops_late_rows(spark, scratch):
    s = golden.sources(spark)
    lines_schema = StructType([*SOURCE_SCHEMAS["invoice_lines"], StructField("registered_at", TimestampNTZType())])
    out = f"{scratch}/daily"
    batches = [  # invoices and lines that arrive together
        ([(100, 1, dt(2010, 1, 10, 9), dt(2010, 1, 11))], [(102, 11, 7, 2, dt(2010, 1, 20, 9))]),  # the line comes first
        ([(102, 2, dt(2010, 1, 20, 9), dt(2010, 1, 21))] * 2, [(100, 10, 4, 1, dt(2010, 1, 10, 9))]),  # 10 days late at most
        ([(104, 4, dt(2010, 1, 21, 9), dt(2010, 1, 22))], [(104, 10, 5, 1, dt(2010, 1, 21, 9)), (104, 10, 1, 1, None)]),
        ([(103, 3, dt(2010, 1, 5, 9), dt(2010, 1, 22))], [(103, 12, 5, 3, dt(2010, 1, 5, 9))]),  # both 15 days late
        ([(101, 1, dt(2010, 2, 20, 9), dt(2010, 2, 21))], [(101, 10, 6, 1, dt(2010, 2, 20, 9))]),
        ([(106, 1, dt(2010, 2, 21, 9), dt(2010, 2, 22))], [(106, 10, 6, 1, dt(2010, 2, 21, 9))]),
        ([(105, 1, dt(2010, 2, 21, 9), dt(2010, 2, 22))], [(104, 10, 9, 1, dt(2010, 1, 21, 9))]),  # this line is a month late
    ]
    for invoices, lines in batches:
        land(spark, f"{scratch}/invoices", "invoices", invoices)
        spark.createDataFrame(lines, lines_schema).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
    lines = spark.readStream.schema(lines_schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/lines")
    query = watermarked.start_daily_revenue_stream(
        stream(spark, f"{scratch}/invoices", "invoices"), lines, s.customers, s.prices, s.products, out, f"{scratch}/c", lateness="12 days"
    )
    run_to_end(query)
    got = {r.day: (r.lines, r.revenue) for r in spark.read.parquet(out).collect()}
    assert got == {
        dt(2010, 1, 10).date(): (1, D("40")),
        dt(2010, 1, 20).date(): (1, D("126")),
        dt(2010, 1, 21).date(): (1, D("50")),
    }
    kept = [op.numRowsTotal for op in query.lastProgress.stateOperators] if query.lastProgress else []
    assert all(n <= 12 for n in kept)  # the join alone would hold 26 entries if nothing expired


def test_lines_of_an_invoice_wait_as_one_entry(spark, scratch):
    s = golden.sources(spark)
    lines_schema = StructType([*SOURCE_SCHEMAS["invoice_lines"], StructField("registered_at", TimestampNTZType())])
    for invoice, customer, time, n in [(100, 1, dt(2010, 1, 10, 9), 40), (101, 2, dt(2010, 3, 1, 9), 1)]:
        land(spark, f"{scratch}/invoices", "invoices", [(invoice, customer, time, time)])
        lines = spark.createDataFrame([(invoice, 10, 4, 1, time)] * n, lines_schema)
        lines.coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
    lines = spark.readStream.schema(lines_schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/lines")
    query = watermarked.start_daily_revenue_stream(
        stream(spark, f"{scratch}/invoices", "invoices"), lines, s.customers, s.prices, s.products, f"{scratch}/daily", f"{scratch}/c"
    )
    run_to_end(query)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/daily").collect()] == [(dt(2010, 1, 10).date(), 40, D("1600"))]
    assert 0 < max(op.numRowsTotal for p in query.recentProgress for op in p.stateOperators) <= 4


def test_only_the_first_batch_shuffles_the_invoices(spark, scratch):
    sources = golden.sources(spark)
    dated = facts._kept_by_invoice(sources)
    dated.count()  # the first batch
    joined = sources.invoice_lines.join(dated.hint("merge"), "invoice_id")
    joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.split("InMemoryTableScan")[0].count("Exchange") == 1  # that of the lines
    dated.unpersist()
    kept = spark.sparkContext._jsc.sc().getPersistentRDDs().size
    before = kept()
    for part in (golden.LINES[:3], golden.LINES[3:]):
        land(spark, f"{scratch}/lines", "invoice_lines", part)
    run_to_end(facts.start_fact_stream(stream(spark, f"{scratch}/lines", "invoice_lines"), sources, scratch, f"{scratch}/c"))
    assert kept() <= before


def forget_last_commit(checkpoint):
    """The state after a stop between publishing a batch and committing it."""
    commits = sorted((p for p in Path(checkpoint, "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    commits[-1].unlink()
    commits[-1].with_name(f".{commits[-1].name}.crc").unlink(missing_ok=True)


def test_streams_restart_after_a_stop_before_the_commit(spark, scratch):
    """Three streams and a built warehouse share one store."""
    sources = golden.sources(spark)
    build_warehouse(spark, sources, scratch)
    for name in ("lines", "invoices"):
        table = "invoice_lines" if name == "lines" else name
        source = golden.LINES if name == "lines" else golden.INVOICES
        land(spark, f"{scratch}-{name}", table, source[:3])
        land(spark, f"{scratch}-{name}", table, source[3:])
    invoices = lambda: stream(spark, f"{scratch}-invoices", "invoices")
    lines = lambda: stream(spark, f"{scratch}-lines", "invoice_lines")
    starts = {
        "c": lambda at: upserts.start_customer_dimension_stream(invoices(), sources.customers, scratch, at),
        "i": lambda at: upserts.start_invoice_upsert_stream(invoices(), scratch, at),
        "f": lambda at: facts.start_fact_stream(lines(), sources, scratch, at),
    }
    for name, start in starts.items():
        run_to_end(start(f"{scratch}-{name}"))
    before = {t: rows(df) for t, df in WarehouseStore(spark, scratch).read_current().items()}
    for name, start in starts.items():
        forget_last_commit(f"{scratch}-{name}")
        run_to_end(start(f"{scratch}-{name}"))
    after = {t: rows(df) for t, df in WarehouseStore(spark, scratch).read_current().items()}
    assert after == before
    assert after["dim_customer"] == rows(build_star(sources).dim_customer)
    assert after["fact_sales"] == rows(build_star(sources).fact_sales)  # the stream brought the lines again
    assert "latest_invoices" in after


def test_day_revenue_restarts_after_a_stop_before_the_commit(spark, scratch):
    sources = golden.sources(spark)
    for part in (golden.LINES[:3], golden.LINES[2:]):
        land(spark, f"{scratch}-lines", "invoice_lines", part)

    def run():
        lines = stream(spark, f"{scratch}-lines", "invoice_lines")
        run_to_end(facts.start_day_revenue_stream(lines, sources, scratch, f"{scratch}-c"))
        return rows(read_published(spark, scratch, facts.DAY_REVENUE_TABLE))

    first = run()
    forget_last_commit(f"{scratch}-c")
    assert run() == first
    assert sum(r[1] for r in first) == build_star(sources).fact_sales.count()


def test_only_rows_that_may_repeat_are_compared_whole(spark, scratch, monkeypatch):
    schema = "day_id string, quantity int"
    batch = spark.createDataFrame([("1-2010", 1), ("1-2010", 1), ("2-2010", None), ("3-2010", 3), (None, 4)], schema)
    stored = spark.createDataFrame([("2-2010", None), ("9-2010", 9), ("9-2010", 9)], schema)
    compared = []
    monkeypatch.setattr(facts, "rows_not_in", lambda new, old: compared.append((new.count(), old.count())) or rows_not_in(new, old))
    expected = [("1-2010", 1), ("3-2010", 3), (None, 4)]
    store = WarehouseStore(spark, scratch)
    assert rows(facts._rows_not_stored(store, "a", batch, stored)) == sorted(expected, key=repr)
    monkeypatch.setattr(facts, "MOST_REPEATED", 1)
    assert rows(facts._rows_not_stored(store, "b", batch, stored)) == sorted(expected, key=repr)
    assert compared == [(3, 1), (5, 3)]

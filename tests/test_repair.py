"""Taking back a batch, and loading repaired lines, against loads of made-up tables."""

from __future__ import annotations

import dataclasses

from pyspark.sql import functions as F

from ordwise import session
from ordwise.plans import repair, warehouse
from ordwise.tables import Tables
from tests.conftest import data_dir


def test_repaired_texts(spark):
    # Made-up amounts and quantities for the test.
    amounts = {"INR 1,234.50": "1234.50", " inr12 ": "12", "1,23,456": "123456", "1,50": "1,50", "USD 5": "USD 5",
               "1,,234": "1,,234", ",123": ",123", "1,2345": "1,2345", "1.5,000": "1.5,000", "-1,000": "-1000", None: None}
    quantities = {"2.0": "2", " 3.00 ": "3", "1.5": "1.5", "1.05": "1.05", "x": "x"}
    for texts, mend in ((amounts, repair.repaired_amount), (quantities, repair.repaired_quantity)):
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", mend(F.col("t")).alias("m")).collect()
        assert {r.t: r.m for r in rows} == texts


def test_changes_lead_from_one_table_to_the_other(spark):
    inp = warehouse.Inputs.from_tables(Tables(spark, data_dir("odd")))
    before = {r.order_id: tuple(r)[1:] for r in warehouse.plan_run(inp).orders.select(*warehouse.ORDER_COLUMNS).collect()}

    def applied(changes):
        table = dict(before)
        for r in changes:
            assert table.pop(r.order_id, None) == (r.old and tuple(r.old))
            if r.new:
                table[r.order_id] = tuple(r.new)
        return table

    out = session.new_work_dir(spark, "test-retract")
    changes = repair.retract_batch(inp, 10, out).collect()
    rest = dataclasses.replace(inp, **{name: getattr(inp, name).filter("batch_no != 10") for name in (
        "customer_feed", "order_line_feed", "landed_files")})
    after = {r.order_id: tuple(r)[1:] for r in warehouse.plan_run(rest).orders.select(*warehouse.ORDER_COLUMNS).collect()}
    assert {c.change for c in changes} >= {"removed"} and applied(changes) == after
    log = spark.read.parquet(f"{out}/ingestion_log")
    again = warehouse.ingest.loadable_files(inp.landed_files, inp.ingestion_log.unionByName(log.select(*inp.ingestion_log.columns)))
    assert again.count() == 0

    won = repair.recover_lines(inp, session.new_work_dir(spark, "test-recover")).collect()
    assert won and not [c for c in won if c.change == "removed"]
    lines = repair.repaired_lines(inp.order_line_feed)
    mended = {r.order_id: tuple(r)[1:] for r in warehouse.plan_run(
        dataclasses.replace(inp, order_line_feed=lines)).orders.select(*warehouse.ORDER_COLUMNS).collect()}
    assert applied(won) == mended

"""Runs that build on each other, and a first load from files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordwise import session
from ordwise.plans import ingest, sales, warehouse
from ordwise.sources.versions import write_version
from ordwise.tables import Tables
from tests.conftest import data_dir, rows_of

STARTS = [dt.datetime(2026, 2, 15), dt.datetime(2026, 4, 1)]


@pytest.fixture(scope="module")
def resumed(spark):
    folder = session.new_work_dir(spark, "test-resumed")
    return warehouse.resumed_runs(spark, Tables(spark, data_dir("odd")), folder, STARTS)


def test_two_runs_equal_one(spark, resumed):
    inp = warehouse.Inputs.from_tables(Tables(spark, data_dir("odd")))
    once = warehouse.plan_run(inp)
    assert rows_of(resumed.current("orders").drop("created_at")) == rows_of(once.orders.drop("created_at"))
    assert rows_of(resumed.current("customers")) == rows_of(once.customers)


def test_ids_never_repeat_and_created_at_stays(spark, resumed):
    for name in ("order_items", "ingestion_log"):
        ids = resumed.appended(name).select("id")
        assert ids.distinct().count() == ids.count()
    stored = Tables(spark, data_dir("odd")).stored_orders.select(
        F.upper("order_id").alias("order_id"), F.col("created_at").alias("was"))
    orders = resumed.current("orders").join(stored.withColumn("known", F.lit(True)), "order_id", "left")
    assert orders.filter("known and not created_at <=> was").count() == 0
    new = {r.created_at for r in orders.filter("known is null").select("created_at").distinct().collect()}
    assert new <= set(STARTS)


def test_half_written_and_repeated_runs_change_nothing(spark, resumed):
    t = Tables(spark, data_dir("odd"))
    resumed.current("orders").limit(1).write.parquet(f"{resumed.folder}/orders/v={resumed.new_run()}")
    again = warehouse.next_run(spark, resumed.folder, t.customer_feed, t.order_line_feed,
                               t.landed_files.filter(F.col("landed_at") < F.lit(STARTS[1])), STARTS[1])
    assert rows_of(again.current("orders")) == rows_of(resumed.current("orders"))
    assert again.appended("order_items").count() == resumed.appended("order_items").count()


def test_kpis_from_two_files(spark):
    # Made-up customers and orders for the test.
    landing = tempfile.mkdtemp(prefix="ordwise-landing-")
    with open(os.path.join(landing, "new customers+1.csv"), "w", encoding="utf-8") as f:
        f.write("customer_id,customer_name,mobile_number,region\nC-1,Ann,7000000001,West\nC-2,Bob,7000000002,North\n"
                "C-3,Cy,7000000003,South\nC-4,Di,7000000004,West\nC-5,Ed,7000000005,Central\n")
    orders = [("O-1", 1, "2025-10-12T09:15:32", 3, 7450), ("O-2", 1, "2025-11-01T14:22:10", 3, 5299),
              ("O-3", 2, "2025-09-30T18:45:55", 4, 8930)]
    with open(os.path.join(landing, "orders.xml"), "w", encoding="utf-8") as f:
        f.write("<orders>" + "".join(
            f"<order><order_id>{o}</order_id><mobile_number>+91 700000000{c}</mobile_number>"
            f"<order_date_time>{at}</order_date_time><sku_id>S-{i}</sku_id><sku_count>1</sku_count>"
            f"<total_amount>{total}</total_amount></order>"
            for o, c, at, n, total in orders for i in range(n)) + "</orders>")
    landed = spark.createDataFrame(
        [("new customers+1.csv", "customers", 1, "a"), ("orders.xml", "orders", 1, "b"), ("gone.xml", "orders", 1, "c")],
        "file_name string, kind string, batch_no long, checksum string")
    got = warehouse.first_load(spark, landed, landing, session.new_work_dir(spark, "test-first"),
                               dt.datetime(2025, 10, 30, 18, 45, 55))
    assert {(r.kpi, r.item, int(r.metric_value)) for r in got.collect()} == {
        ("repeat_customers", "C-1", 2), ("monthly_trends", "2025-09", 1), ("monthly_trends", "2025-10", 1),
        ("monthly_trends", "2025-11", 1), ("regional_revenue", "West", 12749), ("regional_revenue", "North", 8930),
        ("top_spenders", "Ann", 12749), ("top_spenders", "Bob", 8930),
        ("customers", None, 5), ("orders", None, 3), ("order_items", None, 10)}


def test_churned_customers(spark):
    # Made-up customers and orders for the test.
    customers = spark.createDataFrame(
        [("A", "1", "West"), ("B", None, "wést "), ("C", "3", "East"), ("D", "4", None), ("NEW", "5", "West")],
        "customer_id string, mobile_number string, region string")
    old, new = dt.datetime(2025, 12, 31, 23, 59, 59), dt.datetime(2026, 1, 1)
    orders = spark.createDataFrame(
        [("a", old, Decimal(5)), ("A", old, None), ("B", old, Decimal(1)), ("B", new, Decimal(1)), ("C", None, Decimal(1)),
         ("D", old, Decimal(2)), ("NEW", old, Decimal(1)), (None, old, Decimal(1))],
        "customer_id string, order_date_time timestamp_ntz, order_total decimal(12,2)")
    got = sales.customer_churn(customers.filter("customer_id != 'NEW'"), customers, orders, new)
    assert rows_of(got) == [("A", "1", "West", 2, old, Decimal("5.00"), 2, 1),
                            ("D", "4", None, 1, old, Decimal("2.00"), 1, 1)]


def test_logged_files_are_skipped_by_the_next_run(spark):
    t = Tables(spark, data_dir("odd"))
    log_dir = session.new_work_dir(spark, "test-log")
    write_version(t.ingestion_log, log_dir)
    first = rows_of(ingest.log_landed_files(t, log_dir, STARTS[0]))
    again = rows_of(ingest.log_landed_files(t, log_dir, STARTS[1]))
    assert {r[3] for r in first} == {"loaded", "skipped"}
    assert again == [(*r[:3], "skipped") for r in first]
    log = ingest.read_log(spark, log_dir)
    assert log.count() == t.ingestion_log.count() + 2 * len(first) == log.select("id").distinct().count()


def test_written_orders_keep_their_creation_time(spark):
    t = Tables(spark, data_dir("odd"))
    was = {r.order_id.upper(): r.created_at for r in t.stored_orders.collect()}
    for job in ("upsert_orders", "backfill_customer_id"):
        written_by = f"{session.checkpoint_root(spark).removeprefix('file:')}/ordwise/{job}-*/orders"
        earlier = set(glob.glob(written_by))
        getattr(warehouse, f"run_{job}")(spark, data_dir("odd")).count()
        [folder] = set(glob.glob(written_by)) - earlier
        written = {r.order_id.upper(): r.created_at for r in spark.read.parquet(folder).collect()}
        assert {i: at for i, at in written.items() if i in was} == was
        assert {at for i, at in written.items() if i not in was} <= {warehouse.RUN_AS_OF}

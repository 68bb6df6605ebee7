"""Every rejection stage of a load, on odd rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordwise import session
from ordwise.plans import warehouse
from ordwise.tables import CUSTOMER_FEED_SCHEMA, ORDER_LINE_FEED_SCHEMA

LONG = "X" * 65


def inputs(spark):
    # Made-up feed records for the test.
    customers = spark.createDataFrame([
        ("CUST-1", "Ann", "9000000001", "West", "c1.csv", 2, 1),
        ("CUST-1", "Ann", "9000000001", "West", "c1.csv", 2, 1),
        ("", "Nobody", "9000000009", "West", "c1.csv", 3, 1),
        ("C" + LONG, "Long", "9000000008", "West", "c1.csv", 4, 1),
        ("CUST-2", "Bob", "9000000001", "East", "c1.csv", 5, 1),
        ("CUST-3", "Cy", "9000000003", None, "c1.csv", 6, 1),
    ], CUSTOMER_FEED_SCHEMA)
    lines = spark.createDataFrame([
        ("ORD-1", "9000000001", "2026-01-01T10:00:00", "SKU-1", "2", "100.00", "o1.xml", 1, 1),
        ("ORD-1", "9000000001", "2026-01-01T10:00:00", "SKU-2", "x", "100.00", "o1.xml", 2, 1),
        ("ORD-1", "9000000001", "2026-01-01T10:00:00", "SKU-3", "1", "NaN", "o1.xml", 3, 1),
        ("ORD-1", "9000000001", "2026-01-01T10:00:00", "S" + LONG, "1", "100.00", "o1.xml", 4, 1),
        ("O" + LONG, "9000000003", "2026-01-01T11:00:00", "SKU-1", "1", "5", "o1.xml", 5, 1),
        (None, "9000000003", "bad", "SKU-1", "1", "5", "o1.xml", 6, 1),
        ("ORD-2", "9999999999", "2026-01-02", "SKU-1", "", "", "o1.xml", 7, 1),
    ], ORDER_LINE_FEED_SCHEMA)
    landed = spark.createDataFrame([
        ("c1.csv", "customers", 1, dt.datetime(2026, 1, 1, 6), 10, "sum-c1"),
        ("o1.xml", "orders", 1, dt.datetime(2026, 1, 1, 6), 10, "sum-o1"),
    ], "file_name string, kind string, batch_no long, landed_at timestamp, size_bytes long, checksum string")
    log = spark.createDataFrame([], "id long, source_file string, file_checksum string, rows_int int, "
                                     "status string, run_at timestamp")
    stored_customers = spark.createDataFrame([], "customer_id string, customer_name string, "
                                                 "mobile_number string, region string")
    stored_orders = spark.createDataFrame([], "order_id string, mobile_number string, customer_id string, "
                                              "order_date_time timestamp_ntz, order_total decimal(12,2), "
                                              "created_at timestamp")
    return warehouse.Inputs(customers, lines, landed, log, stored_customers, stored_orders)


def test_each_rejection_lands_in_its_stage(spark):
    at = dt.datetime(2026, 4, 1)
    out = warehouse.warehouse_run(spark, inputs(spark), session.new_work_dir(spark, "test-dead"), at,
                                  created_at=at)
    dead = {(r.stage, r.source_file, r.source_row, r.error)
            for r in out["dead_letter"].collect()}
    assert dead == {
        ("customers", "c1.csv", 3, "missing_id"),
        ("customers", "c1.csv", 4, "too_long"),
        ("orders", "o1.xml", 2, "bad_quantity"),
        ("orders", "o1.xml", 3, "bad_amount"),
        ("order_items", "o1.xml", 4, "too_long"),
        ("order_items", "o1.xml", 5, "too_long"),
        ("orders_upsert", "o1.xml", None, "too_long"),
    }
    customers = {r.customer_id: (r.customer_name, r.mobile_number, r.region)
                 for r in out["customers"].collect()}
    # CUST-2 brings CUST-1's phone as a new id: CUST-1 takes its name and region.
    assert customers == {"CUST-1": ("Bob", "9000000001", "East"),
                         "CUST-3": ("Cy", "9000000003", "Unknown")}
    orders = {r.order_id: (r.customer_id, r.order_total, r.order_date_time)
              for r in out["orders"].collect()}
    assert orders["ORD-1"][0] == "CUST-1" and str(orders["ORD-1"][1]) == "100.00"
    assert orders["ORD-2"] == (None, orders["ORD-2"][1], dt.datetime(2026, 1, 2))
    assert str(orders["ORD-2"][1]) == "0.00"
    items = {(r.source_row, r.order_id) for r in out["order_items"].collect()}
    assert items == {(1, "ORD-1"), (6, None), (7, "ORD-2")}
    log = {r.source_file: (r.status, r.rows_int) for r in out["ingestion_log"].collect()}
    assert log == {"c1.csv": ("loaded", 5), "o1.xml": ("loaded", 7)}
    assert out["dead_letter"].filter(F.col("raw_data").isNull()).count() == 0


def test_only_rejected_lines_keep_their_raw_text(spark):
    lines = warehouse.order_stage(inputs(spark).order_line_feed, None).lines
    assert lines.filter(F.col("raw_data").isNotNull() != F.col("error").isNotNull()).count() == 0
    assert lines.filter("raw_data IS NOT NULL").count() > 0

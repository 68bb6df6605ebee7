"""Tables written as changes read back as the last state of every row."""

from __future__ import annotations

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordwise import session
from ordwise.plans import kpis, warehouse
from ordwise.tables import Tables, init_tables
from tests.conftest import data_dir

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.LongType())])


def test_recent_orders_read_a_small_part(spark):
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    t = Tables(spark, data_dir("sf0.01"))
    folder = session.new_work_dir(spark, "test-recent")
    hadoop.set("parquet.block.size", "4096")  # small row groups, as the table is small
    hadoop.set("parquet.page.size.row.check.min", "10")
    try:
        init_tables(spark, folder, {"orders": t.stored_orders})
    finally:
        hadoop.unset("parquet.block.size")
        hadoop.unset("parquet.page.size.row.check.min")
    cutoff = dt.datetime(2025, 12, 2)
    latest = [group.column(3).statistics.max for path in glob.glob(f"{folder.removeprefix('file:')}/orders/v=*/*/*.parquet")
              for meta in [pq.ParquetFile(path).metadata] for group in map(meta.row_group, range(meta.num_row_groups))
              if group.column(3).path_in_schema == "order_date_time" and group.column(3).statistics.has_min_max]
    assert len(latest) > 60 and sum(at >= cutoff for at in latest) < 0.4 * len(latest)
    recent = kpis.recent_orders(warehouse.Warehouse(spark, folder).current("orders"), cutoff, 0)
    assert "GreaterThanOrEqual(order_date_time" in recent._jdf.queryExecution().executedPlan().toString()
    assert recent.count() == t.stored_orders.filter(F.col("order_date_time") >= F.lit(cutoff)).count()

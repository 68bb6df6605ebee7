"""Physical plans: the shapes a large cluster needs.

No cartesian products or nested-loop joins, no per-row Python, filters
pushed into the scans and columns pruned.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordwise import session
from ordwise.operators import clean
from ordwise.plans import analytics, fields, ingest, kpis, reports, warehouse
from ordwise.tables import Tables
from tests.conftest import data_dir

JOBS = [(mod, name) for mod in [kpis, fields, reports, ingest, analytics]
        for name in dir(mod) if name.startswith("run_")
        and name not in ("run_frequent_buyer_propensity",)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_no_cartesian_and_no_row_python(spark, mod, name):
    plan = plan_of(getattr(mod, name)(spark, data_dir("sf0.001")))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan, f"{name}: {bad}"


def test_recent_orders_filter_reaches_the_scan(spark):
    plan = plan_of(fields.run_recent_orders(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_date_time), GreaterThanOrEqual(order_date_time" in plan


def test_monthly_trends_reads_two_columns(spark):
    plan = plan_of(kpis.run_monthly_trends(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_id:string,order_date_time:timestamp_ntz>" in plan


def test_top_k_keeps_only_k_per_task(spark):
    df = kpis.run_top_spenders(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit 5" in plan and "LocalLimit 5" in plan


def test_line_kpis_join_aggregates_not_lines(spark):
    df = kpis.run_regional_revenue_frame(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [mobile_number" in plan[join_at:]


def test_distinct_counts_keep_copies(spark):
    for job in (kpis.run_monthly_trends_frame, kpis.run_repeat_customers_notebook, analytics.run_approx_monthly_trends):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate [file_name" not in plan


def test_loads_read_only_their_batches(spark):
    t = Tables(spark, data_dir("sf0.001"))
    feed = warehouse.only_files(t.order_line_feed, t.landed_files.filter("batch_no in (7, 9)"))
    assert "GreaterThanOrEqual(batch_no,7), LessThanOrEqual(batch_no,9)" in plan_of(feed)


def test_records_are_dealt_out_before_they_are_compared(spark):
    plan = plan_of(clean.distinct_records(Tables(spark, data_dir("sf0.001")).order_line_feed, "record_no"))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]


def test_item_ids_need_no_shuffle_of_the_items(spark):
    items = Tables(spark, data_dir("sf0.001")).order_line_feed.select(
        F.col("file_name").alias("source_file"), F.col("record_no").alias("source_row"), "batch_no")
    plan = plan_of(warehouse.audit_columns(items, warehouse.RUN_AS_OF))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_common_join_key_is_shared_out(spark):
    rows = spark.range(5_000_000).select(
        F.when(F.col("id") % 50 > 0, 0).otherwise(F.col("id")).alias("k"), F.xxhash64("id").alias("v"))
    found = rows.join(spark.range(1000).withColumnRenamed("id", "k").hint("merge"), "k")
    tasks = found.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("k") == 0).alias("common"), F.bit_xor("v")).collect()
    common = [r["common"] for r in tasks if r["common"]]
    assert len(common) > 1 and sum(common) == 4_900_001


def test_neighbouring_records_stay_together(spark):
    n = F.col("record_no")
    feed = spark.range(5120).select(F.lit("a.xml").alias("file_name"), F.col("id").alias("record_no")).repartition(7)
    kept = clean.distinct_records(feed.unionAll(feed), "record_no")
    places = kept.withColumn("task", F.spark_partition_id()).groupBy(F.floor(n / clean.BLOCK_RECORDS).alias("block")).agg(
        F.count_distinct("task").alias("tasks"), F.count_distinct(n).alias("records"), F.count("*").alias("rows"))
    assert {tuple(r)[1:] for r in places.collect()} == {(1, clean.BLOCK_RECORDS, clean.BLOCK_RECORDS)}


def test_steps_written_in_between_are_packed_with_zstd(spark):
    files = session.materialize(spark.range(100), "test-packed").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)

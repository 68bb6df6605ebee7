"""Estimates within their error bounds; the propensity model above its AUC floor."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordwise.functions import fold_key, month_label
from ordwise.operators import clean, relational
from ordwise.plans import analytics, kpis
from ordwise.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_monthly_trends_within_bound(spark, tables):
    root = data_dir(tables)
    est = {r.month: r.estimated_orders for r in analytics.run_approx_monthly_trends(spark, root).collect()}
    exact = {r.month: r.total_orders for r in kpis.run_monthly_trends_frame(spark, root).collect()
             if r.total_orders > 0}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= max(0.05 * n, 2)


def test_approx_buyers_within_bound(spark):
    root = data_dir("sf0.01")
    est = {r.month: r.estimated_buyers
           for r in analytics.run_approx_distinct_buyers_by_month(spark, root).collect()}
    lines = clean.accepted_lines(clean.clean_order_lines(Tables(spark, root).order_line_feed))
    exact = {r.month: r.n for r in lines.filter("order_date_time IS NOT NULL AND mobile_number IS NOT NULL")
             .groupBy(month_label(F.col("order_date_time")).alias("month"))
             .agg(F.count_distinct("mobile_number").alias("n")).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= max(0.05 * n, 2)


def test_quantiles_within_rank_bound(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    got = {r.region: r for r in analytics.run_approx_order_total_quantiles(spark, root).collect()}
    co = relational.customer_orders(t.stored_orders, t.stored_customers) \
        .filter(F.col("order_total").isNotNull()).withColumn("_f", fold_key(F.col("region")))
    groups = {}
    for r in co.select("_f", "region", "order_total").collect():
        groups.setdefault(r._f, []).append(r)
    for rows in groups.values():
        label = min(r.region for r in rows)
        values = sorted(r.order_total for r in rows)
        n = len(values)
        g = got[label]
        assert g.orders == n
        assert g.p50 <= g.p90 <= g.p99
        for q, v in [(0.5, g.p50), (0.9, g.p90), (0.99, g.p99)]:
            target = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


@pytest.mark.parametrize("tables", ["sf0.01"])
def test_propensity_auc_on_held_out_customers(spark, tables):
    root = data_dir(tables)
    t = Tables(spark, root)
    scores = analytics.run_frequent_buyer_propensity(spark, root)
    labels = analytics.frequent_buyer_labels(t.order_line_feed, t.stored_orders, t.stored_customers)
    held = scores.join(labels, "customer_id").filter(
        F.substring("customer_id", -1, 1).isin(["7", "8", "9"])
        & (F.col("customer_id") != "CUST-000000001"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc >= 0.65
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_anomalies_flag_a_minority(spark):
    a = analytics.run_order_total_anomalies(spark, data_dir("sf0.01"))
    total, flagged = a.count(), a.filter("is_anomaly").count()
    assert 0 < flagged < 0.1 * total

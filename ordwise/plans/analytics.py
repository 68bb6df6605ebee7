"""Estimates and models over the warehouse tables and feeds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``). Both are partial
aggregates with a small fixed-size state, so a hot month, region or customer
costs no more memory than a cold one, and copies of a record never change an
estimate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise import session
from ordwise.functions import fold_key, month_label
from ordwise.operators import clean, relational
from ordwise.tables import Tables

# Relative standard deviation asked of the distinct-count sketches; 1% keeps
# every estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
QUANTILES = [0.5, 0.9, 0.99]
HISTORY_END = dt.datetime(2026, 1, 1)


def _accepted(order_line_feed: DataFrame) -> DataFrame:
    """Accepted lines, copies included: all that is counted here are distinct values."""
    return clean.accepted_lines(clean.clean_order_lines(order_line_feed, dedupe=False))


def approx_distinct_by_month(lines: DataFrame, col: str, name: str) -> DataFrame:
    ts = F.col("order_date_time")
    return (
        lines.filter(ts.isNotNull() & F.col(col).isNotNull())
        .groupBy(month_label(ts).alias("month"))
        .agg(F.approx_count_distinct(col, DISTINCT_RSD).cast("double").alias(name))
    )


def order_total_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    co = relational.customer_orders(orders, customers).filter(F.col("order_total").isNotNull())
    q = F.percentile_approx("order_total", QUANTILES, QUANTILE_ACCURACY)
    return (
        co.groupBy(fold_key(F.col("region")).alias("_fold"))
        .agg(F.min("region").alias("region"), F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("region", "orders",
                *[F.col("_q")[i].cast("decimal(12,2)").alias(f"p{int(round(p * 100))}")
                  for i, p in enumerate(QUANTILES)])
    )


# ------------------------------------------------------------------ models


def history_features(orders: DataFrame, customers: DataFrame, history_end: dt.datetime) -> DataFrame:
    """Per customer with a phone: features of its stored order history.

    Counts over the whole history and the last 30, 90 and 365 days, days
    since the last and first order, total and average order value; orders
    are matched to the customer by id and, separately, by phone.
    """
    end = F.lit(history_end).cast("timestamp_ntz")
    ts = F.col("order_date_time")
    age_days = F.datediff(end.cast("date"), ts.cast("date"))
    cust = customers.filter(F.col("mobile_number").isNotNull()).select(
        "customer_id", F.upper("customer_id").alias("_cid"), "mobile_number")
    by_id = orders.filter(F.col("customer_id").isNotNull()).groupBy(
        F.upper("customer_id").alias("_cid")).agg(
        F.count(F.lit(1)).alias("orders_all"),
        F.count(F.when(age_days <= 30, 1)).alias("orders_30"),
        F.count(F.when(age_days <= 90, 1)).alias("orders_90"),
        F.count(F.when(age_days <= 365, 1)).alias("orders_365"),
        F.min(age_days).alias("days_since_last"),
        F.max(age_days).alias("days_since_first"),
        F.sum("order_total").cast("double").alias("spent"),
        F.avg("order_total").cast("double").alias("avg_order"),
    )
    by_phone = orders.filter(F.col("mobile_number").isNotNull()).groupBy("mobile_number").agg(
        F.count(F.lit(1)).alias("phone_orders"),
        F.count(F.when(age_days <= 90, 1)).alias("phone_orders_90"),
    )
    feats = cust.join(by_id, "_cid", "left").join(by_phone, "mobile_number", "left")
    numeric = ["orders_all", "orders_30", "orders_90", "orders_365", "spent", "avg_order",
               "phone_orders", "phone_orders_90"]
    filled = feats.fillna(0, subset=numeric).fillna(
        {"days_since_last": 3650, "days_since_first": 0})
    return filled.withColumn("log_spent", F.log1p("spent")).withColumn(
        "log_orders", F.log1p("orders_all"))


FEATURES = ["orders_all", "orders_30", "orders_90", "orders_365", "days_since_last",
            "days_since_first", "log_spent", "avg_order", "phone_orders", "phone_orders_90",
            "log_orders"]


def future_orders(order_line_feed: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with a phone: n = new orders in the feed under its phone."""
    lines = _accepted(order_line_feed).filter(
        F.col("order_id").isNotNull() & F.col("mobile_number").isNotNull())
    known = orders.select(F.upper("order_id").alias("order_id"))
    fresh = lines.join(known, "order_id", "left_anti").select("mobile_number", "order_id").distinct()
    per_phone = fresh.groupBy("mobile_number").agg(F.count(F.lit(1)).alias("n"))
    return customers.filter(F.col("mobile_number").isNotNull()).select(
        "customer_id", "mobile_number").join(per_phone, "mobile_number", "left") \
        .select("customer_id", F.coalesce("n", F.lit(0)).alias("n"))


def frequent_buyer_labels(order_line_feed: DataFrame, orders: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """(customer_id, n, label): label 1 when n exceeds the median n.

    The exact median is one global aggregate whose state is a count per
    distinct value of n, small whatever the number of customers; only that
    one number comes back to the Spark driver.
    """
    n = future_orders(order_line_feed, orders, customers)
    median = n.agg(F.percentile("n", 0.5)).first()[0]
    return n.select("customer_id", "n", (F.col("n") > F.lit(median)).cast("double").alias("label"))


def frequent_buyer_propensity(orders: DataFrame, customers: DataFrame, order_line_feed: DataFrame,
                              history_end: dt.datetime = HISTORY_END,
                              train_suffixes: str = "0123456") -> DataFrame:
    """Score each customer with a phone by its chance of frequent buying.

    Features come from the stored history only; labels (for training) come
    from the feed. A standardised logistic regression is fitted on
    customers whose id ends in one of ``train_suffixes`` and scores all.
    """
    feats = history_features(orders, customers, history_end)
    labels = frequent_buyer_labels(order_line_feed, orders, customers)
    data = feats.join(labels.select("customer_id", "label"), "customer_id")
    train = data.filter(F.substring("customer_id", -1, 1).isin(list(train_suffixes)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(train)
    return model.transform(feats).select(
        "customer_id", vector_to_array("probability")[1].alias("score"))


def order_total_anomalies(orders: DataFrame, customers: DataFrame, threshold: float = 3.5,
                          min_orders: int = 5) -> DataFrame:
    """Flag linked orders whose total is far from the customer's or region's norm.

    Totals are compared on a log scale, since order values are skewed. The
    norm is the median and the spread the median absolute deviation (scaled
    by 1.4826 to match a standard deviation), both from quantile sketches; a
    robust z-score above ``threshold`` flags the order. The customer's own
    norm is used once it has ``min_orders`` orders.
    """
    co = relational.customer_orders(orders, customers).filter(F.col("order_total").isNotNull()) \
        .withColumn("_fold", F.coalesce(fold_key(F.col("region")), F.lit("\0"))) \
        .withColumn("_x", F.log1p(F.greatest(F.col("order_total").cast("double"), F.lit(0.0))))

    def norm(keys, prefix):
        med = co.groupBy(*keys).agg(
            F.percentile_approx("_x", 0.5, QUANTILE_ACCURACY).alias(f"{prefix}_median"),
            F.count(F.lit(1)).alias(f"{prefix}_orders"))
        dev = co.join(med, keys).groupBy(*keys).agg(
            F.percentile_approx(F.abs(F.col("_x") - F.col(f"{prefix}_median")), 0.5,
                                QUANTILE_ACCURACY).alias(f"{prefix}_mad"))
        return med.join(dev, keys)

    def score(prefix):
        spread = F.greatest(F.col(f"{prefix}_mad") * 1.4826, F.lit(0.01))
        return F.abs(F.col("_x") - F.col(f"{prefix}_median")) / spread

    j = co.join(norm(["customer_id"], "customer"), "customer_id").join(
        norm(["_fold"], "region"), "_fold")
    customer_score = F.when(F.col("customer_orders") >= min_orders, score("customer"))
    return j.select(
        "order_id", "customer_id", "region", "order_total",
        F.expm1("customer_median").alias("customer_median"),
        F.expm1("region_median").alias("region_median"),
        customer_score.alias("customer_score"), score("region").alias("region_score"),
        ((F.coalesce(customer_score, F.lit(0.0)) > threshold) | (score("region") > threshold))
        .alias("is_anomaly"),
    )


# ------------------------------------------------------------------- jobs


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(session.prepare(spark), root)


def run_approx_monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    lines = _accepted(_tables(spark, root).order_line_feed)
    return approx_distinct_by_month(lines, "order_id", "estimated_orders")


def run_approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    lines = _accepted(_tables(spark, root).order_line_feed)
    return approx_distinct_by_month(lines, "mobile_number", "estimated_buyers")


def run_approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return order_total_quantiles(t.stored_orders, t.stored_customers)


def run_frequent_buyer_propensity(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return frequent_buyer_propensity(t.stored_orders, t.stored_customers, t.order_line_feed)


def run_order_total_anomalies(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return order_total_anomalies(t.stored_orders, t.stored_customers)

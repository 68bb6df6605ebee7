"""Reports on what sells, to whom, and who stops buying."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ordwise import session
from ordwise.functions import fold_key
from ordwise.operators import clean, relational
from ordwise.plans import ingest, kpis, warehouse
from ordwise.tables import Tables

FEED_START = dt.datetime(2026, 1, 1)


def skus_bought_together(items: DataFrame) -> DataFrame:
    """How many orders hold both SKUs of a pair, and how much more often than chance.

    ``items`` has an order_id and a sku_id per line. An order's SKUs are gathered
    once, so sending a line again changes nothing. Memory per order grows with
    its different SKUs, not with its lines.
    """
    baskets = session.materialize(
        items.filter(F.col("order_id").isNotNull() & F.col("sku_id").isNotNull())
        .groupBy(F.upper("order_id").alias("order_id")).agg(F.array_sort(F.collect_set("sku_id")).alias("skus")),
        "baskets")
    orders = baskets.count()
    held = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.select("skus", F.posexplode("skus").alias("at", "sku_a"))
        .select("sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
        .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_both"))
    )
    a, b = (held.select(F.col("sku").alias(f"sku_{x}"), F.col("n").alias(f"orders_{x}")) for x in "ab")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(a, "sku_a").join(b, "sku_b").select(
        "sku_a", "sku_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both") * F.lit(float(orders)) / chance).alias("lift"))


def regional_sku_demand(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Units and orders per SKU and customer region, over the items of linked orders."""
    linked = relational.customer_orders(orders, customers).select(
        F.upper("order_id").alias("_order"), "region", fold_key(F.col("region")).alias("_fold"))
    labels = linked.groupBy("_fold").agg(F.min("region").alias("region"))
    sold = (
        items.select(F.upper("order_id").alias("_order"), "sku_id", "sku_count")
        .join(linked.drop("region"), "_order")
        .groupBy("_fold", "sku_id")
        .agg(F.coalesce(F.sum("sku_count"), F.lit(0)).alias("units"), F.count_distinct("_order").alias("orders"))
    )
    return sold.join(labels, sold["_fold"].eqNullSafe(labels["_fold"])).select("region", "sku_id", "units", "orders")


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, the share ordering again in each later one."""
    time = F.col("order_date_time")
    active = (
        relational.customer_orders(orders, customers).filter(time.isNotNull())
        .groupBy("customer_id").agg(F.collect_set(F.year(time) * 12 + F.month(time) - 1).alias("months"))
        .select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(W.partitionBy("first"))
    return active.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"))


def rolling_active_customers(orders: DataFrame, customers: DataFrame, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Customers per region and month who ordered in the last 1, 3 and 12 months, each counted once.

    Customers are numbered, and a bitmap per region and month marks those who
    ordered. Bitmaps of several months are joined by "or", which counts
    nobody twice, so no span goes back to the orders. Numbers follow
    the regions, which keeps a region's customers in few bitmaps.
    """
    time = F.col("order_date_time")
    linked = relational.customer_orders(orders, customers).withColumn("_fold", fold_key(F.col("region")))
    labels = linked.groupBy("_fold").agg(F.min("region").alias("region"))
    active = linked.filter(time.isNotNull()).select(
        F.upper("customer_id").alias("_id"), "_fold", (F.year(time) * 12 + F.month(time) - 1).alias("month")).distinct()
    # written once, as the numbers would differ between two readings
    numbers = session.materialize(customers.select(F.upper("customer_id").alias("_id"), fold_key(F.col("region")).alias("_fold"))
                                  .distinct().sort("_fold", "_id").select("_id", F.monotonically_increasing_id().alias("_n")), "numbers")
    number = F.col("_n")
    monthly = session.materialize(
        active.join(numbers, "_id").groupBy("_fold", "month", F.bitmap_bucket_number(number).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("customers")), "monthly-bitmaps")
    last = monthly.agg(F.max("month")).first()[0]
    ages = monthly.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1)))) \
        .withColumn("month", F.col("month") + F.col("age")).filter(F.col("month") <= F.lit(last))
    counts = [F.bitmap_count(F.bitmap_or_agg(F.when(F.col("age") < n, F.col("customers")).otherwise(F.lit(b""))))
              .alias(f"active_{n}m") for n in spans]
    rolled = ages.groupBy("_fold", "month", "bucket").agg(*counts).groupBy("_fold", "month").agg(
        *[F.sum(f"active_{n}m").alias(f"active_{n}m") for n in spans])
    return rolled.join(labels, rolled["_fold"].eqNullSafe(labels["_fold"])).select(
        "region", F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
        *[f"active_{n}m" for n in spans])


def resend_impact(rolled: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders that a file brought although they were known: their fields before and after.

    ``rolled`` has a row per file and order, as the order load applies them.
    """
    fields = ["mobile_number", "order_date_time", "order_total"]
    when = F.struct("batch_no", "file_name")
    sent = rolled.groupBy("order_id").agg(
        F.min_by(F.struct(*fields), when).alias("first"), F.max_by(F.struct(*fields), when).alias("new"),
        F.count(F.lit(1)).alias("files"))
    stored = orders.select(F.upper("order_id").alias("order_id"), F.struct(*fields).alias("stored"))
    known = sent.join(stored, "order_id", "left") \
        .withColumn("resends", F.col("files") - F.when(F.col("stored").isNull(), 1).otherwise(0)) \
        .withColumn("old", F.coalesce("stored", "first")).filter("resends > 0")
    total_new, total_old = (F.coalesce(F.col(f"{side}.order_total"), F.lit(0)) for side in ("new", "old"))
    return known.select(
        "order_id", "resends", *[F.col(f"{side}.{f}").alias(f"{side}_{f}") for f in fields for side in ("old", "new")],
        (total_new - total_old).cast("decimal(13,2)").alias("revenue_change"))


def customer_churn(known: DataFrame, customers: DataFrame, orders: DataFrame, start: dt.datetime) -> DataFrame:
    """Customers of ``known`` who ordered before ``start`` but not since, with their region's churn."""
    before = F.col("order_date_time") < F.lit(start).cast("timestamp_ntz")
    history = (
        orders.filter(F.col("order_date_time").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.upper("customer_id").alias("_id"))
        .agg(F.count_if(before).alias("orders_before"),
             F.max(F.when(before, F.col("order_date_time"))).alias("last_order"),
             F.coalesce(F.sum(F.when(before, F.col("order_total"))), F.lit(0)).cast(kpis.MONEY).alias("total_before"),
             (F.count_if(~before) == 0).alias("_churned"))
        .filter("orders_before > 0")
    )
    base = session.materialize(
        customers.withColumn("_id", F.upper("customer_id"))
        .join(known.select(F.upper("customer_id").alias("_id")), "_id", "left_semi")
        .join(history, "_id").withColumn("_fold", fold_key(F.col("region"))), "churn-base")
    regions = base.groupBy("_fold").agg(
        F.min("region").alias("region"), F.count(F.lit(1)).alias("region_customers"),
        F.count_if("_churned").alias("region_churned"))
    gone = base.filter("_churned").drop("region")
    return gone.join(regions, gone["_fold"].eqNullSafe(regions["_fold"])).select(
        "customer_id", "mobile_number", "region", "orders_before", "last_order", "total_before",
        "region_customers", "region_churned")


# ------------------------------------------------------------------- jobs


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(session.prepare(spark), root)


def run_skus_bought_together(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    lines = clean.accepted_lines(clean.clean_order_lines(t.order_line_feed))
    return skus_bought_together(
        t.stored_order_items.select("order_id", "sku_id").unionByName(lines.select("order_id", "sku_id")))


def run_regional_sku_demand(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return regional_sku_demand(t.stored_order_items, t.stored_orders, t.stored_customers)


def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cohort_retention(t.stored_orders, t.stored_customers)


def run_rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return rolling_active_customers(t.stored_orders, t.stored_customers)


def run_resend_impact(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    files = ingest.loadable_files(t.landed_files, t.ingestion_log)
    return resend_impact(warehouse.order_stage(t.order_line_feed, files).rolled, t.stored_orders)


def run_customer_churn_report(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    after = warehouse.plan_run(warehouse.Inputs.from_tables(t))
    return customer_churn(t.stored_customers, after.customers, after.orders, FEED_START)


# ------------------------------------------------- reference SQL (DuckDB)

SKUS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT upper(order_id) AS o, sku_id AS s FROM (
             SELECT order_id, sku_id FROM stored_order_items UNION ALL
             SELECT order_id, sku_id FROM ({clean.CLEAN_ORDER_LINES_SQL}) WHERE error IS NULL)
           WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
n AS (SELECT s, count(*) AS n FROM b GROUP BY s),
p AS (SELECT x.s AS sku_a, y.s AS sku_b, count(*) AS both_ FROM b x JOIN b y ON x.o = y.o AND x.s < y.s GROUP BY 1, 2)
SELECT sku_a, sku_b, both_ AS orders_both, a.n AS orders_a, c.n AS orders_b,
  both_ * CAST((SELECT count(DISTINCT o) FROM b) AS DOUBLE) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN n a ON a.s = sku_a JOIN n c ON c.s = sku_b"""

REGIONAL_SKU_DEMAND_SQL = f"""
WITH co AS (SELECT upper(order_id) AS o, region, {kpis._FOLD.format(x='region')} AS f FROM ({kpis._CUSTOMER_ORDERS})),
lab AS (SELECT f, min(region) AS region FROM co GROUP BY f)
SELECT lab.region, i.sku_id, CAST(coalesce(sum(i.sku_count), 0) AS BIGINT) AS units, count(DISTINCT co.o) AS orders
FROM stored_order_items i JOIN co ON upper(i.order_id) = co.o JOIN lab ON co.f IS NOT DISTINCT FROM lab.f
GROUP BY lab.region, lab.f, i.sku_id"""

COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id AS c, date_trunc('month', order_date_time) AS m
           FROM ({kpis._CUSTOMER_ORDERS}) WHERE order_date_time IS NOT NULL),
f AS (SELECT c, min(m) AS first FROM m GROUP BY c),
s AS (SELECT first, count(*) AS n FROM f GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, m) AS INT) AS months_since,
  count(*) AS customers, any_value(s.n) AS cohort_size, count(*) / CAST(any_value(s.n) AS DOUBLE) AS retention
FROM m JOIN f USING (c) JOIN s USING (first) GROUP BY first, m"""

ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH co AS (SELECT *, {kpis._FOLD.format(x='region')} AS f,
              year(order_date_time) * 12 + month(order_date_time) - 1 AS m FROM ({kpis._CUSTOMER_ORDERS})),
lab AS (SELECT f, min(region) AS region FROM co GROUP BY f),
a AS (SELECT f, m + k AS month, k, customer_id FROM co, range(12) r(k) WHERE m IS NOT NULL)
SELECT lab.region, printf('%04d-%02d', month // 12, month % 12 + 1) AS month,
  count(DISTINCT customer_id) FILTER (WHERE k < 1) AS active_1m,
  count(DISTINCT customer_id) FILTER (WHERE k < 3) AS active_3m, count(DISTINCT customer_id) AS active_12m
FROM a JOIN lab ON a.f IS NOT DISTINCT FROM lab.f WHERE month <= (SELECT max(m) FROM co)
GROUP BY lab.region, lab.f, month"""

RESEND_IMPACT_SQL = ingest.FILE_PLAN_SQL + f""",
r AS (SELECT file_name, order_id, any_value(batch_no) AS batch_no,
        arg_min(mobile_number, record_no) FILTER (WHERE mobile_number IS NOT NULL) AS p,
        arg_min(order_date_time, record_no) FILTER (WHERE order_date_time IS NOT NULL) AS t, max(total_amount) AS a
      FROM ({clean.CLEAN_ORDER_LINES_SQL})
      WHERE error IS NULL AND length(order_id) <= 64
        AND file_name IN (SELECT file_name FROM plan WHERE decision = 'load')
      GROUP BY file_name, order_id),
v AS (SELECT upper(order_id) AS id, 0 AS b, '' AS f, mobile_number AS p, order_date_time AS t, order_total AS a
      FROM stored_orders UNION ALL SELECT order_id, batch_no, file_name, p, t, a FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY b, f) AS up,
        row_number() OVER (PARTITION BY id ORDER BY b DESC, f DESC) AS down FROM v)
SELECT o.id AS order_id, n.up - 1 AS resends, o.p AS old_mobile_number, n.p AS new_mobile_number,
  o.t AS old_order_date_time, n.t AS new_order_date_time, o.a AS old_order_total, n.a AS new_order_total,
  CAST(coalesce(n.a, 0) - coalesce(o.a, 0) AS DECIMAL(13,2)) AS revenue_change
FROM k o JOIN k n ON o.id = n.id AND o.up = 1 AND n.down = 1 WHERE n.up > 1"""

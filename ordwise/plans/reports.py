"""Reports over the stored tables and data-quality reports over the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordwise import session
from ordwise.functions import fold_key, month_label
from ordwise.operators import clean, relational
from ordwise.plans import kpis
from ordwise.tables import Tables

MONEY = kpis.MONEY
LATENESS_DAYS = 7


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(session.prepare(spark), root)


# ----------------------------------------------------------- stored tables


def distinct_orders_by_phone(orders: DataFrame) -> DataFrame:
    return orders.groupBy("mobile_number").agg(F.count_distinct("order_id").alias("orders_count"))


def totals_by_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.sum("order_total").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("orders"))


def top_customers(orders: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the largest summed totals, ties by customer id."""
    sums = totals_by_customer(orders).filter(F.col("customer_id").isNotNull()).drop("orders")
    return relational.ranked(sums, k, [F.desc_nulls_last("total"), F.asc("customer_id")])


def sorted_months(orders: DataFrame) -> DataFrame:
    """Monthly trends with their display position; the NULL month first.

    The numbering window is global, but it runs over the aggregated months,
    one row per calendar month, never over orders.
    """
    trends = kpis.monthly_trends(orders)
    return trends.withColumn(
        "pos", F.row_number().over(Window.orderBy(F.asc_nulls_first("month"))))


def monthly_regional_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (region group, month) of linked orders.

    The region label is the group's label over all months, so that summing a
    region's months gives its regional revenue row.
    """
    co = relational.customer_orders(orders, customers).withColumn("_fold", fold_key(F.col("region")))
    cells = co.groupBy("_fold", month_label(F.col("order_date_time")).alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("order_total").cast(MONEY).alias("revenue"))
    labels = co.groupBy("_fold").agg(F.min("region").alias("region"))
    return cells.join(labels, cells["_fold"].eqNullSafe(labels["_fold"])).select(
        "region", "month", "orders", "revenue")


def customer_order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    co = relational.customer_orders(orders, customers)
    return (
        co.groupBy("customer_id", "customer_name", "region")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("order_date_time").alias("first_order"),
            F.max("order_date_time").alias("last_order"),
            F.sum("order_total").cast(MONEY).alias("total_spent"),
        )
        .withColumn("avg_order", (F.col("total_spent") / F.col("orders")).cast("double"))
    )


def unlinked_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Why stored orders lack a customer, with their count and total."""
    unlinked = orders.filter(F.col("customer_id").isNull())
    holders = relational.phone_owner(customers).select("mobile_number").distinct() \
        .withColumn("_held", F.lit(True))
    reason = (
        F.when(F.col("mobile_number").isNull(), "no_phone")
        .when(F.col("_held"), "linkable")
        .otherwise("unknown_phone")
    )
    return (
        unlinked.join(holders, "mobile_number", "left")
        .groupBy(reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast(MONEY).alias("total"))
    )


def revenue_reconciliation(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of control totals; ``balanced`` when they add up.

    Orders and regional revenue rows are tagged and stacked, so one global
    aggregate (partial sums per task, one tiny final merge) gives every total.
    """
    ids = customers.select(F.upper("customer_id").alias("_cid")).distinct() \
        .withColumn("_known", F.lit(True))
    o = orders.join(ids, F.upper(orders["customer_id"]) == ids["_cid"], "left").select(
        F.lit("order").alias("_src"), F.col("order_total").alias("_amount"),
        F.col("customer_id").isNull().alias("_unlinked"),
        F.col("_known").isNotNull().alias("_known"))
    regional = kpis.regional_revenue(orders, customers).select(
        F.lit("regional").alias("_src"), F.col("total_revenue").alias("_amount"),
        F.lit(False).alias("_unlinked"), F.lit(False).alias("_known"))

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_amount"))), F.lit(0)).cast(MONEY)

    is_order = F.col("_src") == "order"
    sums = o.unionByName(regional).agg(
        total(is_order).alias("all_total"),
        total(is_order & F.col("_known")).alias("linked_total"),
        total(is_order & F.col("_unlinked")).alias("unlinked_total"),
        total(is_order & ~F.col("_unlinked") & ~F.col("_known")).alias("orphan_total"),
        total(F.col("_src") == "regional").alias("regional_total"),
    )
    return sums.withColumn(
        "balanced",
        (F.col("regional_total") == F.col("linked_total"))
        & (F.col("all_total")
           == F.col("linked_total") + F.col("unlinked_total") + F.col("orphan_total")),
    )


def collated_keys(customers: DataFrame, col: str = "region") -> DataFrame:
    return relational.collated_groups(
        customers, col,
        F.count_distinct(col).alias("spellings"),
        F.count(F.lit(1)).alias("customers"),
    )


# ------------------------------------------------------------------ feeds


def load_counts(customer_feed: DataFrame, order_line_feed: DataFrame) -> DataFrame:
    """The counts a load prints, from one global aggregate over both feeds."""
    customers = clean.customer_errors(clean.clean_customers(customer_feed)).select(
        F.lit(True).alias("_cust"), "error", F.lit(None).cast("string").alias("order_id"))
    lines = clean.clean_order_lines(order_line_feed).select(
        F.lit(False).alias("_cust"), "error", "order_id")
    cust, ok = F.col("_cust"), F.col("error").isNull()
    return customers.unionByName(lines).agg(
        F.count(F.when(cust, 1)).alias("customers_read"),
        F.count(F.when(cust & ok, 1)).alias("customers_valid"),
        F.count(F.when(~cust, 1)).alias("lines_read"),
        F.count(F.when(~cust & ok, 1)).alias("lines_accepted"),
        F.count_distinct(F.when(~cust & ok, F.col("order_id"))).alias("orders"),
    )


def late_order_lines(order_line_feed: DataFrame, landed_files: DataFrame,
                     lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per batch: accepted lines dated long before, or after, their file landed."""
    lines = clean.accepted_lines(clean.clean_order_lines(order_line_feed))
    landed = landed_files.select("file_name", F.col("landed_at").cast("timestamp_ntz").alias("landed"))
    ts = F.col("order_date_time")
    late_limit = F.col("landed") - F.make_dt_interval(F.lit(lateness_days))
    return (
        lines.join(landed, "file_name", "left")
        .groupBy("batch_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(ts < late_limit, 1)).alias("late"),
            F.count(F.when(ts > F.col("landed"), 1)).alias("future"),
            F.count(F.when(ts.isNull(), 1)).alias("no_time"),
        )
    )


def batch_quality_profile(customer_feed: DataFrame, order_line_feed: DataFrame) -> DataFrame:
    """Per batch and feed: rows, distinct records, copies, rejections, blank phones.

    Each feed is read once: the deduplicating aggregate also counts each
    record's copies, so raw rows and records come from the same pass.
    """

    def profile(cleaned: DataFrame, feed_name: str) -> DataFrame:
        return cleaned.groupBy("batch_no").agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("records"),
            F.count("error").alias("rejected"),
            F.count(F.when(F.col("error") == "bad_quantity", 1)).alias("bad_quantity"),
            F.count(F.when(F.col("error") == "bad_amount", 1)).alias("bad_amount"),
            F.count(F.when(F.col("mobile_number").isNull(), 1)).alias("no_phone"),
        ).select(
            "batch_no", F.lit(feed_name).alias("feed"), "row_count", "records",
            (F.col("row_count") - F.col("records")).alias("redelivered"), "rejected",
            "bad_quantity", "bad_amount", "no_phone")

    cust_recs = clean.records_with_copies(customer_feed, "line_no")
    line_recs = clean.records_with_copies(order_line_feed, "record_no")
    c = clean.customer_errors(clean.clean_customers(cust_recs, dedupe=False, carry=("copies",)))
    o = clean.line_errors(clean.clean_order_lines(line_recs, dedupe=False, carry=("copies",)))
    return profile(c, "customers").unionByName(profile(o, "orders"))


# ------------------------------------------------------------------- jobs


def run_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return relational.customer_orders(t.stored_orders, t.stored_customers)


def run_resolve_customer_id(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return relational.resolve_customer_id(t.stored_orders, t.stored_customers)


def run_foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return relational.foreign_key_check(t.customer_requests, t.stored_customers, "customer_id") \
        .select("request_id", "customer_id", "valid")


def run_enrich_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    lines = clean.accepted_lines(clean.clean_order_lines(t.order_line_feed))
    return relational.enrich_lines(lines, clean.clean_customers(t.customer_feed))


def run_rollup_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    lines = clean.accepted_lines(clean.clean_order_lines(t.order_line_feed))
    return relational.rollup_orders(lines).select(
        "file_name", "order_id", "mobile_number", "order_date_time", "order_total", "line_count")


def run_order_line_disagreements(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    lines = clean.accepted_lines(clean.clean_order_lines(t.order_line_feed))
    return relational.line_disagreements(lines)


def run_distinct_orders_by_key(spark: SparkSession, root: str) -> DataFrame:
    return distinct_orders_by_phone(_tables(spark, root).stored_orders)


def run_sum_by_key(spark: SparkSession, root: str) -> DataFrame:
    return totals_by_customer(_tables(spark, root).stored_orders)


def run_top_k(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(_tables(spark, root).stored_orders, 5)


def run_sort_results(spark: SparkSession, root: str) -> DataFrame:
    return sorted_months(_tables(spark, root).stored_orders)


def run_monthly_regional_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return monthly_regional_revenue(t.stored_orders, t.stored_customers)


def run_customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return customer_order_summary(t.stored_orders, t.stored_customers)


def run_unlinked_orders_report(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return unlinked_orders(t.stored_orders, t.stored_customers)


def run_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return revenue_reconciliation(t.stored_orders, t.stored_customers)


def run_collated_keys(spark: SparkSession, root: str) -> DataFrame:
    return collated_keys(_tables(spark, root).stored_customers)


def run_unique_key_check(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    incoming = clean.customer_errors(clean.clean_customers(t.customer_feed)) \
        .filter(F.col("error").isNull())
    rows = t.stored_customers.select("customer_id", "mobile_number").unionByName(
        incoming.select("customer_id", "mobile_number"))
    return relational.phone_conflicts(rows)


def run_load_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return load_counts(t.customer_feed, t.order_line_feed)


def run_late_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return late_order_lines(t.order_line_feed, t.landed_files)


def run_batch_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return batch_quality_profile(t.customer_feed, t.order_line_feed)


# ------------------------------------------------- reference SQL (DuckDB)

_FOLD = "rtrim(lower(strip_accents({x})), ' ')"
_CO = """(SELECT o.order_id, c.customer_id, c.customer_name, c.region, o.order_date_time, o.order_total
  FROM stored_orders o JOIN stored_customers c ON upper(o.customer_id) = upper(c.customer_id))"""
_ACCEPTED = f"(SELECT * FROM ({clean.CLEAN_ORDER_LINES_SQL}) WHERE error IS NULL)"

CUSTOMER_ORDERS_SQL = f"SELECT * FROM {_CO}"

RESOLVE_CUSTOMER_ID_SQL = """
SELECT o.order_id, o.mobile_number, c.customer_id AS resolved_customer_id
FROM stored_orders o LEFT JOIN stored_customers c ON o.mobile_number = c.mobile_number"""

FOREIGN_KEY_CHECK_SQL = """
SELECT r.request_id, r.customer_id,
  r.customer_id IS NULL OR EXISTS (SELECT 1 FROM stored_customers c WHERE upper(c.customer_id) = upper(r.customer_id)) AS valid
FROM customer_requests r"""

ENRICH_LINES_SQL = f"""
SELECT l.file_name, l.record_no, l.order_id, l.mobile_number, l.total_amount,
  c.file_name AS customer_file, c.line_no AS customer_line, c.customer_id, c.customer_name, c.region
FROM {_ACCEPTED} l LEFT JOIN ({clean.CLEAN_CUSTOMERS_SQL}) c ON l.mobile_number = c.mobile_number"""

ROLLUP_ORDERS_SQL = f"""
SELECT file_name, order_id,
  arg_min(mobile_number, record_no) FILTER (WHERE mobile_number IS NOT NULL) AS mobile_number,
  arg_min(order_date_time, record_no) FILTER (WHERE order_date_time IS NOT NULL) AS order_date_time,
  max(total_amount) AS order_total, count(*) AS line_count
FROM {_ACCEPTED} WHERE order_id IS NOT NULL GROUP BY file_name, order_id"""

ORDER_LINE_DISAGREEMENTS_SQL = f"""
SELECT file_name, order_id, phones, times, totals, lines FROM (
  SELECT file_name, order_id, count(DISTINCT mobile_number) AS phones,
    count(DISTINCT order_date_time) AS times, count(DISTINCT total_amount) AS totals,
    count(*) AS lines, count(mobile_number) AS wp, count(order_date_time) AS wt
  FROM {_ACCEPTED} WHERE order_id IS NOT NULL GROUP BY file_name, order_id)
WHERE phones > 1 OR times > 1 OR totals > 1 OR (wp > 0 AND wp < lines) OR (wt > 0 AND wt < lines)"""

DISTINCT_ORDERS_BY_KEY_SQL = """
SELECT mobile_number, count(DISTINCT order_id) AS orders_count FROM stored_orders GROUP BY 1"""

SUM_BY_KEY_SQL = """
SELECT customer_id, CAST(sum(order_total) AS DECIMAL(22,2)) AS total, count(*) AS orders
FROM stored_orders GROUP BY 1"""

TOP_K_SQL = f"""
SELECT customer_id, total, CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, customer_id) AS INT) AS rank_no
FROM ({SUM_BY_KEY_SQL}) WHERE customer_id IS NOT NULL QUALIFY rank_no <= 5"""

SORT_RESULTS_SQL = """
SELECT month, total_orders, CAST(row_number() OVER (ORDER BY month ASC NULLS FIRST) AS INT) AS pos
FROM (SELECT strftime(order_date_time, '%Y-%m') AS month, count(DISTINCT order_id) AS total_orders
      FROM stored_orders GROUP BY 1)"""

MONTHLY_REGIONAL_REVENUE_SQL = f"""
WITH co AS (SELECT *, {_FOLD.format(x='region')} AS f FROM {_CO}),
lab AS (SELECT f, min(region) AS region FROM co GROUP BY f)
SELECT lab.region, strftime(co.order_date_time, '%Y-%m') AS month, count(DISTINCT co.order_id) AS orders,
  CAST(sum(co.order_total) AS DECIMAL(22,2)) AS revenue
FROM co JOIN lab ON co.f IS NOT DISTINCT FROM lab.f GROUP BY lab.region, lab.f, 2"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customer_id, customer_name, region, count(DISTINCT order_id) AS orders,
  min(order_date_time) AS first_order, max(order_date_time) AS last_order,
  CAST(sum(order_total) AS DECIMAL(22,2)) AS total_spent,
  CAST(CAST(sum(order_total) AS DECIMAL(22,2)) / count(DISTINCT order_id) AS DOUBLE) AS avg_order
FROM {_CO} GROUP BY customer_id, customer_name, region"""

UNLINKED_ORDERS_REPORT_SQL = """
SELECT CASE WHEN o.mobile_number IS NULL THEN 'no_phone'
            WHEN EXISTS (SELECT 1 FROM stored_customers c WHERE c.mobile_number = o.mobile_number) THEN 'linkable'
            ELSE 'unknown_phone' END AS reason,
       count(*) AS orders, CAST(sum(order_total) AS DECIMAL(22,2)) AS total
FROM stored_orders o WHERE customer_id IS NULL GROUP BY 1"""

REVENUE_RECONCILIATION_SQL = f"""
WITH o AS (SELECT o.*, EXISTS (SELECT 1 FROM stored_customers c WHERE upper(c.customer_id) = upper(o.customer_id)) AS known
           FROM stored_orders o),
s AS (SELECT CAST(coalesce(sum(order_total), 0) AS DECIMAL(22,2)) AS all_total,
        CAST(coalesce(sum(order_total) FILTER (WHERE known), 0) AS DECIMAL(22,2)) AS linked_total,
        CAST(coalesce(sum(order_total) FILTER (WHERE customer_id IS NULL), 0) AS DECIMAL(22,2)) AS unlinked_total,
        CAST(coalesce(sum(order_total) FILTER (WHERE customer_id IS NOT NULL AND NOT known), 0) AS DECIMAL(22,2)) AS orphan_total
      FROM o),
r AS (SELECT CAST(coalesce(sum(order_total), 0) AS DECIMAL(22,2)) AS regional_total FROM {_CO})
SELECT all_total, linked_total, unlinked_total, orphan_total, regional_total,
  regional_total = linked_total AND all_total = linked_total + unlinked_total + orphan_total AS balanced
FROM s, r"""

COLLATED_KEYS_SQL = f"""
SELECT min(region) AS region, count(DISTINCT region) AS spellings, count(*) AS customers
FROM stored_customers GROUP BY {_FOLD.format(x='region')}"""

UNIQUE_KEY_CHECK_SQL = f"""
WITH v AS (SELECT customer_id, mobile_number FROM ({clean.CLEAN_CUSTOMERS_SQL})
           WHERE customer_id <> '' AND length(customer_id) <= 64 AND length(customer_name) <= 200
             AND coalesce(length(mobile_number), 0) <= 32 AND length(region) <= 100),
a AS (SELECT upper(customer_id) AS cid, mobile_number FROM stored_customers
      UNION ALL SELECT upper(customer_id), mobile_number FROM v)
SELECT mobile_number, count(DISTINCT cid) AS id_count, min(cid) AS min_id
FROM a WHERE mobile_number IS NOT NULL GROUP BY 1 HAVING count(DISTINCT cid) > 1"""

LOAD_COUNTS_SQL = f"""
WITH c AS ({clean.CLEAN_CUSTOMERS_SQL}), l AS ({clean.CLEAN_ORDER_LINES_SQL})
SELECT (SELECT count(*) FROM c) AS customers_read,
  (SELECT count(*) FROM c WHERE customer_id <> '' AND length(customer_id) <= 64
     AND length(customer_name) <= 200 AND coalesce(length(mobile_number), 0) <= 32
     AND length(region) <= 100) AS customers_valid,
  (SELECT count(*) FROM l) AS lines_read,
  (SELECT count(*) FROM l WHERE error IS NULL) AS lines_accepted,
  (SELECT count(DISTINCT order_id) FROM l WHERE error IS NULL) AS orders"""

LATE_ORDER_LINES_SQL = f"""
SELECT l.batch_no, count(*) AS lines,
  count(*) FILTER (WHERE l.order_date_time < CAST(f.landed_at AS TIMESTAMP) - INTERVAL 7 DAY) AS late,
  count(*) FILTER (WHERE l.order_date_time > CAST(f.landed_at AS TIMESTAMP)) AS future,
  count(*) FILTER (WHERE l.order_date_time IS NULL) AS no_time
FROM {_ACCEPTED} l LEFT JOIN landed_files f USING (file_name) GROUP BY l.batch_no"""

BATCH_QUALITY_PROFILE_SQL = f"""
WITH c AS (SELECT batch_no, mobile_number,
             CASE WHEN customer_id = '' THEN 'missing_id'
                  WHEN length(customer_id) > 64 OR length(customer_name) > 200
                       OR length(mobile_number) > 32 OR length(region) > 100 THEN 'too_long' END AS error
           FROM ({clean.CLEAN_CUSTOMERS_SQL})),
l AS (SELECT batch_no, mobile_number,
        CASE WHEN error IS NOT NULL THEN error
             WHEN length(order_id) > 64 OR length(sku_id) > 64 OR length(mobile_number) > 32 THEN 'too_long' END AS error
      FROM ({clean.CLEAN_ORDER_LINES_SQL})),
rc AS (SELECT batch_no, count(*) AS row_count FROM customer_feed GROUP BY 1),
ro AS (SELECT batch_no, count(*) AS row_count FROM order_line_feed GROUP BY 1),
pc AS (SELECT batch_no, count(*) AS records, count(error) AS rejected,
         count(*) FILTER (WHERE error = 'bad_quantity') AS bad_quantity,
         count(*) FILTER (WHERE error = 'bad_amount') AS bad_amount,
         count(*) FILTER (WHERE mobile_number IS NULL) AS no_phone FROM c GROUP BY 1),
po AS (SELECT batch_no, count(*) AS records, count(error) AS rejected,
         count(*) FILTER (WHERE error = 'bad_quantity') AS bad_quantity,
         count(*) FILTER (WHERE error = 'bad_amount') AS bad_amount,
         count(*) FILTER (WHERE mobile_number IS NULL) AS no_phone FROM l GROUP BY 1)
SELECT batch_no, 'customers' AS feed, row_count, records, row_count - records AS redelivered, rejected,
  bad_quantity, bad_amount, no_phone FROM rc JOIN pc USING (batch_no)
UNION ALL
SELECT batch_no, 'orders', row_count, records, row_count - records, rejected, bad_quantity, bad_amount,
  no_phone FROM ro JOIN po USING (batch_no)"""

"""The four KPIs in their three profiles.

``warehouse`` KPIs read the stored tables: one row per order, linked to a
customer by id. ``frame`` and ``notebook`` KPIs read the raw feeds directly
and count money per line, as a stateless report does: every line repeats
its order's total, so those revenues multiply by the line count.

Frame and notebook KPIs join lines to customer records on phone, and a
record sharing a phone with another multiplies the matched lines. Rather
than materialise that product, lines are first reduced per phone (or per
phone and order) and customer records counted per phone and group; the join
then pairs a handful of rows per phone and the sums are scaled by the
counts. The result is the same exact decimal sum, and a phone carrying a
large share of all lines costs one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise import session
from ordwise.functions import month_label, month_start
from ordwise.operators import clean
from ordwise.operators.relational import collated_sums, customer_orders, ranked
from ordwise.tables import Tables

MONEY = "decimal(22,2)"


def cutoff(as_of: dt.datetime, days: int) -> Column:
    """``as_of`` minus ``days`` as a ``timestamp_ntz`` literal."""
    return F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")


def recent_orders(orders: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Orders at or after ``as_of - days``; later orders kept; NULL times dropped."""
    return orders.filter(F.col("order_date_time") >= cutoff(as_of, days))


# ---------------------------------------------------------------- warehouse


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers with more than one distinct linked order."""
    return (
        customer_orders(orders, customers)
        .groupBy("customer_id", "customer_name")
        .agg(F.count_distinct("order_id").alias("orders_count"))
        .filter(F.col("orders_count") > 1)
    )


def monthly_trends(orders: DataFrame) -> DataFrame:
    """Distinct orders per ``YYYY-MM`` month, unlinked included, NULL month kept."""
    return (
        orders.groupBy(month_label(F.col("order_date_time")).alias("month"))
        .agg(F.count_distinct("order_id").alias("total_orders"))
    )


def regional_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per region group; each linked order's total counted once."""
    return collated_sums(customer_orders(orders, customers), "region", "order_total",
                         "total_revenue", MONEY)


def top_spenders(
    orders: DataFrame,
    customers: DataFrame,
    as_of: dt.datetime,
    days: int = 30,
    k: int = 5,
) -> DataFrame:
    """The k customer names with the highest recent totals; namesakes merge."""
    spent = collated_sums(customer_orders(recent_orders(orders, as_of, days), customers),
                          "customer_name", "order_total", "total_spent", MONEY)
    return ranked(spent, k, [F.desc("total_spent"), F.asc_nulls_first("customer_name")])


def display_order(kpi: str) -> list[Column]:
    """How each warehouse KPI is shown; ties broken by the group keys."""
    return {
        "monthly_trends": [F.asc_nulls_first("month")],
        "regional_revenue": [F.desc("total_revenue"), F.asc_nulls_first("region")],
        "top_spenders": [F.asc("rank_no")],
        "repeat_customers": [F.desc("orders_count"), F.asc("customer_id")],
    }[kpi]


# ------------------------------------------------------- frame and notebook


def feed_lines(order_line_feed: DataFrame, profile: str, dedupe: bool = True) -> DataFrame:
    """Accepted lines with the profile's phone rule."""
    return clean.accepted_lines(clean.clean_order_lines(order_line_feed, phone_rule=profile, dedupe=dedupe))


def feed_customers(customer_feed: DataFrame, profile: str, dedupe: bool = True) -> DataFrame:
    """Customer records with the profile's cleaning."""
    return clean.clean_customers(customer_feed, profile=profile, dedupe=dedupe)


def _join_how(profile: str) -> str:
    return {"frame": "inner", "notebook": "left"}[profile]


def repeat_customers_lines(lines: DataFrame, customers: DataFrame, profile: str) -> DataFrame:
    """Customer ids matched through phone to more than one distinct order."""
    lp = lines.filter(F.col("order_id").isNotNull()).select("mobile_number", "order_id").distinct()
    cp = (
        customers.filter(F.col("mobile_number").isNotNull())
        .select("mobile_number", "customer_id")
        .distinct()
    )
    return (
        lp.join(cp, "mobile_number", _join_how(profile))
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("orders_count"))
        .filter(F.col("orders_count") > 1)
    )


def monthly_trends_lines(lines: DataFrame, profile: str) -> DataFrame:
    """Distinct orders per month of each line's own time.

    ``frame``: ``YYYY-MM`` text, lines without a time dropped. ``notebook``:
    the month's first instant, lines without a time form the NULL month.
    """
    ts = F.col("order_date_time")
    if profile == "frame":
        base, month = lines.filter(ts.isNotNull()), month_label(ts)
    else:
        base, month = lines, month_start(ts)
    return base.groupBy(month.alias("month")).agg(
        F.count_distinct("order_id").alias("total_orders")
    )


def _line_sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("mobile_number").agg(F.sum("total_amount").alias("_amount"))


def _record_counts(customers: DataFrame, keys: list[str]) -> DataFrame:
    return (
        customers.filter(F.col("mobile_number").isNotNull())
        .groupBy("mobile_number", *keys)
        .agg(F.count(F.lit(1)).alias("_records"))
    )


def _scaled_sum(lines: DataFrame, customers: DataFrame, keys: list[str], profile: str, name: str):
    """Sum of line totals over (line, matching record) pairs, per ``keys``."""
    sums = _line_sums(lines)
    if profile == "frame":
        sums = sums.filter(F.col("mobile_number").isNotNull())
    joined = sums.join(_record_counts(customers, keys), "mobile_number", _join_how(profile))
    weight = F.coalesce(F.col("_records"), F.lit(1))
    return joined.groupBy(*keys).agg(F.sum(F.col("_amount") * weight).cast(MONEY).alias(name))


def regional_revenue_lines(lines: DataFrame, customers: DataFrame, profile: str) -> DataFrame:
    """Revenue per exact region text over every matched (line, record) pair."""
    return _scaled_sum(lines, customers, ["region"], profile, "total_revenue")


def top_spenders_lines(
    lines: DataFrame,
    customers: DataFrame,
    profile: str,
    as_of: dt.datetime,
    days: int = 30,
    k: int = 10,
) -> DataFrame:
    """The k (customer_id, customer_name) groups with the highest recent line sums."""
    recent = lines.filter(F.col("order_date_time") >= cutoff(as_of, days))
    spent = _scaled_sum(recent, customers, ["customer_id", "customer_name"], profile, "total_spent")
    order = [F.desc("total_spent"), F.asc_nulls_first("customer_id"), F.asc_nulls_first("customer_name")]
    return ranked(spent, k, order)


def direct_report(
    customer_feed: DataFrame,
    order_line_feed: DataFrame,
    profile: str,
    as_of: dt.datetime,
    days: int = 30,
    k: int = 10,
) -> DataFrame:
    """Record counts and the four KPIs of a profile as one tall table.

    Stores nothing. Each feed is read and cleaned once; the cleaned frames
    are persisted (memory, spilling to disk) and every KPI reads them.
    """
    customers = feed_customers(customer_feed, profile).persist()
    all_lines = clean.clean_order_lines(order_line_feed, phone_rule=profile).persist()
    lines = clean.accepted_lines(all_lines)

    def tall(df: DataFrame, kpi: str, item: Column, value: str) -> DataFrame:
        return df.select(
            F.lit(kpi).alias("kpi"), item.cast("string").alias("item"),
            F.col(value).cast(MONEY).alias("metric_value"),
        )

    counts = [
        customers.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("customers").alias("kpi"), F.lit(None).cast("string").alias("item"),
            F.col("n").cast(MONEY).alias("metric_value")),
        lines.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("lines").alias("kpi"), F.lit(None).cast("string").alias("item"),
            F.col("n").cast(MONEY).alias("metric_value")),
    ]
    if profile == "frame":
        month_item = F.col("month")
    else:
        month_item = F.date_format(F.col("month"), "yyyy-MM-dd HH:mm:ss")
    parts = counts + [
        tall(repeat_customers_lines(lines, customers, profile), f"repeat_customers_{profile}",
             F.col("customer_id"), "orders_count"),
        tall(monthly_trends_lines(lines, profile), f"monthly_trends_{profile}", month_item,
             "total_orders"),
        tall(regional_revenue_lines(lines, customers, profile), f"regional_revenue_{profile}",
             F.col("region"), "total_revenue"),
        tall(top_spenders_lines(lines, customers, profile, as_of, days, k),
             f"top_spenders_{profile}",
             F.concat(F.col("customer_id"), F.lit("\t"), F.col("customer_name")), "total_spent"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------- jobs


WAREHOUSE_AS_OF = dt.datetime(2026, 1, 1)
FEED_AS_OF = dt.datetime(2026, 4, 1)


def run_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(session.prepare(spark), root)
    return repeat_customers(t.stored_orders, t.stored_customers)


def run_monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(session.prepare(spark), root)
    return monthly_trends(t.stored_orders)


def run_regional_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(session.prepare(spark), root)
    return regional_revenue(t.stored_orders, t.stored_customers)


def run_top_spenders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(session.prepare(spark), root)
    return top_spenders(t.stored_orders, t.stored_customers, WAREHOUSE_AS_OF, 30, 5)


def _feeds(spark: SparkSession, root: str, profile: str, dedupe: bool = True):
    t = Tables(session.prepare(spark), root)
    return feed_lines(t.order_line_feed, profile, dedupe), feed_customers(t.customer_feed, profile, dedupe)


def run_repeat_customers_frame(spark: SparkSession, root: str) -> DataFrame:
    return repeat_customers_lines(*_feeds(spark, root, "frame", dedupe=False), "frame")


def run_repeat_customers_notebook(spark: SparkSession, root: str) -> DataFrame:
    return repeat_customers_lines(*_feeds(spark, root, "notebook", dedupe=False), "notebook")


def run_monthly_trends_frame(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trends_lines(_feeds(spark, root, "frame", dedupe=False)[0], "frame")


def run_monthly_trends_notebook(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trends_lines(_feeds(spark, root, "notebook", dedupe=False)[0], "notebook")


def run_regional_revenue_frame(spark: SparkSession, root: str) -> DataFrame:
    return regional_revenue_lines(*_feeds(spark, root, "frame"), "frame")


def run_regional_revenue_notebook(spark: SparkSession, root: str) -> DataFrame:
    return regional_revenue_lines(*_feeds(spark, root, "notebook"), "notebook")


def run_top_spenders_frame(spark: SparkSession, root: str) -> DataFrame:
    return top_spenders_lines(*_feeds(spark, root, "frame"), "frame", FEED_AS_OF, 30, 10)


def run_top_spenders_notebook(spark: SparkSession, root: str) -> DataFrame:
    return top_spenders_lines(*_feeds(spark, root, "notebook"), "notebook", FEED_AS_OF, 30, 10)


def run_direct_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(session.prepare(spark), root)
    return direct_report(t.customer_feed, t.order_line_feed, "frame", FEED_AS_OF)


def run_direct_report_notebook(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(session.prepare(spark), root)
    return direct_report(t.customer_feed, t.order_line_feed, "notebook", FEED_AS_OF)


# ------------------------------------------------- reference SQL (DuckDB)

_FOLD = "rtrim(lower(strip_accents({x})), ' ')"
_CUSTOMER_ORDERS = """
  SELECT o.order_id, c.customer_id, c.customer_name, c.region, o.order_date_time, o.order_total
  FROM stored_orders o JOIN stored_customers c ON upper(o.customer_id) = upper(c.customer_id)
"""

REPEAT_CUSTOMERS_SQL = f"""
WITH co AS ({_CUSTOMER_ORDERS})
SELECT customer_id, customer_name, count(DISTINCT order_id) AS orders_count
FROM co GROUP BY customer_id, customer_name HAVING count(DISTINCT order_id) > 1
"""

MONTHLY_TRENDS_SQL = """
SELECT strftime(order_date_time, '%Y-%m') AS month, count(DISTINCT order_id) AS total_orders
FROM stored_orders GROUP BY 1
"""

REGIONAL_REVENUE_SQL = f"""
WITH co AS ({_CUSTOMER_ORDERS})
SELECT min(region) AS region, CAST(sum(order_total) AS DECIMAL(22,2)) AS total_revenue
FROM co GROUP BY {_FOLD.format(x='region')}
"""

TOP_SPENDERS_SQL = f"""
WITH co AS ({_CUSTOMER_ORDERS}),
g AS (SELECT min(customer_name) AS customer_name, CAST(sum(order_total) AS DECIMAL(22,2)) AS total_spent
      FROM co WHERE order_date_time >= TIMESTAMP '2025-12-02 00:00:00'
      GROUP BY {_FOLD.format(x='customer_name')})
SELECT customer_name, total_spent,
       CAST(row_number() OVER (ORDER BY total_spent DESC, customer_name ASC NULLS FIRST) AS INT) AS rank_no
FROM g QUALIFY rank_no <= 5
"""


def _feed_sql(profile: str) -> str:
    """CTEs ``lines`` and ``cust`` for a profile, from the raw feeds."""
    if profile == "frame":
        lphone = f"nullif({clean.sql_expr(clean.SQL_NORMALIZE, 'r.mobile_number')}, '')"
        cphone = f"nullif({clean.sql_expr(clean.SQL_NORMALIZE, clean.sql_expr(clean.SQL_FILL, 'mobile_number'))}, '')"
    else:
        lphone = clean.sql_blank_null("r.mobile_number")
        cphone = clean.sql_blank_null("mobile_number")

    def fill(c: str) -> str:
        return clean.sql_expr(clean.SQL_FILL, c) if profile == "frame" else c

    return f"""
lines AS (
  SELECT l.order_id, {lphone} AS mobile_number, l.order_date_time, l.total_amount
  FROM ({clean.CLEAN_ORDER_LINES_SQL}) l
  JOIN (SELECT DISTINCT file_name, record_no, mobile_number FROM order_line_feed) r
    USING (file_name, record_no)
  WHERE l.error IS NULL),
cust AS (
  SELECT {fill('customer_id')} AS customer_id, {fill('customer_name')} AS customer_name,
         {cphone} AS mobile_number, {fill('region')} AS region
  FROM (SELECT DISTINCT * FROM customer_feed))
"""


def _feed_kpi_bodies(profile: str) -> dict[str, str]:
    """SELECT statements over ``lines`` and ``cust`` for each feed KPI."""
    join = "JOIN" if profile == "frame" else "LEFT JOIN"
    if profile == "frame":
        month = "strftime(order_date_time, '%Y-%m')"
        month_filter = "WHERE order_date_time IS NOT NULL"
    else:
        month = "date_trunc('month', order_date_time)"
        month_filter = ""
    return {
        "repeat": f"""
SELECT c.customer_id, count(DISTINCT l.order_id) AS orders_count
FROM lines l {join} cust c ON l.mobile_number = c.mobile_number
GROUP BY c.customer_id HAVING count(DISTINCT l.order_id) > 1""",
        "monthly": f"""
SELECT {month} AS month, count(DISTINCT order_id) AS total_orders
FROM lines {month_filter} GROUP BY 1""",
        "regional": f"""
SELECT c.region, CAST(sum(l.total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM lines l {join} cust c ON l.mobile_number = c.mobile_number GROUP BY c.region""",
        "top": f"""
SELECT customer_id, customer_name, total_spent,
  CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id ASC NULLS FIRST,
                          customer_name ASC NULLS FIRST) AS INT) AS rank_no
FROM (SELECT c.customer_id, c.customer_name, CAST(sum(l.total_amount) AS DECIMAL(22,2)) AS total_spent
      FROM lines l {join} cust c ON l.mobile_number = c.mobile_number
      WHERE l.order_date_time >= TIMESTAMP '2026-03-02 00:00:00'
      GROUP BY c.customer_id, c.customer_name)
QUALIFY rank_no <= 10""",
    }


def _feed_kpi_sql(profile: str, kpi: str) -> str:
    return "WITH " + _feed_sql(profile) + _feed_kpi_bodies(profile)[kpi]


def _direct_report_sql(profile: str) -> str:
    b = _feed_kpi_bodies(profile)
    month_item = "month" if profile == "frame" else "strftime(month, '%Y-%m-%d %H:%M:%S')"
    money = "CAST({} AS DECIMAL(22,2))"
    return "WITH " + _feed_sql(profile) + f""",
rc AS ({b['repeat']}), mt AS ({b['monthly']}), rr AS ({b['regional']}), ts AS ({b['top']})
SELECT 'customers' AS kpi, CAST(NULL AS VARCHAR) AS item, {money.format('count(*)')} AS metric_value FROM cust
UNION ALL SELECT 'lines', NULL, {money.format('count(*)')} FROM lines
UNION ALL SELECT 'repeat_customers_{profile}', customer_id, {money.format('orders_count')} FROM rc
UNION ALL SELECT 'monthly_trends_{profile}', {month_item}, {money.format('total_orders')} FROM mt
UNION ALL SELECT 'regional_revenue_{profile}', region, {money.format('total_revenue')} FROM rr
UNION ALL SELECT 'top_spenders_{profile}', customer_id || chr(9) || customer_name,
  {money.format('total_spent')} FROM ts
"""


REPEAT_CUSTOMERS_FRAME_SQL = _feed_kpi_sql("frame", "repeat")
REPEAT_CUSTOMERS_NOTEBOOK_SQL = _feed_kpi_sql("notebook", "repeat")
MONTHLY_TRENDS_FRAME_SQL = _feed_kpi_sql("frame", "monthly")
MONTHLY_TRENDS_NOTEBOOK_SQL = _feed_kpi_sql("notebook", "monthly")
REGIONAL_REVENUE_FRAME_SQL = _feed_kpi_sql("frame", "regional")
REGIONAL_REVENUE_NOTEBOOK_SQL = _feed_kpi_sql("notebook", "regional")
TOP_SPENDERS_FRAME_SQL = _feed_kpi_sql("frame", "top")
TOP_SPENDERS_NOTEBOOK_SQL = _feed_kpi_sql("notebook", "top")
DIRECT_REPORT_SQL = _direct_report_sql("frame")
DIRECT_REPORT_NOTEBOOK_SQL = _direct_report_sql("notebook")

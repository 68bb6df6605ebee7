"""Field-level jobs: each cleaning rule applied to every record of a feed.

These expose the rules one at a time, keyed by the record they came from,
so a data team can inspect what each rule does to the raw text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise import session
from ordwise.functions import (
    default_region,
    fill_missing,
    month_label,
    parse_amount,
    parse_quantity,
    parse_timestamp_utc,
    phone_blank_null,
    phone_last10,
    phone_normalize,
    trim_ws,
)
from ordwise.operators import clean
from ordwise.plans.kpis import WAREHOUSE_AS_OF, recent_orders
from ordwise.tables import Tables

PHONE_RULES = {"normalize": phone_normalize, "last10": phone_last10, "blank_null": phone_blank_null}


def _customer_records(t: Tables) -> DataFrame:
    return clean.distinct_records(t.customer_feed, "line_no")


def _line_records(t: Tables) -> DataFrame:
    return clean.distinct_records(t.order_line_feed, "record_no")


def phones(customer_feed: DataFrame, order_line_feed: DataFrame, rule: str) -> DataFrame:
    """A phone rule applied to the raw phone of every record of both feeds."""
    fn = PHONE_RULES[rule]
    c = clean.distinct_records(customer_feed, "line_no").select(
        F.lit("customers").alias("source"), "file_name", F.col("line_no").alias("row_no"),
        fn(F.col("mobile_number")).alias("mobile_number"))
    o = clean.distinct_records(order_line_feed, "record_no").select(
        F.lit("orders").alias("source"), "file_name", F.col("record_no").alias("row_no"),
        fn(F.col("mobile_number")).alias("mobile_number"))
    return c.unionByName(o)


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(session.prepare(spark), root)


def run_phone_normalize(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return phones(t.customer_feed, t.order_line_feed, "normalize")


def run_phone_last10(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return phones(t.customer_feed, t.order_line_feed, "last10")


def run_phone_blank_null(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return phones(t.customer_feed, t.order_line_feed, "blank_null")


def run_fill_missing(spark: SparkSession, root: str) -> DataFrame:
    recs = _customer_records(_tables(spark, root))
    return recs.select(
        *[fill_missing(F.col(c)).alias(c) for c in
          ["customer_id", "customer_name", "mobile_number", "region"]],
        "file_name", "line_no")


def run_trim_identity(spark: SparkSession, root: str) -> DataFrame:
    recs = _customer_records(_tables(spark, root))
    return recs.select(trim_ws(F.col("customer_id")).alias("customer_id"),
                       trim_ws(F.col("customer_name")).alias("customer_name"),
                       "file_name", "line_no")


def run_default_region(spark: SparkSession, root: str) -> DataFrame:
    recs = _customer_records(_tables(spark, root))
    return recs.select("file_name", "line_no", default_region(F.col("region")).alias("region"))


def run_parse_timestamp_utc(spark: SparkSession, root: str) -> DataFrame:
    recs = _line_records(_tables(spark, root))
    return recs.select("file_name", "record_no",
                       parse_timestamp_utc(F.col("order_date_time")).alias("order_date_time"))


def run_truncate_seconds(spark: SparkSession, root: str) -> DataFrame:
    recs = _line_records(_tables(spark, root))
    return recs.select(
        "file_name", "record_no",
        parse_timestamp_utc(F.col("order_date_time"), keep_fraction=False).alias("order_date_time"))


def run_cast_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Both readings of each order time: the notebook's plain cast to an
    instant (NULL when Spark cannot read it) and the frame's coercion to a
    UTC wall-clock time."""
    recs = _line_records(_tables(spark, root))
    return recs.select(
        "file_name", "record_no", F.col("order_date_time").alias("raw_text"),
        F.col("order_date_time").try_cast("timestamp").alias("notebook_instant"),
        parse_timestamp_utc(F.col("order_date_time")).alias("frame_utc"))


def run_parse_quantity(spark: SparkSession, root: str) -> DataFrame:
    recs = _line_records(_tables(spark, root))
    value, ok = parse_quantity(F.col("sku_count"))
    return recs.select("file_name", "record_no", value.alias("sku_count"), ok.alias("ok"))


def run_parse_amount(spark: SparkSession, root: str) -> DataFrame:
    recs = _line_records(_tables(spark, root))
    value, ok = parse_amount(F.col("total_amount"))
    return recs.select("file_name", "record_no", value.alias("total_amount"), ok.alias("ok"))


def run_clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_customers(_tables(spark, root).customer_feed)


def run_clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_order_lines(_tables(spark, root).order_line_feed)


def run_validate_constraints(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return clean.validate_constraints(t.customer_feed, t.order_line_feed)


def run_month_bucket(spark: SparkSession, root: str) -> DataFrame:
    orders = _tables(spark, root).stored_orders
    return orders.select("order_id", month_label(F.col("order_date_time")).alias("month"))


def run_recent_orders(spark: SparkSession, root: str, as_of: dt.datetime = WAREHOUSE_AS_OF,
                      days: int = 30) -> DataFrame:
    orders = _tables(spark, root).stored_orders
    return recent_orders(orders, as_of, days).select(
        "order_id", "mobile_number", "customer_id", "order_date_time", "order_total")


# ------------------------------------------------- reference SQL (DuckDB)

_CUST = "(SELECT DISTINCT * FROM customer_feed)"
_LINES = "(SELECT DISTINCT * FROM order_line_feed)"


def _phones_sql(fn) -> str:
    return f"""
SELECT 'customers' AS source, file_name, line_no AS row_no, {fn('mobile_number')} AS mobile_number FROM {_CUST}
UNION ALL
SELECT 'orders', file_name, record_no, {fn('mobile_number')} FROM {_LINES}"""


PHONE_NORMALIZE_SQL = _phones_sql(lambda x: clean.sql_expr(clean.SQL_NORMALIZE, x))
PHONE_LAST10_SQL = _phones_sql(clean.sql_last10)
PHONE_BLANK_NULL_SQL = _phones_sql(clean.sql_blank_null)

FILL_MISSING_SQL = "SELECT " + ", ".join(
    clean.sql_expr(clean.SQL_FILL, c) + f" AS {c}"
    for c in ["customer_id", "customer_name", "mobile_number", "region"]
) + f", file_name, line_no FROM {_CUST}"

TRIM_IDENTITY_SQL = (
    f"SELECT {clean.sql_expr(clean.SQL_TRIM, 'customer_id')} AS customer_id, "
    f"{clean.sql_expr(clean.SQL_TRIM, 'customer_name')} AS customer_name, file_name, line_no FROM {_CUST}"
)

DEFAULT_REGION_SQL = (
    f"SELECT file_name, line_no, CASE WHEN {clean.sql_expr(clean.SQL_FILL, 'region')} = '' "
    f"THEN 'Unknown' ELSE {clean.sql_expr(clean.SQL_FILL, 'region')} END AS region FROM {_CUST}"
)

PARSE_TIMESTAMP_UTC_SQL = (
    f"SELECT file_name, record_no, CAST({clean.sql_parse_time('order_date_time', keep_fraction=True)} "
    f"AS TIMESTAMP) AS order_date_time FROM {_LINES}"
)

TRUNCATE_SECONDS_SQL = (
    f"SELECT file_name, record_no, CAST(date_trunc('second', {clean.sql_parse_time('order_date_time')}) "
    f"AS TIMESTAMP) AS order_date_time FROM {_LINES}"
)

PARSE_QUANTITY_SQL = f"""
SELECT file_name, record_no, q AS sku_count, q IS NOT NULL AS ok
FROM (SELECT file_name, record_no, {clean.sql_parse_quantity('sku_count')} AS q FROM {_LINES})"""

PARSE_AMOUNT_SQL = f"""
SELECT file_name, record_no, a AS total_amount, a IS NOT NULL AS ok
FROM (SELECT file_name, record_no, {clean.sql_parse_amount('total_amount')} AS a FROM {_LINES})"""

CLEAN_CUSTOMERS_SQL = clean.CLEAN_CUSTOMERS_SQL
CLEAN_ORDER_LINES_SQL = clean.CLEAN_ORDER_LINES_SQL

VALIDATE_CONSTRAINTS_SQL = f"""
SELECT 'customers' AS source, file_name, line_no AS row_no,
  CASE WHEN customer_id = '' THEN 'missing_id'
       WHEN length(customer_id) > 64 OR length(customer_name) > 200 OR length(mobile_number) > 32
            OR length(region) > 100 THEN 'too_long' END AS error
FROM ({clean.CLEAN_CUSTOMERS_SQL})
UNION ALL
SELECT 'orders', file_name, record_no,
  CASE WHEN error IS NOT NULL THEN error
       WHEN length(order_id) > 64 OR length(sku_id) > 64 OR length(mobile_number) > 32 THEN 'too_long' END
FROM ({clean.CLEAN_ORDER_LINES_SQL})"""

MONTH_BUCKET_SQL = "SELECT order_id, strftime(order_date_time, '%Y-%m') AS month FROM stored_orders"

RECENT_ORDERS_SQL = """
SELECT order_id, mobile_number, customer_id, order_date_time, order_total FROM stored_orders
WHERE order_date_time >= TIMESTAMP '2025-12-02 00:00:00'"""

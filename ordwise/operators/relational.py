"""Joins, roll-ups and key checks between customers, orders and lines.

Joins are plain equi-joins. Which side is broadcast is left to adaptive
execution, which measures the real size of each side at run time; nothing
here forces a broadcast of a table that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordwise.functions import fold_key


def customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Linked orders with their customer; ids are compared ignoring case."""
    c = customers.select(
        F.upper("customer_id").alias("_cid"), "customer_id", "customer_name", "region"
    )
    o = orders.filter(F.col("customer_id").isNotNull()).select(
        F.upper("customer_id").alias("_cid"), "order_id", "order_date_time", "order_total"
    )
    return o.join(c, "_cid").select(
        "order_id", "customer_id", "customer_name", "region", "order_date_time", "order_total"
    )


def phone_owner(customers: DataFrame, id_col: str = "customer_id") -> DataFrame:
    """(mobile_number, owner_id) for customers with a phone."""
    return customers.filter(F.col("mobile_number").isNotNull()).select(
        "mobile_number", F.col(id_col).alias("owner_id")
    )


def resolve_customer_id(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order's customer by exact phone; NULL when nobody holds it."""
    return orders.join(phone_owner(customers), "mobile_number", "left").select(
        "order_id", "mobile_number", F.col("owner_id").alias("resolved_customer_id")
    )


def backfill_customer_id(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Link unlinked orders to the customer now holding their phone.

    An existing link never changes; a NULL phone matches nothing.
    """
    return (
        orders.join(phone_owner(customers), "mobile_number", "left")
        .withColumn("customer_id", F.coalesce("customer_id", "owner_id"))
        .select(*orders.columns)
    )


def foreign_key_check(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Add ``valid``: the reference is NULL or finds a parent (ignoring case)."""
    parents = parent.select(F.upper(key).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
    return (
        child.join(parents, F.upper(child[key]) == parents["_pk"], "left")
        .withColumn("valid", F.col(key).isNull() | F.coalesce("_hit", F.lit(False)))
        .drop("_pk", "_hit")
    )


def enrich_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line with each customer record holding its phone, or NULLs."""
    c = customers.filter(F.col("mobile_number").isNotNull()).select(
        "mobile_number",
        F.col("file_name").alias("customer_file"),
        F.col("line_no").alias("customer_line"),
        "customer_id",
        "customer_name",
        "region",
    )
    return lines.join(c, "mobile_number", "left").select(
        "file_name", "record_no", "order_id", "mobile_number", "total_amount",
        "customer_file", "customer_line", "customer_id", "customer_name", "region",
    )


def _first_non_null(c: str, pos: Column) -> Column:
    """Value of ``c`` on the row with the smallest ``pos`` where it is set."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), pos))


def rollup_orders(lines: DataFrame) -> DataFrame:
    """One row per (file_name, order_id) from accepted lines with an id.

    Phone and time are the first non-NULL values in record order, the total
    is the largest line total. All parts are partial aggregates, so a large
    order is combined on the map side before the shuffle.
    """
    pos = F.col("record_no")
    return (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("file_name", "order_id")
        .agg(
            F.first("batch_no").alias("batch_no"),
            _first_non_null("mobile_number", pos).alias("mobile_number"),
            _first_non_null("order_date_time", pos).alias("order_date_time"),
            F.max("total_amount").alias("order_total"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def line_disagreements(lines: DataFrame) -> DataFrame:
    """Orders whose lines in one file disagree on phone, time or total."""
    g = (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("file_name", "order_id")
        .agg(
            F.count_distinct("mobile_number").alias("phones"),
            F.count_distinct("order_date_time").alias("times"),
            F.count_distinct("total_amount").alias("totals"),
            F.count(F.lit(1)).alias("lines"),
            F.count("mobile_number").alias("_with_phone"),
            F.count("order_date_time").alias("_with_time"),
        )
    )
    def some_missing(c: str) -> Column:
        return (F.col(c) > 0) & (F.col(c) < F.col("lines"))

    return g.filter(
        (F.col("phones") > 1) | (F.col("times") > 1) | (F.col("totals") > 1)
        | some_missing("_with_phone") | some_missing("_with_time")
    ).select("file_name", "order_id", "phones", "times", "totals", "lines")


def phone_conflicts(rows: DataFrame) -> DataFrame:
    """Phones held by more than one customer id (ids compared ignoring case)."""
    return (
        rows.filter(F.col("mobile_number").isNotNull())
        .select("mobile_number", F.upper("customer_id").alias("cid"))
        .groupBy("mobile_number")
        .agg(F.count_distinct("cid").alias("id_count"), F.min("cid").alias("min_id"))
        .filter(F.col("id_count") > 1)
    )


def collated_groups(df: DataFrame, col: str, *aggs: Column) -> DataFrame:
    """Group on ``col`` ignoring case, accents and trailing spaces.

    The label is the smallest original spelling in the group by code point.
    """
    return (
        df.withColumn("_fold", fold_key(F.col(col)))
        .groupBy("_fold")
        .agg(F.min(col).alias(col), *aggs)
        .drop("_fold")
    )


def collated_sums(df: DataFrame, col: str, value: str, name: str, money: str) -> DataFrame:
    """Exact sum of ``value`` per ``col`` group ignoring case, accents and trailing spaces.

    Rows are first summed per exact spelling with a hash aggregate; only
    those sums (one row per spelling) meet the string minimum that picks the
    group's label, which a hash aggregate cannot hold.
    """
    spelled = df.groupBy(fold_key(F.col(col)).alias("_fold"), F.col(col)).agg(
        F.sum(value).alias("_part"))
    return spelled.groupBy("_fold").agg(
        F.min(col).alias(col), F.sum("_part").cast(money).alias(name)).drop("_fold")


def ranked(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k.

    The limit runs first as a top-k (each task keeps only its best k), so the
    numbering window only ever sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))

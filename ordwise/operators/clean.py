"""Cleaning and validation of the two raw feeds.

A feed row is identified by its file and its position in the file
(``line_no`` for customer CSV records, ``record_no`` for order XML
elements). Rows equal in that pair are repeated deliveries of one record, so
cleaning starts from one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordwise.functions import (
    default_region,
    empty_to_null,
    fill_missing,
    parse_amount,
    parse_quantity,
    parse_timestamp_utc,
    phone_blank_null,
    phone_last10,
    phone_normalize,
    trim_ws,
)

# Column limits of the warehouse tables, in characters.
CUSTOMER_LIMITS = {"customer_id": 64, "customer_name": 200, "mobile_number": 32, "region": 100}
ORDER_LINE_LIMITS = {"order_id": 64, "sku_id": 64, "mobile_number": 32}

# Neighbouring records of a file that are moved together.
BLOCK_RECORDS = 256

CUSTOMER_RAW_FIELDS = ["customer_id", "customer_name", "mobile_number", "region"]
ORDER_RAW_FIELDS = ["order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount"]

PHONE_RULES = {
    "warehouse": lambda c: empty_to_null(phone_last10(c)),
    "frame": lambda c: empty_to_null(phone_normalize(c)),
    "notebook": phone_blank_null,
}


def distinct_records(feed: DataFrame, row_col: str) -> DataFrame:
    """One row per (file_name, row_col); copies of a record are equal rows.

    Deduplicating on the key keeps each other column with its own ``first``
    aggregate, which the optimiser drops when a query does not use that
    column, so the scan reads only the columns the query needs. (A whole-row
    ``distinct`` would make every column a grouping key and read them all.)

    Records are dealt out first and compared afterwards. Hardly any are copies,
    so combining them in each reading task would only sort all that it read.
    They are dealt in blocks of neighbours: those resemble each other, so they compress
    far better, and an order's lines mostly stay together for its roll-up.
    """
    block = F.floor(F.col(row_col) / BLOCK_RECORDS)
    return feed.withColumn("_block", block).repartition("file_name", "_block") \
        .dropDuplicates(["file_name", "_block", row_col]).drop("_block")


def clean_customers(feed: DataFrame, profile: str = "warehouse", keep_raw: bool = False,
                    dedupe: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean customer records; one row per distinct record, none dropped.

    ``warehouse``: NA tokens filled, id and name trimmed, id upper-cased,
    phone by the last-ten rule with '' as NULL, empty region ``Unknown``.
    ``frame``: NA tokens filled, values otherwise as sent, frame phone rule.
    ``notebook``: values as sent, notebook phone rule. ``keep_raw`` adds
    ``raw_data``, the raw fields as a JSON object, for dead letters.
    ``dedupe=False`` leaves removing copies to the caller; ``carry`` names
    extra input columns passed through unchanged.
    """
    recs = distinct_records(feed, "line_no") if dedupe else feed
    keys = [F.col("file_name"), F.col("line_no"), F.col("batch_no"), *[F.col(c) for c in carry]]
    if keep_raw:
        keys.append(F.to_json(F.struct(*CUSTOMER_RAW_FIELDS)).alias("raw_data"))
    if profile == "warehouse":
        cols = [
            F.upper(trim_ws(fill_missing(F.col("customer_id")))).alias("customer_id"),
            trim_ws(fill_missing(F.col("customer_name"))).alias("customer_name"),
            PHONE_RULES["warehouse"](fill_missing(F.col("mobile_number"))).alias("mobile_number"),
            default_region(F.col("region")).alias("region"),
        ]
    elif profile == "frame":
        cols = [
            fill_missing(F.col("customer_id")).alias("customer_id"),
            fill_missing(F.col("customer_name")).alias("customer_name"),
            PHONE_RULES["frame"](fill_missing(F.col("mobile_number"))).alias("mobile_number"),
            fill_missing(F.col("region")).alias("region"),
        ]
    elif profile == "notebook":
        cols = [
            F.col("customer_id"),
            F.col("customer_name"),
            PHONE_RULES["notebook"](F.col("mobile_number")).alias("mobile_number"),
            F.col("region"),
        ]
    else:
        raise ValueError(f"unknown profile {profile!r}")
    return recs.select(*keys, *cols)


def clean_order_lines(feed: DataFrame, phone_rule: str = "warehouse", keep_raw: bool = False,
                      dedupe: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse order-line records into typed fields and mark rejected lines.

    ``error`` is ``bad_quantity`` or ``bad_amount`` for a rejected line and
    NULL otherwise; a rejected field is NULL; a bad time never rejects.
    Times are UTC with whole seconds. ``phone_rule`` picks the phone rule
    (``warehouse``, ``frame`` or ``notebook``). ``keep_raw`` adds
    ``raw_data``, the raw fields as a JSON object, for dead letters.
    ``dedupe=False`` leaves removing copies to the caller (a stream that
    deduplicates on its own, narrower key). ``carry`` names extra input
    columns passed through unchanged.
    """
    recs = distinct_records(feed, "record_no") if dedupe else feed
    qty, _ = parse_quantity(F.col("sku_count"))
    amount, _ = parse_amount(F.col("total_amount"))
    extra = [F.to_json(F.struct(*ORDER_RAW_FIELDS)).alias("raw_data")] if keep_raw else []
    extra_names = (["raw_data"] if keep_raw else []) + list(carry)
    extra = extra + [F.col(c) for c in carry]
    return recs.select(
        *extra,
        "file_name",
        "record_no",
        "batch_no",
        empty_to_null(F.upper(trim_ws(F.col("order_id")))).alias("order_id"),
        PHONE_RULES[phone_rule](F.col("mobile_number")).alias("mobile_number"),
        parse_timestamp_utc(F.col("order_date_time"), keep_fraction=False).alias("order_date_time"),
        empty_to_null(trim_ws(F.col("sku_id"))).alias("sku_id"),
        qty.alias("sku_count"),
        amount.alias("total_amount"),
    ).select(*extra_names, "file_name", "record_no", "batch_no", "order_id", "mobile_number",
             "order_date_time", "sku_id", "sku_count", "total_amount",
             F.when(F.col("sku_count").isNull(), F.lit("bad_quantity"))
             .when(F.col("total_amount").isNull(), F.lit("bad_amount")).alias("error"))


def records_with_copies(feed: DataFrame, row_col: str) -> DataFrame:
    """One row per record with ``copies``, the number of times it was delivered."""
    others = [c for c in feed.columns if c not in ("file_name", row_col)]
    return feed.groupBy("file_name", row_col).agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines without a parsing error."""
    return lines.filter(F.col("error").isNull())


def _too_long(limits: dict[str, int]):
    cond = None
    for name, limit in limits.items():
        c = F.coalesce(F.length(F.col(name)) > limit, F.lit(False))
        cond = c if cond is None else cond | c
    return cond


def customer_errors(customers: DataFrame) -> DataFrame:
    """Add ``error`` to cleaned customers: ``missing_id``, ``too_long`` or NULL."""
    return customers.withColumn(
        "error",
        F.when(F.col("customer_id") == "", F.lit("missing_id")).when(
            _too_long(CUSTOMER_LIMITS), F.lit("too_long")
        ),
    )


def line_errors(lines: DataFrame) -> DataFrame:
    """Replace ``error`` of cleaned lines with the first failed check."""
    return lines.withColumn(
        "error",
        F.when(F.col("error").isNotNull(), F.col("error")).when(
            _too_long(ORDER_LINE_LIMITS), F.lit("too_long")
        ),
    )


def validate_constraints(customer_feed: DataFrame, order_line_feed: DataFrame) -> DataFrame:
    """First failed check of every record of both feeds, NULL when it passes."""
    cust = customer_errors(clean_customers(customer_feed)).select(
        F.lit("customers").alias("source"), "file_name",
        F.col("line_no").alias("row_no"), "error",
    )
    lines = line_errors(clean_order_lines(order_line_feed)).select(
        F.lit("orders").alias("source"), "file_name",
        F.col("record_no").alias("row_no"), "error",
    )
    return cust.unionByName(lines)


# Reference SQL (DuckDB) for the cleaning rules, used by the tests. The
# fragments are templates over one SQL expression ``{x}``.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SQL_TRIM = "regexp_replace({x}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
SQL_FILL = (
    "(CASE WHEN {x} IS NULL OR {x} IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN',"
    "'-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null') "
    "THEN '' ELSE {x} END)"
)
SQL_NORMALIZE = (
    "regexp_replace(replace(replace(" + SQL_TRIM + ", ' ', ''), '-', ''), '^\\+?0*', '')"
)


def sql_expr(template: str, x: str) -> str:
    return template.replace("{x}", x)


def sql_last10(x: str) -> str:
    n = sql_expr(SQL_NORMALIZE, x)
    return f"(CASE WHEN length({n}) > 10 THEN right({n}, 10) ELSE {n} END)"


def sql_blank_null(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL OR regexp_full_match({x}, '{_WS}*') THEN NULL "
        f"ELSE {sql_expr(SQL_NORMALIZE, x)} END)"
    )


def sql_parse_time(x: str, keep_fraction: bool = False) -> str:
    s = sql_expr(SQL_TRIM, x)
    iso = (
        "^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:T([01][0-9]|2[0-3]):([0-5][0-9])"
        "(?::([0-5][0-9])(?:\\.([0-9]{1,6}))?)?(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?$"
    )
    comp = "^([0-9]{4})([0-9]{2})([0-9]{2})T([01][0-9]|2[0-3])([0-5][0-9])([0-5][0-9])$"

    def g(i):
        return f"nullif(regexp_extract({s}, '{iso}', {i}), '')"

    def c(i):
        return f"regexp_extract({s}, '{comp}', {i})"

    iso_ts = (
        f"try_cast({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || coalesce({g(4)}, '00') "
        f"|| ':' || coalesce({g(5)}, '00') || ':' || coalesce({g(6)}, '00') AS TIMESTAMP)"
    )
    off = (
        f"(CASE WHEN {g(8)} IS NULL OR {g(8)} = 'Z' THEN 0 ELSE "
        f"(CASE WHEN starts_with({g(8)}, '-') THEN -1 ELSE 1 END) * "
        f"(CAST(substr({g(8)}, 2, 2) AS INT) * 60 + CAST(substr({g(8)}, 5, 2) AS INT)) END)"
    )
    comp_ts = (
        f"try_cast({c(1)} || '-' || {c(2)} || '-' || {c(3)} || ' ' || {c(4)} || ':' "
        f"|| {c(5)} || ':' || {c(6)} AS TIMESTAMP)"
    )
    if keep_fraction:
        iso_ts = f"({iso_ts} + to_microseconds(CAST(rpad(coalesce({g(7)}, ''), 6, '0') AS BIGINT)))"
    return (
        f"(CASE WHEN regexp_matches({s}, '{iso}') THEN {iso_ts} - to_minutes({off}) "
        f"WHEN regexp_matches({s}, '{comp}') THEN {comp_ts} END)"
    )


def sql_parse_quantity(x: str) -> str:
    s = sql_expr(SQL_TRIM, x)
    return (
        f"(CASE WHEN {x} IS NULL OR {s} = '' THEN 0 "
        f"WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast(try_cast({s} AS HUGEINT) AS INTEGER) END)"
    )


def sql_parse_amount(x: str) -> str:
    s = sql_expr(SQL_TRIM, x)
    v = f"round(try_cast({s} AS DECIMAL(38,10)), 2)"
    return (
        f"(CASE WHEN {x} IS NULL OR {s} = '' THEN CAST(0 AS DECIMAL(12,2)) "
        f"WHEN regexp_full_match({s}, '[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?') "
        f"AND abs({v}) < 10000000000 THEN CAST({v} AS DECIMAL(12,2)) END)"
    )


CLEAN_CUSTOMERS_SQL = f"""
SELECT file_name, line_no, any_value(batch_no) AS batch_no,
  upper({sql_expr(SQL_TRIM, sql_expr(SQL_FILL, 'any_value(customer_id)'))}) AS customer_id,
  {sql_expr(SQL_TRIM, sql_expr(SQL_FILL, 'any_value(customer_name)'))} AS customer_name,
  nullif({sql_last10(sql_expr(SQL_FILL, 'any_value(mobile_number)'))}, '') AS mobile_number,
  CASE WHEN {sql_expr(SQL_FILL, 'any_value(region)')} = '' THEN 'Unknown'
       ELSE {sql_expr(SQL_FILL, 'any_value(region)')} END AS region
FROM customer_feed GROUP BY file_name, line_no
"""

CLEAN_ORDER_LINES_SQL = f"""
WITH r AS (SELECT file_name, record_no, any_value(batch_no) AS batch_no,
             any_value(order_id) AS order_id, any_value(mobile_number) AS mobile_number,
             any_value(order_date_time) AS order_date_time, any_value(sku_id) AS sku_id,
             any_value(sku_count) AS sku_count, any_value(total_amount) AS total_amount
           FROM order_line_feed GROUP BY file_name, record_no),
p AS (SELECT file_name, record_no, batch_no,
        nullif(upper({sql_expr(SQL_TRIM, 'order_id')}), '') AS order_id,
        nullif({sql_last10('mobile_number')}, '') AS mobile_number,
        CAST({sql_parse_time('order_date_time')} AS TIMESTAMP) AS order_date_time,
        nullif({sql_expr(SQL_TRIM, 'sku_id')}, '') AS sku_id,
        {sql_parse_quantity('sku_count')} AS sku_count,
        {sql_parse_amount('total_amount')} AS total_amount
      FROM r)
SELECT file_name, record_no, batch_no, order_id, mobile_number,
  date_trunc('second', order_date_time) AS order_date_time, sku_id, sku_count, total_amount,
  CASE WHEN sku_count IS NULL THEN 'bad_quantity' WHEN total_amount IS NULL THEN 'bad_amount' END AS error
FROM p
"""

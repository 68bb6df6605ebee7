"""Table names, schemas and loading.

A warehouse folder holds one Parquet dataset per table, named after the
table: the raw feeds as they landed (``customer_feed``, ``order_line_feed``),
the landing manifest (``landed_files``), the load log (``ingestion_log``),
the current tables (``stored_customers``, ``stored_orders``) and the change
requests (``customer_requests``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMER_FEED = "customer_feed"
ORDER_LINE_FEED = "order_line_feed"
LANDED_FILES = "landed_files"
INGESTION_LOG = "ingestion_log"
STORED_CUSTOMERS = "stored_customers"
STORED_ORDERS = "stored_orders"
CUSTOMER_REQUESTS = "customer_requests"

CUSTOMER_FIELDS = ["customer_id", "customer_name", "mobile_number", "region"]
ORDER_LINE_FIELDS = [
    "order_id",
    "mobile_number",
    "order_date_time",
    "sku_id",
    "sku_count",
    "total_amount",
]

CUSTOMERS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CUSTOMER_FIELDS]
)
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("mobile_number", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date_time", T.TimestampNTZType()),
        T.StructField("order_total", T.DecimalType(12, 2)),
    ]
)
CUSTOMER_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CUSTOMER_FIELDS]
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("batch_no", T.LongType()),
    ]
)
ORDER_LINE_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_LINE_FIELDS]
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("batch_no", T.LongType()),
    ]
)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the warehouse folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """The tables of one warehouse folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.root, name)


ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku_count", T.IntegerType()),
    T.StructField("line_amount", T.DecimalType(12, 2)),
    T.StructField("created_at", T.TimestampType()),
])
INGESTION_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("file_checksum", T.StringType()),
    T.StructField("rows_int", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
])
DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
WAREHOUSE_SCHEMAS = {
    "customers": CUSTOMERS_SCHEMA,
    "orders": T.StructType(ORDERS_SCHEMA.fields + [T.StructField("created_at", T.TimestampType())]),
    "order_items": ORDER_ITEMS_SCHEMA,
    "dead_letter": DEAD_LETTER_SCHEMA,
    "ingestion_log": INGESTION_LOG_SCHEMA,
}


# The tables whose rows runs change: their key, and the column that reports select a range of.
KEYS = {"customers": "customer_id", "orders": "order_id"}
SORTED_BY = {"customers": None, "orders": "order_date_time"}


def _typed(spark: SparkSession, schema: T.StructType, rows: DataFrame | None) -> DataFrame:
    """``rows`` with exactly the columns of ``schema``, NULL where they have none."""
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema])


def init_tables(spark: SparkSession, out_dir: str,
                tables: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Start a warehouse: a typed first version of each table.

    Tables start empty, or with the rows given for them in ``tables``. The
    log comes last, as its version marks the warehouse as ready.

    Each table is a folder of versions under ``out_dir``; the first version
    goes to a new folder, so nothing existing is overwritten or removed.
    Returns the path of each table's first version.
    """
    from ordwise.sources.buckets import write_bucketed
    from ordwise.sources.versions import write_version

    first = "000000000"
    for name, schema in WAREHOUSE_SCHEMAS.items():
        rows = _typed(spark, schema, (tables or {}).get(name))
        if name in KEYS:
            write_bucketed(rows, KEYS[name], f"{out_dir}/{name}", first, sort_by=SORTED_BY[name])
        else:
            write_version(rows, f"{out_dir}/{name}", first)
    return {name: f"{out_dir}/{name}/v={first}" for name in WAREHOUSE_SCHEMAS}

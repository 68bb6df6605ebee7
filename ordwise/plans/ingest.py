"""Which landed files a run loads, and the log rows it writes.

A file is identified by its content checksum. A checksum already logged as
``loaded`` is never loaded again, and among landed files sharing a checksum
only the first in (batch_no, file_name) order is loaded. Both rules are
windows over the landing manifest, which grows with the number of files,
not with the number of rows.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordwise import session
from ordwise.functions import trim_ws
from ordwise.operators import clean
from ordwise.sources.versions import finished_versions, write_version
from ordwise.tables import CUSTOMER_FIELDS, INGESTION_LOG_SCHEMA, ORDER_LINE_FIELDS, Tables


def loaded_checksums(log: DataFrame) -> DataFrame:
    return log.filter(F.col("status") == "loaded").select(
        F.col("file_checksum").alias("checksum")).distinct()


def file_plan(landed_files: DataFrame, log: DataFrame) -> DataFrame:
    """Every landed file with ``decision`` load, skip_done or skip_copy.

    ``reason`` is ``interrupted`` when the log has a started or failed row
    for the file's name or checksum, else ``new``; NULL for skips. A file
    logged as ``retracted`` is never loaded again, and counts as nobody's copy.
    """
    retracted = log.filter(F.col("status") == "retracted").select(F.col("source_file").alias("file_name")).distinct() \
        .withColumn("_retracted", F.lit(True))
    done = loaded_checksums(log).withColumn("_done", F.lit(True))
    first = Window.partitionBy("checksum", "_retracted").orderBy("batch_no", "file_name")
    unfinished = log.filter(F.col("status").isin("started", "failed"))
    by_name = unfinished.select(F.col("source_file").alias("file_name")).distinct() \
        .withColumn("_name_hit", F.lit(True))
    by_sum = unfinished.select(F.col("file_checksum").alias("checksum")).distinct() \
        .withColumn("_sum_hit", F.lit(True))
    plan = (
        landed_files.join(done, "checksum", "left").join(retracted, "file_name", "left")
        .withColumn("_copy_no", F.row_number().over(first))
        .join(by_name, "file_name", "left")
        .join(by_sum, "checksum", "left")
    )
    decision = (
        F.when(F.col("_done") | F.col("_retracted"), "skip_done")
        .when(F.col("_copy_no") > 1, "skip_copy")
        .otherwise("load")
    )
    reason = F.when(
        decision == "load",
        F.when(F.col("_name_hit") | F.col("_sum_hit"), "interrupted").otherwise("new"),
    )
    return plan.select(*landed_files.columns, decision.alias("decision"), reason.alias("reason"))


def record_counts(customer_feed: DataFrame, order_line_feed: DataFrame) -> DataFrame:
    """Distinct records per file of either feed."""
    c = clean.distinct_records(customer_feed, "line_no").groupBy("file_name").count()
    o = clean.distinct_records(order_line_feed, "record_no").groupBy("file_name").count()
    return c.unionByName(o).withColumnRenamed("count", "records")


def in_batches_of(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``feed`` whose batch lies between the first and last one of ``files``."""
    first, last = files.agg(F.min("batch_no"), F.max("batch_no")).first()
    return feed.filter(F.col("batch_no").between(first, last)) if first is not None else feed.filter(F.lit(False))


def ingestion_log_rows(landed_files: DataFrame, log: DataFrame,
                       customer_feed: DataFrame, order_line_feed: DataFrame) -> DataFrame:
    """The log rows a run appends: one per landed file, loaded or skipped.

    A file that an earlier run has logged under the same name and checksum
    keeps the number of rows logged then, so only new files are counted.
    """
    plan = file_plan(landed_files, log)
    logged = log.filter(F.col("status").isin("loaded", "skipped") & F.col("rows_int").isNotNull()).groupBy(
        F.col("source_file").alias("file_name"), F.col("file_checksum").alias("checksum")).agg(
        F.max("rows_int").alias("_logged"))
    new = plan.join(logged, ["file_name", "checksum"], "left_anti")
    counts = record_counts(in_batches_of(customer_feed, new), in_batches_of(order_line_feed, new))
    return plan.join(logged, ["file_name", "checksum"], "left").join(counts, "file_name", "left").select(
        F.col("file_name").alias("source_file"),
        F.col("checksum").alias("file_checksum"),
        F.coalesce("_logged", "records", F.lit(0)).cast("int").alias("rows_int"),
        F.when(F.col("decision") == "load", "loaded").otherwise("skipped").alias("status"),
    )


def numbered(log_rows: DataFrame, log: DataFrame) -> DataFrame:
    """``log_rows``, one per landed file, with ids above all of ``log``."""
    last_id = log.agg(F.max("id")).first()[0] or 0
    return log_rows.withColumn(
        "id", F.row_number().over(Window.orderBy("source_file")) + F.lit(last_id).cast("long"))


def append_log_rows(log_rows: DataFrame, log_dir: str, run_at: dt.datetime) -> None:
    """Add a run's rows to the ingestion log in ``log_dir``, a folder of versions that each hold some rows."""
    rows = numbered(log_rows, read_log(log_rows.sparkSession, log_dir)).withColumn(
        "run_at", F.lit(run_at).cast("timestamp"))
    write_version(rows.select(*INGESTION_LOG_SCHEMA.names), log_dir)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All rows of the ingestion log in ``log_dir``."""
    versions = [f"{log_dir}/v={v}" for v in finished_versions(spark, log_dir)]
    return spark.read.schema(INGESTION_LOG_SCHEMA).parquet(*versions)


def loadable_files(landed_files: DataFrame, log: DataFrame) -> DataFrame:
    """(file_name, batch_no) of the files a run loads."""
    return file_plan(landed_files, log).filter(F.col("decision") == "load") \
        .select("file_name", "batch_no")


def duplicate_deliveries(landed_files: DataFrame, log: DataFrame) -> DataFrame:
    """Landed files whose content was landed twice or was already loaded."""
    copies = landed_files.groupBy("checksum").agg(F.count(F.lit(1)).alias("copies"))
    done = loaded_checksums(log).withColumn("previously_loaded", F.lit(True))
    return (
        landed_files.join(copies, "checksum").join(done, "checksum", "left")
        .withColumn("previously_loaded", F.coalesce("previously_loaded", F.lit(False)))
        .filter((F.col("copies") > 1) | F.col("previously_loaded"))
        .select("file_name", "checksum", "copies", "previously_loaded")
    )


RAW_FIELDS = {"customers": CUSTOMER_FIELDS, "orders": ORDER_LINE_FIELDS}


def repeated_file_contents(landed_files: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Pairs of landed files that have records in common, whatever their bytes.

    A record is the text of its fields without white space around it, so
    order, quoting and repeated deliveries don't matter. Records are
    summed up by the set of files that hold them before any pair is made: files
    that share a million records are one row with a count.
    """
    kinds = []
    for kind, feed in feeds.items():
        fields = [F.coalesce(trim_ws(F.col(c)), F.lit("")) for c in RAW_FIELDS[kind]]
        # 256 bits stand for the record's text; lengths keep fields apart
        content = F.sha2(F.concat_ws("", *[F.concat(F.length(f), F.lit(":"), f) for f in fields]), 256)
        kinds.append(feed.select(F.lit(kind).alias("kind"), "file_name", content.alias("record")))
    files = landed_files.select("file_name", "kind", F.struct("batch_no", "file_name", "checksum").alias("file"))
    held = functools.reduce(DataFrame.unionByName, kinds).distinct().join(files, ["kind", "file_name"])
    sets = session.materialize(held.groupBy("kind", "record").agg(F.array_sort(F.collect_list("file")).alias("files"))
                               .groupBy("kind", "files").agg(F.count(F.lit(1)).alias("n")), "file-sets")
    sizes = sets.select(F.explode("files.file_name").alias("file_name"), "n").groupBy("file_name").agg(
        F.sum("n").alias("records"))
    pairs = sets.select("files", "n", F.posexplode("files").alias("at", "earlier")).select(
        "n", "earlier", F.explode(F.slice("files", F.col("at") + 2, F.size("files"))).alias("later")) \
        .groupBy("earlier", "later").agg(F.sum("n").alias("shared"))
    return pairs.select(
        F.col("later.file_name").alias("file_name"), F.col("earlier.file_name").alias("earlier_file"), "shared",
        (F.col("later.checksum") == F.col("earlier.checksum")).alias("same_bytes")).join(sizes, "file_name").join(
        sizes.select(F.col("file_name").alias("earlier_file"), F.col("records").alias("earlier_records")), "earlier_file").select(
        "file_name", "earlier_file", "records", "earlier_records", "shared", "same_bytes")


def run_repeated_file_contents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(session.prepare(spark), root)
    return repeated_file_contents(t.landed_files, {"customers": t.customer_feed, "orders": t.order_line_feed})


def log_landed_files(t: Tables, log_dir: str, run_at: dt.datetime) -> DataFrame:
    """Log every landed file in ``log_dir`` as a run that loads all it can; return the rows."""
    rows = session.materialize(ingestion_log_rows(
        t.landed_files, read_log(t.spark, log_dir), t.customer_feed, t.order_line_feed), "log-rows")
    append_log_rows(rows, log_dir, run_at)
    return rows


def run_file_ingestion_log(spark: SparkSession, root: str) -> DataFrame:
    """The rows that a run appends to a copy of the stored log."""
    t = Tables(session.prepare(spark), root)
    log_dir = f"{session.new_work_dir(spark, 'log')}/ingestion_log"
    write_version(t.ingestion_log, log_dir)
    return log_landed_files(t, log_dir, dt.datetime(2026, 4, 1))


def run_restart_interrupted_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(session.prepare(spark), root)
    return file_plan(t.landed_files, t.ingestion_log).select(
        "file_name", "batch_no", "decision", "reason")


def run_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(session.prepare(spark), root)
    return duplicate_deliveries(t.landed_files, t.ingestion_log)


# ------------------------------------------------- reference SQL (DuckDB)

FILE_PLAN_SQL = """
WITH done AS (SELECT DISTINCT file_checksum FROM ingestion_log WHERE status = 'loaded'),
bad AS (SELECT source_file, file_checksum FROM ingestion_log WHERE status IN ('started', 'failed')),
p AS (SELECT f.*, row_number() OVER (PARTITION BY checksum ORDER BY batch_no, file_name) AS n,
        EXISTS (SELECT 1 FROM done d WHERE d.file_checksum = f.checksum) AS is_done,
        EXISTS (SELECT 1 FROM bad b WHERE b.source_file = f.file_name OR b.file_checksum = f.checksum) AS hit
      FROM landed_files f),
plan AS (SELECT *, CASE WHEN is_done THEN 'skip_done' WHEN n > 1 THEN 'skip_copy' ELSE 'load' END AS decision
         FROM p)
"""

RESTART_INTERRUPTED_LOAD_SQL = FILE_PLAN_SQL + """
SELECT file_name, batch_no, decision,
  CASE WHEN decision = 'load' THEN (CASE WHEN hit THEN 'interrupted' ELSE 'new' END) END AS reason
FROM plan"""

FILE_INGESTION_LOG_SQL = FILE_PLAN_SQL + """,
counts AS (SELECT file_name, count(*) AS c FROM (SELECT DISTINCT file_name, line_no FROM customer_feed) GROUP BY 1
           UNION ALL
           SELECT file_name, count(*) FROM (SELECT DISTINCT file_name, record_no FROM order_line_feed) GROUP BY 1)
SELECT plan.file_name AS source_file, checksum AS file_checksum, CAST(coalesce(c, 0) AS INT) AS rows_int,
  CASE WHEN decision = 'load' THEN 'loaded' ELSE 'skipped' END AS status
FROM plan LEFT JOIN counts USING (file_name)"""

DUPLICATE_DELIVERIES_SQL = """
WITH c AS (SELECT checksum, count(*) AS copies FROM landed_files GROUP BY 1)
SELECT f.file_name, f.checksum, c.copies,
  EXISTS (SELECT 1 FROM ingestion_log l WHERE l.status = 'loaded' AND l.file_checksum = f.checksum) AS previously_loaded
FROM landed_files f JOIN c USING (checksum)
WHERE c.copies > 1 OR previously_loaded"""


def _content_sql(kind: str) -> str:
    fields = ", ".join(f"coalesce({clean.sql_expr(clean.SQL_TRIM, c)}, '')" for c in RAW_FIELDS[kind])
    feed = {"customers": "customer_feed", "orders": "order_line_feed"}[kind]
    return f"SELECT DISTINCT '{kind}' AS kind, file_name, [{fields}] AS record FROM {feed}"


REPEATED_FILE_CONTENTS_SQL = f"""
WITH r AS (SELECT r.*, batch_no, checksum FROM ({_content_sql('customers')} UNION ALL {_content_sql('orders')}) r
           JOIN landed_files USING (kind, file_name)),
n AS (SELECT file_name, count(*) AS n FROM r GROUP BY file_name)
SELECT a.file_name, b.file_name AS earlier_file, any_value(na.n) AS records, any_value(nb.n) AS earlier_records,
  count(*) AS shared, any_value(a.checksum = b.checksum) AS same_bytes
FROM r a JOIN r b ON a.kind = b.kind AND a.record = b.record AND (b.batch_no, b.file_name) < (a.batch_no, a.file_name)
JOIN n na ON na.file_name = a.file_name JOIN n nb ON nb.file_name = b.file_name
GROUP BY a.file_name, b.file_name"""

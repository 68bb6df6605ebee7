"""The warehouse load: apply landed batches to the customers and orders tables.

A run plans which landed files to load (see ``ingest``), cleans their
records, applies customer files with the two-key upsert and order files with
the order upsert, and links orders to customers by phone as the customers
table stood at each batch. It writes each table as a new version, appends
order items and dead letters, and appends its ingestion log rows last: the
log is what marks a run complete, and files it logs as loaded are skipped by
the next run.

Each run builds on the tables and log of the last finished one (``next_run``).
A run counts as finished once its log rows are written, so what a stopped run
left behind is never read.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordwise import session
from ordwise.operators import clean, relational, upsert
from ordwise.operators.components import component_sizes
from ordwise.plans import ingest, kpis
from ordwise.plans.ingest import in_batches_of
from ordwise.sources.buckets import read_bucketed, write_bucketed
from ordwise.sources.files import read_feeds
from ordwise.sources.versions import finished_versions, write_and_read, write_version
from ordwise.tables import KEYS, SORTED_BY, WAREHOUSE_SCHEMAS, Tables, init_tables

ORDER_COLUMNS = ["order_id", "mobile_number", "customer_id", "order_date_time", "order_total"]
STORED_ORDER_COLUMNS = [*ORDER_COLUMNS, "created_at"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "mobile_number", "region"]
DEAD_LETTER_COLUMNS = ["stage", "source_file", "source_row", "record_key", "error", "raw_data"]
ITEM_COLUMNS = ["source_file", "source_row", "order_id", "sku_id", "sku_count", "line_amount"]
MAX_ORDER_ID = 64


@dataclass
class Inputs:
    """What a load reads: the feeds, the manifest, the log and the tables."""

    customer_feed: DataFrame
    order_line_feed: DataFrame
    landed_files: DataFrame
    ingestion_log: DataFrame
    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame | None = None

    @classmethod
    def from_tables(cls, t: Tables) -> "Inputs":
        return cls(t.customer_feed, t.order_line_feed, t.landed_files, t.ingestion_log,
                   t.stored_customers, t.stored_orders, t.stored_order_items)


def only_files(feed: DataFrame, files: DataFrame | None) -> DataFrame:
    """Rows of ``feed`` from the listed (file_name, batch_no); all rows when ``files`` is None.

    The range of their batches is pushed down to the scan, which skips
    partitions and row groups of batches loaded long ago.
    """
    if files is None:
        return feed
    return in_batches_of(feed, files).join(files.select("file_name"), "file_name", "left_semi")


# ------------------------------------------------------------- customers


def customer_stage(customer_feed: DataFrame, files: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(valid records, dead letters of invalid records) of the chosen files."""
    recs = clean.customer_errors(clean.clean_customers(only_files(customer_feed, files), keep_raw=True))
    recs = session.materialize(recs, "customer-records")
    valid = recs.filter(F.col("error").isNull()).drop("error")
    dead = recs.filter(F.col("error").isNotNull()).select(
        F.lit("customers").alias("stage"), F.col("file_name").alias("source_file"),
        F.col("line_no").alias("source_row"), F.col("customer_id").alias("record_key"),
        "error", "raw_data")
    return valid, dead


def rejected_customers(valid: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Dead letters of records the upsert refused (duplicate phone)."""
    refused = outcomes.filter(F.col("outcome") == "rejected").select("file_name", "line_no")
    return refused.join(valid, ["file_name", "line_no"]).select(
        F.lit("customers").alias("stage"), F.col("file_name").alias("source_file"),
        F.col("line_no").alias("source_row"), F.col("customer_id").alias("record_key"),
        F.lit("duplicate_phone").alias("error"), "raw_data")


# ---------------------------------------------------------------- orders


@dataclass
class OrderStage:
    lines: DataFrame      # parsed lines, error NULL (parsing) or too_long
    rolled: DataFrame     # kept per-file order roll-ups
    dead: DataFrame       # dead letters of lines and orders


def order_stage(order_line_feed: DataFrame, files: DataFrame | None) -> OrderStage:
    lines = clean.line_errors(
        clean.clean_order_lines(only_files(order_line_feed, files), keep_raw=True))
    # Only dead letters need the raw text.
    lines = lines.withColumn("raw_data", F.when(F.col("error").isNotNull(), F.col("raw_data")))
    # Parsed once and written to the shared checkpoint folder: the roll-up,
    # the items and the dead letters all read this one copy.
    lines = session.materialize(lines, "order-lines")
    parse_failed = F.col("error").isin("bad_quantity", "bad_amount")
    parsed = lines.filter(~parse_failed | F.col("error").isNull())
    rolled_all = relational.rollup_orders(parsed)
    too_long_id = F.length("order_id") > MAX_ORDER_ID
    # Read by the order upsert (twice) and the dead letters: written once.
    rolled_all = session.materialize(rolled_all, "rolled-orders")
    rolled = rolled_all.filter(~too_long_id)
    line_dead = lines.filter(parse_failed).select(
        F.lit("orders").alias("stage"), F.col("file_name").alias("source_file"),
        F.col("record_no").alias("source_row"), F.col("order_id").alias("record_key"),
        "error", "raw_data")
    order_dead = rolled_all.filter(too_long_id).select(
        F.lit("orders_upsert").alias("stage"), F.col("file_name").alias("source_file"),
        F.lit(None).cast("long").alias("source_row"), F.col("order_id").alias("record_key"),
        F.lit("too_long").alias("error"),
        F.to_json(F.struct("order_id", "mobile_number", "order_date_time", "order_total")).alias("raw_data"))
    return OrderStage(parsed, rolled, line_dead.unionByName(order_dead))


def order_items(stage: OrderStage) -> tuple[DataFrame, DataFrame]:
    """(items, dead letters) from parsed lines.

    A line too long for the items table is a dead letter. That covers the lines
    of rejected orders, as only an order with too long an id is rejected. Every
    other line is an item, with no deduplication.
    """
    lines = stage.lines
    items = lines.filter(F.col("error").isNull()).select(
        F.col("file_name").alias("source_file"), F.col("record_no").alias("source_row"),
        "order_id", "sku_id", "sku_count", F.col("total_amount").alias("line_amount"), "batch_no")
    dead = lines.filter(F.col("error").isNotNull()).select(
        F.lit("order_items").alias("stage"), F.col("file_name").alias("source_file"),
        F.col("record_no").alias("source_row"), F.col("order_id").alias("record_key"),
        "error", "raw_data")
    return items, dead


def audit_columns(items: DataFrame, created_at: dt.datetime, first_id: int = 1) -> DataFrame:
    """Give items a unique bigint ``id`` and the run's ``created_at``.

    Ids are ``first_id`` + the file's offset + the record's position: each
    file gets a range as wide as its largest record number, in (batch_no,
    file) order. Only the per-file maxima meet in one window (one row per
    file), so no task ever sees more than a file's worth of item rows, and a
    later run passing ``first_id`` above this run's largest id never reuses
    an id.
    """
    widths = items.groupBy("source_file").agg(
        F.max("batch_no").alias("_b"), F.max("source_row").alias("_w"))
    w = Window.orderBy("_b", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = widths.select(
        "source_file", F.coalesce(F.sum("_w").over(w), F.lit(0)).alias("_offset"))
    # Written first: Spark then knows that it is one short row per file, and doesn't shuffle the items to join it.
    offsets = session.materialize(offsets, "item-offsets")
    return items.join(offsets, "source_file").withColumn(
        "id", (F.lit(first_id - 1) + F.col("_offset") + F.col("source_row")).cast("long")
    ).withColumn("created_at", F.lit(created_at).cast("timestamp")).drop("_offset")


def waiting_orders(orders: DataFrame) -> DataFrame:
    """(order_id, waiting_since, linked_in) of orders that a load leaves waiting for a customer, or links late.

    ``orders`` is the result of the order upsert. For orders that waited
    before the load, ``waiting_since`` is NULL.
    """
    late = F.col("linked_in").isNull() | (F.col("linked_in") > F.col("inserted_in"))
    since = F.when(F.col("is_new"), F.col("inserted_in")).cast("long")
    return orders.filter(late & (F.col("is_new") | F.col("linked_in").isNotNull())).select(
        "order_id", since.alias("waiting_since"), F.col("linked_in").cast("long").alias("linked_in"))


def static_links(customers: DataFrame) -> DataFrame:
    """Link segments for a customers table that does not change during the load."""
    return relational.phone_owner(customers).select(
        "mobile_number", F.lit(0).cast("long").alias("start"),
        F.lit(1 << 40).cast("long").alias("end"), F.col("owner_id").alias("holder"))


# ------------------------------------------------------------------ runs


@dataclass
class RunResult:
    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    dead_letters: DataFrame
    log_rows: DataFrame
    outcomes: DataFrame
    marked: dict[str, DataFrame]  # customers and orders with ``changed``
    waits: DataFrame | None       # new orders that had to wait for a customer, and old ones linked now


def plan_run(inp: Inputs, *, customers_only: bool = False, orders_only: bool = False,
             link_live: bool = True, created_at: dt.datetime | None = None) -> RunResult:
    """Build (lazily) every output of one load over the loadable files.

    ``link_live``: link orders to the customers table as it stands at each
    batch and backfill after each batch (the full warehouse run). Otherwise
    new orders link to the starting customers table and nothing is
    backfilled.
    """
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    files = ingest.loadable_files(inp.landed_files, inp.ingestion_log)
    # a load of one feed logs that feed's files only, so the other's stay loadable
    logged = inp.landed_files
    if customers_only or orders_only:
        logged = logged.filter(F.col("kind") == ("customers" if customers_only else "orders"))
    log_rows = ingest.ingestion_log_rows(logged, inp.ingestion_log,
                                         inp.customer_feed, inp.order_line_feed)
    log_rows = ingest.numbered(log_rows, inp.ingestion_log)
    empty_dead = waits = None

    if orders_only:
        customers, outcomes = inp.customers.select(*CUSTOMER_COLUMNS, F.lit(False).alias("changed")), None
        timeline_links = static_links(inp.customers)
        cust_dead = empty_dead
    else:
        valid, cust_dead = customer_stage(inp.customer_feed, files)
        up = upsert.upsert_customers(inp.customers, valid)
        customers, outcomes = up["customers"], up["outcomes"]
        cust_dead = cust_dead.unionByName(rejected_customers(valid, outcomes))
        # Customer-scale, and read twice by the order linking: written once.
        timeline_links = session.materialize(upsert.holder_segments(up["timeline"]), "holders") \
            if link_live else static_links(inp.customers)

    if customers_only:
        orders = inp.orders.select(*STORED_ORDER_COLUMNS, F.lit(False).alias("changed"))
        items = None
        dead = cust_dead
    else:
        stage = order_stage(inp.order_line_feed, files)
        first_batch = None
        if link_live:
            first_batch = inp.landed_files.agg(F.min("batch_no")).first()[0]
        orders = upsert.upsert_orders(inp.orders, stage.rolled, timeline_links, backfill_from=first_batch,
                                      created_at=created_at)
        waits = waiting_orders(orders)
        orders = orders.select(*STORED_ORDER_COLUMNS, "changed")
        items, item_dead = order_items(stage)
        used = inp.order_items.agg(F.max("id")).first()[0] if inp.order_items is not None else None
        items = audit_columns(items, created_at, first_id=(used or 0) + 1)
        dead = stage.dead.unionByName(item_dead)
        if cust_dead is not None:
            dead = cust_dead.unionByName(dead)
    return RunResult(customers.select(*CUSTOMER_COLUMNS), orders.select(*STORED_ORDER_COLUMNS), items, dead, log_rows,
                     outcomes, {"customers": customers, "orders": orders}, waits)


def commit_run(spark: SparkSession, result: RunResult, out_dir: str, version: str | None = None,
               created_at: dt.datetime | None = None, changes_only: bool = False) -> dict[str, DataFrame]:
    """Write a planned run: tables first, then items and dead letters, log last.

    With ``changes_only``, the run builds on the versions before it in
    ``out_dir`` and writes what it changed of customers and orders (see
    ``sources.buckets``).

    Returns the written tables read back, without those two if they hold
    changes only. The log rows carry status
    ``loaded`` or ``skipped``; appending them to the ingestion log is what
    makes the next run skip these files.
    """
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = {}
    for name, key in KEYS.items():
        if changes_only:
            write_bucketed(result.marked[name], key, f"{out_dir}/{name}", version, changed="changed",
                           sort_by=SORTED_BY[name])
        else:
            out[name] = write_and_read(spark, getattr(result, name), f"{out_dir}/{name}", version)
    if result.items is not None:
        out["order_items"] = write_and_read(spark, result.items, f"{out_dir}/order_items", version)
    if result.dead_letters is not None:
        dead = result.dead_letters.withColumn("created_at", F.lit(created_at).cast("timestamp"))
        out["dead_letter"] = write_and_read(spark, dead, f"{out_dir}/dead_letter", version)
    log = result.log_rows.withColumn("run_at", F.lit(created_at).cast("timestamp"))
    out["ingestion_log"] = spark.read.parquet(write_version(log, f"{out_dir}/ingestion_log", version))
    return out


def report_kpis(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                as_of: dt.datetime) -> dict[str, DataFrame]:
    """The four warehouse KPIs on a run's result, written beside it."""
    c, o = tables["customers"], tables["orders"]
    results = {
        "repeat_customers": kpis.repeat_customers(o, c),
        "monthly_trends": kpis.monthly_trends(o),
        "regional_revenue": kpis.regional_revenue(o, c),
        "top_spenders": kpis.top_spenders(o, c, as_of),
    }
    return {name: write_and_read(spark, df, f"{out_dir}/kpi_{name}") for name, df in results.items()}


def warehouse_run(spark: SparkSession, inp: Inputs, out_dir: str, as_of: dt.datetime,
                  created_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Apply every loadable batch in order, write everything, then report."""
    result = plan_run(inp, link_live=True, created_at=created_at)
    written = commit_run(spark, result, out_dir, created_at=created_at)
    written.update(report_kpis(spark, written, out_dir, as_of))
    return written


class Warehouse:
    """The tables of a warehouse folder as its last finished run left them.

    A run writes one version of each table under a common name, its log rows
    last. Versions whose run has no finished log version are ignored. Of
    customers and orders a version holds little more than what the run changed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self.runs = finished_versions(spark, f"{self.folder}/ingestion_log")
        if not self.runs:
            raise ValueError(f"{folder} holds no finished run; start it with init_tables")

    def _read(self, name: str, runs: list[str]) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(*[f"{self.folder}/{name}/v={r}" for r in runs])

    def current(self, name: str) -> DataFrame:
        """A table whose rows runs change: ``customers`` or ``orders``."""
        return read_bucketed(self.spark, WAREHOUSE_SCHEMAS[name], KEYS[name], f"{self.folder}/{name}", self.runs)

    def appended(self, name: str) -> DataFrame:
        """A table that each run adds rows to: items, dead letters or the log."""
        written = set(finished_versions(self.spark, f"{self.folder}/{name}"))
        return self._read(name, [r for r in self.runs if r in written])

    def new_run(self) -> str:
        """A version name that sorts after all finished runs and that no other attempt uses."""
        return f"{int(self.runs[-1].split('-')[0]) + 1:09d}-{uuid.uuid4().hex[:12]}"


def next_run(spark: SparkSession, folder: str, customer_feed: DataFrame, order_line_feed: DataFrame,
             landed_files: DataFrame, created_at: dt.datetime) -> Warehouse:
    """Load what no earlier run of the warehouse in ``folder`` has loaded; return the new state."""
    before = Warehouse(spark, folder)
    inp = Inputs(customer_feed, order_line_feed, landed_files, before.appended("ingestion_log"),
                 before.current("customers"), before.current("orders"), before.appended("order_items"))
    commit_run(spark, plan_run(inp, created_at=created_at), before.folder, before.new_run(), created_at,
               changes_only=True)
    return Warehouse(spark, folder)


def resumed_runs(spark: SparkSession, t: Tables, folder: str, starts: list[dt.datetime]) -> Warehouse:
    """Bring the stored tables into ``folder`` and run once at each start, over what had landed by then."""
    init_tables(spark, folder, {"customers": t.stored_customers, "orders": t.stored_orders,
                                "order_items": t.stored_order_items, "ingestion_log": t.ingestion_log})
    for start in starts:
        landed = t.landed_files.filter(F.col("landed_at") < F.lit(start).cast("timestamp"))
        state = next_run(spark, folder, t.customer_feed, t.order_line_feed, landed, start)
    return state


def kpi_rows(state: Warehouse, as_of: dt.datetime) -> DataFrame:
    """The four KPIs and the table sizes as rows of (kpi, item, metric_value)."""
    c, o = state.current("customers"), state.current("orders")
    parts = [
        ("repeat_customers", kpis.repeat_customers(o, c), "customer_id", "orders_count"),
        ("monthly_trends", kpis.monthly_trends(o), "month", "total_orders"),
        ("regional_revenue", kpis.regional_revenue(o, c), "region", "total_revenue"),
        ("top_spenders", kpis.top_spenders(o, c, as_of), "customer_name", "total_spent"),
    ]
    rows = [df.select(F.lit(kpi).alias("kpi"), F.col(item).alias("item"), F.col(value).cast(kpis.MONEY)
                      .alias("metric_value")) for kpi, df, item, value in parts]
    rows += [df.agg(F.count(F.lit(1)).cast(kpis.MONEY).alias("metric_value")).select(
        F.lit(name).alias("kpi"), F.lit(None).cast("string").alias("item"), "metric_value")
        for name, df in [("customers", c), ("orders", o), ("order_items", state.appended("order_items"))]]
    return functools.reduce(DataFrame.unionByName, rows)


def first_load(spark: SparkSession, landed_files: DataFrame, landing: str, folder: str,
               as_of: dt.datetime) -> DataFrame:
    """Start a warehouse in ``folder``, load the files under ``landing`` and report the KPIs."""
    init_tables(spark, folder)
    customer_feed, order_line_feed = read_feeds(spark, landed_files, landing)
    return kpi_rows(next_run(spark, folder, customer_feed, order_line_feed, landed_files, as_of), as_of)


# ------------------------------------------------------------ maintenance


def delete_customers(requests: DataFrame, customers: DataFrame, orders: DataFrame):
    """(customers without the deleted ones, orders with their links cleared)."""
    gone = requests.filter(F.col("request_type") == "delete").select(
        F.upper("customer_id").alias("_cid")).distinct()
    kept = customers.join(gone, F.upper(customers["customer_id"]) == gone["_cid"], "left_anti")
    hit = gone.withColumn("_gone", F.lit(True))
    new_orders = orders.join(hit, F.upper(orders["customer_id"]) == hit["_cid"], "left").withColumn(
        "customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id"))).select(*orders.columns)
    return kept, new_orders


def rekey_customers(requests: DataFrame, customers: DataFrame, orders: DataFrame):
    """(customers with new ids and ``old_customer_id``, orders carrying them).

    Per customer the latest rekey request wins (ties: larger request_id). It
    is skipped when its new id already names another customer or is the
    target of another customer's winning request.
    """
    rk = requests.filter(F.col("request_type") == "rekey").select(
        F.upper("customer_id").alias("_cid"), "new_customer_id", "requested_at", "request_id")
    win = rk.groupBy("_cid").agg(
        F.max_by("new_customer_id", F.struct("requested_at", "request_id")).alias("_new"),
        F.max(F.struct("requested_at", "request_id")).alias("_when"))
    ids = customers.select(F.upper("customer_id").alias("_cid"))
    win = win.join(ids, "_cid", "left_semi")
    taken = ids.select(F.col("_cid").alias("_taken"))
    target_count = win.groupBy(F.upper("_new").alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    ok = (
        win.join(taken, F.upper(win["_new"]) == taken["_taken"], "left")
        .join(target_count, F.upper(win["_new"]) == target_count["_t"], "left")
        .filter((F.col("_taken").isNull() | (F.col("_taken") == F.col("_cid"))) & (F.col("_n") == 1))
        .select("_cid", "_new")
    )
    new_customers = customers.join(ok, F.upper(customers["customer_id"]) == ok["_cid"], "left").select(
        F.coalesce("_new", "customer_id").alias("customer_id"),
        F.col("customer_id").alias("old_customer_id"), "customer_name", "mobile_number", "region")
    new_orders = orders.join(ok, F.upper(orders["customer_id"]) == ok["_cid"], "left").withColumn(
        "customer_id", F.coalesce("_new", "customer_id")).select(*orders.columns)
    return new_customers, new_orders


# ------------------------------------------------------------------- jobs

RUN_AS_OF = dt.datetime(2026, 4, 1)


def _setup(spark: SparkSession, root: str, job: str):
    spark = session.prepare(spark)
    return spark, Inputs.from_tables(Tables(spark, root)), session.new_work_dir(spark, job)


def run_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    spark, inp, out = _setup(spark, root, "warehouse_run")
    return warehouse_run(spark, inp, out, RUN_AS_OF, created_at=RUN_AS_OF)["orders"].select(*ORDER_COLUMNS)


def run_resumed_warehouse_runs(spark: SparkSession, root: str) -> DataFrame:
    """The orders after two runs, the second building on what the first one stored."""
    spark = session.prepare(spark)
    starts = [dt.datetime(2026, 2, 15), RUN_AS_OF]
    return resumed_runs(spark, Tables(spark, root), session.new_work_dir(spark, "warehouse"), starts).current("orders")


def run_load_customer_batches(spark: SparkSession, root: str) -> DataFrame:
    spark, inp, out = _setup(spark, root, "load_customer_batches")
    result = plan_run(inp, customers_only=True, link_live=False, created_at=RUN_AS_OF)
    return commit_run(spark, result, out, created_at=RUN_AS_OF)["customers"]


def run_load_order_batches(spark: SparkSession, root: str) -> DataFrame:
    spark, inp, out = _setup(spark, root, "load_order_batches")
    result = plan_run(inp, orders_only=True, link_live=False, created_at=RUN_AS_OF)
    return commit_run(spark, result, out, created_at=RUN_AS_OF)["orders"].select(*ORDER_COLUMNS)


def run_dead_letter(spark: SparkSession, root: str) -> DataFrame:
    spark, inp, out = _setup(spark, root, "dead_letter")
    written = warehouse_run(spark, inp, out, RUN_AS_OF, created_at=RUN_AS_OF)
    return written["dead_letter"].select(*DEAD_LETTER_COLUMNS)


def run_append_order_items(spark: SparkSession, root: str) -> DataFrame:
    spark, inp, out = _setup(spark, root, "append_order_items")
    result = plan_run(inp, orders_only=True, link_live=False, created_at=RUN_AS_OF)
    return commit_run(spark, result, out, created_at=RUN_AS_OF)["order_items"].select(*ITEM_COLUMNS)


def run_audit_columns(spark: SparkSession, root: str) -> DataFrame:
    spark, inp, out = _setup(spark, root, "audit_columns")
    result = plan_run(inp, orders_only=True, link_live=False, created_at=RUN_AS_OF)
    items = commit_run(spark, result, out, created_at=RUN_AS_OF)["order_items"]
    return items.select("source_file", "source_row", "id", "created_at")


def run_upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record of every file, copies included, with its outcome."""
    spark, inp, out = _setup(spark, root, "upsert_customers")
    valid, _ = customer_stage(inp.customer_feed, None)
    up = upsert.upsert_customers(inp.customers, valid)
    write_version(up["customers"].select(*CUSTOMER_COLUMNS), f"{out}/customers")
    return up["outcomes"].select("file_name", "line_no", "outcome", "target_id")


def run_upsert_orders(spark: SparkSession, root: str) -> DataFrame:
    spark, inp, out = _setup(spark, root, "upsert_orders")
    stage = order_stage(inp.order_line_feed, None)
    orders = session.materialize(
        upsert.upsert_orders(inp.orders, stage.rolled, static_links(inp.customers), created_at=RUN_AS_OF), "orders")
    write_version(orders.select(*STORED_ORDER_COLUMNS), f"{out}/orders")
    return orders.select(*ORDER_COLUMNS, "is_new")


def run_backfill_customer_id(spark: SparkSession, root: str) -> DataFrame:
    spark, inp, out = _setup(spark, root, "backfill_customer_id")
    orders = relational.backfill_customer_id(inp.orders.select(*STORED_ORDER_COLUMNS), inp.customers)
    return write_and_read(spark, orders, f"{out}/orders").select(*ORDER_COLUMNS)


def run_delete_customers(spark: SparkSession, root: str) -> DataFrame:
    spark, _, out = _setup(spark, root, "delete_customers")
    t = Tables(spark, root)
    customers, orders = delete_customers(t.customer_requests, t.stored_customers, t.stored_orders)
    write_version(customers, f"{out}/customers")
    return write_and_read(spark, orders, f"{out}/orders").select("order_id", "customer_id")


def run_rekey_customers(spark: SparkSession, root: str) -> DataFrame:
    spark, _, out = _setup(spark, root, "rekey_customers")
    t = Tables(spark, root)
    customers, orders = rekey_customers(t.customer_requests, t.stored_customers, t.stored_orders)
    written = write_and_read(spark, customers, f"{out}/customers")
    write_version(orders, f"{out}/orders")
    return written


def phone_holder_history(inp: Inputs) -> DataFrame:
    """Who held each phone after each batch of a load, from the upsert's timeline.

    One row per (phone, batch) where the holder changed: the holder after
    that batch's customer files, NULL when the phone was freed. Batch 0 is
    the state before the load. This is the history orders are linked by.
    """
    files = ingest.loadable_files(inp.landed_files, inp.ingestion_log)
    valid, _ = customer_stage(inp.customer_feed, files)
    timeline = upsert.upsert_customers(inp.customers, valid)["timeline"]
    return timeline.groupBy("mobile_number", "batch_no").agg(F.last("holder").alias("holder"))


def run_phone_holder_history(spark: SparkSession, root: str) -> DataFrame:
    spark, inp, _ = _setup(spark, root, "phone_holder_history")
    return phone_holder_history(inp)


def run_customer_identity_components(spark: SparkSession, root: str) -> DataFrame:
    spark, inp, _ = _setup(spark, root, "customer_identity_components")
    valid, _ = customer_stage(inp.customer_feed, None)
    edges = inp.customers.select(F.upper("customer_id").alias("cid"), "mobile_number").unionByName(
        valid.select(F.col("customer_id").alias("cid"), "mobile_number"))
    return component_sizes(edges).select(
        F.col("cid").alias("customer_id"), "component", "ids", "phones")


# ------------------------------------------------- reference SQL (DuckDB)

BACKFILL_CUSTOMER_ID_SQL = """
SELECT o.order_id, o.mobile_number, coalesce(o.customer_id, c.customer_id) AS customer_id,
  o.order_date_time, o.order_total
FROM stored_orders o LEFT JOIN stored_customers c ON o.mobile_number = c.mobile_number"""

DELETE_CUSTOMERS_SQL = """
SELECT o.order_id, CASE WHEN EXISTS (SELECT 1 FROM customer_requests r WHERE r.request_type = 'delete'
  AND upper(r.customer_id) = upper(o.customer_id)) THEN NULL ELSE o.customer_id END AS customer_id
FROM stored_orders o"""


def _orders_sql(loadable_only: bool) -> str:
    """Reference SQL of the order upsert, optionally over loadable files only."""
    file_filter = "AND file_name IN (SELECT file_name FROM plan WHERE decision = 'load')" \
        if loadable_only else ""
    head = ingest.FILE_PLAN_SQL + "," if loadable_only else "WITH"
    return head + f"""
rolled AS (
  SELECT file_name, order_id, any_value(batch_no) AS batch_no,
    arg_min(mobile_number, record_no) FILTER (WHERE mobile_number IS NOT NULL) AS mobile_number,
    arg_min(order_date_time, record_no) FILTER (WHERE order_date_time IS NOT NULL) AS order_date_time,
    max(total_amount) AS order_total
  FROM ({clean.CLEAN_ORDER_LINES_SQL}) WHERE error IS NULL AND order_id IS NOT NULL {file_filter}
  GROUP BY file_name, order_id HAVING length(order_id) <= 64),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC, file_name DESC) AS rl,
                     row_number() OVER (PARTITION BY order_id ORDER BY batch_no, file_name) AS rf
           FROM rolled),
last AS (SELECT * FROM ranked WHERE rl = 1),
first AS (SELECT order_id, mobile_number AS p0 FROM ranked WHERE rf = 1),
s AS (SELECT upper(order_id) AS oid, mobile_number, customer_id, order_date_time, order_total
      FROM stored_orders)
SELECT coalesce(s.oid, l.order_id) AS order_id,
  CASE WHEN l.order_id IS NOT NULL THEN l.mobile_number ELSE s.mobile_number END AS mobile_number,
  CASE WHEN s.oid IS NOT NULL THEN s.customer_id ELSE c.customer_id END AS customer_id,
  CASE WHEN l.order_id IS NOT NULL THEN l.order_date_time ELSE s.order_date_time END AS order_date_time,
  CASE WHEN l.order_id IS NOT NULL THEN l.order_total ELSE s.order_total END AS order_total,
  s.oid IS NULL AS is_new
FROM s FULL OUTER JOIN last l ON s.oid = l.order_id
LEFT JOIN first f ON f.order_id = l.order_id
LEFT JOIN stored_customers c ON s.oid IS NULL AND c.mobile_number = f.p0"""


UPSERT_ORDERS_SQL = _orders_sql(loadable_only=False)
LOAD_ORDER_BATCHES_SQL = (
    "SELECT order_id, mobile_number, customer_id, order_date_time, order_total FROM ("
    + _orders_sql(loadable_only=True) + ")"
)

APPEND_ORDER_ITEMS_SQL = ingest.FILE_PLAN_SQL + f""",
lines AS (
  SELECT *, CASE WHEN error IS NOT NULL THEN error
                 WHEN length(order_id) > 64 OR length(sku_id) > 64 OR length(mobile_number) > 32
                 THEN 'too_long' END AS checked
  FROM ({clean.CLEAN_ORDER_LINES_SQL})
  WHERE file_name IN (SELECT file_name FROM plan WHERE decision = 'load')),
kept AS (SELECT DISTINCT order_id FROM lines
         WHERE (error IS NULL) AND order_id IS NOT NULL AND length(order_id) <= 64)
SELECT file_name AS source_file, record_no AS source_row, order_id, sku_id, sku_count,
  total_amount AS line_amount
FROM lines WHERE checked IS NULL AND (order_id IS NULL OR order_id IN (SELECT order_id FROM kept))"""

REKEY_CUSTOMERS_SQL = """
WITH rk AS (SELECT upper(customer_id) AS cid, new_customer_id,
              row_number() OVER (PARTITION BY upper(customer_id)
                                 ORDER BY requested_at DESC, request_id DESC) AS n
            FROM customer_requests WHERE request_type = 'rekey'),
win AS (SELECT cid, new_customer_id FROM rk
        WHERE n = 1 AND cid IN (SELECT upper(customer_id) FROM stored_customers)),
ok AS (SELECT w.cid, w.new_customer_id FROM win w
       WHERE NOT EXISTS (SELECT 1 FROM stored_customers c
                         WHERE upper(c.customer_id) = upper(w.new_customer_id) AND upper(c.customer_id) <> w.cid)
         AND (SELECT count(*) FROM win w2 WHERE upper(w2.new_customer_id) = upper(w.new_customer_id)) = 1)
SELECT coalesce(ok.new_customer_id, c.customer_id) AS customer_id, c.customer_id AS old_customer_id,
  c.customer_name, c.mobile_number, c.region
FROM stored_customers c LEFT JOIN ok ON upper(c.customer_id) = ok.cid"""

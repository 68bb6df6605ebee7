"""What each landed batch changed: customers' versions, and how revenue moved between regions.

Both reports follow the tables through a load without repeating it batch by batch. The
load's outcomes tell which record wrote to which customer, its links tell in which batch an order
found its customer. From these come steps, a row per customer or order and batch that changed
it, and the state in between is carried forward. So the work grows with the number of
changes, and a customer or order that a load leaves alone is a single row.

Batch 0 is the state before the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordwise import session
from ordwise.functions import fold_key
from ordwise.operators import upsert
from ordwise.plans import ingest, kpis, warehouse
from ordwise.sources.versions import write_and_read

FIELDS = ["customer_name", "mobile_number", "region"]


def customer_history(stored: DataFrame, records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every version of each customer with the batches after which it was valid.

    ``outcomes`` tells what became of ``records``. ``valid_to`` is the batch
    that ended a version, NULL for the current one.
    """
    key = ["file_name", "line_no"]
    written = records.select(*key, *FIELDS).join(
        outcomes.filter("target_id IS NOT NULL").select(*key, "batch_no", "outcome", "target_id"), key)
    when = F.struct(*key)
    # a merged record leaves its target's phone alone
    steps = written.groupBy(F.col("target_id").alias("customer_id"), F.col("batch_no").alias("valid_from")).agg(
        F.max_by(F.struct("customer_name", "region"), when).alias("text"),
        F.max_by(F.struct("mobile_number"), F.when(F.col("outcome") != "merged", when)).alias("phone"))
    before = stored.select(F.upper("customer_id").alias("customer_id"), F.lit(0).cast("long").alias("valid_from"),
                           F.struct("customer_name", "region").alias("text"), F.struct("mobile_number").alias("phone"))
    batches = Window.partitionBy("customer_id").orderBy("valid_from")
    states = before.unionByName(steps).select(
        "customer_id", "valid_from", "text.*", F.last("phone", ignorenulls=True).over(batches)["mobile_number"]
        .alias("mobile_number")).withColumn("_now", F.struct(*FIELDS))
    same = F.lag("_now").over(batches).eqNullSafe(F.col("_now"))
    return states.withColumn("_same", same).filter("NOT _same").select(
        "customer_id", "valid_from", F.lead("valid_from").over(batches).alias("valid_to"), *FIELDS)


def order_steps(orders: DataFrame, stored: DataFrame, rolled: DataFrame, customers: DataFrame) -> DataFrame:
    """The state of each order after every batch that changed its total or its customer's region.

    ``orders`` is the result of the order upsert, ``customers`` the customer
    history. Returns order_id, batch_no, ``total`` and ``place``, a struct of
    the region's comparison key, which is NULL while the order has no customer.
    """
    totals = stored.select(F.upper("order_id").alias("order_id"), F.lit(0).cast("long").alias("batch_no"), "order_total") \
        .unionByName(rolled.groupBy("order_id", "batch_no").agg(F.max_by("order_total", "file_name").alias("order_total")))
    linked = orders.filter("customer_id IS NOT NULL").select("order_id", F.upper("customer_id").alias("customer_id"), "linked_in")
    places = linked.join(customers.select("customer_id", "valid_from", "valid_to", "region"), "customer_id").filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("linked_in"))).select(
        "order_id", F.greatest("valid_from", "linked_in").alias("batch_no"), F.struct(fold_key(F.col("region")).alias("region"))
        .alias("place"))
    steps = totals.select("order_id", "batch_no", F.struct(F.coalesce("order_total", F.lit(0)).alias("x")).alias("total")) \
        .unionByName(places, allowMissingColumns=True).groupBy("order_id", "batch_no").agg(
        F.first("total", ignorenulls=True).alias("total"), F.first("place", ignorenulls=True).alias("place"))
    batches = Window.partitionBy("order_id").orderBy("batch_no")
    return steps.select("order_id", "batch_no", F.last("total", ignorenulls=True).over(batches)["x"].alias("total"),
                        F.last("place", ignorenulls=True).over(batches).alias("place"))


def regional_revenue_changes(steps: DataFrame, batches: list[int]) -> DataFrame:
    """How each of ``batches`` moved every region's revenue, from the steps of all orders.

    Signed sums per region and batch are all that is carried on: the revenue
    after a batch is what came before it plus the batch's own changes.
    """
    order = Window.partitionBy("order_id").orderBy("batch_no")
    zero = F.lit(0).cast(kpis.MONEY)

    def change(place: str, **sums: Column) -> Column:
        amounts = [sums.get(c, zero).cast(kpis.MONEY).alias(c) for c in ("new_orders", "corrections", "moved_in", "moved_out")]
        return F.when(F.col(place).isNotNull(), F.struct(
            F.col(f"{place}.region").alias("region"), *amounts, sums["orders"].cast("long").alias("orders")))

    moved = steps.withColumn("_total", F.lag("total").over(order)).withColumn("_place", F.lag("place").over(order)) \
        .withColumn("_new", F.lag("batch_no").over(order).isNull())
    stays = F.col("place").eqNullSafe(F.col("_place"))
    changes = F.when(F.col("_new"), F.array(change("place", new_orders=F.col("total"), orders=F.lit(1)))).when(
        stays, F.array(change("place", corrections=F.col("total") - F.col("_total"), orders=F.lit(0)))).otherwise(F.array(
            change("place", moved_in=F.col("total"), orders=F.lit(1)),
            change("_place", moved_out=F.col("_total"), orders=F.lit(-1))))
    found = moved.select("batch_no", F.explode(changes).alias("c")).filter("c IS NOT NULL").select("batch_no", "c.*")
    amounts = ["new_orders", "corrections", "moved_in", "moved_out", "orders"]
    sums = session.materialize(found.groupBy("region", "batch_no").agg(*[F.sum(c).alias(c) for c in amounts]), "region-sums")
    quiet = sums.select("region").distinct().select(
        "region", F.explode(F.array(*[F.lit(b).cast("long") for b in batches])).alias("batch_no"),
        *[F.lit(0).cast(sums.schema[c].dataType).alias(c) for c in amounts])
    filled = sums.unionByName(quiet).groupBy("region", "batch_no").agg(*[F.sum(c).alias(c) for c in amounts])
    so_far = Window.partitionBy("region").orderBy("batch_no")
    revenue = F.sum(F.col("new_orders") + F.col("corrections") + F.col("moved_in") - F.col("moved_out")).over(so_far)
    held = F.sum("orders").over(so_far)
    return filled.withColumn("revenue", revenue).withColumn("_held", (held > 0) | (held - F.col("orders") > 0)).filter(
        F.col("_held") & F.col("batch_no").isin(batches)).select(
        "batch_no", "region", *[F.col(c).cast(kpis.MONEY).alias(c) for c in (*amounts[:-1], "revenue")])


# ------------------------------------------------------------------- jobs


def _customers(inp: warehouse.Inputs) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The customer history of a load, and the upsert that it comes from."""
    files = ingest.loadable_files(inp.landed_files, inp.ingestion_log)
    valid, _ = warehouse.customer_stage(inp.customer_feed, files)
    up = upsert.upsert_customers(inp.customers, valid)
    return customer_history(inp.customers, valid, up["outcomes"]), up


def run_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer, written as a table."""
    spark, inp, out = warehouse._setup(spark, root, "customer_history")
    return write_and_read(spark, _customers(inp)[0], f"{out}/customer_history")


def run_regional_revenue_changes(spark: SparkSession, root: str) -> DataFrame:
    """New, corrected and moved revenue per landed batch and region."""
    _, inp, _ = warehouse._setup(spark, root, "regional_revenue_changes")
    versions, up = _customers(inp)
    batches = sorted(r.batch_no for r in inp.landed_files.select("batch_no").distinct().collect())  # one per landing
    rolled = warehouse.order_stage(
        inp.order_line_feed, ingest.loadable_files(inp.landed_files, inp.ingestion_log)).rolled
    orders = upsert.upsert_orders(
        inp.orders, rolled, session.materialize(upsert.holder_segments(up["timeline"]), "holders"), backfill_from=batches[0])
    return regional_revenue_changes(order_steps(orders, inp.orders, rolled, versions), batches)

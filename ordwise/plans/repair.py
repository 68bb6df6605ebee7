"""Mending a warehouse after the fact: taking back a bad batch, and loading lines that were only written oddly.

Both plan the load twice, as it was and as it should have been, and compare the orders
of the two. So whatever follows from a record, overwritten values, links made through
it, files skipped as its copies, is put right without a rule of its own.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise import session
from ordwise.functions import parse_amount, parse_quantity, trim_ws
from ordwise.plans import warehouse
from ordwise.plans.warehouse import ORDER_COLUMNS, RUN_AS_OF, Inputs
from ordwise.sources.versions import write_version

VALUES = ORDER_COLUMNS[1:]


def order_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders that two orders tables don't hold alike: order_id, change, and structs ``old`` and ``new``."""
    old, new = (df.select("order_id", F.struct(*VALUES).alias(side)) for df, side in ((before, "old"), (after, "new")))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    return old.join(new, "order_id", "full_outer").filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "order_id", change.alias("change"), "old", "new")


def retract_batch(inp: Inputs, bad_batch: int, out_dir: str) -> DataFrame:
    """Write the tables as they would be had ``bad_batch`` never landed; return what that changes in the orders.

    Its files are logged as ``retracted``, which keeps later runs from loading them.
    """
    bad = inp.landed_files.filter(F.col("batch_no") == bad_batch)
    before = warehouse.plan_run(inp, created_at=RUN_AS_OF)
    rest = dataclasses.replace(inp, landed_files=inp.landed_files.filter(F.col("batch_no") != bad_batch))
    after = warehouse.plan_run(rest, created_at=RUN_AS_OF)
    marks = bad.select(F.col("file_name").alias("source_file"), F.col("checksum").alias("file_checksum"),
                       F.lit(0).alias("rows_int"), F.lit("retracted").alias("status"))
    log = after.log_rows.drop("id").unionByName(marks)
    written = warehouse.commit_run(
        inp.customers.sparkSession, dataclasses.replace(after, log_rows=warehouse.ingest.numbered(log, inp.ingestion_log)),
        out_dir, created_at=RUN_AS_OF)
    return order_differences(before.orders, written["orders"])


def repaired_amount(text: Column) -> Column:
    """``text`` without a leading INR, and without commas that group the digits before the decimal point."""
    bare = F.regexp_replace(trim_ws(text), r"(?iU)^INR\s*", "")
    whole = F.substring_index(bare, ".", 1)
    grouped = whole.rlike(r",[0-9]{3}(?![0-9])[^,]*$") & ~whole.rlike(r"(?<![0-9]),|,(?![0-9])")
    return F.when(grouped, F.concat(F.replace(whole, F.lit(",")), F.substr(bare, F.length(whole) + 1))).otherwise(bare)


def repaired_quantity(text: Column) -> Column:
    """``text`` without a final decimal point that only zeros follow."""
    return F.regexp_replace(trim_ws(text), r"\.0*$", "")


def repaired_lines(order_line_feed: DataFrame) -> DataFrame:
    """The feed with amounts and quantities repaired where they would be rejected as sent."""
    amount, quantity = F.col("total_amount"), F.col("sku_count")
    return order_line_feed.withColumns({
        "total_amount": F.when(parse_amount(amount)[1], amount).otherwise(repaired_amount(amount)),
        "sku_count": F.when(parse_quantity(quantity)[1], quantity).otherwise(repaired_quantity(quantity))})


def recover_lines(inp: Inputs, out_dir: str) -> DataFrame:
    """Load rejected lines that can be repaired; return the orders that this adds or changes.

    Writes the orders, the recovered lines as order items, and which dead letters they were.
    """
    before = warehouse.plan_run(inp, created_at=RUN_AS_OF)
    after = warehouse.plan_run(dataclasses.replace(inp, order_line_feed=repaired_lines(inp.order_line_feed)),
                               created_at=RUN_AS_OF)
    orders = session.materialize(after.orders, "repaired-orders")
    write_version(orders, f"{out_dir}/orders")
    place = ["source_file", "source_row"]
    items = session.materialize(after.items.join(before.items.select(*place), place, "left_anti"), "recovered-items")
    write_version(items, f"{out_dir}/order_items")
    write_version(before.dead_letters.join(items.select(*place), place, "left_semi"), f"{out_dir}/recovered_dead_letters")
    return order_differences(before.orders, orders)


# ------------------------------------------------------------------- jobs


def run_retract_bad_batch(spark: SparkSession, root: str, bad_batch: int = 10) -> DataFrame:
    """What the orders lose, gain and get back when a landed batch is taken out."""
    _, inp, out = warehouse._setup(spark, root, "retract_bad_batch")
    return retract_batch(inp, bad_batch, out).select("order_id", "change", *[
        F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in VALUES for side in ("old", "new")])


def run_recover_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The orders and revenue won back from lines whose amount or quantity was written oddly."""
    _, inp, out = warehouse._setup(spark, root, "recover_rejected_lines")
    total_new, total_old = (F.coalesce(F.col(f"{side}.order_total"), F.lit(0)) for side in ("new", "old"))
    return recover_lines(inp, out).select(
        "order_id", F.col("old").isNull().alias("is_new"), "new.*",
        (total_new - total_old).cast("decimal(13,2)").alias("revenue_change"))

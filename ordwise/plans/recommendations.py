"""What to offer customers next, judged by what other orders hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ordwise import session
from ordwise.operators import relational
from ordwise.plans import kpis, sales
from ordwise.tables import Tables

NEIGHBOURS, OFFERS, DIGITS = 20, 10, 9


def similar_skus(items: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The SKUs most similar to each SKU: cosine similarity of the orders that hold them.

    Similarities compare after rounding, ties go to the smaller SKU. A row per SKU and neighbour.
    """
    pairs = sales.skus_bought_together(items).select(
        "sku_a", "sku_b", (F.col("orders_both") / F.sqrt(F.col("orders_a").cast("double") * F.col("orders_b"))).alias("similarity"))
    both_ways = pairs.select("similarity", F.explode(F.array(
        F.struct(F.col("sku_a").alias("sku_id"), F.col("sku_b").alias("neighbour")),
        F.struct(F.col("sku_b").alias("sku_id"), F.col("sku_a").alias("neighbour")))).alias("pair"))
    best = W.partitionBy("sku_id").orderBy(F.round("similarity", DIGITS).desc(), "neighbour")
    return both_ways.select("pair.*", "similarity").withColumn("_at", F.row_number().over(best)) \
        .filter(F.col("_at") <= neighbours).drop("_at")


def sku_recommendations(items: DataFrame, orders: DataFrame, customers: DataFrame, offers: int = OFFERS) -> DataFrame:
    """The best SKUs that each customer hasn't bought, by their summed similarity to those bought.

    Every bought SKU votes for its few neighbours only, so the votes grow with what was
    bought and not with the number of SKUs. A vote of 0 for each bought SKU marks it,
    which leaves it out in the same aggregation.
    """
    owner = relational.customer_orders(orders, customers).select(F.upper("order_id").alias("_order"), "customer_id")
    bought = session.materialize(
        items.filter(F.col("sku_id").isNotNull()).select(F.upper("order_id").alias("_order"), "sku_id")
        .join(owner, "_order").select("customer_id", "sku_id").distinct(), "bought-skus")
    votes = bought.join(session.materialize(similar_skus(items), "similar-skus"), "sku_id") \
        .select("customer_id", F.col("neighbour").alias("sku_id"), "similarity", F.lit(False).alias("bought"))
    known = bought.select("customer_id", "sku_id", F.lit(0.0).alias("similarity"), F.lit(True).alias("bought"))
    scores = votes.unionByName(known).groupBy("customer_id", "sku_id").agg(
        F.sum("similarity").alias("score"), F.max("bought").alias("bought")).filter("NOT bought")
    best = W.partitionBy("customer_id").orderBy(F.round("score", DIGITS).desc(), "sku_id")
    return scores.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= offers) \
        .select("customer_id", "position", "sku_id", "score")


def run_sku_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(session.prepare(spark), root)
    return sku_recommendations(t.stored_order_items, t.stored_orders, t.stored_customers)


# ------------------------------------------------- reference SQL (DuckDB)

SKU_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT upper(order_id) AS o, sku_id AS s FROM stored_order_items
           WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
n AS (SELECT s, count(*) AS n FROM b GROUP BY s),
p AS (SELECT x.s AS s, y.s AS t, count(*) AS k FROM b x JOIN b y ON x.o = y.o AND x.s <> y.s GROUP BY 1, 2),
sim AS (SELECT p.s, p.t, k / sqrt(CAST(a.n AS DOUBLE) * c.n) AS v FROM p JOIN n a ON a.s = p.s JOIN n c ON c.s = p.t),
near AS (SELECT * FROM sim QUALIFY row_number() OVER (PARTITION BY s ORDER BY round(v, {DIGITS}) DESC, t) <= {NEIGHBOURS}),
bought AS (SELECT DISTINCT c.customer_id AS c, b.s FROM ({kpis._CUSTOMER_ORDERS}) c JOIN b ON upper(c.order_id) = b.o),
score AS (SELECT c, t, sum(v) AS v FROM bought JOIN near USING (s)
          WHERE NOT EXISTS (SELECT 1 FROM bought k WHERE k.c = bought.c AND k.s = near.t) GROUP BY c, t)
SELECT c AS customer_id, CAST(row_number() OVER (PARTITION BY c ORDER BY round(v, {DIGITS}) DESC, t) AS INT) AS position,
  t AS sku_id, v AS score
FROM score QUALIFY position <= {OFFERS}"""

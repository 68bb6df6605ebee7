"""Connected components of any graph, in rounds that grow with its logarithm.

The edges are rewritten by two star operations in turn until nothing changes.
The large star links every larger neighbour of a node to the smallest of its
neighbours, the small star every smaller one. Both keep the components and
shorten every path, so a chain of a thousand nodes takes a few rounds, not a
thousand. Each round writes its edges to the shared checkpoint folder, so plans
never grow and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordwise import session


def _star(edges: DataFrame) -> DataFrame:
    """(node, near, least): each pair with the smallest of the node and its neighbours."""
    least = edges.groupBy("node").agg(F.min("near").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("least", "node"))


def _round(edges: DataFrame) -> DataFrame:
    """One large star and one small star over edges (node, near), node > near."""
    both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    large = session.materialize(
        _star(both).filter(F.col("near") > F.col("node"))
        .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct(), "large-star")
    s = _star(large)
    linked = s.filter(F.col("near") != F.col("least")).select(F.col("near").alias("node"), F.col("least").alias("near"))
    small = session.materialize(
        linked.unionByName(s.select("node", F.col("least").alias("near"))).distinct(), "small-star")
    session.discard(large)
    return small


def connected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node in ``edges`` but the smallest of each component.

    ``component`` is that smallest node. Rows with a NULL end or two equal
    ends link nothing.
    """
    current = session.materialize(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "edges")
    mark = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))]
    before, now = None, tuple(current.agg(*mark).first())
    while now != before and now[0]:
        last, current = current, _round(current)
        session.discard(last)
        before, now = now, tuple(current.agg(*mark).first())
    return current.select("node", F.col("near").alias("component"))


def id_components(edges: DataFrame) -> DataFrame:
    """Component label per customer id: (cid, component), the smallest id reachable.

    ``edges`` holds (cid, mobile_number). Ids that hold the same phone are
    linked through the smallest of them; a NULL phone links nothing.
    """
    held = edges.filter(F.col("mobile_number").isNotNull()).select("cid", "mobile_number").distinct()
    first = held.groupBy("mobile_number").agg(F.min("cid").alias("_first"), F.count(F.lit(1)).alias("_ids"))
    links = held.join(first.filter(F.col("_ids") > 1), "mobile_number").select("cid", "_first")
    joined = connected(links, "cid", "_first").withColumnRenamed("node", "cid")
    return edges.select("cid").distinct().join(joined, "cid", "left").withColumn(
        "component", F.coalesce("component", "cid"))


def component_sizes(edges: DataFrame) -> DataFrame:
    """Per id: component, number of ids and of phones in the component."""
    labels = id_components(edges)
    e = edges.filter(F.col("mobile_number").isNotNull()).select("cid", "mobile_number").distinct()
    ids = labels.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    phones = (
        e.join(labels, "cid")
        .select("component", "mobile_number").distinct()
        .groupBy("component").agg(F.count(F.lit(1)).alias("phones"))
    )
    return (
        labels.join(ids, "component")
        .join(phones, "component", "left")
        .select("cid", "component", "ids", F.coalesce("phones", F.lit(0)).alias("phones"))
    )

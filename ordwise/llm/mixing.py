"""Mix sources to target weights with Pareto order sampling.

Every source gets a word target by weight, limited to a number of repeats of
what it holds. A document's expected number of copies is its source's target
over its source's size. Whole copies are certain; the fraction left is an
inclusion probability p, and each document draws a rank

    (u / (1 - u)) / (p / (1 - p)),   u a hash of doc_id in (0, 1).

The documents with the smallest ranks are taken until their words come
nearest to what the whole copies leave open, so the sample has a fixed size
in words. The cut is found by a histogram of ranks per source, then by a
running sum over the one histogram bin that holds it; no step sorts a whole
source.

Rows: a NULL or wordless text has size 0 and adds nothing. NULL is a source
of its own, ordered last. Repeated rows share their doc_id's rank and are
taken together. An empty table gives an empty result. Extra columns pass
through ``mix`` untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ordwise import session
from ordwise.tables import load

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Word targets per source from (source, source_size).

    Sources in code point order, NULL last, take ``weights`` in turn and
    divide ``share`` of all words. No target passes ``max_repeats`` times its
    source; the excess goes to the others by weight. With sources ordered by
    limit over weight, the limited ones come first, so running sums find the
    final level in one pass instead of sharing out again and again.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    by_limit = W.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(W.currentRow, W.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    s = (
        sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_used", F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(onward))
        .withColumn("_limited", F.col("_used") + F.col("_ratio") * F.col("_open") <= F.col("_total"))
        .withColumn("_spent", F.sum(F.when(F.col("_limited"), F.col("_limit")).otherwise(0.0)).over(everything))
        .withColumn("_sharing", F.sum(F.when(~F.col("_limited"), F.col("_weight"))).over(everything))
    )
    level = (F.col("_total") - F.col("_spent")) / F.col("_sharing")
    return s.select(
        "source", "source_size",
        F.when(F.col("_limited"), F.col("_limit")).otherwise(level * F.col("_weight")).alias("target"))


def _ranked(docs: DataFrame, per_source: DataFrame, seed: int) -> DataFrame:
    """Add each document's expected copies and its Pareto rank, folded into (0, 1)."""
    p = per_source.withColumnRenamed("source", "_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / F.lit(float(1 << 52))
    part = F.col("_expected") - F.col("_whole")
    # rank / (1 + rank) orders documents as the rank does; it is 1 where p is 0
    return (
        docs.join(p, docs["source"].eqNullSafe(p["_source"]), "left").drop("_source")
        .withColumn("_expected", expected)
        .withColumn("_whole", F.floor("_expected"))
        .withColumn("_rank", u * (1 - part) / (u * (1 - part) + (1 - u) * part))
        .withColumn("_bin", F.least(F.floor(F.col("_rank") * BINS), F.lit(BINS - 1)).cast("int"))
    )


def plan_mix(docs: DataFrame, *, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0,
             max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """One row per source: its size, target and the rank at which its sample ends."""
    sized = session.materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = session.materialize(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats), "mix-targets")
    ranked = _ranked(sized, targets, seed).withColumn(
        "_open", F.col("target") - F.col("_whole") * F.col("source_size"))
    running = W.partitionBy("source").orderBy("_bin").rowsBetween(W.unboundedPreceding, -1)
    bins = (
        ranked.groupBy("source", "_bin").agg(F.sum("size").alias("_words"), F.first("_open").alias("_open"))
        .withColumn("_before", F.coalesce(F.sum("_words").over(running), F.lit(0)))
        .filter((F.col("_before") <= F.col("_open")) & (F.col("_before") + F.col("_words") > F.col("_open")))
        .select(F.col("source").alias("_source"), F.col("_bin").alias("_cut_bin"), "_before")
    )
    in_bin = W.partitionBy("source").orderBy("_rank", "doc_id")
    ends = (
        ranked.join(bins, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("_cut_bin")))
        .withColumn("_end", F.col("_before") + F.sum("size").over(in_bin.rowsBetween(W.unboundedPreceding, 0)))
        .groupBy("source", "_cut_bin")
        .agg(F.max(F.when(F.col("_end") - F.col("size") / 2 < F.col("_open"), F.struct("_rank", "doc_id"))).alias("_cut"))
        .withColumnRenamed("source", "_source")
    )
    return session.materialize(
        targets.join(ends, targets["source"].eqNullSafe(ends["_source"]), "left").drop("_source"), "mix-plan")


def copies(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with source_size, target and the copies the mix takes of each document."""
    names = docs.columns
    last = F.struct(F.col("_rank"), F.col("doc_id")) <= F.col("_cut")
    drawn = F.when(F.col("_expected") <= F.col("_whole"), F.lit(False)).when(
        F.col("_cut_bin").isNull(), F.lit(True)).otherwise(
        (F.col("_bin") < F.col("_cut_bin")) | ((F.col("_bin") == F.col("_cut_bin")) & F.coalesce(last, F.lit(False))))
    return _ranked(docs, plan, seed).select(
        *names, "source_size", "target", (F.col("_whole") + drawn.cast("long")).alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns unchanged."""
    own = docs.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    taken = copies(own, plan_mix(docs, **options), options.get("seed", 7))
    return (
        taken.filter(F.col("copies") > 0)
        .select("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("_copy"))
        .select("_row.*")
    )


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "text")
    plan = plan_mix(docs)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return copies(sized, plan).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")

"""Nearest neighbours by inner product, from one-bit codes and exact reranking.

Every vector is turned by one random rotation and kept as the signs of its
coordinates, packed eight to a byte, with two correction scalars: its length
and its alignment (the inner product of the turned unit vector with its own
sign code). From these, a query's inner product with a vector is estimated
without bias, with an error that shrinks as one over the root of the
dimension. The vectors with the best estimates are scored with their original
coordinates in double precision, and so is every other whose upper bound
reaches the k-th best of those scores.

Queries meet all vectors in blocks: each task gets one block of queries and
one of vectors and returns at most k rows per query, so no step holds all
vectors or all pairs.

Vectors that are NULL, zero or hold NULL or non-finite components take no
part, nor do rows without an id. Queries only meet vectors of their own
dimension. Equal scores order by smaller id. Extra columns are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ordwise import session
from ordwise.tables import load

VECTOR_BLOCK, QUERY_BLOCK, QUERY_CHUNK = 16384, 2048, 128
# standard deviations the true inner product may lie from its estimate
DEVIATIONS = 3.5
CODED = "vec_id long, embedding array<double>, code binary, length double, alignment double"


def usable(embedding: Column) -> Column:
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embedding.isNotNull() & ~odd & F.exists(embedding, lambda x: x != 0)


@functools.lru_cache(maxsize=8)
def rotation(dimension: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: DataFrame) -> DataFrame:
    """Sign codes and correction scalars of all usable rows of (vec_id, embedding)."""

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for dimension, own in pdf.groupby(pdf["embedding"].map(len)):
                x = np.stack(own["embedding"])
                length = np.linalg.norm(x, axis=1)
                turned = (x / length[:, None]) @ rotation(dimension)
                packed = np.packbits(turned > 0, axis=1)
                yield own.assign(code=[row.tobytes() for row in packed], length=length,
                                 alignment=np.abs(turned).sum(axis=1) / math.sqrt(dimension))

    embedding = F.col("embedding").cast("array<double>")
    return vectors.select("vec_id", embedding.alias("embedding")).filter(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))).mapInPandas(codes, CODED)


def _estimates(queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Inner products of turned unit queries with sign codes, by a table per code byte."""
    dimension = queries.shape[1]
    padded = np.zeros((len(queries), codes.shape[1] * 8))
    padded[:, :dimension] = queries
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)
    tables = np.einsum("qbi,vi->bqv", padded.reshape(len(queries), -1, 8), bits).astype(np.float32)
    positive = np.zeros((len(queries), len(codes)), np.float32)
    for table, column in zip(tables, codes.T):
        positive += np.take(table, column, axis=1)
    positive *= 2
    positive -= queries.sum(axis=1, keepdims=True)
    return positive / np.float32(math.sqrt(dimension))


def block_neighbours(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of one block of vectors to each query of one block.

    The k best estimates are scored first. Their worst true score is a floor
    that the k nearest reach, so only vectors whose upper bound reaches it
    are scored too.
    """
    found = []
    for dimension, q in queries.groupby(queries["embedding"].map(len)):
        v = vectors[vectors["embedding"].map(len) == dimension].sort_values("vec_id")
        if v.empty:
            continue
        vx, v_ids = np.stack(v["embedding"]), v["vec_id"].to_numpy()
        codes = np.frombuffer(b"".join(v["code"]), np.uint8).reshape(len(v), -1)
        length, alignment = v["length"].to_numpy(), v["alignment"].to_numpy()
        off = np.sqrt(np.maximum(0, 1 - alignment**2)) / alignment * DEVIATIONS / math.sqrt(max(dimension - 1, 1))
        scale, margin = (length / alignment).astype(np.float32), (length * (off + 1e-5)).astype(np.float32)
        for start in range(0, len(q), QUERY_CHUNK):
            part = q.iloc[start:start + QUERY_CHUNK]
            qx = np.stack(part["embedding"])
            unit = qx / np.linalg.norm(qx, axis=1, keepdims=True)
            estimate = _estimates(unit @ rotation(dimension), codes) * scale
            for query_id, x, direction, row in zip(part["vec_id"], qx, unit, estimate):
                own = slice(*np.searchsorted(v_ids, [query_id, query_id + 1]))
                row[own] = -np.inf
                best = np.argpartition(row, -k)[-k:] if len(row) > k else np.arange(len(row))
                floor = (vx[best] @ direction)[row[best] > -np.inf].min(initial=np.inf) if len(row) > k else -np.inf
                pick = np.flatnonzero((row + margin >= floor) & (row > -np.inf))
                rough = vx[pick] @ direction
                if len(pick) > k:  # rounding differs between products, so ties are settled below
                    near = rough >= np.partition(rough, -k)[-k] - 1e-9 * length[pick]
                    pick = pick[near]
                score = (vx[pick] * x).sum(axis=1)
                order = np.lexsort((v_ids[pick], -score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": v_ids[pick][order], "score": score[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(queries: DataFrame, coded: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score of the k nearest rows of ``coded`` to each of ``queries``.

    Both are results of ``encode``; a query's own id is no neighbour of it.
    """
    n_vectors, n_queries = coded.count(), queries.count()
    vector_blocks = max(1, math.ceil(n_vectors / VECTOR_BLOCK))
    query_blocks = max(1, math.ceil(n_queries / QUERY_BLOCK))

    def blocked(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    q = blocked(queries.select("vec_id", "embedding"), "_q", query_blocks, "_v", vector_blocks)
    v = blocked(coded, "_v", vector_blocks, "_q", query_blocks)
    found = q.groupBy("_q", "_v").cogroup(v.groupBy("_q", "_v")).applyInPandas(
        lambda a, b: block_neighbours(a, b, k), "query_id long, vec_id long, score double")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    coded = session.materialize(encode(load(spark, tables_dir, "embeddings")), "vector-codes")
    return nearest(coded.filter(F.col("vec_id") % 20 == 0), coded)

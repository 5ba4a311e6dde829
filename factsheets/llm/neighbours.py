"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are rotated at random (sign flips and Hadamard transforms) and
assigned to the nearest of the signed coordinate axes.  Near vectors tend to
meet at one axis; several independent rotations and, for queries, the next
nearest axes find the rest.  Candidates are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factsheets.session import materialize

TABLES, PROBES = 16, 8  # finds 97 of 100 neighbours at a cosine near 0.3, more of nearer ones
BLOCK = 4000  # vectors compared with their queries at a time
SEED = 7


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row (a power of two long), unscaled."""
    n, width = x.shape
    span = 1
    while span < width:
        x = x.reshape(n, -1, 2, span)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2)
        span *= 2
    return x.reshape(n, width)


def nearest_axes(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each row after the table's rotation, nearest first."""
    width = 1 << max(1, int(x.shape[1] - 1).bit_length())
    turned = np.zeros((len(x), width))
    turned[:, : x.shape[1]] = x
    random = np.random.default_rng((SEED, table, width))
    for _ in range(3):
        turned = hadamard(turned * random.choice((-1.0, 1.0), width))
    signed = np.concatenate((turned, -turned), axis=1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :probes]


def _assign(tables: int, probes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].to_pylist()
            by_width: dict[int, list[int]] = {}
            for i, v in enumerate(vectors):
                by_width.setdefault(len(v), []).append(i)
            for width, rows in by_width.items():
                x = np.array([vectors[i] for i in rows], np.float64)
                part = batch.take(pa.array(rows))
                for table in range(tables):
                    axes = nearest_axes(x, table, min(probes, 2 * width))
                    for axis in axes.T:
                        bucket = (width << 32) + (table << 20) + axis.astype(np.int64)
                        yield pa.RecordBatch.from_arrays([part["vec_id"], part["vector"], pa.array(bucket)], ["vec_id", "vector", "bucket"])

    return run


def _nearest(k: int):
    """The ``k`` nearest vectors of a block for each of its queries."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            x, q = (np.array(t["vector"].to_pylist(), np.float64) for t in (left, right))
            x_norm, q_norm = np.sqrt((x * x).sum(1)), np.sqrt((q * q).sum(1))
            for at in range(0, len(q), 256):
                near = (q[at : at + 256] @ x.T) / x_norm
                near[query_ids[at : at + 256, None] == ids] = -np.inf
                # A few more than needed: rounding may differ from the exact score below.
                top = np.argpartition(-near, min(2 * k + 6, len(ids)) - 1, axis=1)[:, : 2 * k + 6]
                for row, columns in enumerate(top, at):
                    columns = columns[ids[columns] != query_ids[row]]
                    score = (x[columns] * q[row]).sum(1) / (x_norm[columns] * q_norm[row])
                    best = np.lexsort((ids[columns], -score))[:k]
                    found.append((np.full(len(best), query_ids[row]), ids[columns][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``k`` vectors with the largest cosine found for each query: ``query_id, rank, vec_id, score``.

    Rows that meet ``is_query`` are searched for among all other rows; ties go
    to the smaller id.  Vectors that are null, zero or hold null or non-finite
    numbers take no part, and vectors are compared only with those of their
    own length.  A query with too few vectors in its buckets is compared with
    all vectors, so it gets fewer than ``k`` rows only if there are no more.
    """
    numbers = F.col(vector).cast("array<double>")
    usable = F.size(numbers) > 0
    usable &= F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(numbers, lambda v: v != 0)
    rows = vectors.withColumn("__query", is_query).where(usable).select(F.col(vec_id).alias("vec_id"), numbers.alias("vector"), "__query")
    queries = materialize(rows.where("__query").select("vec_id", "vector"), "queries")
    # Of equal vectors only the k + 1 smallest ids can ever be among the k nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    index = rows.select("vec_id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    index = materialize(index, "distinct-vectors")
    schema = "vec_id long, vector array<double>, bucket long"

    def search(placed: DataFrame, probed: DataFrame) -> DataFrame:
        """Compare queries with the vectors of their buckets, large buckets in several blocks."""
        blocks = materialize(placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "buckets")
        left = placed.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        right = probed.join(blocks, "bucket").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        columns = ["bucket", "block", "vec_id", "vector"]
        met = left.select(columns).groupBy("bucket", "block").cogroup(right.select(columns).groupBy("bucket", "block"))
        return met.applyInArrow(_nearest(k), "query_id long, vec_id long, score double").distinct()

    placed = materialize(index.mapInArrow(_assign(tables, 1), schema), "placed")
    found = materialize(search(placed, queries.mapInArrow(_assign(tables, probes), schema)), "neighbours")
    enough = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= k)
    short = materialize(queries.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti"), "short")
    if not short.isEmpty():
        width = F.size("vector").cast("long").alias("bucket")
        found = found.unionByName(search(index.select("*", width), short.select("*", width))).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

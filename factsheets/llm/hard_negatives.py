"""Hard negatives for contrastive training: rows of another label that are nearly as near as a true match.

Every anchor is scored against all rows, in blocks.  A block keeps only pairs
that can still be chosen; their packed keys are sorted by anchor, falling score
and id in one shuffle, and a single pass over the sorted stream opens a window
at each positive and hands out the negatives that fall into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factsheets.session import materialize

POSITIVES, NEGATIVES = 5, 10  # positives per anchor, negatives per positive
LOW, HIGH = 30, 90  # a negative's score as a percentage of its positive's
ROW_BLOCK, ANCHOR_BLOCK = 8192, 1024
SCALE = 256
EXACT = 1 << 53  # whole numbers below it have an exact double


def whole_vectors(vectors: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """Rows that take part, with whole-number vectors: ``id, label, vector, width``."""
    numbers = F.col(vector).cast("array<double>")
    usable = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & numbers.isNotNull()
    usable &= F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    # Longer vectors could have inner products beyond 64 bits.
    usable &= F.aggregate(numbers, F.lit(0.0), lambda total, v: total + (SCALE * F.abs(v) + 1) * (SCALE * F.abs(v) + 1)) < float(1 << 62)
    floors = F.transform(numbers, lambda v: F.floor(SCALE * v))
    rows = vectors.where(usable).select(F.col(vec_id).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), floors.alias("vector")).alias("row"))
    once = rows.groupBy("id").agg(F.min("row").alias("row"))
    return once.select("id", "row.label", "row.vector", F.size("row.vector").alias("width"))


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1) if len(values) else np.zeros((table.num_rows, 0), np.int64)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; through doubles, which are much faster, where these are exact."""
    longest = [float((m.astype(np.float64) ** 2).sum(1).max(initial=0)) for m in (a, b)]
    if max(longest) < EXACT / 2:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, largest first, ties to the earlier place."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def _block_pairs(choose):
    """Pairs that ``choose`` keeps for each anchor of a block of rows and a block of anchors."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if rows.num_rows and anchors.num_rows:
            rows = rows.sort_by("id")
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            wanted = anchors["positive_scores"].to_pylist()
            for anchor, label, scores, windows in zip(anchors["id"].to_numpy(), anchors["label"].to_numpy(), _scores(_matrix(anchors), _matrix(rows)), wanted):
                places = choose(scores, labels == label, ids != anchor, windows)
                found.append((np.full(len(places), anchor), scores[places], ids[places]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor_id", "score", "id"), columns)))

    return run


def _positives(k: int):
    def choose(scores: np.ndarray, same: np.ndarray, other: np.ndarray, windows: list) -> np.ndarray:
        places = np.flatnonzero(same & other)
        return places[_first(scores[places], k)]

    return choose


def _negatives(k: int, low: int, high: int):
    def choose(scores: np.ndarray, same: np.ndarray, other: np.ndarray, windows: list) -> np.ndarray:
        places, kept = np.flatnonzero(~same), [np.empty(0, np.int64)]
        scores = scores[places]
        for positive in set(windows):
            # In whole numbers: low * positive <= 100 * score <= high * positive.
            inside = np.flatnonzero((scores >= -(-low * positive // 100)) & (scores <= high * positive // 100))
            kept.append(inside[_first(scores[inside], k)])
        return places[np.unique(np.concatenate(kept))]

    return choose


def _windows(k: int, low: int, high: int):
    """One pass over pairs sorted by anchor and falling score; only an anchor's open windows are held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, opened = None, []
        for batch in batches:
            out: list[tuple[int, ...]] = []
            for anchor, score, negative, number in zip(*(batch[c].to_pylist() for c in ("anchor_id", "score", "negative", "id"))):
                if anchor != current:
                    current, opened = anchor, []
                if not negative:
                    opened.append([number, score, 0])
                    continue
                for window in opened:
                    positive, best, given = window
                    if given < k and low * best <= 100 * score <= high * best:
                        window[2] += 1
                        out.append((anchor, positive, given + 1, number, best, score))
            columns = zip(*out) if out else [()] * 6
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low: int = LOW,
    high: int = HIGH,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for rows that meet ``is_anchor``.

    Scores are inner products of the vectors in whole steps of 1/256.  An
    anchor's positives are its best-scored rows of the same label; each gets
    the best-scored rows of other labels that reach ``low`` to ``high`` percent
    of its own score.  Ties go to the smaller id.  Rows without an id or label
    and vectors that are null or hold null or non-finite numbers take no part,
    nor do vectors too long for 64-bit scores; of rows with one id the one with
    the least label and vector counts, and only vectors of one width are
    compared.  An anchor without positives gives no rows.
    """
    rows = materialize(whole_vectors(vectors, vec_id, vector, label), "whole-vectors")
    chosen = vectors.where(is_anchor).select(F.col(vec_id).cast("long").alias("id")).distinct()
    anchors = materialize(rows.join(chosen, "id", "left_semi"), "anchors")
    blocks = max(1, -(-rows.count() // ROW_BLOCK))
    anchor_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    cell = ["width", "row_block", "anchor_block"]
    dealt = rows.withColumn("row_block", block(blocks)).withColumn("anchor_block", every(anchor_blocks))

    def pairs(asking: DataFrame, choose) -> DataFrame:
        asked = asking.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(blocks))
        met = dealt.groupBy(*cell).cogroup(asked.groupBy(*cell))
        return met.applyInArrow(_block_pairs(choose), "anchor_id long, score long, id long")

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = pairs(anchors.withColumn("positive_scores", F.array().cast("array<long>")), _positives(positives))
    near = materialize(near.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= positives).drop("place"), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("positive_scores"))
    far = pairs(anchors.join(windows, "id"), _negatives(negatives, low, high))
    keys = near.withColumn("negative", F.lit(False)).unionByName(far.withColumn("negative", F.lit(True)))
    # A positive of score 0 has its negatives at the same score, so it must come first.
    ordered = keys.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return ordered.mapInArrow(_windows(negatives, low, high), schema)

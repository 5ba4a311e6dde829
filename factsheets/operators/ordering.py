"""Exact row numbers over a sort order without pulling rows into one task.

``row_number()`` over a window with no partition (or a very large one)
sends every row to a single task.  :func:`row_number` instead sorts with
range partitioning, numbers rows inside each sorted partition, and adds
the counts of the earlier partitions, which form a table with one row per
partition and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factsheets.session import materialize


def row_number(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order`` within ``group``.

    Ties in ``order`` get distinct, arbitrary numbers, as ``row_number()``
    does; give a unique order for a deterministic result.  The sorted,
    numbered rows are written once (see ``materialize``), so both uses
    below read the same partition numbers.
    """
    keys = [*group, *order]
    numbered = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id()),
        "row_number",
    )
    counts = numbered.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_mono").alias("_first"),
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        *group,
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    out = numbered.join(materialize(offsets, "row_offsets"), ["_part", *group])
    rank = (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("int")
    return out.withColumn(name, rank).drop("_part", "_mono", "_first", "_offset")

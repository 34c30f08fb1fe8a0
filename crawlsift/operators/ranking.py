"""Dense 1-based positions over a total order, computed without a single-task window.

A ``row_number()`` window with no partition moves every row into one task, and a
window partitioned by a hot key (the empty keyword matches every file) does the
same for that key. Instead the rows are range-sorted across all partitions and
materialized once with a reliable checkpoint, so the partition contents are
fixed. Each row's position is then its partition's offset (from per-partition
counts: one row per partition) plus its index within the partition. Group starts
are the smallest global index per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def with_position(
    df: DataFrame,
    order: list[Column],
    group: list[str] | None = None,
    name: str = "position",
) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order``, restarting for each ``group`` value."""
    group = group or []
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(g).asc() for g in group] + order
    fixed = df.orderBy(*keys).checkpoint(eager=True)

    ided = fixed.withColumn("_id", F.monotonically_increasing_id())
    ided = ided.withColumn("_pid", F.shiftright("_id", _ROW_BITS)).withColumn(
        "_row", F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    counts = ided.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of the sorted data: a bounded broadcast.
    indexed = ided.join(F.broadcast(offsets), "_pid").withColumn("_g", F.col("_off") + F.col("_row"))

    if group:
        keys = [f"_k{i}" for i in range(len(group))]
        # One row per group. Adaptive execution measures it at run time and
        # broadcasts it when small; otherwise it is a shuffled join whose skewed
        # partitions (a group holding most rows) are split.
        starts = indexed.groupBy(*[F.col(g).alias(k) for g, k in zip(group, keys)]).agg(F.min("_g").alias("_start"))
        # Null-safe, so a null group value is a group of its own.
        cond = [indexed[g].eqNullSafe(starts[k]) for g, k in zip(group, keys)]
        indexed = indexed.join(starts, cond).withColumn("_g", F.col("_g") - F.col("_start"))

    cols = [c for c in df.columns]
    return indexed.select(*cols, (F.col("_g") + 1).cast("int").alias(name))

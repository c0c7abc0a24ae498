"""Positions in a total order without a single-partition window.

``row_number() OVER (ORDER BY ...)`` moves every row into one task.  Instead
the rows are range-partitioned and sorted by Spark's distributed sort, each row
gets ``monotonically_increasing_id()`` (partition index in the high bits, row
index in the low 33 bits), and a per-partition count turns that into a dense
1-based position.  The count table has one row per partition, so its size is
bounded by the shuffle partition count and it is safe to broadcast.

The sorted frame is checkpointed before the ids are read twice, so a retried
task cannot renumber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmwatch.sources.store import durable

_ROW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a dense 1-based position of each row in ``order`` (which must be a total order)."""
    ordered = durable(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright("_row_id", _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_base")
    ).fillna(0, subset=["_base"])
    low = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_base") + low + F.lit(1)).cast("long"))
        .drop("_row_id", "_part", "_base")
    )


def position_in_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    bucket: Column | list[Column],
    name: str = "position",
    weight: Column | None = None,
) -> DataFrame:
    """Running count within each group in ``order``, splitting hot groups.

    Without ``weight`` this is the 1-based place of each row in its group; with
    a 0/1 ``weight`` it is the number of weighted rows up to and including the
    row.  ``bucket`` is one column or a list from coarse to fine (for example
    the event hour, then the millisecond); each must be monotone in ``order``
    within the coarser keys.  Rows are counted within the finest slice, which
    spreads one very large group over many tasks, and each level adds the
    total of the earlier slices of its parent: a window over one row per slice
    of that level, so no window ever holds a whole hot group.  Null group keys
    form one group (the joins are null-safe).
    """
    buckets = bucket if isinstance(bucket, list) else [bucket]
    w = F.lit(1) if weight is None else weight.cast("long")
    keyed = df.withColumn("_w", w)
    names = []
    for i, b in enumerate(buckets):
        keyed = keyed.withColumn(f"_b{i}", b)
        names.append(f"_b{i}")
    parent = list(group)
    bases = []
    for level, bname in enumerate(names):
        keys = [*parent, bname]
        sizes = keyed.groupBy(*keys).agg(F.sum("_w").alias("_n"))
        before = Window.partitionBy(*parent).orderBy(bname).rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select(
            *[F.col(k).alias(f"_o{level}_{j}") for j, k in enumerate(keys)],
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(f"_base{level}"),
        )
        cond = None
        for j, k in enumerate(keys):
            term = F.col(k).eqNullSafe(F.col(f"_o{level}_{j}"))
            cond = term if cond is None else cond & term
        keyed = keyed.join(offsets, cond).drop(*[f"_o{level}_{j}" for j in range(len(keys))])
        bases.append(F.col(f"_base{level}"))
        parent = keys
    within = Window.partitionBy(*parent).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = keyed.withColumn("_r", F.sum("_w").over(within))
    total = F.col("_r")
    for b in bases:
        total = total + b
    return numbered.select(*df.columns, total.cast("long").alias(name))

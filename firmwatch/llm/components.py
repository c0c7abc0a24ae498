"""Connected components of a link table, computed by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.sources.store import durable


def _point_to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    With ``only_smaller`` a node moves its smaller neighbours and itself,
    otherwise its larger neighbours.  Both keep the components as they are.
    """
    if only_smaller:
        seen = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    else:
        seen = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
    least = seen.groupBy("node").agg(F.min("near").alias("_m")).select(
        F.col("node").alias("_n"), F.least("_m", "node").alias("least")
    )
    joined = seen.join(least, F.col("node") == F.col("_n"))
    if only_smaller:
        moved = joined.select("least", F.col("near").alias("far")).union(least.select("least", "_n"))
    else:
        moved = joined.where("near > node").select("least", F.col("near").alias("far"))
    return moved.where("far != least").select(F.col("least").alias("a"), F.col("far").alias("b")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``smallest``: the least node reachable from each linked node.

    ``links`` holds pairs ``a < b``.  Alternating the two steps turns every
    component into a star around its least node in about log(n) rounds; each
    round is checkpointed, and a component is never held by one task.
    """
    current = durable(links)
    summary = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == summary or state[0] == 0:
            return current.select(F.col("b").alias("node"), F.col("a").alias("smallest"))
        summary = state
        current = durable(_point_to_smallest(_point_to_smallest(current, False), True))

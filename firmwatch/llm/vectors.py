"""Embedding vectors on a whole-number grid, so that sums and inner products are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.rows import column

#: Steps of the grid between 0 and 1.
GRID = 256


def _complete(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers; null for a null vector."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))


def grid_vectors(df: DataFrame, key: str, vector: str, label: str | None = None) -> tuple[DataFrame, int]:
    """Rows ``id, x`` (and ``label``) with each entry ``c`` as ``floor(GRID * c)``, and the vectors' length.

    Rows without a key, label or vector take no part, nor do vectors with a
    null, infinite or NaN entry.  If lengths differ, shorter vectors are filled
    up with zeros.  Without any row the length is 0.
    """
    names = {"id": key, "v": vector} | ({"label": label} if label else {})
    whole = df.select(*[column(name).alias(new) for new, name in names.items()]).dropna().where(_complete(F.col("v")))
    width = whole.agg(F.max(F.size("v"))).first()[0] or 0
    x = F.transform("v", lambda c: F.floor(c.cast("double") * GRID))
    filled = F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    return whole.withColumn("v", filled).withColumnRenamed("v", "x"), width

"""Table mutations expressed as whole-table rewrites.

Plain Parquet has no in-place update, so each mutation returns the next
version of the table: an anti-join keeps untouched rows and a union adds the
changed ones.  Callers publish the result as a new version (see
``firmwatch.sources.store``) and never overwrite the version they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _winners(source: DataFrame, key: str, seq: str | None, pick: str) -> DataFrame:
    if seq is None:
        return source
    agg = F.max if pick == "last" else F.min
    cols = [c for c in source.columns if c not in (key, seq)]
    best = source.groupBy(key).agg(agg(F.struct(F.col(seq), *[F.col(c) for c in cols])).alias("_w"))
    return best.select(key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def upsert(target: DataFrame, source: DataFrame, key: str = "id", seq: str | None = None) -> DataFrame:
    """Insert new keys and overwrite every column of existing ones, nulls included.

    With ``seq``, the source row with the largest ``seq`` per key wins; without it
    source keys must be unique.  No output row mixes columns of two inputs.
    """
    src = _winners(source, key, seq, "last").select(*target.columns)
    return target.join(src.select(key), key, "left_anti").unionByName(src)


def insert_missing(target: DataFrame, source: DataFrame, key: str = "id", seq: str | None = None) -> DataFrame:
    """Add source rows whose key is not stored; the first source row per key (by ``seq``) wins."""
    src = _winners(source, key, seq, "first")
    fresh = src.join(target.select(key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def delete_where(target: DataFrame, keys: DataFrame, key: str = "id", protect: Column | None = None) -> DataFrame:
    """Rows of ``target`` whose key is not in ``keys``; rows matching ``protect`` always stay."""
    doomed = keys.select(key).distinct()
    if protect is None:
        return target.join(doomed, key, "left_anti")
    kept = target.where(~F.coalesce(protect, F.lit(False))).join(doomed, key, "left_anti")
    return kept.unionByName(target.where(F.coalesce(protect, F.lit(False))))

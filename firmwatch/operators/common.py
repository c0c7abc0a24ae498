"""Typing and keying steps shared by every job.

* ``typed_models`` / ``typed_subscribers`` parse the stored date text strictly.
* ``products_by_name`` reduces the catalog to one row per product name (the
  smallest id wins), which is the row subscribers and requests resolve to.
* ``once_per`` removes logged copies: rows that share their key are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.dates import parse_ymd
from firmwatch.sources.tables import MODELS_RAW, SUBSCRIBERS_RAW

SENTINEL_ID = "dummy"
SENTINEL_MOBO = "dummy"
# Sockets the service tracks, compared after lower-casing.
TRACKED_SOCKETS = ("1700", "1851", "am4", "am5")

MODEL_COLUMNS = [f.name for f in MODELS_RAW.fields]
SUBSCRIBER_COLUMNS = [f.name for f in SUBSCRIBERS_RAW.fields]


def typed_models(models: DataFrame) -> DataFrame:
    """Catalog rows with ``helddate`` and ``release`` as DATE (bad text null)."""
    return models.select(
        *[parse_ymd(c).alias(c) if c in ("helddate", "release") else F.col(c) for c in MODEL_COLUMNS]
    )


def typed_subscribers(subscribers: DataFrame) -> DataFrame:
    """Subscriber rows with their three date columns as DATE (bad text null)."""
    dates = ("givendate", "lastcontacted", "signupdate")
    return subscribers.select(*[parse_ymd(c).alias(c) if c in dates else F.col(c) for c in SUBSCRIBER_COLUMNS])


def smallest_per(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value.

    A single hash-partitioned aggregate with map-side partial aggregation, so a
    key repeated many times is combined before the shuffle.
    """
    payload = [c for c in columns if c not in (key, order)]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in [order, *payload]])


def largest_per(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    payload = [c for c in columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in [order, *payload]])


def products_by_name(models_typed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One catalog row per product name, the smallest id winning.

    Only ``columns`` (plus model and id) travel through the aggregate, so the
    scan reads just those columns.
    """
    keep = MODEL_COLUMNS if columns is None else ["model", "id", *[c for c in columns if c not in ("model", "id")]]
    return smallest_per(models_typed.select(*keep), "model", "id", keep).select(*keep)


def once_per(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Drop logged copies: rows sharing ``key`` are equal rows.

    Because copies are whole-row equal, ``distinct`` gives one row per key.  It
    runs as a hash aggregate on the row with map-side combining, whereas
    ``dropDuplicates([key])`` keeps a ``first`` buffer per column and falls back
    to a sort-based aggregate for string columns.  With ``columns`` only those
    (and the key) are kept before the shuffle, which is exact for the same
    reason and keeps wide text out of it.
    """
    if columns is not None:
        df = df.select(*dict.fromkeys([key, *columns]))
    return df.distinct()


def tracked_socket(socket) -> Column:
    s = F.col(socket) if isinstance(socket, str) else socket
    return F.lower(s).isin(*TRACKED_SOCKETS)


def lookup_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "left", salt: int | None = None) -> DataFrame:
    """Join many facts to a dimension holding one row per key.

    Each task keeps its part of the dimension in a hash table and passes over its
    facts, so a key with very many facts needs no more memory than others: sorting
    them would hold them all.  Adaptive execution splits the partition of such a
    key if both sides are shuffled for the join itself.  A dimension is often an
    aggregate that is dealt by its key already, so the key's hash takes part in
    the join and both sides are dealt anew.  Facts without a key match nothing and
    are dealt by their other values, or they would all meet in one task.

    In a session without adaptive execution ``salt`` spreads each key over so
    many tasks.  The dimension is repeated as often, in broadcasts too, so this
    is only for small ones.
    """
    if not salt or salt <= 1:
        dealt_by = F.when(facts[fact_key].isNull(), F.xxhash64(*[facts[c] for c in facts.columns])).otherwise(F.xxhash64(facts[fact_key]))
        return facts.join(dim.hint("shuffle_hash"), (facts[fact_key] == dim[dim_key]) & (dealt_by == F.xxhash64(dim[dim_key])), how)
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salt)))
    salted_dim = dim.withColumn("_dsalt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1)).cast("array<bigint>")))
    cond = (salted_facts[fact_key] == salted_dim[dim_key]) & (F.col("_salt") == F.col("_dsalt"))
    return salted_facts.join(salted_dim, cond, how).drop("_salt", "_dsalt")

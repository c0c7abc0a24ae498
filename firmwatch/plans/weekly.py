"""Weekly statistics: popularity with recent signups, weekly updates and socket shares.

The three tables share one snapshot date.  Each is a history partitioned by
``snapshot_date`` and, within a date, by ``publication``.  Publishing a date again
adds a publication that takes the place of the one before it; readers see the
latest of each date, and no other date is read, copied or removed.
"""

from __future__ import annotations

from datetime import date
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmwatch.functions.dates import day, to_date_value
from firmwatch.operators import stats
from firmwatch.operators.common import typed_models, typed_subscribers
from firmwatch.sources.store import exists
from firmwatch.sources.tables import Tables


class Weekly(NamedTuple):
    popularity: DataFrame
    weekly_updates: DataFrame
    socket_distribution: DataFrame


def weekly_stats(t: Tables, as_of: date | str) -> Weekly:
    facts = stats.subscription_facts(typed_subscribers(t.subscribers), typed_models(t.models))
    counts = stats.popularity_counts(facts, as_of)
    stamp = day(as_of).alias("snapshot_date")
    return Weekly(
        counts.select(stamp, "mobo", "socket", "maker", "count", "signups"),
        stats.weekly_updates(facts, as_of).select(stamp, "*"),
        stats.socket_distribution(counts).select(stamp, "*"),
    )


def publish_snapshot(snapshot: DataFrame, path: str, as_of: date | str) -> None:
    """Write one date's rows into the history at ``path``, in the place of any published for it before."""
    folder = f"{path}/snapshot_date={to_date_value(as_of)}"
    publication = next(n for n in count(1) if not exists(snapshot.sparkSession, f"{folder}/publication={n}"))
    snapshot.drop("snapshot_date").write.parquet(f"{folder}/publication={publication}")


def published_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The history at ``path``: the latest publication of each date."""
    rows = spark.read.parquet(path)
    # One row per publication, read from the folder names.
    latest = rows.groupBy("snapshot_date").agg(F.max("publication").alias("publication"))
    return rows.join(F.broadcast(latest), ["snapshot_date", "publication"]).drop("publication")


def run_weekly_stats(t: Tables, as_of: date | str, out_root: str) -> Weekly:
    """Publish the snapshot into the three histories under ``out_root``."""
    result = weekly_stats(t, as_of)
    for name, df in result._asdict().items():
        publish_snapshot(df, f"{out_root.rstrip('/')}/{name}", as_of)
    return result

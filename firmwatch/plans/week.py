"""A week's jobs in sequence: discovery, then daily runs, each on the tables the one before published.

Every run writes versions of its own.  A run counts as finished when its last
output is complete, so after a stop the sequence goes on with the first
unfinished run; what a broken-off attempt wrote is left alone and the next
attempt takes a new version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.jobs import Calendar
from firmwatch.operators.common import SENTINEL_ID, typed_subscribers
from firmwatch.plans.daily import run_daily
from firmwatch.plans.discovery import run_discovery
from firmwatch.sources.store import exists, is_complete, publish, read_version, version_path
from firmwatch.sources.tables import Tables

FINISHED = "finished_runs"
#: Final values reported per subscriber.
VALUES = ("givenversion", "givendate", "lastcontacted")


def run_once(t: Tables, out_root: str, label: str, run: Callable[[str], object]) -> str:
    """Carry out ``run(version)`` unless an attempt of it has finished; returns the finished version."""
    for attempt in count(1):
        version = f"{label}.{attempt}"
        if is_complete(t.spark, version_path(out_root, FINISHED, version)):
            return version
        if not exists(t.spark, version_path(out_root, "models", version)):
            run(version)
            publish(t.spark.range(1).select(F.lit(label).alias("run")), out_root, FINISHED, version)
            return version


def run_week(t: Tables, crawl_date: date, days: Sequence[Calendar], out_root: str) -> list[str]:
    """Discovery, then one daily run per calendar; returns the daily runs' versions."""
    found = run_once(t, out_root, f"discovery-{crawl_date}", lambda v: run_discovery(t, crawl_date, out_root, v))
    published = {"models": version_path(out_root, "models", found)}
    versions = []
    for cal in days:
        tables = Tables(t.spark, t.root, published)
        version = run_once(t, out_root, f"daily-{cal.run_date}", lambda v: run_daily(tables, cal, out_root, v))
        published = {name: version_path(out_root, name, version) for name in ("models", "subscribers")}
        versions.append(version)
    return versions


def daily_calendars(first: Calendar, runs: int) -> list[Calendar]:
    """Calendars of ``runs`` consecutive days from ``first.run_date``, each planned at the following midnight (UTC)."""
    days = [first.run_date + timedelta(days=n) for n in range(runs)]
    moments = [f"{d + timedelta(days=1)} 00:00:00" for d in days]
    return [
        Calendar(first.crawl_date, d, as_of, first.stats_as_of, f"{d} 23:59:59", first.cap, first.ttl_hours)
        for d, as_of in zip(days, moments, strict=True)
    ]


def week_outcome(t: Tables, days: Sequence[Calendar], versions: Sequence[str], out_root: str) -> DataFrame:
    """What the daily runs did to each subscriber stored before them.

    Columns: id, alerts (runs that alerted them), deleted_on (the run that deleted
    them, else null) and their final values, or those at deletion.
    """
    tables = [t.subscribers, *[read_version(t.spark, out_root, "subscribers", v) for v in versions]]
    held = None
    for step, table in enumerate(tables):
        rows = typed_subscribers(table).where(F.col("id") != SENTINEL_ID).select("id", F.lit(step).alias("step"), *VALUES)
        held = rows if held is None else held.unionByName(rows)
    last = held.groupBy("id").agg(F.max(F.struct("step", *VALUES)).alias("_l"))
    outboxes = [read_version(t.spark, out_root, "outbox", v).select("user_id") for v in versions]
    sent = outboxes[0]
    for outbox in outboxes[1:]:
        sent = sent.unionByName(outbox)
    alerts = sent.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("alerts"))
    # A subscriber last seen before run k was deleted by it.
    deleted_on = F.get(F.array(*[F.lit(cal.run_date) for cal in days]), F.col("_l.step"))
    return last.join(alerts, "id", "left").select(
        "id", F.coalesce("alerts", F.lit(0)).alias("alerts"), deleted_on.alias("deleted_on"), *[F.col(f"_l.{c}").alias(c) for c in VALUES]
    )

"""Run-report jobs: the three jobs' counters and their paginated detail text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmwatch.functions.dates import day
from firmwatch.functions.errors import error_class
from firmwatch.functions.text import present
from firmwatch.jobs import SAMPLE_CALENDAR, Calendar
from firmwatch.operators import catalog as cat
from firmwatch.operators import releases as rel
from firmwatch.operators import subscribers as sub
from firmwatch.operators.common import typed_models, typed_subscribers
from firmwatch.operators.reports import paginate
from firmwatch.plans.summaries import summary_row
from firmwatch.sources.tables import Tables


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("v"))


def _parts(t: Tables, cal: Calendar):
    models = typed_models(t.models)
    listing = cat.crawl_listing(t.catalog_pages, cal.crawl_date)
    candidates = cat.new_models(listing, cat.known_names(t.catalog_snapshot, t.models), cal.crawl_date)
    probes = cat.readable_probes(t.fetch_log, cal.crawl_date)
    onboarded = cat.onboard_models(cat.resolve_release_pages(candidates, probes), probes)
    observations = rel.resolve_attempts(rel.extract_latest_release(t.fetch_log)).where(
        F.col("run_date") == day(cal.run_date)
    )
    changes = rel.detect_updates(models, observations, cal.run_date)
    classified = sub.classify_subscribers_full(typed_subscribers(t.subscribers), models, cal.notify_as_of, cal.ttl_hours)
    plan = sub.plan_notifications(classified, t.deliveries, cal.run_date, cal.cap)
    return models, candidates, onboarded, observations, changes, plan


def run_summaries(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """One counter row per report title: discovery, release check and notify."""
    t = Tables(spark, root)
    models, candidates, onboarded, observations, changes, plan = _parts(t, cal)
    discovery = summary_row(
        "New Motherboards",
        _count(cat.merge_catalogs(t.catalog_snapshot, t.models)),
        _count(candidates),
        _count(onboarded.where(F.col("error").isNotNull())),
    )
    failed_urls = observations.where(F.col("error").isNotNull()).select("url")
    failing = models.where(present("biospage")).join(failed_urls, models["biospage"] == failed_urls["url"], "left_semi")
    check = summary_row("BIOS Update", _count(models), _count(changes), _count(failing))
    reached = plan.where(F.col("reached"))
    notify = summary_row(
        "Notification Check",
        _count(t.subscribers),
        _count(reached.where((F.col("status") == "due") & ~F.col("failed"))),
        _count(reached.where((F.col("status") == "orphan") | F.col("failed"))),
        _count(reached.where(F.col("status") == "expired")),
    )
    return discovery.unionByName(check).unionByName(notify)


def paginate_report(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Detail and error rows of the three reports as pages of ten aligned lines."""
    t = Tables(spark, root)
    models, candidates, onboarded, observations, changes, plan = _parts(t, cal)
    cols = ["item", "status", "detail"]
    added = onboarded.select(
        F.lit("New Motherboards").alias("report"),
        F.col("model").alias("item"),
        F.when(F.col("error").isNull(), F.lit("added")).otherwise(F.lit("error")).alias("status"),
        F.coalesce(F.col("error"), F.col("biospage")).alias("detail"),
    )
    updated = changes.select(
        F.lit("BIOS Update").alias("report"),
        F.col("model").alias("item"),
        F.lit("updated").alias("status"),
        F.concat_ws(" -> ", F.coalesce(F.col("old_version"), F.lit("none")), F.col("new_version")).alias("detail"),
    )
    errors = observations.where(F.col("error").isNotNull()).select(
        F.lit("BIOS Update errors").alias("report"),
        F.col("url").alias("item"),
        F.lit("failed").alias("status"),
        error_class("error").alias("detail"),
    )
    notified = plan.where(F.col("reached") & F.col("status").isin("due", "orphan", "expired")).select(
        F.lit("Notification Check").alias("report"),
        F.col("id").alias("item"),
        F.when(F.col("failed"), F.lit("error")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("failed"), F.concat(F.lit("send failed: "), F.coalesce("mobo", F.lit("")))).otherwise(F.col("mobo")).alias("detail"),
    )
    details = added.unionByName(updated).unionByName(errors).unionByName(notified)
    return paginate(details, "report", cols, cols, 10)

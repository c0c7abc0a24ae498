"""Release-check jobs over the fetch log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from firmwatch.jobs import SAMPLE_CALENDAR, Calendar
from firmwatch.operators import archive
from firmwatch.operators import releases as rel
from firmwatch.operators.common import typed_models, typed_subscribers
from firmwatch.sources.store import checkpoint_dir, publish
from firmwatch.sources.tables import Tables


def _observations(t: Tables) -> DataFrame:
    return rel.resolve_attempts(rel.extract_latest_release(t.fetch_log))


def extract_latest_release(spark: SparkSession, root: str) -> DataFrame:
    """Version and release date read from every fetch attempt's page, or the attempt's error."""
    return rel.extract_latest_release(Tables(spark, root).fetch_log)


def resolve_attempts(spark: SparkSession, root: str) -> DataFrame:
    """One observation per run day and release page: the first successful attempt, else the last error."""
    return _observations(Tables(spark, root))


def classify_errors(spark: SparkSession, root: str) -> DataFrame:
    """The report class of every failed release-page observation."""
    return rel.classify_errors(_observations(Tables(spark, root)))


def detect_updates(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Products whose release page shows a strictly later release date than the held one on the run day."""
    t = Tables(spark, root)
    return rel.detect_updates(typed_models(t.models), _observations(t), cal.run_date)


def release_check_run(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """The daily release check's catalog changes for the run day."""
    from firmwatch.plans.daily import release_check

    return release_check(Tables(spark, root), cal.run_date).changes


def apply_updates(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """The catalog after overlaying the run day's detected releases."""
    t = Tables(spark, root)
    models = typed_models(t.models)
    return rel.apply_updates(models, rel.detect_updates(models, _observations(t), cal.run_date))


def error_class_trend(spark: SparkSession, root: str) -> DataFrame:
    """Failed release pages per run day and error class, with their share of the day's checks."""
    return rel.error_class_trend(_observations(Tables(spark, root)))


def release_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Release pages whose shown release date went backwards between runs."""
    return rel.release_regressions(_observations(Tables(spark, root)))


def replay_release_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product's held release after replaying every run in date order, and how often it changed."""
    t = Tables(spark, root)
    return rel.replay_release_history(typed_models(t.models), _observations(t))


def fetch_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog release page: runs checked, runs that succeeded, attempts used and first-try successes."""
    t = Tables(spark, root)
    return rel.fetch_reliability(rel.extract_latest_release(t.fetch_log), t.models)


def dead_release_pages(spark: SparkSession, root: str) -> DataFrame:
    """Catalog products whose release page never gave a successful check, with the last error seen."""
    t = Tables(spark, root)
    return rel.dead_release_pages(t.models, rel.extract_latest_release(t.fetch_log))


def release_fanout(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """For each release detected on the run day, the product's subscribers and how many it makes due."""
    t = Tables(spark, root)
    changes = rel.detect_updates(typed_models(t.models), _observations(t), cal.run_date)
    return rel.release_fanout(changes, typed_subscribers(t.subscribers))


def release_check_errors(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """The daily report's error section: catalog products whose release page failed the run, with the class."""
    from firmwatch.plans.daily import release_check

    t = Tables(spark, root)
    check = release_check(t, cal.run_date)
    products = t.models.select("id", "model", "biospage")
    return products.join(check.errors, products["biospage"] == check.errors["url"]).select(
        "id", "model", "url", "error_class", "error"
    )


def release_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every release change of every product across all runs, in the order the checks saw them."""
    t = Tables(spark, root)
    return rel.release_rises(typed_models(t.models), _observations(t))


def release_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every release the vendor's pages have shown, when each was listed and whether it still is.

    Table rows that name no release are set apart in the checkpoint folder.
    """
    found = archive.release_archive(Tables(spark, root).fetch_log)
    publish(found.rejects, checkpoint_dir(spark), "release_rejects", uuid.uuid4().hex)
    return found.releases

"""Subscriber jobs: classification, the daily cap, alerts and subscriber maintenance."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmwatch.jobs import SAMPLE_CALENDAR, Calendar
from firmwatch.operators import requests as req
from firmwatch.operators import stats
from firmwatch.operators import subscribers as sub
from firmwatch.operators.common import typed_models, typed_subscribers
from firmwatch.operators.quality import catalog_quality_report as quality_report
from firmwatch.operators.quality import date_rejects as rejects
from firmwatch.operators.quality import ingest
from firmwatch.plans.maintenance import run_admin_commands
from firmwatch.sources.store import checkpoint_dir
from firmwatch.sources.tables import Tables


def _classified(t: Tables, cal: Calendar) -> DataFrame:
    return sub.classify_subscribers_full(
        typed_subscribers(t.subscribers), typed_models(t.models), cal.notify_as_of, cal.ttl_hours
    )


def classify_subscribers(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Status of every subscriber: sentinel, orphan, expired, due or current."""
    return _classified(Tables(spark, root), cal).select("id", "mobo", "status", "product_id")


def expired_unverified(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Unverified subscribers whose confirmation window has passed."""
    t = Tables(spark, root)
    return sub.expired_unverified(typed_subscribers(t.subscribers), cal.notify_as_of, cal.ttl_hours)


def orphan_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers whose product is not in the catalog, with the report's error text."""
    t = Tables(spark, root)
    return sub.orphan_subscribers(t.subscribers, t.models)


def _plan(t: Tables, cal: Calendar) -> DataFrame:
    return sub.plan_notifications(_classified(t, cal), t.deliveries, cal.run_date, cal.cap)


def plan_notifications(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """The daily cap applied to the day's receipts: each subscriber's place, failed send and whether it is reached."""
    return _plan(Tables(spark, root), cal).select("id", "status", "position", "failed", "reached")


def notify_run(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """The notify run's plan: status and whether the cap reaches each subscriber."""
    from firmwatch.plans.daily import notify

    t = Tables(spark, root)
    return notify(typed_subscribers(t.subscribers), typed_models(t.models), cal).plan.select("id", "status", "reached")


def notify_rerun(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """The restarted notify run's plan: who was already served and who is reached now."""
    from firmwatch.plans.daily import notify_again

    t = Tables(spark, root)
    return notify_again(typed_subscribers(t.subscribers), typed_models(t.models), t.deliveries, cal).plan.select(
        "id", "status", "served", "reached"
    )


def daily_run(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """The daily job's notify plan computed against the catalog the release check just updated."""
    from firmwatch.plans.daily import daily

    return daily(Tables(spark, root), cal).notify.plan.select("id", "status", "reached")


def advance_subscribers(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Subscribers after the day's deliveries: alerted ones move to their product's release."""
    t = Tables(spark, root)
    return sub.advance_subscribers(typed_subscribers(t.subscribers), _plan(t, cal), t.deliveries, cal.run_date)


def build_outbox(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """One update message per reached due subscriber."""
    return sub.build_outbox(_plan(Tables(spark, root), cal))


def lookup_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Confirm tokens and unsubscribe emails resolved to stored subscribers."""
    t = Tables(spark, root)
    once = req.requests_once(t.requests, ["action", "token", "email"])
    identifiers = (
        once.where(F.col("action") == "confirm")
        .select(F.col("token").alias("identifier"))
        .unionByName(once.where(F.col("action") == "unsubscribe").select(F.col("email").alias("identifier")))
        .where(F.col("identifier").isNotNull() & (F.col("identifier") != ""))
        .distinct()
    )
    return sub.lookup_subscribers(identifiers, t.subscribers)


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    """Emails held by more than one subscriber id."""
    return sub.duplicate_emails(Tables(spark, root).subscribers)


def force_realert_users(spark: SparkSession, root: str) -> DataFrame:
    """Admin reset so the most subscribed product's subscribers are alerted again, with the matched rows flagged."""
    return sub.force_realert(Tables(spark, root).subscribers)


def apply_admin_commands(spark: SparkSession, root: str) -> DataFrame:
    """Apply the operators' maintenance commands, publish the next tables and list every record a command found."""
    return run_admin_commands(Tables(spark, root), f"{checkpoint_dir(spark).rstrip('/')}/admin-{uuid.uuid4().hex}", "next")


def ingest_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """The stored subscribers with their date text typed strictly (bad text becomes null)."""
    typed, _rejects = ingest(Tables(spark, root).subscribers, "subscribers")
    return typed


def date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every stored date text of the catalog and subscriber tables that is not a valid date."""
    t = Tables(spark, root)
    return rejects(t.models, t.subscribers)


def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, empty strings and invalid dates per column of both tables."""
    t = Tables(spark, root)
    return quality_report(t.models, t.subscribers)


def subscriber_lag(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Per product, due subscribers, those never alerted and the largest lag in days."""
    return stats.subscriber_lag(_classified(Tables(spark, root), cal))


def alert_backlog(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Due subscribers and the daily runs the cap needs to reach them all."""
    return stats.alert_backlog(_classified(Tables(spark, root), cal), cal.cap)


def approx_lag_quantiles(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Approximate median and 90th percentile of due subscribers' lag per socket."""
    return stats.approx_lag_quantiles(_classified(Tables(spark, root), cal))


def signup_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers by signup month with verification state, donators and orphans."""
    t = Tables(spark, root)
    return stats.signup_cohorts(typed_subscribers(t.subscribers), t.models)

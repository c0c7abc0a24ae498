"""The daily job: release check, then notification planning against the updated catalog.

release check: attempts -> observations -> changes -> next catalog, failures
notify:        classify -> cap -> outbox -> advance reached due -> delete
               reached expired -> report rows

Delivery happens outside this library, between the outbox and the advance;
``notify_again`` is the restart that reads the day's receipts so nobody mailed
successfully is mailed twice and the cap covers both runs.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from firmwatch.functions.dates import day, on_utc_day, to_date_value
from firmwatch.functions.errors import error_class
from firmwatch.functions.ordering import with_position
from firmwatch.functions.text import present
from firmwatch.jobs import Calendar
from firmwatch.operators import releases as rel
from firmwatch.operators import subscribers as sub
from firmwatch.operators.common import SENTINEL_ID, once_per, typed_models, typed_subscribers
from firmwatch.operators.deliveries import quota_status
from firmwatch.plans.summaries import counted_row, summary_row
from firmwatch.sources.snapshot import export_records, subscriber_records, write_snapshot
from firmwatch.sources.store import durable, is_complete, publish, read_version, version_path
from firmwatch.sources.tables import Tables

CHECK_TITLE = "BIOS Update"
NOTIFY_TITLE = "Notification Check"


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("v"))


class Check(NamedTuple):
    observations: DataFrame
    changes: DataFrame
    catalog: DataFrame  # next catalog, typed dates
    errors: DataFrame  # url, error, error_class and number of products per page that failed the run
    summary: DataFrame
    counted: Observation  # total and success, once the catalog is written


def release_check(t: Tables, run_date: date | str) -> Check:
    models = typed_models(t.models)
    day_log = t.fetch_log.where(F.col("run_date") == day(run_date))
    # Every result below derives from the observations; the stored pages are read once.
    observations = durable(rel.resolve_attempts(rel.extract_latest_release(day_log)))
    changes = rel.detect_updates(models, observations, run_date)
    counted = Observation()
    catalog = rel.apply_updates(models, changes, counted)
    failed = observations.where(F.col("error").isNotNull())
    pages = models.where(present("biospage")).groupBy(F.col("biospage").alias("url")).agg(F.count(F.lit(1)).alias("_n"))
    errors = failed.join(pages, "url", "left").select(
        "url", "error", error_class("error").alias("error_class"), F.coalesce("_n", F.lit(0)).alias("products")
    )
    failing = errors.agg(F.coalesce(F.sum("products"), F.lit(0)).alias("v"))
    summary = summary_row(CHECK_TITLE, _count(models), _count(changes), failing)
    return Check(observations, changes, catalog, errors, summary, counted)


class Notify(NamedTuple):
    plan: DataFrame  # per non-sentinel subscriber: status, reached, ...
    outbox: DataFrame
    subscribers: DataFrame  # next subscriber table, typed dates
    deleted: DataFrame  # ids deleted as expired
    orphan_errors: DataFrame
    summary: DataFrame
    counted: Observation  # the summary's counters, once the subscriber table is written


def _finish(subscribers_typed: DataFrame, plan: DataFrame, advanced_ids: DataFrame, contact: date, deliveries, cal) -> Notify:
    outbox = sub.build_outbox(plan.where(F.col("reached")))
    advanced = plan.join(advanced_ids, "id", "left_semi").select(
        "id", F.col("p_heldversion").alias("_v"), F.col("p_helddate").alias("_d"), F.lit(True).alias("_adv")
    )
    deleted = plan.where(F.col("reached") & (F.col("status") == "expired") & (F.col("id") != F.lit(SENTINEL_ID))).select("id")
    orphans = plan.where(F.col("reached") & (F.col("status") == "orphan")).select(
        "id", "mobo", F.lit(sub.ORPHAN_ERROR).alias("error")
    )
    reached = plan.where(F.col("reached"))
    nxt, counted = _next_subscribers(subscribers_typed, reached, advanced, contact)
    failed = reached.where(F.col("failed")) if "failed" in plan.columns else reached.where(F.lit(False))
    summary = summary_row(
        NOTIFY_TITLE,
        _count(subscribers_typed),
        _count(reached.where((F.col("status") == "due") & ~F.coalesce(F.col("failed"), F.lit(False)))),
        orphans.select("id").unionByName(failed.select("id")).agg(F.count(F.lit(1)).alias("v")),
        _count(deleted),
    )
    if deliveries is not None:
        summary = summary.crossJoin(quota_status(deliveries, cal.quota_as_of).select(F.col("line").alias("quota_line")))
    return Notify(plan, outbox, nxt, deleted, orphans, summary, counted)


def _next_subscribers(subscribers_typed: DataFrame, reached: DataFrame, advanced: DataFrame, contact: date) -> tuple[DataFrame, Observation]:
    """The table after a run, and the run's counters, which its writing fills in."""
    failed = F.coalesce(F.col("failed"), F.lit(False))
    marks = reached.select("id", F.col("status").alias("_status"), failed.alias("_failed"))
    after = sub.apply_advance(subscribers_typed, advanced, contact).join(marks, "id", "left")
    is_deleted = F.coalesce(F.col("_status") == "expired", F.lit(False))
    counted = Observation()
    after = after.observe(
        counted,
        F.count(F.lit(1)).alias("total"),
        F.count_if((F.col("_status") == "due") & ~F.col("_failed")).alias("success"),
        F.count_if((F.col("_status") == "orphan") | F.col("_failed")).alias("errors"),
        F.count_if(is_deleted).alias("users_deleted"),
    )
    return after.where(~is_deleted).select(*subscribers_typed.columns), counted


def notify(subscribers_typed: DataFrame, models_typed: DataFrame, cal: Calendar, deliveries: DataFrame | None = None) -> Notify:
    """Plan the day's alerts with every send counted as successful, then advance and delete."""
    classified = sub.classify_subscribers_full(subscribers_typed, models_typed, cal.notify_as_of, cal.ttl_hours)
    plan = sub.plan_notifications(classified, None, cal.run_date, cal.cap)
    advanced_ids = plan.where(F.col("reached") & (F.col("status") == "due")).select("id")
    contact = to_date_value(cal.run_date) + timedelta(days=1)
    return _finish(subscribers_typed, plan, advanced_ids, contact, deliveries, cal)


def served_today(deliveries: DataFrame, on_day: date | str) -> DataFrame:
    """Users holding a successful update receipt on ``on_day`` (copies count once)."""
    return (
        once_per(deliveries, "message_id", ["user_id", "ts", "kind", "ok"])
        .where((F.col("kind") == "update") & (F.col("ok") == F.lit(True)) & on_utc_day("ts", on_day))
        .select(F.col("user_id").alias("id"))
        .distinct()
        .withColumn("served", F.lit(True))
    )


def notify_again(subscribers_typed: DataFrame, models_typed: DataFrame, deliveries: DataFrame, cal: Calendar) -> Notify:
    """Restart of an interrupted notify run.

    Served subscribers are never reached again and use up the cap; the rest is
    planned with ``max(0, cap - served)`` slots.  The slot cutoff is the key of
    the last due subscriber that fits, found from a position among unserved due
    subscribers; all other steps are joins against one-row tables.
    """
    classified = sub.classify_subscribers_full(subscribers_typed, models_typed, cal.notify_as_of, cal.ttl_hours)
    subs = (
        classified.where(F.col("id") != F.lit(SENTINEL_ID))
        .join(served_today(deliveries, cal.run_date), "id", "left")
        .withColumn("served", F.coalesce(F.col("served"), F.lit(False)))
    )
    order_key = F.struct((~F.coalesce(F.col("donator"), F.lit(False))).alias("k0"), F.col("id").alias("k1"))
    slots = subs.agg(F.greatest(F.lit(cal.cap) - F.count_if(F.col("served")), F.lit(0)).alias("_slots"))
    due_unserved = subs.where(~F.col("served") & (F.col("status") == "due")).select("id", "donator")
    ranked = with_position(due_unserved, sub.send_order(), "_due_pos")
    cut = (
        ranked.crossJoin(F.broadcast(slots))
        .where(F.col("_due_pos") == F.col("_slots"))
        .agg(F.max(order_key).alias("_cut"))
    )
    planned = subs.crossJoin(F.broadcast(slots)).crossJoin(F.broadcast(cut))
    reached = ~F.col("served") & (F.col("_slots") > 0) & (F.col("_cut").isNull() | (order_key <= F.col("_cut")))
    plan = planned.withColumn("reached", reached).withColumn("failed", F.lit(False)).drop("_slots", "_cut")
    advanced_ids = (
        plan.where((F.col("status") == "due") & (F.col("served") | F.col("reached"))).select("id")
    )
    contact = to_date_value(cal.run_date) + timedelta(days=1)
    result = _finish(subscribers_typed, plan, advanced_ids, contact, deliveries, cal)
    # Only newly reached subscribers get a message; served ones already have theirs.
    return result._replace(outbox=sub.build_outbox(plan.where(F.col("reached") & ~F.col("served"))))


class Daily(NamedTuple):
    check: Check
    notify: Notify


def daily(t: Tables, cal: Calendar) -> Daily:
    """Release check on the day's fetch log, then notify against the updated catalog."""
    check = release_check(t, cal.run_date)
    return Daily(check, notify(typed_subscribers(t.subscribers), check.catalog, cal, t.deliveries))


def run_daily(t: Tables, cal: Calendar, out_root: str, version: str) -> Daily:
    """Publish the daily job's outputs as version ``version``.

    The updated catalog is published first, and the alerts are planned from the
    published copy.  Catalog and subscribers keep the stored form with text
    dates, so the next run can read them (see ``Tables``).
    """
    check = release_check(t, cal.run_date)
    publish(export_records(check.catalog), out_root, "models", version)
    catalog = typed_models(read_version(t.spark, out_root, "models", version))
    result = Daily(check._replace(catalog=catalog), notify(typed_subscribers(t.subscribers), catalog, cal, t.deliveries))
    counts = check.counted.get
    if counts["success"]:
        write_snapshot(export_records(catalog), out_root, version)
    failing = Observation()
    publish(check.errors.observe(failing, F.coalesce(F.sum("products"), F.lit(0)).alias("errors")), out_root, "check_errors", version)
    publish(counted_row(t.spark, CHECK_TITLE, counts | failing.get), out_root, "run_summary_check", version)
    publish(result.notify.outbox, out_root, "outbox", version)
    publish(subscriber_records(result.notify.subscribers), out_root, "subscribers", version)
    publish(result.notify.orphan_errors, out_root, "notify_errors", version)
    summary = counted_row(t.spark, NOTIFY_TITLE, result.notify.counted.get)
    quota = quota_status(t.deliveries, cal.quota_as_of).select(F.col("line").alias("quota_line"))
    publish(summary.crossJoin(quota), out_root, "run_summary_notify", version)
    return result


def run_notify_again(t: Tables, cal: Calendar, out_root: str, version: str) -> Notify:
    """Publish a notify rerun stage by stage; a stage whose output is complete is not written again.

    Stages: outbox for newly reached subscribers, then the advanced subscriber
    version (served and newly reached due subscribers), then the report rows.
    """
    result = notify_again(typed_subscribers(t.subscribers), typed_models(t.models), t.deliveries, cal)
    stages = [
        ("outbox", result.outbox),
        ("subscribers", subscriber_records(result.subscribers)),
        ("notify_errors", result.orphan_errors),
        ("run_summary_notify", result.summary),
    ]
    for name, df in stages:
        if not is_complete(t.spark, version_path(out_root, name, version)):
            publish(df, out_root, name, version)
    return result

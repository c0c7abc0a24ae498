"""Request and mail-receipt jobs."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from firmwatch.jobs import SAMPLE_CALENDAR, Calendar
from firmwatch.operators import deliveries as dlv
from firmwatch.operators import privacy
from firmwatch.operators import requests as req
from firmwatch.operators.common import typed_models, typed_subscribers
from firmwatch.sources.day_logs import LOG_KEYS, load_log
from firmwatch.sources.store import checkpoint_dir, publish, read_version
from firmwatch.sources.tables import Tables


def screen_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every submit request: spam, missing, invalid_email or ok."""
    return req.screen_submissions(Tables(spark, root).requests).select("request_id", "verdict")


def rate_limit(spark: SparkSession, root: str) -> DataFrame:
    """Every request's place within its client's one-minute window and whether it exceeds the limit."""
    return req.rate_limit(Tables(spark, root).requests)


def abusive_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients that exceeded the request limit or filled the honeypot, with volumes and active period."""
    return req.abusive_clients(Tables(spark, root).requests)


def apply_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per email of its accepted submissions: created, switched or ignored, with the resulting fields."""
    t = Tables(spark, root)
    return req.apply_submissions(t.requests, typed_subscribers(t.subscribers), typed_models(t.models)).drop("first_ts")


def apply_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every confirm request: verified when its token is a stored subscriber id."""
    t = Tables(spark, root)
    return req.apply_confirmations(t.requests, t.subscribers)


def apply_unsubscribes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every unsubscribe request in time order, and how many subscribers it removed."""
    t = Tables(spark, root)
    return req.apply_unsubscribes(t.requests, t.subscribers)


def request_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: submissions, accepted ones, confirmations and unsubscribes, and how many matched stored subscribers."""
    t = Tables(spark, root)
    return req.request_funnel_daily(t.requests, t.subscribers)


def model_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per requested product name: accepted submissions, distinct requesters, subscribers and whether the catalog knows it."""
    t = Tables(spark, root)
    return req.model_demand(t.requests, t.subscribers, t.models)


def unsubscribes_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Unsubscribe requests per subscribed product relative to its subscriber count."""
    t = Tables(spark, root)
    return req.unsubscribes_by_model(t.requests, t.subscribers)


def approx_unique_submitters_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct submitting emails per UTC day."""
    return req.approx_unique_submitters_daily(Tables(spark, root).requests)


def approx_top_requested_models(spark: SparkSession, root: str) -> DataFrame:
    """The 20 product names most chosen in submissions, with their counts."""
    return req.top_requested_models(Tables(spark, root).requests, 20)


def quota_usage(spark: SparkSession, root: str) -> DataFrame:
    """Mails per UTC day against the daily limit, from the provider's receipts."""
    return dlv.quota_usage(Tables(spark, root).deliveries)


def quota_status(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """The report's quota line: mails used today and the time until the daily reset."""
    return dlv.quota_status(Tables(spark, root).deliveries, cal.quota_as_of)


def delivery_failures_by_error(spark: SparkSession, root: str) -> DataFrame:
    """Failed receipts per provider error, with users affected and time span."""
    return dlv.delivery_failures_by_error(Tables(spark, root).deliveries)


def request_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Every request's outcome when the whole request log is applied to subscribers in time order."""
    from firmwatch.operators.lifecycle import apply_request_batch

    t = Tables(spark, root)
    return apply_request_batch(t.requests, typed_subscribers(t.subscribers), typed_models(t.models)).outcomes


def confirmation_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Confirmation messages for the subscribers the request log creates when applied in time order."""
    from firmwatch.operators.lifecycle import apply_request_batch

    t = Tables(spark, root)
    return apply_request_batch(t.requests, typed_subscribers(t.subscribers), typed_models(t.models)).confirmations


def subscribers_after_requests(spark: SparkSession, root: str) -> DataFrame:
    """The subscriber table after the whole request log is applied in time order."""
    from firmwatch.operators.lifecycle import apply_request_batch

    t = Tables(spark, root)
    return apply_request_batch(t.requests, typed_subscribers(t.subscribers), typed_models(t.models)).subscribers


def spam_request_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Spam likelihood of every submission with an empty honeypot, learned from filled ones."""
    from firmwatch.operators.spam import score_submissions

    t = Tables(spark, root)
    return score_submissions(t.requests, t.models)


def ingest_logs(spark: SparkSession, root: str) -> DataFrame:
    """Load the request, fetch and receipt logs into tables kept by day; what each day got."""
    out = f"{checkpoint_dir(spark).rstrip('/')}/logs-{uuid.uuid4().hex}"
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [load_log(t, log, out) for log in LOG_KEYS])


def purge_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Write the request log and receipts without people who aren't subscribers; returns the purged requests."""
    t, out, version = Tables(spark, root), checkpoint_dir(spark), uuid.uuid4().hex
    publish(privacy.purge_receipts(t.deliveries, t.subscribers), out, "purged_deliveries", version)
    publish(privacy.purge_requests(t.requests, t.subscribers), out, "purged_requests", version)
    return read_version(spark, out, "purged_requests", version)

"""Web requests to the service: screening, rate limiting and subscriber changes.

Requests are logged with copies (same ``request_id``) and late rows, so every
job first keeps one row per ``request_id`` and orders by ``(ts, request_id)``
where order matters.  Subscriber changes are computed per email with
aggregates (first and last request) rather than by collecting an email's
requests, so a client flooding one address stays a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.clients import client_key
from firmwatch.functions.dates import utc_date, utc_floor
from firmwatch.functions.ordering import position_in_group
from firmwatch.functions.text import present
from firmwatch.operators.common import (
    SENTINEL_ID,
    SUBSCRIBER_COLUMNS,
    lookup_join,
    once_per,
    products_by_name,
    smallest_per,
)

RATE_LIMIT = 15
RATE_WINDOW_SECONDS = 60
INVALID_TOKEN = "invalid_or_expired"
# Whole-text email shape: non-space, non-@ characters, '@', then a dotted domain.
EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def requests_once(requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per request_id, optionally keeping only ``columns``."""
    return once_per(requests, "request_id", columns)


def verdict_column():
    return (
        F.when(present("honeypot"), F.lit("spam"))
        .when(~present("email") | ~present("selected_mobo"), F.lit("missing"))
        .when(~F.col("email").rlike(EMAIL_PATTERN), F.lit("invalid_email"))
        .otherwise(F.lit("ok"))
    )


def screen_submissions(requests: DataFrame) -> DataFrame:
    """Verdict per submit request: spam, missing, invalid_email or ok, first match wins.

    Columns: every request column plus verdict.
    """
    subs = requests_once(requests).where(F.col("action") == "submit")
    return subs.withColumn("verdict", verdict_column())


def accepted_submissions(requests: DataFrame) -> DataFrame:
    return screen_submissions(requests).where(F.col("verdict") == "ok")


def rate_limit(requests: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS, limit: int = RATE_LIMIT) -> DataFrame:
    """Flag requests beyond ``limit`` per client and epoch-aligned window.

    Columns: request_id, client, window_start, position, flagged.  A client's
    burst inside one window is numbered in millisecond slices so one address
    sending a large share of all traffic does not land in a single task.
    """
    keyed = requests_once(requests, ["ts", "ip"]).select(
        "request_id", "ts", client_key("ip").alias("client"), utc_floor("ts", window_seconds).alias("window_start")
    )
    ranked = position_in_group(
        keyed,
        ["client", "window_start"],
        [F.col("ts"), F.col("request_id")],
        F.floor(F.unix_micros("ts") / F.lit(1000)),
        "position",
    )
    return ranked.select("request_id", "client", "window_start", "position", (F.col("position") > limit).alias("flagged"))


def abusive_clients(requests: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS, limit: int = RATE_LIMIT) -> DataFrame:
    """Clients with a flagged request or a spam submission, with volumes and active period."""
    # Of a window's requests all but the first ``limit`` are flagged, so counts per window are enough.
    per_window = (
        requests_once(requests, ["ts", "ip", "action", "honeypot"])
        .groupBy(client_key("ip").alias("client"), utc_floor("ts", window_seconds).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if((F.col("action") == "submit") & present("honeypot")).alias("n_spam"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    per_client = per_window.groupBy("client").agg(
        F.sum("n").alias("requests"),
        F.sum(F.greatest(F.col("n") - limit, F.lit(0))).alias("flagged"),
        F.sum("n_spam").alias("spam"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    )
    return per_client.where((F.col("flagged") > 0) | (F.col("spam") > 0))


def stored_by_email(subscribers_typed: DataFrame) -> DataFrame:
    """One stored subscriber per email, the smallest id winning."""
    return smallest_per(subscribers_typed.where(F.col("email").isNotNull()), "email", "id", SUBSCRIBER_COLUMNS)


def apply_submissions(requests: DataFrame, subscribers_typed: DataFrame, models_typed: DataFrame) -> DataFrame:
    """Outcome per email of its accepted submissions.

    No stored subscriber: 'created' from the first request.  Verified: 'switched'
    to the last request's product and version (given date kept).  Unverified or
    null verified: 'ignored'.  Columns: email, id, outcome, mobo, previous_mobo,
    givenversion, givendate, first_ts.
    """
    ok = accepted_submissions(requests)
    per_email = ok.groupBy("email").agg(
        F.min(F.struct("ts", "request_id", "selected_mobo")).alias("_first"),
        F.max(F.struct("ts", "request_id", "selected_mobo")).alias("_last"),
    )
    stored = stored_by_email(subscribers_typed).select(
        "email",
        F.col("id").alias("_sid"),
        F.col("verified").alias("_sverified"),
        F.col("mobo").alias("_smobo"),
        F.col("givenversion").alias("_sversion"),
        F.col("givendate").alias("_sdate"),
    )
    products = products_by_name(models_typed, ["heldversion", "helddate"]).select("model", "heldversion", "helddate")
    chosen_mobo = F.when(F.col("_sid").isNull(), F.col("_first.selected_mobo")).when(
        F.col("_sverified") == F.lit(True), F.col("_last.selected_mobo")
    )
    staged = per_email.join(stored, "email", "left").withColumn("_chosen", chosen_mobo)
    staged = lookup_join(staged, products, "_chosen", "model", "left")
    created = F.col("_sid").isNull()
    switched = ~created & (F.col("_sverified") == F.lit(True))
    return staged.select(
        "email",
        F.col("_sid").alias("id"),
        F.when(created, F.lit("created")).when(switched, F.lit("switched")).otherwise(F.lit("ignored")).alias("outcome"),
        F.when(created | switched, F.col("_chosen")).otherwise(F.col("_smobo")).alias("mobo"),
        F.when(switched, F.col("_smobo")).alias("previous_mobo"),
        F.when(created | switched, F.col("heldversion")).otherwise(F.col("_sversion")).alias("givenversion"),
        F.when(created, F.col("helddate")).otherwise(F.col("_sdate")).alias("givendate"),
        F.col("_first.ts").alias("first_ts"),
    )


def apply_confirmations(requests: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Outcome per confirm request: 'verified' when the token is a stored id, else invalid.

    Columns: request_id, token, outcome.
    """
    confirms = requests_once(requests, ["action", "token"]).where(F.col("action") == "confirm").select("request_id", "token")
    ids = subscribers.select(F.col("id").alias("token"), F.lit(True).alias("_known"))
    return confirms.join(ids, "token", "left").select(
        "request_id",
        "token",
        F.when(F.col("_known"), F.lit("verified")).otherwise(F.lit(INVALID_TOKEN)).alias("outcome"),
    )


def confirm_subscribers(subscribers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next subscriber table: ``verified = true`` for every confirmed id (idempotent)."""
    hits = outcomes.where(F.col("outcome") == "verified").select(F.col("token").alias("id")).distinct().withColumn("_hit", F.lit(True))
    joined = subscribers.join(hits, "id", "left")
    return joined.select(
        *[F.when(F.col("_hit"), F.lit(True)).otherwise(F.col(c)).alias(c) if c == "verified" else F.col(c) for c in SUBSCRIBER_COLUMNS]
    )


def apply_unsubscribes(requests: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Outcome per unsubscribe request; the first request per held email deletes it.

    The sentinel row is never deleted.  Columns: request_id, email, outcome, deleted_ids.
    """
    unsubs = requests_once(requests, ["ts", "action", "email"]).where(F.col("action") == "unsubscribe").select("request_id", "ts", "email")
    held = (
        subscribers.where((F.col("id") != F.lit(SENTINEL_ID)) & F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("_held"))
    )
    firsts = (
        unsubs.where(present("email"))
        .groupBy("email")
        .agg(F.min(F.struct("ts", "request_id")).alias("_first"))
        .select("email", F.col("_first.request_id").alias("_first_id"))
    )
    joined = unsubs.join(firsts, "email", "left").join(held, "email", "left")
    deletes = (F.col("request_id") == F.col("_first_id")) & F.coalesce(F.col("_held") > 0, F.lit(False))
    return joined.select(
        "request_id",
        "email",
        F.when(~present("email"), F.lit("missing")).when(deletes, F.lit("deleted")).otherwise(F.lit("not_found")).alias("outcome"),
        F.when(present("email") & deletes, F.col("_held")).otherwise(F.lit(0)).cast("long").alias("deleted_ids"),
    )


def remove_unsubscribed(subscribers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next subscriber table without the deleted rows; the sentinel always stays."""
    gone = outcomes.where(F.col("outcome") == "deleted").select("email").distinct()
    keep_sentinel = subscribers.where(F.col("id") == F.lit(SENTINEL_ID))
    others = subscribers.where(F.col("id") != F.lit(SENTINEL_ID)).join(gone, "email", "left_anti")
    return others.unionByName(keep_sentinel)


def request_funnel_daily(requests: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per UTC day: submissions, accepted ones, confirmations and unsubscribes, and matches."""
    once = requests_once(requests, ["ts", "action", "email", "selected_mobo", "honeypot", "token"]).withColumn(
        "_verdict", F.when(F.col("action") == "submit", verdict_column())
    )
    once = once.withColumn("day", utc_date("ts"))
    totals = once.groupBy("day").agg(
        F.count_if(F.col("action") == "submit").alias("submits"),
        F.count_if(F.coalesce(F.col("_verdict") == "ok", F.lit(False))).alias("submits_ok"),
        F.count_if(F.col("action") == "confirm").alias("confirms"),
        F.count_if(F.col("action") == "unsubscribe").alias("unsubscribes"),
    )

    def known(action: str, key: str, stored: str) -> DataFrame:
        """Matching requests per day; counted per key first, so that a common key is one row in the join."""
        asked = once.where((F.col("action") == action) & F.col(key).isNotNull()).groupBy("day", key).agg(F.count("*").alias("_n"))
        held = subscribers.where(F.col(stored).isNotNull()).select(F.col(stored).alias(key)).distinct()
        return asked.join(held, key, "left_semi").groupBy("day").agg(F.sum("_n").alias(f"{action}_known"))

    joined = totals.join(known("confirm", "token", "id"), "day", "left").join(known("unsubscribe", "email", "email"), "day", "left")
    return joined.select(
        "day",
        "submits",
        "submits_ok",
        "confirms",
        F.coalesce("confirm_known", F.lit(0)).cast("long").alias("confirms_known"),
        "unsubscribes",
        F.coalesce("unsubscribe_known", F.lit(0)).cast("long").alias("unsubscribes_known"),
    )


def model_demand(requests: DataFrame, subscribers: DataFrame, models: DataFrame) -> DataFrame:
    """Per requested product name: accepted submissions, distinct requesters, subscribers, known."""
    ok = accepted_submissions(requests)
    per_email = ok.groupBy("selected_mobo", "email").agg(F.count(F.lit(1)).alias("_n"))
    demand = per_email.groupBy(F.col("selected_mobo").alias("mobo")).agg(
        F.sum("_n").cast("long").alias("requests"), F.count(F.lit(1)).alias("requesters")
    )
    subs = subscribers.where(F.col("mobo").isNotNull()).groupBy("mobo").agg(F.count(F.lit(1)).alias("subscribers"))
    names = models.select(F.col("model").alias("mobo")).distinct().withColumn("known", F.lit(True))
    return (
        demand.join(subs, "mobo", "left")
        .join(names, "mobo", "left")
        .select(
            "mobo",
            "requests",
            "requesters",
            F.coalesce(F.col("subscribers"), F.lit(0)).cast("long").alias("subscribers"),
            F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        )
    )


def unsubscribes_by_model(requests: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Unsubscribe requests per subscribed product relative to its subscriber count.

    Requests are counted per email and subscribers per (email, mobo) before the
    join, so no request-subscriber pairs are materialised.
    """
    per_email = (
        requests_once(requests, ["action", "email"])
        .where((F.col("action") == "unsubscribe") & F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("_req"))
    )
    valid = subscribers.where(F.col("mobo").isNotNull() & (F.col("mobo") != F.lit("dummy")))
    holders = valid.where(F.col("email").isNotNull()).groupBy("email", "mobo").agg(F.count(F.lit(1)).alias("_holders"))
    per_mobo = (
        per_email.join(holders, "email")
        .groupBy("mobo")
        .agg(F.sum(F.col("_req") * F.col("_holders")).cast("long").alias("requests"))
    )
    counts = valid.groupBy("mobo").agg(F.count(F.lit(1)).alias("subscribers"))
    return per_mobo.join(counts, "mobo").select(
        "mobo", "requests", "subscribers", (F.col("requests").cast("double") / F.col("subscribers").cast("double")).alias("rate")
    )


def approx_unique_submitters_daily(requests: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct submitting emails per UTC day (no exact dedupe needed)."""
    subs = requests.where((F.col("action") == "submit") & present("email"))
    return subs.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("email", rsd).cast("double").alias("approx_submitters")
    )


def top_requested_models(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested product names in submissions with their counts.

    Counting is a partial aggregate after removing logged copies; the top-k is a
    distributed take-ordered bounded by ``k``.  Ties break on the name.
    """
    named = (
        requests.where((F.col("action") == "submit") & present("selected_mobo"))
        .select("request_id", "selected_mobo")
        .distinct()
    )
    counts = named.groupBy(F.col("selected_mobo").alias("mobo")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("mobo").asc()).limit(k).select(
        "mobo", F.col("_n").cast("double").alias("approx_count")
    )

"""Subscriber classification and notification planning.

Every subscriber resolves to the catalog row named by ``mobo`` (smallest id per
name) and gets one status, first match wins:

``sentinel``  the placeholder row ``id = 'dummy'``;
``orphan``    no such product (null ``mobo`` included);
``expired``   ``verified`` is false and the signup day's UTC midnight lies
              before ``as_of`` minus the confirmation window;
``due``       the product has a held date and the subscriber's given date is
              null or earlier;
``current``   otherwise.

The daily cap is sequential in the service (donators first, then by id, stop
after ``cap`` successful sends).  Here it is a cutoff: the ``cap``-th successful
send's position is found with a bounded top-k, and every subscriber at or
before it is reached.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.dates import day, epoch_micros, on_utc_day, to_date_value, utc_midnight
from firmwatch.functions.ordering import with_position
from firmwatch.functions.text import uri_component
from firmwatch.operators.common import SENTINEL_ID, SUBSCRIBER_COLUMNS, lookup_join, once_per, products_by_name

DEFAULT_CAP = 160
DEFAULT_TTL_HOURS = 50
ORPHAN_ERROR = "Motherboard not found"
# Public address of the alert service.
SITE_BASE_URL = "https://alerts.example/"
UNSUBSCRIBE_BASE_URL = SITE_BASE_URL + "unsubscribe"


def expiry_cutoff(as_of: str | datetime, ttl_hours: int = DEFAULT_TTL_HOURS) -> Column:
    """Instant before which an unverified signup day's midnight has expired."""
    return F.timestamp_micros(F.lit(epoch_micros(as_of) - ttl_hours * 3_600_000_000))


def is_expired(as_of, ttl_hours: int = DEFAULT_TTL_HOURS) -> Column:
    return (F.col("verified") == F.lit(False)) & F.coalesce(
        utc_midnight("signupdate") < expiry_cutoff(as_of, ttl_hours), F.lit(False)
    )


def expired_unverified(subscribers_typed: DataFrame, as_of, ttl_hours: int = DEFAULT_TTL_HOURS) -> DataFrame:
    """Unverified subscribers whose confirmation window has passed.  Columns: id, email, signupdate."""
    return subscribers_typed.where(is_expired(as_of, ttl_hours)).select("id", "email", "signupdate")


def with_products(subscribers_typed: DataFrame, models_typed: DataFrame, salt: int | None = None) -> DataFrame:
    """Subscribers left-joined to their product (prefixed ``p_``).

    The catalog side has one row per name; see ``lookup_join`` for the subscribers
    of one very popular product, and for ``salt``.
    """
    products = products_by_name(models_typed, ["heldversion", "helddate", "socket", "maker", "biospage"]).select(
        F.col("model").alias("_pmodel"),
        F.col("id").alias("product_id"),
        F.col("heldversion").alias("p_heldversion"),
        F.col("helddate").alias("p_helddate"),
        F.col("socket").alias("p_socket"),
        F.col("maker").alias("p_maker"),
        F.col("biospage").alias("p_biospage"),
    )
    return lookup_join(subscribers_typed, products, "mobo", "_pmodel", "left", salt).drop("_pmodel")


def status_column(as_of, ttl_hours: int = DEFAULT_TTL_HOURS) -> Column:
    due = F.col("p_helddate").isNotNull() & (F.col("givendate").isNull() | (F.col("givendate") < F.col("p_helddate")))
    return (
        F.when(F.col("id") == F.lit(SENTINEL_ID), F.lit("sentinel"))
        .when(F.col("product_id").isNull(), F.lit("orphan"))
        .when(is_expired(as_of, ttl_hours), F.lit("expired"))
        .when(due, F.lit("due"))
        .otherwise(F.lit("current"))
    )


def classify_subscribers_full(
    subscribers_typed: DataFrame, models_typed: DataFrame, as_of, ttl_hours: int = DEFAULT_TTL_HOURS, salt: int | None = None
) -> DataFrame:
    """Every subscriber column plus status and the product's fields."""
    return with_products(subscribers_typed, models_typed, salt).withColumn("status", status_column(as_of, ttl_hours))


def classify_subscribers(subscribers_typed: DataFrame, models_typed: DataFrame, as_of, ttl_hours: int = DEFAULT_TTL_HOURS) -> DataFrame:
    """Columns: id, mobo, status, product_id."""
    return classify_subscribers_full(subscribers_typed, models_typed, as_of, ttl_hours).select(
        "id", "mobo", "status", "product_id"
    )


def due_alerts(
    subscribers_typed: DataFrame, models_typed: DataFrame, changes: DataFrame, as_of, ttl_hours: int = DEFAULT_TTL_HOURS
) -> DataFrame:
    """Due subscribers against a catalog that observed releases have been applied to.

    ``changes`` holds id and observed_at of each product that rose.
    Columns: id, mobo, version, release_date, observed_at (null if the product did not rise).
    """
    classified = classify_subscribers_full(subscribers_typed, models_typed, as_of, ttl_hours)
    due = classified.where(F.col("status") == "due").select("id", "mobo", "product_id", "p_heldversion", "p_helddate")
    seen = changes.select(F.col("id").alias("_product"), "observed_at")
    return lookup_join(due, seen, "product_id", "_product", "left").select(
        "id", "mobo", F.col("p_heldversion").alias("version"), F.col("p_helddate").alias("release_date"), "observed_at"
    )


def orphan_subscribers(subscribers: DataFrame, models: DataFrame) -> DataFrame:
    """Non-sentinel subscribers whose product name is not in the catalog.  Columns: id, mobo, error."""
    names = models.select("model").distinct()
    subs = subscribers.where(F.col("id") != F.lit(SENTINEL_ID)).select("id", "mobo")
    return lookup_join(subs, names, "mobo", "model", "left").where(F.col("model").isNull()).select("id", "mobo", F.lit(ORPHAN_ERROR).alias("error"))


def update_receipts(deliveries: DataFrame, on_day: date | str) -> DataFrame:
    """Per user, whether the day's update receipts hold a success and a failure."""
    return (
        once_per(deliveries, "message_id", ["user_id", "ts", "kind", "ok"])
        .where((F.col("kind") == "update") & on_utc_day("ts", on_day))
        .groupBy("user_id")
        .agg(
            F.max(F.coalesce(F.col("ok") == F.lit(True), F.lit(False)).cast("int")).alias("_any_ok"),
            F.max(F.coalesce(F.col("ok") == F.lit(False), F.lit(False)).cast("int")).alias("_any_failed"),
        )
    )


def send_order() -> list[Column]:
    """Donators first (null as false), then id."""
    return [(~F.coalesce(F.col("donator"), F.lit(False))).asc(), F.col("id").asc()]


def reach_cutoff(plan: DataFrame, counted: Column, cap: int) -> DataFrame:
    """Mark ``reached``: fewer than ``cap`` counted rows precede the row by ``position``.

    The ``cap`` smallest counted positions come from a distributed top-k
    (bounded by ``cap``); their maximum and count form a one-row table.
    """
    top = plan.where(counted).select("position").orderBy("position").limit(cap)
    cut = top.agg(F.max("position").alias("_cut"), F.count(F.lit(1)).alias("_taken"))
    return plan.crossJoin(F.broadcast(cut)).withColumn(
        "reached", (F.col("_taken") < F.lit(cap)) | F.coalesce(F.col("position") <= F.col("_cut"), F.lit(False))
    ).drop("_cut", "_taken")


def plan_notifications(
    classified: DataFrame, deliveries: DataFrame | None, on_day: date | str, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Apply the daily cap.  ``classified`` is ``classify_subscribers_full`` output.

    A due subscriber's send failed when the day's update receipts hold a failure and
    no success; all other due subscribers count as sent.  Columns: every input
    column plus position, failed, reached.
    """
    subs = classified.where(F.col("id") != F.lit(SENTINEL_ID))
    if deliveries is not None:
        # Few receipts are of one day: they are looked up in a hash table, so that the subscribers needn't be sorted.
        receipts = update_receipts(deliveries, on_day).withColumnRenamed("user_id", "id").hint("shuffle_hash")
        subs = subs.join(receipts, "id", "left")
        failed = (
            (F.col("status") == "due")
            & (F.coalesce(F.col("_any_failed"), F.lit(0)) == 1)
            & (F.coalesce(F.col("_any_ok"), F.lit(0)) == 0)
        )
        subs = subs.withColumn("failed", failed).drop("_any_ok", "_any_failed")
    else:
        subs = subs.withColumn("failed", F.lit(False))
    placed = with_position(subs, send_order(), "position")
    return reach_cutoff(placed, (F.col("status") == "due") & ~F.col("failed"), cap)


def advance_subscribers(
    subscribers_typed: DataFrame,
    plan: DataFrame,
    deliveries: DataFrame,
    on_day: date | str,
    contact_day: date | str | None = None,
) -> DataFrame:
    """Move each successfully alerted subscriber's high-water mark to the product's release.

    Advanced: reached, due, and holding a successful update receipt on ``on_day``.
    Their ``lastcontacted`` becomes ``contact_day`` (the next day by default).
    """
    contact = to_date_value(contact_day) if contact_day else to_date_value(on_day) + timedelta(days=1)
    receipts = update_receipts(deliveries, on_day).where(F.col("_any_ok") == 1).select(F.col("user_id").alias("id"))
    advanced = (
        plan.where(F.col("reached") & (F.col("status") == "due"))
        .join(receipts, "id", "left_semi")
        .select("id", F.col("p_heldversion").alias("_v"), F.col("p_helddate").alias("_d"), F.lit(True).alias("_adv"))
    )
    return apply_advance(subscribers_typed, advanced, contact)


def apply_advance(subscribers_typed: DataFrame, advanced: DataFrame, contact: date) -> DataFrame:
    joined = subscribers_typed.join(advanced, "id", "left")
    hit = F.coalesce(F.col("_adv"), F.lit(False))
    overrides = {
        "lastcontacted": day(contact),
        "givenversion": F.col("_v"),
        "givendate": F.col("_d"),
    }
    return joined.select(
        *[F.when(hit, overrides[c]).otherwise(F.col(c)).alias(c) if c in overrides else F.col(c) for c in SUBSCRIBER_COLUMNS]
    )


def build_outbox(plan: DataFrame, unsubscribe_base: str = UNSUBSCRIBE_BASE_URL) -> DataFrame:
    """One update message per reached due subscriber; nothing is sent.

    Columns: user_id, kind, recipient, mobo, version, action_url, unsubscribe_url, donator.
    """
    recipients = plan.where(F.col("reached") & (F.col("status") == "due"))
    return recipients.select(
        F.col("id").alias("user_id"),
        F.lit("update").alias("kind"),
        F.col("email").alias("recipient"),
        "mobo",
        F.col("p_heldversion").alias("version"),
        F.col("p_biospage").alias("action_url"),
        F.concat(F.lit(unsubscribe_base + "?email="), uri_component("email")).alias("unsubscribe_url"),
        F.coalesce(F.col("donator"), F.lit(False)).alias("donator"),
    )


def lookup_subscribers(identifiers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Resolve identifiers: one containing '@' matches email exactly, any other matches id.

    Two equi-joins and a union, rather than one join on an OR condition, which
    would be a nested loop.  Columns: identifier, id, email, mobo, verified.
    """
    ids = identifiers.where(~F.col("identifier").contains("@"))
    emails = identifiers.where(F.col("identifier").contains("@"))
    subs = subscribers.select("id", "email", "mobo", "verified")
    by_id = ids.join(subs, ids["identifier"] == subs["id"]).select("identifier", "id", "email", "mobo", "verified")
    by_email = emails.join(subs, emails["identifier"] == subs["email"]).select("identifier", "id", "email", "mobo", "verified")
    return by_id.unionByName(by_email)


def duplicate_emails(subscribers: DataFrame) -> DataFrame:
    """Emails held by two or more ids.  Columns: email, n, ids (sorted).

    The ids are only gathered for emails already known to repeat.
    """
    counts = subscribers.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where(F.col("n") >= 2)
    held = subscribers.join(repeated.select("email"), "email", "left_semi")
    return held.groupBy("email").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))


def force_realert(subscribers: DataFrame, version: str = "1.0.0", given: str = "2000/1/14") -> DataFrame:
    """Admin reset of the most subscribed product's subscribers so they are alerted again.

    The product is the non-sentinel name with most rows (ties: smallest name),
    found with a partial aggregate; this one row is broadcast, and ``matched``
    tells which subscribers were reset.
    """
    counts = (
        subscribers.where(F.col("mobo").isNotNull() & (F.col("mobo") != F.lit("dummy")))
        .groupBy("mobo")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    target = counts.orderBy(F.col("_n").desc(), F.col("mobo").asc()).limit(1).select(F.col("mobo").alias("_target"))
    marked = subscribers.join(F.broadcast(target), F.col("mobo") == F.col("_target"), "left")
    matched = F.col("_target").isNotNull()
    reset = {"givenversion": F.lit(version), "givendate": F.lit(given)}
    return marked.select(
        *[F.when(matched, reset[c]).otherwise(F.col(c)).alias(c) if c in reset else c for c in subscribers.columns], matched.alias("matched")
    )


def build_confirmation_outbox(created: DataFrame, base_url: str = SITE_BASE_URL) -> DataFrame:
    """One confirmation message per created subscriber (columns as ``build_outbox``).

    ``created`` holds user_id, email and mobo; the action link is ``confirm/<id>``.
    """
    return created.select(
        "user_id",
        F.lit("confirm").alias("kind"),
        F.col("email").alias("recipient"),
        "mobo",
        F.lit(None).cast("string").alias("version"),
        F.concat(F.lit(base_url + "confirm/"), F.col("user_id")).alias("action_url"),
        F.concat(F.lit(base_url + "unsubscribe?email="), uri_component("email")).alias("unsubscribe_url"),
        F.lit(False).alias("donator"),
    )

"""Applying a batch of web requests to subscribers in time order.

Per email the service is a state machine: absent -> unverified (submit) ->
verified (confirm with the subscriber's id as token) -> absent (unsubscribe).
A submit while unverified is ignored; a submit while verified switches the
product.  The requests of one email must be folded in ``(ts, request_id)``
order, but no email's requests are ever collected into one place.  Instead:

1. Every accepted submit and every unsubscribe gets the number of unsubscribes
   before it for its email (a running count split into hour, then millisecond
   slices, so one email with a huge share of the requests is spread out).
   That number is the *segment*: segment 0 starts from the stored row, every
   later segment starts absent.
2. Per (email, segment) aggregates give the creating submit (first submit of a
   segment that starts absent), the id (stored, or minted from the email and
   the creating submit's time), and the segment's end (its unsubscribe).
3. Confirm tokens are matched to these ids by an equi-join; a confirm counts
   when it falls inside the id's lifetime.  The first counting confirm is the
   verification time.
4. Every request's outcome and the final row per email follow from comparing
   its time with those per-segment times.

The sentinel row is never deleted, and it stands for an email only if no other
id holds it.  Other emails held by two ids use the smallest id; an unsubscribe
removes every id holding the email.  Stored emails and ids that no request names
take no part in the fold.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.dates import utc_date
from firmwatch.functions.ordering import position_in_group
from firmwatch.functions.text import present
from firmwatch.operators.common import SENTINEL_ID, SUBSCRIBER_COLUMNS, lookup_join, products_by_name, smallest_per
from firmwatch.operators.requests import INVALID_TOKEN, requests_once, verdict_column
from firmwatch.operators.subscribers import build_confirmation_outbox
from firmwatch.sources.store import saved

_KEY = ["ts", "request_id"]


class BatchResult(NamedTuple):
    outcomes: DataFrame  # request_id, action, email, token, outcome, subscriber_id
    subscribers: DataFrame  # next subscriber table (typed dates)
    confirmations: DataFrame  # outbox rows for created subscribers


def _at(ts: str = "ts", rid: str = "request_id") -> Column:
    return F.struct(F.col(ts).alias("ts"), F.col(rid).alias("request_id"))


def minted_id(email: Column, created: Column) -> Column:
    """'user_' + base-36 milliseconds of the creating request + a suffix from the email."""
    millis = F.unix_millis(created)
    return F.concat(F.lit("user_"), F.lower(F.conv(millis.cast("string"), 10, 36)), F.substring(F.sha2(email, 256), 1, 8))


def apply_request_batch(requests: DataFrame, subscribers_typed: DataFrame, models_typed: DataFrame) -> BatchResult:
    # Every branch below reads the requests, so the copies are removed once.
    once = saved(requests_once(requests, ["ts", "action", "email", "selected_mobo", "honeypot", "token"]).withColumn(
        "verdict", F.when(F.col("action") == "submit", verdict_column())
    ).drop("honeypot"))
    submits = once.where(F.col("verdict") == "ok").select(*_KEY, "email", "selected_mobo", F.lit(0).alias("_u"))
    # The sentinel cannot be deleted, so an unsubscribe for its email alone changes nothing.  At most one row.
    sentinel = subscribers_typed.where(F.col("email").isNotNull()).join(
        F.broadcast(subscribers_typed.where(F.col("id") == F.lit(SENTINEL_ID)).select("email")), "email", "left_semi"
    )
    kept = sentinel.groupBy("email").agg(F.count_distinct("id").alias("_ids")).where("_ids = 1").select("email")
    asked = once.where((F.col("action") == "unsubscribe") & present("email"))
    unsubs = asked.join(F.broadcast(kept), "email", "left_anti").select(
        *_KEY, "email", F.lit(None).cast("string").alias("selected_mobo"), F.lit(1).alias("_u")
    )
    refused = asked.join(F.broadcast(kept), "email", "left_semi").select(
        "request_id", "action", "email", F.lit(None).cast("string").alias("token"), F.lit("not_found").alias("outcome"),
        F.lit(SENTINEL_ID).alias("subscriber_id"),
    )
    events = submits.unionByName(unsubs)
    slices = [F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)), F.floor(F.unix_micros("ts") / F.lit(1000))]
    # Most emails never unsubscribe: all their events are in segment 0 and needn't be counted.
    leavers = unsubs.select(F.col("email").alias("_leaver")).distinct()
    events = saved(lookup_join(events, leavers, "email", "_leaver", "left"))
    leaving = events.where(F.col("_leaver").isNotNull()).drop("_leaver")
    counted = position_in_group(leaving, ["email"], [F.col("ts"), F.col("request_id")], slices, "_unsubs", F.col("_u"))
    staying = events.where(F.col("_leaver").isNull()).drop("_leaver").withColumn("_unsubs", F.lit(0).cast("long"))
    # An unsubscribe ends its own segment, so it belongs to the segment before its own count.
    # The numbered events feed several branches below, so they are materialised once.
    events = saved(counted.unionByName(staying).withColumn("seg", F.col("_unsubs") - F.col("_u")))

    confirms = once.where(F.col("action") == "confirm").select(*_KEY, "token")
    people = subscribers_typed.where(F.col("email").isNotNull() & (F.col("id") != F.lit(SENTINEL_ID)))
    alone = sentinel.join(F.broadcast(kept), "email", "left_semi").select(*people.columns)
    stored = smallest_per(people.unionByName(alone), "email", "id", SUBSCRIBER_COLUMNS).select(
        "email", F.col("id").alias("_sid"), F.col("verified").alias("_sverified")
    )
    per_seg = events.groupBy("email", "seg").agg(
        F.min(F.when(F.col("_u") == 0, _at())).alias("_first_submit"),
        F.min(F.when(F.col("_u") == 1, _at())).alias("_end"),
    )
    # A stored id that is confirmed needs a segment 0, even if its email has no other requests.
    confirmed = stored.join(confirms.select(F.col("token").alias("_sid")), "_sid", "left_semi")
    segs = per_seg.join(confirmed.select("email", F.lit(0).alias("seg")), ["email", "seg"], "full").join(stored, "email", "left")
    starts_present = (F.col("seg") == 0) & F.col("_sid").isNotNull()
    created = F.when(~starts_present, F.col("_first_submit"))
    segs = saved(segs.select(
        "email",
        "seg",
        "_end",
        starts_present.alias("_stored"),
        created.alias("_created"),
        F.when(starts_present, F.col("_sid")).otherwise(
            F.when(created.isNotNull(), minted_id(F.col("email"), created["ts"]))
        ).alias("sub_id"),
        F.when(starts_present, F.coalesce(F.col("_sverified"), F.lit(False))).otherwise(F.lit(False)).alias("_verified0"),
    ))

    lifetimes = segs.where(F.col("sub_id").isNotNull()).select(
        F.col("sub_id").alias("token"), "email", "seg", "_created", "_end", "_stored"
    )
    matched = confirms.join(lifetimes, "token", "left")
    alive = (
        F.col("email").isNotNull()
        & (F.col("_stored") | (_at() > F.col("_created")))
        & (F.col("_end").isNull() | (_at() < F.col("_end")))
    )
    confirm_out = saved(matched.select(
        "request_id", F.lit("confirm").alias("action"), F.col("email"), "token",
        F.when(alive, F.lit("verified")).otherwise(F.lit(INVALID_TOKEN)).alias("outcome"),
        F.when(alive, F.col("token")).alias("subscriber_id"),
        F.when(alive, F.col("seg")).alias("_seg"),
        F.when(alive, _at()).alias("_at"),
    ))
    verified_at = confirm_out.where(F.col("_at").isNotNull()).groupBy(F.col("email"), F.col("_seg").alias("seg")).agg(
        F.min("_at").alias("_verified_at")
    )
    segs = saved(segs.join(verified_at, ["email", "seg"], "left"))

    timed = events.join(segs, ["email", "seg"])
    now = _at()
    present_now = F.col("_stored") | (F.col("_created").isNotNull() & (F.col("_created") <= now))
    verified_now = F.col("_verified0") | (F.col("_verified_at").isNotNull() & (F.col("_verified_at") < now))
    is_sentinel = F.coalesce(F.col("sub_id") == F.lit(SENTINEL_ID), F.lit(False))
    submit_outcome = (
        F.when(F.col("_created").isNotNull() & (F.col("_created") == now), F.lit("created"))
        .when(present_now & verified_now, F.lit("switched"))
        .otherwise(F.lit("ignored"))
    )
    unsub_outcome = F.when(present_now & ~is_sentinel, F.lit("deleted")).otherwise(F.lit("not_found"))
    event_out = timed.select(
        "request_id",
        F.when(F.col("_u") == 1, F.lit("unsubscribe")).otherwise(F.lit("submit")).alias("action"),
        "email",
        F.lit(None).cast("string").alias("token"),
        F.when(F.col("_u") == 1, unsub_outcome).otherwise(submit_outcome).alias("outcome"),
        F.when(present_now, F.col("sub_id")).alias("subscriber_id"),
        "seg",
        "selected_mobo",
        F.col("ts"),
    )
    rejected = once.where(
        ((F.col("action") == "submit") & (F.col("verdict") != "ok"))
        | ((F.col("action") == "unsubscribe") & ~present("email"))
        | ~F.col("action").isin("submit", "confirm", "unsubscribe")
    ).select(
        "request_id",
        "action",
        "email",
        "token",
        F.when(F.col("action") == "submit", F.col("verdict")).when(F.col("action") == "unsubscribe", F.lit("missing"))
        .otherwise(F.lit("unknown_action")).alias("outcome"),
        F.lit(None).cast("string").alias("subscriber_id"),
    )
    outcomes = (
        event_out.select("request_id", "action", "email", "token", "outcome", "subscriber_id")
        .unionByName(confirm_out.select("request_id", "action", "email", "token", "outcome", "subscriber_id"))
        .unionByName(rejected)
        .unionByName(refused)
    )

    # Final rows.  Untouched emails keep their rows; a stored email whose first segment ended with a
    # delete loses every id (the sentinel excepted); the last segment decides the surviving row.
    touched = segs.select("email").distinct()
    deleted = segs.where(F.col("_stored") & F.col("_end").isNotNull()).select("email").distinct()
    last_seg = segs.groupBy("email").agg(F.max("seg").alias("seg"))
    final = segs.join(last_seg, ["email", "seg"])
    changes = (
        event_out.where(F.col("outcome").isin("created", "switched"))
        .groupBy("email", "seg")
        .agg(
            F.max(F.struct("ts", "request_id", "selected_mobo")).alias("_last_change"),
            F.min(F.when(F.col("outcome") == "created", F.col("selected_mobo"))).alias("_created_mobo"),
        )
    )
    products = products_by_name(models_typed, ["heldversion", "helddate"]).select(
        F.col("model").alias("_pm"), F.col("heldversion").alias("_pv"), F.col("helddate").alias("_pd")
    )
    final = (
        final.join(changes, ["email", "seg"], "left")
        .join(products, F.col("_last_change.selected_mobo") == F.col("_pm"), "left")
        .drop("_pm", "_pd")
        .join(
            products.select(F.col("_pm").alias("_cm"), F.col("_pd").alias("_created_date")),
            F.col("_created_mobo") == F.col("_cm"),
            "left",
        )
    )
    current = subscribers_typed
    untouched = current.join(touched, "email", "left_anti")
    survivors = current.join(touched, "email", "left_semi").join(deleted, "email", "left_anti")
    sentinel_kept = current.where(F.col("id") == F.lit(SENTINEL_ID)).join(deleted, "email", "left_semi")
    updates = final.where(F.col("_stored") & F.col("_end").isNull()).select(
        F.col("sub_id").alias("id"),
        F.col("_last_change.selected_mobo").alias("_new_mobo"),
        F.col("_pv").alias("_new_version"),
        F.col("_verified_at").isNotNull().alias("_confirmed"),
    )
    changed = F.col("_new_mobo").isNotNull()
    survivors = survivors.join(updates, "id", "left").select(
        "id",
        "email",
        F.when(changed, F.col("_new_mobo")).otherwise(F.col("mobo")).alias("mobo"),
        F.when(changed, F.col("_new_version")).otherwise(F.col("givenversion")).alias("givenversion"),
        "givendate",
        "lastcontacted",
        F.when(F.coalesce(F.col("_confirmed"), F.lit(False)), F.lit(True)).otherwise(F.col("verified")).alias("verified"),
        "signupdate",
        "donator",
    )
    new_rows = final.where(F.col("_created").isNotNull() & F.col("_end").isNull()).select(
        F.col("sub_id").alias("id"),
        "email",
        F.col("_last_change.selected_mobo").alias("mobo"),
        F.col("_pv").alias("givenversion"),
        F.col("_created_date").alias("givendate"),
        F.lit(None).cast("date").alias("lastcontacted"),
        F.col("_verified_at").isNotNull().alias("verified"),
        utc_date(F.col("_created.ts")).alias("signupdate"),
        F.lit(False).alias("donator"),
    )
    nxt = (
        untouched.select(*SUBSCRIBER_COLUMNS)
        .unionByName(survivors.select(*SUBSCRIBER_COLUMNS))
        .unionByName(sentinel_kept.select(*SUBSCRIBER_COLUMNS))
        .unionByName(new_rows.select(*SUBSCRIBER_COLUMNS))
    )
    confirmations = build_confirmation_outbox(
        event_out.where(F.col("outcome") == "created").select(
            F.col("subscriber_id").alias("user_id"), "email", F.col("selected_mobo").alias("mobo")
        )
    )
    return BatchResult(outcomes, nxt, confirmations)

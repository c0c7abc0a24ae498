"""Streaming subscriber state machine fed by the request stream.

Per email a subscriber goes from absent to unverified (submit), to verified
(confirm) and back to absent (unsubscribe, or no confirmation in time).  Spark
keeps each email's subscribers as keyed state, together with the requests that a
late one could still precede.  Calling Python for a key takes much longer than
applying a request, so the emails are dealt into buckets that share a key.  Every micro-batch applies these requests to the
settled subscribers in ``(ts, request_id)`` order, expiry included, and writes an
email's subscribers when they differ from what was written before.  Once the
watermark has passed a request it is settled for good.  The result therefore
doesn't depend on order of arrival or batch boundaries, as long as requests are
no later than ``lateness``.

A timer in event time removes a subscriber at the moment the confirmation window
ends, whether or not another request for that email arrives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from firmwatch.functions.dates import utc_midnight
from firmwatch.functions.text import present
from firmwatch.operators.common import SENTINEL_ID, SUBSCRIBER_COLUMNS, lookup_join, products_by_name
from firmwatch.operators.lifecycle import minted_id
from firmwatch.operators.requests import verdict_column
from firmwatch.operators.state_machine import Event, apply_event
from firmwatch.operators.subscribers import is_expired
from firmwatch.streaming.operators import REQUEST_LATENESS
from firmwatch.streaming.runner import current_result, start_update_stream

#: A micro-batch writes the emails whose subscribers changed, with all subscribers each has then.
CHANGES = T.StructType([T.StructField("email", T.StringType()), T.StructField("held", T.StringType())])
_HELD = "array<struct<id:string,mobo:string,givendate:string,verified:boolean,signupdate:bigint>>"
_EVENT = ("at", "request_id", "action", "email", "selected_mobo", "token")
_HOUR = 3_600_000_000
#: Keys of the state.  Ten million emails make some thousands a bucket, which are a megabyte or so.
BUCKETS = 2048


def _route(email: Column) -> Column:
    """The email's place in the state.  An id minted for an email ends in it, so a confirmation finds it by its token."""
    return F.substring(F.sha2(email, 256), 1, 8)


def _unexpired(held: list[dict], now: int, ttl: int) -> list[dict]:
    """Without subscribers who left their signup unconfirmed; an unknown state never expires."""
    return [s for s in held if (end := _end(s, ttl)) is None or end >= now]


def _end(subscriber: dict, ttl: int) -> int | None:
    """When a subscriber's confirmation window ends, if it can."""
    if subscriber["verified"] is not False or subscriber["signupdate"] is None or subscriber["id"] == SENTINEL_ID:
        return None
    return subscriber["signupdate"] + ttl


def apply_request(held: list[dict], request: list, ttl: int) -> list[dict]:
    """The subscribers after one request and the time until it.

    The chosen product's name stands for its version and date, which are looked up when the result is read.
    """
    at, _, action, email, mobo, token = request
    return apply_event(_unexpired(held, at, ttl), Event(action, email, token, mobo, mobo, mobo, at - at % (24 * _HOUR)))


def _by_email(held: list[dict], emails: set[str]) -> dict[str, str]:
    found: dict[str, list[dict]] = {email: [] for email in emails}
    for s in sorted(held, key=lambda s: s["id"]):
        found.setdefault(s["email"], []).append({k: v for k, v in s.items() if k != "email"})
    return {email: json.dumps(own) for email, own in found.items()}


def _fold(ttl: int):
    """The state function: settled subscribers and waiting requests of each email in a bucket."""

    def view(held: list[dict], waiting: list[list]) -> list[dict]:
        for request in waiting:
            held = apply_request(held, request, ttl)
        return held

    def advance(known: dict, arrived: dict[int, list], passed: int) -> tuple[dict | None, list[tuple[str, str]]]:
        """One email's state after requests or time have come in, and its subscribers if they changed.

        ``due`` is the millisecond at which time alone will change the state.
        """
        held, waiting = known["held"], known["waiting"]
        emails = {s["email"] for s in held} | {r[3] for r in waiting if r[3]} | {r[3] for r in arrived.values() if r[3]}
        before = _by_email(view(held, waiting), emails)

        requests = sorted((arrived | {r[1]: r for r in waiting}).values(), key=lambda r: (r[0], r[1]))
        settled = [r for r in requests if r[0] < passed]
        waiting = requests[len(settled) :]
        held = _unexpired(view(held, settled), passed, ttl)
        now = view(held, waiting)
        changed = [(email, own) for email, own in _by_email(now, emails).items() if own != before[email]]
        if not (waiting or now or known["remember"]):
            return None, changed
        moments = [m for m in [*(_end(s, ttl) for s in now), *(r[0] for r in waiting[-1:])] if m is not None and m >= passed]
        due = min(moments) // 1000 + 1 if moments else None
        return {"held": held, "waiting": waiting, "remember": known["remember"], "due": due}, changed

    def fold(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bucket = json.loads(state.get[0]) if state.exists else {}
        watermark = state.getCurrentWatermarkMs()
        arrived: dict[str, dict[int, list]] = {route: {} for route, known in bucket.items() if known["due"] is not None and known["due"] <= watermark}
        for batch in () if state.hasTimedOut else batches:
            rows = batch[["route", "stored", *_EVENT]].astype(object)
            for route, stored, *request in rows.where(rows.notna(), None).values.tolist():
                if route not in bucket:
                    held = json.loads(stored or "[]")
                    bucket[route] = {"held": held, "waiting": [], "remember": bool(held)}
                # Logged copies share their request_id.
                arrived.setdefault(route, {})[request[1]] = request
        changes = []
        for route, requests in arrived.items():
            known, changed = advance(bucket.pop(route), requests, watermark * 1000)
            changes += changed
            if known:
                bucket[route] = known
        if bucket:
            state.update((json.dumps(bucket),))
            if moments := [known["due"] for known in bucket.values() if known["due"] is not None]:
                state.setTimeoutTimestamp(min(moments))
        else:
            state.remove()
        if changes:
            yield pd.DataFrame(changes, columns=CHANGES.names)

    return fold


def _requests(request_stream: DataFrame, stored: DataFrame, lateness: str) -> DataFrame:
    """Requests that can change a subscriber, each with its email's place in the state and the subscribers stored there."""
    submits = (F.col("action") == "submit") & (verdict_column() == "ok")
    leaving = (F.col("action") == "unsubscribe") & present("email")
    confirms = (F.col("action") == "confirm") & present("token")
    events = request_stream.withWatermark("ts", lateness).where(submits | leaving | confirms)
    owners = stored.select(F.col("id").alias("token"), _route(F.col("email")).alias("owner"))
    minted = F.when(F.col("token").rlike(r"^user_[0-9a-z]+[0-9a-f]{8}\z"), F.substring("token", -8, 8))
    is_confirm = F.col("action") == "confirm"
    route = F.when(is_confirm, F.coalesce("owner", minted)).otherwise(_route(F.col("email")))
    events = events.join(owners, "token", "left").withColumn("route", route).where(F.col("route").isNotNull())
    # Only a product chosen in the stream is kept in its state.
    unchanged = [F.lit(None).cast("string").alias(c) for c in ("mobo", "givendate")]
    fields = F.struct("email", "id", "verified", F.unix_micros(utc_midnight("signupdate")).alias("signupdate"), *unchanged)
    held = stored.groupBy(_route(F.col("email")).alias("route")).agg(
        F.to_json(F.collect_list(fields), {"ignoreNullFields": "false"}).alias("stored")
    )
    return events.join(held, "route", "left").select(
        F.pmod(F.xxhash64("route"), F.lit(BUCKETS)).alias("bucket"), "route", "ts", F.unix_micros("ts").alias("at"), "request_id", "action",
        F.when(~is_confirm, F.col("email")).alias("email"), "selected_mobo",
        F.when(is_confirm, F.col("token")).when(submits, minted_id(F.col("email"), F.col("ts"))).alias("token"), "stored",
    )


def start_subscription_stream(
    spark: SparkSession,
    request_stream: DataFrame,
    initial_subscribers: DataFrame,
    base_dir: str,
    available_now: bool = True,
    ttl_hours: int = 50,
    lateness: str = REQUEST_LATENESS,
) -> StreamingQuery:
    """Start the stream from the stored subscribers; read its result with ``current_subscribers``."""
    stored = initial_subscribers.where(F.col("email").isNotNull()).select("id", "email", "verified", "signupdate")
    changes = _requests(request_stream, stored, lateness).groupBy("bucket").applyInPandasWithState(
        _fold(ttl_hours * _HOUR), CHANGES, "known string", "update", GroupStateTimeout.EventTimeTimeout
    )
    return start_update_stream(changes, f"{base_dir}/changes", f"{base_dir}/checkpoint", available_now)


def current_subscribers(
    spark: SparkSession, base_dir: str, initial: DataFrame, models_typed: DataFrame, as_of: str | None = None, ttl_hours: int = 50
) -> DataFrame:
    """The subscriber table after what the stream has written; with ``as_of``, without those expired by then.

    Whoever chose a product got its held version; new subscribers also got its date.
    """
    changed = current_result(spark, f"{base_dir}/changes", CHANGES, ["email"])
    rows = changed.select("email", F.inline(F.from_json("held", _HELD)))
    products = products_by_name(models_typed, ["heldversion", "helddate"]).select("model", "heldversion", "helddate")
    rows = lookup_join(rows, products.select("model", "heldversion"), "mobo", "model", "left").drop("model")
    rows = lookup_join(rows, products.select("model", "helddate"), "givendate", "model", "left").drop("model")
    new = rows.join(initial.select("id"), "id", "left_anti").select(
        "id", "email", "mobo", F.col("heldversion").alias("givenversion"), F.col("helddate").alias("givendate"),
        F.lit(None).cast("date").alias("lastcontacted"), "verified",
        F.date_from_unix_date(F.floor(F.col("signupdate") / (24 * _HOUR)).cast("int")).alias("signupdate"),
        F.lit(False).alias("donator"),
    )
    updates = rows.select(
        "id", F.col("mobo").alias("_mobo"), F.col("heldversion").alias("_version"), F.col("verified").alias("_verified")
    )
    chose = F.col("_mobo").isNotNull()
    kept = initial.join(changed.select("email"), "email", "left_semi").join(updates, "id").withColumns({
        "mobo": F.when(chose, F.col("_mobo")).otherwise(F.col("mobo")),
        "givenversion": F.when(chose, F.col("_version")).otherwise(F.col("givenversion")),
        "verified": F.col("_verified"),
    })
    table = initial.join(changed.select("email"), "email", "left_anti").select(*SUBSCRIBER_COLUMNS)
    table = table.unionByName(kept.select(*SUBSCRIBER_COLUMNS)).unionByName(new.select(*SUBSCRIBER_COLUMNS))
    if as_of is None:
        return table
    return table.where(~F.coalesce(is_expired(as_of, ttl_hours), F.lit(False)) | (F.col("id") == SENTINEL_ID))

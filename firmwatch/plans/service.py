"""The whole service day by day: requests and maintenance, discovery when due, release check and alerts.

Within a day, web requests and maintenance commands apply together in time order.
They are dealt by email and sorted, so a task passes over its emails' events once
and holds the subscribers of one email at a time.  Each step publishes its tables
and the next one reads them; a finished step is not repeated after a stop.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.dates import format_ymd, on_utc_day, parse_ymd, to_date_value, utc_date
from firmwatch.functions.text import present
from firmwatch.jobs import Calendar
from firmwatch.operators.admin import MODEL_COMMANDS, SUBSCRIBER_COMMANDS, command_matches, next_models
from firmwatch.operators.common import SENTINEL_ID, SUBSCRIBER_COLUMNS, lookup_join, once_per, typed_subscribers
from firmwatch.operators.requests import requests_once, verdict_column
from firmwatch.operators.state_machine import Event, apply_event
from firmwatch.operators.subscribers import build_confirmation_outbox
from firmwatch.plans.daily import run_daily
from firmwatch.plans.discovery import run_discovery
from firmwatch.plans.week import run_once
from firmwatch.sources.store import publish, read_version, saved, version_path
from firmwatch.sources.tables import SUBSCRIBERS_RAW, Tables

#: Ids created here sort after all stored ones, first created first, and name the request that created them.
CREATED = "user~"
_TS_DIGITS, _REQUEST_DIGITS, _ROUTE_DIGITS = 16, 19, 8


class Requested(NamedTuple):
    subscribers: DataFrame  # in stored form
    models: DataFrame


def _route(email: Column) -> Column:
    """Events and subscribers of an email meet under this key, and every id created for the email ends in it."""
    return F.substring(F.sha2(email, 256), 1, _ROUTE_DIGITS)


def created_by(subscriber_id: Column) -> Column:
    """The request that created a subscriber in a run of days; null for stored ones."""
    request = F.substring(subscriber_id, len(CREATED) + _TS_DIGITS + 1, _REQUEST_DIGITS)
    return F.when(subscriber_id.startswith(CREATED), request.cast("long"))


def _created_id() -> Column:
    digits = F.concat(F.lpad(F.unix_micros("ts").cast("string"), _TS_DIGITS, "0"), F.lpad(F.col("request_id").cast("string"), _REQUEST_DIGITS, "0"))
    return F.concat(F.lit(CREATED), digits, _route(F.col("email")))


def _chosen_products(submits: DataFrame, models: DataFrame, commands: DataFrame) -> DataFrame:
    """Add ``version`` and ``released`` of the chosen product, as the day's commands have left it by then.

    A name means its smallest id that isn't deleted yet.  A command counts from the moment after it.
    """
    targets = commands.where(F.col("command").isin(*MODEL_COMMANDS)).groupBy(F.col("target").alias("id")).agg(
        F.min(F.when(F.col("command") == "delete_model", F.col("ts"))).alias("gone"),
        F.min(F.when(F.col("command") == "reset_held_version", F.col("ts"))).alias("reset"),
    )
    # A name has few ids.
    rows = models.select("id", "model", "heldversion", "helddate").join(targets, "id", "left")
    named = rows.groupBy("model").agg(F.array_sort(F.collect_list(F.struct("id", "heldversion", "helddate", "gone", "reset"))).alias("ids"))
    joined = lookup_join(submits, named, "selected_mobo", "model", "left")
    product = F.get(F.filter("ids", lambda p: p["gone"].isNull() | (p["gone"] >= F.col("ts"))), F.lit(0))
    is_reset = F.coalesce(product["reset"] < F.col("ts"), F.lit(False))
    return joined.withColumns({
        "version": F.when(~is_reset, product["heldversion"]), "released": format_ymd(parse_ymd(product["helddate"])),
    }).drop("model", "ids")


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply each key's events, which follow its subscribers in time order; the subscribers left."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.astype(object).where(batch.notna(), None).to_dict("records")

    left: list[dict] = []
    for _, group in groupby(rows(), key=lambda row: row["route"]):
        held: list[dict] = []
        for row in group:
            if row["action"] is None:
                held.append({c: row[c] for c in SUBSCRIBER_COLUMNS})
            else:
                names = ("action", "event_email", "token", "event_mobo", "version", "released", "day")
                held = apply_event(held, Event(*[row[c] for c in names]))
        left += held
        if len(left) > 10_000:
            yield pd.DataFrame(left, columns=SUBSCRIBER_COLUMNS)
            left = []
    yield pd.DataFrame(left, columns=SUBSCRIBER_COLUMNS)


def apply_day(t: Tables, on_day) -> Requested:
    """Subscribers and catalog after a UTC day's requests and maintenance commands.

    They apply by time, at equal times requests first and then by number.
    """
    log = requests_once(t.requests.where(on_utc_day("ts", on_day)), ["ts", "action", "email", "selected_mobo", "honeypot", "token"])
    commands = once_per(t.admin_commands.where(on_utc_day("ts", on_day)), "command_id", ["ts", "command", "target"]).where(F.col("target") != "")
    subscribers = t.subscribers.withColumn("route", _route(F.coalesce("email", "id")))

    submits = log.where((F.col("action") == "submit") & (verdict_column() == "ok")).withColumn("token", _created_id())
    submits = _chosen_products(submits, t.models, commands)
    leaving = log.where((F.col("action") == "unsubscribe") & present("email"))
    by_email = submits.unionByName(leaving, allowMissingColumns=True).withColumn("route", _route(F.col("email")))
    by_email = by_email.select("route", "ts", F.lit(0).alias("kind"), F.col("request_id").alias("number"), "action",
                               F.col("email").alias("event_email"), "token", F.col("selected_mobo").alias("event_mobo"), "version", "released")
    confirms = log.where((F.col("action") == "confirm") & present("token")).select(
        "ts", F.lit(0).alias("kind"), F.col("request_id").alias("number"), "action", "token"
    )
    orders = commands.where(F.col("command").isin(*SUBSCRIBER_COMMANDS)).select(
        "ts", F.lit(1).alias("kind"), F.col("command_id").alias("number"), F.col("command").alias("action"), F.col("target").alias("token")
    )
    to_email = (F.col("kind") == 1) & F.col("token").contains("@")
    by_token = confirms.unionByName(orders)
    owners = subscribers.select(F.col("id").alias("_id"), F.col("route").alias("_owner"))
    by_id = lookup_join(by_token.where(~to_email), owners, "token", "_id", "inner").withColumnRenamed("_owner", "route").drop("_id")
    named = by_token.where(to_email).withColumn("route", _route(F.col("token")))
    events = by_email.unionByName(by_id, allowMissingColumns=True).unionByName(named, allowMissingColumns=True)
    # Three branches below read the events; without the copy each would plan and run all the steps above again.
    events = saved(events.withColumn("day", format_ymd(utc_date("ts"))))

    touched = events.select("route").distinct()
    concerned = subscribers.join(touched, "route", "left_semi")
    # A subscriber has no time and so comes before the key's events.
    dealt = concerned.unionByName(events, allowMissingColumns=True).repartition("route").sortWithinPartitions("route", "ts", "kind", "number")
    changed = dealt.mapInPandas(_fold, SUBSCRIBERS_RAW)
    untouched = subscribers.join(touched, "route", "left_anti").select(*SUBSCRIBER_COLUMNS)
    return Requested(untouched.unionByName(changed), next_models(t.models, command_matches(commands, t.subscribers, t.models)))


def run_requests(t: Tables, on_day, out_root: str, version: str) -> None:
    """Publish a day's requests and commands as version ``version``: both tables, and a message to each created subscriber."""
    after = apply_day(t, on_day)
    publish(after.models, out_root, "models", version)
    publish(after.subscribers, out_root, "subscribers", version)
    written = read_version(t.spark, out_root, "subscribers", version)
    created = written.where(F.col("id").startswith(CREATED)).join(t.subscribers.select("id"), "id", "left_anti")
    publish(build_confirmation_outbox(created.withColumnRenamed("id", "user_id")), out_root, "confirmations", version)


def run_service(t: Tables, days: Sequence[Calendar], out_root: str) -> list[str]:
    """Run the service on each calendar's ``run_date``, with discovery on its ``crawl_date``; the daily runs' versions."""
    published = dict(t.published)
    versions = []
    for cal in days:
        def step(label: str, run, tables: Sequence[str] = ("models", "subscribers")) -> str:
            before = Tables(t.spark, t.root, dict(published))
            version = run_once(t, out_root, f"{label}-{cal.run_date}", lambda v: run(before, v))
            published.update({name: version_path(out_root, name, version) for name in tables})
            return version

        step("requests", lambda before, v: run_requests(before, cal.run_date, out_root, v))
        if to_date_value(cal.crawl_date) == cal.run_date:
            step("discovery", lambda before, v: run_discovery(before, cal.crawl_date, out_root, v), ["models"])
        versions.append(step("daily", lambda before, v: run_daily(before, cal, out_root, v)))
    return versions


def service_outcome(t: Tables, versions: Sequence[str], out_root: str) -> DataFrame:
    """One row per subscriber left after the last run: where they came from, how often they were alerted, and their state."""
    left = typed_subscribers(read_version(t.spark, out_root, "subscribers", versions[-1])).where(F.col("id") != SENTINEL_ID)
    sent = None
    for version in versions:
        outbox = read_version(t.spark, out_root, "outbox", version).select(F.col("user_id").alias("id"))
        sent = outbox if sent is None else sent.unionByName(outbox)
    alerts = sent.groupBy("id").agg(F.count(F.lit(1)).alias("alerts"))
    return left.join(alerts, "id", "left").select(
        F.when(~F.col("id").startswith(CREATED), F.col("id")).alias("id"),
        created_by(F.col("id")).alias("created_by"),
        F.coalesce("alerts", F.lit(0)).alias("alerts"),
        "mobo", "verified", "donator", "givenversion", "givendate", "lastcontacted",
    )

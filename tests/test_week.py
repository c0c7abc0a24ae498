"""A week of runs gives what a one-by-one replay of its published catalogs gives, and resumes after a stop."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime, timedelta

from firmwatch.jobs import SAMPLE_CALENDAR
from firmwatch.operators.common import typed_models, typed_subscribers
from firmwatch.plans.week import daily_calendars, run_week, week_outcome
from firmwatch.sources.store import read_version
from firmwatch.sources.tables import Tables


def replay(subscribers, catalogs, days, cap):
    """Alert and delete subscribers one at a time, as the service does."""
    stored = {s["id"]: s.asDict() | {"alerts": 0, "deleted_on": None} for s in subscribers if s["id"] != "dummy"}
    for day, models in zip(days, catalogs, strict=True):
        midnight = datetime.combine(day + timedelta(days=1), datetime.min.time())
        products = {m["model"]: m for m in sorted(models, key=lambda m: m["id"], reverse=True)}
        sent = 0
        for s in sorted(stored.values(), key=lambda s: (not s["donator"], s["id"])):
            if sent == cap:
                break
            product = products.get(s["mobo"])
            if s["deleted_on"] or product is None:
                continue
            signup = s["signupdate"]
            if s["verified"] is False and signup and datetime.combine(signup, datetime.min.time()) < midnight - timedelta(hours=50):
                s["deleted_on"] = day
            elif product["helddate"] and (s["givendate"] is None or s["givendate"] < product["helddate"]):
                s |= {"givenversion": product["heldversion"], "givendate": product["helddate"], "lastcontacted": midnight.date()}
                s["alerts"] += 1
                sent += 1
    return {(s["id"], s["alerts"], s["deleted_on"], s["givenversion"], s["givendate"], s["lastcontacted"]) for s in stored.values()}


def test_week_equals_replay_and_resumes(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    # A small cap, so that it takes several runs to reach everyone.
    days = daily_calendars(replace(SAMPLE_CALENDAR, run_date=date(2026, 12, 30), cap=20), 2)
    first = run_week(t, SAMPLE_CALENDAR.crawl_date, days[:1], scratch_dir)
    marker = os.path.join(scratch_dir, "finished_runs", f"version={first[0]}", "_SUCCESS")
    stamp = os.stat(marker).st_mtime_ns
    # Left behind by an attempt of the second run that was stopped half-way.
    os.makedirs(os.path.join(scratch_dir, "models", "version=daily-2026-12-31.1"))
    versions = run_week(t, SAMPLE_CALENDAR.crawl_date, days, scratch_dir)
    assert versions == ["daily-2026-12-30.1", "daily-2026-12-31.2"]
    assert os.stat(marker).st_mtime_ns == stamp
    catalogs = [typed_models(read_version(spark, scratch_dir, "models", v)).collect() for v in versions]
    got = week_outcome(t, days, versions, scratch_dir)
    want = replay(typed_subscribers(t.subscribers).collect(), catalogs, [d.run_date for d in days], 20)
    assert {tuple(r) for r in got.collect()} == want
    assert 0 < got.agg({"alerts": "sum"}).first()[0] <= 40

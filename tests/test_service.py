"""Days of the whole service equal a replay of their requests, commands and alerts one at a time."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from firmwatch.functions.dates import parse_ymd
from firmwatch.jobs import SAMPLE_CALENDAR
from firmwatch.operators.common import typed_models
from firmwatch.plans.service import apply_day, run_service, service_outcome
from firmwatch.plans.week import daily_calendars
from firmwatch.sources.store import read_version
from firmwatch.sources.tables import ADMIN_COMMANDS, Tables

EMAIL = re.compile(r"^[^\s@]+@[^\s@]+\.[^\s@]+\Z")
RESET_DATE = date(2000, 1, 14)


def parsed(text: str | None) -> date | None:
    if not text or not re.fullmatch(r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", text):
        return None
    try:
        return date(*map(int, text.split("/")))
    except ValueError:
        return None


def product(models: dict[str, dict], name: str) -> dict:
    return models.get(min((k for k, m in models.items() if m["model"] == name), default=""), {})


def apply_request(people: dict, models: dict, r, day: date) -> None:
    own = sorted(k for k, s in people.items() if r.email is not None and s["email"] == r.email)
    if r.action == "submit":
        if r.honeypot or not r.email or not r.selected_mobo or not EMAIL.match(r.email):
            return
        found = product(models, r.selected_mobo)
        if not own:
            people[f"~{r.ts.timestamp():020.6f}{r.request_id:010d}"] = {
                "email": r.email, "mobo": r.selected_mobo, "givenversion": found.get("heldversion"), "givendate": parsed(found.get("helddate")),
                "lastcontacted": None, "verified": False, "signupdate": day, "donator": False, "created_by": r.request_id, "alerts": 0,
            }
        elif people[own[0]]["verified"]:
            people[own[0]] |= {"mobo": r.selected_mobo, "givenversion": found.get("heldversion")}
    elif r.action == "confirm" and r.token in people:
        people[r.token]["verified"] = True
    elif r.action == "unsubscribe" and r.email:
        for key in own:
            if key != "dummy":
                del people[key]


def apply_command(people: dict, models: dict, c) -> None:
    if not c.target:
        return
    if c.command == "delete_model":
        models.pop(c.target, None)
    elif c.command == "reset_held_version" and c.target in models:
        models[c.target]["heldversion"] = None
    else:
        values = {"reset_version": {"givenversion": "1.0.0"}, "reset_date": {"givendate": RESET_DATE},
                  "verify_user": {"verified": True}, "make_donator": {"donator": True}}
        for key in [k for k, s in people.items() if (s["email"] if "@" in c.target else k) == c.target]:
            if c.command in values:
                people[key] |= values[c.command]
            elif c.command == "delete_user" and key != "dummy":
                del people[key]


def send_alerts(people: dict, models: dict, day: date, cap: int) -> None:
    midnight, sent = datetime.combine(day + timedelta(days=1), datetime.min.time()), 0
    for key, s in sorted(people.items(), key=lambda item: (not item[1]["donator"], item[0])):
        found = product(models, s["mobo"])
        if sent == cap:
            return
        if key == "dummy" or not found:
            continue
        if s["verified"] is False and s["signupdate"] and datetime.combine(s["signupdate"], datetime.min.time()) < midnight - timedelta(hours=50):
            del people[key]
        elif found["helddate"] and (s["givendate"] is None or s["givendate"] < found["helddate"]):
            s |= {"givenversion": found["heldversion"], "givendate": found["helddate"], "lastcontacted": midnight.date()}
            s["alerts"] += 1
            sent += 1


def made_up_commands(t: Tables):
    """Commands about subscribers and products of the days' requests, many of them at the time of a request."""
    rng = random.Random(1)
    log = [r for r in t.requests.collect() if r.ts.astimezone(timezone.utc).date() >= date(2026, 12, 27)]
    people = [r.id for r in t.subscribers.collect()] + [r.email for r in t.subscribers.collect() if r.email]
    people += 5 * [r.email for r in log if r.email and "@" in r.email]
    chosen = {r.selected_mobo for r in log}
    products = [r.id for r in t.models.collect() if r.model in chosen]
    rows = []
    for i in range(150):
        command = rng.choice(["reset_version", "reset_date", "verify_user", "verify_user", "make_donator", "delete_user",
                              "reset_held_version", "delete_model", "view_users"])
        target = rng.choice(products if command in ("reset_held_version", "delete_model") else [*people, None, "", "nobody"])
        rows += [(i, rng.choice(log).ts, command, target)] * rng.choice([1, 1, 2])
    return t.spark.createDataFrame(rows, ADMIN_COMMANDS)


def test_service_days_equal_replay(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    made_up_commands(t).write.parquet(f"{scratch_dir}/commands")
    t = Tables(spark, sf0001, {"admin_commands": f"{scratch_dir}/commands"})
    days = daily_calendars(replace(SAMPLE_CALENDAR, run_date=date(2026, 12, 27), cap=15), 3)
    versions = run_service(t, days, scratch_dir)
    assert run_service(t, days, scratch_dir) == versions  # nothing is done again

    people = {r.id: r.asDict() | {"created_by": None, "alerts": 0} for r in t.subscribers.withColumns(
        {c: parse_ymd(c) for c in ("givendate", "lastcontacted", "signupdate")}).collect()}
    models = {r.id: r.asDict() for r in t.models.collect()}
    requests = {r.request_id: r for r in t.requests.collect()}.values()
    commands = {r.command_id: r for r in t.admin_commands.collect()}.values()
    for cal, version in zip(days, versions, strict=True):
        def today(r) -> bool:
            return r.ts.astimezone(timezone.utc).date() == cal.run_date

        events = [(r.ts, 0, r.request_id, r) for r in requests if today(r)] + [(c.ts, 1, c.command_id, c) for c in commands if today(c)]
        assert sum(kind for _, kind, *_ in events) > 5
        for _, kind, _, event in sorted(events, key=lambda e: e[:3]):
            if kind:
                apply_command(people, models, event)
            else:
                apply_request(people, models, event, cal.run_date)
        # Discovery and the release check are tested on their own; the alerts must follow from the catalog they publish.
        published = read_version(spark, scratch_dir, "models", version)
        send_alerts(people, {r.id: r.asDict() for r in typed_models(published).collect()}, cal.run_date, cal.cap)
        assert set(models) <= {r.id for r in published.select("id").collect()}
        models = {r.id: r.asDict() for r in published.collect()}

    names = ("created_by", "alerts", "mobo", "verified", "donator", "givenversion", "givendate", "lastcontacted")
    want = sorted(((None if s["created_by"] else k, *[s[c] for c in names]) for k, s in people.items() if k != "dummy"), key=str)
    got = service_outcome(t, versions, scratch_dir).select("id", *names)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert any(row[1] for row in want) and any(row[2] for row in want)
    mails = read_version(spark, scratch_dir, "confirmations", "requests-2026-12-27.1")
    assert mails.count() == mails.select("recipient").distinct().count()


def test_request_log_is_read_before_the_days_subscribers_are_written(spark, sf0001):
    after = apply_day(Tables(spark, sf0001), date(2026, 12, 27)).subscribers
    assert after.count() > 0
    assert not [path for path in after.inputFiles() if "requests.parquet" in path]

"""The subscriber stream equals a replay of the requests one at a time, whatever the batches.

All requests are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from datetime import date, datetime, timedelta, timezone

import pytest

from firmwatch.sources.tables import MODELS, REQUESTS, SUBSCRIBERS
from firmwatch.streaming.runner import table_stream
from firmwatch.streaming.subscriptions import current_subscribers, start_subscription_stream

UTC = timezone.utc
START = datetime(2026, 12, 1, tzinfo=UTC)
MODEL_ROWS = [(f"m{i}", f"P{i}", "AMD", "AM5", "l", "b", f"1.{i}", date(2026, 11, i + 1), None) for i in range(3)]
STORED = [
    ("user_a", "a@x.example", "P0", "0.9", date(2026, 1, 1), None, True, date(2026, 1, 1), True),
    ("user_b", "b@x.example", "P0", "0.9", None, None, False, date(2026, 12, 2), False),
    ("user_c", "c@x.example", "P1", None, None, None, None, None, None),
    ("user_d2", "a@x.example", "P1", "0.8", None, None, False, date(2026, 12, 1), False),
    ("user_e", None, "P1", "0.8", None, None, True, date(2026, 12, 1), False),
    ("dummy", "d@x.example", "dummy", None, None, None, False, date(2020, 1, 1), False),
]


def minted(email: str, ts: datetime) -> str:
    digits, millis = "", int(ts.timestamp() * 1000)
    while millis:
        millis, rest = divmod(millis, 36)
        digits = "0123456789abcdefghijklmnopqrstuvwxyz"[rest] + digits
    return f"user_{digits}{hashlib.sha256(email.encode()).hexdigest()[:8]}"


def replay(requests: list[tuple], as_of: datetime) -> dict[str, tuple]:
    """The table after all requests in time order: id -> (mobo, version, date, verified, signup)."""
    versions, dates = {r[1]: r[6] for r in MODEL_ROWS}, {r[1]: r[7] for r in MODEL_ROWS}
    table = {r[0]: [r[1], r[2], r[3], r[4], r[6], r[7]] for r in STORED}

    def expire(now: datetime) -> None:
        for key, row in list(table.items()):
            if row[4] is False and row[5] and datetime(*row[5].timetuple()[:3], tzinfo=UTC) + timedelta(hours=50) < now and key != "dummy":
                del table[key]

    for _, ts, _, action, email, mobo, honeypot, token in sorted(set(requests), key=lambda r: (r[1], r[0])):
        expire(ts)
        owner = min((k for k, row in table.items() if email and row[0] == email), default=None)
        if action == "submit" and email and mobo and not honeypot:
            if owner is None:
                table[minted(email, ts)] = [email, mobo, versions.get(mobo), dates.get(mobo), False, ts.date()]
            elif table[owner][4]:
                table[owner][1:3] = [mobo, versions.get(mobo)]
        elif action == "unsubscribe" and email:
            for key in [k for k, row in table.items() if row[0] == email and k != "dummy"]:
                del table[key]
        elif action == "confirm" and token in table:
            table[token][4] = True
    expire(as_of)
    return {k: tuple(row[1:]) for k, row in table.items()}


def made_up_requests(seed: int, n: int = 400) -> list[tuple]:
    """Requests of a few people over December, up to three days late and some logged twice."""
    rng = random.Random(seed)
    emails = [f"{c}@x.example" for c in "abcdefghijklmnopqrstuvwxyz"]
    tokens = [r[0] for r in STORED] + ["undefined", "", None, "user_0123abcd0123abcd"]
    rows: list[tuple] = []
    for i in range(n):
        ts = START + timedelta(seconds=rng.randrange(31 * 86_400))
        action = rng.choice(["submit"] * 6 + ["confirm"] * 3 + ["unsubscribe"])
        email = rng.choice([*emails, None]) if action != "confirm" else None
        mobo = rng.choice(["P0", "P1", "P2", "P9", ""]) if action == "submit" else None
        rows.append((i, ts, None, action, email, mobo, "x" if rng.random() < 0.1 else None, None))
    created = [minted(r[4], r[1]) for r in rows if r[3] == "submit" and r[4]]
    rows = [(*r[:7], rng.choice(created if rng.random() < 0.8 else tokens)) if r[3] == "confirm" else r for r in rows]
    # Soon after a signup most people confirm.
    rows += [(n + r[0], r[1] + timedelta(hours=rng.randrange(1, 90)), None, "confirm", None, None, None, minted(r[4], r[1]))
             for r in rows if r[3] == "submit" and r[4] and rng.random() < 0.7]
    rows.sort(key=lambda r: r[1] + timedelta(hours=rng.randrange(72)))
    return [r for row in rows for r in [row] * rng.choice([1, 1, 1, 2])]


def streamed(spark, folder: str, parts: list[list[tuple]], as_of: str | None = "2027-01-05 00:00:00", restart: bool = False) -> dict[str, tuple]:
    initial, models = spark.createDataFrame(STORED, SUBSCRIBERS), spark.createDataFrame(MODEL_ROWS, MODELS)
    os.makedirs(f"{folder}/in")
    for i, part in enumerate(parts):
        frame = spark.createDataFrame(part, REQUESTS)
        frame.coalesce(1).write.parquet(f"{folder}/in/requests-{i:03d}.parquet")
        if restart or i == len(parts) - 1:
            stream = table_stream(spark, f"{folder}/in", "requests", max_files_per_trigger=1)
            start_subscription_stream(spark, stream, initial, f"{folder}/out").awaitTermination()
    found = current_subscribers(spark, f"{folder}/out", initial, models, as_of).collect()
    assert len({r.id for r in found}) == len(found)
    return {r.id: (r.mobo, r.givenversion, r.givendate, r.verified, r.signupdate) for r in found}


@pytest.mark.parametrize("seed, parts, restart", [(1, 1, False), (1, 6, False), (2, 3, True)])
def test_stream_equals_sequential_replay(spark, scratch_dir, seed, parts, restart):
    requests = made_up_requests(seed)
    step = -(-len(requests) // parts)
    split = [requests[i : i + step] for i in range(0, len(requests), step)]
    expected = replay(requests, datetime(2027, 1, 5, tzinfo=UTC))
    assert streamed(spark, scratch_dir, split, restart=restart) == expected
    assert any(k not in {r[0] for r in STORED} for k in expected)


def test_emails_that_share_a_state_key_stay_apart(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("firmwatch.streaming.subscriptions.BUCKETS", 2)
    requests = made_up_requests(3)
    assert streamed(spark, scratch_dir, [requests[:250], requests[250:]]) == replay(requests, datetime(2027, 1, 5, tzinfo=UTC))


def signup(i: int, day: int, email: str = "new@x.example") -> tuple:
    return (i, START + timedelta(days=day - 1, hours=9), None, "submit", email, "P0", None, None)


def test_a_signup_after_expiry_creates_a_new_subscriber(spark, scratch_dir):
    first, second = signup(1, 1), signup(2, 31)
    late_confirm = (3, START + timedelta(days=10), None, "confirm", None, None, None, minted("new@x.example", first[1]))
    found = streamed(spark, scratch_dir, [[first, late_confirm, second]], "2027-01-01 00:00:00")
    new = {k: v for k, v in found.items() if k not in {r[0] for r in STORED}}
    assert new == {minted("new@x.example", second[1]): ("P0", "1.0", date(2026, 11, 1), False, date(2026, 12, 31))}


def test_subscribers_expire_inside_the_stream(spark, scratch_dir):
    """Another person's later request moves the watermark, and the timer removes the signup."""
    found = streamed(spark, scratch_dir, [[signup(1, 1)], [signup(2, 20, "other@x.example")]], as_of=None)
    assert {k for k in found if k not in {r[0] for r in STORED}} == {minted("other@x.example", signup(2, 20)[1])}

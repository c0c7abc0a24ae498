"""The request-batch fold equals a sequential replay of the requests, one at a time."""

from __future__ import annotations

import hashlib
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from firmwatch.operators.common import typed_models, typed_subscribers
from firmwatch.operators.lifecycle import apply_request_batch
from firmwatch.sources.tables import MODELS_RAW, REQUESTS, SUBSCRIBERS_RAW, Tables

EMAIL = re.compile(r"^[^\s@]+@[^\s@]+\.[^\s@]+\Z")


def _base36(n: int) -> str:
    digits = "0123456789abcdefghijklmnopqrstuvwxyz"
    out = ""
    while True:
        n, r = divmod(n, 36)
        out = digits[r] + out
        if n == 0:
            return out


def _mint(email: str, ts: datetime) -> str:
    millis = int(ts.replace(tzinfo=timezone.utc).timestamp() * 1000) if ts.tzinfo is None else int(ts.timestamp() * 1000)
    return "user_" + _base36(millis) + hashlib.sha256(email.encode()).hexdigest()[:8]


def _present(v) -> bool:
    return v is not None and v != ""


def replay(requests: list[dict], subscribers: list[dict]) -> tuple[dict[int, str], set[str]]:
    """Sequential reference: outcome per request_id and the final set of ids."""
    by_email: dict[str, dict] = {}
    for s in sorted(subscribers, key=lambda s: s["id"]):
        if s["email"] is not None and s["email"] not in by_email:
            by_email[s["email"]] = {"id": s["id"], "verified": bool(s["verified"])}
    live = {v["id"]: e for e, v in by_email.items()}
    removed: set[str] = set()
    created: set[str] = set()
    seen: set[int] = set()
    outcomes: dict[int, str] = {}
    for r in sorted(requests, key=lambda r: (r["ts"], r["request_id"])):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        action, email = r["action"], r["email"]
        if action == "submit":
            if _present(r["honeypot"]):
                outcomes[r["request_id"]] = "spam"
            elif not _present(email) or not _present(r["selected_mobo"]):
                outcomes[r["request_id"]] = "missing"
            elif not EMAIL.match(email) or any(ch.isspace() for ch in email):
                outcomes[r["request_id"]] = "invalid_email"
            elif email not in by_email:
                new_id = _mint(email, r["ts"])
                by_email[email] = {"id": new_id, "verified": False}
                live[new_id] = email
                created.add(new_id)
                outcomes[r["request_id"]] = "created"
            else:
                outcomes[r["request_id"]] = "switched" if by_email[email]["verified"] else "ignored"
        elif action == "confirm":
            token = r["token"]
            if token in live:
                by_email[live[token]]["verified"] = True
                outcomes[r["request_id"]] = "verified"
            else:
                outcomes[r["request_id"]] = "invalid_or_expired"
        elif action == "unsubscribe":
            if not _present(email):
                outcomes[r["request_id"]] = "missing"
            elif email in by_email and by_email[email]["id"] != "dummy":
                gone = by_email.pop(email)
                live.pop(gone["id"], None)
                removed.add(email)
                outcomes[r["request_id"]] = "deleted"
            else:
                outcomes[r["request_id"]] = "not_found"
    stored_ids = {s["id"] for s in subscribers if s["email"] not in removed or s["id"] == "dummy"}
    final_ids = stored_ids | {v["id"] for v in by_email.values()}
    final_ids -= {i for i in created if i not in {v["id"] for v in by_email.values()}}
    return outcomes, final_ids


def _rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_batch_fold_matches_sequential_replay(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    t = Tables(spark, folder)
    result = apply_request_batch(t.requests, typed_subscribers(t.subscribers), typed_models(t.models))
    got = {r.request_id: r.outcome for r in result.outcomes.collect()}
    requests = [dict(r, ts=r["ts"].astimezone(timezone.utc).replace(tzinfo=None)) for r in _rows(os.path.join(folder, "requests.parquet"))]
    want, final_ids = replay(requests, _rows(os.path.join(folder, "subscribers.parquet")))
    mismatched = {k: (want.get(k), got.get(k)) for k in set(want) | set(got) if want.get(k) != got.get(k)}
    assert not mismatched, list(mismatched.items())[:10]
    assert {r.id for r in result.subscribers.select("id").collect()} == final_ids


def test_resubscribe_gets_new_id_and_old_token_fails(spark):
    # Made-up requests: submit, confirm, unsubscribe, submit again, then confirm with the old token.
    first = datetime(2024, 1, 1, 10, 0, 0)
    old_id = _mint("a@mail.example", first)
    rows = [
        (1, first, "192.0.2.1:1", "submit", "a@mail.example", "P", None, None),
        (2, datetime(2024, 1, 1, 10, 1), "192.0.2.1:1", "confirm", None, None, None, old_id),
        (3, datetime(2024, 1, 1, 10, 2), "192.0.2.1:1", "unsubscribe", "a@mail.example", None, None, None),
        (4, datetime(2024, 1, 1, 10, 3), "192.0.2.1:1", "submit", "a@mail.example", "P", None, None),
        (5, datetime(2024, 1, 1, 10, 4), "192.0.2.1:1", "confirm", None, None, None, old_id),
        (5, datetime(2024, 1, 1, 10, 4), "192.0.2.1:1", "confirm", None, None, None, old_id),
    ]
    requests = spark.createDataFrame(rows, REQUESTS)
    subs = spark.createDataFrame([], SUBSCRIBERS_RAW)
    models = spark.createDataFrame([("m1", "P", "AMD", "AM5", "l", "b", "1.0", "2024/1/1", "2024/1/1")], MODELS_RAW)
    result = apply_request_batch(requests, typed_subscribers(subs), typed_models(models))
    got = {r.request_id: r.outcome for r in result.outcomes.collect()}
    assert got == {1: "created", 2: "verified", 3: "deleted", 4: "created", 5: "invalid_or_expired"}
    final = result.subscribers.collect()
    assert len(final) == 1 and final[0].id != old_id and final[0].verified is False


def test_sentinel_does_not_shield_others_with_its_email(spark):
    # Made-up subscribers: the sentinel shares its email with a person; another person is named by a token only.
    at = datetime(2024, 1, 1, 10, 0, 0)
    rows = [
        (1, at, "192.0.2.1:1", "unsubscribe", "shared@mail.example", None, None, None),
        (2, at, "192.0.2.1:1", "confirm", None, None, None, "user_b"),
        (3, at, "192.0.2.1:1", "unsubscribe", "unknown@mail.example", None, None, None),
    ]
    people = [("dummy", "shared@mail.example"), ("user_a", "shared@mail.example"), ("user_b", "b@mail.example"), ("user_c", "c@mail.example")]
    typed = typed_subscribers(spark.createDataFrame([], SUBSCRIBERS_RAW))
    subs = spark.createDataFrame([tuple({"id": i, "email": e, "verified": False}.get(c) for c in typed.columns) for i, e in people], typed.schema)
    result = apply_request_batch(spark.createDataFrame(rows, REQUESTS), subs, typed_models(spark.createDataFrame([], MODELS_RAW)))
    assert {r.request_id: r.outcome for r in result.outcomes.collect()} == {1: "deleted", 2: "verified", 3: "not_found"}
    assert {r.id: r.verified for r in result.subscribers.collect()} == {"dummy": False, "user_b": True, "user_c": False}


def test_outcomes_are_read_from_saved_steps(spark):
    # Made-up requests of one client.
    at = datetime(2026, 12, 1, 10, 0)
    requests = spark.createDataFrame(
        [(1, at, None, "submit", "a@example.com", "M1", None, None), (2, at, None, "submit", "b@example.com", "M1", None, None),
         (3, at, None, "unsubscribe", "b@example.com", None, None, None)], REQUESTS,
    )
    nobody, nothing = spark.createDataFrame([], SUBSCRIBERS_RAW), spark.createDataFrame([], MODELS_RAW)
    outcomes = apply_request_batch(requests, typed_subscribers(nobody), typed_models(nothing)).outcomes
    assert {r.request_id: r.outcome for r in outcomes.collect()} == {1: "created", 2: "created", 3: "deleted"}
    files = outcomes.inputFiles()
    assert files and all("/stored-" in f for f in files)

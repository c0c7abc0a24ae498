"""Properties the jobs promise, checked on the sample tables and against brute-force versions."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmwatch.jobs import SAMPLE_CALENDAR, catalog, requests, subscribers
from firmwatch.jobs import stats as stats_jobs
from firmwatch.operators import releases as rel
from firmwatch.operators import requests as req
from firmwatch.operators import subscribers as sub
from firmwatch.operators.common import typed_models, typed_subscribers
from firmwatch.plans.daily import notify, notify_again
from firmwatch.sources.tables import DELIVERIES, Tables


def _pylist(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def test_upsert_and_import_follow_file_order(spark, sf001):
    models = _pylist(sf001, "models")
    snap = _pylist(sf001, "catalog_snapshot")
    last, first = {}, {}
    for row in snap:
        last[row["id"]] = row
        first.setdefault(row["id"], row)
    want_upsert = {r["id"]: r for r in models}
    want_upsert.update(last)
    want_import = dict(first)
    want_import.update({r["id"]: r for r in models})
    got_upsert = {r.id: r.asDict() for r in catalog.upsert_models(spark, sf001).collect()}
    got_import = {r.id: r.asDict() for r in catalog.import_catalog_snapshot(spark, sf001).collect()}
    assert got_upsert == want_upsert
    assert got_import == want_import


def test_upsert_is_idempotent(spark, sf001):
    from firmwatch.operators.mutate import upsert

    t = Tables(spark, sf001)
    once = upsert(t.models, t.catalog_snapshot.dropDuplicates(["id"]))
    twice = upsert(once, t.catalog_snapshot.dropDuplicates(["id"]))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_model_ids_are_unique_new_and_stable(spark, sf001):
    ids = catalog.assign_model_ids(spark, sf001).collect()
    again = {r.model: r.id for r in catalog.assign_model_ids(spark, sf001).collect()}
    existing = {r["id"] for r in _pylist(sf001, "models") + _pylist(sf001, "catalog_snapshot")}
    assert ids and len({r.id for r in ids}) == len(ids)
    for r in ids:
        assert r.id not in existing and again[r.model] == r.id
        millis = int(r.onboarded_at.timestamp() * 1000) if r.onboarded_at.tzinfo else int(
            r.onboarded_at.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000
        )
        assert r.id.startswith("mobo_" + _base36(millis))


def _base36(n: int) -> str:
    digits = "0123456789abcdefghijklmnopqrstuvwxyz"
    out = ""
    while True:
        n, r = divmod(n, 36)
        out = digits[r] + out
        if n == 0:
            return out


def test_discovery_adds_only_unknown_names_with_pages(spark, sf001):
    added = catalog.discovery_run(spark, sf001).collect()
    known = {r["model"] for r in _pylist(sf001, "models") + _pylist(sf001, "catalog_snapshot")}
    assert len({r.model for r in added}) == len(added)
    assert all(r.model not in known and r.biospage and r.id for r in added)
    onboarded = {r.model: r for r in catalog.onboard_models(spark, sf001).collect()}
    assert {r.model for r in added} == {m for m, r in onboarded.items() if r.error is None}


def test_apply_updates_laws(spark, sf001):
    t = Tables(spark, sf001)
    models = typed_models(t.models)
    observations = rel.resolve_attempts(rel.extract_latest_release(t.fetch_log))
    updated = rel.apply_updates(models, rel.detect_updates(models, observations, SAMPLE_CALENDAR.run_date))
    assert rel.detect_updates(updated, observations, SAMPLE_CALENDAR.run_date).count() == 0
    assert updated.count() == models.count()
    before = {r.id: r.helddate for r in models.collect()}
    for r in updated.collect():
        assert before[r.id] is None or (r.helddate is not None and r.helddate >= before[r.id])


def test_cap_laws(spark, sf001):
    plan = subscribers.plan_notifications(spark, sf001).orderBy("position").collect()
    successes = [r for r in plan if r.reached and r.status == "due" and not r.failed]
    assert len(successes) <= SAMPLE_CALENDAR.cap
    flags = [r.reached for r in plan]
    assert flags == sorted(flags, reverse=True)  # reached rows form a prefix
    assert [r.position for r in plan] == list(range(1, len(plan) + 1))


def test_rerun_without_receipts_equals_run_and_is_repeatable(spark, sf001):
    t = Tables(spark, sf001)
    subs, models = typed_subscribers(t.subscribers), typed_models(t.models)
    empty = spark.createDataFrame([], DELIVERIES)
    first = notify(subs, models, SAMPLE_CALENDAR).plan.select("id", "status", "reached")
    rerun = notify_again(subs, models, empty, SAMPLE_CALENDAR).plan.select("id", "status", "reached")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, rerun.collect()))
    a = notify_again(subs, models, t.deliveries, SAMPLE_CALENDAR).plan.select("id", "served", "reached")
    b = notify_again(subs, models, t.deliveries, SAMPLE_CALENDAR).plan.select("id", "served", "reached")
    rows_a = a.collect()
    assert sorted(map(tuple, rows_a)) == sorted(map(tuple, b.collect()))
    assert not any(r.served and r.reached for r in rows_a)


def test_daily_without_fetch_rows_equals_notify(spark, sf001):
    from dataclasses import replace

    from firmwatch.plans.daily import daily

    t = Tables(spark, sf001)
    quiet = replace(SAMPLE_CALENDAR, run_date=__import__("datetime").date(2030, 1, 1))
    got = daily(t, quiet).notify.plan.select("id", "status", "reached")
    want = notify(typed_subscribers(t.subscribers), typed_models(t.models), quiet).plan.select("id", "status", "reached")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_advanced_subscribers_are_no_longer_due(spark, sf001):
    t = Tables(spark, sf001)
    advanced = subscribers.advance_subscribers(spark, sf001)
    models = typed_models(t.models)
    moved = advanced.where(F.col("lastcontacted") == F.lit("2027-01-01").cast("date")).select("id")
    status = sub.classify_subscribers(advanced, models, SAMPLE_CALENDAR.notify_as_of).join(moved, "id")
    assert status.where(F.col("status") == "due").count() == 0
    assert advanced.count() == t.subscribers.count()


def test_unsubscribe_and_confirm_replays(spark, sf001):
    t = Tables(spark, sf001)
    outcomes = req.apply_unsubscribes(t.requests, t.subscribers)
    after = req.remove_unsubscribed(t.subscribers, outcomes)
    again = req.apply_unsubscribes(t.requests, after)
    assert again.where(F.col("outcome") == "deleted").count() == 0
    assert after.where(F.col("id") == "dummy").count() == 1
    conf = req.apply_confirmations(t.requests, t.subscribers)
    confirmed = req.confirm_subscribers(t.subscribers, conf)
    conf2 = req.apply_confirmations(t.requests, confirmed)
    assert sorted(map(tuple, conf.collect())) == sorted(map(tuple, conf2.collect()))
    assert sorted(map(tuple, req.confirm_subscribers(confirmed, conf2).collect())) == sorted(map(tuple, confirmed.collect()))


def test_force_realert_is_idempotent(spark, sf001):
    once = subscribers.force_realert_users(spark, sf001)
    matched = once.where("matched").collect()
    counts = Counter(r["mobo"] for r in _pylist(sf001, "subscribers") if r["mobo"] not in (None, "dummy"))
    top = max(counts.values())
    assert len(matched) == top
    from firmwatch.operators.subscribers import force_realert

    twice = force_realert(once.drop("matched"))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_socket_shares_sum_to_one(spark, sf001):
    shares = stats_jobs.socket_distribution(spark, sf001).collect()
    total = stats_jobs.model_popularity(spark, sf001).agg(F.sum("count")).first()[0]
    assert math.isclose(sum(r.share for r in shares), 1.0)
    assert sum(r["count"] for r in shares) == total


def test_approximate_jobs_within_bounds(spark, sf001):
    reqs = _pylist(sf001, "requests")
    exact_days: dict = {}
    for r in reqs:
        if r["action"] == "submit" and r["email"]:
            exact_days.setdefault(r["ts"].date(), set()).add(r["email"])
    approx = {r.day: r.approx_submitters for r in requests.approx_unique_submitters_daily(spark, sf001).collect()}
    assert set(approx) == set(exact_days)
    assert all(abs(approx[d] - len(v)) <= 0.03 * len(v) for d, v in exact_days.items())

    once = {r["request_id"]: r for r in reqs}
    counts = Counter(r["selected_mobo"] for r in once.values() if r["action"] == "submit" and r["selected_mobo"])
    top = requests.approx_top_requested_models(spark, sf001).collect()
    ranked = sorted(counts.values(), reverse=True)
    cut = ranked[20] if len(ranked) > 20 else 0
    assert len(top) == min(20, len(counts))
    assert all(abs(r.approx_count - counts[r.mobo]) <= 0.01 * counts[r.mobo] for r in top)
    assert {m for m, c in counts.items() if c > 1.02 * cut} <= {r.mobo for r in top}


def test_lag_quantiles_close_to_nearest_rank(spark, sf001):
    from firmwatch.jobs.subscribers import _classified

    t = Tables(spark, sf001)
    due = _classified(t, SAMPLE_CALENDAR).where((F.col("status") == "due") & F.col("givendate").isNotNull())
    lags: dict = {}
    for r in due.select("p_socket", F.datediff("p_helddate", "givendate").alias("lag")).collect():
        lags.setdefault(r.p_socket, []).append(r.lag)
    got = {r.socket: r for r in subscribers.approx_lag_quantiles(spark, sf001).collect()}
    for socket, values in lags.items():
        values.sort()
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(got[socket][name] - exact) <= max(1.0, 0.05 * abs(exact))
        assert got[socket].due == len(values)


@pytest.mark.parametrize("job", [stats_jobs.stats_snapshot, stats_jobs.model_popularity])
def test_signups_never_exceed_count(spark, sf001, job):
    assert job(spark, sf001).where(F.col("signups") > F.col("count")).count() == 0


def test_search_term_case_never_matters(spark, sf001):
    from firmwatch.operators import catalog as cat

    listing = cat.catalog_listing(Tables(spark, sf001).models)
    lower = sorted(r.id for r in cat.search_catalog(listing, "pro", ("AM5", "1700")).collect())
    upper = sorted(r.id for r in cat.search_catalog(listing, "PRO", ("AM5", "1700")).collect())
    everything = sorted(r.id for r in cat.search_catalog(listing, "", ()).collect())
    assert lower == upper and len(everything) == listing.count()


def test_quota_status_counts_only_up_to_the_moment(spark, sf001):
    from firmwatch.operators.deliveries import quota_status

    deliveries = Tables(spark, sf001).deliveries
    early = quota_status(deliveries, "2026-12-31 06:00:00").first()
    late = quota_status(deliveries, "2026-12-31 23:59:59").first()
    assert early.used <= late.used and late.reset_in == "in 0m"
    assert early.line == f"{early.used}/200 daily emails used (resets in 18h)"


def test_listing_changes_are_set_differences(spark, sf001):
    from firmwatch.operators import catalog as cat

    listing = cat.extract_listing(Tables(spark, sf001).catalog_pages)
    names: dict = {}
    for r in cat.relevant_listing(listing).collect():
        names.setdefault(r.crawl_date, set()).add(r.model)
    crawls = sorted({r.crawl_date for r in listing.select("crawl_date").distinct().collect()})
    want = set()
    for prev, cur in zip(crawls, crawls[1:]):
        want |= {(cur, m, "added") for m in names.get(cur, set()) - names.get(prev, set())}
        want |= {(cur, m, "removed") for m in names.get(prev, set()) - names.get(cur, set())}
    got = {(r.crawl_date, r.model, r.change) for r in cat.listing_changes(listing).collect()}
    assert got == want


def test_salted_classification_equals_plain(spark, sf001):
    t = Tables(spark, sf001)
    subs, models = typed_subscribers(t.subscribers), typed_models(t.models)
    plain = sub.classify_subscribers_full(subs, models, SAMPLE_CALENDAR.notify_as_of).select("id", "status", "product_id")
    salted = sub.classify_subscribers_full(subs, models, SAMPLE_CALENDAR.notify_as_of, salt=8).select("id", "status", "product_id")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))


def test_purged_logs_hold_only_subscribers(spark, sf0001):
    from firmwatch.operators.privacy import purge_receipts, purge_requests

    t = Tables(spark, sf0001)
    emails = {r.email for r in t.subscribers.select("email").collect()}
    ids = {r.id for r in t.subscribers.select("id").collect()}
    purged = purge_requests(t.requests, t.subscribers)
    rows = purged.collect()
    assert len(rows) == t.requests.select("request_id").distinct().count()
    assert {r.email for r in rows} <= emails | {None} and {r.token for r in rows} <= ids | {None}
    receipts = purge_receipts(t.deliveries, t.subscribers)
    assert receipts.count() == sum(r.user_id in ids for r in t.deliveries.select("user_id").collect())


def test_indexed_search_equals_a_scan_per_term(spark, sf001):
    from firmwatch.operators.search import build_index, search_terms

    rng = random.Random(1)
    t = Tables(spark, sf001)
    texts = {r.id: " ".join([r.model, r.maker, r.socket]) for r in t.models.collect()}
    cuts = [(x, rng.randrange(len(x)), rng.randrange(1, 9)) for x in rng.choices(list(texts.values()), k=150)]
    terms = {x[i : i + n] for x, i, n in cuts} | {x[i : i + n].swapcase() for x, i, n in cuts} | {"m", "Q", "zzz", "am", "", "/", "amd am5", None}
    frame = spark.createDataFrame([(term,) for term in terms], "term string")
    found = {tuple(r) for r in search_terms(frame, build_index(t.models)).collect()}
    assert found == {(term, i) for term in terms if term for i, text in texts.items() if term.lower() in text.lower()}

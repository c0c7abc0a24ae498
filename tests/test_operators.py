"""Operator boundaries and quirks on small hand-built tables (names and addresses are made up)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from firmwatch.operators import catalog as cat
from firmwatch.operators import releases as rel
from firmwatch.operators import requests as req
from firmwatch.operators import stats
from firmwatch.operators import subscribers as sub
from firmwatch.operators.common import typed_models, typed_subscribers
from firmwatch.operators.deliveries import reset_text
from firmwatch.operators.mutate import delete_where, insert_missing, upsert
from firmwatch.operators.reports import paginate
from firmwatch.sources.tables import DELIVERIES, FETCH_LOG, MODELS_RAW, REQUESTS, SUBSCRIBERS_RAW

AS_OF = "2024-01-31 12:00:00"


def models_df(spark, rows):
    """rows: (id, model, socket, biospage, heldversion, helddate)"""
    full = [(i, m, "AMD", s, "https://x.example/" + i, b, v, d, "2023/1/1") for i, m, s, b, v, d in rows]
    return spark.createDataFrame(full, MODELS_RAW)


def subs_df(spark, rows):
    """rows: (id, mobo, givendate, verified, signupdate, donator)"""
    full = [(i, f"{i}@mail.example", m, "1.0", g, None, v, s, d) for i, m, g, v, s, d in rows]
    return spark.createDataFrame(full, SUBSCRIBERS_RAW)


def test_upsert_keeps_last_and_insert_keeps_first(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    source = spark.createDataFrame([("b", 20, 1), ("b", 21, 2), ("c", 30, 1), ("c", 31, 2)], "id string, v int, seq int")
    up = {r.id: r.v for r in upsert(target, source, "id", "seq").collect()}
    ins = {r.id: r.v for r in insert_missing(target, source, "id", "seq").collect()}
    assert up == {"a": 1, "b": 21, "c": 31}
    assert ins == {"a": 1, "b": 2, "c": 30}
    again = upsert(upsert(target, source, "id", "seq"), source, "id", "seq")
    assert {r.id: r.v for r in again.collect()} == up


def test_upsert_null_overwrites(spark):
    target = spark.createDataFrame([("a", "x")], "id string, v string")
    source = spark.createDataFrame([("a", None)], "id string, v string")
    assert upsert(target, source).collect()[0].v is None


def test_sentinel_survives_delete_by_id_and_email(spark):
    subs = subs_df(spark, [("dummy", "dummy", "2024/1/1", True, "2024/1/1", False), ("u1", "P", None, True, "2024/1/1", False)])
    by_id = delete_where(subs, spark.createDataFrame([("dummy",), ("u1",)], "id string"), "id", F.col("id") == "dummy")
    assert [r.id for r in by_id.collect()] == ["dummy"]
    outcomes = spark.createDataFrame([(1, "dummy@mail.example", "deleted")], "request_id long, email string, outcome string")
    assert sorted(r.id for r in req.remove_unsubscribed(subs, outcomes).collect()) == ["dummy", "u1"]


def test_merge_prefers_whole_snapshot_row(spark):
    snap = models_df(spark, [("mobo_2", "Same", "AM5", None, None, None)])
    stored = models_df(spark, [("mobo_1", "Same", "AM5", "https://p.example/b", "1.0", "2024/1/1"),
                               ("mobo_3", "Other", "AM4", "https://p.example/c", "1.0", "2024/1/1")])
    rows = {r.model: r for r in cat.merge_catalogs(snap, stored).collect()}
    assert rows["Same"].id == "mobo_2" and rows["Same"].biospage is None and rows["Same"].heldversion is None
    assert rows["Other"].id == "mobo_3"


def test_candidate_order_prefers_earlier_url(spark):
    cands = spark.createDataFrame([("MB X", "AM5", "AMD Z", 1, 0)], "model string, socket string, platform string, page_id long, pos int")
    probes = spark.createDataFrame(
        [("https://pg.mbvendor.example/mb/amd/MB%20X/bios.html", datetime(2024, 1, 1), 1, "1", "2024/1/1"),
         ("https://www.mbvendor.example/mb/amd/MB%20X/bios1.html", datetime(2024, 1, 1), 2, "1", "2024/1/1")],
        "url string, ts timestamp, fetch_id long, version string, date_text string",
    )
    row = cat.resolve_release_pages(cands, probes).first()
    assert row.biospage.endswith("www.mbvendor.example/mb/amd/MB%20X/bios1.html") and row.candidate == 1


def test_detect_updates_compares_dates_only(spark):
    models = typed_models(models_df(spark, [
        ("m1", "A", "AM5", "u1", "1.0", "2024/9/30"),
        ("m2", "B", "AM5", "u2", "1.0", "2024/10/1"),
        ("m3", "C", "AM5", "u3", "1.0", None),
        ("m4", "D", "AM5", "u4", "1.0", "2024/10/5"),
    ]))
    obs = spark.createDataFrame(
        [(date(2024, 10, 2), u, "2.0", date(2024, 10, 1), None, 1) for u in ("u1", "u2", "u3", "u4")],
        "run_date date, url string, version string, release_date date, error string, attempts long",
    )
    got = sorted(r.id for r in rel.detect_updates(models, obs, "2024-10-02").collect())
    assert got == ["m1", "m3"]
    updated = rel.apply_updates(models, rel.detect_updates(models, obs, "2024-10-02"))
    assert rel.detect_updates(updated, obs, "2024-10-02").count() == 0


def test_resolve_attempts_first_success_else_last_error(spark):
    rows = [
        (1, "u", date(2024, 1, 1), 1, 1, datetime(2024, 1, 1, 0, 0, 1), None, "boom"),
        (2, "u", date(2024, 1, 1), 1, 2, datetime(2024, 1, 1, 0, 0, 2), "<table><tr><th>Version</th></tr><tr><td>1</td><td>2024/1/1</td></tr></table>", None),
        (3, "u", date(2024, 1, 1), 2, 1, datetime(2024, 1, 1, 0, 0, 3), None, "later failure"),
        (3, "u", date(2024, 1, 1), 2, 1, datetime(2024, 1, 1, 0, 0, 3), None, "later failure"),
        (4, "v", date(2024, 1, 1), 1, 1, datetime(2024, 1, 1, 0, 0, 1), None, "first"),
        (5, "v", date(2024, 1, 1), 2, 1, datetime(2024, 1, 1, 0, 0, 9), None, "last"),
    ]
    obs = {r.url: r for r in rel.resolve_attempts(rel.extract_latest_release(spark.createDataFrame(rows, FETCH_LOG))).collect()}
    assert (obs["u"].version, obs["u"].error, obs["u"].attempts) == ("1", None, 3)
    assert (obs["v"].version, obs["v"].error, obs["v"].attempts) == (None, "last", 2)


def test_expiry_boundaries(spark):
    subs = typed_subscribers(subs_df(spark, [
        ("a", "P", None, False, "2024/1/29", False),
        ("b", "P", None, False, "2024/1/30", False),
        ("c", "P", None, None, "2024/1/1", False),
    ]))
    assert [r.id for r in sub.expired_unverified(subs, AS_OF).collect()] == ["a"]
    assert sub.expired_unverified(subs, "2024-01-31 02:00:00").count() == 0


def test_status_rules(spark):
    models = typed_models(models_df(spark, [("m1", "P", "AM5", "u", "2.0", "2024/1/20"), ("m2", "Q", "AM5", "u", "2.0", None)]))
    subs = typed_subscribers(subs_df(spark, [
        ("dummy", "dummy", None, True, "2024/1/1", False),
        ("o", "Unknown", None, False, "2020/1/1", False),
        ("d", "P", None, True, "2024/1/1", False),
        ("c", "Q", None, True, "2024/1/1", False),
        ("k", "P", "2024/1/20", True, "2024/1/1", False),
    ]))
    got = {r.id: r.status for r in sub.classify_subscribers(subs, models, AS_OF).collect()}
    assert got == {"dummy": "sentinel", "o": "orphan", "d": "due", "c": "current", "k": "current"}


def _plan(spark, rows, cap, receipts):
    models = typed_models(models_df(spark, [("m1", "P", "AM5", "u", "2.0", "2024/1/20")]))
    subs = typed_subscribers(subs_df(spark, rows))
    deliveries = spark.createDataFrame(receipts, DELIVERIES)
    classified = sub.classify_subscribers_full(subs, models, AS_OF)
    return {r.id: r for r in sub.plan_notifications(classified, deliveries, "2024-01-31", cap).collect()}


def test_cap_counts_only_successful_sends(spark):
    rows = [
        ("u1", "P", None, True, "2024/1/1", False),
        ("u2", "P", None, True, "2024/1/1", False),
        ("u3", "P", None, False, "2020/1/1", False),
        ("u4", "P", None, True, "2024/1/1", False),
        ("u5", "P", None, False, "2020/1/1", False),
    ]
    receipts = [("m1", "u1", datetime(2024, 1, 31, 8), "update", False, "bounce")]
    plan = _plan(spark, rows, 2, receipts)
    assert [plan[i].reached for i in ("u1", "u2", "u3", "u4", "u5")] == [True, True, True, True, False]
    assert plan["u1"].failed and [plan[i].position for i in ("u1", "u5")] == [1, 5]


def test_donator_served_first(spark):
    rows = [("u1", "P", None, True, "2024/1/1", False), ("u9", "P", None, True, "2024/1/1", True)]
    plan = _plan(spark, rows, 1, [])
    assert plan["u9"].reached and not plan["u1"].reached and plan["u9"].position == 1


def test_submissions_create_and_switch(spark):
    models = typed_models(models_df(spark, [("m1", "A", "AM5", "u", "1.5", "2024/1/5"), ("m2", "B", "AM5", "u", "2.5", "2024/1/9")]))
    subs = typed_subscribers(subs_df(spark, [("v1", "A", "2024/1/5", True, "2024/1/1", False)]))
    requests = spark.createDataFrame(
        [
            (1, datetime(2024, 1, 10, 1), "192.0.2.1:1", "submit", "new@mail.example", "A", None, None),
            (2, datetime(2024, 1, 10, 2), "192.0.2.1:1", "submit", "new@mail.example", "B", None, None),
            (3, datetime(2024, 1, 10, 3), "192.0.2.1:1", "submit", "v1@mail.example", "B", None, None),
        ],
        REQUESTS,
    )
    got = {r.email: r for r in req.apply_submissions(requests, subs, models).collect()}
    new, old = got["new@mail.example"], got["v1@mail.example"]
    assert (new.outcome, new.mobo, new.givenversion, new.givendate) == ("created", "A", "1.5", date(2024, 1, 5))
    assert (old.outcome, old.mobo, old.givenversion, old.givendate, old.previous_mobo) == ("switched", "B", "2.5", date(2024, 1, 5), "A")


def test_popularity_recent_signups_and_lonely_release(spark):
    models = typed_models(models_df(spark, [("m1", "P", "AM5", "u", "2.0", "2024/1/30"), ("m2", "Q", "AM4", "u", "3.0", "2024/1/29")]))
    subs = typed_subscribers(subs_df(spark, [
        ("a", "P", None, True, "2024/1/23", False),
        ("b", "P", None, True, "2024/1/24", False),
        ("c", "P", None, True, "2024/2/15", False),
    ]))
    facts = stats.subscription_facts(subs, models)
    pop = stats.model_popularity(facts, "2024-01-31").collect()
    assert [(r["mobo"], r["count"], r["signups"], r["rank"]) for r in pop] == [("P", 3, 2, 1)]
    weekly = {r.mobo: r.notified for r in stats.weekly_updates(facts, "2024-01-31").collect()}
    assert weekly == {"P": 0, "Q": 0}


def test_reset_text(spark):
    secs = [0, 20, 45 * 60, 180 * 60, 192 * 60, 2 * 3600 + 12 * 60 + 30]
    df = spark.createDataFrame([(float(s),) for s in secs], "s double")
    got = [r[0] for r in df.select(reset_text(F.col("s"))).collect()]
    assert got == ["any moment now", "in 0m", "in 45m", "in 3h", "in 3h 12m", "in 2h 13m"]


def test_paginate_pages_of_ten(spark):
    rows = [("r", f"k{i:02d}", None if i == 5 else f"v{'x' * i}") for i in range(21)]
    df = spark.createDataFrame(rows, "report string, key string, value string")
    pages = {r.page: r for r in paginate(df, "report", ["key"], ["key", "value"], 10).collect()}
    assert sorted((p, r.lines) for p, r in pages.items()) == [(1, 10), (2, 10), (3, 1)]
    assert "N/A" in pages[1].text
    first_lines = pages[1].text.split("\n")
    assert first_lines[0].startswith("key  value")
    assert len(first_lines) == 11


def test_rate_limit_flags_only_the_sixteenth(spark):
    rows = [(i, datetime(2024, 1, 1, 10, 0, i), f"192.0.2.9:{4000 + i}", "submit", None, None, None, None) for i in range(16)]
    rows.append((99, datetime(2024, 1, 1, 10, 1, 0), "192.0.2.9:1", "submit", None, None, None, None))
    out = {r.request_id: r for r in req.rate_limit(spark.createDataFrame(rows, REQUESTS)).collect()}
    assert [i for i, r in out.items() if r.flagged] == [15]
    assert out[15].position == 16 and out[99].position == 1 and out[0].client == "192.0.2.9"


def test_salted_lookup_equals_plain_join_with_a_hot_key(spark):
    from firmwatch.operators.common import lookup_join

    # Made-up facts: one key holds most rows, one key has no dimension row, one fact has a null key.
    facts = spark.createDataFrame(
        [(i, "hot" if i % 4 else ("cold" if i % 8 else "missing")) for i in range(400)] + [(999, None)],
        "fid long, key string",
    )
    dim = spark.createDataFrame([("hot", 1), ("cold", 2)], "dkey string, value int")
    plain = sorted(map(tuple, lookup_join(facts, dim, "key", "dkey").select("fid", "key", "value").collect()))
    salted = sorted(map(tuple, lookup_join(facts, dim, "key", "dkey", salt=16).select("fid", "key", "value").collect()))
    assert plain == salted and len(plain) == 401


def test_a_hot_key_is_split_beside_an_aggregate_that_is_not_repeated(spark):
    from firmwatch.operators.common import lookup_join

    settings = {
        "spark.sql.adaptive.enabled": "true", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        number = F.col("id").cast("string")
        facts = spark.range(0, 200_000, 1, 8).select("id", F.when(F.col("id") % 3 > 0, "0").otherwise(number).alias("key"))
        dim = spark.range(50_000).groupBy(number.alias("name")).agg(F.min("id").alias("value"))
        joined = lookup_join(facts, dim, "key", "name").select("id", "value")
        assert len(joined.collect()) == 200_000
        plan = joined._jdf.queryExecution().toString()
        assert "skew=true" in plan and "Generate" not in plan
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_the_search_index_is_never_broadcast(spark):
    from firmwatch.operators.search import build_index, search_terms

    listing = spark.createDataFrame([("m1", "AX10 Pro", "AMD", "AM5"), ("m2", "BX20", "Intel", "1700")], "id string, model string, maker string, socket string")
    found = search_terms(spark.createDataFrame([("pro",), ("x2",)], "term string"), build_index(listing))
    assert sorted(map(tuple, found.collect())) == [("pro", "m1"), ("x2", "m2")]
    assert "rightHint=(strategy=merge)" in found._jdf.queryExecution().optimizedPlan().toString()


def test_facts_without_a_key_are_spread_over_tasks(spark):
    from firmwatch.operators.common import lookup_join

    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", None)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        facts = spark.range(1000).select("id", F.lit(None).cast("string").alias("key"))
        dim = spark.createDataFrame([("a", 1)], "name string, value int")
        joined = lookup_join(facts, dim, "key", "name").withColumn("task", F.spark_partition_id())
        per_task = [r["count"] for r in joined.groupBy("task").count().collect()]
        assert sum(per_task) == 1000 and max(per_task) < 300
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled") if before is None else spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_planning_alerts_sorts_subscribers_only_for_their_positions(spark, sf0001, monkeypatch):
    from firmwatch.functions import ordering
    from firmwatch.jobs.subscribers import plan_notifications

    plans, durable = [], ordering.durable
    monkeypatch.setattr(ordering, "durable", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or durable(df))
    assert plan_notifications(spark, sf0001).count() > 0
    assert plans[0].count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plans[0]


def test_purging_never_broadcasts_the_subscribers(spark, sf0001):
    from firmwatch.operators.privacy import purge_requests
    from firmwatch.sources.tables import Tables

    t = Tables(spark, sf0001)
    plan = purge_requests(t.requests, t.subscribers)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan

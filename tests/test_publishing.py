"""Jobs publish whole new versions and never overwrite what they read."""

from __future__ import annotations

import os

import pytest

from firmwatch.jobs import SAMPLE_CALENDAR
from firmwatch.plans.daily import run_daily, run_notify_again
from firmwatch.plans.discovery import run_discovery
from firmwatch.plans.requests import run_request_batch
from firmwatch.plans.weekly import publish_snapshot, published_snapshots, run_weekly_stats
from firmwatch.sources.store import publish, read_version
from firmwatch.sources.tables import Tables


def test_daily_run_publishes_catalog_and_notify_outputs(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    result = run_daily(t, SAMPLE_CALENDAR, scratch_dir, "2026-12-31")
    catalog = read_version(spark, scratch_dir, "models", "2026-12-31")
    assert catalog.count() == t.models.count()
    outbox = read_version(spark, scratch_dir, "outbox", "2026-12-31")
    assert outbox.count() == result.notify.outbox.count() <= SAMPLE_CALENDAR.cap
    assert os.path.isdir(os.path.join(scratch_dir, "catalog_snapshot", "version=2026-12-31")) == (
        not result.check.changes.isEmpty()
    )
    with pytest.raises(Exception):
        publish(catalog, scratch_dir, "models", "2026-12-31")


def test_rerun_resumes_without_rewriting(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    run_notify_again(t, SAMPLE_CALENDAR, scratch_dir, "r1")
    marker = os.path.join(scratch_dir, "outbox", "version=r1", "_SUCCESS")
    stamp = os.stat(marker).st_mtime_ns
    run_notify_again(t, SAMPLE_CALENDAR, scratch_dir, "r1")
    assert os.stat(marker).st_mtime_ns == stamp


def test_discovery_and_weekly_and_requests_publish(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    found = run_discovery(t, SAMPLE_CALENDAR.crawl_date, scratch_dir, "w52")
    assert read_version(spark, scratch_dir, "models", "w52").count() == t.models.count() + found.added.count()
    run_weekly_stats(t, SAMPLE_CALENDAR.stats_as_of, scratch_dir)
    run_weekly_stats(t, SAMPLE_CALENDAR.stats_as_of, scratch_dir)
    popularity = published_snapshots(spark, os.path.join(scratch_dir, "popularity"))
    assert popularity.count() == popularity.select("mobo").distinct().count() > 0
    batch = run_request_batch(t, scratch_dir, "b1")
    assert read_version(spark, scratch_dir, "subscribers", "b1").count() == batch.subscribers.count()


def test_ingest_publishes_typed_table_and_rejects(spark, sf0001, scratch_dir):
    from firmwatch.plans.ingest import run_ingest

    result = run_ingest(spark, sf0001, "models", scratch_dir, "v1")
    assert read_version(spark, scratch_dir, "models", "v1").schema["helddate"].dataType.simpleString() == "date"
    assert read_version(spark, scratch_dir, "models_date_rejects", "v1").count() == result.rejects.count()


def test_mistyped_or_missing_column_fails(spark, scratch_dir):
    from firmwatch.sources.tables import SchemaMismatch, read_table

    # A made-up catalog file whose helddate is a number and whose release column is missing.
    spark.createDataFrame(
        [("m1", "A", "AMD", "AM5", "l", "b", "1.0", 20240101)],
        "id string, model string, maker string, socket string, link string, biospage string, heldversion string, helddate int",
    ).write.parquet(os.path.join(scratch_dir, "models.parquet"))
    with pytest.raises(SchemaMismatch, match="helddate.*release|missing column release"):
        read_table(spark, scratch_dir, "models")


def test_maintenance_runs_publish_next_versions(spark, sf0001, scratch_dir):
    from firmwatch.plans.maintenance import run_confirmations, run_import_snapshot, run_unsubscribes, run_upsert_snapshot

    t = Tables(spark, sf0001)
    upserted = run_upsert_snapshot(t, scratch_dir, "u1")
    imported = run_import_snapshot(t, scratch_dir, "i1")
    assert read_version(spark, scratch_dir, "models", "u1").count() == upserted.count()
    assert read_version(spark, scratch_dir, "models", "i1").count() == imported.count() >= t.models.count()
    confirmed = run_confirmations(t, scratch_dir, "c1")
    assert confirmed.count() == t.subscribers.count()
    remaining = run_unsubscribes(t, os.path.join(scratch_dir, "second"), "x1")
    assert remaining.where("id = 'dummy'").count() == 1


def test_force_realert_run_publishes_matches(spark, sf0001, scratch_dir):
    from firmwatch.plans.maintenance import run_force_realert

    updated = run_force_realert(Tables(spark, sf0001), scratch_dir, "r1")
    matches = read_version(spark, scratch_dir, "realert_matches", "r1")
    assert matches.count() == updated.where("matched").count() > 0
    assert matches.select("mobo").distinct().count() == 1


def test_admin_commands_publish_next_tables(spark, sf0001, scratch_dir):
    from firmwatch.plans.maintenance import run_admin_commands

    t = Tables(spark, sf0001)
    outcome = run_admin_commands(t, scratch_dir, "a1")
    for table, before in (("subscribers", t.subscribers), ("models", t.models)):
        after = read_version(spark, scratch_dir, table, "a1")
        assert after.schema == before.schema
        assert after.count() == before.count() - outcome.where(f"deleted and table_name = '{table}'").count()
    report = read_version(spark, scratch_dir, "command_report", "a1")
    assert report.count() == t.admin_commands.select("command_id").distinct().count()
    assert report.agg({"matched": "sum"}).first()[0] == outcome.agg({"commands": "sum"}).first()[0]
    assert report.where("command = 'view_users' and matched > 0").isEmpty()


def test_publishing_a_date_again_replaces_that_date_only(spark, scratch_dir):
    def snapshot(day: str, count: int):
        return spark.createDataFrame([(day, "P", count)], "snapshot_date string, mobo string, count long")

    def files() -> dict[str, int]:
        return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(scratch_dir) for n in names}

    publish_snapshot(snapshot("2026-12-15", 1), scratch_dir, "2026-12-15")
    publish_snapshot(snapshot("2026-12-22", 2), scratch_dir, "2026-12-22")
    before = files()
    publish_snapshot(snapshot("2026-12-22", 3), scratch_dir, "2026-12-22")
    found = published_snapshots(spark, scratch_dir).collect()
    assert sorted((str(r.snapshot_date), r["count"]) for r in found) == [("2026-12-15", 1), ("2026-12-22", 3)]
    after = files()
    assert before.items() <= after.items() and all("2026-12-22" in name for name in after.keys() - before.keys())


def test_late_rows_join_their_day_without_loading_others(spark, sf0001, scratch_dir):
    from firmwatch.sources.day_logs import load_log, read_days

    t = Tables(spark, sf0001)
    whole = t.deliveries.count()
    first = load_log(t, "deliveries", scratch_dir).collect()
    assert sum(r.stored + r.copies for r in first) == whole
    again = load_log(t, "deliveries", scratch_dir).collect()
    assert [(r.day, r.stored) for r in sorted(again)] == [(r.day, r.stored) for r in sorted(first)]
    assert sum(r.copies for r in again) == whole
    days = {r.day: r.stored for r in first}
    late = t.deliveries.limit(3).selectExpr("concat('late-', row_number() over (order by message_id)) message_id", "user_id", "ts", "kind", "ok", "error")
    late = late.unionByName(t.deliveries.limit(20))
    late.write.parquet(os.path.join(scratch_dir, "new", "deliveries.parquet"))
    stamps = {d: os.stat(f"{scratch_dir}/deliveries/day={d}").st_mtime_ns for d in days}
    report = load_log(Tables(spark, os.path.join(scratch_dir, "new")), "deliveries", scratch_dir).collect()
    assert sum(r.stored - days[r.day] for r in report) == 3
    grown = {r.day for r in report if r.stored > days[r.day]}
    assert grown and all((os.stat(f"{scratch_dir}/deliveries/day={d}").st_mtime_ns != stamps[d]) == (d in grown) for d in days)
    (one,) = list(grown)[:1]
    plan = read_days(spark, scratch_dir, "deliveries", [one])
    assert all(f"day={one}/" in f for f in plan.inputFiles())


def test_counters_of_a_run_come_from_writing_its_tables(spark, sf0001, scratch_dir):
    """They equal those that separate counts give."""
    result = run_daily(Tables(spark, sf0001), SAMPLE_CALENDAR, scratch_dir, "c1")
    for name, counted in (("run_summary_check", result.check.summary), ("run_summary_notify", result.notify.summary)):
        assert [r.asDict() for r in read_version(spark, scratch_dir, name, "c1").collect()] == [r.asDict() for r in counted.collect()]

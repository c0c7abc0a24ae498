"""Distributed positions and the cap cutoff equal their sequential definitions, hot groups included."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmwatch.functions.ordering import position_in_group, with_position
from firmwatch.operators.subscribers import reach_cutoff

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 50)), min_size=0, max_size=60, unique_by=lambda t: t[1]))
def test_with_position_is_dense_rank_of_total_order(spark, rows):
    df = spark.createDataFrame([(f"id{k:03d}", d) for d, k in rows], "id string, donator boolean").repartition(5)
    got = {r.id: r.position for r in with_position(df, [F.col("donator").desc(), F.col("id")]).collect()}
    ordered = sorted(rows, key=lambda t: (not t[0], f"id{t[1]:03d}"))
    assert got == {f"id{k:03d}": i + 1 for i, (_, k) in enumerate(ordered)}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", None]), st.integers(0, 5000)), min_size=1, max_size=80))
def test_position_in_group_matches_sequential_count(spark, rows):
    base = datetime(2026, 12, 1)
    data = [(i, base + timedelta(milliseconds=ms), client) for i, (client, ms) in enumerate(rows)]
    df = spark.createDataFrame(data, "request_id long, ts timestamp, client string")
    two_levels = [F.floor(F.unix_micros("ts") / F.lit(1_000_000)), F.floor(F.unix_micros("ts") / F.lit(1000))]
    got = {
        r.request_id: r.position
        for r in position_in_group(
            df, ["client"], [F.col("ts"), F.col("request_id")], F.floor(F.unix_micros("ts") / F.lit(1000))
        ).collect()
    }
    nested = {
        r.request_id: r.position
        for r in position_in_group(df, ["client"], [F.col("ts"), F.col("request_id")], two_levels).collect()
    }
    want = {}
    for client in {c for _, _, c in data}:
        members = sorted((ts, rid) for rid, ts, c in data if c == client)
        want.update({rid: i + 1 for i, (_, rid) in enumerate(members)})
    assert got == want
    assert nested == want


@SETTINGS
@given(
    st.lists(st.sampled_from(["due", "due_failed", "current", "expired", "orphan"]), min_size=0, max_size=40),
    st.integers(1, 8),
)
def test_cutoff_equals_sequential_cap(spark, statuses, cap):
    data = [(i + 1, s.replace("_failed", ""), s == "due_failed") for i, s in enumerate(statuses)]
    df = spark.createDataFrame(data, "position long, status string, failed boolean")
    got = {r.position: r.reached for r in reach_cutoff(df, (F.col("status") == "due") & ~F.col("failed"), cap).collect()}
    sent, want = 0, {}
    for pos, status, failed in data:
        want[pos] = sent < cap
        if status == "due" and not failed:
            sent += 1
    assert got == want

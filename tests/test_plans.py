"""Physical plans: no Python in batch jobs, no cartesian products, filters and projections reach the scan."""

from __future__ import annotations

import inspect

import pytest

from firmwatch.jobs import catalog, releases, reports, requests, stats, subscribers

MODULES = (catalog, releases, reports, requests, stats, subscribers)


def batch_jobs():
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(batch_jobs()))
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = plan_text(batch_jobs()[name](spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert marker not in plan, f"{name}: {marker}"


def test_run_day_filter_reaches_fetch_log_scan(spark, sf0001):
    df = releases.detect_updates(spark, sf0001)
    scans = [line for line in plan_text(df).split("\n") if "FileScan parquet" in line]
    fetch_scans = [s for s in scans if "fetch_log" in s]
    assert fetch_scans and all("EqualTo(run_date" in s for s in fetch_scans)


def test_socket_counts_reads_only_needed_columns(spark, sf0001):
    df = stats.socket_counts(spark, sf0001)
    scans = [line for line in plan_text(df).split("\n") if "FileScan parquet" in line]
    models = [s for s in scans if "models.parquet" in s]
    subs = [s for s in scans if "subscribers.parquet" in s]
    assert models and subs
    assert all(s[s.index("ReadSchema:"):].count(":") == 4 for s in models)  # model, id, socket
    assert all("email" not in s[s.index("ReadSchema:"):] for s in subs)

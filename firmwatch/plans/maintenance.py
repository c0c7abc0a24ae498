"""Catalog and subscriber maintenance runs that publish the next table version.

Each run reads the current tables, computes the next version with one
mutation operator and publishes it (and its report rows) under ``version``;
the version it read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmwatch.operators import admin
from firmwatch.operators import requests as req
from firmwatch.operators.common import MODEL_COLUMNS, SUBSCRIBER_COLUMNS
from firmwatch.operators.mutate import insert_missing, upsert
from firmwatch.operators.subscribers import force_realert
from firmwatch.sources.store import publish, read_version
from firmwatch.sources.tables import Tables, read_table, with_file_order


def _snapshot_in_file_order(t: Tables) -> DataFrame:
    return with_file_order(read_table(t.spark, t.root, "catalog_snapshot"))


def run_upsert_snapshot(t: Tables, out_root: str, version: str) -> DataFrame:
    """Upsert the exported snapshot into the catalog by id (last snapshot row per id wins)."""
    nxt = upsert(t.models, _snapshot_in_file_order(t), key="id", seq="file_order").select(*MODEL_COLUMNS)
    publish(nxt, out_root, "models", version)
    return nxt


def run_import_snapshot(t: Tables, out_root: str, version: str) -> DataFrame:
    """Add the snapshot's ids the catalog lacks (first snapshot row per id wins)."""
    nxt = insert_missing(t.models, _snapshot_in_file_order(t), key="id", seq="file_order").select(*MODEL_COLUMNS)
    publish(nxt, out_root, "models", version)
    return nxt


def run_confirmations(t: Tables, out_root: str, version: str) -> DataFrame:
    """Mark every subscriber whose id a confirm request carries as verified; publish outcomes too."""
    outcomes = req.apply_confirmations(t.requests, t.subscribers)
    nxt = req.confirm_subscribers(t.subscribers, outcomes).select(*SUBSCRIBER_COLUMNS)
    publish(outcomes, out_root, "confirm_outcomes", version)
    publish(nxt, out_root, "subscribers", version)
    return nxt


def run_unsubscribes(t: Tables, out_root: str, version: str) -> DataFrame:
    """Delete the subscribers whose email an unsubscribe request names; publish outcomes too."""
    outcomes = req.apply_unsubscribes(t.requests, t.subscribers)
    nxt = req.remove_unsubscribed(t.subscribers, outcomes).select(*SUBSCRIBER_COLUMNS)
    publish(outcomes, out_root, "unsubscribe_outcomes", version)
    publish(nxt, out_root, "subscribers", version)
    return nxt


def run_force_realert(t: Tables, out_root: str, version: str) -> DataFrame:
    """Reset the most subscribed product's subscribers so the next run alerts them again."""
    updated = force_realert(t.subscribers)
    publish(updated.select(*SUBSCRIBER_COLUMNS), out_root, "subscribers", version)
    publish(updated.where("matched").select("id", "mobo"), out_root, "realert_matches", version)
    return updated


def run_admin_commands(t: Tables, out_root: str, version: str) -> DataFrame:
    """Apply the logged maintenance commands: publish what each found, the next subscribers and the next catalog."""
    publish(admin.command_matches(t.admin_commands, t.subscribers, t.models), out_root, "command_matches", version)
    matches = read_version(t.spark, out_root, "command_matches", version)
    publish(admin.command_report(t.admin_commands, matches), out_root, "command_report", version)
    publish(admin.next_subscribers(t.subscribers, matches), out_root, "subscribers", version)
    publish(admin.next_models(t.models, matches), out_root, "models", version)
    return admin.matched_records(matches, t.subscribers)

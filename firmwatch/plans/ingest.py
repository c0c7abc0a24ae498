"""Import of the raw stored tables into typed tables, with a reject list for bad date text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from firmwatch.operators.quality import ingest
from firmwatch.sources.store import publish
from firmwatch.sources.tables import read_table


class Ingested(NamedTuple):
    typed: DataFrame
    rejects: DataFrame


def run_ingest(spark: SparkSession, root: str, table: str, out_root: str, version: str) -> Ingested:
    """Read ``table`` with its declared schema (failing on a missing or mistyped column),
    type its date columns and publish the typed table and its rejects as ``version``."""
    typed, rejects = ingest(read_table(spark, root, table), table)
    publish(typed, out_root, table, version)
    publish(rejects, out_root, f"{table}_date_rejects", version)
    return Ingested(typed, rejects)

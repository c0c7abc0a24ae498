"""Streams equal their batch definitions across micro-batches, late rows, copies and a restart."""

from __future__ import annotations

import os
import shutil
import uuid

import pyarrow.parquet as pq
import pytest
from firmwatch.operators.common import typed_models
from firmwatch.operators.releases import apply_updates
from firmwatch.sources.tables import Tables
from firmwatch.streaming.catalog import CatalogStream
from firmwatch.streaming.runner import  table_stream


def split_table(src_dir: str, table: str, out_dir: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in file order; consecutive files overlap by a few rows (logged copies)."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    n = data.num_rows
    step = -(-n // parts)
    paths = []
    for i in range(parts):
        lo, hi = i * step, min(n, (i + 1) * step + 3)
        path = os.path.join(out_dir, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_each_rise_reaches_the_catalog_and_repeats_emit_nothing(spark, sf001, scratch_dir):
    models = typed_models(Tables(spark, sf001).models)
    landing, base = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    os.makedirs(landing)
    files = split_table(sf001, "fetch_log", scratch_dir, 3)
    catalogs = []
    # The last run sees attempts again that an earlier one has read.
    for i, arrived in enumerate((files[:2], files[2:], files[:1])):
        for f in arrived:
            shutil.copy(f, os.path.join(landing, f"fetch_log-{i}-{os.path.basename(f)}"))
        stream = CatalogStream(spark, models, base)  # a new process continues where the last one stopped
        stream.start(table_stream(spark, landing, "fetch_log", max_files_per_trigger=1)).awaitTermination()
        catalogs.append(rows(stream.catalog().where("helddate is not null"), ["id", "heldversion", "helddate"]))
        written = spark.read.parquet(f"{base}/changes").count()
        if i == 1:
            before = written
    assert catalogs[0] != catalogs[1] == catalogs[2] and written == before
    whole = apply_updates(models, stream.changes()).where("helddate is not null")
    assert rows(whole, ["id", "heldversion", "helddate"]) == catalogs[2]
    assert stream.catalog().count() == models.count()

"""Session settings the jobs are designed for.

Adaptive execution re-plans joins at runtime: it broadcasts a side only once
its measured size is under the threshold, coalesces small shuffle partitions
and splits skewed join partitions (a product can hold a fifth of all
subscribers).  Timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 200 * 1024 * 1024, cores: int = 8) -> int:
    """Initial shuffle partition count so each partition of the largest shuffle stays near ``target_bytes``.

    Adaptive execution coalesces small partitions afterwards, so starting high
    only costs scheduling, while starting low makes tasks spill.  Never fewer
    than two waves of the cluster's cores.
    """
    return max(2 * cores, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "firmwatch", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

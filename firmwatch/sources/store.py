"""Durable intermediate results and versioned table outputs.

Lineage is cut with reliable ``checkpoint()`` into the shared folder the
cluster names in ``spark.checkpoint.dir``; a lost executor then re-reads the
checkpoint instead of recomputing an order-dependent value differently.

Outputs are published as whole versions: each write goes to a new directory
``<root>/<table>/version=<version>``, so a job never overwrites the version it
is reading and a reader sees either the old or the new version, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``, a shared
    folder).  A single-machine session (``local`` master) without one gets a
    fresh private folder, since there all tasks share the one local disk.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="firmwatch-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a shared folder (for example on HDFS or an object store) "
        "so order-dependent results survive executor loss"
    )


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and continue from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` into the checkpoint folder as Parquet and continue from there.

    For large frames that several branches read: compressed, and each branch reads only its columns.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def version_path(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/{table}/version={version}"


def publish(df: DataFrame, root: str, table: str, version: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of ``table`` under ``root``; refuses to overwrite."""
    path = version_path(root, table, version)
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def read_version(spark: SparkSession, root: str, table: str, version: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(version_path(root, table, version))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store its path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def complete_versions(spark: SparkSession, root: str, table: str) -> list[str]:
    """Names of a table's finished versions, in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}")
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []
    versions = sorted(n.removeprefix("version=") for n in names if n.startswith("version="))
    return [v for v in versions if is_complete(spark, version_path(root, table, v))]


def is_complete(spark: SparkSession, path: str) -> bool:
    """An output folder is complete when it holds Spark's success marker."""
    return exists(spark, path + "/_SUCCESS")

"""Running a streaming aggregate to a durable, restartable result table.

Streams read a folder of arriving Parquet files with the table's explicit
schema.  Aggregates run in update mode: each micro-batch writes only the keys
whose values changed, to ``<out>/batch_id=<n>/attempt=<uuid>``.  The current
result is, per key, the row of the highest batch id.  A restarted query
resumes from its checkpoint; a micro-batch replayed after a failure writes the
same rows again under a new attempt, which the reader collapses, so nothing is
lost or counted twice and no earlier output is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from firmwatch.sources.store import checkpoint_dir
from firmwatch.sources.tables import RAW_SCHEMAS, check_schema


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``table`` arriving in ``folder`` (``<table>*.parquet``).

    Files already present are checked against the declared schema first, so a
    missing or mistyped column fails before the stream starts.
    """
    try:
        present = spark.read.parquet(f"{folder.rstrip('/')}/{table}*.parquet").schema
    except Exception as exc:  # nothing has arrived yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        present = None
    if present is not None:
        check_schema(present, RAW_SCHEMAS[table], table)
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A match may be a file or a folder of part files.
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


#: Keyed state lies in RocksDB on the executors' disks, not in their heap, and a checkpoint stores only what changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB; the session's own settings stay."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_update_stream(
    aggregate: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    then: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start writing the rows of each micro-batch under ``out_dir``.

    ``then`` gets the rows as written, with the micro-batch's number.  After a
    failure it may get the same micro-batch again.
    """
    schema = aggregate.schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(path)
        if then:
            then(batch.sparkSession.read.schema(schema).parquet(path), batch_id)

    writer = aggregate.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(aggregate.sparkSession):
        return writer.start()


def written_rows(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All rows that micro-batches have written, with their ``batch_id``; a replayed one may be there twice."""
    layout = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.parquet(out_dir).select(*layout.names)
    except Exception as exc:  # no micro-batch has written anything yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], layout)
        raise


def current_result(spark: SparkSession, out_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Per key, the values written by the latest micro-batch."""
    written = written_rows(spark, out_dir, schema)
    values = [c for c in schema.names if c not in keys]
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def stream_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a stream's output and checkpoint under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def run_to_result(
    spark: SparkSession, aggregate: DataFrame, keys: list[str], name: str, result=current_result
) -> DataFrame:
    """Run a stream over everything available now and return its ``result`` (by default the latest row per key).

    Output and checkpoint go to a new folder under the session's checkpoint folder.
    """
    base = stream_folder(spark, name)
    schema = aggregate.schema
    start_update_stream(aggregate, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return result(spark, f"{base}/out", schema, keys)

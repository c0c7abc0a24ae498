"""The service's logs as tables kept by day, for jobs that need one day.

Each log lies in ``<root>/<log>/day=<date>/``.  A row belongs to its own day however
late it arrives, and logged copies are stored once.  A load reads only the days
its rows fall on and adds files to those; nothing that is stored is rewritten.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmwatch.functions.dates import utc_date
from firmwatch.sources.store import exists
from firmwatch.sources.tables import RAW_SCHEMAS, Tables

#: The key that logged copies share.
LOG_KEYS = {"requests": "request_id", "fetch_log": "fetch_id", "deliveries": "message_id"}
#: Files that a load adds to a day at most.
FILES_PER_DAY = 16


def day_of(log: str) -> Column:
    """The day that a row of a log belongs to."""
    return F.col("run_date") if log == "fetch_log" else utc_date("ts")


def read_days(spark: SparkSession, root: str, log: str, days: list[date]) -> DataFrame:
    """The stored rows of some days, with the log's columns and ``day``; other days aren't even listed."""
    base = f"{root.rstrip('/')}/{log}"
    paths = [path for d in days if exists(spark, path := f"{base}/day={d}")]
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in RAW_SCHEMAS[log].fields)}, day date"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths)


def _per_day(rows: DataFrame) -> DataFrame:
    ends = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), *ends)


def load_log(t: Tables, log: str, root: str) -> DataFrame:
    """Store what is new in a log.  One row per day that it has rows of.

    Columns: log, day, stored (rows the day holds now), copies (the log's rows that
    were left out), first_ts, last_ts (of the stored rows).
    """
    key, rows = LOG_KEYS[log], getattr(t, log).withColumn("day", day_of(log))
    arrived = {r.day: r.n for r in _per_day(rows).select("day", "n").collect()}
    days = sorted(arrived)
    before = read_days(t.spark, root, log, days).select("day", key)
    held = {r["day"]: r["count"] for r in before.groupBy("day").count().collect()}
    # Rows of a key meet in one task, and a day's rows in FILES_PER_DAY tasks at most.
    dealt = rows.withColumn("_file", F.pmod(F.xxhash64(key), F.lit(FILES_PER_DAY))).repartition("day", "_file")
    new = dealt.dropDuplicates(["day", "_file", key]).drop("_file")
    if held:
        new = new.join(before, ["day", key], "left_anti")
    new.write.mode("append").partitionBy("day").parquet(f"{root.rstrip('/')}/{log}")

    stored = _per_day(read_days(t.spark, root, log, days))
    # One row per day.
    known = t.spark.createDataFrame([(d, n, held.get(d, 0)) for d, n in arrived.items()], "day date, arrived long, held long")
    copies = F.col("arrived") - (F.col("n") - F.col("held"))
    return stored.join(F.broadcast(known), "day").select(
        F.lit(log).alias("log"), "day", F.col("n").alias("stored"), copies.alias("copies"), "first_ts", "last_ts"
    )

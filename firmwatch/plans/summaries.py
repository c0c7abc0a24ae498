"""Run-summary rows: the counters each job's report prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def counted_row(spark: SparkSession, title: str, counts: dict[str, int]) -> DataFrame:
    """The row of ``summary_row`` from counters that were observed while the run's tables were written."""
    values = (title, counts["total"], counts["success"], counts["errors"], counts.get("users_deleted"))
    return spark.createDataFrame([values], "title string, total long, success long, errors long, users_deleted long")


def summary_row(
    title: str,
    total: DataFrame,
    success: DataFrame,
    errors: DataFrame,
    users_deleted: DataFrame | None = None,
) -> DataFrame:
    """One row ``(title, total, success, errors, users_deleted)`` from one-row counter frames.

    Each counter frame is a global aggregate with a single column ``v``, so the
    cross joins below join single rows.
    """
    row = (
        total.select(F.col("v").cast("long").alias("total"))
        .crossJoin(success.select(F.col("v").cast("long").alias("success")))
        .crossJoin(errors.select(F.col("v").cast("long").alias("errors")))
    )
    if users_deleted is None:
        row = row.withColumn("users_deleted", F.lit(None).cast("long"))
    else:
        row = row.crossJoin(users_deleted.select(F.col("v").cast("long").alias("users_deleted")))
    return row.select(F.lit(title).alias("title"), "total", "success", "errors", "users_deleted")

"""Mail receipts: daily quota, the report's quota line and failure troubleshooting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.dates import epoch_micros, utc_date
from firmwatch.functions.text import first_line
from firmwatch.operators.common import once_per

DAILY_LIMIT = 200


def quota_usage(deliveries: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Per UTC day: sent, failed and unknown receipts against the daily limit."""
    per_day = once_per(deliveries, "message_id", ["ts", "ok"]).groupBy(utc_date("ts").alias("day")).agg(
        F.count_if(F.col("ok") == F.lit(True)).alias("sent"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failed"),
        F.count_if(F.col("ok").isNull()).alias("unknown"),
    )
    return per_day.select(
        "day",
        "sent",
        "failed",
        "unknown",
        F.greatest(F.lit(limit) - F.col("sent"), F.lit(0)).cast("long").alias("remaining"),
        (F.col("sent") > F.lit(limit)).alias("over_limit"),
    )


def reset_text(seconds_left: Column) -> Column:
    """Human text for the time until the quota resets, rounded to whole minutes (halves up)."""
    minutes = F.floor((seconds_left + F.lit(30)) / F.lit(60)).cast("long")
    h = F.floor(minutes / F.lit(60)).cast("long")
    m = (minutes % F.lit(60)).cast("long")
    text = (
        F.when(h == 0, F.format_string("in %dm", m))
        .when(m == 0, F.format_string("in %dh", h))
        .otherwise(F.format_string("in %dh %dm", h, m))
    )
    return F.when(seconds_left.isNull(), F.lit("at an unknown time")).when(seconds_left <= 0, F.lit("any moment now")).otherwise(text)


def quota_status(deliveries: DataFrame, as_of: str | datetime, limit: int = DAILY_LIMIT) -> DataFrame:
    """One row: the day's successful mails up to ``as_of`` and the time until the UTC midnight reset."""
    now = epoch_micros(as_of)
    day_start = now - now % 86_400_000_000
    reset = day_start + 86_400_000_000
    # A plain range of ts, so that the scan skips files and row groups of other days.
    from_midnight = F.col("ts") >= F.timestamp_micros(F.lit(day_start))
    in_day = from_midnight & (F.col("ts") <= F.timestamp_micros(F.lit(now))) & (F.col("ok") == F.lit(True))
    used = once_per(deliveries.where(in_day), "message_id", []).agg(F.count(F.lit(1)).alias("used"))
    seconds_left = F.lit((reset - now) / 1_000_000.0)
    return used.select(
        F.date_from_unix_date(F.lit(day_start // 86_400_000_000).cast("int")).alias("day"),
        "used",
        F.greatest(F.lit(limit) - F.col("used"), F.lit(0)).cast("long").alias("remaining"),
        reset_text(seconds_left).alias("reset_in"),
    ).withColumn(
        "line",
        F.concat(F.col("used").cast("string"), F.lit(f"/{limit} daily emails used (resets "), F.col("reset_in"), F.lit(")")),
    )


def delivery_failures_by_error(deliveries: DataFrame) -> DataFrame:
    """Failed receipts per first line of the provider error, with users affected and time span."""
    failed = once_per(deliveries.where(F.col("ok") == F.lit(False)), "message_id", ["user_id", "ts", "error"])
    return failed.groupBy(first_line("error").alias("error_line")).agg(
        F.count(F.lit(1)).alias("failed"),
        F.countDistinct("user_id").alias("users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )

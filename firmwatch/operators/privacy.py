"""Removing what identifies people who aren't subscribers.

Addresses are kept for notifications only.  A value stays if a stored subscriber
has exactly that value; client addresses and the hidden form field go for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.operators.common import lookup_join, once_per

REQUEST_COLUMNS = ["request_id", "ts", "action", "email", "selected_mobo", "token"]


def _only_known(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Null each value of ``column`` that ``known`` doesn't hold; rows without a value aren't moved."""
    values = known.where(F.col(known.columns[0]).isNotNull()).distinct().toDF("_known")
    named = lookup_join(rows.where(F.col(column).isNotNull()), values, column, "_known", "left")
    return named.withColumn(column, F.col("_known")).drop("_known").unionByName(rows.where(F.col(column).isNull()))


def purge_requests(requests: DataFrame, subscribers: DataFrame) -> DataFrame:
    """The request log without the addresses and tokens of people who aren't subscribers; copies become one row."""
    once = once_per(requests, "request_id", REQUEST_COLUMNS)
    named = _only_known(once, "email", subscribers.select("email"))
    return _only_known(named, "token", subscribers.select("id")).select(*REQUEST_COLUMNS)


def purge_receipts(deliveries: DataFrame, subscribers: DataFrame) -> DataFrame:
    """The mail receipts of stored subscribers, unchanged."""
    known = subscribers.select(F.col("id").alias("_known")).distinct()
    return lookup_join(deliveries, known, "user_id", "_known", "inner").select(*deliveries.columns)

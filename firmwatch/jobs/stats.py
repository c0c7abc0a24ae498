"""Weekly statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmwatch.functions.dates import day
from firmwatch.jobs import SAMPLE_CALENDAR, Calendar
from firmwatch.operators import stats
from firmwatch.operators.common import typed_models, typed_subscribers
from firmwatch.sources.tables import Tables


def _facts(t: Tables) -> DataFrame:
    return stats.subscription_facts(typed_subscribers(t.subscribers), typed_models(t.models))


def subscription_facts(spark: SparkSession, root: str) -> DataFrame:
    """The flat statistics input: subscribers with their product's fields, plus products nobody follows."""
    return _facts(Tables(spark, root))


def model_popularity(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Subscribers per product with this week's signups, most popular first."""
    return stats.model_popularity(_facts(Tables(spark, root)), cal.stats_as_of)


def popular_models(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Products with at least two subscribers, most popular first."""
    return stats.popular_models(stats.model_popularity(_facts(Tables(spark, root)), cal.stats_as_of))


def weekly_updates(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Products released in the last week and how many of their subscribers were alerted recently."""
    return stats.weekly_updates(_facts(Tables(spark, root)), cal.stats_as_of)


def socket_distribution(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Subscribers per socket with each socket's share."""
    return stats.socket_distribution(stats.popularity_counts(_facts(Tables(spark, root)), cal.stats_as_of))


def socket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with a known product per product socket, the placeholder row left out."""
    t = Tables(spark, root)
    return stats.socket_counts(t.subscribers, t.models)


def stats_snapshot(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """The popularity table stamped with the snapshot date."""
    counts = stats.popularity_counts(_facts(Tables(spark, root)), cal.stats_as_of)
    return counts.select(day(cal.stats_as_of).alias("snapshot_date"), "mobo", "socket", "maker", "count", "signups")

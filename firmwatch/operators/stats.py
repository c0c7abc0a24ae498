"""Subscriber statistics: the weekly popularity tables and their side views.

``subscription_facts`` is the flat input: every real subscriber with their
product's fields, plus products that have a held date and no subscriber at all.
A *user row* is one with a non-null ``signupdate``.  ``recent(d)`` means ``d``
is on or after ``as_of - 7`` days (future dates too; null never).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.dates import day, to_date_value
from firmwatch.functions.ordering import with_position
from firmwatch.functions.text import present
from firmwatch.operators.common import SENTINEL_ID, SENTINEL_MOBO, lookup_join, products_by_name

RECENT_DAYS = 7
FACT_COLUMNS = ["mobo", "signupdate", "lastcontacted", "givendate", "socket", "maker", "helddate", "heldversion"]


def recent(c, as_of: date | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    since = to_date_value(as_of) - timedelta(days=RECENT_DAYS)
    return F.coalesce(c >= day(since), F.lit(False))


def subscription_facts(subscribers_typed: DataFrame, models_typed: DataFrame) -> DataFrame:
    """Columns: mobo, signupdate, lastcontacted, givendate, socket, maker, helddate, heldversion."""
    products = products_by_name(models_typed, ["socket", "maker", "helddate", "heldversion"])
    subs = subscribers_typed.where(F.col("mobo").isNotNull() & (F.col("mobo") != F.lit(SENTINEL_MOBO)))
    facts = subs.select("mobo", "signupdate", "lastcontacted", "givendate")
    part_one = lookup_join(facts, products, "mobo", "model", "left").select(*FACT_COLUMNS)
    # Distinct names are reduced map-side first, so a very popular product is one row before the shuffle.
    subscribed = subscribers_typed.where(F.col("mobo").isNotNull()).select(F.col("mobo").alias("model")).distinct()
    lonely = products.where(F.col("helddate").isNotNull()).join(subscribed, "model", "left_anti")
    part_two = lonely.select(
        F.col("model").alias("mobo"),
        F.lit(None).cast("date").alias("signupdate"),
        F.lit(None).cast("date").alias("lastcontacted"),
        F.lit(None).cast("date").alias("givendate"),
        "socket",
        "maker",
        "helddate",
        "heldversion",
    )
    return part_one.unionByName(part_two)


def popularity_counts(facts: DataFrame, as_of: date | str) -> DataFrame:
    """Per product with socket and maker present: user rows and recent signups."""
    users = facts.where(F.col("signupdate").isNotNull() & present("socket") & present("maker"))
    return users.groupBy("mobo", "socket", "maker").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(recent("signupdate", as_of)).alias("signups")
    )


def model_popularity(facts: DataFrame, as_of: date | str) -> DataFrame:
    """Columns: rank, mobo, socket, maker, count, signups; most popular first, ties by name."""
    counts = popularity_counts(facts, as_of)
    ranked = with_position(counts, [F.col("count").desc(), F.col("mobo").asc()], "rank")
    return ranked.select("rank", "mobo", "socket", "maker", "count", "signups")


def popular_models(popularity: DataFrame, min_count: int = 2) -> DataFrame:
    """Products with at least ``min_count`` subscribers.

    The kept rows are a prefix of the popularity order, so their rank carries over.
    """
    return popularity.where(F.col("count") >= min_count).select("rank", "mobo", "socket", "count")


def weekly_updates(facts: DataFrame, as_of: date | str) -> DataFrame:
    """Products whose release is recent, with the user rows alerted recently (versions not compared)."""
    rows = facts.where(recent("helddate", as_of) & present("heldversion"))
    notified = F.col("signupdate").isNotNull() & recent("lastcontacted", as_of) & recent("givendate", as_of)
    return rows.groupBy("mobo", "helddate", "heldversion").agg(F.count_if(notified).alias("notified"))


def socket_distribution(popularity: DataFrame) -> DataFrame:
    """Subscribers per socket from the popularity table, with each socket's share."""
    per_socket = popularity.groupBy("socket").agg(F.sum("count").cast("long").alias("count"))
    total = popularity.agg(F.sum("count").cast("double").alias("_total"))
    return per_socket.crossJoin(F.broadcast(total)).select(
        "socket", "count", (F.col("count").cast("double") / F.col("_total")).alias("share")
    )


def socket_counts(subscribers: DataFrame, models: DataFrame) -> DataFrame:
    """Non-sentinel subscribers with a known product, per product socket."""
    products = products_by_name(models, ["socket"]).select(F.col("model").alias("mobo"), "socket")
    subs = subscribers.where(F.col("id") != F.lit(SENTINEL_ID)).groupBy("mobo").agg(F.count(F.lit(1)).alias("_n"))
    return subs.join(products, "mobo").groupBy("socket").agg(F.sum("_n").cast("long").alias("users"))


def signup_cohorts(subscribers_typed: DataFrame, models: DataFrame) -> DataFrame:
    """Subscribers by signup month: verification state, donators and orphans."""
    names = models.select(F.col("model").alias("mobo")).distinct().withColumn("_known", F.lit(True))
    # Counted per product before the join, so that a very popular one is one row per month.
    per_product = subscribers_typed.groupBy(F.trunc("signupdate", "month").alias("cohort"), "mobo").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("verified") == F.lit(True)).alias("verified_true"),
        F.count_if(F.col("verified") == F.lit(False)).alias("verified_false"),
        F.count_if(F.col("verified").isNull()).alias("verified_null"),
        F.count_if(F.col("donator") == F.lit(True)).alias("donators"),
        F.count_if(F.col("id") != F.lit(SENTINEL_ID)).alias("orphans"),
    )
    counts = ["subscribers", "verified_true", "verified_false", "verified_null", "donators"]
    orphans = F.sum(F.when(F.col("_known").isNull(), F.col("orphans")).otherwise(0)).alias("orphans")
    return per_product.join(names, "mobo", "left").groupBy("cohort").agg(*[F.sum(c).alias(c) for c in counts], orphans)


def subscriber_lag(classified: DataFrame) -> DataFrame:
    """Per product with due subscribers: due, never given, and the largest lag in days."""
    due = classified.where(F.col("status") == "due")
    return due.groupBy("mobo").agg(
        F.count(F.lit(1)).alias("due"),
        F.count_if(F.col("givendate").isNull()).alias("never_given"),
        F.max(F.datediff("p_helddate", "givendate")).cast("int").alias("max_lag_days"),
    )


def alert_backlog(classified: DataFrame, cap: int = 160) -> DataFrame:
    """One row: due subscribers, due donators, orphans, expired and daily runs needed at ``cap``."""
    status = F.col("status")
    agg = classified.agg(
        F.count_if(status == "due").alias("due"),
        F.count_if((status == "due") & (F.col("donator") == F.lit(True))).alias("donators_due"),
        F.count_if(status == "orphan").alias("orphans"),
        F.count_if(status == "expired").alias("expired"),
    )
    return agg.withColumn("days_to_clear", F.ceil(F.col("due") / F.lit(cap)).cast("long"))


def approx_lag_quantiles(classified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product socket: due subscribers with a given date and approximate p50 and p90 lag.

    ``percentile_approx`` keeps a bounded sketch per socket, so a socket holding
    most subscribers costs no more memory than a small one.
    """
    due = classified.where((F.col("status") == "due") & F.col("givendate").isNotNull())
    lag = F.datediff("p_helddate", "givendate")
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return due.groupBy(F.col("p_socket").alias("socket")).agg(F.count(F.lit(1)).alias("due"), q.alias("_q")).select(
        "socket", "due", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")
    )


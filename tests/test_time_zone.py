"""Results do not depend on the session time zone: days, minutes and hours are UTC by construction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firmwatch.jobs import catalog, requests, subscribers


def digest(df):
    # Timestamps are compared as epoch microseconds, which no zone changes.
    df = df.select(*[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes])
    return tuple(df.select(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.count(F.lit(1))).first())


@pytest.mark.parametrize(
    "job",
    [requests.quota_usage, requests.rate_limit, requests.request_funnel_daily, catalog.extract_listing,
     subscribers.expired_unverified],
)
def test_same_result_in_any_session_zone(spark, sf0001, job):
    results = []
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(digest(job(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]

"""Every release that the vendor's pages have shown, with when each was listed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.dates import parse_ymd
from firmwatch.functions.pages import release_table_rows
from firmwatch.sources.store import durable


class ReleaseArchive(NamedTuple):
    releases: DataFrame  # url, version, release_date, first_seen, last_seen, listed
    rejects: DataFrame  # url, run_date, version and date_text of table rows that name no release


def release_archive(fetch_log: DataFrame) -> ReleaseArchive:
    """Collect the rows of all stored release tables; a release is ``listed`` if its page showed it last.

    Repeated and late pages change nothing, since only the earliest and latest
    page of each release counts.
    """
    page = F.struct("ts", "fetch_id").alias("page")
    # The html is read once and stays behind; what follows is small.
    tables = fetch_log.where(F.col("error").isNull()).select("url", "run_date", page, release_table_rows("html").alias("rows"))
    tables = durable(tables.where(F.col("rows").isNotNull()))
    latest = tables.groupBy("url").agg(F.max("page").alias("latest"))

    shown = tables.select("url", "run_date", "page", F.inline("rows"))
    shown = shown.withColumn("release_date", parse_ymd("date_text"))
    valid = (F.col("version") != "") & F.col("release_date").isNotNull()
    releases = shown.where(valid).groupBy("url", "version", "release_date").agg(
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"), F.max("page").alias("page")
    )
    listed = (F.col("page") == F.col("latest")).alias("listed")
    return ReleaseArchive(
        releases.join(latest, "url").select("url", "version", "release_date", "first_seen", "last_seen", listed),
        shown.where(~valid).select("url", "run_date", "version", "date_text").distinct(),
    )

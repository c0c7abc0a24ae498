"""Weekly discovery: from the latest listing crawl to onboarded catalog rows.

extract listing -> tracked sockets -> unknown names -> candidate release pages
-> first valid page -> catalog rows with new ids -> next catalog version.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.operators import catalog as cat
from firmwatch.operators.common import MODEL_COLUMNS
from firmwatch.plans.summaries import summary_row
from firmwatch.sources.snapshot import export_records, write_snapshot
from firmwatch.sources.store import durable, publish
from firmwatch.sources.tables import Tables

TITLE = "New Motherboards"


class Discovery(NamedTuple):
    listing: DataFrame  # the crawl's extracted entries and page errors
    listing_errors: DataFrame  # pages without a readable listing
    candidates: DataFrame  # unknown tracked names of the crawl
    onboarded: DataFrame  # one row per candidate, error or catalog fields
    added: DataFrame  # new catalog rows with ids (typed dates)
    errors: DataFrame  # candidates without a valid release page
    catalog: DataFrame  # next catalog version, dates as stored text
    summary: DataFrame  # one run-summary row


def discover(t: Tables, crawl_date: date | str) -> Discovery:
    listing = cat.crawl_listing(t.catalog_pages, crawl_date)
    known = cat.known_names(t.catalog_snapshot, t.models)
    candidates = durable(cat.new_models(listing, known, crawl_date))
    probes = cat.readable_probes(t.fetch_log, crawl_date)
    onboarded = durable(cat.onboard_models(cat.resolve_release_pages(candidates, probes), probes))
    ids = cat.assign_model_ids(candidates, t.catalog_pages).select("model", "id")
    added = onboarded.where(F.col("error").isNull()).join(ids, "model").select(*MODEL_COLUMNS)
    errors = onboarded.where(F.col("error").isNotNull()).select("model", "maker", "socket", "error")
    catalog = t.models.unionByName(export_records(added))
    merged = cat.merge_catalogs(t.catalog_snapshot, t.models)
    summary = summary_row(
        TITLE,
        total=merged.agg(F.count(F.lit(1)).alias("v")),
        success=candidates.agg(F.count(F.lit(1)).alias("v")),
        errors=errors.agg(F.count(F.lit(1)).alias("v")),
    )
    return Discovery(
        listing,
        listing.where(F.col("error").isNotNull()).select("page_id", "crawl_date", "error"),
        candidates,
        onboarded,
        added,
        errors,
        catalog,
        summary,
    )


def run_discovery(t: Tables, crawl_date: date | str, out_root: str, version: str) -> Discovery:
    """Compute and publish a discovery run as version ``version`` under ``out_root``.

    The catalog snapshot is rewritten only when products were added.
    """
    result = discover(t, crawl_date)
    publish(result.catalog, out_root, "models", version)
    publish(result.errors, out_root, "discovery_errors", version)
    publish(result.listing_errors, out_root, "listing_errors", version)
    publish(result.summary, out_root, "run_summary_discovery", version)
    if not result.added.isEmpty():
        write_snapshot(result.catalog, out_root, version)
    return result

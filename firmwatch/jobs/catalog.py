"""Catalog jobs: discovery steps, the public product table and catalog maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmwatch.jobs import SAMPLE_CALENDAR, Calendar
from firmwatch.functions.text import present
from firmwatch.operators import catalog as cat
from firmwatch.operators import search
from firmwatch.operators.common import MODEL_COLUMNS, typed_models
from firmwatch.operators.mutate import insert_missing, upsert
from firmwatch.operators.quality import ingest
from firmwatch.sources.tables import Tables, read_table, with_file_order


def extract_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every stored listing page, or one error row for a page without a readable listing."""
    return cat.extract_listing(Tables(spark, root).catalog_pages)


def relevant_listing(spark: SparkSession, root: str) -> DataFrame:
    """Listing entries on the four tracked sockets, compared lower-cased and untrimmed."""
    return cat.relevant_listing(cat.extract_listing(Tables(spark, root).catalog_pages))


def derive_catalog_fields(spark: SparkSession, root: str) -> DataFrame:
    """Maker, URL slug and product link for every readable listing entry."""
    listing = cat.extract_listing(Tables(spark, root).catalog_pages).where(F.col("error").isNull())
    return cat.derive_catalog_fields(listing).select("page_id", "pos", "model", "maker", "slug", "link")


def merge_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """One known product per name from the exported snapshot and the stored catalog; the snapshot's row wins."""
    t = Tables(spark, root)
    return cat.merge_catalogs(t.catalog_snapshot, t.models)


def _candidates(t: Tables, cal: Calendar) -> DataFrame:
    listing = cat.crawl_listing(t.catalog_pages, cal.crawl_date)
    return cat.new_models(listing, cat.known_names(t.catalog_snapshot, t.models), cal.crawl_date)


def new_models(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Tracked-socket names of the crawl that neither the catalog nor its snapshot knows, first listing per name."""
    return _candidates(Tables(spark, root), cal)


def resolve_release_pages(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """For each new product of the crawl, the first of its four candidate release pages that gave a readable release table."""
    t = Tables(spark, root)
    probes = cat.readable_probes(t.fetch_log, cal.crawl_date)
    return cat.resolve_release_pages(_candidates(t, cal), probes).select("model", "biospage", "candidate")


def onboard_models(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """A catalog row for each new product with a release page, or an error row naming it."""
    t = Tables(spark, root)
    probes = cat.readable_probes(t.fetch_log, cal.crawl_date)
    return cat.onboard_models(cat.resolve_release_pages(_candidates(t, cal), probes), probes)


def assign_model_ids(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """Stable new ids for the crawl's new products: base-36 onboarding time plus a name-derived suffix."""
    t = Tables(spark, root)
    return cat.assign_model_ids(_candidates(t, cal), t.catalog_pages)


def discovery_run(spark: SparkSession, root: str, cal: Calendar = SAMPLE_CALENDAR) -> DataFrame:
    """The catalog rows the weekly discovery adds, with their new ids."""
    from firmwatch.plans.discovery import discover

    return discover(Tables(spark, root), cal.crawl_date).added


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    """The public product table (products with a link and a release page) ranked by socket and name."""
    return cat.catalog_listing(Tables(spark, root).models)


def search_catalog(spark: SparkSession, root: str, term: str = "Pro", sockets: tuple[str, ...] = ("AM5", "1700")) -> DataFrame:
    """The public table filtered as the site's search box and socket buttons do."""
    return cat.search_catalog(cat.catalog_listing(Tables(spark, root).models), term, sockets)


def lookup_models(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of the product names chosen in submissions, with how often each was chosen."""
    t = Tables(spark, root)
    return cat.lookup_models(t.requests, typed_models(t.models))


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tracked names added to or removed from the vendor listing between consecutive crawls."""
    return cat.listing_changes(cat.extract_listing(Tables(spark, root).catalog_pages))


def export_catalog_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The records a catalog export writes: dates re-formatted as unpadded YYYY/M/D text."""
    from firmwatch.sources.snapshot import export_records

    return export_records(typed_models(Tables(spark, root).models))


def upsert_models(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows upserted into the catalog by id; the last snapshot row per id wins."""
    t = Tables(spark, root)
    snap = with_file_order(read_table(spark, root, "catalog_snapshot"))
    return upsert(t.models, snap, key="id", seq="file_order").select(*MODEL_COLUMNS)


def import_catalog_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows whose id is not stored, added to the catalog; the first snapshot row per id wins."""
    t = Tables(spark, root)
    snap = with_file_order(read_table(spark, root, "catalog_snapshot"))
    return insert_missing(t.models, snap, key="id", seq="file_order").select(*MODEL_COLUMNS)


def ingest_models(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalog with its date text typed strictly (bad text becomes null)."""
    typed, _rejects = ingest(Tables(spark, root).models, "models")
    return typed


def match_requested_names(spark: SparkSession, root: str) -> DataFrame:
    """The products of the public table that each name chosen in a submission could mean."""
    t = Tables(spark, root)
    return search.match_requested_names(t.requests, t.models.where(present("link") & present("biospage")))

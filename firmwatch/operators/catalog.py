"""Catalog discovery and browsing.

Discovery reads the vendor's listing pages, keeps entries on tracked sockets
whose exact name the service does not know yet, probes up to four candidate
release-page URLs per new product and onboards those with a readable release
table.  Browsing serves the public product table and its search box.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.dates import day, on_utc_day, parse_ymd, utc_date
from firmwatch.functions.ordering import with_position
from firmwatch.functions.pages import MISSING_LISTING_ERROR, listing_array_text, listing_entries, release_cells
from firmwatch.functions.text import maker_of, present, slug
from firmwatch.operators.common import (
    MODEL_COLUMNS,
    largest_per,
    products_by_name,
    smallest_per,
    tracked_socket,
)

# Public site and vendor addresses.
PRODUCT_BASE_URL = "https://mbvendor.example/mb/"
RELEASE_PAGE_HOSTS = ("https://www.mbvendor.example/mb/", "https://pg.mbvendor.example/mb/")
RELEASE_PAGE_NAMES = ("bios.html", "bios1.html")
NO_PAGE_ERROR_PREFIX = "No valid BIOS page URL found for "


def extract_listing(catalog_pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per listed entry, or one error row per page without a readable listing.

    Columns: page_id, crawl_date, pos, model, socket, platform, error (plus ``keep``).
    """
    entries = listing_entries(listing_array_text("html"))
    parsed = catalog_pages.select("page_id", *keep, utc_date("fetched_at").alias("crawl_date"), entries.alias("_entries"))
    exploded = parsed.select(
        "page_id", *keep, "crawl_date", "_entries", F.posexplode_outer("_entries").alias("pos", "_e")
    )
    return exploded.select(
        "page_id",
        *keep,
        "crawl_date",
        F.col("pos").cast("int").alias("pos"),
        F.get("_e", 0).alias("model"),
        F.get("_e", 1).alias("socket"),
        F.get("_e", 2).alias("platform"),
        F.when(F.col("_entries").isNull() | (F.size("_entries") == 0), F.lit(MISSING_LISTING_ERROR)).alias("error"),
    )


def crawl_listing(catalog_pages: DataFrame, crawl_date: date | str) -> DataFrame:
    """``extract_listing`` of one crawl's pages; the day is tested in the scan, before any page is parsed."""
    return extract_listing(catalog_pages.where(on_utc_day("fetched_at", crawl_date)))


def relevant_listing(listing: DataFrame) -> DataFrame:
    """Readable entries whose lower-cased socket is one of the tracked four (no trimming)."""
    return listing.where(F.col("error").isNull() & tracked_socket("socket")).drop("error")


def derive_catalog_fields(entries: DataFrame, product_base: str = PRODUCT_BASE_URL) -> DataFrame:
    """Add maker, URL slug and product link as the catalog stores them."""
    maker = maker_of("platform")
    return entries.select(
        "*",
        maker.alias("maker"),
        slug("model").alias("slug"),
    ).withColumn("link", F.concat(F.lit(product_base), F.lower("maker"), F.lit("/"), F.col("slug")))


def merge_catalogs(snapshot: DataFrame, models: DataFrame) -> DataFrame:
    """One known-product row per name: the snapshot's whole row beats the stored one.

    Snapshot side keeps the largest id per name, stored side the smallest.
    """
    snap = largest_per(snapshot, "model", "id", MODEL_COLUMNS).select(*MODEL_COLUMNS)
    stored = smallest_per(models, "model", "id", MODEL_COLUMNS).select(*MODEL_COLUMNS)
    return snap.unionByName(stored.join(snap.select("model"), "model", "left_anti").select(*MODEL_COLUMNS))


def known_names(snapshot: DataFrame, models: DataFrame) -> DataFrame:
    return snapshot.select("model").unionByName(models.select("model")).distinct()


def new_models(listing: DataFrame, known: DataFrame, crawl_date: date | str) -> DataFrame:
    """Tracked-socket entries of one crawl whose exact name is unknown; first occurrence per name.

    Columns: model, socket, platform, page_id, pos.
    """
    crawl = relevant_listing(listing).where(F.col("crawl_date") == day(crawl_date))
    fresh = crawl.join(known, "model", "left_anti")
    return smallest_per(
        fresh.withColumn("_at", F.struct("page_id", "pos")), "model", "_at", ["model", "_at", "socket", "platform"]
    ).select("model", "socket", "platform", F.col("_at.page_id").alias("page_id"), F.col("_at.pos").alias("pos"))


def candidate_urls(candidates: DataFrame) -> DataFrame:
    """The four probed release-page URLs per candidate, with their 0-based priority."""
    base = derive_catalog_fields(candidates)
    urls = [
        F.concat(F.lit(host), F.lower("maker"), F.lit("/"), F.col("slug"), F.lit("/" + page))
        for host in RELEASE_PAGE_HOSTS
        for page in RELEASE_PAGE_NAMES
    ]
    return base.select("*", F.posexplode(F.array(*urls)).alias("candidate", "url")).withColumn(
        "candidate", F.col("candidate").cast("int")
    )


def readable_probes(fetch_log: DataFrame, run_date: date | str) -> DataFrame:
    """Successful probes of one day with a readable release table: url, ts, fetch_id, version, date_text."""
    cells = release_cells("html")
    return (
        fetch_log.where((F.col("run_date") == day(run_date)) & F.col("error").isNull())
        .select("url", "ts", "fetch_id", cells.alias("_c"))
        .where(present("_c.version") & present("_c.date_text"))
        .select("url", "ts", "fetch_id", F.col("_c.version").alias("version"), F.col("_c.date_text").alias("date_text"))
    )


def resolve_release_pages(candidates: DataFrame, probes: DataFrame) -> DataFrame:
    """Per candidate, the valid URL with the lowest priority; null when none is valid.

    Columns: model, biospage, candidate (plus the derived maker, slug and link).
    """
    urls = candidate_urls(candidates)
    valid = probes.select("url").distinct()
    hits = urls.join(valid, "url", "left_semi")
    best = hits.groupBy("model").agg(F.min(F.struct("candidate", "url")).alias("_b"))
    return (
        derive_catalog_fields(candidates)
        .join(best, "model", "left")
        .select("*", F.col("_b.url").alias("biospage"), F.col("_b.candidate").alias("candidate"))
        .drop("_b")
    )


def onboard_models(resolved: DataFrame, probes: DataFrame) -> DataFrame:
    """A catalog row per candidate with a page (first success in (ts, fetch_id) order), else an error row.

    Columns: model, maker, socket, link, biospage, heldversion, helddate, release, error.
    """
    first = probes.groupBy("url").agg(F.min(F.struct("ts", "fetch_id", "version", "date_text")).alias("_f"))
    joined = resolved.join(first, resolved["biospage"] == first["url"], "left")
    has_page = F.col("biospage").isNotNull()
    released = parse_ymd("_f.date_text")
    return joined.select(
        "model",
        "maker",
        "socket",
        F.when(has_page, F.col("link")).alias("link"),
        "biospage",
        F.when(has_page, F.col("_f.version")).alias("heldversion"),
        F.when(has_page, released).alias("helddate"),
        F.when(has_page, released).alias("release"),
        F.when(~has_page, F.concat(F.lit(NO_PAGE_ERROR_PREFIX), F.col("model"))).alias("error"),
    )


def model_id(onboarded_at: Column, name: Column) -> Column:
    """Surrogate product id: 'mobo_' + base-36 epoch milliseconds + a name-derived suffix.

    The suffix is the first 12 hex digits of SHA-256 of the name, so a retried
    task or a rerun gives the same id, and two products onboarded in the same
    millisecond still differ.
    """
    millis = F.unix_millis(onboarded_at)
    return F.concat(F.lit("mobo_"), F.lower(F.conv(millis.cast("string"), 10, 36)), F.substring(F.sha2(name, 256), 1, 12))


def assign_model_ids(candidates: DataFrame, catalog_pages: DataFrame) -> DataFrame:
    """Columns: model, onboarded_at, id — onboarding time is the first listing page's fetch time."""
    pages = catalog_pages.select("page_id", F.col("fetched_at").alias("onboarded_at"))
    return candidates.join(pages, "page_id", "left").select(
        "model", "onboarded_at", model_id(F.col("onboarded_at"), F.col("model")).alias("id")
    )


def catalog_listing(models: DataFrame) -> DataFrame:
    """The public product table: products with link and release page, by socket then name.

    Columns: rank, id, model, maker, socket, link, biospage, heldversion.
    """
    shown = models.where(present("link") & present("biospage")).select(
        "id", "model", "maker", "socket", "link", "biospage", "heldversion"
    )
    ranked = with_position(shown, [F.lower("socket"), F.col("model"), F.col("id")], "rank")
    return ranked.select("rank", "id", "model", "maker", "socket", "link", "biospage", "heldversion")


def search_catalog(listing: DataFrame, term: str = "", sockets: tuple[str, ...] = ()) -> DataFrame:
    """Search-box filter over the public table: exact socket match and a literal, case-blind term.

    Only model, maker and socket are searched.  An empty term or socket set matches all.
    """
    cond = F.lit(True)
    if sockets:
        cond = cond & F.col("socket").isin(*sockets)
    if term:
        haystack = F.lower(F.concat_ws(" ", "model", "maker", "socket"))
        cond = cond & F.coalesce(haystack.contains(F.lit(term.lower())), F.lit(False))
    return listing.where(cond).select("id", "rank", "model", "maker", "socket")


def lookup_models(requests: DataFrame, models_typed: DataFrame) -> DataFrame:
    """Resolve product names chosen in submissions to catalog rows (smallest id per name).

    Columns: model, id, socket, heldversion, helddate, requests.
    """
    named = (
        requests.where((F.col("action") == "submit") & present("selected_mobo"))
        .select("request_id", F.col("selected_mobo").alias("model"))
        .distinct()
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    products = products_by_name(models_typed, ["socket", "heldversion", "helddate"])
    return named.join(products, "model").select("model", "id", "socket", "heldversion", "helddate", "requests")


def listing_changes(listing: DataFrame) -> DataFrame:
    """Names added to or removed from the tracked listing between consecutive crawls.

    Columns: crawl_date, model, change.
    """
    from pyspark.sql import Window

    crawls = listing.select("crawl_date").distinct()
    # One row per crawl date: the window below is over a handful of rows.
    pairs = crawls.select(
        "crawl_date", F.lag("crawl_date").over(Window.orderBy("crawl_date")).alias("prev_date")
    ).where(F.col("prev_date").isNotNull())
    names = relevant_listing(listing).select("crawl_date", "model").distinct()
    cur = names.join(F.broadcast(pairs), "crawl_date")
    prev = names.withColumnRenamed("crawl_date", "prev_date").join(F.broadcast(pairs), "prev_date")
    added = cur.join(names.withColumnRenamed("crawl_date", "prev_date"), ["prev_date", "model"], "left_anti").select(
        "crawl_date", "model", F.lit("added").alias("change")
    )
    removed = prev.join(names, ["crawl_date", "model"], "left_anti").select(
        "crawl_date", "model", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)

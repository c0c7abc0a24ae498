"""Release-page checks: extraction, per-run observations and change detection.

The daily job fetches every product's release page, up to three attempts in
each of two passes.  ``extract_latest_release`` reads each attempt,
``resolve_attempts`` reduces a run's attempts to one observation per page, and
``detect_updates`` compares observations with the held release.  A release is
new only when its date is strictly later than the held date; versions are
opaque text and never compared.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from firmwatch.functions.dates import day, parse_ymd
from firmwatch.functions.errors import error_class
from firmwatch.functions.pages import MISSING_TABLE_ERROR, release_cells
from firmwatch.functions.text import present
from firmwatch.operators.common import MODEL_COLUMNS, SENTINEL_ID

ATTEMPT_COLUMNS = ["fetch_id", "url", "run_date", "pass_no", "attempt", "ts"]
_EARLIEST = date(1, 1, 1)


def extract_latest_release(fetch_log: DataFrame) -> DataFrame:
    """One row per fetch attempt: version, release_date and error after reading the page.

    A fetch error is kept as is.  A fetched page without a readable release table
    (or with an empty version or date cell) gets the missing-table error.  Bad date
    text gives a null release_date but no error.  The html column is dropped here,
    before any shuffle.
    """
    cells = release_cells("html")
    staged = fetch_log.select(*ATTEMPT_COLUMNS, "error", F.when(F.col("error").isNull(), cells).alias("_c"))
    readable = F.col("error").isNull() & present("_c.version") & present("_c.date_text")
    return staged.select(
        *ATTEMPT_COLUMNS,
        F.when(readable, F.col("_c.version")).alias("version"),
        F.when(readable, parse_ymd("_c.date_text")).alias("release_date"),
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(~readable, F.lit(MISSING_TABLE_ERROR))
        .alias("error"),
    )


def attempts_once(attempts: DataFrame, by: tuple[str, ...] = ("run_date", "url")) -> DataFrame:
    """One row per fetch_id, hash-partitioned by ``by``.

    Copies are equal rows, so ``distinct`` keeps one per fetch_id; a filter on
    the run day then reaches the scan through the de-duplication.  One
    shuffle on ``by`` serves both this step and the per-page aggregate after it,
    because a partitioning on a subset of the grouping keys already clusters them.
    """
    return attempts.repartition(*by).distinct()


def resolve_attempts(attempts: DataFrame) -> DataFrame:
    """One observation per (run_date, url): first success, else the last attempt's error.

    Attempts are ordered by (pass_no, attempt, ts, fetch_id); copies of a fetch_id
    count once.  Columns: run_date, url, version, release_date, error, attempts.
    """
    order = [F.col("pass_no"), F.col("attempt"), F.col("ts"), F.col("fetch_id")]
    ok = F.col("error").isNull()
    observed = attempts_once(attempts).groupBy("run_date", "url").agg(
        F.min(F.when(ok, F.struct(*order, F.col("version"), F.col("release_date")))).alias("_first"),
        F.max(F.struct(*order, F.col("error"))).alias("_last"),
        F.count(F.lit(1)).alias("attempts"),
    )
    success = F.col("_first").isNotNull()
    return observed.select(
        "run_date",
        "url",
        F.col("_first.version").alias("version"),
        F.col("_first.release_date").alias("release_date"),
        F.when(~success, F.col("_last.error")).alias("error"),
        "attempts",
    )


def classify_errors(observations: DataFrame) -> DataFrame:
    """Failed observations with their report class.  Columns: run_date, url, error_class."""
    return observations.where(F.col("error").isNotNull()).select(
        "run_date", "url", error_class("error").alias("error_class")
    )


def newer(held, found):
    """A found date is newer when it is not null and the held date is null or earlier."""
    held = F.col(held) if isinstance(held, str) else held
    found = F.col(found) if isinstance(found, str) else found
    return found.isNotNull() & (held.isNull() | (found > held))


def detect_updates(models_typed: DataFrame, observations: DataFrame, run_date: date | str) -> DataFrame:
    """Products whose observed release date is strictly later than the held one.

    Columns: id, model, old_version, old_date, new_version, new_date.
    """
    obs = observations.where((F.col("run_date") == day(run_date)) & F.col("release_date").isNotNull()).select(
        "url", "version", "release_date"
    )
    matched = models_typed.join(obs, models_typed["biospage"] == obs["url"])
    return matched.where(newer("helddate", "release_date")).select(
        "id",
        "model",
        F.col("heldversion").alias("old_version"),
        F.col("helddate").alias("old_date"),
        F.col("version").alias("new_version"),
        F.col("release_date").alias("new_date"),
    )


def apply_updates(models_typed: DataFrame, changes: DataFrame, counted: Observation | None = None) -> DataFrame:
    """Overlay new held versions and dates by id; every other column passes through.

    ``counted`` gets ``total`` and ``success`` (changed products) when the result is first written.
    """
    ch = changes.select("id", F.col("new_version").alias("_nv"), F.col("new_date").alias("_nd"), F.lit(True).alias("_hit"))
    joined = models_typed.join(ch, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    if counted:
        joined = joined.observe(counted, F.count(F.lit(1)).alias("total"), F.count_if(hit).alias("success"))
    return joined.select(
        *[
            F.when(hit, F.col("_nv")).otherwise(F.col("heldversion")).alias(c)
            if c == "heldversion"
            else F.when(hit, F.col("_nd")).otherwise(F.col("helddate")).alias(c)
            if c == "helddate"
            else F.col(c)
            for c in MODEL_COLUMNS
        ]
    )


def error_class_trend(observations: DataFrame) -> DataFrame:
    """Failed pages per run day and class with the class's share of the day's observations."""
    pages = observations.groupBy("run_date").agg(F.count(F.lit(1)).alias("pages"))
    failed = classify_errors(observations).groupBy("run_date", "error_class").agg(F.count(F.lit(1)).alias("failed_pages"))
    return failed.join(pages, "run_date").select(
        "run_date",
        "error_class",
        "failed_pages",
        "pages",
        (F.col("failed_pages").cast("double") / F.col("pages").cast("double")).alias("share"),
    )


def release_regressions(observations: DataFrame) -> DataFrame:
    """Observations whose release date is earlier than the page's previous observation.

    The window is per page URL, whose rows are bounded by the number of run days.
    """
    obs = observations.where(F.col("release_date").isNotNull())
    w = Window.partitionBy("url").orderBy("run_date")
    prev = obs.select(
        "url",
        "run_date",
        "version",
        "release_date",
        F.lag("run_date").over(w).alias("previous_run_date"),
        F.lag("version").over(w).alias("previous_version"),
        F.lag("release_date").over(w).alias("previous_date"),
    )
    return prev.where(F.col("previous_date") > F.col("release_date"))


def release_rises(models_typed: DataFrame, observations: DataFrame) -> DataFrame:
    """Every run on which a product's held release rose, carrying the catalog through runs in date order.

    A product's mark only rises, so a run changes it exactly when its observed
    date beats the starting mark and every earlier observation.  The window is
    per product over its own runs.  Columns: id, run_date, version,
    release_date, previous_date (the mark before the rise).
    """
    obs = observations.where(F.col("release_date").isNotNull()).select("url", "run_date", "version", "release_date")
    seeds = models_typed.select("id", "biospage", F.col("helddate").alias("seed_date"))
    per_product = seeds.join(obs, seeds["biospage"] == obs["url"])
    w = Window.partitionBy("id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    mark_before = F.greatest(F.col("seed_date"), F.max("release_date").over(w))
    steps = per_product.select("id", "run_date", "version", "release_date", mark_before.alias("previous_date"))
    return steps.where(F.col("release_date") > F.coalesce(F.col("previous_date"), day(_EARLIEST)))


def replay_release_history(models_typed: DataFrame, observations: DataFrame) -> DataFrame:
    """Carry the catalog through every run in date order.

    The final release is the last rise (the highest date, first seen on the
    earliest run showing it) and the number of changes is the number of rises.
    Columns: id, final_version, final_date, changes.
    """
    rises = release_rises(models_typed, observations)
    summary = rises.groupBy("id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.max(F.struct(F.col("release_date"), F.col("version"))).alias("_top"),
    )
    seeds = models_typed.select("id", F.col("heldversion").alias("seed_version"), F.col("helddate").alias("seed_date"))
    joined = seeds.join(summary, "id", "left")
    rose = F.col("_top").isNotNull()
    return joined.select(
        "id",
        F.when(rose, F.col("_top.version")).otherwise(F.col("seed_version")).alias("final_version"),
        F.when(rose, F.col("_top.release_date")).otherwise(F.col("seed_date")).alias("final_date"),
        F.coalesce(F.col("changes"), F.lit(0)).cast("long").alias("changes"),
    )


def fetch_reliability(attempts: DataFrame, models: DataFrame) -> DataFrame:
    """Per catalog release page: runs, successful runs, attempts, first-try successes, rate.

    Attempts are first reduced per (url, run_date), then per url; both steps are
    partial aggregates.
    """
    pages = models.where(present("biospage")).select(F.col("biospage").alias("url")).distinct()
    ok = F.col("error").isNull()
    first_try = (F.col("pass_no") == 1) & (F.col("attempt") == 1) & ok
    per_run = (
        attempts_once(attempts, ("url",))
        .join(pages, "url", "left_semi")
        .groupBy("url", "run_date")
        .agg(
            F.max(ok.cast("int")).alias("_ok"),
            F.max(first_try.cast("int")).alias("_first"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    return per_run.groupBy("url").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("_ok").cast("long").alias("succeeded"),
        F.sum("_n").cast("long").alias("attempts"),
        F.sum("_first").cast("long").alias("first_try"),
        (F.sum("_ok").cast("double") / F.count(F.lit(1)).cast("double")).alias("success_rate"),
    )


def dead_release_pages(models: DataFrame, attempts: DataFrame) -> DataFrame:
    """Catalog products whose release page never gave a successful check, with the last error."""
    per_url = (
        attempts_once(attempts, ("url",))
        .groupBy("url")
        .agg(
            F.max(F.col("error").isNull().cast("int")).alias("_ok"),
            F.count(F.lit(1)).alias("_n"),
            F.max(F.struct("ts", "fetch_id", "error")).alias("_last"),
        )
    )
    products = models.where(present("biospage")).select("id", "model", "biospage")
    joined = products.join(per_url, products["biospage"] == per_url["url"], "left")
    return joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "id",
        "model",
        "biospage",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("attempts"),
        F.col("_last.error").alias("last_error"),
    )


def release_fanout(changes: DataFrame, subscribers_typed: DataFrame) -> DataFrame:
    """Per detected change, the product's subscribers and how many it makes due.

    Subscribers are first counted per (product name, given date), so a product
    holding a large share of all subscribers is reduced map-side before the join.
    """
    counted = (
        subscribers_typed.where((F.col("id") != F.lit(SENTINEL_ID)) & F.col("mobo").isNotNull())
        .groupBy(F.col("mobo").alias("model"), "givendate")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = changes.select("id", "model", "new_date").join(counted, "model", "left")
    behind = F.col("givendate").isNull() | (F.col("givendate") < F.col("new_date"))
    return joined.groupBy("id", "model", "new_date").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("subscribers"),
        F.coalesce(F.sum(F.when(F.col("_n").isNotNull() & behind, F.col("_n"))), F.lit(0)).cast("long").alias("due_after"),
    )

"""Searching the public product table for many terms at once.

An index lists, for every run of up to three characters, the products whose
text holds it.  Each term is looked up by its rarest run only, and the products
found are checked against the whole term, so the result is that of scanning the
table once per term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.text import present
from firmwatch.operators.common import lookup_join

#: Longest run of characters in the index.
RUN = 3


def searched_text() -> Column:
    """What the site's search box looks at, without regard to case."""
    return F.lower(F.concat_ws(" ", "model", "maker", "socket"))


def _runs(text: Column, length: int) -> Column:
    """The distinct runs of ``length`` characters of a text; none if it is shorter."""
    starts = F.when(F.length(text) >= length, F.sequence(F.lit(1), F.length(text) - (length - 1)))
    return F.array_distinct(F.coalesce(F.transform(starts, lambda i: F.substring(text, i, F.lit(length))), F.array().cast("array<string>")))


def build_index(listing: DataFrame) -> DataFrame:
    """One row per run of characters and product with it.  Columns: run, id, text."""
    rows = listing.select("id", searched_text().alias("text"))
    runs = F.concat(*[_runs(F.col("text"), n) for n in range(1, RUN + 1)])
    return rows.select(F.explode(runs).alias("run"), "id", "text")


def search_terms(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Products that hold each term, letter case apart.  Columns: term, id.

    ``terms`` has the column ``term``; null and empty terms find nothing here.
    """
    asked = terms.select("term").where(present("term")).distinct()
    length = F.least(F.length("term"), F.lit(RUN))
    # Lower-casing can lengthen a text, but never below the length it had.
    low = F.lower("term")
    parts = F.when(length == 1, _runs(low, 1)).when(length == 2, _runs(low, 2)).otherwise(_runs(low, RUN))
    parts = asked.select("term", low.alias("low"), F.explode(parts).alias("run"))
    sizes = index.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    # A run that no product has rules a term out, and so is its rarest.
    counted = lookup_join(parts, sizes.withColumnRenamed("run", "_run"), "run", "_run", "left")
    rarest = counted.groupBy("term", "low").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "run")).alias("r"))
    # The planner takes the index for as small as the listing, of which it is many times the size, so it mustn't be broadcast.
    found = rarest.select("term", "low", F.col("r.run").alias("run")).join(index.hint("merge"), "run")
    return found.where(F.contains("text", "low")).select("term", "id")


def match_requested_names(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """The listed products that each requested name could mean: those whose text holds it.

    Outer and doubled white space of a name doesn't count.  Columns: requested,
    requests, id, model; a name that fits no product has one row without these last two.
    """
    submits = requests.where((F.col("action") == "submit") & present("selected_mobo"))
    asked = submits.select("request_id", F.col("selected_mobo").alias("requested")).distinct().groupBy("requested").agg(
        F.count(F.lit(1)).alias("requests")
    )
    asked = asked.withColumn("term", F.trim(F.regexp_replace("requested", r"\s+", " ")))
    found = search_terms(asked, build_index(listing)).join(listing.select("id", "model"), "id")
    return asked.join(found, "term", "left").select("requested", "requests", "id", "model")

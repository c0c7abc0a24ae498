"""Spam likelihood of submissions that left the honeypot empty.

Bots fill the hidden form field; people do not.  Submissions with a filled
honeypot are the labelled examples.  A naive Bayes model over a few bucketed,
request-level and client-level features is learned with two aggregates (counts
per feature value and label), and every submission is scored with a join
against that table.  The model table is bounded by the features' bucket counts,
so broadcasting it is safe at any data size.

Features:
* ``burst``   requests by the same client in the same UTC minute (bucketed);
* ``volume``  the client's total requests in the log (log2 bucket);
* ``ip``      address family (IPv4, bracketed IPv6, mapped IPv4, none);
* ``email``   missing, invalid or well-formed email;
* ``known``   whether the chosen product is in the catalog;
* ``hour``    UTC hour of the request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.clients import client_key
from firmwatch.functions.dates import utc_floor
from firmwatch.functions.text import present
from firmwatch.operators.common import lookup_join
from firmwatch.operators.requests import EMAIL_PATTERN, requests_once
from firmwatch.sources.store import durable

SMOOTHING = 1.0


def _bucket(c: Column, edges: list[int]) -> Column:
    out = F.when(c <= F.lit(edges[0]), F.lit(f"<={edges[0]}"))
    for lo, hi in zip(edges, edges[1:]):
        out = out.when(c <= F.lit(hi), F.lit(f"{lo + 1}-{hi}"))
    return out.otherwise(F.lit(f">{edges[-1]}"))


def _address(client: str) -> Column:
    """A key that is never null: requests without an address count as the client ``-``."""
    return F.coalesce(F.col(client), F.lit("-"))


def submission_features(requests: DataFrame, models: DataFrame) -> DataFrame:
    """One row per submit request: request_id, client, label (honeypot filled), features array."""
    once = requests_once(requests, ["ts", "ip", "action", "email", "selected_mobo", "honeypot"]).withColumn("client", client_key("ip")).withColumn("_minute", utc_floor("ts", 60))
    minute = once.groupBy(F.col("client").alias("_mc"), F.col("_minute").alias("_mm")).agg(F.count(F.lit(1)).alias("_burst"))
    volume = once.groupBy(_address("client").alias("_vc")).agg(F.count(F.lit(1)).alias("_volume"))
    names = models.select(F.col("model").alias("_name")).distinct().withColumn("_known", F.lit(True))
    # Requests without an address form one client.  One client may send a tenth of all requests.
    submits = once.where(F.col("action") == "submit").withColumn("_address", _address("client"))
    subs = lookup_join(submits, volume, "_address", "_vc", "left").join(
        minute, F.col("client").eqNullSafe(F.col("_mc")) & (F.col("_minute") == F.col("_mm")), "left"
    )
    subs = lookup_join(subs, names, "selected_mobo", "_name", "left")
    ip = F.col("ip")
    ip_kind = (
        F.when(ip.isNull(), F.lit("none"))
        .when(ip.startswith("["), F.lit("ipv6"))
        .when(ip.startswith("::ffff:"), F.lit("mapped"))
        .otherwise(F.lit("ipv4"))
    )
    email_kind = (
        F.when(~present("email"), F.lit("missing"))
        .when(F.col("email").rlike(EMAIL_PATTERN), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )
    feats = F.array(
        F.struct(F.lit("burst").alias("name"), _bucket(F.coalesce(F.col("_burst"), F.lit(1)), [1, 2, 5, 15, 50]).alias("value")),
        F.struct(F.lit("volume").alias("name"), F.floor(F.log2(F.coalesce(F.col("_volume"), F.lit(1)))).cast("string").alias("value")),
        F.struct(F.lit("ip").alias("name"), ip_kind.alias("value")),
        F.struct(F.lit("email").alias("name"), email_kind.alias("value")),
        F.struct(F.lit("known").alias("name"), F.coalesce(F.col("_known"), F.lit(False)).cast("string").alias("value")),
        F.struct(F.lit("hour").alias("name"), (F.floor(F.unix_seconds("_minute") / F.lit(3600)) % F.lit(24)).cast("string").alias("value")),
    )
    return subs.select("request_id", "client", present("honeypot").alias("label"), feats.alias("features"))


def train(features: DataFrame) -> DataFrame:
    """Naive Bayes table: per (feature, value) the smoothed log-likelihood ratio, plus the prior as feature ''."""
    exploded = features.select("label", F.explode("features").alias("f")).select("label", "f.name", "f.value")
    counts = exploded.groupBy("name", "value").agg(
        F.count_if(F.col("label")).alias("spam"), F.count_if(~F.col("label")).alias("ham")
    )
    totals = features.agg(F.count_if(F.col("label")).alias("n_spam"), F.count_if(~F.col("label")).alias("n_ham"))
    values_per_feature = counts.groupBy("name").agg(F.count(F.lit(1)).alias("k"))
    ratio = F.log((F.col("spam") + SMOOTHING) / (F.col("n_spam") + SMOOTHING * F.col("k"))) - F.log(
        (F.col("ham") + SMOOTHING) / (F.col("n_ham") + SMOOTHING * F.col("k"))
    )
    table = counts.join(values_per_feature, "name").crossJoin(F.broadcast(totals)).select("name", "value", ratio.alias("llr"))
    prior = totals.select(
        F.lit("").alias("name"),
        F.lit("").alias("value"),
        (F.log(F.col("n_spam") + SMOOTHING) - F.log(F.col("n_ham") + SMOOTHING)).alias("llr"),
    )
    return table.unionByName(prior)


def score(features: DataFrame, model: DataFrame) -> DataFrame:
    """Spam probability per submission: request_id, client, label, score."""
    prior = model.where(F.col("name") == "").select(F.col("llr").alias("_prior"))
    exploded = features.select("request_id", F.explode("features").alias("f")).select("request_id", "f.name", "f.value")
    # The model has one row per feature bucket, a size fixed by the feature definitions.
    summed = exploded.join(F.broadcast(model), ["name", "value"], "left").groupBy("request_id").agg(
        F.sum(F.coalesce(F.col("llr"), F.lit(0.0))).alias("_llr")
    )
    return (
        features.select("request_id", "client", "label")
        .join(summed, "request_id")
        .crossJoin(F.broadcast(prior))
        .select("request_id", "client", "label", (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("_llr") + F.col("_prior"))))).alias("score"))
    )


def score_submissions(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Train on every labelled submission and score the ones with an empty honeypot.

    Columns: request_id, client, score, client_score (mean over the client's scored submissions).
    """
    # Training and scoring both read the features; they are materialised once.
    feats = durable(submission_features(requests, models))
    scored = score(feats, train(feats)).where(~F.col("label"))
    per_client = scored.groupBy(_address("client").alias("_pc")).agg(F.avg("score").alias("client_score"))
    scored = scored.withColumn("_address", _address("client"))
    return lookup_join(scored, per_client, "_address", "_pc", "inner").select(
        "request_id", "client", "score", "client_score"
    )

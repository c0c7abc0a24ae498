"""The operators' maintenance commands, applied in time order.

Every command sets a constant or deletes, so of all earlier commands only a
deletion changes what a later one finds.  A record's commands therefore count up
to and including its first deletion, and their order among themselves is not
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.operators.common import SENTINEL_ID, lookup_join, once_per

SUBSCRIBER_COMMANDS = ("reset_version", "reset_date", "verify_user", "make_donator", "delete_user")
MODEL_COMMANDS = ("reset_held_version", "delete_model")
RESET_VERSION = "1.0.0"
RESET_DATE = "2000/1/14"


def _named(commands: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Each command with the records whose ``key`` is its target.

    Only records that some command names take part in the join, so many
    commands for one record are shared among tasks.
    """
    wanted = records.join(commands.select(F.col("target").alias(key)).distinct(), key, "left_semi")
    wanted = wanted.select(F.col("id"), F.col(key).alias("_key"))
    return lookup_join(commands, wanted, "target", "_key", "inner").select("id", "command", "ts", "command_id")


def _until_deleted(found: DataFrame, deletion: str) -> DataFrame:
    moment = F.struct("ts", "command_id")
    ends = found.where(F.col("command") == deletion).groupBy(F.col("id").alias("_id")).agg(F.min(moment).alias("_end"))
    met = lookup_join(found, ends, "id", "_id", "left")
    return met.where(F.col("_end").isNull() | (moment <= F.col("_end"))).select("id", "command", "command_id")


def command_matches(commands: DataFrame, subscribers: DataFrame, models: DataFrame) -> DataFrame:
    """One row per command and record it finds.  Columns: table_name, id, command, command_id.

    A subscriber command names an email if its target holds '@', else an id.
    The sentinel is never deleted.
    """
    once = once_per(commands, "command_id", ["ts", "command", "target"]).where(F.col("target") != "")
    users = once.where(F.col("command").isin(*SUBSCRIBER_COMMANDS))
    is_email = F.col("target").contains("@")
    subs = subscribers.select("id", "email")
    found = _named(users.where(is_email), subs, "email").unionByName(_named(users.where(~is_email), subs.select("id"), "id"))
    found = found.where((F.col("command") != "delete_user") | (F.col("id") != SENTINEL_ID))
    products = _named(once.where(F.col("command").isin(*MODEL_COMMANDS)), models.select("id"), "id")
    return (
        _until_deleted(found, "delete_user")
        .select(F.lit("subscribers").alias("table_name"), "*")
        .unionByName(_until_deleted(products, "delete_model").select(F.lit("models").alias("table_name"), "*"))
    )


def _per_record(matches: DataFrame, table: str, names: tuple[str, ...]) -> DataFrame:
    """Per matched record, the number of commands and a flag for each command name."""
    flags = [F.bool_or(F.col("command") == name).alias(f"_{name}") for name in names]
    return matches.where(F.col("table_name") == table).groupBy("id").agg(F.count(F.lit(1)).alias("commands"), *flags)


def _updated_subscribers(subscribers: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    joined = subscribers.join(_per_record(matches, "subscribers", SUBSCRIBER_COMMANDS), "id", how)
    new = {
        "givenversion": F.when(F.col("_reset_version"), F.lit(RESET_VERSION)),
        "givendate": F.when(F.col("_reset_date"), F.lit(RESET_DATE)),
        "verified": F.when(F.col("_verify_user"), F.lit(True)),
        "donator": F.when(F.col("_make_donator"), F.lit(True)),
    }
    return joined.withColumns({c: F.coalesce(value, F.col(c)) for c, value in new.items()}).withColumn(
        "deleted", F.coalesce("_delete_user", F.lit(False))
    )


def matched_records(matches: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per record that a command found, with a remaining subscriber's final values.

    Columns: table_name, id, commands, deleted, givenversion, givendate, verified, donator.
    """
    values = ["givenversion", "givendate", "verified", "donator"]
    users = _updated_subscribers(subscribers, matches, "inner").select(
        F.lit("subscribers").alias("table_name"), "id", "commands", "deleted", *[F.when(~F.col("deleted"), F.col(c)).alias(c) for c in values]
    )
    products = _per_record(matches, "models", MODEL_COMMANDS).select(
        F.lit("models").alias("table_name"), "id", "commands", F.col("_delete_model").alias("deleted")
    )
    return users.unionByName(products, allowMissingColumns=True)


def next_subscribers(subscribers: DataFrame, matches: DataFrame) -> DataFrame:
    """The subscriber table after all commands."""
    return _updated_subscribers(subscribers, matches, "left").where(~F.col("deleted")).select(*subscribers.columns)


def next_models(models: DataFrame, matches: DataFrame) -> DataFrame:
    """The catalog after all commands; the subscribers of a deleted product stay."""
    joined = models.join(_per_record(matches, "models", MODEL_COMMANDS), "id", "left")
    kept = joined.where(~F.coalesce("_delete_model", F.lit(False)))
    reset = F.coalesce("_reset_held_version", F.lit(False))
    return kept.withColumn("heldversion", F.when(~reset, F.col("heldversion"))).select(*models.columns)


def command_report(commands: DataFrame, matches: DataFrame) -> DataFrame:
    """How many records each command found, 0 included.  Columns: command_id, ts, command, target, matched."""
    counts = matches.groupBy("command_id").agg(F.count(F.lit(1)).alias("matched"))
    once = once_per(commands, "command_id", ["ts", "command", "target"])
    return once.join(counts, "command_id", "left").withColumn("matched", F.coalesce("matched", F.lit(0)))

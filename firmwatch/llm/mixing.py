"""Mix sources to target weights with a proportionate-fair schedule.

Each source is cut into blocks of equal text volume.  Block ``k`` of a source
with weight ``w`` is released at slot ``floor(k / w)`` and due by slot
``ceil((k + 1) / w)``; at each slot the released block with the earliest
deadline goes next.  At every slot the volume taken from a source then differs
from its target by less than one block.  The schedule repeats after as many
slots as the shares add up to, so one period is worked out and every block's
slot follows by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.ordering import position_in_group, with_position
from firmwatch.llm.rows import column, stored

#: Documents whose volumes one task adds up, and turns of unlisted sources that are added up together.
ROWS_PER_BUCKET, TURNS_PER_BUCKET = 20_000, 10_000


def one_period(shares: list[int]) -> list[list[int]]:
    """For each source, the slots of its blocks within one period of ``sum(shares)`` slots."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    for slot in range(period):
        waiting = [
            (-(-(len(slots[i]) + 1) * period // share), i)
            for i, share in enumerate(shares)
            if len(slots[i]) < share and len(slots[i]) * period // share <= slot
        ]
        slots[min(waiting)[1]].append(slot)
    return slots


def schedule(docs: DataFrame, shares: dict[str, int], other_share: int = 1, block_chars: int = 1_000_000) -> DataFrame:
    """When each document is due in the mix.

    ``shares`` gives sources their whole-number parts of the mix; all other
    sources, null included, share ``other_share`` evenly: they take turns of one
    block each until they run out.  Returns ``doc_id``,
    ``source``, ``n_chars``, ``block``, ``release``, ``deadline`` and ``slot``.
    Documents keep a random but fixed order within their source.  A document
    belongs to the block in which it starts; null texts have no volume.  Once a
    source runs out, its slots stay empty and the others keep their proportions:
    no document is dropped or repeated.
    """
    names = list(shares)
    parts = [*shares.values(), other_share]
    period = sum(parts)
    queue = F.lit(len(names))
    for i, name in enumerate(names):
        queue = F.when(column("source") == name, i).otherwise(queue)
    keys = docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    # The steps below read the keys several times, the texts only here.
    keys = stored(keys.withColumns({"queue": queue, "mixed": F.xxhash64("doc_id")}), "mix-keys")
    buckets = 1 + keys.count() // ROWS_PER_BUCKET
    # Equal ranges of the hash, in its order.
    bucket = F.floor((F.shiftright("mixed", 32) + (1 << 31)) * buckets / (1 << 32))
    order, volume = [F.col("mixed"), F.col("doc_id")], F.col("n_chars")
    unlisted = position_in_group(keys.where(F.col("queue") == len(names)), ["source"], order, bucket, "own_end", volume)
    unlisted = unlisted.withColumn("turn", F.expr(f"(own_end - n_chars) div {block_chars}")).drop("own_end")
    keys = keys.where(F.col("queue") < len(names)).withColumn("turn", F.lit(0).cast("long")).union(unlisted)
    buckets_in_order = [F.floor(F.col("turn") / TURNS_PER_BUCKET), F.col("turn"), bucket]
    placed = position_in_group(keys, ["queue"], order, buckets_in_order, "end", volume)
    share = F.array(*[F.lit(x).cast("long") for x in parts])[F.col("queue")]
    slots = F.array(*[F.array(*[F.lit(x).cast("long") for x in s]) for s in one_period(parts)])[F.col("queue")]
    block = F.col("block")
    return placed.withColumn("block", F.expr(f"(end - n_chars) div {block_chars}")).select(
        "doc_id",
        "source",
        "n_chars",
        "block",
        F.floor(block * period / share).alias("release"),
        F.ceil((block + 1) * period / share).alias("deadline"),
        (F.floor(block / share) * period + F.get(slots, (block % share).cast("int"))).alias("slot"),
    )


def mixed_order(docs: DataFrame, shares: dict[str, int], other_share: int = 1, block_chars: int = 1_000_000) -> DataFrame:
    """The schedule with each document's 1-based ``position`` in the mix."""
    due = schedule(docs, shares, other_share, block_chars)
    return with_position(due, [F.col("slot"), F.xxhash64("doc_id"), F.col("doc_id")])


def mix(docs: DataFrame, shares: dict[str, int], other_share: int = 1, block_chars: int = 1_000_000) -> DataFrame:
    """All documents with their own columns, sorted into the mixed order; rows without a key come last."""
    due = schedule(docs, shares, other_share, block_chars).groupBy("doc_id").agg(F.min("slot").alias("slot"))
    rows = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"))
    joined = rows.join(due, F.col("row.doc_id") == F.col("doc_id"), "left")
    return joined.orderBy(F.col("slot").asc_nulls_last(), F.xxhash64("doc_id"), "doc_id").select("row.*")

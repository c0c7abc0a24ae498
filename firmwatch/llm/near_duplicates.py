"""SimHash near-duplicate groups by anchor-point covering.

A text's fingerprint has one bit per majority over its shingles' hashes.  Two
fingerprints within ``max_distance`` bits must be found without comparing all
pairs.  The anchors are the codewords of the binary Hamming code of length 31:
every 31-bit value lies within one bit (the covering radius) of exactly one
anchor.  If two fingerprints differ in at most ``d`` bits, then their left
halves differ in at most ``d // 2`` bits or their right halves in at most
``(d - 1) // 2``.  So each half is sent to every anchor within covering radius
plus that threshold, where it meets the fingerprints whose nearest anchor it
is, and only those are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.components import smallest_reachable
from firmwatch.llm.rows import annotate, utf8
from firmwatch.sources.store import durable

_CODE_LENGTH = 31
_HASH_SEED = 42


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer.

    Words are runs between ASCII white space with A-Z lower-cased.  A bit is
    set if it is set in over half of the shingles' hashes, repeats included.
    A text with fewer words than ``shingle`` is one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(joined, _HASH_SEED)]
    else:
        starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
        spans = zip(starts.tolist(), (starts[shingle:] - 1).tolist(), strict=False)
        hashes = [digest(joined[a:b], _HASH_SEED) for a, b in spans]
    # Little-endian bits: column k of the matrix is bit k of the hashes.
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    ones = np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of each row's whole ``text``."""

    def worker():
        return lambda rows: [[simhash(text, shingle) for text in utf8(rows)]]

    made = annotate(docs.select("doc_id", "text"), worker, "fingerprint long", ["doc_id"])
    return made.select("row.doc_id", "result.fingerprint")


def _syndrome(value: Column) -> Column:
    """Hamming syndrome of a 31-bit value: the position (1 to 31) to flip to reach its anchor, 0 if it is one."""
    total = F.lit(0)
    for k in range(5):
        positions = sum(1 << (p - 1) for p in range(1, _CODE_LENGTH + 1) if p >> k & 1)
        total = total + F.shiftleft(F.bit_count(value.bitwiseAND(F.lit(positions))) % 2, k)
    return total


def _flips(radius: int) -> list[list[int]]:
    """For each syndrome, the bit patterns of at most ``radius`` flips that lead to an anchor."""
    found: list[list[int]] = [[] for _ in range(_CODE_LENGTH + 1)]
    for n in range(radius + 1):
        for positions in combinations(range(1, _CODE_LENGTH + 1), n):
            syndrome = 0
            for p in positions:
                syndrome ^= p
            found[syndrome].append(sum(1 << (p - 1) for p in positions))
    return found


def _anchors(prints: DataFrame, half: str, shift: int, radius: int) -> DataFrame:
    """Each fingerprint with every anchor within ``radius`` of one of its halves."""
    value = F.shiftright("fingerprint", shift).bitwiseAND(F.lit((1 << _CODE_LENGTH) - 1))
    flips = F.array(*[F.array(*[F.lit(x).cast("long") for x in row]) for row in _flips(radius)])
    placed = prints.select("*", value.alias("_value")).select(
        *prints.columns, F.lit(half).alias("half"), "_value", F.explode(flips[_syndrome(F.col("_value"))]).alias("_flip")
    )
    return placed.withColumn("anchor", F.col("_value").bitwiseXOR(F.col("_flip"))).drop("_value", "_flip")


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of nodes whose fingerprints differ in at most ``max_distance`` bits.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node`` id.
    """
    left, right = max_distance // 2, (max_distance - 1) // 2
    halves = [("left", 33, left)] + ([("right", 0, right)] if max_distance else [])
    reach = home = None
    for half, shift, threshold in halves:
        near, own = _anchors(prints, half, shift, 1 + threshold), _anchors(prints, half, shift, 1)
        reach = near if reach is None else reach.unionByName(near)
        home = own if home is None else home.unionByName(own)
    a, b = home.alias("a"), reach.alias("b")
    distance = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    met = a.join(
        b,
        (F.col("a.half") == F.col("b.half"))
        & (F.col("a.anchor") == F.col("b.anchor"))
        & (F.col("a.fingerprint") != F.col("b.fingerprint"))
        & (distance <= max_distance),
    )
    return met.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints, its own included.  Equal fingerprints are one node, so copies
    never meet in pairs.  Null and empty texts share fingerprint zero; rows
    with equal ``doc_id`` count as one document; a null ``doc_id`` never names
    a group.
    """
    prints = durable(fingerprints(docs, shingle))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = smallest_reachable(near_links(nodes.where("node is not null"), max_distance))
    named = nodes.join(groups, "node", "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("smallest", "node").alias("component_id")
    )
    return prints.join(named, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each group the smallest ``doc_id`` stays, with all its columns."""
    groups = near_duplicate_groups(docs, shingle, max_distance)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)

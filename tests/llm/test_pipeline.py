"""The pipeline's stages one by one, and the mix against a sequential schedule.  All texts are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from firmwatch.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"aa": "abcdeé", "bb": "mnopqü"}
ITEM = " ".join(f"item{i}" for i in range(20))


def _prose(rng: random.Random, lang: str, n: int = 60) -> str:
    return " ".join("".join(rng.choices(LETTERS[lang], k=5)) for _ in range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_each_stage_decides_on_what_the_one_before_kept(spark, scratch_dir):
    rng = random.Random(4)
    rows = [(i, _prose(rng, "aa" if i % 2 else "bb"), "aa" if i % 2 else "bb", f"src{i % 3}") for i in range(300)]
    copies = [(1000 + i, rows[i][1], None, "elsewhere") for i in range(5)]
    leaked = [(2000, f"{_prose(rng, 'aa')} {ITEM} {_prose(rng, 'aa')}", "aa", "src0")]
    wordless = [(3000, None, None, None), (3001, "", "aa", "src0"), (3002, "12 34 -- 56", None, "src1")]
    table = [(*row, len(row[1] or "")) for row in rows + copies + leaked + wordless]
    spark.createDataFrame(table, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    gone = {"language": {3000, 3001, 3002}, "near_duplicates": {1000, 1001, 1002, 1003, 1004}, "decontamination": {2000}}
    docs, left = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {row[0] for row in table}
    assert [name for name, _ in corpus_pipeline.STAGES] == [*gone, "mixing", "tokens"]
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, scratch_dir)
        left -= gone.get(name, set())
        if name == "tokens":
            tokens = sorted(found.collect(), key=lambda r: r.start)
            break
        assert found.schema.names == docs.schema.names
        found.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert sorted(r.doc_id for r in docs.collect()) == sorted(left), name
    assert {r.doc_id for r in tokens} == left and len(tokens) == len(left)
    assert [r.start for r in tokens] == [sum(r.n_tokens for r in tokens[:i]) for i in range(len(tokens))]


def test_mix_equals_a_sequential_schedule(spark):
    """Slot by slot, the released block with the earliest deadline goes next."""
    rng, shares, other, size = random.Random(5), {"a": 4, "b": 2}, 1, 50
    rows = [(i, "x" * rng.randint(0, 30), rng.choice(["a", "a", "b", "c", "d", None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    due = mixing.schedule(docs, shares, other, size).collect()
    assert len(due) == len(rows)
    queues = [*shares, "-"]
    parts = dict(zip(queues, [*shares.values(), other], strict=True))
    n_blocks = {q: 1 + max(r.block for r in due if (r.source if r.source in shares else "-") == q) for q in queues}
    period, taken, slots = sum(parts.values()), dict.fromkeys(queues, 0), {}
    for slot in range(period * max(n_blocks[q] // parts[q] + 1 for q in queues)):
        waiting = [(-(-(taken[q] + 1) * period // parts[q]), i, q) for i, q in enumerate(queues) if taken[q] * period // parts[q] <= slot]
        if waiting:
            q = min(waiting)[2]
            slots[q, taken[q]] = slot
            taken[q] += 1
    for r in due:
        assert r.slot == slots[r.source if r.source in shares else "-", r.block]


def test_unlisted_sources_take_turns(spark):
    rows = [(i, "x" * 10, "few" if i % 10 == 0 else "many") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    volume: dict[str, int] = defaultdict(int)
    for row in sorted(mixing.schedule(docs, {"listed": 1}, 1, 200).collect(), key=lambda r: r.block):
        volume[row.source] += row.n_chars
        if volume["few"] < 3000:  # the smaller source has not run out yet
            assert abs(volume["few"] - volume["many"]) <= 3 * 200


def test_columns_named_like_the_schedule_stay(spark):
    rows = [(i, "text", "a", -i, i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int, _slot int")
    assert sorted(tuple(r) for r in mixing.mix(docs, {"a": 1}).collect()) == rows

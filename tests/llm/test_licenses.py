"""Licence notices against a plain search, on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from firmwatch.llm import queries
from firmwatch.llm.licenses import NOTICES, PHRASES, scan_licenses, text_words

FILLER = ["alpha", "the", "license", "mit", "cc", "by", "all", "rights", "reserved", "general", "public", "0", "2", "für", "É"]


def test_phrases_equal_a_plain_search(spark, scratch_dir):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(FILLER, k=rng.randint(0, 80))).title() for _ in range(300)]
    texts += [None, "", "CC-BY cc  by\nCC by", "All rights reserved. " * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_licenses(spark, scratch_dir).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = text_words(text or "")
        at = {k: label for k in range(len(words)) for p, label in PHRASES.items() if words[k : k + len(p.split())] == p.split()}
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(at))
        assert (r.first_word, r.last_word) == (min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted(set(at.values())))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_every_notice_is_found_in_place(spark):
    rows = [(i, f"Some words before. {wording}; more words.", label) for i, (label, _, wording) in enumerate(NOTICES)]
    edited = "Permission is hereby granted, without any charge, to any person obtaining a copy of this software and its files"
    rows += [(100, edited, None), (101, "license the MIT under released", None), (102, "the MIT license " * 5000, None), (102, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, words string").withColumn("marks", F.lit(1))
    found = scan_licenses(frame).select("row.*", "result.notices").collect()
    assert len(found) == len(rows)
    for r in found:
        if r.words:
            assert r.words in [n.label for n in r.notices] and {n.at for n in r.notices if n.label == r.words} == {3}
        else:
            assert r.notices == [] or r.doc_id == 102
    assert scan_licenses(frame.limit(0)).count() == 0

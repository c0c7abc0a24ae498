"""Pages, archives, token ids and language models on input that real corpora hold.  All texts are made up."""

from __future__ import annotations

import io
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from firmwatch.llm import main_text, queries, toxicity, web_archives
from firmwatch.llm.token_files import TextEncoder

PROSE = "".join(f"<p>{'A long sentence of plain prose. ' * 8}{i}</p>" for i in range(5))


def test_paragraphs_can_be_labelled_or_hidden():
    page = f'<article>{PROSE}<p class="ad">Buy<p hidden>Secret</p><p class="comment">Nice post</p><p class="lead">Last words</p></article>'
    found = main_text.main_text(page).split("\n")
    assert len(found) == 6 and found[-1] == "Last words"


def test_items_without_end_tags_stand_side_by_side():
    items = "".join(f"<li>Item {i} of the list" for i in range(499)) + f"<li>{'The last item is much longer. ' * 20}"
    assert len(main_text.main_text(f"<body><ul>{items}</ul></body>").split("\n")) == 500
    nested = "<ul><li>One<ul><li>One a<li>One b</ul><li>Two</ul><dl><dt>Term<dd>Meaning<dt>Other</dl><table><tr><td>a<td>b<tr><td>c</table>"
    assert main_text.main_text(nested).split("\n") == ["One", "One a", "One b", "Two", "Term", "Meaning", "Other", "a b", "c"]


def test_time_grows_in_proportion_to_open_items():
    def seconds(n: int) -> float:
        start = time.process_time()
        main_text.main_text("<ul>" + "<li><b>word</i>" * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 20 * seconds(4_000)


def test_subjects_of_an_article_are_no_labels():
    parts = "".join(f'<section class="{name}"><p>About {name}</p></section>' for name in ("share-prices", "widget-prices", "cookie-recipes"))
    left_out = "".join(f'<div class="{name}"><p>Not this</p></div>' for name in ("share", "share-buttons", "post-comments", "ad slot", "ad_box-2"))
    found = main_text.main_text(f"<article>{PROSE}{parts}{left_out}</article>")
    assert found.count("About") == 3 and "Not this" not in found


@pytest.mark.parametrize("head, payload", [(b"HTTP/1.0 200 OK\nA: b\n\n", b"text\r\n\r\nmore"), (b"HTTP/1.0 304 Not Modified\r\nA: b\r\n", b"")])
def test_response_heads_of_old_crawlers(head, payload):
    body = head + payload
    version = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
    arc = b"filedesc://f.arc 0.0.0.0 20000101 text/plain %d\n" % len(version) + version
    arc += b"\nhttp://a.example/ 192.0.2.1 20010203 text/html %d\n" % len(body) + body + b"\n"
    (record,) = web_archives.read_arc(io.BytesIO(arc))
    assert record.http.endswith(b"\r\n\r\n") and b"A: b" in record.http and record.payload == payload


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_token_ids_do_not_depend_on_earlier_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoder, whole = TextEncoder(definition), Tokenizer.from_str(definition)
    rng = random.Random(1)
    pieces = ["«", "»", "Oui", "dit", "Anne", ",", ".", "°", "§", "£", "·", "12", "é", "Straße", "don't", "…", "<b>", "-", "ß", "™", "你好"]
    texts = ["« Bonjour » dit Anne.", "« Oui », dit-il."]
    texts += ["".join(rng.choice(pieces) + rng.choice(["", "", " ", "\n"]) for _ in range(rng.randint(1, 12))) for _ in range(20_000)]
    for text in texts:
        assert list(memoryview(encoder.encode([text.encode()])[0]).cast("I")) == whole.encode(text, add_special_tokens=False).ids, text


def test_language_model_knows_nothing_of_held_out_texts(spark, scratch_dir):
    rng = random.Random(2)
    letters = {"aa": "abcdeé", "bb": "cdefgü", None: "xyz"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(20)), lang) for i in range(200) for lang in letters]
    rows = [(k, text, lang) for k, (_, text, lang) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = (F.crc32(F.col("doc_id").cast("string")) % 4 != 2) & F.col("lang").isNotNull()
    changed = docs.withColumn("text", F.when(learned, F.col("text")).otherwise("completely other words"))
    results = []
    for name, table in (("a", docs), ("b", changed)):
        table.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        found = queries.document_languages(spark, f"{scratch_dir}/{name}").join(docs.where(learned).select("doc_id"), "doc_id")
        results.append(sorted(tuple(r) for r in found.collect()))
    assert results[0] == results[1] and not any(r[1] for r in results[0])


def test_few_examples_cause_no_false_alarms(spark):
    """Words that went with toxic texts by chance must not make clean ones toxic."""
    rng = random.Random(3)
    common = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(common, k=150)) + (" you idiot scum" if i % 7 == 0 else ""), int(i % 7 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs, docs.where("doc_id < 300"))
    held = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).select("row.toxic", "result.score").collect()
    assert sum(r.score >= 0.5 for r in held if not r.toxic) < 0.05 * len(held)
    assert sum(r.score >= 0.5 for r in held if r.toxic) > 0.9 * sum(r.toxic for r in held)

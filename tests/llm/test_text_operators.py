"""Text operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmwatch.llm import decontamination, language, likelihood, main_text, merkle, mixing, near_duplicates, toxicity, web_archives
from firmwatch.llm.range_coding import FrequencyTable, decode, encode
from firmwatch.llm.rows import write_file
from firmwatch.llm.token_files import count_tokens, token_digests, tokenise, write_token_files

DOCS = "doc_id long, text string, lang string, source string, `row` string, result int"
#: Null, empty, blank, symbols only, a repeated row, one very long text, and columns named like internal ones.
ODD = [
    (1, None, None, None, "a", 1),
    (2, "", "en", "src0", None, None),
    (3, " \n\t ", None, "src1", "b", 2),
    (4, "!!! 123 ###", "en", None, "c", 3),
    (5, "the same words again and again", "en", "src0", "d", 4),
    (5, "the same words again and again", "en", "src0", "d", 4),
    (6, "The same words again and again", "en", "src0", "e", 5),
    (7, "wort und wörter " * 20_000, "de", "src0", "f", 6),
]


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_windows_equal_brute_force(spark):
    rng = random.Random(1)
    items = [(i, words(rng, n, "ab")) for i, n in enumerate([3, 4, 2, 7, 9, 1, 12])] + [(90, None), (91, ""), (3, "b a b a")]
    docs = [(i, words(rng, 60, "ab") + " zz " + items[i % 7][1]) for i in range(40)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (1_000_000, 10):  # in one pass and in several
        found = decontamination.benchmark_hits(frame, tests, window=4, block_words=block_words, keep=["doc_id"])
        for row in found.select("row.doc_id", "result.*").collect():
            text = docs[row.doc_id][1].split()
            hit, ids = set(), set()
            for item, body in items:
                parts = (body or "").split()
                n = min(4, len(parts))
                for window in {tuple(parts[j : j + n]) for j in range(len(parts) - n + 1)} if n else ():
                    for k in range(len(text) - n + 1):
                        if tuple(text[k : k + n]) == window:
                            hit |= set(range(k, k + n))
                            ids.add(str(item))
            assert (row.n_words, row.n_hit, list(row.item_ids)) == (len(text), len(hit), sorted(ids))


def test_decontamination_drops_covered_texts_and_cuts_spans(spark, odd, empty):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = spark.createDataFrame([(1, item), (2, "clean words"), (3, f"intro. {item}! " + "x " * 400)], "doc_id long, text string")
    tests = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.decontaminate(docs, tests).collect()] == [2, 3]
    cut = {r.doc_id: r.text for r in decontamination.decontaminate(docs, tests, cut_spans=True).collect()}
    assert cut == {2: "clean words", 3: "intro. ! " + "x " * 400}
    assert decontamination.decontaminate(odd, tests).columns == odd.columns
    assert decontamination.decontaminate(odd, tests).count() == len(ODD)
    assert decontamination.decontaminate(empty, tests).count() == 0


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(2)
    base = [words(rng, 150) for _ in range(12)]
    docs = []
    for i in range(240):
        text = base[i % 12].split()
        if i >= 12 and i % 3:
            text[rng.randrange(150)] = "changed"
        docs.append((1000 - i, " ".join(text)))
    docs += [(5000, None), (5001, ""), (5002, "word")]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    group = {d: d for d in prints}
    for _ in range(len(base)):
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in found} == group
    assert len(set(group.values())) < len(docs) - 50


def test_simhash_follows_its_definition():
    import xxhash

    text = "A b  c\nd é F"
    shingles = ["a b c", "b c d", "c d é", "d é f"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert near_duplicates.simhash(text.encode(), 3) % (1 << 64) == expected
    assert near_duplicates.simhash(b" \n", 3) == 0


def test_one_document_of_each_group_stays(odd, empty):
    kept = near_duplicates.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {1, 4, 5, 7}
    assert near_duplicates.keep_one_per_group(empty).count() == 0


def test_language_of_held_out_texts(spark, odd, empty):
    rng = random.Random(3)
    letters = {"aa": "abcdeé", "bb": "cdefgü", "cc": "efghiñ"}
    rows = [(i, words(rng, 40, letters[lang]), lang) for i in range(300) for lang in letters]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id < 200"), docs)
    held = language.identify_language(docs.where("doc_id >= 200"), model).select("row.lang", "result.*").collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in held)
    found = language.identify_language(odd, model, ["doc_id"]).select("row.doc_id", "result.lang_pred").collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1, 2, 3, 4} and len(found) == len(ODD)
    untrained = language.train_language_model(empty, empty)
    assert {r.result.lang_pred for r in language.identify_language(odd, untrained).collect()} == {"und"}


def test_copies_take_no_place_in_the_language_sample(spark):
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    copied = spark.range(5000).select(F.concat(F.lit("copy "), "id").alias("text")).orderBy(chance).first().text
    rows = [("aa", copied)] * 3000 + [(lang, f"{lang} {i}") for lang in ("aa", "bb") for i in range(200)]
    sample = language.labelled_sample(spark.createDataFrame(rows, "lang string, text string"), 50)
    assert len(set(sample)) == len(sample)
    assert all(20 < sum(found == lang for found, _ in sample) < 100 for lang in ("aa", "bb"))


def test_toxicity_of_held_out_texts(spark, odd, empty):
    rng = random.Random(4)
    stems = ["grobal", "flusk"]  # an invented insult's stems, known only from labels
    rows = []
    for i in range(900):
        text = words(rng, 50).split()
        if i % 5 == 0:
            text[rng.randrange(50)] = rng.choice(["idiot", "scum", *(s + rng.choice("aeiou") for s in stems)])
            text[rng.randrange(50)] = rng.choice([s + rng.choice("aeiou") for s in stems])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs, docs.where("doc_id < 600"))
    held = toxicity.score_toxicity(docs.where("doc_id >= 600"), model).select("row.toxic", "result.score").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in held]) > 0.95
    plain = toxicity.train_toxicity_model(odd, empty.select("doc_id", F.lit(1).alias("toxic")))
    assert all(r.result.score < 0.5 for r in toxicity.score_toxicity(odd, plain).collect())


def test_likelihood_counts_and_beats_word_frequencies(spark, odd, empty):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        letters = "abc" if i % 2 else "xyz"
        rows.append((i, words(rng, 60, letters)))
    rows += [(300, None), (300, None), (301, "Unseen words"), (302, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = likelihood.score_texts(docs, docs.where("doc_id < 250"), most_common=20, own_classes=8, endings=16).collect()
    counts: dict[bytes, int] = {}
    for i, text in rows:
        for w in likelihood.text_words((text or "").encode()) if i < 250 else ():
            counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    texts = dict(rows)
    for r in found:
        own = likelihood.text_words((texts[r.doc_id] or "").encode())
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in found if 250 <= r.doc_id < 300]
    assert len(found) == len(rows) and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert likelihood.score_texts(odd, empty).count() == len(ODD)
    assert likelihood.score_texts(empty, odd).count() == 0


def test_classes_remember_endings_and_not_words():
    classes = likelihood.WordClasses([b"", b"the"], 5)
    found = classes.of([b"the", b"", *[b"%ding" % i for i in range(1000)]])
    assert found[:2] == [1, 0] and len(set(found[2:])) == 1 and 2 <= found[2] < 7
    assert len(classes.endings) == 1


def test_class_chances_follow_the_classes_before():
    from firmwatch.llm.log_bilinear import LogBilinearModel

    random = np.random.default_rng(3)
    model = LogBilinearModel.start(random.dirichlet(np.ones(6)), 4, 3, 1)
    texts = [random.integers(0, 6, n).tolist() for n in (1, 700, 0, 900)]
    plain = []
    for text in texts:
        row = [6, 6, 6, *text]
        for i, found in enumerate(text, 3):
            scores = sum(model.context[row[i - 1 - k]] * model.distance[k] for k in range(3)) @ model.target.T + model.bias
            plain.append(scores[found] - np.log(np.exp(scores).sum()))
    assert model.log_chances(texts) == pytest.approx(np.array(plain), abs=1e-5)


def test_class_chances_add_up_to_one():
    from firmwatch.llm.log_bilinear import LogBilinearModel

    model = LogBilinearModel.start(np.array([0.5, 0.3, 0.2]), 4, 2, 1)
    chances = [np.exp(model.log_chances([[0, 1, last]])[-1]) for last in range(3)]
    assert sum(chances) == pytest.approx(1, abs=1e-5)


def test_every_position_is_learned():
    from firmwatch.llm.log_bilinear import LogBilinearModel, NoiseContrastiveTrainer

    shares = np.full(8, 1 / 8)
    trainer = NoiseContrastiveTrainer(LogBilinearModel.start(shares, 8, 2, 1), shares)
    texts = [list(range(8)) * 500] * 5
    trainer.learn(texts)
    assert trainer.seen == 20_000
    # Every class follows the one before it, so each must have been a target to be foreseen.
    assert np.exp(trainer.model.log_chances([list(range(8)) * 2])[8:]).min() > 0.5


def test_token_blocks_round_trip():
    rng = np.random.default_rng(6)
    for n in (0, 1, 63, 5000, 300_001):
        tokens = np.minimum(rng.geometric(0.05, n), 400).astype(np.uint32)
        table = FrequencyTable(np.bincount(tokens, minlength=2))
        states, coded = encode(tokens, table)
        assert (decode(n, states, coded, table) == tokens).all()
        if n > 5000:
            assert 4 * len(coded) < n
            coded = coded.copy()
            coded[5] ^= 1
            with pytest.raises(ValueError):
                if (decode(n, states, coded, table) == tokens).all():
                    raise AssertionError
    one = np.full(1000, 7, dtype=np.uint32)
    table = FrequencyTable(np.bincount(one))
    assert (decode(1000, *encode(one, table), table) == one).all()


def test_token_files_hold_every_text_in_order(spark, odd, empty, scratch_dir):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    vocabulary = {c: i for i, c in enumerate(["<end>", *"abcdefghijklmnopqrstuvwxyzö!#123", "?"])}
    tokenizer = Tokenizer(models.BPE(vocabulary, [], unk_token="?"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    path = f"{scratch_dir}/letters.json"
    tokenizer.save(path)
    for docs in (odd, empty):
        tokens = tokenise(docs, path, [F.col("doc_id")], end_id=0)
        table = count_tokens(tokens)
        found = token_digests(write_token_files(tokens, table, f"file://{scratch_dir}/tokens"), table).orderBy("start").collect()
        start = 0
        for row, doc in zip(found, docs.orderBy("doc_id").collect(), strict=True):
            ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
            assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
            start += len(ids)


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav><header>Site</header>
    <div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p><b>First&nbsp; line<br>goes on<p>Second
    <script>var t = "</p>";</script></p><div class="ad">Buy</div><p>x</article><aside>Side</aside><section id="comments"><p>Nice
    post</p></section><footer>&copy; 2020</footer>"""
    assert main_text.main_text(page) == "Title & more\nFirst line goes on\nSecond\nx"
    links = "".join(f"<li><a href={i}>link {i}</a></li>" for i in range(12))
    prose = "".join(f"<p>{'A long sentence of plain prose. ' * 8}{i}</p>" for i in range(5))
    plain = main_text.main_text(f"<body><div><ul>{links}</ul></div><div><h1>Head</h1>{prose}<p>Short.</p></div><div><a>z</a></div>")
    assert plain.split("\n")[0] == "Head" and plain.endswith("\nShort.") and "link" not in plain
    assert [main_text.main_text(x) for x in (None, "", "<div>", "just text")] == ["", "", "", "just text"]


def test_labelled_wrappers_keep_their_content():
    prose = "".join(f"<p>{'A long sentence of plain prose. ' * 8}{i}</p>" for i in range(5))
    whole = main_text.main_text(f"<article>{prose}</article>")
    for inner in (f"<article>{prose}</article>", f"<div>{prose}</div>"):
        page = f'<body><div class="content-sidebar-wrap">{inner}<div class="sidebar"><p>Latest posts</p></div></div></body>'
        assert main_text.main_text(page) == whole
    assert main_text.main_text('<div class="ad"></div>') == ""


def test_split_articles_stay_whole():
    prose = [f"<p>{'A long sentence of plain prose. ' * 8}{i}</p>" for i in range(25)]
    page = f"<body><ul><li><a>Home</a><li><a>News</a></ul><div>{''.join(prose[:23])}</div><div>{''.join(prose[23:])}<p>End.</p></div></body>"
    found = main_text.main_text(page).split("\n")
    assert len(found) == 26 and found[-1] == "End." and "Home" not in found


def test_teasers_do_not_replace_the_text():
    prose = "".join(f"<p>{'A long sentence of plain prose. ' * 8}{i}</p>" for i in range(5))
    teasers = "".join(f"<article><h3><a href={i}>Teaser {i}</a></h3></article>" for i in range(6))
    found = main_text.main_text(f"<body><div>{prose}</div><div>{teasers}</div></body>").split("\n")
    assert found == main_text.main_text(f"<article>{prose}</article>").split("\n")


def test_hash_trees_find_edits(spark):
    text = "One. Two.\nThree here.\n\nNext section. It goes on.\nLast"
    rows = [(1, text, text), (2, text, text.replace("goes", "went")), (3, None, ""), (4, "a\n\n\nb", "a\n\nb"), (5, text, "z")]
    frame = spark.createDataFrame(rows, "id int, a string, b string")
    trees = merkle.add_tree(merkle.add_tree(frame, "a", "x"), "b", "y")
    found = trees.select("id", (F.col("x.root") == F.col("y.root")).alias("same"), merkle.likeness("x", "y").alias("near"),
                         merkle.first_difference("x", "y").alias("at")).orderBy("id").collect()
    assert [r.same for r in found] == [True, False, True, False, False]
    assert found[0].near == 1 and 0.7 < found[1].near < 1 and found[4].near == 0
    assert tuple(found[1]["at"]) == (2, 1) and found[0]["at"] is None


def test_mix_keeps_to_its_weights(spark, odd, empty):
    shares = {"a": 5, "b": 3}
    rows = [(i, "x" * 10, "a" if i % 2 else "b" if i % 4 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    due = mixing.mixed_order(docs, shares, other_share=2, block_chars=100).orderBy("position").collect()
    assert [r.position for r in due] == list(range(1, 4001))
    blocks = sorted({(r.slot, r.source or "-", r.block) for r in due})
    assert len({slot for slot, *_ in blocks}) == len(blocks)
    taken = {"a": 0, "b": 0, "-": 0}
    for slot, source, _ in blocks[:300]:  # no source has run out yet
        taken[source] += 1
        for name, share in {**shares, "-": 2}.items():
            assert abs(taken[name] - (slot + 1) * share / 10) < 1
    mixed = mixing.mix(docs, shares, 2, 100)
    assert [r.doc_id for r in mixed.collect()] == [r.doc_id for r in due]
    assert mixing.mix(odd, shares).count() == len(ODD) and mixing.mix(empty, shares).count() == 0
    assert mixing.mix(odd, shares).columns == odd.columns


def _arc(version: str, records: list[tuple[str, str, bytes]]) -> bytes:
    more = " 200 - - 0 f.arc" if version == "2" else ""
    head = f"{version} 0 Example\nURL fields\n".encode()
    out = f"filedesc://f.arc 0.0.0.0 20000101 text/plain{more} {len(head)}\n".encode() + head + b"\n"
    for url, date, body in records:
        out += f"{url} 192.0.2.1 {date} text/html{more} {len(body)}\n".encode() + body + b"\n"
    return out


def test_archives_are_converted(spark, scratch_dir):
    def response(key: int, payload: bytes) -> bytes:
        return b"HTTP/1.0 200 OK\r\nX-Record-Key: %d\r\n\r\n" % key + payload

    large, small = b"L" * 1500, b"s\r\n\r\ns"
    first = [("http://a.example/x y", "20010203040506", response(1, large)), ("dns:a.example", "2001", b"192.0.2.1")]
    second = [("http://b.example/", "200102", response(2, large)), ("http://c.example/", "2001", response(3, small)),
              ("http://d.example/", "2001", response(4, small)), ("http://e.example/", "2001", response(5, b""))]
    paths = []
    for version, records in (("1", first), ("2", second)):
        path, out = write_file(f"file://{scratch_dir}/arc", "in.arc")
        with out:
            out.write(_arc(version, records))
        paths.append((path,))
    files = web_archives.convert_archives(spark.createDataFrame(paths, "path string"), f"file://{scratch_dir}/warc")
    found = {r.url: r for r in web_archives.read_records(files).collect()}
    assert len(found) == 6
    assert (found["http://a.example/x y"].record_type, found["http://a.example/x y"].refers_to) == ("revisit", 2)
    assert found["http://a.example/x y"].date == "2001-02-03T04:05:06Z" and found["http://b.example/"].date == "2001-02-01T00:00:00Z"
    assert found["http://a.example/x y"].payload_digest == hashlib.sha1(large).hexdigest()
    assert {found[u].record_type for u in ("http://b.example/", "http://c.example/", "http://d.example/", "http://e.example/")} == {"response"}
    assert found["dns:a.example"].record_type == "resource" and found["http://e.example/"].payload_bytes == 0
    with pytest.raises(ValueError):
        list(web_archives.read_arc(io.BytesIO(_arc("1", first)[:-600])))

"""The text operators applied to a folder of tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmwatch.llm.decontamination import benchmark_hits, is_contaminated
from firmwatch.llm.hard_negatives import mine_hard_negatives
from firmwatch.llm.language import identify_language, train_language_model
from firmwatch.llm.licenses import scan_licenses
from firmwatch.llm.likelihood import score_texts
from firmwatch.llm.main_text import extract_main_text
from firmwatch.llm.mixing import mixed_order
from firmwatch.llm.near_duplicates import near_duplicate_groups
from firmwatch.llm.rows import shared_folder
from firmwatch.llm.token_files import count_tokens, token_digests, tokenise, write_token_files
from firmwatch.llm.toxicity import score_toxicity, train_toxicity_model
from firmwatch.llm.whitening import whiten


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int, key: Column | None = None) -> Column:
    """Which of ``folds`` equal parts a document belongs to, by its key."""
    return F.crc32((F.col("doc_id") if key is None else key).cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    learned_from = docs.where(~held_out & F.col("lang").isNotNull())
    model = train_language_model(learned_from, learned_from)
    found = identify_language(docs.select("doc_id", "text"), model, ["doc_id"])
    return found.select("row.doc_id", "result.*").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score of every document, learned from four fifths of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = train_toxicity_model(docs, _table(spark, root, "labels").where(~held_out))
    scored = score_toxicity(docs, model, ["doc_id"]).select("row.doc_id", "result.score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, fingerprints within two bits."""
    return near_duplicate_groups(_table(spark, root, "documents"), shingle=3, max_distance=2)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, ["page_id", "url"]).select("row.*", "result.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How far test items cover each document: windows of 13 words, limit one word in twenty."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, _table(spark, root, "benchmark"), window=13, keep=["doc_id"])
    return hits.select(
        "row.doc_id",
        "result.n_words",
        "result.n_hit",
        F.size("result.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("result.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(words_per_hit=20).alias("contaminated"),
    )


#: Parts in a hundred that each source gets in the training mix; the rest of the sources share the remainder.
SOURCE_SHARES = {"src0": 20} | {f"src{i}": 4 for i in range(1, 20)}
OTHER_SHARE = 4
#: Characters of text in a block of the mix.
BLOCK_CHARS = 100_000


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix of all sources at their target weights."""
    return mixed_order(_table(spark, root, "documents"), SOURCE_SHARES, OTHER_SHARE, BLOCK_CHARS)


def write_and_read_tokens(docs: DataFrame, order: list[Column]) -> DataFrame:
    """Tokenise documents into files in the shared folder, in ``order``, and read the files back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = tokenise(docs, path, order, end_id=1)
    table = count_tokens(tokens)
    files = write_token_files(tokens, table, shared_folder(docs.sparkSession, "tokens"))
    return token_digests(files, table)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of all documents, from token files in ``doc_id`` order."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return write_and_read_tokens(docs, [F.col("doc_id")])


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model learned from nine tenths of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; one label in seven is moved on by one first."""
    rows = _table(spark, root, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", moved), is_anchor=F.col("id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened coordinates of every embedding; a deviation beyond a long is null."""
    found = whiten(_table(spark, root, "embeddings"), components=4)
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document; the score is the surest find, a phrase being sure."""
    found = scan_licenses(_table(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])
    phrases, notices = F.col("result.phrases"), F.col("result.notices")

    def labels(*places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[p["label"] for p in places]))), ",")

    return found.select(
        "row.doc_id",
        "result.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.get(phrases["at"], F.lit(0)).cast("long").alias("first_word"),
        F.get(phrases["at"], F.size(phrases) - 1).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(phrases, notices).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"),
    )

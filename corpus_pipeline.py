"""From raw documents to training tokens: five stages, each written as a table and read by the next.

``run(spark, root)`` applies them to ``<root>/documents.parquet``.  Every stage
takes ``(spark, docs, root)``; all but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmwatch.llm.decontamination import decontaminate
from firmwatch.llm.language import UNDETERMINED, identify_language, train_language_model
from firmwatch.llm.mixing import mix
from firmwatch.llm.near_duplicates import keep_one_per_group
from firmwatch.llm.queries import BLOCK_CHARS, OTHER_SHARE, SOURCE_SHARES, write_and_read_tokens
from firmwatch.llm.rows import shared_folder

#: Least calibrated chance of the likeliest language.  Low, so that short texts full of numbers stay.
LANGUAGE_CHANCE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled ones are in."""
    found = identify_language(docs, train_language_model(docs, docs))
    sure = (F.col("result.lang_pred") != UNDETERMINED) & (F.col("result.score") >= LANGUAGE_CHANCE)
    return found.where(sure).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return keep_one_per_group(docs, shingle=3, max_distance=2)


def without_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that benchmark items cover by one word in twenty or more."""
    return decontaminate(docs, spark.read.parquet(f"{root}/benchmark.parquet"), window=13, words_per_hit=20)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put all documents into the order in which the sources reach their target weights."""
    return mix(docs, SOURCE_SHARES, OTHER_SHARE, BLOCK_CHARS)


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files in the order of the mixed table's rows; one row per document read back from them."""
    placed = docs.select("doc_id", "text", "_metadata.file_name", "_metadata.row_index")
    return write_and_read_tokens(placed, [F.col("file_name"), F.col("row_index")])


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_test_items),
    ("mixing", mixed_sources),
    ("tokens", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The result of the last stage over all documents; the tables between stages lie in the shared folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = shared_folder(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

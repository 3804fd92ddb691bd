"""Prepares a text corpus for training: five filters and transforms, each over all that the last one kept.

Each stage takes the session, the documents so far and the folder of input tables. All but the
last return the columns of the documents; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.llm import bpe, langid, pii, simhash, tiling
from parityflow.session import work_path

#: A text of this many characters tells its language; if none is likelier than LEAST_SURE, it has none.
ENOUGH = 200
LEAST_SURE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and longer ones that fit no language of the corpus.

    Short texts in a real language can be ambiguous, so they stay. If no document has a known
    language, all with letters stay.
    """
    net = langid.fit(docs)
    if not net.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = simhash.free_name(docs, "found")
    unlikely = (F.length("text") >= ENOUGH) & (F.col(f"{found}.score") < LEAST_SURE)
    known = (F.col(f"{found}.lang_pred") != "und") & ~unlikely
    return docs.withColumn(found, langid.identify(net)("text")).where(known).drop(found)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    return simhash.keep_first(docs, shingle=3, radius=3)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, whole or in pieces."""
    return tiling.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders for personal data, and count the characters anew."""
    masked = docs.withColumn("text", pii.redact(pii.fit(docs))("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    ranks = bpe.read_ranks(bpe.default_rank_file())
    ids = docs.select("doc_id", "lang", "source", "text", bpe.encode(ranks)("text").alias("ids"))
    exact = bpe.decode(ranks)("ids") == F.encode("text", "UTF-8")
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return ids.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each),
    ("benchmarks", no_benchmarks),
    ("personal_data", no_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

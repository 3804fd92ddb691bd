"""The operators applied to whole tables, with the parameters used in production."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.llm import alignment, bpe, forest, html, langid, neighbours, pii, quality, repeats, simhash, suffix_tree, tiling


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remainder(divisor: int, id_col: str = "doc_id") -> Column:
    """The part of a fixed split that a document falls in."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % divisor, F.lit(0))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in 3 bits or fewer, step by step."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, radius=3).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    ranks = bpe.read_ranks(bpe.default_rank_file())
    ids = table(spark, data_dir, "documents").select("doc_id", bpe.encode(ranks)("text").alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ranks)("ids"), 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    net = langid.fit(docs.where(remainder(3) != 1))
    return docs.select(
        "doc_id", (remainder(3) == 1).alias("held_out"), langid.identify(net)("text").alias("found")
    ).select("doc_id", "held_out", "found.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the share of each passage that they cover."""
    pairs = tiling.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return pairs.withColumnRenamed("id", "doc_id")


def joined_spans(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def spans_of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the patterns' matches, and all spans."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", pii.find(pii.fit(docs))("text").alias("x")).select("doc_id", "x.*")
    counts = [spans_of_kind("base", kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(joined_spans("base"), 256).alias("base_sha256"), joined_spans("spans").alias("spans")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learnt from labels on three quarters of them."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    machine = quality.fit(docs, labels.where(remainder(4) != 2))
    scored = docs.select("doc_id", (remainder(4) == 2).alias("held_out"), quality.score(machine)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", html.extract()("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth embedding among all others."""
    vectors = table(spark, data_dir, "embeddings")
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of each document, learnt from six sevenths of them."""
    scored = suffix_tree.score_texts(table(spark, data_dir, "documents"), remainder(7) != 2)
    return scored.select(
        F.col("id").alias("doc_id"), (~F.col("learns")).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the passages of 200 bytes that stand elsewhere too."""
    found = repeats.without_repeats(table(spark, data_dir, "documents"), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r.end - r.start)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(
        table(spark, data_dir, "documents"),
        partial(alignment.byte_level_tokens, f"{folder}/byte_bpe_50k.json"),
        partial(alignment.piece_tokens, f"{folder}/piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    counted = alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.withColumnRenamed("id", "doc_id")


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 80 % shared shingles of four words, and which document of each to keep."""
    found = forest.near_duplicates(table(spark, data_dir, "documents"), shingle=4, percent=80)
    return found.withColumnRenamed("id", "doc_id").withColumn("kept", F.col("doc_id") == F.col("component_id"))

"""The operators over the tables of a corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taquilla.llm import (
    bpe, licences, line_dedup, neighbours, packing, quality_classifier, quality_rules, simhash, substring_dedup, url_filters,
)
from taquilla.llm.statistics import COUNTS

#: Sites whose sections are wanted or not.
SITE_RULES = (
    url_filters.Rule("allow", "org/"),
    url_filters.Rule("block", "example.org/es/"),
    url_filters.Rule("block", "example.org/en/1"),
    url_filters.Rule("allow", "com/fr/"),
    url_filters.Rule("block", "com/de/"),
)
#: Documents with this remainder of their id's checksum by four are not learnt from.
HELD_OUT = 2
GOOD_FROM = 0.7
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 4 == HELD_OUT


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is wanted, by site rules and common patterns."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    judged = url_filters.judge_urls(pages, [*SITE_RULES, *url_filters.DEFAULT_PATTERNS])
    return judged.select("page_id", "host", "path", "rule", "verdict")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less passages of 50 words or more that stood in an earlier one."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the group of near-duplicates of each document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of each document's tokens lies in training sequences of 4096."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_with_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document names or holds, and how closely it follows the licence's text."""
    return licences.find_licences(_table(spark, folder, "documents"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's text and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    forest = quality_rules.fit_quality_trees(docs, _table(spark, folder, "labels"))
    return quality_rules.judge_quality(docs.select("doc_id", "text"), forest).select("doc_id", *COUNTS, "base_failed", "kept")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, learnt without the held-out ones."""
    docs = _table(spark, folder, "documents")
    model = quality_classifier.fit_quality_model(docs, _table(spark, folder, "labels").where(~is_held_out()))
    scored = quality_classifier.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and checksums of its ids and of the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), path, decoded_col="decoded")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of the words that stay."""
    left = substring_dedup.drop_repeated_words(_table(spark, folder, "documents").select("doc_id", "text"), window=20)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))

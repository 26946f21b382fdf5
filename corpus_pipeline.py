"""From raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taquilla.llm import line_dedup, packing, quality_classifier, quality_rules, queries, simhash
from taquilla.session import saved

#: Chance of good quality below which the classifier rejects a document.
REJECT_BELOW = 0.3


def _corpus(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All documents and their labels, from which the quality models learn."""
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    forest = quality_rules.fit_quality_trees(*_corpus(spark, folder))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return quality_rules.judge_quality(rows, forest).where("kept").select("doc.*")


def keep_by_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    corpus, labels = _corpus(spark, folder)
    model = quality_classifier.fit_quality_model(corpus, labels.where(~queries.is_held_out()))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return quality_classifier.score_quality(rows, model).where(F.col("score") >= REJECT_BELOW).select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less passages that stood in an earlier one."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the smallest id."""
    return simhash.one_of_each_group(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.END_OF_DOCUMENT)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a corpus folder through all stages, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

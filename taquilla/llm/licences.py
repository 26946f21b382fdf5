"""Licence scans: runs of words in documents compared with licence texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taquilla.llm.licence_texts import LICENCE_TEXTS

NOT_WORDS = r"[^\p{L}\p{N}]+"
#: Sizes of runs differ by this part of the licence text's own size, or by one word pair if that is more.
SIZE_STEP = 0.05


def split_words(text: Column) -> Column:
    """Lower-case words, whatever stands between them."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), NOT_WORDS, " ")), " ")


def word_pairs(words: Column) -> Column:
    """A hash of each two neighbouring words, repeats included."""
    n = F.size(words) - 1
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.xxhash64(a, b))


def run_sizes(size: Column, ratio: float) -> Column:
    """``size`` and others around it, up to ``ratio`` times smaller and larger."""
    step = F.greatest(F.lit(1), F.floor(size * SIZE_STEP))
    steps = F.sequence(F.ceil((size / ratio - size) / step), F.floor((size * ratio - size) / step))
    return F.transform(steps, lambda n: size + n * step)


def find_licences(
    docs: DataFrame,
    licences: Sequence[tuple[str, str]] = LICENCE_TEXTS,
    min_dice: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``licence`` and ``dice`` for every licence text that a document holds.

    ``licences`` are pairs of a name and a text; a name may have several texts.
    A text is found if a run of words in the document is like it, wherever lines
    and blocks end: twice the word pairs they share, over the word pairs of
    both, is at least ``min_dice``. Repeated pairs count as often as both have
    them. Runs of the text's own size and of sizes around it are compared, from
    every word on.

    A licence has one row for each row of ``docs`` that holds it, with its best
    run. Null and empty texts hold none. Null ids and repeated rows are
    scanned like any other; other columns are not read.
    """
    spark = docs.sparkSession
    # two sizes can reach the wanted share only if neither is more than this many times the other
    ratio = (2 - min_dice) / min_dice
    templates = spark.createDataFrame(
        list(enumerate(dict.fromkeys((name, text) for name, text in licences))), "template long, of struct<licence: string, text: string>"
    ).select("template", "of.licence", split_words(F.col("of.text")).alias("words"))
    pairs = (
        templates.select("template", (F.size("words") - 1).alias("template_size"), F.explode(word_pairs(F.col("words"))).alias("pair"))
        .groupBy("template", "template_size", "pair").agg(F.count("*").cast("int").alias("template_count"))
    )
    text = ["row", "id", "size", "template", "template_size"]
    found = (
        docs.where(F.length(text_col) > 0)
        .select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), split_words(F.col(text_col)).alias("words"))
        .select("row", "id", (F.size("words") - 1).alias("size"), F.posexplode(word_pairs(F.col("words"))).alias("pos", "pair"))
        .join(F.broadcast(pairs), "pair")  # as large as the licence texts given
        .where(F.col("size") >= F.col("template_size") / ratio)
        .groupBy(*text).agg(F.collect_list(F.struct("pair", "template_count", "pos")).alias("hits"))
        .where(F.size("hits") >= F.col("template_size") / ratio)
    )
    # a pair counts in a run only if the text has as many of it as the run has up to there
    places = found.select(*text, F.inline("hits")).groupBy(*text, "pair", "template_count").agg(F.array_sort(F.collect_list("pos")).alias("places"))
    counted = places.select(*text, "template_count", "places", F.posexplode("places").alias("n", "pos")).select(
        *text, "pos", F.get("places", F.col("n") - F.col("template_count")).alias("before"),
        F.explode(run_sizes(F.col("template_size"), ratio)).alias("length"),
    )
    # each pair is shared by the runs that start after ``before``, and not so early that they end before the pair
    first = F.greatest("before", F.col("pos") - F.col("length")) + 1
    changes = counted.select(*text, "length", F.explode(F.array(
        F.struct(first.alias("start"), F.lit(1).alias("change")), F.struct((F.col("pos") + 1).cast("long").alias("start"), F.lit(-1).alias("change"))
    )).alias("at")).groupBy(*text, "length", "at.start").agg(F.sum("at.change").alias("change"))
    shared = F.sum("change").over(Window.partitionBy(*text, "length").orderBy("start"))
    inside = F.least(F.col("start") + F.col("length"), F.col("size")) - F.greatest("start", F.lit(0))
    return (
        changes.withColumn("shared", shared).where(F.col("shared") >= F.col("template_size") / ratio)
        .withColumn("dice", 2 * F.col("shared") / (inside + F.col("template_size")))
        .where(F.col("dice") >= min_dice)
        .join(F.broadcast(templates.select("template", "licence")), "template")
        .groupBy("row", "id", "licence").agg(F.max("dice").alias("dice"))
        .select(F.col("id").alias(id_col), "licence", "dice")
    )

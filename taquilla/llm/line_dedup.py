"""Line dedup: remove passages that already stood earlier in the corpus.

A passage is the shortest run of whole lines, from some line on or back from some
line, that holds at least ``min_words`` words. From each passage the line with the smallest hash is
picked as its fingerprint, so equal passages always share one. Passages whose
fingerprint stands in one place only cannot repeat and are dropped early; the
others are compared as a whole. Overlapping repeated passages join into runs.
The passage from a repeated run's first line on and the one back from its last
line both lie within the run, so each match reaches as far as it goes in both
directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taquilla.session import saved

DOC = ["_id", "_version"]


def passages(lines: DataFrame, min_words: int) -> DataFrame:
    """From each line on, and back from each line, the shortest run of lines with ``min_words`` words.

    ``lines`` has ``_id``, ``_version``, ``pos``, ``words`` and ``hash`` of each
    line with a word. The result has the run's first line as ``pos`` and its last,
    the position and hash of its fingerprint, and a hash of the whole run. Lines
    with fewer words after or before them start or end no passage. A run that is
    the shortest both ways is there once.
    """
    in_order = Window.partitionBy(*DOC).orderBy("pos")
    after = F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    onwards = Window.partitionBy(*DOC).orderBy("before").rangeBetween(Window.currentRow, min_words - 1)
    back = Window.partitionBy(*DOC).orderBy("after").rangeBetween(1 - min_words, Window.currentRow)

    def run(over: Window) -> Column:
        return F.struct(
            F.min("pos").over(over).alias("pos"), F.max("pos").over(over).alias("last"),
            (F.max("after").over(over) - F.min("before").over(over)).alias("size"),
            F.min(F.struct("hash", "pos")).over(over).alias("print"),
            F.xxhash64(F.collect_list("hash").over(over)).alias("passage"),
        )

    both = lines.withColumn("after", after).withColumn("before", F.col("after") - F.col("words")).select(
        *DOC, "words", run(onwards).alias("onwards"), run(back).alias("back")
    )
    # without its last line, a run that is also the shortest onwards has too few words
    only_back = F.when(F.col("back.size") - F.col("words") >= min_words, F.col("back"))
    return (
        both.select(*DOC, F.explode(F.array("onwards", only_back)).alias("run"))
        .where(F.col("run.size") >= min_words)
        .select(*DOC, "run.pos", "run.last", "run.passage", F.col("run.print.hash").alias("print"), F.col("run.print.pos").alias("print_pos"))
    )


def repeated_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines (``first`` to ``last``) that repeat an earlier passage.

    Earlier means a smaller document id, or further up in the same document.
    Each run is as long as its repeated passages reach, less the lines of the first
    copy where the two overlap.
    """
    found = passages(lines, min_words)
    place = F.struct(*DOC, "print_pos")
    shared = found.groupBy("print").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("print")
    # both written down, so that Spark can split the join at a passage that stands in very many places
    candidates = saved(found.join(shared, "print", "left_semi").select(*DOC, "pos", "last", "passage"), "passages")
    place = F.struct(*DOC, "pos", "last")
    origins = saved(candidates.groupBy("passage").agg(F.min(place).alias("origin"), F.max(place).alias("end")).where("origin != end").drop("end"), "first-places")
    overlaps = (F.struct(*DOC) == F.struct("origin._id", "origin._version")) & (F.col("pos") <= F.col("origin.last"))
    later = (
        candidates.join(origins, "passage").where(place > F.col("origin"))
        .select(*DOC, F.when(overlaps, F.col("origin.last") + 1).otherwise(F.col("pos")).alias("pos"), "last").where("pos <= last")
    )

    in_order = Window.partitionBy(*DOC).orderBy("pos", "last")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.withColumn("starts", F.when(F.col("pos") <= reach, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*DOC, "run")
        .agg(F.min("pos").alias("first"), F.max("last").alias("last"))
        .drop("run")
    )


def drop_repeated_lines(
    docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines of passages that already stood earlier.

    A line goes if it lies in a run of lines with at least ``min_words`` words
    that also stands at an earlier place: in a document with a smaller id, or
    further up in the same document. The first copy of each such run of
    ``min_words`` words stays, also where the next one overlaps it. Lines compare
    without white space at their ends; blank lines neither break a run nor
    count, and those inside a removed run go with it.

    All rows and columns stay, whatever the columns are called. A null text
    stays null, and a document of which every line goes keeps an empty text.
    Rows with equal id and text count as one document and keep or lose the same
    lines. Null ids sort first.
    """
    version = F.xxhash64(text_col)
    keys = {"_id": F.col(id_col), "_version": version}
    lines = (
        docs.where(F.length(F.trim(text_col)) > 0)
        .select(*[c.alias(k) for k, c in keys.items()], F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
        .select(*DOC, "pos", F.btrim("line", F.lit(" \t\r\u000b\f")).alias("line"))
        .where("line != ''")
        .select(*DOC, "pos", F.xxhash64("line").alias("hash"), F.regexp_count("line", F.lit("[^ \\t\\r\\x0B\\f]+")).cast("long").alias("words"))
        # rows repeated in the input are one document
        .repartition(*DOC)
        .groupBy(*DOC, "pos").agg(F.first("hash").alias("hash"), F.first("words").alias("words"))
    )
    runs = (
        repeated_runs(lines, min_words)
        .groupBy(*DOC)
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), version.alias("version"))
    joined = rows.join(runs, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
    text = F.col("row").getField(text_col)
    return (
        joined.withColumn("lines", F.when(F.col("runs").isNotNull(), F.split(text, "\n")))
        .withColumn("text", F.when(F.col("runs").isNull(), text).otherwise(F.expr(KEPT_LINES)))
        .select(*[(F.col("text") if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
    )


# From ``lines``, those before, between and after the runs.
KEPT_LINES = """
    array_join(flatten(transform(
        zip_with(array_prepend(transform(runs, r -> r.last + 1), 0),
                 array_append(transform(runs, r -> r.first), size(lines)),
                 (start, stop) -> struct(start, stop)),
        gap -> slice(lines, gap.start + 1, gap.stop - gap.start))), '\\n')"""

"""The drop folder: which files a run reads, and how each file fared.

A manifest has one row per file: ``id_entrega``, ``ruta`` (path relative to
the drop folder's parent, e.g. ``entrada/ventas_01.csv``), ``bytes`` and
``modificado``. :func:`folder_manifest` builds one from a real folder with the
``binaryFile`` source without reading file contents; a stored arrivals table
with those columns serves equally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Extensions a run reads, compared ignoring case.
READABLE = ("csv", "xlsx", "xls", "json")
# Formats read by Spark here; legacy .xls has no reader and is reported.
SUPPORTED = ("csv", "xlsx", "json")
INBOX = "entrada"


def extension(path: Column) -> Column:
    """Lower-case extension without the dot ('' when there is none)."""
    return F.lower(F.regexp_extract(path, r"\.([^./]*)\z", 1))


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def is_drop(path: Column, inbox: str = INBOX) -> Column:
    """Directly inside the inbox (no sub-folder) with a readable extension."""
    return path.rlike(rf"^{inbox}/[^/]+\z") & extension(path).isin(*READABLE)


def inbox_scan(manifest: DataFrame, inbox: str = INBOX) -> DataFrame:
    """Files a run will read: id, path, table name (the stem) and format."""
    ruta = F.col("ruta")
    name = file_name(ruta)
    return manifest.where(is_drop(ruta, inbox)).select(
        "id_entrega",
        "ruta",
        F.regexp_replace(name, r"\.[^.]*\z", "").alias("tabla"),
        extension(ruta).alias("formato"),
    )


def folder_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of a real drop folder, recursively, without reading contents.

    Paths are made relative to ``folder``'s parent so they start with the
    inbox name; ids are a stable hash of the relative path.
    """
    parent = folder.rstrip("/").rsplit("/", 1)[0]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    rel = F.regexp_replace(F.regexp_replace("path", r"^file:", ""), "^" + parent.replace("file:", "") + "/", "")
    return files.select(
        F.abs(F.xxhash64(rel)).alias("id_entrega"),
        rel.alias("ruta"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modificado"),
    )


def record_counts(*record_tables: DataFrame) -> DataFrame:
    """Records per drop over the given sales tables (empty and repeated included)."""
    ids = None
    for t in record_tables:
        part = t.select("id_entrega")
        ids = part if ids is None else ids.unionByName(part)
    return ids.groupBy("id_entrega").agg(F.count(F.lit(1)).alias("filas"))


def load_report(manifest: DataFrame, counts: DataFrame, inbox: str = INBOX) -> DataFrame:
    """Per drop: records read and whether it loaded, or why it failed.

    A drop with records is ``cargado``; otherwise ``fallido`` with reason
    ``vacio`` (0 bytes), ``no_soportado`` (legacy .xls) or ``ilegible``.
    """
    drops = manifest.where(is_drop(F.col("ruta"), inbox)).select("id_entrega", "ruta", "bytes")
    joined = drops.join(counts, "id_entrega", "left").withColumn("filas", F.coalesce("filas", F.lit(0)).cast("bigint"))
    loaded = F.col("filas") > 0
    return joined.select(
        "id_entrega",
        "ruta",
        "filas",
        F.when(loaded, F.lit("cargado")).otherwise(F.lit("fallido")).alias("estado"),
        F.when(loaded, F.lit(None).cast("string"))
        .when(F.col("bytes") == 0, F.lit("vacio"))
        .when(~extension(F.col("ruta")).isin(*SUPPORTED), F.lit("no_soportado"))
        .otherwise(F.lit("ilegible"))
        .alias("motivo"),
    )

"""Watch a folder of sales files of any kind and stage each file once.

The stream carries the names of new files only. Each batch reads its files
with the reader for their kind, so no file has to fit in a row, and writes to
folders named by the batch: records, lines left out, and last of all the log of its
files. A batch that runs again after a stop rewrites its folders, or only moves
its files if the log was there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taquilla.plans.folder import READABLE, archive_file, read_sales_files
from taquilla.plans.staging import existing_table, load_time, stage_wide, staging_columns

FILES = "path string, modificationTime timestamp, length bigint, content binary"
LOG = "archivo string, ruta string, estado string, filas bigint, boletos bigint, descartadas bigint, motivo string, momento timestamp_ntz"


def stage_sales_folder(
    spark: SparkSession, inbox: str, staging: str, checkpoint: str, archive: str, max_files_per_trigger: int = 200, wait: bool = True
) -> StreamingQuery:
    """Stage every CSV, JSON and Excel file that arrives in ``inbox``, until none is left (``availableNow``).

    Under ``staging``, ``ventas`` holds the typed records, ``descartadas`` the
    CSV lines with too many fields and ``registro`` a row for each file: what was
    loaded, or why it failed. Loaded files move to ``archive``. Failed ones stay;
    mended, they load under a new name or modification time. Files without a byte are left alone, since their content may
    still arrive. Run it again with the same
    ``checkpoint`` to go on where it stopped.
    """

    def load(batch: DataFrame, number: int) -> None:
        log = f"{staging}/registro/lote={number}"
        logged = existing_table(spark, log, LOG)
        if logged is None or logged.isEmpty():
            stage_batch([r.path for r in batch.collect()], number, log)
        for file in spark.read.schema(LOG).parquet(log).where("estado = 'cargado'").select("ruta").collect():
            archive_file(spark, file.ruta, archive)

    def stage_batch(paths: list[str], number: int, log: str) -> None:
        when = load_time()
        read = read_sales_files(spark, paths)
        typed = stage_wide(read.records, when, also=["archivo"])
        records, discarded = f"{staging}/ventas/lote={number}", f"{staging}/descartadas/lote={number}"
        typed.select("archivo", *staging_columns(typed).columns).write.mode("overwrite").parquet(records)
        read.discarded.write.mode("overwrite").parquet(discarded)
        loaded = spark.read.parquet(records).groupBy("archivo").agg(F.count("*").alias("filas"), F.sum("boletos_vendidos").alias("boletos"))
        left_out = spark.read.parquet(discarded).groupBy("archivo").agg(F.count("*").alias("descartadas"))
        tried = spark.createDataFrame(
            [(name := p.rsplit("/", 1)[-1], p, read.failed.get(name)) for p in paths], "archivo string, ruta string, motivo string"
        )
        counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("filas", "boletos", "descartadas")]
        tried.join(loaded, "archivo", "left").join(left_out, "archivo", "left").select(
            "archivo", "ruta", F.when(F.col("motivo").isNull(), "cargado").otherwise("fallido").alias("estado"), *counts, "motivo",
            F.lit(when).cast("timestamp_ntz").alias("momento"),
        ).coalesce(1).write.mode("overwrite").parquet(log)

    arrivals = spark.readStream.format("binaryFile").schema(FILES).option("pathGlobFilter", READABLE)
    query = (
        arrivals.option("maxFilesPerTrigger", max_files_per_trigger).load(inbox).select("path")
        .writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    if wait:
        query.awaitTermination()
    return query


def staged_files(spark: SparkSession, staging: str) -> DataFrame:
    """The log of all files tried so far."""
    return spark.read.schema(LOG).parquet(f"{staging}/registro").drop("lote")

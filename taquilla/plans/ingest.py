"""The scheduled drop-folder run: read, clean, stage, sync, archive, summarise."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taquilla.plans import staging
from taquilla.plans.store import StarStore
from taquilla.plans.sync import sync
from taquilla.session import new_run_dir, run_together
from taquilla.sources import inbox
from taquilla.sources.star import read_table

SALES_TABLES = ("ventas_crudas", "ventas_naturales", "ventas_claves")
log = logging.getLogger(__name__)


def inbox_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The drop-folder files a run reads, from the arrivals table."""
    return inbox.inbox_scan(read_table(spark, folder, "entregas"))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-drop audit: records read, loaded or failed and why."""
    counts = inbox.record_counts(*[read_table(spark, folder, t) for t in SALES_TABLES])
    return inbox.load_report(read_table(spark, folder, "entregas"), counts)


def exit_code(loaded: F.Column, failed: F.Column) -> F.Column:
    """0 when nothing failed (or no drops), 1 when none loaded, 2 when some did."""
    return F.when(failed == 0, F.lit(0)).when(loaded == 0, F.lit(1)).otherwise(F.lit(2)).cast("int")


def ingest_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run over the arrivals and their records.

    Each layout's loaded drops are staged in one append (wide, keyed and
    natural-key layouts into their own staging tables); the star is synced
    after the non-empty wide staging load; loaded drops are recorded as
    archived and failed drops, with their reason, stay for the next run.
    Returns the run summary: files loaded and failed, rows staged, exit code.
    """
    run = new_run_dir(spark, "ingest")
    report = load_report(spark, folder)
    report.write.parquet(f"{run}/_load_report")
    report = spark.read.parquet(f"{run}/_load_report")
    loaded_ids = report.where(F.col("estado") == "cargado").select("id_entrega")

    def loaded(name: str) -> DataFrame:
        return read_table(spark, folder, name).join(F.broadcast(loaded_ids), "id_entrega", "left_semi")

    wide, keyed, natural_rows = run_together(
        lambda: staging.stage_wide_sales_into(spark, loaded("ventas_crudas"), run),
        lambda: staging.load_keyed_sales_into(spark, loaded("ventas_claves"), f"{run}/stg_ventas_ids"),
        lambda: staging.load_natural_key_sales_into(
            spark, loaded("ventas_naturales"), folder, f"{run}/stg_fact_ventas_boletos"
        ),
    )
    # Only layouts carrying every column the sync needs are synced; the
    # others are reported as skipped, with the columns they lack.
    staged = {
        "stg_ventas": wide["staging"],
        "stg_ventas_ids": f"{run}/stg_ventas_ids",
        "stg_fact_ventas_boletos": f"{run}/stg_fact_ventas_boletos",
    }
    present = {t: p for t, p in staged.items() if staging.existing_table(spark, p) is not None}
    missing = staging.staging_gate({t: spark.read.parquet(p).columns for t, p in present.items()})
    for table, cols in missing.items():
        if cols:
            log.warning("star sync skipped for %s: missing columns %s", table, ", ".join(cols))
    spark.createDataFrame([(t, c) for t, cols in missing.items() for c in cols], "tabla string, columna string") \
        .write.parquet(f"{run}/_sync_omitido")
    if wide["rows"] > 0 and not missing.get("stg_ventas"):
        store = StarStore.open(spark, f"{run}/star", base=folder)
        sync(store, spark.read.parquet(wide["staging"]))

    report.where(F.col("estado") == "cargado").select(
        "id_entrega", "ruta", F.concat(F.lit("procesados/"), inbox.file_name(F.col("ruta"))).alias("archivado_en")
    ).write.parquet(f"{run}/_archivados")
    report.where(F.col("estado") == "fallido").select("id_entrega", "ruta", "motivo").write.parquet(f"{run}/_fallidos")

    total = wide["rows"] + keyed + natural_rows
    summary = report.agg(
        F.count_if(F.col("estado") == "cargado").cast("bigint").alias("archivos_procesados"),
        F.count_if(F.col("estado") == "fallido").cast("bigint").alias("archivos_fallidos"),
    )
    return summary.select(
        "archivos_procesados",
        "archivos_fallidos",
        F.lit(total).cast("bigint").alias("filas_cargadas"),
        exit_code(F.col("archivos_procesados"), F.col("archivos_fallidos")).alias("codigo_salida"),
    )


# ------------------------------------------------------------ reference SQL
# Plain SQL over the arrivals and sales tables stating what the manifest jobs
# return; the tests compare the two.

_DROP_SQL = "regexp_full_match(ruta, 'entrada/[^/]+') AND lower(regexp_extract(ruta, '\\.([^./]*)$', 1)) IN ('csv', 'xlsx', 'xls', 'json')"

INBOX_SCAN_SQL = f"""
SELECT id_entrega, ruta,
  regexp_replace(regexp_extract(ruta, '([^/]*)$', 1), '\\.[^.]*$', '') AS tabla,
  lower(regexp_extract(ruta, '\\.([^./]*)$', 1)) AS formato
FROM entregas WHERE {_DROP_SQL}
"""

LOAD_REPORT_SQL = f"""
WITH n AS (
  SELECT id_entrega, COUNT(*) AS filas FROM (
    SELECT id_entrega FROM ventas_crudas UNION ALL SELECT id_entrega FROM ventas_naturales
    UNION ALL SELECT id_entrega FROM ventas_claves) GROUP BY 1)
SELECT e.id_entrega, e.ruta, COALESCE(n.filas, 0)::BIGINT AS filas,
  CASE WHEN COALESCE(n.filas, 0) > 0 THEN 'cargado' ELSE 'fallido' END AS estado,
  CASE WHEN COALESCE(n.filas, 0) > 0 THEN NULL WHEN e.bytes = 0 THEN 'vacio'
       WHEN lower(regexp_extract(e.ruta, '\\.([^./]*)$', 1)) = 'xls' THEN 'no_soportado' ELSE 'ilegible' END AS motivo
FROM entregas e LEFT JOIN n ON n.id_entrega = e.id_entrega
WHERE {_DROP_SQL.replace("ruta", "e.ruta")}
"""

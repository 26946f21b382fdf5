"""Staging loads: clean each sales layout and append it to its staging table.

Staging tables are append-only Parquet folders. The first append creates the
table with the batch's columns and types; later appends must match them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taquilla.functions.parse import normalize_room_type, stem, to_date_ts, to_double, to_whole
from taquilla.functions.text import clean_text
from taquilla.operators import cleaning
from taquilla.operators.lookups import new_rows, resolve_natural_keys
from taquilla.schema import STAGED_TEXT, SYNC_REQUIRED, WIDE_COLUMNS, WIDE_DATES, WIDE_DECIMAL, WIDE_WHOLE
from taquilla.session import new_run_dir, run_together, spread
from taquilla.sources.star import read_star, read_table

# Types of the wide staging table: whole numbers, decimals, dates, else text.
WIDE_KINDS = {
    c: "bigint" if c in WIDE_WHOLE else "double" if c in WIDE_DECIMAL else "timestamp" if c in WIDE_DATES else "string"
    for c in WIDE_COLUMNS
}


def load_time() -> dt.datetime:
    """One load time per run, to the second, without time zone."""
    return dt.datetime.now().replace(microsecond=0)


def stage_wide(raw: DataFrame, when: dt.datetime, file_column: str = "archivo", also: Sequence[str] = ()) -> DataFrame:
    """Wide records cleaned and typed as the wide staging table holds them.

    Keeps ``id_entrega`` for auditing, and the columns in ``also``; :func:`staging_columns` drops them.
    Empty and repeated records stay (those cleaning steps are off by default).
    """
    keep = [*(["id_entrega"] if "id_entrega" in raw.columns else []), *also, *STAGED_TEXT.values()]
    typed = cleaning.clean_table(
        spread(raw).withColumns({t: clean_text(c) for c, t in STAGED_TEXT.items()}), file_column=file_column, load_time=when, kinds=WIDE_KINDS, keep=keep,
        options=cleaning.CleanOptions(normalize_columns=False, drop_duplicate_columns=False, apply_rules=False),
    )
    return typed.select(*keep, *WIDE_COLUMNS, "etl_fecha_carga", "etl_archivo_fuente")


def staging_columns(df: DataFrame) -> DataFrame:
    """What the wide staging table holds: typed values, audit columns and the text that a sync judges."""
    return df.select(*WIDE_COLUMNS, "etl_fecha_carga", "etl_archivo_fuente", *STAGED_TEXT.values())


def append(df: DataFrame, path: str) -> int:
    """Append ``df`` to the Parquet table at ``path`` and return rows written.

    The row count is observed during the write itself, not by a second pass.
    An empty batch writes nothing.
    """
    obs = Observation("append")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("append").parquet(path)
    return int(obs.get["rows"])


def staging_gate(columns_by_table: dict[str, Sequence[str]], required: Sequence[str] = SYNC_REQUIRED) -> dict[str, list[str]]:
    """Required sync columns each staged layout lacks (empty list: passes)."""
    return {t: [c for c in required if c not in set(cols)] for t, cols in columns_by_table.items()}


def staging_gate_report(spark: SparkSession, folder: str, tables: Sequence[str] = ("ventas_crudas", "ventas_naturales", "ventas_claves")) -> DataFrame:
    """One row per (table, missing required column); a listed table is not synced."""
    missing = staging_gate({t: read_table(spark, folder, t).columns for t in tables})
    rows = [(t, c) for t, cols in missing.items() for c in cols]
    return spark.createDataFrame(rows, "tabla string, columna string")


# ------------------------------------------------------------ wide layout


def stage_wide_sales_into(spark: SparkSession, raw: DataFrame, run_dir: str, when: dt.datetime | None = None) -> dict:
    """Clean the wide records, append them to ``<run_dir>/stg_ventas`` and audit.

    Writes the per-file null report and row counts beside the staging table.
    Returns the paths and the number of rows appended.
    """
    when = when or load_time()
    batch = f"{run_dir}/_batches/{uuid.uuid4().hex[:12]}"
    stage_wide(raw, when).write.mode("overwrite").parquet(batch)
    typed = spark.read.parquet(batch)
    staged, _, _ = run_together(
        lambda: append(staging_columns(typed), f"{run_dir}/stg_ventas"),
        lambda: cleaning.null_report(typed, "id_entrega", WIDE_COLUMNS).write.mode("append").parquet(f"{run_dir}/audit_nulos"),
        lambda: cleaning.row_counts(raw, typed, "id_entrega").write.mode("append").parquet(f"{run_dir}/audit_filas"),
    )
    return {"staging": f"{run_dir}/stg_ventas", "rows": staged}


def stage_wide_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every wide-layout record, typed and with audit columns."""
    run_dir = new_run_dir(spark, "stage")
    out = stage_wide_sales_into(spark, read_table(spark, folder, "ventas_crudas"), run_dir)
    return spark.read.parquet(out["staging"]).drop(*STAGED_TEXT.values())


def null_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop and column: nulls after cleaning and typing the wide records."""
    typed = stage_wide(read_table(spark, folder, "ventas_crudas"), load_time())
    return cleaning.null_report(typed, "id_entrega", WIDE_COLUMNS)


def staging_append_by_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Append every wide drop's records to a new staging table; report per drop.

    All drops go in one append (one Spark write); the report gives each drop
    (ascending id) its rows and the table's size after its rows, a running
    total over the small per-drop counts.
    """
    staging = f"{new_run_dir(spark, 'staging-append')}/stg_ventas"
    typed = stage_wide(read_table(spark, folder, "ventas_crudas"), load_time())
    append(typed.select("id_entrega", *WIDE_COLUMNS, "etl_fecha_carga", "etl_archivo_fuente"), staging)
    per_drop = spark.read.parquet(staging).groupBy("id_entrega").agg(F.count(F.lit(1)).alias("filas"))
    running = Window.orderBy("id_entrega").rowsBetween(Window.unboundedPreceding, 0)
    return per_drop.select(
        "id_entrega", F.col("filas").cast("bigint"), F.sum("filas").over(running).cast("bigint").alias("filas_total")
    )


# ------------------------------------------------------------ keyed layout

KEYED_IDS = ("id_fact", "id_pelicula", "id_teatro", "id_sala", "id_fecha", "id_tipo_sala", "boletos_vendidos")
KEYED_KEY = ("id_pelicula", "id_teatro", "id_fecha", "id_tipo_sala", "id_sala")


def clean_keyed(raw: DataFrame, when: dt.datetime) -> DataFrame:
    """Keyed sales typed: ids and tickets whole, price double, load time a timestamp."""
    return raw.select(
        *[to_whole(clean_text(c)).alias(c) for c in KEYED_IDS[:6]],
        to_whole(clean_text("boletos_vendidos")).alias("boletos_vendidos"),
        to_double(clean_text("precio_boleto")).alias("precio_boleto"),
        to_date_ts(clean_text("fecha_carga"), day_first_separators="").alias("fecha_carga"),
        F.lit(when).cast("timestamp_ntz").alias("etl_fecha_carga"),
        stem("archivo").alias("etl_archivo_fuente"),
    )


def existing_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first append."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def load_keyed_sales_into(spark: SparkSession, raw: DataFrame, staging: str, when: dt.datetime | None = None) -> int:
    """Append keyed records whose five ids are not yet staged; return rows added.

    The generated revenue column is dropped (the warehouse computes it). The
    star sync is skipped for this layout: it lacks the required columns.
    """
    batch = clean_keyed(raw, when or load_time())
    return append(new_rows(batch, existing_table(spark, staging), KEYED_KEY), staging)


def load_keyed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stage keyed sales files into a fresh staging table."""
    staging = f"{new_run_dir(spark, 'keyed')}/stg_ventas_ids"
    load_keyed_sales_into(spark, read_table(spark, folder, "ventas_claves"), staging)
    return spark.read.parquet(staging)


# ------------------------------------------------------------ natural-key layout


def clean_natural(raw: DataFrame) -> DataFrame:
    """Natural-key sales typed: numbers whole or double, day-first date, room type."""
    cols = set(raw.columns)
    out = [clean_text(c).alias(c) for c in ("titulo", "nombre_teatro", "ciudad") if c in cols]
    if "numero_sala" in cols:
        out.append(to_whole(clean_text("numero_sala")).alias("numero_sala"))
    if "tipo" in cols:
        out.append(normalize_room_type(F.lower(clean_text("tipo"))).alias("tipo"))
    if "fecha" in cols:
        out.append(to_date_ts(clean_text("fecha"), day_first_separators="/-", with_time=False).alias("fecha"))
    if "boletos_vendidos" in cols:
        out.append(to_whole(clean_text("boletos_vendidos")).alias("boletos_vendidos"))
    if "precio_boleto" in cols:
        out.append(to_double(clean_text("precio_boleto")).alias("precio_boleto"))
    df = raw.select(*[c for c in ("id_entrega", "archivo") if c in cols], *out)
    if "fecha" in cols:
        f = F.col("fecha")
        df = df.withColumn("id_fecha", (F.year(f) * 10000 + F.month(f) * 100 + F.dayofmonth(f)).cast("bigint"))
    return df


NATURAL_COLUMNS = (
    "titulo", "nombre_teatro", "ciudad", "numero_sala", "tipo", "fecha", "boletos_vendidos",
    "precio_boleto", "id_fecha", "id_pelicula", "id_teatro", "id_sala", "id_tipo_sala",
)


def load_natural_key_sales_into(
    spark: SparkSession, raw: DataFrame, folder: str, staging: str, when: dt.datetime | None = None
) -> int:
    """Look up the ids of natural-key records and append the new ones to ``staging``.

    Ids come from the star stored in ``folder``. A record matching several
    films or rooms yields one row per match. Records whose business key is
    already staged are skipped. Returns rows appended.
    """
    star = read_star(spark, folder)
    typed = clean_natural(raw)
    resolved = resolve_natural_keys(typed, star.dim_pelicula, star.dim_teatro, star.dim_sala, star.dim_tipo_sala)
    rows = resolved.select(
        *NATURAL_COLUMNS,
        F.lit(when or load_time()).cast("timestamp_ntz").alias("etl_fecha_carga"),
        stem("archivo").alias("etl_archivo_fuente"),
    )
    fresh = new_rows(rows, existing_table(spark, staging))
    return append(fresh, staging)


def load_natural_key_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stage natural-key sales into a fresh staging table, ids looked up by name."""
    staging = f"{new_run_dir(spark, 'natural')}/stg_fact_ventas_boletos"
    load_natural_key_sales_into(spark, read_table(spark, folder, "ventas_naturales"), folder, staging)
    return spark.read.parquet(staging)

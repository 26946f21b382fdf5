"""Bring sales that already carry warehouse ids into the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taquilla.operators import warehouse as W
from taquilla.plans.staging import clean_keyed, load_time
from taquilla.plans.store import OUTCOMES, StarStore
from taquilla.plans.sync import ConstraintViolation, write_pending
from taquilla.schema import FACT
from taquilla.session import new_run_dir, saved
from taquilla.sources.star import Star, read_table

#: Each id, the dimension that must hold it, and the reason given where it doesn't.
KNOWN = (
    ("id_pelicula", "dim_pelicula", "pelicula_desconocida"),
    ("id_teatro", "dim_teatro", "teatro_desconocido"),
    ("id_sala", "dim_sala", "sala_desconocida"),
    ("id_tipo_sala", "dim_tipo_sala", "tipo_desconocido"),
)


def _date(key: str) -> Column:
    """The date that an 8-digit ``yyyymmdd`` number stands for, or null."""
    text = F.regexp_replace(F.col(key).cast("string"), "^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3")
    return F.when(F.col(key).between(10000101, 99991231), text.try_cast("date"))


def keyed_outcomes(raw: DataFrame, star: Star) -> DataFrame:
    """Keyed sales with ``motivo``: why a record is rejected, ``ya_cargado``, or null for new sales."""
    typed = clean_keyed(raw, load_time())
    price = F.round(F.col("precio_boleto").try_cast("decimal(38,10)"), 2)
    sales = typed.select(
        F.col("id_fact").cast("string").alias("id_fact"), F.col("etl_archivo_fuente").alias("id_entrega"),
        *W.FACT_MATCH[:5], _date("id_fecha").alias("fecha"), F.lit(None).cast("string").alias("dia_semana"),
        F.when(F.col("boletos_vendidos").between(1, W.MAX_TICKETS), F.col("boletos_vendidos")).cast("int").alias("boletos_vendidos"),
        F.when(price > 0, price).try_cast("decimal(10,2)").alias("precio_boleto"),
    )
    reasons = []
    for key, table, reason in KNOWN:
        members = star.table(table).select(key).distinct().withColumn(f"_{key}", F.lit(True))
        sales = sales.join(members, key, "left")
        reasons.append(F.when(F.col(f"_{key}").isNull(), F.lit(reason)))
    for column, reason in (("fecha", "fecha_invalida"), ("boletos_vendidos", "boletos_invalidos"), ("precio_boleto", "precio_invalido")):
        reasons.append(F.when(F.col(column).isNull(), F.lit(reason)))
    sales = saved(sales.withColumn("motivo", F.coalesce(*reasons)).drop(*[f"_{k[0]}" for k in KNOWN]), "keyed")
    loaded = W.loaded_sales(star, sales.where("motivo is null")).withColumn("_loaded", F.lit(True))
    return sales.join(loaded, list(W.FACT_MATCH), "left").withColumn(
        "motivo", F.coalesce("motivo", F.when(F.col("_loaded"), F.lit("ya_cargado")))
    ).drop("_loaded")


def load_keyed_into_star(store: StarStore, raw: DataFrame, when: dt.datetime | None = None) -> int:
    """Add keyed sales the fact lacks, and dates the calendar lacks, in one commit; return facts added.

    Ids in the files only name members; the fact's own id is given anew.
    Rejected records go to the store's quarantine.
    """
    spark, star, folder = store.spark, store.star(), store.new_folder()
    work = f"{store.root}/{folder}"
    outcomes = keyed_outcomes(raw, star).withColumnRenamed("id_entrega", "archivo").withColumn("id_entrega", F.lit(None).cast("bigint"))
    outcomes.write.parquet(f"{work}/{OUTCOMES}")
    outcomes = spark.read.parquet(f"{work}/{OUTCOMES}")
    new = {
        "dim_fecha": W.date_delta(outcomes.where("motivo is null"), star.dim_fecha),
        FACT: W.fact_increment(outcomes, star.fact, when or load_time(), store.last_fact_id()),
    }
    written = {t: write_pending(rows, f"{work}/{t}", t) for t, rows in new.items()}
    broken = [t for t, (_, bad, _) in written.items() if bad]
    if broken:
        raise ConstraintViolation(f"pending rows break star rules, nothing written: {broken}")
    tables = {t: f"{folder}/{t}" for t, (rows, _, _) in written.items() if rows}
    store.commit(tables | {OUTCOMES: f"{folder}/{OUTCOMES}"}, ultimo_id_fact=written[FACT][2])
    return written[FACT][0]


def load_keyed_sales_into_star(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows that the keyed sales files add to the star."""
    store = StarStore.open(spark, f"{new_run_dir(spark, 'keyed-star')}/star", base=folder)
    load_keyed_into_star(store, read_table(spark, folder, "ventas_claves"))
    return store.read(FACT, base=False)


# The ids, tickets, price and revenue of the fact rows that keyed sales files add.
NEW_KEYED_SALES_SQL = """
WITH n AS (
  SELECT TRY_CAST(regexp_extract(trim(id_pelicula), '^([0-9]+)(\\.0)?$', 1) AS BIGINT) AS p,
    TRY_CAST(regexp_extract(trim(id_teatro), '^([0-9]+)(\\.0)?$', 1) AS BIGINT) AS t,
    TRY_CAST(regexp_extract(trim(id_sala), '^([0-9]+)(\\.0)?$', 1) AS BIGINT) AS s,
    TRY_CAST(regexp_extract(trim(id_tipo_sala), '^([0-9]+)(\\.0)?$', 1) AS BIGINT) AS k,
    TRY_CAST(regexp_extract(trim(id_fecha), '^([0-9]+)(\\.0)?$', 1) AS BIGINT) AS f,
    TRY_CAST(regexp_extract(trim(boletos_vendidos), '^([0-9]+)(\\.0)?$', 1) AS BIGINT) AS b,
    CAST(TRY_CAST(trim(precio_boleto) AS DECIMAL(20,6)) AS DECIMAL(20,2)) AS c
  FROM ventas_claves),
v AS (
  SELECT * FROM n WHERE p IN (SELECT id_pelicula FROM dim_pelicula) AND t IN (SELECT id_teatro FROM dim_teatro)
    AND s IN (SELECT id_sala FROM dim_sala) AND k IN (SELECT id_tipo_sala FROM dim_tipo_sala)
    AND try_strptime(f::VARCHAR, '%Y%m%d') IS NOT NULL AND b BETWEEN 1 AND 2147483647 AND c BETWEEN 0.01 AND 99999999.99)
SELECT p, t, f, k, s, b, c, b * c FROM v
WHERE NOT EXISTS (
  SELECT 1 FROM fact_ventas_boletos x WHERE x.id_pelicula = p AND x.id_teatro = t AND x.id_sala = s AND x.id_tipo_sala = k
    AND x.id_fecha = f AND x.boletos_vendidos = b AND x.precio_boleto = c)
"""

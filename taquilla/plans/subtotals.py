"""The management report: KPIs per theatre, city and chain, each by month, by year and over all time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taquilla.operators.kpis import div0, measure_rows
from taquilla.schema import PREMIUM_TYPES
from taquilla.sources.star import Star, read_star

PLACES = {"total": [], "ciudad": ["ciudad"], "teatro": ["ciudad", "id_teatro"]}
TIMES = {"total": [], "anio": ["anio"], "mes": ["anio", "mes"]}
SUMS = ("boletos", "ingresos", "funciones", "aforo", "premium")


def kpi_subtotals(star: Star) -> DataFrame:
    """One row for each place and period with sales, at all nine pairs of levels.

    The fact is read once and summed per theatre, month and film title; the
    levels above are grouping sets over these sums. A film's sales in a city are
    kept together for that, so each task adds them up before anything is shuffled again.
    """
    grid = ["ciudad", "id_teatro", "anio", "mes"]
    rows = measure_rows(star, [*grid, "titulo", "tipo"], seats=True)
    premium = F.when(F.col("tipo").isin(*PREMIUM_TYPES), F.col("_r")).otherwise(F.lit(0)).alias("premium")
    rows = rows.select(*grid, "titulo", "_t", "_r", "_n", "_k", premium).repartition("ciudad", "titulo")
    finest = rows.groupBy(*grid, "titulo").agg(
        F.sum("_t").alias("boletos"), F.sum("_r").cast("decimal(22,2)").alias("ingresos"), F.sum("_n").alias("funciones"),
        F.sum("_k").alias("aforo"), F.sum("premium").cast("decimal(22,2)").alias("premium"),
    )
    level = lambda names, otherwise: F.when(F.grouping(names[1]) == 0, names[1]).when(F.grouping(names[0]) == 0, names[0]).otherwise(otherwise)
    per_film = finest.groupingSets([[*place, *time, "titulo"] for place in PLACES.values() for time in TIMES.values()], *grid, "titulo").agg(
        F.replace(level(("ciudad", "id_teatro"), "total"), F.lit("id_"), F.lit("")).alias("nivel_lugar"),
        level(("anio", "mes"), "total").alias("nivel_tiempo"), *[F.sum(c).alias(c) for c in SUMS],
    )
    totals = per_film.groupBy("nivel_lugar", "nivel_tiempo", *grid).agg(
        *[F.sum(c).alias(c) for c in SUMS], F.count("*").alias("peliculas"),
        F.min_by("titulo", F.struct(-F.col("boletos"), "titulo")).alias("pelicula_top"),
    )
    return totals.select(
        "nivel_lugar", "nivel_tiempo", *grid, "boletos", F.col("ingresos").cast("decimal(22,2)").alias("ingresos"), "funciones", "aforo",
        div0(F.col("boletos") * 100, F.col("aforo")).alias("ocupacion_pct"), div0(F.col("premium") * 100, F.col("ingresos")).alias("premium_pct"),
        "peliculas", "pelicula_top",
    )


def management_report(spark: SparkSession, folder: str) -> DataFrame:
    """All subtotals of the star in a folder."""
    return kpi_subtotals(read_star(spark, folder))


MANAGEMENT_REPORT_SQL = """
WITH v AS (
  SELECT t.ciudad, f.id_teatro, d.anio, d.mes, p.titulo, f.boletos_vendidos AS b, f.ingreso_total AS r, s.capacidad AS k,
    CASE WHEN x.tipo IN ('VIP', 'XD') THEN f.ingreso_total ELSE 0 END AS m
  FROM fact_ventas_boletos f JOIN dim_teatro t USING (id_teatro) JOIN dim_fecha d USING (id_fecha) JOIN dim_pelicula p USING (id_pelicula)
    JOIN dim_sala s USING (id_sala) JOIN dim_tipo_sala x USING (id_tipo_sala)),
l AS (
  SELECT lugar, tiempo, CASE WHEN lugar <> 'total' THEN ciudad END AS ciudad, CASE WHEN lugar = 'teatro' THEN id_teatro END AS id_teatro,
    CASE WHEN tiempo <> 'total' THEN anio END AS anio, CASE WHEN tiempo = 'mes' THEN mes END AS mes, titulo, b, r, k, m
  FROM v, (VALUES ('total'), ('ciudad'), ('teatro')) AS a(lugar), (VALUES ('total'), ('anio'), ('mes')) AS c(tiempo)),
q AS (SELECT lugar, tiempo, ciudad, id_teatro, anio, mes, titulo, sum(b) AS b FROM l GROUP BY ALL),
o AS (
  SELECT lugar, tiempo, ciudad, id_teatro, anio, mes, titulo,
    row_number() OVER (PARTITION BY lugar, tiempo, ciudad, id_teatro, anio, mes ORDER BY b DESC, titulo) AS n FROM q)
SELECT l.lugar AS nivel_lugar, l.tiempo AS nivel_tiempo, l.ciudad, l.id_teatro, l.anio, l.mes, sum(b)::BIGINT AS boletos,
  sum(r)::DECIMAL(22,2) AS ingresos, count(*) AS funciones, sum(k)::BIGINT AS aforo,
  CASE WHEN sum(k) = 0 THEN 0 ELSE 100.0 * sum(b) / sum(k) END::DOUBLE AS ocupacion_pct,
  CASE WHEN sum(r) = 0 THEN 0 ELSE 100 * sum(m)::DOUBLE / sum(r)::DOUBLE END AS premium_pct,
  count(DISTINCT l.titulo) AS peliculas, any_value(o.titulo) AS pelicula_top
FROM l JOIN o ON n = 1 AND l.lugar = o.lugar AND l.tiempo = o.tiempo AND l.ciudad IS NOT DISTINCT FROM o.ciudad
  AND l.id_teatro IS NOT DISTINCT FROM o.id_teatro AND l.anio IS NOT DISTINCT FROM o.anio AND l.mes IS NOT DISTINCT FROM o.mes
GROUP BY 1, 2, 3, 4, 5, 6
"""

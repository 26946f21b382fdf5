"""The report's pages as named jobs over a folder holding the star tables.

Each job takes ``(spark, folder)`` and returns a DataFrame with Spanish column
names, the report's data contract. All of them are thin selections over
:func:`taquilla.operators.kpis.kpis`, which does the joins and aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taquilla.operators.kpis import (
    MEASURES,
    div0,
    kpis,
    measure_rows,
    ratio_at_least,
    star_view,
    status,
    traffic_light,
)
from taquilla.schema import WEEKDAY_LABELS, WEEKDAY_PEAK, WEEKDAY_WARN
from taquilla.sources.star import Star, read_star


def _renamed(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(k).alias(v) for k, v in names.items()])


def _star(spark: SparkSession, folder: str) -> Star:
    return read_star(spark, folder)


# ------------------------------------------------------------ occupancy


def occupancy_by_city_year(spark: SparkSession, folder: str) -> DataFrame:
    """Seat occupancy with status, colour and target attainment per city and year."""
    df = kpis(
        _star(spark, folder),
        ["tickets", "seats", "occupancy_pct", "occupancy_status", "occupancy_color", "occupancy_attainment_pct"],
        by=["ciudad", "anio"],
    )
    return occupancy_city_year_columns(df)


def occupancy_city_year_columns(df: DataFrame) -> DataFrame:
    return _renamed(df, {
        "ciudad": "ciudad", "anio": "anio", "tickets": "boletos", "seats": "aforo",
        "occupancy_pct": "ocupacion_pct", "occupancy_status": "estado",
        "occupancy_color": "color", "occupancy_attainment_pct": "cumplimiento_pct",
    })


def occupancy_by_theatre(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy with status and colour for every theatre with sales."""
    df = kpis(
        _star(spark, folder),
        ["tickets", "seats", "occupancy_pct", "occupancy_status", "occupancy_color"],
        by=["id_teatro", "nombre_teatro", "ciudad"],
    )
    return _renamed(df, {
        "id_teatro": "id_teatro", "nombre_teatro": "nombre_teatro", "ciudad": "ciudad",
        "tickets": "boletos", "seats": "aforo", "occupancy_pct": "ocupacion_pct",
        "occupancy_status": "estado", "occupancy_color": "color",
    })


def occupancy_by_zone_month(spark: SparkSession, folder: str) -> DataFrame:
    """Seat occupancy with status and colour per theatre zone and month.

    Zones split the big cities into districts, so this page shows where in a
    city the seats go unsold and in which months.
    """
    df = kpis(
        _star(spark, folder),
        ["tickets", "seats", "occupancy_pct", "occupancy_status", "occupancy_color"],
        by=["zona", "anio", "mes"],
    )
    return _renamed(df, {
        "zona": "zona", "anio": "anio", "mes": "mes", "tickets": "boletos", "seats": "aforo",
        "occupancy_pct": "ocupacion_pct", "occupancy_status": "estado", "occupancy_color": "color",
    })


def kpi_base_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    """Additive bases (tickets, revenue, showings, seats) per city and month."""
    df = kpis(_star(spark, folder), ["tickets", "revenue", "showings", "seats"], by=["ciudad", "anio", "mes"])
    return _renamed(df, {
        "ciudad": "ciudad", "anio": "anio", "mes": "mes", "tickets": "boletos",
        "revenue": "ingresos", "showings": "funciones", "seats": "aforo",
    })


def occupancy_mean_vs_pooled_by_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled occupancy beside the mean of per-showing occupancy, per room type."""
    df = kpis(_star(spark, folder), ["showings", "occupancy_pct", "mean_occupancy_pct"], by=["tipo"])
    return _renamed(df, {
        "tipo": "tipo", "showings": "funciones", "occupancy_pct": "ocupacion_pct",
        "mean_occupancy_pct": "ocupacion_promedio_pct",
    })


# ------------------------------------------------------------ films


def film_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, seat target, occupancy, demand status and rank per film title."""
    df = kpis(
        _star(spark, folder),
        ["tickets", "film_seat_target", "film_occupancy_pct", "film_status", "film_rank"],
        by=["titulo"],
    )
    return _renamed(df, {
        "titulo": "titulo", "tickets": "boletos", "film_seat_target": "aforo_meta",
        "film_occupancy_pct": "ocupacion_pct", "film_status": "estado", "film_rank": "ranking",
    })


def film_demand_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Film demand KPI per genre."""
    df = kpis(
        _star(spark, folder),
        ["tickets", "film_seat_target", "film_occupancy_pct", "film_status"],
        by=["genero"],
    )
    return _renamed(df, {
        "genero": "genero", "tickets": "boletos", "film_seat_target": "aforo_meta",
        "film_occupancy_pct": "ocupacion_pct", "film_status": "estado",
    })


def film_rank_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per title within each city and the title's rank in that city."""
    df = kpis(_star(spark, folder), ["tickets", "film_rank"], by=["ciudad", "titulo"])
    return _renamed(df, {"ciudad": "ciudad", "titulo": "titulo", "tickets": "boletos", "film_rank": "ranking"})


def film_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, occupancy and rank of each title within each year."""
    df = kpis(
        _star(spark, folder),
        ["tickets", "film_occupancy_pct", "film_status", "film_rank"],
        by=["anio", "titulo"],
    )
    return _renamed(df, {
        "anio": "anio", "titulo": "titulo", "tickets": "boletos",
        "film_occupancy_pct": "ocupacion_pct", "film_status": "estado", "film_rank": "ranking",
    })


def top_film_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling title of each month (ties: smallest title)."""
    df = kpis(_star(spark, folder), ["top_film"], by=["anio", "mes"])
    return _renamed(df, {"anio": "anio", "mes": "mes", "top_film": "pelicula_top"})


# ------------------------------------------------------------ weekdays


def weekday_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Average attendance and occupancy per weekday label, peak or low."""
    df = kpis(
        _star(spark, folder),
        ["weekday_avg_tickets", "weekday_occupancy_pct", "weekday_class", "weekday_color"],
        by=["dia_semana"],
    )
    return _renamed(df, {
        "dia_semana": "dia_semana", "weekday_avg_tickets": "boletos_promedio",
        "weekday_occupancy_pct": "ocupacion_pct", "weekday_class": "clasificacion", "weekday_color": "color",
    })


def weekday_occupancy_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy per weekday label inside each city, peak or low."""
    df = kpis(
        _star(spark, folder),
        ["tickets", "seats", "occupancy_pct", "weekday_class", "weekday_color"],
        by=["ciudad", "dia_semana"],
    )
    return _renamed(df, {
        "ciudad": "ciudad", "dia_semana": "dia_semana", "tickets": "boletos", "seats": "aforo",
        "occupancy_pct": "ocupacion_pct", "weekday_class": "clasificacion", "weekday_color": "color",
    })


def weekday_summary_total(spark: SparkSession, folder: str) -> DataFrame:
    """The weekday card with no weekday selected: one row over the whole fact."""
    rows = measure_rows(_star(spark, folder), ["dia_semana"], seats=True)
    agg = rows.agg(
        F.count_distinct("dia_semana").alias("etiquetas"),
        F.sum("_t").alias("_T"),
        F.sum("_k").alias("_K"),
    )
    T, K, L = F.col("_T"), F.col("_K"), F.col("etiquetas")
    bp = div0(T, L)
    ap = div0(K, L)
    peak = ratio_at_least(T, K, WEEKDAY_PEAK)
    return agg.select(
        L.cast("bigint").alias("etiquetas"),
        bp.alias("boletos_promedio"),
        ap.alias("aforo_promedio"),
        F.when(ap == 0, F.lit(0.0)).otherwise(F.lit(100.0) * bp / ap).alias("ocupacion_pct"),
        status(peak, WEEKDAY_LABELS).alias("clasificacion"),
        traffic_light(peak, ratio_at_least(T, K, WEEKDAY_WARN)).alias("color"),
    )


# ------------------------------------------------------------ revenue


def revenue_growth_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, revenue per showing and year-over-year growth per year."""
    df = kpis(
        _star(spark, folder),
        ["revenue", "showings", "revenue_per_showing", "revenue_prior_year",
         "revenue_growth_pct", "revenue_growth_status", "revenue_growth_color"],
        by=["anio"],
    )
    return _renamed(df, {
        "anio": "anio", "revenue": "ingresos", "showings": "funciones",
        "revenue_per_showing": "ingreso_por_funcion", "revenue_prior_year": "ingresos_anio_anterior",
        "revenue_growth_pct": "crecimiento_pct", "revenue_growth_status": "estado",
        "revenue_growth_color": "color",
    })


def _revenue_growth(spark: SparkSession, folder: str, by: list[str]) -> DataFrame:
    df = kpis(
        _star(spark, folder),
        ["revenue", "revenue_prior_year", "revenue_growth_pct", "revenue_growth_status", "revenue_growth_color"],
        by=by,
    )
    names = {b: b for b in by}
    names.update({
        "revenue": "ingresos", "revenue_prior_year": "ingresos_anio_anterior",
        "revenue_growth_pct": "crecimiento_pct", "revenue_growth_status": "estado",
        "revenue_growth_color": "color",
    })
    return _renamed(df, names)


def revenue_growth_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    return _revenue_growth(spark, folder, ["anio", "mes"])


def revenue_growth_by_city_year(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year revenue growth per city."""
    return _revenue_growth(spark, folder, ["ciudad", "anio"])


def room_type_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per showing by room type and the premium share of revenue."""
    df = kpis(
        _star(spark, folder),
        ["room_type_yield", "premium_revenue", "standard_revenue", "premium_share_pct",
         "premium_status", "premium_color"],
        by=["tipo"],
    )
    return _renamed(df, {
        "tipo": "tipo", "room_type_yield": "rentabilidad", "premium_revenue": "ingresos_premium",
        "standard_revenue": "ingresos_estandar", "premium_share_pct": "pct_premium",
        "premium_status": "estado", "premium_color": "color",
    })


def premium_share_by_city_year(spark: SparkSession, folder: str) -> DataFrame:
    """Premium-room share of revenue per city and year."""
    df = kpis(
        _star(spark, folder),
        ["revenue", "premium_revenue", "standard_revenue", "premium_share_pct", "premium_status", "premium_color"],
        by=["ciudad", "anio"],
    )
    return _renamed(df, {
        "ciudad": "ciudad", "anio": "anio", "revenue": "ingresos", "premium_revenue": "ingresos_premium",
        "standard_revenue": "ingresos_estandar", "premium_share_pct": "pct_premium",
        "premium_status": "estado", "premium_color": "color",
    })


def premium_share_by_theatre(spark: SparkSession, folder: str) -> DataFrame:
    """Premium-room revenue share per theatre against the 40% target.

    Shows which venues already earn most from VIP and XD rooms and which are
    candidates for converting standard rooms.
    """
    df = kpis(
        _star(spark, folder),
        ["revenue", "premium_revenue", "standard_revenue", "premium_share_pct", "premium_status", "premium_color"],
        by=["id_teatro", "nombre_teatro", "ciudad"],
    )
    return _renamed(df, {
        "id_teatro": "id_teatro", "nombre_teatro": "nombre_teatro", "ciudad": "ciudad", "revenue": "ingresos",
        "premium_revenue": "ingresos_premium", "standard_revenue": "ingresos_estandar",
        "premium_share_pct": "pct_premium", "premium_status": "estado", "premium_color": "color",
    })


# ------------------------------------------------------------ cities


def city_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """City demand per year: tickets, prior-year tickets, growth and rank."""
    df = kpis(
        _star(spark, folder),
        ["city_tickets", "tickets_prior_year", "city_growth_pct", "city_growth_status",
         "city_growth_color", "city_rank"],
        by=["ciudad", "anio"],
    )
    return _renamed(df, {
        "ciudad": "ciudad", "anio": "anio", "city_tickets": "boletos",
        "tickets_prior_year": "boletos_anio_anterior", "city_growth_pct": "crecimiento_pct",
        "city_growth_status": "estado", "city_growth_color": "color", "city_rank": "ranking",
    })


def daily_tickets_prior_year(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per day against the same calendar day a year earlier."""
    df = kpis(
        _star(spark, folder),
        ["city_tickets", "tickets_prior_year", "city_growth_pct", "city_growth_status", "city_growth_color"],
        by=["fecha"],
    )
    return _renamed(df, {
        "fecha": "fecha", "city_tickets": "boletos", "tickets_prior_year": "boletos_anio_anterior",
        "city_growth_pct": "crecimiento_pct", "city_growth_status": "estado", "city_growth_color": "color",
    })


DEFAULT_CITIES = ("Cali", "Pasto", "Tunja")


def city_rank_for_selected_cities(
    spark: SparkSession, folder: str, ciudades: Sequence[str] = DEFAULT_CITIES
) -> DataFrame:
    """National ticket ranks, shown only for the chosen cities."""
    df = kpis(_star(spark, folder), ["tickets", "city_rank"], by=["ciudad"], filters={"ciudad": list(ciudades)})
    return _renamed(df, {"ciudad": "ciudad", "tickets": "boletos", "city_rank": "ranking"})


def top_city_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The city with most tickets in each year (ties: smallest name)."""
    df = kpis(_star(spark, folder), ["top_city"], by=["anio"])
    return _renamed(df, {"anio": "anio", "top_city": "ciudad_top"})


# ------------------------------------------------------------ cover page


def summary_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The cover cards over the whole fact, as one row."""
    df = kpis(
        _star(spark, folder),
        ["mean_occupancy_pct", "summary_revenue", "summary_showings", "summary_tickets", "top_film", "top_city"],
    )
    return _renamed(df, {
        "mean_occupancy_pct": "ocupacion_promedio_pct", "summary_revenue": "ingresos",
        "summary_showings": "funciones", "summary_tickets": "boletos",
        "top_film": "pelicula_top", "top_city": "ciudad_top",
    })


def kpis_any_grain(spark: SparkSession, folder: str, by: Sequence[str] = ("ciudad", "anio"), filters=None) -> DataFrame:
    """All forty measures at one grain (city and year by default)."""
    return kpis(_star(spark, folder), MEASURES, by=list(by), filters=filters)


def star_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with its dimension attributes."""
    return star_view(_star(spark, folder))


# ------------------------------------------------------------ reference SQL
# Plain SQL over the star tables (registered as views under their names) that
# states what some of the jobs above return; the tests compare the two.

_OCC = "CASE WHEN {k} = 0 THEN 0.0 ELSE 100.0::DOUBLE * {t} / {k} END"

OCCUPANCY_BY_CITY_YEAR_SQL = f"""
WITH b AS (
  SELECT t.ciudad, d.anio, SUM(f.boletos_vendidos)::BIGINT AS boletos, SUM(s.capacidad)::BIGINT AS aforo
  FROM fact_ventas_boletos f
  JOIN dim_teatro t ON t.id_teatro = f.id_teatro
  JOIN dim_fecha d ON d.id_fecha = f.id_fecha
  JOIN dim_sala s ON s.id_sala = f.id_sala
  GROUP BY 1, 2)
SELECT ciudad, anio::INT AS anio, boletos, aforo,
  {_OCC.format(t="boletos", k="aforo")} AS ocupacion_pct,
  CASE WHEN 100 * boletos >= 70 * aforo THEN '✅ Meta cumplida' ELSE '⚠️ Bajo meta' END AS estado,
  CASE WHEN 100 * boletos >= 70 * aforo THEN '#27AE60' WHEN 100 * boletos >= 55 * aforo THEN '#F39C12'
       ELSE '#E74C3C' END AS color,
  {_OCC.format(t="boletos", k="aforo")} / 70 * 100 AS cumplimiento_pct
FROM b
"""

KPI_BASE_BY_CITY_MONTH_SQL = """
SELECT t.ciudad, d.anio::INT AS anio, d.mes::INT AS mes, SUM(f.boletos_vendidos)::BIGINT AS boletos,
  SUM(f.ingreso_total)::DECIMAL(22,2) AS ingresos, COUNT(*)::BIGINT AS funciones, SUM(s.capacidad)::BIGINT AS aforo
FROM fact_ventas_boletos f
JOIN dim_teatro t ON t.id_teatro = f.id_teatro
JOIN dim_fecha d ON d.id_fecha = f.id_fecha
JOIN dim_sala s ON s.id_sala = f.id_sala
GROUP BY 1, 2, 3
"""

FILM_KPIS_SQL = f"""
WITH b AS (
  SELECT p.titulo, SUM(f.boletos_vendidos)::BIGINT AS boletos, SUM(s.capacidad)::BIGINT AS aforo
  FROM fact_ventas_boletos f
  JOIN dim_pelicula p ON p.id_pelicula = f.id_pelicula
  JOIN dim_sala s ON s.id_sala = f.id_sala
  GROUP BY 1)
SELECT titulo, boletos, (aforo * 0.70)::DECIMAL(23,2) AS aforo_meta,
  {_OCC.format(t="boletos", k="aforo")} AS ocupacion_pct,
  CASE WHEN 100 * boletos >= 70 * aforo THEN '✅ Alta demanda' ELSE '⚠️ Demanda insuficiente' END AS estado,
  DENSE_RANK() OVER (ORDER BY boletos DESC)::INT AS ranking
FROM b
"""

TOP_CITY_BY_YEAR_SQL = """
WITH b AS (
  SELECT d.anio, t.ciudad, SUM(f.boletos_vendidos) AS boletos
  FROM fact_ventas_boletos f
  JOIN dim_teatro t ON t.id_teatro = f.id_teatro
  JOIN dim_fecha d ON d.id_fecha = f.id_fecha
  GROUP BY 1, 2)
SELECT anio::INT AS anio, arg_min(ciudad, (-boletos, ciudad)) AS ciudad_top FROM b GROUP BY 1
"""

SUMMARY_CARDS_SQL = """
WITH r AS (
  SELECT f.*, s.capacidad, p.titulo, t.ciudad
  FROM fact_ventas_boletos f
  JOIN dim_sala s ON s.id_sala = f.id_sala
  JOIN dim_pelicula p ON p.id_pelicula = f.id_pelicula
  JOIN dim_teatro t ON t.id_teatro = f.id_teatro),
films AS (SELECT titulo, SUM(boletos_vendidos) AS b FROM r GROUP BY 1),
cities AS (SELECT ciudad, SUM(boletos_vendidos) AS b FROM r GROUP BY 1)
SELECT
  AVG(CASE WHEN capacidad = 0 THEN 0.0 ELSE 100.0::DOUBLE * boletos_vendidos / capacidad END) AS ocupacion_promedio_pct,
  SUM(ingreso_total)::DECIMAL(22,2) AS ingresos, COUNT(*)::BIGINT AS funciones, SUM(boletos_vendidos)::BIGINT AS boletos,
  (SELECT arg_min(titulo, (-b, titulo)) FROM films) AS pelicula_top,
  (SELECT arg_min(ciudad, (-b, ciudad)) FROM cities) AS ciudad_top
FROM r
"""

REVENUE_GROWTH_BY_YEAR_SQL = """
WITH cal AS (SELECT MAX(fecha) AS fin FROM dim_fecha),
daily AS (
  SELECT d.fecha, SUM(f.ingreso_total) AS ingresos, COUNT(*) AS n
  FROM fact_ventas_boletos f JOIN dim_fecha d ON d.id_fecha = f.id_fecha GROUP BY 1),
cur AS (SELECT year(fecha) AS anio, SUM(ingresos) AS ingresos, SUM(n) AS funciones FROM daily GROUP BY 1),
prev AS (
  SELECT year(CAST(fecha + INTERVAL 1 YEAR AS DATE)) AS anio, SUM(ingresos) AS prior
  FROM daily, cal WHERE CAST(fecha + INTERVAL 1 YEAR AS DATE) <= cal.fin GROUP BY 1),
g AS (
  SELECT COALESCE(cur.anio, prev.anio) AS anio, cur.ingresos, COALESCE(cur.funciones, 0) AS funciones, prev.prior
  FROM cur FULL OUTER JOIN prev ON cur.anio = prev.anio)
SELECT anio::INT AS anio, ingresos::DECIMAL(22,2) AS ingresos, funciones::BIGINT AS funciones,
  CASE WHEN funciones = 0 THEN 0.0 ELSE ingresos::DOUBLE / funciones END AS ingreso_por_funcion,
  prior::DECIMAL(22,2) AS ingresos_anio_anterior,
  CASE WHEN prior IS NULL OR prior = 0 THEN 0.0 ELSE 100 * (COALESCE(ingresos, 0) - prior)::DOUBLE / prior::DOUBLE END AS crecimiento_pct,
  CASE WHEN prior IS NOT NULL AND prior <> 0 AND 100 * (COALESCE(ingresos, 0) - prior) >= 15 * prior
       THEN '✅ Meta cumplida (+15%)' ELSE '⚠️ Crecimiento insuficiente' END AS estado,
  CASE WHEN prior IS NULL OR prior = 0 THEN '#F39C12'
       WHEN 100 * (COALESCE(ingresos, 0) - prior) >= 15 * prior THEN '#27AE60'
       WHEN COALESCE(ingresos, 0) >= prior THEN '#F39C12' ELSE '#E74C3C' END AS color
FROM g
"""

CITY_RANK_FOR_SELECTED_CITIES_SQL = """
WITH b AS (
  SELECT t.ciudad, SUM(f.boletos_vendidos)::BIGINT AS boletos
  FROM fact_ventas_boletos f JOIN dim_teatro t ON t.id_teatro = f.id_teatro GROUP BY 1),
r AS (SELECT ciudad, boletos, DENSE_RANK() OVER (ORDER BY boletos DESC)::INT AS ranking FROM b)
SELECT * FROM r WHERE ciudad IN ('Cali', 'Pasto', 'Tunja')
"""

OCCUPANCY_BY_ZONE_MONTH_SQL = f"""
WITH b AS (
  SELECT t.zona, d.anio, d.mes, SUM(f.boletos_vendidos)::BIGINT AS boletos, SUM(s.capacidad)::BIGINT AS aforo
  FROM fact_ventas_boletos f
  JOIN dim_teatro t ON t.id_teatro = f.id_teatro
  JOIN dim_fecha d ON d.id_fecha = f.id_fecha
  JOIN dim_sala s ON s.id_sala = f.id_sala
  GROUP BY 1, 2, 3)
SELECT zona, anio::INT AS anio, mes::INT AS mes, boletos, aforo,
  {_OCC.format(t="boletos", k="aforo")} AS ocupacion_pct,
  CASE WHEN 100 * boletos >= 70 * aforo THEN '✅ Meta cumplida' ELSE '⚠️ Bajo meta' END AS estado,
  CASE WHEN 100 * boletos >= 70 * aforo THEN '#27AE60' WHEN 100 * boletos >= 55 * aforo THEN '#F39C12'
       ELSE '#E74C3C' END AS color
FROM b
"""

PREMIUM_SHARE_BY_THEATRE_SQL = """
WITH b AS (
  SELECT t.id_teatro, t.nombre_teatro, t.ciudad, SUM(f.ingreso_total) AS ingresos,
    SUM(CASE WHEN ts.tipo IN ('VIP', 'XD') THEN f.ingreso_total END) AS prem,
    SUM(CASE WHEN ts.tipo IN ('2D', '3D') THEN f.ingreso_total END) AS std
  FROM fact_ventas_boletos f
  JOIN dim_teatro t ON t.id_teatro = f.id_teatro
  JOIN dim_tipo_sala ts ON ts.id_tipo_sala = f.id_tipo_sala
  GROUP BY 1, 2, 3)
SELECT id_teatro, nombre_teatro, ciudad, ingresos::DECIMAL(22,2) AS ingresos, prem::DECIMAL(22,2) AS ingresos_premium,
  std::DECIMAL(22,2) AS ingresos_estandar,
  CASE WHEN ingresos = 0 THEN 0.0 ELSE 100 * COALESCE(prem, 0)::DOUBLE / ingresos::DOUBLE END AS pct_premium,
  CASE WHEN ingresos <> 0 AND 100 * COALESCE(prem, 0) >= 40 * ingresos THEN '✅ Salas premium superaron meta'
       ELSE '⚠️ Salas premium bajo meta 40%' END AS estado,
  CASE WHEN ingresos <> 0 AND 100 * COALESCE(prem, 0) >= 40 * ingresos THEN '#27AE60' ELSE '#E74C3C' END AS color
FROM b
"""

STAR_VIEW_SQL = """
SELECT f.id_fact, p.titulo, p.genero, p.clasificacion, t.nombre_teatro, t.ciudad, t.zona, s.numero_sala, s.capacidad,
  d.fecha, d.anio, d.mes, d.dia_semana, ts.tipo, f.boletos_vendidos, f.precio_boleto, f.ingreso_total
FROM fact_ventas_boletos f
LEFT JOIN dim_pelicula p ON p.id_pelicula = f.id_pelicula
LEFT JOIN dim_teatro t ON t.id_teatro = f.id_teatro
LEFT JOIN dim_sala s ON s.id_sala = f.id_sala
LEFT JOIN dim_fecha d ON d.id_fecha = f.id_fecha
LEFT JOIN dim_tipo_sala ts ON ts.id_tipo_sala = f.id_tipo_sala
"""


def _growth_sql(keys: dict[str, str], measure: str, out: dict[str, str], day_grain: bool = False) -> str:
    """SQL for a measure against the same dates one year earlier.

    ``keys`` maps output key -> expression over a sale row ``x`` with columns
    ``ciudad`` and ``fecha``; the prior side evaluates it on the shifted date.
    """
    cur_keys = ", ".join(f"{e.format(fecha='fecha')} AS {k}" for k, e in keys.items())
    prev_keys = ", ".join(f"{e.format(fecha='CAST(fecha + INTERVAL 1 YEAR AS DATE)')} AS {k}" for k, e in keys.items())
    on = " AND ".join(f"c.{k} IS NOT DISTINCT FROM p.{k}" for k in keys)
    pick = ", ".join(f"COALESCE(c.{k}, p.{k}) AS {k}" for k in keys)
    skip = "AND NOT (month(fecha) = 2 AND day(fecha) = 29)" if day_grain else ""
    cols = ", ".join(f"{e} AS {k}" for k, e in out.items())
    return f"""
WITH cal AS (SELECT MAX(fecha) AS fin FROM dim_fecha),
x AS (
  SELECT t.ciudad, d.fecha, f.boletos_vendidos, f.ingreso_total
  FROM fact_ventas_boletos f JOIN dim_teatro t ON t.id_teatro = f.id_teatro JOIN dim_fecha d ON d.id_fecha = f.id_fecha),
c AS (SELECT {cur_keys}, SUM({measure}) AS cur, COUNT(*) AS n FROM x GROUP BY ALL),
p AS (SELECT {prev_keys}, SUM({measure}) AS prior FROM x, cal
      WHERE CAST(fecha + INTERVAL 1 YEAR AS DATE) <= cal.fin {skip} GROUP BY ALL),
g AS (SELECT {pick}, c.cur, COALESCE(c.n, 0) AS n, p.prior FROM c FULL OUTER JOIN p ON {on})
SELECT {cols} FROM g
"""


_PCT = "CASE WHEN prior IS NULL OR prior = 0 THEN 0.0 ELSE 100 * (COALESCE(cur, 0) - prior)::DOUBLE / prior::DOUBLE END"


def _status(target: int, ok: str, low: str) -> str:
    return f"CASE WHEN prior IS NOT NULL AND prior <> 0 AND 100 * (COALESCE(cur, 0) - prior) >= {target} * prior THEN '{ok}' ELSE '{low}' END"


def _light(target: int) -> str:
    return (f"CASE WHEN prior IS NULL OR prior = 0 THEN '#F39C12' WHEN 100 * (COALESCE(cur, 0) - prior) >= {target} * prior "
            "THEN '#27AE60' WHEN COALESCE(cur, 0) >= prior THEN '#F39C12' ELSE '#E74C3C' END")


CITY_KPIS_SQL = f"""
SELECT ciudad, anio, boletos, boletos_anio_anterior, crecimiento_pct, estado, color,
  DENSE_RANK() OVER (PARTITION BY anio ORDER BY boletos DESC NULLS LAST)::INT AS ranking
FROM ({_growth_sql(
    {"ciudad": "ciudad", "anio": "year({fecha})"}, "boletos_vendidos",
    {"ciudad": "ciudad", "anio": "anio::INT", "boletos": "cur::BIGINT", "boletos_anio_anterior": "prior::BIGINT",
     "crecimiento_pct": _PCT, "estado": _status(10, "✅ Ciudad en crecimiento", "⚠️ Crecimiento bajo meta"), "color": _light(10)})})
"""

DAILY_TICKETS_PRIOR_YEAR_SQL = _growth_sql(
    {"fecha": "{fecha}"}, "boletos_vendidos",
    {"fecha": "fecha", "boletos": "cur::BIGINT", "boletos_anio_anterior": "prior::BIGINT", "crecimiento_pct": _PCT,
     "estado": _status(10, "✅ Ciudad en crecimiento", "⚠️ Crecimiento bajo meta"), "color": _light(10)},
    day_grain=True,
)

REVENUE_GROWTH_BY_MONTH_SQL = _growth_sql(
    {"anio": "year({fecha})", "mes": "month({fecha})"}, "ingreso_total",
    {"anio": "anio::INT", "mes": "mes::INT", "ingresos": "cur::DECIMAL(22,2)", "ingresos_anio_anterior": "prior::DECIMAL(22,2)",
     "crecimiento_pct": _PCT, "estado": _status(15, "✅ Meta cumplida (+15%)", "⚠️ Crecimiento insuficiente"), "color": _light(15)},
)

REVENUE_GROWTH_BY_CITY_YEAR_SQL = _growth_sql(
    {"ciudad": "ciudad", "anio": "year({fecha})"}, "ingreso_total",
    {"ciudad": "ciudad", "anio": "anio::INT", "ingresos": "cur::DECIMAL(22,2)", "ingresos_anio_anterior": "prior::DECIMAL(22,2)",
     "crecimiento_pct": _PCT, "estado": _status(15, "✅ Meta cumplida (+15%)", "⚠️ Crecimiento insuficiente"), "color": _light(15)},
)

PREMIUM_SHARE_BY_CITY_YEAR_SQL = """
WITH b AS (
  SELECT t.ciudad, d.anio, SUM(f.ingreso_total) AS ingresos,
    SUM(CASE WHEN ts.tipo IN ('VIP', 'XD') THEN f.ingreso_total END) AS prem,
    SUM(CASE WHEN ts.tipo IN ('2D', '3D') THEN f.ingreso_total END) AS std
  FROM fact_ventas_boletos f
  JOIN dim_teatro t ON t.id_teatro = f.id_teatro
  JOIN dim_fecha d ON d.id_fecha = f.id_fecha
  JOIN dim_tipo_sala ts ON ts.id_tipo_sala = f.id_tipo_sala
  GROUP BY 1, 2)
SELECT ciudad, anio::INT AS anio, ingresos::DECIMAL(22,2) AS ingresos, prem::DECIMAL(22,2) AS ingresos_premium,
  std::DECIMAL(22,2) AS ingresos_estandar,
  CASE WHEN ingresos = 0 THEN 0.0 ELSE 100 * COALESCE(prem, 0)::DOUBLE / ingresos::DOUBLE END AS pct_premium,
  CASE WHEN 100 * COALESCE(prem, 0) >= 40 * ingresos AND ingresos <> 0 THEN '✅ Salas premium superaron meta'
       ELSE '⚠️ Salas premium bajo meta 40%' END AS estado,
  CASE WHEN 100 * COALESCE(prem, 0) >= 40 * ingresos AND ingresos <> 0 THEN '#27AE60' ELSE '#E74C3C' END AS color
FROM b
"""

ROOM_TYPE_KPIS_SQL = """
WITH b AS (
  SELECT ts.tipo, SUM(f.ingreso_total) AS ingresos, COUNT(*) AS n
  FROM fact_ventas_boletos f JOIN dim_tipo_sala ts ON ts.id_tipo_sala = f.id_tipo_sala GROUP BY 1),
tot AS (
  SELECT SUM(CASE WHEN tipo IN ('VIP', 'XD') THEN ingresos END) AS prem,
         SUM(CASE WHEN tipo IN ('2D', '3D') THEN ingresos END) AS std FROM b)
SELECT tipo, ingresos::DOUBLE / n AS rentabilidad, prem::DECIMAL(22,2) AS ingresos_premium, std::DECIMAL(22,2) AS ingresos_estandar,
  CASE WHEN ingresos = 0 THEN 0.0 ELSE 100 * COALESCE(prem, 0)::DOUBLE / ingresos::DOUBLE END AS pct_premium,
  CASE WHEN ingresos <> 0 AND 100 * COALESCE(prem, 0) >= 40 * ingresos THEN '✅ Salas premium superaron meta'
       ELSE '⚠️ Salas premium bajo meta 40%' END AS estado,
  CASE WHEN ingresos <> 0 AND 100 * COALESCE(prem, 0) >= 40 * ingresos THEN '#27AE60' ELSE '#E74C3C' END AS color
FROM b, tot
"""

WEEKDAY_OCCUPANCY_BY_CITY_SQL = f"""
WITH b AS (
  SELECT t.ciudad, d.dia_semana, SUM(f.boletos_vendidos)::BIGINT AS boletos, SUM(s.capacidad)::BIGINT AS aforo
  FROM fact_ventas_boletos f
  JOIN dim_teatro t ON t.id_teatro = f.id_teatro
  JOIN dim_fecha d ON d.id_fecha = f.id_fecha
  JOIN dim_sala s ON s.id_sala = f.id_sala
  GROUP BY 1, 2)
SELECT ciudad, dia_semana, boletos, aforo, {_OCC.format(t="boletos", k="aforo")} AS ocupacion_pct,
  CASE WHEN 100 * boletos >= 75 * aforo THEN '📈 Horario pico' ELSE '📉 Horario bajo' END AS clasificacion,
  CASE WHEN 100 * boletos >= 75 * aforo THEN '#27AE60' WHEN 100 * boletos >= 55 * aforo THEN '#F39C12'
       ELSE '#E74C3C' END AS color
FROM b
"""

WEEKDAY_SUMMARY_TOTAL_SQL = """
WITH b AS (
  SELECT COUNT(DISTINCT d.dia_semana) AS l, SUM(f.boletos_vendidos) AS t, SUM(s.capacidad) AS k
  FROM fact_ventas_boletos f JOIN dim_fecha d ON d.id_fecha = f.id_fecha JOIN dim_sala s ON s.id_sala = f.id_sala)
SELECT l::BIGINT AS etiquetas, t::DOUBLE / l AS boletos_promedio, k::DOUBLE / l AS aforo_promedio,
  100.0 * (t::DOUBLE / l) / (k::DOUBLE / l) AS ocupacion_pct,
  CASE WHEN 100 * t >= 75 * k THEN '📈 Horario pico' ELSE '📉 Horario bajo' END AS clasificacion,
  CASE WHEN 100 * t >= 75 * k THEN '#27AE60' WHEN 100 * t >= 55 * k THEN '#F39C12' ELSE '#E74C3C' END AS color
FROM b
"""

FILM_RANK_BY_CITY_SQL = """
WITH b AS (
  SELECT t.ciudad, p.titulo, SUM(f.boletos_vendidos)::BIGINT AS boletos
  FROM fact_ventas_boletos f JOIN dim_teatro t ON t.id_teatro = f.id_teatro JOIN dim_pelicula p ON p.id_pelicula = f.id_pelicula
  GROUP BY 1, 2)
SELECT ciudad, titulo, boletos, DENSE_RANK() OVER (PARTITION BY ciudad ORDER BY boletos DESC)::INT AS ranking FROM b
"""

TOP_FILM_BY_MONTH_SQL = """
WITH b AS (
  SELECT d.anio, d.mes, p.titulo, SUM(f.boletos_vendidos) AS boletos
  FROM fact_ventas_boletos f JOIN dim_fecha d ON d.id_fecha = f.id_fecha JOIN dim_pelicula p ON p.id_pelicula = f.id_pelicula
  GROUP BY 1, 2, 3)
SELECT anio::INT AS anio, mes::INT AS mes, arg_min(titulo, (-boletos, titulo)) AS pelicula_top FROM b GROUP BY 1, 2
"""

OCCUPANCY_MEAN_VS_POOLED_BY_ROOM_TYPE_SQL = f"""
SELECT ts.tipo, COUNT(*)::BIGINT AS funciones,
  {_OCC.format(t="SUM(f.boletos_vendidos)", k="SUM(s.capacidad)")} AS ocupacion_pct,
  AVG(CASE WHEN s.capacidad = 0 THEN 0.0 ELSE 100.0::DOUBLE * f.boletos_vendidos / s.capacidad END) AS ocupacion_promedio_pct
FROM fact_ventas_boletos f JOIN dim_sala s ON s.id_sala = f.id_sala JOIN dim_tipo_sala ts ON ts.id_tipo_sala = f.id_tipo_sala
GROUP BY 1
"""

OCCUPANCY_BY_THEATRE_SQL = f"""
WITH b AS (
  SELECT t.id_teatro, t.nombre_teatro, t.ciudad, SUM(f.boletos_vendidos)::BIGINT AS boletos, SUM(s.capacidad)::BIGINT AS aforo
  FROM fact_ventas_boletos f JOIN dim_teatro t ON t.id_teatro = f.id_teatro JOIN dim_sala s ON s.id_sala = f.id_sala
  GROUP BY 1, 2, 3)
SELECT *, {_OCC.format(t="boletos", k="aforo")} AS ocupacion_pct,
  CASE WHEN 100 * boletos >= 70 * aforo THEN '✅ Meta cumplida' ELSE '⚠️ Bajo meta' END AS estado,
  CASE WHEN 100 * boletos >= 70 * aforo THEN '#27AE60' WHEN 100 * boletos >= 55 * aforo THEN '#F39C12' ELSE '#E74C3C' END AS color
FROM b
"""

FILM_DEMAND_BY_GENRE_SQL = f"""
WITH b AS (
  SELECT p.genero, SUM(f.boletos_vendidos)::BIGINT AS boletos, SUM(s.capacidad)::BIGINT AS aforo
  FROM fact_ventas_boletos f JOIN dim_pelicula p ON p.id_pelicula = f.id_pelicula JOIN dim_sala s ON s.id_sala = f.id_sala
  GROUP BY 1)
SELECT genero, boletos, (aforo * 0.70)::DECIMAL(23,2) AS aforo_meta, {_OCC.format(t="boletos", k="aforo")} AS ocupacion_pct,
  CASE WHEN 100 * boletos >= 70 * aforo THEN '✅ Alta demanda' ELSE '⚠️ Demanda insuficiente' END AS estado
FROM b
"""

FILM_RANK_BY_YEAR_SQL = f"""
WITH b AS (
  SELECT d.anio, p.titulo, SUM(f.boletos_vendidos)::BIGINT AS boletos, SUM(s.capacidad)::BIGINT AS aforo
  FROM fact_ventas_boletos f JOIN dim_pelicula p ON p.id_pelicula = f.id_pelicula JOIN dim_sala s ON s.id_sala = f.id_sala
  JOIN dim_fecha d ON d.id_fecha = f.id_fecha GROUP BY 1, 2)
SELECT anio::INT AS anio, titulo, boletos, {_OCC.format(t="boletos", k="aforo")} AS ocupacion_pct,
  CASE WHEN 100 * boletos >= 70 * aforo THEN '✅ Alta demanda' ELSE '⚠️ Demanda insuficiente' END AS estado,
  DENSE_RANK() OVER (PARTITION BY anio ORDER BY boletos DESC)::INT AS ranking
FROM b
"""

WEEKDAY_KPIS_SQL = f"""
WITH b AS (
  SELECT d.dia_semana, SUM(f.boletos_vendidos)::BIGINT AS boletos, SUM(s.capacidad)::BIGINT AS aforo
  FROM fact_ventas_boletos f JOIN dim_fecha d ON d.id_fecha = f.id_fecha JOIN dim_sala s ON s.id_sala = f.id_sala
  GROUP BY 1)
SELECT dia_semana, boletos::DOUBLE AS boletos_promedio, {_OCC.format(t="boletos", k="aforo")} AS ocupacion_pct,
  CASE WHEN 100 * boletos >= 75 * aforo THEN '📈 Horario pico' ELSE '📉 Horario bajo' END AS clasificacion,
  CASE WHEN 100 * boletos >= 75 * aforo THEN '#27AE60' WHEN 100 * boletos >= 55 * aforo THEN '#F39C12' ELSE '#E74C3C' END AS color
FROM b
"""

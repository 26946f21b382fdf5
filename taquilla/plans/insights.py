"""Jobs that follow sales over time, and what became of each drop's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taquilla.operators import warehouse as W
from taquilla.operators.kpis import measure_rows, shift_one_year
from taquilla.session import saved
from taquilla.sources.star import read_star, read_table

LATE_DAYS = 30


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every wide record with its outcome, all drops synced at once."""
    sales = saved(W.prepare_sales(read_table(spark, folder, "ventas_crudas")), "sales")
    return W.sale_outcomes(sales, read_star(spark, folder))


def late_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop, its accepted sales and those shown over 30 days before it arrived.

    ``tardias`` is null for a drop whose arrival is not known.
    """
    arrivals = read_table(spark, folder, "entregas").select("id_entrega", F.to_date("modificado").alias("llegada"))
    accepted = F.col("motivo").isNull()
    by_day = _outcomes(spark, folder).groupBy("id_entrega", "fecha").agg(F.count_if(accepted).alias("n"))
    late = F.datediff("llegada", "fecha") > LATE_DAYS
    counted = by_day.join(arrivals, "id_entrega", "left").groupBy("id_entrega").agg(
        F.sum("n").alias("aceptadas"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n"), F.max("llegada").alias("llegada")
    )
    return counted.select("id_entrega", "aceptadas", F.when(F.col("llegada").isNotNull(), F.col("n")).alias("tardias"))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop, the revenue its files declare against what was inserted, already loaded or rejected."""
    declared = F.coalesce("ingreso_declarado", F.lit(0))
    sold = F.coalesce(F.col("boletos_vendidos") * F.col("precio_boleto"), F.lit(0))
    new, old = F.col("motivo").isNull(), F.coalesce(F.col("motivo") == "ya_cargado", F.lit(False))
    parts = {
        "declarado": declared,
        "insertado": F.when(new, sold).otherwise(0),
        "ya_cargado": F.when(old, sold).otherwise(0),
        "rechazado": F.when(~new & ~old, declared).otherwise(0),
    }
    totals = _outcomes(spark, folder).groupBy("id_entrega").agg(
        *[F.sum(c).cast("decimal(22,2)").alias(name) for name, c in parts.items()]
    )
    rest = F.col("declarado") - F.col("insertado") - F.col("ya_cargado") - F.col("rechazado")
    return totals.withColumn("diferencia", rest.cast("decimal(22,2)"))


def film_weekly_hold(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's tickets by week since its release, the change on the week before, and the running total."""
    star = read_star(spark, folder)
    weeks = (
        star.fact.select("id_pelicula", "id_fecha", "id_teatro", "boletos_vendidos")
        .join(star.dim_fecha.select("id_fecha", "fecha"), "id_fecha")
        .join(star.dim_pelicula.select("id_pelicula", "titulo", "fecha_estreno"), "id_pelicula")
        .withColumn("semana", (F.floor(F.datediff("fecha", "fecha_estreno") / 7) + 1).cast("int"))
        .groupBy("id_pelicula", "semana", "titulo")
        .agg(F.sum("boletos_vendidos").alias("boletos"), F.count_distinct("id_teatro").alias("teatros"))
    )
    in_order = Window.partitionBy("id_pelicula").orderBy("semana")
    before = F.when(F.lag("semana").over(in_order) == F.col("semana") - 1, F.lag("boletos").over(in_order))
    return weeks.select(
        "id_pelicula", "semana", "titulo", "boletos", "teatros",
        F.try_divide(F.lit(100.0) * (F.col("boletos") - before), before).alias("variacion_pct"),
        F.sum("boletos").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("acumulado"),
    )


FILM_WEEKLY_HOLD_SQL = """
WITH w AS (
  SELECT id_pelicula, CAST(floor(date_diff('day', CAST(fecha_estreno AS DATE), CAST(fecha AS DATE)) / 7.0) + 1 AS INTEGER) AS semana,
         any_value(titulo) AS titulo, CAST(sum(boletos_vendidos) AS BIGINT) AS boletos, count(DISTINCT id_teatro) AS teatros
  FROM fact_ventas_boletos JOIN dim_fecha USING (id_fecha) JOIN dim_pelicula USING (id_pelicula)
  GROUP BY ALL)
SELECT a.id_pelicula, a.semana, a.titulo, a.boletos, a.teatros, 100.0 * (a.boletos - b.boletos) / nullif(b.boletos, 0) AS variacion_pct,
       (SELECT CAST(sum(c.boletos) AS BIGINT) FROM w c WHERE c.id_pelicula = a.id_pelicula AND c.semana <= a.semana) AS acumulado
FROM w a LEFT JOIN w b ON b.id_pelicula = a.id_pelicula AND b.semana = a.semana - 1
"""


def theatre_sales_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of days without sales, per theatre, from its first sale to the calendar's last day."""
    star = read_star(spark, folder)
    days = (
        star.fact.select("id_teatro", "id_fecha").distinct()
        .join(star.dim_fecha.select("id_fecha", "fecha"), "id_fecha").select("id_teatro", "fecha").distinct()
    )
    end = star.dim_fecha.agg(F.max("fecha")).first()[0]
    following = F.lead("fecha").over(Window.partitionBy("id_teatro").orderBy("fecha"))
    gaps = days.select(
        "id_teatro", F.date_add("fecha", 1).alias("desde"), F.coalesce(F.date_sub(following, 1), F.lit(end)).cast("date").alias("hasta")
    ).where("desde <= hasta")
    return gaps.join(star.dim_teatro.select("id_teatro", "nombre_teatro", "ciudad"), "id_teatro").select(
        "id_teatro", "desde", "nombre_teatro", "ciudad", "hasta", (F.datediff("hasta", "desde") + 1).alias("dias")
    )


THEATRE_SALES_GAPS_SQL = """
WITH sold AS (SELECT DISTINCT id_teatro, CAST(fecha AS DATE) AS day FROM fact_ventas_boletos JOIN dim_fecha USING (id_fecha)),
span AS (
  SELECT id_teatro, unnest(generate_series(min(day), (SELECT CAST(max(fecha) AS DATE) FROM dim_fecha), INTERVAL 1 DAY))::DATE AS day
  FROM sold GROUP BY id_teatro),
free AS (
  SELECT id_teatro, day, day - CAST(row_number() OVER (PARTITION BY id_teatro ORDER BY day) AS INTEGER) AS run
  FROM span ANTI JOIN sold USING (id_teatro, day))
SELECT id_teatro, min(day) AS desde, any_value(nombre_teatro) AS nombre_teatro, any_value(ciudad) AS ciudad, max(day) AS hasta,
       CAST(count(*) AS INTEGER) AS dias
FROM free JOIN dim_teatro USING (id_teatro) GROUP BY id_teatro, run
"""


def revenue_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's change in revenue on the year before, split into more tickets, dearer tickets and the mix of room types.

    A year is compared with the same dates a year earlier. Room types without
    sales in both periods count towards the mix.
    """
    star = read_star(spark, folder)
    keys = ["ciudad", "anio", "id_tipo_sala"]
    daily = saved(measure_rows(star, [*keys, "fecha"]).groupBy(*keys, "fecha").agg(F.sum("_t").alias("q"), F.sum("_r").alias("r")), "daily")
    before = shift_one_year(daily, star.dim_fecha, False, ["anio"])
    none = F.lit(0)
    both = daily.select(*keys, "q", "r", none.alias("q0"), none.alias("r0")).unionByName(
        before.select(*keys, none.alias("q"), none.alias("r"), F.col("q").alias("q0"), F.col("r").alias("r0"))
    )
    sums = [F.sum(c).cast("double").alias(c) for c in ("q", "r", "q0", "r0")]
    by_type = both.groupBy(*keys).agg(*sums)
    dearer = F.when((F.col("q") > 0) & (F.col("q0") > 0), F.col("r") - F.col("q") * F.col("r0") / F.col("q0")).otherwise(0.0)
    city = by_type.withColumn("precio", dearer).groupBy("ciudad", "anio").agg(*sums, F.sum("precio").alias("precio")).where("q > 0 and q0 > 0")
    change, volume = F.col("r") - F.col("r0"), (F.col("q") - F.col("q0")) * F.col("r0") / F.col("q0")
    parts = {"cambio": change, "volumen": volume, "precio": F.col("precio"), "mezcla": change - volume - F.col("precio")}
    return city.select("ciudad", "anio", *[F.round(c, 2).alias(name) for name, c in parts.items()])


REVENUE_GROWTH_DRIVERS_SQL = """
WITH s AS (
  SELECT ciudad, CAST(fecha AS DATE) AS d, id_tipo_sala AS k, boletos_vendidos AS t, ingreso_total AS i
  FROM fact_ventas_boletos JOIN dim_teatro USING (id_teatro) JOIN dim_fecha USING (id_fecha)),
n AS (SELECT ciudad, year(d) AS anio, k, sum(t)::DOUBLE AS q1, sum(i)::DOUBLE AS r1 FROM s GROUP BY ALL),
p AS (
  SELECT ciudad, year(d) + 1 AS anio, k, sum(t)::DOUBLE AS q0, sum(i)::DOUBLE AS r0
  FROM s WHERE d + INTERVAL 1 YEAR <= (SELECT max(fecha) FROM dim_fecha) GROUP BY ALL),
g AS (
  SELECT ciudad, anio, sum(q1) AS q1, sum(q0) AS q0, coalesce(sum(r1), 0) AS r1, coalesce(sum(r0), 0) AS r0,
         coalesce(sum(q1 * (r1 / q1 - r0 / q0)), 0) AS precio
  FROM n FULL JOIN p USING (ciudad, anio, k) GROUP BY ALL)
SELECT ciudad, anio::INTEGER AS anio, round(r1 - r0, 2) AS cambio, round((q1 - q0) * r0 / q0, 2) AS volumen, round(precio, 2) AS precio,
       round(r1 - r0 - (q1 - q0) * r0 / q0 - precio, 2) AS mezcla
FROM g WHERE q1 > 0 AND q0 > 0
"""

"""Approximate aggregates for boards refreshed often over the whole fact.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so partial sketches combine map-side and the shuffle
carries one small sketch per group and partition, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taquilla.operators.kpis import measure_rows
from taquilla.sources.star import Star

# Relative standard deviation of the distinct-count sketch (1%: a 5% error
# bound is five standard deviations).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_film_members_by_city(star: Star) -> DataFrame:
    """Estimated distinct films per (city, year) of showings."""
    rows = measure_rows(star, ["ciudad", "anio", "id_pelicula"])
    return rows.groupBy("ciudad", "anio").agg(
        F.approx_count_distinct("id_pelicula", rsd=DISTINCT_RSD).cast("double").alias("peliculas_aprox")
    )


def occupancy_quantiles_by_city(star: Star, quantiles=(0.5, 0.9)) -> DataFrame:
    """Showings and estimated quantiles of per-showing occupancy per city.

    Occupancy of a showing is 100 * tickets / its room's capacity.
    """
    fact = star.fact.select("id_teatro", "id_sala", "boletos_vendidos")
    rooms = star.dim_sala.select("id_sala", "capacidad")
    cities = star.dim_teatro.select("id_teatro", "ciudad")
    x = F.try_divide(F.col("boletos_vendidos") * F.lit(100.0), F.col("capacidad"))
    per_row = fact.join(cities, "id_teatro").join(rooms, "id_sala").select("ciudad", x.alias("x"))
    q = F.percentile_approx("x", list(quantiles), QUANTILE_ACCURACY)
    out = per_row.groupBy("ciudad").agg(F.count(F.lit(1)).alias("funciones"), q.alias("_q"))
    return out.select(
        "ciudad",
        F.col("funciones").cast("bigint"),
        *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(quantiles)],
    )

"""Weekly ticket forecasts per theatre.

A theatre is expected to sell its weekly mean of the last year, moved by the
season and by how its city grew. Season and growth come from the tickets of
many theatres, so one theatre's odd week a year ago does not repeat in its
forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taquilla.operators.joins import attach_one_row
from taquilla.sources.star import Star

YEAR = 52
#: Weeks forecast: a quarter.
HORIZON = 13
#: A city's tickets at most double or halve from year to year; more is a city that opened or closed.
MOST_GROWTH = 2.0


def weekly_tickets(star: Star) -> DataFrame:
    """Tickets per theatre and week: (id_teatro, atras, boletos).

    Weeks are seven-day spans; ``atras`` counts them back from the one that
    ends on the calendar's last day, which is 0. Weeks without sales are absent.
    """
    days = attach_one_row(star.dim_fecha.select("id_fecha", "fecha"), star.dim_fecha.agg(F.max("fecha").alias("fin")))
    back = F.floor(F.datediff("fin", "fecha") / 7).cast("int").alias("atras")
    sales = star.fact.select("id_teatro", "id_fecha", "boletos_vendidos").join(days.select("id_fecha", back), "id_fecha")
    return sales.groupBy("id_teatro", "atras").agg(F.sum("boletos_vendidos").cast("double").alias("boletos"))


def forecast_weeks(weekly: DataFrame, theatres: DataFrame, unseen: int = 0) -> DataFrame:
    """Expected tickets for ``HORIZON`` weeks: (id_teatro, semana, prediccion).

    ``weekly`` comes from :func:`weekly_tickets`. Its last ``unseen`` weeks are
    not used, and the forecast starts with the first of them; with 0 it starts
    after the calendar's end. ``semana`` counts from 1 in time order. Every
    theatre with a known sale has all weeks; one that sold nothing within the
    last known year is expected to sell nothing.
    """
    age = F.col("atras") - unseen
    known = weekly.where(age >= 0).select("id_teatro", "boletos", age.alias("edad"), F.floor(age / YEAR).alias("hace"))
    last, before = (F.sum(F.when(F.col("hace") == y, F.col("boletos")).otherwise(0.0)) for y in (0, 1))

    level = known.groupBy("id_teatro").agg((last / F.least(F.max("edad") + 1, F.lit(YEAR))).alias("nivel"))
    cities = known.join(theatres.select("id_teatro", "ciudad"), "id_teatro").groupBy("ciudad").agg(last.alias("ultimo"), before.alias("previo"))
    # the mean of a year stands for its middle, half a year and half the horizon before the weeks forecast
    ahead = (YEAR + HORIZON) / 2 / YEAR
    growth = F.greatest(F.least(F.try_divide("ultimo", "previo"), F.lit(MOST_GROWTH)), F.lit(1 / MOST_GROWTH))
    cities = cities.select("ciudad", F.pow(growth, F.lit(ahead)).alias("impulso"))

    # each of the last two years' weeks at the season of the forecast, against that year's mean week
    totals = known.where("hace < 2").groupBy("hace", "edad").agg(F.sum("boletos").alias("boletos"))
    means = totals.groupBy("hace").agg((F.sum("boletos") / YEAR).alias("media"))
    season = (
        totals.withColumn("semana", (YEAR - F.col("edad") % YEAR).cast("int")).where(F.col("semana") <= HORIZON)
        .join(means, "hace").groupBy("semana").agg(F.avg(F.try_divide("boletos", "media")).alias("temporada"))
    )
    return (
        level.join(theatres.select("id_teatro", "ciudad"), "id_teatro", "left")
        .join(cities, "ciudad", "left")
        .select("id_teatro", "nivel", "impulso", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("semana"))
        .join(season, "semana", "left")
        .select("id_teatro", "semana", (F.col("nivel") * F.coalesce("impulso", F.lit(1.0)) * F.coalesce("temporada", F.lit(1.0))).alias("prediccion"))
    )

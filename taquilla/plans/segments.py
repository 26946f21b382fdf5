"""Group theatres by what their audience buys, to plan showings per group."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taquilla.session import new_run_dir, saved
from taquilla.sources.star import Star, read_star

SEGMENTS = 5
#: Groupings tried from different starts, of which the tightest counts.
STARTS = 6
THEATRES_PER_PART = 50_000


def audience_profiles(star: Star) -> tuple[DataFrame, list[str]]:
    """(id_teatro, perfil) of each theatre with tickets, and what the shares of ``perfil`` stand for.

    A profile holds the theatre's share of tickets per room type and per genre.
    Sales whose theatre, film or room type is unknown don't count.
    """
    sales = star.fact.join(star.dim_teatro.select("id_teatro"), "id_teatro").join(star.dim_pelicula.select("id_pelicula", "genero"), "id_pelicula")
    sums = sales.join(star.dim_tipo_sala, "id_tipo_sala").groupBy("id_teatro", "tipo", "genero").agg(F.sum("boletos_vendidos").alias("boletos"))
    traits = F.explode(F.array(F.concat(F.lit("tipo: "), "tipo"), F.concat(F.lit("genero: "), "genero"))).alias("rasgo")
    wide = saved(sums, "audience").select("id_teatro", traits, "boletos").groupBy("id_teatro").pivot("rasgo").sum("boletos")
    names = wide.columns[1:]
    wide = wide.toDF("id_teatro", *[f"r{i}" for i in range(len(names))])
    tickets = [F.coalesce(f"r{i}", F.lit(0)) for i in range(len(names))]
    total = sum((t for t, name in zip(tickets, names) if name.startswith("tipo: ")), F.lit(0))
    return wide.where(total > 0).select("id_teatro", F.array(*[t / total for t in tickets]).alias("perfil")), names


def segment_theatres(star: Star, segments: int = SEGMENTS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Split theatres into segments of similar audiences by k-means.

    Returns (id_teatro, nombre_teatro, ciudad, segmento) and, per segment, its
    number of theatres and its mean profile as (segmento, teatros, perfil),
    which maps each trait to its share. There are fewer segments if fewer profiles differ,
    and none without sales. The same sales and seed give the same segments.
    """
    profiles, names = audience_profiles(star)
    profiles = saved(profiles, "profiles")
    different = profiles.select("perfil").distinct().limit(segments).count()
    if different < 2:
        found = profiles.withColumn("segmento", F.lit(1))
    else:
        # a fixed order, because the starts are drawn from it
        parts = profiles.count() // THEATRES_PER_PART + 1
        points = profiles.withColumn("features", array_to_vector("perfil")).repartition(parts, "id_teatro").sortWithinPartitions("id_teatro").cache()
        fits = [KMeans(k=different, seed=seed + i, initSteps=10, maxIter=300, tol=1e-9).fit(points) for i in range(STARTS)]
        best = min(fits, key=lambda fit: (fit.summary.clusterSizes.count(0), fit.summary.trainingCost))
        found = saved(best.transform(points).select("id_teatro", "perfil", (F.col("prediction") + 1).alias("segmento")), "segments")
        points.unpersist()
    shares = found.select("segmento", "id_teatro", F.posexplode("perfil").alias("i", "parte")).groupBy("segmento", "i").agg(
        F.count("*").alias("teatros"), F.avg("parte").alias("parte")
    )
    trait = F.array(*map(F.lit, names))[F.col("i")] if names else F.lit("")
    means = shares.groupBy("segmento", "teatros").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(trait, "parte")))).alias("perfil"))
    named = found.join(star.dim_teatro.select("id_teatro", "nombre_teatro", "ciudad"), "id_teatro")
    return named.select("id_teatro", "nombre_teatro", "ciudad", "segmento"), means


def theatre_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each theatre's segment; the segments' mean profiles are written beside, as ``perfiles``."""
    theatres, means = segment_theatres(read_star(spark, folder))
    means.write.parquet(f"{new_run_dir(spark, 'segments')}/perfiles")
    return theatres

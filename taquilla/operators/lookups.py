"""Key lookups for sales files that name their star members in words.

Natural-key files carry titles, theatre names and room numbers instead of
warehouse ids. These left joins attach the ids. Matching is exact text, as
the files are written with the star's own spelling; a title shared by several
films (or rooms) yields one row per match, which the caller may keep or
narrow. Dimension sides are broadcast only when proven small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def lookup_film(df: DataFrame, dim_pelicula: DataFrame) -> DataFrame:
    """Add ``id_pelicula`` by exact title; every matching film gives a row."""
    side = dim_pelicula.select("titulo", "id_pelicula")
    return df.join(side, "titulo", "left")


def lookup_theatre(df: DataFrame, dim_teatro: DataFrame) -> DataFrame:
    """Add ``id_teatro`` by exact theatre name and city."""
    side = dim_teatro.select("nombre_teatro", "ciudad", "id_teatro")
    return df.join(side, ["nombre_teatro", "ciudad"], "left")


def lookup_theatre_by_name(df: DataFrame, dim_teatro: DataFrame) -> DataFrame:
    """Without a city, take the lowest ``id_teatro`` having that exact name."""
    side = dim_teatro.groupBy("nombre_teatro").agg(F.min("id_teatro").alias("id_teatro"))
    return df.join(side, "nombre_teatro", "left")


def lookup_room(df: DataFrame, dim_sala: DataFrame) -> DataFrame:
    """Add ``id_sala`` by room number and exact film title; keeps every match.

    A room has no theatre, so rooms of any theatre with that number and title
    match.
    """
    side = dim_sala.select(
        F.col("numero_sala").cast("bigint").alias("_num"), F.col("titulo").alias("_tit"), "id_sala"
    )
    side = side
    cond = (df["numero_sala"] == side["_num"]) & (df["titulo"] == side["_tit"])
    return df.join(side, cond, "left").drop("_num", "_tit")


def lookup_room_by_number(df: DataFrame, dim_sala: DataFrame) -> DataFrame:
    """Without a title, take the lowest ``id_sala`` having that room number."""
    side = dim_sala.groupBy(F.col("numero_sala").cast("bigint").alias("_num")).agg(F.min("id_sala").alias("id_sala"))
    side = side
    return df.join(side, df["numero_sala"] == side["_num"], "left").drop("_num")


def lookup_room_type(df: DataFrame, dim_tipo_sala: DataFrame) -> DataFrame:
    """Add ``id_tipo_sala`` for an already normalised ``tipo``."""
    return df.join(F.broadcast(dim_tipo_sala.select("tipo", "id_tipo_sala")), "tipo", "left")


def resolve_natural_keys(
    df: DataFrame,
    dim_pelicula: DataFrame,
    dim_teatro: DataFrame,
    dim_sala: DataFrame,
    dim_tipo_sala: DataFrame,
) -> DataFrame:
    """Attach every id a natural-key sales file lacks and can look up.

    Each lookup runs only when its id column is missing and its lookup
    columns are present; the by-name and by-number fallbacks serve files
    without a city or a title.
    """
    cols = set(df.columns)
    if "id_pelicula" not in cols and "titulo" in cols:
        df = lookup_film(df, dim_pelicula)
    if "id_teatro" not in cols and "nombre_teatro" in cols:
        df = lookup_theatre(df, dim_teatro) if "ciudad" in cols else lookup_theatre_by_name(df, dim_teatro)
    if "id_sala" not in cols and "numero_sala" in cols:
        df = lookup_room(df, dim_sala) if "titulo" in cols else lookup_room_by_number(df, dim_sala)
    if "id_tipo_sala" not in cols and "tipo" in cols:
        df = lookup_room_type(df, dim_tipo_sala)
    return df


# Business keys tried in order by the incremental filter.
INCREMENTAL_KEYS: tuple[tuple[str, ...], ...] = (
    ("id_pelicula", "id_teatro", "id_fecha", "id_tipo_sala", "id_sala"),
    ("titulo", "nombre_teatro", "numero_sala", "fecha", "tipo"),
    ("id_fecha", "fecha"),
)


def incremental_key(columns: Sequence[str]) -> tuple[str, ...] | None:
    """The first business key whose columns are all present."""
    have = set(columns)
    for key in INCREMENTAL_KEYS:
        if set(key) <= have:
            return key
    return None


def new_rows(batch: DataFrame, target: DataFrame | None, key: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is in no ``target`` row (null equals null).

    Repeats inside the batch all stay. With no key, or no target, every row
    is new. Values are compared typed, so 1 and 1.0 are the same key.
    """
    key = tuple(key) if key is not None else incremental_key(batch.columns)
    if target is None or not key:
        return batch
    side = target.select(*[F.col(k).alias(f"_t_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        c = batch[k].eqNullSafe(side[f"_t_{k}"])
        cond = c if cond is None else cond & c
    return batch.join(side, cond, "left_anti")

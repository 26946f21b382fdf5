"""Single cleaning, typing and lookup steps as jobs over a folder of tables.

Each job applies one step of the loader to the raw sales layouts so the step
can be inspected, tested and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taquilla.functions.parse import normalize_room_type, to_date_ts, to_whole
from taquilla.functions.text import clean_text, match_key, strip_outer
from taquilla.operators import cleaning
from taquilla.operators import lookups as L
from taquilla.operators import warehouse as W
from taquilla.operators.joins import attach_one_row
from taquilla.plans.rules_sql import WS_SQL, clean_sql, date_sql, key_sql, whole_sql
from taquilla.plans.staging import clean_natural
from taquilla.schema import WIDE_COLUMNS
from taquilla.sources.star import read_star, read_table


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ventas_crudas")


def _natural(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ventas_naturales")


# ------------------------------------------------------------ cleaning steps


def clean_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every text value of the wide records trimmed and null tokens nulled."""
    return cleaning.clean_strings(_wide(spark, folder))


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Wide records minus those whose data values are all null (raw values)."""
    return cleaning.drop_empty_rows(_wide(spark, folder), list(WIDE_COLUMNS))


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Wide records with exact repeats within each drop removed."""
    return cleaning.drop_duplicate_rows(_wide(spark, folder))


def _wide_text_columns(df: DataFrame) -> list[str]:
    return cleaning.text_columns(df, exclude=("id_entrega",))


def infer_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Which text columns of the wide records are numeric (70% of all rows)."""
    df = _wide(spark, folder)
    return cleaning.infer_numeric(df, _wide_text_columns(df))


def infer_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Which non-numeric, date-named text columns hold dates (70% of all rows)."""
    df = _wide(spark, folder)
    return cleaning.infer_dates(df, _wide_text_columns(df))


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """Integer or floating type for each numeric column of the wide records."""
    df = _wide(spark, folder)
    return cleaning.narrow_types(df, _wide_text_columns(df))


def derive_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """The yyyymmdd key of each natural-key record's day-first date."""
    df = _natural(spark, folder).select("id_entrega", clean_text("fecha").alias("fecha"))
    return cleaning.derive_date_key(df, "fecha", "id_fecha")


def normalize_room_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw room type, its normalised value and its row count."""
    return _natural(spark, folder).groupBy("tipo").agg(F.count(F.lit(1)).alias("filas")).select(
        "tipo", normalize_room_type("tipo").alias("tipo_normalizado"), F.col("filas").cast("bigint")
    )


# ------------------------------------------------------------ lookups


def lookup_film(spark: SparkSession, folder: str) -> DataFrame:
    """Film ids of natural-key records by exact title, one row per match."""
    star = read_star(spark, folder)
    df = _natural(spark, folder).select("id_entrega", clean_text("titulo").alias("titulo"))
    return L.lookup_film(df, star.dim_pelicula).select("id_entrega", "titulo", "id_pelicula")


def lookup_theatre(spark: SparkSession, folder: str) -> DataFrame:
    """Theatre ids of natural-key records by exact name and city."""
    star = read_star(spark, folder)
    df = _natural(spark, folder).select(
        "id_entrega", clean_text("nombre_teatro").alias("nombre_teatro"), clean_text("ciudad").alias("ciudad")
    )
    return L.lookup_theatre(df, star.dim_teatro).select("id_entrega", "nombre_teatro", "ciudad", "id_teatro")


def lookup_room(spark: SparkSession, folder: str) -> DataFrame:
    """Room ids of natural-key records by number and exact title, every match."""
    star = read_star(spark, folder)
    df = _natural(spark, folder).select(
        "id_entrega", clean_text("titulo").alias("titulo"), to_whole(clean_text("numero_sala")).alias("numero_sala")
    )
    return L.lookup_room(df, star.dim_sala).select("id_entrega", "titulo", "numero_sala", "id_sala")


def lookup_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Room-type ids of natural-key records after normalising the type."""
    star = read_star(spark, folder)
    df = _natural(spark, folder).select("id_entrega", normalize_room_type("tipo").alias("tipo"))
    return L.lookup_room_type(df, star.dim_tipo_sala).select("id_entrega", "tipo", "id_tipo_sala")


def natural_key_ids(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Clean a natural-key sales frame and attach every id it can look up.

    Files without a city fall back to the lowest theatre id per name, files
    without a title to the lowest room id per number.
    """
    star = read_star(spark, folder)
    typed = clean_natural(df)
    return L.resolve_natural_keys(typed, star.dim_pelicula, star.dim_teatro, star.dim_sala, star.dim_tipo_sala)


def theatre_ids(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Clean natural-key sales and attach only ``id_teatro``.

    With a city column the match is by exact name and city; without one, the
    lowest theatre id with that exact name. Row count is kept.
    """
    star = read_star(spark, folder)
    typed = clean_natural(df)
    if "ciudad" in typed.columns:
        return L.lookup_theatre(typed, star.dim_teatro)
    return L.lookup_theatre_by_name(typed, star.dim_teatro)


def room_ids(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Clean natural-key sales and attach only ``id_sala``.

    With a title column every room with that number and exact title matches;
    without one, the lowest room id with that number (row count kept).
    """
    star = read_star(spark, folder)
    typed = clean_natural(df)
    if "titulo" in typed.columns:
        return L.lookup_room(typed, star.dim_sala)
    return L.lookup_room_by_number(typed, star.dim_sala)


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the newest natural-key drop whose business key is not staged.

    The newest drop (greatest id) is the batch; all other drops are the
    staged target. Keys compare typed, null equal to null.
    """
    raw = _natural(spark, folder)
    typed = raw.select(
        "id_entrega",
        clean_text("titulo").alias("titulo"),
        clean_text("nombre_teatro").alias("nombre_teatro"),
        clean_text("ciudad").alias("ciudad"),
        to_whole(clean_text("numero_sala")).alias("numero_sala"),
        normalize_room_type("tipo").alias("tipo"),
        F.to_date(to_date_ts(clean_text("fecha"), day_first_separators="/-", with_time=False)).alias("fecha"),
        clean_text("boletos_vendidos").alias("boletos_vendidos"),
        clean_text("precio_boleto").alias("precio_boleto"),
    )
    newest = typed.agg(F.max("id_entrega").alias("_newest"))
    tagged = attach_one_row(typed, newest)
    batch = tagged.where(F.col("id_entrega") == F.col("_newest")).drop("_newest")
    target = tagged.where(F.col("id_entrega") != F.col("_newest")).drop("_newest")
    return L.new_rows(batch, target, L.INCREMENTAL_KEYS[1])


def collated_theatre_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw (theatre, city) spelling matched to the stored theatre it denotes.

    Matching ignores outer white space, case and accents (composed or
    decomposed); inner spacing and punctuation count.
    """
    star = read_star(spark, folder)
    pairs = _wide(spark, folder).select("nombre_teatro", "ciudad").where(
        (F.length(strip_outer("nombre_teatro")) > 0) & (F.length(strip_outer("ciudad")) > 0)
    ).distinct()
    keyed = pairs.withColumns({"_k_teatro": match_key("nombre_teatro"), "_k_ciudad": match_key("ciudad")})
    stored = W.theatre_keys(star.dim_teatro)
    return keyed.join(stored, W.THEATRE_MATCH, "left").select(
        "nombre_teatro", "ciudad", "id_teatro"
    )


# ------------------------------------------------------------ reference SQL
# Plain SQL over the raw and star tables (views under their names) stating
# what the steps above return; the tests compare the two.

CLEAN_STRINGS_SQL = "SELECT id_entrega, " + ", ".join(
    f"{clean_sql(c)} AS {c}" for c in ("archivo", *WIDE_COLUMNS)
) + " FROM ventas_crudas"

DROP_EMPTY_ROWS_SQL = f"SELECT * FROM ventas_crudas WHERE COALESCE({', '.join(WIDE_COLUMNS)}) IS NOT NULL"

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM ventas_crudas"

DERIVE_DATE_KEY_SQL = f"""
SELECT id_entrega, {clean_sql("fecha")} AS fecha,
  (year({date_sql("fecha")}) * 10000 + month({date_sql("fecha")}) * 100 + day({date_sql("fecha")}))::BIGINT AS id_fecha
FROM ventas_naturales
"""

NORMALIZE_ROOM_TYPE_SQL = f"""
SELECT tipo,
  CASE WHEN upper(trim(tipo, {WS_SQL})) IN ('2D', '3D', 'VIP', 'XD') THEN upper(trim(tipo, {WS_SQL})) END AS tipo_normalizado,
  COUNT(*)::BIGINT AS filas
FROM ventas_naturales GROUP BY tipo
"""

LOOKUP_FILM_SQL = f"""
SELECT v.id_entrega, v.titulo, p.id_pelicula
FROM (SELECT id_entrega, {clean_sql("titulo")} AS titulo FROM ventas_naturales) v
LEFT JOIN dim_pelicula p ON p.titulo = v.titulo
"""

LOOKUP_THEATRE_SQL = f"""
SELECT v.id_entrega, v.nombre_teatro, v.ciudad, t.id_teatro
FROM (SELECT id_entrega, {clean_sql("nombre_teatro")} AS nombre_teatro, {clean_sql("ciudad")} AS ciudad FROM ventas_naturales) v
LEFT JOIN dim_teatro t ON t.nombre_teatro = v.nombre_teatro AND t.ciudad = v.ciudad
"""

LOOKUP_ROOM_SQL = f"""
SELECT v.id_entrega, v.titulo, v.numero_sala, s.id_sala
FROM (SELECT id_entrega, {clean_sql("titulo")} AS titulo, {whole_sql("numero_sala")} AS numero_sala FROM ventas_naturales) v
LEFT JOIN dim_sala s ON s.titulo = v.titulo AND s.numero_sala = v.numero_sala
"""

LOOKUP_ROOM_TYPE_SQL = f"""
SELECT v.id_entrega, v.tipo, t.id_tipo_sala
FROM (SELECT id_entrega, CASE WHEN upper(trim(tipo, {WS_SQL})) IN ('2D', '3D', 'VIP', 'XD')
        THEN upper(trim(tipo, {WS_SQL})) END AS tipo FROM ventas_naturales) v
LEFT JOIN dim_tipo_sala t ON t.tipo = v.tipo
"""

COLLATED_THEATRE_LOOKUP_SQL = f"""
WITH p AS (
  SELECT DISTINCT nombre_teatro, ciudad FROM ventas_crudas
  WHERE length(trim(nombre_teatro, {WS_SQL})) > 0 AND length(trim(ciudad, {WS_SQL})) > 0),
s AS (SELECT {key_sql("nombre_teatro")} AS kn, {key_sql("ciudad")} AS kc, MIN(id_teatro) AS id_teatro FROM dim_teatro GROUP BY 1, 2)
SELECT p.nombre_teatro, p.ciudad, s.id_teatro
FROM p LEFT JOIN s ON s.kn = {key_sql("p.nombre_teatro")} AND s.kc = {key_sql("p.ciudad")}
"""

INFER_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS columna, COUNT(*)::BIGINT AS filas,
  COUNT_IF(regexp_full_match({clean_sql(c)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))::BIGINT AS numericos,
  COUNT_IF(regexp_full_match({clean_sql(c)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) * 10 >= COUNT(*) * 7 AS numerica
FROM ventas_crudas"""
    for c in ("archivo", *WIDE_COLUMNS)
)

"""Loading wide sales records into the star: dimension deltas and fact rows.

The flow of one sync over a batch of wide records:

1. :func:`prepare_sales` cleans and types each record once and adds the
   accent- and case-insensitive match keys.
2. The five ``*_delta`` functions find members the star lacks. Each groups
   the qualifying records by match key (map-side partial aggregation),
   anti-joins the stored members and numbers the new ones above the current
   maximum id.
3. :func:`sale_outcomes` gives every record its first failing reason, or
   ``ya_cargado`` when the fact already holds that sale, or null.
4. :func:`fact_keys` resolves accepted records to the five surrogate keys in
   the star extended by the deltas; :func:`fact_increment` numbers the new
   fact rows and stores revenue.

Matching uses plain-string keys (:func:`taquilla.functions.match_key`), so
every join is an ordinary equi-join that can broadcast or shuffle by hash.

Records of several drops may be loaded at once as if each drop came after the
one before: a column ``orden`` then holds the place of each record's drop. New
members and fact rows keep the place of the drop that brings them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taquilla.functions.parse import DECIMAL_RE, normalize_room_type, to_date_ts, to_whole
from taquilla.functions.text import clean_text, match_key
from taquilla.operators.joins import attach_one_row
from taquilla.schema import ROOM_TYPE_IDS, STAGED_TEXT, TEXT_LENGTH, WIDE_COLUMNS
from taquilla.session import ensure_checkpoint_dir, saved, spread
from taquilla.sources.star import Star

MAX_TICKETS = 2147483647
MAX_DURATION = 600
MAX_CAPACITY = 1000
ROOM_TITLE_LENGTH = TEXT_LENGTH["dim_sala"]["titulo"]

# Reasons a sales record does not become a fact row, in the order checked.
REASONS = (
    "registro_vacio",
    "boletos_invalidos",
    "precio_invalido",
    "pelicula_invalida",
    "sala_invalida",
    "fecha_invalida",
    "tipo_invalido",
    "sin_teatro",
    "ya_cargado",
)
FACT_MATCH = ("id_pelicula", "id_teatro", "id_fecha", "id_tipo_sala", "id_sala", "boletos_vendidos", "precio_boleto")


# ------------------------------------------------------------ preparation


def _numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def _dated(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))


def _declared() -> Column:
    """The revenue that the file itself gives, in cents, where it is a number."""
    c = F.col("ingreso_total_cop")
    return F.round(F.when(c.cast("string").rlike(DECIMAL_RE), c.try_cast("decimal(38,10)")), 2)


def prepare_sales(raw: DataFrame) -> DataFrame:
    """Clean and type wide sales records once, with match keys and guards.

    Accepts the raw text layout or an already typed staging table: numeric
    and date columns are tested as numbers and dates, text with patterns.
    Keeps ``id_entrega``, ``archivo`` and ``orden`` when present. Adds boolean guards
    (``_film_ok``, ``_room_ok``, ``_date_ok``, ``_tickets_ok``, ...) and the
    match keys ``_k_*``.
    """
    keep = [
        F.col("id_entrega").cast("bigint").alias("id_entrega") if "id_entrega" in raw.columns else F.lit(None).cast("bigint").alias("id_entrega"),
        F.col("archivo") if "archivo" in raw.columns
        else F.col("etl_archivo_fuente").alias("archivo") if "etl_archivo_fuente" in raw.columns
        else F.lit(None).cast("string").alias("archivo"),
    ]

    places = _place(raw)
    raw = spread(raw)
    typed = {c for c in WIDE_COLUMNS if _numeric(raw, c) or _dated(raw, c)}
    # First projection: every text value cleaned once.
    texts = [t for t in STAGED_TEXT.values() if t in raw.columns]
    src = raw.select(*keep, *places, *[F.col(c) if c in typed else clean_text(c).alias(c) for c in WIDE_COLUMNS], *texts)
    # Tickets and price are judged by their text, which a staging table keeps beside the numbers.
    staged_text = {c: t if t in texts else None if _numeric(raw, c) else c for c, t in STAGED_TEXT.items()}

    def text(c: str) -> Column:
        return F.col(c).cast("string") if c in typed else F.col(c)

    def whole(c: str) -> Column:
        if _numeric(raw, c):
            v = F.col(c)
            return F.when(v == F.floor(v), v.cast("decimal(38,0)")).cast("bigint")
        return to_whole(F.col(c))

    def day(c: str) -> Column:
        if _dated(raw, c):
            return F.to_date(F.col(c))
        return F.to_date(to_date_ts(F.col(c)))

    if staged_text["boletos_vendidos"] is None:
        v = F.col("boletos_vendidos")
        tickets = F.when(v == F.floor(v), v.cast("decimal(38,0)"))
    else:
        t = F.col(staged_text["boletos_vendidos"])
        tickets = F.when(t.rlike(r"^[0-9]+(\.0)?\z"), F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("decimal(38,0)"))
    if staged_text["precio_boleto_cop"] is None:
        price = F.round(F.col("precio_boleto_cop").try_cast("decimal(38,10)"), 2)
    else:
        t = F.col(staged_text["precio_boleto_cop"])
        price = F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.round(t.try_cast("decimal(38,10)"), 2))

    # Second projection: typed values read from the cleaned text.
    df = src.select(
        "id_entrega", "archivo", *places,
        text("id_fact").alias("id_fact"),
        F.col("titulo_pelicula").alias("titulo"),
        "genero",
        "clasificacion",
        whole("duracion_minutos").alias("duracion"),
        day("fecha_estreno_pelicula").alias("fecha_estreno"),
        "nombre_teatro",
        "ciudad",
        "zona",
        whole("numero_sala").alias("numero_sala"),
        whole("capacidad_sala").alias("capacidad"),
        normalize_room_type("tipo_sala").alias("tipo"),
        day("fecha_funcion").alias("fecha"),
        "dia_semana",
        tickets.alias("_tickets"),
        price.alias("_price"),
        _declared().alias("ingreso_declarado"),
        F.array_compact(F.array(*[text(c) for c in WIDE_COLUMNS])).alias("_vals"),
    )
    df = df.withColumns({
        "_k_titulo": match_key("titulo"),
        "_k_genero": match_key("genero"),
        "_k_clasificacion": match_key("clasificacion"),
        "_k_teatro": match_key("nombre_teatro"),
        "_k_ciudad": match_key("ciudad"),
    })
    film_ok = (
        F.col("titulo").isNotNull() & F.col("genero").isNotNull() & F.col("clasificacion").isNotNull()
        & F.col("duracion").between(1, MAX_DURATION) & F.col("fecha_estreno").isNotNull()
    )
    room_ok = (
        F.col("titulo").isNotNull() & (F.col("numero_sala") > 0) & (F.col("numero_sala") <= MAX_TICKETS)
        & F.col("capacidad").between(1, MAX_CAPACITY)
    )
    theatre_ok = (
        F.col("nombre_teatro").isNotNull() & F.col("ciudad").isNotNull() & F.col("zona").isNotNull()
    )
    return df.withColumns({
        "_empty": F.size("_vals") == 0,
        "_tickets_ok": F.coalesce(F.col("_tickets").between(1, MAX_TICKETS), F.lit(False)),
        "_price_ok": F.coalesce((F.col("_price") > 0) & (F.col("_price") < F.lit(10**8)), F.lit(False)),
        "_film_ok": F.coalesce(film_ok, F.lit(False)),
        "_room_ok": F.coalesce(room_ok, F.lit(False)),
        "_room_title_ok": F.coalesce(F.char_length("titulo") <= ROOM_TITLE_LENGTH, F.lit(False)),
        "_date_ok": F.col("fecha").isNotNull(),
        "_type_ok": F.col("tipo").isNotNull(),
        "_theatre_ok": F.coalesce(theatre_ok, F.lit(False)),
    }).drop("_vals")


# ------------------------------------------------------------ drops in order


def _place(df: DataFrame) -> list[str]:
    """The column that holds the place of a row's drop, if there is one."""
    return ["orden"] if "orden" in df.columns else []


def _first_place(df: DataFrame) -> list[Column]:
    return [F.min(c).alias(c) for c in _place(df)]


def _smallest(df: DataFrame, column: str) -> Column:
    """The smallest value of a column among the records of a member's first drop."""
    c = F.col(column)
    first = F.min(F.struct(*_place(df), c.isNull().alias("missing"), c.alias("value")))
    return (first["value"] if _place(df) else F.min(c)).alias(column)


# ------------------------------------------------------------ surrogate keys


# Rows numbered by one task, on average.
ROWS_PER_BUCKET = 100_000


def number_rows(rows: DataFrame, order: list[str], start: Column, key: str) -> DataFrame:
    """Give ``rows`` distinct consecutive ids after ``start`` (a one-row ``_max``).

    Rows are spread over hash buckets of their ``order`` columns; each
    bucket numbers its rows in ``order`` after a running offset computed
    from the small table of bucket sizes. Buckets grow in number with the rows, and a recomputation gives the same ids.
    """
    rows = saved(rows, "numbering")
    buckets = rows.count() // ROWS_PER_BUCKET + 1
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_bucket").orderBy(*order)
    numbered = rows.join(F.broadcast(offsets), "_bucket").withColumn(
        key, (start + F.col("_off") + F.row_number().over(w)).cast("bigint")
    )
    return numbered.drop("_bucket", "_off")


def number_new(members: DataFrame, key: str, current_max: Column, order: list[str]) -> DataFrame:
    """Give new dimension members ids above the stored maximum."""
    return number_rows(members, order, current_max, key)


def _max_id(dim: DataFrame, key: str) -> DataFrame:
    return dim.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("_max"))


def _with_max(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Attach the stored maximum id as ``_max``."""
    return attach_one_row(df, _max_id(dim, key))


# ------------------------------------------------------------ dimension deltas


def room_type_delta(sales: DataFrame, dim_tipo_sala: DataFrame) -> DataFrame:
    """Valid room types seen in the records that the dimension lacks."""
    ids = F.create_map(*[x for t, i in ROOM_TYPE_IDS.items() for x in (F.lit(t), F.lit(i))])
    seen = sales.where(F.col("tipo").isNotNull()).groupBy("tipo").agg(F.count(F.lit(1)).alias("_n"), *_first_place(sales)).drop("_n")
    new = seen.join(F.broadcast(dim_tipo_sala.select("tipo")), "tipo", "left_anti")
    return new.select(ids[F.col("tipo")].cast("bigint").alias("id_tipo_sala"), "tipo", *_place(sales))


def date_delta(sales: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """Showing dates the calendar lacks, with parts and weekday label.

    The label is the smallest non-null label among the date's records, or
    the English day name when none is given.
    """
    dates = sales.where(F.col("fecha").isNotNull()).groupBy("fecha").agg(_smallest(sales, "dia_semana").alias("_label"), *_first_place(sales))
    new = dates.join(F.broadcast(dim_fecha.select("fecha")), "fecha", "left_anti")
    return new.select(
        (F.year("fecha") * 10000 + F.month("fecha") * 100 + F.dayofmonth("fecha")).cast("bigint").alias("id_fecha"),
        "fecha",
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes"),
        F.dayofmonth("fecha").alias("dia"),
        F.coalesce("_label", F.date_format("fecha", "EEEE")).alias("dia_semana"),
        *_place(sales),
    )


def film_keys(dim_pelicula: DataFrame) -> DataFrame:
    """Stored films by match key (lowest id when spellings collide)."""
    return dim_pelicula.groupBy(
        match_key("titulo").alias("_k_titulo"),
        match_key("genero").alias("_k_genero"),
        match_key("clasificacion").alias("_k_clasificacion"),
        F.col("duracion").cast("bigint").alias("duracion"),
        F.col("fecha_estreno"),
    ).agg(F.min("id_pelicula").alias("id_pelicula"))


FILM_MATCH = ["_k_titulo", "_k_genero", "_k_clasificacion", "duracion", "fecha_estreno"]
THEATRE_MATCH = ["_k_teatro", "_k_ciudad"]
ROOM_MATCH = ["_k_titulo", "numero_sala", "capacidad"]


def film_delta(sales: DataFrame, dim_pelicula: DataFrame) -> DataFrame:
    """New five-attribute films among records passing the film guard."""
    members = sales.where("_film_ok").groupBy(*FILM_MATCH).agg(
        _smallest(sales, "titulo"), _smallest(sales, "genero"), _smallest(sales, "clasificacion"), *_first_place(sales),
    )
    new = members.join(film_keys(dim_pelicula).select(*FILM_MATCH), FILM_MATCH, "left_anti")
    new = _with_max(new, dim_pelicula, "id_pelicula")
    new = number_new(new, "id_pelicula", F.col("_max"), FILM_MATCH)
    return new.select(
        "id_pelicula", "titulo", "genero", "clasificacion",
        F.col("duracion").cast("int").alias("duracion"), "fecha_estreno", *_place(sales),
    )


def theatre_keys(dim_teatro: DataFrame) -> DataFrame:
    return dim_teatro.groupBy(
        match_key("nombre_teatro").alias("_k_teatro"), match_key("ciudad").alias("_k_ciudad")
    ).agg(F.min("id_teatro").alias("id_teatro"), *[F.min(c).alias("_since") for c in _place(dim_teatro)])


def theatre_delta(sales: DataFrame, dim_teatro: DataFrame) -> DataFrame:
    """New (name, city) theatres among records with name, city and zone."""
    members = sales.where("_theatre_ok").groupBy(*THEATRE_MATCH).agg(
        _smallest(sales, "nombre_teatro"), _smallest(sales, "ciudad"), _smallest(sales, "zona"), *_first_place(sales),
    )
    new = members.join(theatre_keys(dim_teatro).select(*THEATRE_MATCH), THEATRE_MATCH, "left_anti")
    new = _with_max(new, dim_teatro, "id_teatro")
    new = number_new(new, "id_teatro", F.col("_max"), THEATRE_MATCH)
    return new.select("id_teatro", "nombre_teatro", "ciudad", "zona", *_place(sales))


def room_keys(dim_sala: DataFrame) -> DataFrame:
    return dim_sala.groupBy(
        match_key("titulo").alias("_k_titulo"),
        F.col("numero_sala").cast("bigint").alias("numero_sala"),
        F.col("capacidad").cast("bigint").alias("capacidad"),
    ).agg(F.min("id_sala").alias("id_sala"), *[F.min(c).alias("_since") for c in _place(dim_sala)])


def room_candidates(sales: DataFrame, dim_sala: DataFrame) -> DataFrame:
    """New (title, number, capacity) rooms of each drop."""
    members = sales.where("_room_ok").groupBy(*ROOM_MATCH, *_place(sales)).agg(F.min("titulo").alias("titulo"))
    return members.join(room_keys(dim_sala).select(*ROOM_MATCH), ROOM_MATCH, "left_anti")


def room_delta(sales: DataFrame, dim_sala: DataFrame) -> DataFrame:
    """New rooms whose title fits the room table (100 characters)."""
    new = room_candidates(sales, dim_sala).where(F.char_length("titulo") <= ROOM_TITLE_LENGTH)
    if _place(sales):
        new = new.groupBy(*ROOM_MATCH).agg(_smallest(new, "titulo"), *_first_place(new))
    new = _with_max(new, dim_sala, "id_sala")
    new = number_new(new, "id_sala", F.col("_max"), ROOM_MATCH)
    return new.select(
        "id_sala", "titulo", F.col("numero_sala").cast("int").alias("numero_sala"),
        F.col("capacidad").cast("int").alias("capacidad"), *_place(sales),
    )


def room_quarantine(sales: DataFrame, dim_sala: DataFrame) -> DataFrame:
    """Rooms not added because their title is longer than the room table allows."""
    return room_candidates(sales, dim_sala).where(F.char_length("titulo") > ROOM_TITLE_LENGTH).select(
        "titulo", "numero_sala", "capacidad", F.lit(f"largo:titulo>{ROOM_TITLE_LENGTH}").alias("motivo")
    )


@dataclass(frozen=True)
class Deltas:
    """New members of each dimension for one batch."""

    dim_tipo_sala: DataFrame
    dim_fecha: DataFrame
    dim_pelicula: DataFrame
    dim_teatro: DataFrame
    dim_sala: DataFrame

    def items(self):
        return [(n, getattr(self, n)) for n in ("dim_tipo_sala", "dim_fecha", "dim_pelicula", "dim_teatro", "dim_sala")]


def deltas(sales: DataFrame, star: Star) -> Deltas:
    return Deltas(
        dim_tipo_sala=room_type_delta(sales, star.dim_tipo_sala),
        dim_fecha=date_delta(sales, star.dim_fecha),
        dim_pelicula=film_delta(sales, star.dim_pelicula),
        dim_teatro=theatre_delta(sales, star.dim_teatro),
        dim_sala=room_delta(sales, star.dim_sala),
    )


def extend(star: Star, d: Deltas) -> Star:
    """The star as it would be after appending the deltas (ids and keys only)."""
    def add(base: DataFrame, new: DataFrame) -> DataFrame:
        # stored members were there before the first drop
        return base.withColumns({c: F.lit(-1) for c in _place(new)}).select(*new.columns).unionByName(new)

    return star.with_tables(
        dim_tipo_sala=add(star.dim_tipo_sala, d.dim_tipo_sala),
        dim_fecha=add(star.dim_fecha, d.dim_fecha),
        dim_pelicula=add(star.dim_pelicula, d.dim_pelicula),
        dim_teatro=add(star.dim_teatro, d.dim_teatro),
        dim_sala=add(star.dim_sala, d.dim_sala),
    )


# ------------------------------------------------------------ fact rows


def resolve_keys(sales: DataFrame, star: Star) -> DataFrame:
    """Attach the five surrogate keys by natural key (inner joins).

    ``star`` should already hold the batch's new members. Records whose
    members are missing drop out; :func:`sale_outcomes` explains why.
    """
    df = sales
    df = df.join(film_keys(star.dim_pelicula), FILM_MATCH, "inner")
    df = df.join(theatre_keys(star.dim_teatro).drop("_since"), THEATRE_MATCH, "inner")
    df = df.join(star.dim_fecha.groupBy("fecha").agg(F.min("id_fecha").alias("id_fecha")), "fecha", "inner")
    df = df.join(F.broadcast(star.dim_tipo_sala.groupBy("tipo").agg(F.min("id_tipo_sala").alias("id_tipo_sala"))), "tipo", "inner")
    df = df.join(room_keys(star.dim_sala), ROOM_MATCH, "inner")
    if _place(sales):
        df = df.where(F.col("_since") <= F.col("orden")).drop("_since")
    return df.withColumns({
        "boletos_vendidos": F.col("_tickets").try_cast("int"),
        "precio_boleto": F.col("_price").try_cast("decimal(10,2)"),
    })


def loaded_sales(star: Star, candidates: DataFrame) -> DataFrame:
    """Distinct fact 7-tuples that also occur among ``candidates``.

    Only the dates between the candidates' first and last are read from the fact.
    """
    keys = candidates.select(*FACT_MATCH).distinct()
    first, last = candidates.agg(F.min("id_fecha"), F.max("id_fecha")).first()
    f = star.fact_between(first or 0, last or 0).select(
        *[F.col(c).cast("bigint") if c.startswith("id_") else F.col(c) for c in FACT_MATCH[:5]],
        F.col("boletos_vendidos").cast("int"), F.col("precio_boleto").cast("decimal(10,2)"),
    )
    return f.join(keys, list(FACT_MATCH), "left_semi").distinct()


def sale_outcomes(sales: DataFrame, star: Star, d: Deltas | None = None) -> DataFrame:
    """Every record with ``motivo``: its first failing reason, or null.

    Columns: the prepared record columns plus ``motivo`` and, for accepted
    and already-loaded records, the five ids, tickets and price.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    if d is None:
        d = Deltas(**{n: df.checkpoint() for n, df in deltas(sales, star).items()})
    ext = extend(star, d)
    several = bool(_place(sales))
    theatres = theatre_keys(ext.dim_teatro).withColumn("_has_theatre", F.lit(True)).drop("id_teatro")
    df = sales.join(theatres, THEATRE_MATCH, "left")
    if several:
        df = df.withColumn("_has_theatre", F.when(F.col("_since") <= F.col("orden"), True)).drop("_since")
    base_reason = (
        F.when(F.col("_empty"), F.lit("registro_vacio"))
        .when(~F.col("_tickets_ok"), F.lit("boletos_invalidos"))
        .when(~F.col("_price_ok"), F.lit("precio_invalido"))
        .when(~F.col("_film_ok"), F.lit("pelicula_invalida"))
        .when(~(F.col("_room_ok") & F.col("_room_title_ok")), F.lit("sala_invalida"))
        .when(~F.col("_date_ok"), F.lit("fecha_invalida"))
        .when(~F.col("_type_ok"), F.lit("tipo_invalido"))
        .when(F.col("_has_theatre").isNull(), F.lit("sin_teatro"))
    )
    df = df.withColumn("_reason", base_reason)
    ok = df.where(F.col("_reason").isNull())
    # Resolved once: it feeds both the already-loaded probe and the result.
    resolved = saved(resolve_keys(ok, ext), "resolved")
    loaded = loaded_sales(star, resolved).withColumn("_loaded", F.lit(True))
    again = F.col("_loaded")
    if several:
        again = again | (F.col("orden") > F.min("orden").over(Window.partitionBy(*FACT_MATCH)))
    resolved = resolved.join(loaded, list(FACT_MATCH), "left").withColumn(
        "motivo", F.when(again, F.lit("ya_cargado"))
    ).drop("_loaded", "_reason")
    rejected = df.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "motivo")
    return resolved.unionByName(rejected, allowMissingColumns=True)


def fact_increment(outcomes: DataFrame, fact: DataFrame, load_time: dt.datetime, last_id: int | None = None) -> DataFrame:
    """New fact rows: accepted records numbered above the stored ``id_fact``.

    Without ``last_id``, the highest stored id, the fact is searched for it.

    Numbering runs in hash buckets of the row content (see
    :func:`number_rows`), so a hot date or theatre does not land in one task;
    identical sales share a bucket, which is harmless as they are
    interchangeable.
    """
    rows = outcomes.where(F.col("motivo").isNull()).select(
        *FACT_MATCH,
        F.coalesce(F.col("id_entrega").cast("string"), F.lit("")).alias("_src"),
        F.coalesce(F.col("id_fact"), F.lit("")).alias("_src_id"), *_place(outcomes),
    )
    order = [*FACT_MATCH, "_src", "_src_id"]
    rows = attach_one_row(rows, _max_id(fact, "id_fact")) if last_id is None else rows.withColumn("_max", F.lit(last_id))
    numbered = number_rows(rows, order, F.col("_max"), "id_fact")
    return numbered.select(
        "id_fact", *FACT_MATCH[:5], "boletos_vendidos", "precio_boleto",
        (F.col("boletos_vendidos") * F.col("precio_boleto")).try_cast("decimal(12,2)").alias("ingreso_total"),
        F.lit(load_time).cast("timestamp_ntz").alias("fecha_carga"), *_place(outcomes),
    )

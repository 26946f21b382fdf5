"""The star sync: new dimension members and fact rows from wide sales records.

:func:`sync` loads a batch into a :class:`~taquilla.plans.store.StarStore`,
all or nothing:

1. prepare the records once and write them to the load's own folder;
2. compute the five dimension deltas and write them there, stamped, then the
   record outcomes and the fact increment;
3. validate every pending row against the star's rules; on any violation
   raise before the star is touched;
4. commit the written tables and the accounting with one log row.

A stop before 4 changes nothing. A rerun after success adds nothing, because
every sale is then ``ya_cargado``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taquilla.operators import warehouse as W
from taquilla.operators.integrity import row_violations, violation_list
from taquilla.operators.kpis import kpis
from taquilla.plans.reports import occupancy_city_year_columns
from taquilla.plans.rules_sql import WS_SQL, clean_sql, date_sql, key_sql, whole_sql
from taquilla.plans.staging import append, load_time, stage_wide, stage_wide_sales_into, staging_columns
from taquilla.plans.store import OUTCOMES, STAGING, StarStore, by_drop
from taquilla.schema import DIMENSIONS, FACT, STAR_SCHEMAS, STAR_TABLES
from taquilla.session import ensure_checkpoint_dir, new_run_dir, run_together, subfolders
from taquilla.sources.star import Star, read_star, read_table


class ConstraintViolation(RuntimeError):
    """Raised before any write when pending rows break the star's rules."""


@dataclass(frozen=True)
class SyncResult:
    inserted: dict[str, int]
    outcomes: DataFrame  # id_entrega, archivo, id_fact, motivo


# Drops whose rows are prepared together.
DROPS_AT_ONCE = 1000
AUDITED = ("dim_pelicula", "dim_teatro", "dim_sala")


def _stamp(df: DataFrame, table: str, when: dt.datetime, user: Column) -> DataFrame:
    if table not in AUDITED:
        return df
    return df.withColumns({
        "fecha_creacion": F.lit(when).cast("timestamp_ntz"),
        "usuario_creacion": user,
        "fecha_modificacion": F.lit(None).cast("timestamp_ntz"),
        "usuario_modificacion": F.lit(None).cast("string"),
    })


def write_pending(df: DataFrame, path: str, table: str) -> tuple[int, int, int | None]:
    """Write pending rows of ``table``; return (rows, rule violations, highest id).

    The numbers are observed while the rows are written, so validation
    costs no extra pass. Long texts are kept as they are; the row audit of a
    stored star reports them. Fact rows are kept by year of showing.
    """
    obs = Observation(f"pending_{table}")
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAR_SCHEMAS[table].fields], *[c for c in df.columns if c == "orden"])
    checked = typed.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.size(F.filter(violation_list(typed, table), lambda v: ~v.startswith("largo:")))), F.lit(0)).alias("bad"),
        F.max(STAR_SCHEMAS[table].fields[0].name).alias("last"),
    )
    if table == FACT:
        by_drop(checked.withColumn("anio", (F.col("id_fecha") / 10000).cast("int")), "anio").parquet(path)
    else:
        by_drop(checked).parquet(path)
    return int(obs.get["rows"]), int(obs.get["bad"]), obs.get["last"]


def sync(
    store: StarStore,
    records: DataFrame,
    when: dt.datetime | None = None,
    user: str | None = None,
    stop_after_dimensions: bool = False,
    source: str | None = None,
    staged: str | None = None,
    drops: Sequence[str] = (),
) -> SyncResult:
    """Load wide sales ``records`` (raw text or typed staging) into ``store``.

    ``source`` names the drop in the store's accounting. ``staged`` is the
    folder, relative to the store, of staged records to commit with the load.

    With ``drops``, the names of several drops whose places are in the records' column ``orden``,
    the star becomes what syncing them one after another makes it: each has its own
    rows, accounting and commit.
    """
    spark = store.spark
    when = when or load_time()
    user_col = F.lit(user) if user else F.current_user()
    folder = store.new_folder()
    work = f"{store.root}/{folder}"
    star = store.star()

    W.prepare_sales(records).write.parquet(f"{work}/sales")
    sales = spark.read.parquet(f"{work}/sales")

    pending: dict[str, DataFrame] = {}
    sizes: dict[str, int] = {}
    broken: list[str] = []
    deltas = W.deltas(sales, star).items()

    def pending_job(name: str, delta: DataFrame):
        return lambda: write_pending(_stamp(delta, name, when, user_col), f"{work}/pending/{name}", name)

    results = run_together(
        *[pending_job(name, delta) for name, delta in deltas],
        lambda: W.room_quarantine(sales, star.dim_sala).write.parquet(f"{work}/quarantine_rooms"),
    )
    for (name, _), (rows, bad, _) in zip(deltas, results):
        sizes[name] = rows
        if bad:
            broken.append(name)
        place = ["orden"] if drops else []
        # without new members there are no folders of drops to read
        pending[name] = spark.read.parquet(f"{work}/pending/{name}") if rows or not drops else spark.createDataFrame([], _pending_schema(name))
    d = W.Deltas(**{n: pending[n].select(*W_COLUMNS[n], *place) for n in DIMENSIONS})

    judged = Observation("outcomes")
    already = F.coalesce(F.col("motivo") == "ya_cargado", F.lit(False))
    rejected = F.col("motivo").isNotNull() & ~already
    by_drop(W.sale_outcomes(sales, star, d).observe(
        judged, F.count_if(already).alias("already"), F.count_if(rejected).alias("rejected")
    )).parquet(f"{work}/{OUTCOMES}")
    outcomes = spark.read.parquet(f"{work}/{OUTCOMES}")
    increment = W.fact_increment(outcomes, star.fact, when, store.last_fact_id())
    sizes[FACT], bad, last = write_pending(increment, f"{work}/pending/{FACT}", FACT)
    if bad:
        broken.append(FACT)
    if broken:
        sample = row_violations(spark.read.parquet(f"{work}/pending/{broken[0]}"), broken[0]).limit(5).collect()
        raise ConstraintViolation(f"pending rows break star rules, nothing written: {[tuple(r) for r in sample]}")

    if stop_after_dimensions:
        sizes[FACT], last = 0, None
    tables = {t: f"{folder}/pending/{t}" for t, rows in sizes.items() if rows}
    if drops:
        counts = {r.orden: r for r in outcomes.groupBy("orden").agg(
            F.count_if(F.col("motivo").isNull()).alias("new"), F.count_if(already).alias("already"), F.count_if(rejected).alias("rejected")
        ).collect()}
        loads = [
            {"origen": name, "ultimo_id_fact": last, "insertadas": c.new if c else 0, "ya_cargadas": c.already if c else 0, "rechazadas": c.rejected if c else 0}
            for name, c in zip(drops, map(counts.get, range(len(drops))))
        ]
        store.commit_in_order(tables | {OUTCOMES: f"{folder}/{OUTCOMES}"} | ({STAGING: staged} if staged else {}), loads)
    elif stop_after_dimensions:
        store.commit(tables)
    else:
        store.commit(
            tables | {OUTCOMES: f"{folder}/{OUTCOMES}"} | ({STAGING: staged} if staged else {}), ultimo_id_fact=last, origen=source,
            insertadas=sizes[FACT], ya_cargadas=int(judged.get["already"]), rechazadas=int(judged.get["rejected"]),
        )
    return SyncResult(sizes, outcomes.select("id_entrega", "archivo", "id_fact", "motivo"))


def load_drop(store: StarStore, records: DataFrame, source: str, when: dt.datetime | None = None) -> tuple[int, SyncResult]:
    """Stage one drop's raw ``records`` and sync them, in one commit; return rows staged and the sync's result."""
    when = when or load_time()
    folder = f"{store.new_folder()}/{STAGING}"
    rows = append(staging_columns(stage_wide(records, when)), f"{store.root}/{folder}")
    return rows, sync(store, store.spark.read.parquet(f"{store.root}/{folder}"), when, source=source, staged=folder)


def load_drops(store: StarStore, records: DataFrame, drops: Sequence[str], when: dt.datetime | None = None) -> list[tuple[int, int]]:
    """Stage and sync several drops as :func:`load_drop` does one after another; return rows staged and fact rows added of each.

    The place of each record's drop in ``drops`` is in the column ``orden``.
    """
    when = when or load_time()
    folder = f"{store.new_folder()}/{STAGING}"
    typed = stage_wide(records, when, also=["orden"])
    by_drop(typed.select("orden", *staging_columns(typed).columns)).parquet(f"{store.root}/{folder}")
    if not any(name.startswith("orden=") for name in subfolders(store.spark, f"{store.root}/{folder}")):
        return [(rows, result.inserted[FACT]) for rows, result in (load_drop(store, records.drop("orden"), name, when) for name in drops)]
    staged = store.spark.read.parquet(f"{store.root}/{folder}")
    rows = {r.orden: r["count"] for r in staged.groupBy("orden").count().collect()}
    sync(store, staged, when, staged=folder, drops=drops)
    return [(rows.get(i, 0), load.insertadas) for i, load in enumerate(store.commits[-len(drops):])]


def _pending_schema(table: str) -> T.StructType:
    return T.StructType([*STAR_SCHEMAS[table].fields, T.StructField("orden", T.IntegerType())])


W_COLUMNS = {
    "dim_tipo_sala": ["id_tipo_sala", "tipo"],
    "dim_fecha": ["id_fecha", "fecha", "anio", "mes", "dia", "dia_semana"],
    "dim_pelicula": ["id_pelicula", "titulo", "genero", "clasificacion", "duracion", "fecha_estreno"],
    "dim_teatro": ["id_teatro", "nombre_teatro", "ciudad", "zona"],
    "dim_sala": ["id_sala", "titulo", "numero_sala", "capacidad"],
}


# ------------------------------------------------------------ jobs over a folder


def _sales_and_star(spark: SparkSession, folder: str) -> tuple[DataFrame, Star]:
    """Prepared wide records (checkpointed: they feed many joins) and the star."""
    ensure_checkpoint_dir(spark)
    sales = W.prepare_sales(read_table(spark, folder, "ventas_crudas")).checkpoint()
    return sales, read_star(spark, folder)


def dim_room_type_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Room types seen in the sales files that the dimension lacks."""
    sales, star = _sales_and_star(spark, folder)
    return W.room_type_delta(sales, star.dim_tipo_sala)


def dim_date_delta(spark: SparkSession, folder: str) -> DataFrame:
    """New showing dates for the calendar."""
    sales, star = _sales_and_star(spark, folder)
    return W.date_delta(sales, star.dim_fecha)


def dim_film_delta(spark: SparkSession, folder: str) -> DataFrame:
    """New five-attribute films."""
    sales, star = _sales_and_star(spark, folder)
    return W.film_delta(sales, star.dim_pelicula)


def dim_theatre_delta(spark: SparkSession, folder: str) -> DataFrame:
    """New (name, city) theatres."""
    sales, star = _sales_and_star(spark, folder)
    return W.theatre_delta(sales, star.dim_teatro)


def dim_room_delta(spark: SparkSession, folder: str) -> DataFrame:
    """New rooms; rooms with over-long titles are written to a quarantine table."""
    sales, star = _sales_and_star(spark, folder)
    W.room_quarantine(sales, star.dim_sala).write.parquet(f"{new_run_dir(spark, 'rooms')}/quarantine_rooms")
    return W.room_delta(sales, star.dim_sala)


def sale_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every wide record's outcome; rejected records go to a quarantine table."""
    sales, star = _sales_and_star(spark, folder)
    run = new_run_dir(spark, "outcomes")
    W.sale_outcomes(sales, star).write.parquet(f"{run}/outcomes")
    out = spark.read.parquet(f"{run}/outcomes").select("id_entrega", "archivo", "id_fact", "motivo")
    out.where(F.col("motivo").isNotNull() & (F.col("motivo") != "ya_cargado")).write.parquet(f"{run}/quarantine")
    return out


def fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys of each accepted or already-loaded record."""
    sales, star = _sales_and_star(spark, folder)
    out = W.sale_outcomes(sales, star)
    return out.where(F.col("motivo").isNull() | (F.col("motivo") == "ya_cargado")).select(*W.FACT_MATCH)


def fact_increment(spark: SparkSession, folder: str) -> DataFrame:
    """New fact rows of one sync over all wide records (not written)."""
    sales, star = _sales_and_star(spark, folder)
    return W.fact_increment(W.sale_outcomes(sales, star), star.fact, load_time())


def _staged_store(spark: SparkSession, folder: str, name: str) -> tuple[StarStore, DataFrame]:
    run = new_run_dir(spark, name)
    staged = stage_wide_sales_into(spark, read_table(spark, folder, "ventas_crudas"), run)
    store = StarStore.open(spark, f"{run}/star", base=folder)
    return store, spark.read.parquet(staged["staging"])


def sync_star(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the wide records and sync them into a copy-on-append star.

    Returns rows inserted per table.
    """
    store, staged = _staged_store(spark, folder, "sync")
    result = sync(store, staged)
    return spark.createDataFrame(list(result.inserted.items()), "tabla string, filas_insertadas bigint")


def sync_star_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """A sync stopped after its dimension writes, then completed, then rerun."""
    store, staged = _staged_store(spark, folder, "rerun")
    first = sync(store, staged, stop_after_dimensions=True)
    second = sync(store, staged)
    third = sync(store, staged)
    def dims(r: SyncResult) -> int:
        return sum(r.inserted[d] for d in DIMENSIONS)

    row = (first.inserted[FACT], second.inserted[FACT], third.inserted[FACT], dims(second), dims(third))
    return spark.createDataFrame(
        [row], "filas_fact_1 bigint, filas_fact_2 bigint, filas_fact_3 bigint, filas_dim_2 bigint, filas_dim_3 bigint"
    )


def occupancy_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """City-year occupancy over the star after syncing all wide records."""
    store = StarStore.open(spark, f"{new_run_dir(spark, 'after-load')}/star", base=folder)
    sync(store, read_table(spark, folder, "ventas_crudas"))
    df = kpis(
        store.star(),
        ["tickets", "seats", "occupancy_pct", "occupancy_status", "occupancy_color", "occupancy_attainment_pct"],
        by=["ciudad", "anio"],
    )
    return occupancy_city_year_columns(df)


def drops_in_arrival_order(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the wide drops, by arrival time then id (only ids reach the driver)."""
    arrivals = read_table(spark, folder, "entregas").select("id_entrega", "modificado")
    present = read_table(spark, folder, "ventas_crudas").select("id_entrega").distinct()
    ordered = arrivals.join(present, "id_entrega").orderBy("modificado", "id_entrega")
    return [r[0] for r in ordered.select("id_entrega").collect()]


def replay_drops(store: StarStore, records: DataFrame, drops: list[int]) -> None:
    """Sync each drop alone, in order, against the star the earlier ones left.

    Drops the store has loaded are skipped, so a stopped replay resumes at
    the first drop not yet synced. Up to :data:`DROPS_AT_ONCE` drops are prepared together, then committed one by one.
    """
    loaded = store.sources()
    waiting = [d for d in drops if str(d) not in loaded]
    for start in range(0, len(waiting), DROPS_AT_ONCE):
        some = waiting[start : start + DROPS_AT_ONCE]
        places = store.spark.createDataFrame(list(zip(some, range(len(some)))), "id_entrega bigint, orden int")
        try:
            sync(store, records.join(F.broadcast(places), "id_entrega"), drops=[str(d) for d in some])
        except ConstraintViolation:
            # the drops before the faulty one are loaded
            for d in some:
                sync(store, records.where(F.col("id_entrega") == d), source=str(d))


def drop_accounting(store: StarStore) -> DataFrame:
    """The accounting of drops that are named by their arrival id."""
    return store.accounting().withColumn("origen", F.col("origen").cast("bigint")).withColumnRenamed("origen", "id_entrega")


def replay_drops_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per-drop accounting of loading the wide drops one at a time."""
    store = StarStore.open(spark, f"{new_run_dir(spark, 'replay')}/star", base=folder)
    replay_drops(store, read_table(spark, folder, "ventas_crudas"), drops_in_arrival_order(spark, folder))
    return drop_accounting(store)


def create_star(spark: SparkSession, folder: str) -> DataFrame:
    """Create the six empty star tables; list their columns and nullability.

    The given star's tables are read only to confirm that the created
    schemas have the same names, order and types.
    """
    store = StarStore.create(spark, f"{new_run_dir(spark, 'create')}/star")
    rows = []
    for t in STAR_TABLES:
        given = [(f.name, f.dataType.simpleString()) for f in read_table(spark, folder, t).schema.fields]
        created = store.read(t)
        declared = STAR_SCHEMAS[t]
        if given != [(f.name, f.dataType.simpleString()) for f in declared.fields]:
            raise ValueError(f"{t}: given schema {given} differs from the declared one")
        if created.limit(1).count():
            raise ValueError(f"{t}: created table is not empty")
        rows += [(t, i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(declared.fields)]
    return spark.createDataFrame(rows, "tabla string, posicion int, columna string, tipo string, nulo boolean")


# ------------------------------------------------------------ reference SQL
# Plain SQL over the raw and star tables (views under their names) stating
# what the dimension-delta jobs return, new ids left out. The cleaning and
# matching rules are spelled out again in SQL so the tests compare two
# independent formulations.

DIM_ROOM_TYPE_DELTA_SQL = f"""
WITH t AS (SELECT DISTINCT upper(trim(tipo_sala, {WS_SQL})) AS tipo FROM ventas_crudas)
SELECT (CASE tipo WHEN '2D' THEN 1 WHEN '3D' THEN 2 WHEN 'VIP' THEN 3 ELSE 4 END)::BIGINT AS id_tipo_sala, tipo
FROM t WHERE tipo IN ('2D', '3D', 'VIP', 'XD') AND tipo NOT IN (SELECT tipo FROM dim_tipo_sala)
"""

DIM_DATE_DELTA_SQL = f"""
WITH r AS (SELECT {date_sql("fecha_funcion")} AS fecha, {clean_sql("dia_semana")} AS dia FROM ventas_crudas),
g AS (SELECT fecha, min(dia) AS dia FROM r WHERE fecha IS NOT NULL GROUP BY 1)
SELECT (year(fecha) * 10000 + month(fecha) * 100 + day(fecha))::BIGINT AS id_fecha, fecha, year(fecha)::INT AS anio,
  month(fecha)::INT AS mes, day(fecha)::INT AS dia, COALESCE(dia, dayname(fecha)) AS dia_semana
FROM g WHERE fecha NOT IN (SELECT fecha FROM dim_fecha)
"""

DIM_THEATRE_DELTA_SQL = f"""
WITH r AS (
  SELECT {clean_sql("nombre_teatro")} AS n, {clean_sql("ciudad")} AS c, {clean_sql("zona")} AS z FROM ventas_crudas),
g AS (
  SELECT {key_sql("n")} AS kn, {key_sql("c")} AS kc, min(n) AS nombre_teatro, min(c) AS ciudad, min(z) AS zona
  FROM r WHERE n IS NOT NULL AND c IS NOT NULL AND z IS NOT NULL GROUP BY 1, 2),
e AS (SELECT DISTINCT {key_sql("nombre_teatro")} AS kn, {key_sql("ciudad")} AS kc FROM dim_teatro)
SELECT nombre_teatro, ciudad, zona FROM g ANTI JOIN e USING (kn, kc)
"""

DIM_FILM_DELTA_SQL = f"""
WITH r AS (
  SELECT {clean_sql("titulo_pelicula")} AS t, {clean_sql("genero")} AS g, {clean_sql("clasificacion")} AS c,
    {whole_sql("duracion_minutos")} AS d, {date_sql("fecha_estreno_pelicula")} AS e
  FROM ventas_crudas),
q AS (SELECT * FROM r WHERE t IS NOT NULL AND g IS NOT NULL AND c IS NOT NULL AND d BETWEEN 1 AND 600 AND e IS NOT NULL),
k AS (
  SELECT {key_sql("t")} AS kt, {key_sql("g")} AS kg, {key_sql("c")} AS kc, d, e,
    min(t) AS titulo, min(g) AS genero, min(c) AS clasificacion FROM q GROUP BY 1, 2, 3, 4, 5),
x AS (
  SELECT DISTINCT {key_sql("titulo")} AS kt, {key_sql("genero")} AS kg, {key_sql("clasificacion")} AS kc,
    duracion::BIGINT AS d, fecha_estreno AS e FROM dim_pelicula)
SELECT titulo, genero, clasificacion, d::INT AS duracion, e AS fecha_estreno FROM k ANTI JOIN x USING (kt, kg, kc, d, e)
"""

DIM_ROOM_DELTA_SQL = f"""
WITH r AS (
  SELECT {clean_sql("titulo_pelicula")} AS t, {whole_sql("numero_sala")} AS n, {whole_sql("capacidad_sala")} AS c
  FROM ventas_crudas),
k AS (
  SELECT {key_sql("t")} AS kt, n, c, min(t) AS titulo FROM r
  WHERE t IS NOT NULL AND n > 0 AND c BETWEEN 1 AND 1000 GROUP BY 1, 2, 3),
x AS (SELECT DISTINCT {key_sql("titulo")} AS kt, numero_sala::BIGINT AS n, capacidad::BIGINT AS c FROM dim_sala)
SELECT titulo, n::INT AS numero_sala, c::INT AS capacidad FROM k ANTI JOIN x USING (kt, n, c)
WHERE length(titulo) <= 100
"""

"""The forty report measures, computed at any grouping and filter set.

A measure is an aggregate evaluated for each group of ``by`` under
``filters``. ``kpis(star, measures, by, filters)`` joins only the dimensions
the request needs (size-checked broadcasts), aggregates the additive bases
once with map-side partial aggregation, and derives ratios, labels, ranks and
top members on that small result.

Three measure families change the filters they see:

* prior-year measures shift each day's totals one year forward, drop those
  past the calendar end, and only then apply date filters and grouping;
* rankings lift the filter on the ranked column (titles or cities are ranked
  among all members, then the filter is applied);
* premium and standard revenue replace any room-type filter or grouping.

``filters`` maps an attribute to a value, a list of values, or a function
from the attribute's Column to a boolean Column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taquilla.operators.joins import MAX_BROADCAST_BYTES, attach_one_row, fits_broadcast, null_safe_join
from taquilla.schema import (
    AMBER,
    CITY_GROWTH_LABELS,
    CITY_GROWTH_TARGET,
    FILM_LABELS,
    FILM_TARGET,
    GREEN,
    GROWTH_LABELS,
    GROWTH_TARGET,
    OCCUPANCY_LABELS,
    OCCUPANCY_TARGET,
    OCCUPANCY_WARN,
    PREMIUM_LABELS,
    PREMIUM_TARGET,
    PREMIUM_TYPES,
    RED,
    SEAT_TARGET_SHARE,
    STANDARD_TYPES,
    WEEKDAY_LABELS,
    WEEKDAY_PEAK,
    WEEKDAY_WARN,
)
from taquilla.session import saved
from taquilla.sources.star import Star

Filters = Mapping[str, Any]

# Where each groupable attribute comes from.
ATTRIBUTES = {
    "titulo": "dim_pelicula",
    "genero": "dim_pelicula",
    "clasificacion": "dim_pelicula",
    "duracion": "dim_pelicula",
    "fecha_estreno": "dim_pelicula",
    "nombre_teatro": "dim_teatro",
    "ciudad": "dim_teatro",
    "zona": "dim_teatro",
    "numero_sala": "dim_sala",
    "capacidad": "dim_sala",
    "fecha": "dim_fecha",
    "anio": "dim_fecha",
    "mes": "dim_fecha",
    "dia": "dim_fecha",
    "dia_semana": "dim_fecha",
    "tipo": "dim_tipo_sala",
    "id_pelicula": "fact",
    "id_teatro": "fact",
    "id_sala": "fact",
    "id_fecha": "fact",
    "id_tipo_sala": "fact",
}
DIM_KEY = {
    "dim_pelicula": "id_pelicula",
    "dim_teatro": "id_teatro",
    "dim_sala": "id_sala",
    "dim_fecha": "id_fecha",
    "dim_tipo_sala": "id_tipo_sala",
}
DATE_ATTRIBUTES = ("fecha", "anio", "mes", "dia", "dia_semana", "id_fecha")
DAY_GRAIN = ("fecha", "dia", "dia_semana", "id_fecha")

# Measure keys, in report order.
MEASURES = (
    "tickets", "revenue", "showings", "seats",
    "occupancy_pct", "occupancy_status", "occupancy_color", "occupancy_attainment_pct",
    "revenue_per_showing", "revenue_prior_year", "revenue_growth_pct",
    "revenue_growth_status", "revenue_growth_color",
    "film_tickets", "film_seat_target", "film_occupancy_pct", "film_status", "film_rank",
    "weekday_avg_tickets", "weekday_occupancy_pct", "weekday_class", "weekday_color",
    "room_type_yield", "premium_revenue", "standard_revenue", "premium_share_pct",
    "premium_status", "premium_color",
    "city_tickets", "tickets_prior_year", "city_growth_pct", "city_growth_status",
    "city_growth_color", "city_rank",
    "mean_occupancy_pct", "summary_revenue", "summary_showings", "summary_tickets",
    "top_film", "top_city",
)
_NEEDS_SEATS = {
    "seats", "occupancy_pct", "occupancy_status", "occupancy_color", "occupancy_attainment_pct",
    "film_seat_target", "film_occupancy_pct", "film_status", "weekday_occupancy_pct",
    "weekday_class", "weekday_color", "mean_occupancy_pct",
}
_NEEDS_PRIOR = {
    "revenue_prior_year", "revenue_growth_pct", "revenue_growth_status", "revenue_growth_color",
    "tickets_prior_year", "city_growth_pct", "city_growth_status", "city_growth_color",
}
_NEEDS_PREMIUM = {"premium_revenue", "standard_revenue", "premium_share_pct", "premium_status", "premium_color"}
_NEEDS_LABELS = {"weekday_avg_tickets"}
_RANKS = {"film_rank": "titulo", "city_rank": "ciudad"}
_TOPS = {"top_film": "titulo", "top_city": "ciudad"}


# ---------------------------------------------------------------- helpers


def div0(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when ``den`` is null or zero."""
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(
        num.cast("double") / den.cast("double")
    )


def ratio_at_least(num: Column, den: Column, pct: float) -> Column:
    """Exact ``100 * num / den >= pct`` for a positive ``den``; else ``0 >= pct``."""
    return F.when(den.isNull() | (den == 0), F.lit(0 >= pct)).otherwise(
        num * F.lit(100) >= den * F.lit(pct)
    )


def traffic_light(ok: Column, warn: Column | None) -> Column:
    """Green when ``ok``, amber when ``warn``, red otherwise (no amber if None)."""
    c = F.when(ok, F.lit(GREEN))
    if warn is not None:
        c = c.when(warn, F.lit(AMBER))
    return c.otherwise(F.lit(RED))


def status(ok: Column, labels: tuple[str, str]) -> Column:
    return F.when(ok, F.lit(labels[0])).otherwise(F.lit(labels[1]))


def occupancy_columns(t: Column, k: Column, labels=OCCUPANCY_LABELS, target=OCCUPANCY_TARGET, warn=OCCUPANCY_WARN):
    """(percentage, status, colour) of tickets ``t`` over seats ``k``."""
    ok = ratio_at_least(t, k, target)
    return (
        div0(t * F.lit(100), k),
        status(ok, labels),
        traffic_light(ok, ratio_at_least(t, k, warn)),
    )


def growth_columns(cur: Column, prior: Column, target: float, labels: tuple[str, str]):
    """(percentage, status, colour) of ``cur`` against ``prior``.

    The percentage is 0 when the prior value is null or 0; a missing current
    value counts as 0, so a group with only prior sales shows -100.
    """
    diff = F.coalesce(cur, F.lit(0)) - prior
    has_prior = prior.isNotNull() & (prior != 0)
    pct = F.when(has_prior, (diff * F.lit(100)).cast("double") / prior.cast("double")).otherwise(F.lit(0.0))
    ok = F.when(has_prior, diff * F.lit(100) >= prior * F.lit(target)).otherwise(F.lit(0 >= target))
    warn = F.when(has_prior, diff >= 0).otherwise(F.lit(True))
    return pct, status(ok, labels), traffic_light(ok, warn)


def _predicate(col: Column, spec: Any) -> Column:
    if callable(spec):
        return spec(col)
    if isinstance(spec, (list, tuple, set, frozenset)):
        return col.isin(*list(spec))
    return col == F.lit(spec)


def _apply(df: DataFrame, filters: Filters, only: Iterable[str] | None = None, skip: Iterable[str] = ()) -> DataFrame:
    only = set(only) if only is not None else None
    skip = set(skip)
    for name, spec in filters.items():
        if name in skip or (only is not None and name not in only):
            continue
        df = df.where(_predicate(F.col(name), spec))
    return df


# ---------------------------------------------------------------- base rows


def measure_rows(
    star: Star,
    attrs: Iterable[str],
    seats: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    reread: bool = False,
) -> DataFrame:
    """Fact rows with the requested attributes.

    Columns: the attributes, ``_t`` tickets, ``_r`` revenue, ``_n`` fact rows
    and, with ``seats``, ``_k`` seats (room capacity once per fact row) and
    ``_q`` the sum of per-row occupancy percentages.

    Dimensions proven small are broadcast. Those too big for that are joined
    first, while the rows still hold ids and numbers alone, so that no text of
    the other dimensions is shuffled. With ``reread``, for callers that read the rows several times, the rows
    are then written, so that such a join is made once.
    """
    attrs = list(dict.fromkeys(attrs))
    unknown = [a for a in attrs if a not in ATTRIBUTES]
    if unknown:
        raise ValueError(f"unknown attributes: {unknown}")
    dims = {ATTRIBUTES[a] for a in attrs} - {"fact"}
    if seats:
        dims.add("dim_sala")
    fact_cols = {a for a in attrs if ATTRIBUTES[a] == "fact"} | {DIM_KEY[d] for d in dims}
    rows = star.fact.select(
        *sorted(fact_cols),
        F.col("boletos_vendidos").cast("bigint").alias("_t"),
        F.col("ingreso_total").alias("_r"),
    )

    def projection(d: str) -> DataFrame:
        cols = [a for a in attrs if ATTRIBUTES[a] == d]
        if d == "dim_sala" and seats and "capacidad" not in cols:
            cols.append("capacidad")
        return star.table(d).select(DIM_KEY[d], *cols)

    small, big = [], []
    for d in sorted(dims):
        p = projection(d)
        (small if fits_broadcast(p, max_broadcast_bytes) else big).append((d, p))
    for d, p in big:
        rows = rows.join(p, DIM_KEY[d], "inner")
    if big and reread:
        rows = saved(rows, "measures")
    for d, p in small:
        rows = rows.join(F.broadcast(p), DIM_KEY[d], "inner")
    rows = rows.withColumn("_n", F.lit(1).cast("bigint"))
    extra = []
    if seats:
        cap = F.col("capacidad")
        extra = [
            (F.col("_n") * cap).cast("bigint").alias("_k"),
            F.when(cap > 0, F.col("_t") * F.lit(100.0) / cap).otherwise(F.lit(0.0)).alias("_q"),
        ]
    return rows.select(*attrs, "_t", "_r", "_n", *extra)


def shift_one_year(rows: DataFrame, calendar: DataFrame, day_grain: bool, want: Iterable[str]) -> DataFrame:
    """Move each row's ``fecha`` one year forward and rebuild date attributes.

    Rows landing after the calendar's last date are dropped. At day grain, 29
    February has no successor and is nobody's predecessor. ``dia_semana`` of
    the landing date comes from the calendar.
    """
    end = calendar.agg(F.max("fecha").alias("_end"))
    moved = rows.withColumn("_from", F.col("fecha")).withColumn("fecha", F.add_months("fecha", 12))
    if day_grain:
        moved = moved.where(~((F.month("_from") == 2) & (F.dayofmonth("_from") == 29)))
    moved = attach_one_row(moved, end).where(F.col("fecha") <= F.col("_end")).drop("_end", "_from")
    want = set(want)
    derived = {
        "anio": F.year("fecha"),
        "mes": F.month("fecha"),
        "dia": F.dayofmonth("fecha"),
        "id_fecha": (F.year("fecha") * 10000 + F.month("fecha") * 100 + F.dayofmonth("fecha")).cast("bigint"),
    }
    for name, expr in derived.items():
        if name in want:
            moved = moved.withColumn(name, expr)
    if "dia_semana" in want:
        labels = calendar.select("fecha", F.col("dia_semana").alias("_ds"))
        moved = moved.drop("dia_semana").join(F.broadcast(labels), "fecha", "left").withColumnRenamed("_ds", "dia_semana")
    return moved


def _keyed(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    """Give a grand-total frame a constant key so frames join on equality."""
    if by:
        return df, by
    return df.withColumn("_all", F.lit(0)), ["_all"]


# ---------------------------------------------------------------- the engine


def kpis(
    star: Star,
    measures: Iterable[str],
    by: Iterable[str] = (),
    filters: Filters | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute ``measures`` for each group of ``by`` under ``filters``.

    ``max_broadcast_bytes`` is the size up to which dimensions
    are broadcast (0 forces every dimension join to shuffle).

    Returns one row per group with sales (and, for prior-year measures, per
    group with prior-year sales): the ``by`` columns followed by one column
    per measure, named by its key.
    """
    measures = list(measures)
    bad = [m for m in measures if m not in MEASURES]
    if bad:
        raise ValueError(f"unknown measures: {bad}")
    by = list(by)
    filters = dict(filters or {})
    want = set(measures)
    seats = bool(want & _NEEDS_SEATS)
    prior = bool(want & _NEEDS_PRIOR)
    premium = bool(want & _NEEDS_PREMIUM)
    labels = bool(want & (_NEEDS_LABELS | {"weekday_occupancy_pct", "weekday_class", "weekday_color"}))
    rank_cols = {_RANKS[m] for m in want if m in _RANKS}
    deferred = {c for c in rank_cols if c in filters and c in by}

    members = [_TOPS[m] for m in measures if m in _TOPS] + [c for c in rank_cols if c not in by]
    attrs = list(dict.fromkeys(
        by + list(filters) + members + (["fecha"] if prior else []) + (["dia_semana"] if labels else [])
    ))
    rows = measure_rows(star, attrs, seats=seats, max_broadcast_bytes=max_broadcast_bytes, reread=prior or bool(members))
    non_date = [a for a in filters if a not in DATE_ATTRIBUTES]
    dated = [a for a in filters if a in DATE_ATTRIBUTES]
    base = _apply(rows, filters, only=non_date, skip=deferred)

    sums = ["_t", "_r", "_n"] + (["_k", "_q"] if seats else [])
    if prior:
        day_grain = any(a in DAY_GRAIN for a in by)
        # ranked and top members play no part here, and would make as many groups as there are sales
        attrs = [a for a in attrs if a in by or a in filters or a in DATE_ATTRIBUTES]
        keep = [a for a in attrs if a not in DATE_ATTRIBUTES or a == "fecha"]
        daily = base.groupBy(*keep).agg(F.sum("_t").alias("_tp"), F.sum("_r").alias("_rp"))
        moved = shift_one_year(daily, star.dim_fecha, day_grain, attrs)
        cur = base.select(*attrs, *sums, F.lit(None).cast("bigint").alias("_tp"), F.lit(None).cast("decimal(22,2)").alias("_rp"))
        prev = moved.select(
            *attrs,
            *[F.lit(None).cast(cur.schema[s].dataType).alias(s) for s in sums],
            F.col("_tp").cast("bigint").alias("_tp"),
            F.col("_rp").cast("decimal(22,2)").alias("_rp"),
        )
        base = cur.unionByName(prev)
    base = _apply(base, filters, only=dated, skip=deferred)

    aggs = [
        F.sum("_t").alias("_T"),
        F.sum("_r").cast("decimal(22,2)").alias("_R"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("_N"),
    ]
    if seats:
        aggs += [F.sum("_k").cast("bigint").alias("_K"), F.sum("_q").alias("_Q")]
    if prior:
        aggs += [F.sum("_tp").alias("_TP"), F.sum("_rp").cast("decimal(22,2)").alias("_RP")]
    if labels:
        aggs.append(F.count_distinct("dia_semana").alias("_L"))
    keyed, keys = _keyed(base, by)
    # without a grouping there is one row, also over no sales
    out = keyed.groupBy(*keys).agg(*aggs) if by else base.agg(*aggs).withColumn("_all", F.lit(0))

    # Rankings lift only the ranked column's filter.
    for m in [m for m in measures if m in _RANKS]:
        col = _RANKS[m]
        if col in by:
            others = [b for b in by if b != col]
            w = Window.partitionBy(*others).orderBy(F.col("_T").desc_nulls_last()) if others else Window.orderBy(F.col("_T").desc_nulls_last())
            out = out.withColumn(f"_rank_{col}", F.dense_rank().over(w).cast("int"))
        else:
            members = _apply(rows, filters, skip={col}).groupBy(*(by + [col])).agg(F.sum("_t").alias("_mt"))
            members, mkeys = _keyed(members, by)
            shown = F.when(_predicate(F.col(col), filters[col]), F.col("_mt")) if col in filters else F.col("_mt")
            # a group's tickets are summed from its members, so that the other measures aren't computed twice
            scored = null_safe_join(members.groupBy(*mkeys).agg(F.sum(shown).alias("_shown")), members, mkeys, "left")
            scored = scored.groupBy(*mkeys).agg(F.count_distinct(F.when(F.col("_mt") > F.col("_shown"), F.col("_mt"))).alias("_above"))
            out = null_safe_join(out, scored, keys, "left")
            out = out.withColumn(f"_rank_{col}", (F.coalesce("_above", F.lit(0)) + 1).cast("int")).drop("_above")
    out = _apply(out, {c: filters[c] for c in deferred})

    # Premium and standard revenue replace the room-type filter and grouping.
    if premium:
        pby = [b for b in by if b != "tipo"]
        prem_rows = measure_rows(
            star, list(dict.fromkeys(pby + [f for f in filters if f != "tipo"] + ["tipo"])), max_broadcast_bytes=max_broadcast_bytes
        )
        prem_rows = _apply(prem_rows, filters, skip={"tipo"})
        prem_rows, pkeys = _keyed(prem_rows, pby)
        prem = prem_rows.groupBy(*pkeys).agg(
            F.sum(F.when(F.col("tipo").isin(*PREMIUM_TYPES), F.col("_r"))).cast("decimal(22,2)").alias("_PREM"),
            F.sum(F.when(F.col("tipo").isin(*STANDARD_TYPES), F.col("_r"))).cast("decimal(22,2)").alias("_STD"),
        )
        if not by:
            out = out.join(prem, "_all", "left")
        elif pby:
            out = null_safe_join(out, prem, pkeys, "left")
        else:
            out = _attach_total(out, prem)

    # The best-selling member of each group; ties go to the smallest name.
    for m in [m for m in measures if m in _TOPS]:
        col = _TOPS[m]
        tops = _apply(rows, filters).groupBy(*(by + [col])).agg(F.sum("_t").alias("_mt"))
        tops, tkeys = _keyed(tops, by)
        tops = tops.groupBy(*tkeys).agg(F.min_by(col, F.struct(-F.col("_mt"), F.col(col))).alias(f"_top_{col}"))
        out = out.join(tops, "_all", "left") if not by else null_safe_join(out, tops, by, "left")

    memo: dict = {}
    return out.select(*by, *[_measure(m, memo).alias(m) for m in measures])


def _attach_total(out: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row total to every row of ``out``."""
    return attach_one_row(out, total.drop("_all"))


def _measure(m: str, memo: dict) -> Column:
    """The output expression of measure ``m`` over the aggregated bases.

    ``memo`` shares sub-expressions between the measures of one call.
    """
    T, R, N = F.col("_T"), F.col("_R"), F.col("_N")
    K, Q = F.col("_K"), F.col("_Q")
    TP, RP = F.col("_TP"), F.col("_RP")
    L = F.col("_L")
    PREM, STD = F.col("_PREM"), F.col("_STD")

    def shared(key: str, build: Callable[[], object]):
        if key not in memo:
            memo[key] = build()
        return memo[key]

    def occ_part(i: int) -> Column:
        return shared("occupancy", lambda: occupancy_columns(T, K))[i]

    table: dict[str, Callable[[], Column]] = {
        "tickets": lambda: T,
        "revenue": lambda: R,
        "showings": lambda: N,
        "seats": lambda: K,
        "occupancy_pct": lambda: occ_part(0),
        "occupancy_status": lambda: occ_part(1),
        "occupancy_color": lambda: occ_part(2),
        "occupancy_attainment_pct": lambda: occ_part(0) / F.lit(OCCUPANCY_TARGET) * F.lit(100),
        "revenue_per_showing": lambda: div0(R, N),
        "revenue_prior_year": lambda: RP,
        "revenue_growth_pct": lambda: shared("revenue_growth", lambda: growth_columns(R, RP, GROWTH_TARGET, GROWTH_LABELS))[0],
        "revenue_growth_status": lambda: shared("revenue_growth", lambda: growth_columns(R, RP, GROWTH_TARGET, GROWTH_LABELS))[1],
        "revenue_growth_color": lambda: shared("revenue_growth", lambda: growth_columns(R, RP, GROWTH_TARGET, GROWTH_LABELS))[2],
        "film_tickets": lambda: T,
        "film_seat_target": lambda: (K.cast("decimal(20,0)") * F.lit(SEAT_TARGET_SHARE).cast("decimal(2,2)")).cast("decimal(23,2)"),
        "film_occupancy_pct": lambda: occ_part(0),
        "film_status": lambda: status(ratio_at_least(T, K, FILM_TARGET), FILM_LABELS),
        "film_rank": lambda: F.col("_rank_titulo"),
        "weekday_avg_tickets": lambda: div0(T, L),
        "weekday_occupancy_pct": lambda: occ_part(0),
        "weekday_class": lambda: status(ratio_at_least(T, K, WEEKDAY_PEAK), WEEKDAY_LABELS),
        "weekday_color": lambda: traffic_light(ratio_at_least(T, K, WEEKDAY_PEAK), ratio_at_least(T, K, WEEKDAY_WARN)),
        "room_type_yield": lambda: div0(R, N),
        "premium_revenue": lambda: PREM,
        "standard_revenue": lambda: STD,
        "premium_share_pct": lambda: div0(F.coalesce(PREM, F.lit(0)) * F.lit(100), R),
        "premium_status": lambda: status(ratio_at_least(F.coalesce(PREM, F.lit(0)), R, PREMIUM_TARGET), PREMIUM_LABELS),
        "premium_color": lambda: traffic_light(ratio_at_least(F.coalesce(PREM, F.lit(0)), R, PREMIUM_TARGET), None),
        "city_tickets": lambda: T,
        "tickets_prior_year": lambda: TP,
        "city_growth_pct": lambda: shared("city_growth", lambda: growth_columns(T, TP, CITY_GROWTH_TARGET, CITY_GROWTH_LABELS))[0],
        "city_growth_status": lambda: shared("city_growth", lambda: growth_columns(T, TP, CITY_GROWTH_TARGET, CITY_GROWTH_LABELS))[1],
        "city_growth_color": lambda: shared("city_growth", lambda: growth_columns(T, TP, CITY_GROWTH_TARGET, CITY_GROWTH_LABELS))[2],
        "city_rank": lambda: F.col("_rank_ciudad"),
        "mean_occupancy_pct": lambda: div0(Q, N),
        "summary_revenue": lambda: R,
        "summary_showings": lambda: N,
        "summary_tickets": lambda: T,
        "top_film": lambda: F.col("_top_titulo"),
        "top_city": lambda: F.col("_top_ciudad"),
    }
    return table[m]()


def star_view(star: Star) -> DataFrame:
    """Every fact row with the attributes of its five dimensions.

    Left joins keep each fact row exactly once (dimension ids are unique);
    a row whose id has no dimension member keeps null attributes.
    """
    view = star.fact.select("id_fact", "id_pelicula", "id_teatro", "id_sala", "id_fecha", "id_tipo_sala",
                            "boletos_vendidos", "precio_boleto", "ingreso_total")
    # Rooms are by far the most members. Once they are too many to broadcast, the join shuffles
    # the fact rows, which must not hold the texts of the other dimensions by then.
    parts = {
        "dim_sala": ["numero_sala", "capacidad"],
        "dim_pelicula": ["titulo", "genero", "clasificacion"],
        "dim_teatro": ["nombre_teatro", "ciudad", "zona"],
        "dim_fecha": ["fecha", "anio", "mes", "dia_semana"],
        "dim_tipo_sala": ["tipo"],
    }
    for d, cols in parts.items():
        view = view.join(star.table(d).select(DIM_KEY[d], *cols), DIM_KEY[d], "left")
    return view.select(
        "id_fact", "titulo", "genero", "clasificacion", "nombre_teatro", "ciudad", "zona",
        "numero_sala", "capacidad", "fecha", "anio", "mes", "dia_semana", "tipo",
        "boletos_vendidos", "precio_boleto", "ingreso_total",
    )

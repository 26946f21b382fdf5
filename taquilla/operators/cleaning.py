"""Cleaning and typing of raw sales records.

Every step takes and returns a DataFrame. Decisions that depend on the data
(which columns are numeric, dates, whole numbers) come from one profiling
aggregate over all columns, so a file is scanned once to decide and once to
convert; only that one profile row reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taquilla.functions.parse import is_decimal_text, normalize_room_type, stem, to_date_ts, to_double, to_whole
from taquilla.functions.text import clean_text

# A column is numeric (or a date) when at least 7 in 10 of ALL rows parse;
# nulls count against it. Compared in integers so 7 of 10 passes exactly.
SHARE_NUM, SHARE_DEN = 7, 10


def _enough(hits, rows):
    return hits * SHARE_DEN >= rows * SHARE_NUM
# Substrings that make a column name a date candidate.
DATE_NAME_HINTS = ("fecha", "date", "fec", "dt", "time", "dia", "mes", "ano")


# ------------------------------------------------------------ headers


def normalize_column_name(name: str, position: int) -> str:
    """Plain lower-case ASCII name for a display header.

    NFKD, drop non-ASCII, lower-case; runs of white space, '-' or '.' become
    '_'; other symbols go; '_' runs collapse and outer '_' go. An empty result
    becomes ``columna_<position>`` (0-based).
    """
    plain = [c for c in unicodedata.normalize("NFKD", str(name)).lower() if c.isascii()]
    spaced = "".join(c if c.isalnum() else " " if c in "-._" or c.isspace() else "" for c in plain)
    return "_".join(spaced.split()) or f"columna_{position}"


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_column_name`, by position."""
    return df.toDF(*[normalize_column_name(c, i) for i, c in enumerate(df.columns)])


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first of equally named columns, by position."""
    names = df.columns
    seen: set[str] = set()
    keep = []
    for i, n in enumerate(names):
        if n not in seen:
            seen.add(n)
            keep.append((i, n))
    positional = df.toDF(*[f"_pos{i}" for i in range(len(names))])
    return positional.select(*[F.col(f"_pos{i}").alias(n) for i, n in keep])


# ------------------------------------------------------------ rows


def drop_empty_rows(df: DataFrame, data_columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows whose data columns are all null (raw values: '' is not null)."""
    cols = list(data_columns) if data_columns is not None else df.columns
    return df.na.drop(how="all", subset=cols)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats; with a source-file column, repeats are per file.

    Compares raw values on all columns, nulls equal to nulls. Include the
    source-file column (``id_entrega``) in ``df`` so records repeated across
    files all stay.
    """
    return df.dropDuplicates()


def clean_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`clean_text` to every string column (or to ``columns``)."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select(*[clean_text(c).alias(c) if c in targets else F.col(c) for c in df.columns])


# ------------------------------------------------------------ profile


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in ex]


def profile_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The profile as a DataFrame, one row per column, computed distributedly.

    Columns: columna, filas, numericos, fechas, no_nulos, enteros.
    """
    stacked = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("columna"), clean_text(c).alias("v")) for c in columns
            ])
        ).alias("s")
    ).select("s.columna", "s.v")
    return _profile(stacked.withColumn("n", F.lit(1)), "columna")


def profile_fields(records: DataFrame) -> DataFrame:
    """The profile of each field by position (``campo``) of each file in (archivo, campos).

    Each of a field's different values is parsed once, however often it stands there.
    """
    each = records.select("archivo", F.posexplode("campos").alias("campo", "v"))
    different = each.groupBy("archivo", "campo", "v").agg(F.count(F.lit(1)).alias("n"))
    return _profile(different.withColumn("v", clean_text("v")), "archivo", "campo")


def _profile(stacked: DataFrame, *by: str) -> DataFrame:
    """Rows and what their text ``v`` can be read as, where each row stands for ``n``."""
    def rows(where: Column) -> Column:
        return F.sum(F.when(where, F.col("n")).otherwise(0))

    d = to_double("v")
    return stacked.groupBy(*by).agg(
        F.sum("n").alias("filas"),
        rows(is_decimal_text("v")).alias("numericos"),
        rows(to_date_ts("v").isNotNull()).alias("fechas"),
        rows(d.isNotNull()).alias("no_nulos"),
        rows(d == F.floor(d)).alias("enteros"),
    )


def infer_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: rows, values that are numbers, and the 70% verdict."""
    cols = list(columns) if columns is not None else text_columns(df)
    p = profile_table(df, cols)
    return p.select(
        "columna",
        F.col("filas").cast("bigint").alias("filas"),
        F.col("numericos").cast("bigint").alias("numericos"),
        _enough(F.col("numericos"), F.col("filas")).alias("numerica"),
    )


def _name_hint(c: Column) -> Column:
    cond = None
    for h in DATE_NAME_HINTS:
        x = c.contains(h)
        cond = x if cond is None else cond | x
    return cond


def infer_dates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per non-numeric text column with a date-like name: rows, dates, verdict."""
    cols = list(columns) if columns is not None else text_columns(df)
    p = profile_table(df, cols)
    numeric = _enough(F.col("numericos"), F.col("filas"))
    return p.where(~numeric & _name_hint(F.col("columna"))).select(
        "columna",
        F.col("filas").cast("bigint").alias("filas"),
        F.col("fechas").cast("bigint").alias("fechas"),
        _enough(F.col("fechas"), F.col("filas")).alias("fecha"),
    )


def narrow_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: non-null values, whole values, bigint or double."""
    cols = list(columns) if columns is not None else text_columns(df)
    p = profile_table(df, cols)
    numeric = _enough(F.col("numericos"), F.col("filas"))
    whole = (F.col("no_nulos") > 0) & (F.col("enteros") == F.col("no_nulos"))
    return p.where(numeric).select(
        "columna",
        F.col("no_nulos").cast("bigint").alias("no_nulos"),
        F.col("enteros").cast("bigint").alias("enteros"),
        F.when(whole, F.lit("bigint")).otherwise(F.lit("double")).alias("tipo"),
    )


# ------------------------------------------------------------ typing


def cast_clean(c: str, kind: str, cleaned: bool = False) -> Column:
    """Cleaned text of ``c`` read as ``kind``: bigint, double, timestamp or string."""
    v = F.col(c) if cleaned else clean_text(c)
    if kind == "bigint":
        return to_whole(v)
    if kind == "double":
        return to_double(v)
    if kind == "timestamp":
        return to_date_ts(v)
    if kind == "string":
        return v
    raise ValueError(f"unknown kind {kind}")


def infer_kinds(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Choose a kind for each column from one profile (numbers, then dates); without rows all are text."""
    kinds = dict.fromkeys(columns, "string")
    for p in profile_table(df, columns).collect():
        kinds[p.columna] = kind_of(p.columna, p)
    return kinds


def kind_of(name: str, profile: Row) -> str:
    """The kind of a column of text by its name and profile."""
    if _enough(profile.numericos, profile.filas):
        return "bigint" if 0 < profile.no_nulos == profile.enteros else "double"
    if _enough(profile.fechas, profile.filas) and any(hint in name for hint in DATE_NAME_HINTS):
        return "timestamp"
    return "string"


def type_columns(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Clean every column in ``kinds`` and read it as its kind; others pass.

    Cleaning and parsing are two projections, so each value is cleaned once
    even where a parser reads it several times.
    """
    cleaned = df.select(*[clean_text(c).alias(c) if c in kinds else F.col(c) for c in df.columns])
    return cleaned.select(*[cast_clean(c, kinds[c], cleaned=True).alias(c) if c in kinds else F.col(c) for c in df.columns])


def derive_date_key(df: DataFrame, date_column: str = "fecha", key: str = "id_fecha") -> DataFrame:
    """Add ``id_fecha`` (yyyymmdd) from day-first date text; bad dates give null."""
    ts = to_date_ts(clean_text(date_column))
    return df.withColumn(key, (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("bigint"))


def drop_generated(df: DataFrame, columns: Sequence[str] = ("ingreso_total",)) -> DataFrame:
    """Drop incoming columns the warehouse computes itself."""
    return df.drop(*[c for c in columns if c in df.columns])


def audit_columns(df: DataFrame, file_column: str, load_time: dt.datetime) -> DataFrame:
    """Add ``etl_fecha_carga`` (the load time) and ``etl_archivo_fuente`` (file stem)."""
    return df.withColumns({
        "etl_fecha_carga": F.lit(load_time).cast("timestamp_ntz"),
        "etl_archivo_fuente": stem(F.col(file_column)),
    })


def null_report(df: DataFrame, file_column: str, columns: Sequence[str]) -> DataFrame:
    """Per file and column with nulls: null count, rows and percentage.

    One aggregate per file (map-side partial counts), then an unpivot of the
    small per-file result. The percentage is rounded half up to one decimal.
    """
    per_file = df.groupBy(file_column).agg(
        F.count(F.lit(1)).alias("filas"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = per_file.unpivot([file_column, "filas"], list(columns), "columna", "nulos")
    return long.where(F.col("nulos") > 0).select(
        file_column,
        "columna",
        F.col("nulos").cast("bigint").alias("nulos"),
        F.col("filas").cast("bigint").alias("filas"),
        F.round(F.col("nulos").cast("decimal(20,0)") * 100 / F.col("filas"), 1).cast("double").alias("porcentaje"),
    )


def row_counts(before: DataFrame, after: DataFrame, file_column: str) -> DataFrame:
    """Rows in and out per file, and how many the cleaning removed."""
    a = before.groupBy(file_column).agg(F.count(F.lit(1)).alias("filas_entrada"))
    b = after.groupBy(file_column).agg(F.count(F.lit(1)).alias("filas_salida"))
    return a.join(b, file_column, "left").select(
        file_column,
        "filas_entrada",
        F.coalesce("filas_salida", F.lit(0)).alias("filas_salida"),
        (F.col("filas_entrada") - F.coalesce("filas_salida", F.lit(0))).alias("filas_eliminadas"),
    )


@dataclass(frozen=True)
class CleanOptions:
    """Switches of :func:`clean_table`; defaults follow the loader's."""

    normalize_columns: bool = True
    drop_duplicate_columns: bool = True
    drop_empty_rows: bool = False
    drop_duplicate_rows: bool = False
    infer_types: bool = True
    apply_rules: bool = True
    audit: bool = True


def clean_table(
    df: DataFrame,
    file_column: str,
    load_time: dt.datetime,
    kinds: dict[str, str] | None = None,
    keep: Sequence[str] = (),
    options: CleanOptions = CleanOptions(),
) -> DataFrame:
    """The whole cleaning chain for one layout of raw text records.

    Headers are normalised and de-duplicated; optionally empty and repeated
    rows go (before any text cleaning); text is cleaned; columns are typed by
    ``kinds`` (a target table's schema wins) or by one profile; room type is
    normalised, a date key derived, generated revenue dropped; finally the
    audit columns are added. ``keep`` names bookkeeping columns that are
    carried untouched (for example the file id).
    """
    if options.normalize_columns:
        df = normalize_columns(df)
    if options.drop_duplicate_columns:
        df = drop_duplicate_columns(df)
    data = [c for c in df.columns if c not in set(keep) | {file_column}]
    if options.drop_empty_rows:
        df = drop_empty_rows(df, data)
    if options.drop_duplicate_rows:
        df = drop_duplicate_rows(df)
    text = [c for c in data if isinstance(df.schema[c].dataType, T.StringType)]
    if kinds is None:
        kinds = infer_kinds(df, text) if options.infer_types else {c: "string" for c in text}
    df = type_columns(df, {c: kinds.get(c, "string") for c in text})
    if options.apply_rules:
        if "tipo" in df.columns:
            df = df.withColumn("tipo", normalize_room_type("tipo"))
        if "fecha" in df.columns and "id_fecha" not in df.columns:
            f = F.col("fecha")
            if isinstance(df.schema["fecha"].dataType, T.StringType):
                f = to_date_ts(f)
            df = df.withColumn("id_fecha", (F.year(f) * 10000 + F.month(f) * 100 + F.dayofmonth(f)).cast("bigint"))
        df = drop_generated(df)
    if options.audit:
        df = audit_columns(df, file_column, load_time)
    return df

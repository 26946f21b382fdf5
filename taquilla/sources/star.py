"""Reading and writing the star schema and other Parquet tables of a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taquilla.schema import STAR_SCHEMAS, STAR_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Star:
    """The five dimensions and the fact table as DataFrames.

    Tables may be given as DataFrames or as zero-argument functions that
    build them; a function runs on first use only, so a job that needs three
    tables never lists or reads the other three. ``between`` finds the fact rows
    between two date ids, and maybe others, where that reads less than the whole table.
    """

    def __init__(self, between: Callable[[int, int], DataFrame] | None = None, **tables):
        missing = set(STAR_TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing star tables: {sorted(missing)}")
        self._tables = dict(tables)
        self._between = between

    def table(self, name: str) -> DataFrame:
        t = self._tables[name]
        if callable(t) and not isinstance(t, DataFrame):
            t = self._tables[name] = t()
        return t

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in STAR_TABLES:
            raise AttributeError(name)
        return self.table(name)

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_ventas_boletos")

    def fact_between(self, first: int, last: int) -> DataFrame:
        """The fact rows from one ``id_fecha`` to another."""
        rows = self._between(first, last) if self._between else self.fact
        return rows.where(F.col("id_fecha").between(first, last))

    def with_tables(self, **tables: DataFrame) -> "Star":
        between = None if "fact_ventas_boletos" in tables else self._between
        return Star(between=between, **{**self._tables, **tables})

    def __repr__(self) -> str:
        return f"Star({', '.join(STAR_TABLES)})"


def read_star(spark: SparkSession, folder: str) -> Star:
    """The star stored in ``folder``, each table read with its declared schema on first use."""
    def reader(name: str):
        return lambda: spark.read.schema(nullable_schema(name)).parquet(f"{folder.rstrip('/')}/{name}.parquet")

    return Star(**{t: reader(t) for t in STAR_TABLES})


def nullable_schema(name: str) -> T.StructType:
    """The declared schema of a star table with every column nullable, as files store it."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in STAR_SCHEMAS[name].fields])


def write_star(star: Star, folder: str, mode: str = "overwrite") -> None:
    """Write every star table to ``<folder>/<table>.parquet``."""
    for t in STAR_TABLES:
        star.table(t).write.mode(mode).parquet(f"{folder.rstrip('/')}/{t}.parquet")

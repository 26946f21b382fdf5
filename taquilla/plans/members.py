"""Repair a star that holds the same film, theatre or room under several spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taquilla.functions.text import match_key
from taquilla.plans.store import TOTALS, StarStore, daily_totals
from taquilla.plans.sync import ConstraintViolation, write_pending
from taquilla.schema import FACT, KEY, NATURAL_KEY

#: The dimensions whose members sales files name in words.
SPELLED = ("dim_pelicula", "dim_teatro", "dim_sala")
#: Table of the store that lists each removed id with the id that replaced it.
MERGED = "miembros_fusionados"


def duplicate_members(rows: DataFrame, table: str) -> DataFrame:
    """(tabla, id, reemplazo): members whose natural key a member of lower id has, ignoring case, accents and outer white space."""
    kinds = dict(rows.dtypes)
    same: list[Column] = [match_key(c) if kinds[c] == "string" else F.col(c) for c in NATURAL_KEY[table]]
    lowest = F.min(KEY[table]).over(Window.partitionBy(*same))
    return rows.select(F.lit(table).alias("tabla"), F.col(KEY[table]).alias("id"), lowest.alias("reemplazo")).where("id <> reemplazo")


def merge_duplicates(store: StarStore) -> int:
    """Leave one row of each film, theatre and room, that of the lowest id; return how many rows went.

    Sales of the others move to it; no sale is lost, even if two become equal.
    One commit replaces the dimensions and the fact table and lists the
    removed ids under :data:`MERGED`. Daily totals, if kept, are counted anew. A
    star without duplicates gets no commit.
    """
    spark, folder = store.spark, store.new_folder()
    work = f"{store.root}/{folder}"
    reduce(DataFrame.unionByName, [duplicate_members(store.read(t), t) for t in SPELLED]).write.partitionBy("tabla").parquet(f"{work}/{MERGED}")
    merged = spark.read.schema("id bigint, reemplazo bigint, tabla string").parquet(f"{work}/{MERGED}")
    removed = {r.tabla: r["count"] for r in merged.groupBy("tabla").count().collect()}
    if not removed:
        return 0
    fact, tables = store.read(FACT), {}
    for table in removed:
        key = KEY[table]
        # one replacement for each id, even where the dimension holds a row twice
        moved = merged.where(F.col("tabla") == table).groupBy(F.col("id").alias(key)).agg(F.min("reemplazo").alias("reemplazo"))
        tables[table] = store.read(table).join(moved, key, "left_anti")
        fact = fact.join(moved, key, "left").withColumn(key, F.coalesce("reemplazo", key)).drop("reemplazo")
    tables[FACT] = fact
    broken = [t for t, rows in tables.items() if write_pending(rows, f"{work}/{t}", t)[1]]
    if broken:
        raise ConstraintViolation(f"rows break star rules, nothing merged: {broken}")
    if store.folders(TOTALS):
        rooms = spark.read.parquet(f"{work}/dim_sala") if "dim_sala" in tables else store.read("dim_sala")
        tables[TOTALS] = daily_totals(spark.read.parquet(f"{work}/{FACT}"), rooms)
        tables[TOTALS].write.parquet(f"{work}/{TOTALS}")
    store.commit({t: f"{folder}/{t}" for t in (*tables, MERGED)}, reemplaza=list(tables))
    return sum(removed.values())


def members_with_sales(store: StarStore) -> DataFrame:
    """Every film, theatre and room with the rows merged into it, its showings and its tickets."""
    members = reduce(DataFrame.unionByName, [store.read(t).select(F.lit(t).alias("tabla"), F.col(KEY[t]).alias("id")) for t in SPELLED])
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("tabla"), F.col(KEY[t]).alias("id")) for t in SPELLED]))
    sales = store.read(FACT).select(each.alias("m"), "boletos_vendidos").groupBy("m.tabla", "m.id").agg(
        F.count("*").alias("funciones"), F.sum("boletos_vendidos").alias("boletos")
    )
    found = members.join(sales, ["tabla", "id"], "left")
    if folders := store.folders(MERGED):
        lists = [store.spark.read.parquet(f) for f in folders]
        gone = reduce(DataFrame.unionByName, lists).groupBy("tabla", F.col("reemplazo").alias("id")).agg(F.count("*").alias("quitadas"))
        found = found.join(gone, ["tabla", "id"], "left")
    else:
        found = found.withColumn("quitadas", F.lit(0).cast("bigint"))
    return found.select("tabla", "id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("quitadas", "funciones", "boletos")])

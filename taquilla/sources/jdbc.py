"""Star and staging tables kept in a relational database instead of Parquet.

Spark's JDBC source reads a table in parallel ranges of a numeric column and
writes in batched inserts. The warehouse jobs work on DataFrames, so a star
read this way plugs into :class:`taquilla.sources.star.Star` unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from taquilla.schema import KEY, STAR_TABLES
from taquilla.sources.star import Star

# Rows per INSERT statement when appending.
INSERT_BATCH = 500


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    columns: Sequence[str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table`` (optionally only ``columns``) over ``num_partitions`` ranges.

    With ``partition_column`` (a numeric key) the range bounds come from the
    table's own minimum and maximum, so each task reads one slice.
    """
    query = f"(SELECT {', '.join(columns)} FROM {table}) t" if columns else table
    if not partition_column:
        return spark.read.jdbc(url, query, properties=dict(properties))
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) lo, MAX({partition_column}) hi FROM {table}) b", properties=dict(properties)
    ).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(url, query, properties=dict(properties))
    return spark.read.jdbc(
        url, query, column=partition_column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions, properties=dict(properties),
    )


def read_jdbc_star(spark: SparkSession, url: str, properties: Mapping[str, str], num_partitions: int = 8) -> Star:
    """The six star tables from a database, each split on its surrogate key."""
    return Star(**{
        t: (lambda t=t: read_jdbc_table(spark, url, t, properties, partition_column=KEY[t], num_partitions=num_partitions))
        for t in STAR_TABLES
    })


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = INSERT_BATCH) -> None:
    """Append ``df`` to ``table`` (created on first use) in batched inserts."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=dict(properties))

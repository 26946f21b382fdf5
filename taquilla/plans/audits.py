"""Integrity audits of a stored star as jobs over a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taquilla.operators import integrity
from taquilla.sources.star import read_star


def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null, text-length and CHECK violations, one row per violation."""
    return integrity.check_rows(read_star(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and unique key values held by more than one row."""
    return integrity.check_unique(read_star(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys that point at no dimension row."""
    return integrity.check_references(read_star(spark, folder))

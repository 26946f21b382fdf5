"""Size checks for broadcasts, and joins that treat nulls or single rows specially."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Largest table, in bytes of its values, that is sent whole to every executor.
MAX_BROADCAST_BYTES = 64 * 2**20

_measured: dict[tuple, int] = {}


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when the values of ``df`` take at most ``max_bytes``.

    The size is measured once for each set of files that ``df`` reads, so a
    table that has grown since is measured anew.
    """
    key = (df.semanticHash(), tuple(df.columns), tuple(sorted(df.inputFiles())))
    if key not in _measured:
        widths = [F.coalesce(F.octet_length(c), F.lit(0)) if t == "string" else F.lit(8) for c, t in df.dtypes]
        _measured[key] = df.select(F.sum(sum(widths, F.lit(0)))).first()[0] or 0
    return _measured[key] <= max_bytes


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null as equal to null; keeps ``left``'s keys."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    An equi-join on a constant key against the broadcast single row: each
    row of ``df`` meets exactly one row, so nothing multiplies.
    """
    one = one_row.withColumn("_one_row", F.lit(1))
    return df.withColumn("_one_row", F.lit(1)).join(F.broadcast(one), "_one_row").drop("_one_row")

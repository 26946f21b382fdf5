"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ("fact_ventas_boletos", "dim_pelicula", "dim_teatro", "dim_sala", "dim_fecha", "dim_tipo_sala",
          "ventas_crudas", "ventas_naturales", "ventas_claves", "entregas")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def assert_same(df, folder: str, sql: str, rel: float = 1e-9):
    rows, cols = duck(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    spark_rows = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    duck_rows = sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
    assert len(spark_rows) == len(duck_rows)
    for a, b in zip(spark_rows, duck_rows):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)

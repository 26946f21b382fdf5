import datetime as dt

from taquilla.operators import cleaning


def test_normalize_column_names():
    names = ["Año de Venta", "% Descuento", "ID Cliente", "id-cliente", "%", "Fecha.Función"]
    got = [cleaning.normalize_column_name(n, i) for i, n in enumerate(names)]
    assert got == ["ano_de_venta", "descuento", "id_cliente", "id_cliente", "columna_4", "fecha_funcion"]


def test_drop_duplicate_columns_keeps_first(spark):
    df = spark.createDataFrame([("a", "b", "c")], "x string, y string, z string").toDF("ID Cliente", "id-cliente", "%")
    out = cleaning.drop_duplicate_columns(cleaning.normalize_columns(df))
    assert out.columns == ["id_cliente", "columna_2"]
    assert out.first()["id_cliente"] == "a"


def test_empty_rows_use_raw_values(spark):
    df = spark.createDataFrame([(1, None, None), (2, "  ", None), (3, "nan", None)], "k long, a string, b string")
    kept = cleaning.drop_empty_rows(df, ["a", "b"]).select("k").collect()
    assert sorted(r[0] for r in kept) == [2, 3]


def test_numeric_share_counts_nulls_and_is_inclusive(spark):
    seven = [str(i) for i in range(7)] + ["x", "y", "z"]
    six = [str(i) for i in range(6)] + [None] * 4
    rows = list(zip(seven, six, ["2D", "3D"] * 5))
    df = spark.createDataFrame(rows, "a string, b string, t string")
    got = {r["columna"]: r["numerica"] for r in cleaning.infer_numeric(df).collect()}
    assert got == {"a": True, "b": False, "t": False}


def test_infer_dates_by_name(spark):
    rows = [("03/04/2024", "03/04/2024")] * 10
    df = spark.createDataFrame(rows, "fecha string, codigo string")
    got = {r["columna"]: r["fecha"] for r in cleaning.infer_dates(df).collect()}
    assert got == {"fecha": True}


def test_narrow_types(spark):
    rows = [("1.0", "1.0"), ("2.0", "2.5")] + [("3", "4")] * 7 + [(None, None)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = {r["columna"]: r["tipo"] for r in cleaning.narrow_types(df).collect()}
    assert got == {"a": "bigint", "b": "double"}


def test_null_report_rounds_half_up(spark):
    rows = [(1, None)] + [(1, "x")] * 7
    df = spark.createDataFrame(rows, "f long, a string")
    r = cleaning.null_report(df, "f", ["a"]).first()
    assert (r["nulos"], r["filas"], r["porcentaje"]) == (1, 8, 12.5)


def test_clean_table_infers_and_audits(spark):
    rows = [("ventas_1.csv", " 120.0 ", "03/04/2024", " vip ")] * 3
    df = spark.createDataFrame(rows, "archivo string, capacidad string, fecha string, tipo string")
    when = dt.datetime(2024, 5, 1, 12, 0, 0)
    out = cleaning.clean_table(df, "archivo", when)
    r = out.first()
    assert r["capacidad"] == 120 and r["tipo"] == "VIP" and r["id_fecha"] == 20240403
    assert r["etl_archivo_fuente"] == "ventas_1" and r["etl_fecha_carga"] == when

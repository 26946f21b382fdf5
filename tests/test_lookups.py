"""Ids found for sales that name their members in words, on made-up rows."""

import datetime as dt

import pytest

from taquilla.operators import lookups as L
from taquilla.plans import staging
from taquilla.schema import STAR_TABLES, SYNC_REQUIRED
from taquilla.sources.star import Star, nullable_schema

DAY, STAMP = dt.date(2024, 1, 1), (dt.datetime(2024, 1, 1), "u", None, None)
MEMBERS = {
    "dim_tipo_sala": [(1, "2D")],
    "dim_pelicula": [(4, "Alba", "Drama", "Todos", 100, DAY, *STAMP), (5, "Alba", "Comedia", "Todos", 100, DAY, *STAMP)],
    "dim_teatro": [(7, "Cine Uno", "Cali", "Sur", *STAMP), (3, "Cine Uno", "Bogotá", "Norte", *STAMP), (1, "CINE UNO", "Pasto", "Sur", *STAMP)],
    "dim_sala": [(9, "Alba", 1, 100, *STAMP), (6, "Brisa", 1, 50, *STAMP), (2, "Alba", 2, 100, *STAMP)],
}


@pytest.fixture(scope="module")
def star(spark):
    return Star(**{t: spark.createDataFrame(MEMBERS.get(t, []), nullable_schema(t)) for t in STAR_TABLES})


def test_without_a_city_the_lowest_theatre_of_that_exact_name(spark, star):
    sales = spark.createDataFrame([("Cine Uno",), ("Cine Uno",), ("cine uno",), (None,)], "nombre_teatro string")
    found = [tuple(r) for r in L.lookup_theatre_by_name(sales, star.dim_teatro).collect()]
    assert sorted(found, key=repr) == sorted([("Cine Uno", 3), ("Cine Uno", 3), ("cine uno", None), (None, None)], key=repr)


def test_without_a_title_the_lowest_room_of_that_number(spark, star):
    sales = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "numero_sala long")
    found = [tuple(r) for r in L.lookup_room_by_number(sales, star.dim_sala).collect()]
    assert sorted(found, key=repr) == sorted([(1, 6), (1, 6), (2, 2), (3, None), (None, None)], key=repr)


def test_new_rows_are_those_whose_key_is_not_staged(spark):
    schema = "titulo string, nombre_teatro string, numero_sala long, fecha date, tipo string, boletos long"
    staged = spark.createDataFrame([("Alba", "Cine Uno", 1, DAY, "2D", 5), ("Alba", "Cine Uno", None, None, "2D", 5)], schema)
    batch = spark.createDataFrame([
        ("Alba", "Cine Uno", 1, DAY, "2D", 99), ("Alba", "Cine Uno", None, None, "2D", 6),
        ("Alba", "Cine Uno", None, DAY, "2D", 7), ("Alba", "Cine Uno", None, DAY, "2D", 7), ("alba", "Cine Uno", 1, DAY, "2D", 8),
    ], schema)
    assert sorted(r.boletos for r in L.new_rows(batch, staged).collect()) == [7, 7, 8]
    assert L.new_rows(batch, None).count() == L.new_rows(batch, staged.limit(0)).count() == 5
    assert L.new_rows(batch.select("boletos"), staged).count() == 5  # no business key to compare


def test_the_gate_names_each_missing_column():
    assert staging.staging_gate({"toda": [*SYNC_REQUIRED, "otra"]}) == {"toda": []}
    found = staging.staging_gate({"corta": [c for c in SYNC_REQUIRED if c not in ("zona", "ciudad")] + ["Zona"], "nada": []})
    assert found == {"corta": ["ciudad", "zona"], "nada": list(SYNC_REQUIRED)}


def test_gate_report_of_a_folder(spark, sf0001):
    rows = staging.staging_gate_report(spark, sf0001).collect()
    assert {r.tabla for r in rows} == {"ventas_naturales", "ventas_claves"}
    assert {r.columna for r in rows if r.tabla == "ventas_naturales"} == set(SYNC_REQUIRED) - {"nombre_teatro", "ciudad", "numero_sala", "boletos_vendidos"}

"""Sales with ready-made ids brought into the fact, and loads that stop before they commit."""

import pytest
from pyspark.sql import functions as F

from taquilla.plans import keyed
from taquilla.sources.star import read_star
from tests.oracle import duck


def test_new_keyed_sales_match_sql(spark, sf001):
    rows = keyed.load_keyed_sales_into_star(spark, sf001).collect()
    found = sorted((r.id_pelicula, r.id_teatro, r.id_fecha, r.id_tipo_sala, r.id_sala, r.boletos_vendidos, r.precio_boleto, r.ingreso_total) for r in rows)
    assert found and found == sorted(duck(sf001, keyed.NEW_KEYED_SALES_SQL)[0])
    ids = [r.id_fact for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > read_star(spark, sf001).fact.agg(F.max("id_fact")).first()[0]

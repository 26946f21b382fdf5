import pytest
from pyspark.sql import functions as F

from taquilla.plans import sync
from tests.oracle import assert_same

CASES = [
    (sync.dim_room_type_delta, sync.DIM_ROOM_TYPE_DELTA_SQL, None),
    (sync.dim_date_delta, sync.DIM_DATE_DELTA_SQL, None),
    (sync.dim_theatre_delta, sync.DIM_THEATRE_DELTA_SQL, "id_teatro"),
    (sync.dim_film_delta, sync.DIM_FILM_DELTA_SQL, "id_pelicula"),
    (sync.dim_room_delta, sync.DIM_ROOM_DELTA_SQL, "id_sala"),
]


@pytest.mark.parametrize("job,sql,new_id", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_delta_matches_sql(spark, data_root, tables, job, sql, new_id):
    folder = f"{data_root}/{'sf0.01' if tables == 'sf001' else 'odd'}"
    got = job(spark, folder)
    if new_id:
        ids = got.agg(F.count(new_id).alias("n"), F.count_distinct(new_id).alias("d"), F.min(new_id).alias("lo")).first()
        stored = spark.read.parquet(f"{folder}/{ {'id_teatro': 'dim_teatro', 'id_pelicula': 'dim_pelicula', 'id_sala': 'dim_sala'}[new_id]}.parquet")
        top = stored.agg(F.max(new_id)).first()[0]
        assert ids.n == ids.d and (ids.n == 0 or ids.lo > top)
        got = got.drop(new_id)
    assert_same(got, folder, sql)

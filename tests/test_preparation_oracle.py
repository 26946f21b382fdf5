import pytest

from taquilla.plans import ingest, preparation
from tests.oracle import assert_same

CASES = [
    (preparation.clean_strings, preparation.CLEAN_STRINGS_SQL),
    (preparation.drop_empty_rows, preparation.DROP_EMPTY_ROWS_SQL),
    (preparation.drop_duplicate_rows, preparation.DROP_DUPLICATE_ROWS_SQL),
    (preparation.derive_date_key, preparation.DERIVE_DATE_KEY_SQL),
    (preparation.normalize_room_type_job, preparation.NORMALIZE_ROOM_TYPE_SQL),
    (preparation.lookup_film, preparation.LOOKUP_FILM_SQL),
    (preparation.lookup_theatre, preparation.LOOKUP_THEATRE_SQL),
    (preparation.lookup_room, preparation.LOOKUP_ROOM_SQL),
    (preparation.lookup_room_type, preparation.LOOKUP_ROOM_TYPE_SQL),
    (preparation.collated_theatre_lookup, preparation.COLLATED_THEATRE_LOOKUP_SQL),
    (preparation.infer_numeric, preparation.INFER_NUMERIC_SQL),
    (ingest.inbox_scan, ingest.INBOX_SCAN_SQL),
    (ingest.load_report, ingest.LOAD_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_step_matches_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_same(job(spark, folder), folder, sql)

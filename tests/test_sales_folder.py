"""A watched folder of sales files, and JSON sheets nobody described."""

import json

import pytest
from taquilla.schema import WIDE_COLUMNS
from taquilla.streaming import folder as watched

# sales made up for these tests
SALE = dict(zip(WIDE_COLUMNS, (
    "1", "La Niebla", "Drama", "PG-13", "120", "2024-01-05", "Cine Sur", "Cali", "Sur", "3", "100", "2D", "2024-02-01", "2024", "2", "jueves",
    "0", "1", "40", "12000", "480000",
)))


def csv_text(*rows):
    return "\n".join([",".join(WIDE_COLUMNS), *[",".join(r) for r in rows]]) + "\n"


def test_each_file_is_staged_once_across_restarts(spark, tmp_path):
    inbox, staging, archive = tmp_path / "inbox", tmp_path / "staging", tmp_path / "archive"
    inbox.mkdir()
    run = lambda: watched.stage_sales_folder(spark, str(inbox), str(staging), str(tmp_path / "checkpoint"), str(archive), max_files_per_trigger=2)
    (inbox / "a.csv").write_text(csv_text(SALE.values(), SALE.values(), [*SALE.values(), "extra"]))
    (inbox / "bad.json").write_bytes(b"\xff" * 100)
    (inbox / "bad.xlsx").write_bytes(b"\xff" * 100)
    (inbox / "b.json").write_text(json.dumps([SALE, SALE | {"boletos_vendidos": "x"}]))
    (inbox / "note.txt").write_text("no sales")
    run()
    (inbox / "c.json").write_text(json.dumps(SALE))
    (inbox / "empty.csv").write_text("")
    (inbox / "short.csv").write_text("titulo_pelicula,ciudad\nx,y\n")
    run()
    run()
    log = {r.archivo: (r.estado, r.filas, r.boletos, r.descartadas) for r in watched.staged_files(spark, str(staging)).collect()}
    assert log == {
        "a.csv": ("cargado", 2, 80, 1), "b.json": ("cargado", 2, 40, 0), "c.json": ("cargado", 1, 40, 0),
        **{name: ("fallido", 0, 0, 0) for name in ("bad.json", "bad.xlsx", "short.csv")},
    }
    assert watched.staged_files(spark, str(staging)).count() == 6
    assert spark.read.parquet(str(staging / "ventas")).count() == 5
    assert spark.read.parquet(str(staging / "descartadas")).first().linea.endswith(",extra")
    assert sorted(p.name for p in archive.iterdir() if p.name[0] != ".") == ["a.csv", "b.json", "c.json"]
    assert sorted(p.name for p in inbox.iterdir() if p.name[0] != ".") == ["bad.json", "bad.xlsx", "empty.csv", "note.txt", "short.csv"]


def test_batch_stopped_before_its_files_moved_is_not_staged_again(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.csv").write_text(csv_text(SALE.values()))
    run = lambda: watched.stage_sales_folder(spark, str(inbox), str(tmp_path / "s"), str(tmp_path / "c"), str(tmp_path / "done"))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(watched, "archive_file", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    written = spark.read.parquet(str(tmp_path / "s" / "ventas")).inputFiles()
    run()
    assert spark.read.parquet(str(tmp_path / "s" / "ventas")).inputFiles() == written
    assert (tmp_path / "done" / "a.csv").exists()

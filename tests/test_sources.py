"""Readers on small files written by the tests (made-up records)."""

import cProfile
import io
import json
import pstats
import tracemalloc
import zipfile

import pytest

from taquilla.sources import inbox


def _tiny_workbook(sheet: str | None = None) -> bytes:
    sheet = sheet or (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>y</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c></row>'
        '<row r="3"/>'
        '<row r="4"><c r="B4" t="inlineStr"><is><t>z</t></is></c></row>'
        '</sheetData></worksheet>'
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    parts = {
        "xl/workbook.xml": '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships {ns}><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/></Relationships>',
        "xl/worksheets/sheet1.xml": sheet,
        "xl/sharedStrings.xml": '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        "<si><t>x</t></si><si><t>uno</t></si></sst>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for k, v in parts.items():
            z.writestr(k, v)
    return buf.getvalue()


def _long_sheet(rows: int, end: str = "</sheetData></worksheet>") -> str:
    head = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    return head + "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c></row>' for n in range(2, rows + 1)) + end


def test_inbox_rules(spark):
    rows = [(1, "entrada/a.CSV", 10), (2, "entrada/respaldo/b.csv", 10), (3, "entrada/notas.txt", 5),
            (4, "entrada/viejo.xls", 7), (5, "entrada/vacío.json", 0), (6, "entrada/roto.xlsx", 9)]
    manifest = spark.createDataFrame(rows, "id_entrega long, ruta string, bytes long")
    scan = {r.id_entrega: (r.tabla, r.formato) for r in inbox.inbox_scan(manifest).collect()}
    assert scan == {1: ("a", "csv"), 4: ("viejo", "xls"), 5: ("vacío", "json"), 6: ("roto", "xlsx")}
    counts = spark.createDataFrame([(1, 3)], "id_entrega long, filas long")
    report = {r.id_entrega: (r.estado, r.motivo) for r in inbox.load_report(manifest, counts).collect()}
    assert report == {1: ("cargado", None), 4: ("fallido", "no_soportado"), 5: ("fallido", "vacio"), 6: ("fallido", "ilegible")}


def test_manifest_of_a_real_folder(spark, tmp_path):
    inbox_dir = tmp_path / "entrada"
    (inbox_dir / "respaldo").mkdir(parents=True)
    (inbox_dir / "ventas_01.CSV").write_text("a\n1\n")
    (inbox_dir / "notas.txt").write_text("texto")
    (inbox_dir / "respaldo" / "viejo.csv").write_text("a\n2\n")
    manifest = inbox.folder_manifest(spark, str(inbox_dir))
    assert sorted(r.ruta for r in manifest.collect()) == ["entrada/notas.txt", "entrada/respaldo/viejo.csv", "entrada/ventas_01.CSV"]
    scan = inbox.inbox_scan(manifest).collect()
    assert [(r.ruta, r.tabla, r.formato) for r in scan] == [("entrada/ventas_01.CSV", "ventas_01", "csv")]

"""Workbook decoding: an exact round trip through a small workbook built
here, and error rows for files that are not workbooks."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa

from regiocusto.plans import collection
from regiocusto.sources import workbooks
from regiocusto.sources.batches import inputs, outputs

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(j):
    s = ""
    j += 1
    while j:
        j, r = divmod(j - 1, 26)
        s = chr(65 + r) + s
    return s


def make_xlsx(rows, shared_first=True, sheets=("Planilha1",)) -> bytes:
    """Write a minimal workbook: strings via the shared table (or inline), numbers as values.

    Every sheet named in ``sheets`` shows the same cells.
    """
    strings = []
    sheet_rows = []
    for i, cells in enumerate(rows):
        xs = []
        for j, v in enumerate(cells):
            ref = f"{_col(j)}{i + 1}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                xs.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif shared_first:
                strings.append(v)
                xs.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                xs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        if xs:
            sheet_rows.append(f'<row r="{i + 1}">{"".join(xs)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                                      + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId1"/>' for i, n in enumerate(sheets, 1))
                                      + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
            f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(sheet_rows)}'
                                               "</sheetData></worksheet>")
    return buf.getvalue()


def test_round_trip_and_error_rows(spark):
    grid = [["LEVANTAMENTO", None, None], [], ["ESTADO", "MUNICÍPIO", "PREÇO MÉDIO REVENDA"],
            ["BAHIA", None, "5,49"], ["SAO PAULO", "SANTOS", 43733]]
    # A workbook built here, and a copy cut short on purpose (a made-up corrupt file).
    good = make_xlsx(grid)
    inline = make_xlsx(grid, shared_first=False)
    payloads = spark.createDataFrame(
        [("a/resumo_2023-01-01_2023-01-07.xlsx", good), ("a/inline.xlsx", inline),
         ("a/cut.xlsx", good[:40]), ("a/page.xls", b"<html>erro</html>"),
         ("a/old.xls", bytes.fromhex("D0CF11E0A1B11AE1") + b"x" * 20)],
        "path string, content binary")
    out = workbooks.read_sheets(payloads).collect()
    for name in ("a/resumo_2023-01-01_2023-01-07.xlsx", "a/inline.xlsx"):
        rows = sorted((r.row_idx, list(r.cells)) for r in out if r.file == name)
        assert rows == [(0, ["LEVANTAMENTO"]), (2, ["ESTADO", "MUNICÍPIO", "PREÇO MÉDIO REVENDA"]),
                        (3, ["BAHIA", None, "5,49"]), (4, ["SAO PAULO", "SANTOS", "43733"])]
        assert all(r.sheet == "Planilha1" and r.error is None for r in out if r.file == name)
    errors = {r.file: r.error for r in out if r.error is not None}
    assert set(errors) == {"a/cut.xlsx", "a/page.xls", "a/old.xls"}
    assert "convert" in errors["a/old.xls"]


def test_every_sheet_is_read(spark):
    payloads = spark.createDataFrame([("a.xlsx", make_xlsx([["x"], ["y"]], sheets=("Jan", "Fev")))], "path string, content binary")
    rows = {(r.sheet, r.row_idx, r.cells[0]) for r in workbooks.read_sheets(payloads).collect()}
    assert rows == {(s, i, v) for s in ("Jan", "Fev") for i, v in enumerate("xy")}
    assert {r.sheet for r in workbooks.read_sheets(payloads, first_sheet_only=True).collect()} == {"Jan"}


def test_results_do_not_depend_on_batch_sizes():
    """The parsers hand back the same rows whatever the size of their input and output batches."""
    schema = pa.schema([("n", pa.int64()), ("t", pa.string())])
    table = pa.table({"n": list(range(50)), "t": ["é" * (i % 7) for i in range(50)]}, schema=schema)
    for size in (1, 10_000):
        for most in (1, 30, 10**9):
            out = list(outputs(inputs(table.to_batches(max_chunksize=size)), schema, most))
            assert pa.Table.from_batches(out).to_pylist() == table.to_pylist()
            assert len(out) == (50 if most == 1 else 1 if most == 10**9 else len(out))


def test_landed_payloads_each_give_rows_or_an_error(spark, sf_dir):
    out = collection.read_sheets(spark, sf_dir)
    paths = {r.path for r in spark.read.parquet(f"{sf_dir}/payloads.parquet").select("path").collect()}
    assert {r.file for r in out.select("file").distinct().collect()} == paths

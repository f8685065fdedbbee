"""Decode landed workbook bytes into cell-grid rows.

A workbook is a zip archive that cannot be split, so decoding is one task
per file inside an Arrow-batched ``mapInArrow`` pass, with the standard
``zipfile`` and ``xml.etree`` modules.  Shared and inline strings are
resolved, skipped cells become nulls at their column position, and numbers
(date serials included) keep the text stored in the sheet.  A file that
cannot be decoded yields one row with ``error`` set and no cells, so a bad
file is reported and the rest of the batch carries on.  Legacy binary
``.xls`` files are reported for conversion.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame

from regiocusto.session import ship_package
from regiocusto.sources.batches import inputs, outputs

GRID_SCHEMA = "file string, sheet string, row_idx int, cells array<string>, error string"
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text(si) for si in root.findall("m:si", NS)]


def _sheet_paths(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for s in wb.find("m:sheets", NS):
        target = targets[s.get(f"{{{NS['r']}}}id")].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def decode_xlsx(content: bytes, first_sheet_only: bool = False):
    """Yield ``(sheet, row_idx, cells)`` for each row of the workbook's sheets, or of the first one."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(zf)
    sheets = _sheet_paths(zf)
    for name, path in sheets[:1] if first_sheet_only else sheets:
        root = ET.fromstring(zf.read(path))
        data = root.find("m:sheetData", NS)
        next_row = 0
        for row in data.findall("m:row", NS):
            r = int(row.get("r")) - 1 if row.get("r") else next_row
            next_row = r + 1
            cells: dict[int, str | None] = {}
            col = 0
            for c in row.findall("m:c", NS):
                ref = c.get("r")
                if ref:
                    col = column_number(_REF.match(ref).group(1))
                kind = c.get("t")
                v = c.find("m:v", NS)
                if kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif kind == "inlineStr":
                    node = c.find("m:is", NS)
                    value = _text(node) if node is not None else None
                elif v is not None:
                    value = v.text
                else:
                    value = None
                cells[col] = value
                col += 1
            width = max(cells) + 1 if cells else 0
            yield name, r, [cells.get(j) for j in range(width)]


def workbook_rows(path: str, content: bytes | None, first_sheet_only: bool = False):
    """Grid rows ``(file, sheet, row_idx, cells, error)`` of one landed file.

    A file that cannot be decoded ends in a row with its error; the rows read
    before the fault stay.
    """
    content = content or b""
    if content[:8] == bytes.fromhex("D0CF11E0A1B11AE1"):
        yield path, None, None, None, "legacy .xls workbook: convert to .xlsx first"
    elif content[:4] != bytes.fromhex("504B0304"):
        yield path, None, None, None, "not a workbook (no zip signature)"
    else:
        try:
            for sheet, r, cells in decode_xlsx(content, first_sheet_only):
                yield path, sheet, r, cells, None
        except Exception as exc:
            yield path, None, None, None, f"{type(exc).__name__}: {exc}"


def read_sheets(payloads: DataFrame, first_sheet_only: bool = False) -> DataFrame:
    """Cell-grid rows of every sheet of every landed workbook, plus one error row per unreadable file."""
    ship_package(payloads.sparkSession)
    schema = pa.schema([("file", pa.string()), ("sheet", pa.string()), ("row_idx", pa.int32()),
                        ("cells", pa.list_(pa.string())), ("error", pa.string())])

    def decode(batches):
        rows = (row for path, content in inputs(batches) for row in workbook_rows(path, content, first_sheet_only))
        return outputs(rows, schema)

    return payloads.select("path", "content").mapInArrow(decode, GRID_SCHEMA)

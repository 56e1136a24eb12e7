"""The task-side decoder on hand-written workbook XML."""

from __future__ import annotations

import io
import zipfile

import pytest

from conftest import make_workbook
from gridloom.sources.cells import (
    SheetSpec, WorkbookError, column_index, column_letters, decode_workbook, format_kind, unescape_text,
)


def rows_of(data: bytes, **spec):
    date1904, rows = decode_workbook(data, SheetSpec(**spec))
    return date1904, [(r.sheet_row, r.row_kind, r.kinds, r.values) for r in rows]


def test_column_letters_round_trip():
    for i in (0, 1, 25, 26, 27, 701, 702, 16383):
        assert column_index(column_letters(i)) == i
    assert column_letters(0) == "A" and column_letters(27) == "AB" and column_letters(16383) == "XFD"


def test_string_storage_kinds_give_the_same_text():
    shared = ["plain", "<si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>phonetic</t></rPh></si>"]
    body = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="C1" t="inlineStr"><is><t>inline</t></is></c>'
            '<c r="D1" t="str"><f>A1</f><v>formula</v></c></row>')
    _, rows = rows_of(make_workbook({"S": ("sheet1.xml", body)}, shared), header=False)
    assert rows == [(0, "d", "ssss", ["plain", "rich", "inline", "formula"])]


def test_escapes():
    assert unescape_text("a_x000D_b") == "a\rb"
    shared = ["a&amp;b", "x_x000D_y", "_x005F_x000D_"]
    body = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
    _, rows = rows_of(make_workbook({"S": ("sheet1.xml", body)}, shared), header=False)
    assert rows[0][3] == ["a&b", "x\ry", "_x000D_"]


def test_sparse_row_and_missing_references():
    body = ('<row r="2"><c r="A2"><v>1</v></c><c r="D2"><v>4</v></c></row>'
            '<row><c><v>5</v></c><c><v>6</v></c></row>')
    _, rows = rows_of(make_workbook({"S": ("sheet1.xml", body)}), header=False)
    assert rows[0] == (1, "d", "n__n", ["1", None, None, "4"])
    assert rows[1] == (2, "d", "nn", ["5", "6"])


def test_first_tab_is_found_through_relationships():
    book = make_workbook({"First": ("sheet3.xml", '<row r="1"><c r="A1"><v>3</v></c></row>'),
                          "Second": ("sheet1.xml", '<row r="1"><c r="A1"><v>1</v></c></row>')})
    _, rows = rows_of(book, header=False)
    assert rows[0][3] == ["3"]
    _, rows = rows_of(book, header=False, sheet="Second")
    assert rows[0][3] == ["1"]
    with pytest.raises(WorkbookError, match="no sheet named"):
        rows_of(book, sheet="Missing")


def test_cell_kinds_dates_booleans_errors():
    body = ('<row r="1"><c r="A1" s="1"><v>45292</v></c><c r="B1" s="2"><v>45292.5</v></c>'
            '<c r="C1" t="b"><v>1</v></c><c r="D1" t="e"><v>#DIV/0!</v></c><c r="E1" s="1"/></row>')
    _, rows = rows_of(make_workbook({"S": ("sheet1.xml", body)}), header=False)
    assert rows[0][2:] == ("dtbe", ["2024-01-01 00:00:00.000", "2024-01-01 12:00:00.000", "true", "#DIV/0!"])


def test_serials_in_both_date_systems():
    from gridloom.sources.cells import serial_text

    assert serial_text("59", False) == "1900-02-28 00:00:00.000"
    assert serial_text("60", False) == "60"
    assert serial_text("61", False) == "1900-03-01 00:00:00.000"
    assert serial_text("45292.5", False) == "2024-01-01 12:00:00.000"
    assert serial_text("43830", True) == "2024-01-01 00:00:00.000"
    assert serial_text("45522.793969907", False) == "2024-08-18 19:03:19.000"
    assert serial_text("-1", False) == "-1"


def test_date1904_flag():
    d, _ = rows_of(make_workbook({"S": ("sheet1.xml", "")}, date1904=True), header=False)
    assert d is True


def test_format_kinds():
    assert format_kind("dd.mm.yyyy") == "d"
    assert format_kind("[$-407]dd mmmm yyyy") == "d"
    assert format_kind("yyyy-mm-dd hh:mm:ss.000") == "t"
    assert format_kind("#,##0.00") is None
    assert format_kind('"Total "0.00') is None
    assert format_kind("General") is None


def test_regions_header_footer_limits():
    body = "".join(f'<row r="{r}"><c r="B{r}"><v>{r}</v></c><c r="C{r}"><v>{r * 10}</v></c></row>'
                   for r in (1, 2, 3, 5, 6, 7, 8))
    book = make_workbook({"S": ("sheet1.xml", body)})
    _, rows = rows_of(book, first_row=1, first_col=1, last_col=1, ignore_after_header=1, skip_footer=2)
    assert [(r, k, v) for r, k, _, v in rows] == [(1, "h", ["2"]), (4, "d", ["5"]), (5, "d", ["6"])]
    _, rows = rows_of(book, n_rows=3)
    assert [r for r, k, _, _ in rows if k == "d"] == [1, 2]
    _, rows = rows_of(book, keep_undefined_rows=True)
    assert [r for r, k, _, _ in rows if k == "d"] == [1, 2, 3, 4, 5, 6, 7]
    assert rows[3][0] == 3 and rows[3][3] == []
    _, rows = rows_of(book, skip_footer=2, mark_footer=True)
    assert [(r, k) for r, k, _, _ in rows][-2:] == [(6, "f"), (7, "f")]


def test_header_check_names_mismatch():
    book = make_workbook({"S": ("sheet1.xml", '<row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c></row>')})
    with pytest.raises(WorkbookError, match="differs"):
        rows_of(book, expected_header=["b"])


def test_rejects_doctype_and_broken_zip():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("_rels/.rels", '<!DOCTYPE x [<!ENTITY a "b">]><Relationships/>')
    with pytest.raises(WorkbookError):
        rows_of(out.getvalue())
    good = make_workbook({"S": ("sheet1.xml", "")})
    # Cut in half on purpose: a made-up damaged package.
    with pytest.raises(WorkbookError, match="not a workbook"):
        rows_of(good[: len(good) // 2])


def _both_paths(data: bytes, sheet=None, first_col=0, last_col=None):
    import gridloom.sources.cells as c

    zf = c.open_package(data)
    info = c.workbook_info(zf)
    _, part = c.choose_sheet(info, sheet)
    sst, styles = c.shared_strings(zf, info), c.style_kinds(zf, info)
    fast = c.sheet_cells(zf, part, sst, styles, first_col, last_col, info.date1904)
    slow = c.iter_sheet_cells(zf, part, sst, styles, first_col, last_col, info.date1904)
    return list(fast), list(slow)


def test_fast_and_parser_paths_agree_on_every_landed_workbook(tables_root):
    import os

    import pyarrow.parquet as pq

    from gridloom.sources.cells import WorkbookError, open_package, workbook_info

    for folder in ("sf0.01", "odd"):
        for f in pq.read_table(os.path.join(tables_root, folder, "workbook_files.parquet")).to_pylist():
            try:
                info = workbook_info(open_package(f["content"]))
            except WorkbookError:
                continue
            for name, _, _ in info.sheets:
                fast, slow = _both_paths(f["content"], name)
                assert fast == slow, (f["path"], name)
                fast, slow = _both_paths(f["content"], name, first_col=1, last_col=3)
                assert fast == slow, (f["path"], name)


def test_fast_path_falls_back_or_agrees_on_odd_markup():
    bodies = [
        '<row r="1"><c r="A1" s="0" t="s"><v>0</v></c><c t="b" r="B1"><v>1</v></c></row>',
        '<row><c><v>1</v></c><c r="C1"><f>A1</f><v>2</v></c></row><row r="3"/>',
        '<row r="1"><c r="A1"><!-- note --><v>1</v></c></row>',
        '<row r="1"><c r="A1" t="inlineStr"><is><r><t>a&amp;</t></r><r><t>b</t></r><rPh><t>x</t></rPh></is></c></row>',
        '<row r="1"><c r="A1" t="str"><f t="shared" si="0"/><v>x&lt;y</v></c><c r="B1" t="e"><v>#N/A</v></c></row>',
    ]
    for body in bodies:
        fast, slow = _both_paths(make_workbook({"S": ("sheet1.xml", body)}, ["s0"]))
        assert fast is None or fast == slow, body


def test_namespace_prefixed_sheets_decode_alike():
    import io
    import zipfile

    good = make_workbook({"S": ("sheet1.xml", "")})
    body = ('<x:worksheet xmlns:x="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><x:sheetData>'
            '<x:row r="1"><x:c r="A1" t="inlineStr"><x:is><x:t>p</x:t></x:is></x:c><x:c r="B1"><x:v>2</x:v></x:c>'
            '</x:row></x:sheetData></x:worksheet>')
    src = zipfile.ZipFile(io.BytesIO(good))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for item in src.infolist():
            zf.writestr(item, body if item.filename == "xl/worksheets/sheet1.xml" else src.read(item.filename))
    fast, slow = _both_paths(out.getvalue())
    assert slow == [(0, {0: ("s", "p"), 1: ("n", "2")})]
    assert fast is None or fast == slow


def test_iso_date_cells_become_dates():
    body = ('<row r="1"><c r="A1" t="d"><v>2024-03-05</v></c><c r="B1" t="d"><v>2024-03-05T14:30:15.5</v></c>'
            '<c r="C1" t="d"><v>not a date</v></c></row>')
    fast, slow = _both_paths(make_workbook({"S": ("sheet1.xml", body)}))
    assert slow == [(0, {0: ("d", "2024-03-05 00:00:00.000"), 1: ("t", "2024-03-05 14:30:15.500"),
                         2: ("s", "not a date")})]
    assert fast is None or fast == slow

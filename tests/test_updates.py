"""Appending to and replacing sheets of existing workbooks."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from conftest import files_frame, make_workbook
from gridloom.sinks.package import last_used_row
from gridloom.sinks.updates import update_workbooks


def book() -> bytes:
    claims = ('<row r="1"><c r="A1" t="inlineStr"><is><t>h</t></is></c></row>'
              '<row r="2"><c r="A2"><v>1</v></c></row><row r="5"><c r="B5"><v>2</v></c></row>')
    summary = '<row r="1"><c r="A1" t="inlineStr"><is><t>summary</t></is></c></row>'
    return make_workbook({"Claims": ("sheet3.xml", claims), "Summary": ("sheet1.xml", summary)},
                         parts={"xl/calcChain.xml": "<calcChain/>"})


def updates(spark):
    rows = [("/l/a.xlsx", "Claims", 3, dt.date(2024, 1, 2)), ("/l/a.xlsx", "Claims", 1, dt.date(2024, 1, 1)),
            ("/l/a.xlsx", "Extra", 2, None), ("/l/new.xlsx", "Sheet1", 9, dt.date(2024, 5, 1))]
    return spark.createDataFrame(rows, "target_path string, sheet_name string, update_id bigint, posted date")


def test_last_used_row():
    assert last_used_row(b'<sheetData><row r="3"><c r="A3"/></row><row r="9"></row></sheetData>') == 2


def test_append_keeps_other_parts_and_adds_sheets(spark, scratch):
    original = book()
    files = files_frame(spark, {"/l/a.xlsx": original})
    m = update_workbooks(updates(spark), files, scratch, mode="append", orderBy=["update_id"],
                         columns=["update_id", "posted"]).collect()
    got = {(r["target_path"], r["sheet_name"]): r for r in m}
    assert got[("/l/a.xlsx", "Claims")]["first_row"] == 5 and got[("/l/a.xlsx", "Claims")]["sheet_existed"]
    assert got[("/l/a.xlsx", "Extra")]["sheet_existed"] is False
    assert got[("/l/new.xlsx", "Sheet1")]["book_existed"] is False
    out = os.path.join(scratch, "l/a.xlsx")
    with zipfile.ZipFile(out) as new, zipfile.ZipFile(__import__("io").BytesIO(original)) as old:
        assert new.read("xl/worksheets/sheet1.xml") == old.read("xl/worksheets/sheet1.xml")
        claims = new.read("xl/worksheets/sheet3.xml").decode()
        assert '<row r="6"><c r="A6"><v>1</v></c>' in claims and '<row r="7"><c r="A7"><v>3</v></c>' in claims
        assert b'name="Extra"' in new.read("xl/workbook.xml")
        assert "xl/calcChain.xml" in new.namelist()
    assert os.path.exists(os.path.join(scratch, "l/new.xlsx"))


def test_replace_keeps_position_and_drops_calc_chain(spark, scratch):
    files = files_frame(spark, {"/l/a.xlsx": book()})
    m = update_workbooks(updates(spark), files, scratch, mode="overwrite", orderBy=["update_id"],
                         columns=["update_id", "posted"]).collect()
    tabs = [r["tabs"] for r in m if r["target_path"] == "/l/a.xlsx"][0]
    assert tabs == ["Claims", "Summary", "Extra"]
    with zipfile.ZipFile(os.path.join(scratch, "l/a.xlsx")) as zf:
        assert "xl/calcChain.xml" not in zf.namelist()
        claims = zf.read("xl/worksheets/sheet3.xml").decode()
        assert "summary" not in claims and '<row r="2"><c r="A2"><v>1</v></c>' in claims
        assert b"calcChain" not in zf.read("[Content_Types].xml")


def test_append_continues_the_index(spark, scratch):
    head = ('<row r="1"><c r="B1" t="inlineStr"><is><t>update_id</t></is></c></row>'
            '<row r="2"><c r="A2"><v>0</v></c><c r="B2"><v>5</v></c></row>'
            '<row r="3"><c r="A3"><v>1</v></c><c r="B3"><v>6</v></c></row>')
    files = files_frame(spark, {"/l/i.xlsx": make_workbook({"Data": ("sheet1.xml", head)})})
    rows = spark.createDataFrame([("/l/i.xlsx", "Data", 7), ("/l/i.xlsx", "Data", 8)],
                                 "target_path string, sheet_name string, update_id bigint")
    update_workbooks(rows, files, scratch, mode="append", orderBy=["update_id"], columns=["update_id"],
                     index=True).collect()
    with zipfile.ZipFile(os.path.join(scratch, "l/i.xlsx")) as zf:
        xml = zf.read("xl/worksheets/sheet1.xml").decode()
    assert '<row r="4"><c r="A4"><v>2</v></c><c r="B4"><v>7</v></c></row>' in xml
    assert '<row r="5"><c r="A5"><v>3</v></c><c r="B5"><v>8</v></c></row>' in xml

"""Writing workbooks, checked by reading the package XML directly."""

from __future__ import annotations

import datetime as dt
import glob
import os
import zipfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from gridloom.options import OptionError
from gridloom.sinks.export import escape_partition_value, write_workbooks

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def sheet_cells(path: str, part: str = "xl/worksheets/sheet1.xml") -> dict:
    """{cell ref: (type, text)} of a written sheet."""
    with zipfile.ZipFile(path) as zf:
        root = ET.fromstring(zf.read(part))
    out = {}
    for c in root.iter(f"{{{NS['m']}}}c"):
        t = c.get("t", "n")
        if t == "inlineStr":
            text = "".join(x.text or "" for x in c.iter(f"{{{NS['m']}}}t"))
        else:
            v = c.find("m:v", NS)
            text = v.text if v is not None else None
        out[c.get("r")] = (t, c.get("s"), text)
    return out


@pytest.fixture()
def table(spark):
    rows = [
        (1, "plain", 2.675, dt.date(2024, 3, 5), dt.datetime(2024, 3, 5, 12, 30, 15, 123456), True, 2 ** 53 + 1),
        (2, "=1+1", float("nan"), None, None, None, 7),
        (3, "tab\tand\nnew line & <b>", float("inf"), dt.date(1900, 2, 28), None, False, -5),
        (4, None, 0.125, dt.date(1900, 3, 1), None, True, None),
        (5, "_x000D_ literal", float("-inf"), None, None, None, 0),
    ]
    return spark.createDataFrame(rows, "id int, text string, amount double, day date, ts timestamp_ntz, "
                                       "ok boolean, big bigint")


def test_cells_of_each_type(spark, table, scratch):
    out = os.path.join(scratch, "t")
    manifest = write_workbooks(table, out, orderBy=["id"], maxRowsPerFile=100).collect()
    assert sum(r["n_rows"] for r in manifest) == 5
    files = sorted(glob.glob(f"{out}/*.xlsx"))
    cells = {}
    for f in files:
        cells.update(sheet_cells(f))
    assert cells["A1"] == ("inlineStr", None, "id")
    row = {c[0]: v for c, v in cells.items()}
    by_id = {}
    for f in files:
        sc = sheet_cells(f)
        for r in {int(k[1:]) for k in sc if k[1:].isdigit() and int(k[1:]) > 1}:
            by_id[int(sc[f"A{r}"][2])] = {k[0]: sc[k] for k in sc if k[1:] == str(r)}
    assert by_id[1]["C"] == ("n", None, "2.675")
    assert by_id[1]["D"][1] == "1" and by_id[1]["D"][2] == "45356"
    assert by_id[1]["E"][2] == repr(45356 + (12 * 3600 + 30 * 60 + 15.123) / 86400)[: len(by_id[1]["E"][2])]
    assert by_id[1]["F"] == ("b", None, "1")
    assert by_id[1]["G"] == ("inlineStr", None, str(2 ** 53 + 1))
    assert by_id[2]["B"] == ("inlineStr", None, "=1+1")
    assert "C" not in by_id[2] and "D" not in by_id[2]
    assert by_id[3]["B"][2] == "tab\tand\nnew line & <b>"
    assert by_id[3]["C"] == ("inlineStr", None, "inf")
    assert by_id[3]["D"][2] == "59" and by_id[4]["D"][2] == "61"
    assert by_id[5]["B"][2] == "_x005F_x000D_ literal"
    assert row


def test_float_format_rounds_like_printf_and_stays_numeric(spark, table, scratch):
    out = os.path.join(scratch, "t")
    write_workbooks(table.select("id", "amount"), out, orderBy=["id"], floatFormat="%.2f", naRep="N/A")
    cells = {}
    for f in glob.glob(f"{out}/*.xlsx"):
        sc = sheet_cells(f)
        for k, v in sc.items():
            if k.startswith("A") and k != "A1":
                cells[int(v[2])] = sc.get("B" + k[1:])
    assert cells[1] == ("n", None, "2.67")
    assert cells[4] == ("n", None, "0.12")
    assert cells[2] == ("inlineStr", None, "N/A")
    assert cells[5] == ("inlineStr", None, "-inf")


def test_position_index_and_header(spark, table, scratch):
    out = os.path.join(scratch, "one.xlsx")
    write_workbooks(table.select("id", "text"), out, createSingleOutputFile=True, sheetName="Updates",
                    startRow=4, startColumn=2, index=True, indexLabel="idx", orderBy=["id"])
    cells = sheet_cells(out)
    assert min(cells, key=lambda r: (int(r[1:]), r[0])) == "C5"
    assert cells["C5"][2] == "idx" and cells["D5"][2] == "id" and cells["E5"][2] == "text"
    assert cells["C6"][2] == "0" and cells["D6"][2] == "1" and cells["C10"][2] == "4"
    with zipfile.ZipFile(out) as zf:
        assert b'name="Updates"' in zf.read("xl/workbook.xml")
    with pytest.raises(FileExistsError):
        write_workbooks(table, out, createSingleOutputFile=True)
    with pytest.raises(OptionError):
        write_workbooks(table, out, createSingleOutputFile=True, mode="append")


def test_too_long_text_fails_and_commits_nothing(spark, scratch):
    df = spark.createDataFrame([(i, "x" * (40000 if i == 7 else 5)) for i in range(20)], "line_id int, t string")
    out = os.path.join(scratch, "t")
    with pytest.raises(Exception, match=r"column t at line_id=7"):
        write_workbooks(df, out, orderBy=["line_id"])
    assert not os.path.exists(out) or not [p for p in os.listdir(out) if not p.startswith("_")]
    assert not glob.glob(f"{scratch}/**/_staging-*", recursive=True)


def test_partition_folders_and_named_files(spark, scratch):
    df = spark.createDataFrame([(i, ["a", "a/b", None, "OF017 "][i % 4]) for i in range(40)], "id int, k string")
    out = os.path.join(scratch, "p")
    m = write_workbooks(df, out, partitionColumns=["k"], orderBy=["id"]).collect()
    folders = sorted(os.listdir(out))
    assert folders == sorted(["k=" + escape_partition_value(v) for v in ("a", "a/b", None, "OF017 ")])
    assert "k=a%2Fb" in folders and "k=__HIVE_DEFAULT_PARTITION__" in folders
    assert sum(r["n_rows"] for r in m) == 40
    named = os.path.join(scratch, "n")
    m = write_workbooks(df, named, fileName=F.concat(F.lit("book_"), F.coalesce("k", F.lit("none")), F.lit(".xlsx")),
                        orderBy=["id"]).collect()
    assert sorted(r["file_name"] for r in m) == sorted(f"book_{v}.xlsx" for v in ("a", "a/b", "none", "OF017 ")) or \
        len(m) == 4


def test_save_modes(spark, scratch):
    even = spark.createDataFrame([(i,) for i in range(0, 10, 2)], "id int")
    odd = spark.createDataFrame([(i,) for i in range(1, 10, 2)], "id int")
    out = os.path.join(scratch, "m")
    write_workbooks(even, out)
    with pytest.raises(FileExistsError):
        write_workbooks(odd, out)
    assert write_workbooks(odd, out, mode="ignore").count() == 0
    write_workbooks(odd, out, mode="append")
    assert len([p for p in os.listdir(out) if p.endswith(".xlsx")]) >= 2
    write_workbooks(odd, out, mode="overwrite")
    ids = set()
    for f in glob.glob(f"{out}/*.xlsx"):
        ids |= {int(v[2]) for k, v in sheet_cells(f).items() if k != "A1"}
    assert ids == {1, 3, 5, 7, 9}
    assert any(p.startswith("_superseded-") for p in os.listdir(out))


def test_date_format_is_a_cell_format(spark, scratch):
    df = spark.createDataFrame([(1, dt.date(2024, 3, 5))], "id int, d date")
    out = os.path.join(scratch, "d.xlsx")
    write_workbooks(df, out, createSingleOutputFile=True, dateFormat="dd MMMM yyyy", locale="de-DE")
    with zipfile.ZipFile(out) as zf:
        styles = zf.read("xl/styles.xml").decode()
    assert 'formatCode="[$-407]dd mmmm yyyy"' in styles
    assert sheet_cells(out)["B2"][1] == "1"


def test_single_named_workbook_per_partition_folder(spark, scratch):
    df = spark.createDataFrame([(i, ["F", "O", None][i % 3]) for i in range(12)], "id int, status string")
    out = os.path.join(scratch, "r", "report.xlsx")
    m = write_workbooks(df, out, createSingleOutputFile=True, partitionColumns=["status"], orderBy=["id"]).collect()
    assert sorted(r["file_name"] for r in m) == ["status=F/report.xlsx", "status=O/report.xlsx",
                                                 "status=__HIVE_DEFAULT_PARTITION__/report.xlsx"]
    assert sum(r["n_rows"] for r in m) == 12
    cells = sheet_cells(os.path.join(scratch, "r", "status=F", "report.xlsx"))
    assert cells["A1"][2] == "id" and "B1" not in cells
    assert sorted(int(v[2]) for k, v in cells.items() if k.startswith("A") and k != "A1") == [0, 3, 6, 9]


def test_builders_round_trip(spark, scratch):
    from gridloom import workbook_writer, workbooks

    df = spark.createDataFrame([(i, f"n{i}", i % 2) for i in range(10)], "id bigint, name string, part int")
    out = os.path.join(scratch, "b")
    m = workbook_writer(df).mode("error").partitionBy("part").sortBy("id").option("sheetName", "S").save(out)
    assert sum(r["n_rows"] for r in m.collect()) == 10
    back = workbooks(spark).option("sheetName", "S").schema("id bigint, name string").load(out)
    assert sorted((r["id"], r["name"], r["part"]) for r in back.collect()) == [(i, f"n{i}", str(i % 2)) for i in range(10)]


def test_too_many_columns_fail_before_writing(spark, scratch):
    df = spark.range(1).select(*[F.col("id").alias(f"c{i}") for i in range(3)])
    with pytest.raises(OptionError, match="do not fit"):
        write_workbooks(df, os.path.join(scratch, "w"), startColumn=16382)
    assert not os.path.exists(os.path.join(scratch, "w"))

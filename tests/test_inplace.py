"""Updating stored workbooks in place, runs that fail or die included."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from conftest import make_workbook
from pyspark.sql import functions as F

from gridloom.options import OptionError
from gridloom.plans import storage
from gridloom.sinks import inplace
from gridloom.sinks.export import write_workbooks
from gridloom.sources.workbooks import cell, scan_cells

CELL = '<row r="{r}"><c r="A{r}"><v>{v}</v></c></row>'


def store(root: str) -> dict:
    books = {}
    for name in ("l/a.xlsx", "l/b.xlsx", "l/untouched.xlsx"):
        rows = "".join(CELL.format(r=i + 1, v=100 + i) for i in range(3))
        books[name] = make_workbook({"Claims": ("sheet1.xml", rows), "Other": ("sheet2.xml", CELL.format(r=1, v=7))})
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(books[name])
    return books


def read(root: str, name: str) -> bytes:
    with open(os.path.join(root, name), "rb") as fh:
        return fh.read()


def numbers(spark, root: str, name: str, sheet: str) -> list:
    rows = scan_cells(spark, os.path.join(root, name), sheetName=sheet, header=False).raw
    return [(r[0], r[1]) for r in rows.select("sheet_row", cell(0, "bigint")).orderBy("sheet_row").collect()]


def updates(spark, rows):
    return spark.createDataFrame(rows, "target_path string, sheet_name string, n bigint")


def test_second_run_continues_below_the_first(spark, scratch):
    before = store(scratch)
    first = [("/l/a.xlsx", "Claims", 2), ("/l/a.xlsx", "Claims", 1), ("/l/a.xlsx", "New", 5), ("/l/made.xlsx", None, 8)]
    inplace.update_in_place(updates(spark, first), scratch, mode="append", orderBy=["n"])
    second = inplace.update_in_place(updates(spark, [(t, s, n + 10) for t, s, n in first]), scratch, mode="append", orderBy=["n"])
    assert {(r["target_path"], r["sheet_name"]): (r["first_row"], r["sheet_existed"]) for r in second.collect()} == {
        ("/l/a.xlsx", "Claims"): (5, True), ("/l/a.xlsx", "New"): (2, True), ("/l/made.xlsx", "Sheet1"): (2, True)}
    assert numbers(spark, scratch, "l/a.xlsx", "Claims") == [(0, 100), (1, 101), (2, 102), (3, 1), (4, 2), (5, 11), (6, 12)]
    assert numbers(spark, scratch, "l/a.xlsx", "New")[1:] == [(1, 5), (2, 15)]
    assert numbers(spark, scratch, "l/made.xlsx", "Sheet1")[1:] == [(1, 8), (2, 18)]
    assert all(read(scratch, n) == before[n] for n in ("l/b.xlsx", "l/untouched.xlsx"))


def test_without_a_mode_existing_workbooks_are_refused(spark, scratch):
    before = store(scratch)
    rows = updates(spark, [("/l/a.xlsx", "Claims", 1), ("/l/made.xlsx", "Claims", 1)])
    with pytest.raises(Exception, match="exists; choose the mode"):
        inplace.update_in_place(rows, scratch)
    assert read(scratch, "l/a.xlsx") == before["l/a.xlsx"] and not os.path.exists(os.path.join(scratch, "l/made.xlsx"))
    inplace.update_in_place(rows.where("target_path like '%made%'"), scratch)
    assert numbers(spark, scratch, "l/made.xlsx", "Claims")[1:] == [(1, 1)]


def test_failed_run_leaves_the_old_workbooks(spark, scratch):
    before = store(scratch)
    with open(os.path.join(scratch, "l/b.xlsx"), "wb") as fh:
        fh.write(b"no workbook")
    with pytest.raises(Exception):
        inplace.update_in_place(updates(spark, [("/l/a.xlsx", "Claims", 1), ("/l/b.xlsx", "Claims", 1)]), scratch, mode="append")
    assert read(scratch, "l/a.xlsx") == before["l/a.xlsx"]
    # The next run takes no notice of the failed one.
    inplace.update_in_place(updates(spark, [("/l/a.xlsx", "Claims", 1)]), scratch, mode="append")
    assert numbers(spark, scratch, "l/a.xlsx", "Claims")[3:] == [(3, 1)]


@pytest.mark.parametrize("moved", [0, 1])
def test_run_that_died_while_replacing_is_carried_out_by_the_next(spark, scratch, monkeypatch, moved):
    store(scratch)

    def dies(session, root, run_dir):
        plan = session.read.parquet(os.path.join(run_dir, "plan")).orderBy("target_path").collect()
        for r in plan[:moved]:
            storage.move(r["staged_path"], os.path.join(root, r["target_path"].lstrip("/")))
        raise RuntimeError("the driver is gone")

    rows = [("/l/a.xlsx", "Claims", 1), ("/l/b.xlsx", "Claims", 1)]
    with monkeypatch.context() as m:
        m.setattr(inplace, "_carry_out", dies)
        with pytest.raises(RuntimeError, match="gone"):
            inplace.update_in_place(updates(spark, rows), scratch, mode="append")
    for name in ("l/a.xlsx", "l/b.xlsx"):
        assert zipfile.ZipFile(io.BytesIO(read(scratch, name))).testzip() is None
    inplace.update_in_place(updates(spark, [(t, s, 2) for t, s, _ in rows]), scratch, mode="append")
    for name in ("l/a.xlsx", "l/b.xlsx"):
        assert numbers(spark, scratch, name, "Claims")[3:] == [(3, 1), (4, 2)]
    assert inplace.finish_interrupted(spark, scratch) == 0


def test_writer_option_updates_a_workbook_in_place(spark, scratch):
    before = store(scratch)
    path = os.path.join(scratch, "l/a.xlsx")
    df = spark.range(2).select(F.col("id").alias("n"))
    write_workbooks(df, path, pandasWriteMode="append", sheetName="Claims", orderBy=["n"])
    assert numbers(spark, scratch, "l/a.xlsx", "Claims")[3:] == [(3, 0), (4, 1)]
    write_workbooks(df, path, pandasWriteMode="overwrite", sheetName="Other", orderBy=["n"])
    assert numbers(spark, scratch, "l/a.xlsx", "Other")[1:] == [(1, 0), (2, 1)]
    assert numbers(spark, scratch, "l/a.xlsx", "Claims")[3:] == [(3, 0), (4, 1)]
    assert read(scratch, "l/b.xlsx") == before["l/b.xlsx"]
    with pytest.raises(OptionError, match="workbookPassword"):
        write_workbooks(df, path, pandasWriteMode="append", workbookPassword="made-up")

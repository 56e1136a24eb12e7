"""Nothing in the files or rows gets lost or changed on the way in or out."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conftest import files_frame, make_workbook
from gridloom import read_workbooks, write_workbooks
from gridloom.functions.sql import plain_number
from gridloom.plans import storage
from gridloom.sinks.updates import update_workbooks


def sheet(rows: list) -> str:
    cell = lambda c, r, v: f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
    return "".join(f'<row r="{r}">{"".join(cell(c, r, v) for c, v in enumerate(row))}</row>' for r, row in enumerate(rows, 1))


def book(rows: list, **options) -> bytes:
    return make_workbook({"Sheet1": ("sheet1.xml", sheet(rows))}, **options)


def test_types_from_an_excerpt_load_every_row(spark):
    files = files_frame(spark, {"/in/a.xlsx": book([["n"]] + [[str(i)] for i in range(50)])})
    assert read_workbooks(spark, "/in", files=files, inferSchema=True, excerptSize=5).count() == 50


def test_cells_right_of_the_header_keep_a_column(spark):
    files = files_frame(spark, {"/in/a.xlsx": book([["a"], ["1", "2", "3"]])})
    table = read_workbooks(spark, "/in", files=files)
    assert table.columns == ["a", "_c1", "_c2"] and tuple(table.first()) == ("1", "2", "3")


def test_empty_workbooks_before_the_first_header_do_no_harm(spark):
    books = {f"/in/{i}.xlsx": book([]) for i in range(9)} | {"/in/z.xlsx": book([["a"], ["1"]])}
    table = read_workbooks(spark, "/in", files=files_frame(spark, books))
    assert [tuple(r) for r in table.collect()] == [("1",)]


def test_a_file_outside_the_folders_keeps_the_folder_columns(spark):
    books = {"/in/a.xlsx": book([["a"], ["1"]]), "/in/k=x/b.xlsx": book([["a"], ["2"]])}
    table = read_workbooks(spark, "/in", files=files_frame(spark, books))
    assert {(r["a"], r["k"]) for r in table.collect()} == {("1", None), ("2", "x")}


def test_partition_values_survive(spark, scratch):
    values = [None, "a+b", "a/b", "50%", "x y"]
    out = os.path.join(scratch, "t")
    write_workbooks(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, k string"), out, partitionColumns=["k"])
    back = read_workbooks(spark, out).select(F.col("i").cast("int"), "k").collect()
    assert {r["i"]: r["k"] for r in back} == dict(enumerate(values))


@pytest.mark.parametrize("mode", ["append", "overwrite"])
@pytest.mark.parametrize("date1904", [False, True])
def test_updates_keep_dates_whole_numbers_and_rows_without_a_sheet(spark, scratch, mode, date1904):
    big = (1 << 53) + 1
    updates = spark.createDataFrame([("/b.xlsx", None, dt.date(2024, 3, 5), big), ("/b.xlsx", None, None, None)],
                                    "target_path string, sheet_name string, day date, n bigint")
    books = spark.createDataFrame([("/b.xlsx", bytearray(book([["day", "n"]], date1904=date1904)))], "path string, content binary")
    update_workbooks(updates, books, scratch, mode=mode, orderBy=["n"])
    rows = read_workbooks(spark, scratch, sheetName="Sheet1", schema=StructType.fromDDL("day date, n bigint")).collect()
    assert [tuple(r) for r in rows if r["n"]] == [(dt.date(2024, 3, 5), big)]


def test_failed_overwrite_leaves_the_old_files(spark, scratch, monkeypatch):
    out = os.path.join(scratch, "t")
    write_workbooks(spark.range(3), out)
    before = storage.visible_entries(out)

    def fail(pairs):
        raise OSError("no space")

    monkeypatch.setattr(storage, "move_all", fail)
    with pytest.raises(OSError):
        write_workbooks(spark.range(5), out, mode="overwrite")
    assert storage.visible_entries(out) == before


@pytest.mark.parametrize("text, plain", [
    ("1e-20", "0.00000000000000000001"), ("1.5e+25", "15000000000000000000000000"), ("-1.2345678901234567e-05", "-0.000012345678901234567"),
    ("1.25E2", "125"), ("12.50", "12.5"), ("abc", "abc")])
def test_plain_numbers_keep_their_digits(spark, text, plain):
    assert spark.range(1).select(F.lit(text).alias("v")).select(F.expr(plain_number("v"))).first()[0] == plain

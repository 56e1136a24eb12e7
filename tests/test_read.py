"""Reading folders of workbooks: options, naming, typing and parse modes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conftest import files_frame, make_workbook
from gridloom.options import OptionError
from gridloom.sources.workbooks import read_with_quarantine, read_workbooks, scan_cells

HEADER = ('<row r="1"><c r="A1" t="inlineStr"><is><t>ref</t></is></c><c r="B1" t="inlineStr"><is><t>n</t></is></c>'
          '<c r="C1" t="inlineStr"><is><t>amount</t></is></c><c r="D1" t="inlineStr"><is><t>day</t></is></c></row>')


def row(r, ref, n, amount, day=None, amount_type=None):
    amt = (f'<c r="C{r}" t="{amount_type}"><v>{amount}</v></c>' if amount_type
           else f'<c r="C{r}"><v>{amount}</v></c>')
    d = f'<c r="D{r}" s="1"><v>{day}</v></c>' if day is not None else ""
    return f'<row r="{r}"><c r="A{r}" t="inlineStr"><is><t>{ref}</t></is></c><c r="B{r}"><v>{n}</v></c>{amt}{d}</row>'


@pytest.fixture()
def books(spark):
    a = make_workbook({"Data": ("sheet1.xml", HEADER + row(2, "x1", 1, "1.5", 45292) + row(3, "x2", 2, "#DIV/0!", 45293, "e")
                                + row(5, "x3", 3, "7", 45294))})
    b = make_workbook({"Data": ("sheet1.xml", HEADER + row(2, "y1", 4, "2.25", 1, None)
                                + row(3, "y2", 5.5, "3", 43830))}, date1904=True)
    lock = b"random bytes"
    return files_frame(spark, {"/in/region=n/a.xlsx": a, "/in/region=s/b.xlsx": b, "/in/region=s/~$b.xlsx": lock,
                               "/in/region=s/_SUCCESS": b"", "/in/region=s/notes.csv": b"a,b"})


SCHEMA = "ref string, n int, amount double, day date"


def test_default_read_is_text_with_header_names(spark, books):
    df = read_workbooks(spark, "/in/*/*.xlsx", files=books, columnNameOfSourceFile="file",
                        columnNameOfRowNumber="row")
    assert df.columns == ["file", "row", "region", "ref", "n", "amount", "day"]
    got = sorted(tuple(r) for r in df.collect())
    assert got[0] == ("/in/region=n/a.xlsx", 1, "n", "x1", "1", "1.5", "2024-01-01")
    assert got[1][5] == "#DIV/0!"
    assert got[4][6] == "2024-01-01"  # 1904-system serial 43830


def test_typed_read_permissive_and_modes(spark, books):
    schema = StructType.fromDDL(SCHEMA)
    df = read_workbooks(spark, "/in/", files=books, schema=schema, columnNameOfCorruptRecord="_bad",
                        fileExtension="xlsx", columnNameOfRowNumber="row")
    got = {(r["ref"]): r for r in df.collect()}
    assert got["x1"]["amount"] == 1.5 and got["x1"]["day"] == dt.date(2024, 1, 1)
    assert got["x2"]["amount"] is None and got["x2"]["_bad"] is not None
    assert got["y2"]["n"] is None and got["y2"]["_bad"] is not None
    assert got["y2"]["day"] == dt.date(2024, 1, 1)
    assert got["x3"]["row"] == 4
    kept = read_workbooks(spark, "/in/", files=books, schema=schema, parseMode="DROPMALFORMED", fileExtension="xlsx")
    assert sorted(r["ref"] for r in kept.collect()) == ["x1", "x3", "y1"]
    assert kept.select("ref").count() == 3
    strict = read_workbooks(spark, "/in/", files=books, schema=schema, parseMode="FAILFAST", fileExtension="xlsx")
    with pytest.raises(Exception, match=r"malformed row .* in /in/region="):
        strict.count()


def test_error_cells_as_null_do_not_make_rows_malformed(spark, books):
    schema = StructType.fromDDL(SCHEMA)
    df = read_workbooks(spark, "/in/", files=books, schema=schema, parseMode="DROPMALFORMED",
                        useNullForErrorCells=True, fileExtension="xlsx")
    assert "x2" in [r["ref"] for r in df.collect()]


def test_inference_widens_and_names_repeat(spark):
    head = ('<row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c><c r="B1" t="inlineStr"><is><t>a</t></is></c>'
            '<c r="D1" t="inlineStr"><is><t>b</t></is></c></row>')
    body = head + '<row r="2"><c r="A2"><v>1</v></c><c r="B2" s="1"><v>45292</v></c><c r="C2" t="b"><v>0</v></c></row>'
    body += '<row r="3"><c r="A3"><v>2.5</v></c><c r="B3" s="2"><v>45292.25</v></c><c r="D3" t="inlineStr"><is><t>t</t></is></c></row>'
    files = files_frame(spark, {"/x/a.xlsx": make_workbook({"S": ("sheet1.xml", body)})})
    df = read_workbooks(spark, "/x/", files=files, inferSchema=True)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("a0", "double"), ("a1", "timestamp_ntz"), ("_c2", "boolean"), ("b", "string")]
    df = read_workbooks(spark, "/x/", files=files, preset="pandas")
    assert df.columns[:4] == ["a", "a.1", "Unnamed: 2", "b"]


def test_quarantine_sets_aside_unreadable_files(spark, books):
    # A truncated package, made up for the test.
    broken = files_frame(spark, {"/in/region=s/broken.xlsx": b"PK\x03\x04 truncated"})
    files = books.unionByName(broken)
    good, bad, unreadable = read_with_quarantine(spark, files, "/in/", StructType.fromDDL(SCHEMA),
                                                 fileExtension="xlsx")
    assert good.count() == 3 and bad.count() == 2
    assert [r["path"] for r in unreadable.collect()] == ["/in/region=s/broken.xlsx"]


def test_options_are_checked_before_any_job(spark, books):
    for bad in ({"skipFooter": 2, "nRows": 1}, {"sheetNmae": "x"}, {"skipRows": "abc"}, {"nRows": -1},
                {"parseMode": "LENIENT"}):
        with pytest.raises(OptionError):
            read_workbooks(spark, "/in/", files=books, **bad)
    with pytest.raises(OptionError):
        read_workbooks(spark, "")


def test_missing_sheet_fails_naming_the_file(spark, books):
    df = read_workbooks(spark, "/in/", files=books, sheetName="0", schema=StructType.fromDDL(SCHEMA),
                        fileExtension="xlsx")
    with pytest.raises(Exception, match=r"/in/region=.*no sheet named '0'"):
        df.count()


def test_partition_filter_prunes_before_decoding(spark, books):
    from pyspark.sql import functions as F

    df = read_workbooks(spark, "/in/", files=books, fileExtension="xlsx", partitionFilter=F.col("region") == "n")
    assert {r["region"] for r in df.collect()} == {"n"}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("= n) ELSE false")


def test_inference_fails_on_a_file_with_another_header(spark):
    from gridloom.sources.workbooks import scan_cells

    a = make_workbook({"S": ("sheet1.xml", HEADER + row(2, "x", 1, "1"))})
    other = HEADER.replace(">amount<", ">total<")
    b = make_workbook({"S": ("sheet1.xml", other + row(2, "y", 2, "2"))})
    files = files_frame(spark, {"/h/a.xlsx": a, "/h/b.xlsx": b})
    scan = scan_cells(spark, "/h/", files=files, check_header=True)
    with pytest.raises(Exception, match=r"/h/b.xlsx.*header"):
        scan.raw.count()


def test_headerless_read_keeps_cells_of_the_widest_row(spark):
    narrow = make_workbook({"S": ("sheet1.xml", '<row r="1"><c r="A1"><v>1</v></c></row>')})
    wide = make_workbook({"S": ("sheet1.xml", '<row r="1"><c r="A1"><v>2</v></c><c r="E1"><v>5</v></c></row>')})
    files = files_frame(spark, {"/n/a.xlsx": narrow, "/n/b.xlsx": wide})
    df = read_workbooks(spark, "/n/", files=files, header=False)
    assert df.columns == ["_c0", "_c1", "_c2", "_c3", "_c4"]
    assert sorted((r["_c0"], r["_c4"]) for r in df.collect()) == [("1", None), ("2", "5")]


def test_pandas_preset_infers_numbers_from_text_and_tokens(spark):
    head = ('<row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c>'
            '<c r="B1" t="inlineStr"><is><t>y</t></is></c></row>')
    rows = ('<row r="2"><c r="A2" t="inlineStr"><is><t>1.5</t></is></c><c r="B2"><v>3</v></c></row>'
            '<row r="3"><c r="A3" t="inlineStr"><is><t>NaN</t></is></c><c r="B3" t="inlineStr"><is><t>n/a</t></is></c></row>')
    files = files_frame(spark, {"/pp/a.xlsx": make_workbook({"S": ("sheet1.xml", head + rows)})})
    df = read_workbooks(spark, "/pp/", files=files, preset="pandas", parseMode="PERMISSIVE")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["double", "bigint"]
    assert sorted(((r["x"], r["y"]) for r in df.collect()), key=str) == [(1.5, 3), (None, None)]
    connector = read_workbooks(spark, "/pp/", files=files, inferSchema=True)
    assert [f.dataType.simpleString() for f in connector.schema.fields] == ["string", "string"]


def test_header_probe_reads_only_kept_folders(spark):
    from pyspark.sql import functions as F

    head = '<row r="1"><c r="A1" t="inlineStr"><is><t>n</t></is></c></row><row r="2"><c r="A2"><v>1</v></c></row>'
    good = make_workbook({"S": ("sheet1.xml", head)})
    # A made-up damaged file in a folder the filter drops: opening it would fail the read.
    files = files_frame(spark, {"/f/k=a/x.xlsx": b"PK\x03\x04 damaged", "/f/k=b/y.xlsx": good})
    df = read_workbooks(spark, "/f/", files=files, partitionFilter=F.col("k") == "b")
    assert [(r["k"], r["n"]) for r in df.collect()] == [("b", "1")]


def test_listed_workbooks_are_dealt_evenly(spark, scratch):
    for i in range(8):
        with open(f"{scratch}/book{i}.xlsx", "wb") as fh:
            fh.write(make_workbook({"S": ("sheet1.xml", f'<row r="1"><c r="A1"><v>{i}</v></c></row>')}))
    read = scan_cells(spark, scratch, header=False, parallelism=8).raw
    tasks = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert tasks == [1] * 8

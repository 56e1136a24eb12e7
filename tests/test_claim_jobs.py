"""Jobs over claims workbooks and single read options against a plain reading of the same files."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from conftest import files_frame, make_workbook
from pyspark.sql.types import StructType
from test_jobs import PLAIN, _books, brute_sheet, expected_claims, serial_day

from gridloom.jobs import claims, reports, writes
from gridloom.sinks.export import write_workbooks
from gridloom.sources.workbooks import read_workbooks

OFFICE = re.compile(r"/office=([^/]+)/")


def rows_of(tables: str, name: str) -> list:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def expenses(tables: str):
    """(path, claim_ref, employee, day, amount, currency) with exact amounts and days from day-month-year text."""
    for path, rows in _books(tables, "/landing/claims/", "Claims"):
        content = next(f["content"] for f in rows_of(tables, "workbook_files") if f["path"] == path)
        shifted = brute_sheet(content, "Claims")[0]
        for r, cells in rows.items():
            if r:
                kind, v = cells.get(4, (None, None))
                amount = Decimal(v).quantize(Decimal("0.01")) if kind == "n" or kind == "s" and PLAIN.match(v) else None
                kind, v = cells.get(6, (None, None))
                day = serial_day(v, shifted).date() if kind == "d" else None
                if kind == "s" and re.fullmatch(r"\d\d/\d\d/\d{4}", v):
                    day = dt.datetime.strptime(v, "%d/%m/%Y").date()
                text = lambda i: cells[i][1] if i in cells else None
                yield path, r, text(0), text(2).strip(" \t") if text(2) else None, day, amount, text(5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spend_repeats_and_dates(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    spend, same = defaultdict(list), defaultdict(list)
    days = {}
    for path, r, ref, who, day, amount, currency in expenses(tables):
        days[path, r] = day
        spend[who, day and day.replace(day=1), currency].append(amount)
        if None not in (who, day, amount, currency):
            same[who, day, amount, currency].append((path, ref))
    assert {(r["source_file"], r["sheet_row"]): r["incurred_on"] for r in claims.parse_dates(spark, tables).collect()} == days
    total = lambda x: sum(a for a in x if a is not None) if any(a is not None for a in x) else None
    assert {tuple(r)[:3]: tuple(r)[3:] for r in claims.claims_spend_by_employee(spark, tables).collect()} == {
        k: (len(x), sum(a is not None and a < 0 for a in x), total(x)) for k, x in spend.items()}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in claims.find_repeated_claims(spark, tables).collect()} == {
        k: (len(x), len({p for p, _ in x}), len({c for _, c in x if c}), k[2] * (len(x) - 1)) for k, x in same.items() if len(x) > 1}


def test_offices_join(spark, tables_root):
    tables = os.path.join(tables_root, "odd")
    offices = {o["office_code"]: (o["region"], o["office_name"]) for o in rows_of(tables, "offices")}
    want = sorted(((p, r, o := OFFICE.search(p).group(1), *offices.get(o, (None, None)), *v) for (p, r), v in expected_claims(tables).items()), key=repr)
    assert sorted(map(tuple, claims.ingest_claims_with_offices(spark, tables).collect()), key=repr) == want


def test_merge_of_corrected_workbooks(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    corrected = rows_of(tables, "relanded_files")
    before, after = Counter(), Counter()
    newer = {f["path"]: f["content"] for f in corrected}
    for (path, r), v in expected_claims(tables).items():
        if path in newer:
            before[path, *v] += 1
    for (path, r), v in expected_claims(tables, "relanded_files").items():
        after[path, *v] += 1
    want = {(k[0], "added", *k[1:], n) for k, n in (after - before).items()} | {(k[0], "removed", *k[1:], n) for k, n in (before - after).items()}
    assert want and {tuple(r) for r in claims.merge_corrected_workbooks(spark, tables).collect()} == want


def test_bad_cells(spark, tables_root):
    tables = os.path.join(tables_root, "odd")
    typed = expected_claims(tables)
    names = claims.CLAIM_COLUMNS[2:]
    want = set()
    for path, rows in _books(tables, "/landing/claims/", "Claims"):
        for r, cells in rows.items():
            for c, (kind, text) in cells.items():
                if r and c < 9 and (kind == "e" or typed[path, r][c] is None):
                    want.add((f"bad_cells_{OFFICE.search(path).group(1)}.xlsx", path, f"{'ABCDEFGHI'[c]}{r + 1}", names[c], text))
    found = claims.return_bad_cells_to_offices(spark, tables).collect()
    assert want and len(found) == len(want) and {tuple(r) for r in found} == want
    assert [tuple(r)[1:2] for r in found if r["file_name"] == found[0]["file_name"]] == sorted(tuple(r)[1:2] for r in found if r["file_name"] == found[0]["file_name"])


def test_column_letters_and_leading_rows(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.01")
    got = {(r["source_file"], r["sheet_row"]): tuple(r)[2:] for r in claims.select_column_letters(spark, tables).collect()}
    assert got == {k: (v[0], v[2], v[4], v[5]) for k, v in expected_claims(tables).items() if any(
        x is not None for x in (v[0], v[2], v[4], v[5])) or k in got}
    want = {(p, r): tuple(cells[c][1] if c in cells else None for c in (2, 3)) for p, rows in _books(tables, "/landing/reports/", "Detail")
            for r, cells in rows.items() if r > 2}
    assert {(r["source_file"], r["sheet_row"]): (r["Employee"], r["Category"]) for r in reports.skip_leading_rows(spark, tables).collect()} == want


def test_workbooks_without_a_header(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    ids = defaultdict(list)
    for u in rows_of(tables, "sheet_updates"):
        ids[f"updates_{u['office_code']}.xlsx"].append(u["update_id"])
    assert {tuple(r) for r in writes.write_header(spark, tables).collect()} == {(f, i, u) for f, found in ids.items() for i, u in enumerate(sorted(found))}


def test_days_before_the_first_serial_survive(spark, scratch):
    days = [dt.date(1583, 1, 1), dt.date(1899, 5, 1), dt.date(1899, 12, 31), dt.date(1900, 2, 28), dt.date(1900, 3, 1), dt.date(2024, 2, 29)]
    rows = [(i, d, dt.datetime(d.year, d.month, d.day, 13, 5, 7, 250_000)) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "i int, day date, at timestamp_ntz")
    out = os.path.join(scratch, "early")
    write_workbooks(df, out, orderBy=["i"])
    assert sorted(map(tuple, read_workbooks(spark, out, schema=df.schema).collect())) == rows


def test_unusual_xml_in_mid_sheet(spark):
    cell = lambda r, t: f'<row r="{r}"><c r="A{r}" t="inlineStr"><is><t>{t}</t></is></c></row>'
    quoted = "<row r='{0}'><c r='A{0}' t='inlineStr'><is><t>single {0}</t></is></c></row>"
    body = "".join(cell(i, f"line {i}\r\nend" + "x" * 60) for i in range(1, 9000)) + "<!-- </row> a comment -->" + quoted.format(9000) + cell(9001, "last")
    files = files_frame(spark, {"/l/a.xlsx": make_workbook({"S": ("sheet1.xml", body)})})
    read = lambda **o: [r[0] for r in read_workbooks(spark, "/l/", files=files, header=False, schema=StructType.fromDDL("t string"), **o).collect()]
    assert read() == [f"line {i}\nend" + "x" * 60 for i in range(1, 9000)] + ["single 9000", "last"]
    assert read(nRows=3) == [f"line {i}\nend" + "x" * 60 for i in range(1, 4)]

"""Jobs over the landing table, checked against a brute-force reading.

The brute-force reader below parses each workbook with ElementTree (whole
documents, no code shared with the library) and applies the documented
conversion rules in plain Python.
"""

from __future__ import annotations

import datetime as dt
import fnmatch
import io
import math
import os
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from gridloom.jobs import claims, reports

M = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
R = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
P = "{http://schemas.openxmlformats.org/package/2006/relationships}"
PLAIN = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def col_index(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + ord(ch) - 64
    return n - 1


def brute_sheet(data: bytes, sheet: str):
    """(date1904, {row index: {col: (kind, text)}}) of one sheet."""
    zf = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = {r.get("Id"): r.get("Target") for r in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).iter(f"{P}Relationship")}
    pr = wb.find(f"{M}workbookPr")
    d1904 = pr is not None and pr.get("date1904") in ("1", "true")
    target = None
    for s in wb.iter(f"{M}sheet"):
        if s.get("name") == sheet:
            target = posixpath.normpath(posixpath.join("xl", rels[s.get(f"{R}id")]))
    sst = []
    if "xl/sharedStrings.xml" in zf.namelist():
        for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{M}si"):
            sst.append("".join(t.text or "" for t in si.iter(f"{M}t")))
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    fmt = [int(x.get("numFmtId")) for x in styles.find(f"{M}cellXfs").iter(f"{M}xf")]
    rows = {}
    for row in ET.fromstring(zf.read(target)).iter(f"{M}row"):
        r = int(row.get("r")) - 1
        cells = {}
        for c in row.iter(f"{M}c"):
            t = c.get("t", "n")
            v = c.find(f"{M}v")
            if t == "inlineStr":
                text, kind = "".join(x.text or "" for x in c.iter(f"{M}t")), "s"
            elif v is None:
                continue
            elif t == "s":
                text, kind = sst[int(v.text)], "s"
            elif t == "str":
                text, kind = v.text or "", "s"
            elif t == "b":
                text, kind = v.text, "b"
            elif t == "e":
                text, kind = v.text, "e"
            else:
                fid = fmt[int(c.get("s", "0"))]
                text, kind = v.text, ("d" if fid in (14, 22) else "n")
            if text == "" and kind == "s":
                continue
            cells[col_index(c.get("r"))] = (kind, text)
        if cells:
            rows[r] = cells
    return d1904, rows


def serial_day(text: str, d1904: bool):
    s = float(text)
    if d1904:
        base = dt.datetime(1904, 1, 1)
    elif s < 60:
        base = dt.datetime(1899, 12, 31)
    elif s < 61:
        return None
    else:
        base = dt.datetime(1899, 12, 30)
    return base + dt.timedelta(milliseconds=math.floor(s * 86400000 + 0.5))


def expected_claims(tables: str, name: str = "workbook_files") -> dict:
    t = pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()
    out = {}
    for f in t:
        path = f["path"]
        name = path.rsplit("/", 1)[1]
        if not path.startswith("/landing/claims/") or not (fnmatch.fnmatchcase(name, "2024-*.xlsx")
                                                           or fnmatch.fnmatchcase(name, "2024-*.xlsm")):
            continue
        d1904, rows = brute_sheet(f["content"], "Claims")
        for r, cells in rows.items():
            if r == 0:
                continue

            def get(i):
                return cells.get(i, (None, None))

            def text(i):
                k, v = get(i)
                return v if k is not None else None

            k, v = get(1)
            line_no = int(float(v)) if k == "n" and float(v).is_integer() else None
            k, v = get(4)
            amount = float(v) if k == "n" or (k == "s" and PLAIN.match(v)) else None
            k, v = get(6)
            if k == "d":
                day = serial_day(v, d1904)
                day = day.date() if day else None
            elif k == "s" and re.match(r"^\d{4}-\d{2}-\d{2}$", v):
                day = dt.date.fromisoformat(v)
            else:
                day = None
            k, v = get(7)
            approved = (v == "1") if k == "b" else ({"true": True, "false": False}.get(v.lower()) if k == "s" else None)
            out[(path, r)] = (text(0), line_no, text(2), text(3), amount, text(5), day, approved, text(8))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_claims_ingest_matches_brute_force(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    got = {(r["source_file"], r["sheet_row"]): tuple(r)[2:] for r in claims.ingest_claim_workbooks(spark, tables).collect()}
    want = expected_claims(tables)
    assert set(got) == set(want)
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diffs[:5]


def test_drop_malformed_keeps_only_fitting_rows(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    kept = {(r["source_file"], r["sheet_row"]) for r in claims.parse_drop_malformed(spark, tables).collect()}
    perm = claims.parse_permissive(spark, tables).collect()
    assert kept == {(r["source_file"], r["sheet_row"]) for r in perm if r["_corrupt"] is None}
    assert len(kept) < len(perm)


def test_reports_ingest_and_totals(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    rows = reports.read_reports(spark, claims.landed_files(spark, tables)).collect()
    assert rows and all(r["posted"] is not None for r in rows if r["net"] is not None)
    checks = reports.reconcile_report_totals(spark, tables).collect()
    per_file = {}
    for r in rows:
        per_file[r["source_file"]] = per_file.get(r["source_file"], 0) + 1
    assert {c["source_file"]: c["n_rows"] for c in checks} == per_file
    assert all(c["matches"] for c in checks)


def test_failfast_names_file_and_row(spark, tables_root):
    with pytest.raises(Exception, match=r"malformed row \d+ \(0-based \d+\) in /landing/claims/"):
        claims.ingest_fail_fast(spark, os.path.join(tables_root, "sf0.001"))


def _json_or_none(v, kind):
    import json

    if v is None:
        return None
    if kind == "tags":
        return json.dumps(list(v), separators=(",", ":"), ensure_ascii=False)
    d = {k: x for k, x in v.items() if x is not None}
    return json.dumps(d, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_reload_round_trip_law(spark, tables_root, folder):
    from collections import Counter

    from gridloom.jobs import writes

    tables = os.path.join(tables_root, folder)
    src = pq.read_table(os.path.join(tables, "expense_lines.parquet")).to_pylist()
    want = Counter()
    for r in src:
        ts = r["submitted_at"]
        ts = ts.replace(microsecond=ts.microsecond // 1000 * 1000) if ts else None
        amount = r["amount"]
        amount = None if amount is not None and math.isnan(amount) else amount
        want[(r["line_id"], r["claim_id"], r["office_code"], r["employee_ref"], r["category"], amount,
              r["quantity"], r["currency"], r["incurred_on"], ts, r["approved"], r["account_number"],
              _json_or_none(r["tags"], "tags"), _json_or_none(r["receipt"], "receipt"))] += 1
    got = Counter(tuple(r) for r in writes.export_reload_roundtrip(spark, tables).collect())
    assert got == want


def test_plain_numbers_law(spark, tables_root):
    from collections import Counter
    from decimal import Decimal

    from gridloom.jobs import writes

    def plain(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, float) and math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if isinstance(v, int):
            return str(v)
        s = format(Decimal(repr(v)), "f")
        return s.rstrip("0").rstrip(".") if "." in s else s

    tables = os.path.join(tables_root, "sf0.001")
    src = pq.read_table(os.path.join(tables, "expense_lines.parquet"), columns=["line_id", "amount", "account_number"])
    want = Counter((plain(a), plain(b), plain(c)) for a, b, c in zip(*[src.column(i).to_pylist() for i in range(3)]))
    got = Counter(tuple(r) for r in writes.plain_number_format(spark, tables).collect())
    assert got == want


def _books(tables: str, prefix: str, sheet: str):
    t = pq.read_table(os.path.join(tables, "workbook_files.parquet")).to_pylist()
    for f in t:
        name = f["path"].rsplit("/", 1)[1]
        if f["path"].startswith(prefix) and (fnmatch.fnmatchcase(name, "2024-*.xlsx")
                                             or fnmatch.fnmatchcase(name, "2024-*.xlsm")):
            yield f["path"], brute_sheet(f["content"], sheet)[1]


def test_region_options_match_brute_force(spark, tables_root):
    from gridloom.jobs import claims as cj, reports as rj

    tables = os.path.join(tables_root, "sf0.01")
    claims_books = dict(_books(tables, "/landing/claims/", "Claims"))
    limited = {(r["source_file"], r["sheet_row"]) for r in cj.limit_rows(spark, tables).collect()}
    assert limited == {(p, r) for p, rows in claims_books.items() for r in rows if 1 <= r <= 10}
    gaps = {(r["source_file"], r["sheet_row"]) for r in cj.keep_undefined_rows(spark, tables).collect()}
    assert gaps == {(p, r) for p, rows in claims_books.items() for r in range(1, max(rows) + 1)}

    report_books = dict(_books(tables, "/landing/reports/", "Detail"))
    ranged = {(r["source_file"], r["sheet_row"]): (r["Employee"], r["Category"])
              for r in rj.select_cell_range(spark, tables).collect()}
    want = {}
    for p, rows in report_books.items():
        for r, cells in rows.items():
            if 3 <= r <= 39 and any(c in cells for c in (1, 2, 3)):
                want[(p, r)] = tuple(cells[c][1] if c in cells else None for c in (2, 3))
    assert ranged == want
    footer = {(r["source_file"], r["sheet_row"]) for r in rj.skip_footer(spark, tables).collect()}
    want = set()
    for p, rows in report_books.items():
        body = sorted(r for r, cells in rows.items() if r > 3 and any(c >= 1 for c in cells))
        want |= {(p, r) for r in body[:-2]}
    assert footer == want
    sheet = {(r["source_file"], r["sheet_row"]) for r in rj.scan_sheet(spark, tables).collect()}
    assert sheet == {(p, r) for p, rows in report_books.items() for r in rows}


def test_claims_spend_by_office_month_matches_brute_force(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    want: dict = {}
    for (path, _row), v in expected_claims(tables).items():
        office = re.search(r"/office=([^/]+)/", path).group(1)
        day = v[6]
        key = (office, day.replace(day=1) if day else None)
        n, refunds, claimed, refunded, files = want.get(key, (0, 0, 0.0, 0.0, set()))
        amount = v[4]
        want[key] = (n + 1, refunds + (1 if amount is not None and amount < 0 else 0),
                     claimed + (amount if amount is not None and amount >= 0 else 0.0),
                     refunded + (-amount if amount is not None and amount < 0 else 0.0), files | {path})
    got = {(r["office"], r["month"]): r for r in claims.claims_spend_by_office_month(spark, tables).collect()}
    assert set(got) == set(want)
    for key, (n, refunds, claimed, refunded, files) in want.items():
        r = got[key]
        assert (r["n_lines"], r["n_refunds"], r["n_files"]) == (n, refunds, len(files))
        assert math.isclose(r["claimed"] or 0.0, claimed, abs_tol=1e-6)
        assert math.isclose(r["refunded"] or 0.0, refunded, abs_tol=1e-6)


GERMAN_MONTHS = ["Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August", "September", "Oktober",
                 "November", "Dezember"]
DEFAULT_TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def _office_number(text, thousands, decimal):
    if text is None:
        return None
    d, t = re.escape(decimal), re.escape(thousands) if thousands else None
    grouped = rf"^-?([0-9]{{1,3}}({t}[0-9]{{3}})+|[0-9]+)({d}[0-9]+)?$" if t else rf"^-?[0-9]+({d}[0-9]+)?$"
    if not re.match(grouped, text):
        return None
    if thousands:
        text = text.replace(thousands, "")
    return float(text.replace(decimal, "."))


def _office_date(text, pattern):
    if text is None:
        return None
    try:
        if pattern == "dd MMMM yyyy":
            m = re.match(r"^(\d{2}) (\S+) (\d{4})$", text)
            if not m or m.group(2) not in GERMAN_MONTHS:
                return None
            return dt.date(int(m.group(3)), GERMAN_MONTHS.index(m.group(2)) + 1, int(m.group(1)))
        fmt = {"dd.MM.yyyy": "%d.%m.%Y", "MM/dd/yyyy": "%m/%d/%Y", "dd/MM/yyyy": "%d/%m/%Y",
               "dd-MM-yyyy": "%d-%m-%Y"}[pattern]
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


def _office_utc(text, zone):
    from zoneinfo import ZoneInfo

    if text is None or not re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$", text):
        return None
    local = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=ZoneInfo(zone))
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_report_rows_match_brute_force(spark, tables_root):
    from gridloom.jobs import reports as rj

    tables = os.path.join(tables_root, "sf0.01")
    want = {}
    for f in pq.read_table(os.path.join(tables, "workbook_files.parquet")).to_pylist():
        name = f["path"].rsplit("/", 1)[1]
        if not f["path"].startswith("/landing/reports/") or not fnmatch.fnmatchcase(name, "2024-*.xls[xm]"):
            continue
        d1904, rows = brute_sheet(f["content"], "Detail")
        body = sorted(r for r, cells in rows.items() if r > 3 and any(1 <= c <= 6 for c in cells))
        for r in body[:-2]:
            cells = rows[r]

            def num(c):
                k, v = cells.get(c, (None, None))
                return float(v) if k == "n" or (k == "s" and PLAIN.match(v)) else None

            k, v = cells.get(1, (None, None))
            posted = serial_day(v, d1904) if k == "d" else None
            text = {c: cells[c][1] if c in cells and cells[c][0] == "s" else None for c in (2, 3)}
            want[(f["path"], r)] = (posted, text[2], text[3], num(4), num(5), num(6))
    got = {(r["source_file"], r["sheet_row"]): (r["posted"], r["employee"], r["category"], r["net"], r["vat"],
                                                r["gross"])
           for r in rj.read_reports(spark, claims.landed_files(spark, tables)).collect()}
    assert got == want

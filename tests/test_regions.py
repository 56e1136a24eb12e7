"""Region workbooks refreshed by quarter, and claims returned to their offices, against plain readings of the tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from math import isfinite

import pytest
from test_claim_jobs import OFFICE, rows_of

from gridloom.jobs import claims, regions
from gridloom.jobs.common import landed_files
from gridloom.sinks.package import open_package, workbook_info


def tabs(root: str, name: str) -> list:
    with open(os.path.join(root, name), "rb") as fh:
        return [s[0] for s in workbook_info(open_package(fh.read())).sheets]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_quarters_match_brute_force(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    offices = {r["office_code"].strip().upper(): r for r in rows_of(tables, "offices")}
    sheets = defaultdict(lambda: [0, None])
    for line in {r["line_id"]: r for r in rows_of(tables, "expense_lines")}.values():
        office = offices.get(line["office_code"].strip().upper(), {"region": "unknown", "office_code": None})
        day, amount = line["incurred_on"], line["amount"]
        for sheet in ("Overview", f"{day.year}-Q{(day.month + 2) // 3}" if day else "Undated"):
            group = sheets[f"spend_{office['region']}.xlsx", sheet, office["office_code"], line["category"], line["currency"]]
            group[0] += 1
            if amount is not None and isfinite(amount):
                group[1] = (group[1] or 0) + Decimal(repr(amount))
    cents = lambda x: None if x is None else float(x.quantize(Decimal("0.01"), ROUND_HALF_UP))
    expected = Counter((*key, n, cents(amount)) for key, (n, amount) in sheets.items())
    assert Counter(map(tuple, regions.refresh_region_workbooks(spark, tables).collect())) == expected


def test_overview_stays_first_and_idle_regions_are_left_alone(spark, scratch):
    spend = spark.createDataFrame(
        [("north", "2024-Q1", "A", None, "EUR", 2, 1.5), ("south", "2024-Q1", "B", "meals", "EUR", 1, 2.0), ("north", "2024-Q2", "A", None, "EUR", 1, 4.0)],
        "region string, sheet_name string, office_code string, category string, currency string, n_lines bigint, amount double")
    regions.refresh_quarter(spend, "2024-Q1", scratch)
    with open(os.path.join(scratch, "spend_south.xlsx"), "rb") as fh:
        south = fh.read()
    for _ in range(2):  # a repeated run changes nothing
        regions.refresh_quarter(spend, "2024-Q2", scratch)
        assert tabs(scratch, "spend_north.xlsx") == ["Overview", "2024-Q1", "2024-Q2"]
        found = regions.spend_sheets(spark, spend, scratch).where("file_name = 'spend_north.xlsx'").collect()
        assert {(r["sheet_name"], r["n_lines"], r["amount"]) for r in found} == {("Overview", 3, 5.5), ("2024-Q1", 2, 1.5), ("2024-Q2", 1, 4.0)}
    with open(os.path.join(scratch, "spend_south.xlsx"), "rb") as fh:
        assert fh.read() == south


def test_claims_return_to_their_offices(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    clean = lambda text: (text or "").strip(" \t") or None
    expected = set()
    for r in claims.read_claims(spark, landed_files(spark, tables), dateFormat="dd/MM/yyyy").collect():
        month = r["incurred_on"].strftime("%Y-%m") if r["incurred_on"] else "none"
        category = clean(r["category"])
        expected.add((f"claims_{OFFICE.search(r['source_file'])[1]}_{month}.xlsx", clean(r["claim_ref"]), r["line_no"], clean(r["employee"]),
                      category and category.lower(), r["amount"], clean(r["currency"]), r["incurred_on"], r["approved"], r["note"]))
    found = [tuple(r) for r in claims.export_claims_back_to_offices(spark, tables).collect()]
    assert Counter(found) == Counter(expected)

"""Shape of the physical plans: where shuffles, Python and code generation appear."""

from __future__ import annotations

import os

from pyspark.sql.types import StructType

from conftest import files_frame, make_workbook
from gridloom.jobs import claims, reports
from gridloom.sources.workbooks import read_workbooks


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plain_read_of_spread_input_has_no_shuffle(spark):
    head = '<row r="1"><c r="A1" t="inlineStr"><is><t>n</t></is></c></row>'
    books = {f"/w/b{i}.xlsx": make_workbook({"S": ("sheet1.xml", head + f'<row r="2"><c r="A2"><v>{i}</v></c></row>')})
             for i in range(8)}
    files = files_frame(spark, books).repartition(8)
    df = read_workbooks(spark, "/w/", files=files,
                        schema=StructType.fromDDL("n bigint"))
    plan = plan_of(df)
    assert plan.count("Exchange") == 1  # only the repartition the caller asked for
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan
    assert sorted(r["n"] for r in df.collect()) == list(range(8))


def test_jobs_use_no_row_at_a_time_python(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    files = claims.landed_files(spark, tables)
    for df in (claims.read_claims(spark, files), reports.read_reports(spark, files),
               reports.consolidate_office_reports(spark, tables)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "WholeStageCodegen" in df._jdf.queryExecution().executedPlan().treeString() or "*(" in plan


def test_aggregates_combine_before_the_shuffle(spark, tables_root):
    plan = plan_of(reports.consolidate_office_reports(spark, os.path.join(tables_root, "sf0.001")))
    assert "partial_sum" in plan and "partial_count" in plan

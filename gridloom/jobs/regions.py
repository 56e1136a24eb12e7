"""Spend workbooks per region, brought up to date in place by a run per quarter.

The expense lines are summed once per office, category, currency and quarter.
Every run works on these sums alone: it writes the sheet of its quarter and an
overview of all quarters so far into the workbooks of the regions that had
expenses.  Both sheets are replaced as a whole, so a repeated run changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.jobs.common import save_table, table
from gridloom.plans.storage import job_dir
from gridloom.sinks.inplace import update_in_place
from gridloom.sources.workbooks import list_files, read_workbooks

OVERVIEW = "Overview"
GROUP = ["office_code", "category", "currency"]
SHEET_DDL = "office_code string, category string, currency string, n_lines bigint, amount double"


def spend_by_quarter(lines: DataFrame, offices: DataFrame) -> DataFrame:
    """Lines and exact amounts per region, quarter (as a sheet name), office, category and currency.

    Copies of a line count once.  Lines whose office is not in the directory have
    region ``unknown`` and no office; amounts that are missing or not finite are left out.
    """
    code = lambda c: F.upper(F.trim(c))
    known = offices.groupBy(code("office_code").alias("code")).agg(F.min("office_code").alias("office_code"), F.min_by("region", "office_code").alias("region"))
    single = lines.select("line_id", code("office_code").alias("code"), "category", "currency", "amount", "incurred_on").dropDuplicates(["line_id"])
    quarter = F.concat(F.date_format("incurred_on", "yyyy"), F.lit("-Q"), F.quarter("incurred_on"))
    amount = F.when(F.abs("amount") < float("inf"), F.col("amount").cast("decimal(28,10)"))
    by_code = single.groupBy("code", F.coalesce(quarter, F.lit("Undated")).alias("sheet_name"), "category", "currency").agg(
        F.count("*").alias("n_lines"), F.sum(amount).alias("amount"))
    return _total(by_code.join(known, "code", "left").withColumn("region", F.coalesce("region", F.lit("unknown"))), "region", "sheet_name")


def _total(sums: DataFrame, *by: str) -> DataFrame:
    return sums.groupBy(*by, *GROUP).agg(F.sum("n_lines").alias("n_lines"), F.sum("amount").alias("amount"))


def _book(region: Column) -> Column:
    return F.concat(F.lit("spend_"), region, F.lit(".xlsx"))


def refresh_quarter(spend: DataFrame, quarter: str, root: str) -> DataFrame:
    """Write one quarter's sheet and the overview up to it into the workbooks below ``root``; a row per workbook and sheet.

    Sheet names sort by time, undated lines last.  Regions without lines in the quarter are left alone.
    """
    now = spend.where(F.col("sheet_name") == quarter)
    so_far = spend.where(F.col("sheet_name") <= quarter).join(now.select("region").distinct(), "region", "left_semi")
    rows = now.unionByName(_total(so_far, "region").withColumn("sheet_name", F.lit(OVERVIEW)))
    cells = rows.select(_book(F.col("region")).alias("target_path"), "sheet_name", *GROUP, "n_lines", F.round("amount", 2).cast("double").alias("amount"))
    return update_in_place(cells, root, mode="overwrite", columns=[*GROUP, "n_lines", "amount"], orderBy=GROUP, first_sheets=(OVERVIEW,))


def spend_sheets(spark: SparkSession, spend: DataFrame, root: str) -> DataFrame:
    """The rows of all sheets of the region workbooks, as stored."""
    files = list_files(spark, root).withColumn("file_name", F.element_at(F.split("path", "/"), -1))
    tabs = spend.select(_book(F.col("region")).alias("file_name"), F.explode(F.array("sheet_name", F.lit(OVERVIEW))).alias("sheet_name")).distinct()
    schema = StructType.fromDDL(SHEET_DDL)

    def rows(sheet: str) -> DataFrame:
        books = files.join(tabs.where(F.col("sheet_name") == sheet), "file_name", "left_semi").drop("file_name")
        found = read_workbooks(spark, root, files=books, schema=schema, sheetName=sheet, columnNameOfSourceFile="file_name")
        return found.select(F.element_at(F.split("file_name", "/"), -1).alias("file_name"), F.lit(sheet).alias("sheet_name"), *schema.fieldNames())

    return reduce(DataFrame.unionByName, [rows(s) for s in [OVERVIEW, *quarters(spend)]])


def quarters(spend: DataFrame) -> list[str]:
    """The sheet names of the quarters, oldest first: one short text per quarter on record."""
    return sorted(r["sheet_name"] for r in spend.select("sheet_name").distinct().collect())


def refresh_region_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All quarters posted one after another into a workbook per region; the sheets as they stand after the last run."""
    spend = save_table(spend_by_quarter(table(spark, tables_dir, "expense_lines"), table(spark, tables_dir, "offices")), "region-spend")
    root = job_dir(spark, "region-books")
    for quarter in quarters(spend):
        refresh_quarter(spend, quarter, root)
    return spend_sheets(spark, spend, root)

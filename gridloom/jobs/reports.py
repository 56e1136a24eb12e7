"""Jobs over the office report workbooks of the landing area.

Report workbooks (``/landing/reports/region=<r>/office=<o>/2024-*.xlsx``)
open on a decoy ``Cover`` tab; the ``Detail`` tab holds a title in A1, a
"Prepared" line in A2, a header in B3:G3, a units row, the detail rows and
two footer rows (``Total`` with sums, then ``Checked by``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.jobs.common import landed_files, save_table
from gridloom.sources.workbooks import cell, read_workbooks, scan_cells

REPORTS_ROOT = "/landing/reports/"
REPORTS_GLOB = "/landing/reports/**/2024-*.xls[xm]"
REPORT_DDL = "posted timestamp_ntz, employee string, category string, net double, vat double, gross double"
REPORT_COLUMNS = ["source_file", "sheet_row", "region", "office", "posted", "employee", "category",
                  "net", "vat", "gross"]
TRACE = {"columnNameOfSourceFile": "source_file", "columnNameOfRowNumber": "sheet_row"}
# Where the detail table sits: header in B3 of Detail, a units row, two footer rows.
DETAIL = {"sheetName": "Detail", "dataAddress": "B3", "ignoreAfterHeader": 1}


def read_reports(spark: SparkSession, files: DataFrame, schema: str | None = REPORT_DDL,
                 path: str = REPORTS_GLOB, **options) -> DataFrame:
    """Detail rows of every report workbook, typed by position, with region and office."""
    opts = dict(TRACE, **DETAIL, skipFooter=2)
    opts.update(options)
    return read_workbooks(spark, path, files=files,
                          schema=StructType.fromDDL(schema) if isinstance(schema, str) else schema, **opts)


def ingest_report_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the detail sheet of every report workbook into one table and save it as Parquet."""
    df = read_reports(spark, landed_files(spark, tables_dir)).select(*REPORT_COLUMNS)
    return save_table(df, "reports")


def parse_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows in fail-fast mode: any unfit cell stops the job naming file and row."""
    return read_reports(spark, landed_files(spark, tables_dir), parseMode="FAILFAST").select(*REPORT_COLUMNS)


def scan_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the Detail tab, without a header: columns _c0.._c6 as text."""
    df = read_workbooks(spark, REPORTS_GLOB, files=landed_files(spark, tables_dir), sheetName="Detail",
                        header=False, **TRACE)
    return df.select("source_file", "sheet_row", *[f"_c{i}" for i in range(7)])


def select_cell_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the closed range B3:D40 of the Detail tab, as text."""
    df = read_workbooks(spark, REPORTS_GLOB, files=landed_files(spark, tables_dir),
                        dataAddress="'Detail'!B3:D40", **TRACE)
    return df.select("source_file", "sheet_row", "Posted", "Employee", "Category")


def skip_leading_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Detail tab read from A1 with its two title rows skipped."""
    df = read_workbooks(spark, REPORTS_GLOB, files=landed_files(spark, tables_dir), sheetName="Detail",
                        skipRows=2, **TRACE)
    return df.select("source_file", "sheet_row", "_c0", "Posted", "Employee", "Category", "Net", "VAT", "Gross")


def skip_after_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Detail table from B3 with the units row below the header skipped."""
    df = read_workbooks(spark, REPORTS_GLOB, files=landed_files(spark, tables_dir), **TRACE, **DETAIL)
    return df.select("source_file", "sheet_row", "Posted", "Employee", "Category", "Net", "VAT", "Gross")


def skip_footer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Detail table without its Total and Checked-by rows."""
    df = read_workbooks(spark, REPORTS_GLOB, files=landed_files(spark, tables_dir), skipFooter=2,
                        **TRACE, **DETAIL)
    return df.select("source_file", "sheet_row", "Posted", "Employee", "Category", "Net", "VAT", "Gross")


def scan_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Detail table with column types inferred from every cell of every file."""
    df = read_workbooks(spark, REPORTS_GLOB, files=landed_files(spark, tables_dir), inferSchema=True,
                        skipFooter=2, **TRACE, **DETAIL)
    return df.select("source_file", "sheet_row", "Posted", "Employee", "Category", "Net", "VAT", "Gross")


def scan_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of the region=north folders only; other folders are never opened."""
    df = read_reports(spark, landed_files(spark, tables_dir), path=REPORTS_ROOT,
                      pathGlobFilter="2024-*.xls[xm]", partitionFilter=F.col("region") == "north")
    return df.select("source_file", "sheet_row", "region", "office", "posted", "gross")


def consolidate_office_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net, VAT and gross spend per office and category over every report workbook."""
    rows = read_reports(spark, landed_files(spark, tables_dir))
    return (rows.groupBy("office", F.trunc("posted", "month").cast("date").alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("net").alias("net_total"),
                 F.sum("vat").alias("vat_total"), F.sum("gross").alias("gross_total")))


def reconcile_report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's stated Total row against the sums of its detail rows."""
    scan = scan_cells(spark, REPORTS_GLOB, files=landed_files(spark, tables_dir), skipFooter=2,
                      keep_footer=True, **DETAIL)
    is_data = F.col("row_kind") == "d"
    is_total = (F.col("row_kind") == "f") & (F.get(F.col("values"), 0) == "Total")
    aggs = [F.count(F.when(is_data, 1)).alias("n_rows")]
    for pos, name in ((3, "net"), (4, "vat"), (5, "gross")):
        value = cell(pos, "double")
        aggs.append(F.max(F.when(is_total, value)).alias(f"stated_{name}"))
        aggs.append(F.coalesce(F.sum(F.when(is_data, value)), F.lit(0.0)).alias(f"computed_{name}"))
    per_file = scan.raw.groupBy("source_file").agg(*aggs)
    close = F.lit(True)
    for name in ("net", "vat", "gross"):
        diff = F.abs(F.col(f"stated_{name}") - F.col(f"computed_{name}"))
        close = close & F.coalesce(diff <= F.lit(0.005 + 1e-9), F.lit(False))
    return per_file.select("source_file", "n_rows", "stated_net", "computed_net", "stated_vat", "computed_vat",
                           "stated_gross", "computed_gross", close.alias("matches"))

"""Jobs that export tables as workbooks.

Each job writes into a new folder below the shared folder
(``spark.checkpoint.dir``) and returns either the manifest of committed
files or the written cells read back, so a job's result shows what a
recipient of the workbooks will see.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridloom.functions import sql as sq
from gridloom.jobs.common import table
from gridloom.options import OptionError
from gridloom.plans.storage import job_dir
from gridloom.sinks.export import write_workbooks
from gridloom.sources.workbooks import cell, read_workbooks, scan_cells

LINE_ORDER = ["line_id", "submitted_at"]

# Rows per office_code folder of the partitioned export.
ROWS_PER_OFFICE_SQL = "SELECT office_code, count(*) AS n_rows FROM expense_lines GROUP BY office_code"

# Rows per currency folder (null currency in the default partition folder).
ROWS_PER_CURRENCY_SQL = "SELECT currency, count(*) AS n_rows FROM expense_lines GROUP BY currency"

# One named workbook per office and month of expense.
FILES_PER_OFFICE_MONTH_SQL = """
SELECT 'expenses_' || office_code || '_' || coalesce(strftime(incurred_on, '%Y-%m'), 'none') || '.xlsx' AS file_name,
       office_code, coalesce(strftime(incurred_on, '%Y-%m'), 'none') AS month, count(*) AS n_rows
FROM expense_lines GROUP BY ALL
"""

# The office directory as one workbook.
OFFICE_DIRECTORY_SQL = "SELECT 'office_directory.xlsx' AS file_name, count(*) AS n_rows FROM offices"

# Report rows as read back: 0-based index in file order, amounts rounded by %.2f or as text.
REPORT_ROWS_SQL = """
SELECT 'report_' || office_code || '_' || coalesce(strftime(incurred_on, '%Y-%m'), 'none') || '.xlsx' AS file_name,
       row_number() OVER (PARTITION BY office_code, strftime(incurred_on, '%Y-%m')
                          ORDER BY line_id, submitted_at) - 1 AS idx,
       line_id,
       CASE WHEN isfinite(amount) THEN CAST(printf('%.2f', amount) AS DOUBLE) END AS amount_number,
       CASE WHEN amount IS NULL OR isnan(amount) THEN 'N/A' WHEN amount > 0 AND isinf(amount) THEN 'inf'
            WHEN isinf(amount) THEN '-inf' END AS amount_text,
       incurred_on
FROM expense_lines
"""

# One workbook of sheet updates per office.
UPDATES_PER_OFFICE_SQL = """
SELECT 'updates_' || office_code || '.xlsx' AS file_name, office_code, count(*) AS n_rows
FROM sheet_updates GROUP BY office_code
"""

# The same workbooks with the table placed at C5 of sheet Updates.
UPDATES_AT_C5_SQL = """
SELECT 'updates_' || office_code || '.xlsx' AS file_name, 'Updates' AS sheet_name, 'C5' AS header_cell,
       count(*) AS n_rows
FROM sheet_updates GROUP BY office_code
"""

# Headerless workbooks: the first data row is sheet row 0.
HEADERLESS_ROWS_SQL = """
SELECT 'updates_' || office_code || '.xlsx' AS file_name,
       CAST(row_number() OVER (PARTITION BY office_code ORDER BY update_id) - 1 AS INTEGER) AS sheet_row, update_id
FROM sheet_updates
"""

# A leading 0-based index column in update_id order.
INDEXED_ROWS_SQL = """
SELECT 'updates_' || office_code || '.xlsx' AS file_name,
       row_number() OVER (PARTITION BY office_code ORDER BY update_id) - 1 AS idx, update_id
FROM sheet_updates
"""

# Posting days read back from date cells.
GERMAN_DATE_ROWS_SQL = """
SELECT 'updates_' || office_code || '.xlsx' AS file_name, update_id, posted_on, true AS is_date_cell
FROM sheet_updates
"""

# Finite amounts rounded as printf %.2f rounds the binary double; others empty or text.
ROUNDED_AMOUNTS_SQL = """
SELECT line_id, CASE WHEN isfinite(amount) THEN CAST(printf('%.2f', amount) AS DOUBLE) END AS amount
FROM expense_lines
"""

# Missing amounts as the text N/A, infinities as inf / -inf.
NA_TEXT_AMOUNTS_SQL = """
SELECT line_id, CASE WHEN isfinite(amount) THEN amount END AS amount_number,
       CASE WHEN amount IS NULL OR isnan(amount) THEN 'N/A' WHEN amount > 0 AND isinf(amount) THEN 'inf'
            WHEN isinf(amount) THEN '-inf' END AS amount_text
FROM expense_lines
"""

# Outcome of writing odd line ids onto a target holding the even ones, per save mode.
SAVE_MODE_OUTCOMES_SQL = """
WITH n AS (SELECT count(*) FILTER (WHERE line_id % 2 = 0) AS even_rows,
                  count(*) FILTER (WHERE line_id % 2 <> 0) AS odd_rows,
                  count(*) AS all_rows FROM expense_lines)
SELECT 'error' AS mode, true AS failed, even_rows AS n_rows FROM n
UNION ALL SELECT 'overwrite', false, odd_rows FROM n
UNION ALL SELECT 'append', false, all_rows FROM n
UNION ALL SELECT 'ignore', false, even_rows FROM n
"""


def expense_lines(spark: SparkSession, tables_dir: str, with_description: bool = False) -> DataFrame:
    df = table(spark, tables_dir, "expense_lines")
    return df if with_description else df.drop("description")


def relative(path_col, root: str):
    """A file's path relative to an output folder."""
    return F.regexp_replace(path_col, "^(file:)?" + root.rstrip("/") + "/", "")


def export_expense_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every expense line (without the free-text description) as a folder of workbooks."""
    out = posixpath.join(job_dir(spark, "expense-export"), "expenses")
    return write_workbooks(expense_lines(spark, tables_dir), out, orderBy=LINE_ORDER)


def export_oversized_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export expense lines with descriptions; text over a cell's limit fails the job, naming it."""
    out = posixpath.join(job_dir(spark, "expense-export-text"), "expenses")
    return write_workbooks(expense_lines(spark, tables_dir, True), out, orderBy=LINE_ORDER,
                           rowIdColumns=["line_id"])


def export_by_office_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense lines in one folder per office code; rows per folder."""
    out = posixpath.join(job_dir(spark, "expense-by-office"), "expenses")
    manifest = write_workbooks(expense_lines(spark, tables_dir), out, partitionColumns=["office_code"],
                               orderBy=["line_id"])
    return manifest.groupBy("office_code").agg(F.sum("n_rows").alias("n_rows"))


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense lines in one folder per currency, nulls in the default partition folder."""
    out = posixpath.join(job_dir(spark, "expense-by-currency"), "expenses")
    manifest = write_workbooks(expense_lines(spark, tables_dir), out, partitionColumns=["currency"],
                               orderBy=["line_id"])
    return manifest.groupBy("currency").agg(F.sum("n_rows").alias("n_rows"))


def month_of(c):
    return F.coalesce(F.date_format(c, "yyyy-MM"), F.lit("none"))


def export_workbook_per_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One named workbook per office and month of expense."""
    df = expense_lines(spark, tables_dir).withColumn("__month", month_of(F.col("incurred_on")))
    name = F.concat(F.lit("expenses_"), F.col("office_code"), F.lit("_"), F.col("__month"), F.lit(".xlsx"))
    out = job_dir(spark, "expense-per-office")
    manifest = write_workbooks(df, out, fileName=name, sheetName="Lines", orderBy=LINE_ORDER,
                               columns=[c for c in df.columns if c != "__month"],
                               keyColumns=["office_code", "__month"])
    return manifest.select("file_name", "office_code", F.col("__month").alias("month"), "n_rows")


def export_single_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The office directory as one named workbook file."""
    out = posixpath.join(job_dir(spark, "office-directory"), "office_directory.xlsx")
    manifest = write_workbooks(table(spark, tables_dir, "offices"), out, createSingleOutputFile=True,
                               sheetName="Offices", orderBy=["office_code"])
    return manifest.select("file_name", "n_rows")


def export_office_report_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formatted report workbooks per office and month, read back row by row."""
    df = expense_lines(spark, tables_dir)
    name = F.concat(F.lit("report_"), F.col("office_code"), F.lit("_"), month_of(F.col("incurred_on")),
                    F.lit(".xlsx"))
    out = job_dir(spark, "office-reports")
    write_workbooks(df, out, fileName=name, sheetName="Detail", startRow=2, startColumn=1, index=True,
                    indexLabel="idx", naRep="N/A", floatFormat="%.2f", dateFormat="dd.MM.yyyy",
                    orderBy=LINE_ORDER, columns=["line_id", "employee_ref", "category", "amount", "incurred_on"])
    scan = scan_cells(spark, out, dataAddress="'Detail'!B3")
    amount_kind = F.substring(F.col("kinds"), 5, 1)
    return scan.raw.select(
        relative(F.col("source_file"), out).alias("file_name"),
        cell(0, "bigint").alias("idx"), cell(1, "bigint").alias("line_id"),
        F.when(amount_kind == "n", cell(4, "double")).alias("amount_number"),
        F.when(amount_kind == "s", cell(4, "string")).alias("amount_text"),
        cell(5, "date").alias("incurred_on"))


def export_reload_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export expense lines and read them back with the original schema."""
    df = expense_lines(spark, tables_dir)
    out = posixpath.join(job_dir(spark, "expense-roundtrip"), "expenses")
    write_workbooks(df, out, orderBy=LINE_ORDER)
    schema = StructType([StructField(f.name, StringType() if f.name in ("tags", "receipt") else f.dataType)
                         for f in df.schema.fields])
    return read_workbooks(spark, out, schema=schema, positiveInf="inf", negativeInf="-inf")


def updates_by_office(spark: SparkSession, tables_dir: str, name: str, **options) -> tuple:
    """Write one workbook per office of the sheet updates; returns (folder, manifest)."""
    df = table(spark, tables_dir, "sheet_updates")
    out = job_dir(spark, name)
    file_name = F.concat(F.lit("updates_"), F.col("office_code"), F.lit(".xlsx"))
    opts = dict(fileName=file_name, orderBy=["update_id"], keyColumns=["office_code"])
    opts.update(options)
    return out, write_workbooks(df, out, **opts)


def write_named_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One workbook named after each office, holding that office's sheet updates."""
    _, manifest = updates_by_office(spark, tables_dir, "named-updates")
    return manifest.select("file_name", "office_code", "n_rows")


def write_workbooks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet updates as a folder of macro-enabled (.xlsm) workbooks; returns the manifest."""
    out = posixpath.join(job_dir(spark, "updates-xlsm"), "updates")
    return write_workbooks(table(spark, tables_dir, "sheet_updates"), out, fileExtension="xlsm",
                           orderBy=["update_id"]).select("file_name", "n_rows")


def write_at_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-office workbooks with the table placed on sheet Updates at C5."""
    out, manifest = updates_by_office(spark, tables_dir, "updates-at-c5", sheetName="Updates", startRow=4,
                                      startColumn=2)
    scan = scan_cells(spark, out, sheetName="Updates", header=False, keep_header=False)
    first_col = F.length(F.regexp_extract(F.col("kinds"), "^_*", 0))
    first = (scan.raw.groupBy("source_file")
             .agg(F.min(F.struct("sheet_row", first_col.alias("col"))).alias("first"))
             .select(relative(F.col("source_file"), out).alias("file_name"), "first"))
    header_cell = F.concat(F.expr(sq.column_letters("first.col")), (F.col("first.sheet_row") + 1).cast("string"))
    return (manifest.join(first, "file_name")
            .select("file_name", "sheet_name", header_cell.alias("header_cell"), "n_rows"))


def write_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-office workbooks without a header row, read back without a header."""
    out, _ = updates_by_office(spark, tables_dir, "updates-no-header", header=False)
    scan = scan_cells(spark, out, header=False)
    return scan.raw.select(relative(F.col("source_file"), out).alias("file_name"), "sheet_row",
                           cell(0, "bigint").alias("update_id"))


def write_date_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting days written as date cells shown as '05 März 2024', read back."""
    out, _ = updates_by_office(spark, tables_dir, "updates-german-dates", dateFormat="dd MMMM yyyy",
                               locale="de-DE")
    scan = scan_cells(spark, out)
    posted_kind = F.substring(F.col("kinds"), 6, 1)
    return scan.raw.select(relative(F.col("source_file"), out).alias("file_name"),
                           cell(0, "bigint").alias("update_id"), cell(5, "date").alias("posted_on"),
                           posted_kind.isin("d", "t").alias("is_date_cell"))


def write_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-office workbooks led by a 0-based index column labelled idx, read back."""
    out, _ = updates_by_office(spark, tables_dir, "updates-indexed", index=True, indexLabel="idx")
    scan = scan_cells(spark, out)
    return scan.raw.select(relative(F.col("source_file"), out).alias("file_name"),
                           cell(0, "bigint").alias("idx"), cell(1, "bigint").alias("update_id"))


def write_protected_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-office workbooks encrypted with a password; encryption is checked before writing."""
    from gridloom.sources.protection import is_encrypted_file

    out, manifest = updates_by_office(spark, tables_dir, "updates-protected", workbookPassword="Gr33n-Ledger")
    rows = [(r["file_name"], r["n_rows"], is_encrypted_file(posixpath.join(out, r["file_name"])))
            for r in manifest.collect()]
    return spark.createDataFrame(rows, "file_name string, n_rows bigint, encrypted boolean")


def _amount_export(spark: SparkSession, tables_dir: str, name: str, **options) -> str:
    df = expense_lines(spark, tables_dir)
    out = posixpath.join(job_dir(spark, name), "amounts")
    write_workbooks(df, out, orderBy=LINE_ORDER, columns=["line_id", "amount"], **options)
    return out


def write_float_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts rounded by printf %.2f into number cells, read back."""
    out = _amount_export(spark, tables_dir, "amounts-2dp", floatFormat="%.2f")
    scan = scan_cells(spark, out)
    kind = F.substring(F.col("kinds"), 2, 1)
    return scan.raw.select(cell(0, "bigint").alias("line_id"),
                           F.when(kind == "n", cell(1, "double")).alias("amount"))


def write_na_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing amounts written as the text N/A, read back as number or text."""
    out = _amount_export(spark, tables_dir, "amounts-na", naRep="N/A")
    scan = scan_cells(spark, out)
    kind = F.substring(F.col("kinds"), 2, 1)
    return scan.raw.select(cell(0, "bigint").alias("line_id"),
                           F.when(kind == "n", cell(1, "double")).alias("amount_number"),
                           F.when(kind == "s", cell(1, "string")).alias("amount_text"))


def plain_number_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers written and read back as plain text without exponents or trailing zeros."""
    df = expense_lines(spark, tables_dir)
    out = posixpath.join(job_dir(spark, "plain-numbers"), "numbers")
    write_workbooks(df, out, orderBy=LINE_ORDER, columns=["line_id", "amount", "account_number"],
                    usePlainNumberFormat=True)
    schema = StructType([StructField(n, StringType()) for n in ("line_id", "amount", "account_number")])
    return read_workbooks(spark, out, schema=schema, usePlainNumberFormat=True)


def write_save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each save mode against a target that already holds the even line ids."""
    df = expense_lines(spark, tables_dir)
    even = df.filter(F.col("line_id") % 2 == 0)
    odd = df.filter(F.col("line_id") % 2 != 0)
    base = job_dir(spark, "save-modes")
    out = []
    for mode in ("error", "overwrite", "append", "ignore"):
        target = posixpath.join(base, mode)
        write_workbooks(even, target, orderBy=["line_id"])
        try:
            write_workbooks(odd, target, mode=mode, orderBy=["line_id"])
            failed = False
        except (FileExistsError, OptionError):
            failed = True
        out.append((mode, failed, target))
    counts = {}
    for mode, _, target in out:
        scan = scan_cells(spark, target)
        counts[mode] = scan.raw.count()
    return spark.createDataFrame([(m, f, counts[m]) for m, f, _ in out], "mode string, failed boolean, n_rows bigint")

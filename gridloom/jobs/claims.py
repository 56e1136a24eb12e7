"""Jobs over the expense claim workbooks of the landing area.

Claim workbooks live under ``/landing/claims/region=<r>/office=<o>/`` and are
named ``2024-<MM>_<name>.xlsx`` (or ``.xlsm``).  Their first tab ``Claims``
holds a header in row 1 and one expense line per row.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.jobs.common import landed_files, save_table, table
from gridloom.operators.inference import type_bits
from gridloom.options import OptionError
from gridloom.plans.storage import job_dir
from gridloom.sinks.export import write_workbooks
from gridloom.sinks.filetable import changed_rows, merge_files, read_version
from gridloom.sources.workbooks import bad_cells, cell, chosen_files, classify_rows, read_workbooks, scan_cells, split_classified
from gridloom.functions.cells import type_of_bits

CLAIMS_ROOT = "/landing/claims/"
CLAIMS_GLOB = "/landing/claims/**/2024-*.xls[xm]"
CLAIMS_DDL = ("claim_ref string, line_no int, employee string, category string, amount double, "
              "currency string, incurred_on date, approved boolean, note string")
CLAIM_COLUMNS = ["source_file", "sheet_row", "claim_ref", "line_no", "employee", "category", "amount",
                 "currency", "incurred_on", "approved", "note"]
TRACE = {"columnNameOfSourceFile": "source_file", "columnNameOfRowNumber": "sheet_row"}


def read_claims(spark: SparkSession, files: DataFrame | None, schema: StructType | str | None = CLAIMS_DDL,
                path: str = CLAIMS_GLOB, **options) -> DataFrame:
    """The ``Claims`` sheet of every claims workbook, typed by position."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    opts = dict(TRACE, sheetName="Claims")
    opts.update(options)
    return read_workbooks(spark, path, files=files, schema=schema, **opts)


def ingest_claim_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every claims workbook into one typed table and save it as Parquet."""
    df = read_claims(spark, landed_files(spark, tables_dir)).select(*CLAIM_COLUMNS)
    return save_table(df, "claims")


def scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All claims workbooks with default options: every column text, named by the header."""
    df = read_workbooks(spark, "/landing/claims/*/*/2024-*", files=landed_files(spark, tables_dir), **TRACE)
    names = [c for c in df.columns if c not in ("source_file", "sheet_row", "region", "office", "modification_time")]
    return df.select("source_file", "sheet_row", *names)


def scan_file_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the ``.xlsm`` workbooks below the claims folder."""
    df = read_claims(spark, landed_files(spark, tables_dir), path=CLAIMS_ROOT, fileExtension="xlsm")
    return df.select(*CLAIM_COLUMNS)


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten sheet rows after the header of each claims workbook."""
    return read_claims(spark, landed_files(spark, tables_dir), nRows=10).select(*CLAIM_COLUMNS)


def keep_undefined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims rows with an all-null row for every row missing inside a sheet."""
    df = read_claims(spark, landed_files(spark, tables_dir), keepUndefinedRows=True)
    return df.select("source_file", "sheet_row", "claim_ref", "amount")


def scan_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claims row with its 0-based position in its sheet."""
    df = read_claims(spark, landed_files(spark, tables_dir), columnNameOfRowNumber="row_no")
    return df.select("source_file", "row_no", "claim_ref")


def select_column_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only columns A, C and E:F of every claims workbook."""
    schema = StructType.fromDDL("claim_ref string, employee string, amount double, currency string")
    df = read_claims(spark, landed_files(spark, tables_dir), schema=schema, pandasExcelDataAddress="A,C,E:F")
    return df.select("source_file", "sheet_row", *schema.fieldNames())


def error_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amount column read as text keeping error codes, and as a number with errors and text cells as null."""
    scan = scan_cells(spark, CLAIMS_GLOB, files=landed_files(spark, tables_dir), sheetName="Claims")
    return scan.raw.select(
        "source_file", "sheet_row",
        cell(4, "string", useNullForErrorCells=False).alias("amount_text"),
        F.when(F.substring("kinds", 5, 1) == "n", cell(4, "double", useNullForErrorCells=True)).alias("amount_value"))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """incurred_on from date cells in either date system or from dd/MM/yyyy text."""
    schema = StructType.fromDDL(
        "c0 string, c1 string, c2 string, c3 string, c4 string, c5 string, incurred_on date")
    df = read_claims(spark, landed_files(spark, tables_dir), schema=schema, dateFormat="dd/MM/yyyy")
    return df.select("source_file", "sheet_row", "incurred_on")


def parse_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claims row, with the raw cells of malformed rows in ``_corrupt``."""
    df = read_claims(spark, landed_files(spark, tables_dir), parseMode="PERMISSIVE",
                     columnNameOfCorruptRecord="_corrupt")
    return df.select(*CLAIM_COLUMNS, "_corrupt")


def parse_drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims rows that fit the schema; malformed rows are left out."""
    df = read_claims(spark, landed_files(spark, tables_dir), parseMode="DROPMALFORMED")
    return df.select(*CLAIM_COLUMNS)


def ingest_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims loaded strictly: the first unfit cell fails the job naming file and row."""
    df = read_claims(spark, landed_files(spark, tables_dir), parseMode="FAILFAST").select(*CLAIM_COLUMNS)
    return save_table(df, "claims_strict")


def scan_large_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims rows decoded in batches of at most 1,000 rows per task."""
    df = read_claims(spark, landed_files(spark, tables_dir), maxRowsInMemory=1000)
    return df.select(*CLAIM_COLUMNS)


def scan_enforced_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user schema applied by position, with exact decimals and a column beyond the sheet."""
    schema = StructType.fromDDL(
        "ref string, line bigint, who string, category string, amount decimal(12,2), currency string, "
        "incurred_at timestamp_ntz, approved boolean, note string, extra string")
    df = read_claims(spark, landed_files(spark, tables_dir), schema=schema)
    return df.select("source_file", "sheet_row", *schema.fieldNames())


def _schema_rows(spark: SparkSession, files: DataFrame, **options) -> DataFrame:
    """(position, column_name, data_type) inferred from the data cells of the claims books."""
    scan = scan_cells(spark, CLAIMS_GLOB, files=files, sheetName="Claims", check_header=True, **options)
    width = len(scan.names)
    found = type_bits(scan.raw, list(range(width)), scan.options.sampling_ratio)
    rows = [(i, scan.names[i], type_of_bits(found.get(i, 0)).simpleString()) for i in range(width)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def infer_folder_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of the claims folder from every cell of every file."""
    return _schema_rows(spark, landed_files(spark, tables_dir))


def scan_sampled_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types of the claims folder from the first five data rows of each file."""
    return _schema_rows(spark, landed_files(spark, tables_dir), excerptSize=5, inferSchema=True)


def infer_schema_sampling_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types inferred from a repeatable 30% sample of the rows, then every row loaded with them."""
    return read_claims(spark, landed_files(spark, tables_dir), schema=None, inferSchema=True,
                       samplingRatio=0.3)


def scan_mixed_date_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claims file's date system, row count and range of incurred_on."""
    scan = scan_cells(spark, CLAIMS_GLOB, files=landed_files(spark, tables_dir), sheetName="Claims",
                      keep_header=True)
    day = F.when(F.col("row_kind") == "d", cell(6, "date"))
    return (scan.raw.groupBy("source_file")
            .agg(F.max(F.when(F.col("date1904"), 1904).otherwise(1900)).cast("int").alias("date_system"),
                 F.count(F.when(F.col("row_kind") == "d", 1)).alias("n_rows"),
                 F.min(day).alias("first_day"), F.max(day).alias("last_day")))


def ingest_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed claims rows; malformed rows and unreadable files are kept aside.

    The landing area is decoded once: every row is written to one Parquet
    table partitioned by ``row_class`` (clean, malformed, unreadable), whose
    partitions are the clean table, the quarantine of malformed rows with
    their raw cells, and the list of unreadable files with the reason.
    """
    rows = classify_rows(spark, landed_files(spark, tables_dir), "/landing/claims/**.xls[xm]",
                         StructType.fromDDL(CLAIMS_DDL), sheetName="Claims", **TRACE)
    out = posixpath.join(job_dir(spark, "claims-quarantine"), "rows")
    rows.write.partitionBy("row_class").parquet(out)
    clean, _malformed, _unreadable = split_classified(spark.read.parquet(out))
    return clean.select(*CLAIM_COLUMNS)


# Which option sets pass validation.
OPTION_CASES_SQL = """
SELECT * FROM (VALUES ('empty_path', false), ('footer_and_limit', false), ('single_file_append', false),
                      ('unknown_option', false), ('bad_count', false), ('negative_limit', false),
                      ('bad_mode', false), ('sheet_zero', true), ('valid', true)) AS t("case", accepted)
"""

VALIDATION_CASES = [
    ("empty_path", {"path": ""}),
    ("footer_and_limit", {"skipFooter": 2, "nRows": 10}),
    ("single_file_append", {"write": {"createSingleOutputFile": True, "mode": "append"}}),
    ("unknown_option", {"sheetNmae": "Claims"}),
    ("bad_count", {"skipRows": "abc"}),
    ("negative_limit", {"nRows": -1}),
    ("bad_mode", {"parseMode": "LENIENT"}),
    ("sheet_zero", {"sheetName": "0"}),
    ("valid", {}),
]


def validate_read_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give option sets to the reader and the writer: invalid sets raise before any job, valid ones plan a read."""
    files = landed_files(spark, tables_dir)
    target = job_dir(spark, "option-check")
    out = []
    for case, opts in VALIDATION_CASES:
        try:
            if "write" in opts:
                write_workbooks(files.select("path"), posixpath.join(target, case), **opts["write"])
            else:
                read_claims(spark, files, **opts)
            accepted = True
        except OptionError:
            accepted = False
        out.append((case, accepted))
    return spark.createDataFrame(out, "case string, accepted boolean")


def _merge_claims(spark: SparkSession, files: DataFrame, target: str, **options) -> int:
    """Load claims workbooks into the file table at ``target``; workbooks without rows count as loaded too."""
    rows = read_claims(spark, files, **options)
    columns = [c for c in ["source_file", "sheet_row", "loaded_at", *CLAIM_COLUMNS[2:]] if c in rows.columns]
    return merge_files(rows.select(*columns), chosen_files(files, CLAIMS_GLOB), target)


def upsert_claims_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two loads of the claims books merged by file: files landed before July 2024, then the rest."""
    target = posixpath.join(job_dir(spark, "claims-upsert"), "table")
    files = landed_files(spark, tables_dir)
    early = F.col("modification_time") < F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    for batch in (files.filter(early), files.filter(~early)):
        _merge_claims(spark, batch, target, columnNameOfModificationTime="loaded_at")
    return read_version(spark, target)


def merge_corrected_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that corrected workbooks add to or remove from the saved claims table."""
    target = posixpath.join(job_dir(spark, "claims-corrected"), "table")
    corrected = table(spark, tables_dir, "relanded_files")
    before = _merge_claims(spark, landed_files(spark, tables_dir), target)
    after = _merge_claims(spark, corrected, target)
    return changed_rows(read_version(spark, target, before), read_version(spark, target, after), CLAIM_COLUMNS[2:],
                        chosen_files(corrected, CLAIMS_GLOB))


def ingest_claims_with_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claims row with the region and name of its office, which are null for offices not in the directory."""
    rows = read_claims(spark, landed_files(spark, tables_dir)).drop("region")
    offices = table(spark, tables_dir, "offices").select(F.col("office_code").alias("office"), "region", "office_name")
    return rows.join(offices, "office", "left").select(*CLAIM_COLUMNS[:2], "office", "region", "office_name", *CLAIM_COLUMNS[2:])


def _expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims rows with exact amounts, dates from cells or day-month-year text, and trimmed employee references."""
    rows = read_claims(spark, landed_files(spark, tables_dir), schema=CLAIMS_DDL.replace("amount double", "amount decimal(12,2)"),
                       dateFormat="dd/MM/yyyy")
    return rows.withColumn("employee", F.btrim("employee", F.lit(" \t")))


def claims_spend_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, refunds and net amount per employee, month of expense and currency."""
    month = F.trunc("incurred_on", "month").alias("month")
    return _expenses(spark, tables_dir).groupBy("employee", month, "currency").agg(
        F.count("*").alias("n_lines"), F.count_if(F.col("amount") < 0).alias("n_refunds"), F.sum("amount").alias("net_amount"))


def find_repeated_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expenses (employee, day, amount, currency) claimed by two or more lines, wherever they stand, and what was claimed too much."""
    same = ["employee", "incurred_on", "amount", "currency"]
    return _expenses(spark, tables_dir).dropna(subset=same).groupBy(*same).agg(
        F.count("*").alias("n_rows"), F.countDistinct("source_file").alias("n_files"), F.countDistinct("claim_ref").alias("n_claims")).where(
        "n_rows > 1").withColumn("excess_amount", (F.col("amount") * (F.col("n_rows") - 1)).cast("decimal(22,2)"))


def return_bad_cells_to_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One workbook per office that lists the cells of its claims workbooks that do not fit; their rows as read back."""
    scan = scan_cells(spark, CLAIMS_GLOB, files=landed_files(spark, tables_dir), sheetName="Claims")
    cells = bad_cells(scan.raw, StructType.fromDDL(CLAIMS_DDL))
    out = job_dir(spark, "bad-cells")
    columns = ["source_file", "cell", "column_name", "content"]
    name = F.concat(F.lit("bad_cells_"), F.col("office"), F.lit(".xlsx"))
    write_workbooks(cells, out, fileName=name, sheetName="Bad cells", columns=columns, orderBy=["source_file", "sheet_row", "position"])
    listed = read_workbooks(spark, out, schema=StructType.fromDDL("source_file string, cell string, column_name string, content string"),
                            columnNameOfSourceFile="file_name")
    return listed.select(F.element_at(F.split("file_name", "/"), -1).alias("file_name"), *columns)


def clean_claims(rows: DataFrame) -> DataFrame:
    """Claims with trimmed texts (empty ones become null) and lower-case categories; equal rows of one office are kept once."""
    text = lambda name: F.nullif(F.btrim(name, F.lit(" \t")), F.lit(""))
    cleaned = rows.withColumns({c: text(c) for c in ("claim_ref", "employee", "category", "currency")}).withColumn("category", F.lower("category"))
    return cleaned.select("office", *CLAIM_COLUMNS[2:]).distinct()


def export_claims_back_to_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned claims as one workbook per office and month of expense; their rows as read back."""
    claims = clean_claims(read_claims(spark, landed_files(spark, tables_dir), dateFormat="dd/MM/yyyy"))
    out = job_dir(spark, "claims-by-office")
    month = F.coalesce(F.date_format("incurred_on", "yyyy-MM"), F.lit("none"))
    write_workbooks(claims, out, fileName=F.concat(F.lit("claims_"), "office", F.lit("_"), month, F.lit(".xlsx")), sheetName="Claims",
                    columns=CLAIM_COLUMNS[2:], orderBy=["claim_ref", "line_no"])
    written = read_claims(spark, None, path=out, columnNameOfSourceFile="file_name")
    return written.select(F.element_at(F.split("file_name", "/"), -1).alias("file_name"), *CLAIM_COLUMNS[2:])


def claims_spend_by_office_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimed spend per office and month of expense: lines, refunds, total and refunded amounts.

    Rows come from every claims workbook as ingested; lines whose amount or
    date did not convert still count in ``n_lines`` under a null month or
    with no amount.  The aggregate combines map-side, so a hot office costs
    no more in the shuffle than any other.
    """
    rows = read_claims(spark, landed_files(spark, tables_dir))
    month = F.trunc("incurred_on", "month").alias("month")
    return (rows.groupBy(F.col("office"), month)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(F.col("amount") < 0, 1)).alias("n_refunds"),
                 F.sum(F.when(F.col("amount") >= 0, F.col("amount"))).alias("claimed"),
                 F.sum(F.when(F.col("amount") < 0, -F.col("amount"))).alias("refunded"),
                 F.countDistinct("source_file").alias("n_files")))

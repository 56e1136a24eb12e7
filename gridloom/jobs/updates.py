"""Jobs that route sheet updates into the landed claims workbooks.

Each ``sheet_updates`` row names a target workbook path and a sheet; its
cells are update_id, employee_ref, posted_on (a date cell), amount and memo.
Updated workbooks are written to a new output folder that mirrors the
landing paths; the landing area itself is never modified.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.jobs.common import landed_files, table
from gridloom.plans.storage import job_dir
from gridloom.sinks.inplace import update_in_place
from gridloom.sinks.updates import update_workbooks
from gridloom.sources.workbooks import cell, list_files, scan_cells

UPDATE_CELLS = ["update_id", "employee_ref", "posted_on", "amount", "memo"]

# Rows appended per target sheet; whether the book existed comes from the landing table.
APPENDED_PER_SHEET_SQL = """
SELECT u.target_path, u.sheet_name, count(*) AS n_appended,
       bool_or(u.sheet_name = 'Claims') AND bool_or(f.path IS NOT NULL) AS sheet_existed,
       bool_or(f.path IS NOT NULL) AS book_existed
FROM sheet_updates u LEFT JOIN workbook_files f ON f.path = u.target_path
GROUP BY u.target_path, u.sheet_name
"""

# Rows now in each replaced sheet.
REPLACED_PER_SHEET_SQL = """
SELECT u.target_path, u.sheet_name, count(*) AS n_rows,
       bool_or(u.sheet_name = 'Claims') AND bool_or(f.path IS NOT NULL) AS sheet_existed,
       bool_or(f.path IS NOT NULL) AS book_existed
FROM sheet_updates u LEFT JOIN workbook_files f ON f.path = u.target_path
GROUP BY u.target_path, u.sheet_name
"""


def _route(spark: SparkSession, tables_dir: str, mode: str, name: str) -> tuple:
    out = job_dir(spark, name)
    manifest = update_workbooks(table(spark, tables_dir, "sheet_updates"), landed_files(spark, tables_dir), out,
                                mode=mode, columns=UPDATE_CELLS, orderBy=["update_id"])
    return out, manifest


def append_updates_to_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append routed update rows below the last used row of each target sheet."""
    _, manifest = _route(spark, tables_dir, "append", "appended-books")
    return manifest.select("target_path", "sheet_name", F.col("n_rows").alias("n_appended"), "sheet_existed",
                           "book_existed")


def replace_sheets_from_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each target sheet's content with a header and its routed update rows."""
    _, manifest = _route(spark, tables_dir, "overwrite", "replaced-books")
    return manifest.select("target_path", "sheet_name", "n_rows", "sheet_existed", "book_existed")


def rows_below(spark: SparkSession, root: str, placed: DataFrame) -> DataFrame:
    """The update rows found from ``first_row`` on in each sheet that ``placed`` (target_path, sheet_name, first_row) names."""
    sheets = [r["sheet_name"] for r in placed.select("sheet_name").distinct().collect()]
    files = list_files(spark, root)
    result = None
    for sheet in sheets:
        targets = placed.filter(F.col("sheet_name") == sheet)
        books = files.join(targets.select(F.concat(F.lit(root.rstrip("/")), F.col("target_path")).alias("path")),
                           "path", "left_semi")
        scan = scan_cells(spark, root, files=books, sheetName=sheet, header=False)
        rows = scan.raw.select(F.regexp_replace("source_file", "^" + root.rstrip("/"), "").alias("target_path"),
                               F.lit(sheet).alias("sheet_name"), "sheet_row",
                               cell(0, "bigint").alias("update_id"))
        part = (rows.join(targets, ["target_path", "sheet_name"])
                .filter(F.col("sheet_row") >= F.col("first_row")).drop("first_row"))
        result = part if result is None else result.unionByName(part)
    return result if result is not None else placed.select(
        "target_path", "sheet_name", F.col("first_row").alias("sheet_row"), F.lit(None).cast("bigint").alias("update_id"))


def append_to_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appended rows read back from the updated workbooks, with the row index each landed on."""
    out, manifest = _route(spark, tables_dir, "append", "appended-rows")
    return rows_below(spark, out, manifest.select("target_path", "sheet_name", "first_row"))


def post_in_place(spark: SparkSession, updates: list, root: str) -> DataFrame:
    """Post batches of update rows one after another into the workbooks stored below ``root``; all their rows as found there."""
    placed = None
    for batch in updates:
        found = update_in_place(batch, root, mode="append", columns=UPDATE_CELLS, orderBy=["update_id"]).select(
            "target_path", "sheet_name", "first_row")
        placed = found if placed is None else placed.unionByName(found)
    return rows_below(spark, root, placed.groupBy("target_path", "sheet_name").agg(F.min("first_row").alias("first_row")))


def replace_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tab of each touched workbook after its sheets were replaced, in workbook order."""
    _, manifest = _route(spark, tables_dir, "overwrite", "replaced-tabs")
    replaced = manifest.groupBy("target_path").agg(F.collect_set("sheet_name").alias("replaced_names"),
                                                   F.first("tabs").alias("tabs"))
    return replaced.select("target_path", F.posexplode("tabs").alias("tab_position", "sheet_name"),
                           "replaced_names").select(
        "target_path", F.col("tab_position").cast("int"), "sheet_name",
        F.array_contains("replaced_names", F.col("sheet_name")).alias("replaced"))

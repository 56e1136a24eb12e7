"""An inventory of the landing area, per layout and office folder.

Counts what a data team checks before loading a landing area: workbooks,
byte-identical copies, lock and marker files, other stray files, files that
are not whole workbook packages (such as truncated ZIP files), and late workbooks, which landed after the end of
the month following the month their name gives.  Nothing is decoded: copies are found by a hash
of each file's bytes, computed where the file is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridloom.jobs.common import landed_files


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per layout and office folder with counts of each kind of landed file."""
    files = landed_files(spark, tables_dir)
    name = F.regexp_extract("path", "[^/]*$", 0)
    layout = F.regexp_extract("path", "^/landing/([^/]+)/", 1)
    office = F.regexp_extract("path", "/office=([^/]+)/", 1)
    is_book = name.rlike(r"(?i)\.xls[xm]$") & ~name.startswith("~$") & ~name.startswith("_")
    # A readable package starts with a local header and ends with the end-of-directory record
    # (within the last 64 KiB, where a trailing comment may follow it).
    is_package = ((F.substring("content", 1, 2) == F.lit(bytearray(b"PK")))
                  & F.contains(F.substring("content", -65557, 65557), F.lit(bytearray(b"PK\x05\x06"))))
    month = F.try_to_date(F.regexp_extract(name, r"^(\d{4}-\d{2})_", 1), "yyyy-MM")
    late = F.col("modification_time") >= F.add_months(month, 2).cast("timestamp_ntz")
    rows = files.select(layout.alias("layout"), office.alias("office"), is_book.alias("is_book"),
                        (is_book & is_package).alias("readable"), late.alias("late"),
                        name.startswith("~$").alias("lock"), name.startswith("_").alias("marker"),
                        F.sha2("content", 256).alias("digest"))
    # A file is a copy when another workbook in the same folder has the same bytes.
    same = Window.partitionBy("layout", "office", "digest")
    rows = rows.withColumn("copies", F.sum(F.col("is_book").cast("int")).over(same))
    return (rows.groupBy("layout", "office")
            .agg(F.sum(F.col("is_book").cast("int")).cast("bigint").alias("n_workbooks"),
                 F.sum((F.col("is_book") & (F.col("copies") > 1)).cast("int")).cast("bigint").alias("n_identical"),
                 F.sum(F.col("lock").cast("int")).cast("bigint").alias("n_lock_files"),
                 F.sum(F.col("marker").cast("int")).cast("bigint").alias("n_markers"),
                 F.sum((~F.col("is_book") & ~F.col("lock") & ~F.col("marker")).cast("int")).cast("bigint")
                 .alias("n_other_files"),
                 F.sum((F.col("is_book") & ~F.col("readable")).cast("int")).cast("bigint").alias("n_not_packages"),
                 F.sum(F.coalesce(F.col("is_book") & F.col("late"), F.lit(False)).cast("int")).cast("bigint")
                 .alias("n_late")))


# The same counts in SQL over the landing table.
LANDING_INVENTORY_SQL = r"""
WITH f AS (
  SELECT regexp_extract(path, '^/landing/([^/]+)/', 1) AS layout,
         regexp_extract(path, '/office=([^/]+)/', 1) AS office,
         regexp_extract(path, '[^/]*$', 0) AS name, content, modification_time
  FROM workbook_files),
g AS (
  SELECT *, regexp_matches(lower(name), '\.xls[xm]$') AND NOT starts_with(name, '~$') AND NOT starts_with(name, '_') AS is_book,
         starts_with(name, '~$') AS lock, starts_with(name, '_') AS marker,
         CASE WHEN regexp_matches(name, '^\d{4}-\d{2}_')
              THEN strptime(substr(name, 1, 7), '%Y-%m') END AS month
  FROM f),
h AS (
  SELECT *, sum(CAST(is_book AS INT)) OVER (PARTITION BY layout, office, sha256(content)) AS copies FROM g)
SELECT layout, office,
       sum(CAST(is_book AS BIGINT)) AS n_workbooks,
       sum(CAST(is_book AND copies > 1 AS BIGINT)) AS n_identical,
       sum(CAST(lock AS BIGINT)) AS n_lock_files,
       sum(CAST(marker AS BIGINT)) AS n_markers,
       sum(CAST(NOT is_book AND NOT lock AND NOT marker AS BIGINT)) AS n_other_files,
       sum(CAST(is_book AND NOT (starts_with(hex(content), '504B') AND contains(hex(content), '504B0506'))
                AS BIGINT)) AS n_not_packages,
       sum(CAST(coalesce(is_book AND modification_time >= month + INTERVAL 2 MONTH, false) AS BIGINT)) AS n_late
FROM h GROUP BY layout, office
"""

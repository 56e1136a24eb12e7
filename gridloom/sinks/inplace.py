"""Updating stored workbooks in place, so that every run continues where the last one ended.

A run never edits a stored file.  It works in a folder of its own inside the
updated one, ``_update-<run>``, which readers skip::

    tasks: read each target, write the complete new workbook to ``books/``
      -> the list of replacements is written to ``plan/``: from here on the run counts
      -> tasks: rename each new workbook over the old one
      -> ``_done``

Until ``plan/`` is complete all stored workbooks are the old ones.  A run that
dies later has replaced some of them; the next run finds its plan and carries out
the rest before it begins.  A rename replaces a file at once, so a workbook can be
read at any time.  Plans stay as a record of what each run did.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.options import OptionError
from gridloom.plans import storage
from gridloom.sinks.updates import MANIFEST_DDL, rewrite_task, routed

log = logging.getLogger(__name__)

PREFIX = "_update-"


def _replace(root: str):
    """Rename new workbooks over the stored ones; a repeated task passes over those that it has moved."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for staged, target in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                stored = posixpath.join(root, target.lstrip("/"))
                if storage.exists(staged):
                    storage.move(staged, stored)
                elif not storage.exists(stored):
                    raise FileNotFoundError(f"neither {staged} nor {stored} exists")
            yield pa.RecordBatch.from_pydict({"target_path": batch.column(1)})

    return run


def _carry_out(spark: SparkSession, root: str, run_dir: str) -> None:
    moves = spark.read.parquet(posixpath.join(run_dir, "plan")).select("staged_path", "target_path").distinct()
    moves.mapInArrow(_replace(root), "target_path string").count()
    storage.write_bytes(posixpath.join(run_dir, "_done"), b"")


def finish_interrupted(spark: SparkSession, root: str) -> int:
    """Carry out what earlier runs had planned when they died; returns how many runs that were."""
    finished = 0
    for run_dir in storage.folders(root, PREFIX):
        if storage.exists(posixpath.join(run_dir, "_done")):
            continue
        if storage.exists(posixpath.join(run_dir, "plan", "_SUCCESS")):
            _carry_out(spark, root, run_dir)
            finished += 1
        else:
            log.warning("%s is left of a run that died before it changed any workbook", run_dir)
    return finished


def update_in_place(updates: DataFrame, root: str, *, mode: str | None = None, target_column: str = "target_path",
                    sheet_column: str = "sheet_name", columns: list | None = None, orderBy=(), first_sheets: tuple = (), **options) -> DataFrame:
    """Append rows to sheets of the workbooks stored below ``root``, or replace the sheets.

    ``mode`` is ``append`` or ``overwrite``; without it only new workbooks are
    written, and a target that exists is refused.  Appended rows go below the
    last used row; a missing sheet is added as the last tab with a header, and a
    missing workbook is created, with ``first_sheets`` before its other tabs.  Rows without a sheet name go to ``Sheet1``.
    Returns a row per workbook and sheet: target_path, sheet_name, n_rows,
    first_row (0-based), sheet_existed, book_existed, tabs.
    """
    if not root:
        raise OptionError("path cannot be empty")
    spark = updates.sparkSession
    order = list(orderBy)
    rows, layout, columns = routed(updates, mode or "append", target_column, sheet_column, columns, order, options)
    finish_interrupted(spark, root)
    run_dir = posixpath.join(root.rstrip("/"), PREFIX + storage.run_stamp())
    rewrite = rewrite_task(layout, columns, order, mode or "append", posixpath.join(run_dir, "books"), target_column, sheet_column, first_sheets)

    def task(group: pd.DataFrame) -> pd.DataFrame:
        target = group[target_column].iloc[0]
        if not target:
            raise ValueError("an update row names no workbook")
        stored = posixpath.join(root, target.lstrip("/"))
        if not storage.exists(stored):
            return rewrite(None, group, pd.DataFrame({"content": []}))
        if mode is None:
            raise FileExistsError(f"{stored} exists; choose the mode append or overwrite")
        return rewrite(None, group, pd.DataFrame({"content": [storage.read_file(stored)]}))

    plan = posixpath.join(run_dir, "plan")
    rows.groupBy(target_column).applyInPandas(task, MANIFEST_DDL).write.parquet(plan)
    _carry_out(spark, root, run_dir)
    return spark.read.parquet(plan).drop("staged_path")


def update_one(df: DataFrame, path: str, mode: str, sheet: str | None, columns: list | None = None, orderBy=(), **options) -> DataFrame:
    """Write a table into one sheet of the workbook at ``path``, which is created if missing; (file_name, sheet_name, n_rows)."""
    columns = columns or df.columns
    rows = df.withColumns({"__target": F.lit(posixpath.basename(path)), "__sheet": F.lit(sheet or None).cast("string")})
    done = update_in_place(rows, posixpath.dirname(path), mode=mode, target_column="__target", sheet_column="__sheet",
                           columns=columns, orderBy=orderBy, **options)
    return done.select(F.col("target_path").alias("file_name"), "sheet_name", "n_rows")

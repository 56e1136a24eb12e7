"""Appending to or replacing sheets of many existing workbooks in one job.

Plan::

    update rows --groupBy(target path)--+
                                         cogroup -> applyInPandas: rewrite each
    existing workbooks (semi-joined to  -+           workbook once into staging
    the targeted paths) --groupBy(path)--
      -> collect the manifest -> commit by rename into the output folder

Each workbook is one group, so it is read and written exactly once however
many sheets and rows are routed to it; a group is bounded by the workbook
format's own row limits.  Workbooks nobody targets are never shuffled: the
existing files are semi-joined to the distinct target paths first.
"""

from __future__ import annotations

import posixpath

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.options import OptionError, write_options
from gridloom.plans import storage
from gridloom.sinks.export import _kind, render_columns
from gridloom.sinks.encoder import Layout, java_date_format_code

DEFAULT_SHEET = "Sheet1"
MANIFEST_DDL = ("target_path string, sheet_name string, n_rows bigint, first_row int, sheet_existed boolean, "
                "book_existed boolean, staged_path string, tabs array<string>")


def rewrite_task(layout: Layout, columns: list, order: list, mode: str, staging: str, target_col: str,
                  sheet_col: str, first_sheets: tuple = ()):
    def rewrite(key, updates: pd.DataFrame, books: pd.DataFrame) -> pd.DataFrame:
        from pyspark import TaskContext

        from gridloom.plans.storage import run_id, write_bytes
        from gridloom.sinks.package import SheetUpdate, new_workbook, update_workbook

        if updates.empty:
            return pd.DataFrame(columns=[f.split(" ")[0] for f in MANIFEST_DDL.split(", ")])
        target = updates[target_col].iloc[0]
        ups = []
        for sheet, rows in sorted(updates.groupby(sheet_col, sort=True), key=lambda kv: (kv[0] not in first_sheets, kv[0])):
            rows = rows.sort_values(order, kind="stable") if order else rows
            values = [[None if _is_na(v) else _py(v, kind) for v, kind in zip(rec, layout.kinds)]
                      for rec in rows[columns].itertuples(index=False, name=None)]
            ups.append(SheetUpdate(sheet, values))
        book_existed = not books.empty and books["content"].iloc[0] is not None
        if book_existed:
            data, tabs = update_workbook(bytes(books["content"].iloc[0]), ups, layout, mode)
        else:
            data, tabs = new_workbook(ups, layout, layout.macro)
        ctx = TaskContext.get()
        attempt = f"{ctx.partitionId() if ctx else 0}-{ctx.attemptNumber() if ctx else 0}-{run_id()}"
        staged = posixpath.join(staging, attempt, posixpath.basename(target) or "book.xlsx")
        write_bytes(staged, data)
        return pd.DataFrame({
            "target_path": [target] * len(ups), "sheet_name": [u.name for u in ups],
            "n_rows": [u.n_rows for u in ups], "first_row": [u.first_row for u in ups],
            "sheet_existed": [u.sheet_existed for u in ups], "book_existed": [book_existed] * len(ups),
            "staged_path": [staged] * len(ups), "tabs": [tabs] * len(ups)})

    return rewrite


def _is_na(v) -> bool:
    try:
        return v is None or (not isinstance(v, (list, dict, bytes, str)) and bool(pd.isna(v)))
    except (TypeError, ValueError):
        return False


def _py(v, kind: str):
    if kind == "int":
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


#: Writer options that have no meaning for sheets of workbooks that exist already.
NOT_FOR_UPDATES = ("workbookPassword", "header", "fileName", "partitionColumns", "createSingleOutputFile", "sheetName")


def routed(updates: DataFrame, mode: str, target_column: str, sheet_column: str, columns: list | None, order: list,
           options: dict) -> tuple:
    """The update rows with their cells rendered, the layout of the sheets, and the columns written."""
    if mode not in ("append", "overwrite"):
        raise OptionError("mode must be append or overwrite")
    given = [n for n in NOT_FOR_UPDATES if options.get(n) not in (None, "", [])]
    if given:
        raise OptionError(f"not supported when sheets are updated: {', '.join(given)}")
    o = write_options(dict(options, orderBy=order))
    from gridloom.session import ship_package

    ship_package(updates.sparkSession)
    columns = columns or [c for c in updates.columns if c not in (target_column, sheet_column)]
    layout = Layout(names=columns, kinds=[_kind(updates.schema[c].dataType) for c in columns], sheet="",
                    header=True, start_row=o.start_row, start_col=o.start_col, na_rep=o.na_rep,
                    index=o.index, index_label=o.index_label,
                    float_format=o.float_format,
                    date_code=java_date_format_code(o.date_format, o.locale) if o.date_format else None,
                    macro=o.file_extension == "xlsm")
    extra = [c for c in order if c not in columns]
    # pandas holds whole numbers with gaps as doubles; decimals keep every digit.
    cells = [F.col(c).cast("decimal(20,0)").alias(c) if kind == "int" else rendered
             for c, kind, rendered in zip(columns, layout.kinds, render_columns(updates, columns))]
    rows = updates.select(F.col(target_column), F.coalesce(F.col(sheet_column), F.lit(DEFAULT_SHEET)).alias(sheet_column), *cells,
                          *[F.col(c) for c in extra])
    return rows, layout, columns


def update_workbooks(updates: DataFrame, books: DataFrame | None, output_dir: str, *, mode: str,
                     target_column: str = "target_path", sheet_column: str = "sheet_name",
                     columns: list | None = None, orderBy=(), **options) -> DataFrame:
    """Route rows to sheets of workbooks and append (``mode="append"``) or replace them.

    ``updates`` holds the target workbook path and sheet name of each row;
    Rows without a sheet name go to ``Sheet1``.
    ``books`` (path, content) holds the existing workbooks.  A missing sheet
    is added as the last tab with a header; a missing workbook is created.
    With ``index`` a leading index column is written, and rows appended to
    an existing sheet continue its numbering.
    Updated workbooks are written below ``output_dir`` at their own paths.
    Returns one manifest row per target path and sheet.
    """
    if not output_dir:
        raise OptionError("path cannot be empty")
    spark = updates.sparkSession
    order = list(orderBy)
    rows, layout, columns = routed(updates, mode, target_column, sheet_column, columns, order, options)
    run = storage.run_id()
    staging = posixpath.join(output_dir.rstrip("/"), f"_staging-{run}")
    if books is None:
        books = spark.createDataFrame([], "path string, content binary")
    targets = rows.select(F.col(target_column).alias("__target")).distinct()
    existing = (books.select("path", "content")
                .join(targets, F.col("path") == F.col("__target"), "left_semi"))
    task = rewrite_task(layout, columns, order, mode, staging, target_column, sheet_column)
    result = (rows.groupBy(target_column)
              .cogroup(existing.groupBy("path"))
              .applyInPandas(task, MANIFEST_DDL))
    try:
        manifest = result.collect()
        staged = {}
        for r in manifest:
            staged[r["target_path"]] = r["staged_path"]
        storage.move_all([(path, posixpath.join(output_dir, target.lstrip("/"))) for target, path in staged.items()])
        storage.remove_own_dir(staging)
    except BaseException as exc:
        for f in getattr(exc, "moved", []):
            storage.remove_own_file(f)
        storage.remove_own_dir(staging)
        raise
    data = [(r["target_path"], r["sheet_name"], r["n_rows"], r["first_row"], r["sheet_existed"],
             r["book_existed"], list(r["tabs"])) for r in manifest]
    return spark.createDataFrame(
        data, "target_path string, sheet_name string, n_rows bigint, first_row int, sheet_existed boolean, "
              "book_existed boolean, tabs array<string>")

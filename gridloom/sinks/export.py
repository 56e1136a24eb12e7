"""Writing DataFrames as workbooks.

Plan of a write::

    DataFrame -> render complex values as text (Spark expressions)
      -> place rows: keep partitions (folder output), range-partition on the
         partition columns and order keys (folder per value), or hash on the
         file name (one named workbook per key)
      -> sort within partitions -> mapInArrow: stream rows into staged files
      -> collect the manifest (one row per file) -> commit by rename

Tasks only ever write uniquely named files below a staging folder that
readers skip (its name starts with ``_``).  The Spark driver renames exactly
the files of the collected manifest, so retried or speculative task attempts
never produce duplicates, and a failed job leaves the target untouched.
"""

from __future__ import annotations

import logging
import posixpath

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, ByteType, DateType, DayTimeIntervalType, DecimalType, DoubleType,
    FloatType, IntegerType, LongType, MapType, ShortType, StringType, StructType, TimestampNTZType,
    TimestampType,
)

from gridloom.options import MAX_SHEET_COLUMNS, OptionError, WriteOptions, write_options
from gridloom.plans import storage
from gridloom.sinks.encoder import Layout, java_date_format_code

log = logging.getLogger(__name__)

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters escaped in partition folder names, as Spark's file sources escape them.
PARTITION_ESCAPES = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(1, 32)}


def escape_partition_value(value) -> str:
    if value is None or value == "":
        return DEFAULT_PARTITION
    return "".join(f"%{ord(ch):02X}" if ch in PARTITION_ESCAPES else ch for ch in str(value))


def _kind(dt) -> str:
    if isinstance(dt, StringType):
        return "str"
    if isinstance(dt, (ByteType, ShortType, IntegerType, LongType)):
        return "int"
    if isinstance(dt, (FloatType, DoubleType)):
        return "float"
    if isinstance(dt, DecimalType):
        return "decimal"
    if isinstance(dt, BooleanType):
        return "bool"
    if isinstance(dt, DateType):
        return "date"
    if isinstance(dt, (TimestampType, TimestampNTZType)):
        return "timestamp"
    return "str"


def render_columns(df: DataFrame, columns: list) -> list:
    """Spark expressions giving each column a value a cell can hold.

    Arrays, maps and structs become compact JSON (null struct fields left
    out), binary becomes base64, intervals become fractional days and
    instants become wall-clock date-times of the session zone.
    """
    out = []
    for name in columns:
        dt = df.schema[name].dataType
        c = F.col(f"`{name}`")
        if isinstance(dt, (ArrayType, MapType, StructType)):
            c = F.to_json(c)
        elif isinstance(dt, BinaryType):
            c = F.base64(c)
        elif isinstance(dt, DayTimeIntervalType):
            c = F.unix_micros(F.timestamp_micros(F.lit(0)) + c).cast("double") / 86_400_000_000.0
        elif isinstance(dt, TimestampType):
            c = c.cast("timestamp_ntz")
        out.append(c.alias(name))
    return out


def _layout(df: DataFrame, columns: list, o: WriteOptions, id_cols: list) -> Layout:
    kinds = [_kind(df.schema[c].dataType) for c in columns]
    return Layout(
        names=list(columns), kinds=kinds, sheet=o.sheet, header=o.header, start_row=o.start_row,
        start_col=o.start_col, index=o.index, index_label=o.index_label, na_rep=o.na_rep,
        float_format=o.float_format, plain_numbers=o.plain_numbers,
        date_code=java_date_format_code(o.date_format, o.locale) if o.date_format else None,
        datetime_code=java_date_format_code(o.timestamp_format, o.locale) if o.timestamp_format else None,
        macro=o.file_extension == "xlsm",
        id_columns=[(c, columns.index(c)) for c in id_cols if c in columns],
    )


def _writer_task(layout: Layout, staging: str, run: str, ext: str, o: WriteOptions, group_cols: list,
                 name_col: str | None, data_cols: list, password: str | None, key_cols: list = ()):
    """The mapInArrow function: sorted rows in, one manifest row per written file out."""
    max_rows = o.max_rows_per_file
    named = name_col is not None

    def run_task(batches):
        from pyspark import TaskContext

        from gridloom.plans.storage import open_output
        from gridloom.sinks.encoder import SheetFull, WorkbookWriter

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = f"{part:05d}-{ctx.attemptNumber() if ctx else 0}-{storage.run_id()}"
        state = {"writer": None, "stream": None, "key": None, "seq": 0, "staged": None, "final": None}
        manifest = {"staged_path": [], "file_name": [], "sheet_name": [], "n_rows": [], "group": []}

        def close():
            w = state["writer"]
            if w is None:
                return
            w.close()
            state["stream"].close()
            if password:
                from gridloom.sources.protection import encrypt_file

                encrypt_file(state["staged"], password)
            manifest["staged_path"].append(state["staged"])
            manifest["file_name"].append(state["final"])
            manifest["sheet_name"].append(layout.sheet)
            manifest["n_rows"].append(w.n_rows)
            manifest["group"].append([None if v is None else str(v) for v in (state["key"] or ())])
            state["writer"] = None

        def open_new(key, file_name):
            staged = posixpath.join(staging, attempt, f"{state['seq']:05d}.{ext}")
            state["seq"] += 1
            state["stream"] = open_output(staged)
            state["writer"] = WorkbookWriter(state["stream"], layout, max_rows)
            state["key"], state["staged"], state["final"] = key, staged, file_name

        def folder_name(key):
            return f"{prefix(key)}part-{part:05d}-{run}-{state['seq']:03d}.{ext}"

        def prefix(values):
            return "".join(f"{c}={escape_partition_value(v)}/" for c, v in zip(group_cols, values))

        for batch in batches:
            cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            data = [cols[c] for c in data_cols]
            keys = [cols[c] for c in ((key_cols or group_cols) if named else group_cols)]
            folders = [cols[c] for c in group_cols] if named and group_cols else None
            names = cols[name_col] if named else None
            if folders is not None:
                names = [prefix(v) + f for v, f in zip(zip(*folders), names)]
            n = batch.num_rows
            start = 0
            while start < n:
                key = tuple(k[start] for k in keys)
                fname = names[start] if named else None
                end = start + 1
                while end < n and (names[end] == fname if named else tuple(k[end] for k in keys) == key):
                    end += 1
                if state["writer"] is not None and (
                        (named and state["final"] != fname) or (not named and state["key"] != key)):
                    close()
                pos = start
                while pos < end:
                    if state["writer"] is None:
                        open_new(key, fname)
                        if not named:
                            state["final"] = folder_name(key)
                    w = state["writer"]
                    room = end - pos if named else min(end - pos, max_rows - w.n_rows)
                    if room <= 0:
                        close()
                        continue
                    try:
                        w.add_columns([d[pos:pos + room] for d in data])
                    except SheetFull as exc:
                        raise SheetFull(f"workbook {state['final']}: {exc}") from None
                    pos += room
                start = end
        close()
        if manifest["file_name"]:
            yield pa.RecordBatch.from_pydict(
                manifest, schema=pa.schema([("staged_path", pa.string()), ("file_name", pa.string()),
                                            ("sheet_name", pa.string()), ("n_rows", pa.int64()),
                                            ("group", pa.list_(pa.string()))]))

    return run_task


def target_exists(path: str) -> bool:
    """A folder target exists when it holds anything readers see; a file target when it is there."""
    if not storage.exists(path):
        return False
    if storage.is_dir(path):
        return bool(storage.visible_entries(path))
    return True


def write_workbooks(df: DataFrame, path: str, **options) -> DataFrame:
    """Write ``df`` as workbooks at ``path`` and return the manifest of committed files.

    Folder output (the default) writes one or more ``part-*.xlsx`` files per
    task, starting a new file at the sheet's row limit; ``partitionColumns``
    adds ``col=value/`` folders; ``fileName`` (a column or expression giving
    each row's workbook name) or ``createSingleOutputFile`` writes exactly
    one named workbook per name.  The manifest holds ``file_name`` (relative
    to ``path``, or the file name for single output), ``sheet_name``,
    ``n_rows`` and the partition or name columns.

    With ``pandasWriteMode``, ``path`` is one workbook that is updated in
    place: ``append`` adds the rows below the sheet's last one, ``overwrite``
    replaces the sheet, and every other sheet stays.
    """
    o = write_options(options)
    storage_ok = path is not None and str(path).strip() != ""
    if not storage_ok:
        raise OptionError("path cannot be empty")
    if o.update_mode:
        from gridloom.sinks.inplace import update_one

        rest = {k: v for k, v in options.items() if k not in ("pandasWriteMode", "sheetName")}
        return update_one(df, path, o.update_mode, options.get("sheetName"), **rest)
    if o.password:
        from gridloom.sources.protection import encryption_available

        if not encryption_available():
            raise OptionError("workbook encryption is not available on this system")
    spark = df.sparkSession
    from gridloom.session import ship_package

    # A single named workbook with partition columns becomes one such workbook per partition folder.
    per_folder = o.single_file and o.file_name is None and bool(o.partition_columns)
    single = o.single_file and o.file_name is None and not per_folder
    book_name = posixpath.basename(path.rstrip("/"))
    if per_folder:
        path = posixpath.dirname(path.rstrip("/"))
    exists = target_exists(path)
    if exists and o.mode == "error":
        raise FileExistsError(f"target {path} already exists")
    if exists and o.mode == "ignore":
        return _manifest_frame(spark, [], o, [])
    for c in o.partition_columns + o.order_by:
        if c not in df.columns:
            raise OptionError(f"column {c!r} is not in the table")

    ship_package(spark)
    run = storage.run_id()
    root = posixpath.dirname(path.rstrip("/")) if single else path.rstrip("/")
    staging = posixpath.join(root, f"_staging-{run}")
    stale = storage.leftover_staging(root)
    if stale:
        log.warning("staging folders of earlier, interrupted runs remain in %s (readers skip them): %s",
                    root, ", ".join(stale[:10]))

    written = o.columns if o.columns is not None else df.columns
    for c in written:
        if c not in df.columns:
            raise OptionError(f"column {c!r} is not in the table")
    data_cols = [c for c in written if c not in o.partition_columns]
    if o.start_col + len(data_cols) + (1 if o.index else 0) > MAX_SHEET_COLUMNS:
        raise OptionError(f"{len(data_cols)} columns from column {o.start_col} do not fit in a sheet "
                          f"of {MAX_SHEET_COLUMNS} columns")
    name_col = None
    plan = df
    if o.file_name is not None or single or per_folder:
        name_expr = F.lit(book_name) if (single or per_folder) else (
            o.file_name if isinstance(o.file_name, Column) else F.expr(o.file_name))
        plan = plan.withColumn("__file_name", name_expr)
        name_col = "__file_name"
    keys_out = [f"__key_{i}" for i in range(len(o.key_columns))]
    sort_only = [c for c in o.order_by if c not in data_cols and c not in o.partition_columns]
    rendered = plan.select(*render_columns(plan, data_cols), *[F.col(f"`{c}`") for c in o.partition_columns],
                           *[F.col(f"`{c}`") for c in sort_only],
                           *([F.col(name_col)] if name_col else []),
                           *[F.col(f"`{c}`").cast("string").alias(k) for c, k in zip(o.key_columns, keys_out)])
    order = [F.col(f"`{c}`") for c in o.order_by]
    if name_col:
        # One task per file: hash the name (and folder); each group is bounded by the sheet's row limit.
        file_key = [F.col(name_col)] + [F.col(f"`{c}`") for c in o.partition_columns]
        placed = rendered.repartition(1 if single else spark.sparkContext.defaultParallelism,
                                      *file_key).sortWithinPartitions(*file_key, *order)
    elif o.partition_columns:
        # Range on (partition values, order keys): a hot value spreads over several tasks,
        # and every task writes few files, each sorted.
        pcols = [F.col(f"`{c}`") for c in o.partition_columns]
        placed = rendered.repartitionByRange(*pcols, *order).sortWithinPartitions(*pcols, *order)
    elif o.num_partitions:
        placed = (rendered.repartitionByRange(o.num_partitions, *order) if order
                  else rendered.repartition(o.num_partitions))
        placed = placed.sortWithinPartitions(*order) if order else placed
    else:
        placed = rendered
        target = spark.sparkContext.defaultParallelism
        if placed.rdd.getNumPartitions() < target:
            # Encoding is CPU-bound Python work: spread a small input over all cores,
            # in ranges of the order keys so that files hold consecutive keys.
            placed = placed.repartitionByRange(target, *order) if order else placed.repartition(target)
        placed = placed.sortWithinPartitions(*order) if order else placed

    id_cols = o.row_id_columns if o.row_id_columns is not None else o.order_by
    layout = _layout(plan, data_cols, o, id_cols)
    out_schema = StructType.fromDDL(
        "staged_path string, file_name string, sheet_name string, n_rows bigint, group array<string>")
    task = _writer_task(layout, staging, run, o.file_extension, o, list(o.partition_columns), name_col,
                        data_cols, o.password, keys_out)
    try:
        rows = placed.mapInArrow(task, out_schema).collect()
        committed = commit(path, root, staging, rows, o, single, run)
    except BaseException:
        storage.remove_own_dir(staging)
        raise
    return _manifest_frame(spark, committed, o, o.partition_columns or o.key_columns)


def commit(path: str, root: str, staging: str, rows: list, o: WriteOptions, single: bool, run: str) -> list:
    """Move staged files of the manifest to their final names; return manifest tuples."""
    finals = [r["file_name"] for r in rows]
    if len(set(finals)) != len(finals):
        dup = sorted({f for f in finals if finals.count(f) > 1})[:3]
        raise RuntimeError(f"several tasks wrote the same workbook name: {dup}")
    aside: list = []
    if o.mode == "overwrite" and storage.exists(path):
        # Previous output is moved aside into a hidden folder, never deleted.
        backup = posixpath.join(root, f"_superseded-{run}")
        names = [(path, posixpath.basename(path))] if single else [
            (posixpath.join(path, name), name) for name in storage.visible_entries(path)]
        aside = [(old, posixpath.join(backup, name)) for old, name in names]
    pairs = [(r["staged_path"], path if single else posixpath.join(path, r["file_name"])) for r in rows]
    hidden: list = []
    try:
        for old, kept in aside:
            storage.move(old, kept)
            hidden.append((old, kept))
        storage.move_all(pairs)
    except BaseException as exc:
        for f in getattr(exc, "moved", []):
            storage.remove_own_file(f)
        for old, kept in hidden:  # the previous output is visible again
            storage.move(kept, old)
        raise
    done = [(posixpath.basename(path) if single else r["file_name"], r["sheet_name"], r["n_rows"], r["group"])
            for r in rows]
    storage.remove_own_dir(staging)
    if not single:
        storage.make_dir(path)
    return done


def _manifest_frame(spark, rows: list, o: WriteOptions, group_cols: list) -> DataFrame:
    fields = "file_name string, sheet_name string, n_rows bigint"
    extra = "".join(f", `{c}` string" for c in group_cols)
    data = []
    for fname, sheet, n, group in rows:
        vals = list(group) if group_cols else []
        data.append((fname, sheet, n, *[None if v is None else str(v) for v in vals]))
    return spark.createDataFrame(data, fields + extra)

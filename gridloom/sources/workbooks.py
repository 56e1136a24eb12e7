"""Reading folders of workbooks as one typed DataFrame.

Plan of a read::

    files (binaryFile listing or a table of path/content rows)
      -> file filters (lock files, hidden files, extension, glob, partitions)
      -> mapInArrow: decode each workbook into raw rows
         (source_file, sheet_row, row_kind, date1904, kinds, values[])
      -> SQL projections: comments, trimming, null tokens, casts,
         malformed-row flag, then the parse mode

A workbook is the unit of parallelism: it cannot be split, but it is decoded
as a stream so a very large sheet needs no more memory than a small one.
Nothing is shuffled on the way, except that an input with fewer partitions
than cores is spread by path first.  The only driver round
trips are the header probe of the first file, unless a schema is given, and,
with ``inferSchema``, one small aggregate.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, StringType, StructField, StructType,
)

from gridloom.functions import sql as sq
from gridloom.operators.naming import connector_names, pandas_names
from gridloom.operators.parse_modes import apply_parse_mode
from gridloom.options import ReadOptions, check_path, read_options
from gridloom.sources.cells import Row, SheetSpec, WorkbookError, column_letters, decode_whole_workbook, decode_workbook

#: Folder value that stands for null.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
RAW_FIELDS = [
    StructField("source_file", StringType(), False),
    StructField("sheet_row", IntegerType(), True),
    StructField("row_kind", StringType(), False),
    StructField("date1904", BooleanType(), True),
    StructField("kinds", StringType(), True),
    StructField("values", ArrayType(StringType(), True), True),
]
FILE_COLUMNS = ("path", "content")


# ---------------------------------------------------------------------------
# Choosing files


def glob_to_regex(pattern: str) -> str:
    """Regex for a path glob where ``*`` and ``?`` stay inside one folder."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            if pattern[i:i + 2] == "**":
                out.append(".*")
                i += 2
                continue
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = pattern.find("]", i)
            if j == -1:
                out.append("\\[")
            else:
                out.append(pattern[i:j + 1])
                i = j + 1
                continue
        else:
            out.append(re.escape(ch))
        i += 1
    return "".join(out)


def _split_glob(path: str) -> tuple:
    """(literal root folder, regex of the full path or None)."""
    if not any(ch in path for ch in "*?["):
        return path, None
    parts = path.split("/")
    root = []
    for p in parts:
        if any(ch in p for ch in "*?["):
            break
        root.append(p)
    return "/".join(root), glob_to_regex(path)


def visible_file(path: Column, root: str) -> Column:
    """False for lock files (``~$``) and names or folders below the root starting with ``_`` or ``.``."""
    rel = F.substring(path, len(root) + 1, 1 << 30) if root else path
    hidden = rel.rlike(r"(^|/)[_.][^/=]*(/|$)") | rel.rlike(r"(^|/)~\$[^/]*$")
    return ~hidden


def select_files(files: DataFrame, path: str | None, o: ReadOptions) -> tuple:
    """Filter a files frame to the workbooks a read should open; returns (frame, root)."""
    root = ""
    if path is not None:
        root, regex = _split_glob(path.rstrip("/") if not any(c in path for c in "*?[") else path)
        prefix = root.rstrip("/")
        is_file = regex is None and not path.endswith("/")
        if regex is not None:
            files = files.filter(F.col("path").startswith(prefix + "/") & F.col("path").rlike("^" + regex + "$"))
        elif is_file:
            files = files.filter((F.col("path") == prefix) | F.col("path").startswith(prefix + "/"))
        else:
            files = files.filter(F.col("path").startswith(prefix + "/"))
        root = prefix
    files = files.filter(visible_file(F.col("path"), root))
    if o.file_extension:
        files = files.filter(F.lower(F.col("path")).endswith("." + o.file_extension.lower()))
    if o.path_glob:
        files = files.filter(F.regexp_extract(F.col("path"), "[^/]*$", 0).rlike("^" + glob_to_regex(o.path_glob) + "$"))
    return files, root


def chosen_files(files: DataFrame, path: str, **options) -> DataFrame:
    """(path) of the files that a read of ``path`` with these options would open."""
    return select_files(files, path, read_options(options))[0].select("path")


def with_partition_columns(files: DataFrame, root: str, names: list) -> DataFrame:
    """Add string columns for ``name=value`` folders of each path."""
    for name in names:
        if name in files.columns:
            continue
        value = F.regexp_extract(F.col("path"), "/" + re.escape(name) + "=([^/]*)/", 1)
        # Only %XX is an escape in folder names; URL decoding would also turn a plus sign into a space.
        text = F.coalesce(F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))), value)
        files = files.withColumn(name, F.when((value != "") & (value != DEFAULT_PARTITION), text))
    return files


def partition_names(files: DataFrame, root: str) -> list:
    """Names of the ``name=value`` folders below ``root`` that any file lies in, outer ones first."""
    below = F.when(F.col("path").startswith(root), F.substring("path", len(root) + 1, 1 << 30)).otherwise(F.col("path"))
    folders = F.slice(F.split(below, "/"), F.lit(1), F.greatest(F.size(F.split(below, "/")) - 1, F.lit(0)))
    names = (files.select(F.posexplode(folders).alias("depth", "folder"))
             .select("depth", F.regexp_extract("folder", "^([^=]+)=", 1).alias("name")).where("name != ''")
             .groupBy("name").agg(F.min("depth").alias("depth")).orderBy("depth", "name"))
    return [r["name"] for r in names.collect()]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """A binaryFile listing of ``path`` without reading any file content yet."""
    root, regex = _split_glob(path)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    df = reader.load(root if regex else path)
    out = df.select(F.regexp_replace(F.col("path"), "^file:", "").alias("path"),
                    F.col("modificationTime").alias("modification_time"), "length")
    if regex:
        out = out.filter(F.col("path").rlike("^" + regex + "$"))
    return out


# ---------------------------------------------------------------------------
# Decoding


def _spec(o: ReadOptions, **overrides) -> SheetSpec:
    spec = SheetSpec(
        sheet=o.sheet, first_row=o.cells.first_row, last_row=o.cells.last_row,
        first_col=o.cells.first_col, last_col=o.cells.last_col, skip_rows=o.skip_rows,
        header=o.header, ignore_after_header=o.ignore_after_header, n_rows=o.n_rows,
        skip_footer=o.skip_footer, keep_undefined_rows=o.keep_undefined_rows,
        on_bad_file=o.on_bad_file, password=o.password, batch_rows=o.batch_rows,
    )
    if o.max_part_bytes:
        spec.max_part_bytes = o.max_part_bytes
    for k, v in overrides.items():
        setattr(spec, k, v)
    return spec


def _open_file(path: str):
    from gridloom.plans.storage import open_input

    return open_input(path)


def _decoder(spec: SheetSpec, passthrough: list, has_content: bool):
    """The mapInArrow function: file rows in, raw sheet rows out."""
    def emit(buf, extra_types):
        arrays = [
            pa.array(buf["source_file"], pa.string()),
            pa.array(buf["sheet_row"], pa.int32()),
            pa.array(buf["row_kind"], pa.string()),
            pa.array(buf["date1904"], pa.bool_()),
            pa.array(buf["kinds"], pa.string()),
            pa.array(buf["values"], pa.list_(pa.string())),
        ]
        names = [f.name for f in RAW_FIELDS]
        for name in passthrough:
            arrays.append(pa.array(buf[name], extra_types[name]))
            names.append(name)
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def fresh():
        b = {f.name: [] for f in RAW_FIELDS}
        for name in passthrough:
            b[name] = []
        return b

    def run(batches):
        buf = fresh()
        extra_types: dict = {}
        n = 0
        for batch in batches:
            for name in passthrough:
                extra_types[name] = batch.schema.field(name).type
            paths = batch.column("path").to_pylist()
            contents = batch.column("content") if has_content else None
            extras = {name: batch.column(name).to_pylist() for name in passthrough}
            for i, path in enumerate(paths):
                def add(row, date1904):
                    buf["source_file"].append(path)
                    buf["sheet_row"].append(row.sheet_row)
                    buf["row_kind"].append(row.row_kind)
                    buf["date1904"].append(date1904)
                    buf["kinds"].append(row.kinds)
                    buf["values"].append(row.values)
                    for name in passthrough:
                        buf[name].append(extras[name][i])
                handle = None
                try:
                    if has_content:
                        data = contents[i].as_py()
                    else:
                        data = handle = _open_file(path)
                    if data is None:
                        raise WorkbookError("no content")
                    date1904, rows = (decode_whole_workbook if spec.whole_files else decode_workbook)(data, spec)
                    for row in rows:
                        add(row, date1904)
                        n += 1
                        if n >= spec.batch_rows:
                            yield emit(buf, extra_types)
                            buf, n = fresh(), 0
                except Exception as exc:  # every failure is reported with its file
                    reason = str(exc) if isinstance(exc, WorkbookError) else f"{type(exc).__name__}: {exc}"
                    if spec.password:
                        reason = reason.replace(spec.password, "***")
                    if spec.on_bad_file == "quarantine":
                        add(Row(-1, "x", "s", [reason]), None)
                        n += 1
                    else:
                        raise WorkbookError(f"cannot read workbook {path}: {reason}") from None
                finally:
                    if handle is not None:
                        handle.close()
        if n:
            yield emit(buf, extra_types)

    return run


def decode_files(files: DataFrame, spec: SheetSpec, passthrough: list | None = None) -> DataFrame:
    """Raw sheet rows of every file in ``files`` (columns path, and content or a readable path)."""
    from gridloom.session import ship_package

    ship_package(files.sparkSession)
    passthrough = [c for c in (passthrough or []) if c not in FILE_COLUMNS]
    has_content = "content" in files.columns
    cols = ["path"] + (["content"] if has_content else []) + passthrough
    src = files.select(*cols)
    out_schema = StructType(RAW_FIELDS + [files.schema[c] for c in passthrough])
    return src.mapInArrow(_decoder(spec, passthrough, has_content), out_schema)


def _balance(spark: SparkSession, files: DataFrame, o: ReadOptions) -> DataFrame:
    """Spread files over tasks when the input has fewer partitions than cores.

    Decoding costs far more than moving compressed bytes, so few large input
    splits are spread by path; inputs that already have enough splits are left
    as they are (no shuffle).  Listed files are dealt in ranges of their paths,
    as many to each task: hashing would give some tasks several large workbooks
    and others none.  Files with content are hashed, so they are read once.
    """
    target = o.parallelism or spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= target:
        return files
    if "content" not in files.columns:
        return files.repartitionByRange(target, "path")
    return files.repartition(target, F.xxhash64("path"))


def _probe(spark: SparkSession, files: DataFrame, o: ReadOptions, need_width: bool, need_header: bool = True):
    """Header texts of the first file in path order that has a header, and the row width.

    The first few files usually settle the header; if all of them are empty
    or unreadable, every file is asked.  The width, needed only without a
    schema, is the widest row of all files, so cells beyond the header keep a column.
    """
    if not need_header:
        first = files.agg(F.min("path").alias("p")).first()["p"]
        return first, [], (_row_width(files, o) if need_width and first is not None else 0)
    first = [r["path"] for r in files.select("path").orderBy("path").limit(8).collect()]
    if not first:
        return None, [], 0
    sample = files.filter(F.col("path").isin(first))
    spec = _spec(o, header_only=True, max_data_rows=None, on_bad_file="quarantine", n_rows=None,
                 skip_footer=0, keep_undefined_rows=False)
    raw = decode_files(sample, spec)
    found = _first_header(raw) or _first_header(decode_files(files, spec))
    header = list(found["values"]) if found else []
    while header and header[-1] is None:
        header.pop()
    width = max(len(header), _row_width(files, o)) if need_width else len(header)
    return found["source_file"] if found else first[0], header, width


def _first_header(raw: DataFrame):
    """The header row of the first file in path order that has one."""
    return raw.filter(F.col("row_kind") == "h").select("source_file", "values").orderBy("source_file").first()


def _row_width(files: DataFrame, o: ReadOptions) -> int:
    """The widest row of all chosen files, so a read without header or schema drops no cell.

    One aggregate over every decoded row; only the maximum reaches the driver.
    """
    spec = _spec(o, on_bad_file="quarantine", max_data_rows=None)
    raw = decode_files(files, spec).filter(F.col("row_kind") == "d")
    return raw.agg(F.max(F.size("values"))).first()[0] or 0


# ---------------------------------------------------------------------------
# Typed projection


def _values_column(o: ReadOptions) -> str:
    return "__vals" if o.comment else "values"


def _with_comment_cells(raw: DataFrame, o: ReadOptions) -> DataFrame:
    if not o.comment:
        return raw
    return raw.withColumn("__vals", F.expr(sq.comment_cells("values", "kinds", sq.lit(o.comment), o.null_tokens)))


def _cell_sql(position: int, o: ReadOptions) -> tuple:
    v = f"get({_values_column(o)}, {position})"
    k = f"substring(kinds, {position + 1}, 1)"
    return sq.clean(v, k, o), k


def typed_frame(raw: DataFrame, schema: StructType, positions: list, o: ReadOptions, lead: list) -> DataFrame:
    """Typed columns of raw rows in three projections: cleaned cells, typed values, names and flag.

    Keeping the stages apart lets every typed expression refer to its
    cleaned cell by name, so expressions stay small and compile quickly.
    Returns ``lead`` columns, the schema's fields, ``__bad`` and the raw
    columns the parse modes need (prefixed ``__``).
    """
    raw = _with_comment_cells(raw, o)
    needed = sorted({p for p in positions if p is not None})
    carried = ("row_kind", "source_file", "sheet_row", "values")
    stage1 = raw.select(*lead, *[F.col(c).alias("__" + c) for c in carried],
                        *[F.expr(_cell_sql(p, o)[0]).alias(f"__v{p}") for p in needed],
                        *[F.expr(_cell_sql(p, o)[1]).alias(f"__k{p}") for p in needed])
    typed = []
    for i, (field, pos) in enumerate(zip(schema.fields, positions)):
        if pos is None:
            typed.append(F.lit(None).cast(field.dataType).alias(f"__t{i}"))
        else:
            typed.append(F.expr(sq.convert(f"__v{pos}", f"__k{pos}", field.dataType, o)).alias(f"__t{i}"))
    lead_names = [c for c in stage1.columns if not c.startswith("__")]
    stage2 = stage1.select(*[F.col(f"`{c}`") for c in lead_names], *[F.col("__" + c) for c in carried],
                           *[F.col(f"__v{p}") for p in needed], *[F.col(f"__k{p}") for p in needed], *typed)
    bad_terms = [sq.malformed(f"__v{pos}", f"__k{pos}", f"__t{i}")
                 for i, pos in enumerate(positions) if pos is not None]
    bad = F.expr(" OR ".join(bad_terms)) if bad_terms else F.lit(False)
    out = [F.col(f"`{c}`") for c in lead_names]
    out += [F.col(f"__t{i}").alias(field.name) for i, field in enumerate(schema.fields)]
    if o.corrupt_column:
        out.append(F.when(bad, F.concat_ws("\t", F.col("__values"))).alias(o.corrupt_column))
    out += [F.coalesce(bad, F.lit(False)).alias("__bad")] + [F.col("__" + c) for c in carried]
    return stage2.select(*out)


def cell(position: int, dtype="string", **options) -> Column:
    """The cell at a 0-based position of raw rows from ``scan_cells``, converted to ``dtype``.

    The same read options as ``read_workbooks`` apply, so one decoded scan
    can yield several typed views of the same cells.
    """
    from pyspark.sql.types import _parse_datatype_string

    o = read_options(options)
    dt = _parse_datatype_string(dtype) if isinstance(dtype, str) else dtype
    values = sq.comment_cells("values", "kinds", sq.lit(o.comment), o.null_tokens) if o.comment else "values"
    k = f"substring(kinds, {position + 1}, 1)"
    v = f"({sq.clean(f'get({values}, {position})', k, o)})"
    return F.expr(sq.convert(v, k, dt, o))


def bad_cells(raw: DataFrame, schema: StructType, **options) -> DataFrame:
    """Every non-blank cell of raw rows from ``scan_cells`` that does not fit the schema's column at its place.

    A row each: the row's other columns, ``position`` (0-based), ``cell`` (its
    address in the sheet, such as ``E12``), ``column_name`` and ``content``, the
    cell's text as stored.  Error cells fit no column.
    """
    o = read_options(options)
    def entry(i: int, field) -> Column:
        v, k = _cell_sql(i, o)
        bad = F.expr(sq.malformed(f"({v})", k, sq.convert(f"({v})", k, field.dataType, o)) + f" OR {k} = 'e'")
        return F.when(bad, F.struct(F.lit(i).alias("position"), F.concat(F.lit(column_letters(i)), F.col("sheet_row") + 1).alias("cell"),
                                    F.lit(field.name).alias("column_name"), F.get("values", F.lit(i)).alias("content")))

    found = F.array(*(entry(i, f) for i, f in enumerate(schema.fields)))
    rest = [c for c in raw.columns if c not in ("values", "kinds", "row_kind", "date1904")]
    return raw.select(*rest, F.explode(F.array_compact(found)).alias("bad")).select(*rest, "bad.*")


@dataclass
class CellScan:
    """Decoded rows of a read before typing, with what the header probe found."""

    raw: DataFrame
    header: list
    names: list
    partition_columns: list
    options: ReadOptions


def scan_cells(spark: SparkSession, path: str | None = None, *, files: DataFrame | None = None,
               keep_header: bool = False, check_header: bool = False, keep_footer: bool = False,
               **options) -> CellScan:
    """Decode the chosen workbooks into raw rows (one per sheet row) without typing them.

    Raw rows hold ``source_file, sheet_row, row_kind, date1904, kinds, values``
    and the partition columns of the path; use ``cell`` to type values.
    ``row_kind`` is ``d`` for data rows, ``h`` for header rows (with
    ``keep_header``) and ``f`` for the ``skipFooter`` rows (with
    ``keep_footer``, instead of dropping them).  ``check_header`` names the
    columns and fails the job on a file whose header differs from the first file's.
    """
    o = read_options(options)
    check_path(path) if files is None or path is not None else None
    if files is None:
        files = list_files(spark, path)
    chosen, root = select_files(files, path, o)
    return _scan(spark, chosen, root, o, keep_header, check_header, keep_footer, name_columns=check_header)


def _scan(spark: SparkSession, files: DataFrame, root: str, o: ReadOptions, keep_header: bool = False,
          check_header: bool = True, keep_footer: bool = False, name_columns: bool = True) -> CellScan:
    # The width is only needed to name the columns; finding it takes a pass over all rows.
    need_width = name_columns and o.schema is None and not o.columns
    # With a schema columns go by position, so no file is opened for its header.
    need_header = o.header and o.schema is None
    # Folder columns come from the paths, without opening any file, so the folder
    # filter runs before the header probe and no file outside the kept folders is read.
    pnames = partition_names(files, root)
    files = with_partition_columns(files, root, pnames)
    if o.partition_filter is not None:
        pf = o.partition_filter
        files = files.filter(F.expr(pf) if isinstance(pf, str) else pf)
    if need_header or need_width:
        _, header, width = _probe(spark, files, o, need_width=need_width, need_header=need_header)
    else:
        header, width = [], 0
    files = _balance(spark, files, o)
    passthrough = pnames + (["modification_time"] if o.time_column and "modification_time" in files.columns else [])
    if o.header:
        names = pandas_names(header, width) if o.preset == "pandas" else connector_names(header, width)
        expected = header if o.schema is None and check_header else None
    else:
        names = ([str(i) for i in range(width)] if o.preset == "pandas"
                 else [f"_c{i}" for i in range(width)])
        expected = None
    raw = decode_files(files, _spec(o, expected_header=expected, mark_footer=keep_footer), passthrough)
    kinds = ["d"] + (["h"] if keep_header else []) + (["f"] if keep_footer else []) + (
        ["x"] if o.on_bad_file == "quarantine" else [])
    raw = raw.filter(F.col("row_kind").isin(kinds)) if len(kinds) > 1 else raw.filter(F.col("row_kind") == "d")
    return CellScan(raw, header, names, passthrough, o)


def header_rows(spark: SparkSession, path: str | None = None, *, files: DataFrame | None = None,
                **options) -> DataFrame:
    """(source_file, values) of the header row of every chosen workbook; other rows are not decoded."""
    o = read_options(options)
    if files is None or path is not None:
        check_path(path)
    if files is None:
        files = list_files(spark, path)
    chosen, _ = select_files(files, path, o)
    chosen = _balance(spark, chosen, o)
    raw = decode_files(chosen, _spec(o, header_only=True, header=True))
    return raw.filter(F.col("row_kind") == "h").select("source_file", "values")


def read_workbooks(spark: SparkSession, path: str | None = None, *, files: DataFrame | None = None,
                   schema: StructType | None = None, **options) -> DataFrame:
    """Load the workbooks at ``path`` as one DataFrame.

    ``files`` may give the files as a DataFrame of ``path`` and ``content``
    (the shape of a binaryFile listing or a table of landed files); ``path``
    then selects among them by folder or glob.  Without ``files`` the path is
    listed with the binaryFile source and each task reads its own files.
    Options are validated before any job starts.
    """
    typed = _typed(spark, path, files, schema, options)
    return typed.select(*[F.col(f"`{c}`") for c in typed.columns if not c.startswith("__")])


def _typed(spark, path, files, schema, options) -> DataFrame:
    o = read_options(options, schema)
    if files is None or path is not None:
        check_path(path)
    if files is None:
        files = list_files(spark, path)
    chosen, root = select_files(files, path, o)
    scan = _scan(spark, chosen, root, o)
    raw = scan.raw
    if o.schema is not None:
        schema = o.schema
        positions = o.columns or list(range(len(schema.fields)))
        positions = [positions[i] if i < len(positions) else None for i in range(len(schema.fields))]
    else:
        positions = o.columns or list(range(len(scan.names)))
        sel_names = [scan.names[p] if p < len(scan.names) else f"_c{p}" for p in positions]
        if o.infer_schema:
            from gridloom.operators.inference import infer_types

            sample = raw.filter(F.col("row_kind") == "d")
            if o.excerpt_size:
                spec = _spec(o, expected_header=None, max_data_rows=o.excerpt_size)
                sample = decode_files(chosen, spec).filter(F.col("row_kind") == "d")
            types = infer_types(sample, positions, o.sampling_ratio, o)
        else:
            types = [StringType()] * len(positions)
        schema = StructType([StructField(n, t, True) for n, t in zip(sel_names, types)])

    lead = []
    if o.source_file_column:
        lead.append(F.col("source_file").alias(o.source_file_column))
    if o.row_number_column:
        lead.append(F.col("sheet_row").alias(o.row_number_column))
    lead += [F.col(p) for p in scan.partition_columns if p != "modification_time"]
    if o.time_column:
        lead.append(F.col("modification_time").alias(o.time_column))
    typed = typed_frame(raw, schema, positions, o, lead)
    return apply_parse_mode(typed, o)


def classify_rows(spark: SparkSession, files: DataFrame, path: str, schema: StructType, **options) -> DataFrame:
    """Every decoded row with ``row_class`` ``clean``, ``malformed`` or ``unreadable``, in one pass.

    Typed columns are filled for clean and malformed rows; ``cells`` holds the
    raw cell texts and ``reason`` why a file could not be read (one row per
    such file).  Unreadable files never stop the job.
    """
    options = dict(options, onBadFile="quarantine")
    typed = _typed(spark, path, files, schema, options)
    public = [F.col(f"`{c}`") for c in typed.columns if not c.startswith("__")]
    row_class = (F.when(F.col("__row_kind") == "x", F.lit("unreadable"))
                 .when(F.col("__bad"), F.lit("malformed")).otherwise(F.lit("clean")))
    return typed.select(*public, F.col("__source_file").alias("__file"), F.col("__sheet_row").alias("__row"),
                        F.col("__values").alias("cells"),
                        F.when(F.col("__row_kind") == "x", F.get(F.col("__values"), 0)).alias("reason"),
                        row_class.alias("row_class"))


def split_classified(rows: DataFrame) -> tuple:
    """(clean rows, malformed rows with raw cells, unreadable files with reasons) of ``classify_rows``.

    A file that failed part way through keeps none of its rows among the
    clean ones: they are removed with an anti-join on the unreadable files.
    """
    unreadable = rows.filter(F.col("row_class") == "unreadable").select(
        F.col("__file").alias("path"), "reason")
    data_cols = [F.col(f"`{c}`") for c in rows.columns
                 if c not in ("__file", "__row", "cells", "reason", "row_class")]
    clean = (rows.filter(F.col("row_class") == "clean")
             .join(unreadable.select(F.col("path").alias("__file")), "__file", "left_anti")
             .select(*data_cols))
    malformed = rows.filter(F.col("row_class") == "malformed").select(
        F.col("__file").alias("source_file"), F.col("__row").alias("sheet_row"), "cells")
    return clean, malformed, unreadable


def read_with_quarantine(spark: SparkSession, files: DataFrame, path: str, schema: StructType,
                         **options) -> tuple:
    """(good rows, malformed rows with raw cells, unreadable files with reasons).

    Unreadable files never stop the job: they come back as rows of their own.
    Each returned frame decodes the files again; write ``classify_rows``
    once (partitioned by ``row_class``) to decode them a single time.
    """
    return split_classified(classify_rows(spark, files, path, schema, **options))

"""Read and write option sets, presets, cell addresses and their validation.

Option names follow the spreadsheet source and sink options users already
know (``header``, ``dataAddress``, ``nullValue``, ``skipRows`` ...).  Every
option set is checked on the driver before any Spark job starts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from gridloom.sources.cells import column_index

# Text that pandas-style reading treats as missing by default.
DEFAULT_NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

PARSE_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")
SAVE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")
PRESETS = ("connector", "pandas")

# Cell limits of the workbook format.
MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384
MAX_CELL_CHARS = 32_767

READ_OPTIONS = {
    "header", "dataAddress", "fileExtension", "ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace",
    "inferSchema", "keepUndefinedRows", "parseMode", "useNullForErrorCells", "columnNameOfCorruptRecord",
    "columnNameOfRowNumber", "columnNameOfSourceFile", "dateFormat", "excerptSize", "ignoreAfterHeader",
    "locale", "nanValue", "nullValue", "positiveInf", "negativeInf", "samplingRatio", "timestampFormat",
    "workbookPassword", "zoneId", "tempFileThreshold", "maxRowsInMemory", "maxByteArraySize",
    "usePlainNumberFormat", "pandasExcelDataAddress", "skipRows", "sheetName", "trueValues",
    "falseValues", "nRows", "naValues", "keepDefaultNAValues", "naFilter", "skipFooter",
    "charForThousands", "charForDecimal", "charForComment", "preset", "useSchema", "pathGlobFilter",
    "partitionFilter", "onBadFile", "keepColumns", "parallelism", "columnNameOfModificationTime",
}

WRITE_OPTIONS = {
    "header", "dataAddress", "fileExtension", "locale", "dateFormat", "timestampFormat",
    "usePlainNumberFormat", "workbookPassword", "writeMode", "mode", "partitionColumns",
    "createSingleOutputFile", "sheetName", "naRep", "floatFormat", "index", "indexLabel", "indexLable",
    "startRow", "startColumn", "pandasWriteMode", "orderBy", "fileName", "rowIdColumns",
    "maxRowsPerFile", "keyColumns", "columns", "numPartitions",
}


class OptionError(ValueError):
    """An option set that cannot run; raised before any Spark job starts."""


_ADDRESS = re.compile(
    r"^(?:(?:'((?:[^']|'')+)'|([^!']+))!)?\$?([A-Za-z]{1,3})\$?(\d+)(?::\$?([A-Za-z]{1,3})\$?(\d+))?$")


@dataclass(frozen=True)
class CellRange:
    sheet: str | None
    first_row: int
    first_col: int
    last_row: int | None
    last_col: int | None


def parse_address(address: str) -> CellRange:
    """Parse ``B3``, ``'My Sheet'!B3`` or ``Detail!B3:F35`` into 0-based bounds."""
    m = _ADDRESS.match(address.strip())
    if not m:
        raise OptionError(f"dataAddress {address!r} is not a cell or a cell range")
    quoted, plain, c1, r1, c2, r2 = m.groups()
    sheet = quoted.replace("''", "'") if quoted is not None else plain
    first_row, first_col = int(r1) - 1, column_index(c1)
    last_row = int(r2) - 1 if r2 else None
    last_col = column_index(c2) if c2 else None
    if first_row < 0 or (last_row is not None and (last_row < first_row or last_col < first_col)):
        raise OptionError(f"dataAddress {address!r} is an empty range")
    return CellRange(sheet, first_row, first_col, last_row, last_col)


def parse_column_letters(spec: str) -> list:
    """``A,C,E:F`` -> [0, 2, 4, 5]: column positions in the order given."""
    out: list = []
    for part in spec.split(","):
        part = part.strip()
        if not part:
            continue
        if ":" in part:
            a, b = part.split(":", 1)
            if not (a.isalpha() and b.isalpha()):
                raise OptionError(f"column range {part!r} is not letters")
            lo, hi = column_index(a), column_index(b)
            if hi < lo:
                raise OptionError(f"column range {part!r} runs backwards")
            out.extend(range(lo, hi + 1))
        else:
            if not part.isalpha():
                raise OptionError(f"column {part!r} is not letters")
            out.append(column_index(part))
    if not out:
        raise OptionError(f"no columns in {spec!r}")
    return out


def _int(name, value, minimum=0):
    if value is None or value == "":
        return None
    try:
        n = int(str(value).strip())
    except ValueError:
        raise OptionError(f"option {name} must be a whole number, got {value!r}") from None
    if n < minimum:
        raise OptionError(f"option {name} must be at least {minimum}, got {n}")
    return n


def _bool(name, value, default=None):
    if value is None or value == "":
        return default
    if isinstance(value, bool):
        return value
    s = str(value).strip().lower()
    if s in ("true", "1", "yes"):
        return True
    if s in ("false", "0", "no"):
        return False
    raise OptionError(f"option {name} must be true or false, got {value!r}")


def _float(name, value):
    if value is None or value == "":
        return None
    try:
        f = float(value)
    except ValueError:
        raise OptionError(f"option {name} must be a number, got {value!r}") from None
    if not 0.0 < f <= 1.0:
        raise OptionError(f"option {name} must lie in (0, 1], got {f}")
    return f


def _tokens(value):
    if value is None:
        return None
    if isinstance(value, str):
        return [t for t in value.split(",")]
    return [str(t) for t in value]


@dataclass
class ReadOptions:
    preset: str = "connector"
    header: bool = True
    schema: StructType | None = None
    sheet: str | None = None
    cells: CellRange = field(default_factory=lambda: CellRange(None, 0, 0, None, None))
    columns: list | None = None
    skip_rows: int = 0
    ignore_after_header: int = 0
    n_rows: int | None = None
    skip_footer: int = 0
    keep_undefined_rows: bool = False
    infer_schema: bool = False
    excerpt_size: int | None = None
    sampling_ratio: float | None = None
    parse_mode: str = "PERMISSIVE"
    use_null_for_error_cells: bool = False
    corrupt_column: str | None = None
    row_number_column: str | None = None
    source_file_column: str | None = None
    time_column: str | None = None
    trim_leading: bool = False
    trim_trailing: bool = False
    null_tokens: list = field(default_factory=list)
    nan_value: str = "NaN"
    positive_inf: str = "Inf"
    negative_inf: str = "-Inf"
    true_values: list | None = None
    false_values: list | None = None
    thousands: str | None = None
    decimal: str | None = None
    comment: str | None = None
    date_format: str | None = None
    timestamp_format: str | None = None
    locale: str | None = None
    zone_id: str | None = None
    plain_numbers: bool = False
    password: str | None = field(default=None, repr=False)
    file_extension: str | None = None
    path_glob: str | None = None
    partition_filter: object = None
    on_bad_file: str = "fail"
    batch_rows: int = 4096
    max_part_bytes: int | None = None
    parallelism: int | None = None


def read_options(options: dict, schema: StructType | None = None) -> ReadOptions:
    """Validate a read option set and resolve it under its preset."""
    unknown = sorted(set(options) - READ_OPTIONS)
    if unknown:
        raise OptionError(f"unknown read option(s): {', '.join(unknown)}")
    preset = options.get("preset") or "connector"
    if preset not in PRESETS:
        raise OptionError(f"preset must be one of {PRESETS}, got {preset!r}")
    pandas = preset == "pandas"
    o = ReadOptions(preset=preset)
    o.header = _bool("header", options.get("header"), True)
    use_schema = _bool("useSchema", options.get("useSchema"), schema is not None)
    o.schema = schema if use_schema else None
    address = options.get("dataAddress")
    if address:
        o.cells = parse_address(address)
    sheet = options.get("sheetName")
    o.sheet = sheet if sheet not in (None, "") else o.cells.sheet
    if options.get("pandasExcelDataAddress"):
        o.columns = parse_column_letters(options["pandasExcelDataAddress"])
    if options.get("keepColumns") is not None:
        o.columns = [int(c) for c in options["keepColumns"]]
    o.skip_rows = _int("skipRows", options.get("skipRows")) or 0
    o.ignore_after_header = _int("ignoreAfterHeader", options.get("ignoreAfterHeader")) or 0
    o.n_rows = _int("nRows", options.get("nRows"))
    o.skip_footer = _int("skipFooter", options.get("skipFooter")) or 0
    if o.n_rows is not None and o.skip_footer:
        raise OptionError("skipFooter cannot be combined with nRows")
    o.keep_undefined_rows = bool(_bool("keepUndefinedRows", options.get("keepUndefinedRows"), False))
    o.infer_schema = bool(_bool("inferSchema", options.get("inferSchema"), pandas))
    o.excerpt_size = _int("excerptSize", options.get("excerptSize"), 1)
    o.sampling_ratio = _float("samplingRatio", options.get("samplingRatio"))
    mode = (options.get("parseMode") or ("FAILFAST" if pandas else "PERMISSIVE")).upper()
    if mode not in PARSE_MODES:
        raise OptionError(f"parseMode must be one of {PARSE_MODES}, got {options.get('parseMode')!r}")
    o.parse_mode = mode
    o.use_null_for_error_cells = bool(_bool("useNullForErrorCells", options.get("useNullForErrorCells"), pandas))
    o.corrupt_column = options.get("columnNameOfCorruptRecord") or None
    o.row_number_column = options.get("columnNameOfRowNumber") or None
    o.source_file_column = options.get("columnNameOfSourceFile") or None
    o.time_column = options.get("columnNameOfModificationTime") or None
    o.trim_leading = bool(_bool("ignoreLeadingWhiteSpace", options.get("ignoreLeadingWhiteSpace"), False))
    o.trim_trailing = bool(_bool("ignoreTrailingWhiteSpace", options.get("ignoreTrailingWhiteSpace"), False))
    na_filter = _bool("naFilter", options.get("naFilter"), True)
    keep_default = _bool("keepDefaultNAValues", options.get("keepDefaultNAValues"), True)
    tokens: list = []
    if pandas and keep_default:
        tokens += DEFAULT_NA_TOKENS
    if options.get("naValues") is not None:
        tokens += _tokens(options["naValues"])
        if keep_default and not pandas:
            tokens += DEFAULT_NA_TOKENS
    if options.get("nullValue") is not None:
        tokens.append(str(options["nullValue"]))
    o.null_tokens = sorted(set(tokens)) if na_filter else []
    for key, attr in (("nanValue", "nan_value"), ("positiveInf", "positive_inf"), ("negativeInf", "negative_inf")):
        if options.get(key) is not None:
            setattr(o, attr, str(options[key]))
    o.true_values = _tokens(options.get("trueValues")) or None
    o.false_values = _tokens(options.get("falseValues")) or None
    o.thousands = options.get("charForThousands") or None
    o.decimal = options.get("charForDecimal") or None
    o.comment = options.get("charForComment") or None
    for name in ("charForThousands", "charForDecimal", "charForComment"):
        v = options.get(name)
        if v and len(v) != 1:
            raise OptionError(f"option {name} must be a single character, got {v!r}")
    o.date_format = options.get("dateFormat") or None
    o.timestamp_format = options.get("timestampFormat") or None
    o.locale = options.get("locale") or None
    o.zone_id = options.get("zoneId") or None
    o.plain_numbers = bool(_bool("usePlainNumberFormat", options.get("usePlainNumberFormat"), False))
    o.password = options.get("workbookPassword") or None
    ext = options.get("fileExtension")
    o.file_extension = ext.lstrip(".") if ext else None
    o.path_glob = options.get("pathGlobFilter") or None
    o.partition_filter = options.get("partitionFilter")
    o.on_bad_file = options.get("onBadFile") or "fail"
    if o.on_bad_file not in ("fail", "quarantine"):
        raise OptionError("onBadFile must be fail or quarantine")
    rows = _int("maxRowsInMemory", options.get("maxRowsInMemory"), 1)
    if rows:
        o.batch_rows = rows
    _int("tempFileThreshold", options.get("tempFileThreshold"), 0)
    o.max_part_bytes = _int("maxByteArraySize", options.get("maxByteArraySize"), 1)
    o.parallelism = _int("parallelism", options.get("parallelism"), 1)
    return o


@dataclass
class WriteOptions:
    mode: str = "error"
    header: bool = True
    sheet: str = "Sheet1"
    start_row: int = 0
    start_col: int = 0
    file_extension: str = "xlsx"
    partition_columns: list = field(default_factory=list)
    single_file: bool = False
    file_name: object = None
    order_by: list = field(default_factory=list)
    row_id_columns: list | None = None
    na_rep: str | None = None
    float_format: str | None = None
    date_format: str | None = None
    timestamp_format: str | None = None
    locale: str | None = None
    plain_numbers: bool = False
    index: bool = False
    index_label: str | None = None
    password: str | None = field(default=None, repr=False)
    update_mode: str | None = None
    key_columns: list = field(default_factory=list)
    columns: list | None = None
    num_partitions: int | None = None
    max_rows_per_file: int = MAX_SHEET_ROWS - 1


def write_options(options: dict) -> WriteOptions:
    """Validate a write option set."""
    unknown = sorted(set(options) - WRITE_OPTIONS)
    if unknown:
        raise OptionError(f"unknown write option(s): {', '.join(unknown)}")
    o = WriteOptions()
    mode = (options.get("mode") or options.get("writeMode") or "error").lower()
    if mode not in SAVE_MODES:
        raise OptionError(f"mode must be one of {SAVE_MODES}, got {mode!r}")
    o.mode = "error" if mode == "errorifexists" else mode
    o.header = bool(_bool("header", options.get("header"), True))
    address = options.get("dataAddress")
    if address:
        cr = parse_address(address)
        o.start_row, o.start_col = cr.first_row, cr.first_col
        if cr.sheet:
            o.sheet = cr.sheet
    if options.get("sheetName"):
        o.sheet = options["sheetName"]
    if len(o.sheet) > 31 or any(ch in o.sheet for ch in "[]:*?/\\"):
        raise OptionError(f"sheetName {o.sheet!r} is not a valid sheet name")
    sr = _int("startRow", options.get("startRow"))
    sc = _int("startColumn", options.get("startColumn"))
    if sr is not None:
        o.start_row = sr
    if sc is not None:
        o.start_col = sc
    if o.start_row >= MAX_SHEET_ROWS or o.start_col >= MAX_SHEET_COLUMNS:
        raise OptionError("startRow or startColumn lies outside the sheet")
    ext = options.get("fileExtension") or "xlsx"
    o.file_extension = ext.lstrip(".")
    if o.file_extension not in ("xlsx", "xlsm"):
        raise OptionError(f"fileExtension must be xlsx or xlsm, got {ext!r}")
    pcols = options.get("partitionColumns") or []
    o.partition_columns = [pcols] if isinstance(pcols, str) else list(pcols)
    o.single_file = bool(_bool("createSingleOutputFile", options.get("createSingleOutputFile"), False))
    o.file_name = options.get("fileName")
    if (o.single_file or o.file_name is not None) and o.mode == "append":
        raise OptionError("append mode cannot be used with single or named output files")
    order = options.get("orderBy") or []
    o.order_by = [order] if isinstance(order, str) else list(order)
    rid = options.get("rowIdColumns")
    o.row_id_columns = [rid] if isinstance(rid, str) else (list(rid) if rid else None)
    o.na_rep = options.get("naRep") or None
    o.float_format = options.get("floatFormat") or None
    if o.float_format:
        try:
            o.float_format % 1.5
        except (TypeError, ValueError):
            raise OptionError(f"floatFormat {o.float_format!r} is not a printf pattern") from None
    o.date_format = options.get("dateFormat") or None
    o.timestamp_format = options.get("timestampFormat") or None
    o.locale = options.get("locale") or None
    o.plain_numbers = bool(_bool("usePlainNumberFormat", options.get("usePlainNumberFormat"), False))
    o.index = bool(_bool("index", options.get("index"), False))
    o.index_label = options.get("indexLabel") or options.get("indexLable") or None
    o.password = options.get("workbookPassword") or None
    um = options.get("pandasWriteMode")
    if um is not None and um not in ("append", "overwrite"):
        raise OptionError(f"pandasWriteMode must be append or overwrite, got {um!r}")
    o.update_mode = um
    cols = options.get("columns")
    o.columns = [cols] if isinstance(cols, str) else (list(cols) if cols else None)
    o.num_partitions = _int("numPartitions", options.get("numPartitions"), 1)
    kc = options.get("keyColumns") or []
    o.key_columns = [kc] if isinstance(kc, str) else list(kc)
    mr = _int("maxRowsPerFile", options.get("maxRowsPerFile"), 1)
    if mr:
        o.max_rows_per_file = mr
    limit = MAX_SHEET_ROWS - o.start_row - (1 if o.header else 0)
    if o.max_rows_per_file > limit:
        o.max_rows_per_file = limit
    return o


def check_path(path) -> None:
    if path is None or (isinstance(path, str) and path.strip() == ""):
        raise OptionError("path cannot be empty")

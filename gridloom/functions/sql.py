"""Cell conversions as Spark SQL expression text.

The reader types every column with one compact SQL expression, built here
as text and handed to Spark once per column (``F.expr``).  Cleaned cell text
and cell kinds are computed in an earlier projection, so each expression
refers to them by name instead of repeating their computation.

``v`` is the cleaned text of a cell (null when blank or matched a null
token), ``k`` its kind letter; date and date-time cells arrive as ISO text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, ByteType, DataType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
    ShortType, StringType, TimestampNTZType, TimestampType,
)

PLAIN_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?$"
WHITESPACE = "[ \\t\\r\\n]"


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(v: str, tokens: list) -> str:
    return f"{v} IN ({', '.join(lit(t) for t in tokens)})"


def quote_regex(ch: str) -> str:
    return "\\Q" + ch + "\\E"


def clean(v: str, k: str, o) -> str:
    """Cleaned text: error cells dropped when asked, text trimmed, null tokens removed."""
    out = v
    if o.use_null_for_error_cells:
        out = f"CASE WHEN {k} = 'e' THEN NULL ELSE {out} END"
    if o.trim_leading or o.trim_trailing:
        parts = []
        if o.trim_leading:
            parts.append(f"^{WHITESPACE}+")
        if o.trim_trailing:
            parts.append(f"{WHITESPACE}+$")
        out = (f"CASE WHEN {k} = 's' THEN nullif(regexp_replace({out}, {lit('|'.join(parts))}, ''), '') "
               f"ELSE {out} END")
    if o.null_tokens:
        out = f"CASE WHEN {k} IN ('s', 'e') AND {in_list(out, o.null_tokens)} THEN NULL ELSE {out} END"
    return out


def number_text(v: str, thousands: str | None, decimal: str | None) -> str:
    """Double of numeric text, with optional thousands and decimal marks; other text gives null."""
    if thousands is None and decimal is None:
        return f"CASE WHEN {v} RLIKE {lit(PLAIN_NUMBER)} THEN try_cast({v} AS DOUBLE) END"
    dec = decimal or "."
    dec_part = f"({quote_regex(dec)}[0-9]+)?"
    if thousands:
        pattern = f"^-?([0-9]{{1,3}}({quote_regex(thousands)}[0-9]{{3}})+|[0-9]+){dec_part}$"
        stripped = f"replace({v}, {lit(thousands)}, '')"
    else:
        pattern = f"^-?[0-9]+{dec_part}$"
        stripped = v
    normal = f"replace({stripped}, {lit(dec)}, '.')" if dec != "." else stripped
    return f"CASE WHEN {v} RLIKE {lit(pattern)} THEN try_cast({normal} AS DOUBLE) END"


def special_float(v: str, o) -> str:
    return (f"CASE WHEN {v} = {lit(o.nan_value)} THEN double('NaN') "
            f"WHEN {v} = {lit(o.positive_inf)} THEN double('Infinity') "
            f"WHEN {v} = {lit(o.negative_inf)} THEN double('-Infinity') END")


def plain_number(v: str) -> str:
    """Number text without an exponent or trailing zeros: the digits stay, only the point moves."""
    whole, part = f"regexp_extract({v}, '^-?([0-9]+)', 1)", f"regexp_extract({v}, '[.]([0-9]+)', 1)"
    exponent = f"int(regexp_extract({v}, '[eE]([-+]?[0-9]+)$', 1))"
    moved = (f"get(transform(array(named_struct('s', regexp_extract({v}, '^-', 0), 'd', concat({whole}, {part}), "
             f"'p', length({whole}) + {exponent})), x -> concat(x.s, CASE "
             f"WHEN x.p <= 0 THEN concat('0.', repeat('0', -x.p), x.d) WHEN x.p >= length(x.d) THEN rpad(x.d, x.p, '0') "
             f"ELSE concat(substring(x.d, 1, x.p), '.', substring(x.d, x.p + 1)) END)), 0)")
    dec = f"CASE WHEN {v} RLIKE '^-?[0-9]+([.][0-9]+)?[eE][-+]?[0-9]{{1,3}}$' THEN {moved} ELSE {v} END"
    return f"regexp_replace(regexp_replace({dec}, '([.][0-9]*?)0+$', '$1'), '[.]$', '')"


def date_text(v: str, pattern: str | None, locale: str | None) -> str:
    if pattern is None:
        return f"CASE WHEN {v} RLIKE {lit(ISO_DATE)} THEN try_to_date({v}, 'yyyy-MM-dd') END"
    if locale:
        opts = f"map('dateFormat', {lit(pattern)}, 'locale', {lit(locale)}, 'sep', '\\u0001')"
        return f"from_csv({v}, 'd DATE', {opts}).d"
    return f"try_to_date({v}, {lit(pattern)})"


def timestamp_text(v: str, pattern: str | None) -> str:
    if pattern is None:
        return f"CASE WHEN {v} RLIKE {lit(ISO_TIMESTAMP)} THEN try_cast(replace({v}, 'T', ' ') AS TIMESTAMP_NTZ) END"
    # Parsed straight to a wall-clock value, so the session time zone never shifts it.
    opts = f"map('timestampNTZFormat', {lit(pattern)}, 'sep', '\\u0001')"
    return f"from_csv({v}, 't TIMESTAMP_NTZ', {opts}).t"


def _integer(dt: DataType) -> bool:
    return isinstance(dt, (ByteType, ShortType, IntegerType, LongType))


def convert(v: str, k: str, dt: DataType, o) -> str:
    """SQL of the typed value of a cleaned cell for target type ``dt``."""
    numeric_text = (f"CASE WHEN {v} RLIKE {lit(PLAIN_NUMBER)} THEN {v} END"
                    if o.thousands is None and o.decimal is None
                    else f"CAST({number_text(v, o.thousands, o.decimal)} AS STRING)")
    if isinstance(dt, StringType):
        number = plain_number(v) if o.plain_numbers else v
        return f"CASE WHEN {k} = 'd' THEN substring({v}, 1, 10) WHEN {k} = 'n' THEN {number} ELSE {v} END"
    if isinstance(dt, (DoubleType, FloatType)):
        text = f"coalesce({special_float(v, o)}, {number_text(v, o.thousands, o.decimal)})"
        out = f"CASE WHEN {k} = 'n' THEN try_cast({v} AS DOUBLE) WHEN {k} = 's' THEN {text} END"
        return out if isinstance(dt, DoubleType) else f"CAST({out} AS FLOAT)"
    if _integer(dt) or isinstance(dt, DecimalType):
        num = f"CASE WHEN {k} = 'n' THEN {v} WHEN {k} = 's' THEN {numeric_text} END"
        if isinstance(dt, DecimalType):
            return f"try_cast({num} AS {dt.simpleString().upper()})"
        exact = f"try_cast({num} AS DECIMAL(38,10))"
        return f"CASE WHEN {exact} = floor({exact}) THEN try_cast({exact} AS {dt.simpleString().upper()}) END"
    if isinstance(dt, BooleanType):
        if o.true_values is None and o.false_values is None:
            text = f"CASE WHEN lower({v}) = 'true' THEN true WHEN lower({v}) = 'false' THEN false END"
        else:
            branches = []
            if o.true_values:
                branches.append(f"WHEN {in_list(v, o.true_values)} THEN true")
            if o.false_values:
                branches.append(f"WHEN {in_list(v, o.false_values)} THEN false")
            text = f"CASE {' '.join(branches)} END"
        return f"CASE WHEN {k} = 'b' THEN {v} = 'true' WHEN {k} = 's' THEN {text} END"
    if isinstance(dt, DateType):
        return (f"CASE WHEN {k} IN ('d', 't') THEN try_to_date(substring({v}, 1, 10), 'yyyy-MM-dd') "
                f"WHEN {k} = 's' THEN {date_text(v, o.date_format, o.locale)} END")
    if isinstance(dt, (TimestampNTZType, TimestampType)):
        out = (f"CASE WHEN {k} IN ('d', 't') THEN try_cast({v} AS TIMESTAMP_NTZ) "
               f"WHEN {k} = 's' THEN {timestamp_text(v, o.timestamp_format)} END")
        if isinstance(dt, TimestampType):
            zone = lit(o.zone_id) if o.zone_id else "current_timezone()"
            return f"CAST(convert_timezone({zone}, current_timezone(), {out}) AS TIMESTAMP)"
        if o.zone_id:
            return f"convert_timezone({lit(o.zone_id)}, 'UTC', {out})"
        return out
    return f"try_cast({v} AS {dt.simpleString().upper()})"


def malformed(v: str, k: str, typed: str) -> str:
    """True when a non-blank cell did not convert, or is an error cell kept as text elsewhere."""
    return f"({v} IS NOT NULL AND ({typed} IS NULL OR {k} = 'e'))"


def type_bit(v: str, k: str, numeric_text: bool = False) -> str:
    """Type evidence of one cell: 1 whole number, 2 fraction, 4 date, 8 date-time,
    16 boolean, 32 text or error, 0 blank.  With ``numeric_text`` text that
    reads as a plain number counts as a number."""
    whole = f"(try_cast({v} AS DOUBLE) = floor(try_cast({v} AS DOUBLE)) AND abs(try_cast({v} AS DOUBLE)) < 9.2e18)"
    number_kind = f"({k} = 'n' OR ({k} = 's' AND {v} RLIKE {lit(PLAIN_NUMBER)}))" if numeric_text else f"{k} = 'n'"
    return (f"CASE WHEN {v} IS NULL OR {k} = '_' THEN 0 "
            f"WHEN {number_kind} THEN CASE WHEN {whole} THEN 1 ELSE 2 END "
            f"WHEN {k} IN ('d', 't') THEN CASE WHEN {v} NOT RLIKE '^[0-9]{{4}}-' THEN 32 "
            f"WHEN substring({v}, 12) <> '00:00:00.000' THEN 8 ELSE 4 END "
            f"WHEN {k} = 'b' THEN 16 ELSE 32 END")


def comment_cells(values: str, kinds: str, marker: str, keep_tokens: list | None = None) -> str:
    """Cells of a row with the first text cell holding ``marker`` cut before it and all cells to its right blanked.

    ``marker`` is SQL (a literal or a column); cells equal to a token in
    ``keep_tokens`` are never comments.
    """
    hit = f"coalesce(substring({kinds}, i + 1, 1) = 's' AND position({marker}, x) > 0"
    if keep_tokens:
        hit += f" AND NOT {in_list('x', keep_tokens)}"
    hit += ", false)"
    first = f"array_position(transform({values}, (x, i) -> {hit}), true)"
    # The place of the comment is bound to a name, so a row is searched once and not once per cell.
    return (f"get(transform(array({first}), comment_at -> transform({values}, (x, i) -> "
            f"CASE WHEN comment_at = 0 OR i + 1 < comment_at THEN x "
            f"WHEN i + 1 = comment_at THEN nullif(substr(x, 1, position({marker}, x) - 1), '') END)), 0)")


def column_letters(index: str) -> str:
    """SQL: the letters (A .. XFD) of a 0-based column index expression."""
    return (f"CASE WHEN {index} < 26 THEN char(65 + {index}) "
            f"WHEN {index} < 702 THEN concat(char(64 + {index} div 26), char(65 + {index} % 26)) "
            f"ELSE concat(char(64 + ({index} - 26) div 676), char(65 + (({index} - 26) div 26) % 26), "
            f"char(65 + {index} % 26)) END")

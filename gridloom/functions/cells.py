"""Column functions that turn decoded cell text into typed values.

Everything here is a built-in Spark expression, so conversions stay inside
whole-stage code generation.  The functions work on any DataFrame, not only
on decoded workbooks: ``trim_whitespace``, ``null_if_token``,
``parse_number_text`` and friends take a text column (and options that may be
literals or columns, so one job can clean each file with its own settings).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DoubleType, LongType, StringType, TimestampNTZType,
)

PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?$"
WHITESPACE = "[ \\t\\r\\n]"
MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.lit(c)


def trim_whitespace(c: Column, leading: bool = True, trailing: bool = True) -> Column:
    """Strip spaces, tabs, carriage returns and line feeds at the ends; empty gives null."""
    if not (leading or trailing):
        return c
    parts = []
    if leading:
        parts.append(f"^{WHITESPACE}+")
    if trailing:
        parts.append(f"{WHITESPACE}+$")
    return F.nullif(F.regexp_replace(c, "|".join(parts), ""), F.lit(""))


def null_if_token(c: Column, tokens) -> Column:
    """Null where the whole text equals one of ``tokens`` (a list or an array column)."""
    if isinstance(tokens, Column):
        return F.when(F.array_contains(tokens, c), F.lit(None).cast("string")).otherwise(c)
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def parse_boolean_text(c: Column, true_values=None, false_values=None) -> Column:
    """Map token texts to booleans; without tokens accept true/false in any case."""
    if true_values is None and false_values is None:
        low = F.lower(c)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    out = F.when(F.lit(False), F.lit(None).cast("boolean"))
    if true_values is not None:
        cond = F.array_contains(true_values, c) if isinstance(true_values, Column) else c.isin(list(true_values))
        out = F.when(cond, F.lit(True))
    if false_values is not None:
        cond = F.array_contains(false_values, c) if isinstance(false_values, Column) else c.isin(list(false_values))
        out = out.when(cond, F.lit(False)) if true_values is not None else F.when(cond, F.lit(False))
    return out


def _number_pattern(thousands, decimal) -> Column:
    """Regex of a number written with the given marks (marks may be columns)."""
    def q(x):
        return F.concat(F.lit("\\Q"), _col(x), F.lit("\\E"))

    dec_part = F.concat(F.lit("("), q(decimal), F.lit("[0-9]+)?"))
    if thousands is None:
        return F.concat(F.lit("^-?[0-9]+"), dec_part, F.lit("$"))
    grouped = F.concat(F.lit("[0-9]{1,3}("), q(thousands), F.lit("[0-9]{3})+"))
    plain = F.lit("[0-9]+")
    return F.concat(F.lit("^-?("), grouped, F.lit("|"), plain, F.lit(")"), dec_part, F.lit("$"))


def parse_number_text(c: Column, thousands=None, decimal=None) -> Column:
    """Parse numeric text such as ``1.863,84`` as a double; other text gives null.

    ``thousands`` and ``decimal`` are single characters or string columns; a
    null thousands mark means no grouping.
    """
    if thousands is None and decimal is None:
        return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))
    dec = _col(decimal if decimal is not None else ".")
    if thousands is None:
        pattern = _number_pattern(None, dec)
        stripped = c
    else:
        th = _col(thousands)
        pattern = F.when(th.isNull(), _number_pattern(None, dec)).otherwise(_number_pattern(th, dec))
        stripped = F.when(th.isNull(), c).otherwise(F.replace(c, th, F.lit("")))
    normal = F.replace(stripped, dec, F.lit("."))
    return F.when(F.regexp_like(c, pattern), normal.try_cast("double"))


def special_float(c: Column, nan_token="NaN", pos_inf="Inf", neg_inf="-Inf") -> Column:
    """NaN or infinity for the given tokens (literals or columns), else null."""
    return (F.when(c == _col(nan_token), F.lit(float("nan")))
            .when(c == _col(pos_inf), F.lit(float("inf")))
            .when(c == _col(neg_inf), F.lit(float("-inf"))))


def serial_to_timestamp(serial: Column, date1904: Column) -> Column:
    """Date-time of a spreadsheet serial number, rounded to the millisecond.

    In the 1900 system serials 1-59 count from 1899-12-31, serial 60 is a day
    that never existed (null) and later serials count from 1899-12-30; in the
    1904 system serial 0 is 1904-01-01.
    """
    s = serial.try_cast("double")
    ms = F.round(s * F.lit(MS_PER_DAY)).cast("long")
    base = (F.when(date1904, F.lit("1904-01-01"))
            .when(s < 60, F.lit("1899-12-31"))
            .when(s >= 61, F.lit("1899-12-30"))).cast("timestamp_ntz")
    ok = (s >= 0) & (date1904 | (s < 60) | (s >= 61))
    return F.when(ok, F.timestamp_add("MILLISECOND", ms, base))


def plain_number_text(c: Column) -> Column:
    """Number text without exponent or trailing zeros (``1.5E3`` -> ``1500``)."""
    has_exp = c.rlike("[eE]")
    dec = F.when(has_exp, c.try_cast("double").try_cast("decimal(38,18)").cast("string")).otherwise(c)
    dec = F.coalesce(dec, c)
    stripped = F.when(dec.contains("."), F.regexp_replace(dec, "\\.?0+$", "")).otherwise(dec)
    return F.when(stripped == "-0", F.lit("0")).otherwise(stripped)


def parse_date_text(c: Column, pattern: str | None = None, locale: str | None = None) -> Column:
    """Parse date text by a pattern (ISO ``yyyy-MM-dd`` by default), in a locale."""
    if pattern is None:
        return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    if locale:
        opts = {"dateFormat": pattern, "locale": locale, "sep": "\u0001", "mode": "PERMISSIVE"}
        return F.from_csv(c, "d DATE", opts).getField("d")
    return F.try_to_date(c, pattern)


def parse_timestamp_text(c: Column, pattern: str | None = None) -> Column:
    """Parse wall-clock timestamp text by a pattern (ISO by default) as timestamp_ntz.

    The text is read directly as a wall-clock value, never through an
    instant, so the session time zone cannot shift it.
    """
    if pattern is None:
        return F.when(c.rlike(ISO_TIMESTAMP), F.to_timestamp_ntz(F.regexp_replace(c, "T", " ")))
    opts = {"timestampNTZFormat": pattern, "sep": "\u0001"}
    return F.from_csv(c, "t TIMESTAMP_NTZ", opts).getField("t")


def wall_clock_to_utc(ts_ntz: Column, zone) -> Column:
    """Shift a wall-clock value in ``zone`` to the UTC wall clock of the same instant.

    A time inside a spring-forward gap moves forward by the gap; one inside
    a fall-back overlap takes the earlier instant.
    """
    return F.convert_timezone(_col(zone), F.lit("UTC"), ts_ntz)


def strip_comment_cells(values: Column, kinds: Column, marker, keep_tokens=None) -> Column:
    """Cut the first text cell containing ``marker`` before it and blank every cell to its right.

    ``marker`` is a character or a string column (one marker per row).
    Cells equal to one of ``keep_tokens`` are never comments.  A cell that
    held only a comment becomes null.
    """
    tokens = list(keep_tokens or [])
    mark = _col(marker)

    def is_hit(x, i):
        hit = (F.substring(kinds, i + 1, 1) == "s") & (F.position(mark, x) > 0)
        if tokens:
            hit = hit & ~x.isin(tokens)
        return F.coalesce(hit, F.lit(False))

    first = F.array_position(F.transform(values, is_hit), True)
    return F.transform(
        values,
        lambda x, i: F.when((first == 0) | (i + 1 < first), x)
        .when(i + 1 == first, F.nullif(F.substr(x, F.lit(1), F.position(mark, x) - 1), F.lit("")))
    )


def type_of_bits(bits: int) -> DataType:
    """Inferred type of a column from the OR of its cells' bits."""
    if bits in (1,):
        return LongType()
    if bits in (2, 3):
        return DoubleType()
    if bits == 4:
        return DateType()
    if bits in (8, 12):
        return TimestampNTZType()
    if bits == 16:
        return BooleanType()
    return StringType()


def java_to_excel_format(pattern: str) -> str:
    """Translate a Java date pattern (``dd MMMM yyyy``) into a cell number format."""
    out = []
    for m in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", pattern):
        tok = m.group(0)
        ch = tok[0]
        if tok.startswith("'"):
            out.append('"' + tok.strip("'") + '"')
        elif ch == "y":
            out.append("yyyy" if len(tok) != 2 else "yy")
        elif ch == "M":
            out.append("m" * min(len(tok), 4))
        elif ch == "d":
            out.append("d" * min(len(tok), 2))
        elif ch == "E":
            out.append("dddd" if len(tok) >= 4 else "ddd")
        elif ch in "Hh":
            out.append("h" * min(len(tok), 2))
        elif ch == "m":
            out.append("mm")
        elif ch == "s":
            out.append("ss")
        elif ch == "S":
            out.append("." + "0" * len(tok) if not out or not out[-1].endswith(".") else "0" * len(tok))
        elif ch == "a":
            out.append("AM/PM")
        elif ch.isalpha():
            out.append('"' + tok + '"')
        elif ch == ".":
            out.append("" if pattern[m.end():m.end() + 1] == "S" else ".")
        else:
            out.append(tok)
    return "".join(out)

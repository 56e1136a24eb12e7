"""Encoding of rows into workbook packages, inside Spark tasks.

Rows are streamed into the sheet part of a ZIP package as they arrive, with
text stored inline in each cell, so writing needs no shared-string table
and memory stays flat however many rows a sheet gets.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import zipfile
from dataclasses import dataclass, field
from decimal import Decimal

from gridloom.sources.cells import column_letters

MAX_CELL_CHARS = 32_767
MAX_EXACT_INT = 2 ** 53
EPOCH = dt.date(1899, 12, 30)
EPOCH_DT = dt.datetime(1899, 12, 30)
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
XML_DECL = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# Windows language ids of common locales, used in date format codes such as [$-407].
LOCALE_IDS = {"de-DE": "407", "en-US": "409", "en-GB": "809", "fr-FR": "40C", "nl-NL": "413",
              "es-ES": "C0A", "it-IT": "410", "de-AT": "C07", "de-CH": "807", "fr-CH": "100C"}

# Cell styles written by the encoder: index -> (number format id, format code or None).
STYLE_GENERAL, STYLE_DATE, STYLE_DATETIME, STYLE_PLAIN = 0, 1, 2, 3
# Deflate level of written parts: level 3 takes half the time of the default for ~15% larger files.
COMPRESS_LEVEL = 3

_BAD_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")
_ESCAPE_LIKE = re.compile(r"_(x[0-9A-Fa-f]{4}_)")


class CellTooLong(ValueError):
    """A text longer than a cell can hold."""


class SheetFull(ValueError):
    """More rows than a sheet can hold."""


def escape_text(text: str) -> str:
    """XML text of a cell value, keeping characters XML cannot carry as ``_xHHHH_``."""
    if "_x" in text:
        text = _ESCAPE_LIKE.sub(r"_x005F_\1", text)
    text = text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    if "\r" in text:
        text = text.replace("\r", "_x000D_")
    if _BAD_XML.search(text):
        text = _BAD_XML.sub(lambda m: f"_x{ord(m.group(0)):04X}_", text)
    return text


def escape_attr(text: str) -> str:
    return (text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
            .replace('"', "&quot;"))


def utf16_length(text: str) -> int:
    if len(text) * 2 <= MAX_CELL_CHARS:
        return len(text)
    return len(text.encode("utf-16-le")) // 2


def date_serial(d: dt.date) -> int:
    """1900-system serial of a date (day 60, 1900-02-29, never existed)."""
    days = (d - EPOCH).days
    if days < 61:
        days -= 1
    return days


#: Days between the first days of the 1900 and the 1904 date system.
SHIFT_1904 = 1462


def datetime_serial(t: dt.datetime) -> float:
    """1900-system serial of a date-time, cut to the millisecond."""
    t = t.replace(microsecond=(t.microsecond // 1000) * 1000, tzinfo=None)
    delta = t - EPOCH_DT
    days = delta.days
    if days < 61:
        days -= 1
    ms = delta.seconds * 1000 + delta.microseconds // 1000
    return days + ms / 86_400_000


def number_text(v: float) -> str:
    """Shortest text that reads back as the same double."""
    r = repr(v)
    if r.endswith(".0"):
        r = r[:-2]
    return r


def java_date_format_code(pattern: str, locale: str | None) -> str:
    from gridloom.functions.cells import java_to_excel_format

    code = java_to_excel_format(pattern)
    if locale:
        lcid = LOCALE_IDS.get(locale)
        code = f"[$-{lcid or locale}]{code}"
    return code


def styles_xml(date_code: str | None, datetime_code: str | None) -> str:
    fmts = []
    date_id, dt_id = 14, 22
    next_id = 164
    if date_code:
        fmts.append((next_id, date_code))
        date_id = next_id
        next_id += 1
    if datetime_code:
        fmts.append((next_id, datetime_code))
        dt_id = next_id
        next_id += 1
    fmts.append((next_id, "0.###############"))
    plain_id = next_id
    num_fmts = "".join(f'<numFmt numFmtId="{i}" formatCode="{escape_attr(c)}"/>' for i, c in fmts)
    xfs = "".join(
        f'<xf numFmtId="{i}" fontId="0" fillId="0" borderId="0" xfId="0"{" applyNumberFormat=\"1\"" if i else ""}/>'
        for i in (0, date_id, dt_id, plain_id))
    return (XML_DECL + f'<styleSheet xmlns="{MAIN}"><numFmts count="{len(fmts)}">{num_fmts}</numFmts>'
            '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
            '<fills count="2"><fill><patternFill patternType="none"/></fill>'
            '<fill><patternFill patternType="gray125"/></fill></fills>'
            '<borders count="1"><border/></borders>'
            '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
            f'<cellXfs count="4">{xfs}</cellXfs>'
            '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
            '</styleSheet>')


def content_types_xml(sheet_parts: list, macro: bool, extra_overrides: list = ()) -> str:
    main = ("application/vnd.ms-excel.sheet.macroEnabled.main+xml" if macro
            else "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml")
    ws = "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"
    overrides = [f'<Override PartName="/xl/workbook.xml" ContentType="{main}"/>',
                 '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-'
                 'officedocument.spreadsheetml.styles+xml"/>']
    overrides += [f'<Override PartName="/{p}" ContentType="{ws}"/>' for p in sheet_parts]
    overrides += list(extra_overrides)
    return (XML_DECL + '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>' + "".join(overrides) + "</Types>")


ROOT_RELS = (XML_DECL + f'<Relationships xmlns="{PKG_REL}"><Relationship Id="rId1" '
             'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
             'Target="xl/workbook.xml"/></Relationships>')


def workbook_xml(sheet_names: list) -> str:
    sheets = "".join(f'<sheet name="{escape_attr(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                     for i, n in enumerate(sheet_names))
    return XML_DECL + f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{sheets}</sheets></workbook>'


def workbook_rels_xml(sheet_count: int) -> str:
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(sheet_count))
    rels += f'<Relationship Id="rId{sheet_count + 1}" Type="{REL}/styles" Target="styles.xml"/>'
    return XML_DECL + f'<Relationships xmlns="{PKG_REL}">{rels}</Relationships>'


@dataclass
class Layout:
    """How rows are placed and rendered; decided on the Spark driver."""

    names: list
    kinds: list  # str int float decimal bool date timestamp
    sheet: str = "Sheet1"
    header: bool = True
    start_row: int = 0
    start_col: int = 0
    index: bool = False
    index_label: str | None = None
    index_offset: int = 0
    na_rep: str | None = None
    float_format: str | None = None
    plain_numbers: bool = False
    date_code: str | None = None
    datetime_code: str | None = None
    macro: bool = False
    id_columns: list = field(default_factory=list)


class CellRenderer:
    """Turns one row of Python values into the XML of a sheet row."""

    def __init__(self, layout: Layout):
        self.layout = layout
        offset = 1 if layout.index else 0
        self.letters = [column_letters(layout.start_col + offset + i) for i in range(len(layout.names))]
        self.index_letter = column_letters(layout.start_col)
        self.na = escape_text(layout.na_rep) if layout.na_rep is not None else None
        self.num_style = f' s="{STYLE_PLAIN}"' if layout.plain_numbers else ""
        self.date_style = STYLE_DATE
        self.serial_shift = 0
        self.datetime_style = STYLE_DATETIME

    def column_cells(self, i: int, values: list, rows: range, row_values=None) -> list:
        """XML of one column's cells for consecutive sheet rows (1-based numbers in ``rows``)."""
        letter = self.letters[i]
        kind = self.layout.kinds[i]
        name = self.layout.names[i]
        na = self.na
        missing = (lambda r: "") if na is None else (
            lambda r: f'<c r="{letter}{r}" t="inlineStr"><is><t xml:space="preserve">{na}</t></is></c>')
        ns = self.num_style

        def text(v, r, k):
            if len(v) * 2 > MAX_CELL_CHARS and utf16_length(v) > MAX_CELL_CHARS:
                ids = ", ".join(f"{n}={row_values[j][k]!r}" for n, j in self.layout.id_columns) if row_values else ""
                raise CellTooLong(f"text in column {name} at {ids or 'a row'} has {utf16_length(v)} characters; "
                                  f"a cell holds at most {MAX_CELL_CHARS}")
            return f'<c r="{letter}{r}" t="inlineStr"><is><t xml:space="preserve">{escape_text(v)}</t></is></c>'

        if kind == "str":
            return [missing(r) if v is None else text(v, r, k) for k, (v, r) in enumerate(zip(values, rows))]
        if kind == "float":
            fmt = self.layout.float_format
            out = []
            for k, (v, r) in enumerate(zip(values, rows)):
                if v is None or v != v:
                    out.append(missing(r))
                elif v in (math.inf, -math.inf):
                    out.append(text("inf" if v > 0 else "-inf", r, k))
                else:
                    if fmt:
                        v = float(fmt % v)
                    t = repr(v)
                    if t.endswith(".0"):
                        t = t[:-2]
                    out.append(f'<c r="{letter}{r}"{ns}><v>{t}</v></c>')
            return out
        if kind == "int":
            return [missing(r) if v is None else (
                text(str(int(v)), r, k) if abs(v) > MAX_EXACT_INT else f'<c r="{letter}{r}"{ns}><v>{int(v)}</v></c>')
                for k, (v, r) in enumerate(zip(values, rows))]
        if kind == "date":
            st = self.date_style
            # Days before the workbook's first one have no serial and are kept as ISO text.
            return [missing(r) if v is None else text(v.isoformat(), r, k) if (n := date_serial(v) - self.serial_shift) < 0
                    else f'<c r="{letter}{r}" s="{st}"><v>{n}</v></c>' for k, (v, r) in enumerate(zip(values, rows))]
        if kind == "timestamp":
            st = self.datetime_style
            return [missing(r) if v is None else text(v.isoformat(" ", "milliseconds"), r, k) if (n := datetime_serial(v) - self.serial_shift) < 0
                    else f'<c r="{letter}{r}" s="{st}"><v>{number_text(n)}</v></c>' for k, (v, r) in enumerate(zip(values, rows))]
        if kind == "bool":
            return [missing(r) if v is None else f'<c r="{letter}{r}" t="b"><v>{1 if v else 0}</v></c>'
                    for v, r in zip(values, rows)]
        if kind == "decimal":
            return [missing(r) if v is None else
                    f'<c r="{letter}{r}"{ns}><v>{format(v if isinstance(v, Decimal) else Decimal(str(v)), "f")}</v></c>'
                    for v, r in zip(values, rows)]
        return [missing(r) if v is None else text(str(v), r, k) for k, (v, r) in enumerate(zip(values, rows))]

    def rows_xml(self, columns: list, first_row: int, index_start: int = 0) -> str:
        """XML of consecutive sheet rows from column lists; ``first_row`` is 0-based."""
        n = len(columns[0]) if columns else 0
        rows = range(first_row + 1, first_row + 1 + n)
        cells = [self.column_cells(i, col, rows, columns) for i, col in enumerate(columns)]
        if self.layout.index:
            letter = self.index_letter
            cells.insert(0, [f'<c r="{letter}{r}"{self.num_style}><v>{index_start + k}</v></c>'
                             for k, r in enumerate(rows)])
        return "".join(f'<row r="{r}">' + "".join(parts) + "</row>" for r, *parts in zip(rows, *cells))

    def header_row(self, r: int) -> str:
        n = r + 1
        parts = [f'<row r="{n}">']
        if self.layout.index:
            label = self.layout.index_label
            if label:
                parts.append(f'<c r="{self.index_letter}{n}" t="inlineStr"><is><t xml:space="preserve">'
                             f'{escape_text(label)}</t></is></c>')
        for i, name in enumerate(self.layout.names):
            parts.append(f'<c r="{self.letters[i]}{n}" t="inlineStr"><is><t xml:space="preserve">'
                         f'{escape_text(str(name))}</t></is></c>')
        parts.append("</row>")
        return "".join(parts)


class WorkbookWriter:
    """Streams one single-sheet workbook into a binary output stream."""


    def __init__(self, out, layout: Layout, max_rows: int):
        self.out = out
        self.layout = layout
        self.max_rows = max_rows
        self.render = CellRenderer(layout)
        self.zf = zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, allowZip64=True, compresslevel=COMPRESS_LEVEL)
        self.sheet = self.zf.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.sheet.write((XML_DECL + f'<worksheet xmlns="{MAIN}" xmlns:r="{REL}"><sheetData>').encode())
        self.next_row = layout.start_row
        self.n_rows = 0
        self.pending: list = []
        if layout.header:
            self.pending.append(self.render.header_row(self.next_row))
            self.next_row += 1

    def add_columns(self, columns: list) -> None:
        """Append rows given as one list per column (already in row order)."""
        n = len(columns[0]) if columns else 0
        if self.n_rows + n > self.max_rows:
            raise SheetFull(f"sheet {self.layout.sheet!r} would exceed {self.max_rows} data rows")
        self._flush()
        xml = self.render.rows_xml(columns, self.next_row, self.layout.index_offset + self.n_rows)
        self.sheet.write(xml.encode("utf-8"))
        self.next_row += n
        self.n_rows += n

    def _flush(self) -> None:
        if self.pending:
            self.sheet.write("".join(self.pending).encode("utf-8"))
            self.pending = []

    def close(self) -> None:
        self._flush()
        self.sheet.write(b"</sheetData></worksheet>")
        self.sheet.close()
        lay = self.layout
        self.zf.writestr("[Content_Types].xml", content_types_xml(["xl/worksheets/sheet1.xml"], lay.macro))
        self.zf.writestr("_rels/.rels", ROOT_RELS)
        self.zf.writestr("xl/workbook.xml", workbook_xml([lay.sheet]))
        self.zf.writestr("xl/_rels/workbook.xml.rels", workbook_rels_xml(1))
        self.zf.writestr("xl/styles.xml", styles_xml(lay.date_code, lay.datetime_code))
        self.zf.close()

"""Decoding of workbook packages into sheet rows.

This module runs inside Spark tasks.  It only moves cells out of the file:
every value leaves as text plus a one-letter cell kind, and all typing,
cleaning and casting happens afterwards in Spark expressions.

Cell kinds:

* ``s`` text (shared, inline, rich text or a cached formula string)
* ``n`` number, as the text stored in the file
* ``d`` number with a date format, ``t`` number with a time or date-time format;
  both leave as ISO text ``yyyy-MM-dd HH:mm:ss.SSS`` under the book's date
  system (rounded to the millisecond), or as the stored number when it is
  no real day (serial 60 of the 1900 system, negative serials)
* ``b`` boolean (``true`` / ``false``)
* ``e`` error code such as ``#DIV/0!``
* ``_`` blank

Sheet XML is parsed as a stream, so memory stays bounded by the shared
string table plus one batch of rows, whatever the sheet's row count.
"""

from __future__ import annotations

import datetime as _dt
import html
import io
import math
import posixpath
import re
import zipfile
from dataclasses import dataclass, field
from itertools import islice
from xml.parsers import expat

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_DOC_REL = "officeDocument"
CHUNK = 1 << 20
# Largest inflated size accepted for one part of a package (guards against zip bombs).
MAX_PART_BYTES = 1 << 31
# Compound-file signature: encrypted workbooks are stored in this container.
CFB_MAGIC = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"

# Built-in number format ids that show dates, and those that show a time of day.
DATE_FORMAT_IDS = set(range(14, 18)) | set(range(27, 37)) | set(range(50, 59))
TIME_FORMAT_IDS = set(range(18, 23)) | {45, 46, 47}

_CELL_REF = re.compile(r"([A-Za-z]{1,3})(\d*)")
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")


_BASE_1900_EARLY = _dt.datetime(1899, 12, 31)
_BASE_1900 = _dt.datetime(1899, 12, 30)
_BASE_1904 = _dt.datetime(1904, 1, 1)


def serial_text(text: str, date1904: bool) -> str:
    """ISO text of a date serial; serials that name no real day are returned unchanged.

    In the 1900 system serials below 60 count from 1899-12-31, 60 is the
    day 1900-02-29 that never existed, and later serials count from
    1899-12-30; in the 1904 system serial 0 is 1904-01-01.
    """
    try:
        s = float(text)
    except ValueError:
        return text
    if not math.isfinite(s) or s < 0 or (not date1904 and 60 <= s < 61):
        return text
    base = _BASE_1904 if date1904 else (_BASE_1900_EARLY if s < 60 else _BASE_1900)
    try:
        t = base + _dt.timedelta(milliseconds=math.floor(s * 86_400_000 + 0.5))
    except OverflowError:
        return text
    return (f"{t.year:04d}-{t.month:02d}-{t.day:02d} {t.hour:02d}:{t.minute:02d}:{t.second:02d}."
            f"{t.microsecond // 1000:03d}")


_ISO_CELL = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?(?:Z|[+-]\d{2}:?\d{2})?$")


def iso_cell(text: str) -> tuple:
    """(kind, value) of a cell stored as ISO 8601 text (``t="d"``): a date or a date-time."""
    m = _ISO_CELL.match(text.strip())
    if not m:
        return "s", text
    day, hh, mm, ss, frac = m.groups()
    if hh is None:
        return "d", f"{day} 00:00:00.000"
    ms = (frac or "0")[:3].ljust(3, "0")
    return "t", f"{day} {hh}:{mm}:{ss or '00'}.{ms}"


class WorkbookError(Exception):
    """A workbook that cannot be read as asked; the message names the file."""


@dataclass
class SheetSpec:
    """Which rows and columns of which sheet to decode, per file."""

    sheet: str | None = None
    first_row: int = 0
    last_row: int | None = None
    first_col: int = 0
    last_col: int | None = None
    skip_rows: int = 0
    header: bool = True
    ignore_after_header: int = 0
    n_rows: int | None = None
    skip_footer: int = 0
    mark_footer: bool = False
    keep_undefined_rows: bool = False
    max_data_rows: int | None = None
    header_only: bool = False
    expected_header: list | None = None
    on_bad_file: str = "fail"  # fail | quarantine
    password: str | None = None
    batch_rows: int = 4096
    max_part_bytes: int | None = None
    whole_files: bool = False


@dataclass
class Row:
    sheet_row: int
    row_kind: str  # h header, d data, x unreadable file
    kinds: str
    values: list = field(default_factory=list)


def column_index(letters: str) -> int:
    """0-based index of a column given by letters (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    """Letters of a 0-based column index (0 -> A)."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def unescape_text(text: str) -> str:
    """Undo the ``_xHHHH_`` escapes used for characters XML cannot hold."""
    if "_x" not in text:
        return text
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def format_kind(code: str) -> str | None:
    """Classify a number format code: 'd' for dates, 't' for times, None for numbers."""
    c = re.sub(r'"[^"]*"', "", code)
    c = re.sub(r"\\.", "", c)
    c = re.sub(r"_.|\*.", "", c)
    elapsed = bool(re.search(r"\[(h+|m+|s+)\]", c, flags=re.I))
    c = re.sub(r"\[[^\]]*\]", "", c)
    c = c.split(";")[0].lower()
    if "general" in c:
        c = c.replace("general", "")
    has_time = elapsed or "h" in c or "s" in c
    has_date = "y" in c or "d" in c or "m" in c
    if has_time:
        return "t"
    if has_date:
        return "d"
    return None


def _parser():
    p = expat.ParserCreate(namespace_separator=" ")

    def no_dtd(*_args):
        raise WorkbookError("document type declarations are not accepted")

    p.StartDoctypeDeclHandler = no_dtd
    p.EntityDeclHandler = no_dtd
    return p


def _local(name: str) -> str:
    return name.rsplit(" ", 1)[-1]


def _read_part(zf: zipfile.ZipFile, name: str, limit: int = MAX_PART_BYTES) -> bytes:
    info = zf.getinfo(name)
    if info.file_size > limit:
        raise WorkbookError(f"part {name} inflates to {info.file_size} bytes, above the limit of {limit}")
    return zf.read(name)


def check_part_size(zf: zipfile.ZipFile, part: str | None, limit: int | None) -> None:
    """Reject a part that inflates beyond the limit that the reader was given, before reading it."""
    if limit and part in zf.NameToInfo and zf.getinfo(part).file_size > limit:
        raise WorkbookError(f"part {part} inflates to {zf.getinfo(part).file_size} bytes, above the limit of {limit}")


def strings_part(zf: zipfile.ZipFile, info: WorkbookInfo) -> str | None:
    """The part that holds the workbook's shared strings."""
    named = [_find_part(zf, target) for rtype, target in info.rels.values() if rtype == "sharedStrings"]
    return next((p for p in reversed(named) if p), None) or _find_part(zf, "xl/sharedStrings.xml")


def _find_part(zf: zipfile.ZipFile, name: str) -> str | None:
    name = name.lstrip("/")
    if name in zf.NameToInfo:
        return name
    lower = name.lower()
    for n in zf.namelist():
        if n.lower() == lower:
            return n
    return None


def _relationships(zf: zipfile.ZipFile, part: str) -> dict:
    """Relationship id -> (type suffix, target part) for one part."""
    folder, base = posixpath.split(part)
    rels_name = _find_part(zf, posixpath.join(folder, "_rels", base + ".rels"))
    out = {}
    if rels_name is None:
        return out
    p = _parser()

    def start(name, attrs):
        if _local(name) == "Relationship":
            target = attrs.get("Target", "")
            if attrs.get("TargetMode") == "External":
                return
            if target.startswith("/"):
                resolved = target.lstrip("/")
            else:
                resolved = posixpath.normpath(posixpath.join(folder, target))
            out[attrs.get("Id")] = (attrs.get("Type", "").rsplit("/", 1)[-1], resolved)

    p.StartElementHandler = start
    p.Parse(_read_part(zf, rels_name), True)
    return out


@dataclass
class WorkbookInfo:
    part: str
    sheets: list  # (name, part, rel id)
    date1904: bool
    rels: dict


def workbook_info(zf: zipfile.ZipFile) -> WorkbookInfo:
    """Sheets in tab order with their parts, and the workbook's date system."""
    wb_part = None
    for _rid, (rtype, target) in _relationships(zf, "").items():
        if rtype == OFFICE_DOC_REL:
            wb_part = _find_part(zf, target)
    if wb_part is None:
        wb_part = _find_part(zf, "xl/workbook.xml")
    if wb_part is None:
        raise WorkbookError("no workbook part in the package")
    rels = _relationships(zf, wb_part)
    sheets = []
    flags = {"date1904": False}
    p = _parser()

    def start(name, attrs):
        local = _local(name)
        if local == "sheet":
            rid = None
            for k, v in attrs.items():
                if _local(k) == "id":
                    rid = v
            target = rels.get(rid, (None, None))[1]
            sheets.append((attrs.get("name"), _find_part(zf, target) if target else None, rid))
        elif local == "workbookPr":
            v = attrs.get("date1904", "0").lower()
            flags["date1904"] = v in ("1", "true")

    p.StartElementHandler = start
    p.Parse(_read_part(zf, wb_part), True)
    return WorkbookInfo(wb_part, sheets, flags["date1904"], rels)


def shared_strings(zf: zipfile.ZipFile, info: WorkbookInfo) -> list:
    part = strings_part(zf, info)
    if part is None:
        return []
    out: list = []
    state = {"depth_rph": 0, "in_t": False, "buf": None}
    p = _parser()

    def start(name, attrs):
        local = _local(name)
        if local == "si":
            state["buf"] = []
        elif local == "rPh":
            state["depth_rph"] += 1
        elif local == "t" and state["depth_rph"] == 0:
            state["in_t"] = True

    def end(name):
        local = _local(name)
        if local == "si":
            out.append(unescape_text("".join(state["buf"])))
            state["buf"] = None
        elif local == "rPh":
            state["depth_rph"] -= 1
        elif local == "t":
            state["in_t"] = False

    def chars(data):
        if state["in_t"] and state["buf"] is not None:
            state["buf"].append(data)

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    with zf.open(part) as fh:
        while True:
            chunk = fh.read(CHUNK)
            if not chunk:
                break
            p.Parse(chunk, False)
    p.Parse(b"", True)
    return out


def style_kinds(zf: zipfile.ZipFile, info: WorkbookInfo) -> list:
    """Date kind ('d', 't' or None) of each cell style index."""
    part = None
    for rtype, target in info.rels.values():
        if rtype == "styles":
            part = _find_part(zf, target)
    if part is None:
        part = _find_part(zf, "xl/styles.xml")
    if part is None:
        return []
    custom: dict = {}
    xf_ids: list = []
    state = {"in_xfs": False}
    p = _parser()

    def start(name, attrs):
        local = _local(name)
        if local == "numFmt":
            custom[int(attrs.get("numFmtId", "0"))] = attrs.get("formatCode", "")
        elif local == "cellXfs":
            state["in_xfs"] = True
        elif local == "xf" and state["in_xfs"]:
            xf_ids.append(int(attrs.get("numFmtId", "0")))

    def end(name):
        if _local(name) == "cellXfs":
            state["in_xfs"] = False

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.Parse(_read_part(zf, part), True)
    kinds = []
    for fid in xf_ids:
        if fid in custom:
            kinds.append(format_kind(custom[fid]))
        elif fid in DATE_FORMAT_IDS:
            kinds.append("d")
        elif fid in TIME_FORMAT_IDS:
            kinds.append("t")
        else:
            kinds.append(None)
    return kinds


def iter_sheet_cells(zf: zipfile.ZipFile, part: str, sst: list, styles: list,
                     first_col: int = 0, last_col: int | None = None, date1904: bool = False):
    """Yield (row index, {column index: (kind, text)}) for rows with a non-blank cell.

    Column indexes are relative to ``first_col``; cells outside the column
    bounds are dropped.  The sheet is parsed in chunks, so only finished rows
    are held in memory.
    """
    done: list = []
    st = {"row": -1, "col": -1, "cells": None, "t": None, "s": None, "buf": None,
          "in_v": False, "in_is_t": False, "rph": 0, "skip": False}
    p = _parser()
    n_styles = len(styles)

    def start(name, attrs):
        local = _local(name)
        if local == "c":
            ref = attrs.get("r")
            col = None
            if ref:
                m = _CELL_REF.match(ref)
                if m:
                    col = column_index(m.group(1))
            st["col"] = st["col"] + 1 if col is None else col
            st["t"] = attrs.get("t", "n")
            s = attrs.get("s")
            st["s"] = int(s) if s else 0
            st["buf"] = []
            c = st["col"]
            st["skip"] = c < first_col or (last_col is not None and c > last_col)
        elif local == "v":
            st["in_v"] = True
        elif local == "t" and st["buf"] is not None and st["t"] == "inlineStr" and st["rph"] == 0:
            st["in_is_t"] = True
        elif local == "rPh":
            st["rph"] += 1
        elif local == "row":
            r = attrs.get("r")
            st["row"] = int(r) - 1 if r else st["row"] + 1
            st["col"] = -1
            st["cells"] = {}

    def end(name):
        local = _local(name)
        if local == "v":
            st["in_v"] = False
        elif local == "t":
            st["in_is_t"] = False
        elif local == "rPh":
            st["rph"] -= 1
        elif local == "c":
            buf = st["buf"]
            st["buf"] = None
            if st["skip"] or not buf:
                return
            text = "".join(buf)
            t = st["t"]
            if t == "s":
                try:
                    value = sst[int(text)]
                except (ValueError, IndexError):
                    raise WorkbookError(f"shared string {text!r} out of range") from None
                kind = "s"
            elif t in ("inlineStr", "str"):
                value, kind = unescape_text(text), "s"
            elif t == "b":
                value, kind = ("true" if text.strip() in ("1", "true") else "false"), "b"
            elif t == "e":
                value, kind = text, "e"
            elif t == "d":
                kind, value = iso_cell(text)
            else:
                value = text.strip()
                si = st["s"]
                kind = (styles[si] if si < n_styles else None) or "n"
                if kind != "n":
                    value = serial_text(value, date1904)
            if value == "" and kind == "s":
                return
            st["cells"][st["col"] - first_col] = (kind, value)
        elif local == "row":
            if st["cells"]:
                done.append((st["row"], st["cells"]))
            st["cells"] = None

    def chars(data):
        if st["buf"] is not None and (st["in_v"] or st["in_is_t"]):
            st["buf"].append(data)

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    with zf.open(part) as fh:
        while True:
            chunk = fh.read(CHUNK)
            if not chunk:
                break
            p.Parse(chunk, False)
            if done:
                yield from done
                done.clear()
    p.Parse(b"", True)
    yield from done


_ROW = re.compile(rb"<(?:\w+:)?row\b([^>]*?)(?:/>|>(.*?)</(?:\w+:)?row>)", re.S)
_CELL = re.compile(rb"<(?:\w+:)?c\b([^>]*?)(?:/>|>(.*?)</(?:\w+:)?c>)", re.S)
_ATTR_R = re.compile(rb'\br="([A-Za-z]{1,3})?(\d*)"')
_ATTR_T = re.compile(rb'\bt="(\w+)"')
_ATTR_S = re.compile(rb'\bs="(\d+)"')
_VALUE = re.compile(rb"<(?:\w+:)?v(?:\s[^>]*)?>(.*?)</(?:\w+:)?v>", re.S)
_TEXT = re.compile(rb"<(?:\w+:)?t(?:\s[^>]*)?>(.*?)</(?:\w+:)?t>", re.S)
_PHONETIC = re.compile(rb"<(?:\w+:)?rPh\b.*?</(?:\w+:)?rPh>", re.S)
_UNUSUAL = re.compile(rb"<!\[CDATA\[|<!--|<!DOCTYPE|<\?")
_ROW_END = re.compile(rb"</(?:\w+:)?row>|<(?:\w+:)?row\b[^>]*/>")


def _xml_text(raw: bytes) -> str:
    text = raw.decode("utf-8")
    if "\r" in text:  # XML reads every line end as one line feed
        text = text.replace("\r\n", "\n").replace("\r", "\n")
    if "&" in text:
        text = html.unescape(text)
    return text


class _Unusual(Exception):
    """The sheet holds a construct that the regular expressions do not cover."""


def sheet_cells(zf: zipfile.ZipFile, part: str, sst: list, styles: list, first_col: int = 0,
                last_col: int | None = None, date1904: bool = False):
    """Like ``iter_sheet_cells``, scanning the sheet with regular expressions as far as they go.

    The sheet is inflated chunk by chunk as its rows are asked for, so a read
    of the first rows stops early.  From the first chunk on that holds comments,
    CDATA, processing instructions, DTDs, attributes in single quotes or another
    encoding, the XML parser takes over.
    """
    done = 0
    try:
        for row in _fast_rows(zf, part, sst, styles, first_col, last_col, date1904):
            yield row
            done += 1
    except _Unusual:
        yield from islice(iter_sheet_cells(zf, part, sst, styles, first_col, last_col, date1904), done, None)


def _without_declaration(chunk: bytes) -> bytes:
    """The first chunk of a sheet without its XML declaration, if that names no encoding but UTF-8."""
    end = chunk.find(b"?>") + 2 if chunk.startswith(b"<?xml") else 0
    declaration = chunk[:end].lower()
    if b"encoding" in declaration and b"utf-8" not in declaration:
        raise _Unusual
    return chunk[end:]


# One whole cell with the usual attribute layout: reference, style, type, then a
# value, an inline string or nothing (formulas before the value are skipped).
_CELL_TUPLE = re.compile(
    rb'<c r="([A-Z]{1,3})([0-9]+)"(?: s="([0-9]+)")?(?: t="([a-zA-Z]+)")?(?: s="([0-9]+)")?\s*'
    rb'(?:/>|>(?:<f\b[^>]*?(?:/>|>[^<]*</f>))?(?:<v>([^<]*)</v>|<is>(.*?)</is>)?</c>)', re.S)
_SIMPLE_T = re.compile(rb'<t(?: xml:space="preserve")?>([^<]*)</t>')


def _fast_rows(zf, part, sst, styles, first_col, last_col, date1904):
    pending = b""
    state = {"row": -1}
    first = True
    with zf.open(part) as fh:
        while True:
            chunk = fh.read(CHUNK)
            data = pending + (_without_declaration(chunk) if first else chunk)
            first = False
            if chunk:
                cut = _last_row_end(data)
                if cut is None:
                    pending = data
                    continue
                pending = data[cut:]
                data = data[:cut]
            else:
                pending = b""
            if b"row" in data and (b"='" in data or _UNUSUAL.search(data)):
                raise _Unusual
            cells = _CELL_TUPLE.findall(data)
            if cells and len(cells) == data.count(b"<c ") and b"<c>" not in data:
                yield from _tuple_rows(cells, sst, styles, first_col, last_col, date1904, state)
            else:
                yield from _generic_rows(data, sst, styles, first_col, last_col, date1904, state)
            if not chunk:
                break


def _last_row_end(data: bytes):
    """Offset just after the last closing row tag (``</row>`` or ``</x:row>``), or None."""
    i = len(data)
    while True:
        i = data.rfind(b"row>", 0, i)
        if i <= 0:
            return None
        if data[i - 1] in b"/:":
            return i + 4
        i -= 1


def _tuple_rows(cells, sst, styles, first_col, last_col, date1904, state):
    """Rows from (column letters, row number, style, type, style, value, inline) tuples."""
    n_styles = len(styles)
    letters_cache: dict = {}
    style_cache: dict = {}
    dates: dict = {}
    current = None
    row: dict = {}
    for letters, rownum, s1, t, s2, v, inline in cells:
        if rownum != current:
            if row:
                yield state["row"], row
                row = {}
            current = rownum
            state["row"] = int(rownum) - 1
        col = letters_cache.get(letters)
        if col is None:
            col = letters_cache[letters] = column_index(letters.decode())
        if col < first_col or (last_col is not None and col > last_col):
            continue
        key = col - first_col
        if not t or t == b"n":
            if not v:
                continue
            si = s1 or s2
            kind = style_cache.get(si)
            if kind is None:
                idx = int(si) if si else 0
                kind = style_cache[si] = (styles[idx] if idx < n_styles else None) or "n"
            if kind == "n":
                row[key] = ("n", v.decode().strip())
            else:
                iso = dates.get(v)
                if iso is None:
                    if len(dates) > 100_000:
                        dates.clear()
                    iso = dates[v] = serial_text(v.decode().strip(), date1904)
                row[key] = (kind, iso)
        elif t == b"s":
            if not v:
                continue
            try:
                value = sst[int(v)]
            except (ValueError, IndexError):
                raise WorkbookError(f"shared string {v.decode()!r} out of range") from None
            if value:
                row[key] = ("s", value)
        elif t == b"inlineStr":
            if not inline:
                continue
            m = _SIMPLE_T.fullmatch(inline)
            if m:
                value = _xml_text(m.group(1))
            else:
                body = _PHONETIC.sub(b"", inline) if b"rPh" in inline else inline
                value = "".join(_xml_text(x) for x in _TEXT.findall(body))
            value = unescape_text(value)
            if value:
                row[key] = ("s", value)
        elif not v:
            continue
        elif t == b"str":
            value = unescape_text(_xml_text(v))
            if value:
                row[key] = ("s", value)
        elif t == b"b":
            row[key] = ("b", "true" if v.strip() in (b"1", b"true") else "false")
        elif t == b"e":
            row[key] = ("e", _xml_text(v))
        elif t == b"d":
            row[key] = iso_cell(_xml_text(v))
        else:
            row[key] = ("s", _xml_text(v))
    if row:
        yield state["row"], row


def _generic_rows(data, sst, styles, first_col, last_col, date1904, state):
    n_styles = len(styles)
    for row in _ROW.finditer(data):
        attrs, body = row.group(1), row.group(2)
        m = _ATTR_R.search(attrs)
        state["row"] = int(m.group(2)) - 1 if m and m.group(2) else state["row"] + 1
        if not body:
            continue
        cells = {}
        col = -1
        for cm in _CELL.finditer(body):
            cattrs, inner = cm.group(1), cm.group(2)
            rm = _ATTR_R.search(cattrs)
            col = column_index(rm.group(1).decode()) if rm and rm.group(1) else col + 1
            if not inner or col < first_col or (last_col is not None and col > last_col):
                continue
            tm = _ATTR_T.search(cattrs)
            t = tm.group(1) if tm else b"n"
            if t == b"inlineStr":
                body_is = _PHONETIC.sub(b"", inner) if b"rPh" in inner else inner
                value = unescape_text("".join(_xml_text(x) for x in _TEXT.findall(body_is)))
                if value == "":
                    continue
                cells[col - first_col] = ("s", value)
                continue
            vm = _VALUE.search(inner)
            if vm is None or not vm.group(1):
                continue
            text = _xml_text(vm.group(1))
            if t == b"s":
                try:
                    value = sst[int(text)]
                except (ValueError, IndexError):
                    raise WorkbookError(f"shared string {text!r} out of range") from None
                if value == "":
                    continue
                cells[col - first_col] = ("s", value)
            elif t == b"str":
                value = unescape_text(text)
                if value:
                    cells[col - first_col] = ("s", value)
            elif t == b"b":
                cells[col - first_col] = ("b", "true" if text.strip() in ("1", "true") else "false")
            elif t == b"e":
                cells[col - first_col] = ("e", text)
            elif t == b"d":
                if text:
                    cells[col - first_col] = iso_cell(text)
            else:
                sm = _ATTR_S.search(cattrs)
                si = int(sm.group(1)) if sm else 0
                kind = (styles[si] if si < n_styles else None) or "n"
                value = text.strip()
                if kind != "n":
                    value = serial_text(value, date1904)
                cells[col - first_col] = (kind, value)
        if cells:
            yield state["row"], cells


def _assemble(cells: dict) -> tuple:
    width = max(cells) + 1
    kinds = ["_"] * width
    values = [None] * width
    for c, (k, v) in cells.items():
        kinds[c] = k
        values[c] = v
    return "".join(kinds), values


def open_package(data, password: str | None = None) -> zipfile.ZipFile:
    """Open workbook bytes, or a seekable binary file, as a ZIP package, decrypting protected workbooks."""
    if not isinstance(data, (bytes, bytearray)):
        head = data.read(8)
        data.seek(0)
        if head != CFB_MAGIC:
            try:
                return zipfile.ZipFile(data)
            except zipfile.BadZipFile as exc:
                raise WorkbookError(f"not a workbook package ({exc})") from None
        data = data.read()
    if data[:8] == CFB_MAGIC:
        if password is None:
            raise WorkbookError("the workbook is encrypted and no password was given")
        from gridloom.sources.protection import decrypt_package

        data = decrypt_package(data, password)
    elif password is not None and data[:2] == b"PK":
        pass
    try:
        return zipfile.ZipFile(io.BytesIO(data))
    except zipfile.BadZipFile as exc:
        raise WorkbookError(f"not a workbook package ({exc})") from None


def choose_sheet(info: WorkbookInfo, sheet: str | None):
    if not info.sheets:
        raise WorkbookError("the workbook has no sheets")
    if sheet is None:
        name, part, _ = info.sheets[0]
    else:
        for name, part, _ in info.sheets:
            if name == sheet:
                break
        else:
            raise WorkbookError(f"no sheet named {sheet!r}")
    if part is None:
        raise WorkbookError(f"sheet {name!r} has no worksheet part")
    return name, part


def decode_workbook(data, spec: SheetSpec):
    """Decode one workbook (bytes or a seekable binary file) into (date1904, iterator of Row) under ``spec``."""
    zf = open_package(data, spec.password)
    info = workbook_info(zf)
    _, part = choose_sheet(info, spec.sheet)
    # Sheets and strings are read as streams, so they need no limit of their own.
    for name in (part, strings_part(zf, info)):
        check_part_size(zf, name, spec.max_part_bytes)
    sst = shared_strings(zf, info)
    styles = style_kinds(zf, info)
    cells = sheet_cells(zf, part, sst, styles, spec.first_col, spec.last_col, info.date1904)
    return info.date1904, _select_rows(cells, spec)


def decode_whole_workbook(data, spec: SheetSpec):
    """Like ``decode_workbook``, but a workbook that breaks off anywhere fails before its first row is given out.

    Rows are held back until the last one has been read.  A sheet of more than
    four batches is read to its end first and then again, so memory stays bounded.
    """
    date1904, rows = decode_workbook(data, spec)
    held = list(islice(rows, 4 * spec.batch_rows))
    if next(rows, None) is None:
        return date1904, iter(held)
    for _ in rows:
        pass
    if not isinstance(data, (bytes, bytearray)):
        data.seek(0)
    return decode_workbook(data, spec)


def _header_texts(values: list) -> list:
    out = list(values)
    while out and out[-1] is None:
        out.pop()
    return out


def _select_rows(cells, spec: SheetSpec):
    start = spec.first_row + spec.skip_rows
    header_idx = None
    data_start = None if spec.header else start
    next_row = None
    footer: list = []
    emitted = 0
    for r, row_cells in cells:
        if r < start:
            continue
        if spec.last_row is not None and r > spec.last_row:
            break
        kinds, values = _assemble(row_cells)
        if spec.header and header_idx is None:
            header_idx = r
            if spec.expected_header is not None and _header_texts(values) != spec.expected_header:
                raise WorkbookError(
                    f"header {_header_texts(values)} differs from the expected {spec.expected_header}")
            yield Row(r, "h", kinds, values)
            if spec.header_only:
                return
            data_start = r + 1 + spec.ignore_after_header
            continue
        if r < data_start:
            continue
        if spec.n_rows is not None and r >= data_start + spec.n_rows:
            break
        if spec.keep_undefined_rows:
            gap_from = data_start if next_row is None else next_row
            for missing in range(gap_from, r):
                footer.append(Row(missing, "d", "", []))
        next_row = r + 1
        footer.append(Row(r, "d", kinds, values))
        while len(footer) > spec.skip_footer:
            yield footer.pop(0)
            emitted += 1
            if spec.max_data_rows is not None and emitted >= spec.max_data_rows:
                return
    if spec.mark_footer:
        for row in footer:
            row.row_kind = "f"
            yield row

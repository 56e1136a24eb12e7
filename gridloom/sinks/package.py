"""Rewriting single sheets of existing workbook packages, inside Spark tasks.

Only the parts that must change are rewritten: the updated sheets, the
workbook's sheet list, its relationships and content types when a sheet is
added, the styles when a date style has to be appended, and the calculation
chain, which is dropped when a sheet is replaced.  Every other part is copied
unchanged, so untouched sheets keep their exact content.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from dataclasses import dataclass
from xml.parsers import expat

from gridloom.sinks.encoder import (
    SHIFT_1904,
    MAIN, REL, XML_DECL, CellRenderer, Layout, content_types_xml, escape_attr, styles_xml,
    workbook_xml,
)
from gridloom.sources.cells import WorkbookError, open_package, workbook_info

WS_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"


@dataclass
class SheetUpdate:
    name: str
    rows: list  # row values in the layout's column order, already sorted
    n_rows: int = 0
    sheet_existed: bool = False
    first_row: int = 0


def last_used_row(xml: bytes) -> int:
    """0-based index of the last row that has a cell (-1 for an empty sheet)."""
    state = {"row": -1, "last": -1, "has": False}
    p = expat.ParserCreate(namespace_separator=" ")

    def start(name, attrs):
        local = name.rsplit(" ", 1)[-1]
        if local == "row":
            r = attrs.get("r")
            state["row"] = int(r) - 1 if r else state["row"] + 1
            state["has"] = False
        elif local == "c" and not state["has"]:
            state["has"] = True
            state["last"] = max(state["last"], state["row"])

    p.StartElementHandler = start
    p.Parse(xml, True)
    return state["last"]


def _sheet_xml(rows_xml: str) -> bytes:
    return (XML_DECL + f'<worksheet xmlns="{MAIN}" xmlns:r="{REL}"><sheetData>{rows_xml}</sheetData></worksheet>'
            ).encode("utf-8")


def _rows_xml(render: CellRenderer, rows: list, first: int, header: bool, index_start: int = 0) -> str:
    out = render.header_row(first) if header else ""
    if rows:
        columns = [list(c) for c in zip(*rows)]
        out += render.rows_xml(columns, first + (1 if header else 0), index_start)
    return out


def _insert_rows(xml: bytes, rows_xml: str) -> bytes:
    data = rows_xml.encode("utf-8")
    m = re.search(rb"<(\w+:)?sheetData\s*/>", xml)
    if m:
        prefix = (m.group(1) or b"").decode()
        if prefix:
            data = data.replace(b"<row", f"<{prefix}row".encode()).replace(b"</row>", f"</{prefix}row>".encode())
            data = data.replace(b"<c ", f"<{prefix}c ".encode()).replace(b"</c>", f"</{prefix}c>".encode())
        return xml[:m.start()] + f"<{prefix}sheetData>".encode() + data + f"</{prefix}sheetData>".encode() + xml[m.end():]
    end = xml.rfind(b"sheetData>")
    close = xml.rfind(b"</", 0, end)
    if close < 0:
        raise WorkbookError("sheet has no sheetData element")
    prefix = xml[close + 2:end].decode()
    if prefix:
        raise WorkbookError("sheets with prefixed elements cannot be appended to")
    return xml[:close] + data + xml[close:]


def _append_date_styles(styles: bytes) -> tuple:
    """Styles with a date and a date-time cell style appended; (new xml, date index, date-time index)."""
    m = re.search(rb"<cellXfs([^>]*)>(.*?)</cellXfs>", styles, flags=re.S)
    if not m:
        raise WorkbookError("styles part has no cell formats")
    count = len(re.findall(rb"<xf\b", m.group(2)))
    added = (b'<xf numFmtId="14" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
             b'<xf numFmtId="22" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>')
    attrs = re.sub(rb'count="\d+"', f'count="{count + 2}"'.encode(), m.group(1))
    new = styles[:m.start()] + b"<cellXfs" + attrs + b">" + m.group(2) + added + b"</cellXfs>" + styles[m.end():]
    return new, count, count + 1


def _add_sheet_to_workbook(wb: bytes, name: str, sheet_id: int, rid: str) -> bytes:
    entry = f'<sheet name="{escape_attr(name)}" sheetId="{sheet_id}" r:id="{rid}"/>'.encode()
    if b"xmlns:r=" not in wb:
        entry = entry.replace(b'r:id=', f'xmlns:r="{REL}" r:id='.encode())
    m = re.search(rb"<(\w+:)?sheets\s*/>", wb)
    if m:
        return wb[:m.start()] + b"<sheets>" + entry + b"</sheets>" + wb[m.end():]
    i = wb.rfind(b"</sheets>")
    if i < 0:
        i = re.search(rb"</\w+:sheets>", wb).start()
    return wb[:i] + entry + wb[i:]


def _add_relationship(rels: bytes, rid: str, rtype: str, target: str) -> bytes:
    entry = f'<Relationship Id="{rid}" Type="{REL}/{rtype}" Target="{target}"/>'.encode()
    i = rels.rfind(b"</Relationships>")
    return rels[:i] + entry + rels[i:]


def _remove_relationship_type(rels: bytes, rtype: str) -> bytes:
    return re.sub(rb"<Relationship\b[^>]*Type=\"[^\"]*/" + rtype.encode() + rb"\"[^>]*/>", b"", rels)


def _add_override(ct: bytes, part: str, ctype: str) -> bytes:
    entry = f'<Override PartName="/{part}" ContentType="{ctype}"/>'.encode()
    i = ct.rfind(b"</Types>")
    return ct[:i] + entry + ct[i:]


def _remove_override(ct: bytes, part: str) -> bytes:
    return re.sub(rb"<Override\b[^>]*PartName=\"/" + re.escape(part.encode()) + rb"\"[^>]*/>", b"", ct)


def new_workbook(updates: list, layout: Layout, macro: bool = False) -> tuple:
    """A new workbook holding the given sheets, each with a header row; (bytes, tab names)."""
    render = CellRenderer(layout)
    out = io.BytesIO()
    names = [u.name for u in updates]
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        parts = []
        for i, u in enumerate(updates):
            part = f"xl/worksheets/sheet{i + 1}.xml"
            parts.append(part)
            zf.writestr(part, _sheet_xml(_rows_xml(render, u.rows, layout.start_row, True)))
            u.n_rows, u.sheet_existed, u.first_row = len(u.rows), False, layout.start_row + 1
        zf.writestr("[Content_Types].xml", content_types_xml(parts, macro))
        zf.writestr("_rels/.rels", XML_DECL + '<Relationships xmlns="http://schemas.openxmlformats.org/'
                    'package/2006/relationships"><Relationship Id="rId1" Type="' + REL + '/officeDocument" '
                    'Target="xl/workbook.xml"/></Relationships>')
        zf.writestr("xl/workbook.xml", workbook_xml(names))
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(names)))
        rels += f'<Relationship Id="rId{len(names) + 1}" Type="{REL}/styles" Target="styles.xml"/>'
        zf.writestr("xl/_rels/workbook.xml.rels",
                    XML_DECL + f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    f'relationships">{rels}</Relationships>')
        zf.writestr("xl/styles.xml", styles_xml(layout.date_code, layout.datetime_code))
    return out.getvalue(), names


def update_workbook(data: bytes, updates: list, layout: Layout, mode: str) -> tuple:
    """Apply sheet updates to workbook bytes; returns (new bytes, tab names in order).

    ``mode`` ``append`` adds rows below each sheet's last used row (no header);
    ``overwrite`` replaces each sheet's content with a header and the rows.
    Missing sheets are added after the existing tabs, with a header.
    """
    zin = open_package(data)
    info = workbook_info(zin)
    names = [n for n, _, _ in info.sheets]
    parts = {n: p for n, p, _ in info.sheets}
    rels_part = posixpath.join(posixpath.dirname(info.part), "_rels", posixpath.basename(info.part) + ".rels")
    changed: dict = {}

    def read(name):
        return changed[name] if name in changed else zin.read(name)

    styles_part = None
    for rtype, target in info.rels.values():
        if rtype == "styles":
            styles_part = target
    date_idx = dt_idx = None

    def ensure_styles():
        nonlocal date_idx, dt_idx
        if date_idx is None:
            if styles_part and styles_part in zin.NameToInfo:
                new, date_idx, dt_idx = _append_date_styles(read(styles_part))
                changed[styles_part] = new
            else:
                raise WorkbookError("workbook has no styles part for date cells")
        return date_idx, dt_idx

    def renderer(start_col_layout: Layout) -> CellRenderer:
        if any(k in ("date", "timestamp") for k in start_col_layout.kinds):
            d, t = ensure_styles()
        else:
            d, t = 1, 2
        r = CellRenderer(start_col_layout)
        r.date_style, r.datetime_style = d, t
        r.serial_shift = SHIFT_1904 if info.date1904 else 0
        return r

    removed: set = set()
    existing_ids = [int(x) for x in re.findall(rb'sheetId="(\d+)"', read(info.part))] or [0]
    next_sheet_id = max(existing_ids) + 1
    used_rids = set(info.rels)
    n_part = len(zin.namelist()) + 1
    for u in updates:
        render = renderer(layout)
        if u.name in parts and parts[u.name]:
            part = parts[u.name]
            u.sheet_existed = True
            if mode == "append":
                last = last_used_row(read(part))
                u.first_row = last + 1
                # With an index, appended rows continue it: a header sits at start_row.
                index_start = max(0, last - layout.start_row) if layout.index else 0
                changed[part] = _insert_rows(read(part), _rows_xml(render, u.rows, last + 1, False, index_start))
            else:
                u.first_row = layout.start_row + 1
                changed[part] = _sheet_xml(_rows_xml(render, u.rows, layout.start_row, True))
                removed.add("calcChain")
            u.n_rows = len(u.rows)
            continue
        while f"xl/worksheets/sheet{n_part}.xml" in zin.NameToInfo:
            n_part += 1
        part = f"xl/worksheets/sheet{n_part}.xml"
        n_part += 1
        rid = "rId1"
        k = 1
        while rid in used_rids:
            k += 1
            rid = f"rId{k}"
        used_rids.add(rid)
        changed[part] = _sheet_xml(_rows_xml(render, u.rows, layout.start_row, True))
        changed[info.part] = _add_sheet_to_workbook(read(info.part), u.name, next_sheet_id, rid)
        next_sheet_id += 1
        target = posixpath.relpath(part, posixpath.dirname(info.part))
        changed[rels_part] = _add_relationship(read(rels_part), rid, "worksheet", target)
        changed["[Content_Types].xml"] = _add_override(read("[Content_Types].xml"), part, WS_TYPE)
        names.append(u.name)
        parts[u.name] = part
        u.sheet_existed, u.n_rows, u.first_row = False, len(u.rows), layout.start_row + 1
    drop_parts: set = set()
    if "calcChain" in removed:
        chains = {target for rtype, target in info.rels.values() if rtype == "calcChain"}
        chains |= {n for n in zin.namelist() if posixpath.basename(n).lower() == "calcchain.xml"}
        for target in chains:
            drop_parts.add(target)
            changed["[Content_Types].xml"] = _remove_override(read("[Content_Types].xml"), target)
        if chains and rels_part in zin.NameToInfo:
            changed[rels_part] = _remove_relationship_type(read(rels_part), "calcChain")
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zout:
        for item in zin.infolist():
            if item.filename in drop_parts:
                continue
            body = changed.pop(item.filename, None)
            zout.writestr(item, body if body is not None else zin.read(item.filename))
        for name, body in changed.items():
            zout.writestr(name, body)
    return out.getvalue(), names

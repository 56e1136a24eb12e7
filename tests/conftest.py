"""Shared fixtures: one local Spark session and builders of small workbooks from literal XML."""

from __future__ import annotations

import io
import os
import sys
import tempfile
import zipfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


@pytest.fixture(scope="session")
def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from gridloom.session import get_session

    session = get_session("local[4]", app="gridloom-tests", shuffle_partitions=8,
                          extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="gridloom-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def make_workbook(sheets: dict, shared: list | None = None, date1904: bool = False, order: list | None = None,
                  styles: str | None = None, parts: dict | None = None) -> bytes:
    """A workbook package from literal sheet XML bodies (the content of ``sheetData``).

    ``sheets`` maps sheet names to (part name, rows XML); ``order`` gives the
    tab order when it differs from the dict order.
    """
    names = order or list(sheets)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/{sheets[n][0]}" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for n in names)
        zf.writestr("[Content_Types].xml",
                    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                    '<Default Extension="xml" ContentType="application/xml"/>'
                    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-'
                    f'officedocument.spreadsheetml.sheet.main+xml"/>{overrides}</Types>')
        zf.writestr("_rels/.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId1" Type="{REL}/officeDocument" Target="xl/workbook.xml"/>'
                    '</Relationships>')
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        tabs = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{tabs}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/{sheets[n][0]}"/>'
                       for i, n in enumerate(names))
        k = len(names)
        rels += f'<Relationship Id="rId{k + 1}" Type="{REL}/styles" Target="styles.xml"/>'
        if shared is not None:
            rels += f'<Relationship Id="rId{k + 2}" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
            sis = "".join(s if s.startswith("<si>") else f"<si><t>{s}</t></si>" for s in shared)
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sis}</sst>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                    '</Relationships>')
        zf.writestr("xl/styles.xml", styles or (
            f'<styleSheet xmlns="{MAIN}"><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/>'
            '<xf numFmtId="22"/></cellXfs></styleSheet>'))
        for n in names:
            part, body = sheets[n]
            zf.writestr(f"xl/worksheets/{part}",
                        f'<worksheet xmlns="{MAIN}"><dimension ref="A1"/><sheetData>{body}</sheetData></worksheet>')
        for name, body in (parts or {}).items():
            zf.writestr(name, body)
    return out.getvalue()


def files_frame(spark, books: dict):
    """A files frame (path, modification_time, length, content) of in-memory workbooks."""
    import datetime as dt

    rows = [(p, dt.datetime(2024, 1, 1), len(b), bytearray(b)) for p, b in books.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")

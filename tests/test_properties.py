"""Property and differential tests of the cell codec and naming rules."""

from __future__ import annotations

import datetime as dt
import io
import math

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.options import DEFAULT_NA_TOKENS, parse_address
from gridloom.sinks.encoder import Layout, WorkbookWriter
from gridloom.sources.cells import SheetSpec, column_index, column_letters, decode_workbook
from gridloom.sources.workbooks import pandas_names

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=40)
floats = st.floats(allow_nan=True, allow_infinity=True, width=64)
ints = st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)
dates = st.dates(min_value=dt.date(1900, 3, 1), max_value=dt.date(9999, 12, 31))
rows = st.lists(st.tuples(st.one_of(st.none(), text), st.one_of(st.none(), floats), st.one_of(st.none(), ints),
                          st.one_of(st.none(), dates), st.one_of(st.none(), st.booleans())),
                min_size=1, max_size=30)


def expected_text(kind, v):
    if v is None:
        return None
    if kind == "str":
        return v if v != "" else None
    if kind == "float":
        if math.isnan(v):
            return None
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if kind == "int":
        return str(v) if abs(v) > 2 ** 53 else v
    if kind == "date":
        return f"{v.isoformat()} 00:00:00.000"
    return "true" if v else "false"


@settings(max_examples=60, deadline=None)
@given(rows)
def test_encoder_decoder_round_trip(data):
    kinds = ["str", "float", "int", "date", "bool"]
    layout = Layout(names=["t", "f", "i", "d", "b"], kinds=kinds)
    out = io.BytesIO()
    w = WorkbookWriter(out, layout, 1_000_000)
    w.add_columns([list(c) for c in zip(*data)])
    w.close()
    _, decoded = decode_workbook(out.getvalue(), SheetSpec())
    got = {r.sheet_row: dict(zip(range(len(r.values)), zip(r.kinds, r.values))) for r in decoded if r.row_kind == "d"}
    for i, row in enumerate(data, start=1):
        cells = got.get(i, {})
        for c, (kind, v) in enumerate(zip(kinds, row)):
            want = expected_text(kind, v)
            have = cells.get(c, ("_", None))
            if want is None:
                assert have[1] is None
            elif isinstance(want, float):
                assert have[0] == "n" and float(have[1]) == want
            elif isinstance(want, int):
                assert have[0] == "n" and int(have[1]) == want
            else:
                assert have[1] == want


@given(st.integers(min_value=0, max_value=16383))
def test_column_letters_are_a_bijection(i):
    assert column_index(column_letters(i)) == i


@given(st.integers(min_value=0, max_value=16383), st.integers(min_value=0, max_value=1_048_575),
       st.sampled_from(["", "Sheet1!", "'My Sheet'!", "'It''s'!"]))
def test_addresses(col, row, sheet):
    cr = parse_address(f"{sheet}{column_letters(col)}{row + 1}")
    assert (cr.first_col, cr.first_row) == (col, row)
    assert cr.sheet == ({"": None, "Sheet1!": "Sheet1", "'My Sheet'!": "My Sheet", "'It''s'!": "It's"}[sheet])


def test_default_missing_tokens_match_pandas():
    from pandas._libs.parsers import STR_NA_VALUES

    assert set(DEFAULT_NA_TOKENS) == set(STR_NA_VALUES)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "a.1", "c"])), min_size=2, max_size=8))
def test_duplicate_header_names_follow_pandas(header):
    csv_header = ",".join("" if h is None else h for h in header)
    frame = pd.read_csv(io.StringIO(csv_header + "\n" + ",".join("1" for _ in header)), skip_blank_lines=False,
                        engine="python")
    assert pandas_names(header, len(header)) == list(frame.columns)

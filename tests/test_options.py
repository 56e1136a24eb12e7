"""Option validation happens on the driver before any job, with clear messages."""

from __future__ import annotations

import pytest

from gridloom.options import OptionError, parse_address, parse_column_letters, read_options, write_options


@pytest.mark.parametrize("options, message", [
    ({"skipFooter": 2, "nRows": 10}, "skipFooter cannot be combined with nRows"),
    ({"sheetNmae": "Claims"}, "unknown read option"),
    ({"skipRows": "abc"}, "whole number"),
    ({"nRows": -1}, "at least 0"),
    ({"parseMode": "LENIENT"}, "parseMode"),
    ({"dataAddress": "B3:A1"}, "empty range"),
    ({"dataAddress": "not a cell"}, "not a cell"),
    ({"charForDecimal": ",,"}, "single character"),
    ({"samplingRatio": "1.5"}, "samplingRatio"),
    ({"preset": "odbc"}, "preset"),
    ({"pandasExcelDataAddress": "C:A"}, "backwards"),
])
def test_bad_read_options(options, message):
    with pytest.raises(OptionError, match=message):
        read_options(options)


@pytest.mark.parametrize("options, message", [
    ({"createSingleOutputFile": True, "mode": "append"}, "append"),
    ({"mode": "upsert"}, "mode"),
    ({"fileExtension": "xls"}, "fileExtension"),
    ({"sheetName": "a/b"}, "sheetName"),
    ({"floatFormat": "%q"}, "floatFormat"),
    ({"startRow": 1048576}, "outside the sheet"),
    ({"pandasWriteMode": "merge"}, "pandasWriteMode"),
])
def test_bad_write_options(options, message):
    with pytest.raises(OptionError, match=message):
        write_options(options)


def test_good_options_resolve_presets_and_addresses():
    o = read_options({"preset": "pandas", "naValues": ["k.A."], "sheetName": "0"})
    assert o.sheet == "0" and "k.A." in o.null_tokens and "NaN" in o.null_tokens
    assert o.infer_schema and o.parse_mode == "FAILFAST" and o.use_null_for_error_cells
    c = read_options({"dataAddress": "'Detail'!B3:D40"}).cells
    assert (c.sheet, c.first_row, c.first_col, c.last_row, c.last_col) == ("Detail", 2, 1, 39, 3)
    assert parse_column_letters("A,C,E:F") == [0, 2, 4, 5]
    w = write_options({"dataAddress": "Updates!C5", "indexLable": "idx", "header": "false"})
    assert (w.sheet, w.start_row, w.start_col, w.index_label, w.header) == ("Updates", 4, 2, "idx", False)
    assert w.max_rows_per_file == 1_048_576 - 4
    assert parse_address("$A$1").first_col == 0

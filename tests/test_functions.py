"""Column conversion functions on small DataFrames, including odd values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from gridloom.functions import cells as fc


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_trim_whitespace_keeps_inner_space(spark):
    c = F.col("v")
    assert one(spark, fc.trim_whitespace(c), " \t a  b \r\n") == "a  b"
    assert one(spark, fc.trim_whitespace(c), " \t ") is None
    assert one(spark, fc.trim_whitespace(c, trailing=False), "  a ") == "a "


def test_null_tokens_are_exact(spark):
    c = F.col("v")
    assert one(spark, fc.null_if_token(c, ["N/A"]), "N/A") is None
    assert one(spark, fc.null_if_token(c, ["N/A"]), "n/a") == "n/a"
    assert one(spark, fc.null_if_token(c, ["N/A"]), "N/A ") == "N/A "


def test_number_text_with_marks(spark):
    c = F.col("v")
    assert one(spark, fc.parse_number_text(c, ".", ","), "1.863,84") == 1863.84
    assert one(spark, fc.parse_number_text(c, ".", ","), "-12,5") == -12.5
    assert one(spark, fc.parse_number_text(c, ".", ","), "12.50") is None
    assert one(spark, fc.parse_number_text(c, ".", ","), "bad") is None
    assert one(spark, fc.parse_number_text(c, " ", ","), "2 087,77") == 2087.77
    assert one(spark, fc.parse_number_text(c, None, ","), "2087,77") == 2087.77
    assert one(spark, fc.parse_number_text(c), " 45.10 ") is None
    assert one(spark, fc.parse_number_text(c), "45.10") == 45.1


def test_special_floats(spark):
    c = F.col("v")
    assert math.isnan(one(spark, fc.special_float(c, "NV", "+unendl", "-unendl"), "NV"))
    assert one(spark, fc.special_float(c, "NV", "+unendl", "-unendl"), "-unendl") == float("-inf")
    assert one(spark, fc.special_float(c, "NV", "+unendl", "-unendl"), "1,5") is None


def test_boolean_tokens(spark):
    c = F.col("v")
    assert one(spark, fc.parse_boolean_text(c, ["ja"], ["nein"]), "ja") is True
    assert one(spark, fc.parse_boolean_text(c, ["ja"], ["nein"]), "nein") is False
    assert one(spark, fc.parse_boolean_text(c, ["ja"], ["nein"]), "Ja") is None
    assert one(spark, fc.parse_boolean_text(c), "TRUE") is True


def test_serial_dates_in_both_systems(spark):
    rows = [("59", False), ("60", False), ("61", False), ("45292.5", False), ("43830", True), ("-1", False)]
    df = spark.createDataFrame(rows, "v string, d1904 boolean")
    got = [r[0] for r in df.select(fc.serial_to_timestamp(F.col("v"), F.col("d1904"))).collect()]
    assert got == [dt.datetime(1900, 2, 28), None, dt.datetime(1900, 3, 1), dt.datetime(2024, 1, 1, 12),
                   dt.datetime(2024, 1, 1), None]


def test_wall_clock_gap_and_overlap(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2, 30),), (dt.datetime(2024, 10, 27, 2, 30),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(fc.wall_clock_to_utc(F.col("t"), "Europe/Berlin")).collect()]
    assert got == [dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 10, 27, 0, 30)]


def test_dates_with_locale_and_strict_days(spark):
    c = F.col("v")
    assert one(spark, fc.parse_date_text(c, "dd MMMM yyyy", "de-DE"), "05 März 2024") == dt.date(2024, 3, 5)
    assert one(spark, fc.parse_date_text(c, "dd.MM.yyyy"), "31.02.2024") is None
    assert one(spark, fc.parse_date_text(c, "dd.MM.yyyy", "de-DE"), "31.02.2024") is None
    assert one(spark, fc.parse_date_text(c), "2024-02-29") == dt.date(2024, 2, 29)
    assert one(spark, fc.parse_date_text(c), "29/02/2024") is None


def test_comment_stripping_blanks_cells_to_the_right(spark):
    df = spark.createDataFrame([(["a", "b;c", "d", None], "ssss"), (["; x", "y", None, None], "ss__"),
                                (["#N/A", "z", None, None], "ss__")], "v array<string>, k string")
    got = [r[0] for r in df.select(fc.strip_comment_cells(F.col("v"), F.col("k"), ";")).collect()]
    assert got == [["a", "b", None, None], [None, None, None, None], ["#N/A", "z", None, None]]
    got = [r[0] for r in df.select(fc.strip_comment_cells(F.col("v"), F.col("k"), "#", ["#N/A"])).collect()]
    assert got[2] == ["#N/A", "z", None, None]


def test_plain_number_text(spark):
    c = F.col("v")
    assert one(spark, fc.plain_number_text(c), "1.23456789012E12") == "1234567890120"
    assert one(spark, fc.plain_number_text(c), "12.50") == "12.5"
    assert one(spark, fc.plain_number_text(c), "100") == "100"


def test_java_patterns_become_cell_formats():
    assert fc.java_to_excel_format("dd MMMM yyyy") == "dd mmmm yyyy"
    assert fc.java_to_excel_format("dd.MM.yyyy") == "dd.mm.yyyy"
    assert fc.java_to_excel_format("yyyy-MM-dd HH:mm:ss.SSS") == "yyyy-mm-dd hh:mm:ss.000"


def test_column_letters_sql_matches_python(spark):
    from gridloom.functions.sql import column_letters
    from gridloom.sources.cells import column_letters as letters

    idx = [0, 1, 25, 26, 27, 51, 52, 701, 702, 703, 18277 - 1894, 16383]
    df = spark.createDataFrame([(i,) for i in idx], "i int")
    got = [r[0] for r in df.select(F.expr(column_letters("i"))).collect()]
    assert got == [letters(i) for i in idx]


def test_patterned_timestamps_ignore_the_session_zone(spark):
    from gridloom.functions import sql as sq

    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([("2024-03-31 02:30:00.123",), ("bad",)], "v string")
        pattern = "yyyy-MM-dd HH:mm:ss.SSS"
        got = df.select(fc.parse_timestamp_text(F.col("v"), pattern).alias("a"),
                        F.expr(sq.timestamp_text("v", pattern)).alias("b")).collect()
        assert [tuple(r) for r in got] == [(dt.datetime(2024, 3, 31, 2, 30, 0, 123000),) * 2, (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cells_right_of_a_comment_are_blank(spark):
    from gridloom.functions.sql import comment_cells

    rows = [(["a", "b;c", "d"], "sss"), ([";", "b"], "ss"), (["a", None, "1"], "s_n"), (["a;b", "c;d"], "ns"), ([], ""), (None, None)]
    df = spark.createDataFrame(rows, "values array<string>, kinds string")
    got = [r[0] for r in df.select(F.expr(comment_cells("values", "kinds", "';'"))).collect()]
    assert got == [["a", "b", None], [None, None], ["a", None, "1"], ["a;b", "c"], [], None]

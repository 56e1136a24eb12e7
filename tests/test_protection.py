"""Encrypted workbooks: container, key derivation and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from conftest import files_frame, make_workbook
from gridloom.sources.cells import WorkbookError
from gridloom.sources.protection import decrypt_package, encrypt_package, password_key, read_compound, write_compound
from gridloom.sources.workbooks import read_workbooks

PASSWORD = "Gr33n-Ledger"  # made up for the test


def test_compound_file_round_trip_small_and_large_streams():
    streams = [("Small", b"abc" * 10), ("Large", bytes(range(256)) * 100), ("Empty", b"")]
    got = read_compound(write_compound(streams))
    assert got == {name: data for name, data in streams}


def test_encrypt_then_decrypt_and_wrong_password():
    package = make_workbook({"S": ("sheet1.xml", '<row r="1"><c r="A1"><v>1</v></c></row>')})
    enc = encrypt_package(package, PASSWORD)
    assert enc[:8] == b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"
    assert decrypt_package(enc, PASSWORD) == package
    with pytest.raises(WorkbookError) as err:
        decrypt_package(enc, "wrong")
    assert "wrong" not in str(err.value)


def test_read_protected_workbooks(spark):
    head = '<row r="1"><c r="A1" t="inlineStr"><is><t>n</t></is></c></row>'
    package = make_workbook({"S": ("sheet1.xml", head + '<row r="2"><c r="A2"><v>5</v></c></row>')})
    files = files_frame(spark, {"/p/a.xlsx": encrypt_package(package, PASSWORD)})
    df = read_workbooks(spark, "/p/", files=files, workbookPassword=PASSWORD)
    assert [r["n"] for r in df.collect()] == ["5"]
    bad = read_workbooks(spark, "/p/", files=files, workbookPassword="nope", header=False)
    with pytest.raises(Exception, match="/p/a.xlsx") as err:
        bad.count()
    assert "nope" not in str(err.value)
    assert PASSWORD not in bad._jdf.queryExecution().toString()


def test_nested_storages_and_data_spaces():
    nested = [("A", b"x" * 5000), ("S", [("B", b"small"), ("T", [("C", b"deep")])])]
    assert read_compound(write_compound(nested)) == {"A": b"x" * 5000, "B": b"small", "C": b"deep"}
    streams = read_compound(encrypt_package(b"PK made-up package", PASSWORD))
    assert {"\x06Primary", "Version", "DataSpaceMap", "StrongEncryptionDataSpace",
            "EncryptionInfo", "EncryptedPackage"} <= set(streams)
    assert streams["Version"][4:64].decode("utf-16-le") == "Microsoft.Container.DataSpaces"


def test_workbooks_saved_together_share_the_password_hash_only():
    key = password_key(PASSWORD)
    one, other = (encrypt_package(b"PK made-up package", PASSWORD, key) for _ in range(2))
    assert decrypt_package(one, PASSWORD) == decrypt_package(other, PASSWORD) == b"PK made-up package"
    assert read_compound(one)["EncryptedPackage"] != read_compound(other)["EncryptedPackage"]


def test_read_with_a_schema_opens_no_workbook_beforehand(spark):
    package = make_workbook({"S": ("sheet1.xml", '<row r="1"><c r="A1"><v>5</v></c></row><row r="2"><c r="A2"><v>5</v></c></row>')})
    opened = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            if "content" in batch.schema.names:
                opened.add(batch.num_rows)
            yield batch

    files = files_frame(spark, {f"/p/{i}.xlsx": encrypt_package(package, PASSWORD) for i in range(3)})
    files = files.mapInArrow(count, files.schema)
    df = read_workbooks(spark, "/p/", files=files, schema=StructType.fromDDL("n int"), workbookPassword=PASSWORD)
    assert opened.value <= 3  # the paths are listed once for their folders
    assert [r["n"] for r in df.collect()] == [5, 5, 5]

"""Builders that read and write workbooks the way DataFrameReader and DataFrameWriter do.

    df = workbooks(spark).option("sheetName", "Claims").schema(schema).load(path)
    workbook_writer(df).mode("overwrite").partitionBy("office").option("sheetName", "Lines").save(out)

Options are the same names ``read_workbooks`` and ``write_workbooks`` take,
and are validated when ``load`` or ``save`` is called, before any job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridloom.sinks.export import write_workbooks
from gridloom.sources.workbooks import read_workbooks


class WorkbookReader:
    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._options: dict = {}
        self._schema: StructType | None = None
        self._files: DataFrame | None = None

    def option(self, key: str, value) -> WorkbookReader:
        self._options[key] = value
        return self

    def options(self, **options) -> WorkbookReader:
        self._options.update(options)
        return self

    def schema(self, schema) -> WorkbookReader:
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self

    def files(self, files: DataFrame) -> WorkbookReader:
        """Read the workbooks from a DataFrame of ``path`` and ``content`` rows instead of storage."""
        self._files = files
        return self

    def load(self, path: str | None = None) -> DataFrame:
        return read_workbooks(self._spark, path, files=self._files, schema=self._schema, **self._options)


class WorkbookWriterBuilder:
    def __init__(self, df: DataFrame):
        self._df = df
        self._options: dict = {}

    def option(self, key: str, value) -> WorkbookWriterBuilder:
        self._options[key] = value
        return self

    def options(self, **options) -> WorkbookWriterBuilder:
        self._options.update(options)
        return self

    def mode(self, mode: str) -> WorkbookWriterBuilder:
        self._options["mode"] = mode
        return self

    def partitionBy(self, *columns: str) -> WorkbookWriterBuilder:
        self._options["partitionColumns"] = list(columns)
        return self

    def sortBy(self, *columns: str) -> WorkbookWriterBuilder:
        self._options["orderBy"] = list(columns)
        return self

    def save(self, path: str) -> DataFrame:
        """Write and return the manifest of committed files."""
        return write_workbooks(self._df, path, **self._options)


def workbooks(spark: SparkSession) -> WorkbookReader:
    return WorkbookReader(spark)


def workbook_writer(df: DataFrame) -> WorkbookWriterBuilder:
    return WorkbookWriterBuilder(df)

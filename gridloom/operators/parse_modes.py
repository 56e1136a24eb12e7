"""What happens to rows that do not fit the schema: keep, drop or fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.options import ReadOptions


def apply_parse_mode(typed: DataFrame, o: ReadOptions) -> DataFrame:
    """Keep, drop or fail on malformed rows."""
    bad = F.col("__bad")
    if o.on_bad_file == "quarantine":
        return typed
    if o.parse_mode == "DROPMALFORMED":
        return typed.filter(~bad)
    if o.parse_mode == "FAILFAST":
        msg = F.concat(F.lit("malformed row "), (F.col("__sheet_row") + 1).cast("string"),
                       F.lit(" (0-based "), F.col("__sheet_row").cast("string"), F.lit(") in "),
                       F.col("__source_file"), F.lit(": "), F.to_json(F.col("__values")))
        return typed.filter(F.assert_true(~bad, msg).isNull())
    return typed

"""Column type inference over decoded cells.

Each cell contributes one type bit; a ``bit_or`` per column position,
partially aggregated in every task before the shuffle, yields the type.
Only one small row per position reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.cells import type_of_bits
from gridloom.functions.sql import clean, type_bit


def type_bits(raw: DataFrame, positions: list, sampling_ratio: float | None = None, options=None) -> dict:
    """OR of the type bits of every cell at each position (0-based).

    With read ``options`` the cells are cleaned first (error cells, trimming,
    null tokens), so a missing-value token never turns a column into text;
    under the pandas preset numeric text counts as a number.
    """
    if sampling_ratio is not None:
        bucket = F.abs(F.xxhash64("source_file", "sheet_row")) % F.lit(1_000_000)
        raw = raw.filter(bucket < F.lit(int(sampling_ratio * 1_000_000)))
    cells = raw.select(
        F.posexplode(F.arrays_zip(F.col("values").alias("v"),
                                  F.split(F.col("kinds"), "").alias("k"))).alias("pos", "cell"))
    cells = cells.filter(F.col("pos").isin(positions))
    v = "cell.v"
    numeric_text = False
    if options is not None:
        v = f"({clean('cell.v', 'cell.k', options)})"
        numeric_text = options.preset == "pandas"
    bits = F.expr(type_bit(v, "cell.k", numeric_text))
    rows = cells.groupBy("pos").agg(F.bit_or(bits).alias("bits")).collect()
    return {r["pos"]: r["bits"] for r in rows}


def infer_types(raw: DataFrame, positions: list, sampling_ratio: float | None = None, options=None) -> list:
    """Spark types for the cells at ``positions`` of the raw data rows."""
    found = type_bits(raw, positions, sampling_ratio, options)
    return [type_of_bits(found.get(p, 0)) for p in positions]

"""Column and table helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(df: DataFrame, id: str, text: str) -> tuple[DataFrame, str]:
    """The table with a key of id and text, and the key's name.

    Rows of different texts have different keys, even if they share an id or
    have none.  Keys sort by id, then those without an id.
    """
    key = free_name(df, "row_key")
    return df.withColumn(key, F.struct(F.col(id).isNull().alias("last"), F.col(id).alias("id"), F.xxhash64(text).alias("content"))), key


def bitmap(places: DataFrame, size: int) -> bytes:
    """The places (whole numbers from 0 to ``size``, a power of two from 2 ** 15 on) in a column, as one bitmap.

    Only rows of bits reach the driver, ``size / 8`` bytes in all.
    """
    place = places[places.columns[0]] + 1  # Spark's bitmaps begin at 1
    rows = places.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    whole = bytearray(size // 8)
    for r in rows:
        at = (r["row"] - 1) << 12
        whole[at:at + len(r["bits"])] = r["bits"]
    return bytes(whole)


def saved(df: DataFrame) -> DataFrame:
    """The table written once to the cluster's shared checkpoint folder, so later steps survive lost executors."""
    from gridloom.plans.storage import shared_dir

    shared_dir(df.sparkSession)  # names a folder where the setting is missing on a local master
    return df.checkpoint()

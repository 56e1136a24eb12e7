"""Exact comparison inside clusters of candidates, in groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("cluster", "low", "high")


def placed(members: DataFrame, size: Column, limit: int) -> DataFrame:
    """The members of clusters (``node``, ``root``, ...), once for every pair of blocks they belong to.

    A cluster is cut into blocks of about ``limit`` in summed size, so that any
    two members meet in some pair of blocks, and no task holds a whole large cluster.
    """
    blocks = members.groupBy(F.col("root").alias("cluster")).agg(F.greatest(F.ceil(F.sum(size) / limit), F.lit(1)).alias("blocks"))
    block = members.withColumnRenamed("root", "cluster").join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    paired = block.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return paired.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")).drop("block", "blocks", "with")


def compared(rows: DataFrame, solve: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``solve`` finds in the groups that share a cluster and a pair of blocks.

    ``solve`` gets whole groups, many at a time, and the rows at which they begin and end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            cuts = _cuts(table)
            if len(cuts) > 2:
                yield solve(table.slice(0, cuts[-2]), cuts[:-1])
            rest = table.slice(cuts[-2]) if len(cuts) > 1 else None
        if rest is not None:
            yield solve(rest, _cuts(rest))

    return rows.repartition(*KEY).sortWithinPartitions(*KEY, "node").mapInArrow(run, schema)


def _cuts(table: pa.Table) -> np.ndarray:
    keys = np.array([table.column(c).to_numpy() for c in KEY])
    return np.unique([0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), table.num_rows])

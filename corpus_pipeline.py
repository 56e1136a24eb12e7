"""From raw documents to packed training sequences, stage by stage.

Besides the documents, the tables ``labels`` (ratings that the quality rules learn from) and ``benchmark`` are read.

Each stage is a function ``(spark, documents, tables_dir) -> DataFrame``.  All
but the last return documents with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import contamination, lines, near, packing, quality
from gridloom.llm.columns import saved


def good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the strict quality policy."""
    ratings = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.keep_good(documents, telling=quality.learn_telling(documents, ratings))


def without_boilerplate(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has, if any text is left; ``n_chars`` follows the text."""
    left = lines.without_repeated_lines(documents).where(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def one_per_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near.one_of_each(documents, words_per_shingle=4)


def without_benchmark(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return contamination.without_benchmark(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents with their place in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(documents))


STAGES = [
    ("quality_rules", good_documents),
    ("line_dedup", without_boilerplate),
    ("near_dedup", one_per_group),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next one reads it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        documents = saved(stage(spark, documents, tables_dir))
    return STAGES[-1][1](spark, documents, tables_dir)

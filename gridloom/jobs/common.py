"""Helpers shared by the workbook jobs: table loading and result tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from gridloom.plans.storage import job_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the tables folder."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing area as a files frame: path, modification_time, length, content."""
    return table(spark, tables_dir, "workbook_files")


def save_table(df: DataFrame, name: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder of the shared folder and read it back.

    Spark's file commit protocol makes the write all-or-nothing: a failed job
    leaves no table behind.
    """
    spark = df.sparkSession
    out = posixpath.join(job_dir(spark, name), "table")
    df.write.mode(mode).parquet(out)
    return spark.read.parquet(out)

"""Reading the survey tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from microtab.functions.codebooks import ALLUNITS_COLUMNS, OCCUPIED_COLUMNS, PERSON_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, optionally projecting ``columns``.

    Selecting the needed columns right at the scan keeps the Parquet
    ``ReadSchema`` narrow; filters applied later still reach the scan.
    """
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_occupied(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "occupied", OCCUPIED_COLUMNS)


def read_allunits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "allunits", ALLUNITS_COLUMNS)


def read_person(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person", PERSON_COLUMNS)


def read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three survey inputs: occupied units, unit frame, persons."""
    return read_occupied(spark, folder), read_allunits(spark, folder), read_person(spark, folder)

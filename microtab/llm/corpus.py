"""Reading text tables, naming their rows, and writing intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.session import checkpoint_root
from microtab.sources.tables import read_table

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", ["doc_id", "text"])


def save_table(df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage with a table that outlives any executor. The shuffle
    files of the write are freed once it is done, so that a job of several
    steps needs the disk of its largest step, not of their sum. ``settings`` of
    the session hold during the write.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    settings = {FREE_SHUFFLES: "true"} | (settings or {})
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """Second half of a row's name beside ``doc_id``: rows that agree in both are copies and fare alike."""
    return F.xxhash64(F.col(text))


def with_row_name(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs`` with ``row``, a 64-bit name; rows that agree in both columns share it."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """The rows that no model learns from: one in ``folds`` by a checksum of the id; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 0


def in_sample(wanted: int, of: int, key: str = "doc_id") -> Column:
    """True for about ``wanted`` in ``of`` rows, by a hash of ``key``; exact to one part in 2**64, so it holds at any size."""
    limit = min(wanted * 2**64 // max(1, of), 2**64 - 1) - 2**63
    return F.xxhash64(F.lit("sample"), key) <= F.lit(limit)


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by a hash of ``key``, or all if there are fewer."""
    size = df.count()
    return df if size <= rows else df.where(in_sample(rows, size, key))

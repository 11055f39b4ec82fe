"""Ranks within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from microtab.session import fresh_folder

#: ``monotonically_increasing_id`` counts the rows of a task in its lowest 33 bits.
ROW_BITS = 33


def with_rank(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, from 0 in ascending ``order`` within ``group``, and ``size``, the group's number of rows.

    Rows are range-partitioned, so a large group spreads over many tasks. Each
    sorts its rows and numbers them; the rows that a group has in earlier tasks
    are added from counts. The numbered rows are stored first, so ranks stay the
    same however often the result is read. Null is a group like any other and
    comes first in an order; equal rows get different ranks.
    """
    spark, path = df.sparkSession, fresh_folder(df.sparkSession, "ranked") + "/rows"
    ordered = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("__task", F.shiftright("__row", ROW_BITS))
    pieces = stored.groupBy(F.col(group).alias("__group"), F.col("__task").alias("__in")).agg(F.count("*").alias("__n"), F.min("__row").alias("__first"))
    whole = Window.partitionBy("__group")
    earlier = whole.orderBy("__in").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("__group", "__in", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"), F.sum("__n").over(whole).alias("size"))
    same = F.col(group).eqNullSafe(F.col("__group")) & (F.col("__task") == F.col("__in"))
    return stored.join(pieces, same).select(*df.columns, (F.col("__before") + F.col("__row") - F.col("__first")).alias("rank"), "size")

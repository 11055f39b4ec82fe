"""Descriptive tables: column profiles, null counts, code counts, key audits, slices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, rows, nulls`` for every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(f"__nn{i}")
                                                  for i, c in enumerate(df.columns)]
    totals = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `__nn{i}`" for i, c in enumerate(df.columns))
    return totals.selectExpr(
        "__rows", f"stack({len(df.columns)}, {pairs}) AS (column_name, non_null)").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("__rows").cast("bigint").alias("rows"),
        (F.col("__rows") - F.col("non_null")).cast("bigint").alias("nulls"))


def column_profile(df: DataFrame, schema: StructType, weight: str | None = None) -> DataFrame:
    """Position, name, type and non-null count of every column of ``schema``.

    ``df`` holds the rows; with ``weight`` each row stands for that many
    rows. A column with a pre-aggregated non-null count ``c__n`` in ``df``
    (person columns of a weighted unit frame) is summed instead of tested.
    """
    w = F.col(weight) if weight else F.lit(1)
    aggs = []
    for i, field in enumerate(schema.fields):
        counted = f"{field.name}__n"
        if weight and counted in df.columns:
            total = F.sum(counted)
        else:
            total = F.sum(F.when(F.col(field.name).isNotNull(), w))
        aggs.append(F.coalesce(total, F.lit(0)).alias(f"__nn{i}"))
    totals = df.agg(*aggs)
    rows = ", ".join(f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', `__nn{i}`"
                     for i, f in enumerate(schema.fields))
    return totals.selectExpr(f"stack({len(schema.fields)}, {rows}) AS (position, name, type, non_null)").select(
        F.col("position").cast("int"), "name", "type", F.col("non_null").cast("bigint"))


def code_counts(df: DataFrame, codes: Mapping[str, Sequence[int]]) -> DataFrame:
    """``column_name, code, rows`` for each listed code that occurs, in one pass."""
    aggs, entries = [], []
    for c, values in codes.items():
        for v in values:
            name = f"__{len(aggs)}"
            aggs.append(F.count(F.when(F.col(c) == F.lit(v), True)).alias(name))
            entries.append(f"'{c}', CAST({v} AS BIGINT), `{name}`")
    totals = df.agg(*aggs)
    return (totals.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, code, rows)")
            .where(F.col("rows") > 0)
            .select("column_name", F.col("code").cast("bigint"), F.col("rows").cast("bigint")))


def duplicate_keys(df: DataFrame, table_name: str, key: str = "CONTROL") -> DataFrame:
    """Keys occurring more than once, their copy count, and whether copies agree.

    Copies agree when the smallest and largest row (as a struct of all
    other columns, nulls comparing equal) coincide. Both are partial
    aggregates, so a heavily repeated key is combined map-side.
    """
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others]) if others else F.lit(True)
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"),
                                F.min(row).alias("__lo"), F.max(row).alias("__hi"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(key),
                    F.col("copies").cast("bigint"),
                    F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical")))


def ordered_slice(df: DataFrame, order: Sequence[str], n: int, from_end: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows in ascending, nulls-first order of ``order``.

    Uses a top-k sort (each task keeps its best ``n`` rows), not a full
    sort. Rows are numbered 1..n in forward order, so with ``from_end`` the
    very last row gets position ``n``.
    """
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    picked = df.orderBy(*(desc if from_end else asc)).limit(n)
    numbered = picked.withColumn("position", F.row_number().over(Window.orderBy(*asc)).cast("int"))
    return numbered.select("position", *df.columns)

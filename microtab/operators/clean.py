"""Cleaning: invalid-answer removal, category decoding and indicator recodes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtab.functions.codebooks import (
    CODEBOOKS, INDICATOR_COLUMNS, SENTINEL_RULES, clean_predicate, decode, keep_unless, recode_yes_no,
)


def drop_sentinels(df: DataFrame, rules: Sequence[tuple[str, Sequence[int]]] = SENTINEL_RULES) -> DataFrame:
    """Remove every row holding one of its column's invalid codes.

    Nulls never remove a row and codes not listed stay as numbers. The
    filter is one conjunction, which Catalyst pushes to the Parquet scan and
    below any join on other columns.
    """
    present = [(c, codes) for c, codes in rules if c in df.columns]
    if not present:
        return df
    return df.where(clean_predicate(present))


def decode_labels(df: DataFrame, codebooks: Mapping[str, Mapping[int, str]] = CODEBOOKS) -> DataFrame:
    """Replace codes by labels in every coded column present in ``df``."""
    present = {c: decode(c, labels) for c, labels in codebooks.items() if c in df.columns}
    return df.withColumns(present) if present else df


def recode_indicators(df: DataFrame, columns: Sequence[str] = INDICATOR_COLUMNS) -> DataFrame:
    """Turn 1/2 answers into 1/0 in ``columns`` (other values unchanged)."""
    present = {c: recode_yes_no(c) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def cleaning_steps(df: DataFrame, weight: str | None = None,
                   rules: Sequence[tuple[str, Sequence[int]]] = SENTINEL_RULES) -> DataFrame:
    """Rows each removal rule takes away, in rule order.

    One row per rule: ``step, rule, rows_in, dropped, rows_out``; a row
    counts for the first rule that removes it. With ``weight`` each input
    row stands for that many rows (for example a unit row weighted by its
    number of persons), so the person-grain audit needs no person join.
    All counts come from a single aggregation pass.
    """
    w = F.col(weight) if weight else F.lit(1)
    aggs = [F.sum(w).alias("total")]
    survived = None
    for i, (column, codes) in enumerate(rules, start=1):
        keep = keep_unless(column, codes)
        removed = ~keep if survived is None else (survived & ~keep)
        aggs.append(F.coalesce(F.sum(F.when(removed, w).otherwise(0)), F.lit(0)).alias(f"d{i}"))
        survived = keep if survived is None else (survived & keep)
    totals = df.agg(*aggs)
    rows = []
    for i, (column, _) in enumerate(rules, start=1):
        removed_before = " + ".join(["0"] + [f"`d{j}`" for j in range(1, i)])
        rows.append(f"{i}, '{column}', coalesce(total, 0) - ({removed_before}), `d{i}`")
    steps = totals.selectExpr(f"stack({len(rules)}, {', '.join(rows)}) AS (step, rule, rows_in, dropped)")
    return steps.select(
        F.col("step").cast("int").alias("step"),
        F.col("rule"),
        F.col("rows_in").cast("bigint").alias("rows_in"),
        F.col("dropped").cast("bigint").alias("dropped"),
        (F.col("rows_in") - F.col("dropped")).cast("bigint").alias("rows_out"),
    )

"""Keeping one current record per key: later versions supersede earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(records: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                   count_name: str = "versions", counted: str | None = None) -> DataFrame:
    """The record with the greatest ``order`` tuple per ``key``, and how many versions it had.

    ``max_by`` over a struct of the ordering columns is a partial
    aggregate: each task keeps only its best version per key before the
    shuffle, so a key with very many versions is no hot spot. With
    ``counted`` the version count is the sum of that column (for merging
    tables that already carry counts).
    """
    payload = [c for c in columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    versions = F.sum(counted) if counted else F.count(F.lit(1))
    return (records.groupBy(key).agg(best.alias("__best"), versions.cast("bigint").alias(count_name))
            .select(key, *[F.col(f"__best.{c}").alias(c) for c in payload], count_name))

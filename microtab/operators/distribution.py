"""Category distributions within groups: counts, totals, shares, cross-tabs, maps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from microtab.session import keep_small


def category_counts(df: DataFrame, group: str, dimensions: Mapping[str, str],
                    weight: str | None = None) -> DataFrame:
    """``dimension, <group>, category, count`` for every observed pair.

    ``dimensions`` maps a dimension name to its category column. A row with
    a null group or a null category is left out of that dimension only. All
    dimensions come from one pass with grouping sets; with ``weight`` each
    row counts that many times.
    """
    names = list(dimensions)
    columns = [dimensions[n] for n in names]
    w = F.col(weight) if weight else F.lit(1)
    sets = [[group, c] for c in columns]
    grouped = keep_small(df.groupingSets(sets, group, *columns)
                         .agg(F.sum(w).alias("count"), F.grouping_id().alias("__gid")))
    parts = None
    n = len(columns)
    for i, (name, column) in enumerate(zip(names, columns)):
        # grouping_id bit is 0 for grouped columns: group and this category.
        gid = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        part = (grouped.where((F.col("__gid") == gid) & F.col(group).isNotNull() & F.col(column).isNotNull())
                .select(F.lit(name).alias("dimension"), F.col(group),
                        F.col(column).cast("string").alias("category"),
                        F.col("count").cast("bigint").alias("count")))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def with_group_total(counts: DataFrame, group: str, dimension: str = "dimension") -> DataFrame:
    """Add ``total``: the sum of ``count`` over the same dimension and group.

    Runs on the aggregated counts (one row per observed category), never on
    raw rows.
    """
    w = Window.partitionBy(dimension, group)
    return counts.withColumn("total", F.sum("count").over(w).cast("bigint"))


def with_shares(totals: DataFrame) -> DataFrame:
    """Add ``share = count / total``; shares within a group sum to 1."""
    return totals.withColumn("share", F.col("count").cast("double") / F.col("total").cast("double"))


def crosstab(shares: DataFrame, group: str, values: Sequence[str] | None = None) -> DataFrame:
    """Group-by-category matrix of shares; absent cells are null.

    The columns are the observed categories in ascending order (or
    ``values``), one per label.
    """
    pivoted = shares.groupBy(group)
    pivoted = pivoted.pivot("category", list(values)) if values is not None else pivoted.pivot("category")
    return pivoted.agg(F.first("share"))


def share_maps(shares: DataFrame, group: str, dimension: str, name: str) -> DataFrame:
    """One ``MAP<category, share>`` per group, keyed by every observed category.

    Categories seen in any group are keys of every map, in ascending order;
    a category absent from a group maps to null. The key list is a window
    over the aggregated shares of the dimension (one row per observed group
    and category), so no cross join is formed.
    """
    dim = shares.where(F.col("dimension") == dimension).withColumn(
        "__keys", F.sort_array(F.collect_set("category").over(Window.partitionBy("dimension"))))
    per_group = dim.groupBy(group).agg(
        F.first("__keys").alias("__keys"),
        F.map_from_entries(F.collect_list(F.struct("category", "share"))).alias("__m"))
    keys = F.col("__keys")
    full = F.map_from_arrays(keys, F.transform(keys, lambda k: F.col("__m")[k]))
    return per_group.select(F.col(group), full.alias(name))

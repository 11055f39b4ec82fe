"""Linking the unit, unit-frame and person tables on the unit key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link(left: DataFrame, right: DataFrame, on: str | Sequence[str] = "CONTROL",
         how: str = "inner", suffixes: tuple[str, str] = ("_x", "_y"),
         match_nulls: bool = False) -> DataFrame:
    """Equi-join two tables on ``on``, keeping the key columns once.

    Every matching pair of rows gives one output row, so repeated records
    multiply. Non-key columns present on both sides get ``suffixes``.
    Null keys match nothing unless ``match_nulls`` is set (then they match
    each other, which forms a cross product of the null-key rows).
    """
    keys = [on] if isinstance(on, str) else list(on)
    clashes = (set(left.columns) & set(right.columns)) - set(keys)
    if clashes:
        left = left.select(*[F.col(c).alias(c + suffixes[0]) if c in clashes else F.col(c)
                             for c in left.columns])
        right = right.select(*[F.col(c).alias(c + suffixes[1]) if c in clashes else F.col(c)
                               for c in right.columns])
    if not match_nulls:
        return left.join(right, keys, how)
    condition = None
    for key in keys:
        term = left[key].eqNullSafe(right[key])
        condition = term if condition is None else condition & term
    joined = left.join(right, condition, how)
    key_cols = [F.coalesce(left[k], right[k]).alias(k) for k in keys]
    rest = ([left[c] for c in left.columns if c not in keys]
            + [right[c] for c in right.columns if c not in keys])
    return joined.select(*key_cols, *rest)


def link_units(occupied: DataFrame, allunits: DataFrame) -> DataFrame:
    """Occupied units joined to their unit-frame record (inner, on CONTROL)."""
    return link(occupied, allunits, "CONTROL")


def link_persons(units: DataFrame, person: DataFrame) -> DataFrame:
    """Linked units joined to their persons: the person grain of every statistic.

    The key is compared as text. The units are already partitioned by the key
    itself, and Spark splits a heavy key only in joins that shuffle both sides,
    so this lets the persons of one very large unit spread over many tasks.
    """
    key = F.col("CONTROL").cast("string")
    return link(units.withColumn("__key", key), person.withColumn("__key", key).drop("CONTROL"), "__key").drop("__key")


def key_multiplicities(occupied: DataFrame, allunits: DataFrame, person: DataFrame,
                       key: str = "CONTROL") -> DataFrame:
    """Rows per key in each of the three tables, in one shuffle.

    Returns ``key, occupied_rows, allunits_rows, person_rows`` for every key
    present anywhere. The three key columns are unioned and counted with
    map-side partial aggregation, so a key that holds a large share of the
    person rows collapses to one row per map task before the shuffle.
    """
    tagged = (occupied.select(F.col(key), F.lit(1).alias("o"), F.lit(0).alias("a"), F.lit(0).alias("p"))
              .unionByName(allunits.select(F.col(key), F.lit(0).alias("o"), F.lit(1).alias("a"), F.lit(0).alias("p")))
              .unionByName(person.select(F.col(key), F.lit(0).alias("o"), F.lit(0).alias("a"), F.lit(1).alias("p"))))
    return tagged.groupBy(key).agg(
        F.sum("o").cast("bigint").alias("occupied_rows"),
        F.sum("a").cast("bigint").alias("allunits_rows"),
        F.sum("p").cast("bigint").alias("person_rows"),
    )


def join_match_audit(occupied: DataFrame, allunits: DataFrame, person: DataFrame) -> DataFrame:
    """Rows lost by the two inner joins, per side.

    Sides: ``occupied`` rows without a frame record, ``allunits`` rows without
    an occupied record, ``person`` rows without a linked unit and ``units``
    (linked unit rows) without persons. Computed from per-key multiplicities,
    so no join of the full tables is needed.
    """
    m = key_multiplicities(occupied, allunits, person)
    o, a, p = F.col("occupied_rows"), F.col("allunits_rows"), F.col("person_rows")
    linked_rows = o * a
    sides = [
        ("occupied", o, a == 0),
        ("allunits", a, o == 0),
        ("person", p, linked_rows == 0),
        ("units", linked_rows, p == 0),
    ]
    aggs = []
    for name, rows, lost in sides:
        aggs += [
            F.sum(rows).alias(f"{name}__rows"),
            F.sum(F.when(lost, rows).otherwise(0)).alias(f"{name}__unmatched"),
            F.count(F.when(lost & (rows > 0), True)).alias(f"{name}__keys"),
        ]
    totals = m.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}__rows`, `{name}__unmatched`, `{name}__keys`"
                      for name, _, _ in sides)
    return totals.selectExpr(f"stack({len(sides)}, {stack}) AS (side, rows, unmatched, unmatched_keys)").select(
        "side",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("unmatched"), F.lit(0)).cast("bigint").alias("unmatched"),
        F.col("unmatched_keys").cast("bigint").alias("unmatched_keys"),
    )

"""Person-grain statistics without materialising the person-grain join.

Every statistic of the survey is taken at person grain: a household's unit
columns count once per person row. Instead of joining all person rows to
their units and aggregating afterwards, persons are first summarised per
unit key (and any person-level grouping columns), with map-side partial
aggregation. The summary is then joined to the unit rows, and each unit
row carries its number of persons as a weight. Sums, counts, extremes and
second moments over the weighted unit rows equal those over the person
rows exactly, because all measures are integers.

This matters at scale: a single group-quarters unit can hold a large share
of all person rows. In the summary it becomes a handful of rows before any
shuffle, so neither the join nor the aggregation has a hot task.

Column convention of a weighted frame, for every measure ``m``:
``m__n`` (non-null person rows), ``m__sum``, ``m__sq`` (sum of squares,
exact ``decimal(38,0)``), ``m__min`` and ``m__max``; ``persons`` is the
row weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def _sq(c: Column) -> Column:
    return c.cast(EXACT) * c.cast(EXACT)


def person_summary(person: DataFrame, by: Sequence[str] = (),
                   measures: Sequence[str] = ("AGE_REC_P",),
                   counted: Sequence[str] = (), key: str = "CONTROL") -> DataFrame:
    """Summarise persons per ``key`` and ``by`` columns.

    Output: ``key, *by, persons`` plus the moment columns of every measure
    and a ``c__n`` non-null count for every column in ``counted``.
    Unused outputs are pruned by the optimizer.
    """
    aggs = [F.count(F.lit(1)).alias("persons")]
    for m in measures:
        c = F.col(m)
        aggs += [
            F.count(c).alias(f"{m}__n"),
            F.sum(c).alias(f"{m}__sum"),
            F.sum(_sq(c)).alias(f"{m}__sq"),
            F.min(c).alias(f"{m}__min"),
            F.max(c).alias(f"{m}__max"),
        ]
    for c in counted:
        if c not in measures:
            aggs.append(F.count(F.col(c)).alias(f"{c}__n"))
    return person.groupBy(key, *by).agg(*aggs)


def weight_units(units: DataFrame, summary: DataFrame, unit_measures: Sequence[str],
                 key: str = "CONTROL", how: str = "inner") -> DataFrame:
    """Join unit rows to a person summary and add weighted moment columns.

    Each output row stands for ``persons`` person rows. Unit measures get
    ``m__n = persons`` when the value is present, ``m__sum = m * persons``
    and ``m__sq = m^2 * persons``. With ``how="inner"`` units without
    persons drop out, as in the person-grain inner join.
    """
    joined = units.join(summary, key, how)
    w = F.col("persons")
    cols = {}
    for m in unit_measures:
        c = F.col(m)
        cols[f"{m}__n"] = F.when(c.isNotNull(), w)
        cols[f"{m}__sum"] = c * w
        cols[f"{m}__sq"] = _sq(c) * w.cast(EXACT)
        cols[f"{m}__min"] = c
        cols[f"{m}__max"] = c
    return joined.withColumns(cols)


def count_of(m: str) -> Column:
    return F.coalesce(F.sum(f"{m}__n"), F.lit(0)).cast("bigint").alias(f"{m}__n")


def moment_aggs(measures: Sequence[str], stats: Sequence[str] = ("n", "sum")) -> list[Column]:
    """Aggregations that combine weighted moment columns within a group."""
    out = []
    for m in measures:
        for s in stats:
            if s == "n":
                out.append(count_of(m))
            elif s == "sum":
                out.append(F.sum(f"{m}__sum").alias(f"{m}__sum"))
            elif s == "sq":
                out.append(F.sum(f"{m}__sq").alias(f"{m}__sq"))
            elif s == "min":
                out.append(F.min(f"{m}__min").alias(f"{m}__min"))
            elif s == "max":
                out.append(F.max(f"{m}__max").alias(f"{m}__max"))
            else:
                raise ValueError(f"unknown statistic {s!r}")
    return out


def mean_of(m: str) -> Column:
    """Mean from aggregated moments; null over no values."""
    n = F.col(f"{m}__n")
    return F.when(n > 0, F.col(f"{m}__sum").cast("double") / n.cast("double"))


def sample_stddev_of(m: str) -> Column:
    """Sample standard deviation from exact moments; null when n < 2."""
    n = F.col(f"{m}__n")
    s = F.col(f"{m}__sum").cast(EXACT)
    q = F.col(f"{m}__sq")
    spread = n.cast(EXACT) * q - s * s
    return F.when(n >= 2, F.sqrt(spread.cast("double") / (n.cast("double") * (n - 1).cast("double"))))


def weighted_means(weighted: DataFrame, keys: Sequence[str | Column],
                   means: Sequence[tuple[str, str]]) -> DataFrame:
    """Group means at person grain: ``means`` is a list of (name, measure)."""
    measures = list(dict.fromkeys(m for _, m in means))
    agg = weighted.groupBy(*keys).agg(*moment_aggs(measures))
    key_names = [k if isinstance(k, str) else None for k in keys]
    out = [F.col(k) for k in key_names if k is not None]
    return agg.select(*out, *[mean_of(m).alias(name) for name, m in means])


def pair_moments(x: str, y: str, x_person: bool, y_person: bool) -> dict[str, Column]:
    """Per-row weighted co-moments of a point pair (x, y).

    Each unit row stands for the person rows behind it. A unit-level
    coordinate is constant over those rows, a person-level one is given by
    its per-unit sums. At most one coordinate may be person-level.
    Returns columns ``n, sx, sy, sxx, syy, sxy`` (second moments exact).
    """
    if x_person and y_person:
        raise ValueError("at most one coordinate may be a person measure")
    if y_person:
        cols = pair_moments(y, x, True, False)
        return {"n": cols["n"], "sx": cols["sy"], "sy": cols["sx"],
                "sxx": cols["syy"], "syy": cols["sxx"], "sxy": cols["sxy"]}
    if x_person:
        # x varies over persons, y is the unit's value.
        yv = F.col(y)
        present = yv.isNotNull()
        n = F.when(present, F.col(f"{x}__n")).otherwise(0)
        return {
            "n": n,
            "sx": F.when(present, F.col(f"{x}__sum")),
            "sy": yv * n,
            "sxx": F.when(present, F.col(f"{x}__sq")),
            "syy": _sq(yv) * n.cast(EXACT),
            "sxy": yv.cast(EXACT) * F.col(f"{x}__sum").cast(EXACT),
        }
    xv, yv = F.col(x), F.col(y)
    present = xv.isNotNull() & yv.isNotNull()
    n = F.when(present, F.col("persons")).otherwise(0)
    return {
        "n": n,
        "sx": F.when(present, xv * n),
        "sy": F.when(present, yv * n),
        "sxx": F.when(present, _sq(xv) * n.cast(EXACT)),
        "syy": F.when(present, _sq(yv) * n.cast(EXACT)),
        "sxy": F.when(present, xv.cast(EXACT) * yv.cast(EXACT) * n.cast(EXACT)),
    }


def comoment_aggs() -> list[Column]:
    return [
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.sum(F.col("sx").cast(EXACT)).alias("sx"),
        F.sum(F.col("sy").cast(EXACT)).alias("sy"),
        F.sum("sxx").alias("sxx"),
        F.sum("syy").alias("syy"),
        F.sum("sxy").alias("sxy"),
    ]


def centred() -> tuple[Column, Column, Column]:
    """Exact ``n*Sxx - Sx^2``, ``n*Syy - Sy^2`` and ``n*Sxy - Sx*Sy``."""
    n = F.col("n").cast(EXACT)
    sx, sy = F.col("sx"), F.col("sy")
    return (n * F.col("sxx") - sx * sx,
            n * F.col("syy") - sy * sy,
            n * F.col("sxy") - sx * sy)


def pearson() -> Column:
    """Pearson r from aggregated co-moments; null if n < 2 or a variance is 0."""
    vx, vy, cxy = centred()
    r = cxy.cast("double") / (F.sqrt(vx.cast("double")) * F.sqrt(vy.cast("double")))
    return F.when((F.col("n") >= 2) & (vx != 0) & (vy != 0), r)

"""How sure the survey's means are, and estimates for rents that were not reported."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.functions.codebooks import BOROUGH_LABELS, PROFILE_MEANS
from microtab.operators.weighted import EXACT
from microtab.plans.sql_common import with_clean
from microtab.plans.survey import HousingSurvey, labelled
from microtab.sources.tables import read_allunits, read_occupied

# ---------------------------------------------------------------------------
# Standard errors


def area_mean_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten borough means with their standard errors.

    Persons of one unit share its answers, so units, not persons, are the
    independent observations: each adds the square of its summed deviations from
    the mean. All comes from sums per unit in one pass. They are exact whole
    numbers, taken relative to the rounded mean, so that nothing cancels out.
    """
    measures = [m for _, m in PROFILE_MEANS]
    units = labelled(HousingSurvey(spark, folder).weighted()).groupBy("BORO", "CONTROL").agg(
        *[F.coalesce(F.sum(f"{m}__n"), F.lit(0)).cast("bigint").alias(f"{m}__n") for m in measures],
        *[F.coalesce(F.sum(f"{m}__sum"), F.lit(0)).cast("bigint").alias(f"{m}__sum") for m in measures])
    sums = []
    for m in measures:
        n, total = F.col(f"{m}__n"), F.col(f"{m}__sum")
        sums.append(F.struct(
            F.sum(n).alias("n"), F.count(F.when(n > 0, True)).alias("units"), F.sum(total).alias("total"),
            F.sum(total.cast(EXACT) * total.cast(EXACT)).alias("tt"), F.sum(total.cast(EXACT) * n.cast(EXACT)).alias("tn"),
            F.sum(n.cast(EXACT) * n.cast(EXACT)).alias("nn")).alias(m))
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(m).alias("s")) for name, m in PROFILE_MEANS])
    cells = units.groupBy("BORO").agg(*sums).select("BORO", F.inline(rows)).select("BORO", "metric", "s.*")
    near = F.coalesce(F.round(F.col("total") / F.col("n")), F.lit(0)).cast("bigint").cast(EXACT)
    cells = cells.withColumn("near", F.when(F.col("n") > 0, near)).withColumns({
        "rest": (F.col("total").cast(EXACT) - F.col("near") * F.col("n").cast(EXACT)).cast("double") / F.col("n"),
        "squares": (F.col("tt") - 2 * F.col("near") * F.col("tn") + F.col("near") * F.col("near") * F.col("nn")).cast("double"),
        "cross": (F.col("tn") - F.col("near") * F.col("nn")).cast("double")})
    spread = F.greatest(F.col("squares") - 2 * F.col("rest") * F.col("cross") + F.col("rest") ** 2 * F.col("nn").cast("double"), F.lit(0.0))
    error = F.sqrt(F.col("units") / (F.col("units") - 1) * spread) / F.col("n")
    return cells.select("BORO", "metric", "n", "units", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean"),
                        F.when(F.col("units") > 1, error).alias("std_error"))


AREA_MEAN_ERRORS_SQL = with_clean(", long AS (\n" + "\nUNION ALL\n".join(
    f"SELECT BORO, '{name}' AS metric, CONTROL, {m} AS value FROM clean WHERE BORO IS NOT NULL" for name, m in PROFILE_MEANS) + """
), means AS (
  SELECT BORO, metric, count(value) AS n, count(DISTINCT CONTROL) FILTER (value IS NOT NULL) AS units, avg(value) AS mean
  FROM long GROUP BY BORO, metric
), units AS (
  SELECT l.BORO, l.metric, sum(l.value - m.mean) AS d FROM long l JOIN means m ON m.BORO = l.BORO AND m.metric = l.metric
  GROUP BY l.BORO, l.metric, l.CONTROL
)
SELECT m.BORO, m.metric, m.n, m.units, m.mean,
       CASE WHEN m.units > 1 THEN sqrt(m.units / (m.units - 1) * (SELECT sum(d * d) FROM units u WHERE u.BORO = m.BORO AND u.metric = m.metric)) / m.n
       END AS std_error
FROM means m
""")

# ---------------------------------------------------------------------------
# Rents that were not reported

#: Parts of the units, each estimated from the others.
FOLDS = 5
#: Reported rents that a model needs; with fewer, a coarser one serves.
LEAST_REPORTED = 30
#: What an estimate rests on; an unknown amount is 0, and which amounts are known decides the model.
TERMS = ("one", "gross", "summer", "winter", "income", "no_income")
#: Gross rent is rent and monthly utilities, which holds without any reported rent.
BY_DEFINITION = (0.0, 1.0, -0.5, -0.5, 0.0, 0.0)


def rent_features(occupied: DataFrame, allunits: DataFrame) -> DataFrame:
    """One row per unit with its rent, if reported, and all that may explain it."""
    others = [c for c in occupied.columns if c != "CONTROL"]
    units = occupied.groupBy("CONTROL").agg(F.max(F.struct(*others)).alias("unit")).select("CONTROL", "unit.*")
    frame = allunits.groupBy("CONTROL").agg(F.max("BORO").alias("BORO"))
    joined = units.join(frame, "CONTROL", "left")

    def known(c: str):
        return F.coalesce(F.col(c) >= 0, F.lit(False))

    amounts = {"gross": "GRENT", "summer": "UTILCOSTS_SUMMER", "winter": "UTILCOSTS_WINTER"}
    given = sum((known(c).cast("int") * 2**i for i, c in enumerate(amounts.values())), F.lit(0))
    return joined.select(
        "CONTROL", "RENT_AMOUNT", known("RENT_AMOUNT").alias("reported"), F.lit(1).cast("bigint").alias("one"),
        *[F.when(known(c), F.col(c)).otherwise(0).alias(name) for name, c in amounts.items()],
        F.coalesce("HHINC_REC1", F.lit(0)).alias("income"), F.col("HHINC_REC1").isNull().cast("bigint").alias("no_income"),
        F.when(F.col("BORO").isin(*BOROUGH_LABELS), F.col("BORO")).otherwise(0).cast("int").alias("area"), given.alias("given"),
        F.pmod(F.xxhash64("CONTROL"), F.lit(FOLDS)).cast("int").alias("fold"))


def fitted(sums: np.ndarray) -> tuple[float, ...] | None:
    """Least-squares weights of :data:`TERMS` from summed products; null if they rest on too few rents."""
    if sums[0, 0] < LEAST_REPORTED:
        return None
    products = sums.astype(float)
    scale = np.sqrt(np.diag(products)[:-1])
    scale[scale == 0] = 1
    left, right = products[:-1, :-1] / scale / scale[:, None], products[:-1, -1] / scale
    return tuple(float(x) for x in np.linalg.lstsq(left, right, rcond=1e-9)[0] / scale)


def rent_models(features: DataFrame) -> list[tuple]:
    """Weights for each area, set of known amounts and fold, learned from all other folds.

    Spark sums the products of all terms in each of these groups; their number
    is fixed, so the driver sees a few hundred rows at any size. The sums are
    exact, so what a fold holds cannot touch its own weights even by rounding.
    """
    terms = (*TERMS, "RENT_AMOUNT")
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    products = [F.sum(F.col(terms[i]).cast(EXACT) * F.col(terms[j]).cast(EXACT)).alias(f"p{i}_{j}") for i, j in pairs]
    groups = {}
    for row in features.where("reported").groupBy("area", "given", "fold").agg(*products).collect():
        sums = np.zeros((len(terms), len(terms)), object)
        for i, j in pairs:
            sums[i, j] = sums[j, i] = int(row[f"p{i}_{j}"])
        groups[row.area, row.given, row.fold] = sums
    if not groups:
        return []

    def learned(fold: int, area: int | None = None, given: int | None = None) -> np.ndarray:
        return sum((s for (a, g, f), s in groups.items() if f != fold and area in (a, None) and given in (g, None)), np.zeros((len(terms), len(terms)), object))

    models = []
    for fold in range(FOLDS):
        everyone = learned(fold)
        typical = float(everyone[0, -1]) / float(everyone[0, 0]) if everyone[0, 0] else 0.0
        for given in range(8):
            coarse = fitted(learned(fold, given=given)) or (BY_DEFINITION if given & 1 else (typical, *[0.0] * (len(TERMS) - 1)))
            models += [(area, given, fold, *(fitted(learned(fold, area, given)) or coarse)) for area in (0, *BOROUGH_LABELS)]
    return models


def estimate_rents(occupied: DataFrame, allunits: DataFrame) -> DataFrame:
    """An expected monthly rent for every unit, from its other answers and its borough.

    Returns CONTROL, RENT_AMOUNT, reported and estimate. A unit's own rent never
    enters its estimate, so the reported ones show how large the error is. No
    estimate is negative; all are null if no unit reports a rent. Copies of a
    unit count once.
    """
    features = rent_features(occupied, allunits)
    schema = "area int, given int, fold int, " + ", ".join(f"w_{t} double" for t in TERMS)
    models = F.broadcast(occupied.sparkSession.createDataFrame(rent_models(features), schema))  # at most 240 rows
    estimate = sum((F.col(t) * F.col(f"w_{t}") for t in TERMS), F.lit(0.0))
    return features.join(models, ["area", "given", "fold"], "left").select(
        "CONTROL", "RENT_AMOUNT", "reported", F.when(F.col("w_one").isNotNull(), F.greatest(estimate, F.lit(0.0))).alias("estimate"))


def rent_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated rents of all occupied units, those that reported one included."""
    return estimate_rents(read_occupied(spark, folder), read_allunits(spark, folder))

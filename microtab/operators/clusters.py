"""Household types: k-means over root-scaled, standardised cost and income.

Rents, incomes and utilities have long upper tails, so each feature is
taken as its square root and standardised with its mean and standard
deviation (one aggregation pass). Unlike a logarithm, the root keeps
households without income near those with little. Amounts below zero are
codes for missing answers. Spark ML's k-means then
iterates centres until they move less than ``tol`` (or ``max_iter``
rounds), each round one distributed pass that sums points per centre on the
executors and combines the ``k`` partial sums, so nothing grows with the
data on the driver. Rows with a missing feature keep their place in the
output with a null type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtab.session import checkpoint_root


def scaled_features(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """``df`` with ``__z_<feature>`` columns and the (mean, stddev) used per feature."""
    roots = {f"__root_{c}": F.when(F.col(c) >= 0, F.sqrt(F.col(c).cast("double"))) for c in features}
    rooted = df.withColumns(roots)
    stats_row = rooted.agg(*[x for c in features for x in
                             (F.avg(f"__root_{c}").alias(f"m_{c}"), F.stddev_samp(f"__root_{c}").alias(f"s_{c}"))]
                           ).first()
    stats = {c: (stats_row[f"m_{c}"] or 0.0, stats_row[f"s_{c}"] or 1.0) for c in features}
    z = {f"__z_{c}": (F.col(f"__root_{c}") - F.lit(m)) / F.lit(s if s > 0 else 1.0)
         for c, (m, s) in stats.items()}
    return rooted.withColumns(z).drop(*roots), stats


def _type_summary(assigned: DataFrame, features: Sequence[str]) -> DataFrame:
    return (assigned.where(F.col("cluster").isNotNull()).groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("households"), *[F.avg(c).alias(f"mean_{c}") for c in features]))


def household_types(df: DataFrame, features: Sequence[str], k: int = 4, seed: int = 7,
                    max_iter: int = 100, tol: float = 1e-6) -> tuple[DataFrame, DataFrame]:
    """Assign every row of ``df`` a type ``0..k-1`` by k-means on ``features``.

    Returns ``(assigned, centres)``: ``assigned`` is ``df`` plus ``cluster``
    (null when a feature is missing) and ``distance`` (to its centre, in
    standardised units); ``centres`` has one row per type with its size and
    the mean of every feature in original units. Without a complete row there
    are no types.
    """
    complete = F.lit(True)
    for c in features:
        complete = complete & F.coalesce(F.col(c) >= 0, F.lit(False))
    # The input is read by the scaling pass, every k-means round and the
    # final assignment: written once below the shared checkpoint folder,
    # it is computed once and a lost executor re-reads it instead of
    # recomputing its whole lineage.
    checkpoint_root(df.sparkSession)
    scaled, _ = scaled_features(df.checkpoint(eager=True), features)
    zcols = [f"__z_{c}" for c in features]
    assembler = VectorAssembler(inputCols=zcols, outputCol="__vector")
    points = assembler.transform(scaled.where(complete))
    if points.isEmpty():
        assigned = scaled.drop(*zcols).withColumns({"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})
        return assigned, _type_summary(assigned, features)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="__vector",
                   predictionCol="cluster").fit(points)
    centres = model.clusterCenters()
    # k small vectors: the fitted model itself, not data.
    centre_map = F.create_map(*[x for i, ctr in enumerate(centres)
                                for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in ctr]))])
    predicted = model.transform(points)
    centre = F.element_at(centre_map, F.col("cluster"))
    dist = F.sqrt(F.aggregate(F.zip_with(vector_to_array(F.col("__vector")), centre,
                                         lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    assigned = (predicted.withColumn("distance", dist).drop("__vector", *zcols)
                .unionByName(scaled.where(~complete).drop(*zcols)
                             .withColumn("cluster", F.lit(None).cast("int"))
                             .withColumn("distance", F.lit(None).cast("double"))))
    return assigned, _type_summary(assigned, features)

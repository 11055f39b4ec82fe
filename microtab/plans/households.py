"""Household types: clustering linked households by rent, income and utilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from microtab.operators.clusters import household_types
from microtab.plans.survey import HousingSurvey

# Features the household types are built from.
CLUSTER_FEATURES = ("RENT_AMOUNT", "HHINC_REC1", "UTILCOSTS_SUMMER", "UTILCOSTS_WINTER")
CLUSTER_COUNT = 4


def clustered_households(spark: SparkSession, folder: str, k: int = CLUSTER_COUNT) -> tuple[DataFrame, DataFrame]:
    """Every clean linked household with its type, and the type centres."""
    households = HousingSurvey(spark, folder).households.select("CONTROL", "BORO", *CLUSTER_FEATURES)
    return household_types(households, CLUSTER_FEATURES, k=k)


def household_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean linked household: its borough, features, type and distance to the type centre."""
    assigned, _ = clustered_households(spark, folder)
    return assigned.select("CONTROL", "BORO", *CLUSTER_FEATURES, "cluster", "distance")


def household_cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean features of each household type."""
    _, centres = clustered_households(spark, folder)
    return centres

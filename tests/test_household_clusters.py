"""Household types: every household once, each at its nearest settled centre.

k-means has no single right answer, so the check is the fixed point it
stops at: recomputing each type's centre as the mean of its members (in the
same root-scaled, standardised units) must leave every household closest to
its own type's centre, at the reported distance.
"""

from __future__ import annotations

import os

import numpy as np
import pytest

from microtab.operators.clusters import household_types
from microtab.plans.households import CLUSTER_COUNT, CLUSTER_FEATURES, clustered_households, household_clusters
from microtab.plans.sql_common import with_clean
from oracle import duckdb_rows


def standardised(values: np.ndarray) -> np.ndarray:
    roots = np.sqrt(values)
    mean = np.nanmean(roots, axis=0)
    std = np.nanstd(roots, axis=0, ddof=1)
    return (roots - mean) / np.where(std > 0, std, 1.0)


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_households_sit_at_their_nearest_centre(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = household_clusters(spark, path).collect()
    _, keys = duckdb_rows(with_clean("SELECT DISTINCT CONTROL FROM clean"), path)
    assert sorted(r.CONTROL for r in rows) == sorted(k for (k,) in keys)

    features = np.array([[np.nan if r[c] is None or r[c] < 0 else float(r[c]) for c in CLUSTER_FEATURES] for r in rows])
    z = standardised(features)
    complete = ~np.isnan(features).any(axis=1)
    clusters = np.array([-1 if r.cluster is None else r.cluster for r in rows])
    assert ((clusters >= 0) == complete).all()
    assert set(clusters[complete]) <= set(range(CLUSTER_COUNT))

    centres = np.array([z[clusters == j].mean(axis=0) for j in range(CLUSTER_COUNT) if (clusters == j).any()])
    members = z[complete]
    dists = np.sqrt(((members[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    nearest = dists.argmin(axis=1)
    assert (nearest == clusters[complete]).mean() >= 0.999
    reported = np.array([r.distance for r, ok in zip(rows, complete) if ok])
    own = dists[np.arange(len(members)), clusters[complete]]
    assert np.allclose(reported, own, atol=1e-3)


def test_types_separate_made_up_groups(spark):
    # Made-up households: two tight groups far apart, plus one with a missing income.
    rows = [(i, 500 + i % 3, 20000 + i % 5, 50, 60) for i in range(20)]
    rows += [(100 + i, 5000 + i % 3, 400000 + i % 5, 300, 400) for i in range(20)]
    rows += [(999, 800, None, 40, 50)]
    df = spark.createDataFrame(rows, "CONTROL long, RENT_AMOUNT long, HHINC_REC1 long, "
                                     "UTILCOSTS_SUMMER long, UTILCOSTS_WINTER long")
    assigned, centres = household_types(df, CLUSTER_FEATURES, k=2)
    got = {r.CONTROL: r.cluster for r in assigned.collect()}
    assert got[999] is None
    low = {got[i] for i in range(20)}
    high = {got[100 + i] for i in range(20)}
    assert len(low) == 1 and len(high) == 1 and low != high
    assert sorted(r.households for r in centres.collect()) == [20, 20]


def test_invalid_codes_form_no_type(spark, medium_dir):
    assigned, centres = clustered_households(spark, medium_dir)
    rows = [r for r in assigned.collect() if r.cluster is not None]
    assert rows and min(r[c] for r in rows for c in CLUSTER_FEATURES) >= 0
    assert min(r.households for r in centres.collect()) > len(rows) / 50


def test_no_households(spark):
    nothing = spark.createDataFrame([], "CONTROL long, RENT_AMOUNT long, HHINC_REC1 long, UTILCOSTS_SUMMER long, UTILCOSTS_WINTER long")
    assigned, centres = household_types(nothing, CLUSTER_FEATURES)
    assert assigned.count() == 0 and centres.count() == 0


def test_centres_summarise_the_assignment(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assigned, centres = clustered_households(spark, path)
    rows = assigned.collect()
    summary = {r.cluster: r for r in centres.collect()}
    members = {}
    for r in rows:
        if r.cluster is not None:
            members.setdefault(r.cluster, []).append(r)
    assert set(summary) == set(members)
    for j, group in members.items():
        assert summary[j].households == len(group)
        for c in CLUSTER_FEATURES:
            assert summary[j][f"mean_{c}"] == pytest.approx(np.mean([float(r[c]) for r in group]), rel=1e-9)

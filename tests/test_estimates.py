"""Approximate and random queries checked against exact brute-force answers.

The exact answers come from DuckDB over the same tables (the clean table
and the scatter points, each stated as SQL), so each check is independent
of the Spark plan that produced the estimate.
"""

from __future__ import annotations

import bisect
import math
import os
from collections import Counter, defaultdict

import pytest

from microtab.plans import area_stats
from microtab.plans.linking import CLEAN_ANALYSIS_TABLE_SQL
from microtab.plans.sql_common import with_clean
from oracle import duckdb_rows

FOLDERS = ("sf0.001", "odd")


def folder_path(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_units_within_three_percent(spark, folder):
    path = folder_path(folder)
    _, exact = duckdb_rows("SELECT BORO, count(DISTINCT CONTROL) FROM (" + CLEAN_ANALYSIS_TABLE_SQL + ") t "
                           "WHERE BORO IS NOT NULL GROUP BY BORO", path)
    got = {r.BORO: r.units for r in area_stats.approx_distinct_units(spark, path).collect()}
    assert set(got) == {b for b, _ in exact}
    for boro, n in exact:
        assert abs(got[boro] - n) <= math.ceil(0.03 * n), (boro, got[boro], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_rent_quantiles_rank_error(spark, folder):
    path = folder_path(folder)
    _, rows = duckdb_rows(with_clean("SELECT BORO, RENT_AMOUNT FROM clean "
                                     "WHERE BORO IS NOT NULL AND RENT_AMOUNT IS NOT NULL"), path)
    values = defaultdict(list)
    for boro, rent in rows:
        values[boro].append(rent)
    for v in values.values():
        v.sort()
    got = area_stats.approx_rent_quantiles(spark, path).collect()
    assert len(got) == 4 * len(values)
    assert {(r.BORO, r.q) for r in got} == {(b, q) for b in values for q in area_stats.QUANTILE_LEVELS}
    for r in got:
        v = values[r.BORO]
        n = len(v)
        below = bisect.bisect_left(v, r.value)
        at_or_below = bisect.bisect_right(v, r.value)
        assert at_or_below > below, "answer is not an observed rent"
        assert below <= r.q * n + 0.01 * n, (r, below, n)
        assert at_or_below >= r.q * n - 0.01 * n, (r, at_or_below, n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scatter_sample_is_a_bernoulli_subset(spark, folder):
    path = folder_path(folder)
    _, points = duckdb_rows(area_stats.SCATTER_PAIRS_SQL, path)
    population = Counter(points)
    per_pair = Counter(p[0] for p in points)
    sample = area_stats.scatter_sample(spark, path).collect()
    assert [f.name for f in area_stats.scatter_sample(spark, path).schema.fields] == ["pair", "x", "y"]
    drawn = Counter(tuple(r) for r in sample)
    for row, count in drawn.items():
        assert count <= population[row], row
    drawn_per_pair = Counter(r.pair for r in sample)
    for pair, n in per_pair.items():
        expected = n * 0.01
        assert abs(drawn_per_pair[pair] - expected) <= 4 * math.sqrt(expected) + 5, (pair, drawn_per_pair[pair], n)


def test_scatter_sample_with_seed_is_repeatable(spark):
    path = folder_path("sf0.001")
    first = sorted(tuple(r) for r in area_stats.scatter_sample(spark, path, seed=11).collect())
    second = sorted(tuple(r) for r in area_stats.scatter_sample(spark, path, seed=11).collect())
    assert first == second

"""Each query equals its reference SQL on the small tables and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys, so they exercise
the null handling, duplicate-key and multiset semantics of every query.
"""

from __future__ import annotations

import os

import pytest

from catalog import CATALOG
from oracle import assert_matches_sql

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CATALOG, ids=[c[0] for c in CATALOG])
def test_query_matches_sql(spark, folder, name, job, sql):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, path), sql, path, rel=1e-6)

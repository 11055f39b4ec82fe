"""Ranks, filled answers, response weights and the public file against their laws."""

from __future__ import annotations

import os
import random
import statistics

import pytest

from microtab.operators.ranks import with_rank


def tables_of(spark, folder, *names):
    return [spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{t}.parquet")) for t in names]


def test_ranks_of_a_group_spread_over_tasks(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, 1, 2, 3, 4]), i) for i in range(2000)]
    found = with_rank(spark.createDataFrame(rows, "g string, x long, i long").repartition(7), "g", ["x", "i"]).collect()
    expected = []
    for g in ("a", "b", None):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        expected += [(*r, rank, len(members)) for rank, r in enumerate(members)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def is_missing(answer, value):
    return value is None or (value < 0 and answer != "HHINC_REC1")

"""Standard errors reduce to the simple formula; rent estimates are accurate and know nothing of a unit's own rent."""

from __future__ import annotations

import math
import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from microtab.plans import estimates
from microtab.plans.estimates import estimate_rents
from oracle import assert_same_rows


def test_units_of_one_person_have_the_simple_error(spark, tmp_path):
    ages = [20, 31, 44, 58, 70, 81]
    occupied = "CONTROL long, RENT_AMOUNT long, GRENT long, UTILCOSTS_SUMMER long, UTILCOSTS_WINTER long, ANIMS long, LEASE_LENGTH long, " \
               "RODENTS_UNIT long, HHINC_REC1 long, UNIT_RATING long, HPROBCOUNT long"
    tables = {
        "occupied": spark.createDataFrame([(i, 1000, 1100, 10, 10, 2, 1, 2, 50, 5, None) for i in range(len(ages))], occupied),
        "allunits": spark.createDataFrame([(i, 1) for i in range(len(ages))], "CONTROL long, BORO long"),
        "person": spark.createDataFrame([(i, age, 1, 1) for i, age in enumerate(ages)], "CONTROL long, AGE_REC_P long, GENDER_P long, RACE_P long"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.metric: r for r in estimates.area_mean_errors(spark, str(tmp_path)).collect()}
    assert math.isclose(found["mean_age"].std_error, statistics.stdev(ages) / math.sqrt(len(ages)), rel_tol=1e-12)
    assert found["mean_rent"].std_error == 0.0 and found["mean_rent"].mean == 1000
    assert (found["mean_probs"].n, found["mean_probs"].units, found["mean_probs"].mean, found["mean_probs"].std_error) == (0, 0, None, None)


@pytest.fixture(scope="module")
def units(spark, medium_dir):
    return [spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("occupied", "allunits")]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_error_is_at_most_half_that_of_the_borough_median(spark, folder):
    tables = [spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{t}.parquet")) for t in ("occupied", "allunits")]
    boroughs = {r.CONTROL: r.BORO for r in tables[1].collect()}
    rows = estimate_rents(*tables).collect()
    assert sorted(r.CONTROL for r in rows) == sorted(r[0] for r in tables[0].select("CONTROL").distinct().collect())
    assert all(r.estimate is not None and r.estimate >= 0 for r in rows)
    reported = [r for r in rows if r.reported]
    assert all((r.RENT_AMOUNT is not None and r.RENT_AMOUNT >= 0) == r.reported for r in rows)
    rents = defaultdict(list)
    for r in reported:
        rents[boroughs.get(r.CONTROL)].append(r.RENT_AMOUNT)
    medians = {b: statistics.median(v) for b, v in rents.items()}
    plain = sum(abs(medians[boroughs.get(r.CONTROL)] - r.RENT_AMOUNT) for r in reported)
    assert sum(abs(r.estimate - r.RENT_AMOUNT) for r in reported) <= plain / 4


def test_own_rent_does_not_enter(spark, units):
    occupied, allunits = units
    before = estimate_rents(occupied, allunits)
    picked = [r.CONTROL for r in before.where("reported").orderBy(F.xxhash64("CONTROL")).limit(3).collect()]
    for control in picked:
        rent = F.when(F.col("CONTROL") == control, F.lit(59_999)).otherwise(F.col("RENT_AMOUNT"))
        after = estimate_rents(occupied.withColumn("RENT_AMOUNT", rent), allunits)
        values = [df.where(F.col("CONTROL") == control).first().estimate for df in (before, after)]
        assert values[0] == values[1]


def test_few_or_no_reported_rents(spark, units):
    occupied, allunits = units[0].limit(40), units[1]
    none = estimate_rents(occupied.withColumn("RENT_AMOUNT", F.lit(-2).cast("bigint")), allunits).collect()
    assert none and all(r.estimate is None and not r.reported for r in none)
    first = occupied.agg(F.min("CONTROL")).first()[0]
    one = estimate_rents(occupied.withColumn("RENT_AMOUNT", F.when(F.col("CONTROL") == first, 900).cast("bigint")), allunits).collect()
    assert all(r.estimate is not None and r.estimate >= 0 for r in one) and sum(r.reported for r in one) == 1
    assert estimate_rents(occupied.limit(0), allunits).count() == 0
    assert_same_rows(estimate_rents(occupied.unionByName(occupied), allunits), estimate_rents(occupied, allunits))

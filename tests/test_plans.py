"""Physical plans keep the work at the scans: filters pushed, columns pruned."""

from __future__ import annotations

import contextlib
import io
import os
import re

from microtab.plans import area_stats, ingest, linking
from microtab.plans.survey import HousingSurvey


def plan_text(df) -> str:
    """The formatted physical plan, whose scan nodes list every pushed filter in full."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_invalid_code_rules_reach_the_occupied_scan(spark):
    text = plan_text(linking.clean_analysis_table(spark, small()))
    assert "PushedFilters: [Or(IsNull(RENT_AMOUNT),Not(EqualTo(RENT_AMOUNT,-2)))" in text
    assert re.search(r"Not\(In\(GRENT, \[-?\d,-?\d,-?\d\]\)\)", text)


def test_narrow_statistic_reads_only_its_columns(spark):
    text = plan_text(area_stats.median_rent_by_area(spark, small()))
    schemas = read_schemas(text)
    assert schemas, text
    occupied = [s for s in schemas if "RENT_AMOUNT" in s]
    assert occupied and all("UNIT_RATING" not in s and "HPROBCOUNT" not in s for s in occupied)
    person = [s for s in schemas if "AGE_REC_P" in s or s == "CONTROL:bigint"]
    assert all("RACE_P" not in s for s in person)


def test_persons_of_a_very_large_unit_are_split(spark, medium_dir):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        # Many files, as Spark splits a key by the tasks that wrote it.
        tables = [spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("occupied", "allunits", "person")]
        clean = HousingSurvey.from_frames(*tables[:2], tables[2].repartition(16)).clean
        clean.collect()
        assert "skew=true" in clean._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_first_and_last_rows_join_only_their_keys(spark):
    for query in (linking.head_rows, linking.tail_rows):
        text = plan_text(query(spark, small()))
        assert text.count("PushedFilters: [In(CONTROL, [") == 3


def test_each_line_is_split_once(spark):
    for query in (ingest.csv_scan, ingest.person_file_scan, ingest.quarantine_bad_lines):
        # The plan's tree names no expressions; the details below it list each one where it runs.
        assert plan_text(query(spark, small())).count("regexp_extract_all") == 1


def test_key_is_looked_up_once_for_each_line(spark):
    assert plan_text(ingest.quarantine_bad_lines(spark, small())).count(", CONTROL)") == 1


def test_city_mean_without_rows(spark, tmp_path):
    for name in ("occupied", "allunits", "person"):
        spark.read.parquet(f"{small()}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    (row,) = area_stats.means_rollup_area(spark, str(tmp_path)).collect()
    assert row.level == "ALL" and set(row[1:]) == {None}


def test_household_sizes_group_the_units_without_joins(spark, small_dir):
    assert "Join" not in plan_text(linking.household_size_by_area(spark, small_dir))

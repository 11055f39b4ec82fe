"""Landing in one run or in many, stopped and repeated, leaves the same tables."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from microtab.plans import ingest
from microtab.sources.survey_store import SurveyStore, delivered_files
from microtab.sources.table_store import StoreRun, TableStore
from microtab.streaming.survey_stream import SURVEY_LINE_SCHEMA
from oracle import assert_same_rows

TABLES = ("deliveries", "occupied", "allunits", "person", "quarantine", "arrivals", "progress")


@pytest.fixture(scope="module")
def lines(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "survey_lines.parquet"))


def test_many_runs_with_a_stop_leave_the_tables_of_one(spark, lines, tmp_path, monkeypatch):
    once = SurveyStore(spark, str(tmp_path / "once"))
    once.land(lines)
    often = SurveyStore(spark, str(tmp_path / "often"), buckets=5)
    first, last = lines.agg(F.min("line_id"), F.max("line_id")).first()
    # The cuts fall inside files, so headers and lines come in different runs.
    for part in (3, 2, 1):
        seen = lines.where(F.col("line_id") <= last - (last - first) * part // 4)
        often.land(seen)
        often.land(seen)

    def stop(self):
        raise RuntimeError("stopped before the run was committed")

    before = {t: often.read(t).count() for t in TABLES}
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(StoreRun, "commit", stop)
        often.land(lines)
    assert {t: often.read(t).count() for t in TABLES} == before
    often.land(lines)
    for table in TABLES:
        assert assert_same_rows(often.read(table), once.read(table)) > 0
    assert often.runs() == list(range(7))
    assert_same_rows(ingest.landing_summary(often), ingest.landing_summary(once))


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), {"sums": "k long, n long"}, buckets=8)

    def add(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    for keys in (range(100), range(3, 4)):
        run = store.begin()
        run.merge("sums", spark.createDataFrame([(k, 1) for k in keys], "k long, n long"), "k", add)
        before = store.parts()["sums"]
        run.commit()
    after = store.parts()["sums"]
    assert sum(after[b] != before[b] for b in after) == 1 and len(after) == 8
    assert dict(map(tuple, store.read("sums").collect())) == {k: 1 + (k == 3) for k in range(100)}


def test_first_merge_computes_its_updates_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def key(k):
        computed.add(1)
        return k

    run = TableStore(spark, str(tmp_path), {"keys": "k long"}, buckets=8).begin()
    merged = run.merge("keys", spark.range(100).select(key("id").alias("k")), "k", lambda rows: rows.distinct())
    assert computed.value == 100 and {row.k for row in merged.collect()} == set(range(100))


def test_empty_landing(spark, lines, tmp_path):
    store = SurveyStore(spark, str(tmp_path))
    assert store.runs() == [] and store.read("occupied").count() == 0
    store.land(lines.limit(0))
    assert store.runs() == [0] and all(store.read(t).count() == 0 for t in TABLES)
    assert {tuple(r)[1:] for r in ingest.landing_summary(store).collect()} == {(0, 0, 0, 0, 0)}


def test_arrivals_of_odd_lines(spark, tmp_path):
    """Made-up deliveries: rejected, empty, repeated and null lines, a file cut between two runs and one delivered twice."""
    day, late = datetime(2023, 1, 3), datetime(2023, 3, 1)
    files = [
        ("occupied_w1_a.csv", day, ["CONTROL,GRENT", "1,2", "x,2", "", "1,2", None, '"3","1,000"']),
        ("occupied_w2_b.csv", day, ["CONTROL,GRENT", "x,2", "1"]),
        ("other_w1_c.csv", day, ["CONTROL", "1"]),
        ("allunits_x.csv", day, ["CONTROL,BORO", "1,2"]),
        ("allunits_w1_d.csv", None, ["CONTROL,BORO", "1,2"]),
        ("person_w1_e.csv", late, ["CONTROL,AGE_REC_P", "1,2", "2,3", "3,x"]),
        ("occupied_w1_a.csv", late, ["CONTROL,GRENT", "1,2"]),
    ]
    rows = [(name, number, line, at) for name, at, lines in files for number, line in enumerate(lines, start=1)]
    rows = [(i, *row) for i, row in enumerate(rows)]
    rows.append(rows[1])
    store = SurveyStore(spark, str(tmp_path))
    cut = next(i for i, name, number, *_ in rows if name.startswith("person") and number == 3)
    for part in ([r for r in rows if r[0] < cut], [r for r in rows if r[0] >= cut]):
        store.apply(spark.createDataFrame(part, SURVEY_LINE_SCHEMA), tables=("arrivals",)).commit()
    assert {tuple(r) for r in store.read("arrivals").collect()} == {("occupied", 1, 4, 0), ("allunits", None, 1, 0), ("person", 1, 2, 2)}


def test_only_rows_of_kept_tables_are_written(spark, lines, tmp_path):
    SurveyStore(spark, str(tmp_path)).land(lines, ("arrivals",))
    assert {path.name for path in tmp_path.glob("data/*/rows/place=*")} == {"place=person", "place=quarantine"}


def test_delivered_files_take_one_scan(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert delivered_files(ingest.survey_lines(spark, folder))._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1

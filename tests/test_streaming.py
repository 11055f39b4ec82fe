"""The landing stream: same tables as the batch jobs, however lines are cut and restarted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from microtab.plans import streams
from microtab.streaming.survey_stream import SurveyStream
from oracle import assert_matches_sql, assert_same_rows

SMALL = "sf0.001"


def folder_path(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_replayed_batch_is_not_applied_twice(spark, tmp_path):
    folder = folder_path(SMALL)
    lines = spark.read.parquet(f"{folder}/survey_lines.parquet")
    stream = SurveyStream(spark, f"{folder}/survey_lines.parquet*", str(tmp_path / "work"),
                          outputs=("occupied", "arrivals"))
    stream.process_batch(lines, 0)
    stream.process_batch(lines, 0)
    assert_matches_sql(stream.current("occupied"), streams.STREAM_OCCUPIED_UPSERT_SQL, folder)
    assert_matches_sql(stream.current("arrivals").select("kind", "week", "lines", "late_lines"),
                       streams.STREAM_ARRIVAL_COUNTS_SQL, folder)


def test_stream_counts_files_dated_long_before_others(spark, tmp_path):
    folder = folder_path(SMALL)
    lines = spark.read.parquet(f"{folder}/survey_lines.parquet")
    middle = lines.agg(F.avg("line_id")).first()[0]
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    for part, rows in enumerate((lines.where(F.col("line_id") < middle), lines.where(F.col("line_id") >= middle))):
        rows.coalesce(1).write.parquet(str(landing / f"part-{part}"))
        if part:
            for file in (landing / f"part-{part}").glob("*.parquet"):
                os.utime(file, (1_600_000_000, 1_600_000_000))
        stream = SurveyStream(spark, f"{landing}/*", work, ("arrivals",))
        stream.run_available()
    counts = stream.current("arrivals").select("kind", "week", "lines", "late_lines")
    assert_matches_sql(counts, streams.STREAM_ARRIVAL_COUNTS_SQL, folder)


def test_registered_stream_goes_on_where_it_stopped(spark, tmp_path):
    work, folder = str(tmp_path / "work"), folder_path(SMALL)
    first = streams.stream_occupied_upsert(spark, folder, work)
    again = streams.stream_occupied_upsert(spark, folder, work)
    assert_same_rows(first, again)
    assert SurveyStream(spark, folder, work).committed_versions() == [0]

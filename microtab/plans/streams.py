"""Streaming jobs over the survey lines as they land.

Each job runs :class:`microtab.streaming.survey_stream.SurveyStream` over a
folder's ``survey_lines`` table, processes everything that has landed and
returns the stored table. ``work`` is where a stream keeps its tables and its
progress: started again with the same one, it goes on from there. Without it a
new folder below the checkpoint root is taken, and everything is read anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from microtab.plans import ingest
from microtab.session import fresh_folder
from microtab.streaming.survey_stream import SurveyStream


def survey_line_source(folder: str) -> str:
    """Stream source pattern for the ``survey_lines`` table of ``folder``.

    A pattern rather than a plain path, so that the table may be a single
    Parquet file or a folder of part files. It matches this one name only.
    """
    return f"{folder.rstrip('/')}/survey_lines.parque[t]"


def run_stream(spark: SparkSession, folder: str, outputs: tuple[str, ...], name: str, work: str | None = None) -> SurveyStream:
    stream = SurveyStream(spark, survey_line_source(folder), work or fresh_folder(spark, name), outputs)
    stream.run_available()
    return stream


def stream_occupied_upsert(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Current occupied records kept by merging each landed batch by CONTROL."""
    stream = run_stream(spark, folder, ("occupied", "quarantine"), "stream-occupied-upsert", work)
    return stream.current("occupied")


def stream_arrival_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Accepted lines per kind and collection week, late lines counted apart."""
    stream = run_stream(spark, folder, ("arrivals",), "stream-arrival-counts", work)
    return stream.current("arrivals").select("kind", "week", "lines", "late_lines")


def stream_dashboard_refresh(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Borough profiles recomputed from the streamed, merged record kinds."""
    stream = run_stream(spark, folder, ("profiles",), "stream-dashboard-refresh", work)
    return stream.current("profiles")


# ---------------------------------------------------------------------------
# Reference SQL: after every landed line is processed, the stream's tables
# equal these batch queries over the whole table.

STREAM_OCCUPIED_UPSERT_SQL = ingest.UNIT_RECORD_UPSERT_SQL

STREAM_ARRIVAL_COUNTS_SQL = "WITH " + ingest.PARSED_CTE + """
SELECT kind, week, count(*) AS lines,
       count(*) FILTER (WHERE received_at >= TIMESTAMP '2023-01-02 00:00:00'
                                            + INTERVAL (7 * week) DAY + INTERVAL 14 DAY) AS late_lines
FROM parsed WHERE reason IS NULL AND delivery_rank = 1
GROUP BY kind, week
"""

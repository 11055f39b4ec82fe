"""Patterns for fields and integers on text that a survey file should not hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from microtab.sources.survey_files import FIELD_PATTERN, INTEGER_PATTERN, parse_lines


def test_integers_end_where_the_field_ends(spark):
    # Corrupted fields made up for the test: each ends in a line terminator.
    rows = spark.createDataFrame([("12",), ("-7",), ("12\r",), ("12\u0085",), ("12\u2028",), ("12\n",)], "field string")
    assert [r.field for r in rows.where(F.col("field").rlike(INTEGER_PATTERN)).collect()] == ["12", "-7"]


def test_very_many_quoted_sections_are_one_field(spark):
    rows = spark.createDataFrame([(',1,"2,3",' + '"a"b' * 100_000,)], "line string")
    fields = rows.select(F.regexp_extract_all("line", F.lit(FIELD_PATTERN), 1).alias("f")).first().f
    assert fields[:2] == ["1", '"2,3"'] and len(fields) == 3


def test_lines_without_a_key_are_rejected(spark):
    """Made-up lines whose header lacks the key, is missing, or whose key field is empty or null text."""
    rows = [("CONTROL,A", "1,2", None), ("A,CONTROL", "1,2", None), ("A,B", "1,2", "missing_key"), (None, "1,2", "field_count"), ("A,CONTROL", "1", "field_count"),
            ("A,CONTROL", "1, ", "missing_key"), ("A,CONTROL", "1,null", "missing_key"), ("A,CONTROL", "1,x", "bad_value"), ("CONTROL,CONTROL", ",2", "missing_key")]
    parsed = parse_lines(spark.createDataFrame(rows, "header string, line string, expected string"))
    assert [(r.reason, r.valid) for r in parsed.collect()] == [(reason, reason is None) for *_, reason in rows]

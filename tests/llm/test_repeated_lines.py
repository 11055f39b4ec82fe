"""Lines that many documents share, against SQL and on odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from microtab.llm import repeated_lines as lines
from oracle import assert_matches_sql


def test_report_matches_sql(spark, small_dir, medium_dir):
    for folder in (small_dir, medium_dir):
        assert_matches_sql(lines.repeated_line_report(spark, folder), lines.REPEATED_LINES_SQL, folder)


def test_odd_tables_keep_every_row(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert lines.repeated_line_report(spark, folder).count() == docs.count()


def test_common_lines_go_and_first_may_stay(spark):
    rows = [(i, f"own {i}\n  Shared LINE\t\n\nshared line", "x") for i in range(10)]
    rows += [(None, "shared line", "x"), (77, None, None), (78, "", "x"), (79, "\n\n", "x"), (80, "own\n" * 200 + "SHARED line", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep string")
    kept = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert kept[3].kept_lines == ["own 3", ""] and kept[3].n_lines == 4 and kept[3].keep == "x"
    assert kept[None].kept_lines == [] and kept[77].kept_lines == [""] and kept[79].kept_lines == ["", "", ""]
    assert kept[80].kept_lines == ["own"] * 200
    first = lines.drop_repeated_lines(docs.where("doc_id IS NOT NULL"), keep_first=True)
    assert [r.doc_id for r in first.where(F.exists("kept_lines", lambda x: F.lower(x).contains("shared"))).collect()] == [0]
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0

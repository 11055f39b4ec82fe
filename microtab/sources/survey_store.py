"""The survey tables kept by landing raw files run after run.

- ``occupied`` and ``allunits``: one current record per unit, the greatest
  (week, received_at, line_id) version winning, and how many there were;
- ``person``: every valid person line; ``quarantine``: every rejected line;
- ``deliveries``: each delivered file with its header and rank, so that a file
  delivered again is known as such and a line whose header came in an earlier
  run is still bound by name;
- ``arrivals``: valid lines and late ones per kind and collection week;
- ``progress``: the last line landed; ``profiles``: borough profiles, if a stream keeps them.

Redelivered files are skipped. Each line is split and typed once, and the stored
rows serve all tables, so landing in one run or in many gives the same tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from microtab.functions.codebooks import ALLUNITS_COLUMNS, LINKED_COLUMNS, OCCUPIED_COLUMNS, PERSON_COLUMNS
from microtab.operators.upsert import latest_per_key
from microtab.session import keep_small
from microtab.sources import survey_files as sf
from microtab.sources.table_store import StoreRun, TableStore

#: Later collection week, then later arrival, then later line.
VERSION_ORDER = ("week", "received_at", "line_id")

_SOURCE = "line_id long, file_name string, week long, received_at timestamp"


def _longs(columns: Iterable[str]) -> str:
    return ", ".join(f"{c} long" for c in columns)


SCHEMAS = {
    "deliveries": "file_name string, received_at timestamp, first_line_id long, header string, delivery_rank int",
    "occupied": f"{_longs(OCCUPIED_COLUMNS)}, {_SOURCE}, versions long",
    "allunits": f"{_longs(ALLUNITS_COLUMNS)}, {_SOURCE}, versions long",
    "person": f"{_longs(PERSON_COLUMNS)}, {_SOURCE}",
    "quarantine": f"{_SOURCE}, kind string, line_no long, reason string, line string",
    "progress": "line_id long",
    "arrivals": "kind string, week long, lines long, late_lines long",
    "profiles": "BORO string, mean_rent double, mean_pets double, mean_utilwinter double, mean_utilsummer double, mean_income double, "
                "mean_rating double, mean_rodents double, mean_probs double, mean_lease double, mean_age double, "
                "gender_distribution map<string,double>, race_distribution map<string,double>",
}

#: Week 1 of the collection calendar ends 7 days after this instant (UTC), week w 7 * w days after it. Lines
#: landing 14 days or more after the end of their week are late.
WEEK_ZERO = 1672617600  # 2023-01-02 00:00 UTC, in seconds, so that the session's time zone has no say
LATE_AFTER_DAYS = 14


def combine_deliveries(rows: DataFrame) -> DataFrame:
    """One row per delivery: its smallest line id, the header from whichever run had it, and its rank in the file name."""
    merged = rows.groupBy("file_name", "received_at").agg(F.min("first_line_id").alias("first_line_id"), F.max("header").alias("header"))
    return merged.withColumn("delivery_rank", F.row_number().over(Window.partitionBy("file_name").orderBy("first_line_id")))


def combine_records(rows: DataFrame) -> DataFrame:
    """The latest version of each unit and the number of versions so far."""
    columns = [c for c in rows.columns if c != "versions"]
    return latest_per_key(rows, "CONTROL", VERSION_ORDER, columns, counted="versions")


def combine_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("kind", "week").agg(F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))


def delivered_files(lines: DataFrame) -> DataFrame:
    """What ``lines`` hold of each delivery, in one pass: the smallest line id, the number of data lines and the header.

    The header line is a row of its own. It is part of the key, as an aggregate of text would sort the lines.
    """
    header = F.when(F.col("line_no") == 1, F.col("line")).alias("header")
    return lines.groupBy("file_name", "received_at", header).agg(F.min("line_id").alias("first_line_id"), F.count_if(sf.is_data_line()).alias("lines"))


def arrival_counts(files: DataFrame, rejected: DataFrame) -> DataFrame:
    """Valid lines and late lines per ``kind, week``: the data lines of ``files`` without the ``rejected`` ones."""
    counted = files.select("file_name", "received_at", "lines").unionByName(rejected.select("file_name", "received_at", F.lit(-1).alias("lines")))
    known = counted.select(sf.file_kind(F.col("file_name")).alias("kind"), sf.collection_week(F.col("file_name")).alias("week"), "received_at", "lines")
    end = F.timestamp_seconds(F.lit(WEEK_ZERO) + F.col("week") * F.lit(7 * 86400))
    late = F.col("received_at") >= end + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    counts = known.where(F.col("kind").isin(*sf.KIND_COLUMNS)).groupBy("kind", "week").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(late, F.col("lines")).otherwise(0)).alias("late_lines"))
    return counts.where("lines > 0")


def typed_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Data lines of first deliveries, typed; ``place`` is the kind of a valid line, else ``quarantine``.

    Columns that a kind lacks are null, and so are all values of a rejected
    line. Valid lines of a kind that is none of the three are left out.
    """
    first = sf.data_lines(lines, deliveries.where("delivery_rank = 1")).where("delivery_rank = 1")
    parsed = sf.with_values(sf.parse_lines(first.withColumns({"kind": sf.file_kind(F.col("file_name")), "week": sf.collection_week(F.col("file_name"))})))
    place = F.when(~F.col("valid"), "quarantine").when(F.col("kind").isin(*sf.KIND_COLUMNS), F.col("kind"))
    bound = []
    for column, value in zip(LINKED_COLUMNS, sf.bind_columns(LINKED_COLUMNS)):
        kinds = [kind for kind, columns in sf.KIND_COLUMNS.items() if column in columns]
        bound.append(F.when(F.col("valid") & F.col("kind").isin(*kinds), value).alias(column))
    return parsed.select("line_id", "file_name", "week", "received_at", "kind", "line_no", "reason",
                         F.when(~F.col("valid"), F.col("line")).alias("line"), *bound, place.alias("place")).where("place IS NOT NULL")


#: Tables that each run merges into; persons and quarantine only grow.
MERGED = ("occupied", "allunits", "arrivals")


class SurveyStore(TableStore):
    """Survey tables below ``folder``, merged from raw lines."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        super().__init__(spark, folder, SCHEMAS, buckets)

    def apply(self, lines: DataFrame, run: int | None = None, tables: Iterable[str] = MERGED) -> StoreRun:
        """Merge ``lines`` into the tables, to be committed by the caller.

        Runs take the lines in the order of line_id, each line once. ``tables``
        are the merged tables to keep; persons and quarantine are always kept.
        """
        change = self.begin(run)
        files = keep_small(delivered_files(lines))
        deliveries = change.merge("deliveries", files.withColumn("delivery_rank", F.lit(0)), "file_name", combine_deliveries)
        typed = typed_lines(lines, deliveries).where(F.col("place").isin("person", "quarantine", *tables))
        stored = change.split(typed, "place", ("person", "quarantine"))
        for table in ("occupied", "allunits"):
            if table in tables:
                records = stored.where(F.col("place") == table).withColumn("versions", F.lit(1).cast("long"))
                change.merge(table, records, "CONTROL", combine_records)
        if "arrivals" in tables:
            first = deliveries.where("delivery_rank = 1").select("file_name", "received_at")
            counts = arrival_counts(files.join(first, ["file_name", "received_at"], "left_semi"), stored.where("place = 'quarantine'"))
            change.replace("arrivals", combine_arrivals(change.read("arrivals").unionByName(counts)))
        return change

    def land(self, lines: DataFrame, tables: Iterable[str] = MERGED) -> int:
        """Land those of ``lines`` that are newer than all landed before; returns the number of the run.

        Line ids grow with delivery, so the lines already landed are those up to
        the last id stored, and the filter reaches the scan. A run that stopped
        halfway left no trace and is made up for by the next.
        """
        last = self.read("progress").agg(F.max("line_id")).first()[0]
        fresh = lines if last is None else lines.where(F.col("line_id") > last)
        change = self.apply(fresh, tables=tables)
        landed = fresh.select("line_id").unionByName(self.read("progress"))
        change.replace("progress", landed.agg(F.max("line_id").alias("line_id")).where("line_id IS NOT NULL"))
        change.commit()
        return change.run

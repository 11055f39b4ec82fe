"""Landing raw survey files: typed tables, quarantine, header and delivery checks, revisions.

All jobs read the ``survey_lines`` table (one row per delivered line) and
share the parsing rules of :mod:`microtab.sources.survey_files`.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.functions.codebooks import LINKED_COLUMNS, OCCUPIED_COLUMNS
from microtab.session import fresh_folder
from microtab.sources import survey_files as sf
from microtab.sources.survey_store import MERGED, SurveyStore
from microtab.sources.tables import read_table


def survey_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_lines")


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied-unit files read into typed records (all deliveries, valid lines)."""
    return sf.typed_records(sf.parsed_lines(survey_lines(spark, folder)), "occupied")


def allunits_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-frame files read into typed records (all deliveries, valid lines)."""
    return sf.typed_records(sf.parsed_lines(survey_lines(spark, folder)), "allunits")


def person_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Person files read into typed records (all deliveries, valid lines)."""
    return sf.typed_records(sf.parsed_lines(survey_lines(spark, folder)), "person")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line that cannot be read as a record, with the reason."""
    return sf.quarantine(sf.parsed_lines(survey_lines(spark, folder)))


def header_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's header against its kind's expected columns."""
    return sf.header_check(sf.deliveries(survey_lines(spark, folder)))


def redelivered_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed more than once, and whether every copy holds the same lines.

    Copies are identical when every ``(line_no, line)`` pair of the file is
    present in all of its deliveries. Only lines of redelivered files are
    compared, grouped by file, line number and text, so one large file is
    spread over many keys.
    """
    lines = survey_lines(spark, folder)
    table = sf.deliveries(lines)
    files = (table.groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("deliveries"),
                  F.min("received_at").alias("first_received_at"),
                  F.max("received_at").alias("last_received_at"))
             .where(F.col("deliveries") > 1))
    repeated = lines.join(files.select("file_name"), "file_name", "left_semi")
    pairs = repeated.select("file_name", "received_at", "line_no", "line").distinct()
    presence = (pairs.groupBy("file_name", "line_no", "line").agg(F.count(F.lit(1)).alias("present"))
                .groupBy("file_name").agg(F.min("present").alias("least_present")))
    return (files.join(presence, "file_name", "left")
            .select("file_name", sf.file_kind(F.col("file_name")).alias("kind"),
                    F.col("deliveries").cast("bigint"), "first_received_at", "last_received_at",
                    (F.col("least_present") == F.col("deliveries")).alias("identical")))


def land_survey_files(spark: SparkSession, folder: str, target: str, tables: Iterable[str] = MERGED) -> SurveyStore:
    """Job: land what is new in the survey files of ``folder`` in the tables below ``target``.

    The first run lands everything, later runs the lines delivered since. A run
    that stops halfway leaves the tables as they were; the next makes up for it.
    Every run must keep the same merged ``tables``.
    """
    store = SurveyStore(spark, target)
    store.land(survey_lines(spark, folder), tables)
    return store


def landed(spark: SparkSession, folder: str, *tables: str) -> SurveyStore:
    """The survey files of ``folder``, landed in new tables below the checkpoint root."""
    return land_survey_files(spark, folder, fresh_folder(spark, "survey-tables"), tables)


def unit_record_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Original and corrected occupied records merged into one stored record per unit."""
    return landed(spark, folder, "occupied").read("occupied").select(*OCCUPIED_COLUMNS, "week", "received_at", "versions")


def survey_tables_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the four tables that landing leaves behind: units, unit frame, persons and rejected lines."""
    store, parts = landed(spark, folder, "occupied", "allunits"), []
    for table in ("occupied", "allunits", "person", "quarantine"):
        rows = store.read(table)
        columns = {c: F.col(c) if c in rows.columns else F.lit(None).cast("long") for c in LINKED_COLUMNS}
        texts = {c: F.col(c) if c in rows.columns else F.lit(None).cast("string") for c in ("reason", "line")}
        parts.append(rows.select(F.lit(table).alias("table_name"), "line_id", "file_name", sf.file_kind(F.col("file_name")).alias("kind"),
                                 *[value.alias(c) for c, value in (columns | texts).items()]))
    return reduce(DataFrame.unionByName, parts)


def landing_summary(store: SurveyStore) -> DataFrame:
    """Per kind: data lines, accepted, rejected, final rows and redelivered files, all from the stored tables."""
    kinds = store.spark.createDataFrame([(k,) for k in sf.KIND_COLUMNS], "kind string")
    units = [store.read(t).agg(F.lit(t).alias("kind"), F.sum("versions").alias("accepted"), F.count("*").alias("final_rows")) for t in ("occupied", "allunits")]
    persons = store.read("person").agg(F.lit("person").alias("kind"), F.count("*").alias("accepted"), F.count("*").alias("final_rows"))
    rejected = store.read("quarantine").groupBy("kind").agg(F.count("*").alias("rejected"))
    again = (store.read("deliveries").where("delivery_rank = 2").groupBy(sf.file_kind(F.col("file_name")).alias("kind"))
             .agg(F.count("*").alias("redelivered_files")))
    both = kinds.join(reduce(DataFrame.unionByName, [*units, persons]), "kind").join(rejected, "kind", "left").join(again, "kind", "left").fillna(0)
    return both.select("kind", (F.col("accepted") + F.col("rejected")).alias("data_lines"), "accepted", "rejected", "final_rows", "redelivered_files")


def survey_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """What landing the survey files yields per kind (first deliveries only)."""
    return landing_summary(landed(spark, folder, "occupied", "allunits"))


# ---------------------------------------------------------------------------
# Reference SQL

_MISSING = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL')"

PARSED_CTE = """
dels AS (
  SELECT file_name, received_at, min(line_id) AS first_line_id,
         max(CASE WHEN line_no = 1 THEN line END) AS header
  FROM survey_lines GROUP BY file_name, received_at
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY first_line_id) AS delivery_rank FROM dels),
data AS (
  SELECT l.line_id, l.file_name, l.line_no, l.line, l.received_at, r.header, r.delivery_rank,
         split_part(l.file_name, '_', 1) AS kind,
         CAST(regexp_extract(l.file_name, '_w([0-9]+)', 1) AS BIGINT) AS week,
         list_transform(regexp_extract_all(',' || l.line, ',([^,"]*(?:"[^"]*(?:"|$)[^,"]*)*)', 1),
                        lambda f: replace(f, '"', '')) AS fields,
         string_split(r.header, ',') AS names
  FROM survey_lines l LEFT JOIN ranked r ON r.file_name = l.file_name AND r.received_at = l.received_at
  WHERE l.line_no > 1 AND l.line <> ''
),
parsed AS (
  SELECT *,
    CASE WHEN header IS NULL OR len(fields) <> len(names) THEN 'field_count'
         WHEN NOT list_contains(names, 'CONTROL')
              OR trim(fields[list_position(names, 'CONTROL')], ' ') IN """ + _MISSING + """ THEN 'missing_key'
         WHEN len(list_filter(fields, lambda f: NOT (trim(f, ' ') IN """ + _MISSING + """
              OR regexp_matches(replace(trim(f, ' '), ',', ''), '^-?[0-9]{1,18}$')))) > 0 THEN 'bad_value'
    END AS reason
  FROM data
)"""


def _bound(c: str) -> str:
    f = f"fields[list_position(names, '{c}')]"
    return (f"TRY_CAST(CASE WHEN list_contains(names, '{c}') AND trim({f}, ' ') NOT IN {_MISSING} "
            f"THEN replace(trim({f}, ' '), ',', '') END AS BIGINT) AS {c}")


def _scan_sql(kind: str) -> str:
    cols = ", ".join(_bound(c) for c in sf.KIND_COLUMNS[kind])
    return ("WITH " + PARSED_CTE + f"\nSELECT line_id, file_name, {cols} FROM parsed "
            f"WHERE kind = '{kind}' AND reason IS NULL")


CSV_SCAN_SQL = _scan_sql("occupied")
ALLUNITS_FILE_SCAN_SQL = _scan_sql("allunits")
PERSON_FILE_SCAN_SQL = _scan_sql("person")

QUARANTINE_BAD_LINES_SQL = ("WITH " + PARSED_CTE +
                            "\nSELECT line_id, file_name, line_no, reason, line FROM parsed WHERE reason IS NOT NULL")

HEADER_SCHEMA_CHECK_SQL = "WITH " + PARSED_CTE + """,
expected AS (
  SELECT 'occupied' AS kind, ['CONTROL', 'RENT_AMOUNT', 'GRENT', 'UTILCOSTS_SUMMER', 'UTILCOSTS_WINTER', 'ANIMS',
         'LEASE_LENGTH', 'RODENTS_UNIT', 'HHINC_REC1', 'UNIT_RATING', 'HPROBCOUNT'] AS cols
  UNION ALL SELECT 'allunits', ['CONTROL', 'BORO']
  UNION ALL SELECT 'person', ['CONTROL', 'AGE_REC_P', 'GENDER_P', 'RACE_P']
),
firsts AS (
  SELECT r.file_name, split_part(r.file_name, '_', 1) AS kind, string_split(r.header, ',') AS columns,
         coalesce(e.cols, []::VARCHAR[]) AS cols
  FROM ranked r LEFT JOIN expected e ON e.kind = split_part(r.file_name, '_', 1) WHERE r.delivery_rank = 1
)
SELECT file_name, kind, columns,
       list_filter(cols, lambda x: NOT list_contains(columns, x)) AS missing,
       list_filter(columns, lambda x: NOT list_contains(cols, x)) AS extra,
       len(list_filter(cols, lambda x: NOT list_contains(columns, x))) = 0
         AND len(list_filter(columns, lambda x: NOT list_contains(cols, x))) = 0
         AND len(columns) = len(cols) AND columns <> cols AS reordered
FROM firsts
"""

REDELIVERED_FILE_CHECK_SQL = """
WITH dels AS (SELECT file_name, received_at, min(line_id) AS first_line_id FROM survey_lines GROUP BY 1, 2),
files AS (SELECT file_name, count(*) AS deliveries, min(received_at) AS first_received_at,
                 max(received_at) AS last_received_at FROM dels GROUP BY 1 HAVING count(*) > 1),
pairs AS (SELECT DISTINCT file_name, received_at, line_no, line FROM survey_lines
          WHERE file_name IN (SELECT file_name FROM files)),
presence AS (SELECT file_name, line_no, line, count(*) AS present FROM pairs GROUP BY 1, 2, 3)
SELECT f.file_name, split_part(f.file_name, '_', 1) AS kind, f.deliveries, f.first_received_at, f.last_received_at,
       (SELECT min(present) FROM presence p WHERE p.file_name = f.file_name) = f.deliveries AS identical
FROM files f
"""

UNIT_RECORD_UPSERT_SQL = "WITH " + PARSED_CTE + """,
records AS (
  SELECT line_id, week, received_at, """ + ", ".join(_bound(c) for c in OCCUPIED_COLUMNS) + """
  FROM parsed WHERE kind = 'occupied' AND reason IS NULL AND delivery_rank = 1
),
ranked_records AS (
  SELECT *, row_number() OVER (PARTITION BY CONTROL ORDER BY week DESC, received_at DESC, line_id DESC) AS rn,
         count(*) OVER (PARTITION BY CONTROL) AS versions
  FROM records
)
SELECT """ + ", ".join(OCCUPIED_COLUMNS) + """, week, received_at, versions FROM ranked_records WHERE rn = 1
"""

def records_sql(kind: str, current: bool = False) -> str:
    """Valid records of first deliveries of one kind; with ``current`` the latest of each unit alone."""
    latest = "QUALIFY row_number() OVER (PARTITION BY CONTROL ORDER BY week DESC, received_at DESC, line_id DESC) = 1"
    return f"""{kind}_records AS (
  SELECT line_id, file_name, week, received_at, {", ".join(_bound(c) for c in sf.KIND_COLUMNS[kind])}
  FROM parsed WHERE kind = '{kind}' AND reason IS NULL AND delivery_rank = 1 {latest if current and kind != "person" else ""}
)"""


def _record_sql(kind: str, table: str) -> str:
    """The stored records of one table in the columns of all."""
    columns = ", ".join(c if c in sf.KIND_COLUMNS.get(kind, ()) else f"CAST(NULL AS BIGINT) AS {c}" for c in LINKED_COLUMNS)
    return (f"SELECT '{table}' AS table_name, line_id, file_name, '{kind}' AS kind, {columns}, CAST(NULL AS VARCHAR) AS reason, "
            f"CAST(NULL AS VARCHAR) AS line FROM {kind}_records")


SURVEY_TABLES_LANDING_SQL = "WITH " + PARSED_CTE + ", " + ", ".join(records_sql(kind, current=True) for kind in sf.KIND_COLUMNS) + "\n" + "\nUNION ALL\n".join(_record_sql(kind, kind) for kind in sf.KIND_COLUMNS) + """
UNION ALL
SELECT 'quarantine', line_id, file_name, kind, """ + ", ".join("NULL" for _ in LINKED_COLUMNS) + """, reason, line
FROM parsed WHERE reason IS NOT NULL AND delivery_rank = 1
"""

SURVEY_FILE_INGEST_SQL = "WITH " + PARSED_CTE + """,
kinds AS (SELECT unnest(['occupied', 'allunits', 'person']) AS kind),
firsts AS (SELECT *, """ + _bound("CONTROL") + """ FROM parsed WHERE delivery_rank = 1),
counts AS (
  SELECT kind, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
         count(DISTINCT CONTROL) FILTER (WHERE reason IS NULL) AS distinct_keys
  FROM firsts GROUP BY kind
),
redelivered AS (SELECT split_part(file_name, '_', 1) AS kind, count(*) AS n FROM ranked WHERE delivery_rank = 2 GROUP BY 1)
SELECT k.kind, coalesce(c.data_lines, 0) AS data_lines, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.data_lines, 0) - coalesce(c.accepted, 0) AS rejected,
       CASE WHEN k.kind = 'person' THEN coalesce(c.accepted, 0) ELSE coalesce(c.distinct_keys, 0) END AS final_rows,
       coalesce(r.n, 0) AS redelivered_files
FROM kinds k LEFT JOIN counts c ON c.kind = k.kind LEFT JOIN redelivered r ON r.kind = k.kind
"""

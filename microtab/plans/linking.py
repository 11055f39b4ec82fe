"""Jobs on the linked tables: joins, cleaning steps and inspection tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.functions.codebooks import (
    ALLUNITS_COLUMNS, BOROUGH_LABELS, CODEBOOKS, INVALID_CODES, LINKED_COLUMNS, OCCUPIED_COLUMNS,
    PERSON_COLUMNS, SENTINEL_RULES, decode,
)
from microtab.operators.clean import cleaning_steps, decode_labels, drop_sentinels, recode_indicators
from microtab.operators.describe import (
    code_counts, column_profile as profile_columns, duplicate_keys, null_profile, ordered_slice,
)
from microtab.operators.link import join_match_audit as match_audit, key_multiplicities, link
from microtab.plans.sql_common import (
    BORO_LABEL_SQL, GENDER_LABEL_SQL, LINKED_CTE, RACE_LABEL_SQL, with_clean,
)
from microtab.plans.survey import HousingSurvey
from microtab.session import fresh_folder
from microtab.sources.tables import read_allunits, read_occupied, read_person

# ---------------------------------------------------------------------------
# Joins


def join_units(spark: SparkSession, folder: str) -> DataFrame:
    """Each occupied-unit record linked to its unit-frame record on CONTROL."""
    return HousingSurvey(spark, folder).linked_units


JOIN_UNITS_SQL = """
SELECT o.*, a.BORO FROM occupied o JOIN allunits a ON a.CONTROL = o.CONTROL
"""


def join_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Linked units with their persons: the person grain, codes unchanged."""
    return HousingSurvey(spark, folder).linked


JOIN_PERSONS_SQL = "WITH " + LINKED_CTE + "\nSELECT * FROM linked"


def decode_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with their unit's borough, borough/gender/race codes as labels."""
    frame_persons = link(read_allunits(spark, folder), read_person(spark, folder), "CONTROL")
    return decode_labels(frame_persons, CODEBOOKS).select("CONTROL", "BORO", "AGE_REC_P", "GENDER_P", "RACE_P")


DECODE_LABELS_SQL = f"""
SELECT a.CONTROL, {BORO_LABEL_SQL.format(c='a.BORO')} AS BORO, p.AGE_REC_P,
       {GENDER_LABEL_SQL.format(c='p.GENDER_P')} AS GENDER_P, {RACE_LABEL_SQL.format(c='p.RACE_P')} AS RACE_P
FROM allunits a JOIN person p ON p.CONTROL = a.CONTROL
"""


def recode_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Pet and rodent answers as 1/0 so their mean is a rate."""
    return recode_indicators(read_occupied(spark, folder)).select("CONTROL", "ANIMS", "RODENTS_UNIT")


RECODE_INDICATOR_SQL = """
SELECT CONTROL, CASE WHEN ANIMS = 2 THEN 0 ELSE ANIMS END AS ANIMS,
       CASE WHEN RODENTS_UNIT = 2 THEN 0 ELSE RODENTS_UNIT END AS RODENTS_UNIT
FROM occupied
"""

# The two halves of the cleaning rules: single codes and code sets.
SINGLE_CODE_RULES = tuple((c, codes) for c, codes in SENTINEL_RULES if len(codes) == 1)
CODE_SET_RULES = tuple((c, codes) for c, codes in SENTINEL_RULES if len(codes) > 1)


def drop_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied records without the not-reported rent or an invalid pet answer."""
    return drop_sentinels(read_occupied(spark, folder), SINGLE_CODE_RULES)


DROP_SENTINEL_SQL = """
SELECT * FROM occupied
WHERE (RENT_AMOUNT IS NULL OR RENT_AMOUNT <> -2) AND (ANIMS IS NULL OR ANIMS <> -1)
"""


def drop_sentinel_set(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied records without invalid utilities, lease length or gross rent codes."""
    return drop_sentinels(read_occupied(spark, folder), CODE_SET_RULES)


DROP_SENTINEL_SET_SQL = """
SELECT * FROM occupied
WHERE (UTILCOSTS_SUMMER IS NULL OR UTILCOSTS_SUMMER NOT IN (-2, -3))
  AND (UTILCOSTS_WINTER IS NULL OR UTILCOSTS_WINTER NOT IN (-2, -3))
  AND (LEASE_LENGTH IS NULL OR LEASE_LENGTH NOT IN (-2, -1))
  AND (GRENT IS NULL OR GRENT NOT IN (-2, -3, -1))
"""


def clean_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """The person-grain analysis table: linked, cleaned and decoded."""
    return HousingSurvey(spark, folder).clean


CLEAN_ANALYSIS_TABLE_SQL = with_clean("SELECT * FROM clean")


def write_clean_table(spark: SparkSession, folder: str, target: str) -> str:
    """Write the clean table as Parquet for reuse by later statistics.

    The folder is replaced as a whole, so a rerun after a failure leaves no
    partial or doubled rows; readers of ``target`` get the linked, cleaned
    and decoded person rows.
    """
    clean_analysis_table(spark, folder).write.mode("overwrite").parquet(target)
    return target


def clean_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table written once below the checkpoint root and read back.

    Later statistics can start from the written table instead of the joins;
    reading it back also cuts the plan's lineage.
    """
    target = write_clean_table(spark, folder, fresh_folder(spark, "clean-table"))
    return spark.read.parquet(target).select(*LINKED_COLUMNS)


CLEAN_TABLE_SINK_SQL = CLEAN_ANALYSIS_TABLE_SQL


# ---------------------------------------------------------------------------
# Audits of the joins and the cleaning


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Linked person rows each invalid-code rule removes, in rule order."""
    return cleaning_steps(HousingSurvey(spark, folder).weighted_linked(), weight="persons")


CLEANING_AUDIT_SQL = "WITH " + LINKED_CTE + """,
flags AS (
  SELECT coalesce(RENT_AMOUNT = -2, false) AS r1,
         coalesce(UTILCOSTS_SUMMER IN (-2, -3), false) AS r2,
         coalesce(UTILCOSTS_WINTER IN (-2, -3), false) AS r3,
         coalesce(ANIMS = -1, false) AS r4,
         coalesce(LEASE_LENGTH IN (-2, -1), false) AS r5,
         coalesce(GRENT IN (-2, -3, -1), false) AS r6
  FROM linked
),
steps AS (
  SELECT 1 AS step, 'RENT_AMOUNT' AS rule, count(*) FILTER (WHERE true) AS rows_in,
         count(*) FILTER (WHERE r1) AS dropped FROM flags
  UNION ALL SELECT 2, 'UTILCOSTS_SUMMER', count(*) FILTER (WHERE NOT r1), count(*) FILTER (WHERE NOT r1 AND r2) FROM flags
  UNION ALL SELECT 3, 'UTILCOSTS_WINTER', count(*) FILTER (WHERE NOT (r1 OR r2)),
         count(*) FILTER (WHERE NOT (r1 OR r2) AND r3) FROM flags
  UNION ALL SELECT 4, 'ANIMS', count(*) FILTER (WHERE NOT (r1 OR r2 OR r3)),
         count(*) FILTER (WHERE NOT (r1 OR r2 OR r3) AND r4) FROM flags
  UNION ALL SELECT 5, 'LEASE_LENGTH', count(*) FILTER (WHERE NOT (r1 OR r2 OR r3 OR r4)),
         count(*) FILTER (WHERE NOT (r1 OR r2 OR r3 OR r4) AND r5) FROM flags
  UNION ALL SELECT 6, 'GRENT', count(*) FILTER (WHERE NOT (r1 OR r2 OR r3 OR r4 OR r5)),
         count(*) FILTER (WHERE NOT (r1 OR r2 OR r3 OR r4 OR r5) AND r6) FROM flags
)
SELECT CAST(step AS INTEGER) AS step, rule, rows_in, dropped, rows_in - dropped AS rows_out FROM steps
"""


def join_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each inner join loses, per side, with their distinct keys."""
    s = HousingSurvey(spark, folder)
    return match_audit(s.occupied, s.allunits, s.person)


JOIN_MATCH_AUDIT_SQL = """
WITH units AS (SELECT o.CONTROL FROM occupied o JOIN allunits a ON a.CONTROL = o.CONTROL)
SELECT 'occupied' AS side, (SELECT count(*) FROM occupied) AS rows, count(*) AS unmatched,
       count(DISTINCT CONTROL) AS unmatched_keys
FROM occupied o WHERE NOT EXISTS (SELECT 1 FROM allunits a WHERE a.CONTROL = o.CONTROL)
UNION ALL
SELECT 'allunits', (SELECT count(*) FROM allunits), count(*), count(DISTINCT CONTROL)
FROM allunits a WHERE NOT EXISTS (SELECT 1 FROM occupied o WHERE o.CONTROL = a.CONTROL)
UNION ALL
SELECT 'person', (SELECT count(*) FROM person), count(*), count(DISTINCT CONTROL)
FROM person p WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CONTROL = p.CONTROL)
UNION ALL
SELECT 'units', (SELECT count(*) FROM units), count(*), count(DISTINCT CONTROL)
FROM units u WHERE NOT EXISTS (SELECT 1 FROM person p WHERE p.CONTROL = u.CONTROL)
"""


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Unit keys repeated within occupied or allunits, and whether copies agree."""
    return (duplicate_keys(read_occupied(spark, folder), "occupied")
            .unionByName(duplicate_keys(read_allunits(spark, folder), "allunits")))


DUPLICATE_KEY_AUDIT_SQL = """
SELECT 'occupied' AS table_name, CONTROL, count(*) AS copies,
       count(DISTINCT (RENT_AMOUNT, GRENT, UTILCOSTS_SUMMER, UTILCOSTS_WINTER, ANIMS, LEASE_LENGTH,
                       RODENTS_UNIT, HHINC_REC1, UNIT_RATING, HPROBCOUNT)) = 1 AS identical
FROM occupied GROUP BY CONTROL HAVING count(*) > 1
UNION ALL
SELECT 'allunits', CONTROL, count(*), count(DISTINCT ROW(BORO)) = 1
FROM allunits GROUP BY CONTROL HAVING count(*) > 1
"""


def input_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and nulls per column of the three inputs, before any join."""
    return (null_profile(read_occupied(spark, folder), "occupied")
            .unionByName(null_profile(read_allunits(spark, folder), "allunits"))
            .unionByName(null_profile(read_person(spark, folder), "person")))


def _null_profile_sql(table: str, columns) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) - count({c}) AS nulls FROM {table}" for c in columns)


INPUT_NULL_PROFILE_SQL = "\nUNION ALL\n".join([
    _null_profile_sql("occupied", OCCUPIED_COLUMNS),
    _null_profile_sql("allunits", ALLUNITS_COLUMNS),
    _null_profile_sql("person", PERSON_COLUMNS),
])


def sentinel_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each invalid-answer code occurs per occupied column, and
    whether the cleaning rules drop it."""
    occupied = read_occupied(spark, folder)
    columns = [c for c in OCCUPIED_COLUMNS if c != "CONTROL"]
    counts = code_counts(occupied, {c: INVALID_CODES for c in columns})
    dropping = [(c, code) for c, codes in SENTINEL_RULES for code in codes]
    dropped = F.lit(False)
    for c, code in dropping:
        dropped = dropped | ((F.col("column_name") == c) & (F.col("code") == code))
    return counts.withColumn("dropped", dropped)


SENTINEL_CODE_COUNTS_SQL = """
WITH long AS (
  UNPIVOT (SELECT RENT_AMOUNT, GRENT, UTILCOSTS_SUMMER, UTILCOSTS_WINTER, ANIMS, LEASE_LENGTH,
                  RODENTS_UNIT, HHINC_REC1, UNIT_RATING, HPROBCOUNT FROM occupied)
  ON COLUMNS(*) INTO NAME column_name VALUE code
)
SELECT column_name, code, count(*) AS rows,
       (column_name, code) IN (('RENT_AMOUNT', -2), ('ANIMS', -1), ('UTILCOSTS_SUMMER', -2),
         ('UTILCOSTS_SUMMER', -3), ('UTILCOSTS_WINTER', -2), ('UTILCOSTS_WINTER', -3),
         ('LEASE_LENGTH', -1), ('LEASE_LENGTH', -2), ('GRENT', -1), ('GRENT', -2), ('GRENT', -3)) AS dropped
FROM long WHERE code IN (-1, -2, -3) GROUP BY column_name, code
"""


def unmapped_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Category codes the codebooks do not label, with their row counts."""
    allunits = read_allunits(spark, folder)
    person = read_person(spark, folder)
    parts = [
        _unmapped(allunits, "BORO"),
        _unmapped(person, "GENDER_P"),
        _unmapped(person, "RACE_P"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unmapped(df: DataFrame, column: str) -> DataFrame:
    codes = list(CODEBOOKS[column])
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*codes))
            .groupBy(c.alias("code")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(column).alias("column_name"), F.col("code").cast("bigint"), "rows"))


UNMAPPED_CODE_REPORT_SQL = """
SELECT 'BORO' AS column_name, BORO AS code, count(*) AS rows FROM allunits
WHERE BORO IS NOT NULL AND BORO NOT IN (1, 2, 3, 4, 5) GROUP BY BORO
UNION ALL
SELECT 'GENDER_P', GENDER_P, count(*) FROM person
WHERE GENDER_P IS NOT NULL AND GENDER_P NOT IN (1, 2, 3) GROUP BY GENDER_P
UNION ALL
SELECT 'RACE_P', RACE_P, count(*) FROM person
WHERE RACE_P IS NOT NULL AND RACE_P NOT IN (1, 2, 3, 4, 5, 6) GROUP BY RACE_P
"""

# ---------------------------------------------------------------------------
# Inspection of the linked table


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Name, position, type and non-null count of each linked column."""
    s = HousingSurvey(spark, folder)
    return profile_columns(s.weighted_linked(), s.linked.schema, weight="persons")


COLUMN_PROFILE_SQL = "WITH " + LINKED_CTE + ",\ncounts AS (SELECT " + ", ".join(
    f"count({c}) AS c{i}" for i, c in enumerate(LINKED_COLUMNS, start=1)) + " FROM linked)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS name, 'bigint' AS type, c{i} AS non_null FROM counts"
        for i, c in enumerate(LINKED_COLUMNS, start=1))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the linked person-grain table."""
    s = HousingSurvey(spark, folder)
    m = key_multiplicities(s.occupied, s.allunits, s.person)
    rows = F.coalesce(F.sum(F.col("occupied_rows") * F.col("allunits_rows") * F.col("person_rows")), F.lit(0))
    return m.agg(rows.cast("bigint").alias("rows")).select(
        "rows", F.lit(len(LINKED_COLUMNS)).cast("bigint").alias("columns"))


TABLE_SHAPE_SQL = "WITH " + LINKED_CTE + "\nSELECT count(*) AS rows, CAST(15 AS BIGINT) AS columns FROM linked"


def edge_of_linked(survey: HousingSurvey, n: int, from_end: bool) -> DataFrame:
    """The first or last ``n`` linked rows in ascending order of all fifteen columns.

    The key comes first in that order, and every linked key has at least one row,
    so the rows wanted belong to the ``n`` outermost keys that all three tables
    have. Counting rows per key finds these; only their rows are then joined.
    """
    rows = key_multiplicities(survey.occupied, survey.allunits, survey.person)
    linked = rows.where("occupied_rows > 0 AND allunits_rows > 0 AND person_rows > 0 AND CONTROL IS NOT NULL")
    outermost = linked.orderBy(F.col("CONTROL").desc() if from_end else F.col("CONTROL").asc()).limit(n)
    keys = [row.CONTROL for row in outermost.select("CONTROL").collect()]
    wanted = [table.where(F.col("CONTROL").isin(keys)) for table in (survey.occupied, survey.allunits, survey.person)]
    return ordered_slice(HousingSurvey.from_frames(*wanted).linked, list(LINKED_COLUMNS), n, from_end=from_end)


def head_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` linked rows in ascending order of all fifteen columns."""
    return edge_of_linked(HousingSurvey(spark, folder), n, from_end=False)


HEAD_ROWS_SQL = "WITH " + LINKED_CTE + "\nSELECT CAST(row_number() OVER (ORDER BY " + \
    ", ".join(f"{c} ASC NULLS FIRST" for c in LINKED_COLUMNS) + ") AS INTEGER) AS position, * FROM (" + \
    "SELECT * FROM linked ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in LINKED_COLUMNS) + \
    " LIMIT 10) ORDER BY position"


def tail_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Last ``n`` linked rows in the same order, numbered forward."""
    return edge_of_linked(HousingSurvey(spark, folder), n, from_end=True)


TAIL_ROWS_SQL = "WITH " + LINKED_CTE + "\nSELECT CAST(row_number() OVER (ORDER BY " + \
    ", ".join(f"{c} ASC NULLS FIRST" for c in LINKED_COLUMNS) + ") AS INTEGER) AS position, * FROM (" + \
    "SELECT * FROM linked ORDER BY " + ", ".join(f"{c} DESC NULLS LAST" for c in LINKED_COLUMNS) + \
    " LIMIT 10) ORDER BY position"


def household_size_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of persons per linked unit in each borough (no cleaning).

    The three tables are stacked and grouped by unit once. Joining them would
    keep a table of units in memory for each side.
    """
    s = HousingSurvey(spark, folder)
    none = F.lit(None).cast("bigint")
    rows = (s.allunits.select("CONTROL", F.col("BORO").cast("bigint").alias("BORO"), F.lit(False).alias("occupied"), F.lit(0).alias("persons"))
            .unionByName(s.occupied.select("CONTROL", none.alias("BORO"), F.lit(True).alias("occupied"), F.lit(0).alias("persons")))
            .unionByName(s.person.select("CONTROL", none.alias("BORO"), F.lit(False).alias("occupied"), F.lit(1).alias("persons"))))
    # Copies of a frame record are identical, so any one gives the borough.
    units = rows.where("CONTROL IS NOT NULL").groupBy("CONTROL").agg(
        F.max("BORO").alias("BORO"), F.max("occupied").alias("occupied"), F.sum("persons").alias("persons"))
    return (units.where("occupied").select(decode("BORO", BOROUGH_LABELS).alias("BORO"), "persons").where(F.col("BORO").isNotNull())
            .groupBy("BORO", "persons").agg(F.count(F.lit(1)).alias("units")))


HOUSEHOLD_SIZE_BY_AREA_SQL = f"""
WITH units AS (
  SELECT DISTINCT a.CONTROL, a.BORO FROM allunits a WHERE a.CONTROL IN (SELECT CONTROL FROM occupied)
), sized AS (
  SELECT {BORO_LABEL_SQL.format(c='u.BORO')} AS BORO,
         (SELECT count(*) FROM person p WHERE p.CONTROL = u.CONTROL) AS persons
  FROM units u
)
SELECT BORO, persons, count(*) AS units FROM sized WHERE BORO IS NOT NULL GROUP BY BORO, persons
"""

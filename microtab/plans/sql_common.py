"""Reference SQL (DuckDB dialect) for the linked and clean tables.

Each job module appends its own ``SELECT`` to these common table
expressions. The text states at person grain, row by row, what a job
returns; tests run it over the same Parquet tables, registered as views
under their names, and compare it with the Spark result.
"""

from __future__ import annotations

# The person-grain linked table: occupied, frame and person rows joined on CONTROL.
LINKED_CTE = """
linked AS (
  SELECT o.CONTROL, o.RENT_AMOUNT, o.GRENT, o.UTILCOSTS_SUMMER, o.UTILCOSTS_WINTER, o.ANIMS,
         o.LEASE_LENGTH, o.RODENTS_UNIT, o.HHINC_REC1, o.UNIT_RATING, o.HPROBCOUNT, a.BORO,
         p.AGE_REC_P, p.GENDER_P, p.RACE_P
  FROM occupied o
  JOIN allunits a ON a.CONTROL = o.CONTROL
  JOIN person p ON p.CONTROL = o.CONTROL
)"""

BORO_LABEL_SQL = ("CASE {c} WHEN 1 THEN 'Bronx' WHEN 2 THEN 'Brooklyn' WHEN 3 THEN 'Manhattan' "
                  "WHEN 4 THEN 'Queens' WHEN 5 THEN 'Staten Island' ELSE CAST({c} AS VARCHAR) END")
GENDER_LABEL_SQL = ("CASE {c} WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Other' "
                    "ELSE CAST({c} AS VARCHAR) END")
RACE_LABEL_SQL = ("CASE {c} WHEN 1 THEN 'White' WHEN 2 THEN 'Black' WHEN 3 THEN 'Native American' "
                  "WHEN 4 THEN 'Asian' WHEN 5 THEN 'Pacific Islander' WHEN 6 THEN 'Two+ races' "
                  "ELSE CAST({c} AS VARCHAR) END")

CLEAN_WHERE_SQL = """
      (RENT_AMOUNT IS NULL OR RENT_AMOUNT <> -2)
  AND (UTILCOSTS_SUMMER IS NULL OR UTILCOSTS_SUMMER NOT IN (-2, -3))
  AND (UTILCOSTS_WINTER IS NULL OR UTILCOSTS_WINTER NOT IN (-2, -3))
  AND (ANIMS IS NULL OR ANIMS <> -1)
  AND (LEASE_LENGTH IS NULL OR LEASE_LENGTH NOT IN (-2, -1))
  AND (GRENT IS NULL OR GRENT NOT IN (-2, -3, -1))"""

# The clean person-grain analysis table.
CLEAN_CTE = LINKED_CTE + """,
clean AS (
  SELECT CONTROL, RENT_AMOUNT, GRENT, UTILCOSTS_SUMMER, UTILCOSTS_WINTER,
         CASE WHEN ANIMS = 2 THEN 0 ELSE ANIMS END AS ANIMS,
         LEASE_LENGTH,
         CASE WHEN RODENTS_UNIT = 2 THEN 0 ELSE RODENTS_UNIT END AS RODENTS_UNIT,
         HHINC_REC1, UNIT_RATING, HPROBCOUNT,
         """ + BORO_LABEL_SQL.format(c="BORO") + """ AS BORO,
         AGE_REC_P,
         """ + GENDER_LABEL_SQL.format(c="GENDER_P") + """ AS GENDER_P,
         """ + RACE_LABEL_SQL.format(c="RACE_P") + """ AS RACE_P
  FROM linked
  WHERE """ + CLEAN_WHERE_SQL + """
)"""

# The ten borough means over the clean table (non-null labels only).
EXTENDED_MEANS_CTE = CLEAN_CTE + """,
extended AS (
  SELECT BORO, avg(RENT_AMOUNT) AS mean_rent, avg(ANIMS) AS mean_pets,
         avg(UTILCOSTS_WINTER) AS mean_utilwinter, avg(UTILCOSTS_SUMMER) AS mean_utilsummer,
         avg(HHINC_REC1) AS mean_income, avg(UNIT_RATING) AS mean_rating,
         avg(RODENTS_UNIT) AS mean_rodents, avg(HPROBCOUNT) AS mean_probs,
         avg(LEASE_LENGTH) AS mean_lease, avg(AGE_REC_P) AS mean_age
  FROM clean WHERE BORO IS NOT NULL GROUP BY BORO
)"""

# Gender and race shares per borough over the clean table.
SHARES_CTE = """,
counts AS (
  SELECT 'gender' AS dimension, BORO, GENDER_P AS category, count(*) AS count
  FROM clean WHERE BORO IS NOT NULL AND GENDER_P IS NOT NULL GROUP BY BORO, GENDER_P
  UNION ALL
  SELECT 'race', BORO, RACE_P, count(*)
  FROM clean WHERE BORO IS NOT NULL AND RACE_P IS NOT NULL GROUP BY BORO, RACE_P
),
shares AS (
  SELECT dimension, BORO, category, count,
         sum(count) OVER (PARTITION BY dimension, BORO) AS total,
         count / sum(count) OVER (PARTITION BY dimension, BORO) AS share
  FROM counts
)"""


def with_clean(select: str) -> str:
    return "WITH " + CLEAN_CTE + "\n" + select


def with_extended(select: str) -> str:
    return "WITH " + EXTENDED_MEANS_CTE + "\n" + select


def with_shares(select: str) -> str:
    return "WITH " + EXTENDED_MEANS_CTE + SHARES_CTE + "\n" + select

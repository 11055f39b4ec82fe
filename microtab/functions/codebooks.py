"""Survey codebooks and invalid-answer rules for the housing survey.

All values here are the survey's published meaning of its codes; they are
plain data so that another survey can pass its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of the three input tables, in file order.
OCCUPIED_COLUMNS = (
    "CONTROL", "RENT_AMOUNT", "GRENT", "UTILCOSTS_SUMMER", "UTILCOSTS_WINTER",
    "ANIMS", "LEASE_LENGTH", "RODENTS_UNIT", "HHINC_REC1", "UNIT_RATING", "HPROBCOUNT",
)
ALLUNITS_COLUMNS = ("CONTROL", "BORO")
PERSON_COLUMNS = ("CONTROL", "AGE_REC_P", "GENDER_P", "RACE_P")

# Columns of the linked person-grain table: occupied, then frame, then person.
LINKED_COLUMNS = OCCUPIED_COLUMNS + ("BORO",) + PERSON_COLUMNS[1:]

# Invalid-answer codes that remove a linked row, in the order the rules run.
SENTINEL_RULES: tuple[tuple[str, tuple[int, ...]], ...] = (
    ("RENT_AMOUNT", (-2,)),
    ("UTILCOSTS_SUMMER", (-2, -3)),
    ("UTILCOSTS_WINTER", (-2, -3)),
    ("ANIMS", (-1,)),
    ("LEASE_LENGTH", (-2, -1)),
    ("GRENT", (-2, -3, -1)),
)

# The negative codes the survey uses for invalid answers.
INVALID_CODES = (-1, -2, -3)

# Code -> label, per coded column.
BOROUGH_LABELS = {1: "Bronx", 2: "Brooklyn", 3: "Manhattan", 4: "Queens", 5: "Staten Island"}
GENDER_LABELS = {1: "Male", 2: "Female", 3: "Other"}
RACE_LABELS = {1: "White", 2: "Black", 3: "Native American", 4: "Asian",
               5: "Pacific Islander", 6: "Two+ races"}
CODEBOOKS = {"BORO": BOROUGH_LABELS, "GENDER_P": GENDER_LABELS, "RACE_P": RACE_LABELS}

# Yes (1) / no (2) answers turned into 1 / 0 so that a mean is a rate.
INDICATOR_COLUMNS = ("ANIMS", "RODENTS_UNIT")

# Measures of the unit table and of the person table.
UNIT_MEASURES = ("RENT_AMOUNT", "ANIMS", "UTILCOSTS_WINTER", "UTILCOSTS_SUMMER", "HHINC_REC1",
                 "UNIT_RATING", "RODENTS_UNIT", "HPROBCOUNT", "LEASE_LENGTH")
PERSON_MEASURES = ("AGE_REC_P",)

# The ten profile means: output name -> source column, in display order.
PROFILE_MEANS = (
    ("mean_rent", "RENT_AMOUNT"),
    ("mean_pets", "ANIMS"),
    ("mean_utilwinter", "UTILCOSTS_WINTER"),
    ("mean_utilsummer", "UTILCOSTS_SUMMER"),
    ("mean_income", "HHINC_REC1"),
    ("mean_rating", "UNIT_RATING"),
    ("mean_rodents", "RODENTS_UNIT"),
    ("mean_probs", "HPROBCOUNT"),
    ("mean_lease", "LEASE_LENGTH"),
    ("mean_age", "AGE_REC_P"),
)
PROFILE_METRICS = tuple(name for name, _ in PROFILE_MEANS)

# The seven measures drawn as bar charts, in chart order.
CHART_MEASURES = ("ANIMS", "RENT_AMOUNT", "UTILCOSTS_SUMMER", "UTILCOSTS_WINTER",
                  "LEASE_LENGTH", "AGE_REC_P", "HHINC_REC1")

# Scatter plots: name, x column, y column.
SCATTER_PAIRS = (
    ("income_rent", "HHINC_REC1", "RENT_AMOUNT"),
    ("rent_summer_util", "RENT_AMOUNT", "UTILCOSTS_SUMMER"),
    ("age_rent", "AGE_REC_P", "RENT_AMOUNT"),
)


def keep_unless(column: str | Column, codes: Sequence[int]) -> Column:
    """True unless the value is one of ``codes``; a null value is kept.

    Written as ``c IS NULL OR c NOT IN (...)`` so that the predicate reaches
    the Parquet scan as a pushed filter.
    """
    c = F.col(column) if isinstance(column, str) else column
    if len(codes) == 1:
        return c.isNull() | (c != F.lit(codes[0]))
    return c.isNull() | ~c.isin(*codes)


def clean_predicate(rules: Sequence[tuple[str, Sequence[int]]] = SENTINEL_RULES) -> Column:
    """Conjunction of :func:`keep_unless` over every rule."""
    predicate = None
    for column, codes in rules:
        term = keep_unless(column, codes)
        predicate = term if predicate is None else predicate & term
    return predicate


def decode(column: str, labels: Mapping[int, str]) -> Column:
    """Code -> label; an unmapped code becomes its decimal text, null stays null."""
    c = F.col(column)
    expr = None
    for code, label in labels.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr.otherwise(c.cast("string"))


def recode_yes_no(column: str) -> Column:
    """2 (no) becomes 0; every other value, codes and null included, stays."""
    c = F.col(column)
    return F.when(c == F.lit(2), F.lit(0).cast("bigint")).otherwise(c)

"""The housing-survey preparation pipeline shared by every job.

``HousingSurvey`` holds lazy DataFrames for each stage: the three inputs,
the linked units, the clean units, the person-grain clean table and
weighted unit frames for person-grain statistics. Nothing runs until a
job asks for a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.functions.codebooks import (
    BOROUGH_LABELS, CODEBOOKS, LINKED_COLUMNS, PERSON_MEASURES, SENTINEL_RULES, UNIT_MEASURES, decode,
)
from microtab.operators.clean import decode_labels, drop_sentinels, recode_indicators
from microtab.operators.link import link_persons, link_units
from microtab.operators.weighted import person_summary, weight_units
from microtab.sources.tables import read_inputs, read_table


class HousingSurvey:
    """Lazy stages of the survey pipeline over one folder of tables."""

    def __init__(self, spark: SparkSession, folder: str,
                 tables: tuple[DataFrame, DataFrame, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.occupied, self.allunits, self.person = tables or read_inputs(spark, folder)

    @classmethod
    def from_frames(cls, occupied: DataFrame, allunits: DataFrame, person: DataFrame) -> "HousingSurvey":
        return cls(occupied.sparkSession, "", (occupied, allunits, person))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # Linked, uncleaned tables -------------------------------------------------

    @cached_property
    def linked_units(self) -> DataFrame:
        """Occupied units with their frame record; BORO as a code."""
        return link_units(self.occupied, self.allunits)

    @cached_property
    def linked(self) -> DataFrame:
        """Person-grain linked table, codes unchanged (fifteen columns)."""
        return link_persons(self.linked_units, self.person).select(*LINKED_COLUMNS)

    # Clean tables ---------------------------------------------------------------

    @cached_property
    def clean_units(self) -> DataFrame:
        """Linked units without invalid codes; BORO decoded, indicators 1/0.

        The sentinel filter is applied to the occupied scan before the join.
        """
        units = link_units(drop_sentinels(self.occupied, SENTINEL_RULES), self.allunits)
        return recode_indicators(units).withColumn("BORO", decode("BORO", BOROUGH_LABELS))

    @cached_property
    def clean(self) -> DataFrame:
        """The person-grain analysis table every statistic is defined on."""
        units = recode_indicators(link_units(drop_sentinels(self.occupied, SENTINEL_RULES), self.allunits))
        return decode_labels(link_persons(units, self.person), CODEBOOKS).select(*LINKED_COLUMNS)

    def weighted(self, by: Sequence[str] = (), decode_by: bool = True,
                 units: DataFrame | None = None, person: DataFrame | None = None) -> DataFrame:
        """Clean unit rows weighted by their persons, split by person columns ``by``.

        Equivalent, for sums, counts and extremes, to the clean table
        grouped the same way. ``by`` columns (GENDER_P, RACE_P, or derived
        person columns) are decoded after summarising, on far fewer rows.
        """
        summary = person_summary(self.person if person is None else person, by=by,
                                 measures=PERSON_MEASURES, counted=("GENDER_P", "RACE_P"))
        if decode_by:
            summary = decode_labels(summary, {c: CODEBOOKS[c] for c in by if c in CODEBOOKS})
        return weight_units(self.clean_units if units is None else units, summary, UNIT_MEASURES)

    @cached_property
    def units_with_persons(self) -> DataFrame:
        """Clean unit rows of units that have at least one person."""
        keys = self.person.select("CONTROL").distinct()
        return self.clean_units.join(keys, "CONTROL", "left_semi")

    @cached_property
    def households(self) -> DataFrame:
        """One clean unit row per linked household (copies collapsed).

        Of several copies of a unit the greatest row is kept, so every
        evaluation of the plan picks the same one; the choice is a partial
        aggregation, combined map-side before the shuffle.
        """
        units = self.units_with_persons
        others = [c for c in units.columns if c != "CONTROL"]
        best = units.groupBy("CONTROL").agg(F.max(F.struct(*others)).alias("__row"))
        return best.select("CONTROL", *[F.col(f"__row.{c}").alias(c) for c in others]).select(*units.columns)

    def weighted_linked(self) -> DataFrame:
        """Uncleaned linked unit rows weighted by their persons (codes kept)."""
        summary = person_summary(self.person, measures=PERSON_MEASURES, counted=("GENDER_P", "RACE_P"))
        return weight_units(self.linked_units, summary, UNIT_MEASURES)


class StoredSurvey(HousingSurvey):
    """A survey known by its stored clean table alone, so that all statistics rest on the same rows."""

    def __init__(self, clean: DataFrame):
        self.spark, self.clean = clean.sparkSession, clean

    def weighted(self, by: Sequence[str] = (), **_) -> DataFrame:
        """The clean rows, each standing for itself, with the moment columns of every measure."""
        columns = {"persons": F.lit(1).cast("bigint")}
        for m in (*UNIT_MEASURES, *PERSON_MEASURES):
            columns |= {f"{m}__n": F.when(F.col(m).isNotNull(), F.lit(1).cast("bigint")), f"{m}__sum": F.col(m)}
        return self.clean.withColumns(columns)


def labelled(df: DataFrame, column: str = "BORO") -> DataFrame:
    """Rows whose group label is present (null labels form no group)."""
    return df.where(F.col(column).isNotNull())

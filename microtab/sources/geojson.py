"""GeoJSON boundary features as rows; geometry stays opaque JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_SCHEMA = "struct<properties: map<string, string>, geometry: string>"
COLLECTION_SCHEMA = "features array<struct<properties: map<string, string>, geometry: string>>"

# A coordinate position is an innermost JSON array, which opens with a number.
POSITION_PATTERN = r"\[\s*-?[0-9]"


def parse_features(df: DataFrame, feature_column: str = "feature") -> DataFrame:
    """Add ``properties`` (string map) and ``geometry`` (JSON text) parsed
    from a column holding one GeoJSON Feature per row."""
    parsed = F.from_json(F.col(feature_column), FEATURE_SCHEMA)
    return df.withColumns({"properties": parsed["properties"], "geometry": parsed["geometry"]})


def geometry_type(geometry: Column) -> Column:
    return F.get_json_object(geometry, "$.type")


def position_count(geometry: Column) -> Column:
    """Coordinate positions over all rings and parts, closing ones included; 0 if null."""
    coords = F.get_json_object(geometry, "$.coordinates")
    return F.coalesce(F.regexp_count(coords, F.lit(POSITION_PATTERN)), F.lit(0)).cast("bigint")


def feature_table(boundaries: DataFrame, name_property: str = "boroname",
                  code_property: str = "borocode") -> DataFrame:
    """One row per feature: id, name, code, geometry kind and size."""
    parsed = parse_features(boundaries)
    props = F.col("properties")
    return parsed.select(
        "feature_id",
        props[name_property].alias(name_property),
        props[code_property].alias(code_property),
        geometry_type(F.col("geometry")).alias("geometry_type"),
        position_count(F.col("geometry")).alias("points"))


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON FeatureCollection files into one row per feature.

    Each file is parsed whole (a multi-line JSON document is one task), so
    large inputs should be split into many files. Rows get ``feature_id``
    numbered within the input, ``properties`` and ``geometry`` text.
    """
    coll = spark.read.schema(COLLECTION_SCHEMA).json(path, multiLine=True)
    feats = coll.select(F.posexplode("features").alias("pos", "f"), F.input_file_name().alias("__file"))
    return feats.select(
        F.xxhash64("__file", "pos").alias("feature_id"),
        F.col("f.properties").alias("properties"), F.col("f.geometry").alias("geometry"))

"""Borough maps: boundary features, name matching, enrichment and choropleth tables.

Boundary features are rows with a ``properties`` string map and opaque
geometry text. A map layer shows one borough mean: each feature whose
name equals a borough label exactly gets that borough's value, its place
between the lowest and highest borough mean, and a fill colour
interpolated over the layer's palette.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.functions.codebooks import PROFILE_METRICS
from microtab.functions.colors import FALLBACK_PALETTE, interpolate, scaled_position
from microtab.functions.formatting import fixed
from microtab.plans.area_stats import borough_means, extent_of
from microtab.plans.sql_common import with_extended
from microtab.plans.survey import HousingSurvey
from microtab.sources.geojson import feature_table, parse_features
from microtab.sources.tables import read_table

NAME = "boroname"


def boundary_features(spark: SparkSession, folder: str) -> DataFrame:
    """``feature_id, feature, properties, geometry, boroname`` per boundary row."""
    parsed = parse_features(read_table(spark, folder, "boundaries"))
    return parsed.withColumn(NAME, F.col("properties")[NAME])


def geojson_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Boundary features with name, code, geometry kind and number of positions."""
    return feature_table(read_table(spark, folder, "boundaries"))


GEOJSON_SCAN_SQL = """
SELECT feature_id,
       json_extract_string(feature, '$.properties.boroname') AS boroname,
       json_extract_string(feature, '$.properties.borocode') AS borocode,
       json_extract_string(feature, '$.geometry.type') AS geometry_type,
       CAST(coalesce(len(regexp_extract_all(json_extract(feature, '$.geometry.coordinates')::VARCHAR,
                                            '\\[\\s*-?[0-9]')), 0) AS BIGINT) AS points
FROM boundaries
"""


def long_means(means: DataFrame, metrics=PROFILE_METRICS) -> DataFrame:
    """``BORO, metric, value`` from a wide table of borough means."""
    return means.unpivot(["BORO"], list(metrics), "metric", "value")


def feature_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each name on either side of the feature-borough link, and which side lacks a partner."""
    features = boundary_features(spark, folder)
    names = (features.where(F.col(NAME).isNotNull()).groupBy(F.col(NAME).alias("name"))
             .agg(F.count(F.lit(1)).alias("features")))
    labels = (borough_means(HousingSurvey(spark, folder), [("mean_rent", "RENT_AMOUNT")])
              .select(F.col("BORO").alias("name"), F.lit(True).alias("has_stats")))
    return (names.join(labels, "name", "full")
            .select("name", F.coalesce("features", F.lit(0)).cast("bigint").alias("features"),
                    F.coalesce("has_stats", F.lit(False)).alias("has_stats")))


FEATURE_NAME_AUDIT_SQL = with_extended("""
, names AS (SELECT json_extract_string(feature, '$.properties.boroname') AS name, count(*) AS features
            FROM boundaries WHERE json_extract_string(feature, '$.properties.boroname') IS NOT NULL GROUP BY 1)
SELECT coalesce(n.name, e.BORO) AS name, coalesce(n.features, 0) AS features, e.BORO IS NOT NULL AS has_stats
FROM names n FULL OUTER JOIN extended e ON e.BORO = n.name
""")


def enrich(features: DataFrame, means: DataFrame, metric: str, prop_key: str) -> DataFrame:
    """Store ``metric`` as two-decimal text under ``prop_key`` in matched features.

    A feature matches the borough whose label equals its name exactly.
    Earlier properties are kept; an existing value under ``prop_key`` is
    replaced. Unmatched features keep their properties unchanged. Adds
    ``prop_value`` (the stored text, null when unmatched or missing).
    """
    values = means.select(F.col("BORO").alias("__label"), fixed(F.col(metric)).alias("prop_value"))
    joined = features.join(values, features[NAME] == values["__label"], "left")
    matched = F.col("__label").isNotNull()
    updated = F.map_concat(F.map_filter("properties", lambda k, v: k != F.lit(prop_key)),
                           F.create_map(F.lit(prop_key), F.col("prop_value")))
    return joined.withColumn("properties", F.when(matched, updated).otherwise(F.col("properties"))).drop("__label")


def enrich_features(spark: SparkSession, folder: str, metric: str = "mean_rent",
                    prop_key: str = "Average Rent") -> DataFrame:
    """Boundary features with one borough mean attached as display text."""
    means = borough_means(HousingSurvey(spark, folder))
    enriched = enrich(boundary_features(spark, folder), means, metric, prop_key)
    return enriched.select("feature_id", NAME, F.lit(prop_key).alias("prop_key"), "prop_value")


ENRICH_FEATURES_SQL = with_extended("""
, f AS (SELECT feature_id, json_extract_string(feature, '$.properties.boroname') AS boroname FROM boundaries)
SELECT f.feature_id, f.boroname, 'Average Rent' AS prop_key, printf('%.2f', e.mean_rent) AS prop_value
FROM f LEFT JOIN extended e ON e.BORO = f.boroname
""")


def palette_stops(ramps: DataFrame) -> DataFrame:
    """``palette, stops``: each palette's colours ordered by stop."""
    return ramps.groupBy("palette").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("stop", "color"))), lambda s: s["color"]).alias("stops"))


def layers_with_stops(layers: DataFrame, ramps: DataFrame) -> DataFrame:
    """Layers with the colour stops of their palette, or of the fallback palette."""
    stops = palette_stops(ramps)
    known = stops.select(F.col("palette").alias("__known"))
    resolved = (layers.join(known, layers["palette"] == known["__known"], "left")
                .withColumn("__palette", F.coalesce("__known", F.lit(FALLBACK_PALETTE))).drop("__known"))
    return resolved.join(stops.withColumnRenamed("palette", "__palette"), "__palette", "left").drop("__palette")


def choropleth(features: DataFrame, means: DataFrame, layers: DataFrame, ramps: DataFrame) -> DataFrame:
    """One row per (layer, feature): value, label, scaled position and fill colour.

    Every layer is paired with every feature, which is the map itself. Values,
    bounds and palettes are small aggregated tables.
    """
    config = layers_with_stops(layers, ramps).select("layer_id", "metric", "stops")
    values = long_means(means).select(F.col("BORO").alias("__label"), F.col("metric").alias("__m"), "value")
    bounds = extent_of(means).select(F.col("metric").alias("__bm"), F.col("min_value").alias("lo"),
                                     F.col("max_value").alias("hi"))
    pairs = features.select("feature_id", NAME).crossJoin(config)
    joined = (pairs.join(values, (pairs["metric"] == values["__m"]) & (pairs[NAME] == values["__label"]), "left")
              .join(bounds, pairs["metric"] == bounds["__bm"], "left"))
    scaled = scaled_position(F.col("value"), F.col("lo"), F.col("hi"))
    return joined.select(
        "layer_id", "feature_id", NAME, "value", fixed(F.col("value")).alias("label"),
        scaled.alias("scaled"), interpolate(F.col("stops"), scaled).alias("fill"))


def _map_inputs(spark: SparkSession, folder: str, survey: HousingSurvey | None = None):
    means = borough_means(survey or HousingSurvey(spark, folder))
    return (boundary_features(spark, folder), means,
            read_table(spark, folder, "map_layers"), read_table(spark, folder, "color_ramps"))


def choropleth_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured layer over every boundary feature, with value, label and fill."""
    features, means, layers, ramps = _map_inputs(spark, folder)
    return choropleth(features, means, layers, ramps)


def choropleth_table(spark: SparkSession, folder: str, metric: str = "mean_rent",
                     palette: str = FALLBACK_PALETTE) -> DataFrame:
    """One map layer (``metric`` in ``palette``) as a table over the boundary features."""
    features, means, _, ramps = _map_inputs(spark, folder)
    layer = spark.createDataFrame([(0, metric, palette)], "layer_id bigint, metric string, palette string")
    return choropleth(features, means, layer, ramps).select("feature_id", NAME, "value", "scaled", "fill")


def map_legend_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The nine legend stops of every layer: metric value and colour at each stop."""
    _, means, layers, ramps = _map_inputs(spark, folder)
    config = layers_with_stops(layers, ramps).select("layer_id", "metric", "stops")
    bounds = extent_of(means)
    joined = config.join(bounds, "metric", "left")
    stops = joined.select("layer_id", "min_value", "max_value", F.posexplode("stops").alias("stop", "color"))
    lo, hi = F.col("min_value"), F.col("max_value")
    last = F.lit(8)
    return stops.select("layer_id", F.col("stop").cast("bigint"),
                        (lo + (hi - lo) * F.col("stop") / last).alias("value"), "color")


def write_map_documents(spark: SparkSession, folder: str, target: str, survey: HousingSurvey | None = None) -> str:
    """Job: one GeoJSON FeatureCollection per layer, features enriched and styled.

    Each matched feature stores the layer's label under the layer's
    property key; every feature carries its fill colour. Documents are
    written as text, one folder per layer id. The means are those of
    ``survey``, or else of the survey tables in ``folder``.
    """
    features, means, layers, ramps = _map_inputs(spark, folder, survey)
    table = choropleth(features, means, layers, ramps)
    keys = layers.select("layer_id", "prop_key")
    styled = (table.join(keys, "layer_id")
              .join(features.select("feature_id", "properties", "geometry"), "feature_id"))
    props = F.when(F.col("label").isNotNull(),
                   F.map_concat(F.map_filter("properties", lambda k, v: k != F.col("prop_key")),
                                F.create_map(F.col("prop_key"), F.col("label")))).otherwise(F.col("properties"))
    feature_json = F.concat(
        F.lit('{"type":"Feature","properties":'), F.to_json(props),
        F.lit(',"style":'), F.to_json(F.struct(F.col("fill").alias("fillColor"))),
        F.lit(',"geometry":'), F.coalesce(F.col("geometry"), F.lit("null")), F.lit("}"))
    docs = (styled.withColumn("__f", feature_json)
            .groupBy("layer_id")
            .agg(F.concat(F.lit('{"type":"FeatureCollection","features":['),
                          F.array_join(F.sort_array(F.collect_list(F.struct("feature_id", "__f")))["__f"], ","),
                          F.lit("]}")).alias("value")))
    docs.write.mode("overwrite").partitionBy("layer_id").text(target)
    return target


_LAYER_SQL = with_extended("""
, means AS (UNPIVOT extended ON mean_rent, mean_pets, mean_utilwinter, mean_utilsummer, mean_income, mean_rating,
                             mean_rodents, mean_probs, mean_lease, mean_age INTO NAME metric VALUE value),
bounds AS (SELECT metric, min(value) AS lo, max(value) AS hi FROM means GROUP BY metric),
stops AS (SELECT palette, list(color ORDER BY stop) AS stops FROM color_ramps GROUP BY palette),
layers AS (SELECT l.layer_id, l.metric, coalesce(s.stops, d.stops) AS stops
           FROM {layers} l LEFT JOIN stops s ON s.palette = l.palette
           JOIN stops d ON d.palette = 'YlOrRd_09'),
f AS (SELECT feature_id, json_extract_string(feature, '$.properties.boroname') AS boroname FROM boundaries),
cells AS (
  SELECT l.layer_id, f.feature_id, f.boroname, m.value, b.lo, b.hi, l.stops,
         CASE WHEN m.value IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0 ELSE (m.value - b.lo) / (b.hi - b.lo) END AS scaled
  FROM layers l CROSS JOIN f
  LEFT JOIN means m ON m.metric = l.metric AND m.BORO = f.boroname
  LEFT JOIN bounds b ON b.metric = l.metric
),
pos AS (
  SELECT *, least(CAST(floor(scaled * 8) AS INTEGER), 7) AS k, scaled * 8 - least(CAST(floor(scaled * 8) AS INTEGER), 7) AS t
  FROM cells
),
rgb AS (
  SELECT *, stops[k + 1] AS c0, stops[k + 2] AS c1 FROM pos
)
SELECT {cols},
  CASE WHEN scaled IS NULL THEN 'transparent' ELSE '#' ||
    lpad(lower(printf('%x', CAST(floor(('0x' || c0[2:3])::INTEGER + (('0x' || c1[2:3])::INTEGER - ('0x' || c0[2:3])::INTEGER) * t + 0.5) AS INTEGER))), 2, '0') ||
    lpad(lower(printf('%x', CAST(floor(('0x' || c0[4:5])::INTEGER + (('0x' || c1[4:5])::INTEGER - ('0x' || c0[4:5])::INTEGER) * t + 0.5) AS INTEGER))), 2, '0') ||
    lpad(lower(printf('%x', CAST(floor(('0x' || c0[6:7])::INTEGER + (('0x' || c1[6:7])::INTEGER - ('0x' || c0[6:7])::INTEGER) * t + 0.5) AS INTEGER))), 2, '0')
  END AS fill
FROM rgb
""")

CHOROPLETH_LAYERS_JOB_SQL = _LAYER_SQL.format(
    layers="map_layers", cols="layer_id, feature_id, boroname, value, printf('%.2f', value) AS label, scaled")
CHOROPLETH_TABLE_SQL = _LAYER_SQL.format(
    layers="(SELECT 0 AS layer_id, 'mean_rent' AS metric, 'YlOrRd_09' AS palette)",
    cols="feature_id, boroname, value, scaled")

MAP_LEGEND_SCALE_SQL = with_extended("""
, means AS (UNPIVOT extended ON mean_rent, mean_pets, mean_utilwinter, mean_utilsummer, mean_income, mean_rating,
                             mean_rodents, mean_probs, mean_lease, mean_age INTO NAME metric VALUE value),
bounds AS (SELECT metric, min(value) AS lo, max(value) AS hi FROM means GROUP BY metric),
pal AS (SELECT l.layer_id, l.metric, CASE WHEN l.palette IN (SELECT palette FROM color_ramps)
                                           THEN l.palette ELSE 'YlOrRd_09' END AS palette FROM map_layers l)
SELECT p.layer_id, c.stop, b.lo + (b.hi - b.lo) * c.stop / 8 AS value, c.color
FROM pal p JOIN color_ramps c ON c.palette = p.palette LEFT JOIN bounds b ON b.metric = p.metric
""")

"""Releases of the survey: what past ones said, what was corrected since, and building a new one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from microtab.functions.codebooks import ALLUNITS_COLUMNS, BOROUGH_LABELS, OCCUPIED_COLUMNS, PERSON_COLUMNS, SENTINEL_RULES, decode
from microtab.operators.clean import drop_sentinels, recode_indicators
from microtab.plans.area_stats import COST_MEANS
from microtab.plans.ingest import PARSED_CTE, land_survey_files, records_sql, survey_lines
from microtab.plans.maps import write_map_documents
from microtab.plans.profiles import borough_profiles, read_profiles, with_profiles, write_profiles
from microtab.plans.reports import write_reports
from microtab.plans.sql_common import BORO_LABEL_SQL, CLEAN_WHERE_SQL
from microtab.plans.survey import HousingSurvey, StoredSurvey
from microtab.session import fresh_folder, keep_small
from microtab.sources import survey_files as sf
from microtab.sources.survey_store import VERSION_ORDER, typed_lines


def all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid line of first deliveries, typed, superseded ones included; parsed once and stored."""
    lines = survey_lines(spark, folder)
    path = fresh_folder(spark, "survey-versions") + "/lines"
    typed_lines(lines, sf.deliveries(lines)).where("place <> 'quarantine'").write.partitionBy("place").parquet(path)
    return spark.read.schema("place string, line_id long, file_name string, week long, received_at timestamp, "
                             + ", ".join(f"{c} long" for c in dict.fromkeys(OCCUPIED_COLUMNS + ALLUNITS_COLUMNS + PERSON_COLUMNS))).parquet(path)


# ---------------------------------------------------------------------------
# Corrections


def corrections(records: DataFrame) -> DataFrame:
    """One row per value that a version of a unit changed, with the version's line and week.

    ``records`` has the versions of occupied units. Each is compared with the
    one just before it by week, arrival and line. Applying the changes of a unit
    in that order to its first version gives its current record.
    """
    fields = [c for c in OCCUPIED_COLUMNS if c != "CONTROL"]
    before = F.lag(F.struct(*fields)).over(Window.partitionBy("CONTROL").orderBy(*VERSION_ORDER))
    compared = records.select("CONTROL", "line_id", "week", *fields, before.alias("before")).where("before IS NOT NULL")
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"before.{c}").alias("old_value"), F.col(c).alias("new_value")) for c in fields])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return compared.select("CONTROL", "line_id", "week", F.inline(changed))


def correction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer that a later record of the same unit corrected, with old and new value."""
    lines = survey_lines(spark, folder)
    return corrections(typed_lines(lines, sf.deliveries(lines)).where("place = 'occupied'"))


CORRECTION_LOG_SQL = "WITH " + PARSED_CTE + ", " + records_sql("occupied") + ",\nlong AS (\n" + "\nUNION ALL\n".join(
    f"SELECT CONTROL, line_id, week, '{c}' AS field, lag({c}) OVER v AS old_value, {c} AS new_value, lag(line_id) OVER v AS before "
    "FROM occupied_records WINDOW v AS (PARTITION BY CONTROL ORDER BY week, received_at, line_id)"
    for c in OCCUPIED_COLUMNS if c != "CONTROL") + """
)
SELECT CONTROL, line_id, week, field, old_value, new_value FROM long
WHERE before IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""


# ---------------------------------------------------------------------------
# Past releases


def release_after(received_at: Column) -> Column:
    """The first release, on the first of a month at 00:00 UTC, that comes after a line's arrival."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(received_at) / F.lit(86_400_000_000)).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def reigns(records: DataFrame) -> DataFrame:
    """From which release on each version is its unit's current record (``since``), and when that ends (``until``, null: never).

    A version ends with the first release that has a greater one, which may have
    arrived earlier; then it never was current and is left out.
    """
    greater = Window.partitionBy("CONTROL").orderBy(*[F.col(c).desc_nulls_last() for c in VERSION_ORDER]).rowsBetween(Window.unboundedPreceding, -1)
    dated = records.withColumn("since", release_after(F.col("received_at")))
    return dated.withColumn("until", F.min("since").over(greater)).where("until IS NULL OR since < until")


def both(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of one unit that are current together, and when they are."""
    joined = left.join(right.withColumnsRenamed({"since": "since_2", "until": "until_2"}), "CONTROL")
    joined = joined.withColumns({"since": F.greatest("since", "since_2"), "until": F.least("until", "until_2")})
    return joined.drop("since_2", "until_2").where("until IS NULL OR since < until")


def cost_means_by_release(versions: DataFrame, first, last) -> DataFrame:
    """Borough cost means of each monthly release from ``first`` to ``last``, from the lines landed before it.

    No release is computed anew. Each combination of unit and frame record adds
    its persons to the sums of its borough when it becomes current and takes them
    away when it ends; adding up these changes month by month gives every release.
    """
    units = recode_indicators(drop_sentinels(reigns(versions.where("place = 'occupied'").select(*OCCUPIED_COLUMNS, *VERSION_ORDER)), SENTINEL_RULES))
    frame = reigns(versions.where("place = 'allunits'").select(*ALLUNITS_COLUMNS, *VERSION_ORDER))
    persons = (versions.where("place = 'person'").groupBy("CONTROL", release_after(F.col("received_at")).alias("since"))
               .agg(F.count("*").alias("persons")).withColumn("until", F.lit(None).cast("date")))
    measures = [m for _, m in COST_MEANS]
    rows = both(both(units.select("CONTROL", *measures, "since", "until"), frame.select("CONTROL", "BORO", "since", "until")), persons)
    steps = F.array(F.struct(F.col("since").alias("release_date"), F.col("persons").alias("change")),
                    F.struct(F.col("until").alias("release_date"), (-F.col("persons")).alias("change")))
    changes = rows.select(decode("BORO", BOROUGH_LABELS).alias("BORO"), *measures, F.inline(steps)).where("release_date IS NOT NULL AND BORO IS NOT NULL")
    sums = {"clean_rows": F.col("change")}
    for m in measures:
        sums |= {f"{m}__n": F.when(F.col(m).isNotNull(), F.col("change")), f"{m}__sum": F.col(m) * F.col("change")}
    monthly = keep_small(changes.groupBy("BORO", "release_date").agg(*[F.sum(value).alias(name) for name, value in sums.items()]))
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    every = monthly.select("BORO").distinct().select("BORO", months.alias("release_date")).join(monthly, ["BORO", "release_date"], "left")
    so_far = Window.partitionBy("BORO").orderBy("release_date")
    totals = every.select("BORO", "release_date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in sums])
    means = [(F.when(F.col(f"{m}__n") > 0, F.col(f"{m}__sum") / F.col(f"{m}__n"))).alias(name) for name, m in COST_MEANS]
    return totals.where("clean_rows > 0").select("release_date", "BORO", "clean_rows", *means)


def release_history(spark: SparkSession, folder: str) -> DataFrame:
    """The borough cost means of every past monthly release, as they stood then.

    Lines that land later never alter an earlier release, and the last release
    has today's figures.
    """
    arrived = survey_lines(spark, folder).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    months = arrived.select(release_after(F.col("first")).alias("first"), release_after(F.col("last")).alias("last")).first()
    return cost_means_by_release(all_versions(spark, folder), F.lit(months["first"]).cast("date"), F.lit(months["last"]).cast("date"))


def _as_of_sql(kind: str) -> str:
    """Records of one kind as each release saw them."""
    latest = "" if kind == "person" else ("QUALIFY row_number() OVER (PARTITION BY release_date, CONTROL "
                                          "ORDER BY week DESC, received_at DESC, line_id DESC) = 1")
    return f"{kind}_then AS (SELECT r.release_date, k.* FROM releases r JOIN {kind}_records k ON k.received_at < r.release_date {latest})"


RELEASE_HISTORY_SQL = "WITH " + PARSED_CTE + ", " + ", ".join(records_sql(kind) for kind in sf.KIND_COLUMNS) + """,
releases AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(received_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS release_date
  FROM survey_lines
), """ + ", ".join(_as_of_sql(kind) for kind in sf.KIND_COLUMNS) + """,
clean AS (
  SELECT o.release_date, """ + BORO_LABEL_SQL.format(c="a.BORO") + """ AS BORO, RENT_AMOUNT, UTILCOSTS_WINTER, UTILCOSTS_SUMMER,
         CASE WHEN ANIMS = 2 THEN 0 ELSE ANIMS END AS pets
  FROM occupied_then o JOIN allunits_then a ON a.release_date = o.release_date AND a.CONTROL = o.CONTROL
  JOIN person_then p ON p.release_date = o.release_date AND p.CONTROL = o.CONTROL
  WHERE """ + CLEAN_WHERE_SQL + """
)
SELECT release_date, BORO, count(*) AS clean_rows, avg(RENT_AMOUNT) AS mean_rent, avg(pets) AS mean_pets,
       avg(UTILCOSTS_WINTER) AS mean_utilwinter, avg(UTILCOSTS_SUMMER) AS mean_utilsummer
FROM clean WHERE BORO IS NOT NULL GROUP BY release_date, BORO
"""


# ---------------------------------------------------------------------------
# A new release


def build_release(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Job: everything that a survey release consists of, from the raw lines of ``folder`` to files below ``target``.

    ``tables`` keeps the landed survey tables from run to run. Each run writes a
    release of its own, ``release-N``: the ``clean`` person rows, and from these
    rows alone ``profiles`` (JSON), ``reports``, ``charts`` and ``scatter``, and
    ``maps``, one document per layer. ``folder`` also has the map inputs.
    Returns the stored profiles with the number of clean rows behind each.
    """
    store = land_survey_files(spark, folder, f"{target.rstrip('/')}/tables")
    release = f"{target.rstrip('/')}/release-{store.runs()[-1]}"
    tables = HousingSurvey.from_frames(*[store.read(kind).select(*columns) for kind, columns in
                                         (("occupied", OCCUPIED_COLUMNS), ("allunits", ALLUNITS_COLUMNS), ("person", PERSON_COLUMNS))])
    tables.clean.write.parquet(f"{release}/clean")
    survey = StoredSurvey(spark.read.schema(tables.clean.schema).parquet(f"{release}/clean"))
    write_profiles(borough_profiles(survey), f"{release}/profiles")
    write_reports(survey, release)
    write_map_documents(spark, folder, f"{release}/maps", survey)
    profiles = read_profiles(spark, f"{release}/profiles")
    rows = survey.clean.groupBy("BORO").agg(F.count("*").alias("clean_rows"))
    return profiles.join(rows, "BORO").select("BORO", "clean_rows", *profiles.columns[1:])


def survey_release_build(spark: SparkSession, folder: str) -> DataFrame:
    """A whole release built below the checkpoint root: one profile per borough."""
    return build_release(spark, folder, fresh_folder(spark, "survey-release"))


SURVEY_RELEASE_BUILD_SQL = "WITH " + PARSED_CTE + ", " + ", ".join(
    f"{records_sql(kind, current=True)}, {kind} AS (SELECT {', '.join(columns)} FROM {kind}_records)" for kind, columns in sf.KIND_COLUMNS.items()
) + ", " + with_profiles("""
SELECT BORO, (SELECT count(*) FROM clean c WHERE c.BORO = p.BORO) AS clean_rows, p.* EXCLUDE (BORO) FROM profiles p
""").removeprefix("WITH ")

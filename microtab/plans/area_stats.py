"""Borough statistics at person grain: means, distributions, spreads, fits.

Every job here is defined on the clean person-grain table, where a
household's unit columns count once per person. Most are computed on the
weighted unit frame of :mod:`microtab.operators.weighted` instead, which
gives the same sums and counts after summarising persons per unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from microtab.functions.codebooks import (
    CHART_MEASURES, PROFILE_MEANS, PROFILE_METRICS, SCATTER_PAIRS, UNIT_MEASURES,
)
from microtab.operators import distribution as dist
from microtab.operators.ranks import with_rank
from microtab.operators.weighted import (
    EXACT, centred, comoment_aggs, mean_of, moment_aggs, pair_moments, pearson, sample_stddev_of,
    weighted_means,
)
from microtab.plans.sql_common import with_clean, with_extended, with_shares
from microtab.plans.survey import HousingSurvey, labelled
from microtab.session import keep_small

COST_MEANS = PROFILE_MEANS[:4]
DEMOGRAPHIC_MEANS = (("mean_age", "AGE_REC_P"), ("mean_income", "HHINC_REC1"))
DIMENSIONS = {"gender": "GENDER_P", "race": "RACE_P"}


def _long_means(wide: DataFrame, ids: list[str], measures) -> DataFrame:
    return wide.unpivot(ids, list(measures), "metric", "mean")


# ---------------------------------------------------------------------------
# Borough means


def borough_means(survey: HousingSurvey, means=PROFILE_MEANS) -> DataFrame:
    """Means per non-null borough label over the clean table."""
    return weighted_means(labelled(survey.weighted()), ["BORO"], means)


def area_cost_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rent, pet presence and winter and summer utilities per borough."""
    return borough_means(HousingSurvey(spark, folder), COST_MEANS)


AREA_COST_MEANS_SQL = with_clean("""
SELECT BORO, avg(RENT_AMOUNT) AS mean_rent, avg(ANIMS) AS mean_pets,
       avg(UTILCOSTS_WINTER) AS mean_utilwinter, avg(UTILCOSTS_SUMMER) AS mean_utilsummer
FROM clean WHERE BORO IS NOT NULL GROUP BY BORO
""")


def area_demographic_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean person age and mean household income per borough."""
    return borough_means(HousingSurvey(spark, folder), DEMOGRAPHIC_MEANS)


AREA_DEMOGRAPHIC_MEANS_SQL = with_clean("""
SELECT BORO, avg(AGE_REC_P) AS mean_age, avg(HHINC_REC1) AS mean_income
FROM clean WHERE BORO IS NOT NULL GROUP BY BORO
""")


def area_extended_means(spark: SparkSession, folder: str) -> DataFrame:
    """All ten borough means used by the dashboard and the maps."""
    return borough_means(HousingSurvey(spark, folder), PROFILE_MEANS)


AREA_EXTENDED_MEANS_SQL = with_extended("SELECT * FROM extended")


def means_rollup_area(spark: SparkSession, folder: str) -> DataFrame:
    """The ten means per borough plus the same means over the whole city.

    The city's row adds up the few borough rows, those with a null or unmapped
    borough included; it is there even if no row is.
    """
    measures = list(dict.fromkeys(m for _, m in PROFILE_MEANS))
    means = [mean_of(m).alias(name) for name, m in PROFILE_MEANS]
    areas = keep_small(HousingSurvey(spark, folder).weighted().groupBy("BORO").agg(*moment_aggs(measures)))
    return (labelled(areas).select(F.col("BORO").alias("level"), *means)
            .unionByName(areas.agg(*moment_aggs(measures)).select(F.lit("ALL").alias("level"), *means)))


MEANS_ROLLUP_AREA_SQL = with_extended("""
SELECT BORO AS level, mean_rent, mean_pets, mean_utilwinter, mean_utilsummer, mean_income,
       mean_rating, mean_rodents, mean_probs, mean_lease, mean_age FROM extended
UNION ALL
SELECT 'ALL', avg(RENT_AMOUNT), avg(ANIMS), avg(UTILCOSTS_WINTER), avg(UTILCOSTS_SUMMER),
       avg(HHINC_REC1), avg(UNIT_RATING), avg(RODENTS_UNIT), avg(HPROBCOUNT), avg(LEASE_LENGTH),
       avg(AGE_REC_P) FROM clean
""")


def household_level_means(spark: SparkSession, folder: str) -> DataFrame:
    """Borough means with each housing unit counted once."""
    units_means = [(name, m) for name, m in PROFILE_MEANS if m in UNIT_MEASURES]
    homes = labelled(HousingSurvey(spark, folder).households)
    return homes.groupBy("BORO").agg(
        F.count(F.lit(1)).cast("bigint").alias("units"),
        *[F.avg(m).alias(name) for name, m in units_means])


HOUSEHOLD_LEVEL_MEANS_SQL = with_clean("""
, homes AS (SELECT DISTINCT CONTROL, BORO, RENT_AMOUNT, ANIMS, UTILCOSTS_WINTER, UTILCOSTS_SUMMER, HHINC_REC1,
                   UNIT_RATING, RODENTS_UNIT, HPROBCOUNT, LEASE_LENGTH FROM clean)
SELECT BORO, count(*) AS units, avg(RENT_AMOUNT) AS mean_rent, avg(ANIMS) AS mean_pets,
       avg(UTILCOSTS_WINTER) AS mean_utilwinter, avg(UTILCOSTS_SUMMER) AS mean_utilsummer,
       avg(HHINC_REC1) AS mean_income, avg(UNIT_RATING) AS mean_rating, avg(RODENTS_UNIT) AS mean_rodents,
       avg(HPROBCOUNT) AS mean_probs, avg(LEASE_LENGTH) AS mean_lease
FROM homes WHERE BORO IS NOT NULL GROUP BY BORO
""")


# ---------------------------------------------------------------------------
# Chart series: the seven measures by borough, gender and race


def chart_series(survey: HousingSurvey) -> DataFrame:
    """``dimension, level, metric, mean`` for BORO, GENDER_P and RACE_P.

    One pass: persons are summarised per unit, gender and race, joined to
    the clean units once, and aggregated with three grouping sets.
    """
    dims = ["BORO", "GENDER_P", "RACE_P"]
    weighted = survey.weighted(by=("GENDER_P", "RACE_P"))
    grouped = keep_small(weighted.groupingSets([[d] for d in dims], *dims)
                         .agg(*moment_aggs(CHART_MEASURES), F.grouping_id().alias("__gid")))
    parts = None
    for i, d in enumerate(dims):
        gid = sum(1 << (len(dims) - 1 - j) for j in range(len(dims)) if j != i)
        part = (grouped.where((F.col("__gid") == gid) & F.col(d).isNotNull())
                .select(F.lit(d).alias("dimension"), F.col(d).alias("level"),
                        *[mean_of(m).alias(m) for m in CHART_MEASURES]))
        parts = part if parts is None else parts.unionByName(part)
    return _long_means(parts, ["dimension", "level"], CHART_MEASURES)


def chart_means_export(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 bar-chart series: seven means by borough, by gender and by race."""
    return chart_series(HousingSurvey(spark, folder))


def _chart_sql(column: str, dimension: str | None) -> str:
    head = f"'{dimension}' AS dimension, " if dimension else ""
    return "\nUNION ALL\n".join(
        f"SELECT {head}{column} AS level, '{m}' AS metric, avg({m}) AS mean FROM clean "
        f"WHERE {column} IS NOT NULL GROUP BY {column}" for m in CHART_MEASURES)


CHART_MEANS_EXPORT_SQL = with_clean("\nUNION ALL\n".join(
    _chart_sql(c, c) for c in ("BORO", "GENDER_P", "RACE_P")))


def _means_by(spark: SparkSession, folder: str, column: str) -> DataFrame:
    survey = HousingSurvey(spark, folder)
    by = () if column == "BORO" else (column,)
    wide = weighted_means(labelled(survey.weighted(by=by), column), [column],
                          [(m, m) for m in CHART_MEASURES])
    return _long_means(wide.withColumnRenamed(column, "level"), ["level"], CHART_MEASURES)


def means_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each chart measure per borough, in long form."""
    return _means_by(spark, folder, "BORO")


def means_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each chart measure per gender, in long form."""
    return _means_by(spark, folder, "GENDER_P")


def means_by_race(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each chart measure per race, in long form."""
    return _means_by(spark, folder, "RACE_P")


MEANS_BY_AREA_SQL = with_clean(_chart_sql("BORO", None))
MEANS_BY_GENDER_SQL = with_clean(_chart_sql("GENDER_P", None))
MEANS_BY_RACE_SQL = with_clean(_chart_sql("RACE_P", None))


def means_by_area_gender(spark: SparkSession, folder: str) -> DataFrame:
    """The seven chart means for each borough and gender together."""
    weighted = HousingSurvey(spark, folder).weighted(by=("GENDER_P",))
    cells = (weighted.where(F.col("BORO").isNotNull() & F.col("GENDER_P").isNotNull())
             .groupBy("BORO", "GENDER_P")
             .agg(F.sum("persons").cast("bigint").alias("rows"), *moment_aggs(CHART_MEASURES))
             .select("BORO", "GENDER_P", "rows", *[mean_of(m).alias(m) for m in CHART_MEASURES]))
    return (cells.unpivot(["BORO", "GENDER_P", "rows"], list(CHART_MEASURES), "metric", "mean")
            .select("BORO", "GENDER_P", "metric", "rows", "mean"))


MEANS_BY_AREA_GENDER_SQL = with_clean("\nUNION ALL\n".join(
    f"SELECT BORO, GENDER_P, '{m}' AS metric, count(*) AS rows, avg({m}) AS mean FROM clean "
    f"WHERE BORO IS NOT NULL AND GENDER_P IS NOT NULL GROUP BY BORO, GENDER_P" for m in CHART_MEASURES))


# ---------------------------------------------------------------------------
# Gender and race distributions


def category_count_table(survey: HousingSurvey) -> DataFrame:
    weighted = survey.weighted(by=("GENDER_P", "RACE_P"))
    return dist.category_counts(weighted, "BORO", DIMENSIONS, weight="persons")


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean person rows per observed (borough, gender) and (borough, race)."""
    return category_count_table(HousingSurvey(spark, folder))


CATEGORY_COUNTS_SQL = with_shares("SELECT dimension, BORO, category, count FROM counts")


def share_table(survey: HousingSurvey) -> DataFrame:
    return dist.with_shares(dist.with_group_total(category_count_table(survey), "BORO"))


def group_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each borough's total beside every borough-category count."""
    return dist.with_group_total(category_count_table(HousingSurvey(spark, folder)), "BORO")


GROUP_TOTAL_SQL = with_shares("SELECT dimension, BORO, category, count, total FROM shares")


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each observed category within its borough."""
    return share_table(HousingSurvey(spark, folder))


CATEGORY_SHARES_SQL = with_shares("SELECT dimension, BORO, category, count, total, share FROM shares")


def gender_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Borough by gender matrix of shares, one column per observed label."""
    shares = share_table(HousingSurvey(spark, folder)).where(F.col("dimension") == "gender")
    return dist.crosstab(shares, "BORO")


GENDER_CROSSTAB_SQL = with_shares("""
SELECT BORO, max(share) FILTER (WHERE category = 'Female') AS Female,
       max(share) FILTER (WHERE category = 'Male') AS Male,
       max(share) FILTER (WHERE category = 'Other') AS Other
FROM shares WHERE dimension = 'gender' GROUP BY BORO
""")


def race_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Borough by race matrix of shares, one column per observed label.

    Unmapped race codes keep their decimal text and get a column of their
    own; columns follow ascending label order.
    """
    shares = share_table(HousingSurvey(spark, folder)).where(F.col("dimension") == "race")
    return dist.crosstab(shares, "BORO")


RACE_CROSSTAB_SQL = with_shares("""
SELECT * FROM (PIVOT (SELECT BORO, category, share FROM shares WHERE dimension = 'race')
               ON category USING max(share) GROUP BY BORO)
""")


def sort_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Borough-category counts ordered by label (binary string order)."""
    counts = category_count_table(HousingSurvey(spark, folder))
    order = Window.partitionBy("dimension").orderBy("BORO", "category")
    return counts.select("dimension", F.row_number().over(order).cast("int").alias("position"),
                         "BORO", "category", "count")


SORT_BY_LABEL_SQL = with_shares("""
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY BORO COLLATE C, category COLLATE C)
       AS INTEGER) AS position, BORO, category, count FROM counts
""")


def sort_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Borough cost means ranked from the highest mean rent down."""
    means = borough_means(HousingSurvey(spark, folder), COST_MEANS)
    # One row per borough: the window sorts a handful of aggregated rows.
    order = Window.orderBy(F.col("mean_rent").desc_nulls_last(), F.col("BORO").asc())
    return means.select(F.row_number().over(order).cast("int").alias("position"),
                        "BORO", "mean_rent", "mean_pets", "mean_utilwinter", "mean_utilsummer")


SORT_BY_METRIC_SQL = with_clean("""
, cost AS (SELECT BORO, avg(RENT_AMOUNT) AS mean_rent, avg(ANIMS) AS mean_pets,
       avg(UTILCOSTS_WINTER) AS mean_utilwinter, avg(UTILCOSTS_SUMMER) AS mean_utilsummer
       FROM clean WHERE BORO IS NOT NULL GROUP BY BORO)
SELECT CAST(row_number() OVER (ORDER BY mean_rent DESC NULLS LAST, BORO COLLATE C) AS INTEGER) AS position,
       BORO, mean_rent, mean_pets, mean_utilwinter, mean_utilsummer FROM cost
""")


def metric_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest borough mean of each profile metric."""
    means = borough_means(HousingSurvey(spark, folder), PROFILE_MEANS)
    return extent_of(means)


def extent_of(means: DataFrame, metrics=PROFILE_METRICS) -> DataFrame:
    """``metric, min_value, max_value`` over the group rows of a means table."""
    aggs = []
    for m in metrics:
        aggs += [F.min(m).alias(f"{m}__lo"), F.max(m).alias(f"{m}__hi")]
    stack = ", ".join(f"'{m}', `{m}__lo`, `{m}__hi`" for m in metrics)
    return means.agg(*aggs).selectExpr(f"stack({len(metrics)}, {stack}) AS (metric, min_value, max_value)")


METRIC_EXTENT_SQL = with_extended("\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, min({m}) AS min_value, max({m}) AS max_value FROM extended"
    for m in PROFILE_METRICS))


# ---------------------------------------------------------------------------
# Spread, order statistics and distinct counts


def measure_spread_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Count, minimum, maximum and sample standard deviation per borough and measure."""
    weighted = labelled(HousingSurvey(spark, folder).weighted())
    stats = weighted.groupBy("BORO").agg(*moment_aggs(CHART_MEASURES, ("n", "sum", "sq", "min", "max")))
    parts = [F.struct(F.lit(m).alias("metric"), F.col(f"{m}__n").alias("n"),
                      F.col(f"{m}__min").cast("bigint").alias("min_value"),
                      F.col(f"{m}__max").cast("bigint").alias("max_value"),
                      sample_stddev_of(m).alias("stddev")) for m in CHART_MEASURES]
    return stats.select("BORO", F.inline(F.array(*parts)))


MEASURE_SPREAD_BY_AREA_SQL = with_clean("\nUNION ALL\n".join(
    f"SELECT BORO, '{m}' AS metric, count({m}) AS n, min({m}) AS min_value, max({m}) AS max_value, "
    f"stddev_samp({m}) AS stddev FROM clean WHERE BORO IS NOT NULL GROUP BY BORO" for m in CHART_MEASURES))


def median_rent_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median rent per borough at person grain.

    The exact ``percentile`` aggregate keeps a value -> frequency map per
    group, fed with each unit's rent and its number of persons, so its state
    grows with the number of distinct rents, not with rows.
    """
    weighted = labelled(HousingSurvey(spark, folder).weighted()).where(F.col("RENT_AMOUNT").isNotNull())
    return weighted.groupBy("BORO").agg(
        F.sum("persons").cast("bigint").alias("n"),
        F.percentile(F.col("RENT_AMOUNT"), 0.5, F.col("persons")).alias("median_rent"))


MEDIAN_RENT_BY_AREA_SQL = with_clean("""
SELECT BORO, count(*) AS n, CAST(median(RENT_AMOUNT) AS DOUBLE) AS median_rent
FROM clean WHERE BORO IS NOT NULL AND RENT_AMOUNT IS NOT NULL GROUP BY BORO
""")


def rent_burden_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """How much of their income households spend on rent in each borough, and how many are overburdened.

    The burden is the yearly gross rent over the yearly income. The median is
    exact: nearly every household has a burden of its own, so they are ranked
    across tasks instead of being gathered by value.
    """
    homes = labelled(HousingSurvey(spark, folder).households).where("GRENT IS NOT NULL AND HHINC_REC1 IS NOT NULL")
    paying = F.col("HHINC_REC1") > 0

    def share_above(tenths: int) -> Column:
        # In whole numbers, so that a burden of exactly the limit is not above it.
        above = F.when(paying, (F.col("GRENT") * 120 > F.col("HHINC_REC1") * tenths).cast("double"))
        return F.avg(above)

    counts = homes.groupBy("BORO").agg(F.count("*").alias("units"), F.count(F.when(~paying, True)).alias("no_income"),
                                       share_above(3).alias("burdened_share"), share_above(5).alias("severe_share"))
    burdens = with_rank(homes.where(paying).select("BORO", (F.col("GRENT") * 12 / F.col("HHINC_REC1")).alias("burden")), "BORO", ["burden"])
    middle = burdens.where("rank BETWEEN (size - 1) div 2 AND size div 2").groupBy("BORO").agg(F.avg("burden").alias("median_burden"))
    return counts.join(middle, "BORO", "left")


RENT_BURDEN_BY_AREA_SQL = with_clean("""
, homes AS (SELECT DISTINCT CONTROL, BORO, GRENT, HHINC_REC1 FROM clean
            WHERE BORO IS NOT NULL AND GRENT IS NOT NULL AND HHINC_REC1 IS NOT NULL),
burdens AS (SELECT *, CASE WHEN HHINC_REC1 > 0 THEN 12 * GRENT / HHINC_REC1 END AS burden FROM homes)
SELECT BORO, count(*) AS units, count(*) FILTER (burden IS NULL) AS no_income,
       avg(CASE WHEN burden > 0.3 THEN 1.0 WHEN burden IS NOT NULL THEN 0.0 END) AS burdened_share,
       avg(CASE WHEN burden > 0.5 THEN 1.0 WHEN burden IS NOT NULL THEN 0.0 END) AS severe_share,
       median(burden) AS median_burden
FROM burdens GROUP BY BORO
""")

QUANTILE_LEVELS = (0.25, 0.5, 0.75, 0.9)


def approx_rent_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate rent quartiles and 90th percentile per borough.

    A Greenwald-Khanna sketch per borough over the person-grain rents
    (rank error about 1/accuracy); answers are observed rent values.
    """
    clean = labelled(HousingSurvey(spark, folder).clean).where(F.col("RENT_AMOUNT").isNotNull())
    levels = list(QUANTILE_LEVELS)
    sketch = clean.groupBy("BORO").agg(
        F.percentile_approx("RENT_AMOUNT", levels, accuracy).alias("__values"))
    return sketch.select(
        "BORO", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in levels]).alias("q"),
                                      F.col("__values").alias("value"))))


def approx_distinct_units(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct housing units behind each borough's clean rows (HyperLogLog++)."""
    weighted = labelled(HousingSurvey(spark, folder).units_with_persons)
    return weighted.groupBy("BORO").agg(F.approx_count_distinct("CONTROL", rsd).cast("bigint").alias("units"))


# ---------------------------------------------------------------------------
# Scatter plots, correlation and the income-rent trend


def scatter_points(clean: DataFrame) -> DataFrame:
    """``pair, x, y`` for every clean row and scatter plot, null points left out."""
    points = F.array(*[F.struct(F.lit(name).alias("pair"), F.col(x).alias("x"), F.col(y).alias("y"))
                       for name, x, y in SCATTER_PAIRS])
    return (clean.select(F.inline(points))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def scatter_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The points of the three scatter plots, one per clean row and plot."""
    return scatter_points(HousingSurvey(spark, folder).clean)


SCATTER_PAIRS_SQL = with_clean("\nUNION ALL\n".join(
    f"SELECT '{name}' AS pair, {x} AS x, {y} AS y FROM clean WHERE {x} IS NOT NULL AND {y} IS NOT NULL"
    for name, x, y in SCATTER_PAIRS))


def scatter_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                   seed: int | None = None) -> DataFrame:
    """A Bernoulli sample of the scatter points: each kept with ``fraction``."""
    return scatter_pairs(spark, folder).sample(withReplacement=False, fraction=fraction, seed=seed)


def _pair_stats(weighted: DataFrame, pairs) -> DataFrame:
    """Per borough and pair: exact co-moments of the points, in one pass."""
    person_measures = {"AGE_REC_P"}
    aggs = []
    for name, x, y in pairs:
        cols = pair_moments(x, y, x in person_measures, y in person_measures)
        aggs += [
            F.coalesce(F.sum(cols["n"]), F.lit(0)).cast("bigint").alias(f"{name}__n"),
            F.sum(cols["sx"].cast(EXACT)).alias(f"{name}__sx"),
            F.sum(cols["sy"].cast(EXACT)).alias(f"{name}__sy"),
            F.sum(cols["sxx"]).alias(f"{name}__sxx"),
            F.sum(cols["syy"]).alias(f"{name}__syy"),
            F.sum(cols["sxy"]).alias(f"{name}__sxy"),
        ]
    stats = weighted.groupBy("BORO").agg(*aggs)
    structs = [F.struct(F.lit(name).alias("pair"),
                        *[F.col(f"{name}__{k}").alias(k) for k in ("n", "sx", "sy", "sxx", "syy", "sxy")])
               for name, _, _ in pairs]
    return stats.select("BORO", F.inline(F.array(*structs)))


def pair_correlation_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation behind each scatter plot, per borough."""
    weighted = labelled(HousingSurvey(spark, folder).weighted())
    stats = _pair_stats(weighted, SCATTER_PAIRS).where(F.col("n") > 0)
    return stats.select("BORO", "pair", "n", pearson().alias("r"))


PAIR_CORRELATION_BY_AREA_SQL = with_clean("\nUNION ALL\n".join(
    f"SELECT BORO, '{name}' AS pair, count(*) AS n, "
    f"CASE WHEN count(*) >= 2 AND var_pop({x}) > 0 AND var_pop({y}) > 0 THEN corr({y}, {x}) END AS r "
    f"FROM clean WHERE BORO IS NOT NULL AND {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY BORO"
    for name, x, y in SCATTER_PAIRS))


def rent_income_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of rent on household income per borough, with r squared."""
    weighted = labelled(HousingSurvey(spark, folder).weighted())
    stats = _pair_stats(weighted, [("fit", "HHINC_REC1", "RENT_AMOUNT")]).where(F.col("n") > 0)
    vx, vy, cxy = centred()
    n = F.col("n")
    ok = (n >= 2) & (vx != 0)
    slope = cxy.cast("double") / vx.cast("double")
    intercept = (F.col("sy").cast("double") - slope * F.col("sx").cast("double")) / n.cast("double")
    r2 = F.when(vy != 0, F.pow(pearson(), 2))
    return stats.select("BORO", n.alias("n"), F.when(ok, slope).alias("slope"),
                        F.when(ok, intercept).alias("intercept"), F.when(ok, r2).alias("r2"))


RENT_INCOME_FIT_SQL = with_clean("""
SELECT BORO, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(HHINC_REC1) > 0 THEN regr_slope(RENT_AMOUNT, HHINC_REC1) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(HHINC_REC1) > 0 THEN regr_intercept(RENT_AMOUNT, HHINC_REC1) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(HHINC_REC1) > 0 AND var_pop(RENT_AMOUNT) > 0
            THEN power(corr(RENT_AMOUNT, HHINC_REC1), 2) END AS r2
FROM clean WHERE BORO IS NOT NULL AND HHINC_REC1 IS NOT NULL AND RENT_AMOUNT IS NOT NULL GROUP BY BORO
""")


# ---------------------------------------------------------------------------
# Histograms and bands


def rent_bin(rent: Column, width: int = 250) -> Column:
    """Largest multiple of ``width`` not above ``rent`` (integer arithmetic)."""
    return rent - F.pmod(rent, F.lit(width))


def rent_histogram_by_area(spark: SparkSession, folder: str, width: int = 250) -> DataFrame:
    """Histogram of monthly rent per borough in bins of ``width`` dollars."""
    weighted = labelled(HousingSurvey(spark, folder).weighted()).where(F.col("RENT_AMOUNT").isNotNull())
    return (weighted.groupBy("BORO", rent_bin(F.col("RENT_AMOUNT"), width).cast("bigint").alias("bin_low"))
            .agg(F.sum("persons").cast("bigint").alias("rows")))


RENT_HISTOGRAM_BY_AREA_SQL = with_clean("""
SELECT BORO, CAST(floor(RENT_AMOUNT / 250.0) * 250 AS BIGINT) AS bin_low, count(*) AS rows
FROM clean WHERE BORO IS NOT NULL AND RENT_AMOUNT IS NOT NULL GROUP BY 1, 2
""")

# Household-income bands: (label, lower bound inclusive); the first band is open below.
INCOME_BANDS = (("negative", None), ("0-25k", 0), ("25k-50k", 25000), ("50k-100k", 50000),
                ("100k-200k", 100000), ("200k+", 200000))


def income_band(income: Column) -> Column:
    expr = None
    for label, low in reversed(INCOME_BANDS):
        cond = F.lit(True) if low is None else income >= F.lit(low)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rent_by_income_band(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean rent per borough and household-income band."""
    weighted = labelled(HousingSurvey(spark, folder).weighted()).where(F.col("HHINC_REC1").isNotNull())
    return (weighted.groupBy("BORO", income_band(F.col("HHINC_REC1")).alias("band"))
            .agg(F.sum("persons").cast("bigint").alias("rows"), *moment_aggs(["RENT_AMOUNT"]))
            .select("BORO", "band", "rows", mean_of("RENT_AMOUNT").alias("mean_rent")))


RENT_BY_INCOME_BAND_SQL = with_clean("""
SELECT BORO, CASE WHEN HHINC_REC1 < 0 THEN 'negative' WHEN HHINC_REC1 < 25000 THEN '0-25k'
                  WHEN HHINC_REC1 < 50000 THEN '25k-50k' WHEN HHINC_REC1 < 100000 THEN '50k-100k'
                  WHEN HHINC_REC1 < 200000 THEN '100k-200k' ELSE '200k+' END AS band,
       count(*) AS rows, avg(RENT_AMOUNT) AS mean_rent
FROM clean WHERE BORO IS NOT NULL AND HHINC_REC1 IS NOT NULL GROUP BY 1, 2
""")


def age_band() -> Column:
    """First year of a person's ten-year age band; null without an age."""
    return (F.col("AGE_REC_P") - F.pmod(F.col("AGE_REC_P"), F.lit(10))).cast("bigint")


def age_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Persons per ten-year age band and gender in each borough, with shares."""
    survey = HousingSurvey(spark, folder)
    person = (survey.person.where(F.col("AGE_REC_P").isNotNull() & F.col("GENDER_P").isNotNull())
              .withColumn("band_low", age_band()))
    weighted = labelled(survey.weighted(by=("band_low", "GENDER_P"), person=person))
    cells = weighted.groupBy("BORO", "band_low", "GENDER_P").agg(F.sum("persons").cast("bigint").alias("persons"))
    total = F.sum("persons").over(Window.partitionBy("BORO"))
    return cells.withColumn("share", F.col("persons").cast("double") / total.cast("double"))


AGE_BAND_PROFILE_SQL = with_clean("""
, cells AS (
  SELECT BORO, CAST(floor(AGE_REC_P / 10.0) * 10 AS BIGINT) AS band_low, GENDER_P, count(*) AS persons
  FROM clean WHERE BORO IS NOT NULL AND AGE_REC_P IS NOT NULL AND GENDER_P IS NOT NULL GROUP BY 1, 2, 3)
SELECT BORO, band_low, GENDER_P, persons, persons / sum(persons) OVER (PARTITION BY BORO) AS share FROM cells
""")


def top_rent_units_per_area(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-rent housing units of each borough.

    A dense rank over (rent desc, CONTROL asc) with a ``<= k`` filter lets
    Spark keep only the best ``k`` per borough in every task before the
    shuffle; copies of a unit share a rank and are collapsed afterwards.
    """
    units = (labelled(HousingSurvey(spark, folder).units_with_persons)
             .where(F.col("RENT_AMOUNT").isNotNull()).select("BORO", "CONTROL", "RENT_AMOUNT"))
    order = Window.partitionBy("BORO").orderBy(F.col("RENT_AMOUNT").desc(), F.col("CONTROL").asc())
    ranked = units.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
    return ranked.select("BORO", F.col("rank").cast("int"), "CONTROL", "RENT_AMOUNT").distinct()


TOP_RENT_UNITS_PER_AREA_SQL = with_clean("""
, homes AS (SELECT DISTINCT BORO, CONTROL, RENT_AMOUNT FROM clean WHERE BORO IS NOT NULL AND RENT_AMOUNT IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY BORO ORDER BY RENT_AMOUNT DESC, CONTROL) AS rank FROM homes)
SELECT BORO, CAST(rank AS INTEGER) AS rank, CONTROL, RENT_AMOUNT FROM ranked WHERE rank <= 10
""")

"""Building blocks on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from microtab.functions.codebooks import BOROUGH_LABELS, clean_predicate, decode, recode_yes_no
from microtab.functions.colors import interpolate, scaled_position
from microtab.operators.upsert import latest_per_key
from microtab.sources import survey_files as sf

LINE_SCHEMA = "line_id long, file_name string, line_no long, line string, received_at timestamp"
T0 = dt.datetime(2023, 3, 1)
T1 = dt.datetime(2023, 3, 5)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_split_fields_respects_quotes(spark):
    lines = ['1,"2,500",3', 'a,,c', '"x",y,', '"open,1', ""]
    got = [r[0] for r in one_column(spark, lines).select(sf.split_fields(F.col("v"))).collect()]
    assert got == [["1", "2,500", "3"], ["a", "", "c"], ["x", "y", ""], ["open,1"], [""]]


def test_parse_lines_reasons_and_binding(spark):
    # Made-up survey file lines: a header, good lines and each kind of bad line.
    header = "RENT_AMOUNT,CONTROL,GRENT"
    rows = [
        (1, "occupied_w1.csv", 1, header, T0),
        (2, "occupied_w1.csv", 2, '"1,200",11, 5', T0),
        (3, "occupied_w1.csv", 3, "NA,12,", T0),
        (4, "occupied_w1.csv", 4, "900,13", T0),
        (5, "occupied_w1.csv", 5, "900, null ,4", T0),
        (6, "occupied_w1.csv", 6, "9x,15,4", T0),
        (7, "occupied_w1.csv", 7, "", T0),
        (8, "occupied_w1.csv", 1, header, T1),
        (9, "occupied_w1.csv", 2, "700,11,6", T1),
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    parsed = sf.parsed_lines(lines)
    reasons = {r.line_id: r.reason for r in parsed.collect()}
    assert reasons == {2: None, 3: None, 4: "field_count", 5: "missing_key", 6: "bad_value", 9: None}
    ranks = {r.line_id: r.delivery_rank for r in parsed.collect()}
    assert ranks[2] == 1 and ranks[9] == 2
    records = {r.line_id: r for r in sf.typed_records(parsed, "occupied").collect()}
    assert (records[2].CONTROL, records[2].RENT_AMOUNT, records[2].GRENT) == (11, 1200, 5)
    assert (records[3].CONTROL, records[3].RENT_AMOUNT, records[3].GRENT) == (12, None, None)
    assert records[2].UTILCOSTS_SUMMER is None


def test_header_check_flags_missing_extra_and_order(spark):
    rows = [
        (1, "allunits_w1.csv", 1, "BORO,CONTROL", T0),
        (2, "person_w1.csv", 1, "CONTROL,AGE_REC_P,GENDER_P,RACE_P,EXTRA", T0),
        (3, "person_w2.csv", 1, "CONTROL,AGE_REC_P", T0),
        (4, "unknown_w1.csv", 1, "A", T0),
    ]
    got = {r.file_name: r for r in sf.header_check(sf.deliveries(spark.createDataFrame(rows, LINE_SCHEMA))).collect()}
    assert got["allunits_w1.csv"].reordered and got["allunits_w1.csv"].missing == []
    assert got["person_w1.csv"].extra == ["EXTRA"] and not got["person_w1.csv"].reordered
    assert got["person_w2.csv"].missing == ["GENDER_P", "RACE_P"]
    assert got["unknown_w1.csv"].extra == ["A"]


def test_latest_per_key_orders_by_tuple_and_counts(spark):
    rows = [(1, "a", 1, 5), (1, "b", 2, 1), (1, "c", 2, 3), (2, "d", 1, 1), (3, None, None, 1)]
    df = spark.createDataFrame(rows, "k long, v string, week long, line long")
    got = {r.k: (r.v, r.versions) for r in latest_per_key(df, "k", ("week", "line"), ("k", "v", "week", "line")).collect()}
    assert got == {1: ("c", 3), 2: ("d", 1), 3: (None, 1)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), st.integers(0, 10 ** 6)),
                min_size=1, max_size=30, unique_by=lambda t: t[2]),
       st.integers(1, 4))
def test_merging_in_batches_equals_one_merge(spark, records, parts):
    schema = "k long, week long, line long"
    columns = ("k", "week", "line")
    everything = latest_per_key(spark.createDataFrame(records, schema), "k", ("week", "line"), columns)
    current = spark.createDataFrame([], schema).withColumn("versions", F.lit(0).cast("bigint"))
    for i in range(parts):
        chunk = records[i::parts]
        if chunk:
            fresh = spark.createDataFrame(chunk, schema).withColumn("versions", F.lit(1).cast("bigint"))
            current = latest_per_key(current.select(*columns, "versions").unionByName(fresh), "k", ("week", "line"), columns, counted="versions")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, everything.collect()))


def test_clean_predicate_keeps_nulls_and_drops_codes(spark):
    rows = [(1, 100, 5, 1, 12, 900), (2, -2, 5, 1, 12, 900), (3, None, None, None, None, None),
            (4, 100, -3, 1, 12, 900), (5, 100, 5, 1, -1, 900), (6, 100, 5, 1, 12, -1)]
    df = spark.createDataFrame(rows, "CONTROL long, RENT_AMOUNT long, UTILCOSTS_SUMMER long, "
                                     "ANIMS long, LEASE_LENGTH long, GRENT long").withColumn(
        "UTILCOSTS_WINTER", F.lit(None).cast("long"))
    assert sorted(r.CONTROL for r in df.where(clean_predicate()).collect()) == [1, 3]


def test_decode_and_recode(spark):
    df = spark.createDataFrame([(1, 1), (9, 2), (None, None), (3, 3)], "BORO long, ANIMS long")
    got = df.select(decode("BORO", BOROUGH_LABELS).alias("b"), recode_yes_no("ANIMS").alias("a")).collect()
    assert [tuple(r) for r in got] == [("Bronx", 1), ("9", 0), (None, None), ("Manhattan", 3)]


def test_colour_scale_interpolates_and_clamps(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,), (20.0,)], "v double")
    scaled = scaled_position(F.col("v"), F.lit(0.0), F.lit(10.0))
    stops = F.array(F.lit("#000000"), F.lit("#ff0000"), F.lit("#ffffff"))
    got = [r[0] for r in df.select(interpolate(stops, scaled)).collect()]
    assert got == ["#000000", "#ff0000", "#ffffff", "transparent", "#ffffff"]
    flat = scaled_position(F.lit(3.0), F.lit(3.0), F.lit(3.0))
    assert df.limit(1).select(flat).first()[0] == 0.0


@pytest.mark.parametrize("name,kind,week", [("occupied_w12_fix.csv", "occupied", 12), ("person_final.csv", "person", None)])
def test_file_kind_and_week(spark, name, kind, week):
    row = one_column(spark, [name]).select(sf.file_kind(F.col("v")), sf.collection_week(F.col("v"))).first()
    assert tuple(row) == (kind, week)

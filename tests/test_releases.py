"""Laws of past releases, corrections and the release job."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from microtab.functions.codebooks import OCCUPIED_COLUMNS
from microtab.plans import ingest, releases
from oracle import assert_same_rows

VALUES = OCCUPIED_COLUMNS[1:]


def with_lines(spark, lines, folder):
    """A folder whose survey lines are ``lines``."""
    lines.write.parquet(f"{folder}/survey_lines.parquet")
    return str(folder)


def test_replaying_the_log_gives_the_current_records(spark, small_dir):
    first = {}
    for row in sorted(releases.all_versions(spark, small_dir).where("place = 'occupied'").collect(), key=lambda r: (r.week, r.received_at, r.line_id)):
        first.setdefault(row.CONTROL, {c: row[c] for c in VALUES})
    log = releases.correction_log(spark, small_dir)
    order = {r.line_id: (r.week, r.received_at, r.line_id) for r in releases.all_versions(spark, small_dir).collect()}
    changes = sorted(log.collect(), key=lambda r: order[r.line_id])
    assert changes
    for change in changes:
        assert first[change.CONTROL][change.field] == change.old_value
        first[change.CONTROL][change.field] = change.new_value
    assert first == {r.CONTROL: {c: r[c] for c in VALUES} for r in ingest.unit_record_upsert(spark, small_dir).collect()}


def test_later_lines_never_alter_an_earlier_release(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/survey_lines.parquet")
    everything = releases.release_history(spark, small_dir)
    middle = sorted(r.release_date for r in everything.select("release_date").distinct().collect())[5]
    earlier = releases.release_history(spark, with_lines(spark, lines.where(F.col("received_at") < F.lit(middle)), tmp_path))
    assert assert_same_rows(earlier.where(F.col("release_date") <= F.lit(middle)), everything.where(F.col("release_date") <= F.lit(middle))) > 0


def test_last_release_has_the_figures_of_the_whole_build(spark, small_dir, tmp_path):
    built = releases.build_release(spark, small_dir, str(tmp_path))
    history = releases.release_history(spark, small_dir)
    last = history.where(F.col("release_date") == history.agg(F.max("release_date")).first()[0]).drop("release_date")
    assert_same_rows(last, built.select(last.columns))
    again = releases.build_release(spark, small_dir, str(tmp_path))
    assert_same_rows(again, built)
    for part in ("clean", "scatter"):
        assert_same_rows(*[spark.read.parquet(f"{tmp_path}/release-{run}/{part}") for run in (0, 1)])
    for part in ("reports", "charts", "profiles"):
        assert_same_rows(*[spark.read.json(f"{tmp_path}/release-{run}/{part}") for run in (0, 1)])
    layers = spark.read.parquet(f"{small_dir}/map_layers.parquet").collect()
    texts = {f.parent.name: f.read_text() for f in (tmp_path / "release-1" / "maps").glob("layer_id=*/*.txt")}
    assert set(texts) == {f"layer_id={layer.layer_id}" for layer in layers}
    for layer in layers:
        features = json.loads(texts[f"layer_id={layer.layer_id}"])["features"]
        labelled = [f for f in features if layer.prop_key in f["properties"]]
        assert labelled and all(f["style"]["fillColor"].startswith("#") for f in labelled)


def test_no_lines_no_releases(spark, small_dir, tmp_path):
    folder = with_lines(spark, spark.read.parquet(f"{small_dir}/survey_lines.parquet").limit(0), tmp_path)
    assert releases.release_history(spark, folder).count() == releases.correction_log(spark, folder).count() == 0


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_releases_begin_at_midnight_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    micros = spark.range(1).select(F.explode(F.array(*[F.unix_micros(F.expr(f"TIMESTAMP '{t}Z'")) for t in
                                                       ("2023-01-31 23:59:59.999999", "2023-02-01 00:00:00")])).alias("m"))
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        dates = [str(r[0]) for r in micros.select(releases.release_after(F.timestamp_micros("m"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert dates == ["2023-02-01", "2023-03-01"]

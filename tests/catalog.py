"""Every query of the library paired with the SQL that states its result.

Each entry is ``(name, job, sql)``: ``job`` takes ``(spark, folder)`` and
returns a DataFrame, ``sql`` is DuckDB SQL over the same tables registered
as views under their file names.
"""

from __future__ import annotations

from microtab.plans import area_stats, estimates, ingest, linking, maps, releases, streams

CATALOG = [
    ("age_band_profile", area_stats.age_band_profile, area_stats.AGE_BAND_PROFILE_SQL),
    ("allunits_file_scan", ingest.allunits_file_scan, ingest.ALLUNITS_FILE_SCAN_SQL),
    ("area_cost_means", area_stats.area_cost_means, area_stats.AREA_COST_MEANS_SQL),
    ("area_demographic_means", area_stats.area_demographic_means, area_stats.AREA_DEMOGRAPHIC_MEANS_SQL),
    ("area_extended_means", area_stats.area_extended_means, area_stats.AREA_EXTENDED_MEANS_SQL),
    ("area_mean_errors", estimates.area_mean_errors, estimates.AREA_MEAN_ERRORS_SQL),
    ("category_counts", area_stats.category_counts, area_stats.CATEGORY_COUNTS_SQL),
    ("category_shares", area_stats.category_shares, area_stats.CATEGORY_SHARES_SQL),
    ("chart_means_export", area_stats.chart_means_export, area_stats.CHART_MEANS_EXPORT_SQL),
    ("choropleth_layers_job", maps.choropleth_layers_job, maps.CHOROPLETH_LAYERS_JOB_SQL),
    ("choropleth_table", maps.choropleth_table, maps.CHOROPLETH_TABLE_SQL),
    ("clean_analysis_table", linking.clean_analysis_table, linking.CLEAN_ANALYSIS_TABLE_SQL),
    ("clean_table_sink", linking.clean_table_sink, linking.CLEAN_TABLE_SINK_SQL),
    ("cleaning_audit", linking.cleaning_audit, linking.CLEANING_AUDIT_SQL),
    ("column_profile", linking.column_profile, linking.COLUMN_PROFILE_SQL),
    ("correction_log", releases.correction_log, releases.CORRECTION_LOG_SQL),
    ("csv_scan", ingest.csv_scan, ingest.CSV_SCAN_SQL),
    ("decode_labels", linking.decode_labels_job, linking.DECODE_LABELS_SQL),
    ("drop_sentinel", linking.drop_sentinel, linking.DROP_SENTINEL_SQL),
    ("drop_sentinel_set", linking.drop_sentinel_set, linking.DROP_SENTINEL_SET_SQL),
    ("duplicate_key_audit", linking.duplicate_key_audit, linking.DUPLICATE_KEY_AUDIT_SQL),
    ("enrich_features", maps.enrich_features, maps.ENRICH_FEATURES_SQL),
    ("feature_name_audit", maps.feature_name_audit, maps.FEATURE_NAME_AUDIT_SQL),
    ("gender_crosstab", area_stats.gender_crosstab, area_stats.GENDER_CROSSTAB_SQL),
    ("geojson_scan", maps.geojson_scan, maps.GEOJSON_SCAN_SQL),
    ("group_total", area_stats.group_total, area_stats.GROUP_TOTAL_SQL),
    ("head_rows", linking.head_rows, linking.HEAD_ROWS_SQL),
    ("header_schema_check", ingest.header_schema_check, ingest.HEADER_SCHEMA_CHECK_SQL),
    ("household_level_means", area_stats.household_level_means, area_stats.HOUSEHOLD_LEVEL_MEANS_SQL),
    ("household_size_by_area", linking.household_size_by_area, linking.HOUSEHOLD_SIZE_BY_AREA_SQL),
    ("input_null_profile", linking.input_null_profile, linking.INPUT_NULL_PROFILE_SQL),
    ("join_match_audit", linking.join_match_audit, linking.JOIN_MATCH_AUDIT_SQL),
    ("join_persons", linking.join_persons, linking.JOIN_PERSONS_SQL),
    ("join_units", linking.join_units, linking.JOIN_UNITS_SQL),
    ("map_legend_scale", maps.map_legend_scale, maps.MAP_LEGEND_SCALE_SQL),
    ("means_by_area", area_stats.means_by_area, area_stats.MEANS_BY_AREA_SQL),
    ("means_by_area_gender", area_stats.means_by_area_gender, area_stats.MEANS_BY_AREA_GENDER_SQL),
    ("means_by_gender", area_stats.means_by_gender, area_stats.MEANS_BY_GENDER_SQL),
    ("means_by_race", area_stats.means_by_race, area_stats.MEANS_BY_RACE_SQL),
    ("means_rollup_area", area_stats.means_rollup_area, area_stats.MEANS_ROLLUP_AREA_SQL),
    ("measure_spread_by_area", area_stats.measure_spread_by_area, area_stats.MEASURE_SPREAD_BY_AREA_SQL),
    ("median_rent_by_area", area_stats.median_rent_by_area, area_stats.MEDIAN_RENT_BY_AREA_SQL),
    ("metric_extent", area_stats.metric_extent, area_stats.METRIC_EXTENT_SQL),
    ("pair_correlation_by_area", area_stats.pair_correlation_by_area, area_stats.PAIR_CORRELATION_BY_AREA_SQL),
    ("person_file_scan", ingest.person_file_scan, ingest.PERSON_FILE_SCAN_SQL),
    ("quarantine_bad_lines", ingest.quarantine_bad_lines, ingest.QUARANTINE_BAD_LINES_SQL),
    ("race_crosstab", area_stats.race_crosstab, area_stats.RACE_CROSSTAB_SQL),
    ("recode_indicator", linking.recode_indicator, linking.RECODE_INDICATOR_SQL),
    ("redelivered_file_check", ingest.redelivered_file_check, ingest.REDELIVERED_FILE_CHECK_SQL),
    ("release_history", releases.release_history, releases.RELEASE_HISTORY_SQL),
    ("rent_burden_by_area", area_stats.rent_burden_by_area, area_stats.RENT_BURDEN_BY_AREA_SQL),
    ("rent_by_income_band", area_stats.rent_by_income_band, area_stats.RENT_BY_INCOME_BAND_SQL),
    ("rent_histogram_by_area", area_stats.rent_histogram_by_area, area_stats.RENT_HISTOGRAM_BY_AREA_SQL),
    ("rent_income_fit", area_stats.rent_income_fit, area_stats.RENT_INCOME_FIT_SQL),
    ("scatter_pairs", area_stats.scatter_pairs, area_stats.SCATTER_PAIRS_SQL),
    ("sentinel_code_counts", linking.sentinel_code_counts, linking.SENTINEL_CODE_COUNTS_SQL),
    ("sort_by_label", area_stats.sort_by_label, area_stats.SORT_BY_LABEL_SQL),
    ("sort_by_metric", area_stats.sort_by_metric, area_stats.SORT_BY_METRIC_SQL),
    ("stream_arrival_counts", streams.stream_arrival_counts, streams.STREAM_ARRIVAL_COUNTS_SQL),
    ("stream_occupied_upsert", streams.stream_occupied_upsert, streams.STREAM_OCCUPIED_UPSERT_SQL),
    ("survey_file_ingest", ingest.survey_file_ingest, ingest.SURVEY_FILE_INGEST_SQL),
    ("survey_release_build", releases.survey_release_build, releases.SURVEY_RELEASE_BUILD_SQL),
    ("survey_tables_landing", ingest.survey_tables_landing, ingest.SURVEY_TABLES_LANDING_SQL),
    ("table_shape", linking.table_shape, linking.TABLE_SHAPE_SQL),
    ("tail_rows", linking.tail_rows, linking.TAIL_ROWS_SQL),
    ("top_rent_units_per_area", area_stats.top_rent_units_per_area, area_stats.TOP_RENT_UNITS_PER_AREA_SQL),
    ("unit_record_upsert", ingest.unit_record_upsert, ingest.UNIT_RECORD_UPSERT_SQL),
    ("unmapped_code_report", linking.unmapped_code_report, linking.UNMAPPED_CODE_REPORT_SQL),
]

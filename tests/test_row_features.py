"""Row-level jobs checked against SQL over the same tables."""

import pytest

from parcelval.plans import encode_jobs as E
from parcelval.plans import ingest_jobs as I
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (I.read_sales_files, I.SALES_WITH_SNAPSHOT_YEAR_SQL),
    (I.complete_coordinate_rows, I.COMPLETE_COORDINATE_ROWS_SQL),
    (I.drop_feature_groups_job, I.DROP_FEATURE_GROUPS_SQL),
    (I.build_scoring_frame, I.BUILD_SCORING_FRAME_SQL),
    (I.trim_label_outliers, I.TRIM_LABEL_OUTLIERS_SQL),
    (I.sale_date_parts, I.SALE_DATE_PARTS_SQL),
    (I.round_predictions, I.ROUND_PREDICTIONS_SQL),
    (I.union_snapshots, I.PARCEL_SNAPSHOTS_SQL),
    (I.read_property_snapshots, I.PARCEL_SNAPSHOTS_SQL),
    (E.flag_to_number, E.FLAGS_AS_NUMBERS_SQL),
    (E.flag_to_indicator, E.FLAG_INDICATORS_SQL),
    (E.encode_fixed_codes, E.FIXED_CODES_SQL),
    (E.encode_min_offset, E.MIN_OFFSET_SQL),
    (E.merge_bath_and_area_columns, E.MERGED_COLUMNS_SQL),
    (E.split_census_code, E.CENSUS_PARTS_SQL),
    (E.ratio_features, E.RATIOS_SQL),
    (E.guarded_area_per_room, E.AREA_PER_ROOM_SQL),
    (E.linear_location_features, E.LOCATIONS_SQL),
    (E.missing_indicators, E.MISSING_INDICATORS_SQL),
    (E.fill_null_categories, E.FILL_CATEGORIES_SQL),
    (E.frequent_code_values, E.FREQUENT_VALUES_SQL),
    (E.build_code_dictionary, E.CODE_DICTIONARY_SQL),
    (E.encode_frequent_codes, E.FREQUENT_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, which, sf001, odd):
    folder = sf001 if which == "sf0.01" else odd
    assert_same_rows(job(spark, folder), duckdb_result(folder, sql))


from parcelval.plans import group_jobs as G
from parcelval.plans import join_jobs as J

JOIN_CASES = [
    (J.enrich_sales_with_snapshot, J.ENRICHED_SALES_SQL),
    (J.match_sales_to_parcels, J.MATCHED_SALES_SQL),
    (J.preview_training_rows, J.PREVIEW_SQL),
    (J.reconcile_row_counts, J.RECONCILE_SQL),
    (J.column_mismatch, J.COLUMN_MISMATCH_SQL),
    (J.smallest_positive_value, J.SMALLEST_POSITIVE_SQL),
    (G.zip_group_counts, G.ZIP_GROUP_COUNTS_SQL),
    (G.zip_group_deviation, G.ZIP_GROUP_DEVIATION_SQL),
    (G.zip_error_summary, G.ZIP_ERROR_SUMMARY_SQL),
    (G.period_label_medians, G.PERIOD_MEDIANS_SQL),
]


@pytest.mark.parametrize("job,sql", JOIN_CASES, ids=[c[0].__name__ for c in JOIN_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_joined_matches_sql(spark, job, sql, which, sf001, odd):
    folder = sf001 if which == "sf0.01" else odd
    assert_same_rows(job(spark, folder), duckdb_result(folder, sql))

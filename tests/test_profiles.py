"""Cleaning and profiling jobs against their reference SQL."""

from __future__ import annotations

import pytest

from shardwise.plans import profiles
from tests.oracle import assert_same

CASES = [
    ("clean_census_rows", profiles.CLEAN_CENSUS_ROWS_SQL, False),
    ("prepare_features", profiles.PREPARE_FEATURES_SQL, False),
    ("read_node_features", profiles.READ_NODE_FEATURES_SQL, False),
    ("high_income_rate_by_age_workclass", profiles.HIGH_INCOME_RATE_BY_AGE_WORKCLASS_SQL, False),
    ("null_counts_after_cleaning", profiles.NULL_COUNTS_AFTER_CLEANING_SQL, False),
    ("raw_gain_max_by_profile", profiles.RAW_GAIN_MAX_BY_PROFILE_SQL, False),
    ("workclass_value_counts", profiles.WORKCLASS_VALUE_COUNTS_SQL, True),
    ("top_workclass_counts", profiles.TOP_WORKCLASS_COUNTS_SQL, True),
    ("income_label_audit", profiles.INCOME_LABEL_AUDIT_SQL, False),
    ("missing_values_by_node", profiles.MISSING_VALUES_BY_NODE_SQL, False),
    ("income_rate_by_node", profiles.INCOME_RATE_BY_NODE_SQL, False),
    ("numeric_feature_summary", profiles.NUMERIC_FEATURE_SUMMARY_SQL, False),
    ("cross_node_duplicates", profiles.CROSS_NODE_DUPLICATES_SQL, False),
    ("category_coverage_by_node", profiles.CATEGORY_COVERAGE_BY_NODE_SQL, False),
    ("quarantine_unparseable_cells", profiles.QUARANTINE_UNPARSEABLE_CELLS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_dir, name, sql, ordered):
    assert_same(getattr(profiles, name)(spark, small_dir), sql, small_dir, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, sql, ordered):
    assert_same(getattr(profiles, name)(spark, odd_dir), sql, odd_dir, ordered=ordered)

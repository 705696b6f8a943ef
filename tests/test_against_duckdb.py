"""Every query with a fixed answer against the DuckDB statement of that
answer, on the regular tables and on the odd copy (NULLs, repeated rows and
repeated keys)."""

from __future__ import annotations

import pytest

from litlake import jobs
from litlake.plans import analytics_sql as A
from litlake.plans import corrections_sql as CS
from litlake.plans import profiling_sql as P
from litlake.plans import quality_sql as Q
from litlake.plans import silver_sql as S
from tests.conftest import check_against_sql, duck, folder as folder_path

CASES = {
    "dim_territory": (jobs.dim_territory, S.DIM_TERRITORY_SQL),
    "fact_indicator_municipality": (jobs.fact_indicator_municipality, S.FACT_INDICATOR_MUNICIPALITY_SQL),
    "fact_indicator_state": (jobs.fact_indicator_state, S.FACT_INDICATOR_STATE_SQL),
    "fact_student": (jobs.fact_student, S.FACT_STUDENT_SQL),
    "target_history": (jobs.target_history, S.TARGET_HISTORY_SQL),
    "fact_target": (jobs.fact_target, S.FACT_TARGET_SQL),
    "target_vs_result": (jobs.target_vs_result, S.TARGET_VS_RESULT_SQL),
    "quarantine_rows": (jobs.quarantine_rows, S.QUARANTINE_ROWS_SQL),
    "attainment_by_region": (jobs.attainment_by_region, A.ATTAINMENT_BY_REGION_SQL),
    "attainment_by_state": (jobs.attainment_by_state, A.ATTAINMENT_BY_STATE_SQL),
    "band_distribution": (jobs.band_distribution, A.BAND_DISTRIBUTION_SQL),
    "furthest_from_target": (jobs.furthest_from_target, A.FURTHEST_FROM_TARGET_SQL),
    "year_over_year": (jobs.year_over_year, A.YEAR_OVER_YEAR_SQL),
    "quarantine_summary": (jobs.quarantine_summary, A.QUARANTINE_SUMMARY_SQL),
    "status_composition": (jobs.status_composition, A.STATUS_COMPOSITION_SQL),
    "attainment_rate": (jobs.attainment_rate, A.ATTAINMENT_RATE_SQL),
    "weighted_rate": (jobs.weighted_rate, A.WEIGHTED_RATE_SQL),
    "school_rates": (jobs.school_rates, A.SCHOOL_RATES_SQL),
    "microdata_vs_published": (jobs.microdata_vs_published, A.MICRODATA_VS_PUBLISHED_SQL),
    "microdata_vs_published_state": (jobs.microdata_vs_published_state, A.MICRODATA_VS_PUBLISHED_STATE_SQL),
    "attainment_by_level": (jobs.attainment_by_level, A.ATTAINMENT_BY_LEVEL_SQL),
    "required_yearly_gain": (jobs.required_yearly_gain, A.REQUIRED_YEARLY_GAIN_SQL),
    "near_cutoff_by_municipality": (jobs.near_cutoff_by_municipality, A.NEAR_CUTOFF_BY_MUNICIPALITY_SQL),
    "balanced_panel": (jobs.balanced_panel, A.BALANCED_PANEL_SQL),
    "stalled_municipalities": (jobs.stalled_municipalities, A.STALLED_MUNICIPALITIES_SQL),
    "dispersion_by_state": (jobs.dispersion_by_state, A.DISPERSION_BY_STATE_SQL),
    "indicator_with_coverage": (jobs.indicator_with_coverage, A.INDICATOR_WITH_COVERAGE_SQL),
    "target_vs_result_state": (jobs.target_vs_result_state, A.TARGET_VS_RESULT_STATE_SQL),
    "ml_features": (jobs.ml_features, A.ML_FEATURES_SQL),
    "rule_referential": (jobs.rule_referential, Q.RULE_REFERENTIAL_SQL),
    "rule_id_format": (jobs.rule_id_format, Q.RULE_ID_FORMAT_SQL),
    "rule_unique_key": (jobs.rule_unique_key, Q.RULE_UNIQUE_KEY_SQL),
    "rule_hierarchy": (jobs.rule_hierarchy, Q.RULE_HIERARCHY_SQL),
    "rule_cutoff": (jobs.rule_cutoff, Q.RULE_CUTOFF_SQL),
    "rule_coverage": (jobs.rule_coverage, Q.RULE_COVERAGE_SQL),
    "rule_structural_nulls": (jobs.rule_structural_nulls, Q.RULE_STRUCTURAL_NULLS_SQL),
    "rule_volume": (jobs.rule_volume, Q.RULE_VOLUME_SQL),
    "expect_unique": (jobs.expect_unique, Q.EXPECT_UNIQUE_SQL),
    "expect_not_null": (jobs.expect_not_null, Q.EXPECT_NOT_NULL_SQL),
    "expect_between": (jobs.expect_between, Q.EXPECT_BETWEEN_SQL),
    "expect_in_parent": (jobs.expect_in_parent, Q.EXPECT_IN_PARENT_SQL),
    "profile_inventory": (jobs.profile_inventory, P.PROFILE_INVENTORY_SQL),
    "profile_dictionary": (jobs.profile_dictionary, P.PROFILE_DICTIONARY_SQL),
    "profile_domains": (jobs.profile_domains, P.PROFILE_DOMAINS_SQL),
    "profile_vintage_drift": (jobs.profile_vintage_drift, P.PROFILE_VINTAGE_DRIFT_SQL),
    "profile_presence_crosstab": (jobs.profile_presence_crosstab, P.PROFILE_PRESENCE_CROSSTAB_SQL),
    "profile_nulls": (jobs.profile_nulls, P.PROFILE_NULLS_SQL),
    "profile_absent_labels": (jobs.profile_absent_labels, P.PROFILE_ABSENT_LABELS_SQL),
    "profile_candidate_keys": (jobs.profile_candidate_keys, P.PROFILE_CANDIDATE_KEYS_SQL),
    "key_coverage": (jobs.key_coverage, P.KEY_COVERAGE_SQL),
    "key_difference": (jobs.key_difference, P.KEY_DIFFERENCE_SQL),
    "corrections_merge": (jobs.corrections_merge, CS.CORRECTIONS_MERGE_SQL),
    "corrections_merge_targets": (jobs.corrections_merge_targets, CS.CORRECTIONS_MERGE_TARGETS_SQL),
    "corrections_feed_profile": (jobs.corrections_feed_profile, CS.CORRECTIONS_FEED_PROFILE_SQL),
    "attainment_certainty": (jobs.attainment_certainty, A.ATTAINMENT_CERTAINTY_SQL),
    "inequality_sources": (jobs.inequality_sources, A.INEQUALITY_SOURCES_SQL),
    "student_release": (jobs.student_release, A.STUDENT_RELEASE_SQL),
    "disputed_values": (jobs.disputed_values, CS.DISPUTED_VALUES_SQL),
    "target_vs_result_corrected": (jobs.target_vs_result_corrected, CS.TARGET_VS_RESULT_CORRECTED_SQL),
}

ORDERED = {"corrections_feed_profile", "dim_territory", "furthest_from_target", "key_difference", "profile_domains", "profile_dictionary",
           "profile_presence_crosstab", "profile_vintage_drift"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_dir, folder, name):
    root = folder_path(data_dir, folder)
    job, sql = CASES[name]
    check_against_sql(job(spark, root), duck(root), sql, ordered=name in ORDERED)

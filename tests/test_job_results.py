"""Compare each job's output with its DuckDB reference query on the sample tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from colcensus.jobs import (
    contents,
    contents_sql,
    discovery,
    discovery_sql,
    history,
    history_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    statistics,
    statistics_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    profiles.profile_schema: profiles_sql.RENTAL_PROFILE,
    profiles.profile_table: profiles_sql.TILL_PROFILE,
    profiles.profile_columns: profiles_sql.NAMED_COLUMNS_PROFILE,
    profiles.profile_from_catalog: profiles_sql.CATALOGUED_HR_PROFILE,
    profiles.base_profile: profiles_sql.FIRST_STAGE,
    profiles.profile_resume: profiles_sql.PAYMENTS_PROFILE,
    profiles.profile_custom_options: profiles_sql.SHORT_MEMBERS_PROFILE,
    profiles.profile_lenient: profiles_sql.LENIENT_STATISTICS,
    profiles.profile_collated: profiles_sql.COLLATED_EMPLOYEES_PROFILE,
    profiles.profile_wide_table: profiles_sql.QUESTIONNAIRE_PROFILE,
    profiles.profile_warehouse: profiles_sql.WAREHOUSE_PROFILE,
    profiles.profile_long_text: profiles_sql.LONG_TEXT_PROFILE,
    profiles.profile_mixed_types: profiles_sql.FILM_KINDS_AND_SIZES,
    profiles.list_columns: profiles_sql.REQUESTED_COLUMNS,
    storage.profile_upsert: storage_sql.UPSERTED_PROFILE,
    storage.profile_append: storage_sql.APPENDED_PROFILES,
    storage.profile_replace: storage_sql.REPLACED_PROFILE,
    storage.profile_key_check: storage_sql.DUPLICATE_PROFILE_KEYS,
    storage.compare_profile_versions: storage_sql.PROFILE_CHANGES,
    storage.stored_profile_report: storage_sql.TABLE_OVERVIEW,
    contents.render_text: contents_sql.FILM_CELL_TEXTS,
    contents.stack_columns: contents_sql.STACKED_CELLS,
    contents.fill_and_cardinality: contents_sql.FILL_AND_CARDINALITY,
    contents.value_frequencies: contents_sql.VALUE_FREQUENCIES,
    contents.pattern_frequencies: contents_sql.PATTERN_FREQUENCIES,
    contents.cardinality_breakdown: contents_sql.LOW_CARDINALITY_COLUMNS,
    contents.repeated_modes: contents_sql.REPEATED_MODES,
    contents.infer_column_kinds: contents_sql.COLUMN_KINDS,
    contents.recommend_column_types: contents_sql.NARROWEST_TYPES,
    contents.disguised_missing_values: contents_sql.DISGUISED_MISSING,
    contents.missing_value_combinations: contents_sql.MISSING_COMBINATIONS,
    contents.nested_leaf_profile: contents_sql.LEAF_PROFILE,
    statistics.rank_values: statistics_sql.CUMULATIVE_DISTRIBUTION,
    statistics.exact_percentiles: statistics_sql.PERCENTILES,
    statistics.numeric_histograms: statistics_sql.HISTOGRAMS,
    statistics.numeric_outlier_rows: statistics_sql.OUTLIER_ROWS,
    statistics.decimal_numeric_stats: statistics_sql.DECIMAL_STATISTICS,
    statistics.profile_by_member: statistics_sql.AMOUNTS_BY_MEMBER,
    statistics.correlations: statistics_sql.CORRELATIONS,
    statistics.categorical_associations: statistics_sql.CATEGORY_ASSOCIATIONS,
    quality.check_declared_tests: quality_sql.DECLARED_TEST_OUTCOMES,
    quality.check_unique: quality_sql.DUPLICATE_VALUES,
    quality.check_not_null: quality_sql.NULL_CELLS,
    quality.check_unique_combination: quality_sql.DUPLICATE_PAY_PERIODS,
    quality.check_foreign_keys: quality_sql.ORPHANED_FOREIGN_KEYS,
    quality.check_catalog_rules: quality_sql.DECLARED_RULE_OUTCOMES,
    quality.suggest_and_check_rules: quality_sql.SUGGESTED_RULE_OUTCOMES,
    quality.duplicate_row_counts: quality_sql.DUPLICATE_ROWS,
    quality.validated_load: quality_sql.VALIDATED_LOAD_TOTALS,
    quality.typed_load: quality_sql.TYPED_LOAD_REPORT,
    quality.type_blockers: quality_sql.TYPE_BLOCKERS,
    quality.rare_pattern_rows: quality_sql.RARE_PATTERN_ROWS,
    quality.score_unusual_rows: quality_sql.UNUSUAL_ROW_SCORES,
    history.profile_by_month: history_sql.MONTHLY_PROFILES,
    history.merge_batch_profiles: history_sql.CUMULATIVE_YEARLY_PROFILES,
    history.profile_drift: history_sql.VALUE_DRIFT,
    history.pattern_drift: history_sql.PATTERN_DRIFT,
    discovery.column_overlap: discovery_sql.SHARED_VALUES,
    discovery.related_column_groups: discovery_sql.VALUE_DOMAINS,
    discovery.functional_dependencies: discovery_sql.FUNCTIONAL_DEPENDENCIES,
    streams.stream_profile: streams_sql.RENTALS_PROFILE,
    streams.stream_column_stats: streams_sql.TILL_COLUMN_STATS,
    streams.stream_daily_fill: streams_sql.DAILY_FILL,
    streams.stream_new_patterns: streams_sql.NEW_PATTERN_ALERTS,
    streams.stream_check_unique: streams_sql.DUPLICATE_PAYMENTS,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, each in its own session; a single job leaves most cores idle."""

    def run_job(job):
        return job(spark.newSession(), data_dir).toArrow()

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {job: pool.submit(run_job, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_result_matches_reference_sql(results, duck, job):
    assert_matches_sql(results[job].result(), duck, SQL_BY_JOB[job])

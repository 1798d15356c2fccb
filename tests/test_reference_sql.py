"""Each query that has reference SQL returns the same multiset of rows as DuckDB does."""

from __future__ import annotations

import pytest

from casetrends.plans import exports, outcomes, releases, report_files, runs, storage, trends
from builders import bag, duck

CASES = [
    (trends.state_rows, trends.STATE_ROWS_SQL),
    (trends.suspected_rows, trends.SUSPECTED_ROWS_SQL),
    (trends.confirmed_rows, trends.CONFIRMED_ROWS_SQL),
    (trends.negative_rows, trends.NEGATIVE_ROWS_SQL),
    (trends.confirmed_state_rows, trends.CONFIRMED_STATE_ROWS_SQL),
    (trends.series_input, trends.SERIES_INPUT_SQL),
    (trends.cases_per_day, trends.CASES_PER_DAY_SQL),
    (trends.suspected_series, trends.SUSPECTED_SERIES_SQL),
    (trends.confirmed_series, trends.CONFIRMED_SERIES_SQL),
    (trends.negative_series, trends.NEGATIVE_SERIES_SQL),
    (trends.suspected_trend, trends.SUSPECTED_TREND_SQL),
    (trends.confirmed_trend, trends.CONFIRMED_TREND_SQL),
    (trends.negative_trend, trends.NEGATIVE_TREND_SQL),
    (trends.all_cohort_series, trends.ALL_COHORT_SERIES_SQL),
    (trends.all_cohort_trends, trends.ALL_COHORT_TRENDS_SQL),
    (trends.cohort_series_by_snapshot, trends.COHORT_SERIES_BY_SNAPSHOT_SQL),
    (trends.cohort_trends_by_snapshot, trends.COHORT_TRENDS_BY_SNAPSHOT_SQL),
    (trends.newest_snapshot_rows, trends.NEWEST_SNAPSHOT_ROWS_SQL),
    (trends.snapshot_revisions, trends.SNAPSHOT_REVISIONS_SQL),
    (trends.positivity_by_state, trends.POSITIVITY_BY_STATE_SQL),
    (trends.revision_lag, trends.REVISION_LAG_SQL),
    (runs.run_publication_days, runs.RUN_PUBLICATION_DAYS_SQL),
    (runs.run_expected_names, runs.RUN_EXPECTED_NAMES_SQL),
    (runs.run_availability, runs.RUN_AVAILABILITY_SQL),
    (runs.runs_missing_snapshots, runs.RUNS_MISSING_SNAPSHOTS_SQL),
    (runs.delivery_snapshots, runs.DELIVERY_SNAPSHOTS_SQL),
    (runs.last_arrived_snapshot, runs.LAST_ARRIVED_SNAPSHOT_SQL),
    (runs.overdue_releases, runs.OVERDUE_RELEASES_SQL),
    (report_files.exported_series, report_files.EXPORTED_SERIES_SQL),
    (report_files.exported_series_sorted, report_files.EXPORTED_SERIES_SORTED_SQL),
    (report_files.exported_rolling_means, report_files.EXPORTED_ROLLING_MEANS_SQL),
    (report_files.newest_report_series, report_files.NEWEST_REPORT_SERIES_SQL),
    (report_files.newest_report_trends, report_files.NEWEST_REPORT_TRENDS_SQL),
    (exports.export_suspected, exports.EXPORT_SUSPECTED_SQL),
    (exports.export_confirmed, exports.EXPORT_CONFIRMED_SQL),
    (exports.export_negative, exports.EXPORT_NEGATIVE_SQL),
    (exports.export_state, exports.EXPORT_STATE_SQL),
    (exports.export_all_states, exports.EXPORT_ALL_STATES_SQL),
    (outcomes.suspected_outcomes, outcomes.SUSPECTED_OUTCOMES_SQL),
    (outcomes.severity_profile, outcomes.SEVERITY_PROFILE_SQL),
    (releases.expected_trends, releases.EXPECTED_TRENDS_SQL),
    (releases.audit_exports, releases.AUDIT_EXPORTS_SQL),
    (releases.case_history, releases.CASE_HISTORY_SQL),
    (storage.stored_cases, storage.STORED_CASES_SQL),
    (storage.stored_state_cases, storage.STORED_STATE_CASES_SQL),
    (storage.stored_schema, storage.STORED_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    got = job(spark, tables_dir).collect()
    expected = duck(tables_dir).sql(sql).fetchall()
    assert bag(got) == bag(expected)


def test_ordered_series_come_in_date_order(spark, small_dir):
    rows = trends.confirmed_trend(spark, small_dir).collect()
    days = [r["FECHA_INGRESO"] for r in rows]
    assert days == sorted(days)

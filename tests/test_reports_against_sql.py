"""Each report job equals its plain-SQL statement, run by DuckDB on the same tables."""

import pytest

from complaintlens.plans import console, customers, reports
from complaintlens.plans.result_sql import result_sql
from tests.compare import assert_same_rows, duckdb_result, spark_rows

JOBS = [
    "stability_report",
    "feature_report",
    "mode_report",
    "report_axes",
    "complaint_trend",
    "rolling_complaint_counts",
    "year_over_year_complaints",
    "yearly_stability",
    "products_over_standard",
    "baseline_gaps",
    "over_standard_streaks",
    "complaint_volume_anomalies",
    "rate_sensitivity",
    "min_rate_for_standard",
    "complaints_per_thousand_customers",
    "hot_spot_findings",
    "hot_spot_frequency",
    "best_feature_changes",
    "cost_coverage",
    "service_cost_totals",
    "costliest_features",
    "mode_share",
    "monthly_mode_ranking",
    "response_time_by_mode",
    "complaint_rollup",
    "rating_distribution",
    "rating_response_correlation",
    "product_month_scorecard",
    "feature_cost_trend",
    "channel_mix_shift",
    "channel_complaint_rates",
    "faster_channel_advice",
    "repeat_complainants",
    "time_to_next_complaint",
    "complaint_review_lag",
    "breach_root_causes",
    "session_data_changes",
    "month_end_restatements",
    "rating_change_drivers",
    "response_time_targets",
    "outdated_report_answers",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    module = next(m for m in (reports, customers, console) if hasattr(m, name))
    df = getattr(module, name)(spark, folder)
    sql = result_sql(name)
    assert sql is not None
    expected = duckdb_result(folder, sql)
    got = spark_rows(df)
    assert_same_rows(got, expected, df.columns)

"""Every job with reference SQL equals it on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from feedlens.plans import alert_jobs, alert_sql, etl_jobs, etl_sql, experiment_jobs, experiment_sql, report_jobs, report_sql
from tests.compare import assert_same

CASES = {
    "feed_user_daily": (etl_jobs.feed_user_daily, etl_sql.FEED_USER_DAILY_SQL),
    "message_active_users": (etl_jobs.message_active_users, etl_sql.MESSAGE_ACTIVE_USERS_SQL),
    "user_profiles": (etl_jobs.user_profiles, etl_sql.USER_PROFILES_SQL),
    "message_user_daily": (etl_jobs.message_user_daily, etl_sql.MESSAGE_USER_DAILY_SQL),
    "user_daily_activity": (etl_jobs.user_daily_activity, etl_sql.USER_DAILY_ACTIVITY_SQL),
    "dimension_slice": (etl_jobs.dimension_slice, etl_sql.DIMENSION_SLICE_AGE_SQL),
    "dimension_cube": (etl_jobs.dimension_cube, etl_sql.DIMENSION_CUBE_SQL),
    "daily_dimension_load": (etl_jobs.daily_dimension_load, etl_sql.DAILY_DIMENSION_LOAD_SQL),
    "cube_backfill": (etl_jobs.cube_backfill, etl_sql.CUBE_BACKFILL_SQL),
    "event_log_ingest": (etl_jobs.event_log_ingest, etl_sql.EVENT_LOG_INGEST_SQL),
    "feed_daily_kpis": (report_jobs.feed_daily_kpis, report_sql.FEED_DAILY_KPIS_SQL),
    "feed_daily_report": (report_jobs.feed_daily_report, report_sql.FEED_DAILY_KPIS_SQL),
    "new_users": (report_jobs.new_users, report_sql.NEW_USERS_SQL),
    "active_user_days": (report_jobs.active_user_days, report_sql.ACTIVE_USER_DAYS_SQL),
    "day1_retention": (report_jobs.day1_retention, report_sql.DAY1_RETENTION_SQL),
    "app_daily_kpis": (report_jobs.app_daily_kpis, report_sql.APP_DAILY_KPIS_SQL),
    "app_daily_kpis_with_messenger": (report_jobs.app_daily_kpis_with_messenger, report_sql.APP_DAILY_KPIS_WITH_MESSENGER_SQL),
    "top_posts": (report_jobs.top_posts, report_sql.TOP_POSTS_SQL),
    "top_posts_daily": (report_jobs.top_posts_daily, report_sql.TOP_POSTS_DAILY_SQL),
    "day_over_day": (report_jobs.day_over_day, report_sql.DAY_OVER_DAY_SQL),
    "report_series": (report_jobs.report_series, report_sql.REPORT_SERIES_SQL),
    "dau_change_by_dimension": (report_jobs.dau_change_by_dimension, report_sql.DAU_CHANGE_BY_DIMENSION_SQL),
    "new_users_app_scope": (report_jobs.new_users_app_scope, report_sql.NEW_USERS_APP_SCOPE_SQL),
    "new_users_by_source": (report_jobs.new_users_by_source, report_sql.NEW_USERS_BY_SOURCE_SQL),
    "day1_retention_by_source": (report_jobs.day1_retention_by_source, report_sql.DAY1_RETENTION_BY_SOURCE_SQL),
    "weekly_retention": (report_jobs.weekly_retention, report_sql.WEEKLY_RETENTION_SQL),
    "feed_bucket_metrics": (alert_jobs.feed_bucket_metrics, alert_sql.FEED_BUCKET_METRICS_SQL),
    "message_bucket_metrics": (alert_jobs.message_bucket_metrics, alert_sql.MESSAGE_BUCKET_METRICS_SQL),
    "bucket_metrics": (alert_jobs.bucket_metrics, alert_sql.BUCKET_METRICS_SQL),
    "bucket_metrics_filled": (alert_jobs.bucket_metrics_filled, alert_sql.BUCKET_METRICS_FILLED_SQL),
    "sigma_band": (alert_jobs.sigma_band, alert_sql.SIGMA_BAND_SQL),
    "iqr_band": (alert_jobs.iqr_band, alert_sql.IQR_BAND_SQL),
    "consensus_alerts": (alert_jobs.consensus_alerts, alert_sql.CONSENSUS_ALERTS_SQL),
    "alert_context": (alert_jobs.alert_context, alert_sql.ALERT_CONTEXT_SQL),
    "alert_backtest": (alert_jobs.alert_backtest, alert_sql.ALERT_BACKTEST_SQL),
    "alert_backtest_by_os": (alert_jobs.alert_backtest_by_os, alert_sql.ALERT_BACKTEST_BY_OS_SQL),
    "user_ctr": (experiment_jobs.user_ctr, experiment_sql.USER_CTR_SQL),
    "group_sizes": (experiment_jobs.group_sizes, experiment_sql.GROUP_SIZES_SQL),
    "global_ctr": (experiment_jobs.global_ctr, experiment_sql.GLOBAL_CTR_SQL),
    "smoothed_ctr": (experiment_jobs.smoothed_ctr, experiment_sql.SMOOTHED_CTR_SQL),
    "linearized_likes": (experiment_jobs.linearized_likes, experiment_sql.LINEARIZED_LIKES_SQL),
    "ctr_histogram": (experiment_jobs.ctr_histogram, experiment_sql.CTR_HISTOGRAM_SQL),
    "user_profile_snapshot": (etl_jobs.user_profile_snapshot, etl_sql.USER_PROFILE_SNAPSHOT_SQL),
    "service_overlap_daily": (report_jobs.service_overlap_daily, report_sql.SERVICE_OVERLAP_SQL),
    "log_quality_audit": (etl_jobs.log_quality_audit, etl_sql.LOG_QUALITY_AUDIT_SQL),
    "weekly_audience_flow": (report_jobs.weekly_audience_flow, report_sql.WEEKLY_AUDIENCE_FLOW_SQL),
    "alert_precision_by_metric": (alert_jobs.alert_precision_by_metric, alert_sql.ALERT_PRECISION_BY_METRIC_SQL),
    "experiment_distributions": (experiment_jobs.experiment_distributions, experiment_sql.EXPERIMENT_DISTRIBUTIONS_SQL),
    "treatment_effect_by_segment": (experiment_jobs.treatment_effect_by_segment, experiment_sql.SEGMENT_RATES_SQL),
    "ab_prior_adjusted_report": (experiment_jobs.ab_prior_adjusted_report, experiment_sql.PRIOR_ADJUSTED_SQL),
    "related_posts": (report_jobs.related_posts, report_sql.RELATED_POSTS_SQL),
    "session_report": (report_jobs.session_report, report_sql.SESSION_REPORT_SQL),
    "alert_breakdown": (alert_jobs.alert_breakdown, alert_sql.ALERT_BREAKDOWN_SQL),
    "experiment_daily_ctr": (experiment_jobs.experiment_daily_ctr, experiment_sql.EXPERIMENT_DAILY_CTR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)

"""Every report and job over stored tables, by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridcover.plans import (coverage_reports, dashboard_reports, load_reports, quality_reports,
                             request_reports, stream_reports)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    **{name: getattr(coverage_reports, name) for name in [
        "time_bounds", "hourly_time_spine", "hourly_time_spine_aligned", "hourly_bucketing",
        "hourly_channel_counts", "hourly_coverage", "complete_hours", "channel_counts_long",
        "empty_hours", "rule_catalogue", "first_five_complete_hours", "first_complete_hour",
        "complete_hour_runs", "longest_complete_run", "rolling_completeness", "daily_hour_grid",
        "cross_table_complete_hours", "spine_alignment_loss", "key_completeness_summary",
        "channel_shortfall", "hour_blocking_channels", "rule_sensitivity", "channel_pass_rate",
        "threshold_what_if", "threshold_relaxation_search", "approx_hourly_count_quantiles", "coverage_stretches"]},
    **{name: getattr(quality_reports, name) for name in [
        "duplicate_readings", "null_readings", "late_readings", "unknown_channels",
        "catalogue_reconcile", "channel_dropouts", "channel_sample_interval", "capture_sessions",
        "rule_set_mismatch", "approx_channels_per_hour", "approx_heavy_channels", "voltage_imbalance",
        "baseline_report", "baseline_drift"]},
    **{name: getattr(request_reports, name) for name in [
        "request_decode", "request_validation", "source_resolution", "request_intake",
        "measurement_scan", "redelivered_requests", "latest_request_per_key", "requests_backfill"]},
    **{name: getattr(dashboard_reports, name) for name in [
        "template_check", "display_range", "dashboard_names", "template_attachment", "panel_queries",
        "rendered_dashboards", "archive_write", "notification_messages", "notification_publish",
        "dashboard_job_batch", "dashboard_job_command", "outcome_summary", "archive_latest_versions",
        "archive_name_collisions", "dashboard_archive_upsert", "dashboard_staleness",
        "archive_history_compaction", "dashboard_refresh",
        "stale_dashboard_requests"]},
    "readings_load": load_reports.readings_load_job,
    "channel_trends": load_reports.channel_trends,
    "readings_repair": load_reports.readings_repair,
    **{name: getattr(stream_reports, name) for name in [
        "streaming_readings_ingest", "streaming_hourly_counts", "streaming_complete_hours",
        "streaming_first_complete_hour", "streaming_request_dedup", "streaming_watermarked_counts",
        "dashboard_job_stream", "first_complete_changes"]},
}

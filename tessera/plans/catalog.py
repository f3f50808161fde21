"""The library's jobs by name: each maps to a function ``(spark, dataset_folder)`` that runs
the job over whole tables and returns its result as a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import (
    catalog_reads,
    eligibility_contract,
    eligibility_filters,
    eligibility_load,
    fund_reports,
    kv_items,
    member_periods,
    members,
    monthly_report,
    report_api,
    report_steps,
    run_log,
    streams,
    table_upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "monthly_report_load": monthly_report.monthly_report_load,
    "monthly_report_from_api": monthly_report.monthly_report_from_api,
    "monthly_report_gold": monthly_report.monthly_report_gold,
    "row_counts": monthly_report.row_counts,
    "normalize_text": report_steps.normalized_entities,
    "cast_columns": report_steps.typed_report_fields,
    "period_key": report_steps.report_period_keys,
    "audit_columns": report_steps.report_audit_stamps,
    "dq_range": report_steps.month_range_flags,
    "dq_non_negative": report_steps.non_negative_flags,
    "dq_sum_identity": report_steps.sum_identity_flags,
    "dq_key_not_null": report_steps.key_presence_flags,
    "dedup_by_key": report_steps.first_arrival_per_key,
    "change_flag": report_steps.entity_change_flags,
    "strip_whitespace": report_steps.whitespace_stripped_feed,
    "quarantine_rows": report_steps.quarantined_records,
    "enrich_lookup": report_steps.enriched_silver,
    "gold_summary": report_steps.gold_by_region_year,
    "filter_contains_any": run_log.lines_with_markers,
    "redact_text": run_log.redacted_messages,
    "run_log_error_capture": run_log.capture_error_lines,
    "error_log": run_log.error_log_roundtrip,
    "error_sample": run_log.error_samples_per_run,
    "filter_in": eligibility_filters.in_main_currencies,
    "filter_not_in": eligibility_filters.outside_main_currencies,
    "filter_spec": eligibility_filters.priced_in_americas,
    "dedup_rows": members.distinct_member_rows,
    "current_version": members.current_table_versions,
    "commit_times": members.member_commit_times,
    "changelog_between": members.member_changelog,
    "net_changes": members.member_net_changes,
    "effective_upserts": members.member_upserts,
    "deleted_keys": members.member_deleted_keys,
    "join_null_safe": members.members_deleted_and_reinserted,
    "incremental_changelog": members.consumer_incremental_read,
    "incremental_by_date": members.consumer_read_by_date,
    "pending_changes": members.bookmark_status,
    "advance_bookmark": members.bookmarks_after_advance,
    "drop_bookmark": members.bookmarks_after_drop,
    "read_as_of": members.members_as_of,
    "rebuild_from_changelogs": members.members_rebuilt_from_changelogs,
    "prune_history": members.pruned_member_history,
    "contract_field_checks": eligibility_contract.field_violations,
    "contract_completeness": eligibility_contract.completeness_checks,
    "contract_validity": eligibility_contract.validity_checks,
    "contract_uniqueness": eligibility_contract.uniqueness_checks,
    "contract_foreign_keys": eligibility_contract.foreign_key_checks,
    "contract_custom_sql": eligibility_contract.custom_sql_checks,
    "contract_freshness": eligibility_contract.freshness_check,
    "contract_volume": eligibility_contract.volume_checks,
    "contract_retention": eligibility_contract.retention_tiers,
    "contract_report": eligibility_contract.contract_report,
    "write_files": eligibility_contract.eligibility_by_day,
    "retention_partitioned_write": eligibility_contract.retained_rows_by_day,
    "compact_files": table_upkeep.members_compaction_plan,
    "orphan_files": table_upkeep.members_orphan_files,
    "member_table_upkeep": table_upkeep.members_daily_upkeep,
    "parse_records": report_api.parsed_records,
    "api_run_audit": report_api.run_audit,
    "scan_table": catalog_reads.member_history_scan,
    "table_is_empty": catalog_reads.first_run_checks,
    "anti_join_null_safe": kv_items.puts_without_delete,
    "run_log_stream_redact": streams.redacted_log_stream,
    "report_stream_ingest": streams.report_stream,
    "report_resend_conflicts": report_steps.resend_conflicts,
    "member_change_summary": members.change_summary,
    "fund_report_gaps": fund_reports.fund_report_gaps,
    "fund_monthly_trend": fund_reports.fund_monthly_trend,
    "table_file_check": table_upkeep.table_file_check,
    "run_health_report": run_log.run_health,
    "api_page_overlaps": report_api.page_overlaps,
    "member_dimension": member_periods.member_dimension,
    "eligibility_load": eligibility_load.eligibility_load,
    "eligibility_incremental_checks": eligibility_load.incremental_checks,
}
MORE_JOBS: dict[str, Job] = {
    "weekly_compaction": table_upkeep.small_file_plan_of_members,
    "member_salary_quantiles": members.salary_quantiles,
    "approx_distinct_profile": eligibility_contract.distinct_profile,
    "kv_compress_payload": kv_items.compressed_payloads,
    "kv_size_guard": kv_items.size_guard,
    "contract_validation_run": eligibility_contract.validation_run,
    "member_changes_stream": streams.member_change_stream,
    "kv_items_stream_sync_counts": streams.item_change_counts,
}
ALL_JOBS: dict[str, Job] = {**JOBS, **MORE_JOBS}

"""Each job with a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from parityflow.plans import alerts, dispatch, feeds, logs, migration, oracle, recon, runs
from tests.compare import diff, json_norm, rows_of_duck, rows_of_spark

JOBS = {
    "row_fingerprint": recon.row_fingerprint,
    "instrument_recon_hash": recon.instrument_recon_hash,
    "instrument_recon_summary": recon.instrument_recon_summary,
    "instrument_recon_columns": recon.instrument_recon_columns,
    "instrument_recon_discrepancies": recon.instrument_recon_discrepancies,
    "recon_duplicate_keys": recon.recon_duplicate_keys,
    "current_alt_ids": recon.current_alt_ids,
    "alt_id_conflicts": recon.alt_id_conflicts,
    "alt_id_lookup": recon.alt_id_lookup,
    "latest_run_state": runs.latest_run_state,
    "run_state_at_version": runs.run_state_at_version,
    "run_version_history": runs.run_version_history,
    "last_successful_start": runs.last_successful_start,
    "run_versions_since_last_success": runs.run_versions_since_last_success,
    "heartbeat_gaps": runs.heartbeat_gaps,
    "status_transition_counts": runs.status_transition_counts,
    "custom_attribute_profile": runs.custom_attribute_profile,
    "idle_jobs": runs.idle_jobs,
    "stalled_runs": runs.stalled_runs,
    "expand_next_jobs": runs.expand_next_jobs,
    "correlate_status": runs.correlate_status,
    "run_duration_stats": runs.run_duration_stats,
    "daily_job_outcomes": runs.daily_job_outcomes,
    "late_status_events": runs.late_status_events,
    "classify_observations": runs.classify_observations,
    "run_outcome_counts": runs.run_outcome_counts,
    "expire_run_versions": runs.expire_run_versions,
    "resolve_run_requests": dispatch.resolve_run_requests,
    "audit_resolve_outcomes": dispatch.audit_resolve_outcomes,
    "request_outcome_daily": dispatch.request_outcome_daily,
    "decode_typed_items": migration.decode_typed_items,
    "orphan_payload_items": dispatch.orphan_payload_items,
    "expire_payload_items": dispatch.expire_payload_items,
    "expire_audit_log": dispatch.expire_audit_log,
    "compact_audit_log": dispatch.compact_audit_log,
    "audit_stage_latency": dispatch.audit_stage_latency,
    "audit_run_consistency": dispatch.audit_run_consistency,
    "parse_logs": logs.parse_logs,
    "overlapping_runs": runs.overlapping_runs,
    "next_job_closure": runs.next_job_closure,
    "instrument_full_migration": migration.instrument_full_migration,
    "instrument_migration_by_position": migration.instrument_migration_by_position,
    "instrument_migration_by_name": migration.instrument_migration_by_name,
    "migrate_and_reconcile": migration.migrate_and_reconcile,
    "instrument_changed_since_last_run": migration.instrument_changed_since_last_run,
    "instrument_target_upsert": migration.instrument_target_upsert,
    "instrument_recon_cross_check": recon.instrument_recon_cross_check,
    "recon_column_mismatch_counts": recon.recon_column_mismatch_counts,
    "recon_report": recon.recon_report,
    "current_alt_ids_recon": recon.current_alt_ids_recon,
    "recon_status_by_exchange": recon.recon_status_by_exchange,
    "run_state_merge": runs.run_state_merge,
    "payload_size_report": dispatch.payload_size_report,
    "resolve_payloads": dispatch.resolve_payloads,
    "store_payloads": dispatch.store_payloads,
    "enrich_runs_with_pre_steps": dispatch.enrich_runs_with_pre_steps,
    "dispatch_run_requests": dispatch.dispatch_run_requests,
    "append_heartbeats": runs.append_heartbeats,
    "throttle_alerts": alerts.throttle_alerts,
    "alert_outcome_counts": alerts.alert_outcome_counts,
    "alert_daily_outcomes": alerts.alert_daily_outcomes,
    "normalize_pre_steps": dispatch.normalize_pre_steps,
    "config_validation": dispatch.config_validation,
    "pull_side_configs": dispatch.pull_side_configs,
    "invocation_summary": logs.invocation_summary,
    "function_duration_stats": logs.function_duration_stats,
    "slow_invocations": logs.slow_invocations,
    "search_error_logs": logs.search_error_logs,
    "recent_logs": logs.recent_logs,
    "instrument_target_repair": migration.instrument_target_repair,
    "instrument_duplicate_groups": recon.instrument_duplicate_groups,
    "cluster_load_daily": runs.cluster_load_daily,
    "incremental_feed_read": feeds.incremental_feed_read,
    "silver_load_records": feeds.silver_load_records,
}

SQL = oracle.reference_sql()
# Columns holding JSON text, compared as parsed JSON.
JSON_COLUMNS = {"pull_side_configs": "config_row", "store_payloads": "payload", "enrich_runs_with_pre_steps": "pulled_tables", "dispatch_run_requests": "pulled_tables"}


def _json_fix(name, columns, rows):
    if name not in JSON_COLUMNS:
        return rows
    i = columns.index(JSON_COLUMNS[name])
    from collections import Counter

    def fix(x):
        if isinstance(x, tuple):
            return tuple((k, json_norm(v)) for k, v in x)
        return json_norm(x)

    return Counter({tuple(fix(x) if j == i else x for j, x in enumerate(r)): n for r, n in rows.items()})


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_every_reference_statement_has_a_job():
    assert set(SQL) <= set(JOBS), set(SQL) - set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    got = _json_fix(name, df.columns, rows_of_spark(df))
    want = _json_fix(name, df.columns, rows_of_duck(duck(sf001), SQL[name], df.columns))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    df = JOBS[name](spark, odd)
    got = _json_fix(name, df.columns, rows_of_spark(df))
    want = _json_fix(name, df.columns, rows_of_duck(duck(odd), SQL[name], df.columns))
    assert got == want, diff(got, want)

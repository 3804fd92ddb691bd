"""Named Parquet tables of the platform, with their declared schemas.

Every job reads its inputs through ``read_table`` so that a folder of Parquet
tables (one ``<name>.parquet`` per table) is enough to run it. Declared schemas
keep reads stable when files evolve; Catalyst still prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_RUNNER = (
    "struct<type:string,name:string,config:struct<cluster:string,subnets:array<string>,"
    "security_groups:array<string>,task_definition:string,container_name:string,"
    "instance_size:string,image:string,param_store_table:string>>"
)

SCHEMAS: dict[str, str] = {
    "instrument_alt_ids_src": (
        "ID_IMNT bigint, ID_TYP_ALT_IMNT string, ID_EXCHANGE_KEY bigint, ID_IMNT_ALT string, "
        "ID_EXCH int, ID_VIEW_FLAG string, DT_CHG_GRD timestamp_ntz, ID_DEL_GRD string, ID_OWN_GRD int"
    ),
    "instrument_alt_ids_tgt": (
        "id_exchange_key bigint, id_imnt bigint, id_typ_alt_imnt string, id_imnt_alt string, "
        "id_exch int, id_own_grd decimal(10,0), id_view_flag string, id_del_grd string, "
        "dt_chg_grd timestamp_ntz"
    ),
    "job_runs": (
        "run_id string, last_updated_time string, job_id string, job_type string, "
        "trigger_type string, status string, start_time string, end_time string, "
        "next_scheduled_run_time string, last_heartbeat_time string, expiry_time string, "
        "mark_for_delete boolean, custom_attributes map<string,string>, error string, "
        "delete_at bigint"
    ),
    "job_configs": (
        "job_id string, job_type string, enabled boolean, trigger_type string, "
        f"run_frequency_in_mins int, concurrent_runs_enabled boolean, job_runner {_RUNNER}, "
        "pre_steps string, job_param string, next_jobs array<struct<type:string,id:string>>, "
        "created_at string, updated_at string"
    ),
    "service_config": (
        "job_id string, job_type string, feature_flag boolean, region string, "
        "max_parallel int, owner string, updated_at string"
    ),
    "run_requests": (
        "request_id string, run_id string, last_updated_time string, requested_at timestamp, "
        "source string"
    ),
    "job_audit_log": (
        "run_id string, time string, job_id string, stage string, status string, delete_at bigint"
    ),
    "param_items": "item string, segment int, exported_at timestamp",
    "status_events": (
        "correlation_id string, ts timestamp, status string, received_at timestamp, component string"
    ),
    "runner_observations": (
        "run_id string, observed_at timestamp, runner_type string, trigger_status string, "
        "poll_count int, job_status string, life_cycle_state string, result_state string"
    ),
    "app_log_lines": "log_group string, log_stream string, ingest_time timestamp, line string",
    "alert_requests": (
        "alert_id string, throttle_key string, requested_at timestamp, subject string, "
        "send_ok boolean, received_at timestamp"
    ),
    "source_records": "record_id string, source_name string, record_key string, changed_at timestamp, body string",
}

RUN_COLUMNS = [
    "run_id",
    "last_updated_time",
    "job_id",
    "job_type",
    "trigger_type",
    "status",
    "start_time",
    "end_time",
    "next_scheduled_run_time",
    "last_heartbeat_time",
    "expiry_time",
    "mark_for_delete",
    "custom_attributes",
    "error",
    "delete_at",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether the named table is present; only a missing path counts as absent."""
    try:
        spark.read.parquet(table_path(data_dir, name)).schema
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise

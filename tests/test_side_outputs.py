"""What jobs write beside the rows they return."""

from pyspark.sql import functions as F

from parityflow.operators.migrate import decode_typed_items
from parityflow.operators.versions import latest_state
from parityflow.plans import dispatch
from parityflow.plans.common import table
from parityflow.session import work_path


def test_resolved_and_rejected_requests_lie_apart_with_an_audit_row_each(spark, odd):
    root = work_path(spark, "side_resolve")
    rows = dispatch.resolve_run_requests(spark, odd, root)
    rejected, resolved = (spark.read.parquet(f"{root}/{n}") for n in ("rejected", "resolved"))
    ids = lambda df: sorted(r[0] for r in df.select("request_id").collect())
    assert ids(rejected) == ids(rows.filter("error IS NOT NULL")) != []
    assert ids(resolved) == ids(rows.filter("error IS NULL")) != []
    assert rejected.filter("error IS NULL").isEmpty() and resolved.filter("job_config IS NULL").isEmpty()
    audit = spark.read.parquet(f"{root}/audit").groupBy("status").count()
    assert {r["status"]: r["count"] for r in audit.collect()} == {"FAILED": rejected.count(), "SUCCESS": resolved.count()}


def test_configs_are_either_accepted_or_in_quarantine(spark, odd):
    root = work_path(spark, "side_configs")
    bad = {(r.job_id, r.job_type) for r in dispatch.config_validation(spark, odd, root).collect()}
    keys = lambda df: sorted((r.job_id, r.job_type) for r in df.collect())
    accepted, quarantine = (keys(spark.read.parquet(f"{root}/{n}")) for n in ("accepted", "quarantine"))
    assert set(quarantine) == bad and bad.isdisjoint(accepted)
    assert sorted(accepted + quarantine) == keys(table(spark, odd, "job_configs"))


def test_dangling_payloads_are_counted_for_each_job(spark, odd, tmp_path):
    """With some of the stored items left out."""
    items = table(spark, odd, "param_items").filter(F.xxhash64(F.get_json_object("item", "$.run_id.S")) % 3 != 0)
    items.write.parquet(f"{tmp_path}/param_items.parquet")
    table(spark, odd, "job_runs").write.parquet(f"{tmp_path}/job_runs.parquet")
    stored = {r.run_id for r in decode_typed_items(items).collect()}
    want = {}
    for r in latest_state(table(spark, odd, "job_runs")).filter("status = 'RUNNING'").collect():
        runs, dangling = want.get(r.job_id, (0, 0))
        want[r.job_id] = runs + 1, dangling + (r.run_id not in stored)
    got = dispatch.payload_dangling_by_job(spark, str(tmp_path)).collect()
    assert {r.job_id: (r.running_runs, r.dangling) for r in got} == want
    assert any(d for _, d in want.values())

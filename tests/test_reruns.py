"""Second runs into the same folders, and checks that must catch a bad load."""

from parityflow.operators.migrate import multiset_checksum
from parityflow.operators.runs import reachability
from parityflow.plans import dispatch, migration, recon
from parityflow.session import work_path


def rows(df):
    return sorted(map(str, df.collect()))


def test_second_runs_return_only_their_own_rows(spark, sf0001):
    jobs = (
        (dispatch.resolve_run_requests, "resolve"), (dispatch.audit_resolve_outcomes, "audit"), (recon.recon_report, "report"),
    )
    for job, name in jobs:
        root = work_path(spark, "reruns", name)
        first = rows(job(spark, sf0001, root))
        assert first and rows(job(spark, sf0001, root)) == first


def test_checksum_sees_in_which_column_a_null_stands(spark):
    schema = "a int, b int"
    one, other = (multiset_checksum(spark.createDataFrame([r], schema)).first() for r in ((None, 1), (1, None)))
    assert one["rows"] == other["rows"] and one["hash_sum"] != other["hash_sum"]


def test_closure_reaches_the_end_of_a_chain(spark):
    edges = [(str(i), "t", str(i + 1), "t") for i in range(12)]
    found = reachability(spark, spark.createDataFrame(edges, "job_id string, job_type string, dst_id string, dst_type string"))
    assert found.count() == 12 * 13 // 2


def test_mark_is_a_utc_instant(spark):
    changed = spark.sql("select timestamp_ntz'2026-02-01 04:59:59' as dt_chg_grd union all select timestamp_ntz'2026-02-01 05:00:00'")
    assert migration.changed_since(changed, 1_769_922_000_000_000).count() == 1

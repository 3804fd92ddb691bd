"""Versioned state: ordering of ISO-8601 forms and the high-water mark."""

from parityflow.operators import versions as V
from parityflow.sources.tables import SCHEMAS

RUN_SCHEMA = SCHEMAS["job_runs"]


def run(run_id, version, status="RUNNING", job_id="client", job_type="sourcing", start=""):
    return (run_id, version, job_id, job_type, "SCHEDULER", status, start, "", "", "", "", False, None, None, 0)


def test_latest_uses_instants_not_text(spark):
    rows = [
        run("r1", "2026-01-05T10:00:00Z"),
        run("r1", "2026-01-05T10:00:00.500000Z", "COMPLETED"),
        run("r1", "2026-01-05T09:59:59+00:00"),
        run("r2", "2026-01-05T10:00:00Z", "WAITING"),
        run("r2", "2026-01-05T10:00:00+00:00", "RUNNING"),  # same instant: greater text wins
    ]
    latest = {r["run_id"]: r["status"] for r in V.latest_state(spark.createDataFrame(rows, RUN_SCHEMA)).collect()}
    assert latest == {"r1": "COMPLETED", "r2": "WAITING"}


def test_high_water_mark_takes_the_last_completed_start(spark):
    rows = [
        run("x1", "v1", "COMPLETED", start="2026-02-01T06:00:00+02:00"),  # 04:00 UTC
        run("x2", "v1", "COMPLETED", start="2026-02-01T05:00:00Z"),
        run("x2", "v2", "FAILED", start="2026-02-03T05:00:00Z"),
        run("x3", "v1", "COMPLETED", job_type="audit", start=""),
    ]
    jobs = spark.createDataFrame([("client", "sourcing"), ("client", "audit"), ("client", "idle")], "job_id string, job_type string")
    marks = V.last_successful_start(jobs, spark.createDataFrame(rows, RUN_SCHEMA)).collect()
    assert {r["job_type"]: r["last_successful_start_time"] or None for r in marks} == {
        "sourcing": "2026-02-01T05:00:00Z", "audit": None, "idle": None,
    }


def test_state_at_is_exact_not_as_of(spark):
    runs = spark.createDataFrame([run("", "2026-01-05T10:00:00Z"), run("r", "2026-01-05T10:00:00Z", "WAITING"), run("r", "2026-01-05T11:00:00Z", "RUNNING")], RUN_SCHEMA)
    req = spark.createDataFrame(
        [("q1", "r", "2026-01-05T10:00:00Z"), ("q2", "r", ""), ("q3", "r", "2026-01-05T10:30:00Z"), ("q4", None, None), ("q5", "", "")],
        "request_id string, run_id string, last_updated_time string",
    )
    got = {r["request_id"]: r["status"] for r in V.state_at(req, runs).collect()}
    assert got == {"q1": "WAITING", "q2": "RUNNING"}


def test_merge_equals_latest_of_all(spark):
    rows = [run("a", f"2026-01-0{d}T00:00:00Z", s) for d, s in [(1, "WAITING"), (2, "RUNNING"), (3, "COMPLETED")]]
    all_runs = spark.createDataFrame(rows, RUN_SCHEMA)
    snap = V.latest_state(spark.createDataFrame(rows[:2], RUN_SCHEMA))
    merged = V.merge_latest(snap, spark.createDataFrame(rows[2:], RUN_SCHEMA))
    again = V.merge_latest(merged, spark.createDataFrame(rows[2:], RUN_SCHEMA))
    want = V.latest_state(all_runs).collect()
    assert merged.collect() == want and again.collect() == want


def test_attach_config_nests_the_whole_row(spark):
    runs = spark.createDataFrame([run("r1", "v"), run("r2", "v", job_type="none")], RUN_SCHEMA)
    cfg = spark.createDataFrame([("client", "sourcing", True)], "job_id string, job_type string, enabled boolean")
    got = {r["run_id"]: r["job_config"] for r in V.attach_config(runs, cfg).collect()}
    assert got["r1"]["enabled"] is True and got["r2"] is None


def test_changed_since_joined_marks(spark):
    import datetime as dt

    src = spark.createDataFrame(
        [("a", dt.datetime(2026, 1, 1)), ("a", dt.datetime(2026, 1, 3)), ("b", dt.datetime(2026, 1, 1))],
        "job string, changed timestamp",
    )
    marks = spark.createDataFrame([("a", dt.datetime(2026, 1, 2)), ("b", None)], "job string, mark timestamp")
    got = sorted((r["job"], r["changed"].day) for r in V.changed_since(src, marks, ["job"], "changed").collect())
    assert got == [("a", 3), ("b", 1)]


def test_append_state_stamps_missing_versions(spark):
    rows = [run("a", ""), run("b", None), run("c", "2026-01-01T00:00:00.5Z")]
    got = {r["run_id"]: r["last_updated_time"] for r in V.append_state(spark.createDataFrame(rows, RUN_SCHEMA), "2026-03-30T12:34:56.789Z").collect()}
    assert got == {"a": "2026-03-30T12:34:56Z", "b": "2026-03-30T12:34:56Z", "c": "2026-01-01T00:00:00.5Z"}


def test_state_table_follows_runs_that_change_their_job_type(spark):
    from parityflow.plans.runs import merge_into_state, with_part
    from parityflow.session import work_path

    rows = [run("a", "2026-01-01T00:00:00Z"), run("b", "2026-01-01T00:00:00Z", job_type="other"), run("d", "2026-01-01T00:00:00Z", job_type="")]
    later = [run("a", "2026-01-02T00:00:00Z", "COMPLETED"), run("b", "2026-01-02T00:00:00Z", job_type="moved"), run("c", "2026-01-02T00:00:00Z")]
    path = work_path(spark, "test_state_merge")
    with_part(V.latest_state(spark.createDataFrame(rows, RUN_SCHEMA))).write.partitionBy("part").parquet(path)
    want = V.latest_state(spark.createDataFrame(rows + later, RUN_SCHEMA)).select("run_id", "status", "job_type").collect()
    for _ in range(2):
        merge_into_state(spark, spark.createDataFrame(later, RUN_SCHEMA), path)
        got = spark.read.parquet(path).select("run_id", "status", "job_type").collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_heartbeats_append_beside_existing_rows(spark, sf0001):
    from parityflow.plans.runs import append_heartbeats
    from parityflow.session import work_path

    store = work_path(spark, "test_store")
    existing = spark.read.parquet(f"{sf0001}/job_runs.parquet")
    existing.write.parquet(store)
    before = set(spark.read.parquet(store).inputFiles())
    new = append_heartbeats(spark, sf0001, store_path=store)
    after = spark.read.parquet(store)
    assert before <= set(after.inputFiles())
    assert after.count() == existing.count() + new.count()

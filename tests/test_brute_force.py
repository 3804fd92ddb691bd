"""Jobs that SQL cannot state, checked against plain-Python versions on the sf0.01 tables."""

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from parityflow.plans import alerts, dispatch, logs
from tests.compare import norm

LOG_RE = re.compile(r"\[([^\]\t]+)\]\t(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2}))\t(\S+)\t(.*)", re.S | re.A)
STEP_RE = re.compile(r"\[([^\]]*)\] \[([^\]]*)\] ([A-Za-z0-9_]+=.*)", re.S | re.A)
SPLIT_RE = re.compile(r", (?=[A-Za-z0-9_]+=)", re.A)


def table_rows(path):
    return pq.read_table(path).to_pylist()


def step_rows(lines):
    out = []
    for r in lines:
        m = LOG_RE.fullmatch(r["line"])
        if not m:
            continue
        level, ts, rid, msg = m.groups()
        s = STEP_RE.fullmatch(msg)
        if not s:
            continue
        fields = {}
        for pair in SPLIT_RE.split(s.group(3)):
            k, _, v = pair.partition("=")
            fields[k] = v
        out.append((rid, level, s.group(1), s.group(2), fields))
    return out


@pytest.fixture(scope="module")
def lines(sf001):
    return table_rows(f"{sf001}/app_log_lines.parquet")


def test_parse_step_logs(spark, sf001, lines):
    got = Counter((r["request_id"], r["level"], r["component"], r["step"], norm(r["fields"])) for r in logs.parse_step_logs(spark, sf001).collect())
    want = Counter((rid, lv, c, s, norm(f)) for rid, lv, c, s, f in step_rows(lines))
    assert got == want


def test_error_rate_by_component(spark, sf001, lines):
    per = {}
    for _, lv, c, s, _ in step_rows(lines):
        n, e = per.get((c, s), (0, 0))
        per[(c, s)] = (n + 1, e + (lv == "ERROR"))
    got = {(r["component"], r["step"]): (r["lines"], r["error_lines"]) for r in logs.error_rate_by_component(spark, sf001).collect()}
    assert got == per


def test_failed_run_diagnostics_error_lines(spark, sf001, lines):
    unique = {(r["log_group"], r["log_stream"], r["ingest_time"], r["line"]): r for r in lines}.values()
    counts = Counter(f["run_id"] for _, lv, _, _, f in step_rows(unique) if lv == "ERROR" and "run_id" in f)
    for r in dispatch.failed_run_diagnostics(spark, sf001).collect():
        assert r["error_lines"] == counts.get(r["run_id"], 0)


def test_throttle_alerts_on_table(spark, sf001):
    rows = table_rows(f"{sf001}/alert_requests.parquet")
    ttl = dt.timedelta(minutes=10)
    want, last = {}, {}
    for r in sorted(rows, key=lambda r: (r["throttle_key"] or "", r["requested_at"], r["alert_id"])):
        k = r["throttle_key"]
        if k is not None and k in last and r["requested_at"] < last[k] + ttl:
            want[r["alert_id"]] = "THROTTLED"
        elif r["send_ok"]:
            want[r["alert_id"]] = "SENT"
            if k is not None:
                last[k] = r["requested_at"]
        else:
            want[r["alert_id"]] = "FAILED"
    got = {r["alert_id"]: r["status"] for r in alerts.throttle_alerts(spark, sf001).collect()}
    assert got == want
    counts = {r["throttle_key"]: (r["sent"], r["throttled"], r["failed"]) for r in alerts.alert_outcome_counts(spark, sf001).collect()}
    per = {}
    for r in rows:
        s = want[r["alert_id"]]
        a, b, c = per.get(r["throttle_key"], (0, 0, 0))
        per[r["throttle_key"]] = (a + (s == "SENT"), b + (s == "THROTTLED"), c + (s == "FAILED"))
    assert counts == per

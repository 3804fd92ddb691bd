"""Raw log files read as text, batch and streaming."""

import os
import tempfile
from parityflow.sources.logs import stream_log_text
from parityflow.streaming.common import run_to_end

LINES = [
    "START RequestId: r1 Version: $LATEST",
    "[INFO]\t2026-02-01T11:59:59.123Z\tr1\t[GetConfig] [FETCH] run_id=x",
    "END RequestId: r1",
    "REPORT RequestId: r1\tDuration: 12.5 ms\tBilled Duration: 13 ms",
]


def write_files(root):
    for group, stream in [("fn/prod/check-status", "2026-02-01-a"), ("fn/dev/get-config", "2026-02-01-b")]:
        os.makedirs(os.path.join(root, group), exist_ok=True)
        with open(os.path.join(root, group, stream), "w") as fh:
            fh.write("\n".join(LINES) + "\n")


def test_stream_log_text(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    write_files(root)
    out = tempfile.mkdtemp(prefix="logs-out-")
    q = (
        stream_log_text(spark, root).writeStream.format("parquet")
        .option("path", out + "/t").option("checkpointLocation", out + "/c")
        .trigger(availableNow=True).start()
    )
    run_to_end(q)
    assert spark.read.parquet(out + "/t").count() == 8

"""Current run state maintained continuously from the appended run-store versions.

Each micro-batch appends only its own newest version per run to the state
table's change log, under the batch id, so the work per batch is proportional
to the batch and a replayed batch overwrites itself. Every so many batches the log is
folded into a snapshot. The current state is the newest version per run in the last
snapshot and the batches after it (merge on read), so reading doesn't slow down
as the log grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parityflow.operators.versions import latest_state
from parityflow.sources.tables import RUN_COLUMNS, SCHEMAS
from parityflow.streaming.common import fold_log, idempotent_batch_write, logged_rows, read_landing, run_to_end


def start_run_state_stream(
    spark: SparkSession, landing_dir: str, state_path: str, checkpoint: str, fold_every: int = 100
):
    """Upsert every micro-batch of versions into the current-state table at ``state_path``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        idempotent_batch_write(latest_state(batch.select(*RUN_COLUMNS)), f"{state_path}/log", batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold_log(current_run_state(batch.sparkSession, state_path), state_path, batch_id)

    stream = read_landing(spark, landing_dir, "job_runs")
    return (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_run_state(spark: SparkSession, state_path: str) -> DataFrame:
    """One row per run: the newest version held anywhere in the state table."""
    return latest_state(logged_rows(spark, state_path, SCHEMAS["job_runs"]).select(*RUN_COLUMNS))


def run_state_stream(spark: SparkSession, landing_dir: str, state_path: str, checkpoint: str) -> DataFrame:
    """Process everything landed so far and return the current-state table."""
    run_to_end(start_run_state_stream(spark, landing_dir, state_path, checkpoint))
    return current_run_state(spark, state_path)

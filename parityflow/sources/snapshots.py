"""Snapshot tables: a folder of immutable load snapshots plus a load history.

A load writes a complete new snapshot beside the current one, checks it, and only
then appends a ``COMMITTED`` row to the table's load history. Readers always see
the newest committed snapshot, so a load that stops partway never exposes a
partial table and the previous contents stay readable. A rerun writes a fresh
snapshot, so it cannot duplicate rows left by a stopped attempt.

Each snapshot is written in row groups of at most ``batch_rows`` rows, which makes
a row group the unit of insertion, like a JDBC insert batch.

Nothing is deleted here. ``unused_snapshots`` lists the folders that no reader needs,
for the storage's own clean-up.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("batches", T.LongType()),
        T.StructField("elapsed_ms", T.LongType()),
        T.StructField("rows_per_sec", T.LongType()),
        T.StructField("detail", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


class SnapshotTable:
    """A table at ``path`` with committed snapshots and a load history."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def history_path(self) -> str:
        return self.path + "/_load_history"

    def snapshot_path(self, load_id: str) -> str:
        return f"{self.path}/data/load_id={load_id}"

    @staticmethod
    def new_load_id() -> str:
        now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{now}-{uuid.uuid4().hex[:8]}"

    def history(self) -> DataFrame:
        try:
            return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
        except Exception as exc:  # no history yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], HISTORY_SCHEMA)
            raise

    def record(self, load_id: str, table_name: str, variant: str, state: str, **values) -> None:
        """Append one row to the load history."""
        row = {f.name: None for f in HISTORY_SCHEMA.fields}
        row.update(
            load_id=load_id,
            table_name=table_name,
            variant=variant,
            state=state,
            recorded_at=_dt.datetime.now(_dt.timezone.utc),
            **values,
        )
        self.spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.history_path
        )

    def current_load_id(self) -> str | None:
        """The newest committed load, or None when nothing was ever committed."""
        last = (
            self.history()
            .filter(F.col("state") == "COMMITTED")
            .orderBy(F.col("recorded_at").desc(), F.col("load_id").desc())
            .select("load_id")
            .limit(1)
            .collect()
        )
        return last[0]["load_id"] if last else None

    def read(self) -> DataFrame:
        """The current committed contents; empty with the table's schema if none."""
        load_id = self.current_load_id()
        if load_id is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.snapshot_path(load_id))

    def write_snapshot(self, df: DataFrame, load_id: str, batch_rows: int = 5000) -> str:
        """Write a complete snapshot (not yet visible) in row groups of at most batch_rows rows.

        A row group is the insert batch; the number of files follows the data's size, not its rows.
        """
        path = self.snapshot_path(load_id)
        (
            df.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            .write.mode("errorifexists")
            .option("parquet.block.row.count.limit", batch_rows)
            .parquet(path)
        )
        return path

    def snapshot_batches(self, load_id: str, batch_rows: int = 5000) -> int:
        """Number of insert batches in a snapshot: each file's rows in groups of ``batch_rows``."""
        rows = self.spark.read.schema(self.schema).parquet(self.snapshot_path(load_id))
        files = rows.groupBy(F.col("_metadata.file_path")).agg(F.ceil(F.count(F.lit(1)) / batch_rows).alias("batches"))
        return int(files.agg(F.coalesce(F.sum("batches"), F.lit(0))).first()[0])

    def unused_snapshots(self, keep: int = 2) -> DataFrame:
        """Folders of failed loads, and of committed ones older than the newest ``keep``."""
        h = self.history()
        kept = h.filter(F.col("state") == "COMMITTED").orderBy(F.desc("recorded_at"), F.desc("load_id")).limit(keep)
        closed = h.filter(F.col("state").isin("COMMITTED", "FAILED")).select("load_id").distinct()
        unused = closed.join(kept.select("load_id"), "load_id", "left_anti")
        return unused.select("load_id", F.concat(F.lit(f"{self.path}/data/load_id="), "load_id").alias("path"))

    def open_attempts(self) -> DataFrame:
        """Loads that started and neither committed nor failed: stopped attempts."""
        h = self.history()
        closed = h.filter(F.col("state").isin("COMMITTED", "FAILED")).select("load_id")
        return h.filter(F.col("state") == "STARTED").join(closed, "load_id", "left_anti")

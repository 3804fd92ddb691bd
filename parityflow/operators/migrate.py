"""Table migration: map a source onto a fixed target schema and load it.

Two mapping variants exist. ``map_by_position`` binds source column i to target
field i whatever its name; ``map_by_name`` binds by case-insensitive name in any
order. Both bind at analysis time, so they cost the same at run time. A load
writes a complete snapshot, checks it against the source, and only then makes it
the table's current contents (see ``parityflow.sources.snapshots``).
"""

from __future__ import annotations

import logging
import math
import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parityflow.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

# The nine-column instrument alternate-id target, in the source's column order.
INSTRUMENT_TARGET = T.StructType(
    [
        T.StructField("id_imnt", T.LongType()),
        T.StructField("id_typ_alt_imnt", T.StringType()),
        T.StructField("id_exchange_key", T.LongType()),
        T.StructField("id_imnt_alt", T.StringType()),
        T.StructField("id_exch", T.IntegerType()),
        T.StructField("id_view_flag", T.StringType()),
        T.StructField("dt_chg_grd", T.TimestampNTZType()),
        T.StructField("id_del_grd", T.StringType()),
        T.StructField("id_own_grd", T.IntegerType()),
    ]
)


class SchemaMismatch(ValueError):
    """The source cannot be mapped onto the target; nothing is written."""


def map_by_position(df: DataFrame, schema: T.StructType = INSTRUMENT_TARGET) -> DataFrame:
    """Source column i becomes target field i, cast to its type. NULLs stay NULL."""
    fields = schema.fields
    if len(df.columns) != len(fields):
        raise SchemaMismatch(f"source has {len(df.columns)} columns, target has {len(fields)}")
    renamed = df.toDF(*[f"__pos{i}" for i in range(len(fields))])
    return renamed.select([F.col(f"__pos{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(fields)])


def map_by_name(df: DataFrame, schema: T.StructType = INSTRUMENT_TARGET, strict: bool = False) -> DataFrame:
    """Each target field takes the source column of the same name, case ignored.

    With ``strict`` a source column that names no target field is rejected too.
    """
    by_lower: dict[str, str] = {}
    for c in df.columns:
        if c.lower() in by_lower:
            raise SchemaMismatch(f"source has two columns named {c.lower()!r}")
        by_lower[c.lower()] = c
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise SchemaMismatch(f"source lacks target fields {missing}")
    if strict:
        targets = {f.name.lower() for f in schema.fields}
        extra = [c for c in df.columns if c.lower() not in targets]
        if extra:
            raise SchemaMismatch(f"source columns {extra} match no target field")
    return df.select([F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def _row_hash(columns: list[str]) -> F.Column:
    # The hash skips NULLs, so their places are hashed too: (NULL, 1) must differ from (1, NULL).
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast(T.DecimalType(38, 0))


def multiset_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-free sum of row hashes: equal multisets give equal results."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(_row_hash(df.columns)), F.lit(0)).cast("string").alias("hash_sum"),
    )


def full_refresh(
    mapped: DataFrame,
    target: SnapshotTable,
    table_name: str,
    variant: str,
    batch_rows: int = 5000,
    verify: bool = True,
) -> dict:
    """Replace the target's contents with ``mapped`` and record the load.

    The write observes the row count and the order-free hash sum of the rows
    flowing into it, so the source is scanned once. With ``verify`` the written
    snapshot is read back and must give the same count and sum before it
    becomes current. Other open attempts are left alone, as they may still run;
    see ``close_stopped``. Returns the statistics row.
    """
    load_id = target.new_load_id()
    target.record(load_id, table_name, variant, "STARTED")
    started = time.monotonic()
    obs = Observation(f"load_{load_id.replace('-', '_')}")
    columns = target.schema.fieldNames()
    typed = mapped.select([F.col(f.name).cast(f.dataType) for f in target.schema.fields])
    observed = typed.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_row_hash(columns)), F.lit(0)).cast("string").alias("hash_sum")
    )
    try:
        target.write_snapshot(observed, load_id, batch_rows)
        metrics = obs.get
        rows = int(metrics["rows"])
        if verify:
            loaded = target.spark.read.schema(target.schema).parquet(target.snapshot_path(load_id))
            got = multiset_checksum(loaded).collect()[0]
            if (rows, metrics["hash_sum"]) != (got["rows"], got["hash_sum"]):
                raise RuntimeError(f"loaded rows differ from the source: {got} != {metrics}")
        batches = target.snapshot_batches(load_id, batch_rows)
    except Exception as exc:
        target.record(load_id, table_name, variant, "FAILED", detail=str(exc))
        raise
    elapsed_ms = int((time.monotonic() - started) * 1000)
    stats = dict(
        rows=rows,
        batches=batches,
        elapsed_ms=elapsed_ms,
        rows_per_sec=int(math.floor(rows / max(elapsed_ms / 1000.0, 0.001))),
    )
    target.record(load_id, table_name, variant, "COMMITTED", **stats)
    log.info("loaded %s (%s): %s", table_name, variant, stats)
    return dict(load_id=load_id, table_name=table_name, variant=variant, **stats)


def close_stopped(target: SnapshotTable, table_name: str) -> None:
    """Record all open loads as FAILED. Only the caller can know that none of them still runs."""
    for row in target.open_attempts().select("load_id", "variant").collect():
        target.record(row["load_id"], table_name, row["variant"], "FAILED", detail="stopped before commit")


def load_stats_frame(spark, stats: dict) -> DataFrame:
    """The statistics row of one load as a DataFrame."""
    schema = "table_name string, variant string, rows bigint, batches bigint, elapsed_ms bigint, rows_per_sec bigint"
    return spark.createDataFrame(
        [(stats["table_name"], stats["variant"], stats["rows"], stats["batches"], stats["elapsed_ms"], stats["rows_per_sec"])],
        schema,
    )


def upsert_by_key(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """One row per key of base or changes; a key among the changes takes the change row.

    Base keys absent from the changes are kept; nothing is deleted. Repeated rows
    of a key are copies, so one is kept per key on each side.
    """
    changes1 = changes.dropDuplicates([key])
    kept = base.dropDuplicates([key]).join(changes1.select(key), key, "left_anti")
    return changes1.unionByName(kept)


def decode_typed_items(df: DataFrame, col: str = "item") -> DataFrame:
    """Typed-attribute items (``{"S": ..}``, ``{"N": ..}``, ``{"NULL": true}``) to typed rows.

    Gives ``run_id``, ``payload`` (the S text, byte for byte) and ``ttl`` (the N as
    BIGINT; NULL when absent or NULL-typed). Items without a run id are left out,
    and an item exported twice counts once.
    """
    attr = "struct<S:string,N:string,NULL:boolean>"
    parsed = F.from_json(F.col(col), f"struct<run_id:{attr},payload:{attr},ttl:{attr}>")
    rows = df.select(parsed.alias("__i")).select(
        F.col("__i.run_id.S").alias("run_id"),
        F.col("__i.payload.S").alias("payload"),
        F.col("__i.ttl.N").try_cast("bigint").alias("ttl"),
    )
    return rows.filter(F.col("run_id").isNotNull()).dropDuplicates(["run_id"])

"""Session settings and the shared work folder every job writes under."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_FALLBACK_DIRS: dict[int, str] = {}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs rely on.

    Times in the tables are UTC instants, and days are UTC days, so the session
    zone is pinned to UTC. Adaptive execution stays on so that joins against small
    sides become broadcasts only after their real size is known, and skewed
    partitions are split at run time.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a private temporary folder, and
    that folder is registered as the session's checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _FALLBACK_DIRS:
        _FALLBACK_DIRS[key] = tempfile.mkdtemp(prefix="parityflow-")
        sc.setCheckpointDir(_FALLBACK_DIRS[key] + "/rdd")
    return _FALLBACK_DIRS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder under the shared root."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path under the shared root; ``fresh`` appends a unique run folder."""
    path = "/".join([checkpoint_root(spark), "parityflow", *parts])
    if fresh:
        path += "/" + uuid.uuid4().hex[:12]
    return path


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each job run inside as soon as it ends, for results that are written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)

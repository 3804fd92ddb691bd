"""How many runs each compute cluster carried at one time, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parityflow.functions.time import iso_instant

#: Seconds that a run without an end is taken to last.
OPEN_RUN_SECONDS = 86_400
DAY, MINUTE = 86_400_000_000, 60_000_000


def run_intervals(latest: DataFrame, configs: DataFrame) -> DataFrame:
    """``cluster, start, stop`` of each started run, in microseconds since 1970 (UTC); runs without length are left out."""
    clusters = configs.dropDuplicates(["job_id", "job_type"]).select(
        "job_id", "job_type", F.col("job_runner.config.cluster").alias("cluster")
    )
    start = F.unix_micros(iso_instant("start_time"))
    open_run = F.col("end_time").isNull() | (F.col("end_time") == "")
    stop = F.when(open_run, start + OPEN_RUN_SECONDS * 1_000_000).otherwise(F.unix_micros(iso_instant("end_time")))
    runs = latest.join(clusters.filter("cluster IS NOT NULL"), ["job_id", "job_type"])
    return runs.select("cluster", start.alias("start"), stop.alias("stop")).filter("stop > start")


def daily_load(intervals: DataFrame) -> DataFrame:
    """Per cluster and UTC day: the most runs at one instant, and the hours that all runs together took.

    Runs are cut at midnight, so each day stands alone. The number of runs at an instant is a running total of starts
    less ends. It is built in two steps: within each minute, and over the minutes of a day. Events of one instant are summed
    before the shuffle, so a busy cluster is spread over as many groups as it has minutes, and none holds more than the
    distinct instants of a minute or the 1,440 minutes of a day.
    """
    days = F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("stop") - 1) / DAY))).alias("day")
    parts = intervals.select("cluster", "start", "stop", days).select(
        "cluster", "day", F.greatest("start", F.col("day") * DAY).alias("start"), F.least("stop", (F.col("day") + 1) * DAY).alias("stop")
    )
    hours = parts.groupBy("cluster", "day").agg((F.sum(F.col("stop") - F.col("start")) / 3.6e9).alias("run_hours"))
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("n"))))
    minute = F.floor((F.col("at") - F.col("day") * DAY) / MINUTE).alias("minute")
    events = parts.select("cluster", "day", change.alias("e")).select("cluster", "day", "e.*").groupBy("cluster", "day", "at").agg(F.sum("n").alias("n"))
    within = Window.partitionBy("cluster", "day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    minutes = (
        events.select("cluster", "day", minute, "at", "n")
        .withColumn("running", F.sum("n").over(within))
        .groupBy("cluster", "day", "minute")
        .agg(F.max("running").alias("peak"), F.sum("n").alias("net"))
    )
    earlier = Window.partitionBy("cluster", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("net").over(earlier), F.lit(0))
    peaks = minutes.withColumn("runs", carried + F.col("peak")).groupBy("cluster", "day").agg(F.max("runs").alias("peak_runs"))
    day = F.date_from_unix_date(F.col("day").cast("int")).alias("day")
    return peaks.join(hours, ["cluster", "day"]).select("cluster", day, "peak_runs", "run_hours")

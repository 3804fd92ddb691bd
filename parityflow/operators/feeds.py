"""Records offered by feeds: what each job has to read, and the clean table of their newest versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parityflow.functions.json import is_json_object
from parityflow.functions.time import iso_instant
from parityflow.operators.presteps import CHANGE_SINCE

JOB = ["job_id", "job_type"]
ENTITY = ["source_name", "record_key"]
WHOLE_NUMBERS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_field(text: Column, path: str, kinds: tuple[str, ...], as_type: str) -> Column:
    """The value at ``path`` of a JSON text if it has one of the JSON kinds, else NULL."""
    value = F.try_variant_get(F.try_parse_json(text), path, "variant")
    kind = F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1)
    return F.when(kind.isin(*kinds), F.try_variant_get(value, "$", as_type))


def job_feeds(configs: DataFrame, steps: DataFrame, marks: DataFrame) -> DataFrame:
    """The feed that each job reads, and the mark from which it reads it.

    ``feed`` is the text at source.name of the job's parameters, NULL if there is none. ``mark`` is the start of
    the job's last successful run if its pre-steps ask for changes only; NULL means all of the feed.
    """
    changes_only = steps.filter((F.col("step_class") == "known") & (F.col("step_type") == CHANGE_SINCE)).select(*JOB).distinct()
    marks = marks.join(changes_only, JOB, "left_semi").select(*JOB, iso_instant("last_successful_start_time").alias("mark"))
    feed = json_field(F.col("job_param"), "$.source.name", ("STRING",), "string")
    return configs.dropDuplicates(JOB).select(*JOB, feed.alias("feed")).join(marks, JOB, "left")


def changed_for_jobs(records: DataFrame, jobs: DataFrame) -> DataFrame:
    """The records that each job has to read, one row for each job and record.

    ``jobs`` is a stored table of ``job_feeds``, whose size Spark knows. Each feed is first cut down to what its
    furthest-back job needs, and repeated rows are removed from that; only then do jobs that share the
    feed get rows of their own. A record without a change time goes to jobs without a mark only.
    """
    readers = jobs.filter(F.col("feed").isNotNull())
    since = F.when(F.count("mark") == F.count(F.lit(1)), F.min("mark"))
    earliest = readers.groupBy("feed").agg(since.alias("earliest"))
    needed = (
        records.join(earliest, F.col("source_name") == F.col("feed"))
        .filter(F.col("earliest").isNull() | (F.col("changed_at") >= F.col("earliest")))
        .select("feed", "record_id", "record_key", "changed_at", "body")
        .distinct()
    )
    due = F.col("mark").isNull() | (F.col("changed_at") >= F.col("mark"))
    return needed.join(readers, "feed").filter(due).select(*JOB, "record_id", "record_key", "changed_at", "body")


def unreadable_reason(source: str = "source_name", body: str = "body") -> Column:
    """Why a record can't be loaded; NULL if it can."""
    return (
        F.when(F.col(source).isNull(), F.lit("NO_SOURCE_NAME"))
        .when(F.col(body).isNull(), F.lit("NO_BODY"))
        .when(~is_json_object(F.col(body)), F.lit("BODY_NOT_AN_OBJECT"))
    )


def typed_records(records: DataFrame) -> DataFrame:
    """Readable records with the typed fields of their body; a field of another type counts as absent."""
    body = F.col("body")
    return records.filter(unreadable_reason().isNull()).select(
        *ENTITY,
        "record_id",
        "changed_at",
        json_field(body, "$.name", ("STRING",), "string").alias("name"),
        json_field(body, "$.rank", WHOLE_NUMBERS, "bigint").alias("rank"),
        json_field(body, "$.active", ("BOOLEAN",), "boolean").alias("active"),
    )


def newest_of_each(records: DataFrame) -> DataFrame:
    """The newest typed record of every entity: latest change, then greatest id.

    The greatest of several parts' greatest records is the greatest of all, so parts can be merged in any
    order and any number of times. A maximum is taken before the shuffle, so an entity with very many records is no burden.
    """
    values = [c for c in records.columns if c not in (*ENTITY, "changed_at", "record_id")]
    best = F.max(F.struct("changed_at", "record_id", *values)).alias("best")
    return records.groupBy(*ENTITY).agg(best).select(*ENTITY, "best.record_id", "best.changed_at", *[f"best.{c}" for c in values])

"""Structured Streaming versions of landing, merging and monitoring.

Files arrive in a folder (exports of search pages, request logs, comment
fetches).  Each job reads them with a declared schema, keeps its progress in a
checkpoint, and writes through ``foreachBatch`` sinks that are idempotent, so
a micro-batch replayed after a failure changes nothing:

* landing appends only positions not yet landed (anti-join on the key);
* keyed results (current issues, latest comment fetch, failed offsets) are
  kept by a stateful streaming aggregation per key whose rule is a maximum,
  and every changed key is appended to a change log tagged with its
  micro-batch id.  Reading the table takes the latest change per key, which
  is the same row however often a batch was replayed.

State is one row per key.  On large clusters use the RocksDB state store
provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..operators import current as CUR
from ..operators import landing as L
from ..schema import COMMENT_REFRESH_SCHEMA, ISSUE_SCHEMA, PAGE_LOG_SCHEMA


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder``, or in folders there, whose names match ``pattern``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}")


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()


# ------------------------------------------------------------------ landing


def land_stream(
    issues: DataFrame,
    projects: DataFrame,
    landed_path: str,
    quarantine_path: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Validate and land each micro-batch of issue rows exactly once."""

    def land_batch(batch: DataFrame, epoch_id: int) -> None:
        L.land_positions(L.check_positions(batch, projects), landed_path, quarantine_path)

    return _start(issues.writeStream.foreachBatch(land_batch), checkpoint, once)


# ------------------------------------------------------------------ keyed change logs


def change_log_stream(
    keyed: DataFrame, log_path: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append every key whose aggregate changed in a micro-batch to a log at ``log_path``."""

    def append(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(log_path)

    return _start(keyed.writeStream.outputMode("update").foreachBatch(append), checkpoint, once)


def read_change_log(spark: SparkSession, log_path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The latest logged row of each key (replayed batches log identical rows)."""
    logged = L.read_if_exists(spark, log_path, StructType(schema.fields + [StructField("_epoch", LongType())]))
    if logged is None:
        return spark.createDataFrame([], schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_epoch")).alias("_v"))
    return latest.select(*keys, "_v.*")


def compact_change_log(
    spark: SparkSession, log_path: str, schema: StructType, keys: Sequence[str], target: str
) -> DataFrame:
    """Write the latest row per key of a change log to ``target`` and return it.

    The compacted copy keeps the ``_epoch`` of each row, so it can seed a new
    log (appending later epochs to ``target``) and readers get the same result
    from far fewer rows.  The original log is left in place.
    """
    full = StructType(schema.fields + [StructField("_epoch", LongType())])
    logged = L.read_if_exists(spark, log_path, full)
    if logged is None:
        return spark.createDataFrame([], full)
    values = [c for c in full.fieldNames() if c not in keys]
    latest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_epoch")).alias("_v"))
    latest.select(*keys, "_v.*").repartition(*keys).write.parquet(target)
    return spark.read.schema(full).parquet(target)


def current_stream(issues: DataFrame, extra: dict | None = None) -> DataFrame:
    """Streaming aggregate: winning version per key (plus ``extra`` payload columns)."""
    v = issues.where(F.col("fields").isNotNull()).withColumn("updated_at", CUR.updated_at())
    carried = F.struct(
        "project", "batch", "seq", "updated_at", *[e.alias(n) for n, e in (extra or {}).items()]
    )
    won = v.groupBy("key").agg(F.max_by(carried, CUR.winner_order()).alias("_w"))
    return won.select("key", "_w.*")


def page_failures_stream(page_log: DataFrame) -> DataFrame:
    """Streaming aggregate per requested offset: failures, successes, latest error."""
    failed = F.col("error").isNotNull()
    return page_log.groupBy("batch", "project", "start_at").agg(
        F.count_if(failed).alias("failures"),
        F.count_if(~failed).alias("successes"),
        F.max_by(F.col("error"), F.when(failed, F.col("fetched_at"))).alias("last_error"),
    )


def comment_fetch_stream(comment_refresh: DataFrame) -> DataFrame:
    """Streaming aggregate per key: the latest fetch and a summary of its list."""
    latest = F.struct(
        F.col("fetched_at"),
        F.col("comment").isNull().alias("absent"),
        F.when(F.col("comment.comments").isNotNull(), F.size("comment.comments")).cast("int").alias("n_comments"),
        F.try_element_at(F.col("comment.comments"), F.lit(-1))["id"].alias("last_comment_id"),
    )
    won = comment_refresh.groupBy("key").agg(F.max_by(latest, F.col("fetched_at")).alias("_w"))
    return won.select("key", "_w.*")


ISSUE_FILES = "issues*.parquet"
PAGE_LOG_FILES = "page_log*.parquet"
COMMENT_FILES = "comment_refresh*.parquet"
ISSUE_STREAM_SCHEMA = ISSUE_SCHEMA
PAGE_LOG_STREAM_SCHEMA = PAGE_LOG_SCHEMA
COMMENT_STREAM_SCHEMA = COMMENT_REFRESH_SCHEMA

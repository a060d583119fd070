"""Landing raw issue rows and keeping a stored current-issue table.

Both are idempotent appends: a position already landed (or quarantined) is
removed by an anti-join before writing, and the current table is merged with
the winner rule, which is a maximum and so ignores repeats.  A rerun, a
replayed micro-batch or a resumed job therefore changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..schema import ISSUE_SCHEMA, POSITION_KEYS
from ..session import by_project
from .current import current_issues, winner_order
from .extract import distinct_positions

LANDED_COLUMNS = ["key", "project", "batch", "seq", "fetched_at", "fields"]
CURRENT_COLUMNS = ["key", "project", "batch", "seq", "updated_at"]


def key_matches_project(key: Column, project: Column) -> Column:
    """The key is the project code, ``-``, then one or more ASCII digits."""
    prefix = F.concat(project, F.lit("-"))
    digits = key.substr(F.length(project) + F.lit(2), F.length(key))
    return F.coalesce(key.startswith(prefix) & digits.rlike(r"\A[0-9]+\z"), F.lit(False))


def check_positions(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct positions with ``reason``: null when valid, else the first failed check.

    Checks, in order: 'no fields', 'unknown project' (exact code),
    'bad key', 'no created' (null or '').
    """
    rows = distinct_positions(issues.select(*LANDED_COLUMNS))
    known = projects.select(F.col("project").alias("_known")).distinct()
    tagged = rows.join(known, F.col("project") == F.col("_known"), "left")
    created = F.col("fields.created")
    reason = (
        F.when(F.col("fields").isNull(), F.lit("no fields"))
        .when(F.col("_known").isNull(), F.lit("unknown project"))
        .when(~key_matches_project(F.col("key"), F.col("project")), F.lit("bad key"))
        .when(created.isNull() | (created == F.lit("")), F.lit("no created"))
    )
    return tagged.withColumn("reason", reason).drop("_known")


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


LANDED_SCHEMA = ISSUE_SCHEMA
QUARANTINE_SCHEMA = StructType(ISSUE_SCHEMA.fields + [StructField("reason", StringType())])


def land_positions(checked: DataFrame, landed_path: str, quarantine_path: str) -> None:
    """Append checked positions not yet landed or quarantined.

    Valid rows go to ``landed_path`` partitioned by project; the others, with
    their reason, to ``quarantine_path``.  Positions already present in
    either table are skipped, so running again on the same input writes
    nothing.
    """
    spark = checked.sparkSession
    keys = list(POSITION_KEYS)
    # Only positions of the fetch runs being landed can collide; restricting
    # the stored side to those runs keeps a small increment from shuffling
    # the whole landed history.
    runs = checked.select("batch").distinct()
    seen = [
        t.select(*keys).join(runs, "batch", "left_semi")
        for t in (
            read_if_exists(spark, landed_path, LANDED_SCHEMA),
            read_if_exists(spark, quarantine_path, QUARANTINE_SCHEMA),
        )
        if t is not None
    ]
    fresh = checked
    for s in seen:
        fresh = fresh.join(s, keys, "left_anti")
    by_project(fresh.where(F.col("reason").isNull()).select(*LANDED_COLUMNS)).write.mode("append").partitionBy(
        "project"
    ).parquet(landed_path)
    fresh.where(F.col("reason").isNotNull()).select(*LANDED_COLUMNS, "reason").write.mode(
        "append"
    ).parquet(quarantine_path)


def read_landing(spark: SparkSession, landed_path: str, quarantine_path: str) -> DataFrame:
    """Landed and quarantined positions as (key, project, batch, seq, fetched_at, reason)."""
    cols = ["key", "project", "batch", "seq", "fetched_at"]
    parts = []
    landed = read_if_exists(spark, landed_path, LANDED_SCHEMA)
    if landed is not None:
        parts.append(landed.select(*cols, F.lit(None).cast("string").alias("reason")))
    quarantined = read_if_exists(spark, quarantine_path, QUARANTINE_SCHEMA)
    if quarantined is not None:
        parts.append(quarantined.select(*cols, "reason"))
    if not parts:
        return spark.createDataFrame([], "key string, project string, batch bigint, seq bigint, fetched_at timestamp, reason string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_current(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Winner per key over stored and incoming current rows."""
    both = incoming if stored is None else stored.select(*CURRENT_COLUMNS).unionByName(incoming.select(*CURRENT_COLUMNS))
    won = both.groupBy("key").agg(
        F.max_by(F.struct("project", "batch", "seq", "updated_at"), winner_order()).alias("_w")
    )
    return won.select("key", "_w.*")


CURRENT_SCHEMA = "key string, project string, batch bigint, seq bigint, updated_at timestamp"
APPLIED_SCHEMA = "step bigint, batch bigint, snapshot string, delivered bigint"


def upsert_batches(spark: SparkSession, issues: DataFrame, table_dir: str) -> DataFrame:
    """Merge each not-yet-applied batch, in ascending order, into the stored table.

    The table is a sequence of snapshots; ``<table_dir>/applied`` records which
    snapshot holds the state after each batch.  A batch already recorded is
    skipped unless more of its rows have arrived since, so a stopped job
    resumes at the first unapplied batch and late pages are merged too;
    merging a row again changes nothing.  Returns the final table.
    """
    applied_path = f"{table_dir}/applied"
    log = read_if_exists(spark, applied_path, _schema(spark, APPLIED_SCHEMA))
    entries = sorted((r["step"], r["batch"], r["snapshot"]) for r in log.collect()) if log is not None else []
    done = {r["batch"]: r["delivered"] for r in sorted(log.collect())} if log is not None else {}
    step, snapshot = (entries[-1][0], entries[-1][2]) if entries else (0, None)
    batches = issues.groupBy("batch").agg(F.count("*").alias("delivered")).orderBy("batch").collect()
    for b, delivered in batches:
        if done.get(b) == delivered:
            continue
        stored = spark.read.schema(_schema(spark, CURRENT_SCHEMA)).parquet(snapshot) if snapshot else None
        merged = merge_current(stored, current_issues(issues.where(F.col("batch") == F.lit(b))))
        target = f"{table_dir}/snapshots/{b}-{uuid.uuid4().hex}"
        merged.repartition("key").sortWithinPartitions("key").write.parquet(target)
        step += 1
        spark.createDataFrame([(step, b, target, delivered)], APPLIED_SCHEMA).write.mode("append").parquet(applied_path)
        snapshot = target
    if snapshot is None:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return spark.read.schema(_schema(spark, CURRENT_SCHEMA)).parquet(snapshot)


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema

"""Fetch from an issue source as Spark jobs, with a record of every request.

A source is a function from a table of requests to a table of answers, so all
projects and pages are asked for at once, in as many tasks as Spark gives
them.  ``client_pages`` and ``client_comments`` make one from a search client
that executors build for themselves.

``fetch_issues`` works in passes.  The first asks every project for its first
page, which tells the total and the page size that the server really gives.
The next asks for all that is missing; failed requests are asked again.
Answers are saved after each pass, and what to ask next follows from the
saved answers alone.  A job that was stopped goes on from there.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..operators.current import current_rows
from ..operators.landing import LANDED_COLUMNS, read_if_exists
from ..schema import COMMENT_FIELD_SCHEMA, ISSUE_FIELDS_SCHEMA, ISSUE_SCHEMA
from ..session import by_project, materialize
from .search import make_client

Source = Callable[[DataFrame], DataFrame]

REQUEST = [StructField("project", StringType()), StructField("start_at", LongType()), StructField("max_results", IntegerType()), StructField("attempt", IntegerType())]
OUTCOME = [StructField("returned", IntegerType()), StructField("total", LongType()), StructField("fetched_at", TimestampType()), StructField("error", StringType())]
PAGE = ArrayType(StructType([StructField("key", StringType()), StructField("fields", ISSUE_FIELDS_SCHEMA)]))
ANSWER_SCHEMA = StructType([*REQUEST, *OUTCOME, StructField("issues", PAGE)])
COMMENT_ANSWER_SCHEMA = StructType([StructField("key", StringType()), StructField("fetched_at", TimestampType()), StructField("comment", COMMENT_FIELD_SCHEMA)])


def next_requests(projects: DataFrame, answers: DataFrame, page_size: int) -> DataFrame:
    """What is still to be asked: project, start_at, max_results and ``attempt`` (from 1).

    An answer covers the offsets it returned issues for.  Gaps up to the total
    that a project reported last are asked for in steps of its first page, so
    a server's page limit costs no extra requests.  An empty page ends a
    project, whatever total it reported.
    """
    good = answers.where("error is null")
    known = good.groupBy("project").agg(
        F.max_by("total", "fetched_at").alias("total"), F.min(F.when(F.col("returned") == 0, F.col("start_at"))).alias("end"), F.min_by("returned", "start_at").alias("step")
    )
    wanted = projects.select("project").distinct().join(known, "project", "left")
    # Before a first answer only offset 0 is known to exist.
    wanted = wanted.select("project", F.coalesce(F.least("total", "end"), F.lit(1)).alias("end"), F.greatest(F.coalesce("step", F.lit(1)), F.lit(1)).alias("step"))
    covered = good.select("project", "start_at", (F.col("start_at") + F.col("returned")).alias("end_at"))
    covered = covered.unionByName(wanted.select("project", F.col("end").alias("start_at"), F.col("end").alias("end_at")))
    before = Window.partitionBy("project").orderBy("start_at", "end_at").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.select("project", F.coalesce(F.max("end_at").over(before), F.lit(0)).alias("low"), F.col("start_at").alias("high"))
    gaps = gaps.join(wanted, "project").withColumn("high", F.least("high", "end")).where("low < high")
    pages = gaps.select("project", F.explode(F.sequence(F.col("low"), F.col("high") - 1, F.col("step").cast("long"))).alias("start_at"))
    failed = answers.where("error is not null").groupBy("project", "start_at").agg(F.count("*").alias("failed"))
    attempt = (F.coalesce("failed", F.lit(0)) + 1).cast("int").alias("attempt")
    return pages.join(failed, ["project", "start_at"], "left").select("project", "start_at", F.lit(page_size).alias("max_results"), attempt)


def _overlap(answers: DataFrame) -> bool:
    """Whether any offset was returned twice; only then issues have to be moved to find the copies."""
    pages = answers.where("error is null").select("project", "start_at", (F.col("start_at") + F.size("issues.key")).alias("end_at")).where("end_at > start_at")
    before = Window.partitionBy("project").orderBy("start_at", "end_at").rowsBetween(Window.unboundedPreceding, -1)
    return not pages.withColumn("low", F.max("end_at").over(before)).where("low > start_at").isEmpty()


def fetch_issues(source: Source, projects: DataFrame, batch: int, run_dir: str, page_size: int = 1000, attempts: int = 5) -> tuple[DataFrame, DataFrame]:
    """Fetch all issues of ``projects`` as run ``batch``; returns its issue rows and its request log, both saved below ``run_dir``.

    A request that failed ``attempts`` times ends the job with its error; with
    the same ``run_dir`` it can be called again.  Each offset lands once, also
    when pages overlap or the job is repeated.
    """
    spark = projects.sparkSession
    path = f"{run_dir}/answers"
    while True:
        answers = read_if_exists(spark, path, ANSWER_SCHEMA)
        if answers is None:
            answers = spark.createDataFrame([], ANSWER_SCHEMA)
        requests = materialize(next_requests(projects, answers, page_size), "fetch_issues", "requests")
        tried = requests.agg(F.max("attempt"), F.max_by(F.struct("project", "start_at"), "attempt")).first()
        if tried[0] is None:
            break
        if tried[0] > attempts:
            last = answers.where((F.col("project") == tried[1][0]) & (F.col("start_at") == tried[1][1])).orderBy(F.desc("attempt")).first()
            raise RuntimeError(f"{tried[1][0]} at offset {tried[1][1]} failed {attempts} times, at last with: {last['error']}")
        source(requests).select(*ANSWER_SCHEMA.names).write.mode("append").parquet(path)

    place = F.posexplode("issues").alias("place", "issue")
    found = answers.where("error is null").select("project", F.lit(batch).cast("long").alias("batch"), "start_at", "fetched_at", place)
    found = found.select("issue.key", "project", "batch", (F.col("start_at") + F.col("place")).alias("seq"), "fetched_at", "issue.fields")
    landed = read_if_exists(spark, f"{run_dir}/issues", ISSUE_SCHEMA)
    if landed is not None:
        found = found.join(landed.select("project", "batch", "seq"), ["project", "batch", "seq"], "left_anti")
    if _overlap(answers):
        found = found.dropDuplicates(["project", "seq"])
    by_project(found.select(*LANDED_COLUMNS)).write.mode("append").partitionBy("project").parquet(f"{run_dir}/issues")
    log = answers.select(F.lit(batch).cast("long").alias("batch"), "project", "start_at", "max_results", "returned", "total", "fetched_at", "error")
    return spark.read.schema(ISSUE_SCHEMA).parquet(f"{run_dir}/issues"), log


def fetch_missing_comments(source: Source, issues: DataFrame, run_dir: str) -> DataFrame:
    """Ask ``source`` for the comments of current issues that came without a comment field.

    Returns ``key``, ``found`` (whether the source knows it) and ``comment``.
    Answers are saved below ``run_dir``: those in ``comments/found=true`` are
    comment fetches like any other.  Keys answered there are not asked again.
    """
    spark = issues.sparkSession
    path = f"{run_dir}/comments"
    schema = StructType([*COMMENT_ANSWER_SCHEMA, StructField("found", StringType())])
    wanted = current_rows(issues, {"missing": F.col("fields.comment").isNull()}).where("missing").select("key")
    answered = read_if_exists(spark, path, schema)
    if answered is not None:
        wanted = wanted.join(answered.select("key"), "key", "left_anti")
    wanted = materialize(wanted, "fetch_missing_comments", "keys")
    answers = source(wanted).select("key", "fetched_at", "comment")
    known = answers.withColumn("found", F.lit("true"))
    saved = wanted.join(known, "key", "left").withColumn("found", F.coalesce("found", F.lit("false")))
    saved.write.mode("append").partitionBy("found").parquet(path)
    return spark.read.schema(schema).parquet(path).select("key", (F.col("found") == "true").alias("found"), "comment")


def client_pages(options: dict[str, str]) -> Source:
    """A source of issue pages from the search client that ``options`` name (``client``, ``client_options``, ``fields``)."""
    fields = [f for f in options.get("fields", "").split(",") if f] or None
    kinds = StructType([*REQUEST, *OUTCOME, StructField("body", StringType())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = make_client(options)
        for batch in batches:
            for request in batch.to_pylist():
                answer = {"returned": 0, "total": None, "error": None, "body": None}
                try:
                    page, answer["total"] = client.search(request["project"], request["start_at"], request["max_results"], fields)
                    answer |= {"returned": len(page), "body": json.dumps(page)}
                except Exception as e:  # whatever a client raises is recorded and asked again
                    answer["error"] = f"{type(e).__name__}: {e}"
                yield _batch([request | answer | {"fetched_at": dt.datetime.now(dt.UTC)}], kinds)

    def source(requests: DataFrame) -> DataFrame:
        answers = requests.repartition("project", "start_at").mapInArrow(ask, kinds)
        return answers.withColumn("issues", F.from_json("body", PAGE)).drop("body")

    return source


def client_comments(options: dict[str, str], keys_at_once: int = 100) -> Source:
    """A source of comments by key: the client's ``comments(keys)`` gives a dict of those it knows."""
    kinds = StructType([StructField("key", StringType()), StructField("fetched_at", TimestampType()), StructField("body", StringType())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = make_client(options)
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for i in range(0, len(keys), keys_at_once):
                found = client.comments(keys[i : i + keys_at_once])
                now = dt.datetime.now(dt.UTC)
                yield _batch([{"key": k, "fetched_at": now, "body": json.dumps(v)} for k, v in found.items()], kinds)

    def source(keys: DataFrame) -> DataFrame:
        return keys.repartition("key").mapInArrow(ask, kinds).withColumn("comment", F.from_json("body", COMMENT_FIELD_SCHEMA)).drop("body")

    return source


def _batch(rows: list[dict], schema: StructType) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "timestamp": pa.timestamp("us", "UTC")}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in schema]))


def next_batch(spark: SparkSession, issues: DataFrame) -> int:
    """The number of a new fetch run: one more than the greatest in ``issues``."""
    return (issues.agg(F.max("batch")).first()[0] or 0) + 1

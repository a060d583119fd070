"""Small summaries of each fetch run that answer questions about any range of runs.

A run and project keep an exact row count, a theta sketch of reporters and a
KLL sketch of comment counts.  Sketches of several runs merge into that of
their union, so a reporter seen in each of them still counts once.  A range is
answered from the stored summaries; the issues are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .landing import read_if_exists

REPORTER_SIZE = 14  # 2 ** 14 entries: a standard error of 0.8 percent
COMMENT_SIZE = 1600  # a rank error of about 0.2 percent
SCHEMA = "batch long, project string, n_rows long, reporters binary, comments binary"


def store_summaries(issues: DataFrame, path: str) -> DataFrame:
    """All summaries at ``path``, after those of runs that had none were added; stored ones stay as they are.

    Positions landed twice count once.  Rows without fields do not count.
    """
    spark = issues.sparkSession
    stored = read_if_exists(spark, path, spark.createDataFrame([], SCHEMA).schema)
    if stored is not None:
        issues = issues.join(F.broadcast(stored.select("batch").distinct()), "batch", "left_anti")
    comments = F.coalesce(F.array_size("fields.comment.comments"), F.lit(0)).cast("long")
    rows = issues.where("fields is not null").select("batch", "project", "seq", F.col("fields.reporter.displayName").alias("reporter"), comments.alias("comments"))
    summaries = rows.dropDuplicates(["batch", "project", "seq"]).groupBy("batch", "project").agg(
        F.count("*").alias("n_rows"), F.theta_sketch_agg("reporter", REPORTER_SIZE).alias("reporters"), F.kll_sketch_agg_bigint("comments", COMMENT_SIZE).alias("comments")
    )
    summaries.write.mode("append").parquet(path)
    return spark.read.schema(SCHEMA).parquet(path)


def run_ranges(runs: DataFrame, longest: int) -> DataFrame:
    """Each range of 1 to ``longest`` consecutive ``runs`` (batch): from_batch, to_batch and every ``batch`` in it."""
    order = Window.orderBy("batch")  # one row for each run
    lengths = F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("length")
    following = F.collect_list("batch").over(order.rowsBetween(0, longest - 1)).alias("following")
    ranges = runs.select("batch", following).select("following", lengths).where(F.size("following") >= F.col("length"))
    ranges = ranges.select(F.slice("following", F.lit(1), F.col("length")).alias("batches"))
    return ranges.select(F.col("batches")[0].alias("from_batch"), F.element_at("batches", -1).alias("to_batch"), F.explode("batches").alias("batch"))


def range_estimates(summaries: DataFrame, ranges: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Rows, distinct reporters and a quantile of comments per issue, for each project and range with rows."""
    merged = summaries.join(ranges, "batch").groupBy("project", "from_batch", "to_batch").agg(
        F.sum("n_rows").alias("n_rows"), F.theta_union_agg("reporters", REPORTER_SIZE).alias("reporters"), F.kll_merge_agg_bigint("comments", COMMENT_SIZE).alias("comments")
    )
    estimate = F.theta_sketch_estimate("reporters").cast("double").alias("reporters_estimate")
    return merged.select("project", "from_batch", "to_batch", "n_rows", estimate, F.kll_sketch_get_quantile_bigint("comments", F.lit(quantile)).alias("comments_quantile"))

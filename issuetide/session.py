"""Session construction and the shared work folder.

Jobs that save tables (landing, reports, merged current issues, streaming
sinks and their checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``: on a cluster that is shared storage every executor
can reach.  Each run takes a fresh sub-folder, so a job never replaces files
it did not make in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "issuetide",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions from runtime sizes,
    and splits skewed join partitions; the session time zone is UTC so that
    timestamps print as stored.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session (or the context's checkpoint folder
    when that was set through the API).  It is never invented here: a machine
    local folder would not survive the loss of an executor on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs that save tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/issuetide/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str, name: str = "data") -> DataFrame:
    """Write ``df`` once as Parquet under a fresh shared run folder and read it back.

    Cuts the lineage of a result that several later plans reuse: it is
    computed once, survives the loss of executors, and the copy read back
    carries column statistics for the planner.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_project(df: DataFrame, column: str = "project") -> DataFrame:
    """Lay rows out for a write partitioned by ``column``.

    The rebalance hint lets AQE group each project's rows into few files while
    splitting a project that is too large for one task, so a hot project
    neither lands in a single task nor scatters into thousands of tiny files.
    """
    return df.hint("rebalance", column)

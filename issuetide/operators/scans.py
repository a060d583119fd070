"""Scan reconciliation over the request log.

A scan is one (batch, project): a fetch run paging through one project's
issues by offset.  A successful request covers offsets
``[start_at, start_at + returned)``.  The log has one row per request, so these
plans aggregate a table far smaller than the issues themselves; windows here
run over one scan's requests, never over issue rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCAN_KEYS = ["batch", "project"]


def _successes(page_log: DataFrame) -> DataFrame:
    return page_log.where(F.col("error").isNull()).select(
        "batch",
        "project",
        "start_at",
        (F.col("start_at") + F.col("returned")).alias("end_at"),
        "total",
        "fetched_at",
    )


def scan_coverage(page_log: DataFrame) -> DataFrame:
    """Per scan with a successful request: how far coverage from offset 0 reaches.

    ``covered_to`` is the largest c such that successful requests cover every
    offset in [0, c); ``max_end`` the furthest offset any request reached and
    ``end_total`` the total reported by the request that reached it (the
    latest one on a tie); ``latest_total`` the total of the latest successful
    request.
    """
    ok = _successes(page_log)
    before = (
        Window.partitionBy(*SCAN_KEYS)
        .orderBy("start_at", "end_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reach = F.coalesce(F.max("end_at").over(before), F.lit(0))
    marked = ok.withColumn("_reach", reach).withColumn("_gap", F.col("start_at") > F.col("_reach"))
    return marked.groupBy(*SCAN_KEYS).agg(
        F.coalesce(F.min(F.when(F.col("_gap"), F.col("_reach"))), F.max("end_at")).alias("covered_to"),
        F.max("end_at").alias("max_end"),
        F.max_by("total", F.struct("end_at", "fetched_at")).alias("end_total"),
        F.max_by("total", "fetched_at").alias("latest_total"),
    )


def complete_scans(page_log: DataFrame) -> DataFrame:
    """Scans covered without a gap from 0 to their end, the end equal to the reported total.

    A page shorter than asked (a server cap) does not end a scan; only the
    reported total does.
    """
    cov = scan_coverage(page_log)
    return cov.where(
        (F.col("covered_to") == F.col("max_end")) & (F.col("max_end") == F.col("end_total"))
    ).select(*SCAN_KEYS)


def latest_complete_scans(page_log: DataFrame, projects: DataFrame) -> DataFrame:
    """For each catalog project, its complete scan with the greatest batch."""
    done = complete_scans(page_log).join(projects.select("project"), "project", "left_semi")
    return done.groupBy("project").agg(F.max("batch").alias("batch"))


def scan_rows(issues: DataFrame, page_log: DataFrame, projects: DataFrame) -> DataFrame:
    """Issue rows of each catalog project's latest complete scan (copies kept)."""
    return issues.join(latest_complete_scans(page_log, projects), SCAN_KEYS, "left_semi")


def resume_points(page_log: DataFrame) -> DataFrame:
    """Per scan in the log: finished or not, and where a restarted run continues.

    ``total`` comes from the latest successful request; the scan is complete
    when coverage from 0 reaches it.  ``page_size`` is the size asked by the
    latest request of any kind.
    """
    per_scan = page_log.groupBy(*SCAN_KEYS).agg(
        F.max_by("max_results", "fetched_at").alias("page_size"),
        F.count_if(F.col("error").isNotNull()).alias("failed_requests"),
    )
    cov = scan_coverage(page_log).select(*SCAN_KEYS, "covered_to", F.col("latest_total").alias("total"))
    out = per_scan.join(cov, SCAN_KEYS, "left").withColumn(
        "covered_to", F.coalesce("covered_to", F.lit(0).cast("long"))
    )
    complete = F.col("total").isNotNull() & (F.col("covered_to") >= F.col("total"))
    return out.select(
        "batch",
        "project",
        "covered_to",
        "total",
        complete.alias("complete"),
        F.when(~complete, F.col("covered_to")).alias("next_start"),
        F.col("page_size").cast("int").alias("page_size"),
        "failed_requests",
    )


def position_table(issues: DataFrame) -> DataFrame:
    """Distinct delivered positions with their copy count and key."""
    return issues.groupBy("batch", "project", "seq").agg(
        F.count(F.lit(1)).alias("copies"), F.first("key").alias("key")
    )


def reconcile_page_log(page_log: DataFrame, issues: DataFrame) -> DataFrame:
    """Compare each scan's request log with the issue rows it landed."""
    failed = F.col("error").isNotNull()
    per_offset = page_log.groupBy(*SCAN_KEYS, "start_at").agg(
        F.count_if(failed).alias("_fails"),
        F.count_if(~failed).alias("_oks"),
        F.max_by(F.when(~failed, F.col("returned")), F.struct((~failed).alias("ok"), "fetched_at")).alias(
            "_latest_ok_returned"
        ),
        F.max(
            ~failed
            & (F.col("returned") < F.col("max_results"))
            & ((F.col("start_at") + F.col("returned")) < F.col("total"))
        ).alias("_capped"),
        F.count(F.lit(1)).alias("_requests"),
    )
    log = per_offset.groupBy(*SCAN_KEYS).agg(
        F.sum("_requests").alias("requests"),
        F.sum("_fails").alias("failed"),
        F.count_if((F.col("_fails") > 0) & (F.col("_oks") == 0)).alias("unrecovered"),
        F.coalesce(F.max("_capped"), F.lit(False)).alias("capped"),
        F.coalesce(F.sum("_latest_ok_returned"), F.lit(0)).cast("long").alias("reported"),
    )
    positions = position_table(issues)
    landed = positions.groupBy(*SCAN_KEYS).agg(
        F.sum("copies").alias("landed_rows"), F.count(F.lit(1)).alias("landed_positions")
    )
    repeated = (
        positions.groupBy(*SCAN_KEYS, "key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy(*SCAN_KEYS)
        .agg(F.count(F.lit(1)).alias("keys_repeated"))
    )
    zero = F.lit(0).cast("long")
    return (
        log.join(landed, SCAN_KEYS, "left")
        .join(repeated, SCAN_KEYS, "left")
        .select(
            "batch",
            "project",
            F.col("requests").cast("long").alias("requests"),
            F.col("failed").cast("long").alias("failed"),
            F.col("unrecovered").cast("long").alias("unrecovered"),
            "capped",
            "reported",
            F.coalesce("landed_rows", zero).cast("long").alias("landed_rows"),
            F.coalesce("landed_positions", zero).alias("landed_positions"),
            (F.coalesce("landed_rows", zero) - F.coalesce("landed_positions", zero))
            .cast("long")
            .alias("double_landed"),
            F.coalesce("keys_repeated", zero).alias("keys_repeated"),
        )
    )


def duplicate_positions(issues: DataFrame) -> DataFrame:
    """Keys one scan returned at two or more distinct positions."""
    positions = issues.select("batch", "project", "seq", "key").distinct()
    return (
        positions.groupBy("batch", "project", "key")
        .agg(F.count(F.lit(1)).alias("n_positions"), F.sort_array(F.collect_list("seq")).alias("seqs"))
        .where(F.col("n_positions") >= 2)
    )


def deleted_issues(issues: DataFrame, page_log: DataFrame) -> DataFrame:
    """Keys an earlier complete scan of a project returned but its latest complete scan did not."""
    done = complete_scans(page_log)
    latest = done.groupBy("project").agg(F.max("batch").alias("latest_batch"))
    seen = issues.select("batch", "project", "key").join(done, SCAN_KEYS, "left_semi")
    last = seen.groupBy("project", "key").agg(F.max("batch").alias("last_seen_batch"))
    return last.join(latest, "project").where("last_seen_batch < latest_batch").select(
        "project", "key", "last_seen_batch", "latest_batch"
    )


def missing_pages(page_log: DataFrame) -> DataFrame:
    """Requests that complete the stopped scans from each project's latest complete scan.

    One row per page: the scan's batch and project, ``source_batch``, and the
    request as the log records it.  Offsets that a successful request covered
    are not asked for again, also where they follow a gap.  A project without
    a complete scan has no source and gives no pages.
    """
    latest = complete_scans(page_log).groupBy("project").agg(F.max("batch").alias("source_batch"))
    ends = scan_coverage(page_log).select("project", F.col("batch").alias("source_batch"), F.col("max_end").alias("source_end"))
    stopped = resume_points(page_log).where(~F.col("complete")).select(*SCAN_KEYS, F.greatest("page_size", F.lit(1)).alias("page_size"))
    stopped = stopped.join(latest.join(ends, ["project", "source_batch"]), "project")
    covered = _successes(page_log).select(*SCAN_KEYS, "start_at", "end_at")
    # An empty page at the source's end closes the last gap.
    covered = covered.unionByName(stopped.select(*SCAN_KEYS, F.col("source_end").alias("start_at"), F.col("source_end").alias("end_at")))
    before = Window.partitionBy(*SCAN_KEYS).orderBy("start_at", "end_at").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.select(*SCAN_KEYS, F.coalesce(F.max("end_at").over(before), F.lit(0)).alias("low"), F.col("start_at").alias("high"))
    gaps = gaps.join(stopped, SCAN_KEYS).withColumn("high", F.least("high", "source_end")).where("low < high")
    pages = gaps.withColumn("start_at", F.explode(F.sequence(F.col("low"), F.col("high") - 1, F.col("page_size").cast("long"))))
    return pages.select(
        *SCAN_KEYS,
        "source_batch",
        "start_at",
        F.col("page_size").cast("int").alias("max_results"),
        F.least(F.col("page_size"), F.col("high") - F.col("start_at")).cast("int").alias("returned"),
        F.col("source_end").alias("total"),
        F.current_timestamp().alias("fetched_at"),
        F.lit(None).cast("string").alias("error"),
    )


def fetch_pages(pages: DataFrame, issues: DataFrame) -> DataFrame:
    """The issue rows of ``missing_pages``, as rows of the scans that lacked them."""
    places = pages.select(
        F.col("batch").alias("_batch"),
        F.col("fetched_at").alias("_fetched_at"),
        "project",
        F.col("source_batch").alias("batch"),
        F.explode(F.sequence(F.col("start_at"), F.col("start_at") + F.col("returned") - 1)).alias("seq"),
    )
    found = issues.join(places, ["project", "batch", "seq"]).dropDuplicates(["_batch", "project", "seq"])
    return found.withColumn("batch", F.col("_batch")).withColumn("fetched_at", F.col("_fetched_at")).select(*issues.columns)

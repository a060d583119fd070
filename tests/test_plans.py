"""Plan checks: built-in transforms stay in the JVM and scans read only what they need."""

from __future__ import annotations

from issuetide.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_runs_no_python(spark, data_root):
    text = plan_text(jobs.extract_fields(spark, f"{data_root}/sf0.001"))
    assert "Python" not in text and "ArrowEval" not in text


def test_open_by_assignee_prunes_nested_columns(spark, data_root):
    df = jobs.open_by_assignee(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    scans = [line for line in text.splitlines() if "issues.parquet" in line]
    assert scans, text
    for line in scans:
        assert "description" not in line and "comment" not in line and "summary" not in line

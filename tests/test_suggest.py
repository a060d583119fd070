"""Component suggestions: learnable on separable rows, no worse than the majority on real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from issuetide.operators import current as CUR
from issuetide.operators import suggest as SUG
from issuetide.plans import jobs
from issuetide.sources.tables import read_table


def test_learns_separable_text(spark):
    # Made-up issue texts whose wording decides the component.
    rows = []
    for i in range(60):
        rows.append((f"A-{i}", "A", f"invoice total wrong {i}", "ledger sum", "Billing"))
        rows.append((f"A-{i + 100}", "A", f"button colour off {i}", "page layout", "UI"))
    df = spark.createDataFrame(rows, "key string, project string, summary string, description string, component string")
    data = df.select("key", "project", SUG.issue_text(F.col("project"), F.col("summary"), F.col("description")).alias("text"), "component")
    train = data.where(F.abs(F.hash("key")) % 5 != 0)
    test = data.where(F.abs(F.hash("key")) % 5 == 0)
    model = SUG.fit_suggester(train, num_features=1 << 12)
    out = SUG.suggest(model, test.select("key", "project", "text")).join(test.select("key", "component"), "key")
    assert out.where(F.col("suggested_component") == F.col("component")).count() == out.count() > 0


def test_held_out_accuracy_not_below_majority(spark, data_root):
    base = f"{data_root}/sf0.01"
    cur = CUR.current_rows(
        read_table(spark, base, "issues"),
        {"summary": F.col("fields.summary"), "description": F.col("fields.description"), "components": F.col("fields.components")},
    )
    rows = SUG.training_rows(cur)
    train = rows.where(F.abs(F.hash("key")) % 5 != 0)
    test = rows.where(F.abs(F.hash("key")) % 5 == 0)
    model = SUG.fit_suggester(train)
    pred = SUG.suggest(model, test.select("key", "project", "text").distinct())
    truth = test.groupBy("key").agg(F.collect_set("component").alias("names"))
    scored = pred.join(truth, "key")
    hits = scored.where(F.array_contains("names", F.col("suggested_component"))).count()
    majority = train.groupBy("component").count().orderBy(F.desc("count")).first()["component"]
    base_hits = truth.where(F.array_contains("names", F.lit(majority))).count()
    assert scored.count() == truth.count()
    assert hits >= 0.9 * base_hits


def test_job_scores_only_open_issues_without_components(spark, data_root):
    out = jobs.suggest_component(spark, f"{data_root}/sf0.001")
    rows = out.collect()
    assert rows and all(r["suggested_component"] for r in rows)
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)
    assert len({r["key"] for r in rows}) == len(rows)

"""Component suggestions for open issues that have none, learned from issues that do.

A Spark ML pipeline: the summary and description (plus a token for the
project) are tokenised, hashed into term frequencies, weighted by IDF and fed
to a multinomial Naive Bayes model, one class per component name.  Fitting is
two distributed aggregate passes (IDF document counts, per-class term sums);
only the list of component names (small) reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array


def issue_text(project: Column, summary: Column, description: Column) -> Column:
    """Text the model reads: a project token, the summary and the description."""
    return F.concat_ws(" ", F.concat(F.lit("project_"), project), summary, description)


def training_rows(current: DataFrame) -> DataFrame:
    """One row per (issue, distinct component name) for issues whose components are set.

    ``current`` carries key, project, summary, description and components.
    """
    names = F.array_distinct(F.filter(F.transform("components", lambda e: e["name"]), lambda n: n.isNotNull()))
    return current.select(
        "key",
        "project",
        issue_text(F.col("project"), F.col("summary"), F.col("description")).alias("text"),
        F.explode(names).alias("component"),
    )


def fit_suggester(train: DataFrame, num_features: int = 1 << 15, smoothing: float = 1.0) -> PipelineModel:
    """Fit the text pipeline on rows with ``text`` and ``component``.

    The returned model needs only ``text``: the label indexer is used for
    fitting and replaced by its inverse for scoring.  The model holds a dense
    (components x ``num_features``) matrix, so its size is fixed by those two
    numbers, not by the number of issues.
    """
    indexer = StringIndexer(inputCol="component", outputCol="label", handleInvalid="skip").fit(train)
    labelled = indexer.transform(train)
    features = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern="\\W+", minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    ).fit(labelled)
    back = IndexToString(inputCol="prediction", outputCol="suggested_component", labels=indexer.labels)
    return PipelineModel(stages=[*features.stages, back])


def suggest(model: PipelineModel, issues: DataFrame) -> DataFrame:
    """Suggested component and the model's probability for it, per issue."""
    scored = model.transform(issues)
    return scored.select(
        "key",
        "project",
        "suggested_component",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )

"""Classify each issue as a bug, enhancement, documentation or question from its title."""

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_min,
    col,
    lit,
    lower,
    max_by,
    struct,
    transform,
    when,
)

from repotide.functions.fields import tokenize_title
from repotide.runtime import materialize

ISSUE_KINDS = ("bug", "enhancement", "documentation", "question")
WORD_BUCKETS = 2**16
# Most hash buckets are empty, so add-one smoothing would dominate a small training set.
SMOOTHING = 0.01


def predict_issue_kinds(
    issues: DataFrame, train_before: datetime.datetime
) -> DataFrame:
    """Return each issue's labelled ``kind`` and the kind ``predicted`` by naive Bayes on its title.

    An issue has a kind if its latest snapshot has exactly one of the ``ISSUE_KINDS`` labels. Its
    ``role`` is then ``train`` if it was first seen before ``train_before`` and ``test`` otherwise,
    so accuracy can be measured on held-out data. Issues without a kind have the role ``unknown``.
    """
    examples = materialize(_build_examples(issues, train_before), "issue-kinds")
    train_df = examples.filter(col("role") == "train")
    train_kinds = sorted(
        row.kind for row in train_df.select("kind").distinct().collect()
    )
    if train_kinds:
        predictions = _build_classifier(train_kinds).fit(train_df).transform(examples)
    else:
        predictions = examples.withColumn("predicted", lit(None).cast("string"))
    return predictions.select("repo", "number", "role", "kind", "predicted")


def _build_examples(issues: DataFrame, train_before: datetime.datetime) -> DataFrame:
    label_names = transform("labels.name", lambda name: lower(name))
    kinds = array_intersect(label_names, lit(list(ISSUE_KINDS)))
    snapshots = (
        issues.withColumn("kinds", kinds)
        .groupBy("repo", "number", "fetched_at")
        .agg(
            F.max("title").alias("title"),
            F.min(array_min("kinds")).alias("kind"),
            F.max(array_max("kinds")).alias("last_kind"),
        )
    )
    latest = snapshots.groupBy("repo", "number").agg(
        F.min("fetched_at").alias("first_seen"),
        max_by(struct("title", "kind", "last_kind"), "fetched_at").alias("newest"),
    )
    kind = when(col("newest.kind") == col("newest.last_kind"), col("newest.kind"))
    role = (
        when(kind.isNull(), "unknown")
        .when(col("first_seen") < train_before, "train")
        .otherwise("test")
    )
    words = tokenize_title("newest.title").alias("words")
    return latest.select(
        "repo", "number", role.alias("role"), kind.alias("kind"), words
    )


def _build_classifier(kinds: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexerModel.from_labels(
                kinds, "kind", "label", handleInvalid="keep"
            ),
            HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS),
            NaiveBayes(smoothing=SMOOTHING),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=kinds),
        ]
    )

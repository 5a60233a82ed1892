"""Predict which repos are about to become dormant."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from repotide.runtime import materialize

DORMANCY_DAYS = 28
DAYS_BETWEEN_CUTOFFS = 14
ACTIVITY_WINDOW_DAYS = (7, 28, 84)


def backtest_dormancy(
    commits: DataFrame, dormancy_days: int = DORMANCY_DAYS, max_training_cuts: int = 12
) -> DataFrame:
    """Predict each repo's ``risk`` of having no commits in the last ``dormancy_days`` of history.

    ``dormant`` is the observed outcome. The model is a logistic regression trained on earlier
    cutoffs whose outcomes were all known at prediction time. Training cutoffs are two weeks apart
    and each yields one labelled row per repo, so ``max_training_cuts`` bounds the training set
    size. Features at each cutoff use the full history up to that date.
    """
    lags = [
        0,
        *[dormancy_days + DAYS_BETWEEN_CUTOFFS * i for i in range(max_training_cuts)],
    ]
    examples = materialize(_build_examples(commits, dormancy_days, lags), "dormancy")
    feature_cols = [name for name in examples.columns if name.startswith("x_")]
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(examples)
    train_df = features_df.filter(col("lag") > 0).withColumn(
        "label", col("dormant").cast("double")
    )
    test_df = features_df.filter(col("lag") == 0)

    n_examples, n_dormant = train_df.agg(count("*"), count_if("dormant")).first()
    if 0 < n_dormant < n_examples:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored = test_df.withColumn("risk", lit((n_dormant + 1) / (n_examples + 2)))
    return scored.select(
        "repo", "idle_days", "dormant", F.round("risk", 6).alias("risk")
    )


def _build_examples(
    commits: DataFrame, dormancy_days: int, lags: list[int]
) -> DataFrame:
    """Build one row per cutoff and repo with prior activity. ``age`` is days before the cutoff."""
    age = col("age")
    past_age = when(age >= 0, age)
    window_features = [
        log1p(count_if(age.between(0, window_days - 1))).alias(
            f"x_active_{window_days}"
        )
        for window_days in ACTIVITY_WINDOW_DAYS
    ]
    return (
        commits.filter(col("commits") > 0)
        .withColumn("last_date", commits.agg(F.max("date")).scalar())
        .withColumn("lag", explode(lit(lags)))
        .withColumn("age", datediff("last_date", "date") - dormancy_days - col("lag"))
        .groupBy("repo", "lag")
        .agg(
            F.min(past_age).alias("idle_days"),
            (count_if(age.between(-dormancy_days, -1)) == 0).alias("dormant"),
            log1p(F.min(past_age)).alias("x_idle"),
            log1p(F.max(past_age)).alias("x_lifetime"),
            log1p(count(past_age)).alias("x_active"),
            *window_features,
        )
        .dropna(subset="idle_days")
    )

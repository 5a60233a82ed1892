"""Forecast each repo's daily views one week ahead with a single global regression model."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    date_add,
    datediff,
    explode,
    expm1,
    first,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    struct,
    when,
)

from repotide.functions.numbers import zero_if_null, total
from repotide.runtime import materialize

DAYS_PER_WEEK = 7
# Trailing window sizes, in days, for the level features (a repo's mean log views).
LEVEL_WINDOW_DAYS = (3, 7, 28, 84)
RIDGE_PENALTY = 1e-3
_MAX_COUNT = 2.0**63


def backtest_forecast(views: DataFrame) -> DataFrame:
    """Hold out the last week of the history and forecast it from the preceding days.

    Returns each ``forecast`` with the ``actual`` views and a seasonal naive ``baseline`` (the
    same day one week earlier). The model is trained on the same task for all earlier weeks. It
    predicts ``ln(1 + views)``, treating missing, null and negative counts as 0.
    """
    examples = materialize(_build_features(views), "forecast")
    feature_cols = [name for name in examples.columns if name.startswith("x_")]
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(examples)
    train_df = assembled_df.filter(col("week") < 0).withColumn("label", log1p("actual"))
    holdout_df = assembled_df.filter(col("week") == 0)
    if train_df.isEmpty():
        predictions = holdout_df.withColumn(
            "prediction", col(f"x_level_{DAYS_PER_WEEK}")
        )
    else:
        model = LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY, weightCol="n_weeks"
        ).fit(train_df)
        predictions = model.transform(holdout_df)
    clipped = least(greatest(expm1("prediction"), lit(0.0)), lit(_MAX_COUNT))
    forecast = F.round(clipped, 6)
    return predictions.select(
        "repo", "date", "actual", "baseline", forecast.alias("forecast")
    )


def _build_features(views: DataFrame) -> DataFrame:
    """Build one row per repo and day after its first week, with features from prior weeks only."""
    max_window_days = max(LEVEL_WINDOW_DAYS)
    week_window = Window.partitionBy("repo").orderBy("week")
    history_days = col("week") * DAYS_PER_WEEK - F.min("first_day").over(week_window)

    def mean_log_views(span: int, day_indices: range) -> Column:
        trailing_window = week_window.rangeBetween(-max(span // DAYS_PER_WEEK, 1), -1)
        log_sum = F.sum(sum(log1p(col("hits")[n]) for n in day_indices)).over(
            trailing_window
        )
        return zero_if_null(log_sum) / greatest(least(lit(span), history_days), lit(1))

    levels = {
        f"x_level_{span}": mean_log_views(span, range(DAYS_PER_WEEK)[-span:])
        for span in LEVEL_WINDOW_DAYS
    }
    prev_week_views = first("hits").over(week_window.rangeBetween(-1, -1))
    day_structs = [
        struct(
            lit(n).alias("day"),
            zero_if_null(col("hits")[n]).alias("actual"),
            zero_if_null(prev_week_views[n]).alias("baseline"),
            mean_log_views(max_window_days, range(n, n + 1)).alias("x_weekday"),
        )
        for n in range(DAYS_PER_WEEK)
    ]
    day = col("day")
    seasonal_features = {
        f"x_level_on_{n}": when(day == n, col(f"x_level_{max_window_days}")).otherwise(
            0.0
        )
        for n in range(1, DAYS_PER_WEEK)
    }
    date = date_add("last_date", (col("week") - 1) * DAYS_PER_WEEK + day + 1)
    return (
        _aggregate_weekly(views)
        .withColumns(
            {**levels, "days": array(*day_structs), "days_known": history_days}
        )
        .filter("days_known > 0")
        .select("repo", "last_date", "week", "n_weeks", *levels, inline("days"))
        .withColumns({"date": date, **seasonal_features})
        .drop("last_date", "day")
    )


def _aggregate_weekly(views: DataFrame) -> DataFrame:
    """Aggregate views into seven daily ``hits`` per repo and week, up to the last week (week 0).

    Missing weeks are filled with null hits. Once a gap exceeds the longest feature window its weeks
    are identical, so they are collapsed into one row weighted by ``n_weeks``.
    """
    day = datediff("date", "last_date") + DAYS_PER_WEEK - 1
    view_count = greatest("views", lit(0))
    daily_views = [
        total(when(pmod(day, DAYS_PER_WEEK) == n, view_count))
        for n in range(DAYS_PER_WEEK)
    ]
    week = col("week")
    next_week = col("following")
    offset = col("step")
    max_fill_weeks = max(LEVEL_WINDOW_DAYS) // DAYS_PER_WEEK + 1
    gap_weeks = greatest(zero_if_null(next_week) - week - 1, lit(0))
    offsets = sequence(lit(0), least(gap_weeks, lit(max_fill_weeks)))
    offsets = when(next_week.isNull(), array_union(offsets, array(-week))).otherwise(
        offsets
    )
    gap_fill_cols = {
        "week": week + offset,
        "hits": when(offset == 0, col("hits")),
        "n_weeks": when(
            offset == max_fill_weeks, gap_weeks - max_fill_weeks + 1
        ).otherwise(1),
    }
    return (
        views.withColumn("last_date", views.agg(F.max("date")).scalar())
        .groupBy(
            "repo", "last_date", floor(day / DAYS_PER_WEEK).cast("int").alias("week")
        )
        .agg(F.min(day).alias("first_day"), array(*daily_views).alias("hits"))
        .withColumn(
            "following", lead("week").over(Window.partitionBy("repo").orderBy("week"))
        )
        .withColumn("step", explode(offsets))
        .withColumns(gap_fill_cols)
    )

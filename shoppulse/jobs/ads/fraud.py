"""Predict from a user's first ten clicks on an ad whether they will exceed the daily limit."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    size,
    sort_array,
    when,
)

from shoppulse.functions.time import epoch_days_to_date
from shoppulse.jobs.ads.limit import (
    DAILY_CLICK_KEYS,
    DAILY_LIMIT,
    get_first_clicks,
    read_valid_clicks,
    warning_click_no,
)
from shoppulse.locations import Location, resolve_output_folder
from shoppulse.plans.lineage import materialize
from shoppulse.sinks.outputs import JobOutput

EARLY_CLICKS = 10
# Timing features of the early clicks, in seconds: the total span and the median and maximum inter-click gap.
PACE_FEATURES = {
    "span": f"times[{EARLY_CLICKS - 1}] - times[0]",
    "median_pause": f"pauses[{EARLY_CLICKS // 2 - 1}]",
    "longest_pause": f"pauses[{EARLY_CLICKS - 2}]",
}
# Features are binned on a log scale, so any number of examples aggregates to few distinct training rows.
BINS_PER_DOUBLING = 4


def build_click_examples(clicks: DataFrame, limit: int) -> DataFrame:
    """Build binned timing features and a ``broke_limit`` label per user, ad and day with at least ten clicks."""
    warn_threshold = warning_click_no(limit)
    early_times = sort_array(
        collect_list(when(col("click_no") <= EARLY_CLICKS, col("ts_s")))
    )
    grouped = get_first_clicks(clicks, max(warn_threshold, EARLY_CLICKS)).groupBy(
        *DAILY_CLICK_KEYS
    )
    examples = grouped.agg(
        early_times.alias("times"),
        (F.max("click_no") >= warn_threshold).alias("broke_limit"),
    )
    gaps = expr(
        f"array_sort(transform(slice(times, 2, {EARLY_CLICKS - 1}), (t, i) -> t - times[i]))"
    )
    bins = [
        f"floor(log2({seconds} + 1) * {BINS_PER_DOUBLING}) AS {name}"
        for name, seconds in PACE_FEATURES.items()
    ]
    examples = examples.filter(size("times") == EARLY_CLICKS).withColumn("pauses", gaps)
    return examples.selectExpr(*DAILY_CLICK_KEYS, *bins, "broke_limit")


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(array(*PACE_FEATURES)))


def train_fraud_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression weighted by the example count for each combination of feature bins and label.

    A day has fewer than 2^17 seconds, which bounds the aggregate to about 100,000 rows. Sorting them in
    a single partition makes training bit-for-bit reproducible. A pseudocount of 0.5 is added per class,
    so a model can be fitted even with no history or no positive examples.
    """
    counts = examples.groupBy(
        *PACE_FEATURES, col("broke_limit").cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    prior = examples.sparkSession.range(2, numPartitions=1)
    prior = prior.selectExpr(
        *(f"0L AS {name}" for name in PACE_FEATURES),
        "CAST(id AS DOUBLE) AS label",
        "0.5D AS weight",
    )
    training_data = (
        counts.unionByName(prior).repartition(1).sortWithinPartitions(*counts.columns)
    )
    return LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        _with_features(training_data)
    )


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Predict each example's probability of exceeding the limit."""
    scored = model.transform(_with_features(examples))
    return scored.select(
        "user_id",
        "ad_id",
        epoch_days_to_date("day_no"),
        vector_to_array(col("probability"))[1].alias("score"),
    )


def _save_model(model: LogisticRegressionModel, models_dir: Location) -> None:
    versions = [int(name) for name in models_dir.names() if name.isdigit()]
    staging_dir = models_dir.draft()
    model.save(staging_dir.path)
    staging_dir.rename_to(models_dir / str(max(versions, default=-1) + 1))


def click_fraud_early_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limit: int = DAILY_LIMIT,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the latest day's examples with a model trained on earlier days and saved under ``models/<n>``.

    If ``model_dir`` points to a saved model, use it to score all input examples instead.
    """
    out = JobOutput(spark, out_dir)
    examples = build_click_examples(read_valid_clicks(spark, data_dir, out), limit)
    if model_dir is not None:
        return out.publish(
            "scores", score(LogisticRegressionModel.load(model_dir), examples)
        )

    examples = materialize(examples)
    day_no = col("day_no")
    last_day_no = examples.agg(F.max(day_no)).first()[0]
    model = train_fraud_model(examples.filter(day_no < last_day_no))
    _save_model(model, resolve_output_folder(spark, out_dir) / "models")
    return out.publish("scores", score(model, examples.filter(day_no == last_day_no)))

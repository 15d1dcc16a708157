"""Train a classifier on manual reviews to predict if a group's SIMs were on separate vessels."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    log10,
    signum,
    trunc,
    try_divide,
    when,
)

from consort.functions.text import extract_first_number
from consort.functions.times import midnight, utc_month
from consort.models.handovers import handovers
from consort.operators import quantiles
from consort.operators.fixes import fixes_in_order
from consort.operators.lookups import Lookup
from consort.operators.periods import report_months
from consort.plans.edition import Edition
from consort.settings import ReportSettings, month_start
from consort.sources.readers import Sources, read_source
from consort.sources.schemas import SIM, SIM_NAME, TIME
from consort.sources.scratch import checkpointed, new_scratch_path

GROUP_MONTH_KEYS = ["group_id", "month"]
TEST_MONTHS = 2


def separate_vessel_classifier(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    target: str | None = None,
) -> DataFrame:
    """Predict the probability that a group's SIMs were on separate vessels, per group and month.

    The model is trained on reviews from all but the last two months, which are held out for
    evaluation. The ``model`` and its ``quality`` metrics are written to ``target``, a new directory.
    """
    settings = settings or ReportSettings()
    target = target or new_scratch_path(spark, "vessel-classifier")
    labels = review_labels(read_source(spark, sources, "group_reviews"))
    features = checkpointed(monthly_features(Edition(spark, sources, settings)))
    is_train = col("month") < month_start(settings.run_month, -TEST_MONTHS)
    train(features.join(labels.where(is_train), GROUP_MONTH_KEYS)).save(
        f"{target}/model"
    )

    split = (
        when(isnull("label"), "unlabelled").when(is_train, "train").otherwise("test")
    )
    scores = (
        LogisticRegressionModel.load(f"{target}/model")
        .transform(features)
        .join(labels, GROUP_MONTH_KEYS, "left")
        .withColumns(
            {"split_name": split, "score": vector_to_array(col("probability"))[1]}
        )
        .select(*GROUP_MONTH_KEYS, "label", "split_name", "score")
    )
    quality(scores).write.parquet(f"{target}/quality")
    return scores


def review_labels(reviews: DataFrame) -> DataFrame:
    """Return a binary ``label`` for each group and month whose conclusive verdicts all agree."""
    verdict = col("verdict")
    label = (
        when(verdict == "separate_vessels", 1)
        .when(verdict == "same_vessel", 0)
        .cast("long")
    )
    return (
        reviews.groupBy("group_id", trunc("review_month", "month").alias("month"))
        .agg(when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .dropna()
    )


def monthly_features(edition: Edition) -> DataFrame:
    """Build a ``features`` vector per group and report month from the pings up to that month.

    Each feature is positive for separate vessels, negative for the same vessel, and zero if
    unknown. The vector holds the current month's value, the latest non-null value and the running
    mean, so a month in which one SIM sent no pings is scored on the group's history. Every SIM in
    the group's snapshot contributes, even one that the report excludes because of a malformed id.
    """
    sim = extract_first_number(SIM_NAME).try_cast("long").alias(SIM)
    groups = checkpointed(edition.member_rows.select("group_id").distinct())
    members = (
        edition.snapshot.select("group_id", sim)
        .dropna()
        .distinct()
        .join(groups, "group_id")
    )
    pings = edition.loaded_positions.where(
        col(TIME) < midnight(edition.settings.run_month)
    )
    metrics = {
        "impossible": avg(col("impossible").cast("double")) - 0.5,
        "mostly_impossible": signum(avg(col("impossible").cast("double")) - 0.5),
        "distance": avg(log10((col("miles") + 1) / (edition.settings.far_miles + 1))),
    }
    monthly_df = (
        handovers(fixes_in_order(Lookup(members).join_to(pings), ["group_id"]))
        .groupBy("group_id", utc_month(TIME).alias("month"))
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    month = explode(report_months(edition.settings)).alias("month")
    spine = groups.select("group_id", month, lit(True).alias("wanted"))

    window = Window.partitionBy("group_id").orderBy("month")
    history = {
        f"latest_{name}": last(name, ignorenulls=True).over(window) for name in metrics
    }
    history |= {f"mean_{name}": avg(name).over(window) for name in metrics}
    feature_cols = [*metrics, *history]
    df = (
        spine.join(monthly_df, GROUP_MONTH_KEYS, "full")
        .withColumns(history)
        .where("wanted")
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return assembler.transform(df.fillna(0.0, feature_cols)).select(
        *GROUP_MONTH_KEYS, "features"
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to rows with ``features`` and a ``label``.

    Laplace smoothing adds one all-zero example per label, which keeps the fit well defined when
    there are no reviews yet or they all have the same label.
    """
    num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), num_features)).alias("features"),
        col("id").alias("label"),
    )
    estimator = LogisticRegression(regParam=0.05, tol=1e-4)
    return estimator.fit(
        checkpointed(examples.select(prior.columns).unionByName(prior))
    )


def quality(scores: DataFrame) -> DataFrame:
    """Compute labelled row counts, ROC AUC and Brier score for each split.

    AUC is computed exactly from the rank-sum statistic and is null unless both labels occur.
    """
    labelled = scores.where(isnotnull("label"))
    ranked = quantiles.cumulative_counts(
        labelled, ["split_name"], "score", F.sum("label").alias("ones")
    )
    count = col("count")
    positive_count = col("ones")
    score = col("score")
    positives = F.sum(positive_count).cast("double")
    negatives = F.sum(count - positive_count)
    rank_sum = F.sum(positive_count * (col("at_most") - (count - 1) / 2))
    u_statistic = rank_sum - positives * (positives + 1) / 2
    squared_error = F.sum(
        positive_count * (1 - score) ** 2 + (count - positive_count) * score**2
    )
    return ranked.groupBy("split_name").agg(
        F.sum(count).alias("examples"),
        F.sum(positive_count).alias("positives"),
        try_divide(u_statistic, positives * negatives).alias("roc_area"),
        (squared_error / F.sum(count)).alias("brier_score"),
    )

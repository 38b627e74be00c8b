"""Predict which stock positions a manager will have fully exited by its next report."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.filings import add_quarters, safe_divide
from stakebook.operators.joins import skew_join
from stakebook.plans.holdings.amendments import REPORT_KEY
from stakebook.plans.holdings.positions import stock_positions
from stakebook.session import checkpoint
from stakebook.sources.dataset import open_filings


def _with_history(positions: DataFrame) -> DataFrame:
    """Add each position's holding history and the ``exited`` label, the only column that uses future data."""
    position_window = Window.partitionBy("cik", "cusip").orderBy("period")
    held_previous_quarter = F.lag("period").over(position_window) == add_quarters(
        "period", -1
    )
    held_next_quarter = (
        F.lead("period").over(position_window).eqNullSafe(add_quarters("period", 1))
    )
    return positions.select(
        *REPORT_KEY,
        "cusip",
        F.greatest(F.col("value_usd").cast("double"), F.lit(0.0)).alias("value"),
        F.row_number().over(position_window).alias("quarters_held"),
        F.when(
            held_previous_quarter,
            F.signum(F.col("shares") - F.lag("shares").over(position_window)),
        ).alias("trend"),
        F.when(F.col("reported_after"), ~held_next_quarter).alias("exited"),
    )


def _build_examples(history: DataFrame) -> DataFrame:
    """Build ``features`` for the labelled positions, using only the current and earlier quarters to avoid leakage.

    Features are discretised into coarse bins, so the examples aggregate into a training table of bounded size.
    """
    prior_quarters_window = (
        Window.partitionBy("cik")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    portfolio_stats = (
        history.groupBy(*REPORT_KEY)
        .agg(
            F.avg("value").alias("mean_value"),
            F.count_if("exited").alias("exits"),
            F.count_if(~F.col("exited")).alias("stays"),
        )
        .withColumns(
            {
                outcome: F.zeroifnull(F.sum(outcome).over(prior_quarters_window))
                for outcome in ["exits", "stays"]
            }
        )
    )

    def clip_and_bin(value: Column, bin_width: float) -> Column:
        return (
            F.rint(F.greatest(F.least(value, F.lit(5.0)), F.lit(-5.0)) / bin_width)
            * bin_width
        )

    features = F.array(
        clip_and_bin(
            F.log(F.coalesce(safe_divide("value", "mean_value"), F.lit(1.0)) + 0.01),
            0.5,
        ),
        clip_and_bin(F.log((F.col("exits") + 2) / (F.col("stays") + 14)), 0.2),
        clip_and_bin(F.log("quarters_held"), 0.5),
        F.isnull("trend").cast("double"),
        F.col("trend").eqNullSafe(-1).cast("double"),
        F.col("trend").eqNullSafe(1).cast("double"),
    )
    labelled_positions = skew_join(
        history.where("exited IS NOT NULL"), portfolio_stats, REPORT_KEY
    )
    return labelled_positions.select(
        *REPORT_KEY, "cusip", "exited", features.alias("features")
    )


def _fit_exit_model(training_examples: DataFrame) -> Column:
    """Fit a logistic regression on the count-weighted feature bins and return the exit probability as an expression."""
    bin_counts = checkpoint(
        training_examples.groupBy(
            "features", F.col("exited").cast("double").alias("label")
        ).count()
    )
    num_classes, exit_rate = bin_counts.agg(
        F.count_distinct("label"), F.avg("label")
    ).first()
    if num_classes < 2:
        return F.lit(0.5 if exit_rate is None else exit_rate)
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=25, tol=1e-4
    )
    model = estimator.fit(
        bin_counts.withColumn("features", array_to_vector("features"))
    )
    score = sum(
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return F.round(1 / (1 + F.exp(-(score + model.intercept))), 8)


def predict_position_exits(
    spark: SparkSession, folder: str, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the predicted exit probability and actual outcome for each stock position from ``train_before`` onwards.

    The model is trained on the earlier quarters, using a position's relative size, age and latest change in shares,
    and its manager's historical exit rate. Positions whose manager didn't report again are excluded.
    """
    examples = _build_examples(
        checkpoint(_with_history(stock_positions(open_filings(spark, folder))))
    )
    is_training = F.col("period") < F.lit(train_before)
    probability = _fit_exit_model(examples.where(is_training))
    return (
        examples.where(~is_training)
        .withColumn("exit_probability", probability)
        .drop("features")
    )

"""Predict each customer's probability of a repeat purchase.

Training and scoring use the same point-in-time features. The model is trained on customer snapshots at earlier
cutoffs, for which the outcome is already known.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    sequence,
    when,
)

from cupel.functions.dates import date_literal
from cupel.sources.scratch import materialize

# Two six-month periods cover a full year, so seasonality doesn't bias the probabilities.
TRAINING_PERIODS = 2
_RECENT_DAYS = (91, 182, 365)


def predict_repeat_purchases(
    sales: DataFrame,
    cutoff: date,
    months: int,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Return the outcome and probability of a reorder within `months`, per customer with orders before `cutoff`.

    The training set holds snapshots of all customers taken 1 to `training_periods` periods of `months` before the
    cutoff. Features for both training and scoring use the customer's full history up to the snapshot.
    """
    snapshots = materialize(
        _build_customer_snapshots(sales, cutoff, months, training_periods)
    ).withColumn("features", _features())
    train_df = snapshots.filter(col("periods_back") > 0).withColumn(
        "label", col("ordered_again").cast("double")
    )
    scoring_df = snapshots.filter(col("periods_back") == 0)

    num_examples, num_positives = train_df.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if 0 < num_positives < num_examples:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, tol=0.001
        )
        predictions = (
            estimator.setPredictionCol("probability")
            .fit(train_df)
            .transform(scoring_df)
        )
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        predictions = scoring_df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    return predictions.select("customer_id", "ordered_again", "probability")


def _build_customer_snapshots(
    sales: DataFrame, cutoff: date, months: int, periods: int
) -> DataFrame:
    """Aggregate each customer's history as of the cutoff and each earlier period, labeled by the next period's outcome."""
    order_dates = (
        sales.select(col("sls_cust_id").alias("customer_id"), "sls_order_dt")
        .dropna()
        .distinct()
    )
    order_dates = order_dates.withColumn(
        "periods_back", explode(sequence(lit(0), lit(periods)))
    )
    period_start = add_months(date_literal(cutoff), -months * col("periods_back"))
    period_end = add_months(date_literal(cutoff), months * (1 - col("periods_back")))
    age_days = datediff(period_start, "sls_order_dt")
    return (
        order_dates.filter(col("sls_order_dt") < period_end)
        .groupBy("customer_id", "periods_back")
        .agg(
            bool_or(age_days <= 0).alias("ordered_again"),
            count_if(age_days > 0).alias("order_days"),
            F.min(when(age_days > 0, age_days)).alias("since_last"),
            F.max(age_days).alias("since_first"),
            *(
                count_if(age_days.between(1, lookback)).alias(
                    f"order_days_in_{lookback}"
                )
                for lookback in _RECENT_DAYS
            ),
        )
        .filter(col("order_days") > 0)
    )


def _features() -> Column:
    """Build the feature vector, log-transformed so that outliers from mistyped years don't dominate."""
    since_last = col("since_last")
    since_first = col("since_first")
    # Expected number of orders since the last one, at the customer's historical order rate.
    expected_orders = (
        since_last * col("order_days") / (since_first - since_last + _RECENT_DAYS[0])
    )
    count_cols = [
        "order_days",
        *(f"order_days_in_{lookback}" for lookback in _RECENT_DAYS),
    ]
    return array_to_vector(
        array(
            *map(
                log1p,
                [
                    since_last / 365,
                    since_last,
                    since_first,
                    expected_orders,
                    *count_cols,
                ],
            )
        )
    )

"""Job entry points that run the models against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions.dates import date_literal
from cupel.models.categories import predict_categories
from cupel.models.demand import forecast_units, aggregate_monthly_units
from cupel.models.recommendations import MIN_CONFIDENCE, MIN_SHARED_ORDERS, recommend
from cupel.models.repeat_purchase import TRAINING_PERIODS, predict_repeat_purchases
from cupel.models.segments import segment_customers
from cupel.plans.gold import PRODUCT_DIMENSION, read_star
from cupel.plans.silver import read_silver
from cupel.reports.customers import compute_rfm_metrics
from cupel.schemas import CUSTOMERS, SALES
from cupel.sources.inputs import SNAPSHOT_DAY

# The default cutoff is six months before the snapshot, so predictions can be backtested against actuals.
BACKTEST_CUTOFF = date(2024, 7, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY, segments: int = 5
) -> DataFrame:
    """Return recency, frequency and monetary (RFM) metrics and a segment for each customer with purchases."""
    silver = read_silver(spark, data_dir)
    return segment_customers(
        compute_rfm_metrics(silver[SALES], silver[CUSTOMERS], today), segments
    )


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current product's category from its name, line and cost, to fill gaps in the lookup table."""
    return predict_categories(read_star(spark, data_dir).keyed(PRODUCT_DIMENSION))


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF, months: int = 6
) -> DataFrame:
    """Return forecast and actual monthly units per category, starting with the month of `cutoff`."""
    return forecast_units(
        aggregate_monthly_units(read_star(spark, data_dir)), cutoff, months
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    months: int = 6,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Predict each customer's probability of ordering again within `months` of `cutoff`, to identify churn risk."""
    return predict_repeat_purchases(
        read_silver(spark, data_dir)[SALES], cutoff, months, training_periods
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    places: int = 5,
    least_orders: int = MIN_SHARED_ORDERS,
    least_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return ranked recommendations of unpurchased products for each customer, based on orders before `cutoff`."""
    sales = read_silver(spark, data_dir)[SALES]
    return recommend(
        sales.filter(col("sls_order_dt") < date_literal(cutoff)),
        places,
        least_orders,
        least_confidence,
    )

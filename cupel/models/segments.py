"""Segment customers by purchasing behavior."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, log1p, stddev_pop, struct

log = logging.getLogger(__name__)

RFM_MEASURES = ("recency_days", "orders", "sales_amount")

# K-means has converged once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 100


def segment_customers(rfm_df: DataFrame, num_segments: int) -> DataFrame:
    """Add a `segment` from 1 to `num_segments` using k-means on recency, frequency and monetary value.

    The metrics span orders of magnitude, so they are log-transformed and standardized first.
    """
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(1))
    log_metrics = [log1p(greatest(name, lit(0))) for name in RFM_MEASURES]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*_standardize(rfm_df, log_metrics)))
    )
    model = KMeans(
        k=num_segments, seed=1, tol=_CONVERGENCE_TOLERANCE, maxIter=_MAX_ITERATIONS
    ).fit(features_df)
    if model.summary.numIter == _MAX_ITERATIONS:
        log.warning("the segments had not settled after %d iterations", _MAX_ITERATIONS)
    return model.transform(features_df).select(
        *rfm_df.columns, (col("prediction") + 1).alias("segment")
    )


def _standardize(df: DataFrame, columns: list[Column]) -> list[Column]:
    """Scale each column to zero mean and unit variance over `df`. Constant columns become 0."""
    stats = df.agg(
        *(struct(F.mean(column), stddev_pop(column)) for column in columns)
    ).first()
    return [
        (column - mean) / stddev if stddev else lit(0.0)
        for column, (mean, stddev) in zip(columns, stats, strict=True)
    ]

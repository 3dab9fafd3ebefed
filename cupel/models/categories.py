"""Predict categories for products whose category code is missing from the ERP lookup table."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    isnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    trim,
    when,
)

TRAIN, TEST, UNKNOWN = "train", "test", "unknown"

# Hold out one in this many categorized products as a test set for measuring accuracy.
_TEST_SPLIT_MODULUS = 5
# Feature hashing avoids capping the vocabulary. Most hash buckets stay empty, so smoothing is kept low.
_NUM_FEATURES = 1 << 15
_SMOOTHING = 0.05


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product dimension row with its dataset split (`role`) and its naive Bayes category prediction."""
    split = (
        when(isnull("category"), UNKNOWN)
        .when(col("product_key") % _TEST_SPLIT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )
    output_cols = ("product_key", "product_name", "category", "role")
    df = products.withColumns(
        {"category": trim("category"), "role": split, "clues": _feature_tokens()}
    )
    df = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(df)
    train_df = df.filter(col("role") == TRAIN)
    if train_df.isEmpty():
        return df.select(
            *output_cols, lit(None).cast("string").alias("predicted_category")
        )

    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    model = NaiveBayes(smoothing=_SMOOTHING).fit(indexer.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(df)).select(
        *output_cols, "predicted_category"
    )


def _feature_tokens() -> Column:
    """Build the model's input tokens: the words of the product name, the product line and a log2 cost bucket."""
    name_tokens = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"(\p{L}+)")
    )
    cost_bucket = floor(log2(F.abs(col("cost").cast("bigint")) + 1))
    attribute_tokens = array(
        concat_ws("=", lit("line"), "product_line"),
        concat_ws("=", lit("cost"), cost_bucket),
    )
    return concat(name_tokens, attribute_tokens)

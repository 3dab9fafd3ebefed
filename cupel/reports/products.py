"""Product sales and margin reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    row_number,
    struct,
    when,
    year,
)

from cupel.functions.numbers import safe_ratio, sum_or_zero
from cupel.functions.text import normalize_key
from cupel.operators.joins import as_of_join, lookup_join
from cupel.operators.ordering import add_running_total
from cupel.plans.gold import StarSchema, weighted_sum
from cupel.sources.scratch import materialize

# ABC cutoffs: a product gets the first class whose percentage exceeds the sales share of all higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# Wide enough to multiply a 64-bit sum by a percentage without overflow or rounding.
_EXACT_DECIMAL_TYPE = "decimal(20, 0)"


def rank_top_products(star: StarSchema, top_n: int) -> DataFrame:
    """Return the `top_n` products by sales per year and category, with their share of category sales."""
    products, customers = star.links(
        "product_key", "product_number", "product_name", "category"
    )
    yearly_sales = (
        customers.attach(star.lines().dropna(subset="order_date"))
        .groupBy("sold_product", year("order_date").alias("order_year"))
        .agg(weighted_sum("sales_amount").alias("sales_amount"), lit(1).alias("copies"))
    )
    product_sales = products.attach(materialize(yearly_sales)).dropna(
        subset="product_key"
    )
    product_sales = product_sales.withColumn(
        "contest", struct("order_year", "category")
    )
    # Filtering on the rank immediately lets each task keep only its top N rows per group before the shuffle.
    rank_window = Window.partitionBy("contest").orderBy(
        desc("sales_amount"), "product_key"
    )
    top_products = product_sales.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top_n)
    category_totals = product_sales.groupBy("contest").agg(
        F.sum("sales_amount").alias("category_sales")
    )
    return top_products.join(category_totals, "contest").select(
        "order_year",
        "category",
        "position",
        "product_key",
        "product_number",
        "product_name",
        "sales_amount",
        safe_ratio(col("sales_amount"), col("category_sales")).alias("share"),
    )


def summarize_products(star: StarSchema) -> DataFrame:
    """Summarize customers, sales, units, margin at current cost and ABC class for every current product."""
    products, customers = star.links(
        "product_key", "product_number", "category", "cost", "customer_id"
    )
    amount = col("sales_amount")
    quantity = col("quantity")
    # Margin is linear in cost, so lines can be pre-aggregated before joining the dimensions.
    measures = {
        "sales_amount": amount,
        "quantity": quantity,
        "costed_sales": when(quantity.isNotNull(), amount),
        "costed_units": when(amount.isNotNull(), quantity),
    }
    lines = star.lines()
    purchases = lines.groupBy("sold_product", "buyer", "copies").agg(
        *(sum_or_zero(measure).alias(name) for name, measure in measures.items())
    )
    product_sales = (
        customers.attach(purchases, keys_like=lines)
        .groupBy("sold_product")
        .agg(
            weighted_sum(when(col("customer_id").isNotNull(), 1)).alias("customers"),
            *(weighted_sum(name).alias(name) for name in measures),
        )
    )
    summary = (
        lookup_join(products.entries, materialize(product_sales), "sold_product")
        .withColumn("margin", col("costed_sales") - col("costed_units") * col("cost"))
        .select(
            "product_key",
            "product_number",
            "category",
            "customers",
            "sales_amount",
            "quantity",
            "margin",
        )
        .fillna(0)
    )
    ranked = add_running_total(
        summary, [], [-amount, "product_key"], greatest(amount, lit(0))
    )
    preceding_sales_x100 = (col("running") - amount).cast(_EXACT_DECIMAL_TYPE) * 100
    total_sales = col("total").cast(_EXACT_DECIMAL_TYPE)
    abc_class = (
        when(amount <= 0, "C")
        .when(preceding_sales_x100 < total_sales * CLASS_A_PERCENT, "A")
        .when(preceding_sales_x100 < total_sales * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(*summary.columns, abc_class.alias("abc_class"))


def compute_historical_margins(
    sales: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Return each cleaned sales line with its margin and the ID and cost of the product version valid on its order date."""
    valid_from = col("prd_start_dt")
    valid_to = col("prd_end_dt")
    # Versions are contiguous. After dropping those superseded on their start date, the valid version is therefore
    # the most recently started one, even when two histories share a product number.
    cost_history = (
        product_versions.filter(valid_to.isNull() | (valid_to >= valid_from))
        .groupBy(normalize_key("prd_key").alias("product"), valid_from)
        .agg(
            F.max(struct("prd_id", col("prd_cost").alias("unit_cost"))).alias("version")
        )
        .select("product", valid_from, "version.*")
    )
    sales_columns = (
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_sales",
        "sls_quantity",
    )
    lines = sales.select(*sales_columns, normalize_key("sls_prd_key").alias("product"))
    lines_with_cost = as_of_join(
        lines, cost_history, "product", "sls_order_dt", "prd_start_dt"
    )
    margin = col("sls_sales") - col("sls_quantity").cast("bigint") * col("unit_cost")
    return lines_with_cost.select(
        *sales_columns, "prd_id", "unit_cost", margin.alias("margin")
    )

"""The gold star schema: customer and product dimensions, and the sales fact that references them.

No source key is guaranteed to be unique. A duplicate ERP id or category id fans out dimension rows, which in turn
fan out fact rows. The model preserves these duplicates, and `cupel.quality.relationships` identifies the causes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from cupel.functions.numbers import sum_or_zero
from cupel.functions.text import normalize_key, coalesce_known
from cupel.operators.joins import lookup_join, lookup_join_all
from cupel.operators.ordering import add_row_number
from cupel.operators.skew import HotKeyDetector
from cupel.plans.silver import filter_current_products, read_silver
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    WIDE_ATTRIBUTES,
)
from cupel.session import run_concurrently
from cupel.sources.inputs import Layer
from cupel.sources.scratch import materialize

# Gold columns in output order, each mapped to its silver source column.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": "cst_gndr",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
MEASURE_COLUMNS = {
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}
FACT = "fact_sales"
FACT_COLUMNS = ("order_number", "product_key", "customer_key", *MEASURE_COLUMNS)


def build_customer_rows(silver: Layer) -> DataFrame:
    """Build the customer dimension without its surrogate key: CRM master data with ERP attributes and fallback gender."""
    customers = silver[CUSTOMERS].withColumn("number", normalize_key("cst_key"))
    demographics = silver[DEMOGRAPHICS].select(
        normalize_key("cid").alias("number"), "bdate", "gen"
    )
    locations = silver[LOCATIONS].select(normalize_key("cid").alias("number"), "cntry")
    enriched = lookup_join_all(customers, [demographics, locations], "number")
    enriched = enriched.withColumn(
        "cst_gndr", coalesce_known(col("cst_gndr"), col("gen"))
    )
    return enriched.select(*_alias_columns(CUSTOMER_COLUMNS))


def build_product_rows(silver: Layer) -> DataFrame:
    """Build the product dimension without its surrogate key: each product's current version and its category."""
    products = filter_current_products(silver[PRODUCTS]).withColumn(
        "code", normalize_key("cat_id")
    )
    categories = silver[CATEGORIES].select(
        normalize_key("id").alias("code"), "cat", "subcat", "maintenance"
    )
    return lookup_join(products, categories, "code").select(
        *_alias_columns(PRODUCT_COLUMNS)
    )


def build_sales_lines(sales: DataFrame) -> DataFrame:
    """Project silver sales lines to the fact's column names, with the natural keys used to join the dimensions.

    `copies` is the number of fact rows a line represents. Duplicate dimension keys can increase it.
    """
    return sales.select(
        col("sls_ord_num").alias("order_number"),
        normalize_key("sls_prd_key").alias("sold_product"),
        col("sls_cust_id").alias("buyer"),
        *_alias_columns(MEASURE_COLUMNS),
        lit(1).cast("bigint").alias("copies"),
    )


def weighted_sum(measure: Column | str) -> Column:
    """Sum a measure weighted by `copies`, returning 0 if there are no rows."""
    return sum_or_zero(
        (col(measure) if isinstance(measure, str) else measure) * col("copies")
    )


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is built, assigned surrogate keys and joined to sales lines."""

    name: str
    key: str
    columns: tuple[str, ...]
    # Sort order for surrogate keys. Columns beyond the natural key break ties deterministically.
    key_order: tuple[str, ...]
    build_rows: Callable[[Layer], DataFrame]
    # Join keys: a sales line's `line_column` matches the dimension's `natural_column`, normalized by `compared_as`.
    line_column: str
    natural_column: str
    compared_as: Callable[[str], Column]

    def natural_key(self) -> Column:
        """Return the normalized natural key, aliased to the join column name used in sales lines."""
        return self.compared_as(self.natural_column).alias(self.line_column)


PRODUCT_DIMENSION = Dimension(
    name="dim_products",
    key="product_key",
    columns=tuple(PRODUCT_COLUMNS),
    key_order=(
        "start_date",
        "product_number",
        "product_id",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
    ),
    build_rows=build_product_rows,
    line_column="sold_product",
    natural_column="product_number",
    compared_as=normalize_key,
)
CUSTOMER_DIMENSION = Dimension(
    name="dim_customers",
    key="customer_key",
    columns=tuple(CUSTOMER_COLUMNS),
    key_order=("customer_id", "country", "gender", "birthdate"),
    build_rows=build_customer_rows,
    line_column="buyer",
    natural_column="customer_id",
    compared_as=col,
)
DIMENSIONS = (PRODUCT_DIMENSION, CUSTOMER_DIMENSION)


@dataclass(frozen=True)
class DimensionLookup:
    """A dimension pruned for one query: its natural key, selected `attributes`, and the row count per combination."""

    line_column: str
    attributes: Sequence[str]
    entries: DataFrame

    def attach(
        self, lines: DataFrame, keys_like: DataFrame | HotKeyDetector | None = None
    ) -> DataFrame:
        """Join the attributes to raw or pre-aggregated sales lines, multiplying `copies` by the match count."""
        lookup_df = self.entries
        if not self.attributes:
            # A line counts once with zero or one match, so join only the few duplicate keys, usually by broadcast.
            lookup_df = lookup_df.filter(col("_rows") > 1)
        joined = lookup_join(lines, lookup_df, self.line_column, keys_like=keys_like)
        return joined.withColumn(
            "copies", col("copies") * coalesce("_rows", lit(1))
        ).drop("_rows")

    def count_all(self, output_col: str) -> DataFrame:
        """Count the dimension's rows."""
        return self.entries.agg(sum_or_zero("_rows").alias(output_col))

    def count_reached(
        self, lines: DataFrame, output_col: str, *group_cols: str
    ) -> DataFrame:
        """Count the dimension rows matched by each group's lines, equivalent to counting distinct surrogate keys."""
        keys = (
            lines.select(*group_cols, self.line_column)
            .dropna(subset=self.line_column)
            .distinct()
        )
        return (
            keys.join(self.entries, self.line_column)
            .groupBy(*group_cols)
            .agg(sum_or_zero("_rows").alias(output_col))
        )

    def count_unmatched(self, lines: DataFrame, output_col: str) -> DataFrame:
        """Count the fact rows, weighted by `copies`, that match no dimension row and so have a null surrogate key."""
        copies_per_key = lines.groupBy(self.line_column).agg(
            F.sum("copies").alias("copies")
        )
        unmatched = copies_per_key.join(
            self.entries.hint("merge"), self.line_column, "left"
        ).filter(isnull("_rows"))
        return unmatched.agg(sum_or_zero("copies").alias(output_col))


def join_dimensions(
    lines: DataFrame, products: DimensionLookup, customers: DimensionLookup
) -> DataFrame:
    """Join both dimensions to sales lines, running hot key detection at most once."""
    detector = HotKeyDetector(lines, products.line_column, customers.line_column)
    # Join the narrower customer columns first, as they are carried through the second join.
    return products.attach(customers.attach(lines, detector), detector)


def build_key_lookup(
    dimension: Dimension, dimension_df: DataFrame, attributes: Sequence[str] = ()
) -> DimensionLookup:
    """Build a lookup for a stored dimension's surrogate key and any of the `attributes` that belong to it."""
    selected_cols = [
        *(name for name in attributes if name in dimension.columns),
        dimension.key,
    ]
    return DimensionLookup(
        dimension.line_column,
        selected_cols,
        dimension_df.select(
            dimension.natural_key(), *selected_cols, lit(1).alias("_rows")
        ),
    )


class StarSchema:
    """The gold layer over a silver snapshot. Each query builds only the parts it needs."""

    def __init__(self, silver: Layer):
        self._silver = silver

    def rows(self, dimension: Dimension) -> DataFrame:
        """Return a dimension without its surrogate key, which avoids a sort."""
        return dimension.build_rows(self._silver)

    def keyed(
        self, dimension: Dimension, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return all or selected `columns` of a dimension with its surrogate key, which is gapless and shifts as data changes."""
        columns = columns or dimension.columns
        # Truncate the sort after the last selected column: rows tied up to there can swap keys without changing the result.
        selected_positions = [
            position
            for position, name in enumerate(dimension.key_order)
            if name in columns
        ]
        sort_cols = dimension.key_order[: max(selected_positions, default=0) + 1]
        df = self.rows(dimension).select(*dict.fromkeys([*sort_cols, *columns]))
        return add_row_number(df, sort_cols, dimension.key).select(
            dimension.key, *columns
        )

    def lines(self) -> DataFrame:
        """Return the sales lines before any dimension is joined."""
        return build_sales_lines(self._silver[SALES])

    def link(self, dimension: Dimension, attributes: Sequence[str]) -> DimensionLookup:
        """Build a lookup for the `attributes` that belong to this dimension."""
        selected_cols = [name for name in attributes if name in dimension.columns]
        if dimension.key in attributes:
            dimension_df = self.keyed(
                dimension,
                list(dict.fromkeys([dimension.natural_column, *selected_cols])),
            )
            return build_key_lookup(dimension, dimension_df, selected_cols)
        lookup_df = (
            self.rows(dimension)
            .groupBy(dimension.natural_key(), *selected_cols)
            .agg(count("*").alias("_rows"))
        )
        return DimensionLookup(
            dimension.line_column, selected_cols, materialize(lookup_df)
        )

    def links(self, *attributes: str) -> list[DimensionLookup]:
        """Build the product and customer lookups that together provide the given dimension columns."""
        unknown_cols = set(attributes).difference(
            *((dimension.key, *dimension.columns) for dimension in DIMENSIONS)
        )
        if unknown_cols:
            raise ValueError(f"no dimension has the columns {sorted(unknown_cols)}")
        spark = self._silver[SALES].sparkSession
        return run_concurrently(
            spark, lambda dimension: self.link(dimension, attributes), DIMENSIONS
        )

    def facts(self, *attributes: str) -> DataFrame:
        """Return the fact with the given dimension columns, where each row represents `copies` fact rows.

        Reports weight their sums by `copies`, so they can skip the parts of the star they don't select. If
        `attributes` includes both surrogate keys, `copies` is always 1.
        """
        return join_dimensions(self.lines(), *self.links(*attributes))

    def row_counts(self) -> dict[str, DataFrame]:
        """Return a single-row DataFrame with the row count of each dimension and of the fact."""
        products, customers = self.links()
        return {
            CUSTOMER_DIMENSION.name: customers.count_all("rows"),
            PRODUCT_DIMENSION.name: products.count_all("rows"),
            FACT: join_dimensions(self.lines(), products, customers).agg(
                sum_or_zero("copies").alias("rows")
            ),
        }

    def fact_sales(self) -> DataFrame:
        """Return every sales line with the surrogate keys of its customer and current product version, null if unmatched."""
        return self.facts("product_key", "customer_key").select(*FACT_COLUMNS)

    def wide_sales(self) -> DataFrame:
        """Return the fact denormalized with customer and product attributes, for tools that can't join."""
        return self.facts("product_key", "customer_key", *WIDE_ATTRIBUTES).select(
            *FACT_COLUMNS, *WIDE_ATTRIBUTES
        )


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Return the star schema for a data directory."""
    return StarSchema(read_silver(spark, data_dir))


def _alias_columns(column_mapping: dict[str, str]) -> list[Column]:
    return [col(source).alias(name) for name, source in column_mapping.items()]

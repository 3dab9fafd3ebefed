"""The star schema as three catalog views that always reflect the current silver tables.

A persistent view is plain SQL and can't materialize intermediate results, so it can't use the operators behind
`cupel.plans.gold`. The views reuse that module's columns and key ordering and return the same rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from cupel.functions.text import UNKNOWN
from cupel.operators.skew import HotKeys, HotKeyDetector
from cupel.plans.dictionary import DESCRIPTIONS
from cupel.plans.gold import (
    CUSTOMER_COLUMNS,
    CUSTOMER_DIMENSION,
    DIMENSIONS,
    FACT,
    FACT_COLUMNS,
    MEASURE_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_DIMENSION,
    Dimension,
    join_dimensions,
    build_key_lookup,
    build_sales_lines,
)
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    GOLD,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER,
    WIDE_ATTRIBUTES,
)
from cupel.session import run_concurrently
from cupel.sources.catalog import quote_sql_literal
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import Warehouse

# Surrogate keys are assigned in parallel across up to 2 ** 12 range partitions.
_RANGE_BITS = 12
# Maximum number of tasks that sample candidate range boundaries. A single task makes the final selection.
_BOUNDARY_SAMPLE_TASKS = 1000

# Duplicate dimension rows are assigned keys in runs of at most this size.
_ROWS_PER_RUN = 256
# The run-length columns that `_surrogate_key_sql` expects, for a row that represents a single record.
_SINGLE_COPY_COLUMNS = "1L AS copies, 0L AS skipped"

# SQL equivalent of `cupel.functions.text.normalize_key`.
_JOIN_KEY_TEMPLATE = "upper(rtrim({}))"


@dataclass(frozen=True)
class _ForeignKey:
    """A join key of a silver table. Hot key values are spread across salt buckets by hashing the `salt` columns."""

    table: str
    value: str
    salt: str
    hot_hashes: HotKeys = field(default_factory=HotKeys)

    def slices(self, key_expr: str) -> str:
        """Return a SQL expression for the number of salt buckets assigned to the value of `key_expr`."""
        groups = self.hot_hashes.by_slice_count().items()
        cases = (
            f"WHEN xxhash64({key_expr}) IN ({', '.join(map(str, hashes))}) THEN {count}"
            for count, hashes in groups
        )
        return f"CASE {' '.join(cases)} ELSE 1 END" if groups else "1"


_CUSTOMER_NUMBER_FK = _ForeignKey(
    CUSTOMERS, _JOIN_KEY_TEMPLATE.format("cst_key"), salt="cst_id"
)
_SALES_PRODUCT_FK = _ForeignKey(
    SALES,
    _JOIN_KEY_TEMPLATE.format("sls_prd_key"),
    salt="sls_cust_id, sls_order_dt, sls_due_dt",
)
_SALES_CUSTOMER_FK = _ForeignKey(
    SALES, "sls_cust_id", salt="sls_prd_key, sls_order_dt, sls_due_dt"
)
# An ERP table's salt must list every column that the customer view selects from it.
_ERP_ID_FKS = (
    _ForeignKey(DEMOGRAPHICS, _JOIN_KEY_TEMPLATE.format("cid"), salt="bdate, gen"),
    _ForeignKey(LOCATIONS, _JOIN_KEY_TEMPLATE.format("cid"), salt="cntry"),
)


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the `dim_customers`, `dim_products` and `fact_sales` views in the gold layer.

    The views salt the keys that are currently hot in silver. Skew that appears later is left to adaptive query
    execution until `refresh_views` is called; the results are correct either way.
    """

    def detect_hot_keys(keys: Sequence[_ForeignKey]) -> list[_ForeignKey]:
        hash_columns = {
            f"_hash_{index}": xxhash64(F.expr(key.value))
            for index, key in enumerate(keys)
        }
        detector = HotKeyDetector(
            warehouse.table(SILVER, keys[0].table).read().withColumns(hash_columns),
            *hash_columns,
        )
        return [
            replace(key, hot_hashes=detector.hot_keys(name))
            for key, name in zip(keys, hash_columns, strict=True)
        ]

    keys_by_table = [
        [_CUSTOMER_NUMBER_FK],
        [_SALES_PRODUCT_FK, _SALES_CUSTOMER_FK],
        *([erp_fk] for erp_fk in _ERP_ID_FKS),
    ]
    customer_number_fk, product_fk, customer_fk, *erp_fks = chain(
        *run_concurrently(warehouse.spark, detect_hot_keys, keys_by_table)
    )
    silver_db = warehouse.databases()[SILVER]
    gold_db = warehouse.databases()[GOLD]
    view_queries = {
        CUSTOMER_DIMENSION.name: _customer_view_sql(
            silver_db, customer_number_fk, erp_fks
        ),
        PRODUCT_DIMENSION.name: _product_view_sql(silver_db),
        FACT: _fact_view_sql(silver_db, gold_db, product_fk, customer_fk),
    }
    for name, query in view_queries.items():
        columns = ", ".join(
            f"{column} COMMENT {quote_sql_literal(comment)}"
            for column, comment in DESCRIPTIONS[name].items()
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {gold_db}.{name} ({columns}) AS {query}"
        )


def refresh_views(warehouse: Warehouse) -> None:
    """Republish the views, if they exist, so that they salt the current hot keys after a change to silver."""
    if warehouse.is_in_catalog and warehouse.spark.catalog.tableExists(
        warehouse.qualified(GOLD, FACT)
    ):
        publish_views(warehouse)


def read_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a published gold view by name."""
    return warehouse.spark.table(warehouse.qualified(GOLD, name))


def build_wide_sales_from_views(warehouse: Warehouse) -> DataFrame:
    """Return the fact view's rows with the attributes of both dimension views. Do not reload silver concurrently.

    Each dimension view is read once. The join that looks up its surrogate key also adds its attributes, so the sales
    are shuffled at most twice.
    """
    dimension_dfs = run_concurrently(
        warehouse.spark,
        lambda dim: materialize(read_view(warehouse, dim.name)),
        DIMENSIONS,
    )
    lookups = [
        build_key_lookup(dim, df, WIDE_ATTRIBUTES)
        for dim, df in zip(DIMENSIONS, dimension_dfs, strict=True)
    ]
    sales_df = build_sales_lines(warehouse.table(SILVER, SALES).read())
    return join_dimensions(sales_df, *lookups).select(*FACT_COLUMNS, *WIDE_ATTRIBUTES)


def _customer_view_sql(
    silver_db: str, customer_number_fk: _ForeignKey, erp_fks: Sequence[_ForeignKey]
) -> str:
    gender_expr = f"coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}')"
    columns = _select_list({**CUSTOMER_COLUMNS, "gender": gender_expr})
    customers_table = f"{silver_db}.{CUSTOMERS}"
    if not any(erp_fk.hot_hashes for erp_fk in erp_fks):
        join_sql = _left_join_sql(
            customers_table,
            [
                (customer_number_fk, f"{silver_db}.{erp_fk.table}", erp_fk.value)
                for erp_fk in erp_fks
            ],
        )
        ids_sql = f"SELECT struct(cst_id AS customer_id) AS place, 1 AS copies FROM {customers_table}"
        return _surrogate_key_sql(
            CUSTOMER_DIMENSION,
            f"SELECT {columns}, {_SINGLE_COPY_COLUMNS} FROM {join_sql}",
            ids_sql,
            ["customer_id"],
        )

    join_sql = f"(SELECT *, 1L AS copies FROM {customers_table})"
    for erp_fk in erp_fks:
        join_sql = _salted_erp_join_sql(
            join_sql, customer_number_fk, erp_fk, f"{silver_db}.{erp_fk.table}"
        )
    runs_sql = f"""
        SELECT * EXCEPT (copies), least(copies - skipped, {_ROWS_PER_RUN}) AS copies
        FROM (SELECT {columns}, copies, explode(sequence(0, copies - 1, {_ROWS_PER_RUN})) AS skipped FROM {join_sql})"""
    sort_columns = [*CUSTOMER_DIMENSION.key_order, "skipped"]
    range_keys_sql = (
        f"SELECT struct({', '.join(sort_columns)}) AS place, copies FROM unnumbered"
    )
    return _surrogate_key_sql(
        CUSTOMER_DIMENSION, runs_sql, range_keys_sql, sort_columns
    )


def _salted_erp_join_sql(
    customers_sql: str,
    customer_number_fk: _ForeignKey,
    erp_fk: _ForeignKey,
    erp_table: str,
) -> str:
    """Build a salted left join to an ERP table that is itself skewed. The `copies` column counts duplicate rows.

    The distinct ERP rows of a hot ID are hashed into salt buckets (`share`), and its customers are replicated to each.
    A zero-count sentinel row keeps bucket 0 non-empty whenever the ID has any rows, so only a miss in that bucket
    means that the customer has no match at all.
    """
    customer_bucket_count = customer_number_fk.slices
    erp_bucket_count = erp_fk.slices
    return f"""(
        SELECT * EXCEPT (id, slice, share, copies, matches), copies * coalesce(matches, 1) AS copies
        FROM (
            SELECT *, {customer_number_fk.value} AS id, pmod(hash({customer_number_fk.salt}), {customer_bucket_count(customer_number_fk.value)}) AS slice,
                explode(sequence(0, {erp_bucket_count(customer_number_fk.value)} - 1)) AS share
            FROM {customers_sql}
        )
        LEFT JOIN (
            SELECT *, explode(sequence(0, {customer_bucket_count("id")} - 1)) AS slice
            FROM (
                SELECT {erp_fk.value} AS id, {erp_fk.salt}, count(*) AS matches,
                    pmod(hash({erp_fk.salt}), {erp_bucket_count(erp_fk.value)}) AS share
                FROM {erp_table} GROUP BY ALL
                UNION ALL
                SELECT DISTINCT {erp_fk.value}, {", ".join("NULL" for _ in erp_fk.salt.split(","))}, 0, 0
                FROM {erp_table} WHERE {erp_bucket_count(erp_fk.value)} > 1
            )
        ) USING (id, slice, share)
        WHERE coalesce(matches > 0, share = 0))"""


def _product_view_sql(silver_db: str) -> str:
    current_products_sql = (
        f"(SELECT * FROM {silver_db}.{PRODUCTS} WHERE prd_end_dt IS NULL)"
    )
    rows_sql = f"""
        SELECT {_select_list(PRODUCT_COLUMNS)}, {_SINGLE_COPY_COLUMNS}
        FROM {current_products_sql}
        LEFT JOIN {silver_db}.{CATEGORIES} ON {_JOIN_KEY_TEMPLATE.format("cat_id")} = {_JOIN_KEY_TEMPLATE.format("id")}"""
    range_key = "struct(prd_start_dt AS start_date, prd_key AS product_number)"
    range_keys_sql = (
        f"SELECT {range_key} AS place, 1 AS copies FROM {current_products_sql}"
    )
    return _surrogate_key_sql(
        PRODUCT_DIMENSION, rows_sql, range_keys_sql, ["start_date", "product_number"]
    )


def _fact_view_sql(
    silver_db: str, gold_db: str, product_fk: _ForeignKey, customer_fk: _ForeignKey
) -> str:
    lookups = [
        (
            product_fk,
            f"{gold_db}.{PRODUCT_DIMENSION.name}",
            _JOIN_KEY_TEMPLATE.format("product_number"),
        ),
        (customer_fk, f"{gold_db}.{CUSTOMER_DIMENSION.name}", "customer_id"),
    ]
    return f"""
        SELECT sls_ord_num AS order_number, product_key, customer_key, {_select_list(MEASURE_COLUMNS)}
        FROM {_left_join_sql(f"{silver_db}.{SALES}", lookups)}"""


def _left_join_sql(source: str, lookups: Sequence[tuple[_ForeignKey, str, str]]) -> str:
    """Build SQL that left joins `source` to each (foreign key, table, table key) lookup, salting any hot keys.

    Each join gets its own key columns, because adaptive query execution can't split joins that share a shuffle.
    """
    left_columns, joins = [], []
    for index, (foreign_key, table, table_key) in enumerate(lookups):
        left_keys, right_keys = {"key": foreign_key.value}, {"key": table_key}
        if foreign_key.hot_hashes:
            left_keys["slice"] = (
                f"pmod(hash({foreign_key.salt}), {foreign_key.slices(foreign_key.value)})"
            )
            right_keys["slice"] = (
                f"explode(sequence(0, {foreign_key.slices(table_key)} - 1))"
            )
        left_columns += [
            f"{expr} AS {name}_{index}" for name, expr in left_keys.items()
        ]
        right_columns = ", ".join(
            f"{expr} AS {name}_{index}" for name, expr in right_keys.items()
        )
        join_keys = ", ".join(f"{name}_{index}" for name in left_keys)
        joins.append(
            f"LEFT JOIN (SELECT *, {right_columns} FROM {table}) USING ({join_keys})"
        )
    return f"(SELECT *, {', '.join(left_columns)} FROM {source}) {' '.join(joins)}"


def _surrogate_key_sql(
    dimension: Dimension,
    rows_sql: str,
    range_keys_sql: str,
    range_columns: Sequence[str],
) -> str:
    """Build SQL that assigns the same keys as a global ROW_NUMBER over `rows_sql`, using range partitions.

    Each input row represents a run of `copies` duplicates, preceded by `skipped` duplicates in earlier runs.
    `range_keys_sql` selects the values of `range_columns`, a prefix of the key order. The values with the smallest
    hash divided by `copies` become the range boundaries, which are as evenly distributed as a random sample but
    identical in every branch of the plan. Each row is assigned to a range by binary search, and its rank within
    that range is offset by the row count of all earlier ranges.
    """
    order_by = ", ".join([*dimension.key_order, "skipped"])
    range_key = f"struct({', '.join(range_columns)})"
    strides = ", ".join(str(2**bit) for bit in reversed(range(_RANGE_BITS)))
    # `ranged` references each subquery column once, so Spark collapses the two projections and avoids copying
    # the boundaries into every row.
    return f"""
        WITH unnumbered AS ({rows_sql}),
        cuts AS (
            SELECT sort_array(collect_set(place))
            FROM (
                SELECT place FROM (SELECT /*+ COALESCE({_BOUNDARY_SAMPLE_TASKS}) */ * FROM ({range_keys_sql}))
                ORDER BY shiftrightunsigned(xxhash64(place), 1) div copies, place LIMIT {2**_RANGE_BITS - 1}
            )
        ),
        ranged AS (
            SELECT * EXCEPT (bounds), aggregate(
                array({strides}), 0,
                (passed, stride) -> if(get(bounds, passed + stride - 1) <= place, passed + stride, passed)
            ) AS range_no
            FROM (SELECT *, {range_key} AS place, (SELECT * FROM cuts) AS bounds FROM unnumbered)
        ),
        ranked AS (
            SELECT *,
                sum(copies) OVER (PARTITION BY range_no ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) AS rank_in_range
            FROM ranged
        ),
        offsets AS (
            SELECT range_no, sum(max(rank_in_range)) OVER (ORDER BY range_no) - max(rank_in_range) AS rows_before
            FROM ranked GROUP BY range_no
        )
        SELECT /*+ BROADCAST(offsets) */
            explode(sequence(rows_before + rank_in_range - copies + 1, rows_before + rank_in_range)) AS {dimension.key},
            {", ".join(dimension.columns)}
        FROM ranked LEFT JOIN offsets USING (range_no)"""


def _select_list(columns: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {alias}" for alias, expr in columns.items())

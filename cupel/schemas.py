"""Names and declared schemas of the source extracts and of the bronze and silver tables.

The sources declare no keys and no required fields, so every column is nullable.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# The six bronze and silver tables, in the order a load overwrites them.
TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

# The name of each table's CSV extract in the source system.
EXTRACT_NAMES = {
    CUSTOMERS: "cust_info",
    PRODUCTS: "prd_info",
    SALES: "sales_details",
    DEMOGRAPHICS: "cust_az12",
    LOCATIONS: "loc_a101",
    CATEGORIES: "px_cat_g1v2",
}

# The change batch name for each CRM table. A batch has the same schema as its target table.
CHANGE_BATCH_NAMES = {
    CUSTOMERS: "crm_cust_delta",
    PRODUCTS: "crm_prd_delta",
    SALES: "crm_sales_delta",
}

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
LOAD_TIME_COLUMN = "dwh_create_date"
MAX_TEXT_LENGTH = 50


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` appended."""
    return StructType([*schema, *make_schema(**columns)])


BRONZE_SCHEMAS = {
    CUSTOMERS: make_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: make_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: make_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: make_schema(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: make_schema(cid=TEXT, cntry=TEXT),
    CATEGORIES: make_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

# Output schemas of the cleansing step. Silver tables add a load timestamp column.
CLEAN_SCHEMAS = {
    **BRONZE_SCHEMAS,
    PRODUCTS: make_schema(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    # Recomputed amounts are products of two 32-bit integers, so they are stored as BIGINT to avoid overflow.
    SALES: make_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
    ),
}
SILVER_SCHEMAS = {
    name: extend_schema(schema, **{LOAD_TIME_COLUMN: TIMESTAMP})
    for name, schema in CLEAN_SCHEMAS.items()
}

SCHEMAS = {BRONZE: BRONZE_SCHEMAS, SILVER: SILVER_SCHEMAS}

# Gold consists of three views. The tables below exist only after the star schema is materialized or exported.
_DIM_CUSTOMERS_SCHEMA = make_schema(
    customer_key=BIGINT,
    customer_id=BIGINT,
    customer_number=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    country=TEXT,
    marital_status=TEXT,
    gender=TEXT,
    birthdate=DATE,
    create_date=DATE,
)
_DIM_PRODUCTS_SCHEMA = make_schema(
    product_key=BIGINT,
    product_id=BIGINT,
    product_number=TEXT,
    product_name=TEXT,
    category_id=TEXT,
    category=TEXT,
    subcategory=TEXT,
    maintenance=TEXT,
    cost=INT,
    product_line=TEXT,
    start_date=DATE,
)
_FACT_SALES_SCHEMA = make_schema(
    order_number=TEXT,
    product_key=BIGINT,
    customer_key=BIGINT,
    order_date=DATE,
    shipping_date=DATE,
    due_date=DATE,
    sales_amount=BIGINT,
    quantity=INT,
    price=BIGINT,
)
# The dimension columns that the denormalized reporting table adds to the fact table.
WIDE_ATTRIBUTES = (
    "customer_id",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "product_number",
    "product_name",
    "category",
    "subcategory",
    "product_line",
    "cost",
)
_DIMENSION_ATTRIBUTES_SCHEMA = StructType(
    [*_DIM_CUSTOMERS_SCHEMA, *_DIM_PRODUCTS_SCHEMA]
)

STORED_PREFIX = "stored_"
WIDE_SALES = "sales_wide"
GOLD_SCHEMAS = {
    f"{STORED_PREFIX}dim_customers": _DIM_CUSTOMERS_SCHEMA,
    f"{STORED_PREFIX}dim_products": _DIM_PRODUCTS_SCHEMA,
    f"{STORED_PREFIX}fact_sales": _FACT_SALES_SCHEMA,
    WIDE_SALES: StructType(
        [
            *_FACT_SALES_SCHEMA,
            *(_DIMENSION_ATTRIBUTES_SCHEMA[name] for name in WIDE_ATTRIBUTES),
        ]
    ),
}

# Archive of delivered CSV files, with one row per unparsed line. Line 1 of each file is its header.
ARCHIVE_NAME = "extract_lines"
ARCHIVE_SCHEMA = make_schema(
    delivery_date=DATE,
    extract_name=TEXT,
    file_no=BIGINT,
    line_no=BIGINT,
    line_text=TEXT,
)

"""Cleansing rules that standardize CRM and ERP values for the warehouse."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, substr, substring, trim, when

from cupel.functions.numbers import integer_divide
from cupel.functions.text import UNKNOWN, decode

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "": UNKNOWN,
}

# ERP ids are CRM customer numbers with an added prefix (demographics) or separator (locations).
DEMOGRAPHICS_ID_PREFIX = "NAS"
LOCATION_ID_SEPARATOR = "-"

# A raw product key is a category code of this length, one separator, and the product number.
_CATEGORY_CODE_LENGTH = 5


def normalize_country(country: Column) -> Column:
    """Map known country codes to full names. Other values are trimmed, and nulls and blanks become `UNKNOWN`."""
    return decode(country, COUNTRIES, otherwise=coalesce(trim(country), lit(UNKNOWN)))


def extract_category_id(product_key: Column) -> Column:
    """Extract the category code from the start of a raw product key and convert it to the ERP format."""
    return replace(substring(product_key, 1, _CATEGORY_CODE_LENGTH), lit("-"), lit("_"))


def product_number(product_key: Column) -> Column:
    """Extract the product number, the join key to sales lines, from a raw product key."""
    return substr(product_key, lit(_CATEGORY_CODE_LENGTH + 2))


def repair_sales_amount(sales: Column, quantity: Column, price: Column) -> Column:
    """Return quantity times absolute price if both are non-null, otherwise the source amount if it is positive."""
    return coalesce(
        quantity * F.abs(price.cast("bigint")), when(sales > 0, sales.cast("bigint"))
    )


def repair_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Return the source price if positive, otherwise the source (not the repaired) amount divided by quantity."""
    derived_price = integer_divide(sales.cast("bigint"), when(quantity != 0, quantity))
    return when(price > 0, price.cast("bigint")).otherwise(derived_price)

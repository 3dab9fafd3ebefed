"""Unit tests for the column-level cleansing rules and data quality predicates."""

import itertools
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from cupel.functions import cleansing, dates, faults, text
from cupel.session import override_settings
from tests.support import create_df

TODAY = date(2025, 1, 1)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input, of the given types, to its expected value."""

    def assert_cases(column_fn, types, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = create_df(
            spark,
            inputs,
            ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(types.split())),
        )
        results = [
            row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def parse_date_or_none(number):
    try:
        return (
            datetime.strptime(str(number), "%Y%m%d").date()
            if len(str(number)) == 8
            else None
        )
    except ValueError:
        return None


def test_amount_repair_examples(check):
    cases = {
        (20, 2, 10): (20, 10),
        (None, 2, 10): (20, 10),
        (0, 2, 10): (20, 10),
        (-20, 2, 10): (20, 10),
        (25, 2, 10): (20, 10),
        (25, 2, None): (25, 12),
        (-25, 2, None): (None, -12),
        (20, 2, -10): (20, 10),
        (30, 2, -10): (20, 15),
        (20, 2, 0): (0, 10),
        (None, 2, None): (None, None),
        (None, 2, -10): (20, None),
        (20, 0, None): (20, None),
        (20, 0, 10): (0, 10),
        (20, None, 10): (20, 10),
        (20, -2, 10): (-20, 10),
    }
    check(
        cleansing.repair_sales_amount,
        "int int int",
        {inputs: sales for inputs, (sales, _) in cases.items()},
    )
    check(
        cleansing.repair_price,
        "int int int",
        {inputs: price for inputs, (_, price) in cases.items()},
    )


def test_amount_repair_does_not_overflow(check):
    check(
        cleansing.repair_sales_amount,
        "int int int",
        {(1, 2**31 - 1, -(2**31)): (2**31 - 1) * 2**31},
    )
    check(cleansing.repair_price, "int int int", {(-(2**31), -1, 0): 2**31})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_from_number_matches_reference_parser(spark, check, ansi):
    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 2100, 9999, 10_000)
    date_parts = itertools.product(
        years, (*range(14), 99), (0, 1, 10, 28, 29, 30, 31, 32, 99)
    )
    numbers = [
        0,
        -1,
        5489,
        -2023010,
        -20230101,
        2**31 - 1,
        -(2**31),
        *(y * 10_000 + m * 100 + d for y, m, d in date_parts),
    ]
    with override_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(
            dates.date_from_number,
            "int",
            {None: None, **{number: parse_date_or_none(number) for number in numbers}},
        )


def test_strict_date_parsing_returns_null_for_missing_or_wrong_length_values(check):
    cases = {
        20240229: date(2024, 2, 29),
        0: None,
        5489: None,
        202401011: None,
        None: None,
    }
    check(lambda number: dates.date_from_number(number, strict=True), "int", cases)


@pytest.mark.parametrize("number", [20230230, 20231301, -2023010])
def test_strict_date_parsing_raises_on_invalid_eight_character_values(check, number):
    with pytest.raises(PySparkException, match=f"{number} is not a date"):
        check(
            lambda value: dates.date_from_number(value, strict=True),
            "int",
            {number: None},
        )


def test_leap_day_age_increments_on_march_first_in_non_leap_years(check):
    birthdate = date(2000, 2, 29)
    ages = {
        date(2010, 2, 28): 9,
        date(2010, 3, 1): 10,
        date(2020, 2, 29): 20,
        birthdate: 0,
        date(2000, 2, 28): None,
    }
    check(
        dates.age_in_years,
        "date date",
        {(birthdate, as_of_date): age for as_of_date, age in ages.items()},
    )


def test_only_future_dates_are_set_to_null(check):
    cases = {
        TODAY: TODAY,
        date(2025, 1, 2): None,
        date(1916, 2, 10): date(1916, 2, 10),
        None: None,
    }
    check(lambda date_col: dates.null_if_future(date_col, TODAY), "date", cases)


def test_decode_ignores_case_and_spaces_but_not_tabs(check):
    cases = {
        " s": "Single",
        "M ": "Married",
        "\tS": "n/a",
        "Single": "n/a",
        "": "n/a",
        None: "n/a",
    }
    check(lambda code: text.decode(code, cleansing.MARITAL_STATUSES), "string", cases)


def test_only_erp_mapping_accepts_full_gender_names(check):
    check(
        lambda code: text.decode(code, cleansing.CRM_GENDERS),
        "string",
        {"Female": "n/a", "f": "Female"},
    )
    check(
        lambda code: text.decode(code, cleansing.ERP_GENDERS),
        "string",
        {"Female": "Female", " male ": "Male"},
    )


def test_unknown_countries_pass_through(check):
    cases = {
        " de ": "Germany",
        "USA": "United States",
        "  ": "n/a",
        None: "n/a",
        "france ": "france",
    }
    check(cleansing.normalize_country, "string", cases)


def test_splits_product_keys_of_any_length(check):
    check(
        cleansing.extract_category_id,
        "string",
        {"AB-CD-X-1": "AB_CD", "AB": "AB", None: None},
    )
    check(
        cleansing.product_number, "string", {"AB-CD-X-1 ": "X-1 ", "AB": "", None: None}
    )


def test_strip_prefix_removes_only_one_leading_occurrence(check):
    cases = {
        "NASCU1": "CU1",
        "nasCu1": "Cu1",
        "NASNAS1": "NAS1",
        " NAS1": " NAS1",
        "NAS": "",
        None: None,
    }
    check(lambda value: text.strip_prefix(value, "NAS"), "string", cases)


def test_strip_separator_removes_all_occurrences(check):
    check(
        lambda value: text.strip_separator(value, "-"),
        "string",
        {"C-U--1 ": "CU1 ", "CU_1": "CU_1", None: None},
    )


def test_normalize_key_uppercases_and_trims_trailing_spaces(check):
    check(
        text.normalize_key,
        "string",
        {"é1  ": "É1", " a": " A", "a\t": "A\t", None: None},
    )


def test_coalesce_known_prefers_primary_source_unless_unknown(check):
    cases = {
        ("Male", "Female"): "Male",
        ("n/a", "Female"): "Female",
        ("n/a", None): "n/a",
        (None, None): "n/a",
    }
    check(text.coalesce_known, "string string", cases)


def test_trailing_spaces_are_flagged_only_when_enabled(check):
    check(
        faults.has_untrimmed_spaces,
        "string",
        {" a": True, "a ": False, "  ": False, "\ta": False, None: None},
    )
    check(
        lambda value: faults.has_untrimmed_spaces(value, trailing_too=True),
        "string",
        {"a ": True, "a": False},
    )


def test_plausible_date_ranges_are_inclusive(check):
    numbers = {
        19000100: True,
        19000101: False,
        20230230: False,
        20500101: False,
        20500102: True,
        0: True,
    }
    check(faults.is_implausible_date_number, "int", numbers)
    birthdates = {
        date(1923, 12, 31): True,
        date(1924, 1, 1): False,
        TODAY: False,
        date(2025, 1, 2): True,
    }
    check(
        lambda birthdate: faults.is_implausible_birthdate(birthdate, TODAY),
        "date",
        birthdates,
    )


def test_null_date_does_not_mask_out_of_order_date(check):
    check(
        faults.is_after_any,
        "int int int",
        {(2, None, 1): True, (2, 2, 3): False, (2, None, None): None},
    )


def test_amounts_must_be_positive_and_consistent(check):
    cases = {
        (20, 2, 10): False,
        (20, -2, -10): True,
        (0, 0, 5): True,
        (21, 2, 10): True,
        (None, 2, 10): True,
    }
    check(faults.has_invalid_amounts, "int int int", cases)

"""Tests for finding, reading and validating CSV extracts. The malformed lines are synthetic."""

import gzip
import itertools
import random
import re
from datetime import date, datetime

import pytest

from cupel.schemas import (
    ARCHIVE_SCHEMA,
    BIGINT,
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DATE,
    INT,
    LOCATIONS,
    PRODUCTS,
    SALES,
    TEXT,
)
from cupel.session import override_settings
from cupel.sources.archive import restore_deliveries
from cupel.sources.extracts import find_files, parse_lines, read_lines
from tests.support import row_multiset, create_df

INTEGER_INPUTS = [
    "",
    "0",
    "-0",
    "+7",
    "007",
    "-",
    "+-1",
    "1.0",
    "1e3",
    " 1",
    "1 ",
    "١",
    "0" * 30 + "1",
    "9" * 30,
    *(
        str(sign * 2**bits + offset)
        for bits in (31, 63)
        for sign in (1, -1)
        for offset in (-1000, -11, -1, 0, 1, 10)
    ),
]
DATE_INPUTS = [
    "",
    "2024-1-1",
    "20240101",
    "2024-01-01 ",
    "2024-01-01T10:00:00",
    "12024-01-01",
    *(
        f"2024-09-29 {time}"
        for time in (
            "02:30:00",
            "23:59:59",
            "24:00:00",
            "10:60:00",
            "10:00:60",
            "10:00",
        )
    ),
    *(
        f"{year:04}-02-29"
        for year in (0, 4, 100, 400, 1900, 1996, 2000, 2023, 2024, 2100)
    ),
    *(
        f"2023-{month:02}-{day:02}"
        for month, day in itertools.product(range(14), (0, 1, 28, 29, 30, 31, 32))
    ),
]
TEXT_INPUTS = ["", " ", '"', "x" * 50, "x" * 51, "😀" * 50, "😀" * 51, "a b\x85"]


def reference_parse_field(field, data_type):
    if field == "" or data_type == TEXT:
        return field or None
    if data_type in (INT, BIGINT):
        limit = 2**31 if data_type == INT else 2**63
        if not re.fullmatch("[+-]?[0-9]+", field) or not -limit <= int(field) < limit:
            raise ValueError(field)
        return int(field)
    timestamp = datetime.fromisoformat(field)
    if field != timestamp.date().isoformat() and (
        data_type == DATE or field != timestamp.isoformat(" ")
    ):
        raise ValueError(field)
    return timestamp.date() if data_type == DATE else timestamp


def reference_parse_line(line, schema):
    fields = line.split(",")
    nulls = [None] * len(schema)
    if len(fields) != len(schema):
        return line, "field_count", *nulls
    try:
        values = [
            reference_parse_field(field, column.dataType)
            for field, column in zip(fields, schema, strict=True)
        ]
    except ValueError:
        return line, "bad_value", *nulls
    if any(isinstance(value, str) and len(value) > 50 for value in values):
        return line, "too_long", *nulls
    return line, None, *values


def read_line_texts(spark, *paths):
    return [row.line_text for row in read_lines(spark, list(map(str, paths))).collect()]


@pytest.mark.parametrize("table", BRONZE_SCHEMAS)
def test_parse_lines_matches_reference_parser(spark, table):
    schema = BRONZE_SCHEMAS[table]
    rng = random.Random(0)
    column_inputs = [
        {TEXT: TEXT_INPUTS, INT: INTEGER_INPUTS, BIGINT: INTEGER_INPUTS}.get(
            column.dataType, DATE_INPUTS
        )
        for column in schema
    ]
    single_field_lines = [
        "," * index + field + "," * (len(schema) - index - 1)
        for index, fields in enumerate(column_inputs)
        for field in fields
    ]
    random_lines = [",".join(map(rng.choice, column_inputs)) for _ in range(200)]
    lines = [
        *single_field_lines,
        *random_lines,
        *("," * num_commas for num_commas in range(12)),
    ]
    parsed_df = parse_lines(create_df(spark, zip(lines), "line_text string"), schema)
    assert row_multiset(parsed_df) == row_multiset(
        reference_parse_line(line, schema) for line in lines
    )


def test_preserves_quotes_spaces_and_special_characters(spark, tmp_path):
    lines = [
        '"a,b',
        '"a","b"',
        " a , b ",
        "#a,b",
        "\\,\\",
        "\x00a,b",
        "é,😀",
        "CID,CNTRY",
        "x" * 5000,
    ]
    content = "\r\n".join(["﻿whatever", *lines[:3], "", "  ", *lines[3:]])
    (tmp_path / "a.csv").write_bytes(content.encode())
    assert read_line_texts(spark, tmp_path) == lines


def test_skips_only_header_when_file_spans_partitions(spark, tmp_path):
    lines = [f"CU-{i},DE" for i in range(2000)]
    (tmp_path / "a.csv").write_text("\n".join(["CID,CNTRY", *lines]))
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert sorted(read_line_texts(spark, tmp_path)) == sorted(lines)


def test_finds_extract_files_and_folders_case_insensitively(spark, tmp_path):
    for path in (
        "source_crm/cust_info.csv",
        "source_erp/LOC_A101.CSV",
        "sales_details/2024/part1.csv",
        "notes.csv",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("header\n")
    (tmp_path / "prd_info").mkdir()
    paths_by_table = {
        table: paths
        for table, paths in find_files(spark, str(tmp_path)).items()
        if paths
    }
    assert paths_by_table == {
        CUSTOMERS: [f"{tmp_path}/source_crm/cust_info.csv"],
        LOCATIONS: [f"{tmp_path}/source_erp/LOC_A101.CSV"],
        SALES: [f"{tmp_path}/sales_details"],
    }


def test_compressed_extracts_are_found_and_read(spark, tmp_path):
    (tmp_path / "loc_a101.csv.gz").write_bytes(
        gzip.compress(b"CID,CNTRY\r\nCU-1,DE\r\n")
    )
    assert read_line_texts(spark, *find_files(spark, str(tmp_path))[LOCATIONS]) == [
        "CU-1,DE"
    ]


def test_restored_files_preserve_header_and_line_order_with_crlf(spark, tmp_path):
    delivery_date = date(2024, 12, 31)
    lines = ["CID,CNTRY", "é, b ", "", '"c",d']
    records = [
        (delivery_date, "loc_a101", 4, *line) for line in enumerate(lines, start=1)
    ]
    restore_deliveries(
        create_df(spark, reversed(records), ARCHIVE_SCHEMA), str(tmp_path / "out")
    )
    (file,) = (tmp_path / "out").rglob("part-*")
    assert file.read_bytes() == "".join(f"{line}\r\n" for line in lines).encode()


def test_multipart_extract_is_read_as_one_source_file(spark, tmp_path):
    delivery_date = date(2024, 12, 31)
    lines = [f"{i},,,,,," for i in range(25)]
    records = [
        (delivery_date, "prd_info", 1, *line)
        for line in enumerate(["header", *lines], start=1)
    ]
    folders = restore_deliveries(
        create_df(spark, records, ARCHIVE_SCHEMA),
        str(tmp_path / "out"),
        lines_per_volume=10,
    )
    lines_df = read_lines(spark, find_files(spark, folders[delivery_date])[PRODUCTS])
    assert len(list((tmp_path / "out").rglob("part-*"))) == 3
    assert row_multiset(lines_df.select("line_text")) == row_multiset(zip(lines))
    assert lines_df.select("source_file").distinct().count() == 1


@pytest.mark.parametrize("first_line", ["", " ", "\t", "CU-0,DE"])
def test_skips_only_first_line_of_each_file_in_a_single_task(
    spark, tmp_path, first_line
):
    lines = ["CU-0,DE", "\t", "\x0b", "CU-1,US"]
    for i in range(5):
        (tmp_path / f"{i}.csv").write_bytes("\r\n".join([first_line, *lines]).encode())
    single_task_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with override_settings(spark, single_task_conf):
        assert read_line_texts(spark, tmp_path) == lines * 5

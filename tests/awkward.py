"""Generate a small dataset in which nearly every row is an edge case. All names and malformed lines are synthetic.

Values are drawn from small pools, so nulls, ties, duplicate rows and hot keys often occur together.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime

from cupel.schemas import (
    ARCHIVE_NAME,
    BRONZE_SCHEMAS,
    CATEGORIES,
    CHANGE_BATCH_NAMES,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_NAMES,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

_IDS = [None, -1, 0, 2**40, *[7] * 12, *range(1, 30)]
_CUSTOMER_NUMBERS = [f"CU{number}" for number in range(14)]
_NAMES = [
    "Ann",
    "Ann",
    "ann",
    "Anna",
    " Ann",
    "Ann ",
    "\tAnn",
    "Änn",
    "Анна",
    '"A"',
    "A😀n",
    "",
    "  ",
    None,
]
_DATES = [
    None,
    date(2020, 2, 29),
    date(2023, 5, 1),
    date(2023, 5, 1),
    date(2023, 5, 2),
    date(2024, 12, 31),
]
_BIRTHDATES = [
    None,
    date(1900, 1, 1),
    date(1923, 12, 31),
    date(1924, 1, 1),
    date(2025, 1, 1),
    date(2025, 1, 2),
    *[date(1984, 2, 29)] * 8,
]
# The last timestamp falls in a daylight saving time gap in the test session's time zone.
_TIMESTAMPS = [
    None,
    datetime(2020, 1, 1),
    datetime(2020, 1, 1, 18),
    datetime(2023, 3, 1),
    datetime(2024, 2, 29),
    datetime(2024, 9, 29, 2, 30),
]
_PRODUCT_KEYS = [
    None,
    "",
    "AA",
    "aa-bb-p1",
    "AA-BB-P1 ",
    " AA-BB-P1",
    "CC-DD-P2",
    "ZZ-ZZ-P3",
    "AA-BB-É1",
    *["AA-BB-P1"] * 8,
    *(f"{'AA-BB' if number % 2 else 'EE-FF'}-P{number}" for number in range(2, 12)),
]
_SALES_PRODUCT_KEYS = [
    None,
    "",
    "p1",
    "P1 ",
    " P1",
    "NONE",
    "é1",
    *["P1"] * 8,
    *["P2", "P3"] * 4,
    *(f"P{n}" for n in range(4, 11)),
]
_ORDER_NUMBERS = [
    None,
    "",
    "so1",
    "SO1 ",
    *["SO1"] * 20,
    *(f"SO{number}" for number in range(2, 45)),
]
_INTEGER_DATES = [
    None,
    0,
    -1,
    5489,
    -2023010,
    202301011,
    20230230,
    19000229,
    20231301,
    10000101,
    18991231,
    20500102,
    *[
        20140228,
        20140301,
        20230228,
        20230301,
        20231215,
        20240229,
        20240301,
        20240630,
        20240701,
        20241231,
    ]
    * 3,
]
_AMOUNTS = [None, 0, -20, -25, 1, 25, 2000, 2**31 - 1, -(2**31), *[10, 20] * 6]

_COLUMN_VALUE_POOLS = {
    CUSTOMERS: (
        _IDS,
        ["", " ", "cu1", "CU1 ", " CU1", *_CUSTOMER_NUMBERS],
        _NAMES,
        ["Lee"] * 20 + _NAMES,
        ["S", "M", " s", "m ", "Single", "", None],
        ["F", "M", "f ", "Female", "U", None, None],
        _DATES,
    ),
    PRODUCTS: (
        _IDS,
        _PRODUCT_KEYS,
        ["Tent", " Tent", "Stove ", "  ", None],
        [None, 0, -3, 5, 5, 9],
        ["M ", "r", " S", "T", "X", None],
        _TIMESTAMPS,
        _TIMESTAMPS,
    ),
    SALES: (
        _ORDER_NUMBERS,
        _SALES_PRODUCT_KEYS,
        [*_IDS, 999],
        *[_INTEGER_DATES] * 3,
        _AMOUNTS,
        [None, 0, -1, -2, 1, 2, 2, 2],
        _AMOUNTS,
    ),
    DEMOGRAPHICS: (
        [
            None,
            "NAS",
            "NASNASCU1",
            " NASCU2",
            "nascu3",
            "CU4 ",
            *_CUSTOMER_NUMBERS,
            *(f"NAS{number}" for number in _CUSTOMER_NUMBERS),
        ],
        _BIRTHDATES,
        ["F", "M", "Female", " male ", "?", "", None],
    ),
    LOCATIONS: (
        [
            None,
            "-",
            "C-U-1",
            "cu-2 ",
            "CU_3",
            "ZZ-9",
            *(number.replace("U", "U-") for number in _CUSTOMER_NUMBERS),
        ],
        ["DE", " de ", "US", "usa", "France", "france ", "n/a", " ", None],
    ),
    CATEGORIES: (
        ["AA_BB", "aa_bb ", "CC_DD", "EE_FF", "EE_FF", "UN_US", None],
        ["Shelter", " Shelter", "Kitchen", None],
        ["Tents", " Mats", None],
        ["Yes", " No", None],
    ),
}
_ROW_COUNTS = {
    CUSTOMERS: 90,
    PRODUCTS: 50,
    SALES: 500,
    DEMOGRAPHICS: 18,
    LOCATIONS: 15,
    CATEGORIES: 6,
}
_MALFORMED_LINES = [
    "\t",
    "a;b;c",
    '"a,b",c,d,e,f,g,h,i,j',
    "1.5,,,,,,",
    ",2023-02-30,",
    "x" * 51 + ",",
    ",,,2147483648,,,,,",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Sequence]]:
    """Generate rows for every table in a data folder."""
    rng = random.Random(seed)
    tables = {name: _rows(rng, name, count) for name, count in _ROW_COUNTS.items()}
    tables |= {
        batch: _rows(rng, name, 20) for name, batch in CHANGE_BATCH_NAMES.items()
    }
    return {**tables, ARCHIVE_NAME: _generate_archive(rng)}


def to_csv_line(row: Sequence) -> str:
    """Serialize a row in the CSV format used by the extracts."""
    return ",".join(
        "" if value is None else str(value).removesuffix(" 00:00:00") for value in row
    )


def _rows(rng: random.Random, table_name: str, count: int) -> list[Sequence]:
    rows = [
        tuple(map(rng.choice, _COLUMN_VALUE_POOLS[table_name])) for _ in range(count)
    ]
    return rows + rng.sample(rows, count // 6)


def _generate_archive(rng: random.Random) -> list[Sequence]:
    """Generate five deliveries, in order: valid, corrupt sales file, no known extract, missing locations, valid."""
    records = [
        (date(2024, 12, 3), "notes", 1, 2, "a,b"),
        (date(2024, 12, 5), "LOC_A101", 1, 2, "CU-1,DE"),
        (date(2024, 12, 5), "loc_a101.csv", 1, 2, "CU-1,DE"),
        (date(2024, 12, 6), "", 1, 1, ""),
        # A file with no header row.
        (date(2024, 12, 6), "loc_a101", -3, 0, "CU-2,US"),
        (date(2024, 12, 6), "loc_a101", -3, 2**40, "CU-3,US"),
    ]
    for name, extract in EXTRACT_NAMES.items():
        csv_lines = [
            to_csv_line(row) for row in _rows(rng, name, _ROW_COUNTS[name] // 2)
        ]
        for day in (1, 2, 5, 6):
            if (day, name) == (5, LOCATIONS):
                continue
            for file_no in (1, 2):
                num_malformed = (
                    11
                    if (day, name, file_no) == (2, SALES, 2)
                    else rng.choice([0, 6, 10])
                )
                lines = [
                    *rng.sample(csv_lines, len(csv_lines) * 2 // 3),
                    *rng.choices(_MALFORMED_LINES, k=num_malformed),
                    "",
                    " ",
                ]
                rng.shuffle(lines)
                header = rng.choice(
                    [",".join(BRONZE_SCHEMAS[name].names).upper(), "anything", ""]
                )
                numbered_lines = enumerate([header, *lines], start=1)
                records += [
                    (date(2024, 12, day), extract, file_no, *line)
                    for line in numbered_lines
                ]
    return records

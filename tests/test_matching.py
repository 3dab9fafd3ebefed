"""Check that the record linkage model finds duplicates injected into synthetic customer data."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from cupel.matching.jobs import customer_match_model
from cupel.operators.tiles import expand_member_pairs
from cupel.plain_sql import build_plain_sql
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from tests.support import create_df, connect_duckdb, write_data_folder

NUM_PEOPLE = 3000
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "vas",
    "zo",
    "bre",
    "din",
    "pha",
    "sul",
    "ge",
]


def generate_person(rng):
    first_name, last_name = (
        "".join(rng.choices(SYLLABLES, k=size)).title() for size in (2, 3)
    )
    birthdate = date(1950, 1, 1) + timedelta(rng.randrange(18_000))
    return {
        "first": first_name,
        "last": last_name,
        "born": birthdate,
        "gender": rng.choice("FM"),
        "country": rng.choice("ABC"),
    }


def make_fuzzy_duplicate(person, index):
    perturbations = [
        {},
        {"first": person["first"].upper(), "country": None},
        {"first": "X" + person["first"][1:]},
        {"last": person["last"][:-1], "gender": None},
        {"last": person["last"][:-2] + person["last"][:-3:-1]},
    ]
    return person | perturbations[index % len(perturbations)]


def write_people(folder, people):
    tables = {CUSTOMERS: [], DEMOGRAPHICS: [], LOCATIONS: []}
    for customer_id, person in enumerate(people):
        create_date = date(2000, 1, 1) + timedelta(customer_id)
        tables[CUSTOMERS].append(
            (
                customer_id,
                f"CU{customer_id}",
                person["first"],
                person["last"],
                "S",
                None,
                create_date,
            )
        )
        tables[DEMOGRAPHICS].append(
            (f"CU{customer_id}", person["born"], person["gender"])
        )
        tables[LOCATIONS].append((f"CU-{customer_id}", person["country"]))
    return write_data_folder(folder, **tables)


def test_merges_duplicates_and_keeps_distinct_customers_separate(spark, tmp_path):
    rng = random.Random(0)
    people = [generate_person(rng) for _ in range(NUM_PEOPLE)]
    duplicates = [
        make_fuzzy_duplicate(person, i) for i, person in enumerate(people[:200])
    ]
    data_dir = write_people(tmp_path, people + duplicates)
    rows = {
        row.customer_id: row for row in customer_match_model(spark, data_dir).collect()
    }

    matched_ids = [
        i for i in range(len(duplicates)) if rows[NUM_PEOPLE + i].master_id == i
    ]
    false_positives = [i for i in range(NUM_PEOPLE) if rows[i].master_id != i]
    assert len(matched_ids) >= 0.97 * len(duplicates)
    assert len(false_positives) <= 2
    assert all(
        rows[NUM_PEOPLE + i].country == people[i]["country"] for i in matched_ids
    )


def test_links_only_rare_names_when_birthdate_is_missing(spark, tmp_path):
    rng = random.Random(2)
    people = [generate_person(rng) for _ in range(NUM_PEOPLE)]
    duplicates = [person | {"born": None} for person in people[:100]] + people[100:200]
    same_name_people = [
        generate_person(rng) | {"first": "Common", "last": "Name"} for _ in range(5)
    ]
    data_dir = write_people(
        tmp_path,
        [*people, *duplicates, *same_name_people, same_name_people[0] | {"born": None}],
    )
    rows = {
        row.customer_id: row for row in customer_match_model(spark, data_dir).collect()
    }

    matched_ids = [
        i for i in range(100) if rows[NUM_PEOPLE + i].birthdate == people[i]["born"]
    ]
    assert len(matched_ids) >= 90
    assert {
        row.cluster_size for row in rows.values() if row.first_name == "Common"
    } == {1}


def test_links_missing_and_mistyped_birthdates_unless_name_is_common(spark, tmp_path):
    rng = random.Random(3)
    people = [generate_person(rng) for _ in range(NUM_PEOPLE)]
    no_birthdate = [person | {"born": None} for person in people[:50]]
    no_birthdate_or_country = [person | {"country": None} for person in no_birthdate]
    for person in people[50:100]:
        person["born"] = person["born"].replace(day=12)
    mistyped_birthdate = [
        record | {"born": record["born"].replace(day=(13, 21)[i % 2])}
        for i, record in enumerate(people[50:100])
    ]
    same_name_people = [
        generate_person(rng) | {"first": "Common", "last": "Name"} for _ in range(300)
    ]
    all_records = [
        *people,
        *no_birthdate,
        *no_birthdate_or_country,
        *mistyped_birthdate,
        *people[100:200],
        *same_name_people,
        same_name_people[0] | {"born": None},
    ]
    rows = {
        row.customer_id: row
        for row in customer_match_model(
            spark, write_people(tmp_path, all_records)
        ).collect()
    }

    assert (
        sum(
            rows[NUM_PEOPLE + i].master_id == rows[NUM_PEOPLE + 50 + i].master_id == i
            for i in range(50)
        )
        >= 45
    )
    assert sum(rows[NUM_PEOPLE + 50 + i].master_id == i for i in range(50, 100)) >= 48
    assert rows[len(all_records) - 1].cluster_size == 1
    assert (
        sum(
            row.master_id != row.customer_id
            for row in rows.values()
            if row.first_name == "Common"
        )
        <= 6
    )


def test_pair_expansion_of_large_group_avoids_partition_skew(spark):
    members_df = spark.range(3000).selectExpr("'same' AS group", "id AS member")
    pairs_df = expand_member_pairs(
        create_df(spark, [("same", "same")], "group_a string, group_b string"),
        members_df,
    )
    partition_stats = (
        pairs_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum(col("b") - col("a")))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 4_498_500
    assert sum(row[2] for row in partition_stats) == sum(
        gap * (3000 - gap) for gap in range(3000)
    )
    assert max(row[1] for row in partition_stats) < 2 * 4_498_500 / 8


def test_thousands_of_exact_duplicates_form_one_cluster(spark, tmp_path):
    rng = random.Random(1)
    people = [generate_person(rng)] * 2000 + [generate_person(rng) for _ in range(4000)]
    rows = (
        customer_match_model(spark, write_people(tmp_path, people))
        .filter("customer_id < 2000")
        .collect()
    )
    assert {(row.master_id, row.cluster_size) for row in rows} == {(0, 2000)}


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_every_customer_gets_exactly_one_master_record(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = customer_match_model(spark, data_dir).collect()
    expected_ids = (
        connect_duckdb(data_dir)
        .sql(f"SELECT cst_id FROM ({build_plain_sql('silver_crm_cust_info')})")
        .fetchall()
    )
    assert sorted((row.customer_id,) for row in rows) == sorted(expected_ids)
    assert len({(row.master_id, *row[4:]) for row in rows}) == len(
        {row.master_id for row in rows}
    )

"""Tests for street name matching, using synthetic suburbs and the property IDs of realistic data as ground truth."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, count, product
from string import ascii_uppercase

import pytest
from pyspark.sql import functions as F

from lotledger.functions.streets import typo_patterns
from lotledger.matching import queries, spellings
from lotledger.schemas import STRING, schema
from lotledger.sources.storage import materialize
from tests.compare import assert_rows_equal, fetch_sql_records
from tests.samples import read_rows, sale, make_staged_sales, table, write_data_dir


def make_street_sales(
    name: str | None, sales: int, _id_counter=count(), **overrides
) -> list[dict]:
    """Build sales on one street, each with a unique property ID, street number and date unless overridden."""
    return [
        sale(street_name=name, contract_date=datetime(2001, 1, 1) + timedelta(number))
        | {"property_id": str(number), "street_no": str(number), **overrides}
        for number in (next(_id_counter) for _ in range(sales))
    ]


def is_one_typo_apart(left: str, right: str) -> bool:
    if len(left) != len(right):
        shorter, longer = sorted([left, right], key=len)
        return any(
            longer[:i] + longer[i + 1 :] == shorter and not longer[i].isdigit()
            for i in range(len(longer))
        )
    diff_indices = [i for i in range(len(left)) if left[i] != right[i]]
    left_diff, right_diff = (
        word[diff_indices[0] : diff_indices[-1] + 1] for word in (left, right)
    )
    return (left_diff + right_diff).isalpha() and (
        len(left_diff) == 1 or (len(left_diff) == 2 and left_diff == right_diff[::-1])
    )


def test_stems_share_pattern_iff_one_typo_apart(spark):
    stems = sorted(
        "".join(letters)
        for length in range(5)
        for letters in product("ABÉ1", repeat=length)
    )
    stems_df = table(spark, [{"stem": stem} for stem in stems], schema(stem=STRING))
    positions_df = stems_df.select(
        "stem", F.explode(F.sequence(F.lit(1), F.length("stem") + 1)).alias("position")
    )
    blocks = defaultdict(set)
    for stem, patterns in positions_df.select(
        "stem", typo_patterns(F.col("stem"), F.col("position"))
    ).collect():
        for pattern in filter(None, patterns):
            blocks[pattern].add(stem)
    candidate_pairs = {
        pair for block in blocks.values() for pair in combinations(sorted(block), 2)
    }
    assert candidate_pairs == {
        pair for pair in combinations(stems, 2) if is_one_typo_apart(*pair)
    }


@pytest.mark.usefixtures("either_join")
def test_matches_spelling_variants_to_canonical_street_names(spark):
    rows = [
        *make_street_sales("HARBOUR ST", 40, property_id="corner"),
        *make_street_sales("Harbour Street.", 9),
        *make_street_sales("HARBOR STREET", 2),
        *make_street_sales("HRABOR ST", 1),
        *make_street_sales("HARBOUR WAY", 1, property_id="corner"),
        *make_street_sales("ELM RD", 30, property_id="elms"),
        *make_street_sales("ELN RD", 1, property_id="elms"),
        # The remaining rows are either distinct streets or too incomplete to match.
        *make_street_sales("HARBOUR LN", 1),
        *make_street_sales("BARBOUR ST", 20),
        *make_street_sales("HARBOR ST", 1, postcode="2001"),
        *make_street_sales("OAK RD", 30),
        *make_street_sales("OAT RD", 1),
        *make_street_sales("NORTH 11TH AVE", 30),
        *make_street_sales("NORTH 12TH AVE", 1),
        *make_street_sales("HARBOR ST", 1, locality=None),
        *make_street_sales(None, 1),
        *make_street_sales("", 1),
    ]
    matches_df = spellings.match_street_spellings(
        materialize(make_staged_sales(spark, rows))
    )
    assert_rows_equal(
        matches_df.filter("match != 'exact'").select(
            "street_name", "matched_street_name", "match", "sales"
        ),
        [
            ("HARBOUR STREET.", "HARBOUR ST", "abbreviation", 9),
            ("HARBOR STREET", "HARBOUR ST", "misspelling", 2),
            ("HRABOR ST", "HARBOUR ST", "misspelling", 1),
            ("HARBOUR WAY", "HARBOUR ST", "wrong_kind", 1),
            ("ELN RD", "ELM RD", "misspelling", 1),
        ],
    )


def test_detects_duplicate_sales_and_split_properties_across_spellings(spark):
    shared_fields = {"street_no": "9000", "contract_date": datetime(2020, 5, 5)}
    rows = [
        *make_street_sales("HARBOUR ST", 30),
        *make_street_sales("HARBOUR ST", 1, property_id="old", **shared_fields),
        *make_street_sales("HARBOR ST", 1, property_id="new", **shared_fields),
        # Exact matching already detects this pair, so it does not count as a spelling duplicate.
        *make_street_sales(
            "HARBOUR STREET", 2, **shared_fields | {"street_no": "9001"}
        ),
    ]
    sales_df = materialize(make_staged_sales(spark, rows))
    report_df = spellings.variant_report(sales_df).select(
        "street_name", "duplicate_sales", "split_properties"
    )
    assert_rows_equal(report_df, [("HARBOR ST", 1, 1), ("HARBOUR STREET", 0, 0)])
    canonical_df = spellings.with_canonical_street(
        sales_df, spellings.match_street_spellings(sales_df)
    )
    duplicates_df = spellings.find_spelling_duplicates(canonical_df).drop(
        *spellings.DUPLICATE_SALE_KEY
    )
    assert_rows_equal(duplicates_df, [(2, "HARBOR ST", "HARBOUR ST", "new", "old")])
    assert_rows_equal(
        spellings.split_properties(canonical_df),
        [("SAMPLETOWN", "2000", "HARBOUR ST", "9000", 2, 2, 1)],
    )


def test_most_properties_resolve_to_one_canonical_street_name(spark, given_dir):
    variants = queries.address_variant_matching(spark, given_dir).collect()
    canonical_names = {tuple(row[:3]): row.matched_street_name for row in variants}
    spellings_by_property = defaultdict(set)
    for row in fetch_sql_records("stage_sales", given_dir):
        spelling = tuple(row[name] for name in spellings.SPELLING)
        if row["property_id"] and None not in spelling:
            spellings_by_property[row["property_id"], spelling[:2]].add(spelling)
    resolved = [
        len({canonical_names.get(name, name[2]) for name in names}) == 1
        for names in spellings_by_property.values()
        if len(names) > 1
    ]
    assert len(resolved) > 100
    assert sum(resolved) >= 0.9 * len(resolved)


@pytest.fixture(scope="module")
def relodged_dir(given_dir, tmp_path_factory) -> str:
    """Write a data directory whose ledger also includes relodged sales with re-entered addresses."""
    rows = read_rows(given_dir, "sale_ledger") + read_rows(given_dir, "relodged_sales")
    return write_data_dir(tmp_path_factory.mktemp("relodged"), sale_ledger=rows)


@pytest.fixture(scope="module")
def houses(spark, relodged_dir) -> dict[tuple, list[dict]]:
    """Group staged sales by address, using canonical street names."""
    variants = queries.address_variant_matching(spark, relodged_dir).collect()
    canonical_names = {tuple(row[:3]): row.matched_street_name for row in variants}
    sales_by_address = defaultdict(list)
    for row in fetch_sql_records("stage_sales", relodged_dir):
        spelling = tuple(row[name] for name in spellings.SPELLING)
        if None not in (*spelling, row["street_number"]):
            sales_by_address[
                *spelling[:2],
                canonical_names.get(spelling, spelling[2]),
                row["street_number"],
            ].append(row)
    return sales_by_address


def test_spelling_duplicates_match_brute_force(spark, relodged_dir, houses):
    sales_by_key, expected = defaultdict(list), []
    for address, rows in houses.items():
        for row in rows:
            sales_by_key[*address, row["unit_number"], row["contract_date"]].append(row)
    for sale_key, rows in sales_by_key.items():
        names, ids = (
            {row[column] for row in rows} for column in ("street_name", "property_id")
        )
        if sale_key[-1] and len(names) > 1:
            expected.append(
                (*sale_key, len(rows), min(names), max(names), min(ids), max(ids))
            )
    assert len(expected) > 20
    assert_rows_equal(queries.respelt_duplicate_sales(spark, relodged_dir), expected)


def test_properties_split_by_spelling_match_brute_force(spark, relodged_dir, houses):
    expected = []
    for address, rows in houses.items():
        ids_by_spelling = defaultdict(set)
        for row in (row for row in rows if row["property_id"]):
            ids_by_spelling[row["street_name"]].add(row["property_id"])
        total_ids = len(set().union(*ids_by_spelling.values()))
        max_ids_per_spelling = max(map(len, ids_by_spelling.values()), default=0)
        if total_ids > max_ids_per_spelling:
            expected.append(
                (*address, len(ids_by_spelling), total_ids, max_ids_per_spelling)
            )
    assert len(expected) > 20
    assert_rows_equal(queries.respelt_split_properties(spark, relodged_dir), expected)


def test_distinct_streets_are_rarely_merged(spark):
    """Each synthetic street has a neighbour whose name differs by one letter, and about 1 in 30 sales has a typo."""
    rng, rows, ground_truth = random.Random(3), [], {}

    def add_typo(stem: str) -> str:
        position = rng.randrange(len(stem))
        return (
            stem[:position]
            + rng.choice(sorted(set(ascii_uppercase) - {stem[position]}))
            + stem[position + 1 :]
        )

    for stem in (
        "".join(rng.choices(ascii_uppercase, k=rng.randint(3, 10))) for _ in range(100)
    ):
        for true_stem in (stem, add_typo(stem)):
            for _ in range(rng.randint(1, 80)):
                recorded_name = (
                    f"{add_typo(true_stem) if rng.random() < 1 / 30 else true_stem} RD"
                )
                ground_truth.setdefault(recorded_name, true_stem)
                rows += make_street_sales(
                    recorded_name, 1, property_id=f"{true_stem} {rng.randrange(10)}"
                )
            ground_truth[f"{true_stem} RD"] = true_stem
    matches = spellings.match_street_spellings(
        materialize(make_staged_sales(spark, rows))
    ).collect()
    false_matches = [
        row
        for row in matches
        if ground_truth[row.street_name] != ground_truth[row.matched_street_name]
    ]
    typos = [
        row
        for row in matches
        if row.street_name != f"{ground_truth[row.street_name]} RD"
    ]
    assert sum(row.sales for row in false_matches) < 0.005 * len(rows)
    assert sum(
        row.matched_street_name == f"{ground_truth[row.street_name]} RD"
        for row in typos
    ) > 0.85 * len(typos)

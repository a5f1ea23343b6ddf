"""Test approximate aggregates against exact values, and price indexes against a reference least-squares fit."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np

from lotledger.analytics import indexes, queries, resales
from tests.compare import assert_rows_equal, fetch_sql_records
from tests.samples import sale, make_staged_sales

YEARS = range(2001, 2025)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    regions = {
        row["postcode"]: row["gccsa_name"]
        for row in fetch_sql_records("dominant_region", data_dir)
    }
    groups = defaultdict(list)
    for row in fetch_sql_records("priced_sales", data_dir):
        groups[row["year"], regions.get(row["postcode"]), row["property_type"]].append(
            float(row["sale_price"])
        )
    actual = queries.approx_price_quantiles(spark, data_dir).collect()
    assert Counter(tuple(row[:4]) for row in actual) == Counter(
        (*key, len(prices)) for key, prices in groups.items()
    )
    for row in actual:
        prices = sorted(groups[tuple(row[:3])])
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            rank_bounds = (
                math.floor((quantile - 0.01) * len(prices)),
                math.ceil((quantile + 0.01) * len(prices)) + 1,
            )
            low, high = (
                prices[min(max(rank, 1), len(prices)) - 1] for rank in rank_bounds
            )
            assert low <= estimate <= high


def test_approx_distinct_properties_are_within_three_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in fetch_sql_records("stage_sales", data_dir):
        if (
            row["contract_date"]
            and row["lga_code"] is not None
            and row["property_id"] != ""
        ):
            lga = row["lga_code"]
            year = row["contract_date"].year
            for key in (
                ("lga_year", lga, year),
                ("lga", lga, None),
                ("year", None, year),
                ("all", None, None),
            ):
                groups[key].append(row["property_id"])
    actual = queries.approx_distinct_properties(spark, data_dir).collect()
    assert Counter(tuple(row[:4]) for row in actual) == Counter(
        (*key, len(ids)) for key, ids in groups.items()
    )
    for row in actual:
        assert math.isclose(
            row.properties, len(set(groups[tuple(row[:3])])), rel_tol=0.03, abs_tol=1
        )


def fit_least_squares_index(
    equations: list[tuple[dict, float]],
) -> dict[int, float | None]:
    """Fit all unknowns jointly by least squares and return each year's index, or None if it is unidentifiable."""
    unknowns = list(
        {*YEARS[1:], *[name for terms, _ in equations for name in terms]} - {YEARS[0]}
    )
    design = np.array(
        [[terms.get(name, 0.0) for name in unknowns] for terms, _ in equations]
    )
    gram_pinv = np.linalg.pinv(design.T @ design, rcond=1e-11, hermitian=True)
    coefs = gram_pinv @ design.T @ [value for _, value in equations]
    identifiable = np.isclose((gram_pinv @ design.T @ design).diagonal(), 1)
    fitted = {
        name: 100 * math.exp(coef)
        for name, coef, is_identifiable in zip(unknowns, coefs, identifiable)
        if is_identifiable
    }
    return {year: fitted.get(year) for year in YEARS} | {YEARS[0]: 100.0}


def test_repeat_sales_index(spark, data_dir):
    equations = []
    for row in fetch_sql_records("repeat_sale_appreciation", data_dir):
        purchase_year = row["previous_date"].year
        sale_year = row["contract_date"].year
        if purchase_year != sale_year and purchase_year in YEARS and sale_year in YEARS:
            equations.append(
                (
                    {purchase_year: -1, sale_year: 1},
                    math.log(row["sale_price"] / row["previous_price"]),
                )
            )
    pair_counts = Counter(year for terms, _ in equations for year in terms)
    expected = [
        (year, pair_counts[year], index)
        for year, index in fit_least_squares_index(equations).items()
    ]
    assert_rows_equal(queries.repeat_sales_index(spark, data_dir), expected)


def test_mix_adjusted_index(spark, data_dir):
    equations = []
    for row in fetch_sql_records("priced_sales", data_dir):
        stratum = tuple(row[name] for name in indexes.STRATUM_KEYS)
        if None not in stratum and row["sale_price"] > 0 and row["year"] in YEARS:
            equations.append(
                ({stratum: 1, row["year"]: 1}, math.log(row["sale_price"]))
            )
    sale_counts = Counter(name for terms, _ in equations for name in terms)
    expected = [
        (year, sale_counts[year], index)
        for year, index in fit_least_squares_index(equations).items()
    ]
    assert_rows_equal(queries.mix_adjusted_price_index(spark, data_dir), expected)


def test_index_is_null_for_years_disconnected_from_base_year(spark):
    history = [
        ("a", 2001, 100),
        ("a", 2003, 150),
        ("b", 2002, 600),
        ("b", 2003, 750),
        ("c", 2004, 7),
        ("c", 2005, 9),
    ]
    rows = [
        sale(
            property_id=property_id,
            locality=property_id,
            contract_date=datetime(year, 6, 1),
            sale_price=price,
        )
        for property_id, year, price in history
    ]
    expected = [
        (2001, 1, 100.0),
        (2002, 1, 120.0),
        (2003, 2, 150.0),
        (2004, 1, None),
        (2005, 1, None),
        (2006, 0, None),
    ]
    assert_rows_equal(
        indexes.compute_mix_adjusted_index(make_staged_sales(spark, rows), last=2006),
        expected,
    )
    assert_rows_equal(
        indexes.repeat_sales_index(
            resales.resales(make_staged_sales(spark, rows)), last=2006
        ),
        expected,
    )

"""Unit tests for the column functions."""

import hashlib
import math
import random
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lotledger.functions import classify, keys, numbers, streets, text, times
from lotledger.models.calendar import FIRST_DAY, LAST_DAY, dim_dates
from lotledger.schemas import TIMESTAMP_NTZ, STRING, schema
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import MAX_INT64, sale, table


def apply(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type=STRING,
) -> dict:
    df = table(spark, [{"value": value} for value in values], schema(value=data_type))
    return dict(
        collect_rows(
            df.repartition(1).select("value", column_fn(F.col("value")).alias("result"))
        )
    )


def generate_random_strings(
    alphabet: Iterable[str], max_tokens: int, prefix: str = ""
) -> set[str]:
    rng = random.Random(3)
    return {
        prefix + "".join(rng.choices(list(alphabet), k=rng.randint(0, max_tokens)))
        for _ in range(20_000)
    }


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_text_cleaning(spark):
    expected = {
        None: None,
        "": None,
        " \t\xa0\u3000": None,
        "\u2028a b\x85": "a b",
        "\u200bx": "\u200bx",
    }
    assert apply(spark, text.strip_to_null, expected) == expected
    expected = {" ": "", " crèche\t": "CRÈCHE"}
    assert apply(spark, text.strip_upper, expected) == expected
    expected = {
        " 0200\xa0": "0200",
        "": None,
        "20 00": None,
        "２０００": None,
        "2000.0": None,
        "+200": None,
    }
    assert apply(spark, text.digits_or_null, expected) == expected


@pytest.mark.usefixtures("either_ansi_mode")
def test_integer_parsing(spark):
    expected = {
        "123": 123,
        " 123\t": 123,
        "0.5": 0,
        "1.5": 2,
        "2.5": 2,
        "-1.5": -2,
        "1e3": 1000,
        "+5.": 5,
        ".5": 0,
    }
    expected |= {
        "1e-999999999": 0,
        "0e999": 0,
        str(MAX_INT64): MAX_INT64,
        "9007199254740993.5": 9007199254740994,
    }
    expected |= dict.fromkeys(
        [
            "",
            "abc",
            "1,000",
            "nan",
            "0x10",
            "1_000",
            "12 3",
            "1d",
            "1e400",
            "inf",
            "1e19",
            None,
        ]
    )
    assert apply(spark, numbers.whole_number, expected) == expected


@pytest.mark.usefixtures("either_ansi_mode")
def test_number_parsing_matches_decimal_arithmetic_on_random_input(spark):
    inputs = generate_random_strings(
        [*"0159+-.eE d", "inf", "Infinity", "922337203685477580", "8"], 4
    )
    inputs = {value for value in inputs if len(value.lower().partition("e")[2]) < 6}
    expected_ints = {
        value: brute_force.ledger_value("sale_price", value) for value in inputs
    }
    expected_floats = {
        value: brute_force.lenient_value("sale_price", value) for value in inputs
    }
    assert (
        math.inf in expected_floats.values() and MAX_INT64 - 2 in expected_ints.values()
    )
    assert apply(spark, numbers.whole_number, inputs) == expected_ints
    assert apply(spark, numbers.real_number, inputs) == expected_floats
    assert apply(spark, numbers.is_oversized, inputs) == {
        value: brute_force.overflows_int64(value) for value in inputs
    }


@pytest.mark.usefixtures("either_ansi_mode")
def test_date_parsing_matches_brute_force(spark):
    suffixes = [
        f"{number:0{digits}}" for digits in range(1, 5) for number in range(10**digits)
    ]
    inputs = [year + suffix for year in ("2023", "2024") for suffix in suffixes]
    inputs += [
        "",
        "2024",
        " 20240131",
        "20240131 ",
        "20240131\n",
        "2024-01-31",
        "２０２４0131",
        "202401311",
    ]
    actual = apply(spark, times.compact_date, inputs)
    assert actual == {
        value: brute_force.parse_datetime(value, with_clock=False) for value in inputs
    }
    assert [actual[value].date() for value in ("2024111", "2024110", "202411")] == [
        date(2024, 11, 1),
        date(2024, 1, 10),
        date(2024, 1, 1),
    ]


def test_datetime_parsing_matches_brute_force(spark):
    parts = ["", "0", "1", "00", "02", "23", "24", "59", "60", "001"]
    days = ["20231001", "2023101", "20230229"]
    separators = ["", " ", "\xa0 ", "T"]
    inputs = [
        f"{day}{sep}{hour}:{minute}"
        for day in days
        for sep in separators
        for hour in parts
        for minute in parts
    ]
    inputs += ["20231001", "20231001 02:30:07", " 20231001 02:30", "20231001 02:30 "]
    assert apply(spark, times.compact_datetime, inputs) == {
        value: brute_force.parse_datetime(value, True) for value in inputs
    }


def test_utc_conversions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2023, 10, 1, 2, 30),
        datetime(2262, 4, 11),
        datetime(1970, 1, 1) - timedelta(microseconds=1),
    ]
    epoch_seconds = {
        ts: math.floor(ts.replace(tzinfo=UTC).timestamp()) for ts in timestamps
    }
    assert apply(spark, times.unix_time, timestamps, TIMESTAMP_NTZ) == epoch_seconds
    assert apply(spark, times.utc_instant, timestamps, TIMESTAMP_NTZ) == {
        ts: ts for ts in timestamps
    }
    dates = apply(
        spark,
        lambda ts: times.to_utc_date(times.utc_instant(ts)),
        timestamps,
        TIMESTAMP_NTZ,
    )
    assert dates == {ts: ts.date() for ts in timestamps}


def test_row_and_location_keys_match_expected_hashes(spark):
    def md5(value: str) -> str:
        return hashlib.md5(value.encode()).hexdigest()

    df = table(
        spark,
        [
            sale(),
            sale(property_id="é", settlement_date=None, sale_price=-5, lga_code=None),
        ],
    )
    assert_rows_equal(
        df.withColumnRenamed("locality", "suburb").select(
            keys.row_key(), keys.location_key()
        ),
        [
            (
                md5("12020-01-15 00:00:002020-02-26 00:00:008000002000"),
                md5("2000-SAMPLETOWN-001"),
            ),
            (
                md5("é2020-01-15 00:00:00-52000"),
                md5(f"2000-SAMPLETOWN-{keys.SURROGATE_NULL}"),
            ),
        ],
    )


def test_property_type_classification(spark):
    cases = [
        (None, "14", "R", "HOUSE", None),
        (None, None, None, "HOUSE", None),
        (None, "2/14A", "R", "HOUSE", None),
        (None, "14  A", "R", "HOUSE", None),
        (None, " 14 b", "3", "Townhouse", None),
        ("", "14", "R", "UNIT/APARTMENT", None),
        ("7", "14A", None, "UNIT/APARTMENT", "TOWNHOUSE_WITH_UNIT_FLAG"),
        (None, "14", " v", "Vacant Land", None),
        (None, "14A", "V", "Vacant Land", "TOWNHOUSE_WITH_VACANTLAND_FLAG"),
        ("7", "14A", "V", "Vacant Land", "UNIT_WITH_VACANTLAND_FLAG"),
    ]
    input_schema = schema(unit=STRING, number=STRING, category=STRING)
    df = table(
        spark, [dict(zip(input_schema.names, case)) for case in cases], input_schema
    )
    columns = [F.col(name) for name in input_schema.names]
    assert_rows_equal(
        df.select(
            "*", classify.property_type(*columns), classify.property_type_flag(*columns)
        ),
        cases,
    )


def test_date_dimension_attributes_over_full_range(spark):
    def build_expected_row(day: date) -> tuple:
        parts = (
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.day,
            day.isoweekday() % 7 + 1,
            f"{day:%A}",
        )
        return int(f"{day:%Y%m%d}"), day, *parts, f"{day:%G-W%V}", int(f"{day:%Y%U}")

    days = [
        date.fromordinal(ordinal)
        for ordinal in range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
    ]
    assert len(days) == 14_974
    assert_rows_equal(dim_dates(spark), map(build_expected_row, days))


def test_street_names_split_into_stem_and_type(spark):
    def split_street_name(name: Column) -> Column:
        normalised = streets.normalise_street_name(name)
        return F.array(
            streets.extract_street_stem(
                normalised, streets.extract_street_type(normalised)
            ),
            streets.extract_street_type(normalised),
        )

    expected = {
        "O'Neil  St.": ["ONEIL", "STREET"],
        "St Kilda-Bay Road": ["STKILDABAY", "ROAD"],
        "The Crest": ["THECREST", None],
        "Avenue": ["AVENUE", None],
        "": ["", None],
    }
    assert apply(spark, split_street_name, expected) == expected

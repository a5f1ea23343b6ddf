"""Test data builders. All sales, addresses and corrupt files are synthetic."""

import io
import random
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.models.staging import stage_sales
from lotledger.schemas import INPUT_TABLES, RECORD_FILES, SALE_ARCHIVES, SALE_LEDGER

MAX_INT64 = 2**63 - 1

DEFAULT_SALE = {
    "archive_year": 2020,
    "unique_row_id": "key",
    "lga_code": "001",
    "property_id": "1",
    "processed_datetime": datetime(2020, 3, 9, 1, 5),
    "street_no": "14",
    "street_name": "EXAMPLE ST",
    "locality": "SAMPLETOWN",
    "postcode": "2000",
    "land_area_sqm": 500,
    "area_type": "M",
    "contract_date": datetime(2020, 1, 15),
    "settlement_date": datetime(2020, 2, 26),
    "sale_price": 800_000,
    "zoning": "R2",
    "property_category": "R",
    "property_description": "RESIDENCE",
}

DEFAULT_LINE_FIELDS = {
    "record_type": "B",
    "lga_code": "001",
    "property_id": "1",
    "counter": "1",
    "processed_datetime": "20200309 01:05",
    "building_name": "",
    "section_no": "",
    "street_no": "14",
    "street_name": "EXAMPLE ST",
    "locality": "SAMPLETOWN",
    "postcode": "2000",
    "land_area_sqm": "500.5",
    "area_type": "M",
    "contract_date": "20200115",
    "settlement_date": "20200226",
    "sale_price": "800000",
    "zoning": "R2",
    "property_category": "R",
    "property_description": "Residence",
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\xa0\t",
    " padded ",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "ends\r",
    "#hash",
    "null",
    "\x00\x0c",
    "Château 海景 🏠",
    "ｚ",
    "x" * 3000,
]


def sale(**overrides: object) -> dict:
    """Build a row for the ledger or yearly sales table."""
    return {**DEFAULT_SALE, **overrides}


def line(**overrides: str) -> str:
    """Build a semicolon-delimited sale record without a line terminator."""
    return ";".join({**DEFAULT_LINE_FIELDS, **overrides}.values())


def make_text_file(*lines: str) -> bytes:
    return "".join(f"{text}\r\n" for text in lines).encode()


def make_zip(*entries: tuple[str, bytes]) -> bytes:
    """Build a deterministic zip archive from (name, content) entries. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in entries:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = SALE_LEDGER
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_staged_sales(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return stage_sales(table(spark, rows))


def make_files_df(spark: SparkSession, *files: tuple[int, str, bytes]) -> DataFrame:
    """Build a record files DataFrame from (year, path, content) tuples, with IDs starting at 1."""
    return table(spark, _numbered(files, RECORD_FILES), RECORD_FILES)


def make_archives_df(spark: SparkSession, *archives: tuple[int, bytes]) -> DataFrame:
    """Build an archives DataFrame from (year, content) tuples, with IDs starting at 1."""
    rows = [(year, f"{year}.zip", content) for year, content in archives]
    return table(spark, _numbered(rows, SALE_ARCHIVES), SALE_ARCHIVES)


def write_data_dir(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables from small pools of edge-case values, so ties and duplicates are common."""
    rng = random.Random(5)
    ledger = _generate_edge_case_sales(rng, 900)
    metro = [("1GSYD", "Greater Sydney")]
    regional = [("1RNSW", "Rest of NSW"), (None, "Rest of NSW")]
    invalid = [("1GSYD", "greater sydney"), ("8X", "Elsewhere"), (None, None)]
    regions = [*metro, *regional, ("1gsyd", "Greater Sydney"), *invalid]
    area_columns = [
        f"sa{level}_{suffix}" for level in "234" for suffix in ("code", "name")
    ]
    ratios = [None, float("nan"), 0.0, 0.5, 0.5, 1.0]
    return {
        "sale_ledger": ledger,
        "yearly_sales": [
            {**row, "archive_year": rng.choice([2001, 2002, 2024])}
            for row in rng.choices(ledger, k=250) + _generate_edge_case_sales(rng, 120)
        ],
        "record_files": _numbered(
            [_generate_edge_case_file(rng) for _ in range(90)], RECORD_FILES
        ),
        "sale_archives": _numbered(
            [_generate_edge_case_archive(rng, index) for index in range(14)],
            SALE_ARCHIVES,
        ),
        "postcode_regions": [
            {
                "postcode": postcode,
                "gccsa_code_2021": code,
                "gccsa_name_2021": name,
                "ratio_from_to": rng.choice(ratios),
                "overall_quality_indicator": rng.choice(EDGE_CASE_STRINGS),
            }
            for postcode, choices in (
                ("2000", metro),
                ("0200", regional),
                ("200", invalid),
                (None, regions),
            )
            for code, name in rng.choices(choices, k=6)
        ]
        + [
            {"postcode": "2001", "gccsa_code_2021": code, "gccsa_name_2021": name}
            for code, name in regions
        ],
        "postcode_areas": [
            {
                "postcode": rng.choice(["2000", "2001", "0200", None]),
                **{name: rng.choice([None, "a", "B", "c"]) for name in area_columns},
                "ratio_from_to": rng.choice(ratios),
            }
            for _ in range(25)
        ],
        "lga_names": [
            {"lga_code": code, "lga_name": name}
            for code, name in (("001", "First"), ("1", None), ("9", "Idle"))
        ],
    }


def _numbered(rows: Iterable[tuple], schema: StructType) -> list[dict]:
    return [
        dict(zip(schema.names, (row_id, *row))) for row_id, row in enumerate(rows, 1)
    ]


def _generate_edge_case_sales(rng: random.Random, count: int) -> list[dict]:
    boundary_dates = [
        datetime(1989, 12, 31),
        datetime(1990, 1, 1),
        datetime(2030, 12, 30),
        datetime(2030, 12, 31),
    ]
    dates = [
        datetime(year, month, 1)
        for year in (2001, 2002, 2003, 2019, 2022, 2023, 2024)
        for month in (1, 3, 12)
    ]
    dates += [
        None,
        *boundary_dates,
        datetime(2204, 9, 3),
        datetime(2002, 1, 1, 23, 30),
        datetime(2023, 12, 31),
    ]
    # The first two timestamps fall in a DST gap and a DST overlap in the test session's time zone.
    timestamps = [
        datetime(2023, 10, 1, 2, 30),
        datetime(2023, 4, 2, 2, 30),
        datetime(2022, 12, 31, 23, 59),
        None,
    ]
    timestamps += [datetime(1970, 1, 1) - timedelta(microseconds=1)]
    pools = {
        "unique_row_id": [f"key{index}" for index in range(count)],
        "lga_code": [None, "001", "001", "1", " 1", "002"],
        "property_id": ["", " ", "9", "10", "010", *map(str, range(20, 60))],
        "processed_datetime": timestamps,
        "building_name": EDGE_CASE_STRINGS,
        "section_no": [None, None, None, None, "", " 7 ", "g7", "G7"],
        "street_no": [
            None,
            "",
            "14",
            "14A",
            "14 b",
            "14  B",
            "2/14A",
            " 3c",
            "LOT 5",
            *map(str, range(20, 40)),
        ],
        "street_name": [
            None,
            "",
            "Example St",
            "EXAMPLE ST",
            "EXAMPLE STREET",
            "EXMPLE ST",
            "Other Rd\xa0",
        ],
        "locality": [
            None,
            "",
            "Crèche",
            "CRÈCHE",
            " Sampletown",
            "SAMPLETOWN",
            "Third",
            "Fourth",
        ],
        "postcode": [None, "2000", "2000", "2001", "0200", "200", "9999"],
        "land_area_sqm": [None, 0, -5, 1, 450, 700, MAX_INT64],
        "area_type": [None, "M", "m ", "H", ""],
        "contract_date": dates,
        "settlement_date": dates,
        "sale_price": [
            None,
            0,
            -7,
            1,
            MAX_INT64,
            -MAX_INT64,
            5_000_000_000,
            *range(100_001, 900_000, 37_000),
        ],
        "zoning": [None, "", "r2", "R2", "A"],
        "property_category": [None, "R", "R", "r", "V", " v", "3"],
        "property_description": ["RESIDENCE", "Vacant Land "],
    }
    rows = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]
    for _ in range(count):
        resampled_columns = rng.sample(
            ["sale_price", "street_name", "processed_datetime", *pools],
            k=rng.randrange(5),
        )
        rows.append(
            {
                **rng.choice(rows),
                **{name: rng.choice(pools[name]) for name in resampled_columns},
            }
        )
    return rows


def _generate_edge_case_file(rng: random.Random) -> tuple[int, str, bytes]:
    numbers = [
        "",
        " 12 ",
        "2.5",
        "3.5",
        "-.5",
        "+5.",
        "1e3",
        "1,000",
        "1d",
        "nan",
        "1e400",
        "5\xa0",
        str(MAX_INT64),
    ]
    dates = ["", "2024111", "2024110", "202411", "20230229", " 20200115"]
    dates += ["16770921", "16770922", "19891230", "19891231", "22620411", "22620412"]
    names = ["", " ", "\u3000x ", "a;b", "a\x0cb c\x85d", '"q", \\']
    pools = {
        "record_type": ["b", "B ", "\xa0B", "C", ""],
        "property_id": ["", " ", "007", "T5", "-INF", "1e2"],
        "processed_datetime": [
            "",
            "20231001 2:30",
            "2020115\xa0 1:5",
            "20200115 24:00",
            "22620411 00:01",
            "20200115",
        ],
        "postcode": ["", " 0200\t", "20 00", "２０００", "2000.0"],
        "property_description": [" vacant land\xa0", "VACANT  LAND", "Shop", ""],
        **dict.fromkeys(["land_area_sqm", "sale_price"], numbers),
        **dict.fromkeys(["contract_date", "settlement_date"], dates),
        **dict.fromkeys(["lga_code", "building_name", "section_no", "zoning"], names),
    }
    lines = []
    for _ in range(rng.choice([0, 1, 30, 60])):
        overrides = {
            name: rng.choice(pools[name]) for name in rng.sample(sorted(pools), k=3)
        }
        lines.append(
            (
                line(**{"property_id": str(rng.randrange(40)), **overrides})
                + rng.choice(["", ";;"])
            ).encode()
        )
    bad_lines = [
        b"B",
        b" B\xc2\xa0",
        b"B;cut;RESIDENCE",
        b"C;\xff",
        b"A;\xed\xa0\x80",
        b"Z;\xe2\x82",
        b"",
        b"Z;9",
    ]
    bad_lines += [
        line(sale_price=text).encode()
        for text in ("-Infinity", "4e35", str(MAX_INT64 + 1))
    ]
    bad_lines += [line(land_area_sqm="inf", property_description="Shop").encode()]
    lines += rng.sample(bad_lines, k=rng.choice([0, 0, 0, 1, 3]))
    rng.shuffle(lines)
    newlines = [b"\n", b"\r\n", b"\r"]
    content = (
        rng.choice([b"", b"\xef\xbb\xbf"])
        + rng.choice(newlines).join(lines)
        + rng.choice([b"", *newlines])
    )
    name = (
        f"{rng.randrange(12)}{rng.choice(['.DAT', '.DAT', '.DAT', '.dat', '.dat.txt'])}"
    )
    return (
        rng.choice([2001, 2002, 2024]),
        rng.choice(["", "a/", "a/b/", "é/", "Z/"]) + name,
        content,
    )


def _generate_edge_case_archive(
    rng: random.Random, index: int
) -> tuple[int, str, bytes]:
    def generate_files() -> list[tuple[str, bytes]]:
        return [_generate_edge_case_file(rng)[1:] for _ in range(3)]

    same_name_entries = [
        ("twin.DAT", make_text_file(line(property_id=f"{index}{copy}")))
        for copy in range(2)
    ]
    innermost = (
        b"<html>not found</html>"
        if index == 3
        else make_zip(*generate_files(), ("none.zip", make_zip()))
    )
    inner = make_zip(("folder/", b""), *generate_files(), ("x/deep.ZIP", innermost))
    content = make_zip(
        ("jan.zip", inner), *generate_files(), *same_name_entries, ("odd.zip/", b"")
    )
    content = {5: content[:-40], 7: make_zip(), 9: b""}.get(index, content)
    return rng.choice([2001, 2002, 2003, 2024]), f"{index}.zip", content

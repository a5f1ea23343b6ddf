"""Tests for the warehouse, shared storage and CSV I/O."""

import os
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from lotledger.descriptions import DESCRIPTIONS
from lotledger.models import publish
from lotledger.models.calendar import dim_dates
from lotledger.plans.queries import warehouse_catalog
from lotledger.quality.dictionary import data_dictionary
from lotledger.schemas import INT, STRING, schema
from lotledger.sources import storage
from lotledger.sources.csv_files import write_csv
from lotledger.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, fetch_sql_records
from tests.samples import EDGE_CASE_STRINGS, table

NOTES_SCHEMA = schema(note=STRING, year=INT)
REGION_HEADER = (
    "POSTCODE,GCCSA_CODE_2021,GCCSA_NAME_2021,RATIO_FROM_TO,"
    "INDIV_TO_REGION_QLTY_INDICATOR,OVERALL_QUALITY_INDICATOR,BMOS_NULL_FLAG"
)


def notes(spark, *rows):
    return table(
        spark, [dict(zip(NOTES_SCHEMA.names, row)) for row in rows], NOTES_SCHEMA
    )


def test_all_write_modes_are_visible_in_sql(spark, warehouse):
    def assert_table_rows(*rows):
        assert_rows_equal(warehouse.read("notes", NOTES_SCHEMA), rows)
        assert_rows_equal(spark.table(warehouse.sql_name("notes")), rows)

    assert_rows_equal(warehouse.read("notes", NOTES_SCHEMA), [])
    warehouse.replace("notes", notes(spark, ("a", 1), ("b", 2), ("c", None)), "year")
    assert_table_rows(("a", 1), ("b", 2), ("c", None))
    warehouse.replace_partitions("notes", notes(spark, ("d", 2), ("e", 3)), "year")
    assert_table_rows(("a", 1), ("d", 2), ("e", 3), ("c", None))
    warehouse.replace("notes", notes(spark, ("f", 3)), "year")
    assert_table_rows(("f", 3))
    assert_rows_equal(
        warehouse.append("notes", notes(spark, ("g", 0)).drop("year"), "year"), ["g"]
    )
    assert_table_rows(("f", 3), ("g", 4))


def test_failed_append_leaves_no_partial_data(spark, warehouse):
    warehouse.append("numbers", spark.range(2), "run")
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "if(id = 7, raise_error('made-up failure'), id) AS id"
    )
    with pytest.raises((SparkRuntimeException, Py4JJavaError), match="made-up failure"):
        warehouse.append("numbers", failing_df, "run")
    assert warehouse.numbers("numbers", "run") == [1]
    assert_rows_equal(warehouse.read("numbers"), [(0, 1), (1, 1)])


@pytest.mark.parametrize("partition", [None, "year"])
def test_replace_preserves_rows_on_failure_and_truncates_on_empty_input(
    spark, warehouse, partition
):
    def assert_table_rows(*rows):
        assert_rows_equal(warehouse.read("notes"), rows)
        assert_rows_equal(spark.table(warehouse.sql_name("notes")), rows)

    warehouse.replace("notes", notes(spark, ("a", 1), ("b", None)), partition)
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "if(id = 7, raise_error('made-up failure'), 'x') AS note"
    )
    with pytest.raises((SparkRuntimeException, Py4JJavaError), match="made-up failure"):
        warehouse.replace(
            "notes", failing_df.selectExpr("note", "1 AS year"), partition
        )
    assert_table_rows(("a", 1), ("b", None))
    warehouse.replace("notes", notes(spark), partition)
    assert_table_rows()


def test_catalog_descriptions_persist_after_rebuild(spark, warehouse):
    for _ in range(2):
        warehouse.replace(publish.DIM_DATES, dim_dates(spark))
        entries = data_dictionary(warehouse, [publish.DIM_DATES], []).collect()
        assert {row.table_description for row in entries} == {
            DESCRIPTIONS[publish.DIM_DATES].table
        }
        assert all(
            row.column_description
            == DESCRIPTIONS[publish.DIM_DATES].columns[row.column_name]
            for row in entries
        )


def test_data_dictionary_describes_every_published_column(spark, awkward_dir):
    catalog_pdf = (
        warehouse_catalog(spark, awkward_dir)
        .toPandas()
        .set_index(["table_name", "column_name"])
    )
    tables = catalog_pdf.groupby("table_name")
    column_counts = {
        "sale_ledger": 18,
        "postcode_regions": 7,
        "stage_sales": 20,
        "dim_location": 6,
        "dim_dates": 11,
    }
    assert (
        tables.column_description.nunique().to_dict()
        == tables.position.max().to_dict()
        == column_counts
    )
    assert set(tables.table_description.nunique()) == {1}
    staged_count = len(fetch_sql_records("stage_sales", awkward_dir))
    assert catalog_pdf.loc["stage_sales", "unique_row_id"].tolist()[:4] == [
        1,
        "string",
        "not_null,unique",
        staged_count,
    ]
    assert catalog_pdf.loc["sale_ledger", "contract_date"].tolist()[:4] == [
        13,
        "timestamp_ntz",
        "",
        1800,
    ]


def test_successive_results_retains_only_latest_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    with storage.successive_results(spark) as materialize:
        result_df = materialize(materialize(spark.range(3)).where("id > 0"))
        assert len(os.listdir(tmp_path)) == 1 and result_df.count() == 2
    assert os.listdir(tmp_path) == []


def test_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, str(tmp_path), "sales; DROP DATABASE x")


def test_materialize_writes_to_configured_shared_folder(spark):
    file, *_ = storage.materialize(spark.range(3)).inputFiles()
    assert storage.qualified(spark, file).startswith(
        storage.qualified(spark, storage.shared_folder(spark))
    )


def test_cluster_requires_shared_folder_config():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf = {storage.SHARED_FOLDER_SETTING: "hdfs:///shared"}
    assert storage.shared_folder(cluster_session) == "hdfs:///shared"
    cluster_session.conf = {}
    with pytest.raises(ValueError, match=storage.SHARED_FOLDER_SETTING):
        storage.shared_folder(cluster_session)


def test_cleanup_after_failure_removes_only_scratch_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "other").touch()
    with pytest.raises(InterruptedError), storage.scratch_folder(spark) as scratch_dir:
        storage.materialize(spark.range(3), scratch_dir)
        raise InterruptedError
    assert os.listdir(tmp_path) == ["other"]


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    csv_schema = schema(first=STRING, last=STRING, year=INT)
    rows = [
        (first, last, 2020) for first in EDGE_CASE_STRINGS for last in EDGE_CASE_STRINGS
    ]
    input_df = table(
        spark, [dict(zip(csv_schema.names, row)) for row in rows], csv_schema
    )
    assert_rows_equal(write_csv(input_df, str(tmp_path), "year"), rows)


def test_region_lookup_loads_manually_maintained_csv(warehouse, tmp_path, caplog):
    file = tmp_path / "regions.csv"
    file.write_text(
        f'\ufeff{REGION_HEADER}\r\n0200,8X," A, ""B"" ",0.25,Good,"",0\r\n,1RNSW,Rest of NSW,,,,\r\n'
    )
    expected = [
        ("0200", "8X", ' A, "B" ', 0.25, "Good", None, "0"),
        (None, "1RNSW", "Rest of NSW", *[None] * 4),
    ]
    for _ in range(2):
        assert_rows_equal(publish.load_region_lookup(warehouse, str(file)), expected)
    assert "1 rows" in caplog.text


def test_region_lookup_rejects_swapped_columns_and_preserves_existing_rows(
    warehouse, tmp_path
):
    file = tmp_path / "regions.csv"
    file.write_text(f"{REGION_HEADER}\n0200,8X,,,,,\n")
    publish.load_region_lookup(warehouse, str(file))
    file.write_text(
        REGION_HEADER.replace("POSTCODE,GCCSA_CODE_2021", "GCCSA_CODE_2021,POSTCODE")
        + "\n8X,0200,,,,,\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        publish.load_region_lookup(warehouse, str(file))
    assert_rows_equal(
        warehouse.read(publish.REGION_LOOKUP), [("0200", "8X", *[None] * 5)]
    )

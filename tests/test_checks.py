"""Tests for declarative data quality checks on valid and invalid tables."""

import pytest

from lotledger.quality import checks
from lotledger.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    WARN,
    Check,
    ChecksFailed,
)
from lotledger.quality.suite import CHECK_FAILURES, run_checks
from lotledger.schemas import STRING, schema
from tests.compare import assert_rows_equal
from tests.samples import table

CHECK_SUITE = [
    Check("child", NOT_NULL, "code"),
    Check("child", UNIQUE, "code", WARN),
    Check("child", ACCEPTED_VALUES, "code", accepted=("a", "b", "")),
    Check("child", RELATIONSHIPS, "code", parent=("parent", "code")),
]


def report(spark, warehouse, *child_codes):
    values = {"child": child_codes, "parent": ["a", "a", "", "unused", None]}
    models = {
        name: table(spark, [{"code": code} for code in codes], schema(code=STRING))
        for name, codes in values.items()
    }
    return run_checks(warehouse, models, CHECK_SUITE)


def test_valid_data_passes(spark, warehouse):
    report_df = report(spark, warehouse, "a", "")
    assert_rows_equal(report_df.select("failures", "status"), [(0, "pass")] * 4)
    checks.raise_on_error(report_df)


def test_warning_is_logged_without_raising(spark, warehouse, caplog):
    checks.raise_on_error(report(spark, warehouse, "a", "a"))
    assert [(record.levelname, record.message) for record in caplog.records] == [
        ("WARNING", "unique(child.code): 1 failures")
    ]


def test_runs_all_checks_and_raises_with_report(spark, warehouse):
    with pytest.raises(ChecksFailed, match=r"not_null\(child.code\)") as exc_info:
        checks.raise_on_error(
            report(spark, warehouse, "a", "A", "A", "A", "b", None, None)
        )
    assert_rows_equal(
        exc_info.value.report.select("test", "failures", "status"),
        [
            (NOT_NULL, 2, "fail"),
            (UNIQUE, 1, "warn"),
            (ACCEPTED_VALUES, 1, "fail"),
            (RELATIONSHIPS, 4, "fail"),
        ],
    )
    assert_rows_equal(
        warehouse.read(CHECK_FAILURES).select("test", "value", "row_count"),
        [(NOT_NULL, None, 2), (RELATIONSHIPS, "b", 1)]
        + [(check.test, "A", 3) for check in CHECK_SUITE[1:]],
    )


def test_rejects_invalid_check_definitions():
    with pytest.raises(ValueError, match="Unknown"):
        Check("child", "positive", "code")
    with pytest.raises(ValueError, match="parent"):
        Check("child", RELATIONSHIPS, "code")
    with pytest.raises(ValueError, match="only once"):
        checks.find_failing_values({}, CHECK_SUITE * 2)

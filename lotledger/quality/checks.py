"""Declarative column-level data quality checks.

Each table is scanned once regardless of how many checks it has: every row is exploded into one
candidate value per check, and a single aggregation counts them all. Not-null and accepted-values
checks filter to violations before aggregating, so they shuffle nothing on valid data.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.sources.tables import literal_table

log = logging.getLogger(__name__)

ERROR, WARN = "error", "warn"
NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
CHECK_KEY = ("model", "test", "column_name")


class ChecksFailed(Exception):
    """Raised when checks with severity 'error' fail. `report` holds the results of all checks."""

    def __init__(self, names: Sequence[str], report: DataFrame):
        super().__init__("Failed checks: " + ", ".join(names))
        self.report = report


@dataclass(frozen=True)
class Check:
    """A test on one column of a model. All tests except not-null ignore nulls.

    An accepted-values test lists the allowed values in `accepted`; a relationships test names the
    referenced model and column in `parent`.
    """

    model: str
    test: str
    column_name: str
    severity: str = ERROR
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None

    def __post_init__(self):
        if self.test not in (
            NOT_NULL,
            UNIQUE,
            ACCEPTED_VALUES,
            RELATIONSHIPS,
        ) or self.severity not in (ERROR, WARN):
            raise ValueError(f"Unknown test or severity: {self}")
        if (self.test == RELATIONSHIPS) != (self.parent is not None):
            raise ValueError(
                f"A relationships test needs a parent, and no other test takes one: {self}"
            )


def find_failing_values(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each failing `value` per check, cast to string, with its `row_count`."""
    if len({(check.model, check.test, check.column_name) for check in checks}) < len(
        checks
    ):
        raise ValueError("A column can have each test only once.")
    structs: dict[str, list[Column]] = {}
    for index, check in enumerate(checks):
        structs.setdefault(check.model, []).append(
            _build_check_struct(index, check, check.column_name, is_parent=False)
        )
        if check.parent:
            model, column = check.parent
            structs.setdefault(model, []).append(
                _build_check_struct(index, check, column, is_parent=True)
            )
    candidates = [
        models[model].select(F.inline(F.array(*cols))).filter("suspect")
        for model, cols in structs.items()
    ]
    key_columns = [
        F.lit([getattr(check, name) for check in checks])[F.col("number")].alias(name)
        for name in CHECK_KEY
    ]
    return (
        reduce(DataFrame.unionByName, candidates)
        .groupBy("number", "value")
        .agg(
            F.count("*").alias("row_count"), F.bool_or("is_parent").alias("has_parent")
        )
        .filter(~F.col("has_parent"))
        .select(*key_columns, "value", "row_count")
        .filter((F.col("test") != UNIQUE) | (F.col("row_count") > 1))
    )


def outcomes(violations: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its `failures` count and a `status` of 'pass', 'warn' or 'fail'.

    Unique and accepted-values tests count distinct failing values; the others count failing rows.
    """
    all_checks = literal_table(
        violations.sparkSession,
        [
            {name: getattr(check, name) for name in (*CHECK_KEY, "severity")}
            for check in checks
        ],
    )
    failure_count = F.when(F.col("test").isin(UNIQUE, ACCEPTED_VALUES), 1).otherwise(
        F.col("row_count")
    )
    failures = violations.groupBy(*CHECK_KEY).agg(
        F.sum(failure_count).alias("failures")
    )
    status = (
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("severity") == ERROR, "fail")
        .otherwise("warn")
    )
    return (
        all_checks.join(failures, list(CHECK_KEY), "left")
        .fillna({"failures": 0})
        .withColumn("status", status)
    )


def log_outcomes(report: DataFrame) -> list[str]:
    """Log every check that did not pass, and return the names of those with severity 'error'."""
    failed_checks = []
    for row in report.filter("status != 'pass'").collect():
        name = f"{row.test}({row.model}.{row.column_name})"
        log.log(
            logging.ERROR if row.status == "fail" else logging.WARNING,
            "%s: %d failures",
            name,
            row.failures,
        )
        if row.status == "fail":
            failed_checks.append(name)
    return failed_checks


def raise_on_error(report: DataFrame) -> None:
    """Raise `ChecksFailed` if a check with severity 'error' failed. Warnings are only logged."""
    if failed_checks := log_outcomes(report):
        raise ChecksFailed(failed_checks, report)


def _build_check_struct(
    index: int, check: Check, column: str, is_parent: bool
) -> Column:
    value = F.col(column)
    if check.test == NOT_NULL:
        is_candidate = value.isNull()
    elif check.test == ACCEPTED_VALUES:
        is_candidate = value.isNotNull() & ~value.isin(*check.accepted)
    else:
        is_candidate = value.isNotNull()
    return F.struct(
        F.lit(index).alias("number"),
        value.cast("string").alias("value"),
        is_candidate.alias("suspect"),
        F.lit(is_parent).alias("is_parent"),
    )

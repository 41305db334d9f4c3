"""Data quality checks that run on the raw tables during a refresh."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from labor_signals.operators import quality
from labor_signals.operators.quality import TableChecks
from labor_signals.operators.reshape import union_with_label
from labor_signals.sources import tables
from labor_signals.storage.warehouse import Warehouse

REPORT_TABLE = "quality_report"

RAW_TABLE_CHECKS = {
    tables.HEADLINES.name: TableChecks(
        not_null=tables.HEADLINES.key, unique=tables.HEADLINES.key
    ),
    tables.LAYOFFS.name: TableChecks(
        not_null=tables.LAYOFFS.key, unique=tables.LAYOFFS.key
    ),
    tables.JOLTS.name: TableChecks(
        not_null=tables.JOLTS.key, unique=tables.JOLTS.key, not_empty=True
    ),
    tables.CPS.name: TableChecks(not_null=tables.CPS.key, unique=tables.CPS.key),
    tables.FRED.name: TableChecks(not_null=tables.FRED.key, unique=tables.FRED.key),
    tables.PRICES.name: TableChecks(not_null=tables.PRICES.key),
    tables.POSTINGS.name: TableChecks(not_null=tables.POSTINGS.key),
    tables.MARKETS.name: TableChecks(not_null=("market_id", "snapshot_date")),
}


class DataQualityError(RuntimeError):
    """Raised when a data quality check fails in strict mode."""


def run_checks(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per check with its `violations`, scanning each table's key columns once."""
    reports = {
        name: quality.count_violations(read_raw(name), checks)
        for name, checks in RAW_TABLE_CHECKS.items()
    }
    return union_with_label(reports, "table_name")


def require_passed(report_df: DataFrame) -> None:
    """Raise `DataQualityError` listing the failed checks, if the report contains any."""
    failures = [
        f"{row.table_name}: {row.check_name}({row.column_names}) has {row.violations} violations"
        for row in report_df.filter("not passed").collect()
    ]
    if failures:
        raise DataQualityError("; ".join(sorted(failures)))


def check_warehouse(warehouse: Warehouse, strict: bool) -> None:
    """Validate the raw tables and write the report, then raise on any violation if `strict`."""
    report = warehouse.replace(REPORT_TABLE, run_checks(warehouse.read))
    if strict:
        require_passed(report.read())


def violating_rows(
    read_raw: Callable[[str], DataFrame],
    table_name: str,
    check_name: str,
    column_names: str,
) -> DataFrame:
    """Return the rows or duplicate keys that violate one check in the report."""
    return quality.find_violating_rows(
        read_raw(table_name), RAW_TABLE_CHECKS[table_name]
    )[check_name, column_names]


def repeated_keys(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Return the keys that violate a uniqueness check, as strings, with their row counts."""
    duplicates_by_table = {
        name: quality.find_duplicate_keys(read_raw(name), checks.unique).select(
            quality.key_text(checks.unique).alias("key_text"), "row_count"
        )
        for name, checks in RAW_TABLE_CHECKS.items()
        if checks.unique
    }
    return union_with_label(duplicates_by_table, "table_name")

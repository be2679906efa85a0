"""Reading the three sales tables.

`branches` is the registry of shops and their forecast settings, `workbooks` the files
found in each branch folder, and `ledger_lines` the decoded data rows of each
workbook's sales sheet. All three are plain Parquet, so Catalyst prunes columns and
pushes filters into the scans of every job built on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("branches", "workbooks", "ledger_lines")


@dataclass(frozen=True)
class SalesTables:
    """The raw inputs of every job, as lazy DataFrames."""

    branches: DataFrame
    workbooks: DataFrame
    ledger_lines: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as `<folder>/<name>.parquet` (a file or a directory)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_sales_tables(spark: SparkSession, folder: str) -> SalesTables:
    """The branch registry, the workbook listing and the sheet rows under `folder`."""
    return SalesTables(*(read_table(spark, folder, name) for name in TABLE_NAMES))

"""The folder scan: which of the files found in a branch folder are read.

A branch folder holds one `.xlsm` workbook per month plus files a scan must not take:
copies in subfolders, other extensions, dot files and office lock files. A path can
also be listed more than once when a workbook was saved again; only its latest save
counts. The decision is a pure function of the `workbooks` listing and the branch
registry, so it runs as one window job over all branches at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reefcast.storage import broadcast_if_small

# Status values, in the order the rules apply.
SKIPPED_SUBFOLDER = "skipped_subfolder"
SKIPPED_NAME = "skipped_name"
SUPERSEDED = "superseded"
NO_SHEET = "no_sheet"
READ = "read"

WORKBOOK_SUFFIX = ".xlsm"
HIDDEN_PREFIXES = (".", "_", "~$")


def scan_workbook_files(branches: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Status of every listed file: read, skipped (and why), superseded or no_sheet.

    Returns (file_id, branch_id, path, status). Rules, first match wins:
    the file lies below the branch folder; its name does not end in `.xlsm` exactly or
    starts with `.`, `_` or `~$`; another remaining file has the same path and a later
    modified_ts (ties: higher file_id wins); its sheets lack the branch's sheet name;
    otherwise it is read.
    """
    cfg = branches.select("branch_id", "folder", "sheet_name")
    files = workbooks.select(
        "file_id", "branch_id", "path", "file_name", "modified_ts", "sheets"
    ).join(cfg, "branch_id", "left")

    in_folder = F.col("path") == F.concat(F.col("folder"), F.lit("/"), F.col("file_name"))
    bad_name = ~F.col("file_name").endswith(WORKBOOK_SUFFIX)
    for prefix in HIDDEN_PREFIXES:
        bad_name = bad_name | F.col("file_name").startswith(prefix)
    skipped = (
        F.when(~F.coalesce(in_folder, F.lit(False)), F.lit(SKIPPED_SUBFOLDER))
        .when(bad_name, F.lit(SKIPPED_NAME))
    )
    files = files.withColumn("skip", skipped)

    # Among the files that survive the name rules, the latest save of a path wins.
    # One path has only a handful of versions, so the window partitions stay tiny.
    latest = Window.partitionBy("path").orderBy(
        F.col("modified_ts").desc_nulls_last(), F.col("file_id").desc()
    )
    remaining = files.where(F.col("skip").isNull()).withColumn(
        "version_rank", F.row_number().over(latest)
    )
    has_sheet = F.coalesce(F.array_contains("sheets", F.col("sheet_name")), F.lit(False))
    judged = remaining.select(
        "file_id",
        F.when(F.col("version_rank") > 1, F.lit(SUPERSEDED))
        .when(~has_sheet, F.lit(NO_SHEET))
        .otherwise(F.lit(READ))
        .alias("judged"),
    )
    return files.join(judged, "file_id", "left").select(
        "file_id",
        "branch_id",
        "path",
        F.coalesce("skip", "judged").alias("status"),
    )


def read_files(branches: DataFrame, workbooks: DataFrame) -> DataFrame:
    """(file_id, branch_id) of the files whose sales sheet the jobs read."""
    scan = scan_workbook_files(branches, workbooks)
    return scan.where(F.col("status") == READ).select("file_id", "branch_id")


def read_files_for_join(branches: DataFrame, workbooks: DataFrame) -> DataFrame:
    """`read_files`, broadcast to the ledger scan when a count proves the list small.

    The file list has one row per workbook, so it is tiny next to the ledger; when it
    is not, the join falls back to a shuffle on file_id, which the ledger's duplicate
    removal then reuses.
    """
    return broadcast_if_small(read_files(branches, workbooks), bound=workbooks.select("file_id"))


def branches_without_reads(branches: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Branches of the registry with no file in status read, for the scan report."""
    return branches.select("branch_id", "branch_name", "folder").join(
        read_files(branches, workbooks).select("branch_id").distinct(), "branch_id", "left_anti"
    )

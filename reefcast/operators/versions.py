"""What changed in a workbook when it was saved again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reefcast.functions.dates import week_end
from reefcast.operators.ledger import dated
from reefcast.sources import scan as SC
from reefcast.storage import broadcast_if_small

ADDED, REMOVED, CHANGED = "added", "removed", "changed"
ROW_VALUES = ("sale_ts", "sale_text", "product_code", "product_name", "category", "qty", "revenue", "profit")


def workbook_versions(branches: DataFrame, workbooks: DataFrame) -> DataFrame:
    """(branch_id, path, file_id, old_file_id, has_sheet) of every version, in order of saving.

    Versions are the files of one path that the folder scan doesn't skip. `old_file_id` is the
    version before, null for the first.
    """
    skipped = (SC.SKIPPED_SUBFOLDER, SC.SKIPPED_NAME)
    files = SC.scan_workbook_files(branches, workbooks).where(~F.col("status").isin(*skipped)).select("file_id")
    saved = Window.partitionBy("path").orderBy(F.col("modified_ts").asc_nulls_first(), "file_id")
    named = workbooks.join(files, "file_id").join(branches.select("branch_id", "sheet_name"), "branch_id", "left")
    return named.select(
        "branch_id", "path", "file_id", F.lag("file_id").over(saved).alias("old_file_id"),
        F.coalesce(F.array_contains("sheets", F.col("sheet_name")), F.lit(False)).alias("has_sheet"),
    )


def workbook_changes(branches: DataFrame, workbooks: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """One row per sheet row that differs between a version of a workbook and the one before.

    Returns (branch_id, path, old_file_id, file_id, sheet_row, change, week_end, old_profit,
    new_profit, profit_change). Rows compare in every column, null being equal to null. The
    week is that of the later row's sale time, or the earlier one's if it was removed; null
    without a date. Only the rows of workbooks saved more than once are read further.
    """
    versions = workbook_versions(branches, workbooks)
    pairs = versions.where(F.col("old_file_id").isNotNull()).drop("has_sheet")
    # Each version is the later one of its own pair and the earlier one of the next.
    with_sheet = versions.where("has_sheet").select(F.col("file_id").alias("own"))
    roles = pairs.select("file_id", F.explode(F.array("file_id", "old_file_id")).alias("own")).join(with_sheet, "own")
    rows = ledger_lines.select(F.col("file_id").alias("own"), "sheet_row", *ROW_VALUES).join(broadcast_if_small(roles), "own").distinct()
    values = dated(rows).select("file_id", "own", "sheet_row", F.struct(*ROW_VALUES).alias("row"), "profit", week_end("sale_time").alias("week"))
    new = values.where("own = file_id").drop("own")
    old = values.where("own <> file_id").select("file_id", "sheet_row", *[F.col(c).alias(f"old_{c}") for c in ("row", "profit", "week")])
    both = new.join(old, ["file_id", "sheet_row"], "full").where(~F.col("row").eqNullSafe(F.col("old_row")))
    change = F.when(F.col("old_row").isNull(), ADDED).when(F.col("row").isNull(), REMOVED).otherwise(CHANGED)
    zero = F.lit(0).cast("decimal(18,4)")
    return both.join(broadcast_if_small(pairs), "file_id").select(
        "branch_id", "path", "old_file_id", "file_id", "sheet_row", change.alias("change"),
        F.when(F.col("row").isNull(), F.col("old_week")).otherwise(F.col("week")).alias("week_end"),
        "old_profit", F.col("profit").alias("new_profit"),
        (F.coalesce("profit", zero) - F.coalesce("old_profit", zero)).alias("profit_change"),
    )

"""The conformed sales ledger and its quality reports.

`ledger_lines` holds the decoded rows of every listed workbook, dirty as found: rows
delivered twice, sale dates as text, and files the folder scan must not take. The
conformed ledger keeps one row per (file_id, sheet_row) of the read files, with a
parsed `sale_time`; rows whose date text is not a date go to quarantine instead of
failing the load. Every later job starts from the conformed ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefcast.functions.dates import parse_sale_text, week_end, whole_days
from reefcast.sources.scan import read_files, read_files_for_join
from reefcast.storage import shuffle_parts

LEDGER_COLUMNS = (
    "branch_id",
    "file_id",
    "sheet_row",
    "sale_time",
    "date_status",
    "product_code",
    "product_name",
    "category",
    "qty",
    "revenue",
    "profit",
)

# Schema of the conformed ledger.
LEDGER_SCHEMA = (
    "branch_id bigint, file_id bigint, sheet_row bigint, sale_time timestamp_ntz, date_status string, "
    "product_code string, product_name string, category string, qty int, revenue decimal(18,4), "
    "profit decimal(18,4)"
)

# Categories the product page analyses, matched exactly (case and spaces matter).
ANALYSED_CATEGORIES = ("Ikan", "Aksesoris")

BAD_DATE_TEXT = "bad_date_text"

# Value columns of the ledger that the weekly profit series and the product table read.
SERIES_COLUMNS = ("profit",)
PRODUCT_COLUMNS = ("product_code", "product_name", "category", "revenue")


# Columns every conformed row carries whatever the caller needs: its key and its date.
_ROW_KEY = ("file_id", "sheet_row", "sale_ts", "sale_text")
_VALUE_COLUMNS = ("product_code", "product_name", "category", "qty", "revenue", "profit")


def _read_rows(
    branches: DataFrame, workbooks: DataFrame, ledger_lines: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    return rows_of_files(read_files_for_join(branches, workbooks), ledger_lines, columns)


def rows_of_files(files: DataFrame, ledger_lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of the given (file_id, branch_id) files, with the parsed date.

    Rows equal in (file_id, sheet_row) are copies, so removing rows equal in every
    column is exact, also after projecting to the key and the value `columns` a caller
    needs (None: all). `distinct` runs as a hash aggregate keyed by those columns,
    partial then final, so repeats collapse map-side before the one shuffle of the
    ledger, and only the needed columns are shuffled. `files` may carry a broadcast hint.
    """
    values = list(_VALUE_COLUMNS if columns is None else [c for c in _VALUE_COLUMNS if c in columns])
    return dated(ledger_lines.select(*_ROW_KEY, *values).join(files.select("file_id", "branch_id"), "file_id").distinct())


def dated(rows: DataFrame) -> DataFrame:
    """Adds `sale_time`, from `sale_ts` or else the parsed `sale_text`, and its `date_status`."""
    parsed = parse_sale_text("sale_text")
    return rows.withColumn(
        "sale_time", F.coalesce(F.col("sale_ts"), parsed)
    ).withColumn(
        "date_status",
        F.when(F.col("sale_ts").isNotNull(), F.lit("cell"))
        .when(F.col("sale_text").isNull(), F.lit("missing"))
        .when(parsed.isNotNull(), F.lit("text"))
        .otherwise(F.lit(BAD_DATE_TEXT)),
    )


def conform_ledger(
    branches: DataFrame,
    workbooks: DataFrame,
    ledger_lines: DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Typed ledger of all branches: one row per sheet row of the read workbooks.

    `sale_time` is the cell's timestamp, else the parsed date text; `date_status` says
    which (`cell`, `text`) or that both were empty (`missing`). Rows whose date text
    does not parse are left out (see `quarantine_bad_rows`). Other columns are copied
    unchanged. `columns` narrows the value columns to those a job reads.
    """
    return conformed(_read_rows(branches, workbooks, ledger_lines, columns))


def conformed(rows: DataFrame) -> DataFrame:
    """Rows with a usable date, in the ledger's columns (see `rows_of_files`)."""
    keep = [c for c in LEDGER_COLUMNS if c in rows.columns]
    return rows.where(F.col("date_status") != BAD_DATE_TEXT).select(*keep)


def quarantine_bad_rows(branches: DataFrame, workbooks: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Rows of the read workbooks whose date text is not a date, with the reason.

    Together with `conform_ledger` these rows cover every distinct row exactly once.
    """
    rows = _read_rows(branches, workbooks, ledger_lines, columns=())
    return rows.where(F.col("date_status") == BAD_DATE_TEXT).select(
        "branch_id",
        "file_id",
        "sheet_row",
        "sale_text",
        F.lit(BAD_DATE_TEXT).alias("reason"),
    )


def ledger_quality_report(branches: DataFrame, workbooks: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Per read workbook: delivered rows, repeats and the defects that change results.

    Counts over distinct rows: bad date text, missing dates and null profit, revenue,
    code, name and category. Workbooks without rows report zeros. Copies of a row first
    meet in one task, as narrow rows: a task then holds its share of the ledger, and not
    every row of the input it scans.
    """
    files = read_files_for_join(branches, workbooks)
    parsed = parse_sale_text("sale_text")
    undated = F.col("sale_ts").isNull()
    defects = {
        "bad_date": undated & F.col("sale_text").isNotNull() & parsed.isNull(),
        "missing_date": undated & F.col("sale_text").isNull(),
        "null_profit": F.col("profit").isNull(),
        "null_revenue": F.col("revenue").isNull(),
        "null_code": F.col("product_code").isNull(),
        "null_name": F.col("product_name").isNull(),
        "null_category": F.col("category").isNull(),
    }
    bits = {name: 1 << i for i, name in enumerate(defects)}
    found = reduce(Column.__add__, (F.when(defects[name], bit).otherwise(0) for name, bit in bits.items()))
    # The hash stands for the values, which copies share.
    values = F.xxhash64(*[c for c in ledger_lines.columns if c not in ("file_id", "sheet_row")])
    per_row = (
        ledger_lines.join(files.select("file_id"), "file_id")
        .select("file_id", "sheet_row", found.alias("defects"), values.alias("values"))
        .repartition(shuffle_parts(ledger_lines), "file_id", "sheet_row")
        .groupBy("file_id", "sheet_row", "defects", "values")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_file = per_row.groupBy("file_id").agg(
        F.sum("copies").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.count_if(F.col("defects").bitwiseAND(bit) > 0).alias(name) for name, bit in bits.items()],
    )
    counts = ("delivered", "distinct_rows", *defects)
    out = read_files(branches, workbooks).join(per_file, "file_id", "left").select(
        "file_id",
        "branch_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    return out.select(
        "file_id",
        "branch_id",
        "delivered",
        "distinct_rows",
        (F.col("delivered") - F.col("distinct_rows")).alias("repeated"),
        *counts[2:],
    )


_SALE_KEY = ("branch_id", "sale_time", "product_code", "product_name", "category", "qty", "revenue", "profit")


def ledger_by_sale(branches: DataFrame, workbooks: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """The conformed ledger without `date_status`, equal sales in one task.

    Copies of a row are copies of a sale too, so the exchange that brings equal sales
    together also serves to remove them; `duplicate_lines` then needs no other one.
    """
    files = read_files_for_join(branches, workbooks)
    rows = dated(ledger_lines.select(*_ROW_KEY, *_VALUE_COLUMNS).join(files.select("file_id", "branch_id"), "file_id"))
    keep = [c for c in LEDGER_COLUMNS if c != "date_status"]
    # All grouping follows in the tasks of this exchange, so each gets a smaller share.
    return conformed(rows).select(*keep).repartition(4 * shuffle_parts(ledger_lines), *_SALE_KEY).distinct()


def duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Sales recorded more than once: conformed rows equal in all but file and sheet row.

    Grouping treats null as equal to null, as SQL GROUP BY does. Reports groups of two
    or more rows with the number of copies and of distinct files; the ledger keeps them.
    """
    per_file = ledger.groupBy(*_SALE_KEY, "file_id").agg(F.count(F.lit(1)).alias("rows"))
    sales = per_file.groupBy(*_SALE_KEY).agg(F.sum("rows").alias("copies"), F.count("file_id").alias("files"))
    return sales.where(F.col("copies") >= 2)


def category_spellings(ledger: DataFrame, analysed: tuple[str, ...] = ANALYSED_CATEGORIES) -> DataFrame:
    """Each branch's category values as written, with row and product counts.

    `analysed` marks values equal to an analysed category exactly; other spellings
    (`ikan`, `IKAN`, `Ikan `) and null are separate values that the product page
    does not pick up.
    """
    return ledger.groupBy("branch_id", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_name").alias("products"),
    ).withColumn(
        "analysed", F.coalesce(F.col("category").isin(*analysed), F.lit(False))
    )


def late_workbooks(workbooks: DataFrame, ledger: DataFrame, lag_days: int = 7) -> DataFrame:
    """Read workbooks loaded more than `lag_days` days after the last sale they hold.

    Reports the file's first and last sale, its load time, the whole days between last
    sale and load, and the first week whose figures the file changed.
    """
    spans = ledger.where(F.col("sale_time").isNotNull()).groupBy("file_id", "branch_id").agg(
        F.min("sale_time").alias("first_sale"), F.max("sale_time").alias("last_sale")
    )
    loaded = workbooks.select("file_id", "loaded_ts")
    out = spans.join(loaded, "file_id").where(
        F.col("loaded_ts") > F.col("last_sale") + F.make_dt_interval(F.lit(lag_days))
    )
    return out.select(
        "file_id",
        "branch_id",
        "first_sale",
        "last_sale",
        "loaded_ts",
        whole_days("last_sale", "loaded_ts").alias("lag"),
        week_end("first_sale").alias("first_week"),
    )

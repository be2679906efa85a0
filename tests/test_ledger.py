"""Folder scan, header checks, date parsing and the conformed ledger on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reefcast.functions.dates import parse_sale_text
from reefcast.operators import ledger as L
from reefcast.sources import scan as SC

BRANCHES = "branch_id bigint, branch_name string, folder string, sheet_name string"
WORKBOOKS = (
    "file_id bigint, branch_id bigint, path string, file_name string, modified_ts timestamp_ntz, "
    "loaded_ts timestamp_ntz, size_bytes bigint, sheets array<string>, headers array<string>"
)
LINES = (
    "file_id bigint, sheet_row bigint, sale_ts timestamp_ntz, sale_text string, product_code string, "
    "product_name string, category string, qty int, revenue decimal(18,4), profit decimal(18,4)"
)
HEAD = ["TANGGAL", "KODE BARANG", "NAMA BARANG", "KATEGORI", "QTY", "TOTAL HR JUAL", "LABA"]


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def _tables(spark):
    folder = "data/Toko Satu"
    branches = spark.createDataFrame([(1, "Toko Satu", folder, "Penjualan"), (2, "Toko Dua", "data/Toko Dua", "Penjualan")], BRANCHES)
    wb = [
        (1, 1, f"{folder}/Penjualan 2024-01.xlsm", "Penjualan 2024-01.xlsm", _t(5), _t(6), 10, ["Penjualan"], HEAD),
        (2, 1, f"{folder}/arsip/Penjualan 2024-01.xlsm", "Penjualan 2024-01.xlsm", _t(5), _t(6), 10, ["Penjualan"], HEAD),
        (3, 1, f"{folder}/Penjualan 2024-01.XLSM", "Penjualan 2024-01.XLSM", _t(5), _t(6), 10, ["Penjualan"], HEAD),
        (4, 1, f"{folder}/~$Penjualan 2024-01.xlsm", "~$Penjualan 2024-01.xlsm", _t(5), _t(6), 1, [], None),
        (5, 1, f"{folder}/.Penjualan 2024-01.xlsm", ".Penjualan 2024-01.xlsm", _t(5), _t(6), 10, ["Penjualan"], HEAD),
        # Saved again: the later save wins; equal times go to the higher id.
        (6, 1, f"{folder}/Penjualan 2024-02.xlsm", "Penjualan 2024-02.xlsm", _t(7), _t(8), 10, ["Penjualan"], HEAD),
        (7, 1, f"{folder}/Penjualan 2024-02.xlsm", "Penjualan 2024-02.xlsm", _t(9), _t(10), 10, ["Penjualan"], HEAD),
        (8, 1, f"{folder}/Penjualan 2024-03.xlsm", "Penjualan 2024-03.xlsm", _t(9), _t(10), 10, ["Stok"], None),
        (9, 1, f"{folder}/Penjualan 2024-04.xlsm", "Penjualan 2024-04.xlsm", _t(9), _t(10), 10, ["penjualan "], None),
        (10, 1, f"{folder}/Penjualan 2024-05.xlsm", "Penjualan 2024-05.xlsm", _t(9), _t(10), 10, ["Penjualan"], HEAD),
        (11, 1, f"{folder}/Penjualan 2024-05.xlsm", "Penjualan 2024-05.xlsm", _t(9), _t(10), 10, ["Penjualan"],
         ["TANGGAL", "KODE BARANG", "KODE BARANG", "NAMA BARANG", "KATEGORI", "TOTAL HR JUAL"]),
    ]
    workbooks = spark.createDataFrame(wb, WORKBOOKS)
    rows = [
        (1, 2, _t(2), None, "A1", "Guppy", "Ikan", 1, Decimal("10"), Decimal("3")),
        (1, 2, _t(2), None, "A1", "Guppy", "Ikan", 1, Decimal("10"), Decimal("3")),  # delivered twice
        (1, 3, None, " 2024-01-03 ", "A1", "Guppy", "Ikan", 1, Decimal("10"), Decimal("3")),
        (1, 4, None, "2024-01-04 13:45:10", "B1", "Filter", "Aksesoris", 1, Decimal("20"), Decimal("4")),
        (1, 5, None, "14/01/2024", "B1", "Filter", "Aksesoris", 1, Decimal("20"), Decimal("4")),
        (1, 6, None, "2023-02-31", "B1", "Filter", "Aksesoris", 1, Decimal("20"), None),
        (1, 7, None, "", None, None, None, None, None, None),
        (1, 8, None, None, "C1", "Pelet", "Pakan", 2, Decimal("5"), Decimal("1")),
        (2, 2, _t(2), None, "A1", "Guppy", "Ikan", 1, Decimal("10"), Decimal("3")),  # subfolder copy
        (6, 2, _t(20), None, "A1", "Guppy", "Ikan", 1, Decimal("10"), Decimal("3")),  # superseded save
        (7, 2, _t(21), None, "A1", "Guppy", "Ikan", 1, Decimal("10"), Decimal("5")),
    ]
    return branches, workbooks, spark.createDataFrame(rows, LINES)


def test_scan_rules(spark):
    branches, workbooks, _ = _tables(spark)
    status = {r["file_id"]: r["status"] for r in SC.scan_workbook_files(branches, workbooks).collect()}
    assert status == {
        1: "read", 2: "skipped_subfolder", 3: "skipped_name", 4: "skipped_name", 5: "skipped_name",
        6: "superseded", 7: "read", 8: "no_sheet", 9: "no_sheet", 10: "superseded", 11: "read",
    }
    missing = [r["branch_id"] for r in SC.branches_without_reads(branches, workbooks).collect()]
    assert missing == [2]


def test_parse_sale_text(spark):
    texts = [" 2023-05-14 ", "2023-05-14 10:11:12", "14/05/2023", "2023-02-31", "", "-", "2023-5-14", "2024-02-29"]
    texts += ["2023-01-01\n", "2023-01-01 10:00:00\n", "\t2023-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_sale_text(F.col("t"))).collect()]
    assert got == [
        dt.datetime(2023, 5, 14), dt.datetime(2023, 5, 14, 10, 11, 12), None, None, None, None, None, dt.datetime(2024, 2, 29),
        None, None, None,
    ]


def test_conform_and_quarantine_partition_the_read_rows(spark):
    branches, workbooks, lines = _tables(spark)
    ledger = {(r["file_id"], r["sheet_row"]): r for r in L.conform_ledger(branches, workbooks, lines).collect()}
    assert set(ledger) == {(1, 2), (1, 3), (1, 4), (1, 8), (7, 2)}
    assert ledger[(1, 3)]["sale_time"] == dt.datetime(2024, 1, 3) and ledger[(1, 3)]["date_status"] == "text"
    assert ledger[(1, 4)]["sale_time"] == dt.datetime(2024, 1, 4, 13, 45, 10)
    assert ledger[(1, 8)]["date_status"] == "missing" and ledger[(1, 8)]["sale_time"] is None
    assert ledger[(7, 2)]["profit"] == Decimal("5")
    bad = {(r["file_id"], r["sheet_row"]): r["sale_text"] for r in L.quarantine_bad_rows(branches, workbooks, lines).collect()}
    assert bad == {(1, 5): "14/01/2024", (1, 6): "2023-02-31", (1, 7): ""}
    report = {r["file_id"]: r for r in L.ledger_quality_report(branches, workbooks, lines).collect()}
    assert report[1]["delivered"] == 8 and report[1]["distinct_rows"] == 7 and report[1]["repeated"] == 1
    assert report[1]["bad_date"] == 3 and report[1]["missing_date"] == 1 and report[1]["null_profit"] == 2
    assert report[11]["delivered"] == 0 and report[11]["null_name"] == 0


def test_narrow_conform_keeps_the_same_rows(spark):
    branches, workbooks, lines = _tables(spark)
    full = L.conform_ledger(branches, workbooks, lines).select("file_id", "sheet_row", "sale_time", "profit")
    narrow = L.conform_ledger(branches, workbooks, lines, L.SERIES_COLUMNS).select("file_id", "sheet_row", "sale_time", "profit")
    assert sorted(full.collect()) == sorted(narrow.collect())


def test_duplicates_and_spellings(spark):
    branches, workbooks, lines = _tables(spark)
    ledger = L.conform_ledger(branches, workbooks, lines)
    extra = ledger.where("file_id = 1 AND sheet_row = 2").withColumn("sheet_row", F.lit(99).cast("bigint"))
    dup = L.duplicate_lines(ledger.unionByName(extra)).collect()
    assert len(dup) == 1 and dup[0]["copies"] == 2 and dup[0]["files"] == 1
    spell = {r["category"]: r["analysed"] for r in L.category_spellings(ledger).collect()}
    assert spell == {"Ikan": True, "Aksesoris": True, "Pakan": False}

"""Workbook versions, spellings and band history on small made-up ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reefcast.operators import rfm as R
from reefcast.operators.products import BANDS, product_band_history, unify_product_names
from reefcast.operators.versions import workbook_changes

from frames import ledger_frame


def test_each_version_is_compared_with_the_one_before(spark):
    branches = spark.createDataFrame([(1, "A", "Jual")], "branch_id bigint, folder string, sheet_name string")
    saved = lambda d: dt.datetime(2024, 2, d)
    files = [(10, "x", saved(1), ["Jual"]), (12, "x", saved(2), ["Jual"]), (11, "x", saved(3), ["Jual"]), (13, "x", saved(4), ["Stok"]), (14, "y", saved(1), ["Jual"])]
    workbooks = spark.createDataFrame(
        [(i, 1, f"A/{n}.xlsm", f"{n}.xlsm", t, s) for i, n, t, s in files] + [(15, 1, "A/sub/x.xlsm", "x.xlsm", saved(5), ["Jual"])],
        "file_id bigint, branch_id bigint, path string, file_name string, modified_ts timestamp_ntz, sheets array<string>",
    )
    day = dt.datetime(2024, 1, 3)
    row = lambda f, n, profit, text=None, when=day: (f, n, when, text, "c", None, "Ikan", 1, None, profit and Decimal(profit))
    lines = [row(10, 2, 5), row(10, 2, 5), row(10, 3, None), row(10, 4, 7)]
    lines += [row(12, 2, 5), row(12, 3, None), row(12, 4, 8), row(12, 5, 1, "2024-01-08", None)]
    lines += [row(11, 2, 5), row(11, 3, None, "?", None), row(11, 5, 1, "2024-01-08", None), row(15, 2, 9), row(14, 2, 1)]
    schema = "file_id bigint, sheet_row bigint, sale_ts timestamp_ntz, sale_text string, product_code string, product_name string, category string, qty int, revenue decimal(18,4), profit decimal(18,4)"
    got = workbook_changes(branches, workbooks, spark.createDataFrame(lines, schema)).orderBy("old_file_id", "sheet_row").collect()
    first, second = dt.date(2024, 1, 7), dt.date(2024, 1, 14)
    assert [(r["old_file_id"], r["file_id"], r["sheet_row"], r["change"], r["week_end"], r["profit_change"]) for r in got] == [
        (10, 12, 4, "changed", first, 1),
        (10, 12, 5, "added", second, 1),
        (11, 13, 2, "removed", first, -5),
        (11, 13, 3, "removed", None, 0),
        (11, 13, 5, "removed", second, -1),
        (12, 11, 3, "changed", None, 0),
        (12, 11, 4, "removed", first, -8),
    ]


def test_spellings_share_a_main_one(spark):
    names = [("Ikan", "Ørret  A")] * 2 + [("ikan ", " ørret  a")] * 2 + [("Ikan", "ørret a")] + [("IKAN", "ØRRET  A"), (None, "x"), ("Ikan", None)]
    ledger = ledger_frame(spark, [{"category": c, "product_name": n} for c, n in names])
    got = {(r[0], r[1]): tuple(r)[2:] for r in unify_product_names(ledger).collect()}
    main = ("Ikan", "Ørret  A", 5)
    assert got == {("Ikan", "Ørret  A"): (2, *main), ("ikan ", " ørret  a"): (2, *main), ("IKAN", "ØRRET  A"): (1, *main), ("Ikan", "ørret a"): (1, "Ikan", "ørret a", 1)}


def test_band_history_equals_the_bands_of_the_ledger_cut_at_each_year(spark):
    rows = []
    for i in range(240):
        when = dt.datetime(2021 + i % 7 % 3 + (i % 2), 1 + i % 12, 1 + i % 28, i % 24)
        rows.append({"branch_id": 1 + i % 2, "product_name": f"p{i * i % 17}", "category": ("Ikan", "Aksesoris", "Obat")[i % 3], "sale_time": when, "revenue": i % 50 - 5, "product_code": None if i % 11 == 0 else "c"})
    rows += [{"product_name": "never dated", "sale_time": None}, {"product_name": None, "sale_time": dt.datetime(2022, 12, 31)}, {"branch_id": 3, "sale_time": dt.datetime(2023, 5, 1)}]
    ledger = ledger_frame(spark, rows)
    got = {(r["branch_id"], r["year"], r["category"], r["product_name"]): r for r in product_band_history(ledger).collect()}
    want = {}
    for year in range(2021, 2025):
        past = ledger.where(f"year(sale_time) <= {year}")
        sold = {r[0] for r in ledger.where(f"year(sale_time) = {year}").select("branch_id").distinct().collect()}
        rfm = R.product_rfm(past)
        for r in rfm.join(R.rfm_bands(rfm, R.quintile_edges(rfm)), list(R.PRODUCT)).collect():
            if r["branch_id"] in sold:
                want[r["branch_id"], year, r["category"], r["product_name"]] = [r[c] for c in (*R.MEASURES, *BANDS)]
    assert {k: [r[c] for c in (*R.MEASURES, *BANDS)] for k, r in got.items()} == want and len(want) > 50
    for (branch, year, *product), r in got.items():
        before = max((y for b, y, *_ in got if b == branch and y < year), default=None)
        last = got.get((branch, before, *product))
        moves = [None if last is None or r[b] is None or last[b] is None else r[b] - last[b] for b in BANDS]
        assert [r["r_move"], r["f_move"], r["m_move"]] == moves

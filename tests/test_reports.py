"""Reports over the test tables against brute-force versions of their promises."""

from __future__ import annotations

from pyspark.sql import functions as F

from reefcast import reports
from reefcast.operators import forecast as fc
from reefcast.operators import ledger as L
from reefcast.operators import series as S
from reefcast.sources.tables import read_sales_tables


def test_approx_product_count_within_five_percent(spark, mid_dir):
    approx = {(r["branch_id"], r["category"]): r["products"] for r in reports.approx_product_count(spark, mid_dir).collect()}
    ledger = reports.conform_ledger(spark, mid_dir).where(F.col("product_name").isNotNull() & F.col("category").isNotNull())
    exact = {
        (r["branch_id"], r["category"]): r["n"]
        for r in ledger.groupBy("branch_id", "category").agg(F.count_distinct("product_name").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    close = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_approx_bands_differ_only_near_edges(spark, mid_dir):
    exact = {(r["branch_id"], r["category"], r["product_name"]): r for r in reports.rfm_bands(spark, mid_dir).collect()}
    approx = {(r["branch_id"], r["category"], r["product_name"]): r for r in reports.approx_rfm_bands(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        for band in ("r_band", "f_band", "m_band"):
            assert (e[band] is None) == (a[band] is None)
            if e[band] is not None:
                assert abs(e[band] - a[band]) <= 1


def test_a_branch_forecast_does_not_depend_on_other_branches(spark, small_dir):
    t = read_sales_tables(spark, small_dir)
    ledger = L.conform_ledger(t.branches, t.workbooks, t.ledger_lines, L.SERIES_COLUMNS)
    both = fc.forecast(t.branches, S.weekly_series(ledger)).rows.where("branch_id = 1")
    alone = fc.forecast(
        t.branches.where("branch_id = 1"), S.weekly_series(ledger.where("branch_id = 1"))
    ).rows
    cols = ["part", "step", "week_end", "actual", "predicted", "status"]
    assert sorted(tuple(r) for r in both.select(*cols).collect()) == sorted(tuple(r) for r in alone.select(*cols).collect())


def test_segment_shares_add_up_and_members_reach_unshadowed_clusters(spark, mid_dir):
    shares = reports.segment_shares(spark, mid_dir).groupBy("branch_id", "category").agg(F.sum("share_pct").alias("s"))
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in shares.collect())
    status = {(r["branch_id"], r["category"]): r for r in reports.segment_group_status(spark, mid_dir).collect()}
    assert all(r["status"] in ("ok", "no_elbow", "empty") for r in status.values())
    assert all((r["chosen_k"] is None) == (r["products"] == 0) for r in status.values())

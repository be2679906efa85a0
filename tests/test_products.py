"""Per-product RFM, quintile bands, z-scores, k-means, the elbow rule and segment names."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from reefcast.operators import rfm as R

from frames import ledger_frame


def _rfm_ledger(spark):
    rows = [
        (1, "2024-03-10 00:00:00", "A1", "Guppy", "Ikan", 10),
        (1, "2024-03-01 00:00:00", "A1", "Guppy", "Ikan", 20),
        (1, "2024-03-02 00:00:00", None, "Guppy", "Ikan", 5),
        (1, "2024-03-08 18:00:00", "B1", "Filter", "Aksesoris", None),
        (1, "2024-03-12 06:00:00", "C1", "Pelet", "Pakan", 7),
        (1, "2024-03-05 00:00:00", "D1", None, "Ikan", 99),
        (2, "2024-02-01 00:00:00", "A1", "Guppy", "Ikan", 40),
    ]
    return ledger_frame(
        spark,
        [
            {"branch_id": b, "sale_time": t, "product_code": c, "product_name": n, "category": k, "revenue": v}
            for b, t, c, n, k, v in rows
        ],
    )


def test_product_rfm_reference_time_over_all_rows(spark):
    rfm = R.product_rfm(_rfm_ledger(spark))
    got = {(r["branch_id"], r["product_name"]): (r["recency"], r["frequency"], r["monetary"]) for r in rfm.collect()}
    assert got == {
        (1, "Guppy"): (2, 2, 35.0),
        (1, "Filter"): (3, 1, 0.0),
        (1, "Pelet"): (0, 1, 7.0),
        (2, "Guppy"): (0, 1, 40.0),
    }
    only = R.analysed(rfm, ["Ikan"]).where(F.col("branch_id") == 1).collect()
    assert [(r["product_name"], r["recency"]) for r in only] == [("Guppy", 2)]


def _values(spark, values, category="Ikan"):
    rows = [(1, category, f"p{i}", int(v), int(v) if v > 0 else 1, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "branch_id bigint, category string, product_name string, recency bigint, frequency bigint, monetary double"
    )


def test_quintile_edges_and_bands(spark):
    rfm = _values(spark, [0, 1, 3, 7, 15, 30, 60])
    edges = R.quintile_edges(rfm)
    rec = [r for r in edges.collect() if r["measure"] == "recency"][0]
    assert (rec["q1"], rec["q2"], rec["q3"], rec["q4"]) == pytest.approx((1.4, 4.6, 11.8, 27.0))
    bands = {r["product_name"]: r["r_band"] for r in R.rfm_bands(rfm, edges).collect()}
    assert [bands[f"p{i}"] for i in range(7)] == [None, 1, 2, 3, 4, 5, 5]
    labels = {r["product_name"]: r["r_label"] for r in R.rfm_bands(rfm, edges).collect()}
    assert labels["p0"] is None and labels["p1"] == "Baru Saja" and labels["p6"] == "Sangat Lama"


def test_tied_edges_take_the_lowest_band(spark):
    rfm = _values(spark, [1, 1, 1, 1, 1, 2, 9])
    edges = R.quintile_edges(rfm)
    rec = [r for r in edges.collect() if r["measure"] == "recency"][0]
    assert (rec["q1"], rec["q2"], rec["q3"], rec["q4"]) == pytest.approx((1.0, 1.0, 1.0, 1.8))
    bands = {r["product_name"]: r["r_band"] for r in R.rfm_bands(rfm, edges).collect()}
    assert [bands[f"p{i}"] for i in range(7)] == [1, 1, 1, 1, 1, 5, 5]


def test_approx_edges_stay_within_one_percent_rank(spark):
    values = list(range(1, 2001))
    rfm = _values(spark, values)
    exact = {r["measure"]: r for r in R.quintile_edges(rfm).collect()}["recency"]
    approx = {r["measure"]: r for r in R.approx_quintile_edges(rfm).collect()}["recency"]
    for q in ("q1", "q2", "q3", "q4"):
        assert abs(approx[q] - exact[q]) <= 0.01 * len(values)


@pytest.mark.parametrize("values", [[7], [3, 9], [1, 2, 4, 8, 16, 32, 64], [i * i for i in range(1, 322)]])
def test_approx_edges_are_exact_in_small_groups(spark, values):
    found = {r["measure"]: r for r in R.approx_quintile_edges(_values(spark, values)).collect()}["recency"]
    want = np.percentile(values, [20, 40, 60, 80])
    assert [found[q] for q in ("q1", "q2", "q3", "q4")] == pytest.approx(list(want))


def test_z_scores_use_population_deviation(spark):
    rfm = _values(spark, [1, 2, 3])
    z = {r["product_name"]: r for r in R.standardize_rfm(rfm).collect()}
    assert [z[f"p{i}"]["z_recency"] for i in range(3)] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    constant = R.standardize_rfm(_values(spark, [4, 4, 4]))
    assert {r["z_recency"] for r in constant.collect()} == {0.0}


NINE = [(1, 30, 900), (2, 32, 1000), (3, 34, 1100), (40, 10, 300), (41, 12, 400), (42, 14, 500), (200, 1, 10), (201, 2, 20), (202, 3, 30)]


def _nine(spark):
    rows = [(1, "Ikan", f"p{i}", r, f, float(m)) for i, (r, f, m) in enumerate(NINE)]
    return spark.createDataFrame(
        rows, "branch_id bigint, category string, product_name string, recency bigint, frequency bigint, monetary double"
    )


Z_SCHEMA = "branch_id bigint, category string, product_name string, z_recency double, z_frequency double, z_monetary double"

"""Property checks: results follow their definitions whatever the data and its layout."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reefcast.operators import rfm as R
from reefcast.operators import series as S

from frames import ledger_frame

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(
    groups=st.lists(
        st.lists(st.integers(min_value=-5, max_value=40), min_size=1, max_size=60), min_size=1, max_size=4
    ),
    buckets=st.sampled_from([2, 4, 64]),
)
def test_exact_quantiles_equal_numpy_linear(spark, groups, buckets):
    rows = [(g, float(v)) for g, vals in enumerate(groups) for v in vals]
    long = spark.createDataFrame(rows, "g int, v double").repartition(3)
    # Groups in one range, all cut into ranges, and only those of more than ten distinct values cut.
    for whole in (100_000, 0, 10):
        got = {r["g"]: r["q"] for r in R.exact_quantiles(long, ["g"], buckets=buckets, whole=whole).collect()}
        for g, vals in enumerate(groups):
            want = np.percentile(np.array(vals, dtype=float), [20, 40, 60, 80], method="linear")
            assert got[g] == pytest.approx(list(want), abs=1e-9)


def test_quantiles_of_a_group_with_one_frequent_value(spark):
    values = [7.0] * 900 + [float(v) for v in range(100)]
    long = spark.createDataFrame([(1, v) for v in values], "g int, v double")
    for whole in (100_000, 0):
        ((_, got),) = R.exact_quantiles(long, ["g"], (0.0, 0.004, 0.5, 0.95, 1.0), whole=whole).collect()
        assert got == pytest.approx(list(np.percentile(values, [0, 0.4, 50, 95, 100])))


@SLOW
@given(
    values=st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=500)), min_size=1, max_size=40),
    gaps=st.lists(st.booleans(), min_size=1, max_size=40),
    parts=st.integers(min_value=1, max_value=5),
)
def test_filled_series_ignores_layout_and_keeps_observed_weeks(spark, values, gaps, parts):
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i, (v, gap) in enumerate(zip(values, gaps + [False] * len(values))):
        if gap and 0 < i < len(values) - 1:
            continue
        rows.append({"sale_time": start + dt.timedelta(days=7 * i), "profit": v})
    ledger = ledger_frame(spark, rows)
    a = sorted(S.weekly_series(ledger).collect())
    b = sorted(S.weekly_series(ledger.repartition(parts)).collect())
    assert a == b
    weeks = [r["week_end"] for r in a]
    assert all((y - x).days == 7 for x, y in zip(weeks, weeks[1:]))
    observed = {r["week_end"]: r["value"] for r in S.weekly_mean(S.daily_totals(ledger)).collect()}
    for r in a:
        if not r["is_filled"]:
            assert r["value"] == observed[r["week_end"]]
        else:
            assert r["n_days"] == 0


@SLOW
@given(
    products=st.lists(
        st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.sampled_from(["Ikan", "Aksesoris", "Pakan"]),
                  st.integers(min_value=1, max_value=60), st.integers(min_value=0, max_value=100)),
        min_size=1, max_size=30,
    )
)
def test_rfm_recency_does_not_depend_on_other_categories(spark, products):
    rows = [
        {"sale_time": dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), "product_name": n, "category": c, "revenue": r}
        for n, c, h, r in products
    ]
    ledger = ledger_frame(spark, rows)
    full = {(r["category"], r["product_name"]): r["recency"] for r in R.product_rfm(ledger).collect()}
    reference = max(dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for _, _, h, _ in products)
    for (c, n), rec in full.items():
        last = max(dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for nn, cc, h, _ in products if (nn, cc) == (n, c))
        assert rec == (reference - last).days

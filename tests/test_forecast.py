"""Holt-Winters kernel and the keyed forecast job."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from reefcast.operators import forecast as fc
from reefcast.operators import holt_winters as hw


def test_worked_recurrence_additive_trend_multiplicative_season():
    sse, level, slope, season, fitted = hw.run([10, 20, 12, 24], 2, "add", "mul", 0.5, 0.5, 0.5, 15, 1, [0.5, 1.5], True)
    assert np.allclose(fitted[0], [8, 30, 9.5625, 25.729167], atol=1e-6)
    assert sse[0] == pytest.approx(112.931424, abs=1e-6)
    steps = hw.forecast(level[0], slope[0], season[0], 3, "add", "mul")
    assert np.allclose(steps, [13.294233, 26.616177, 14.652459], atol=1e-6)


def test_worked_recurrence_multiplicative_trend_additive_season():
    sse, level, slope, season, fitted = hw.run([10, 20, 12, 24], 2, "mul", "add", 0.5, 0.5, 0.5, 15, 1, [-5, 5], True)
    assert np.allclose(fitted[0], [10, 20, 10, 21.533333], atol=1e-6)
    assert sse[0] == pytest.approx(10.084444, abs=1e-6)
    steps = hw.forecast(level[0], slope[0], season[0], 3, "mul", "add")
    assert np.allclose(steps, [15.043646, 26.645741, 17.879550], atol=1e-6)


@pytest.mark.parametrize("alpha,beta,gamma", [(0.1, 0.05, 0.2), (0.6, 0.3, 0.3)])
def test_noise_free_series_from_true_state_has_zero_error(alpha, beta, gamma):
    t = np.arange(60)
    s13 = 1 + 0.2 * np.sin(2 * np.pi * np.arange(13) / 13)
    y = (100 + 2 * t) * s13[t % 13]
    # The true state one step before t = 0: level 98, trend 2, seasons s[0..12].
    sse = hw.run(y, 13, "add", "mul", alpha, beta, gamma, 98.0, 2.0, s13)[0]
    assert sse[0] == pytest.approx(0.0, abs=1e-12)
    s50 = 10 * np.cos(2 * np.pi * np.arange(50) / 50)
    t = np.arange(150)
    y = 100 * 1.01**t + s50[t % 50]
    sse = hw.run(y, 50, "mul", "add", alpha, beta, gamma, 100 / 1.01, 1.01, s50)[0]
    assert sse[0] == pytest.approx(0.0, abs=1e-9)


def test_fit_respects_constraints_and_reproduces_its_sse():
    rng = np.random.default_rng(3)
    t = np.arange(120)
    y = (500 + 3 * t) * (1 + 0.25 * np.sin(2 * np.pi * t / 13)) * (1 + 0.03 * rng.standard_normal(t.size))
    model = hw.fit(y, 13, "add", "mul")
    assert 0 <= model.beta <= model.alpha <= 1 and 0 <= model.gamma <= 1 - model.alpha + 1e-12
    again = hw.run(y, 13, "add", "mul", model.alpha, model.beta, model.gamma, model.init_level, model.init_trend, model.init_season)
    assert again[0][0] == pytest.approx(model.sse, rel=1e-9)
    start = hw.fixed(y, 13, "add", "mul", model.alpha, model.beta, model.gamma)
    assert model.sse <= start.sse + 1e-9


def test_fit_ends_where_a_new_search_gains_nothing():
    rng = np.random.default_rng(8)
    t = np.arange(150)
    y = (900 + 4 * t) * (1 + 0.3 * np.sin(2 * np.pi * t / 13)) * (1 + 0.1 * rng.standard_normal(t.size))
    for trend, season in (("add", "mul"), ("mul", "add")):
        model = hw.fit(y, 13, trend, season)
        for _ in range(3):
            near = model.theta * rng.uniform(0.98, 1.02, model.theta.size)
            near[:3], near[4] = np.clip(near[:3], 0, 1), model.theta[4]
            assert hw.fit(y, 13, trend, season, near).sse > model.sse * (1 - 1e-4)


def _series(spark, branch: int, values):
    start = dt.date(2021, 1, 10)
    rows = [(branch, start + dt.timedelta(days=7 * i), float(v), 1, False) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "branch_id bigint, week_end date, value double, n_days bigint, is_filled boolean")


def test_forecast_job_rows_statuses_and_model_consistency(spark):
    t = np.arange(80)
    good = (200 + t) * (1 + 0.2 * np.sin(2 * np.pi * t / 13))
    short = good[:20]
    negative = good.copy()
    negative[5] = -1.0
    filled = _series(spark, 1, good).unionByName(_series(spark, 2, short)).unionByName(_series(spark, 3, negative))
    branches = spark.createDataFrame(
        [(b, "add", "mul", 13, 13) for b in (1, 2, 3, 4)],
        "branch_id bigint, trend_form string, season_form string, season_period int, horizon int",
    )
    result = fc.forecast(branches, filled)
    models = {r["branch_id"]: r for r in fc.model_table(result.models).collect()}
    assert {b: m["status"] for b, m in models.items()} == {1: "ok", 2: "too_short", 3: "non_positive", 4: "no_data"}
    assert models[2]["alpha"] is None
    rows = result.rows.collect()
    parts = {}
    for r in rows:
        parts.setdefault((r["branch_id"], r["part"]), []).append(r)
    assert len(parts[(1, "train")]) == 72 and len(parts[(1, "holdout")]) == 8 and len(parts[(1, "horizon")]) == 13
    assert (2, "horizon") not in parts and all(r["predicted"] is None for r in parts[(2, "train")])
    assert not any(b == 4 for b, _ in parts)
    m = models[1]
    y = good[:72]
    sse, level, slope, season, fitted = hw.run(
        y, 13, "add", "mul", m["alpha"], m["beta"], m["gamma"], m["init_level"], m["init_trend"], np.array(m["init_season"]), True
    )
    assert sse[0] == pytest.approx(m["sse"], rel=1e-6)
    assert level[0] == pytest.approx(m["level"], rel=1e-6)
    train = sorted(parts[(1, "train")], key=lambda r: r["step"])
    assert all(math.isclose(r["predicted"], f, rel_tol=1e-9) for r, f in zip(train, fitted[0]))
    ahead = hw.forecast(level[0], slope[0], season[0], 13, "add", "mul")
    horizon = sorted(parts[(1, "horizon")], key=lambda r: r["step"])
    assert all(math.isclose(r["predicted"], f, rel_tol=1e-9) for r, f in zip(horizon, ahead))
    holdout = sorted(parts[(1, "holdout")], key=lambda r: r["step"])
    assert [r["predicted"] for r in holdout] == pytest.approx([r["predicted"] for r in horizon[:8]], rel=1e-12)
    last_train = train[-1]["week_end"]
    assert horizon[0]["week_end"] == last_train + dt.timedelta(days=7)
    assert horizon[0]["actual"] == pytest.approx(good[72])
    assert horizon[-1]["actual"] is None


def test_fixed_parameters_run_from_the_two_season_start(spark):
    t = np.arange(40)
    y = (100 + t) * (1 + 0.1 * np.cos(2 * np.pi * t / 13))
    branches = spark.createDataFrame(
        [(1, "add", "mul", 13, 13)], "branch_id bigint, trend_form string, season_form string, season_period int, horizon int"
    )
    result = fc.forecast(branches, _series(spark, 1, y), fixed_params=(0.5, 0.1, 0.1))
    train = sorted((r for r in result.rows.collect() if r["part"] == "train"), key=lambda r: r["step"])
    want = hw.fixed(y[:36], 13, "add", "mul", 0.5, 0.1, 0.1)
    assert [r["predicted"] for r in train] == pytest.approx(list(want.fitted), rel=1e-12)


def test_holdout_accuracy_against_brute_force(spark):
    rows = [
        (1, "holdout", 1, dt.date(2024, 1, 7), 100.0, 110.0, "ok"),
        (1, "holdout", 2, dt.date(2024, 1, 14), 0.0, 5.0, "ok"),
        (1, "holdout", 3, dt.date(2024, 1, 21), 50.0, 40.0, "ok"),
        (1, "holdout", 4, dt.date(2024, 1, 28), None, 40.0, "ok"),
        (1, "train", 1, dt.date(2023, 12, 31), 10.0, 99.0, "ok"),
        (2, "holdout", 1, dt.date(2024, 1, 7), 10.0, None, "too_short"),
    ]
    df = spark.createDataFrame(
        rows, "branch_id bigint, part string, step int, week_end date, actual double, predicted double, status string"
    )
    (got,) = fc.holdout_accuracy(df).collect()
    errs = np.array([10.0, 5.0, -10.0])
    assert got["branch_id"] == 1 and got["weeks"] == 3
    assert got["mae"] == pytest.approx(np.abs(errs).mean())
    assert got["rmse"] == pytest.approx(np.sqrt((errs**2).mean()))
    assert got["mape"] == pytest.approx((10 / 100 + 10 / 50) / 2 * 100)
    assert got["bias"] == pytest.approx(errs.mean())

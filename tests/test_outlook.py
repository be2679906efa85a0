"""Backtests and forecasts of coming weeks, on made-up weekly profits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from reefcast.operators import holt_winters as hw
from reefcast.operators.backtest import backtest_forecasts
from reefcast.plans.outlook import forecast_coming_weeks
from reefcast.storage import read_current

from frames import ledger_frame

BRANCHES = "branch_id bigint, trend_form string, season_form string, season_period int, horizon int"
FIRST = dt.date(2021, 1, 10)


def _weeks(n: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return (500 + 3 * t) * (1 + 0.2 * np.sin(2 * np.pi * t / 4)) * (1 + 0.02 * rng.standard_normal(n))


def _filled(spark, series: dict[int, np.ndarray], gaps=()):
    rows = [
        (b, FIRST + dt.timedelta(days=7 * i), float(v), 1, (b, i) in gaps) for b, values in series.items() for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "branch_id bigint, week_end date, value double, n_days bigint, is_filled boolean")


def test_backtest_sees_no_later_week(spark):
    branches = spark.createDataFrame([(1, "add", "mul", 4, 3), (2, "add", "mul", 4, 3), (3, "add", "mul", 30, 3)], BRANCHES)
    series = {1: _weeks(30), 2: _weeks(24, 1), 3: _weeks(24, 2)}
    series[2][15] = -5.0
    got = {(r[0], r[1], r[2]): r for r in backtest_forecasts(branches, _filled(spark, series, {(1, 12), (1, 20)})).collect()}
    week = lambda i: FIRST + dt.timedelta(days=7 * (i - 1))
    origins = {1: [t for t in range(8, 30) if t not in (13, 21)], 2: range(8, 16)}
    ends = {1: 30, 2: 24}
    assert set(got) == {(b, week(t), k) for b, ts in origins.items() for t in ts for k in range(1, min(3, ends[b] - t) + 1)}
    row = got[1, week(12), 1]
    assert row["week_end"] == week(13) and row["actual"] is None and row["predicted"] > 0
    assert got[1, week(12), 2]["actual"] == series[1][13]
    # A whole search over the same weeks finds no much better model than the chain did.
    model = hw.fit(series[1][:28], 4, "add", "mul")
    assert got[1, week(28), 1]["predicted"] == pytest.approx(hw.forecast(model.level, model.trend, model.season, 1, "add", "mul")[0], rel=0.02)
    series[1] = np.concatenate([series[1][:22], series[1][22:] * 3, [9.0]])
    later = {(r[0], r[1], r[2]): r for r in backtest_forecasts(branches, _filled(spark, series, {(1, 12), (1, 20)})).collect()}
    early = [k for k in got if k[0] == 2 or k[1] <= week(22)]
    assert early and all(later[k]["predicted"] == got[k]["predicted"] for k in early)


def test_the_closer_form_forecasts_the_weeks_ahead(spark, scratch):
    t = np.arange(120)
    plain = (400 + 5 * t) * (1 + 0.3 * np.sin(2 * np.pi * t / 13))
    rows = [(1, v, i) for i, v in enumerate(plain)] + [(2, v, i) for i, v in enumerate(plain[:20])]
    rows += [(4, -v if i == 110 else v, i) for i, v in enumerate(plain)]
    sales = [{"branch_id": b, "profit": round(v, 2), "sale_time": dt.datetime(2021, 1, 10) + dt.timedelta(days=7 * i), "sheet_row": n} for n, (b, v, i) in enumerate(rows, 2)]
    branches = spark.createDataFrame([(b, "add", "mul", 13, 6) for b in (1, 2, 3, 4)], BRANCHES)
    got = forecast_coming_weeks(branches, ledger_frame(spark, sales), scratch).orderBy("branch_id", "step").collect()
    assert [(r["branch_id"], r["step"], r["status"]) for r in got] == [(1, k, "ok") for k in range(1, 7)] + [(b, 0, "no_form") for b in (2, 3, 4)]
    ahead = np.arange(120, 126)
    assert np.allclose([r["predicted"] for r in got[:6]], (400 + 5 * ahead) * (1 + 0.3 * np.sin(2 * np.pi * ahead / 13)), rtol=0.01)
    assert got[0]["week_end"] == FIRST + dt.timedelta(days=7 * 120) and got[0]["trend_form"] == "add"
    assert got[0]["error"] <= (got[0]["other_error"] or np.inf)
    assert read_current(spark, f"{scratch}/form_errors").count() == 8

"""Ledger repair, restocking and forecast ranges on made-up sales."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from reefcast.operators import holt_winters as hw
from reefcast.operators.forecast import forecast
from reefcast.operators.ranges import forecast_ranges, simulate
from reefcast.operators.restock import restock_forecast
from reefcast.storage import read_current

from frames import ledger_frame

DAY = dt.datetime(2024, 1, 3)


def _sale(file_id, profit, revenue=10, when=DAY, **more):
    return {"file_id": file_id, "profit": profit, "revenue": revenue, "sale_time": when, **more}


def _best(series):
    """Alpha and last level, one week and one alpha at a time."""
    tried = []
    for k in range(1, 101):
        level, squares = series[0], 0.0
        for units in series[1:]:
            squares += (units - level) ** 2
            level += k / 100 * (units - level)
        tried.append((squares, k / 100, level))
    least = min(tried)[0]
    return next(t[1:] for t in tried if t[0] <= least * (1 + 1e-9))


def test_restocking_equals_smoothing_each_series_alone(spark):
    rng, rows, series = np.random.default_rng(3), [], {}
    monday = dt.datetime(2023, 1, 2)
    for p, (start, spellings) in enumerate([(0, ("Guppy", "guppy ")), (5, ("Tetra",)), (39, ("New",)), (2, ("Back",))]):
        units = np.zeros(40 - start)
        for w in range(start, 40):
            if w == start or rng.random() < 0.6:
                qty = int(rng.integers(1, 9)) * (-1 if p == 3 else 1)
                units[w - start] += qty
                rows.append(_sale(1, 1, when=monday + dt.timedelta(days=7 * w + w % 7), qty=qty, product_name=spellings[w % 3 % len(spellings)]))
        series[spellings[0]] = units
    # The branch goes on for a week with sales of no known product.
    rows += [_sale(1, 1, when=monday + dt.timedelta(days=7 * 40), product_name=None), _sale(1, 1, when=None), _sale(1, 1, when=monday, branch_id=2, qty=None)]
    branches = spark.createDataFrame([(1, 4), (2, None)], "branch_id bigint, horizon int")
    got = {(r["branch_id"], r["product_name"]): r for r in restock_forecast(branches, ledger_frame(spark, rows)).collect()}
    assert set(got) == {(1, n) for n in series} | {(2, "Guppy")}
    assert got[2, "Guppy"]["weekly_units"] == 0 and got[2, "Guppy"]["units_ahead"] is None
    for name, units in series.items():
        alpha, level = _best([*units, 0.0])
        r = got[1, name]
        assert (r["weeks"], r["alpha"], r["weekly_units"]) == (len(units) + 1, alpha, pytest.approx(level))
        assert r["units_ahead"] == pytest.approx(max(0.0, 4 * level)) and r["first_week"] == (monday + dt.timedelta(days=7 * (40 - len(units)) + 6)).date()


@pytest.mark.parametrize("trend_form, season_form", [("add", "mul"), ("mul", "add")])
def test_ranges_hold_all_possible_paths(trend_form, season_form):
    season = np.array([1.1, 0.9]) if season_form == "mul" else np.array([5.0, -5.0])
    model = {"trend_form": trend_form, "season_form": season_form, "alpha": 0.4, "beta": 0.2, "gamma": 0.3, "level": 100.0, "trend": 2.0 if trend_form == "add" else 1.02, "season": season}
    errors, values, totals = np.array([-9.0, -2.0, 1.0, 3.0, 8.0]), [], []
    for drawn in itertools.product(errors, repeat=4):
        path = []
        for error in drawn:
            _, level, slope, terms, _ = hw.run(np.array(path), 2, trend_form, season_form, 0.4, 0.2, 0.3, model["level"], model["trend"], season)
            path.append(hw.forecast(level[0], slope[0], terms[0], 1, trend_form, season_form)[0] + error)
        values.append(path)
        totals.append(7 * np.cumsum(path))
    got = simulate(model, errors, 4)
    for column, (paths, points) in enumerate([(values, (9, 11)), (values, (89, 91)), (totals, (9, 11)), (totals, (89, 91))]):
        low, high = np.percentile(paths, points, axis=0)
        assert (got[:, column] >= low - 1e-9).all() and (got[:, column] <= high + 1e-9).all()


def test_every_forecast_step_has_a_range(spark):
    t = np.arange(40)
    weeks = [(b, dt.date(2021, 1, 10) + dt.timedelta(days=7 * int(i)), float(100 * b + i + 10 * (i % 4) + 3 * np.sin(9 * i)), 1, False) for b in (1, 2) for i in t[: 40 if b == 1 else 6]]
    filled = spark.createDataFrame(weeks, "branch_id bigint, week_end date, value double, n_days bigint, is_filled boolean")
    branches = spark.createDataFrame([(1, "add", "mul", 4, 3), (2, "add", "mul", 4, 3)], "branch_id bigint, trend_form string, season_form string, season_period int, horizon int")
    got = forecast_ranges(forecast(branches, filled)).orderBy("step").collect()
    assert [(r["branch_id"], r["step"]) for r in got] == [(1, 1), (1, 2), (1, 3)]
    assert all(r["low"] < r["predicted"] < r["high"] and r["total_low"] < r["total_high"] for r in got)

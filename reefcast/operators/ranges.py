"""How sure a forecast is: ranges of simulated futures.

A path starts at a branch's final model state. Each week it takes the model's one-step
prediction plus one of the errors the model made in training, and goes on from there as the
model does with real weeks. The ranges are quantiles over many such paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcast.functions.dates import WEEK_DAYS
from reefcast.operators import holt_winters as hw
from reefcast.operators.forecast import Forecast
from reefcast.operators.series import OK
from reefcast.storage import spread_groups

# With so many paths, a quantile's rank is off by less than 1 % of them in all but one of 10^12 cases.
PATHS = 50_000
BOUNDS = (0.1, 0.9)
RANGES = ("low", "high", "total_low", "total_high")


def simulate(model: dict, errors: np.ndarray, steps: int, paths: int = PATHS, seed: int = 0) -> np.ndarray:
    """The `RANGES` of each step, one row per step; NaN where paths leave the finite numbers."""
    rng, m = np.random.default_rng(seed), len(model["season"])
    add_trend, add_season = model["trend_form"] == hw.ADD, model["season_form"] == hw.ADD
    level, slope = np.full(paths, float(model["level"])), np.full(paths, float(model["trend"]))
    season = np.repeat(np.asarray(model["season"], float)[:, None], paths, axis=1)
    total, out = np.zeros(paths), np.empty((steps, 4))
    with np.errstate(all="ignore"):
        for t in range(steps):
            s = season[t % m]
            base = level + slope if add_trend else level * slope
            value = (base + s if add_season else base * s) + rng.choice(errors, paths)
            total += WEEK_DAYS * value
            out[t] = [*np.quantile(value, BOUNDS), *np.quantile(total, BOUNDS)]
            level, slope, season[t % m] = hw.updated(
                value, s, base, level, slope, model["alpha"], model["beta"], model["gamma"], add_trend, add_season
            )
    return np.where(np.isfinite(out), out, np.nan)


def _simulated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for model in batch.to_dict("records"):
            ranges = simulate(model, np.asarray(model["errors"], float), int(model["horizon"]))
            yield pd.DataFrame(ranges, columns=RANGES).assign(branch_id=model["branch_id"], step=np.arange(1, len(ranges) + 1))


def forecast_ranges(forecast: Forecast) -> DataFrame:
    """Ranges that hold each coming week's profit, and the running total, with 80 % probability.

    Returns (branch_id, step, week_end, predicted, low, high, total_low, total_high) for every
    step of the forecast branches; totals are of seven days a week. A branch whose model can't
    be simulated keeps its rows with null ranges and leaves the others whole.
    """
    known = forecast.rows.where((F.col("status") == OK) & (F.col("part") == "train") & F.col("predicted").isNotNull())
    errors = known.groupBy("branch_id").agg(F.collect_list(F.col("actual") - F.col("predicted")).alias("errors"))
    settings = ("trend_form", "season_form", "horizon", "alpha", "beta", "gamma", "level", "trend", "season")
    usable = forecast.models.where(F.col("status") == OK).select("branch_id", *settings).dropna()
    ranges = spread_groups(usable.join(errors, "branch_id"), ["branch_id"]).mapInPandas(
        _simulated, "branch_id bigint, step int, low double, high double, total_low double, total_high double"
    )
    ranges = ranges.select("branch_id", "step", *(F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in RANGES))
    ahead = forecast.rows.where((F.col("status") == OK) & (F.col("part") == "horizon"))
    return ahead.select("branch_id", "step", "week_end", "predicted").join(ranges, ["branch_id", "step"], "left")

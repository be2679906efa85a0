"""Holt-Winters exponential smoothing for one weekly series, in NumPy.

This is the per-series kernel that `reefcast.operators.forecast` runs inside Spark
tasks, one series per group; Spark spreads the series over executors. A series is at
most a few hundred weekly values, so the fit is small and bounded whatever the size
of the ledger behind it.

Forms: the trend is additive (`add`) or multiplicative (`mul`), and so is the season.
With `l`, `b` the previous level and trend and `s` the seasonal term one period back:

    p  = l + b            | l * b                         (trend)
    ŷ  = p + s            | p * s                         (season)
    l' = α(y − s) + (1 − α)p  | α y / s + (1 − α)p        (season)
    b' = β(l' − l) + (1 − β)b | β l' / l + (1 − β)b       (trend)
    s' = γ(y − p) + (1 − γ)s  | γ y / p + (1 − γ)s        (season)

and the h-step forecast from the final state is (l + h b | l b^h) then plus or times
the ((h − 1) mod m)-th of the last m seasonal terms, oldest first.

The fit minimises the sum of squared one-step errors over α, β, γ and the whole initial
state, subject to 0 ≤ β ≤ α ≤ 1 and 0 ≤ γ ≤ 1 − α. A coarse grid over the smoothing
parameters gives starting points, from which damped least-squares steps (Levenberg-Marquardt)
change all parameters at once until the error no longer falls. The parameters are expressed as
α, β/α and γ/(1 − α), each between 0 and 1. Every candidate runs the same recurrence, so the
reported SSE and final state are exactly what the reported parameters and start give.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ADD = "add"
MUL = "mul"


@dataclass
class HoltWintersFit:
    alpha: float
    beta: float
    gamma: float
    init_level: float
    init_trend: float
    init_season: np.ndarray
    level: float
    trend: float
    season: np.ndarray
    sse: float
    fitted: np.ndarray
    theta: np.ndarray | None = None


def two_season_start(y: np.ndarray, m: int, trend: str, season: str) -> tuple[float, float, np.ndarray]:
    """Initial state from the first two seasons.

    Level: mean of the first season. Trend: per-step difference (add) or ratio (mul) of
    the two season means. Season: first-season values less (add) or over (mul) the level.
    """
    y = np.asarray(y, dtype=float)
    level = float(np.mean(y[:m]))
    second = float(np.mean(y[m : 2 * m]))
    if trend == ADD:
        slope = (second - level) / m
    else:
        slope = float((second / level) ** (1.0 / m))
    if season == ADD:
        terms = y[:m] - level
    else:
        terms = y[:m] / level
    return level, slope, terms


def updated(obs, s, base, level, slope, alpha, beta, gamma, add_trend: bool, add_season: bool):
    """Level, trend and seasonal term after `obs`; `base` is the level predicted for it."""
    if add_season:
        new_level = alpha * (obs - s) + (1.0 - alpha) * base
        new_s = gamma * (obs - base) + (1.0 - gamma) * s
    else:
        new_level = alpha * obs / s + (1.0 - alpha) * base
        new_s = gamma * obs / base + (1.0 - gamma) * s
    if add_trend:
        return new_level, beta * (new_level - level) + (1.0 - beta) * slope, new_s
    return new_level, beta * new_level / level + (1.0 - beta) * slope, new_s


def run(
    y: np.ndarray,
    m: int,
    trend: str,
    season: str,
    alpha,
    beta,
    gamma,
    level0,
    trend0,
    season0,
    keep_fitted: bool = False,
):
    """Run the recurrence for one or many parameter sets at once.

    Scalars or arrays of shape (G,) for the parameters and start, (G, m) or (m,) for the
    seasonal start. Returns (sse, level, trend, season_oldest_first, fitted or None),
    arrays over G.
    """
    y = np.asarray(y, dtype=float)
    alpha = np.atleast_1d(np.asarray(alpha, dtype=float))
    beta = np.atleast_1d(np.asarray(beta, dtype=float))
    gamma = np.atleast_1d(np.asarray(gamma, dtype=float))
    g = max(alpha.size, beta.size, gamma.size, np.size(level0), np.size(trend0), np.shape(season0)[0] if np.ndim(season0) == 2 else 1)
    alpha = np.broadcast_to(alpha, (g,))
    beta = np.broadcast_to(beta, (g,))
    gamma = np.broadcast_to(gamma, (g,))
    level = np.broadcast_to(np.asarray(level0, dtype=float), (g,)).copy()
    slope = np.broadcast_to(np.asarray(trend0, dtype=float), (g,)).copy()
    buf = np.broadcast_to(np.asarray(season0, dtype=float), (g, m)).copy()
    t_len = y.size
    sse = np.zeros(g)
    fitted = np.empty((g, t_len)) if keep_fitted else None
    add_trend = trend == ADD
    add_season = season == ADD
    with np.errstate(all="ignore"):
        for t in range(t_len):
            obs = y[t]
            s = buf[:, t % m]
            base = level + slope if add_trend else level * slope
            pred = base + s if add_season else base * s
            err = obs - pred
            sse += err * err
            if keep_fitted:
                fitted[:, t] = pred
            level, slope, new_s = updated(obs, s, base, level, slope, alpha, beta, gamma, add_trend, add_season)
            buf[:, t % m] = new_s
    season_out = np.roll(buf, -(t_len % m), axis=1)
    return sse, level, slope, season_out, fitted


def forecast(level: float, slope: float, season: np.ndarray, steps: int, trend: str, seasonal: str) -> np.ndarray:
    """h = 1..steps forecasts from a final state (season: last m terms, oldest first)."""
    m = season.size
    h = np.arange(1, steps + 1, dtype=float)
    base = level + h * slope if trend == ADD else level * np.power(slope, h)
    terms = season[(np.arange(steps)) % m]
    return base + terms if seasonal == ADD else base * terms


def _clean(sse: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(sse), sse, np.inf)


def _run_all(y, m, trend, season, theta, keep_fitted=False):
    """`run` for rows of (α, β/α, γ/(1 − α), level, trend, m seasonal terms)."""
    a = theta[:, 0]
    return run(y, m, trend, season, a, theta[:, 1] * a, theta[:, 2] * (1 - a), theta[:, 3], theta[:, 4], theta[:, 5:], keep_fitted)


# Damping factors tried at once in each step, relative to the last one that was best.
_DAMPING = np.array([1e-3, 1e-2, 0.1, 0.5, 2.0, 10.0, 100.0, 1e4])


def _step(theta, square, pull, spread, free, low, high):
    """`theta` after solving for the free parameters; those that would pass a bound stop at it."""
    step = np.zeros(theta.size)
    free = free.copy()
    while free.any():
        step[free] = np.linalg.solve(square[np.ix_(free, free)], pull[free] - square[np.ix_(free, ~free)] @ step[~free])
        moved = theta + step * spread
        past = free & ((moved < low) | (moved > high))
        if not past.any():
            break
        step[past] = (np.clip(moved, low, high) - theta)[past] / spread[past]
        free &= ~past
    return np.clip(theta + step * spread, low, high)


def _refine(y, m, trend, season, theta, sse, rounds=120, tolerance=1e-6):
    """Damped least-squares steps from `theta` until two in a row gain next to nothing."""
    n = theta.size
    low, high = np.full(n, -np.inf), np.full(n, np.inf)
    low[:3], high[:3] = 0.0, 1.0
    level = max(abs(theta[3]), 1e-9)
    spread = np.full(n, level if season == ADD else 1.0)
    spread[:5] = 1.0, 1.0, 1.0, level, level if trend == ADD else 1.0
    damping, idle = 1e-2, 0
    for _ in range(rounds):
        # Slopes of all predictions, by a small step inwards in each parameter.
        small = np.where(theta + 1e-7 * spread > high, -1e-7, 1e-7) * spread
        fitted = _run_all(y, m, trend, season, np.vstack([theta, theta + np.diag(small)]), True)[4]
        with np.errstate(all="ignore"):
            slopes = ((fitted[1:] - fitted[0]) / small[:, None] * spread[:, None]).T
            pull, square = slopes.T @ (y - fitted[0]), slopes.T @ slopes
        if not (np.isfinite(square).all() and np.isfinite(pull).all()):
            break
        free = ~((theta <= low) & (pull < 0) | (theta >= high) & (pull > 0))
        weight = np.diag(np.diag(square) + 1e-9 * np.trace(square) / n + 1e-300)
        tried = np.array([_step(theta, square + factor * weight, pull, spread, free, low, high) for factor in damping * _DAMPING])
        errors = _clean(_run_all(y, m, trend, season, tried)[0])
        best = int(np.argmin(errors))
        idle = idle + 1 if errors[best] >= sse * (1 - tolerance) else 0
        if errors[best] < sse:
            theta, sse = tried[best], float(errors[best])
            damping = float(np.clip(damping * _DAMPING[best], 1e-10, 1e6))
        else:
            damping *= 1e3
        if idle == 2:
            break
    return theta, sse


def _smooth_start(y: np.ndarray, m: int, trend: str, season: str) -> tuple[float, float, np.ndarray]:
    """Initial state from all weeks: a straight or exponential line, and the mean of each season's week."""
    t = np.arange(1, y.size + 1)
    slope, level = np.polyfit(t, y if trend == ADD else np.log(np.maximum(y, 1e-9)), 1)
    line = level + slope * t
    line = line if trend == ADD else np.exp(line)
    rest = y - line if season == ADD else y / np.where(line == 0, 1e-9, line)
    terms = np.array([rest[i::m].mean() for i in range(m)])
    return (level, slope, terms) if trend == ADD else (float(np.exp(level)), float(np.exp(slope)), terms)


def _grid_starts(y, m, trend, season, step=0.1):
    """The best grid point of each third of the range of α, from both initial states."""
    ticks = np.linspace(0.0, 1.0, round(1 / step) + 1)
    grid = np.array(np.meshgrid(ticks, ticks, ticks, indexing="ij")).reshape(3, -1).T
    third = np.minimum((grid[:, 0] * 3).astype(int), 2)
    starts = []
    for l0, b0, s0 in (two_season_start(y, m, trend, season), _smooth_start(y, m, trend, season)):
        theta = np.column_stack([grid, np.tile([l0, b0, *s0], (len(grid), 1))])
        sse = _clean(_run_all(y, m, trend, season, theta)[0])
        best = [np.flatnonzero(third == t)[np.argmin(sse[third == t])] for t in range(3)]
        starts += [(theta[i], float(sse[i])) for i in best]
    return starts


# Smoothing parameters (α, β/α, γ/(1 − α)) away from the bounds, where steps can get stuck.
_INSIDE = np.array([[0.1, 0.1, 0.1], [0.3, 0.03, 0.3], [0.7, 0.1, 0.1], [0.03, 0.5, 0.03]])


def _from_inside(y, m, trend, season, theta, sse):
    """Starts again from near the best initial state with other smoothing, and keeps what is better.

    Level and seasonal terms start up to 5 % off, always by the same numbers.
    """
    shifts = np.random.default_rng(1)
    for inside in _INSIDE:
        again = theta * shifts.uniform(0.95, 1.05, theta.size)
        again[:3], again[4] = inside, theta[4]
        start = float(_clean(_run_all(y, m, trend, season, again[None, :])[0])[0])
        if np.isfinite(start):
            theta, sse = min((theta, sse), _refine(y, m, trend, season, again, start), key=lambda found: found[1])
    return theta


def fit(y: np.ndarray, m: int, trend: str, season: str, start: np.ndarray | None = None) -> HoltWintersFit:
    """Least-squares Holt-Winters fit of one series (see the module docstring).

    `start` (a fit's `theta`) replaces the grid, for a series that differs little from one
    fitted before.
    """
    y = np.asarray(y, dtype=float)
    if start is None:
        starts = _grid_starts(y, m, trend, season)
    else:
        starts = [(start, float(_clean(_run_all(y, m, trend, season, start[None, :])[0])[0]))]
    refined = [_refine(y, m, trend, season, theta, sse) for theta, sse in starts if np.isfinite(sse)]
    if not refined:
        raise ValueError("no finite fit")
    theta, best = min(refined, key=lambda found: found[1])
    theta = _from_inside(y, m, trend, season, theta, best) if start is None else theta
    sse, level, slope, season_out, fitted = _run_all(y, m, trend, season, theta[None, :], True)
    return HoltWintersFit(
        alpha=float(theta[0]),
        beta=float(theta[1] * theta[0]),
        gamma=float(theta[2] * (1 - theta[0])),
        init_level=float(theta[3]),
        init_trend=float(theta[4]),
        init_season=theta[5:],
        level=float(level[0]),
        trend=float(slope[0]),
        season=season_out[0],
        sse=float(sse[0]),
        fitted=fitted[0],
        theta=theta,
    )


def fixed(
    y: np.ndarray, m: int, trend: str, season: str, alpha: float, beta: float, gamma: float
) -> HoltWintersFit:
    """Run given smoothing parameters from the two-season start, without fitting."""
    l0, b0, s0 = two_season_start(y, m, trend, season)
    sse, level, slope, season_out, fitted = run(
        y, m, trend, season, alpha, beta, gamma, l0, b0, s0, keep_fitted=True
    )
    return HoltWintersFit(
        alpha=float(alpha),
        beta=float(beta),
        gamma=float(gamma),
        init_level=l0,
        init_trend=b0,
        init_season=np.asarray(s0, dtype=float),
        level=float(level[0]),
        trend=float(slope[0]),
        season=season_out[0],
        sse=float(sse[0]),
        fitted=fitted[0],
    )

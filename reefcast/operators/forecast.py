"""Holt-Winters forecasts of weekly profit, fitted for every series in one Spark job.

The weekly rows of each series are grouped by the series key and fitted by the NumPy
kernel of `reefcast.operators.holt_winters` inside `applyInPandas`; one task handles
one series of a few hundred weeks, and Spark spreads the series over executors. The
kernel returns one model row per series (parameters, start, final state, SSE and the
fitted values). Holdout and horizon forecasts are then plain column expressions over
the model row, so only the fit itself runs in Python.

Rows of a forecast table: `train` (step = week position, the fitted value),
`holdout` (step k, the forecast k steps after training) and `horizon` (steps
1..horizon from the end of training, dated last training week + 7·step). The horizon
starts where training ends, without a refit.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefcast.functions.dates import WEEK_DAYS
from reefcast.operators import holt_winters as hw
from reefcast.operators.series import BRANCH, DEFAULT_TRAIN_FRACTION, OK, select_branches, split_series, status_expr
from reefcast.storage import materialize, spread_groups

MODEL_FIELDS = (
    ("alpha", T.DoubleType()),
    ("beta", T.DoubleType()),
    ("gamma", T.DoubleType()),
    ("init_level", T.DoubleType()),
    ("init_trend", T.DoubleType()),
    ("init_season", T.ArrayType(T.DoubleType())),
    ("level", T.DoubleType()),
    ("trend", T.DoubleType()),
    ("season", T.ArrayType(T.DoubleType())),
    ("sse", T.DoubleType()),
    ("fitted", T.ArrayType(T.DoubleType())),
)

FORECAST_COLUMNS = ("part", "step", "week_end", "actual", "predicted", "status")


@dataclass(frozen=True)
class ModelForm:
    """Overrides of the per-series settings; None keeps the series' own value."""

    trend_form: str | None = None
    season_form: str | None = None
    season_period: int | None = None
    horizon: int | None = None


@dataclass(frozen=True)
class Forecast:
    """A forecast table and the model table it came from."""

    rows: DataFrame
    models: DataFrame


def _override(value, column: str, dtype: str) -> Column:
    return F.lit(value).cast(dtype).alias(column) if value is not None else F.col(column).cast(dtype)


def series_config(branches: DataFrame, form: ModelForm = ModelForm()) -> DataFrame:
    """(branch_id, trend_form, season_form, season_period, horizon) with overrides applied."""
    return branches.select(
        "branch_id",
        _override(form.trend_form, "trend_form", "string"),
        _override(form.season_form, "season_form", "string"),
        _override(form.season_period, "season_period", "int"),
        _override(form.horizon, "horizon", "int"),
    )


def forecast_value(level: Column, slope: Column, season: Column, h: Column, trend_form: Column, season_form: Column) -> Column:
    """The h-step forecast from a final state; season holds the last m terms, oldest first."""
    base = F.when(trend_form == hw.ADD, level + h * slope).otherwise(level * F.pow(slope, h))
    term = F.element_at(season, F.pmod(h - 1, F.size(season)) + 1)
    return F.when(season_form == hw.ADD, base + term).otherwise(base * term)


def _fit_group(keys: Sequence[str], fixed_params: tuple[float, float, float] | None):
    key_list = list(keys)
    model_names = [name for name, _ in MODEL_FIELDS]

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        y = pdf["value"].to_numpy(dtype=float)
        first = pdf.iloc[0]
        m = int(first["season_period"])
        trend, season = str(first["trend_form"]), str(first["season_form"])
        row = {k: first[k] for k in key_list}
        try:
            model = hw.fit(y, m, trend, season) if fixed_params is None else hw.fixed(y, m, trend, season, *fixed_params)
        # A series that no finite model fits keeps its row, without a model.
        except (ValueError, np.linalg.LinAlgError):
            return pd.DataFrame([row], columns=key_list + model_names)
        values = {
            "alpha": model.alpha,
            "beta": model.beta,
            "gamma": model.gamma,
            "init_level": model.init_level,
            "init_trend": model.init_trend,
            "init_season": [float(v) for v in model.init_season],
            "level": model.level,
            "trend": model.trend,
            "season": [float(v) for v in model.season],
            "sse": model.sse,
            "fitted": [float(v) for v in model.fitted],
        }
        for name in model_names:
            v = values[name]
            if isinstance(v, float) and not np.isfinite(v):
                v = None
            row[name] = v
        return pd.DataFrame([row], columns=key_list + model_names)

    return fit_one


def fit_models(
    split: DataFrame,
    config: DataFrame,
    keys: Sequence[str] = BRANCH,
    train_fraction: float = DEFAULT_TRAIN_FRACTION,
    fixed_params: tuple[float, float, float] | None = None,
) -> DataFrame:
    """One model row per series key: status, settings, training bounds and the fit.

    `config` carries (keys, trend_form, season_form, season_period, horizon) for every
    series, including those without weeks. Series that are not `ok` keep null model
    fields; the others are fitted in one `applyInPandas` job over their training weeks.
    With `fixed_params` = (α, β, γ) the series are run from the two-season start with
    those parameters instead of being fitted.
    """
    keys = list(keys)
    stats = split.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.min(F.when(F.col("split") == "train", F.col("value"))).alias("min_train"),
        F.max(F.when(F.col("split") == "train", F.col("week_end"))).alias("last_train_week"),
    )
    n_weeks = F.coalesce(F.col("n_weeks"), F.lit(0)).cast("bigint")
    n_train = F.floor(F.lit(float(train_fraction)) * n_weeks).cast("bigint")
    info = config.join(stats, keys, "left").select(
        *keys,
        "trend_form",
        "season_form",
        "season_period",
        "horizon",
        n_weeks.alias("n_weeks"),
        n_train.alias("n_train"),
        "last_train_week",
        status_expr(n_weeks, n_train, F.col("season_period"), F.col("min_train")).alias("status"),
    )
    train = (
        split.where(F.col("split") == "train")
        .select(*keys, "position", "value")
        .join(info.where(F.col("status") == OK).select(*keys, "trend_form", "season_form", "season_period"), keys)
    )
    key_fields = [f for f in split.schema.fields if f.name in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField(name, dtype, True) for name, dtype in MODEL_FIELDS]
    )
    train = spread_groups(train, keys)
    fitted = train.groupBy(*keys).applyInPandas(_fit_group(keys, fixed_params), schema=out_schema)
    return info.join(fitted, keys, "left")


def forecast_rows(split: DataFrame, models: DataFrame, keys: Sequence[str] = BRANCH) -> DataFrame:
    """The train, holdout and horizon rows of a forecast table from its model rows."""
    keys = list(keys)
    m = models.select(
        *keys, "status", "n_train", "last_train_week", "trend_form", "season_form", "horizon",
        "level", "trend", "season", "fitted",
    )
    in_sample = split.join(m, keys).select(
        *keys,
        "split",
        "position",
        "week_end",
        "value",
        "status",
        "n_train",
        F.when(
            F.col("status") == OK,
            F.when(
                F.col("split") == "train", F.element_at("fitted", F.col("position"))
            ).otherwise(
                forecast_value(
                    F.col("level"), F.col("trend"), F.col("season"),
                    (F.col("position") - F.col("n_train")).cast("int"),
                    F.col("trend_form"), F.col("season_form"),
                )
            ),
        ).alias("predicted"),
    ).select(
        *keys,
        F.col("split").alias("part"),
        F.when(F.col("split") == "train", F.col("position"))
        .otherwise(F.col("position") - F.col("n_train"))
        .cast("int")
        .alias("step"),
        "week_end",
        F.col("value").alias("actual"),
        "predicted",
        "status",
    )
    steps = m.where(F.col("status") == OK).select(
        *keys, "status", "last_train_week", "trend_form", "season_form", "level", "trend", "season",
        F.explode(F.sequence(F.lit(1), F.col("horizon"))).alias("step"),
    )
    ahead = steps.select(
        *keys,
        F.lit("horizon").alias("part"),
        F.col("step").cast("int").alias("step"),
        F.date_add("last_train_week", F.col("step") * WEEK_DAYS).alias("week_end"),
        forecast_value(
            F.col("level"), F.col("trend"), F.col("season"), F.col("step"),
            F.col("trend_form"), F.col("season_form"),
        ).alias("predicted"),
        "status",
    )
    actuals = split.select(*keys, "week_end", F.col("value").alias("actual"))
    ahead = ahead.join(actuals, [*keys, "week_end"], "left")
    return in_sample.unionByName(ahead.select(*keys, *FORECAST_COLUMNS))


def forecast(
    branches: DataFrame,
    filled: DataFrame,
    form: ModelForm = ModelForm(),
    train_fraction: float = DEFAULT_TRAIN_FRACTION,
    fixed_params: tuple[float, float, float] | None = None,
    share: bool = True,
    series_written: bool = False,
) -> Forecast:
    """Fit every branch's weekly series and build its forecast table.

    With `share` set, the weekly series and then the model table are written once to
    the checkpoint folder, so the ledger aggregation and the Python fit each run once
    although the forecast table reads them several times (fit, in-sample rows,
    horizon rows and their actuals). `series_written` says `filled` already is such a
    written table.
    """
    if share and not series_written:
        filled = materialize(filled)
    split = split_series(filled, BRANCH, train_fraction)
    models = fit_models(split, series_config(branches, form), BRANCH, train_fraction, fixed_params)
    if share:
        models = materialize(models)
    return Forecast(forecast_rows(split, models, BRANCH), models)


def model_table(models: DataFrame) -> DataFrame:
    """One row per branch: status, smoothing parameters, start, final state and SSE."""
    return models.select(
        "branch_id", "status", "alpha", "beta", "gamma", "init_level", "init_trend", "init_season",
        "level", "trend", "season", "sse",
    )


POOLED_FORM = ModelForm(trend_form=hw.ADD, season_form=hw.MUL, season_period=13, horizon=13)


def pooled_forecast(
    pooled: DataFrame,
    form: ModelForm = POOLED_FORM,
    train_fraction: float = DEFAULT_TRAIN_FRACTION,
) -> Forecast:
    """Forecast of one pooled weekly series, fitted as a single series without a key.

    A constant key column stands in for the series key so that the pooled series goes
    through the same keyed job as the branch series.
    """
    key = "_series"
    keyed = materialize(pooled).withColumn(key, F.lit(0))
    split = split_series(keyed, [key], train_fraction)
    config = keyed.sparkSession.range(1).select(
        F.lit(0).alias(key),
        F.lit(form.trend_form).alias("trend_form"),
        F.lit(form.season_form).alias("season_form"),
        F.lit(int(form.season_period)).alias("season_period"),
        F.lit(int(form.horizon)).alias("horizon"),
    )
    models = materialize(fit_models(split, config, [key], train_fraction))
    rows = forecast_rows(split, models, [key]).drop(key)
    return Forecast(rows, models.drop(key))


def branch_forecast_rows(fc: Forecast, branches: Iterable[int] | None = None) -> DataFrame:
    """Forecast rows of the chosen branches in the published column order."""
    return select_branches(fc.rows, branches).select("branch_id", *FORECAST_COLUMNS)


def holdout_accuracy(forecast_rows: DataFrame) -> DataFrame:
    """Per branch: how far the holdout forecast lands from the held-out weeks.

    Over holdout rows with both an actual and a prediction: `weeks`, mean absolute error
    `mae`, root mean squared error `rmse`, mean absolute percentage error `mape` over
    weeks whose actual is not 0 (null when there are none) and mean signed error `bias`
    (prediction minus actual). Branches that could not be fitted have no row.
    """
    rows = forecast_rows.where(
        (F.col("part") == "holdout") & F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    )
    err = F.col("predicted") - F.col("actual")
    return rows.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))) * 100.0).alias("mape"),
        F.avg(err).alias("bias"),
    )

"""Backtests: the forecasts that each past week would have given.

Every usable week of a branch is an origin, whose model sees the weeks up to it alone. Origins
that follow each other differ by one week, so they are fitted in short chains: the first by a
whole search, each other one from the parameters before it. Chains are cut at fixed positions,
which later sales cannot move, and are spread over tasks by branch and chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reefcast.functions.dates import WEEK_DAYS
from reefcast.operators import holt_winters as hw
from reefcast.operators.forecast import ModelForm, series_config
from reefcast.storage import materialize

CHAIN_WEEKS = 8


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The forecasts of each chain's origins, null where no finite model fits."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            values, theta, out = np.array(row.weeks, float), None, []
            for origin in sorted(row.origins):
                steps = min(row.horizon, row.n_weeks - origin)
                predicted = np.full(steps, np.nan)
                try:
                    model = hw.fit(values[:origin], row.season_period, row.trend_form, row.season_form, theta)
                    theta = model.theta
                    with np.errstate(all="ignore"):
                        predicted = hw.forecast(model.level, model.trend, model.season, steps, row.trend_form, row.season_form)
                except (ValueError, np.linalg.LinAlgError):
                    theta = None
                out += [(row.branch_id, origin, lead, float(p) if np.isfinite(p) else None) for lead, p in enumerate(predicted, 1)]
            yield pd.DataFrame(out, columns=["branch_id", "position", "lead", "predicted"])


def backtest_forecasts(branches: DataFrame, filled: DataFrame, form: ModelForm = ModelForm()) -> DataFrame:
    """(branch_id, origin, lead, week_end, actual, predicted) for every origin and its next weeks.

    `filled` is the gap-free weekly series. An origin is an observed week, not the last one, with
    two seasons of weeks up to it, all above 0. Forecasts go as far as the branch's horizon and
    the series reach. `actual` is null where the week was interpolated, `predicted` where no
    model fits.
    """
    filled = materialize(filled)
    whole = Window.partitionBy("branch_id")
    so_far = whole.orderBy("week_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weeks = filled.select(
        "branch_id", "week_end", "value", "is_filled", F.count("*").over(so_far).cast("int").alias("position"),
        F.min("value").over(so_far).alias("least"), F.count("*").over(whole).cast("int").alias("n_weeks"),
    )
    config = series_config(branches, form)
    usable = ~F.col("is_filled") & (F.col("position") < F.col("n_weeks")) & (F.col("position") >= 2 * F.col("season_period")) & (F.col("least") > 0)
    chains = weeks.join(config, "branch_id").where(usable).groupBy(
        "branch_id", "n_weeks", "trend_form", "season_form", "season_period", "horizon", F.floor(F.col("position") / CHAIN_WEEKS).alias("chain")
    ).agg(F.collect_list("position").alias("origins"))
    series = weeks.groupBy("branch_id").agg(F.array_sort(F.collect_list(F.struct("position", "value"))).alias("weeks"))
    tasks = 4 * filled.sparkSession.sparkContext.defaultParallelism
    spread = chains.join(series.withColumn("weeks", F.col("weeks.value")), "branch_id").repartition(tasks, "branch_id", "chain")
    found = materialize(spread.mapInPandas(_replay, "branch_id long, position int, lead int, predicted double"))
    dates = weeks.select("branch_id", "position", F.col("week_end").alias("origin"))
    observed = filled.where(~F.col("is_filled")).select("branch_id", "week_end", F.col("value").alias("actual"))
    placed = found.join(dates, ["branch_id", "position"]).withColumn("week_end", F.date_add("origin", F.col("lead") * WEEK_DAYS))
    return placed.join(observed, ["branch_id", "week_end"], "left").select("branch_id", "origin", "lead", "week_end", "actual", "predicted")

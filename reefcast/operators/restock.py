"""Units of each product that a branch will sell in the coming weeks.

Weekly units follow simple exponential smoothing: a level that moves a share `alpha` of each
week's error towards what was sold. Each product takes the share that would have forecast
its own past weeks best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcast.functions.dates import WEEK_DAYS, week_end
from reefcast.operators.products import unify_product_names
from reefcast.operators.rfm import PRODUCT
from reefcast.storage import broadcast_if_small, materialize

ALPHAS = np.arange(1, 101) / 100
# Squared errors this close, relative to the least, are equal.
TIE = 1e-9
AT_ONCE = 256


def smooth(units: np.ndarray, weeks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best alpha and last level of each row of `units`, whose last `weeks` columns count."""
    first = units.shape[1] - weeks
    level, squares = np.zeros((len(units), len(ALPHAS))), np.zeros((len(units), len(ALPHAS)))
    for t in range(units.shape[1]):
        sold = units[:, t, None]
        error = np.where((t > first)[:, None], sold - level, 0.0)
        squares += error * error
        level = np.where((t == first)[:, None], sold, level + ALPHAS * error)
    best = np.argmax(squares <= squares.min(1, keepdims=True) * (1 + TIE), axis=1)
    return ALPHAS[best], level[np.arange(len(units)), best]


def _smoothed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), AT_ONCE):
            part = batch.iloc[at : at + AT_ONCE]
            weeks = part["weeks"].to_numpy()
            units = np.zeros((len(part), int(weeks.max())))
            for row, (back, sold) in enumerate(zip(part["back"], part["sold"])):
                units[row, units.shape[1] - 1 - np.asarray(back)] = sold
            alpha, level = smooth(units, weeks)
            yield part.drop(columns=["back", "sold"]).assign(alpha=alpha, weekly_units=level)


def restock_forecast(branches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per branch and product: its series, the best alpha and the units expected ahead.

    A product has all its spellings (`unify_product_names`). Its series runs from its first
    week in the branch to the branch's last one; weeks without sales have 0 units and returns
    count as negative. `units_ahead` covers the branch's horizon and is never negative. Rows
    without a sale time, name or category don't count, but for the branch's last week.
    """
    ledger = materialize(ledger.select("branch_id", "sale_time", "category", "product_name", "qty"))
    dated = ledger.where(F.col("sale_time").isNotNull())
    ends = dated.groupBy("branch_id").agg(week_end(F.max("sale_time")).alias("last_week"))
    ends = ends.join(branches.select("branch_id", "horizon"), "branch_id", "left")
    spelled = materialize(unify_product_names(ledger)).select("category", "product_name", "main_category", "main_name")
    units = F.sum(F.coalesce("qty", F.lit(0)))
    # Summed per spelling first, so that the most sold products are small before they are joined.
    written = dated.groupBy(*PRODUCT, week_end("sale_time").alias("week")).agg(units.alias("qty"))
    named = written.join(broadcast_if_small(spelled), ["category", "product_name"]).select(
        "branch_id", F.col("main_category").alias("category"), F.col("main_name").alias("product_name"), "week", "qty"
    )
    weekly = named.groupBy(*PRODUCT, "week").agg(units.alias("units")).join(broadcast_if_small(ends), "branch_id")
    back = (F.datediff("last_week", "week") / WEEK_DAYS).cast("int")
    sold = F.collect_list(F.struct(back.alias("back"), F.col("units").cast("double").alias("sold")))
    series = weekly.groupBy(*PRODUCT, "horizon").agg(F.min("week").alias("first_week"), (F.max(back) + 1).cast("bigint").alias("weeks"), sold.alias("own"))
    series = series.select(*PRODUCT, "first_week", "weeks", "horizon", "own.back", "own.sold")
    schema = "branch_id bigint, category string, product_name string, first_week date, weeks bigint, horizon int, alpha double, weekly_units double"
    # The horizon may be null, which pandas can't hold in a column of integers.
    done = series.withColumn("horizon", F.col("horizon").cast("double")).mapInPandas(_smoothed, schema.replace("horizon int", "horizon double"))
    ahead = F.col("weekly_units") * F.col("horizon")
    return done.withColumn("units_ahead", F.when(ahead < 0, F.lit(0.0)).otherwise(ahead)).drop("horizon")

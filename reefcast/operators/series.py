"""Weekly profit series: daily totals, weekly means, gap filling and the training split.

The ledger-sized work is two partial-then-final aggregations (per sale time, then per
week). Everything after that runs on weekly rows, at most 52 per key and year, so
windows partitioned by the series key stay small however large the ledger grows.
`keys` names the series key columns: `("branch_id",)` for branch series, `()` for one
pooled series.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefcast.functions.dates import WEEK_DAYS, week_end

BRANCH = ("branch_id",)
DEFAULT_TRAIN_FRACTION = 0.9
DEFAULT_YEAR = 2024

# Series status values, in the order the rules apply.
NO_DATA = "no_data"
TOO_SHORT = "too_short"
NON_POSITIVE = "non_positive"
OK = "ok"


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def daily_totals(ledger: DataFrame, keys: Sequence[str] = BRANCH) -> DataFrame:
    """Total profit per key and distinct sale time (the full timestamp is the key).

    Null profits are ignored and an all-null group totals 0 but still counts as a day;
    rows without a sale time drop out. Money stays decimal so sums do not depend on
    partition order.
    """
    keys = list(keys)
    return (
        ledger.where(F.col("sale_time").isNotNull())
        .groupBy(*keys, "sale_time")
        .agg(
            F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(38,4)").alias("total"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def daily_partials(ledger: DataFrame, extra_keys: Sequence[str], keys: Sequence[str] = BRANCH) -> DataFrame:
    """Profit sums and line counts per `extra_keys`, key and sale time (nulls kept as null).

    Partials of parts of a ledger (for instance one per workbook path) combine exactly
    into `daily_totals` with `combine_daily`.
    """
    return (
        ledger.where(F.col("sale_time").isNotNull())
        .groupBy(*extra_keys, *keys, "sale_time")
        .agg(F.sum("profit").alias("total"), F.count(F.lit(1)).alias("lines"))
    )


def combine_daily(partials: DataFrame, keys: Sequence[str] = BRANCH) -> DataFrame:
    """Daily totals from daily partials: sums add, an all-null day totals 0."""
    return partials.groupBy(*keys, "sale_time").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,4)").alias("total"),
        F.sum("lines").alias("lines"),
    )


def weekly_mean(daily: DataFrame, keys: Sequence[str] = BRANCH) -> DataFrame:
    """Mean daily total per key and Monday-to-Sunday week, labelled by the Sunday.

    Divides by the number of distinct sale times in the week (`n_days`), not by 7.
    The decimal sum is cast to double before the division.
    """
    keys = list(keys)
    return (
        daily.groupBy(*keys, week_end("sale_time").alias("week_end"))
        .agg(F.sum("total").alias("week_sum"), F.count(F.lit(1)).alias("n_days"))
        .select(
            *keys,
            "week_end",
            (F.col("week_sum").cast("double") / F.col("n_days")).alias("value"),
            "n_days",
        )
    )


def fill_weeks(weekly: DataFrame, keys: Sequence[str] = BRANCH) -> DataFrame:
    """Gap-free series: every week from a key's first to its last, gaps interpolated.

    Observed weeks keep their value with `is_filled` false. An empty week gets
    `p + (q - p) * i / g` from the nearest observed weeks before (p) and after (q),
    g weeks apart, i weeks after the earlier one, with `n_days` 0. Gaps are interior,
    so both neighbours exist.

    One pass: each observed week looks ahead to the next observed week of its key
    (one window partitioned by key) and emits itself plus the weeks of the gap between.
    """
    keys = list(keys)
    w = _window(keys).orderBy("week_end")
    paired = weekly.select(
        *keys,
        "week_end",
        "value",
        "n_days",
        F.lead("week_end").over(w).alias("next_week"),
        F.lead("value").over(w).alias("next_value"),
    )
    g = F.datediff("next_week", "week_end").cast("double") / F.lit(float(WEEK_DAYS))
    gap_weeks = F.when(
        F.datediff("next_week", "week_end") > WEEK_DAYS,
        F.sequence(
            F.date_add("week_end", WEEK_DAYS),
            F.date_sub("next_week", WEEK_DAYS),
            F.expr(f"INTERVAL {WEEK_DAYS} DAYS"),
        ),
    ).otherwise(F.array().cast("array<date>"))
    observed = F.struct(
        F.col("week_end").alias("week_end"),
        F.col("value").alias("value"),
        F.col("n_days").cast("bigint").alias("n_days"),
        F.lit(False).alias("is_filled"),
    )

    def filled(week: Column) -> Column:
        i = F.datediff(week, F.col("week_end")).cast("double") / F.lit(float(WEEK_DAYS))
        p, q = F.col("value"), F.col("next_value")
        return F.struct(
            week.alias("week_end"),
            (p + (q - p) * i / g).alias("value"),
            F.lit(0).cast("bigint").alias("n_days"),
            F.lit(True).alias("is_filled"),
        )

    weeks = F.concat(F.array(observed), F.transform(gap_weeks, filled))
    return paired.select(*keys, F.explode(weeks).alias("w")).select(*keys, "w.*")


def weekly_series(ledger: DataFrame, keys: Sequence[str] = BRANCH) -> DataFrame:
    """Ledger → daily totals → weekly means → gap-free weekly series."""
    return fill_weeks(weekly_mean(daily_totals(ledger, keys), keys), keys)


def split_series(
    filled: DataFrame, keys: Sequence[str] = BRANCH, train_fraction: float = DEFAULT_TRAIN_FRACTION
) -> DataFrame:
    """Number weeks 1..n per key and mark the first floor(fraction * n) as training.

    Filled weeks count like observed ones. Returns (keys, week_end, position, value,
    split) with split `train` or `holdout`.
    """
    keys = list(keys)
    w = _window(keys)
    n = F.count(F.lit(1)).over(w)
    n_train = F.floor(F.lit(float(train_fraction)) * n)
    return filled.select(
        *keys,
        "week_end",
        F.row_number().over(w.orderBy("week_end")).cast("int").alias("position"),
        "value",
        n_train.alias("_n_train"),
    ).select(
        *keys,
        "week_end",
        "position",
        "value",
        F.when(F.col("position") <= F.col("_n_train"), F.lit("train"))
        .otherwise(F.lit("holdout"))
        .alias("split"),
    )


def status_expr(n_weeks: Column, n_train: Column, period: Column, min_train: Column) -> Column:
    """Whether a series can carry a seasonal model: needs data, two full seasons of
    training weeks and positive training values."""
    return (
        F.when(n_weeks == 0, F.lit(NO_DATA))
        .when(n_train < 2 * period, F.lit(TOO_SHORT))
        .when(min_train <= 0, F.lit(NON_POSITIVE))
        .otherwise(F.lit(OK))
    )


def series_status(
    branches: DataFrame,
    split: DataFrame,
    season_period: int | None = None,
    train_fraction: float = DEFAULT_TRAIN_FRACTION,
) -> DataFrame:
    """Per branch of the registry: weeks, training weeks, period and a status.

    `season_period` overrides the branch's own period. Status is `no_data`,
    `too_short` (fewer than two seasons of training weeks), `non_positive` (a training
    value ≤ 0) or `ok`; one branch failing leaves the others unaffected.
    """
    stats = split.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.min(F.when(F.col("split") == "train", F.col("value"))).alias("min_train"),
    )
    period = (
        F.lit(int(season_period)).cast("int") if season_period is not None else F.col("season_period")
    )
    n_weeks = F.coalesce(F.col("n_weeks"), F.lit(0)).cast("bigint")
    n_train = F.floor(F.lit(float(train_fraction)) * n_weeks).cast("bigint")
    out = branches.select("branch_id", period.alias("season_period")).join(stats, "branch_id", "left")
    return out.select(
        "branch_id",
        n_weeks.alias("n_weeks"),
        n_train.alias("n_train"),
        "season_period",
        status_expr(n_weeks, n_train, F.col("season_period"), F.col("min_train")).alias("status"),
    )


def available_years(filled: DataFrame, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct years of the Sunday labels, with `default_year` marked when present."""
    years = filled.select(F.year("week_end").alias("year")).distinct()
    return years.select("year", (F.col("year") == default_year).alias("is_default"))


def select_branches(df: DataFrame, branches: Iterable[int] | None) -> DataFrame:
    """Rows of the chosen branches; None keeps all."""
    if branches is None:
        return df
    return df.where(F.col("branch_id").isin([int(b) for b in branches]))


def select_years(df: DataFrame, years: Iterable[int] | None, column: str = "week_end") -> DataFrame:
    """Rows whose week label falls in the chosen years; None keeps all."""
    if years is None:
        return df
    return df.where(F.year(column).isin([int(y) for y in years]))


def combined_history(
    filled: DataFrame, branches: Iterable[int] | None = None, years: Iterable[int] | None = (DEFAULT_YEAR,)
) -> DataFrame:
    """Weekly values summed over the chosen branches; a branch without the week adds nothing."""
    rows = select_years(select_branches(filled, branches), years)
    return rows.groupBy("week_end").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("branches_present")
    )


def pooled_weekly_series(ledger: DataFrame, branches: Iterable[int] | None = None) -> DataFrame:
    """One weekly series of the chosen branches' ledgers pooled into one ledger.

    Sales of different branches at the same time add up into one daily total, so this
    differs from summing branch means.
    """
    return weekly_series(select_branches(ledger, branches), keys=())

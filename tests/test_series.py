"""Weekly series: daily totals, weekly means, gap filling, split and status."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reefcast.operators import series as S

from frames import ledger_frame


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def test_weekly_mean_divides_by_days_and_fills_gaps(spark):
    ledger = ledger_frame(
        spark,
        [
            {"sale_time": "2024-01-01 00:00:00", "profit": 100},  # Monday
            {"sale_time": "2024-01-01 00:00:00", "profit": 50},
            {"sale_time": "2024-01-07 00:00:00", "profit": 50},  # Sunday, same week
            {"sale_time": "2024-01-22 00:00:00", "profit": 800},
            {"sale_time": "2024-01-23 00:00:00", "profit": None},  # a day of null profit counts as 0
            {"sale_time": None, "profit": 999},  # no date: left out
        ],
    )
    daily = {r["sale_time"].date(): r["total"] for r in S.daily_totals(ledger).collect()}
    assert daily == {
        _d("2024-01-01"): Decimal("150"),
        _d("2024-01-07"): Decimal("50"),
        _d("2024-01-22"): Decimal("800"),
        _d("2024-01-23"): Decimal("0"),
    }
    filled = {r["week_end"]: r for r in S.weekly_series(ledger).collect()}
    assert [(w.isoformat(), r["value"], r["n_days"], r["is_filled"]) for w, r in sorted(filled.items())] == [
        ("2024-01-07", 100.0, 2, False),
        ("2024-01-14", 200.0, 0, True),
        ("2024-01-21", 300.0, 0, True),
        ("2024-01-28", 400.0, 2, False),
    ]


def test_sunday_belongs_to_its_week_and_year_follows_the_label(spark):
    ledger = ledger_frame(
        spark,
        [
            {"sale_time": "2024-12-29 10:00:00", "profit": 1},  # Sunday
            {"sale_time": "2024-12-30 00:00:00", "profit": 1},  # Monday: week ends 2025-01-05
        ],
    )
    weeks = sorted(r["week_end"].isoformat() for r in S.weekly_series(ledger).collect())
    assert weeks == ["2024-12-29", "2025-01-05"]
    years = {r["year"]: r["is_default"] for r in S.available_years(S.weekly_series(ledger)).collect()}
    assert years == {2024: True, 2025: False}


def test_times_of_day_are_separate_daily_totals(spark):
    ledger = ledger_frame(
        spark,
        [
            {"sale_time": "2024-01-02 09:00:00", "profit": 10},
            {"sale_time": "2024-01-02 17:00:00", "profit": 30},
        ],
    )
    (row,) = S.weekly_mean(S.daily_totals(ledger)).collect()
    assert row["n_days"] == 2 and row["value"] == 20.0


def _weeks(spark, n: int, value: float = 10.0, branch: int = 1):
    start = dt.date(2024, 1, 7)
    rows = [(branch, start + dt.timedelta(days=7 * i), value) for i in range(n)]
    return spark.createDataFrame(rows, "branch_id bigint, week_end date, value double").selectExpr(
        "branch_id", "week_end", "value", "CAST(1 AS BIGINT) AS n_days", "false AS is_filled"
    )


def test_split_counts_floor_of_ninety_percent(spark):
    for n, n_train in [(28, 25), (29, 26), (111, 99), (112, 100)]:
        split = S.split_series(_weeks(spark, n))
        counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
        assert counts["train"] == n_train and counts["holdout"] == n - n_train


def test_series_status_by_length_and_sign(spark):
    branches = spark.createDataFrame(
        [(1, 13), (2, 13), (3, 50), (4, 50), (5, 13), (6, 13)], "branch_id bigint, season_period int"
    )
    series = (
        _weeks(spark, 28, branch=1)
        .unionByName(_weeks(spark, 29, branch=2))
        .unionByName(_weeks(spark, 111, branch=3))
        .unionByName(_weeks(spark, 112, branch=4))
        .unionByName(_weeks(spark, 40, value=0.0, branch=5))
    )
    status = {r["branch_id"]: r["status"] for r in S.series_status(branches, S.split_series(series)).collect()}
    assert status == {1: "too_short", 2: "ok", 3: "too_short", 4: "ok", 5: "non_positive", 6: "no_data"}


def test_combined_history_adds_present_branches(spark):
    filled = spark.createDataFrame(
        [(1, _d("2024-01-07"), 100.0), (1, _d("2024-01-14"), 200.0), (2, _d("2024-01-14"), 50.0), (2, _d("2024-01-21"), 70.0)],
        "branch_id bigint, week_end date, value double",
    )
    got = {r["week_end"].isoformat(): (r["value"], r["branches_present"]) for r in S.combined_history(filled).collect()}
    assert got == {"2024-01-07": (100.0, 1), "2024-01-14": (250.0, 2), "2024-01-21": (70.0, 1)}


def test_pooled_series_adds_sales_at_the_same_time(spark):
    ledger = ledger_frame(
        spark,
        [
            {"branch_id": 1, "sale_time": "2024-01-01 00:00:00", "profit": 100},
            {"branch_id": 2, "sale_time": "2024-01-01 00:00:00", "profit": 50},
            {"branch_id": 2, "sale_time": "2024-01-02 00:00:00", "profit": 30},
        ],
    )
    (row,) = S.pooled_weekly_series(ledger).collect()
    assert row["value"] == 90.0 and row["n_days"] == 2

"""Reference SQL of the weekly profit series, over branches, workbooks and ledger_lines.

Plain SQL (it runs in DuckDB as written), used to check `reefcast.operators.series`.
"""

from reefcast.operators.ledger_sql import CONFORM_LEDGER_SQL

# Profit per branch and distinct sale time.
DAILY_TOTALS_SQL = f"""
SELECT branch_id, sale_time, CAST(coalesce(sum(profit), 0) AS DECIMAL(38, 4)) AS total, count(*) AS lines
FROM ({CONFORM_LEDGER_SQL}) c WHERE sale_time IS NOT NULL
GROUP BY branch_id, sale_time
"""

# Mean daily total per branch and Monday-to-Sunday week, labelled by the Sunday.
WEEKLY_MEAN_SQL = f"""
SELECT branch_id, CAST(date_trunc('week', sale_time) AS DATE) + 6 AS week_end,
       CAST(sum(total) AS DOUBLE) / count(*) AS value, count(*) AS n_days
FROM ({DAILY_TOTALS_SQL}) d
GROUP BY branch_id, week_end
"""

# Every week from a branch's first to its last, empty weeks linearly interpolated.
FILL_WEEKS_SQL = f"""
WITH weekly AS ({WEEKLY_MEAN_SQL}),
bounds AS (SELECT branch_id, min(week_end) AS lo, max(week_end) AS hi FROM weekly GROUP BY branch_id),
grid AS (
    SELECT branch_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end FROM bounds
),
joined AS (
    SELECT g.branch_id, g.week_end, w.value, w.n_days FROM grid g
    LEFT JOIN weekly w ON g.branch_id = w.branch_id AND g.week_end = w.week_end
),
neighbours AS (
    SELECT *,
           max(CASE WHEN value IS NOT NULL THEN week_end END) OVER (PARTITION BY branch_id ORDER BY week_end
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_week,
           min(CASE WHEN value IS NOT NULL THEN week_end END) OVER (PARTITION BY branch_id ORDER BY week_end
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_week
    FROM joined
)
SELECT n.branch_id, n.week_end,
       CASE WHEN n.value IS NOT NULL THEN n.value
            ELSE p.value + (q.value - p.value) * (CAST(n.week_end - n.prev_week AS DOUBLE) / 7.0)
                 / (CAST(n.next_week - n.prev_week AS DOUBLE) / 7.0) END AS value,
       coalesce(n.n_days, 0) AS n_days,
       n.n_days IS NULL AS is_filled
FROM neighbours n
LEFT JOIN weekly p ON n.branch_id = p.branch_id AND n.prev_week = p.week_end
LEFT JOIN weekly q ON n.branch_id = q.branch_id AND n.next_week = q.week_end
"""

# Week positions and the ninety/ten training split.
SPLIT_SERIES_SQL = f"""
SELECT branch_id, week_end,
       CAST(row_number() OVER (PARTITION BY branch_id ORDER BY week_end) AS INTEGER) AS position,
       value,
       CASE WHEN row_number() OVER (PARTITION BY branch_id ORDER BY week_end)
                 <= floor(0.9 * count(*) OVER (PARTITION BY branch_id)) THEN 'train' ELSE 'holdout' END AS split
FROM ({FILL_WEEKS_SQL}) f
"""

# Whether each branch's series can carry its forecast model.
SERIES_STATUS_SQL = f"""
WITH s AS (
    SELECT branch_id, count(*) AS n_weeks, min(CASE WHEN split = 'train' THEN value END) AS min_train
    FROM ({SPLIT_SERIES_SQL}) x GROUP BY branch_id
)
SELECT b.branch_id, coalesce(s.n_weeks, 0) AS n_weeks,
       CAST(floor(0.9 * coalesce(s.n_weeks, 0)) AS BIGINT) AS n_train, b.season_period,
       CASE WHEN coalesce(s.n_weeks, 0) = 0 THEN 'no_data'
            WHEN floor(0.9 * coalesce(s.n_weeks, 0)) < 2 * b.season_period THEN 'too_short'
            WHEN s.min_train <= 0 THEN 'non_positive'
            ELSE 'ok' END AS status
FROM branches b LEFT JOIN s ON b.branch_id = s.branch_id
"""

# Years of the Sunday labels, 2024 preselected.
AVAILABLE_YEARS_SQL = f"""
SELECT DISTINCT CAST(year(week_end) AS INTEGER) AS year, year(week_end) = 2024 AS is_default
FROM ({FILL_WEEKS_SQL}) f
"""

# Weekly values summed over all branches for 2024.
COMBINED_HISTORY_SQL = f"""
SELECT week_end, sum(value) AS value, count(*) AS branches_present
FROM ({FILL_WEEKS_SQL}) f WHERE year(week_end) = 2024
GROUP BY week_end
"""

# One weekly series of all branches' ledgers pooled together.
POOLED_WEEKLY_SERIES_SQL = f"""
WITH daily AS (
    SELECT sale_time, coalesce(sum(profit), 0) AS total
    FROM ({CONFORM_LEDGER_SQL}) c WHERE sale_time IS NOT NULL GROUP BY sale_time
),
weekly AS (
    SELECT CAST(date_trunc('week', sale_time) AS DATE) + 6 AS week_end,
           CAST(sum(total) AS DOUBLE) / count(*) AS value, count(*) AS n_days
    FROM daily GROUP BY week_end
),
grid AS (
    SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM weekly
),
joined AS (SELECT g.week_end, w.value, w.n_days FROM grid g LEFT JOIN weekly w ON g.week_end = w.week_end),
neighbours AS (
    SELECT *,
           max(CASE WHEN value IS NOT NULL THEN week_end END) OVER (ORDER BY week_end
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_week,
           min(CASE WHEN value IS NOT NULL THEN week_end END) OVER (ORDER BY week_end
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_week
    FROM joined
)
SELECT n.week_end,
       CASE WHEN n.value IS NOT NULL THEN n.value
            ELSE p.value + (q.value - p.value) * (CAST(n.week_end - n.prev_week AS DOUBLE) / 7.0)
                 / (CAST(n.next_week - n.prev_week AS DOUBLE) / 7.0) END AS value,
       coalesce(n.n_days, 0) AS n_days,
       n.n_days IS NULL AS is_filled
FROM neighbours n
LEFT JOIN weekly p ON n.prev_week = p.week_end
LEFT JOIN weekly q ON n.next_week = q.week_end
"""

# Mean daily profit per branch, analysed category and week.
WEEKLY_CATEGORY_PROFIT_SQL = f"""
WITH daily AS (
    SELECT branch_id, category, sale_time, CAST(coalesce(sum(profit), 0) AS DECIMAL(38, 4)) AS total
    FROM ({CONFORM_LEDGER_SQL}) c
    WHERE sale_time IS NOT NULL AND category IN ('Ikan', 'Aksesoris')
    GROUP BY branch_id, category, sale_time
)
SELECT branch_id, category, CAST(date_trunc('week', sale_time) AS DATE) + 6 AS week_end,
       CAST(sum(total) AS DOUBLE) / count(*) AS value, count(*) AS n_days
FROM daily
GROUP BY branch_id, category, week_end
"""

"""Reference SQL of the Holt-Winters recurrence with fixed parameters.

Plain SQL over branches, workbooks and ledger_lines (it runs in DuckDB as written), used
to check `holt_winters_fixed`: a recursive query steps every fitted branch's training
weeks through the update equations from the two-season start, keeping the last m
seasonal terms as a list, then forecasts the held-out and horizon weeks.
"""

from reefcast.operators.series_sql import SERIES_STATUS_SQL, SPLIT_SERIES_SQL

# Smoothing parameters of the registered fixed-parameter report.
FIXED_ALPHA, FIXED_BETA, FIXED_GAMMA = 0.5, 0.1, 0.1

# Fitted values and forecasts per fitted branch for the fixed parameters above.
HOLT_WINTERS_FIXED_SQL = f"""
WITH RECURSIVE
split AS ({SPLIT_SERIES_SQL}),
status AS ({SERIES_STATUS_SQL}),
cfg AS (
    SELECT b.branch_id, b.trend_form AS tf, b.season_form AS sf, b.season_period AS m, b.horizon
    FROM branches b JOIN status s ON b.branch_id = s.branch_id WHERE s.status = 'ok'
),
train AS (
    SELECT s.branch_id, s.position AS t, s.value AS y, s.week_end
    FROM split s JOIN cfg c ON s.branch_id = c.branch_id WHERE s.split = 'train'
),
start AS (
    SELECT c.branch_id, c.tf, c.sf, c.m,
           avg(y) FILTER (WHERE t <= c.m) AS l0,
           avg(y) FILTER (WHERE t > c.m AND t <= 2 * c.m) AS second
    FROM train JOIN cfg c USING (branch_id) GROUP BY c.branch_id, c.tf, c.sf, c.m
),
init AS (
    SELECT st.branch_id, st.tf, st.sf, st.m, st.l0,
           CASE WHEN st.tf = 'add' THEN (st.second - st.l0) / st.m ELSE pow(st.second / st.l0, 1.0 / st.m) END AS b0,
           list(CASE WHEN st.sf = 'add' THEN tr.y - st.l0 ELSE tr.y / st.l0 END ORDER BY tr.t) AS s0
    FROM start st JOIN train tr ON st.branch_id = tr.branch_id AND tr.t <= st.m
    GROUP BY st.branch_id, st.tf, st.sf, st.m, st.l0, st.second
),
rec(branch_id, tf, sf, m, t, l, b, s, fitted) AS (
    SELECT branch_id, tf, sf, m, 0, l0, b0, s0, CAST(NULL AS DOUBLE) FROM init
    UNION ALL
    SELECT branch_id, tf, sf, m, t, nl,
           CASE WHEN tf = 'add' THEN {FIXED_BETA} * (nl - l) + (1.0 - {FIXED_BETA}) * b
                ELSE {FIXED_BETA} * nl / l + (1.0 - {FIXED_BETA}) * b END,
           list_append(s[2:], ns),
           fitted
    FROM (
        SELECT q.*,
               CASE WHEN sf = 'add' THEN {FIXED_ALPHA} * (y - s1) + (1.0 - {FIXED_ALPHA}) * p
                    ELSE {FIXED_ALPHA} * y / s1 + (1.0 - {FIXED_ALPHA}) * p END AS nl,
               CASE WHEN sf = 'add' THEN {FIXED_GAMMA} * (y - p) + (1.0 - {FIXED_GAMMA}) * s1
                    ELSE {FIXED_GAMMA} * y / p + (1.0 - {FIXED_GAMMA}) * s1 END AS ns,
               CASE WHEN sf = 'add' THEN p + s1 ELSE p * s1 END AS fitted
        FROM (
            SELECT r.branch_id, r.tf, r.sf, r.m, tr.t, r.l, r.b, r.s, tr.y, r.s[1] AS s1,
                   CASE WHEN r.tf = 'add' THEN r.l + r.b ELSE r.l * r.b END AS p
            FROM rec r JOIN train tr ON tr.branch_id = r.branch_id AND tr.t = r.t + 1
        ) q
    ) step
),
final AS (
    SELECT r.* FROM rec r
    JOIN (SELECT branch_id, max(t) AS t FROM rec GROUP BY branch_id) last USING (branch_id, t)
),
last_week AS (SELECT branch_id, max(week_end) AS week_end FROM train GROUP BY branch_id),
ahead AS (
    SELECT f.branch_id, h.step,
           CASE WHEN f.tf = 'add' THEN f.l + h.step * f.b ELSE f.l * pow(f.b, h.step) END AS base,
           f.s[((h.step - 1) % f.m) + 1] AS term, f.sf
    FROM final f JOIN cfg c USING (branch_id) JOIN status n USING (branch_id)
    CROSS JOIN LATERAL (SELECT unnest(range(1, greatest(c.horizon, n.n_weeks - n.n_train) + 1)) AS step) h
),
forecasts AS (
    SELECT branch_id, step, CASE WHEN sf = 'add' THEN base + term ELSE base * term END AS predicted FROM ahead
)
SELECT tr.branch_id, 'train' AS part, CAST(tr.t AS INTEGER) AS step, tr.week_end, r.fitted AS predicted
FROM train tr JOIN rec r ON r.branch_id = tr.branch_id AND r.t = tr.t
UNION ALL
SELECT s.branch_id, 'holdout', CAST(s.position - n.n_train AS INTEGER), s.week_end, f.predicted
FROM split s JOIN status n ON s.branch_id = n.branch_id AND n.status = 'ok'
JOIN forecasts f ON f.branch_id = s.branch_id AND f.step = s.position - n.n_train
WHERE s.split = 'holdout'
UNION ALL
SELECT f.branch_id, 'horizon', CAST(f.step AS INTEGER), CAST(w.week_end + CAST(7 * f.step AS INTEGER) AS DATE), f.predicted
FROM forecasts f JOIN cfg c USING (branch_id) JOIN last_week w USING (branch_id)
WHERE f.step <= c.horizon
"""

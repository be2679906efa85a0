"""Reference SQL of the conformed ledger and its reports.

Plain SQL over tables named branches, workbooks and ledger_lines (it runs in DuckDB as
written), used to check the Spark operators of `reefcast.operators.ledger`.
"""

from reefcast.sources.scan_sql import READ_FILES_SQL, SCAN_WORKBOOK_FILES_SQL

# Distinct rows of the read workbooks with the parsed date and its status.
READ_ROWS_SQL = f"""
WITH rows AS (
    SELECT DISTINCT ON (l.file_id, l.sheet_row) l.*, f.branch_id
    FROM ledger_lines l JOIN ({READ_FILES_SQL}) f ON l.file_id = f.file_id
    ORDER BY l.file_id, l.sheet_row
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(sale_text), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN try_strptime(trim(sale_text), '%Y-%m-%d')
                WHEN regexp_full_match(trim(sale_text), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-5][0-9]:[0-5][0-9]')
                    THEN try_strptime(trim(sale_text), '%Y-%m-%d %H:%M:%S')
           END AS text_time
    FROM rows
)
SELECT *,
       coalesce(sale_ts, text_time) AS sale_time,
       CASE WHEN sale_ts IS NOT NULL THEN 'cell'
            WHEN sale_text IS NULL THEN 'missing'
            WHEN text_time IS NOT NULL THEN 'text'
            ELSE 'bad_date_text' END AS date_status
FROM parsed
"""

# One row per distinct sheet row of the read workbooks whose date is usable.
CONFORM_LEDGER_SQL = f"""
SELECT branch_id, file_id, sheet_row, sale_time, date_status, product_code, product_name,
       category, qty, revenue, profit
FROM ({READ_ROWS_SQL}) r WHERE date_status <> 'bad_date_text'
"""

# Rows whose date text is not a date.
QUARANTINE_BAD_ROWS_SQL = f"""
SELECT branch_id, file_id, sheet_row, sale_text, 'bad_date_text' AS reason
FROM ({READ_ROWS_SQL}) r WHERE date_status = 'bad_date_text'
"""

# Per read workbook: delivered rows, repeats and defects over distinct rows.
LEDGER_QUALITY_REPORT_SQL = f"""
WITH files AS ({READ_FILES_SQL}),
delivered AS (
    SELECT l.file_id, count(*) AS delivered, count(DISTINCT l.sheet_row) AS distinct_rows
    FROM ledger_lines l JOIN files f ON l.file_id = f.file_id GROUP BY l.file_id
),
defects AS (
    SELECT file_id,
           count(*) FILTER (WHERE date_status = 'bad_date_text') AS bad_date,
           count(*) FILTER (WHERE date_status = 'missing') AS missing_date,
           count(*) FILTER (WHERE profit IS NULL) AS null_profit,
           count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
           count(*) FILTER (WHERE product_code IS NULL) AS null_code,
           count(*) FILTER (WHERE product_name IS NULL) AS null_name,
           count(*) FILTER (WHERE category IS NULL) AS null_category
    FROM ({READ_ROWS_SQL}) r GROUP BY file_id
)
SELECT f.file_id, f.branch_id,
       coalesce(d.delivered, 0) AS delivered,
       coalesce(d.distinct_rows, 0) AS distinct_rows,
       coalesce(d.delivered, 0) - coalesce(d.distinct_rows, 0) AS repeated,
       coalesce(x.bad_date, 0) AS bad_date,
       coalesce(x.missing_date, 0) AS missing_date,
       coalesce(x.null_profit, 0) AS null_profit,
       coalesce(x.null_revenue, 0) AS null_revenue,
       coalesce(x.null_code, 0) AS null_code,
       coalesce(x.null_name, 0) AS null_name,
       coalesce(x.null_category, 0) AS null_category
FROM files f LEFT JOIN delivered d ON f.file_id = d.file_id LEFT JOIN defects x ON f.file_id = x.file_id
"""

# Sales recorded more than once: conformed rows equal in all but file and sheet row.
DUPLICATE_LINES_SQL = f"""
SELECT branch_id, sale_time, product_code, product_name, category, qty, revenue, profit,
       count(*) AS copies, count(DISTINCT file_id) AS files
FROM ({CONFORM_LEDGER_SQL}) c
GROUP BY branch_id, sale_time, product_code, product_name, category, qty, revenue, profit
HAVING count(*) >= 2
"""

# Category values as written per branch, with counts and the analysed flag.
CATEGORY_SPELLINGS_SQL = f"""
SELECT branch_id, category, count(*) AS rows, count(DISTINCT product_name) AS products,
       coalesce(category IN ('Ikan', 'Aksesoris'), false) AS analysed
FROM ({CONFORM_LEDGER_SQL}) c
GROUP BY branch_id, category
"""

# Read workbooks loaded more than 7 days after the last sale they hold.
LATE_WORKBOOKS_SQL = f"""
WITH spans AS (
    SELECT file_id, branch_id, min(sale_time) AS first_sale, max(sale_time) AS last_sale
    FROM ({CONFORM_LEDGER_SQL}) c WHERE sale_time IS NOT NULL GROUP BY file_id, branch_id
)
SELECT s.file_id, s.branch_id, s.first_sale, s.last_sale, w.loaded_ts,
       (epoch_us(w.loaded_ts) - epoch_us(s.last_sale)) // 86400000000 AS lag,
       CAST(date_trunc('week', s.first_sale) AS DATE) + 6 AS first_week
FROM spans s JOIN workbooks w ON s.file_id = w.file_id
WHERE w.loaded_ts > s.last_sale + INTERVAL 7 DAY
"""

# Every spelling of a product with its most frequent one; outer spaces and case don't tell products apart.
UNIFY_PRODUCT_NAMES_SQL = f"""
WITH spelled AS (
    SELECT category, product_name, count(*) AS lines, lower(trim(category)) AS c, lower(trim(product_name)) AS n
    FROM ({CONFORM_LEDGER_SQL}) l WHERE category IS NOT NULL AND product_name IS NOT NULL
    GROUP BY category, product_name
)
SELECT category, product_name, lines,
       first_value(category) OVER best AS main_category, first_value(product_name) OVER best AS main_name,
       CAST(sum(lines) OVER (PARTITION BY c, n) AS BIGINT) AS product_lines
FROM spelled WINDOW best AS (PARTITION BY c, n ORDER BY lines DESC, category, product_name)
"""

# Sheet rows that differ between a saved workbook and its version before.
WORKBOOK_CHANGES_SQL = f"""
WITH versions AS (
    SELECT s.branch_id, s.path, s.file_id, lag(s.file_id) OVER (PARTITION BY s.path ORDER BY w.modified_ts, s.file_id) AS old_file_id,
           coalesce(list_contains(w.sheets, b.sheet_name), false) AS has_sheet
    FROM ({SCAN_WORKBOOK_FILES_SQL}) s JOIN workbooks w ON s.file_id = w.file_id LEFT JOIN branches b ON s.branch_id = b.branch_id
    WHERE s.status NOT LIKE 'skipped%'
),
r AS (
    SELECT DISTINCT l.*, coalesce(sale_ts, CASE
        WHEN regexp_full_match(trim(sale_text), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim(sale_text), '%Y-%m-%d')
        WHEN regexp_full_match(trim(sale_text), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(trim(sale_text), '%Y-%m-%d %H:%M:%S') END) AS t
    FROM ledger_lines l JOIN versions v ON l.file_id = v.file_id WHERE v.has_sheet
),
later AS (SELECT v.file_id AS id, r.* FROM versions v JOIN r ON r.file_id = v.file_id WHERE v.old_file_id IS NOT NULL),
earlier AS (SELECT v.file_id AS id, r.* FROM versions v JOIN r ON r.file_id = v.old_file_id),
both_rows AS (
    SELECT coalesce(n.id, o.id) AS id, coalesce(n.sheet_row, o.sheet_row) AS sheet_row,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN n.id IS NULL THEN o.t ELSE n.t END AS t, o.profit AS old_profit, n.profit AS new_profit
    FROM later n FULL JOIN earlier o ON n.id = o.id AND n.sheet_row = o.sheet_row
    WHERE n.id IS NULL OR o.id IS NULL
       OR (n.sale_ts, n.sale_text, n.product_code, n.product_name) IS DISTINCT FROM (o.sale_ts, o.sale_text, o.product_code, o.product_name)
       OR (n.category, n.qty, n.revenue, n.profit) IS DISTINCT FROM (o.category, o.qty, o.revenue, o.profit)
)
SELECT v.branch_id, v.path, v.old_file_id, v.file_id, b.sheet_row, b.change,
       CAST(date_trunc('week', b.t) AS DATE) + 6 AS week_end, b.old_profit, b.new_profit,
       coalesce(b.new_profit, 0) - coalesce(b.old_profit, 0) AS profit_change
FROM both_rows b JOIN versions v ON b.id = v.file_id
"""

# Sales entered in several workbooks count once; missing profits follow the product's median margin.
REPAIR_LEDGER_SQL = f"""
WITH l AS (SELECT * FROM ({CONFORM_LEDGER_SQL}) c),
per_file AS (
    SELECT branch_id, sale_time, product_code, product_name, category, qty, revenue, file_id, count(*) AS n, count(profit) AS known
    FROM l WHERE sale_time IS NOT NULL GROUP BY ALL
),
sets AS (
    SELECT *, row_number() OVER (PARTITION BY branch_id, sale_time, product_code, product_name, category, qty, revenue
                                 ORDER BY n DESC, known DESC, file_id) AS place
    FROM per_file
),
kept AS (
    SELECT l.* FROM l WHERE sale_time IS NULL
    UNION ALL
    SELECT l.* FROM l JOIN sets s ON s.place = 1 AND l.file_id = s.file_id AND l.branch_id = s.branch_id AND l.sale_time = s.sale_time
       AND (l.product_code, l.product_name, l.category) IS NOT DISTINCT FROM (s.product_code, s.product_name, s.category)
       AND (l.qty, l.revenue) IS NOT DISTINCT FROM (s.qty, s.revenue)
),
margins AS (
    SELECT branch_id, category, product_name, median(CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE)) AS margin
    FROM kept WHERE category IS NOT NULL AND product_name IS NOT NULL AND profit IS NOT NULL AND revenue <> 0
    GROUP BY branch_id, category, product_name
)
SELECT k.*, coalesce(CAST(profit AS DOUBLE), CAST(revenue AS DOUBLE) * margin) AS restated_profit,
       profit IS NULL AND revenue IS NOT NULL AND margin IS NOT NULL AS is_estimated
FROM kept k LEFT JOIN margins m ON k.branch_id = m.branch_id AND k.category = m.category AND k.product_name = m.product_name
"""

# Each product's part in a branch's change of profit from the year before.
EXPLAIN_PROFIT_CHANGE_SQL = f"""
WITH yearly AS (
    SELECT branch_id, CAST(year(sale_time) AS INT) AS year, category, product_name, sum(coalesce(qty, 0)) AS units, sum(coalesce(restated_profit, 0)) AS profit
    FROM ({REPAIR_LEDGER_SQL}) r WHERE sale_time IS NOT NULL GROUP BY ALL
),
later AS (SELECT * FROM yearly y WHERE (branch_id, year - 1) IN (SELECT (branch_id, year) FROM yearly)),
earlier AS (SELECT * REPLACE (year + 1 AS year) FROM yearly y WHERE (branch_id, year + 1) IN (SELECT (branch_id, year) FROM yearly)),
pairs AS (
    SELECT coalesce(n.branch_id, o.branch_id) AS branch_id, CAST(coalesce(n.year, o.year) AS INT) AS year,
           CASE WHEN n.branch_id IS NULL THEN o.category ELSE n.category END AS category,
           CASE WHEN n.branch_id IS NULL THEN o.product_name ELSE n.product_name END AS product_name,
           CAST(coalesce(o.units, 0) AS BIGINT) AS old_units, CAST(coalesce(n.units, 0) AS BIGINT) AS new_units,
           coalesce(o.profit, 0) AS old_profit, coalesce(n.profit, 0) AS new_profit,
           n.branch_id IS NULL OR o.branch_id IS NULL OR o.units <= 0 AS whole
    FROM later n FULL JOIN earlier o ON n.branch_id = o.branch_id AND n.year = o.year
     AND coalesce('=' || n.category, '') = coalesce('=' || o.category, '')
     AND coalesce('=' || n.product_name, '') = coalesce('=' || o.product_name, '')
),
effects AS (
    SELECT * EXCLUDE (whole), new_profit - old_profit AS change,
           CASE WHEN whole THEN new_profit - old_profit ELSE (new_units - old_units) * old_profit / old_units END AS units_effect
    FROM pairs
)
SELECT *, change - units_effect AS margin_effect FROM effects
"""

"""Reference SQL of the per-product RFM tables, over branches, workbooks and ledger_lines.

Plain SQL (it runs in DuckDB as written), used to check `reefcast.operators.rfm`.
"""

from reefcast.operators.ledger_sql import CONFORM_LEDGER_SQL

# Recency, frequency and monetary value per branch, category and product name.
PRODUCT_RFM_SQL = f"""
WITH c AS ({CONFORM_LEDGER_SQL}),
ref AS (SELECT branch_id, max(sale_time) AS reference_time FROM c GROUP BY branch_id),
p AS (
    SELECT branch_id, category, product_name, max(sale_time) AS last_sale,
           count(product_code) AS frequency, coalesce(sum(revenue), 0) AS revenue_sum
    FROM c WHERE product_name IS NOT NULL AND category IS NOT NULL
    GROUP BY branch_id, category, product_name
)
SELECT p.branch_id, p.category, p.product_name,
       (epoch_us(r.reference_time) - epoch_us(p.last_sale)) // 86400000000 AS recency,
       p.frequency, CAST(p.revenue_sum AS DOUBLE) AS monetary
FROM p JOIN ref r ON p.branch_id = r.branch_id
"""

# Products of the analysed categories in long form, one row per measure.
_ANALYSED_LONG_SQL = f"""
SELECT branch_id, category, product_name, measure, v FROM (
    SELECT branch_id, category, product_name, 'recency' AS measure, CAST(recency AS DOUBLE) AS v FROM ({PRODUCT_RFM_SQL}) a
    UNION ALL SELECT branch_id, category, product_name, 'frequency', CAST(frequency AS DOUBLE) FROM ({PRODUCT_RFM_SQL}) b
    UNION ALL SELECT branch_id, category, product_name, 'monetary', monetary FROM ({PRODUCT_RFM_SQL}) c
) x WHERE category IN ('Ikan', 'Aksesoris')
"""

# Exact interpolated 20/40/60/80 % points per branch, analysed category and measure.
QUINTILE_EDGES_SQL = f"""
SELECT branch_id, category, measure,
       quantile_cont(v, 0.2) AS q1, quantile_cont(v, 0.4) AS q2,
       quantile_cont(v, 0.6) AS q3, quantile_cont(v, 0.8) AS q4
FROM ({_ANALYSED_LONG_SQL}) l WHERE v IS NOT NULL
GROUP BY branch_id, category, measure
"""

# Bands 1..5 over (0, q1], ..., (q4, inf) with their labels.
RFM_BANDS_SQL = f"""
WITH r AS (SELECT * FROM ({PRODUCT_RFM_SQL}) p WHERE category IN ('Ikan', 'Aksesoris')),
e AS ({QUINTILE_EDGES_SQL}),
b AS (
    SELECT r.branch_id, r.category, r.product_name,
           CASE WHEN r.recency IS NULL OR er.q1 IS NULL OR r.recency <= 0 THEN NULL
                WHEN r.recency <= er.q1 THEN 1 WHEN r.recency <= er.q2 THEN 2
                WHEN r.recency <= er.q3 THEN 3 WHEN r.recency <= er.q4 THEN 4 ELSE 5 END AS r_band,
           CASE WHEN r.frequency IS NULL OR ef.q1 IS NULL OR r.frequency <= 0 THEN NULL
                WHEN r.frequency <= ef.q1 THEN 1 WHEN r.frequency <= ef.q2 THEN 2
                WHEN r.frequency <= ef.q3 THEN 3 WHEN r.frequency <= ef.q4 THEN 4 ELSE 5 END AS f_band,
           CASE WHEN r.monetary IS NULL OR em.q1 IS NULL OR r.monetary <= 0 THEN NULL
                WHEN r.monetary <= em.q1 THEN 1 WHEN r.monetary <= em.q2 THEN 2
                WHEN r.monetary <= em.q3 THEN 3 WHEN r.monetary <= em.q4 THEN 4 ELSE 5 END AS m_band
    FROM r
    LEFT JOIN e er ON r.branch_id = er.branch_id AND r.category = er.category AND er.measure = 'recency'
    LEFT JOIN e ef ON r.branch_id = ef.branch_id AND r.category = ef.category AND ef.measure = 'frequency'
    LEFT JOIN e em ON r.branch_id = em.branch_id AND r.category = em.category AND em.measure = 'monetary'
)
SELECT branch_id, category, product_name,
       CAST(r_band AS INTEGER) AS r_band, CAST(f_band AS INTEGER) AS f_band, CAST(m_band AS INTEGER) AS m_band,
       ['Baru Saja', 'Cukup Baru', 'Cukup Lama', 'Lama', 'Sangat Lama'][r_band] AS r_label,
       ['Sangat Jarang', 'Jarang', 'Cukup Sering', 'Sering', 'Sangat Sering'][f_band] AS f_label,
       ['Sangat Rendah', 'Rendah', 'Sedang', 'Tinggi', 'Sangat Tinggi'][m_band] AS m_label
FROM b
"""

# Products, lines sold and mean measures per branch and analysed category.
CATEGORY_SUMMARY_SQL = f"""
SELECT branch_id, category, count(*) AS products, CAST(sum(frequency) AS BIGINT) AS total_frequency,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary
FROM ({PRODUCT_RFM_SQL}) p WHERE category IN ('Ikan', 'Aksesoris')
GROUP BY branch_id, category
"""

# Z-scores with the population deviation per branch and analysed category.
STANDARDIZE_RFM_SQL = f"""
WITH r AS (
    SELECT * FROM ({PRODUCT_RFM_SQL}) p WHERE category IN ('Ikan', 'Aksesoris') AND recency IS NOT NULL
),
s AS (
    SELECT branch_id, category,
           avg(CAST(recency AS DOUBLE)) AS mr, stddev_pop(CAST(recency AS DOUBLE)) AS sr,
           avg(CAST(frequency AS DOUBLE)) AS mf, stddev_pop(CAST(frequency AS DOUBLE)) AS sf,
           avg(monetary) AS mm, stddev_pop(monetary) AS sm
    FROM r GROUP BY branch_id, category
)
SELECT r.branch_id, r.category, r.product_name,
       CASE WHEN s.sr = 0 THEN 0.0 ELSE (r.recency - s.mr) / s.sr END AS z_recency,
       CASE WHEN s.sf = 0 THEN 0.0 ELSE (r.frequency - s.mf) / s.sf END AS z_frequency,
       CASE WHEN s.sm = 0 THEN 0.0 ELSE (r.monetary - s.mm) / s.sm END AS z_monetary
FROM r JOIN s ON r.branch_id = s.branch_id AND r.category = s.category
"""

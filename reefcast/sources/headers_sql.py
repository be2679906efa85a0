"""Reference SQL of the header checks, over tables named branches and workbooks."""

from reefcast.sources.scan_sql import READ_FILES_SQL

# First 1-based position and number of occurrences of each header name.
HEADER_POSITIONS_SQL = """
WITH cells AS (
    SELECT file_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS position
    FROM workbooks WHERE headers IS NOT NULL
)
SELECT file_id, header, CAST(min(position) AS INTEGER) AS position, CAST(count(*) AS INTEGER) AS occurrences
FROM cells WHERE header IS NOT NULL
GROUP BY file_id, header
"""

# Required names missing from, and names repeated in, each read workbook's header row.
HEADER_VALIDATION_SQL = f"""
WITH required AS (
    SELECT * FROM (VALUES (1, 'TANGGAL'), (2, 'KODE BARANG'), (3, 'NAMA BARANG'),
                          (4, 'KATEGORI'), (5, 'TOTAL HR JUAL'), (6, 'LABA')) AS r(ord, name)
),
files AS (
    SELECT f.file_id, f.branch_id, coalesce(w.headers, []::VARCHAR[]) AS headers
    FROM ({READ_FILES_SQL}) f JOIN workbooks w ON f.file_id = w.file_id
),
missing AS (
    SELECT f.file_id, string_agg(r.name, ', ' ORDER BY r.ord) AS missing
    FROM files f CROSS JOIN required r
    WHERE NOT list_contains(f.headers, r.name)
    GROUP BY f.file_id
),
cells AS (
    SELECT file_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS position FROM files
),
repeats AS (
    SELECT file_id, header, min(position) AS first_pos FROM cells
    GROUP BY file_id, header HAVING count(*) > 1
),
repeated AS (
    SELECT file_id, string_agg(header, ', ' ORDER BY first_pos) AS repeated FROM repeats GROUP BY file_id
)
SELECT f.file_id, f.branch_id,
       coalesce(m.missing, '') AS missing,
       coalesce(r.repeated, '') AS repeated,
       m.missing IS NULL AS complete
FROM files f LEFT JOIN missing m ON f.file_id = m.file_id LEFT JOIN repeated r ON f.file_id = r.file_id
"""

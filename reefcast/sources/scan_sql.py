"""Reference SQL of the folder scan, over tables named branches and workbooks.

Plain SQL (it runs in DuckDB as written) used to check `scan_workbook_files`.
"""

# Status of every listed file, first matching rule wins.
SCAN_WORKBOOK_FILES_SQL = """
WITH files AS (
    SELECT w.file_id, w.branch_id, w.path, w.file_name, w.modified_ts, w.sheets,
           b.folder, b.sheet_name,
           CASE
               WHEN b.folder IS NULL OR w.path <> b.folder || '/' || w.file_name THEN 'skipped_subfolder'
               WHEN NOT ends_with(w.file_name, '.xlsm')
                    OR starts_with(w.file_name, '.')
                    OR starts_with(w.file_name, '_')
                    OR starts_with(w.file_name, '~$') THEN 'skipped_name'
           END AS skip
    FROM workbooks w LEFT JOIN branches b ON w.branch_id = b.branch_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_ts DESC NULLS LAST, file_id DESC) AS version_rank
    FROM files WHERE skip IS NULL
)
SELECT f.file_id, f.branch_id, f.path,
       coalesce(f.skip,
                CASE WHEN r.version_rank > 1 THEN 'superseded'
                     WHEN NOT coalesce(list_contains(r.sheets, r.sheet_name), false) THEN 'no_sheet'
                     ELSE 'read' END) AS status
FROM files f LEFT JOIN ranked r ON f.file_id = r.file_id
"""

# (file_id, branch_id) of the files the jobs read; a building block of the other checks.
READ_FILES_SQL = f"""
SELECT file_id, branch_id FROM ({SCAN_WORKBOOK_FILES_SQL}) scan WHERE status = 'read'
"""

"""Each report equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from reefcast import reports
from reefcast.operators import forecast_sql, ledger_sql, rfm_sql, series_sql
from reefcast.sources import headers_sql, scan_sql

from compare import assert_same_rows

CASES = {
    "scan_workbook_files": scan_sql.SCAN_WORKBOOK_FILES_SQL,
    "header_positions": headers_sql.HEADER_POSITIONS_SQL,
    "header_validation": headers_sql.HEADER_VALIDATION_SQL,
    "conform_ledger": ledger_sql.CONFORM_LEDGER_SQL,
    "quarantine_bad_rows": ledger_sql.QUARANTINE_BAD_ROWS_SQL,
    "ledger_quality_report": ledger_sql.LEDGER_QUALITY_REPORT_SQL,
    "duplicate_lines": ledger_sql.DUPLICATE_LINES_SQL,
    "category_spellings": ledger_sql.CATEGORY_SPELLINGS_SQL,
    "late_workbooks": ledger_sql.LATE_WORKBOOKS_SQL,
    "workbook_changes": ledger_sql.WORKBOOK_CHANGES_SQL,
    "unify_product_names": ledger_sql.UNIFY_PRODUCT_NAMES_SQL,
    "repair_ledger": ledger_sql.REPAIR_LEDGER_SQL,
    "explain_profit_change": ledger_sql.EXPLAIN_PROFIT_CHANGE_SQL,
    "daily_totals": series_sql.DAILY_TOTALS_SQL,
    "weekly_mean": series_sql.WEEKLY_MEAN_SQL,
    "weekly_category_profit": series_sql.WEEKLY_CATEGORY_PROFIT_SQL,
    "fill_weeks": series_sql.FILL_WEEKS_SQL,
    "split_series": series_sql.SPLIT_SERIES_SQL,
    "series_status": series_sql.SERIES_STATUS_SQL,
    "available_years": series_sql.AVAILABLE_YEARS_SQL,
    "combined_history": series_sql.COMBINED_HISTORY_SQL,
    "pooled_weekly_series": series_sql.POOLED_WEEKLY_SERIES_SQL,
    "product_rfm": rfm_sql.PRODUCT_RFM_SQL,
    "quintile_edges": rfm_sql.QUINTILE_EDGES_SQL,
    "rfm_bands": rfm_sql.RFM_BANDS_SQL,
    "category_summary": rfm_sql.CATEGORY_SUMMARY_SQL,
    "standardize_rfm": rfm_sql.STANDARDIZE_RFM_SQL,
    "holt_winters_fixed": forecast_sql.HOLT_WINTERS_FIXED_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_report_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(reports, name)(spark, folder)
    n = assert_same_rows(df, folder, CASES[name])
    assert n > 0

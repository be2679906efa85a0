"""Ready-made reports over a folder of sales tables.

Each function takes a SparkSession and the folder holding `branches`, `workbooks` and
`ledger_lines` (Parquet) and returns a lazy DataFrame with default parameters, so a
scheduler or notebook can run any report by name. The operators they compose live in
`reefcast.operators`; the jobs that also write tables live in `reefcast.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefcast.operators import backtest as BT
from reefcast.operators import clustering as cl
from reefcast.operators import forecast as fc
from reefcast.operators.forecast_sql import FIXED_ALPHA, FIXED_BETA, FIXED_GAMMA
from reefcast.operators import holt_winters as hw
from reefcast.operators import kpis as K
from reefcast.operators import ledger as L
from reefcast.operators import products as P
from reefcast.operators import ranges as RG
from reefcast.operators import repair as RP
from reefcast.operators import restock as RS
from reefcast.operators import rfm as R
from reefcast.operators import segments as sg
from reefcast.operators import series as S
from reefcast.operators import timeline as TL
from reefcast.operators import versions as V
from reefcast.plans import ingest as IN
from reefcast.plans import outlook as OL
from reefcast.plans import product_page as PP
from reefcast.plans import refresh as RF
from reefcast.plans import repair as RJ
from reefcast.plans import sales_page as SP
from reefcast.sources import headers as H
from reefcast.sources import scan as SC
from reefcast.sources.tables import SalesTables, read_sales_tables
from reefcast.storage import materialize, read_current, run_folder


def _tables(spark: SparkSession, folder: str) -> SalesTables:
    return read_sales_tables(spark, folder)


def _ledger(spark: SparkSession, folder: str, columns=None) -> tuple[SalesTables, DataFrame]:
    t = _tables(spark, folder)
    return t, L.conform_ledger(t.branches, t.workbooks, t.ledger_lines, columns)


def _series_ledger(spark: SparkSession, folder: str) -> tuple[SalesTables, DataFrame]:
    return _ledger(spark, folder, L.SERIES_COLUMNS)


def _product_ledger(spark: SparkSession, folder: str) -> tuple[SalesTables, DataFrame]:
    return _ledger(spark, folder, L.PRODUCT_COLUMNS)


def _filled(spark: SparkSession, folder: str) -> tuple[SalesTables, DataFrame]:
    t, ledger = _series_ledger(spark, folder)
    return t, S.weekly_series(ledger)


# Folder scan, headers and the conformed ledger.


def scan_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return SC.scan_workbook_files(t.branches, t.workbooks)


def header_positions(spark: SparkSession, folder: str) -> DataFrame:
    return H.header_positions(_tables(spark, folder).workbooks)


def header_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return H.header_validation(t.branches, t.workbooks)


def conform_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _ledger(spark, folder)[1]


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return L.quarantine_bad_rows(t.branches, t.workbooks, t.ledger_lines)


def ledger_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return L.ledger_quality_report(t.branches, t.workbooks, t.ledger_lines)


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return L.duplicate_lines(L.ledger_by_sale(t.branches, t.workbooks, t.ledger_lines))


def category_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return L.category_spellings(_ledger(spark, folder, ("product_name", "category"))[1])


def late_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    t, ledger = _ledger(spark, folder, ())
    return L.late_workbooks(t.workbooks, ledger)


def workbook_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return V.workbook_changes(t.branches, t.workbooks, t.ledger_lines)


def unify_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return P.unify_product_names(_ledger(spark, folder, ("product_name", "category"))[1])


def explain_profit_change(spark: SparkSession, folder: str) -> DataFrame:
    return RP.explain_profit_change(RP.repaired(_ledger(spark, folder)[1]))


# Weekly series.


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_totals(_series_ledger(spark, folder)[1])


def weekly_mean(spark: SparkSession, folder: str) -> DataFrame:
    return S.weekly_mean(S.daily_totals(_series_ledger(spark, folder)[1]))


def fill_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return _filled(spark, folder)[1]


def split_series(spark: SparkSession, folder: str) -> DataFrame:
    return S.split_series(_filled(spark, folder)[1])


def series_status(spark: SparkSession, folder: str) -> DataFrame:
    t, filled = _filled(spark, folder)
    return S.series_status(t.branches, S.split_series(filled))


def available_years(spark: SparkSession, folder: str) -> DataFrame:
    return S.available_years(_filled(spark, folder)[1])


def combined_history(spark: SparkSession, folder: str) -> DataFrame:
    return S.combined_history(_filled(spark, folder)[1])


def pooled_weekly_series(spark: SparkSession, folder: str) -> DataFrame:
    return S.pooled_weekly_series(_series_ledger(spark, folder)[1])


# Forecasts.


def _forecast(spark: SparkSession, folder: str, form: fc.ModelForm = fc.ModelForm()) -> tuple[SalesTables, DataFrame, fc.Forecast]:
    t, filled = _filled(spark, folder)
    filled = materialize(filled)
    return t, filled, fc.forecast(t.branches, filled, form, series_written=True)


def profit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fits every branch, writes the forecast table (a partition per branch) and the
    model table to a fresh run folder, and returns the written forecast table."""
    t, ledger = _series_ledger(spark, folder)
    out = run_folder(spark, "profit_forecast")
    RF.write_forecast(t.branches, ledger, f"{out}/forecast", models_dir=f"{out}/models")
    return RF.forecast_table(spark, f"{out}/forecast")


def forecast_models(spark: SparkSession, folder: str) -> DataFrame:
    return fc.model_table(_forecast(spark, folder)[2].models)


def hw_add_mul(spark: SparkSession, folder: str, period: int = 13, horizon: int = 13) -> DataFrame:
    form = fc.ModelForm(trend_form=hw.ADD, season_form=hw.MUL, season_period=period, horizon=horizon)
    return fc.branch_forecast_rows(_forecast(spark, folder, form)[2])


def hw_mul_add(spark: SparkSession, folder: str, period: int = 50, horizon: int = 50) -> DataFrame:
    form = fc.ModelForm(trend_form=hw.MUL, season_form=hw.ADD, season_period=period, horizon=horizon)
    return fc.branch_forecast_rows(_forecast(spark, folder, form)[2])


def pooled_forecast(spark: SparkSession, folder: str) -> DataFrame:
    ledger = _series_ledger(spark, folder)[1]
    return fc.pooled_forecast(S.pooled_weekly_series(ledger)).rows


def holt_winters_fixed(
    spark: SparkSession,
    folder: str,
    alpha: float = FIXED_ALPHA,
    beta: float = FIXED_BETA,
    gamma: float = FIXED_GAMMA,
) -> DataFrame:
    t, filled = _filled(spark, folder)
    result = fc.forecast(t.branches, filled, fixed_params=(alpha, beta, gamma))
    return result.rows.where(F.col("status") == S.OK).select("branch_id", "part", "step", "week_end", "predicted")


def backtest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    t, filled = _filled(spark, folder)
    return BT.backtest_forecasts(t.branches, filled)


def forecast_coming_weeks(spark: SparkSession, folder: str) -> DataFrame:
    t, ledger = _series_ledger(spark, folder)
    return OL.forecast_coming_weeks(t.branches, ledger, run_folder(spark, "forecast_coming_weeks"))


def forecast_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return RG.forecast_ranges(_forecast(spark, folder)[2])


def branch_kpis(spark: SparkSession, folder: str) -> DataFrame:
    _, filled, result = _forecast(spark, folder)
    return K.branch_kpis(filled, result.rows)


def combined_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return K.combined_kpis(branch_kpis(spark, folder))


def kpi_report_text(spark: SparkSession, folder: str) -> DataFrame:
    kpis = branch_kpis(spark, folder)
    return K.kpi_report_text(kpis, K.combined_kpis(kpis))


def branch_timeline(spark: SparkSession, folder: str) -> DataFrame:
    _, filled, result = _forecast(spark, folder)
    return TL.branch_timeline(filled, result.rows)


def aligned_prediction_sum(spark: SparkSession, folder: str) -> DataFrame:
    t, _, result = _forecast(spark, folder)
    return TL.aligned_prediction_sum(t.branches, result.rows)


def combined_timeline(spark: SparkSession, folder: str) -> DataFrame:
    t, filled, result = _forecast(spark, folder)
    return TL.combined_timeline(t.branches, filled, result.rows)


# Products and segments.


def product_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_rfm(_product_ledger(spark, folder)[1])


def quintile_edges(spark: SparkSession, folder: str) -> DataFrame:
    return R.quintile_edges(product_rfm(spark, folder))


def approx_quintile_edges(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_quintile_edges(product_rfm(spark, folder))


def rfm_bands(spark: SparkSession, folder: str) -> DataFrame:
    rfm = product_rfm(spark, folder)
    return R.rfm_bands(rfm, R.quintile_edges(rfm))


def approx_rfm_bands(spark: SparkSession, folder: str) -> DataFrame:
    rfm = product_rfm(spark, folder)
    return R.rfm_bands(rfm, R.approx_quintile_edges(rfm), with_labels=False)


def approx_product_count(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_product_count(_product_ledger(spark, folder)[1])


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_summary(product_rfm(spark, folder))


def standardize_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return R.standardize_rfm(product_rfm(spark, folder))


def product_band_history(spark: SparkSession, folder: str) -> DataFrame:
    return P.product_band_history(_product_ledger(spark, folder)[1])


def restock_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t, ledger = _ledger(spark, folder, ("product_name", "category", "qty"))
    return RS.restock_forecast(t.branches, ledger)


def _page(spark: SparkSession, folder: str) -> PP.ProductPage:
    t, ledger = _product_ledger(spark, folder)
    return PP.build_product_page(t.branches, ledger)


def cost_curve(spark: SparkSession, folder: str) -> DataFrame:
    return cl.clusterings(standardize_rfm(spark, folder)).drop("centres")


def elbow_k(spark: SparkSession, folder: str) -> DataFrame:
    return cl.elbow_k(cost_curve(spark, folder))


def segment_group_status(spark: SparkSession, folder: str) -> DataFrame:
    return _page(spark, folder).status


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    return _page(spark, folder).assigned


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _page(spark, folder).profiles


def segment_legends(spark: SparkSession, folder: str) -> DataFrame:
    return _page(spark, folder).legends


def segment_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _page(spark, folder).shares


def legend_to_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return sg.legend_to_cluster(_page(spark, folder).legends)


def segment_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every segment reachable by legend (all legends chosen)."""
    page = _page(spark, folder)
    choices = sg.all_segment_choices(page.legends)
    return sg.segment_members(page.assigned, page.legends, page.rfm, page.bands, choices)


def segment_overview(spark: SparkSession, folder: str) -> DataFrame:
    page = _page(spark, folder)
    return sg.segment_overview(page.profiles, page.legends, page.shares, page.summary)


def sales_dashboard_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The sales page KPI rows without writing tables."""
    t, ledger = _series_ledger(spark, folder)
    page = SP.build_sales_page(t.branches, ledger)
    return SP.dashboard_rows(page, True, t.branches.count())


def segment_table(spark: SparkSession, folder: str) -> DataFrame:
    """The per-product segment table without writing tables."""
    return PP.segment_table(_page(spark, folder))


# Whole jobs. Each run writes its tables to a fresh folder under spark.checkpoint.dir
# and returns the job's result table.


def ingest_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    return IN.ingest_ledgers(_tables(spark, folder), run_folder(spark, "ingest_ledgers"))


def repair_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return RJ.repair_ledger(_ledger(spark, folder)[1], run_folder(spark, "repair_ledger"))


def upsert_workbook_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Replays the whole listing one load year at a time; any batch size gives the same table."""
    return IN.upsert_workbook_versions(
        _tables(spark, folder), run_folder(spark, "upsert_workbook_versions"), period="year"
    )


def sales_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t, ledger = _series_ledger(spark, folder)
    out = run_folder(spark, "sales_dashboard")
    SP.sales_dashboard(t.branches, ledger, out_dir=out)
    return read_current(spark, f"{out}/kpis")


def segment_products(spark: SparkSession, folder: str) -> DataFrame:
    t, ledger = _product_ledger(spark, folder)
    out = run_folder(spark, "segment_products")
    PP.segment_products(t.branches, ledger, out_dir=out)
    table = read_current(spark, f"{out}/segments").withColumn("branch_id", F.col("branch_id").cast("bigint"))
    return table.select(*PP.SEGMENT_COLUMNS)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "refresh_all")
    RF.refresh_all(_tables(spark, folder), out)
    return read_current(spark, f"{out}/summary")


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return fc.holdout_accuracy(profit_forecast(spark, folder))


def weekly_category_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily profit per branch, analysed category and week (days with sales of the category)."""
    t, ledger = _ledger(spark, folder, ("category", "profit"))
    keys = ("branch_id", "category")
    rows = R.analysed(ledger)
    return S.weekly_mean(S.daily_totals(rows, keys), keys)

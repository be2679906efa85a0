"""Plan checks: pruned scans, no row-at-a-time Python, no single-task ledger stages."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reefcast import reports


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def ledger_read_schemas(text: str) -> list[str]:
    """ReadSchema entries of the scans of ledger_lines."""
    out = []
    for block in text.split("\n\n"):
        if "ledger_lines.parquet" in block:
            out += re.findall(r"ReadSchema: (struct<[^\n]*>)", block)
    return out


@pytest.mark.parametrize("name", ["weekly_mean", "daily_totals", "fill_weeks"])
def test_series_reports_read_only_their_columns(spark, small_dir, name):
    schemas = ledger_read_schemas(plan(getattr(reports, name)(spark, small_dir)))
    assert schemas
    for s in schemas:
        assert "product_name" not in s and "category" not in s and "revenue" not in s and "qty" not in s
        assert "profit" in s


def test_product_table_reads_no_profit(spark, small_dir):
    schemas = ledger_read_schemas(plan(reports.product_rfm(spark, small_dir)))
    assert schemas and all("profit" not in s and "qty" not in s for s in schemas)


@pytest.mark.parametrize(
    "name", ["conform_ledger", "weekly_mean", "product_rfm", "quintile_edges", "duplicate_lines", "ledger_quality_report"]
)
def test_no_row_at_a_time_python_and_no_single_partition_ledger_stage(spark, small_dir, name):
    text = plan(getattr(reports, name)(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text


def test_file_list_not_the_ledger_is_broadcast(spark, small_dir):
    text = plan(reports.conform_ledger(spark, small_dir))
    assert "BroadcastHashJoin" in text
    # Every broadcast input reads the listing or the registry, never the ledger rows.
    nodes = {m.group(1): m.group(2) for m in re.finditer(r"\((\d+)\) (\w[^\n]*)\n", text)}
    for block in text.split("\n\n"):
        if block.startswith("(") and "BroadcastExchange" in block.splitlines()[0]:
            assert "ledger_lines" not in block
    assert nodes


def exchanges(text: str, column: str) -> list[str]:
    """The hash exchanges of a plan whose rows carry `column`."""
    blocks = [b for b in text.split("\n\n") if re.match(r"\(\d+\) Exchange", b) and "hashpartitioning" in b]
    return [b for b in blocks if re.search(rf"Input[^\n]*\b{column}#", b)]


def test_duplicate_sales_need_one_exchange_of_the_ledger(spark, small_dir):
    assert len(exchanges(plan(reports.duplicate_lines(spark, small_dir)), "revenue")) == 1


def test_quality_report_exchanges_no_values(spark, small_dir):
    text = plan(reports.ledger_quality_report(spark, small_dir))
    assert not exchanges(text, "product_name") and exchanges(text, "defects")

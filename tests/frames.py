"""Small hand-made frames with the schemas of the sales tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

LEDGER_SCHEMA = (
    "branch_id bigint, file_id bigint, sheet_row bigint, sale_time timestamp_ntz, date_status string, "
    "product_code string, product_name string, category string, qty int, revenue decimal(18,4), profit decimal(18,4)"
)


def _ts(v):
    if v is None or isinstance(v, dt.datetime):
        return v
    return dt.datetime.fromisoformat(v)


def _dec(v):
    return None if v is None else Decimal(str(v))


def ledger_frame(spark, rows: list[dict]):
    """A conformed ledger from dicts; missing fields default to a plausible value."""
    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                int(r.get("branch_id", 1)),
                int(r.get("file_id", 1)),
                int(r.get("sheet_row", i + 2)),
                _ts(r.get("sale_time")),
                r.get("date_status", "cell"),
                r.get("product_code", "P1"),
                r.get("product_name", "Guppy"),
                r.get("category", "Ikan"),
                r.get("qty", 1),
                _dec(r.get("revenue", 0)),
                _dec(r.get("profit")),
            )
        )
    return spark.createDataFrame(out, LEDGER_SCHEMA)

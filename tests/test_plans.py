"""Plan checks: no Python UDFs, scans prune and push filters, bounded windows."""

from __future__ import annotations

import pytest

from tickforge.plans import catalog
from tickforge.sources.tables import table_path
from tickforge.sources.ticks import scan_trades

from .conftest import data_dir

PLANNED = ["trade_bars", "snapshot_bars", "surge_ret_eod", "surge_ret_m10_same_time", "surge_ret_m10_rolling",
           "cancel_ratios", "grid_densify", "fundamentals_asof", "bounded_ffill", "panel_bundle"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udfs(spark, name):
    text = plan_text(getattr(catalog, name)(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_pushes_date_and_exchange_filters(spark):
    df = scan_trades(spark, table_path(data_dir("sf0.001"), "trade_ticks"), exchanges=["SH"],
                     start="2024-03-01", end="2024-03-05")
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "exchange" in text and "date" in text


def test_scan_reads_only_needed_columns(spark):
    df = scan_trades(spark, table_path(data_dir("sf0.001"), "trade_ticks")).select("symbol", "px")
    text = plan_text(df)
    assert "an:" not in text and "bn:" not in text


def test_fused_specs_share_shuffles(spark):
    """Adding specs of the same frequency and baseline kind adds columns, not exchanges."""
    import dataclasses

    from tickforge.plans import factors as FX
    from tickforge.plans.specs import valid_specs
    from tickforge.sources.tables import read_table

    root = data_dir("sf0.001")
    ticks = catalog._trades(spark, root)
    specs = valid_specs(read_table(spark, root, "surge_specs"))
    base = next(s for s in specs if s.output_freq == "EOD" and s.factor_type == "surge_ret")
    many = [dataclasses.replace(base, factor_name=f"{base.factor_name}_{i}", threshold=1.0 + i / 4,
                                trading_time=t) for i, t in enumerate(["all_day", "morning", "closing", "opening"])]

    def shape(chosen):
        text = plan_text(FX.surge_factors(ticks, chosen, persist=False))
        return text.count("Exchange"), text.count("FileScan")

    assert shape(many) == shape([base])

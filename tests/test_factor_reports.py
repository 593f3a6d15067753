"""Per-day factor entry points and factor reports, against direct computations."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tickforge.operators.quality import partition_audit
from tickforge.operators.surge import FACTOR_COLUMNS
from tickforge.plans import catalog
from tickforge.plans import factors as FX
from tickforge.plans.specs import valid_specs
from tickforge.sources.tables import read_table

from .conftest import assert_same_rows, data_dir

ROOT = "sf0.01"


def _tod(ts) -> int:
    return ts.hour * 3600 + ts.minute * 60 + ts.second


def test_surge_factor_day_equals_each_spec_run_on_its_own_history(spark):
    root = data_dir(ROOT)
    ticks = catalog._trades(spark, root)
    specs = valid_specs(read_table(spark, root, "surge_specs"))
    dates = sorted(r.date for r in ticks.select("date").distinct().collect())
    day = dates[-1]
    expected = []
    for spec in specs:
        start = dates[max(len(dates) - 1 - spec.lookback_dates, 0)]
        run = FX.surge_factors(ticks.where(F.col("date") >= F.lit(start)), [spec], persist=False, fused=False)
        expected += [tuple(r) for r in run.where(F.col("date") == F.lit(day)).select(*FACTOR_COLUMNS).collect()]
    got = catalog.surge_factor_day(spark, root).select(*FACTOR_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], expected, "surge_factor_day")
    assert {r.date for r in got.select("date").distinct().collect()} <= {day}


def test_cancel_factor_day_is_the_job_on_the_last_date(spark):
    root = data_dir(ROOT)
    day = catalog._raw_trades(spark, root).agg(F.max("date")).first()[0]
    job = catalog.cancel_factor_job(spark, root).where(F.col("date") == F.lit(day)).select(*FACTOR_COLUMNS)
    got = catalog.cancel_factor_day(spark, root).select(*FACTOR_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in job.collect()], "cancel_factor_day")


def test_coverage_and_validation_reports_match_counting(spark):
    root = data_dir(ROOT)
    rows = catalog.surge_factor_run(spark, root).collect()
    by_name: dict[str, list] = {}
    for r in rows:
        by_name.setdefault(r.factor_name, []).append(r)
    expected_cov, expected_val = [], []
    for name, rs in by_name.items():
        dates = [r.date for r in rs]
        expected_cov.append((name, len(rs), len({r.symbol for r in rs}), len(set(dates)),
                             len({r.bar_time for r in rs}), min(dates), max(dates)))
        tods = {_tod(r.bar_time) for r in rs}
        warn = tods != {15 * 3600} if "_eod_" in name else len(tods) != 24
        expected_val.append((name, len(tods), warn))
    cov = catalog.coverage_summary(spark, root).select(
        "factor_name", "rows", "symbols", "dates", "timestamps", "first_date", "last_date")
    assert_same_rows([tuple(r) for r in cov.collect()], expected_cov, "coverage_summary")
    val = catalog.validate_factors(spark, root).select("factor_name", "n_times", "warn")
    assert_same_rows([tuple(r) for r in val.collect()], expected_val, "validate_factors")


def test_variable_catalog_lists_routed_names(spark):
    root = data_dir(ROOT)
    names = {r.factor_name for r in catalog.surge_factor_run(spark, root).select("factor_name").distinct().collect()}

    def category(name: str) -> str:
        low = name.lower()
        if "_eod_" in low:
            return "EOD"
        return "Rolling" if "rolling" in low and "sametime" not in low else "Same_Time"

    expected = [(category(n), n, f"{n}__{category(n)}") for n in names]
    got = catalog.variable_catalog(spark, root).select("cat_name", "var_name", "full_name")
    assert_same_rows([tuple(r) for r in got.collect()], expected, "variable_catalog")
    assert Counter(r.var_name for r in got.collect()) == Counter(names)


def test_audit_names_the_missing_inputs_of_each_date(spark):
    frame = lambda rows: spark.createDataFrame(rows, "exchange string, date string")
    feeds = {"trade": frame([("SH", "d1"), ("SZ", "d1"), ("SZ", "d2"), ("SZ", "d2")]),
             "order": frame([("SH", "d1"), ("SZ", "d1"), ("BJ", "d2")]), "snapshot": frame([("SH", "d3")])}
    found = {(r.date, r.kind, r.exchange): (r.present, r.runnable) for r in partition_audit(feeds).collect()}
    inputs = [("trade", "SH"), ("trade", "SZ"), ("order", "SH"), ("order", "SZ")]
    expected = {("d1", *i): (True, True) for i in inputs} | {(d, *i): (False, False) for d in ("d2", "d3") for i in inputs}
    assert found == expected | {("d2", "trade", "SZ"): (True, False)}

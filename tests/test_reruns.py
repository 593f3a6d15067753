"""Jobs run again for chosen dates, and single bad settings. Overrides and specs are made up."""

from __future__ import annotations

import datetime as dt

from tickforge.operators.fundamentals import security_master
from tickforge.plans import catalog, factors
from tickforge.plans.specs import valid_specs
from tickforge.sources.tables import read_table, table_path
from tickforge.sources.ticks import scan_trades

from .conftest import assert_same_rows, data_dir


def test_one_date_again_leaves_the_bar_stores_unchanged(spark, tmp_path):
    root = data_dir("sf0.001")
    for name, job in (("trade", catalog.trade_bar_job), ("snapshot", catalog.snapshot_bar_job)):
        store = str(tmp_path / name)
        before = [tuple(r) for r in job(spark, root, store).collect()]
        days = sorted({r["date"] for r in job(spark, root, store).select("date").distinct().collect()})
        again = job(spark, root, store, [days[len(days) // 2]])
        assert_same_rows([tuple(r) for r in again.collect()], before, name)


def test_cancel_factors_of_a_date_without_inputs(spark):
    assert catalog.cancel_factor_day(spark, data_dir("sf0.001"), "2023-01-01").collect() == []


def test_bad_specs_do_not_stop_the_others(spark):
    specs = read_table(spark, data_dir("sf0.001"), "surge_specs")
    good = [s.factor_name for s in valid_specs(specs)]
    row = specs.where("factor_type = 'surge_vol' and output_freq = 'EOD'").first().asDict()
    bad = [row | {"spec_id": 901, "price_type": "nosuch"}, row | {"spec_id": 902, "threshold": "abc"}]
    both = specs.union(spark.createDataFrame([tuple(b[c] for c in specs.columns) for b in bad], specs.schema))
    assert [s.factor_name for s in valid_specs(both)] == good


def test_overrides_that_share_a_target_or_form_a_chain(spark):
    ids = spark.createDataFrame([(1, i, f"60000{i}.SH") for i in (1, 2, 3, 5, 6)], "version int, sid long, ticker string")
    overrides = spark.createDataFrame([(2, 9), (1, 9), (5, 6), (6, 7)], "old_sid long, new_sid long")
    found = {r.sid: r.ticker for r in security_master(ids, overrides).collect()}
    assert found == {3: "600003.SH", 9: "600001.SH", 6: "600005.SH", 7: "600006.SH"}
    assert security_master(ids, overrides).count() == 4


def test_a_factor_without_new_rows_loses_the_old_ones_of_that_date(spark, tmp_path):
    root, store = data_dir("sf0.001"), str(tmp_path / "factors")
    ticks = scan_trades(spark, table_path(root, "trade_ticks"))
    first, second = [r.date for r in ticks.select("date").distinct().orderBy("date").limit(2).collect()]
    # No factor with a look-back over dates has rows on the first date.
    specs = read_table(spark, root, "surge_specs")
    name = next(s.factor_name for s in valid_specs(specs) if "sametime" in s.factor_name.lower())
    old = [("made_up", day, dt.datetime.combine(day, dt.time(10)), -1.0, n) for day, n in ((first, name), (second, name), (first, "other_eod_"))]
    factors.factor_write_routed(spark.createDataFrame(old, "symbol string, date date, bar_time timestamp_ntz, factor_value double, factor_name string"), store)
    factors.factor_batch_to_store(spark, ticks, specs, store, [first])
    stored = factors.read_factor_store(spark, store)
    left = {(r.date, r.factor_name) for r in stored.where("symbol = 'made_up'").collect()}
    assert left == {(second, name), (first, "other_eod_")}
    assert stored.where("symbol is null").count() == 0

"""Order outcomes, adjusted history, factor tests, data intake and tick archives. Small rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickforge.operators.bars import clamped_m10
from tickforge.operators.evaluation import backtest, blend, industry_neutral, rank_correlation
from tickforge.plans import catalog, studies
from tickforge.plans.factors import surge_factor, surge_factor_run
from tickforge.plans.studies_sql import STUDIES_SQL
from tickforge.sources.store import read_store

from .conftest import assert_same_rows, data_dir, duckdb_rows

DAY = dt.date(2024, 3, 4)


def at(hour, minute=0, second=0, day=4):
    return dt.datetime(2024, 3, day, hour, minute, second)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STUDIES_SQL))
def test_job_matches_reference_sql(spark, name, dataset):
    root = data_dir(dataset)
    actual = [tuple(r) for r in getattr(studies, name)(spark, root).collect()]
    assert actual
    assert_same_rows(actual, duckdb_rows(root, STUDIES_SQL[name]), f"{name} on {dataset}")


def test_any_time_of_day_has_a_ten_minute_slot(spark):
    cases = {at(9, 15): (9, 40), at(9, 40): (9, 40), at(9, 40, 1): (9, 50), at(11, 30): (11, 30), at(12, 59, 59): (11, 30),
             at(13): (13, 10), at(13, 10, 1): (13, 20), at(15): (15, 0), at(15, 30): (15, 0)}
    rows = spark.createDataFrame([(t,) for t in cases], "t timestamp_ntz").select("t", (clamped_m10(F.expr("timestampdiff(MICROSECOND, date_trunc('DAY', t), t)")) / 60_000_000).alias("slot"))
    assert {r.t: divmod(int(r.slot), 60) for r in rows.collect()} == cases


def test_rank_correlation_counts_ties_and_turns_with_its_sign(spark):
    values = pd.DataFrame({"g": [1] * 6 + [2] * 3 + [3], "x": [1, 1, 2, 3, 3 + 1e-13, 9, 5, 5, 5, 1.0], "y": [4, 1, 2, -0.0, 0, 3, 1, 2, 3, 1.0]})
    pairs = spark.createDataFrame(values)
    ranks = values.round(10).iloc[:6].rank()
    expected = {1: (6, round(ranks.x.corr(ranks.y), 6)), 2: (3, None), 3: (1, None)}
    assert {r.g: (r.n_pairs, r.rank_ic) for r in rank_correlation(pairs, "x", "y", ["g"]).collect()} == expected
    turned = rank_correlation(pairs.withColumn("x", -F.col("x")), "x", "y", ["g"])
    assert {r.g: r.rank_ic for r in turned.collect()} == {1: -expected[1][1], 2: None, 3: None}


def test_neutral_scores_ignore_what_a_whole_industry_shares(spark):
    factors = pd.DataFrame({"symbol": list("abcde"), "date": [DAY] * 5, "factor_name": "f", "factor_value": [1.0, 2.0, 6.0, 4.0, 0.3]})
    universe = spark.createDataFrame([(s, DAY, s != "e", i) for s, i in zip("abcdde", ["x", "x", "y", "y", "y", "x"], strict=True)], "ticker string, date date, in_univ boolean, industry string")

    def scores(frame):
        return {r.symbol: (r.residual, r.score) for r in industry_neutral(spark.createDataFrame(frame), universe).collect()}

    got = scores(factors)
    spread = pd.Series([-0.5, 0.5, 1.0, -1.0]).std()
    assert got == {s: (v, pytest.approx(v / spread)) for s, v in zip("abcd", [-0.5, 0.5, 1.0, -1.0], strict=True)}
    assert scores(factors.assign(factor_value=factors.factor_value + [8, 8, 0, 0, 0])) == got
    assert scores(factors.assign(factor_value=0.1))["a"] == (0.0, None)


def test_a_strict_intake_with_a_bad_date_writes_nothing(spark, tmp_path):
    root = data_dir("sf0.01")
    total = catalog.read_table(spark, root, "fin_reports").count()
    loose = studies.fundamentals_intake_job(spark, root, store=str(tmp_path / "loose"))
    assert loose.agg(F.sum("copies")).first()[0] == total
    assert {r.reason for r in loose.select("reason").distinct().collect()} == {None, "no_date", "outside_calendar", "unknown_sid"}
    assert spark.read.parquet(str(tmp_path / "loose/accepted")).where("reason is not null").count() == 0
    with pytest.raises(studies.ReportDateError):
        studies.fundamentals_intake_job(spark, root, strict=True, store=str(tmp_path / "strict"))
    assert not os.path.exists(tmp_path / "strict")


def test_the_sweep_answers_every_setting(spark):
    rows = studies.surge_param_sweep(spark, data_dir("sf0.001")).collect()
    assert len({(r.bar_freq, r.threshold, r.trading_time) for r in rows}) == len(rows) == 84
    size = {(r.bar_freq, r.trading_time, float(r.threshold)): r.n_rows for r in rows}
    assert all(n <= size.get((f, s, t - 0.5), n) for (f, s, t), n in size.items()) and max(size.values()) > 0
    one = next(r for r in rows if (r.bar_freq, r.threshold, r.trading_time) == ("5m", "1.0", "morning"))
    ticks = catalog._trades(spark, data_dir("sf0.001"))
    assert surge_factor(ticks, bar_freq="5m", trading_time="morning").where(F.col("factor_name") == one.factor_name).count() == one.n_rows


def test_invalid_plain_settings_are_refused_with_a_reason(spark):
    ticks = catalog._trades(spark, data_dir("sf0.001"))
    with pytest.raises(ValueError, match="unknown trading_time noon"):
        surge_factor(ticks, trading_time="noon")
    with pytest.raises(TypeError, match="speed"):
        surge_factor(ticks, speed=3)


def test_backtest_follows_groups_from_day_to_day(spark):
    values = {1: [5, 1, 1, 4], 2: [1, 2, 3, 4], 3: [4, 3, 2]}
    rets = {1: [0.1, 0.2, 0.3, 0.4], 2: [0.5, -0.5, 0.0, 0.1], 3: [0.2, 0.4, -1.0]}
    rows = [("f", dt.date(2024, 3, d), s, float(v), r) for d in values for s, v, r in zip("abcd", values[d], rets[d])]
    pairs = spark.createDataFrame(rows, "factor_name string, date date, symbol string, factor_value double, ret double")
    got = {(r.date.day, r.quantile): (r.n_stocks, r.ret, r.turnover, r.cum_ret) for r in backtest(pairs, 2).collect()}
    # Groups: b, c | d, a, then a, b | c, d, then c | b, a.
    assert got == {(1, 1): (2, 0.25, None, 0.25), (1, 2): (2, 0.25, None, 0.25), (2, 1): (2, 0.0, 0.5, 0.25), (2, 2): (2, 0.05, 0.5, 0.3125),
                   (3, 1): (1, -1.0, 1.0, -1.0), (3, 2): (2, 0.3, 1.0, 0.70625)}


def test_blend_weighs_factors_by_earlier_dates_only(spark):
    day = lambda d: dt.date(2024, 3, d)
    rows = [(s, day(d), f, v) for d in (1, 2, 3) for f, vs in (("f", (1.0, 2.0, 2.0)), ("g", (3.0, 1.0, float("nan")))) for s, v in zip("abc", vs)]
    factors = spark.createDataFrame(rows + [("x", day(3), "f", 9.0)], "symbol string, date date, factor_name string, factor_value double")
    universe = spark.createDataFrame([(s, day(d), s != "x", "i") for d in (1, 2, 3) for s in "abcx"], "ticker string, date date, in_univ boolean, industry string")
    ic = spark.createDataFrame([("f", day(1), 0.2), ("f", day(2), 0.4), ("f", day(3), 9.0), ("g", day(1), None), ("g", day(2), -0.6)], "factor_name string, date date, rank_ic double")
    got = {(r.symbol, r.date.day): (r.n_factors, r.forecast) for r in blend(factors, universe, ic).collect()}
    f = {"a": -1 / 3, "b": 1 / 6, "c": 1 / 6}
    assert got == {(s, 2): (1, pytest.approx(0.2 * f[s], abs=1e-9)) for s in "abc"} | {
        ("a", 3): (2, pytest.approx(0.3 * f["a"] - 0.6 * 0.25, abs=1e-9)), ("b", 3): (2, pytest.approx(0.3 * f["b"] + 0.6 * 0.25, abs=1e-9)),
        ("c", 3): (1, pytest.approx(0.3 * f["c"], abs=1e-9))}

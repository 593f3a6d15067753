"""Streamed same-time factors equal one run over all ticks so far. All ticks are made up."""

from __future__ import annotations

import datetime as dt
import random

from tickforge.operators.surge import FACTOR_COLUMNS
from tickforge.plans.factors import surge_factors
from tickforge.sources.tables import SURGE_SPEC_COLUMNS
from tickforge.streaming.factors import SameTimeFactorStream


def spec(spec_id, **settings):
    row = {"spec_id": spec_id, "output_freq": "M10", "intraday_stat": "mean", "factor_type": "surge_ret", "threshold": "0.5", **settings}
    return tuple(row.get(c) for c in SURGE_SPEC_COLUMNS)


def ticks_of(exchange, days, n, draw):
    """Ticks of a few symbols whose volumes vary enough for surges."""
    for day in days:
        for _ in range(n):
            when = dt.datetime(2024, 3, day, 9, 30) + dt.timedelta(seconds=draw.randrange(1, 1500))
            row = {"exchange": exchange, "date": when.date(), "inst_id": draw.choice([600001, 600002] if exchange == "SH" else [1, 2]),
                   "xts": when, "px": 10 + draw.random(), "qty": draw.choice([100, 200, 3000]), "flag": 70, "ch": 1, "an": 1, "bn": 2}
            yield row | {"amt": row["px"] * row["qty"]}


def test_without_same_time_specs_or_ticks_there_are_no_factors(spark, tmp_path):
    stream = SameTimeFactorStream(spark, str(tmp_path / "out"), [])
    assert stream.factors().count() == 0 and stream.factors().columns == FACTOR_COLUMNS
